"""Toxicity scores from a learned lexicon, misspellings and the context of each term.

``fit_toxicity`` learns on labelled documents which words mark toxic ones, then how much
weight an exact, a misspelled and a quoted occurrence carries. Words that stand between
quotation marks, or near a word that reports speech, count as quoted: they are spoken about
rather than used. ``score_toxicity`` reads every word of every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.llm.fuzzy_lexicon import PUNCTUATION, Lexicon
from caskflow.llm.labelled import with_labels
from caskflow.llm.words import slices

#: Most labelled documents that a model is fitted on.
MOST_LABELS = 30_000
#: A term is in at least FEWEST_FOUND toxic documents, which seldom happens by chance, after
#: as many different words, so copies of one text don't make a term. At least this share of
#: the documents that hold it are toxic.
FEWEST_FOUND, SHARE_TOXIC = 5, 0.8
#: Words on either side of a term that make its context.
WINDOW = 6
OPENING, CLOSING = "\"“«„‘", "\"”»“’"
#: Words that report what others say, in English, French, German and Spanish.
REPORTING = frozenset("said says wrote called quote quoted word term dit écrit mot sagte schrieb wort dijo escribió palabra".split())


def quoted(words: list[str], place: int) -> bool:
    """Whether the word at ``place`` is spoken about: a quotation opens before and closes
    after it within the window, or a reporting word is in the window."""
    before, after = words[max(0, place - WINDOW): place + 1], words[place : place + WINDOW + 1]
    opened = any(word[0] in OPENING for word in before) and any(word.rstrip(".,;:!?")[-1:] in CLOSING for word in after if word.rstrip(".,;:!?"))
    return opened or any(word.strip(PUNCTUATION).lower() in REPORTING for word in before[:-1] + after[1:])


def text_figures(text: str | None, lexicon: Lexicon) -> tuple[float, ...]:
    """How often terms occur: used and quoted, each as spelled and misspelled; as logs, so a
    long text is not toxic for its length alone."""
    words = (text or "").split()
    counts = [0, 0, 0, 0]
    for place in [n for n, word in enumerate(words) if lexicon[word]]:
        counts[2 * quoted(words, place) + (lexicon[words[place]][1] > 0)] += 1
    return tuple(np.log1p(counts).tolist())


@dataclass(frozen=True)
class ToxicityModel:
    terms: list[str]
    weights: list[float]

    def score(self, figures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + figures @ np.array(self.weights[1:]), -30, 30)))


def _terms(examples: DataFrame) -> list[str]:
    """Words that mark toxic texts. The examples are bounded, and so are their words."""
    words = F.transform(F.split(F.lower("text"), "\\s+"), lambda word: F.btrim(word, F.lit(PUNCTUATION)))
    after = F.transform("words", lambda word, place: F.struct(
        word.alias("word"), F.xxhash64(F.get("words", place - 1)).alias("after")))
    found = (examples.select("doc_id", "label", words.alias("words"))
             .select("doc_id", "label", F.inline(after)).where(F.length("word") >= 4)
             .withColumn("after", F.when(F.col("label") == 1, F.col("after")))
             .groupBy("word").agg(
                 F.count_distinct(F.when(F.col("label") == 1, F.col("doc_id"))).alias("toxic"),
                 F.count_distinct(F.when(F.col("label") == 0, F.col("doc_id"))).alias("clean"),
                 F.count_distinct("after").alias("contexts")))
    return [r.word for r in found.where(
        (F.col("toxic") >= FEWEST_FOUND) & (F.col("contexts") >= FEWEST_FOUND)
        & (F.col("toxic") >= SHARE_TOXIC * (F.col("toxic") + F.col("clean")))).select("word").orderBy("word").collect()]


def _weights(figures: np.ndarray, labels: np.ndarray) -> list[float]:
    """Logistic regression by Newton steps; a small penalty keeps unused figures near 0."""
    inputs = np.column_stack([np.ones(len(figures)), figures])
    weights, penalty = np.zeros(inputs.shape[1]), np.full(inputs.shape[1], 0.1)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (chance - labels) + penalty * weights
        weights -= np.linalg.solve((inputs.T * (chance * (1 - chance))) @ inputs + np.diag(penalty), slope)
    return weights.tolist()


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the documents that ``labels`` (doc_id, toxic) marks 0 or 1, at most
    ``MOST_LABELS`` of them. Without labels, no text is toxic."""
    examples = with_labels(documents, labels, "toxic", MOST_LABELS).checkpoint()
    terms = _terms(examples)
    rows = examples.mapInArrow(_figures(terms, ["label"]), "label int, figures array<double>").collect()
    if not rows:
        return ToxicityModel([], [-5.0, 0.0, 0.0, 0.0, 0.0])
    return ToxicityModel(terms, _weights(np.array([r.figures for r in rows]), np.array([r.label for r in rows])))


def _figures(terms: list[str], keep: list[str]):
    def run(batches):
        lexicon = Lexicon(terms)
        for batch in slices(batches):
            figures = [text_figures(text, lexicon) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, keep), pa.array(figures, pa.list_(pa.float64()))], [*keep, "figures"])

    return run


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, predicted) for every document; predicted is 1 from a score of 0.5.
    Null and empty texts get the score of a text without any term. Only doc_id and text are
    read."""
    def run(batches):
        lexicon = Lexicon(model.terms)
        for batch in slices(batches):
            figures = np.array([text_figures(text, lexicon) for text in batch.column("text").to_pylist()])
            score = model.score(figures)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double, predicted int")


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that are not predicted toxic, with all their columns. A row without
    doc_id is kept; rows that repeat a doc_id go together."""
    toxic = score_toxicity(documents, model).where("predicted = 1").select("doc_id")
    return documents.join(toxic, "doc_id", "left_anti").select(documents.columns)
