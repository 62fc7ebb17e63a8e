"""Quality scores of documents, learned from labels with an additive model.

The features describe how a text is written, not what it is about: word lengths, kinds of
characters, line lengths, and how much of it repeats. They are computed for whole batches of
texts from their bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.llm.additive_model import AdditiveModel, fit_additive_model
from caskflow.llm.labelled import with_labels
from caskflow.llm.words import shingle_hashes, slices, word_hashes

#: Most labelled documents that a model is fitted on.
MOST_LABELS = 30_000

#: Kinds of ASCII characters whose share of a text's bytes is a feature.
KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "symbol": b"#$%&*+<=>@\\^_`{|}~",
    "pipe": b"|",
    "stop": b".",
    "loud": b"!?",
    "comma": b",;:",
    "line": b"\n",
    "blank": b" \t\x0b\x0c\r",
}
FEATURES = (*KINDS, "words", "word_bytes", "distinct_words", "distinct_runs", "commonest_word")

_KIND = np.full(256, len(KINDS), dtype=np.int64)
for _number, _characters in enumerate(KINDS.values()):
    _KIND[list(_characters)] = _number
_KIND[ord("|")] = list(KINDS).index("pipe")


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of FEATURES per text. Null, empty and blank texts have 0 for all but blanks."""
    words = word_hashes(texts)
    runs = shingle_hashes(words, 3)
    out = np.zeros((len(texts), len(FEATURES)))
    for row, text in enumerate(texts):
        data = text.as_buffer() if text.is_valid else b""
        if not len(data):
            continue
        shares = np.bincount(_KIND[np.frombuffer(data, np.uint8)], minlength=len(KINDS) + 1)[: len(KINDS)] / len(data)
        out[row, : len(KINDS)] = shares
        own = words.hashes[words.offsets[row] : words.offsets[row + 1]]
        if len(own):
            counts = np.unique(own, return_counts=True)[1]
            own_runs = runs.hashes[runs.offsets[row] : runs.offsets[row + 1]]
            out[row, len(KINDS) :] = (np.log(len(own)), len(data) / len(own), len(counts) / len(own),
                                      len(np.unique(own_runs)) / len(own_runs), counts.max() / len(own))
    return out


def fit_quality(documents: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Learn from the documents that ``labels`` (doc_id, quality) marks 0 or 1, at most
    ``MOST_LABELS`` of them. Only their features reach the driver."""
    def run(batches):
        for batch in slices(batches):
            rows = text_features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows.tolist(), pa.list_(pa.float64()))], ["label", "features"])

    found = with_labels(documents, labels, "quality", MOST_LABELS).mapInArrow(run, "label int, features array<double>").collect()
    return fit_additive_model(np.array([r.features for r in found]).reshape(-1, len(FEATURES)), np.array([r.label for r in found]))


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """(doc_id, score, predicted) for every document; predicted is 1 from a score of 0.5.
    Only doc_id and text are read."""
    def run(batches):
        for batch in slices(batches):
            score = model.score(text_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double, predicted int")
