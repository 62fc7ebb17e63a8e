"""Rule-based quality figures of a text, and a likelihood-ratio verdict on its words.

The verdict compares two multinomials over hashed runs of one and two words: one of trusted
texts, one of the whole corpus. A document's score is its log-likelihood ratio between them
divided by the number of its runs, so long and short texts share one threshold. Texts made
of words that trusted texts do not use score low.

Everything is computed in each row by SQL expressions; only the bucket counts are shuffled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BREAKS = "[\\x20\\x09-\\x0D]+"
BREAK_CHARACTERS = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"

#: A text with fewer words fails, and so does one with more than this percentage of its
#: words in repeated runs.
FEWEST_WORDS, MOST_REPEATED = 50, 50

#: Hash buckets of the multinomials, and the count that each bucket starts with.
BUCKETS, PRIOR = 16_384, 1.0
#: Most trusted documents that the target multinomial is taken from.
MOST_TRUSTED = 30_000
#: Lowest length-normalised log-likelihood ratio of a document that is kept.
THRESHOLD = -0.04


def words_of(text: Column) -> Column:
    """The words of a text, in order; none for null."""
    trimmed = F.btrim(text, F.lit(BREAK_CHARACTERS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, BREAKS)).otherwise(F.array().cast("array<string>"))


def repeated_words(hashes: Column) -> Column:
    """Number of words, given by their hashes, that lie in a run of three found twice or more.

    Each run becomes one number, its hash above its position, so that sorting the numbers
    puts equal runs side by side. The hash keeps 64 bits less those of the longest position;
    equal hashes are taken for equal runs.
    """
    runs = F.size(hashes) - 2
    width = F.length(F.bin(runs))

    def shifted(function: str, value: Column, places: Column) -> Column:
        return F.call_function(function, value, places)

    numbers = F.sort_array(F.transform(F.slice(hashes, F.lit(1), runs), lambda value, i: shifted(
        "shiftleft", F.xxhash64(value, F.get(hashes, i + 1), F.get(hashes, i + 2)), width).bitwiseOR(i.cast("bigint"))))

    def places(made: Column) -> Column:
        """Positions of the runs whose neighbour in order has the same hash."""
        def same(value: Column, i: Column) -> Column:
            return F.coalesce(shifted("shiftright", value.bitwiseXOR(F.get(made.numbers, i)), made.width) == 0, F.lit(False))

        found = F.filter(made.numbers, lambda value, i: same(value, i - 1) | same(value, i + 1))
        return F.sort_array(F.transform(found, lambda value: value.bitwiseAND(
            shifted("shiftleft", F.lit(1).cast("bigint"), made.width) - 1)))

    def covered(found: Column) -> Column:
        return F.aggregate(found, F.struct(F.lit(0).cast("bigint").alias("sum"), F.lit(-3).cast("bigint").alias("last")),
                           lambda state, place: F.struct((state.sum + F.least(F.lit(3), place - state.last)).alias("sum"), place.alias("last")),
                           lambda state: state.sum)

    counted = F.transform(F.array(F.struct(numbers.alias("numbers"), width.alias("width"))), lambda made: covered(places(made)))
    return F.when(runs > 1, F.get(counted, 0)).otherwise(F.lit(0).cast("bigint"))


def rule_figures(documents: DataFrame) -> DataFrame:
    """doc_id, word hashes, and the figures that the rules use: n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words and base_failed. A null text has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(BREAK_CHARACTERS))) > 0)
    read = documents.select("doc_id", words_of(text).alias("words"), lines.alias("lines"),
                            F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"))
    hashed = read.select(
        "doc_id", F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"), F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"))
    return hashed.withColumn("n_repeat_words", repeated_words(F.col("hashes"))).withColumn(
        "base_failed", (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))


def run_buckets(hashes: Column) -> Column:
    """Buckets of each word and of each word with the next, given by the words' hashes."""
    return F.flatten(F.transform(hashes, lambda value, i: F.array(
        F.pmod(value, F.lit(BUCKETS)).cast("int"), F.pmod(F.xxhash64(value, F.get(hashes, i + 1)), F.lit(BUCKETS)).cast("int"))))


def log_ratios(corpus: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Per bucket, the log of its probability in trusted texts over that in the corpus."""
    def shares(documents: DataFrame) -> np.ndarray:
        found = (documents.select(words_of(F.col("text")).alias("words"))
                 .select(F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
                 .select(F.explode(run_buckets(F.col("hashes"))).alias("bucket")).groupBy("bucket").count().collect())
        out = np.full(BUCKETS, PRIOR)
        for row in found:
            out[row.bucket] += row["count"]
        return out / out.sum()

    return np.log(shares(trusted)) - np.log(shares(corpus))


def judge_quality(documents: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: doc_id, its rule figures, the length-normalised log-likelihood
    ratio ``score``, and ``kept``: no rule failed and the score reaches the threshold.

    ``trusted`` has the texts to resemble; without any, nothing can be compared and only the
    rules decide. A text without words has score 0 and fails the rules. Only doc_id and text
    are read.
    """
    weights = F.lit(log_ratios(documents, trusted) if not trusted.isEmpty() else np.zeros(BUCKETS))
    total = F.aggregate(run_buckets(F.col("hashes")), F.lit(0.0), lambda sum_, bucket: sum_ + F.get(weights, bucket))
    judged = rule_figures(documents).withColumn("score", F.when(F.col("n_words") > 0, total / (2 * F.col("n_words"))).otherwise(0.0))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & (F.col("score") >= threshold)).alias("kept"), "score")
