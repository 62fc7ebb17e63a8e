"""Bounded, repeatable samples of labelled documents to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_labels(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """The documents that have a label, as (doc_id, text, label), for at most ``most`` labels.

    ``labels`` has doc_id and the label column. Beyond ``most`` labels, those whose ids have
    the smallest hashes are taken, whatever the order of the rows. The chosen labels are
    therefore small enough to be sent to every task, and the texts are not shuffled. Null
    labels and ids are left out.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
