"""From raw documents to a training mix.

Each stage is a function of (spark, docs, data_dir) that returns the documents it keeps, with
all their columns. ``docs`` has doc_id, text, lang, source and n_chars; the labels and the
benchmark are tables in ``data_dir``. ``run`` writes every stage to the shared folder and
reads it again, so a failure costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.llm.decontamination import drop_contaminated
from caskflow.llm.mixture import mixed_documents
from caskflow.llm.near_duplicates import drop_near_duplicates
from caskflow.llm.personal_data import mask_personal_data
from caskflow.llm.toxicity import drop_toxic, fit_toxicity
from caskflow.session import checkpoint_dir, join_path


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents, by a model of the labelled ones."""
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(join_path(data_dir, "labels.parquet"))))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(join_path(data_dir, "benchmark.parquet")))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask personal data in the texts, and count their characters anew."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of a mix at the sources' target weights, each with its text and place."""
    return mixed_documents(docs).withColumn("n_chars", F.length("text").cast("bigint"))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("mixture", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of ``data_dir``."""
    docs = spark.read.parquet(join_path(data_dir, "documents.parquet"))
    folder = join_path(checkpoint_dir(spark), "corpus-pipeline", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = join_path(folder, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
