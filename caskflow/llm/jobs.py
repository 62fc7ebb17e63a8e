"""The training-data jobs over the tables of a folder: functions of (spark, data_dir)."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.llm import (
    decontamination, language_model, mixture, near_duplicates, personal_data, quality_classifier, quality_rules,
    toxicity, vector_duplicates, web_archive, whitening)
from caskflow.llm.labelled import with_labels
from caskflow.session import checkpoint_dir, join_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets are at least 85 % alike."""
    similarity = near_duplicates.Similarity(width=3, percent=85)
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), similarity)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources at target weights takes from each document."""
    return mixture.mixture_report(_table(spark, data_dir, "documents"))


def _labels(spark: SparkSession, data_dir: str, held_out: Column) -> DataFrame:
    """The labels that models may learn from."""
    return _table(spark, data_dir, "labels").where(~held_out)


def _remainder(divisor: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def web_archive_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records and read back what the archive says of each."""
    pages = _table(spark, data_dir, "pages")
    path = join_path(checkpoint_dir(spark), "web-archive", uuid.uuid4().hex)
    web_archive.write_archive(web_archive.page_headers(pages), web_archive.page_payloads(pages), path)
    return web_archive.read_facts(spark, path)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned without every fifth id."""
    documents, held_out = _table(spark, data_dir, "documents"), _remainder(5) == 0
    model = toxicity.fit_toxicity(documents, _labels(spark, data_dir, held_out))
    return toxicity.score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned without a third of the ids."""
    documents, held_out = _table(spark, data_dir, "documents"), _remainder(3) == 1
    model = quality_classifier.fit_quality(documents, _labels(spark, data_dir, held_out))
    return quality_classifier.score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data.span_report(_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return decontamination.contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned without every tenth id."""
    held_out = _remainder(10) == 0
    documents = _table(spark, data_dir, "documents")
    scored = language_model.score_documents(documents, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule figures of all documents, and which ones to keep by their likeness to those that
    are labelled good."""
    documents = _table(spark, data_dir, "documents")
    good = _table(spark, data_dir, "labels").where("quality = 1")
    return quality_rules.judge_quality(documents, with_labels(documents, good, "quality", quality_rules.MOST_TRUSTED))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 whitened components of most variance of all embeddings, read in steps of 1/64."""
    return whitening.whitening_report(_table(spark, data_dir, "embeddings"), 32, whitening.Grid(steps=64, origin=1_000_000))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with the same label whose cosine is 0.93 or more."""
    return vector_duplicates.vector_groups(_table(spark, data_dir, "embeddings"))
