"""Small raw tables built by the tests, in the shape of the real extracts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from caskflow.sources.landing import Sources, sources_from_frames
from caskflow.sources.schemas import RAW_SCHEMAS


def raw_frame(spark: SparkSession, name: str, rows: list[dict]):
    schema = RAW_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def make_sources(spark: SparkSession, **tables: list[dict]) -> Sources:
    frames = {n: raw_frame(spark, n, tables.get(n, [])) for n in RAW_SCHEMAS}
    return sources_from_frames(frames)
