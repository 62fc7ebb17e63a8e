"""Intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from caskflow.session import checkpoint_dir, join_path


def stored(frame: DataFrame, compression: str = "snappy") -> DataFrame:
    """The frame as a table in the shared folder, so that lost work is not done anew and
    Spark knows its size."""
    spark = frame.sparkSession
    path = join_path(checkpoint_dir(spark), "corpus-tables", uuid.uuid4().hex)
    frame.write.option("compression", compression).parquet(path)
    return spark.read.parquet(path)
