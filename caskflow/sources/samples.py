"""The first rows of each raw extract in file order, for a quick sample rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caskflow.sources.landing import SOURCE_NAMES, source_path
from caskflow.sources.schemas import RAW_SCHEMAS

SAMPLE_ROWS = 5000


def first_rows(raw: DataFrame, n: int = SAMPLE_ROWS) -> DataFrame:
    """The first n rows by (file, row position in file).

    A top-n on the hidden file path and row index: each task keeps at most n rows and the
    final merge sees n rows per task, so the sample is cheap at any table size."""
    order = [F.col("_metadata.file_path"), F.col("_metadata.row_index")]
    return raw.orderBy(*order).limit(n)


def _first_files(spark: SparkSession, files: list[str], n: int) -> list[str]:
    """The fewest files, in path order and doubling, that hold n rows. Parquet counts rows
    from the file footers."""
    files, count = sorted(files), 1
    while count < len(files) and spark.read.parquet(*files[:count]).count() < n:
        count *= 2
    return files[:count]


def source_samples(spark: SparkSession, data_dir: str, out_root: str,
                   n: int = SAMPLE_ROWS) -> DataFrame:
    """Write the first n rows of every source as ``<out_root>/<source>.parquet``, a folder that
    every job can run on; one row per source with its sample size. Only the files that hold
    those rows are read."""
    counts = []
    for name in SOURCE_NAMES:
        path = source_path(data_dir, name)
        files = _first_files(spark, spark.read.schema(RAW_SCHEMAS[name]).parquet(path).inputFiles(), n)
        first_rows(spark.read.schema(RAW_SCHEMAS[name]).parquet(*files), n).write.mode("overwrite").parquet(
            source_path(out_root, name))
        counts.append((name, spark.read.parquet(source_path(out_root, name)).count()))
    schema = T.StructType([T.StructField("source", T.StringType()),
                           T.StructField("sample_rows", T.LongType())])
    return spark.createDataFrame(counts, schema)
