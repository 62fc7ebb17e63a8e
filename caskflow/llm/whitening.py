"""Whiten embedding vectors: rotate and scale them so that their components are uncorrelated
and all have variance 1.

Vectors are read in fixed point, as whole steps of 1 / ``steps`` from ``origin``, so their
sums are exact in any order and reruns agree. One pass over the table gives the means, the
next the covariance, a third measures the covariance of the whitened vectors. Tasks send only
sums, whose size depends on the number of dimensions and not on the number of rows. The
eigenvectors come from ``spectral``; the matrix made of them goes to all tasks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.llm.spectral import PRECISION, eigenvectors
from caskflow.llm.vectors import whole_vectors
from caskflow.session import checkpoint_dir

#: Entries are held to this many steps, which no embedding comes near.
MOST_STEPS = 2.0**40
#: Tasks whose sums are added up together before the final sum.
TASKS_AT_ONCE = 256


class Grid(NamedTuple):
    """Fixed-point numbers: an entry c is floor(steps * c) + origin."""

    steps: int = 1 << 16
    origin: int = 0

    def read(self, batches):
        """(ids, vectors as whole numbers) of batches with vec_id and embedding."""
        for batch in batches:
            for rows, matrix in whole_vectors(batch.column("embedding")):
                steps = np.clip(np.floor(self.steps * matrix), -MOST_STEPS, MOST_STEPS)
                yield batch.column("vec_id").take(pa.array(rows)), steps.astype(np.int64) + self.origin


class Whitening(NamedTuple):
    """What whitening learned from ``count`` vectors with the given ``sums`` per dimension.
    ``components`` has a unit vector per row, in the order of their falling ``variances``."""

    grid: Grid
    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """count * vector - sums, exactly."""
        return self.count * vectors - self.sums

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened vectors; a component without variance is not a number."""
        scale = np.where(self.variances > 0, np.sqrt(np.maximum(self.variances, 0)), np.nan)
        return (self.deviations(vectors) / self.count) @ self.components.T / scale


def _dimension_sums(vectors: DataFrame, grid: Grid) -> tuple[int, np.ndarray] | None:
    """Number of vectors and sum per dimension, of those with the commonest length."""

    def run(batches):
        totals = {}
        for _, matrix in grid.read(batches):
            count, sums = totals.get(matrix.shape[1], (0, 0))
            totals[matrix.shape[1]] = count + len(matrix), sums + matrix.sum(axis=0)
        yield pa.RecordBatch.from_pylist(
            [{"length": length, "count": count, "sums": sums.tolist()} for length, (count, sums) in totals.items()],
            pa.schema([("length", pa.int32()), ("count", pa.int64()), ("sums", pa.list_(pa.int64()))]))

    parts = vectors.mapInArrow(run, "length int, count long, sums array<long>").checkpoint()
    common = parts.groupBy("length").agg(F.sum("count").alias("count")).orderBy(F.desc("count"), F.desc("length")).first()
    if common is None:
        return None
    sums = (parts.where(F.col("length") == common.length).select(F.posexplode("sums")).groupBy("pos")
            .agg(F.sum("col").alias("sum")).orderBy("pos").collect())
    return common["count"], np.array([row.sum for row in sums], dtype=np.int64)


def _added(table):
    """The first row with the sum of all values, which are added in the order of their tasks."""
    table = table.sort_by("task")
    total = np.array(table["values"].combine_chunks().flatten()).reshape(table.num_rows, -1).sum(axis=0)
    return table.slice(0, 1).set_column(table.column_names.index("values"), "values", pa.array([total], pa.list_(pa.float64())))


def _covariance(vectors: DataFrame, model: Whitening, change) -> np.ndarray:
    """Covariance of ``change(matrix)`` over all vectors that the model was learned from."""
    size = len(model.sums)

    def run(batches):
        total = None
        for _, matrix in model.grid.read(batches):
            if matrix.shape[1] == size:
                changed = change(matrix)
                changed = np.column_stack([np.ones(len(changed)), changed])  # adds the sums to the products
                total = changed.T @ changed + (0 if total is None else total)
        if total is not None:
            task = np.full(len(total), TaskContext.get().partitionId(), np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(task // TASKS_AT_ONCE), pa.array(task), pa.array(np.arange(len(total), dtype=np.int32)),
                 pa.array(list(total), pa.list_(pa.float64()))], ["part", "task", "place", "values"])

    schema = "part int, task int, place int, values array<double>"
    parts = vectors.mapInArrow(run, schema)
    for keys in (["part", "place"], ["place"]):
        parts = parts.groupBy(*keys).applyInArrow(_added, schema)
    products = np.array([row["values"] for row in parts.orderBy("place").collect()]) / model.count
    return products[1:, 1:] - np.outer(products[0, 1:], products[0, 1:])


def fit_whitening(vectors: DataFrame, components: int | None = None, grid: Grid = Grid()) -> Whitening | None:
    """Learn the whitening of all usable vectors, keeping the ``components`` directions of most
    variance (all by default). None without a usable vector.

    Vectors that are null or empty, that hold null or non-finite entries, or whose length is
    not the commonest one, are left out. Only vec_id and embedding are read.
    """
    checkpoint_dir(vectors.sparkSession)
    vectors = vectors.select("vec_id", "embedding")
    known = _dimension_sums(vectors, grid)
    if known is None:
        return None
    model = Whitening(grid, *known, np.eye(len(known[1])), np.ones(len(known[1])), 0.0)
    covariance = _covariance(vectors, model, model.apply)
    variances, directions = eigenvectors(covariance)
    variances = np.where(variances > 100 * len(variances) * PRECISION * variances[0], variances, 0.0)
    kept = slice(0, components)
    return model._replace(components=directions[kept], variances=variances[kept], total_variance=float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors, measured over all of them, is from the
    identity: the largest difference of an entry. Components without variance don't count."""
    live = np.flatnonzero(model.variances > 0)
    if not len(live):
        return 0.0
    covariance = _covariance(vectors.select("vec_id", "embedding"), model, lambda matrix: model.apply(matrix)[:, live])
    return float(np.abs(covariance - np.eye(len(live))).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened) for every vector that ``fit_whitening`` would use.

    ``whitened`` has a number per component, null where the component has no variance.
    ``deviation`` is the squared length of count * vector - sums in fixed point, exactly; it is
    null beyond 64 bits. Rows that repeat a vec_id are kept.
    """

    def run(batches):
        for ids, matrix in model.grid.read(batches):
            if matrix.shape[1] == len(model.sums):
                far = model.deviations(matrix)
                rough = (far.astype(np.float64) ** 2).sum(axis=1)
                white = pa.array(model.apply(matrix).ravel(), from_pandas=True)
                offsets = pa.array(np.arange(len(matrix) + 1) * len(model.components), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [ids.cast(pa.int64()), pa.array((far * far).sum(axis=1), mask=rough > 2.0**62), pa.ListArray.from_arrays(offsets, white)],
                    ["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "embedding").mapInArrow(run, "vec_id long, deviation long, whitened array<double>")


def whitening_report(vectors: DataFrame, components: int, grid: Grid) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance: the
    whitened value, the component's share of all variance (null if there is none), and the
    measured ``identity_error`` of the whole result. No rows without a usable vector."""
    model = fit_whitening(vectors, components, grid)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    shares = F.array(*[F.lit(float(v) / model.total_variance if model.total_variance > 0 else None).cast("double") for v in model.variances])
    return (whiten(vectors, model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("bigint").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("place")).alias("explained"),
                    F.lit(identity_error(vectors, model)).alias("identity_error")))
