"""Groups of nearly equal embedding vectors, found with spherical-cap filters.

1. Equal vectors with equal labels are one node from here on.
2. Every node gets the filters that it passes (see ``cap_filters``) and a sketch: the sides of
   random planes on which it lies. Nodes are joined on label and filter. Within a filter, nodes
   with close sketches are put into candidate sets.
3. The vectors of a candidate set are compared exactly, in double precision. The links found
   give the groups, through connected components.
4. Links are counted within the groups, again exactly.

Only sets and counts leave a comparison, never all pairs. Filters, sets and groups of any size
are cut into blocks, and each pair of blocks is compared in a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.functions.components import connected_components
from caskflow.llm.cap_filters import codes
from caskflow.llm.stored import stored
from caskflow.llm.vectors import whole_vectors

COSINE, MISS = 0.93, 1e-4
#: Nodes whose sketches, and whose vectors, are compared in one task at most, per block.
SKETCH_BLOCK, VECTOR_BLOCK = 65_536, 8192
SKETCH_BITS = 128
#: Vectors turned into filters, or compared with all others, at a time.
TILE = 512
#: Filters with at most so many nodes are first searched for close sketches all at once.
FEW = 32


@lru_cache(maxsize=8)
def _planes(dimensions: int) -> np.ndarray:
    return np.random.default_rng(dimensions + 1).standard_normal((dimensions, SKETCH_BITS)).astype(np.float32)


def most_bits(cosine: float) -> int:
    """Bits in which the sketches of two vectors at the bound differ at most, but for one pair
    in 30,000."""
    share = math.acos(cosine) / math.pi
    return math.ceil(SKETCH_BITS * share + 4 * math.sqrt(SKETCH_BITS * share * (1 - share)))


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; those of length 0 stay. Scaled first, so no square overflows."""
    vectors = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), np.finfo(np.float64).tiny)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def _described(cosine: float, miss: float):
    """Function of batches that adds unit vectors, sketches and filters, without null, zero and
    non-finite vectors."""

    def run(batches):
        for batch in batches:
            for rows, matrix in whole_vectors(batch.column("embedding")):
                solid = matrix.any(axis=1)
                rows, unit = rows[solid], _unit(matrix[solid])
                for low in range(0, len(rows), TILE):
                    part = unit[low : low + TILE]
                    owner, filters = codes(unit.shape[1], cosine, miss).passed(part)
                    order = np.argsort(owner, kind="stable")
                    offsets = np.searchsorted(owner[order], np.arange(len(part) + 1)).astype(np.int32)
                    sketch = np.packbits(part.astype(np.float32) @ _planes(unit.shape[1]) > 0, axis=1).view(np.int64)
                    kept = batch.select(["key", "other_key", "smallest", "copies", "label"]).take(pa.array(rows[low : low + TILE]))
                    yield pa.RecordBatch.from_arrays(
                        [*kept.columns, pa.array(list(part), pa.list_(pa.float64())), pa.array(sketch[:, 0]), pa.array(sketch[:, 1]),
                         pa.ListArray.from_arrays(pa.array(offsets), pa.array(filters[order].astype(np.int32)))],
                        [*kept.schema.names, "vector", "sketch", "other_sketch", "filters"])

    return run


def _sets(count: int, close: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``count`` rows the first row that it reaches over close ones. ``close``
    tells which of some rows are close to a given one."""
    first, left = np.arange(count), np.arange(count)
    while len(left):
        start, left = left[0], left[1:]
        waiting = [start]
        while waiting and len(left):
            near = close(waiting.pop(), left)
            first[left[near]] = start
            waiting.extend(left[near].tolist())
            left = left[~near]
    return first


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of batches sorted by ``part`` in which no part is cut."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        parts = batch.column("part").to_numpy()
        start = int(np.searchsorted(parts, parts[-1]))
        if waiting and waiting[-1].column("part")[0].as_py() != parts[-1]:
            yield pa.Table.from_batches([*waiting, batch.slice(0, start)])
            waiting = []
        elif start:
            yield pa.Table.from_batches([batch.slice(0, start)])
        waiting.append(batch.slice(start))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _candidates(most: int):
    """Function of batches sorted by part and node, giving (node, first node of its set) for
    the sets of close sketches of each part that have two nodes or more."""

    def run(batches):
        for table in _whole_keys(batches):
            part, nodes = table["part"].to_numpy(), table["node"].to_numpy()
            sketches = np.column_stack([table["sketch"].to_numpy(), table["other_sketch"].to_numpy()]).view(np.uint64)
            starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            sizes = np.diff(np.append(starts, len(part)))
            group, busy = np.repeat(np.arange(len(starts)), sizes), sizes > FEW
            for step in range(1, min(FEW, sizes.max())):
                here = np.flatnonzero(part[step:] == part[:-step])
                differ = np.bitwise_count(sketches[here] ^ sketches[here + step]).sum(axis=1)
                busy[group[here[differ <= most]]] = True
            for start, size in zip(starts[busy], sizes[busy]):
                own = sketches[start : start + size]
                first = _sets(size, lambda row, left: np.bitwise_count(own[left] ^ own[row]).sum(axis=1) <= most)
                members = np.flatnonzero(np.bincount(first, minlength=size)[first] > 1)
                if len(members):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(nodes[start + members]), pa.array(nodes[start + first[members]])], ["node", "first"])

    return run


def _matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _connected(cosine: float):
    """Function of the nodes of two blocks giving links that connect the similar ones."""

    def run(table):
        table = table.sort_by("node")
        vectors, nodes = _matrix(table), table["node"].to_numpy()
        first = _sets(len(nodes), lambda row, left: vectors[left] @ vectors[row] >= cosine)
        linked = np.flatnonzero(first != np.arange(len(nodes)))
        return pa.table({"node": nodes[linked], "other": nodes[first[linked]]})

    return run


def _counted(cosine: float):
    """Function of (key, nodes of two blocks) giving each node's links to the other block, or
    within a single block."""

    def run(key, table):
        nodes, copies, blocks = (table[name].to_numpy() for name in ("node", "copies", "block"))
        vectors, links = _matrix(table), np.zeros(len(nodes), np.int64)
        rows, others = np.flatnonzero(blocks == key[1].as_py()), np.flatnonzero(blocks == key[2].as_py())
        for low in range(0, len(rows), TILE):
            tile = rows[low : low + TILE]
            near = vectors[tile] @ vectors[others].T >= cosine
            if key[1] == key[2]:
                near[np.arange(len(tile)), low + np.arange(len(tile))] = False
            else:
                links[others] += copies[tile] @ near
            links[tile] += near @ copies[others]
        return pa.table({"node": nodes, "links": links})

    return run


def _in_blocks(rows: DataFrame, key: str, most: int) -> DataFrame:
    """The rows with the number of their own block, once for each pair (low, high) of blocks
    that it is in. Keys with more than ``most`` rows have several blocks."""
    large = stored(rows.groupBy(key).count().where(F.col("count") > most)
                    .select(key, F.ceil(F.col("count") / most).cast("int").alias("blocks")))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("low"), F.greatest("block", other).alias("high")))
    return (rows.join(large, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
            .select(*rows.columns, "block", F.inline(pairs)))


def vector_groups(vectors: DataFrame, cosine: float = COSINE, miss: float = MISS) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors are linked if their labels are equal and not null and their cosine, in double
    precision, is ``cosine`` or more. ``n_links`` is the number of other rows linked to the
    vector, ``component_id`` the smallest vec_id that it reaches over links, itself included,
    and ``kept`` marks the vector that has this id. No link below the bound is made; one just
    at it is missed with probability ``miss``, unless other links lead to the same group.
    Vectors that are null, empty or zero, that hold null or non-finite numbers, or that differ
    in length link with nothing. Repeated rows are copies of each other. A row without vec_id
    is counted as a link but is always kept. Only vec_id, embedding and label are read.
    """
    keys = [F.xxhash64(F.lit(seed), "label", "embedding").alias(name) for seed, name in enumerate(("key", "other_key"))]
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", "embedding", *keys)
    distinct = (rows.where(F.col("label").isNotNull()).groupBy("key", "other_key").agg(
        F.min("vec_id").alias("smallest"), F.count(F.lit(1)).alias("copies"),
        F.xxhash64(F.first("label")).alias("label"), F.first("embedding").alias("embedding")))
    nodes = stored(distinct.mapInArrow(_described(cosine, miss), (
        "key long, other_key long, smallest long, copies long, label long, vector array<double>, sketch long, other_sketch long, "
        "filters array<int>")).withColumn("node", F.monotonically_increasing_id()))

    passed = (nodes.select("node", "sketch", "other_sketch", "label", F.size("vector").alias("size"), F.explode("filters").alias("filter"))
              .select("node", "sketch", "other_sketch", F.xxhash64("label", "size", "filter").alias("filter")))
    near = (_in_blocks(passed, "filter", SKETCH_BLOCK)
            .select("node", "sketch", "other_sketch", F.xxhash64("filter", "low", "high").alias("part"))
            .repartition("part").sortWithinPartitions("part", "node")
            .mapInArrow(_candidates(most_bits(cosine)), "node long, first long").distinct())
    links = (_in_blocks(stored(near), "first", VECTOR_BLOCK).join(nodes.select("node", "vector"), "node")
             .groupBy("first", "low", "high").applyInArrow(_connected(cosine), "node long, other long"))
    roots = connected_components(links)
    roots = stored(roots.union(roots.select("root", "root").distinct()))
    counts = (_in_blocks(roots, "root", VECTOR_BLOCK).join(nodes.select("node", "vector", "copies"), "node")
              .groupBy("root", "low", "high").applyInArrow(_counted(cosine), "node long, links long")
              .groupBy("node").agg(F.sum("links").alias("links")))
    groups = nodes.select("key", "other_key", "smallest", "copies", "node").join(roots, "node", "left")
    smallest = groups.where("root IS NOT NULL").groupBy("root").agg(F.min("smallest").alias("component_id"))
    found = (groups.join(smallest, "root", "left").join(counts, "node", "left")
             .select("key", "other_key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component_id", "smallest").alias("component_id")))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return (rows.select("vec_id", F.when(F.col("label").isNotNull(), F.col("key")).alias("key"), "other_key")
            .join(found, ["key", "other_key"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
