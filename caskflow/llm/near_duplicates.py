"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Every text becomes a set of word shingles, a MinHash signature and a digest of the set.
   Documents with equal sets are one text from here on.
2. Signatures are cut into bands, and the texts that share a band are a bucket. Within a
   bucket, signatures are compared a batch of hashes at a time. After each batch, a pair is
   dropped once the posterior probability that it reaches the bound, given its matches so
   far and a uniform prior, is below ``prune``. Surviving pairs connect texts into *cells*.
   Texts that merely share some boilerplate meet in buckets, but not in a cell. A pair at the
   similarity bound shares no band with probability ``miss`` at most.
3. Inside a cell, the same comparison is followed by one of the full shingle sets, so every
   link is exact. Pairs that are already connected are skipped.
4. Links between texts give the groups, through connected components.

Both searches first compare every text with one text of its bucket or cell, its smallest id.
Texts found similar to that one are connected, and only the others are compared further.
That takes blocks of bounded size, each pair of blocks in a group of its own, so no set of
copies, whatever its size, has to fit into one task.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskflow.functions.components import connected_components
from caskflow.llm.stored import stored
from caskflow.llm.words import shingle_hashes, slices, word_hashes
from caskflow.session import checkpoint_dir

#: Most texts, and about the most shingles, in a block.
BLOCK_TEXTS, BLOCK_SHINGLES = 1000, 1_000_000
#: Hashes compared between two looks at the posterior.
BATCH = 24


@dataclass(frozen=True)
class Similarity:
    """Texts are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    ``percent`` or more."""

    width: int = 5
    percent: int = 80
    band_rows: int = 6
    miss: float = 1e-5
    prune: float = 1e-6

    @property
    def bands(self) -> int:
        return math.ceil(math.log(self.miss) / math.log(1 - (self.percent / 100) ** self.band_rows))

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    def fewest_matches(self, compared: int) -> int:
        """The fewest equal hashes out of ``compared`` that leave a posterior probability of
        ``prune`` or more for a similarity at or above the bound. With a uniform prior, the
        posterior tail of a Beta distribution equals a binomial sum."""
        bound, tail = self.percent / 100, 0.0
        for matches in range(compared + 1):
            tail += math.comb(compared + 1, matches) * bound**matches * (1 - bound) ** (compared + 1 - matches)
            if tail >= self.prune:
                return matches
        return compared


def _sketches(similarity: Similarity):
    """Function of (id, text) batches giving id, set size, set digest and signature."""
    random = np.random.default_rng(977)
    factors = random.integers(0, 1 << 31, similarity.hashes, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.integers(0, 1 << 32, similarity.hashes, dtype=np.uint32)

    def signatures(hashes, offsets):
        """The low 16 bits of each minimum, a row per text; every text has a shingle."""
        out = np.empty((len(offsets) - 1, similarity.hashes), dtype=np.uint16)
        low = 0
        while low < len(out):  # a few texts at a time stay in the processor's cache
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + 32_768, side="right")) - 1)
            part = (hashes[offsets[low] : offsets[high]] >> np.uint64(32)).astype(np.uint32)
            spare = np.empty_like(part)
            for k in range(similarity.hashes):
                np.multiply(part, factors[k], out=spare)
                np.add(spare, shifts[k], out=spare)
                out[low:high, k] = np.minimum.reduceat(spare, offsets[low:high] - offsets[low]) & 0xFFFF
            low = high
        return out

    def run(batches):
        for batch in slices(batches):
            hashes, offsets = shingle_hashes(word_hashes(batch.column("text")), similarity.width)
            filled = np.flatnonzero(np.diff(offsets))
            sizes, digests, rows = np.zeros(batch.num_rows, np.int64), [None] * batch.num_rows, [None] * batch.num_rows
            if len(filled):
                made = signatures(hashes, np.append(offsets[filled], offsets[-1]))
                for row, text in enumerate(filled):
                    shingles = np.unique(hashes[offsets[text] : offsets[text + 1]])
                    sizes[text] = len(shingles)
                    digests[text] = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                    rows[text] = made[row].tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(digests, pa.binary()), pa.array(rows, pa.binary())],
                ["doc_id", "n_shingles", "digest", "signature"])

    return run


def _survivors(similarity: Similarity):
    """Function of (signatures, text, others) giving those of the others whose similarity to
    the text may reach the bound."""
    stops = [*range(BATCH, similarity.hashes, BATCH), similarity.hashes]
    looks = [(start, stop, similarity.fewest_matches(stop)) for start, stop in zip([0, *stops], stops)]

    def run(signatures, text, others):
        equal = np.zeros(len(others), dtype=np.int64)
        for start, stop, fewest in looks:
            equal += (signatures[others, start:stop] == signatures[text, start:stop]).sum(axis=1)
            others, equal = others[equal >= fewest], equal[equal >= fewest]
        return others

    return run


def _signatures(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), -1)


def _alike(similarity: Similarity):
    """Function of (doc_id, hub, their signatures) batches telling which pairs may be similar."""
    survivors = _survivors(similarity)

    def run(batches):
        for batch in batches:
            count = batch.num_rows
            both = np.concatenate([_signatures(batch.column("signature")), _signatures(batch.column("hub_signature"))])
            alike = [len(survivors(both, row, np.array([count + row]))) > 0 for row in range(count)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("hub"), pa.array(alike, pa.bool_())], ["doc_id", "hub", "alike"])

    return run


def _linked(similarity: Similarity, exact: bool):
    """Function of (key, texts of a pair of blocks) giving links that connect the similar texts.
    Texts with the same leader are connected already. Without ``exact``, signatures decide."""
    survivors = _survivors(similarity)

    def overlaps(table):
        """Function of (text, others) giving those of the others that reach the bound."""
        hashes, offsets = shingle_hashes(word_hashes(pa.concat_arrays(table["text"].chunks)), similarity.width)
        sets = [np.unique(hashes[a:b]) for a, b in zip(offsets, offsets[1:])]
        sizes = np.array([len(s) for s in sets])
        distinct, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        numbers = np.split(numbers, np.cumsum(sizes)[:-1])
        marked = np.zeros(len(distinct), dtype=np.int64)

        def run(text, others):
            marked[numbers[text]] = 1
            starts = np.cumsum(sizes[others]) - sizes[others]
            shared = np.add.reduceat(marked[np.concatenate([numbers[o] for o in others])], starts)
            marked[numbers[text]] = 0
            return others[100 * shared >= similarity.percent * (sizes[text] + sizes[others] - shared)]

        return run

    def run(key, table):
        table = table.sort_by("doc_id").combine_chunks()
        ids, blocks = table["doc_id"].to_numpy(), table["block"].to_numpy()
        within = key[1].as_py() == key[2].as_py()
        signatures = _signatures(table["signature"])
        reaching = overlaps(table) if exact else None
        _, first, leaders = np.unique(table["leader"].to_numpy(), return_index=True, return_inverse=True)
        group = first[leaders]
        for text in range(len(ids) - 1):
            others = np.arange(text + 1, len(ids))
            others = others[(group[others] != group[text]) & (within | (blocks[others] != blocks[text]))]
            others = survivors(signatures, text, others)
            if exact and len(others):
                others = reaching(text, others)
            for other in others:
                pair = group[text], group[other]
                group[group == max(pair)] = min(pair)
        linked = first[group[first] != first]
        return pa.table({"a": ids[linked], "b": ids[group[linked]]})

    return run


def _blocks(chosen: Column) -> Column:
    """Number of blocks that the chosen texts of a group need."""
    return F.ceil(F.greatest(F.count_if(chosen) / BLOCK_TEXTS,
                             F.sum(F.when(chosen, F.col("n_shingles")).otherwise(0)) / BLOCK_SHINGLES)).cast("int")


def _block_pairs(texts: DataFrame, key: str, hub: str) -> DataFrame:
    """Each text once per pair of blocks that it is compared in, with ``block``, ``low`` and
    ``high``. Texts led by the hub form blocks of their own, which only meet those of other
    texts; a group without other texts has no pairs."""
    led = F.col("leader") == F.col(hub)
    counts = texts.groupBy(key).agg(_blocks(~led).alias("open"), _blocks(led).alias("led")).where("open > 0")
    spread = F.xxhash64("doc_id")
    met = F.when(led, F.col("open")).otherwise(F.col("open") + F.col("led"))
    return (texts.join(counts, key)
            .withColumn("block", F.when(led, F.col("open") + F.pmod(spread, "led")).otherwise(F.pmod(spread, "open")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))


def _cells(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """(doc_id, cell) of the distinct texts that may be similar to another one. ``cell`` is the
    smallest doc_id of the cell."""
    width = 2 * similarity.band_rows
    bands = F.transform(F.sequence(F.lit(0), F.lit(similarity.bands - 1)),
                        lambda band: F.xxhash64(band, F.substring("signature", band * width + 1, F.lit(width))))
    rows = texts.select("doc_id", F.explode(bands).alias("band"))
    hubs = rows.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("members")).where("members > 1")
    members = rows.join(hubs, "band").checkpoint()

    signatures = texts.select("doc_id", "signature")
    judged = (members.where("doc_id != hub").select("doc_id", "hub").distinct().join(signatures, "doc_id")
              .join(signatures.toDF("hub", "hub_signature"), "hub")
              .mapInArrow(_alike(similarity), "doc_id long, hub long, alike boolean")).checkpoint()
    # With two members, the comparison with the hub was the only one.
    open_members = members.where("members > 2").join(judged.where("NOT alike"), ["doc_id", "hub"])
    searched = (members.join(open_members.select("band").distinct(), "band", "left_semi")
                .join(judged.where("alike").select("doc_id", "hub", "alike"), ["doc_id", "hub"], "left")
                .withColumn("leader", F.when(F.col("alike"), F.col("hub")).otherwise(F.col("doc_id")))
                .withColumn("n_shingles", F.lit(0)))
    found = (_block_pairs(searched, "band", "hub").join(signatures, "doc_id")
             .select("doc_id", "leader", "signature", "block", "band", "low", "high")
             .groupBy("band", "low", "high").applyInArrow(_linked(similarity, exact=False), "a long, b long"))
    near = connected_components(judged.where("alike").select("doc_id", "hub").union(found))
    return near.toDF("doc_id", "cell").union(near.select("root", "root").distinct())


def _links(cells: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Links that connect the similar texts of each cell; ``cells`` has doc_id, cell, n_shingles
    and signature."""
    def compared(rows):
        return (rows.join(texts, "doc_id").select("doc_id", "leader", "signature", "text", "block", "cell", "low", "high")
                .groupBy("cell", "low", "high").applyInArrow(_linked(similarity, exact=True), "a long, b long"))

    # First each block by itself, together with the smallest text of the cell.
    counts = cells.groupBy("cell").agg(_blocks(F.lit(True)).alias("blocks"))
    own = F.array(F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    blocks = (cells.join(counts, "cell").withColumn("leader", F.col("doc_id"))
              .withColumn("block", F.explode(F.when(F.col("doc_id") == F.col("cell"), every).otherwise(own)))
              .withColumn("low", F.col("block")).withColumn("high", F.col("block")))
    first = compared(blocks).checkpoint()
    # Then, in cells of several blocks, the texts not connected to it with all others.
    rest = (cells.join(counts.where("blocks > 1"), "cell").join(first.toDF("doc_id", "leader"), "doc_id", "left")
            .withColumn("leader", F.coalesce("leader", "doc_id")))
    # Mostly they are few; as their size is known, Spark then reads the texts without a shuffle.
    pairs = _block_pairs(rest, "cell", "cell").select("doc_id", "leader", "signature", "block", "cell", "low", "high")
    return first.union(compared(stored(pairs)))


def near_duplicate_groups(documents: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id that the document reaches over links, itself
    included; ``kept`` marks the document that has this id. A text shorter than a shingle is
    one shingle. Null, empty and blank texts have no shingles and link with nothing. A row
    without doc_id gets no component and is kept. Only ``doc_id`` and ``text`` are read.
    """
    checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = texts.mapInArrow(
        _sketches(similarity), "doc_id long, n_shingles long, digest binary, signature binary").checkpoint()
    distinct = (sketches.where(F.col("doc_id").isNotNull() & F.col("digest").isNotNull()).groupBy("digest")
                .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                     F.first("signature").alias("signature"))).checkpoint()

    cells = _cells(distinct, similarity).join(distinct.drop("digest"), "doc_id")
    links = _links(cells, texts, similarity)
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    found = (distinct.join(groups, "doc_id", "left")
             .select("digest", F.coalesce("root", "doc_id").alias("component_id")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (sketches.select("doc_id", "n_shingles", "digest").join(found, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(documents: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """The documents without those that ``near_duplicate_groups`` does not keep; all columns."""
    dropped = near_duplicate_groups(documents, similarity).where(~F.col("kept")).select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
