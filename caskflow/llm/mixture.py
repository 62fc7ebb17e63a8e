"""Mix sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots, each filled with one block of words of one source.

* A source's target share follows its weight. No source is used more than ``MOST_PASSES``
  times over; what a small source cannot give is shared by the others, again by weight.
* Slot i gets the van der Corput point of i, which is mapped through the cumulative shares
  to a source. Every stretch of slots therefore has each source in nearly its share.
* A source's documents are put in a shuffled, repeatable order and cut into blocks of
  ``BLOCK_WORDS`` words. The source's r-th slot takes its r-th block, and starts over when
  the blocks run out. The last slot is cut so that a source gives exactly its target.

Places in a source are running totals taken in two steps, within shuffle buckets and over
them, so a source with any share of the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskflow.session import checkpoint_dir

BLOCK_WORDS = 1024
MOST_PASSES = 3
#: Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (1, 2, 3)
#: Parts of a source that are ordered independently of each other.
BUCKETS = 4096
#: Consecutive slots that are ranked together.
SLOT_RUN = 65_536
#: Binary digits of a slot's point.
DIGITS = 52


def count_words(text: Column) -> Column:
    """Number of runs without blank, tab, line feed, vertical tab, form feed and return."""
    words = F.size(F.split(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")), "[\\x20\\x09-\\x0D]+")) - 2
    return F.greatest(words, F.lit(0)).cast("bigint")


def _running_total(rows: DataFrame, key: str, bucket: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add the total of ``value`` over earlier rows of the same key, ordered by (bucket, order)."""
    earlier = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    buckets = (rows.groupBy(key, bucket).agg(F.sum(value).alias("_sum"))
               .select(key, bucket, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    inside = Window.partitionBy(key, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(buckets, [key, bucket]).withColumn(name, F.col(name) + F.col("_before")).drop("_before"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size, number, target) for each source of ``sizes`` (source, size).

    Sources are numbered by code point, null last. Targets add up to all sizes. They are
    proportional to the weights except where ``MOST_PASSES`` times the source's size is less;
    sorting sources by that limit per weight shows which ones reach it.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = sources.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    limited = numbered.withColumns({"weight": weight, "limit": (MOST_PASSES * F.col("source_size")).cast("double")})
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    reached = limited.withColumn("level", level).withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    shared = F.max(F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy())
    return reached.select("source", "source_size", "number", F.when(
        F.col("full"), F.col("limit")).otherwise(shared * F.col("weight")).alias("target"))


def _slots(sources: DataFrame) -> DataFrame:
    """(number, rank, slot) for the slots that ``sources`` (number, slots) need: the schedule's
    first ones of each source. The schedule misses a share by a few slots at most; those are
    added at its end."""
    bounds = sources.agg(F.sum("slots").alias("slots"), F.sort_array(F.collect_list(F.struct("number", "slots"))).alias("all")).first()
    total, ends = bounds.slots or 0, []
    for source in bounds["all"]:
        ends.append((ends[-1] if ends else 0) + source.slots)
    point = F.conv(F.reverse(F.lpad(F.bin("slot"), DIGITS, "0")), 2, 10).cast("double") / 2.0**DIGITS
    cuts = F.lit([end / total for end in ends[:-1]] if total else []).cast("array<double>")
    place = F.size(F.filter(cuts, lambda cut: cut <= F.col("point")))
    numbers = F.lit([source.number for source in bounds["all"]] or [0]).cast("array<int>")
    drawn = (sources.sparkSession.range(total).withColumnRenamed("id", "slot").withColumn("point", point)
             .select(F.get(numbers, place).alias("number"), "slot", (F.col("slot") / SLOT_RUN).cast("bigint").alias("run"),
                     F.lit(1).alias("one")))
    ranked = _running_total(drawn, "number", "run", ["slot"], "one", "rank").select("number", "rank", "slot")
    drawn_slots = drawn.groupBy("number").agg(F.count("slot").alias("drawn"))
    short = (sources.join(drawn_slots, "number", "left").withColumn("drawn", F.coalesce("drawn", F.lit(0)))
             .where(F.col("slots") > F.col("drawn"))
             .select("number", F.explode(F.sequence(F.col("drawn"), F.col("slots") - 1)).alias("rank"))
             .select("number", "rank", F.lit(total).alias("slot")))
    return (ranked.join(sources, "number").where(F.col("rank") < F.col("slots"))
            .select("number", "rank", "slot").union(short))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> tuple[DataFrame, DataFrame]:
    """The measured documents and the mix.

    The first table has a row per document: doc_id, size (words), source, source_size and
    target. The second has a row for each piece of a document in the mix: doc_id, slot, and
    the piece's first word and word after the last. Pieces of a slot follow each other by
    ``place``. Null texts have no words and are never taken. A null source is a source.
    A row without doc_id has size 0. Rows that repeat a doc_id share the pieces of all of
    them. Only doc_id, source and text are read.
    """
    checkpoint_dir(documents.sparkSession)
    words = F.when(F.col("doc_id").isNull(), 0).otherwise(count_words(F.col("text")))
    sizes = documents.select("doc_id", "source", words.alias("size")).checkpoint()
    targets = source_targets(sizes, weights).checkpoint()
    measured = (sizes.withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
                .join(targets.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"),
                                     "source_size", "number", "target"), "_source").drop("_source"))

    whole = F.round("target").cast("bigint")
    passes, rest = F.floor(whole / F.col("source_size")), F.pmod(whole, F.col("source_size"))
    sources = targets.where("source_size > 0").select(
        "number", passes.alias("passes"), rest.alias("rest"),
        F.ceil(F.col("source_size") / BLOCK_WORDS).alias("blocks")).withColumn(
        "slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / BLOCK_WORDS))
    order = F.xxhash64(F.lit("mix"), "doc_id")
    placed = _running_total(
        measured.where("size > 0").select("doc_id", "size", "number", order.alias("order"),
                                          F.pmod(order, F.lit(BUCKETS)).alias("bucket")),
        "number", "bucket", ["order", "doc_id", "size"], "size", "start")
    first, last = F.floor(F.col("start") / BLOCK_WORDS), F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS)
    pieces = placed.select("doc_id", "size", "number", "start", F.explode(F.sequence(first, last)).alias("block"))
    slots = (_slots(sources.select("number", "slots")).join(sources, "number")
             .select("number", "slot", F.pmod("rank", F.col("blocks")).alias("block"),
                     F.when(F.floor(F.col("rank") / F.col("blocks")) == F.col("passes"), F.col("rest")).alias("stop")))
    low = F.greatest(F.col("block") * BLOCK_WORDS, F.col("start"))
    high = F.least((F.col("block") + 1) * BLOCK_WORDS, F.col("start") + F.col("size"), F.col("stop"))
    mix = (pieces.join(slots, ["number", "block"]).where(high > low)
           .select("doc_id", "slot", low.alias("place"), (low - F.col("start")).alias("first_word"),
                   (high - F.col("start")).alias("end_word")))
    return measured.select("doc_id", "size", "source", "source_size", "target"), mix


def mixture_report(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of
    it, repeats counted."""
    measured, mix = mix_sources(documents, weights)
    taken = mix.groupBy("doc_id").agg(F.sum(F.col("end_word") - F.col("first_word")).alias("taken"))
    return measured.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mix itself: one row per piece, with the columns of its document, of which ``text`` is
    cut to the words of the piece, and ``slot`` and ``place``, which give the order of the mix.
    The blanks after a word stay with it. Rows that repeat a doc_id each give its pieces.
    """
    _, mix = mix_sources(documents, weights)
    pieces = mix.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("slot", "place", "first_word", "end_word"))).alias("_pieces"))
    words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.transform(F.array(words), lambda all_words: F.transform("_pieces", lambda piece: F.struct(  # finds the words once
        F.array_join(F.slice(all_words, (piece.first_word + 1).cast("int"), (piece.end_word - piece.first_word).cast("int")), "").alias("text"),
        piece.slot.alias("slot"), piece.place.alias("place"))))
    columns = [name for name in documents.columns if name not in ("slot", "place")]
    return (documents.select(columns).join(pieces, "doc_id").withColumn("_piece", F.explode(F.get(cut, F.lit(0))))
            .select(*[F.col("_piece.text") if name == "text" else F.col(f"`{name}`") for name in columns], "_piece.slot", "_piece.place"))
