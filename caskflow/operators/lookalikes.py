"""Vendor numbers whose names are equal or nearly equal, found without comparing all names.

A name may differ from a longer one of n characters by up to n / 5 edits, say k. Cut the
shorter name into k + 1 pieces: k edits leave at least one piece whole, and it stands in the
longer name at most k places from its own. So only names that share such a piece are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

V, N = "VendorNumber", "VendorName"
#: Edits allowed for each so many characters of the longer name.
CHARACTERS_PER_EDIT = 5


def _pieces(names: DataFrame) -> DataFrame:
    """Start and length of each piece of a name of ``size`` characters for ``edits`` edits: the
    first ones are a character shorter if the pieces can't be equal."""
    count = F.col("edits") + 1
    short, longer = F.expr("size div (edits + 1)"), F.col("size") % count
    return (names.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("edits"))))
            .withColumn("extra", F.greatest(F.lit(0), F.col("piece") - (count - longer)))
            .withColumn("start", F.col("piece") * short + F.col("extra") + 1)
            .withColumn("width", short + F.when(F.col("piece") >= count - longer, 1).otherwise(0)))


def similar_names(names: DataFrame) -> DataFrame:
    """(name, other, Distance) for the pairs of different names of one column ``name`` that are
    close enough, each pair once, in no particular order."""
    sized = names.distinct().withColumn("length", F.length("name"))
    edits = (F.col("length") / CHARACTERS_PER_EDIT).cast("int")
    # a shorter name is cut for every number of edits that a longer partner may allow
    most = (F.col("length") / (CHARACTERS_PER_EDIT - 1)).cast("int")
    shorter = _pieces(sized.select("name", F.col("length").alias("size"), F.explode(F.sequence(edits, most)).alias("edits")))
    shorter = shorter.select(F.col("name").alias("other"), "size", "edits", "piece", F.expr("substring(name, start, width)").alias("text"))
    longer = _pieces(sized.withColumn("edits", edits).withColumn(
        "size", F.explode(F.sequence(F.greatest(F.lit(1), F.col("length") - F.col("edits")), F.col("length")))))
    shift = F.explode(F.sequence(F.greatest(F.lit(1), F.col("start") - F.col("edits")),
                                 F.least(F.col("length") - F.col("width") + 1, F.col("start") + F.col("edits"))))
    longer = (longer.where("greatest(1, start - edits) <= length - width + 1").withColumn("at", shift)
              .select("name", "length", "size", "edits", "piece", F.expr("substring(name, at, width)").alias("text")))
    pairs = (longer.join(shorter, ["size", "edits", "piece", "text"])
             .where((F.col("length") > F.col("size")) | (F.col("name") > F.col("other")))
             .select("name", "other", "edits").distinct())
    return pairs.withColumn("Distance", F.levenshtein("name", "other")).where("Distance <= edits").drop("edits")


def vendor_name_lookalikes(counts: DataFrame, canonical: DataFrame) -> DataFrame:
    """Pairs of vendor numbers with alike names: both canonical names and the smallest distance
    of any two of their names.

    ``counts`` has every (VendorNumber, VendorName) seen. Names are compared in lower case;
    blanks, punctuation and accents matter. A shared name has distance 0.
    """
    vendors = counts.select(V, F.lower(N).alias("name")).distinct()
    names = vendors.select("name")
    alike = similar_names(names).union(names.distinct().select("name", "name", F.lit(0)))
    sides = (alike.join(vendors.withColumnRenamed(V, "_one"), "name")
             .join(vendors.select(F.col("name").alias("other"), F.col(V).alias("_two")), "other").where("_one != _two"))
    pairs = (sides.groupBy(F.least("_one", "_two").alias("VendorA"), F.greatest("_one", "_two").alias("VendorB"))
             .agg(F.min("Distance").cast("bigint").alias("Distance")))
    return (pairs.join(canonical.select(F.col(V).alias("VendorA"), F.col(N).alias("NameA")), "VendorA", "left")
            .join(canonical.select(F.col(V).alias("VendorB"), F.col(N).alias("NameB")), "VendorB", "left")
            .select("VendorA", "NameA", "VendorB", "NameB", "Distance"))
