"""Vendor numbers linked by a shared name: one supplier booked under several numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.functions.components import connected_components, hub_links
from caskflow.operators.names import vendor_name_rows
from caskflow.sources.landing import Sources

V, N = "VendorNumber", "VendorName"


def vendor_entity_groups(src: Sources) -> DataFrame:
    """Connected groups of vendor numbers that share a name, directly or through others.

    Works on the distinct (vendor, name) pairs, which are bounded by the spellings in use,
    not by lines. Chains of any length end up in one group.
    """
    named = vendor_name_rows(src).select(V, N).distinct().checkpoint()
    roots = connected_components(hub_links(named, N, V)).withColumnRenamed("node", V)
    groups = (named.select(V).distinct().join(roots, V, "left")
              .select(V, F.coalesce("root", V).alias("GroupId")))
    sizes = groups.groupBy("GroupId").agg(F.count(F.lit(1)).cast("bigint").alias("GroupSize"))
    return groups.join(sizes, "GroupId").select(V, "GroupId", "GroupSize")
