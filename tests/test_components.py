"""Connected sets: chains of any length, shared keys, loops and missing ends."""

from __future__ import annotations

import random

from caskflow.functions.components import connected_components, hub_links
from caskflow.operators.entities import vendor_entity_groups
from tests.builders import make_sources


def roots(spark, links):
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    return {r.node: r.root for r in found.collect()}


def test_random_graph_matches_a_plain_search(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(7, 7), (None, 3), (4, None)]
    near: dict[int, set[int]] = {}
    for a, b in links:
        if a is not None and b is not None:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected, seen = {}, set()
    for start in sorted(near):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in seen:
                seen.add(node)
                stack += near[node]
                if node != start:
                    expected[node] = start
    assert roots(spark, links) == expected


def test_no_links(spark):
    assert roots(spark, []) == {}


def test_hub_links_give_one_link_per_node(spark):
    rows = spark.createDataFrame([("x", n) for n in (4, 2, 9)] + [("y", 5)], "k string, n long")
    assert sorted(map(tuple, hub_links(rows, "k", "n").collect())) == [(4, 2), (9, 2)]


def test_a_chain_of_vendors_is_one_group(spark):
    lines = [{"VendorNumber": n, "VendorName": f"Name {m}", "Brand": 1} for n in range(1, 201) for m in (n, n + 1)]
    groups = vendor_entity_groups(make_sources(spark, purchase_lines=lines)).collect()
    assert len(groups) == 200
    assert {(r.GroupId, r.GroupSize) for r in groups} == {(1, 200)}
