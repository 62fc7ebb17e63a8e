"""Physical plan checks over every job that reads the extracts: no Python evaluation,
no join that pairs every row with every other (cartesian or nested-loop), no sort-based
(string-buffer) aggregation straight over scanned fact rows, and no whole-table window over
fact rows that were not reduced first. Scalar subqueries are checked like the main plan."""

import inspect

import pytest

from caskflow import jobs

WRITING = {"land_raw_sources", "full_rebuild", "analysis_suite", "source_samples",
           "vendor_entity_groups"}
JOB_NAMES = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                   if f.__module__ == "caskflow.jobs" and not n.startswith("_")
                   and n not in WRITING and n != "run_folder")
PYTHON_NODES = ("EvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapCoGroups",
                "MapInArrow", "PythonUDF")
PAIRING_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
# The tables that grow without bound with the data; the catalogue and stock snapshots do not.
FACT_TABLES = ("store_sales", "purchase_lines", "vendor_invoices")
REDUCERS = ("HashAggregate", "SortAggregate", "ObjectHashAggregate", "TakeOrderedAndProject",
            "CollectLimit", "GlobalLimit", "Expand")


def _children(node):
    seq = node.children()
    return [seq.apply(i) for i in range(seq.size())]


def _physical(df):
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.inputPlan()
    return plan


def _reaches_scan_unreduced(node, stop_at_exchange: bool) -> bool:
    name = node.nodeName()
    if "Scan" in name and not _children(node):
        return any(t in node.toString() for t in FACT_TABLES)
    if stop_at_exchange and "Exchange" in name:
        return False
    if any(r in name for r in REDUCERS):
        return False
    return any(_reaches_scan_unreduced(c, stop_at_exchange) for c in _children(node))


def _walk(node):
    yield node
    for c in _children(node):
        yield from _walk(c)
    subs = node.subqueries()
    for i in range(subs.size()):
        yield from _walk(subs.apply(i))


@pytest.mark.parametrize("job", JOB_NAMES)
def test_plan_shape(spark, data_root, job):
    plan = _physical(getattr(jobs, job)(spark, f"{data_root}/sf0.001"))
    for node in _walk(plan):
        name = node.nodeName()
        assert not any(p in name for p in PYTHON_NODES), f"{job}: Python node {name}"
        assert name not in PAIRING_JOINS, f"{job}: {name} join"
        if name == "SortAggregate":
            kids = _children(node)
            assert not any(_reaches_scan_unreduced(k, stop_at_exchange=True) for k in kids), \
                f"{job}: sort aggregate over scanned rows"
        if name == "Window" and node.partitionSpec().isEmpty():
            kids = _children(node)
            assert not any(_reaches_scan_unreduced(k, stop_at_exchange=False) for k in kids), \
                f"{job}: whole-table window over unreduced rows"
