"""One-row aggregates used as values, through Spark's scalar subqueries.

A global figure that every row needs, such as the denominator of a share or a base rate, is
written as a scalar subquery. Spark runs the aggregate once, ahead of the query that uses
it, and inlines the value, so no join is planned for it and no row is paired with another.
Catalyst merges the subqueries taken over the same aggregate into one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def scalar(frame: DataFrame, column: str | None = None) -> Column:
    """The value of ``column`` (or of the only column) of the one-row ``frame``."""
    return (frame if column is None else frame.select(column)).scalar()


def side_by_side(*frames: DataFrame) -> DataFrame:
    """The columns of several one-row aggregates, as one row."""
    first, rest = frames[0], frames[1:]
    return first.select("*", *[scalar(f, c).alias(c) for f in rest for c in f.columns])
