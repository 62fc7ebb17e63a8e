"""Every job against its DuckDB statement, on the sf0.01 tables and on the odd tables
(nulls, repeated rows and repeated keys)."""

import pytest

from caskflow import jobs
from caskflow.operators.sql import reference_sql, reference_sql_all
from caskflow.testing import duckdb_connection, rows_equal

JOBS = sorted(reference_sql_all())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duckdb_connection(path)


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, dataset, job):
    path, con = dataset
    expected = con.execute(reference_sql(job)).fetchall()
    columns = [c[0] for c in con.description]
    df = getattr(jobs, job)(spark, path)
    assert df.columns == columns
    ok, msg = rows_equal([tuple(r) for r in df.collect()], expected)
    assert ok, msg
