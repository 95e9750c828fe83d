"""Every job with reference SQL returns exactly what that SQL returns.

The SQL runs on DuckDB over the same Parquet tables, registered as views
under their names; both results are compared as multisets of rows.
"""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from tests.rows import normalise, spark_rows
from threadcluster import streaming
from threadcluster.plans import changes, clustering, lines, points, postings
from threadcluster.plans.sql import names, reference_sql

JOB_MODULES = (postings, points, lines, changes, clustering, streaming)


def job(name: str):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in Path(data_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{table}')")
    return normalise(con.execute(sql).fetchall())


def test_every_reference_query_has_a_job():
    for name in names():
        assert callable(job(name))


@pytest.mark.parametrize("name", names())
def test_job_matches_reference_sql(spark, medium_dir, name):
    got = job(name)(spark, medium_dir)
    want = duckdb_rows(medium_dir, reference_sql(name))
    assert len(got.columns) == len(set(got.columns))
    rows = spark_rows(got)
    assert len(rows) == len(want)
    assert rows == want


@pytest.mark.parametrize("name", names())
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    """The same on a small copy of the tables with nulls, repeated rows and keys."""
    odd = data_root / "odd"
    if not odd.exists():
        pytest.skip("no odd-row tables in the data folder")
    assert spark_rows(job(name)(spark, str(odd))) == duckdb_rows(str(odd), reference_sql(name))
