"""Each job with a SQL statement of its result matches that statement in DuckDB."""

from __future__ import annotations

import pytest

from clubhouse import jobs
from tests.compare import assert_same
from tests.conftest import ODD, TINY

SQL = jobs.reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_tiny(spark, duck_tiny, name):
    df = getattr(jobs, name)(spark, TINY)
    assert_same(df, duck_tiny, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_odd(spark, duck_odd, name):
    df = getattr(jobs, name)(spark, ODD)
    assert_same(df, duck_odd, SQL[name])
