"""Each query with reference SQL returns the rows DuckDB computes from the
same tables, at sf0.01 and on the odd tables (nulls, repeats, bad values)."""

from __future__ import annotations

import pytest

from accesslens.plans import queries as q
from accesslens.plans.oracles import oracle_statements
from tests.compare import assert_same_rows, duck

NAMES = sorted(oracle_statements())


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_sf001(spark, sf001, name):
    df = getattr(q, name)(spark, sf001)
    assert_same_rows(df, duck(sf001), oracle_statements()[name])


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd(spark, odd_dir, name):
    df = getattr(q, name)(spark, odd_dir)
    assert_same_rows(df, duck(odd_dir), oracle_statements()[name])
