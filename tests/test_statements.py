"""Tests that each query with a reference SQL statement returns the same result as that statement."""

import pytest

from tests.compare import assert_matches_reference_sql
from tickloom.queries import get_all_queries, sql


@pytest.mark.parametrize("name", sql.list_sql_queries())
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_reference_sql(
        get_all_queries()[name](spark, data_dir), name, data_dir
    )
