"""Tests that compare each named query with its reference SQL."""

import pytest

from skyledger.plans.catalog import named_queries
from skyledger.session import overriding
from tests.support import assert_matches_sql, get_reference_sql

QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in named_queries().items()
    if get_reference_sql(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, data_root, query):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)


@pytest.mark.usefixtures("small_hot_keys")
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_hot_keys_in_non_default_time_zone(
    spark, odd_dir, query
):
    with overriding(spark, {"spark.sql.session.timeZone": "Pacific/Chatham"}):
        assert_matches_sql(query(spark, odd_dir), get_reference_sql(query), odd_dir)


def test_only_queries_with_dedicated_tests_lack_reference_sql():
    without_sql = {
        name for name, query in named_queries().items() if not get_reference_sql(query)
    }
    assert without_sql == {
        "encode_message",
        "approx_measure_quantiles",
        "approx_distinct_keys",
    }
