"""Test that every query with a SQL equivalent returns the same results as that SQL."""

import pytest

from clickflow import catalog
from clickflow.operators.skew import HOT_KEY_ROWS_SETTING
from clickflow.plans.sql_equivalents import get_equivalent_sql
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = [
    query for query in catalog.queries().values() if get_equivalent_sql(query)
]

# Force the large-table code paths, in a time zone whose day and hour boundaries differ from UTC.
LARGE_SCALE_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_typical_input(query, in_parallel, small_archive):
    in_parallel(lambda spark, query: assert_matches_sql(spark, query, small_archive))


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_and_hot_keys(query, in_parallel, odd_archive):
    def check(spark, query):
        for key, value in LARGE_SCALE_SETTINGS.items():
            spark.conf.set(key, value)
        assert assert_matches_sql(spark, query, odd_archive) > 0

    in_parallel(check)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_input(query, in_parallel, empty_archive):
    in_parallel(lambda spark, query: assert_matches_sql(spark, query, empty_archive))
