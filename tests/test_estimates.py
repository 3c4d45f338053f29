"""Tests that sketches and samples stay within their error bounds relative to exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, floor

from clickflow.plans.logs.sample import customer_log_sample, sample_customers
from clickflow.plans.products.audiences import product_reach_approx
from clickflow.plans.traffic.heavy_hitters import (
    NUM_COUNTERS,
    ID_SUMMARY,
    read_heavy_hitters,
    heavy_hitters_approx_stream,
    start_heavy_hitters,
)
from clickflow.plans.traffic.lateness import arrival_delay_quantiles_approx
from clickflow.plans.traffic.live_totals import hourly_visitors_approx_stream
from clickflow.sources.archive import SERVER_LOGS
from clickflow.streaming.replay import replay_deliveries
from tests.building import make_log_row, write_archive
from tests.comparing import sorted_rows, fetch_sql_rows


def is_within_tolerance(estimate, exact):
    return estimate >= 1 and abs(estimate - exact) <= max(0.05 * exact, 2)


def check_hourly_visitors(spark, data_dir):
    expected = fetch_sql_rows(
        """SELECT date_trunc('hour', event_time), count(*), count(DISTINCT customer_id)
           FROM {{customer_events}} GROUP BY ALL""",
        data_dir,
    )
    actual = sorted_rows(hourly_visitors_approx_stream(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        is_within_tolerance(approx[2], exact[2])
        for approx, exact in zip(actual, expected)
    )


def check_product_reach(spark, data_dir):
    expected = fetch_sql_rows(
        """WITH views AS (SELECT viewed, event_time::DATE AS day, customer_id
                          FROM {{customer_events}} WHERE viewed IS NOT NULL)
           SELECT viewed, day, count(*), count(DISTINCT customer_id),
                  (SELECT count(DISTINCT customer_id) FROM views week
                   WHERE week.viewed = views.viewed AND views.day - week.day BETWEEN 0 AND 6)
           FROM views GROUP BY viewed, day""",
        data_dir,
    )
    actual = sorted_rows(product_reach_approx(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for approx, exact in zip(actual, expected):
        assert is_within_tolerance(approx[3], exact[3]) and is_within_tolerance(
            approx[4], exact[4]
        )


def check_delay_quantiles(spark, data_dir):
    expected = fetch_sql_rows(
        """SELECT date_trunc('hour', arrived_at),
                  list_sort(list((epoch_us(arrived_at) - epoch_us(event_time)) / 1e6))
           FROM {{timed_events}} GROUP BY ALL""",
        data_dir,
    )
    actual = sorted_rows(arrival_delay_quantiles_approx(spark, data_dir))
    for (hour, count, *quantiles, max_delay), (expected_hour, delays) in zip(
        actual, expected, strict=True
    ):
        assert (hour, count, max_delay) == (expected_hour, len(delays), delays[-1])
        assert quantiles == sorted(quantiles)
        for probability, delay in zip((0.5, 0.95, 0.99), quantiles):
            assert delay in delays
            assert bisect_left(delays, delay) <= (probability + 0.005) * count + 1
            assert bisect_right(delays, delay) >= (probability - 0.005) * count - 1


def check_heavy_hitters(spark, data_dir):
    assert_heavy_hitters(heavy_hitters_approx_stream(spark, data_dir), data_dir)


def assert_heavy_hitters(result_df, data_dir):
    expected = fetch_sql_rows(
        """SELECT kind, id, count(*), sum(count(*)) OVER (PARTITION BY kind)::BIGINT
           FROM (SELECT unnest(['customer', 'product']) AS kind, unnest([customer_id, viewed]) AS id
                 FROM {{parsed_logs}})
           WHERE id IS NOT NULL GROUP BY kind, id""",
        data_dir,
    )
    estimates_by_key = {row[:2]: row[2:] for row in sorted_rows(result_df)}
    for kind, entity_id, count, total in expected:
        if (kind, entity_id) not in estimates_by_key:
            assert count < 0.005 * total
            continue
        estimate, reported_total = estimates_by_key.pop((kind, entity_id))
        assert count >= 0.004 * total and reported_total == total
        assert abs(estimate - count) <= 0.001 * total
    assert not estimates_by_key


def check_customer_sample(spark, data_dir):
    rows = fetch_sql_rows(
        """SELECT file_id, line_no, customer_id, time_text, event_source
           FROM server_logs WHERE customer_id IS NOT NULL""",
        data_dir,
    )
    sample = sorted_rows(customer_log_sample(spark, data_dir))
    sampled_ids = {row[2] for row in sample}
    customer_ids = sorted({row[2] for row in rows})
    assert sample == [row for row in rows if row[2] in sampled_ids]
    midpoint = len(customer_ids) // 2
    for ids in (customer_ids, customer_ids[:midpoint], customer_ids[midpoint:]):
        assert abs(len(sampled_ids & set(ids)) - len(ids) / 10) <= 1 + 1.2 * math.sqrt(
            len(ids)
        )


@pytest.mark.parametrize("archive", ["medium", "odd", "empty"])
@pytest.mark.parametrize(
    "check",
    [
        check_hourly_visitors,
        check_product_reach,
        check_delay_quantiles,
        check_heavy_hitters,
        check_customer_sample,
    ],
)
def test_estimates_are_within_error_bounds(check, archive, in_parallel, archives):
    in_parallel(lambda spark, check, archive: check(spark, archives[archive]))


def test_heavy_hitters_when_cardinality_far_exceeds_counters(spark, tmp_path):
    def make_customer_id(index):
        if index % 199 == 0:
            return "steady"
        return "latecomer" if index > 11900 else f"c{index // 2}"

    data_dir = write_archive(
        tmp_path,
        server_logs=[make_log_row(make_customer_id(n), 0) for n in range(12000)],
    )
    logs_df = SERVER_LOGS.read(spark, data_dir)
    output = replay_deliveries(
        start_heavy_hitters, logs_df, floor(col("line_no") / 4001)
    )
    assert_heavy_hitters(read_heavy_hitters(output), data_dir)
    assert ID_SUMMARY.read(output).count() <= NUM_COUNTERS


def test_smaller_sample_is_subset_of_larger_sample(spark):
    logs_df = spark.range(2000).select(col("id").cast("string").alias("customer_id"))
    small, large = (
        set(sorted_rows(sample_customers(logs_df, fraction))) for fraction in (0.1, 0.3)
    )
    assert small < large
