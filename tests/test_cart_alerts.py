"""Tests that non-cart events advance the cart alert watermark without further processing."""

import pytest

from clickflow.functions.times import DAY
from clickflow.plans.carts.abandonment import (
    CART_ALERTS,
    abandoned_cart_alerts_stream,
    start_cart_alerts,
)
from tests.building import at, make_log_line, make_log_row, write_archive
from tests.comparing import assert_matches_sql
from tests.measuring import task_costs

TEA = {"ProductId": "tea", "Price": 2}
ALERT = ("ann", "tea", 2.0, at(1800))


def ingest_and_get_alerts(inbox, filename, lines):
    inbox.drop(filename, lines)
    inbox.drain(start_cart_alerts, delay_seconds=0)
    return [row[2:] for row in inbox.rows(CART_ALERTS)]


def test_views_are_read_once(spark, inbox):
    # Cache reads are counted per batch, so use one row per batch to get a row count.
    spark.conf.set("spark.sql.inMemoryColumnarStorage.batchSize", "1")
    views = [make_log_line("bo", second, ProductView=TEA) for second in range(2000)]
    with task_costs(spark) as metrics:
        alerts = ingest_and_get_alerts(
            inbox, "log.json", [make_log_line("ann", 0, AddToCart=TEA), *views]
        )
    assert alerts == [ALERT]
    assert metrics["recordsRead"] < 1.5 * len(views)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_batch_without_cart_events_advances_watermark(spark, inbox, adaptive):
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert (
        ingest_and_get_alerts(
            inbox, "add.json", [make_log_line("ann", 0, AddToCart=TEA)]
        )
        == []
    )
    assert ingest_and_get_alerts(inbox, "empty.json", []) == []
    assert (
        ingest_and_get_alerts(
            inbox, "nobody.json", [make_log_line(None, DAY, ProductView=TEA)]
        )
        == []
    )
    assert ingest_and_get_alerts(
        inbox, "view.json", [make_log_line("bo", 1801, ProductView=TEA)]
    ) == [ALERT]


def test_nulls_leave_cart_unchanged_and_duplicate_add_alerts_again(spark, tmp_path):
    rows = [
        *[make_log_row("ann", 0, add="tea", price=None)] * 2,
        make_log_row("ann", 0, add="jam", buy=["jam", None, "jam"]),
        make_log_row("ann", 1, buy=[None]),
        make_log_row("ann", 1, buy=[]),
        make_log_row(None, 1, add="tea", buy=["tea"]),
        {**make_log_row("ann", 1, buy=["tea"]), "time_text": None},
        make_log_row("bo", 1, add="tea"),
        {**make_log_row("", 1801), "event_type": None},
    ]
    data_dir = write_archive(tmp_path, server_logs=rows)
    assert assert_matches_sql(spark, abandoned_cart_alerts_stream, data_dir) == 2
