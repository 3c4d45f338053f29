"""Tests that compare reports on small inputs with hand-calculated results."""

import pytest

from clickflow.plans.carts.abandonment import abandoned_cart_alerts_stream
from clickflow.plans.carts.reminders import cart_alert_tradeoff, cart_price_drops
from clickflow.plans.products.prices import purchase_price_audit
from clickflow.plans.sessions.reports import session_gap_tradeoff
from tests.building import at, make_log_row, write_archive
from tests.comparing import sorted_rows


@pytest.fixture
def result_of(spark, tmp_path):
    return lambda query, rows: sorted_rows(
        query(spark, write_archive(tmp_path, server_logs=rows))
    )


def test_alert_is_counted_only_after_wait_period_elapses(result_of):
    rows = [
        make_log_row(customer, second, add="tea")
        for customer, second in (("a", 0), ("b", 0), ("c", 1700))
    ]
    rows += [make_log_row("a", 100, buy=["tea"]), make_log_row("d", 2000, view="jam")]
    alert_counts = [row[:3] for row in result_of(cart_alert_tradeoff, rows)]
    assert alert_counts == [
        (60, 3, 1),
        (300, 1, 0),
        (1800, 1, 0),
        (3600, 0, 0),
        (86400, 0, 0),
    ]


def test_tradeoff_alert_count_matches_streaming_job(spark, small_archive):
    half_hour_row = (
        cart_alert_tradeoff(spark, small_archive).where("wait_seconds = 1800").first()
    )
    assert (
        half_hour_row.alerts
        == abandoned_cart_alerts_stream(spark, small_archive).count()
    )


def test_longer_timeout_merges_sessions_except_across_logout(result_of):
    rows = [
        make_log_row("a", 0),
        make_log_row("a", 5),
        make_log_row("a", 105, source="LoggedOut"),
    ]
    rows += [make_log_row("a", 106)]
    metrics_by_gap = {row[0]: row[1:] for row in result_of(session_gap_tradeoff, rows)}
    assert metrics_by_gap[5] == pytest.approx((3, 2, 4 / 3, 5 / 3))
    assert metrics_by_gap[300] == pytest.approx((2, 1, 2, 105 / 2))


def test_price_drops_only_include_unpurchased_items_added_at_higher_price(result_of):
    cart_adds = [("a", 5.0), ("a", 4.0), ("a", 3.0), ("b", 5.0), ("c", 2.0)]
    rows = [
        make_log_row(customer, second, add="tea", price=price)
        for second, (customer, price) in enumerate(cart_adds)
    ]
    rows += [
        make_log_row("b", 10, buy=["tea"]),
        make_log_row("d", 20, view="tea", price=3.0),
    ]
    assert result_of(cart_price_drops, rows) == [("a", "tea", 3.0, 5.0, 2, at(1))]


def test_price_audit_uses_last_price_displayed_before_purchase(result_of):
    rows = [make_log_row("a", second, buy=["tea"], price=2.0) for second in (0, 20, 40)]
    rows += [
        make_log_row("b", 10, view="tea", price=2.0),
        make_log_row("b", 30, view="tea", price=3.0),
    ]
    assert result_of(purchase_price_audit, rows) == [
        (1, 3, 1, "a", "tea", at(40), 2, at(30), 3)
    ]
