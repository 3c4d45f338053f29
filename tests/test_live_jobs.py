"""End-to-end tests of streaming jobs on raw file directories, including stops and restarts."""

import time
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, timestamp_seconds

from clickflow import await_all
from clickflow.functions.times import DAY
from clickflow.plans.archiving import (
    load_customer_list,
    start_log_archive,
    start_sales_archive,
)
from clickflow.plans.carts.contents import (
    CART_LINES,
    cart_contents,
    cart_state_stream,
    build_customer_overview,
    start_cart_state,
    start_sessions_and_carts,
)
from clickflow.plans.carts.expiry import (
    EXPIRED_CARTS,
    cart_expiry_stream,
    start_cart_expiry,
)
from clickflow.plans.carts.open_lines import OPEN_CART_LINES, start_open_carts
from clickflow.plans.carts.totals import CART_CHANGELOG, CARTS, start_cart_changelog
from clickflow.plans.customers.profiles import customer_profile
from clickflow.plans.logs import fanout
from clickflow.plans.logs.dedup import UNIQUE_LOGS, start_log_dedup
from clickflow.plans.logs.ingest import CART_ADDS, RAW_EVENTS, start_log_ingest
from clickflow.plans.logs.validation import UNTIMED_LINES
from clickflow.plans.sales.spend import CUSTOMER_SPEND, start_customer_spend
from clickflow.plans.sessions.merge import (
    SESSION_CHANGES,
    SESSIONS,
    start_session_table,
)
from clickflow.plans.sessions.tracker import (
    OPEN_SESSIONS,
    SESSION_UPDATES,
    session_updates_stream,
    start_session_tracker,
)
from clickflow.plans.sessions.wall_clock import (
    LIVE_SESSION_UPDATES,
    session_wall_clock_stream,
    start_wall_clock_sessions,
)
from clickflow.plans.sql_equivalents import get_equivalent_sql
from clickflow.plans.topics.persons import SOURCE_SCHEMA, start_person_decoding
from clickflow.plans.traffic.lateness import (
    DELIVERY_REPORTS,
    LATE_EVENTS,
    start_late_events,
)
from clickflow.plans.traffic.window_counts import CLOSED_WINDOWS, start_window_counts
from clickflow.streaming import replay
from clickflow.streaming.progress import late_rows
from tests.building import at, make_log_line, make_log_row, time_text, write_archive
from tests.comparing import sorted_rows, fetch_sql_rows

SALES_HEADER = "id,customer,item,amount"


def add(customer_id, second, product_id, price=1.0, source="web"):
    return make_log_line(
        customer_id, second, source, AddToCart={"ProductId": product_id, "Price": price}
    )


def purchase(customer_id, second, product_id):
    return make_log_line(
        customer_id,
        second,
        Purchase=[{"ProductId": product_id, "Price": 1, "Quantity": 2}],
    )


def run_until(queries, condition):
    deadline = time.monotonic() + 120
    await_all(queries, until=lambda: condition() or time.monotonic() > deadline)


@pytest.fixture
def customer_list(tmp_path):
    # The customer names are synthetic.
    path = tmp_path / "customers.csv"
    path.write_text('customerId,customerName\n1,Ada\n2,"Bo, Jr."\n2,Bo\n3,')
    return str(path)


def test_ingest_runs_until_stopped_and_resumes_from_checkpoint(inbox):
    inbox.drop("a.json", [make_log_line("ann", 0), "", "broken"])
    queries = start_log_ingest(inbox.run(drain=False))
    queries[0].processAllAvailable()
    assert queries[0].isActive
    queries[0].stop()
    inbox.drop("b.json", [make_log_line("bob", 1)])
    inbox.drain(start_log_ingest)
    assert inbox.rows(RAW_EVENTS) == [
        (None, None, None, None),
        (time_text(0), "ann", "{}", "web"),
        (time_text(1), "bob", "{}", "web"),
    ]


@pytest.mark.parametrize("location", ["output", "checkpoint"])
def test_rejects_mismatched_output_and_checkpoint(inbox, tmp_path, location):
    inbox.drain(start_log_ingest)
    with pytest.raises(ValueError, match=f"another {location}"):
        start_log_ingest(replace(inbox.run(), **{location: str(tmp_path / "new")}))


def test_windows_close_once_and_late_events_are_dropped(inbox):
    inbox.drop(
        "a.json",
        [*(make_log_line("ann", second) for second in (0, 4, 5, 10)), "broken"],
    )
    inbox.drain(start_window_counts)
    assert inbox.rows(CLOSED_WINDOWS) == [(at(0), at(5), 2)]

    inbox.drop(
        "b.json", [make_log_line("ann", second) for second in (4, 9, 19)], arrived=1
    )
    [query] = inbox.drain(start_window_counts)
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3
    assert inbox.rows(CLOSED_WINDOWS) == [(at(0), at(5), 2), (at(5), at(10), 2)]
    assert sum(map(late_rows, query.recentProgress)) == 1
    assert inbox.rows(UNTIMED_LINES) == [(at(0), "broken")]


def test_late_events_match_rows_dropped_by_window_counts(inbox):
    inbox.drop("a.json", [make_log_line("ann", second) for second in (0, 4, 5, 10)])
    inbox.drain(start_late_events)
    inbox.drop(
        "b.json", [make_log_line("ann", second) for second in (4, 9, 19)], arrived=DAY
    )
    inbox.drain(start_late_events)
    assert [row[1:] for row in inbox.rows(LATE_EVENTS)] == [
        (1, "ann", at(4), at(0), at(5), 1)
    ]
    assert inbox.rows(DELIVERY_REPORTS) == [
        (date(2024, 3, 1), 4, 0, at(5)),
        (date(2024, 3, 2), 3, 1, at(14)),
    ]


def test_sessions_end_once_by_logout_or_timeout(inbox):
    inbox.drop(
        "a.json",
        [
            make_log_line("ann", 0),
            make_log_line("ann", 0),
            make_log_line("bob", 0),
            "{}",
        ],
    )
    inbox.drain(start_session_tracker)
    inbox.drop(
        "b.json",
        [make_log_line("ann", 1, "LoggedOut"), make_log_line("ann", 2)],
        arrived=5,
    )
    inbox.drop("c.json", [make_log_line("ann", 3), make_log_line(None, 3)], arrived=6)
    inbox.drain(start_session_tracker)
    assert inbox.rows(SESSION_UPDATES) == [
        (None, at(6), 1, True, "active"),
        ("ann", at(0), 2, True, "active"),
        ("ann", at(5), 4, False, "logout"),
        ("ann", at(6), 1, True, "active"),
        ("bob", at(0), 1, True, "active"),
        ("bob", at(5), 0, False, "timeout"),
    ]
    assert inbox.rows(OPEN_SESSIONS) == [(None, at(6), 1), ("ann", at(6), 1)]
    assert inbox.rows(UNTIMED_LINES) == [(at(0), "{}")]


def test_same_arrival_time_across_batches_yields_distinct_timestamps(inbox):
    inbox.drop("a.json", [make_log_line("ann", 0)])
    inbox.drop("b.json", [make_log_line("ann", 0)])
    await_all(start_session_tracker(inbox.run(maxFilesPerTrigger="1")))
    assert [row[1:3] for row in inbox.rows(SESSION_UPDATES)] == [
        (at(0), 1),
        (at(1e-6), 2),
    ]


def test_logout_in_out_of_order_file_ends_session(inbox):
    batches = [
        (10, [make_log_line("ann", 0)] * 3),
        (9, [make_log_line("ann", 0, "LoggedOut")]),
    ]
    for arrival_seconds, lines in [*batches, (60, [make_log_line("bob", 0)])]:
        inbox.drop(f"{arrival_seconds}.json", lines, arrival_seconds)
        inbox.drain(start_session_tracker)
    assert inbox.rows(SESSION_UPDATES) == [
        ("ann", at(10), 3, True, "active"),
        ("ann", at(10.000001), 4, False, "logout"),
        ("bob", at(60), 1, True, "active"),
    ]


def test_replay_rejects_out_of_order_archive(spark):
    rows = [(1, 1, second, make_log_line("ann", 0)) for second in (1, 2)]
    lines_df = spark.createDataFrame(
        rows, "file_id long, line_no int, second int, line_text string"
    )
    lines_df = lines_df.withColumn("arrived_at", timestamp_seconds("second"))
    with pytest.raises(StreamingQueryException, match="arrived before earlier batches"):
        replay.replay_deliveries(start_session_tracker, lines_df, 2 - col("second"))


def test_wall_clock_sessions_recover_after_restart_and_time_out_without_input(inbox):
    def read_updates():
        return [(row[0], *row[2:5]) for row in inbox.rows(LIVE_SESSION_UPDATES)]

    inbox.drop(
        "a.json",
        [make_log_line(customer_id, 0) for customer_id in ("ann", "ann", "bob", None)],
    )
    inbox.drain(start_wall_clock_sessions, timeout_seconds=300)
    inbox.drop(
        "b.json", [make_log_line("ann", 1), make_log_line("bob", 1, "LoggedOut")]
    )
    inbox.drain(start_wall_clock_sessions, timeout_seconds=300)
    inbox.drain(start_wall_clock_sessions, timeout_seconds=300)
    assert len(read_updates()) == 5 and LIVE_SESSION_UPDATES.batch_ids(
        inbox.output
    ) == [0, 1]

    queries = start_wall_clock_sessions(inbox.run(drain=False), timeout_seconds=1)
    run_until(queries, lambda: queries[0].lastProgress and len(read_updates()) >= 7)
    assert read_updates() == [
        (None, 1, True, "active"),
        (None, 0, False, "timeout"),
        ("ann", 2, True, "active"),
        ("ann", 3, True, "active"),
        ("ann", 0, False, "timeout"),
        ("bob", 1, True, "active"),
        ("bob", 2, False, "logout"),
    ]


@pytest.mark.parametrize("deliveries", [1, 3])
def test_wall_clock_replay_ends_every_session_exactly_once(
    spark, odd_archive, monkeypatch, deliveries
):
    expected = fetch_sql_rows(get_equivalent_sql(session_updates_stream), odd_archive)
    latest_states = {
        customer_id: (updated_at, logged_in)
        for customer_id, updated_at, _, logged_in, _ in expected
    }
    expected += [
        (customer_id, updated_at + timedelta(seconds=5), 0, False, "timeout")
        for customer_id, (updated_at, logged_in) in latest_states.items()
        if logged_in
    ]
    monkeypatch.setattr(replay, "LEAST_DELIVERIES", deliveries)
    assert Counter(
        sorted_rows(session_wall_clock_stream(spark, odd_archive))
    ) == Counter(expected)


def test_wall_clock_replay_of_empty_log_writes_no_files(spark, empty_archive):
    updates_df = session_wall_clock_stream(spark, empty_archive)
    assert updates_df.isEmpty() and not updates_df.inputFiles()


def test_cart_state_prepends_new_items_and_writes_only_changed_carts(inbox):
    inbox.drop(
        "a.json",
        [add("ann", 0, "tea", 2), add("ann", 0, "jam", "3"), add("bob", 0, "tea")],
    )
    inbox.drain(start_cart_state)
    inbox.drop(
        "b.json", [add("ann", 1, "tea", 2.5, "LoggedOut"), purchase("ann", 2, "tea")], 1
    )
    inbox.drain(start_cart_state)
    assert sorted_rows(cart_contents(inbox.output)) == [
        ("ann", 1, "tea", 2.5, 3, 4.5),
        ("ann", 2, "tea", 2.0, 3, 4.5),
        ("ann", 3, "jam", None, 3, 4.5),
        ("bob", 1, "tea", 1.0, 1, 1.0),
    ]
    assert sorted_rows(CARTS.changes.read_latest(inbox.output)) == [
        ("ann", 3, 4.5, False)
    ]
    assert cart_contents(inbox.output, before=1).count() == 3


def test_line_order_is_preserved_across_file_splits(inbox):
    inbox.spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    inbox.spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    inbox.drop("large.json", [add("ann", 0, "tea", price) for price in range(200)])
    inbox.drain(start_cart_state)
    assert len({row[1] for row in inbox.rows(CART_LINES)}) > 3
    assert [row[3] for row in sorted_rows(cart_contents(inbox.output))] == list(
        range(200)
    )


def test_sessions_and_carts_runs_three_concurrent_queries(inbox):
    inbox.drop("a.json", [add("ann", 0, "tea", 2), make_log_line("bob", 0)])
    inbox.drop("b.json", [make_log_line("ann", 1)], arrived=300)
    inbox.drop("c.json", [make_log_line("cy", 2, "LoggedOut")], arrived=301)
    assert len(inbox.drain(start_sessions_and_carts)) == 3
    assert inbox.rows(CART_ADDS) == [(time_text(0), "ann", "web", "tea", 2.0)]
    assert sorted_rows(build_customer_overview(inbox.output)) == [
        ("ann", 2, True, 1, 1, 2.0),
        ("bob", 0, False, 1, 0, 0.0),
        ("cy", 1, False, 1, 0, 0.0),
    ]


def test_query_failure_propagates_and_stops_other_queries(inbox):
    def fail_batch(batch):
        raise OSError("disk full")

    inbox.drop("a.json", [make_log_line("ann", 0)])
    run = inbox.run(drain=False)
    queries = [
        *start_log_ingest(run),
        run.each_batch(run.feed.lines(), "failing", fail_batch),
    ]
    with pytest.raises(StreamingQueryException, match="disk full"):
        await_all(queries)
    assert not any(query.isActive for query in queries)


def test_fanout_flattens_events_and_preserves_unrouted_lines(inbox):
    view_line = make_log_line("ann", 0, ProductView={"ProductId": "tea", "Price": 2})
    inbox.drop(
        "a.json",
        [view_line, add("ann", 0, "jam"), purchase("ann", 0, "jam"), " broken "],
    )
    inbox.drain(fanout.start_log_fanout)
    common_fields = (at(0), time_text(0), "ann", "web")
    assert inbox.rows(fanout.VIEWS) == [(*common_fields, "tea", 2.0)]
    assert inbox.rows(fanout.CART_ADDS) == [(*common_fields, "jam", 1.0)]
    assert inbox.rows(fanout.PURCHASE_LINES) == [(*common_fields, 0, "jam", "1", "2")]
    assert inbox.rows(fanout.UNROUTED) == [(at(0), " broken ")]


def test_changelog_matches_current_carts_after_outage(inbox):
    inbox.drop("a.json", [add("ann", 0, "tea"), add(None, 0, "tea")])
    inbox.drain(start_cart_changelog)
    inbox.drop("b.json", [add("ann", 0, "tea", 2)], arrived=DAY)
    inbox.drop("c.json", [add("ann", 0, "tea", 4)], arrived=2 * DAY)
    inbox.drain(start_cart_changelog)
    assert [(day.day, *rest) for day, *rest in inbox.rows(CART_CHANGELOG)] == [
        (1, None, 1, 1, 1.0),
        (1, "ann", 1, 1, 1.0),
        (2, "ann", 1, 2, 3.0),
        (3, "ann", 1, 3, 7.0),
    ]
    assert inbox.rows(CARTS) == [(None, 1, 1.0), ("ann", 3, 7.0)]


def test_cart_add_at_ttl_boundary_prevents_expiry(inbox):
    inbox.drop("a.json", [add("ann", 0, "tea"), add("bob", 0, "tea")])
    inbox.drop("b.json", [add("cy", 0, "tea")], arrived=DAY)
    inbox.drain(start_cart_expiry)
    assert inbox.rows(EXPIRED_CARTS) == []
    inbox.drop("c.json", [add("ann", 0, "tea")], arrived=DAY)
    inbox.drop("d.json", [add("cy", 0, "tea")], arrived=DAY + 1)
    inbox.drain(start_cart_expiry)
    assert inbox.rows(EXPIRED_CARTS) == [("bob", at(0), at(DAY), 1, 1.0)]


def test_cart_expiry_has_microsecond_precision(spark, tmp_path):
    arrivals = {"ann": 0.000_100, "bob": 0.000_101, "cy": DAY + 0.000_101}
    rows = [
        make_log_row(customer_id, 0, add="tea", arrived=second)
        for customer_id, second in arrivals.items()
    ]
    expired_df = cart_expiry_stream(spark, write_archive(tmp_path, server_logs=rows))
    assert sorted_rows(expired_df) == [
        ("ann", at(0.000_100), at(DAY + 0.000_100), 1, 1.0)
    ]


def test_dedup_state_does_not_store_full_records(inbox):
    line = make_log_line("ann", 0, source=Random(0).randbytes(200_000).hex())
    for arrival_seconds in (0, 1):
        inbox.drop(f"{arrival_seconds}.json", [line, line], arrival_seconds)
        inbox.drain(start_log_dedup)
    assert [row[1:3] for row in inbox.rows(UNIQUE_LOGS)] == [(1, at(0))]
    assert sum(path.stat().st_size for path in inbox.checkpoint.rglob("*.*")) < 100_000


def test_late_purchase_removes_only_earlier_cart_adds(inbox):
    inbox.drop(
        "a.json", [add("ann", 0, "tea"), add("ann", 20, "tea", 2), add("ann", 0, "jam")]
    )
    inbox.drain(start_open_carts)
    inbox.drop(
        "b.json", [purchase("ann", 10, "tea"), purchase("ann", 10, "jam")], arrived=1
    )
    inbox.drain(start_open_carts)
    assert inbox.rows(OPEN_CART_LINES) == [("ann", "tea", 1, 2.0, at(20))]


def test_late_events_merge_and_split_stored_sessions(inbox):
    batches = [
        [make_log_line("ann", 0), make_log_line("ann", 600), make_log_line("ann", 610)],
        [make_log_line("ann", 300)],
        [make_log_line("ann", 605, "LoggedOut")],
    ]
    for day, lines in enumerate(batches):
        inbox.drop(f"{day}.json", lines, arrived=day * DAY)
        inbox.drain(start_session_table)
    changes = [(row[0].day, row[3], *row[5:]) for row in inbox.rows(SESSION_CHANGES)]
    assert sorted(changes) == [
        (1, "insert", at(0), at(0), 1),
        (1, "insert", at(600), at(610), 2),
        (2, "delete", at(600), at(610), 2),
        (2, "update", at(0), at(610), 4),
        (3, "insert", at(610), at(610), 1),
        (3, "update", at(0), at(605), 4),
    ]
    sessions = sorted(row[3:6] for row in inbox.rows(SESSIONS))
    assert sessions == [(at(0), at(605), 4), (at(610), at(610), 1)]


def test_restatement_reassigns_spend_and_deletes_customer_without_transactions(
    inbox, customer_list
):
    inbox.drop("a.csv", [SALES_HEADER, "1,1,5,0.10", "2,2,5,9", "2,2,5,0.20"])
    inbox.drain(start_customer_spend, customers=customer_list)
    assert inbox.rows(CUSTOMER_SPEND) == [("1", "Ada", 1, 0.1), ("2", "Bo", 1, 0.2)]
    inbox.drop("b.csv", [SALES_HEADER, "1,2,5,0.10"], arrived=1)
    inbox.drain(start_customer_spend, customers=customer_list)
    assert inbox.rows(CUSTOMER_SPEND) == [("2", "Bo", 2, 0.3)]


def test_person_decoding_reports_source_schema(inbox):
    await_all(start_person_decoding(replace(inbox.run(), archived=True)))
    assert inbox.rows(SOURCE_SCHEMA)[:3] == [
        (0, "msg_key", "binary"),
        (1, "msg_value", "binary"),
        (2, "topic", "string"),
    ]


def test_archived_raw_files_are_queryable(spark, inbox, customer_list):
    inbox.drop("a.json", [add("1_CId", 0, "tea"), make_log_line("1_CId", 9), "broken"])
    inbox.drop("a.csv", [SALES_HEADER, "1,1,5,9", "", "1,1,5,2.5"])
    await_all(start_log_archive(inbox.run(pathGlobFilter="*.json")))
    await_all(start_sales_archive(inbox.run(pathGlobFilter="*.csv")))
    data_dir = inbox.output.path
    load_customer_list(spark, customer_list, data_dir)
    assert sorted_rows(customer_profile(spark, data_dir))[0] == (
        "1",
        "Ada",
        2,
        at(9),
        1,
        1,
        2.5,
    )
    assert sorted_rows(cart_state_stream(spark, data_dir)) == [
        ("1_CId", 1, "tea", 1.0, 1, 1.0)
    ]
