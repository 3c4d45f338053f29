"""Tests that the closed sessions job emits correct results without redundant batch scans."""

from clickflow.functions.times import DAY
from clickflow.plans.sessions.closed import (
    CLOSED_SESSIONS,
    closed_sessions_stream,
    start_closed_sessions,
)
from tests.building import at, make_log_line, make_log_row, write_archive
from tests.comparing import assert_matches_sql
from tests.measuring import task_costs


def ingest_and_get_closed_sessions(inbox, file_name, lines, arrival_seconds):
    inbox.drop(file_name, lines, arrival_seconds)
    inbox.drain(start_closed_sessions)
    return [row[2:] for row in inbox.rows(CLOSED_SESSIONS)]


def test_caching_batch_adds_no_extra_scan(spark, inbox):
    # Cache reads are counted in columnar batches, so a batch size of 1 makes the metric count rows.
    spark.conf.set("spark.sql.inMemoryColumnarStorage.batchSize", "1")
    session_lines = [make_log_line("ann", second) for second in range(2000)]
    inbox.drop("visit.json", session_lines, arrived=2000)
    with task_costs(spark) as metrics:
        sessions = ingest_and_get_closed_sessions(
            inbox, "later.json", [make_log_line("bo", DAY)], DAY
        )
    assert sessions == [("ann", at(0), at(1999), 2000, "timeout")]
    # Expect one file scan and three cache scans: stream clock, hot key detection, sessionization.
    assert metrics["recordsRead"] < 4.5 * len(session_lines)


def test_sessions_stay_open_across_batches_without_customer_events(inbox):
    assert (
        ingest_and_get_closed_sessions(
            inbox, "visit.json", [make_log_line("ann", 0)], 0
        )
        == []
    )
    assert ingest_and_get_closed_sessions(inbox, "empty.json", [], DAY) == []
    assert (
        ingest_and_get_closed_sessions(
            inbox, "nobody.json", [make_log_line(None, DAY)], DAY
        )
        == []
    )
    sessions = ingest_and_get_closed_sessions(
        inbox, "later.json", [make_log_line("bo", DAY)], DAY
    )
    assert sessions == [("ann", at(0), at(0), 1, "timeout")]


def test_skips_nulls_and_counts_duplicates(spark, tmp_path):
    rows = [
        *[make_log_row("ann", 0, source=None)] * 2,
        *[make_log_row("", 0, source="LoggedOut")] * 2,
        make_log_row(None, 0),
        {**make_log_row("ann", 1), "time_text": None},
        make_log_row("bo", DAY),
    ]
    data_dir = write_archive(tmp_path, server_logs=rows)
    assert assert_matches_sql(spark, closed_sessions_stream, data_dir) == 3
