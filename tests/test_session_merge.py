"""Test that merge cost scales with the data a batch affects, not the total data for those days."""

from unittest.mock import Mock

import pytest

from clickflow.functions.times import DAY, HOUR
from clickflow.operators.skew import HOT_KEY_ROWS_SETTING
from clickflow.plans.sessions.merge import (
    SESSIONS,
    merge_deliveries,
    session_table_merge,
)
from clickflow.sources.archive import SERVER_LOGS
from clickflow.storage import Folder
from clickflow.streaming.tables import Batch
from tests.building import at, make_log_row, write_archive
from tests.comparing import assert_matches_sql, sorted_rows
from tests.measuring import task_costs


@pytest.fixture
def output(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def merge_file(spark, output, tmp_path_factory):
    def merge(file_id, rows):
        rows = [{**row, "file_id": file_id} for row in rows]
        data_dir = write_archive(tmp_path_factory.mktemp("logs"), server_logs=rows)
        merge_deliveries(SERVER_LOGS.read(spark, data_dir), output)

    return merge


def read_customer_sessions(customer_id, output):
    sessions_df = SESSIONS.read(output).where(f"customer_id = '{customer_id}'")
    return sorted_rows(
        sessions_df.select("session_start", "session_end", "total_events")
    )


def test_late_event_does_not_shuffle_other_customers_sessions(spark, tmp_path_factory):
    output = Folder(spark, str(tmp_path_factory.mktemp("output")))

    def merge_batch(rows):
        data_dir = write_archive(tmp_path_factory.mktemp("logs"), server_logs=rows)
        merge_deliveries(SERVER_LOGS.read(spark, data_dir), output)

    merge_batch(
        [make_log_row(f"c{n}", HOUR, arrived=HOUR + n % 2 * DAY) for n in range(2000)]
    )
    with task_costs(spark) as metrics:
        merge_batch([{**make_log_row("c0", HOUR + 300, arrived=2 * DAY), "file_id": 2}])
    sessions_df = SESSIONS.read(output).select(
        "customer_id", "session_end", "total_events"
    )
    assert sessions_df.count() == 2000
    assert sorted_rows(sessions_df.where("total_events > 1")) == [
        ("c0", at(HOUR + 300), 2)
    ]
    assert metrics["shuffleRecordsWritten"] < 100


@pytest.mark.parametrize("hot_key_rows", ["50000", "1"])
def test_late_logout_scans_stored_day_once(spark, merge_file, output, hot_key_rows):
    other_rows = [make_log_row(f"c{n % 10}", HOUR + n) for n in range(5000)]
    merge_file(1, other_rows + [make_log_row("ann", HOUR + 10 * n) for n in range(20)])
    spark.conf.set(HOT_KEY_ROWS_SETTING, hot_key_rows)
    with task_costs(spark) as metrics:
        merge_file(2, [make_log_row("ann", HOUR + 45, source="LoggedOut", arrived=DAY)])
    expected_sessions = [
        (at(HOUR), at(HOUR + 45), 6),
        (at(HOUR + 50), at(HOUR + 190), 15),
    ]
    assert read_customer_sessions("ann", output) == expected_sessions
    assert metrics["recordsRead"] < 1.5 * len(other_rows)


def test_late_events_are_detected_without_extra_batch_scan(spark, merge_file, output):
    spark.conf.unset("spark.sql.parquet.outputTimestampType")
    spark.conf.set("parquet.page.row.count.limit", "200")
    merge_file(1, [make_log_row("ann", HOUR)])
    late_row = make_log_row("ann", HOUR + 1, arrived=DAY)
    rows = [
        make_log_row(f"c{n % 10}", DAY + n) if n % 50 else late_row for n in range(4000)
    ]
    with task_costs(spark) as metrics:
        merge_file(2, rows)
    assert read_customer_sessions("ann", output) == [(at(HOUR), at(HOUR + 1), 81)]
    # Expect three scans: one to write the batch, one to detect hot customer keys, one to sessionize.
    assert metrics["recordsRead"] < 3.5 * len(rows)


def test_previous_day_session_is_extended_after_failed_merge(
    merge_file, output, monkeypatch
):
    merge_file(1, [make_log_row("ann", DAY - 100)])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Batch, "write", Mock(side_effect=OSError))
        merge_file(2, [make_log_row("ann", DAY + 200)])
    merge_file(3, [make_log_row("bo", 2 * DAY + HOUR)])
    assert read_customer_sessions("ann", output) == [(at(DAY - 100), at(DAY + 200), 2)]


def test_merge_matches_full_rebuild_with_nulls_duplicates_and_extreme_timestamps(
    spark, tmp_path
):
    # The malformed and extreme timestamps are synthetic.
    raw_timestamps = [
        None,
        "",
        "soon",
        "1:1:1500 0:0:0",
        "31:12:1969 23:59:59",
        "1:1:2999 0:0:0",
    ]
    rows = [
        {**make_log_row("ann", 0), "time_text": timestamp}
        for timestamp in raw_timestamps
    ]
    rows += [
        make_log_row(None, 0),
        make_log_row("", 0, source=None),
        make_log_row("", 0, source="LoggedOut"),
    ]
    duplicate_rows = [{**row, "arrived_at": at(DAY)} for row in rows]
    anonymous_rows = [make_log_row(None, 2 * DAY)]
    data_dir = write_archive(
        tmp_path, server_logs=rows + duplicate_rows + anonymous_rows
    )
    assert assert_matches_sql(spark, session_table_merge, data_dir) == 8
