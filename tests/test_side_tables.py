"""Tests for the side tables that jobs write in addition to their query result."""

from datetime import date
from random import Random
from unittest.mock import Mock

import pytest

from clickflow import Folder
from clickflow.functions.times import DAY
from clickflow.plans.archiving import start_topic_archive
from clickflow.plans.logs.dedup import UNIQUE_LOGS, start_log_dedup
from clickflow.plans.logs.event_table import (
    EVENTS,
    REJECTED_EVENTS,
    event_table_daily_load,
    load_event_table,
)
from clickflow.plans.logs.validation import (
    CLEAN_LOG_LINES,
    QUARANTINED_LOG_LINES,
    load_clean_log_lines,
)
from clickflow.plans.sales.validation import (
    CLEAN_TRANSACTIONS,
    QUARANTINED_SALES_LINES,
    load_clean_transactions,
)
from clickflow.plans.sales.versions import (
    UNIDENTIFIED_TRANSACTIONS,
    start_transaction_upsert,
)
from clickflow.plans.sessions.closed import WAITING_STRETCHES, start_closed_sessions
from clickflow.plans.sessions.history import customer_sessions
from clickflow.plans.sessions.merge import (
    SESSION_CHANGES,
    SESSIONS,
    load_session_table,
    merge_deliveries,
    session_table_merge,
    start_session_table,
)
from clickflow.plans.sql_equivalents import get_equivalent_sql
from clickflow.plans.topics.persons import DEAD_LETTERS, start_person_upsert
from clickflow.sources.archive import (
    LOG_LINES,
    SERVER_LOGS,
    TOPIC_MESSAGES,
    TXN_RECORDS,
)
from clickflow.streaming.replay import Replay
from clickflow.streaming.tables import Batch
from tests.building import at, make_log_row, write_archive
from tests.comparing import assert_same_table, run_sql, sorted_rows, fetch_sql_rows


def test_every_log_line_is_either_clean_or_quarantined(spark, odd_archive, tmp_path):
    output = Folder(spark, str(tmp_path))
    quarantine_counts = load_clean_log_lines(spark, odd_archive, output.path)
    line_cols = ["file_id", "line_no", "line_text"]
    quarantined_df = QUARANTINED_LOG_LINES.read(output).select(line_cols)
    combined_df = CLEAN_LOG_LINES.read(output).select(line_cols).union(quarantined_df)
    assert_same_table(combined_df, LOG_LINES.read(spark, odd_archive).select(line_cols))
    assert (
        len(quarantine_counts) == 5
        and sum(quarantine_counts.values()) == quarantined_df.count()
    )


def test_reload_overwrites_clean_and_quarantined_sales_tables(spark, tmp_path_factory):
    output = Folder(spark, str(tmp_path_factory.mktemp("output")))

    def load_sales_lines(*lines):
        rows = [{"line_text": line} for line in ("header", *lines)]
        data_dir = write_archive(tmp_path_factory.mktemp("sales"), txn_lines=rows)
        return load_clean_transactions(spark, data_dir, output.path)

    assert load_sales_lines("1,2,3,4", '1,"2,3,4', "1,2,3,4.") == {
        "bad_shape": 1,
        "bad_amount": 1,
    }
    assert load_sales_lines('5,"a ""b""",6,-7.5') == {}
    assert sorted_rows(CLEAN_TRANSACTIONS.read(output)) == [
        (1, 2, at(0), 5, 'a "b"', 6, -7.5)
    ]
    assert QUARANTINED_SALES_LINES.read(output).isEmpty()


def test_daily_loads_are_idempotent_and_match_full_load(spark, odd_archive, tmp_path):
    output = Folder(spark, str(tmp_path))
    for day in (1, 2, 1, 3, 4):
        load_event_table(spark, odd_archive, output.path, date(2024, 3, day))
    assert_same_table(EVENTS.read(output), event_table_daily_load(spark, odd_archive))
    assert len(list(tmp_path.glob("events/*/event_day=2024-03-01"))) == 3
    invalid_sql = "SELECT file_id, line_no, time_text FROM {{parsed_logs}} WHERE event_time IS NULL"
    rejected_df = REJECTED_EVENTS.read(output).select("file_id", "line_no", "time_text")
    assert sorted_rows(rejected_df) == fetch_sql_rows(invalid_sql, odd_archive)


def test_merged_session_table_matches_full_rebuild(spark, odd_archive, tmp_path):
    output = Folder(spark, str(tmp_path))
    load_session_table(spark, odd_archive, output.path, date(2024, 3, 1))
    merge_deliveries(SERVER_LOGS.read(spark, odd_archive), output)
    rebuilt_df = customer_sessions(spark, odd_archive).drop("session_no")
    assert_same_table(SESSIONS.read(output).select(rebuilt_df.columns), rebuilt_df)


def test_interrupted_daily_load_is_recovered_before_next_load(
    spark, tmp_path, monkeypatch
):
    rows = [make_log_row("ann", 0), make_log_row("ann", 10, arrived=DAY)]
    data_dir = write_archive(tmp_path, server_logs=rows)
    output_dir = str(tmp_path / "output")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Batch, "write", Mock(side_effect=OSError))
        load_session_table(spark, data_dir, output_dir, date(2024, 3, 1))
    load_session_table(spark, data_dir, output_dir, date(2024, 3, 2))
    [session] = sorted_rows(SESSIONS.read(Folder(spark, output_dir)))
    assert session[3:6] == (at(0), at(10), 2)


def test_session_merge_rejects_out_of_order_days(spark, odd_archive, tmp_path):
    load_session_table(spark, odd_archive, str(tmp_path), date(2024, 3, 2))
    with pytest.raises(ValueError, match="in order"):
        load_session_table(spark, odd_archive, str(tmp_path), date(2024, 3, 1))


def test_session_changes_match_sql_when_most_events_arrive_late(spark, tmp_path):
    rng = Random(1)
    rows = [
        make_log_row(
            f"c{customer}",
            DAY + 100 * rng.randrange(-60, 60),
            source="LoggedOut" if rng.random() < customer / 40 else "web",
            arrived=DAY * rng.randrange(2, 6),
        )
        for customer in rng.choices(range(1, 15), k=3000)
    ]
    data_dir = write_archive(tmp_path, server_logs=rows)
    changes_df = SESSION_CHANGES.read(
        Replay(spark, data_dir, SERVER_LOGS).daily(start_session_table)
    )
    assert_same_table(
        changes_df, run_sql(get_equivalent_sql(session_table_merge), data_dir)
    )


def test_long_running_session_has_bounded_state(spark, tmp_path):
    rows = [make_log_row("guest", minute * 60) for minute in range(3000)]
    replay = Replay(spark, write_archive(tmp_path, server_logs=rows), SERVER_LOGS)
    state_df = WAITING_STRETCHES.read(replay.in_order(start_closed_sessions))
    assert sorted_rows(state_df.select("total_events")) == [(1,)] * 61 + [(2939,)]


def test_dedup_preserves_all_columns_including_event_type(spark, odd_archive):
    deduped_df = UNIQUE_LOGS.read(
        Replay(spark, odd_archive, SERVER_LOGS).in_order(start_log_dedup)
    )
    assert deduped_df.exceptAll(SERVER_LOGS.read(spark, odd_archive)).isEmpty()


def test_transactions_with_null_id_are_quarantined(spark, odd_archive):
    output = Replay(spark, odd_archive, TXN_RECORDS).in_any_order(
        start_transaction_upsert
    )
    expected_df = TXN_RECORDS.read(spark, odd_archive).where("transaction_id IS NULL")
    assert_same_table(UNIDENTIFIED_TRANSACTIONS.read(output), expected_df)


def test_malformed_and_null_key_messages_go_to_dead_letter_table(spark, odd_archive):
    output = Replay(spark, odd_archive, TOPIC_MESSAGES).in_any_order(
        start_person_upsert
    )
    expected_rows = fetch_sql_rows(
        """SELECT msg_offset, msg_value, IF(msg_key IS NULL, 'no_key', 'malformed')
           FROM {{person_messages}}
           WHERE msg_key IS NULL OR (msg_value IS NOT NULL AND record IS NULL)""",
        odd_archive,
    )
    dead_letters_df = DEAD_LETTERS.read(output).select(
        "msg_offset", "msg_value", "reason"
    )
    assert sorted_rows(dead_letters_df) == expected_rows


def test_topic_is_archived_unchanged(spark, odd_archive):
    output = Replay(spark, odd_archive, TOPIC_MESSAGES).in_any_order(
        start_topic_archive
    )
    expected_df = TOPIC_MESSAGES.read(spark, odd_archive).where("topic = 'Topic1'")
    assert_same_table(TOPIC_MESSAGES.read(spark, output.path), expected_df)
