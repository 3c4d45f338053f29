"""Tests for the command-line interface."""

import logging
import os
import signal
from pathlib import Path

import pytest

from clickflow import catalog
from clickflow.cli import main
from clickflow.streaming.runs import stop_requests
from tests.building import make_log_line
from tests.comparing import assert_same_table

pytestmark = pytest.mark.usefixtures("first_session")


def test_table_command_shows_drained_stream_output(inbox, capsys, caplog):
    inbox.drop("a.json", [make_log_line("ann", second) for second in (0, 59, 100)])
    inbox.drop("other.txt", [make_log_line("ann", 1)])
    output_arg = f"--output={inbox.output.path}"
    path_args = [
        f"--input={inbox.input}",
        output_arg,
        f"--checkpoint={inbox.checkpoint}",
    ]
    option_args = [
        "--drain",
        "--window-seconds=60",
        "--reader-option=pathGlobFilter=*.json",
    ]
    main(["stream", "window_counts", *path_args, *option_args])
    assert "closed_windows: batch 1 read 0 rows" in caplog.text
    main(["table", "closed_windows", output_arg])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|2024-03-0100:00:00|2024-03-0100:01:00|2|" in stdout


def test_table_command_shows_cart_contents(inbox, capsys):
    inbox.drop(
        "a.json", [make_log_line("ann", 0, AddToCart={"ProductId": "tea", "Price": 2})]
    )
    inbox.drain(catalog.streams()["cart_state"])
    main(["table", "cart_contents", f"--output={inbox.output.path}"])
    assert "|ann|1|tea|2.0|1|2.0|" in capsys.readouterr().out.replace(" ", "")


def test_query_command_saves_result(spark, small_archive, tmp_path):
    result_path = str(tmp_path / "result")
    main(
        [
            "query",
            "retention_cohorts",
            "--data-dir",
            small_archive,
            "--save",
            result_path,
        ]
    )
    expected_df = catalog.queries()["retention_cohorts"](spark, small_archive)
    assert_same_table(spark.read.parquet(result_path), expected_df)


def test_load_command_logs_reject_counts(odd_archive, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "clickflow"):
        main(
            [
                "load",
                "clean_transactions",
                "--data-dir",
                odd_archive,
                "--output",
                str(tmp_path),
            ]
        )
    assert "'foreign_file': 3" in caplog.text


def test_table_command_fails_on_missing_table(tmp_path):
    with pytest.raises(SystemExit, match="no table carts"):
        main(["table", "carts", "--output", str(tmp_path)])


def test_stream_command_requires_job_specific_arguments(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "stream",
                "carts_from_history",
                "--input=a",
                "--output=b",
                "--checkpoint=c",
            ]
        )
    assert "required: --history, --cut-over" in capsys.readouterr().err


def test_sigterm_requests_stream_shutdown():
    previous_handler = signal.getsignal(signal.SIGTERM)
    with stop_requests() as is_stop_requested:
        assert not is_stop_requested()
        os.kill(os.getpid(), signal.SIGTERM)
        assert is_stop_requested()
    assert signal.getsignal(signal.SIGTERM) == previous_handler


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in catalog.queries() if f"`{name}`" not in query_docs] == []
