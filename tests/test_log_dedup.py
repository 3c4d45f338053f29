"""Tests that log deduplication does not materialize an uncompressed copy of a batch."""

from clickflow.plans.logs.dedup import log_dedup_stream
from clickflow.sources.archive import SERVER_LOGS
from clickflow.streaming import replay
from tests.building import make_log_row, write_archive
from tests.comparing import sorted_rows
from tests.measuring import task_costs


def test_task_io_stays_below_uncompressed_data_size(spark, tmp_path):
    # Synthetic value that compresses well on disk but is large in memory.
    product_id = "p" * 10_000
    rows = [
        make_log_row(f"c{n % 800}", n % 800, view=product_id, arrived=n)
        for n in range(1000)
    ]
    data_dir = write_archive(tmp_path, server_logs=rows)
    with task_costs(spark) as metrics:
        deduplicated_rows = sorted_rows(
            log_dedup_stream(spark, data_dir).select("line_no")
        )
    assert deduplicated_rows == [(n,) for n in range(1, 801)]
    assert (
        metrics["bytesRead"] + metrics["shuffleBytesWritten"]
        < len(rows) * len(product_id) / 4
    )


def test_replayed_batch_is_read_in_small_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "_DEFAULT_SPLIT_SIZE", "4k", raising=False)
    data_dir = write_archive(
        tmp_path, server_logs=[make_log_row(f"c{n}", n) for n in range(2000)]
    )
    partition_counts = []

    def record_partition_count(batch):
        partition_counts.append(batch.rows.rdd.getNumPartitions())

    replay.Replay(spark, data_dir, SERVER_LOGS).in_any_order(
        lambda run: [
            run.each_batch(
                run.feed.numbered_server_logs(), "splits", record_partition_count
            )
        ]
    )
    assert partition_counts[0] > 5
