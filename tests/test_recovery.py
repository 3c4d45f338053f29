"""Test that streaming results are unchanged by more batches and a crash before each commit."""

from pathlib import Path

import pytest
from pyspark.sql.functions import floor, rand

from clickflow import await_all, catalog
from clickflow.plans.sql_equivalents import get_equivalent_sql
from clickflow.streaming import replay
from clickflow.streaming.tables import COMPACT_EVERY_SETTING
from tests.comparing import assert_matches_sql
from tests.test_estimates import check_heavy_hitters, check_hourly_visitors

STREAMING_QUERIES = [
    query
    for name, query in catalog.queries().items()
    if "stream" in name and get_equivalent_sql(query)
]


def await_and_lose_last_commit(queries):
    """Await each query, then delete its last commit so a restart replays an already written batch."""
    await_all(queries)
    for query in queries:
        commits_dir = Path(query.name, "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def in_random_order(self, job):
    df = self.table.read(self.spark, self.data_dir)
    return replay.replay_deliveries(job, df, floor(rand(seed=1) * 3), self.files)


@pytest.fixture(scope="module", autouse=True)
def crashing_replays():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(replay, "await_all", await_and_lose_last_commit)
        patch.setattr(replay, "LEAST_DELIVERIES", 7)
        patch.setattr(replay.Replay, "in_any_order", in_random_order)
        yield


@pytest.mark.parametrize("query", STREAMING_QUERIES)
def test_recovery_causes_no_data_loss_or_duplicates(query, in_parallel, odd_archive):
    def check(spark, query):
        spark.conf.set(COMPACT_EVERY_SETTING, "2")
        assert_matches_sql(spark, query, odd_archive)

    in_parallel(check)


@pytest.mark.parametrize("check", [check_heavy_hitters, check_hourly_visitors])
def test_estimates_stay_within_error_bounds(check, in_parallel, medium_archive):
    in_parallel(lambda spark, check: check(spark, medium_archive))
