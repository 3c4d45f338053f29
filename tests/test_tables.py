"""Tests for output tables and scratch folders."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickflow import Folder
from clickflow.session import scoped_settings
from clickflow.storage import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_folder,
    scratch_scope,
)
from clickflow.streaming.tables import (
    COMPACT_EVERY_SETTING,
    AppendTable,
    KeyedTable,
    MergedTable,
    SnapshotTable,
)
from tests.comparing import sorted_rows

SCHEMA = "key string, value int"


@pytest.fixture
def output(spark, tmp_path):
    return Folder(spark, str(tmp_path))


def rows(spark, values_sql):
    return spark.sql(f"VALUES {values_sql}").toDF("key", "value").coalesce(1)


def test_append_is_idempotent_per_batch_id(spark, output):
    table = AppendTable("log", SCHEMA)
    for batch_id, values_sql in [(0, "('a', 1)"), (10, "('b', 2)"), (10, "('b', 3)")]:
        table.write(output, rows(spark, values_sql), batch_id)
    assert sorted_rows(table.read(output)) == [("a", 1), ("b", 2)]
    assert sorted_rows(table.read(output, before=10)) == [("a", 1)]
    assert spark.read.parquet((output / "log").path).count() == 2


def test_failed_write_leaves_no_partial_output(spark, output):
    table = AppendTable("log", SCHEMA)
    failing_df = spark.range(9).selectExpr(
        "string(assert_true(id < 8)) AS key", "id AS value"
    )
    with pytest.raises(PySparkException):
        table.write(output, failing_df.coalesce(1), 0)
    assert table.read(output).isEmpty()
    assert not list(Path(output.path).rglob("*.parquet"))


def test_upserts_and_deletes_survive_compaction(spark, output):
    spark.conf.set(COMPACT_EVERY_SETTING, "2")
    table = KeyedTable("current", SCHEMA, keys=["key"])
    batches = [
        "('a', 1), (NULL, 1)",
        "('b', 2)",
        "('a', NULL), (NULL, 3)",
        "('c', 4)",
        "('a', 5)",
    ]
    for batch_id, values_sql in enumerate(batches):
        changes_df = rows(spark, values_sql).withColumn(
            "deleted", col("value").isNull()
        )
        table.write(output, changes_df, batch_id)
    assert table.snapshots.batch_ids(output) == [1, 3]
    assert table.changes.batch_ids(output) == [2, 3, 4]
    assert sorted_rows(table.read(output)) == [(None, 3), ("a", 5), ("b", 2), ("c", 4)]
    assert sorted_rows(table.read(output, before=3)) == [(None, 3), ("b", 2)]
    lookup_keys_df = rows(spark, "(NULL, 0), ('b', 0)").select("key")
    assert sorted_rows(table.read(output, matching=lookup_keys_df)) == [
        (None, 3),
        ("b", 2),
    ]


def test_small_changes_do_not_trigger_compaction_of_large_table(spark, output):
    spark.conf.set(COMPACT_EVERY_SETTING, "1")
    table = MergedTable("sums", SCHEMA, keys=["key"], merge={"value": F.sum})
    table.write(output, spark.range(50_000).selectExpr("id AS key", "1 AS value"), 0)
    table.write(output, rows(spark, "('7', 10)"), 1)
    assert table.snapshots.batch_ids(output) == [0]
    assert sorted_rows(table.read(output).where("value > 1")) == [("7", 11)]


def test_snapshot_cleanup_only_deletes_versions_from_current_run(spark, output):
    table = SnapshotTable("latest", SCHEMA)
    rows(spark, "('a', 0)").write.parquet((output / "latest/batch_id=0").path)
    for value in range(1, 6):
        table.replace(output, rows(spark, f"('a', {value})"))
    assert table.batch_ids(output) == [0, 3, 4, 5]
    assert sorted_rows(table.read(output)) == [("a", 5)]


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set(SHARED_FOLDER_SETTING, str(tmp_path))
    outer_scope_folder = scratch_folder(spark, "lasting")
    with scratch_scope():
        materialized_df = materialize(spark.range(3), "numbers")
        assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
    assert not list(tmp_path.rglob("*.parquet"))
    Folder(spark, str(tmp_path)).discard_if_own()
    assert outer_scope_folder.exists()


def test_scoped_settings_are_restored(spark):
    settings = {"spark.sql.shuffle.partitions": "99", "spark.clickflow.example": "on"}
    with scoped_settings(spark, settings):
        assert [spark.conf.get(key) for key in settings] == ["99", "on"]
    assert [spark.conf.get(key, None) for key in settings] == ["4", None]
