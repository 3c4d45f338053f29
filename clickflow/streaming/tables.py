"""Parquet tables stored under a job's output directory.

Spark replays a batch if a job stops before committing it. To keep writes idempotent, each batch
is written to a staging directory and then renamed to ``batch_id=N``, unless that partition already
exists. Tables can also be read as they were before a given batch, so a replayed batch sees the
same input as its first attempt. Published files are immutable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, explode, lit, max_by
from pyspark.sql.types import StructType

from clickflow.operators.columns import join_null_safe, alias_columns, stack
from clickflow.session import run_concurrently
from clickflow.storage import Folder

BATCH_ID = "batch_id"
DELETED = "deleted"

COMPACT_EVERY_SETTING = "spark.clickflow.compactEveryBatches"
DEFAULT_COMPACT_EVERY = 16

# Compact only when the changes exceed this fraction of the snapshot size, so that compaction cost
# scales with the input volume rather than the table size.
_MIN_CHANGED_FRACTION = 0.1
_RETAINED_SNAPSHOTS = 3


@contextmanager
def staged(
    output: Folder, rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[Folder]:
    """Write ``rows`` to a staging directory and yield it. Unpublished files are deleted on exit."""
    staging_dir = (output / "_staging").new_child("batch")
    try:
        staging_dir.fill(rows, partition_by)
        yield staging_dir
    finally:
        staging_dir.discard_if_own()


def build_day_filter(rows: DataFrame, days_col: Column | str) -> Column:
    """Build a partition-pruning filter on ``day`` from the array column ``days_col`` of ``rows``.

    The distinct days are collected to the driver; their number is bounded by the date range.
    """
    days_df = rows.select(explode(days_col).alias("day")).agg(collect_set("day"))
    return col("day").isin(days_df.first()[0])


@dataclass(frozen=True)
class Table:
    """A table appended to by Spark's built-in file sink."""

    name: str
    schema: str
    partition_by: Sequence[str] = field(default=(), kw_only=True)

    @cached_property
    def types(self) -> dict[str, str]:
        return {
            f.name: f.dataType.simpleString() for f in StructType.fromDDL(self.schema)
        }

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def exists(self, output: Folder) -> bool:
        return (output / self.name).exists()

    def read(self, output: Folder) -> DataFrame:
        if not self.exists(output):
            return self.empty(output.spark)
        return output.spark.read.schema(self.schema).parquet((output / self.name).path)

    def empty(self, spark: SparkSession) -> DataFrame:
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.types.items()
        )
        return spark.sql(f"SELECT {null_columns} WHERE false")

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the schema's columns from ``rows`` and cast them to the declared types."""
        return rows.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.types.items()
            )
        )


@dataclass(frozen=True)
class View(Table):
    """A view computed from ``source`` and other tables on each read."""

    source: Table
    query: Callable[[Folder], DataFrame]

    def exists(self, output: Folder) -> bool:
        return self.source.exists(output)

    def read(self, output: Folder) -> DataFrame:
        return self.conform(self.query(output))


@dataclass(frozen=True)
class AppendTable(Table):
    """A table to which each batch is appended exactly once."""

    def write(self, output: Folder, rows: DataFrame, batch_id: int) -> None:
        # A replayed batch must still be fully computed, or stateful operators will not commit.
        with staged(output, self.conform(rows), self.partition_by) as staging_dir:
            self.publish(output, staging_dir, batch_id)

    def publish(self, output: Folder, staging_dir: Folder, batch_id: int) -> None:
        """Move ``staging_dir`` to the batch's partition, unless that partition already exists."""
        if not self._folder(output, batch_id).exists():
            staging_dir.make()
            staging_dir.move_to(self._folder(output, batch_id))

    def forget(self, output: Folder, before: int) -> None:
        """Delete the batches older than ``before`` that were written by this run."""
        for batch_id in self.batch_ids(output, before):
            self._folder(output, batch_id).discard_if_own()

    def read(self, output: Folder, before: int | None = None) -> DataFrame:
        return self.read_batches(output, self.batch_ids(output, before)).drop(BATCH_ID)

    def read_latest(self, output: Folder, before: int | None = None) -> DataFrame:
        """Read only the latest batch."""
        return self.read_batches(output, self.batch_ids(output, before)[-1:]).drop(
            BATCH_ID
        )

    def batch_ids(self, output: Folder, before: int | None = None) -> list[int]:
        """Return the published batch IDs in ascending order."""
        ids = (output / self.name).numbers(BATCH_ID)
        return [batch_id for batch_id in ids if before is None or batch_id < before]

    def read_batches(self, output: Folder, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch_id`` partition column."""
        batched_table = self._with_batch_id
        if not batch_ids:
            return batched_table.empty(output.spark)
        return (
            output.spark.read.schema(batched_table.schema)
            .option("basePath", (output / self.name).path)
            .parquet(*(self._folder(output, batch_id).path for batch_id in batch_ids))
            .selectExpr(*batched_table.columns)
        )

    def size_in_bytes(self, output: Folder, batch_ids: Sequence[int]) -> int:
        return sum(
            self._folder(output, batch_id).size_in_bytes() for batch_id in batch_ids
        )

    @cached_property
    def _with_batch_id(self) -> Table:
        return Table(self.name, f"{self.schema}, {BATCH_ID} bigint")

    def _folder(self, output: Folder, batch_id: int) -> Folder:
        return output / self.name / f"{BATCH_ID}={batch_id}"


@dataclass(frozen=True)
class SnapshotTable(AppendTable):
    """A table fully replaced by each batch. A run expires only the old snapshots it wrote."""

    def publish(self, output: Folder, staging_dir: Folder, batch_id: int) -> None:
        super().publish(output, staging_dir, batch_id)
        self.forget(output, before=self.batch_ids(output)[-_RETAINED_SNAPSHOTS:][0])

    def next_version(self, output: Folder) -> int:
        """Return the batch ID that a non-streaming job uses for the next snapshot."""
        return max(self.batch_ids(output), default=-1) + 1

    def replace(self, output: Folder, rows: DataFrame) -> None:
        self.write(output, rows, self.next_version(output))

    def read(self, output: Folder, before: int | None = None) -> DataFrame:
        return self.read_latest(output, before)


@dataclass(frozen=True)
class KeyedTable(Table):
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    A batch writes only the changed keys, with ``deleted`` set on tombstones. Reads apply the
    changes to the latest snapshot. Accumulated changes are compacted into a new snapshot.
    """

    keys: Sequence[str]

    @cached_property
    def changes(self) -> AppendTable:
        schema = f"{self.schema}, {DELETED} boolean"
        return AppendTable(
            f"{self.name}/changes", schema, partition_by=self.partition_by
        )

    @cached_property
    def snapshots(self) -> SnapshotTable:
        schema = self.changes.schema
        return SnapshotTable(
            f"{self.name}/snapshots", schema, partition_by=self.partition_by
        )

    def write(self, output: Folder, rows: DataFrame, batch_id: int) -> None:
        if DELETED not in rows.columns:
            rows = rows.withColumn(DELETED, lit(False))
        self.changes.write(output, rows, batch_id)
        self._compact_if_due(output, batch_id)

    def read(
        self,
        output: Folder,
        before: int | None = None,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally restricted to the keys in ``matching``.

        ``where`` is applied before merging to prune files, so it may only reference values that
        are the same in every version of a row.
        """
        snapshot_ids, change_ids = self._parts(output, before)
        rows = stack(
            self.snapshots.read_batches(output, snapshot_ids),
            self.changes.read_batches(output, change_ids),
        )
        if where is not None:
            rows = rows.where(where)
        if matching is not None:
            rows = join_null_safe(rows, matching, matching.columns, "left_semi")
        if len(snapshot_ids) + len(change_ids) > 1:
            rows = self._one_row_per_key(rows)
        return self.conform(rows.where(~col(DELETED)))

    def _one_row_per_key(self, rows: DataFrame) -> DataFrame:
        value_columns = [name for name in self.changes.columns if name not in self.keys]
        return rows.groupBy(*self.keys).agg(
            *(max_by(c, BATCH_ID).alias(c) for c in value_columns)
        )

    def _parts(self, output: Folder, before: int | None) -> tuple[list[int], list[int]]:
        snapshot_ids = self.snapshots.batch_ids(output, before)[-1:]
        change_ids = self.changes.batch_ids(output, before)
        return snapshot_ids, [
            i for i in change_ids if not snapshot_ids or i > snapshot_ids[0]
        ]

    def _compact_if_due(self, output: Folder, batch_id: int) -> None:
        interval = int(
            output.spark.conf.get(COMPACT_EVERY_SETTING, str(DEFAULT_COMPACT_EVERY))
        )
        if (batch_id + 1) % interval:
            return
        snapshot_ids, change_ids = self._parts(output, batch_id + 1)
        changed_bytes = self.changes.size_in_bytes(output, change_ids)
        if changed_bytes > _MIN_CHANGED_FRACTION * self.snapshots.size_in_bytes(
            output, snapshot_ids
        ):
            snapshot_df = self.read(output, batch_id + 1).withColumn(
                DELETED, lit(False)
            )
            self.snapshots.write(output, snapshot_df, batch_id)
            # Retain the changes since the previous snapshot for active readers and batch replays.
            self.changes.forget(output, before=max(snapshot_ids, default=-1) + 1)


@dataclass(frozen=True)
class MergedTable(KeyedTable):
    """A keyed table that merges rows with per-column aggregates instead of replacing them.

    A batch writes only its own partial aggregates without reading the table, so its cost is
    independent of table size and batch order does not matter.
    """

    merge: Mapping[str, Callable[[str], Column]]

    def _one_row_per_key(self, rows: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in self.merge.items()
        ]
        return rows.groupBy(*self.keys).agg(*agg_exprs).withColumn(DELETED, lit(False))


@dataclass(frozen=True, eq=False)
class Batch:
    """The rows of one micro-batch or delivery, with read and write access to the job's tables."""

    rows: DataFrame
    batch_id: int
    output: Folder

    def write(self, table: AppendTable | KeyedTable, rows: DataFrame) -> None:
        table.write(self.output, rows, self.batch_id)

    def write_measured(
        self, table: AppendTable, rows: DataFrame, **metrics: Column
    ) -> dict:
        """Write ``rows`` and return the aggregate ``metrics`` observed in the same pass."""
        observation = Observation()
        self.write(table, rows.observe(observation, *alias_columns(metrics)))
        return observation.get

    def write_all(self, *writes: tuple[AppendTable | KeyedTable, DataFrame]) -> None:
        """Write several tables concurrently. If interrupted, a replay completes missing writes."""
        run_concurrently(
            self.output.spark, *(partial(self.write, *write) for write in writes)
        )

    def before(
        self, table: AppendTable | KeyedTable, **filters: DataFrame | Column
    ) -> DataFrame:
        """Read the table as it was before this batch."""
        return table.read(self.output, self.batch_id, **filters)

    def after(
        self, table: AppendTable | KeyedTable, **filters: DataFrame | Column
    ) -> DataFrame:
        """Read the table including this batch's writes."""
        return table.read(self.output, self.batch_id + 1, **filters)

    def written(self, table: AppendTable) -> DataFrame:
        """Read only the rows that this batch wrote to the table."""
        return table.read_batches(self.output, [self.batch_id]).drop(BATCH_ID)
