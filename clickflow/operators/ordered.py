"""Skew-tolerant window functions over ordered groups that may be too large for one task.

A standard window sends each group to one task. ``OrderedGroups`` does that only for non-hot keys.
Hot groups are range-partitioned by their sort order into evenly sized slices, regardless of their
distribution over time. Each slice is windowed independently, and one summary row per slice carries
lag/lead values and running totals across slice boundaries. The result is identical to that of a
standard window.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from clickflow.operators.columns import join_null_safe, alias_columns, stack
from clickflow.operators.skew import build_hot_key_predicate
from clickflow.session import get_shuffle_partitions
from clickflow.storage import materialize

# Together with the hot key limit, this bounds the size of the broadcast summaries, which have one
# row per (group, slice).
_MAX_SLICES = 16384
# Slicing takes several passes, so it is only worthwhile at this multiple of the salting threshold.
_SLICING_THRESHOLD_FACTOR = 10
_SLICE_COLUMN = "_slice"


@dataclass(frozen=True, eq=False)
class WindowMeasure(ABC):
    """A window function that can be computed per slice and combined across a group."""

    value: Column | str

    @abstractmethod
    def over(self, window: WindowSpec) -> Column:
        """Evaluate the measure over a window partition that fits in one task."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the aggregate that summarizes a slice for use by other slices."""

    @abstractmethod
    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute the value carried into a slice from the group's slice summaries."""

    @abstractmethod
    def over_slice(self, window: WindowSpec, carry: Column) -> Column:
        """Evaluate the group-wide measure within one slice, using its carried value."""


class Lag(WindowMeasure):
    """The previous row's value, or null on a group's first row."""

    def over(self, window):
        return lag(self.value).over(window)

    def summary(self, sort_key):
        return max_by(self.value, sort_key)

    def carry(self, summary, summary_window):
        return lag(summary).over(summary_window)

    def over_slice(self, window, carry):
        return when(lag(_SLICE_COLUMN).over(window).isNull(), carry).otherwise(
            self.over(window)
        )


class Lead(WindowMeasure):
    """The next row's value, or null on a group's last row."""

    def over(self, window):
        return lead(self.value).over(window)

    def summary(self, sort_key):
        return min_by(self.value, sort_key)

    def carry(self, summary, summary_window):
        return lead(summary).over(summary_window)

    def over_slice(self, window, carry):
        return when(lead(_SLICE_COLUMN).over(window).isNull(), carry).otherwise(
            self.over(window)
        )


class RunningSum(WindowMeasure):
    """The cumulative sum of a non-null value, including the current row."""

    def over(self, window):
        return F.sum(self.value).over(_cumulative_frame(window, Window.currentRow))

    def summary(self, sort_key):
        return F.sum(self.value)

    def carry(self, summary, summary_window):
        return F.sum(summary).over(_cumulative_frame(summary_window, -1))

    def over_slice(self, window, carry):
        return self.over(window) + coalesce(carry, lit(0))


@dataclass(frozen=True, eq=False)
class RunningMax(WindowMeasure):
    """The cumulative maximum of non-null values, including the current row if ``inclusive``."""

    inclusive: bool = True

    def over(self, window):
        return F.max(self.value).over(
            _cumulative_frame(window, Window.currentRow if self.inclusive else -1)
        )

    def summary(self, sort_key):
        return F.max(self.value)

    def carry(self, summary, summary_window):
        return F.max(summary).over(_cumulative_frame(summary_window, -1))

    def over_slice(self, window, carry):
        return greatest(self.over(window), carry)


class GroupSum(WindowMeasure):
    """The group total, repeated on every row."""

    def over(self, window):
        return F.sum(self.value).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        )

    def summary(self, sort_key):
        return F.sum(self.value)

    def carry(self, summary, summary_window):
        return F.sum(summary).over(
            _cumulative_frame(summary_window, Window.unboundedFollowing)
        )

    def over_slice(self, window, carry):
        return carry


def running_count(condition: Column | None = None) -> RunningSum:
    """Return a cumulative count of rows, optionally only those matching ``condition``."""
    return RunningSum(lit(1) if condition is None else when(condition, 1).otherwise(0))


@dataclass(frozen=True, eq=False)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group."""

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame | None
    sliced: DataFrame | None
    slices_in_place: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        sized_by: DataFrame | None = None,
    ) -> OrderedGroups:
        """Group ``df``, slicing any hot groups detected by sampling.

        ``sized_by`` is a cheaper DataFrame to sample that has at least as many rows per key,
        such as the table before parsing.
        """
        is_hot = build_hot_key_predicate(
            df if sized_by is None else sized_by, keys, _SLICING_THRESHOLD_FACTOR
        )
        if is_hot is None:
            return cls(keys, order, df, None)
        return cls(
            keys, order, df.where(~is_hot), _slice(df.where(is_hot), [*keys, *order])
        )

    @classmethod
    def of_few(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Slice every group. Use for a global ordering or keys with fixed, low cardinality."""
        return cls(keys, order, None, _slice(df, [*keys, *order]))

    def annotate(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add one column per measure. Measures in the same call cannot reference each other."""
        whole, sliced = self.whole, self.sliced
        if whole is not None:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            whole = whole.withColumns(
                {name: m.over(window) for name, m in measures.items()}
            )
        if sliced is not None:
            sliced = self._annotate_slices(measures)
        return replace(self, whole=whole, sliced=sliced, slices_in_place=True)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply a transformation, which must not combine rows from different groups."""
        whole, sliced = (
            None if df is None else func(df) for df in (self.whole, self.sliced)
        )
        return replace(self, whole=whole, sliced=sliced)

    def with_columns(self, **columns: Column) -> OrderedGroups:
        return self.transform(lambda df: df.withColumns(columns))

    def where(self, condition: Column) -> OrderedGroups:
        return self.transform(lambda df: df.where(condition))

    def rows(self) -> DataFrame:
        return stack(
            *(
                df.drop(_SLICE_COLUMN)
                for df in (self.whole, self.sliced)
                if df is not None
            )
        )

    def _annotate_slices(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        slice_keys = [*self.keys, _SLICE_COLUMN]
        carry_measures = {
            f"_carry_{name}": measure for name, measure in measures.items()
        }
        sort_key = struct(*self.order)
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        carries = (
            self.sliced.groupBy(*slice_keys)
            .agg(
                *alias_columns(
                    {name: m.summary(sort_key) for name, m in carry_measures.items()}
                )
            )
            .withColumns(
                {
                    name: m.carry(col(name), summary_window)
                    for name, m in carry_measures.items()
                }
            )
        )
        carries = broadcast(materialize(carries, "slice-carries"))
        window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        columns = {
            n: m.over_slice(window, col(f"_carry_{n}")) for n, m in measures.items()
        }
        joined = join_null_safe(self._one_slice_per_task(), carries, slice_keys, "left")
        return joined.withColumns(columns).drop(*carry_measures)

    def _one_slice_per_task(self) -> DataFrame:
        """Place each slice in its own partition.

        The window's hash partitioning would assign several slices to some tasks and none to others.
        """
        if self.slices_in_place:
            return self.sliced
        return self.sliced.repartitionById(_slice_count(self.sliced), _SLICE_COLUMN)


def _cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def _slice_count(df: DataFrame) -> int:
    return min(get_shuffle_partitions(df.sparkSession), _MAX_SLICES)


def _slice(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    partitioned = df.repartitionByRange(_slice_count(df), *sort_columns)
    # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
    return materialize(
        partitioned.withColumn(_SLICE_COLUMN, spark_partition_id()), "slices"
    )
