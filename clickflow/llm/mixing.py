"""Mix sources to target weights by weighted fair queueing, using only built-in Spark functions.

Each source is a queue of its shuffled documents, repeated once per epoch. A document's virtual
finish time is the source's cumulative word count, including that document, divided by the source's
target. Sorting all queues by that time interleaves them so that every prefix of the mix has the
target proportions, to within one document per source. The mix is the longest prefix within budget.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from clickflow.llm.prefix_sums import with_exclusive_prefix_sums
from clickflow.llm.stages import join_aggregate, run_stage
from clickflow.operators.joins import skew_join
from clickflow.session import get_shuffle_partitions
from clickflow.storage import materialize

WeightFunction = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sum each source's queue in this many slices per task, to spread skewed sources across tasks.
_SLICES_PER_TASK = 4


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that cycles ``weights`` over sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_exclusive_prefix_sums(
            sources, [asc_nulls_last("source")], rank=lit(1)
        )
        return ranked.withColumn(
            "weight", lit(list(weights))[col("rank") % len(weights)]
        )

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A planned mix of ``docs``.

    ``queue`` has one row per document and epoch. Its ``position`` is null unless it is selected.
    """

    docs: DataFrame
    queue: DataFrame
    seed: int

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and words ``taken`` per row."""
        words_taken = (col("size") * count("position")).alias("taken")
        per_row = self.queue.groupBy("row", "doc_id", "size", "source_size", "target")
        return per_row.agg(words_taken).drop("row")

    def documents(self, position: str | None = None) -> DataFrame:
        """Return the selected rows with all their columns, repeated once per selection.

        ``position`` names a column to add or overwrite with the row's zero-based index in the mix.
        """
        join_keys = ["id_hash", "shuffled"]
        id_hash = xxhash64("doc_id").alias("id_hash")
        contents = self.docs.select(
            id_hash, _shuffle_key(self.seed), struct("*").alias("row")
        )
        selected = self.queue.select(id_hash, "shuffled", "position").dropna()
        mixed = skew_join(selected, contents.dropDuplicates(join_keys), join_keys)
        if position:
            mixed = mixed.withColumn(
                "row", col("row").withField(position, col("position"))
            )
        return mixed.select("row.*")


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` of the words in ``docs`` (``doc_id``, ``text``, ``source``).

    ``weight_fn`` adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``. The
    budget is allocated by weight, with each target capped at ``max_epochs`` times the source size
    and any excess redistributed. The mix is deterministic for the same rows and ``seed``.

    Sizes are word counts, 0 for a null text; rows without words are never selected. A null source
    is treated as a regular source, and a null weight as zero. Each row is a separate document, even
    if its id is null or duplicated. Ties in finish time are broken by source.
    """
    if max_epochs < 1 or budget_share < 0:
        raise ValueError(
            "a mix needs at least one epoch and a budget that is not negative"
        )
    spark = docs.sparkSession

    def build_plan() -> DataFrame:
        doc_sizes = materialize(_compute_document_sizes(docs, seed), "sizes")
        slices = doc_sizes.groupBy("queue", "slice").agg(
            F.sum("size").alias("slice_size")
        )
        slices = materialize(slices, "slices")
        sources = slices.groupBy("queue.source").agg(
            F.sum("slice_size").alias("source_size")
        )
        targets, budget = _compute_source_targets(
            weight_fn(sources), budget_share, max_epochs
        )
        return _apply_budget(
            _build_fair_queue(doc_sizes, slices, targets, max_epochs), budget
        )

    return MixPlan(docs, run_stage(spark, "mix", build_plan), seed)


def _shuffle_key(seed: int) -> Column:
    hashed = xxhash64(lit(seed), "doc_id", "source", isnull("source"), "text")
    return shiftrightunsigned(hashed, 1).alias("shuffled")


def _compute_document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    """Replace texts with word counts. ``queue`` wraps the source as a null-safe join key."""
    slice_bits = (
        _SLICES_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    ).bit_length()
    return docs.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        struct("source").alias("queue"),
        regexp_count(coalesce("text", lit("")), lit(_WORD_PATTERN))
        .cast("long")
        .alias("size"),
        _shuffle_key(seed),
    ).withColumn("slice", shiftright("shuffled", 63 - slice_bits))


def _compute_source_targets(
    weighted: DataFrame, budget_share: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return the ``target`` word count of each ``queue``, and the sum of all targets."""
    weight = greatest(col("weight").cast("double"), lit(0.0)).alias("weight")
    sources = materialize(weighted.select("source", "source_size", weight), "sources")
    weight, cap = col("weight"), col("source_size") * float(max_epochs)
    words_per_weight, prev_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= words_per_weight * weight)
        num_capped, total_words, capped_words, uncapped_weight = (
            total or 0
            for total in sources.select(
                count_if(is_capped),
                F.sum("source_size"),
                F.sum(when(is_capped, cap)),
                F.sum(when(~is_capped, weight)),
            ).first()
        )
        if num_capped <= prev_capped or not uncapped_weight:
            break
        prev_capped = num_capped
        words_per_weight = (budget_share * total_words - capped_words) / uncapped_weight
    target = least(cap, words_per_weight * weight).alias("target")
    targets = sources.select(struct("source").alias("queue"), "source_size", target)
    return targets, budget_share * total_words if uncapped_weight else capped_words


def _build_fair_queue(
    doc_sizes: DataFrame, slices: DataFrame, targets: DataFrame, max_epochs: int
) -> DataFrame:
    """Return one row per document and ``epoch``, with its virtual ``finish`` time if defined."""
    queue_window = Window.partitionBy("queue").orderBy("slice")
    slice_window = Window.partitionBy("queue", "slice").orderBy(
        "shuffled", "doc_id", "row"
    )
    offset = F.sum("slice_size").over(queue_window) - col("slice_size")
    slice_offsets = slices.join(targets, "queue").withColumn("base", offset)
    cumulative_words = col("epoch") * col("source_size") + col("through")
    return (
        join_aggregate(doc_sizes, slice_offsets, ["queue", "slice"])
        .withColumn("through", col("base") + F.sum("size").over(slice_window))
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn(
            "finish", when(col("size") > 0, try_divide(cumulative_words, "target"))
        )
        .drop("slice", "slice_size", "base", "through")
    )


def _apply_budget(queue: DataFrame, budget: float) -> DataFrame:
    order = [asc_nulls_last("finish"), "queue", "epoch", "shuffled", "row"]
    ranked = with_exclusive_prefix_sums(
        queue, order, position=lit(1), words_before=col("size")
    )
    in_budget = col("finish").isNotNull() & (
        col("words_before") + col("size") <= budget
    )
    return ranked.withColumn("position", when(in_budget, col("position"))).drop(
        "words_before"
    )
