"""Benchmark decontamination: detect training documents that leak test items.

Each question and answer is indexed as a separate BM25 entry. Every document is used as a query,
and block-max WAND retrieves all entries that reach the minimum possible score for a leak, so
retrieval has no false negatives. Because BM25 ignores word order, each candidate is then verified
by the n-gram overlap of its question and answer with the document.

Words are lowercased alphanumeric tokens, so matching ignores whitespace, case and punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    struct,
    xxhash64,
)

from clickflow.llm.arrays import (
    lengths_to_offsets,
    find_in_sorted,
    mix,
    lengths_to_parent_indices,
    ranges,
    rolling_hashes,
    mark_run_starts,
)
from clickflow.llm.bm25 import BlockMaxIndex, CollectionStatistics, compute_word_weights
from clickflow.llm.tasks import Batches, map_batches, sanitize_utf8, with_text_columns
from clickflow.llm.texts import Words, iter_chunks
from clickflow.operators.columns import ensure_parallelism, stack
from clickflow.storage import materialize

# Limits each broadcast index, which is about 20x the size of its text. Larger benchmarks are
# sharded, with one pass over the documents per shard.
SHARD_BYTES = 4 << 20

# Any document may match every item, so cap documents times indexed words per search.
_PAIR_BATCH_SIZE = 1 << 22

_LEAKS_SCHEMA = (
    "leaks array<struct<item_id: long, bm25: double, question_overlap: double, "
    "answer_overlap: double>>"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document leaks a benchmark item.

    The overlap of a question or answer is the fraction of its words covered by n-grams of length
    ``run_words`` that also occur in the document; a shorter part must match in full. At least one
    part must reach ``min_overlap``, and together they must cover ``min_words`` words or the whole
    item, so that a short answer alone does not count as a leak.

    Regardless of overlap, an item is leaked if shared n-grams cover at least ``sure_words`` of its
    words. These n-grams may cross the boundary between question and answer.
    """

    run_words: int = 5
    min_overlap: float = 0.6
    min_words: int = 8
    sure_words: int = 13

    def __post_init__(self) -> None:
        if min(self.run_words, self.min_overlap, self.sure_words) <= 0:
            raise ValueError(f"not a usable rule: {self}")


def split_completion_items(benchmark_df: DataFrame) -> DataFrame:
    """Split each completion item's ``text`` in half to form a question and an answer."""
    words = regexp_extract_all("text", lit(r"\S+"), 0)
    midpoint = ceil(size(words) / 2).cast("int")
    return benchmark_df.select(
        "item_id",
        array_join(F.slice(words, 1, midpoint), " ").alias("question"),
        array_join(F.slice(words, midpoint + 1, midpoint), " ").alias("answer"),
    )


def find_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per document row and benchmark item leaked anywhere in its ``text``.

    ``items_df`` has an integer ``item_id``, a ``question`` and an ``answer``. The result has
    ``doc_id``, ``item_id``, ``bm25``, ``question_overlap`` and ``answer_overlap``. ``bm25`` is the
    score of the best retrieved part, normalized by that part's self-match score.

    Null texts are treated as empty. Empty documents and items never match, and an empty part has
    overlap 0. Null and duplicate IDs pass through unchanged, while identical items are
    deduplicated. Other columns are ignored. Documents are not shuffled.
    """
    df = ensure_parallelism(docs_df.select("doc_id", "text"), col("doc_id"))
    result_dfs = [
        _with_leaks(df, shard)
        for shard in _build_index_shards(items_df, rule, shard_bytes)
    ]
    empty_df = docs_df.sparkSession.createDataFrame([], _LEAKS_SCHEMA).limit(0)
    return stack(df.limit(0), empty_df, *result_dfs).select("doc_id", inline("leaks"))


def drop_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs_df`` that ``find_leaks`` would flag, preserving all columns."""
    df = docs_df.select("text", struct("*").alias("row"))
    for i, shard in enumerate(_build_index_shards(items_df, rule, shard_bytes)):
        # Materialize between shards so that a task never needs two shard indexes at once.
        df = _with_leaks(materialize(df, "clean") if i else df, shard)
        df = df.where(size("leaks") == 0).drop("leaks")
    return df.select("row.*")


def _with_leaks(df: DataFrame, shard: _BenchmarkIndex) -> DataFrame:
    broadcast_shard = df.sparkSession.sparkContext.broadcast(shard)
    return with_text_columns(
        df,
        lambda chunk: {"leaks": broadcast_shard.value.leaks(chunk["text"])},
        _LEAKS_SCHEMA,
    )


def _build_index_shards(
    items_df: DataFrame, rule: LeakRule, shard_bytes: int
) -> Iterator[_BenchmarkIndex]:
    """Yield one index per shard of about ``shard_bytes`` of item text.

    Items are sorted by length within each shard to keep block maxima tight. Weights use statistics
    from the whole benchmark, so sharding does not affect scores.
    """
    parts = array(sanitize_utf8("question"), sanitize_utf8("answer")).alias("parts")
    distinct_df = items_df.select(col("item_id").cast("long"), parts).distinct()
    item_bytes = octet_length(array_join("parts", " "))
    num_shards = -(
        -(distinct_df.select(F.sum(item_bytes)).first()[0] or 0) // shard_bytes
    )
    if not num_shards:
        return
    shard_expr = pmod(xxhash64("item_id", "parts"), num_shards)
    sharded_df = distinct_df.withColumns(
        {"shard": shard_expr, "size": item_bytes}
    ).where(item_bytes > 0)
    term_stats_df = materialize(_count_terms(sharded_df), "terms")
    num_entries, total_words = term_stats_df.select(
        F.sum("openings"), F.sum("uses")
    ).first()
    for shard_id in range(num_shards):
        shard_items = sharded_df.where(col("shard") == shard_id).toArrow()
        sorted_items = shard_items.sort_by(
            [("size", "ascending"), ("item_id", "ascending")]
        )
        words = Words.normalized(sorted_items["parts"].combine_chunks().flatten())
        if len(words.starts):
            shard_terms_df = term_stats_df.where(
                array_contains("shards", shard_id)
            ).select("term", "holders")
            hashes, doc_freqs = map(np.asarray, shard_terms_df.toArrow().columns)
            stats = CollectionStatistics(
                num_entries,
                total_words / num_entries,
                doc_freqs[hashes.view(np.uint64).argsort()],
            )
            yield _BenchmarkIndex(
                sorted_items["item_id"].combine_chunks(), words, rule, stats
            )


def _count_terms(items_df: DataFrame) -> DataFrame:
    """Aggregate statistics per term hash.

    Returns the total occurrences (``uses``), the number of parts containing the term (``holders``)
    or starting with it (``openings``), and the ``shards`` it appears in.
    """

    def emit_occurrences(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            words = Words.normalized(chunk["text"])
            part_indices = lengths_to_parent_indices(words.counts)
            hashes = words.hashes().view(np.int64)
            order = np.lexsort([hashes, part_indices])
            yield pa.record_batch(
                {
                    "shard": chunk["shard"].take(part_indices),
                    "term": hashes[order],
                    "is_new": mark_run_starts(part_indices, hashes[order]),
                    "is_opening": mark_run_starts(part_indices)[order],
                }
            )

    parts_df = items_df.select("shard", explode("parts").alias("text"))
    schema = "shard long, term long, is_new boolean, is_opening boolean"
    by_term = map_batches(parts_df, emit_occurrences, schema).groupBy("term")
    return by_term.agg(
        count("*").alias("uses"),
        count_if("is_new").alias("holders"),
        count_if("is_opening").alias("openings"),
        collect_set("shard").alias("shards"),
    )


class _BenchmarkIndex:
    """A benchmark index. Item ``i`` has its question at part ``2 * i`` and answer at ``2 * i + 1``.

    Term IDs follow hash order in both the index and the collection statistics.
    """

    def __init__(
        self,
        item_ids: pa.Array,
        parts: Words,
        rule: LeakRule,
        stats: CollectionStatistics,
    ) -> None:
        self.item_ids = item_ids
        self.rule = rule
        self.part_words = parts.counts
        hashes = parts.hashes()
        vocabulary, terms = np.unique(hashes, return_inverse=True)
        self.vocabulary = pd.Index(vocabulary)

        # Build n-grams for three spans per item: the question, the answer and their concatenation.
        starts = parts.bounds[:-1].reshape(-1, 2)
        lengths = parts.counts.reshape(-1, 2)
        span_lengths = np.column_stack([lengths, lengths.sum(axis=1)]).ravel()
        self.run_widths, self.run_counts = _get_ngram_widths_and_counts(
            span_lengths, rule
        )
        self.run_bounds = lengths_to_offsets(self.run_counts)
        ngram_starts = ranges(starts[:, [0, 1, 0]].ravel(), self.run_counts)
        self.runs = rolling_hashes(
            hashes, ngram_starts, np.repeat(self.run_widths, self.run_counts)
        )
        self.known_runs = pd.Index(np.unique(self.runs))

        # Normalize each part's weights by its minimum leak score so one threshold applies to all.
        word_weights = compute_word_weights(terms, parts.counts, stats)
        self.least_scores = _compute_score_thresholds(word_weights, parts.counts, rule)
        scaled_weights = word_weights / np.repeat(self.least_scores, parts.counts)
        self.index = BlockMaxIndex.build(terms, parts.counts, scaled_weights)
        self.docs_at_once = max(_PAIR_BATCH_SIZE // len(terms), 1)

    def leaks(self, texts: pa.Array) -> pa.ListArray:
        offsets = range(0, max(len(texts), 1), self.docs_at_once)
        return pa.concat_arrays(
            [self._leaks(texts.slice(offset, self.docs_at_once)) for offset in offsets]
        )

    def _leaks(self, texts: pa.Array) -> pa.ListArray:
        words = Words.normalized(texts)
        hashes = words.hashes()
        doc_indices, item_indices, bm25 = self._retrieved(words, hashes)
        span_indices = (3 * item_indices[:, None] + [0, 1, 2]).ravel()
        span_coverage = self._covered(
            words, hashes, np.repeat(doc_indices, 3), span_indices
        ).reshape(-1, 3)
        part_coverage = span_coverage[:, :2]
        item_coverage = span_coverage[:, 2]
        lengths = self.part_words.reshape(-1, 2)[item_indices]
        overlaps = part_coverage / np.maximum(lengths, 1)
        meets_min_words = part_coverage.sum(axis=1) >= np.minimum(
            self.rule.min_words, lengths.sum(axis=1)
        )
        has_leaked_part = meets_min_words & (
            overlaps.max(axis=1) >= self.rule.min_overlap
        )
        leak_indices = np.flatnonzero(
            has_leaked_part | (item_coverage >= self.rule.sure_words)
        )
        leak_records = pa.StructArray.from_arrays(
            [
                self.item_ids.take(item_indices[leak_indices]),
                bm25[leak_indices],
                *overlaps[leak_indices].T,
            ],
            ["item_id", "bm25", "question_overlap", "answer_overlap"],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(doc_indices[leak_indices], range(len(texts) + 1)),
            leak_records,
        )

    def _retrieved(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Retrieve candidate (document, item) pairs with their best question or answer score.

        The whole document is the query, because leaked n-grams may occur anywhere in it.
        """
        terms = self.vocabulary.get_indexer(hashes)
        doc_term_keys = np.sort(
            (lengths_to_parent_indices(words.counts) << 32 | terms)[
                np.flatnonzero(terms >= 0)
            ]
        )
        doc_term_keys = doc_term_keys[mark_run_starts(doc_term_keys)]
        query_lengths = np.bincount(doc_term_keys >> 32, minlength=len(words.counts))
        doc_indices, part_indices, scores = self.index.search(
            doc_term_keys & 0xFFFFFFFF, query_lengths, 1
        )
        doc_item_keys = doc_indices << 32 | part_indices // 2
        order = np.argsort(doc_item_keys)
        group_starts = np.flatnonzero(mark_run_starts(doc_item_keys[order]))
        max_scores = np.maximum.reduceat(
            (scores * self.least_scores[part_indices])[order], group_starts
        )
        return (
            doc_indices[order[group_starts]],
            part_indices[order[group_starts]] // 2,
            max_scores.round(9),
        )

    def _covered(
        self,
        words: Words,
        hashes: np.ndarray,
        doc_indices: np.ndarray,
        span_indices: np.ndarray,
    ) -> np.ndarray:
        """For each (document, item span) pair, count the span's words covered by shared n-grams."""
        widths = self.run_widths[span_indices]
        doc_ngram_keys = [np.zeros(0, np.uint64)]
        has_match = np.zeros(len(words.counts), bool)
        for width in np.flatnonzero(np.bincount(widths[widths > 0])):
            parent_indices, ngram_starts = words.windows(width)
            ngram_hashes = rolling_hashes(hashes, ngram_starts, width)
            matches = np.flatnonzero(self.known_runs.get_indexer(ngram_hashes) >= 0)
            doc_ngram_keys.append(ngram_hashes[matches] ^ mix(parent_indices[matches]))
            has_match[parent_indices[matches]] = True
        ngram_counts = self.run_counts[span_indices] * has_match[doc_indices]
        pair_indices = lengths_to_parent_indices(ngram_counts)
        ngram_indices = ranges(self.run_bounds[span_indices], ngram_counts)
        is_shared = (
            find_in_sorted(
                np.sort(np.concatenate(doc_ngram_keys)),
                self.runs[ngram_indices] ^ mix(doc_indices[pair_indices]),
            )
            >= 0
        )
        pair_indices = pair_indices[is_shared]
        ngram_indices = ngram_indices[is_shared]
        added_coverage = np.minimum(
            np.diff(ngram_indices, prepend=0), widths[pair_indices]
        )
        return np.bincount(
            pair_indices,
            np.where(
                mark_run_starts(pair_indices), widths[pair_indices], added_coverage
            ),
            len(span_indices),
        )


def _get_ngram_widths_and_counts(
    lengths: np.ndarray, rule: LeakRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram width and count for each text, given its length in words."""
    widths = np.minimum(lengths, rule.run_words)
    return widths, np.where(lengths > 0, lengths - widths + 1, 0)


def _compute_score_thresholds(
    weights: np.ndarray, lengths: np.ndarray, rule: LeakRule
) -> np.ndarray:
    """Compute per-part score thresholds, at least one of which every leaked item reaches.

    In at least one part, a leak covers ``min_overlap`` of the words or half of ``sure_words``. Its
    score is bounded below by the same number of that part's smallest word weights. If that number
    is at least the n-gram width, the match includes a full n-gram, giving a second lower bound:
    the minimum n-gram score plus the smallest weights for the remaining words.
    """
    part_indices = lengths_to_parent_indices(lengths)
    starts = lengths_to_offsets(lengths)[:-1]
    sorted_weights = weights[np.lexsort([weights, part_indices])]
    ranks = ranges(0, lengths)

    def sum_smallest_weights(counts: np.ndarray) -> np.ndarray:
        return np.bincount(
            part_indices, sorted_weights * (ranks < counts[part_indices]), len(lengths)
        )

    widths, ngram_counts = _get_ngram_widths_and_counts(lengths, rule)
    ngram_widths = np.repeat(widths, ngram_counts)
    ngram_scores = np.bincount(
        lengths_to_parent_indices(ngram_widths),
        weights[ranges(ranges(starts, ngram_counts), ngram_widths)],
    )
    min_ngram_scores = np.ones(len(lengths))
    np.minimum.at(
        min_ngram_scores, lengths_to_parent_indices(ngram_counts), ngram_scores
    )

    # The epsilon stops floating-point error from rounding up a product such as 0.28 * 25.
    required_words = np.maximum(np.ceil(rule.min_overlap * lengths - 1e-6), widths)
    required_words = np.minimum(required_words, -(-rule.sure_words // 2))
    ngram_lower_bounds = np.where(
        required_words >= widths,
        min_ngram_scores + sum_smallest_weights(required_words - widths),
        0,
    )
    return np.maximum(sum_smallest_weights(required_words), ngram_lower_bounds)
