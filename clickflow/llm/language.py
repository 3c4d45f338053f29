"""Language identification with bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of its byte n-grams. The filters share their hash functions and are
bit-sliced: a slot holds one bit per language. The bitwise AND of an n-gram's slots is therefore a
mask of all the languages that contain it. A text's matches are counted per language, each count is
corrected for its filter's false positive rate, and the highest-scoring language is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from clickflow.llm.arrays import GOLDEN_RATIO_64, mix, lengths_to_parent_indices
from clickflow.llm.tasks import Batches, map_batches, sanitize_utf8, with_text_columns
from clickflow.llm.texts import Texts, iter_chunks, sliding_uint64
from clickflow.operators.columns import ensure_parallelism

UNDETERMINED = "und"

# With the default filter size, this limits the broadcast filters to 128 MB.
MAX_LANGUAGES = 1024

_NGRAM_BYTES = (3, 6)
_NUM_HASHES = 2
_COUNT_BATCH_BYTES = 1 << 21
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: bit ``b`` of ``planes[p, slot]`` is for language ``8 * p + b``."""

    languages: list[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that occur in each language.

        Returns NaN for texts without letters, since they have no n-grams.
        """
        popcounts = np.zeros((len(self.planes), len(texts), 8))
        totals = np.zeros((len(texts), 1))
        for counts, hashes in _hash_ngrams(texts):
            probes, row_offsets = (
                _compute_probe_slots(hashes, self.planes.shape[1]),
                lengths_to_parent_indices(counts) * 256,
            )
            totals[:, 0] += counts
            for plane, popcount in zip(self.planes, popcounts):
                masks = reduce(np.bitwise_and, (plane.take(slots) for slots in probes))
                mask_counts = np.bincount(
                    row_offsets + masks, minlength=256 * len(texts)
                )
                popcount += mask_counts.reshape(-1, 256) @ _BYTE_TO_BITS
        totals[totals == 0] = np.nan
        hit_rates = np.hstack(popcounts)[:, : len(self.languages)] / totals
        fp_rates = self.false_positive_rates
        return (hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9)


def fit_language_filters(
    docs: DataFrame,
    sample_bytes: int = 16 << 20,
    slot_bits: int = 20,
    min_relative_rate: float = 0.1,
) -> LanguageFilters:
    """Build a Bloom filter with ``2 ** slot_bits`` slots from the ``text`` of each ``lang``.

    Whole texts are sampled to about ``sample_bytes`` per language; smaller languages use all their
    texts. Rows with a null in either column are ignored. Foreign quotes and mislabelled rows would
    put every n-gram into every filter, so an n-gram is added only if its frequency in a language is
    at least ``min_relative_rate`` times its highest frequency in any language.
    """
    valid = (
        docs.select(sanitize_utf8("lang"), sanitize_utf8())
        .dropna()
        .where(col("text") != "")
    )
    size = octet_length("text")
    draw = pmod(xxhash64("text"), 2**40) / 2**40
    stats_df = valid.groupBy("lang").agg(
        F.sum(size).alias("size"), F.min(draw).alias("least_draw")
    )
    stats = stats_df.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = [row.lang for row in stats]
    planes = np.zeros((-(-len(languages) // 8), 1 << slot_bits), np.uint8)
    if languages:
        rates = lit([max(sample_bytes / row.size, row.least_draw) for row in stats])
        indexed = valid.withColumn(
            "language", array_position(lit(languages), valid.lang) - 1
        )
        sample = ensure_parallelism(
            indexed.where(draw <= rates[col("language")]), col("text")
        )
        masks = _build_filter_masks(
            sample, planes.shape[1], min_relative_rate
        ).toArrow()
        planes[masks["plane"].to_numpy(), masks["slot"].to_numpy()] = masks[
            "mask"
        ].to_numpy()
    density = [
        np.bincount(plane, minlength=256) @ _BYTE_TO_BITS / len(plane)
        for plane in planes
    ]
    return LanguageFilters(
        languages, planes, np.ravel(density)[: len(languages)] ** _NUM_HASHES
    )


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1), based only on the full ``text``.

    The score is the fraction of the text's n-grams found in the predicted language. Ties go to the
    language that sorts first. The result is ``und`` with score 0 if the text is null or has no
    letters, or if no languages were fitted. All rows are preserved; existing columns with those two
    names are overwritten.
    """
    filters_bc = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(chunk: pa.RecordBatch) -> dict:
        labels = [*filters_bc.value.languages, UNDETERMINED]
        scores = np.full((len(chunk), len(labels)), -np.inf)
        if filters_bc.value.languages:
            scores[:, :-1] = filters_bc.value.shares(chunk["text"])
        best = np.where(np.isnan(scores[:, 0]), len(labels) - 1, scores.argmax(axis=1))
        best_scores = scores[np.arange(len(chunk)), best].clip(0, 1)
        return {"lang_pred": pa.array(labels).take(best), "lang_score": best_scores}

    return with_text_columns(docs, predict, "lang_pred string, lang_score double")


def filter_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.35
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``min_score`` for a fitted language.

    Half of a text's n-grams are short, and nearly all of those match its true language, so it
    scores about 0.5 or more. Another language in the same script can score up to a third.
    """
    scored = identify_language(docs.select("text", struct("*").alias("row")), filters)
    is_known = (col("lang_pred") != UNDETERMINED) & (col("lang_score") >= min_score)
    return scored.where(is_known).select("row.*")


def _build_filter_masks(
    sample: DataFrame, num_slots: int, min_relative_rate: float
) -> DataFrame:
    """Compute the ``mask`` for each used ``plane`` and ``slot``: at most a row per filter byte."""

    def count_ngrams(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, _COUNT_BATCH_BYTES):
            for language in chunk["language"].unique():
                texts = chunk["text"].filter(pc.equal(chunk["language"], language))
                for _, hashes in _hash_ngrams(texts):
                    distinct, counts = np.unique(hashes, return_counts=True)
                    columns = [pa.repeat(language, len(counts)), counts]
                    yield pa.record_batch(
                        [*columns, *_compute_probe_slots(distinct, num_slots)], names
                    )

    slot_cols = [f"slot_{probe}" for probe in range(_NUM_HASHES)]
    names = ["language", "count", *slot_cols]
    partial_counts = map_batches(
        sample, count_ngrams, ", ".join(f"{name} long" for name in names)
    )
    counts = partial_counts.groupBy("language", *slot_cols).agg(
        F.sum("count").alias("count")
    )
    totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
    rate = col("count") / col("total")
    relative_rate = rate / F.max(rate).over(Window.partitionBy(*slot_cols))
    return (
        counts.join(broadcast(totals), "language")
        .withColumn("relative_rate", relative_rate)
        .where(col("relative_rate") >= min_relative_rate)
        .select("language", explode(array(*slot_cols)).alias("slot"))
        .groupBy(expr("language DIV 8").alias("plane"), "slot")
        .agg(expr("bit_or(shiftleft(1, int(language % 8)))").alias("mask"))
    )


def _hash_ngrams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the per-text n-gram counts and the n-gram hashes for each n-gram length.

    Texts are lowercased and space-padded, and non-letters are replaced with spaces. Each byte of a
    letter produces one n-gram, which starts at the preceding byte.
    """
    texts = Texts.of(pc.utf8_lower(column), ending=b" " * max(_NGRAM_BYTES))
    is_letter = texts.is_letter()
    padded = np.full(len(texts.data) + 1, ord(" "), np.uint8)
    padded[1:] ^= (texts.data ^ ord(" ")) * is_letter
    starts = np.flatnonzero(is_letter)
    counts = np.diff(np.searchsorted(starts, texts.bounds))
    windows = sliding_uint64(padded)[starts]
    for length in _NGRAM_BYTES:
        yield counts, mix(windows << 8 * (8 - length))


def _compute_probe_slots(hashes: np.ndarray, num_slots: int) -> list[np.ndarray]:
    shift = 64 - (num_slots.bit_length() - 1)
    multipliers = (pow(GOLDEN_RATIO_64, probe, 2**64) for probe in range(_NUM_HASHES))
    return [(hashes * multiplier >> shift).view(np.int64) for multiplier in multipliers]
