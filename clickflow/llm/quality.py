"""Document quality scoring with a factorization machine.

The features are hashed words, structural text statistics, and hashed metadata. Low-rank factors
model pairwise interactions, so the model can learn, for example, that a high symbol ratio is
acceptable alongside some words but not others. Scoring time is still linear in the text length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from clickflow.llm.arrays import (
    lengths_to_parent_indices,
    rolling_hashes,
    mark_run_starts,
)
from clickflow.llm.factorization import FactorizationMachine
from clickflow.llm.features import SampleLimit, SparseRows, collect_training_sample
from clickflow.llm.tasks import with_text_columns
from clickflow.llm.texts import Words

# Feature vector layout: words, then metadata, then structural statistics.
_WORD_SLOTS = 1 << 17
_METADATA_SLOTS = 1 << 14
_NUM_STATISTICS = 13
_STATISTICS_OFFSET = _WORD_SLOTS + _METADATA_SLOTS


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorization machine and its metadata columns. Its size depends only on rank."""

    machine: FactorizationMachine
    metadata: tuple[str, ...]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 8,
    sample_limit: SampleLimit = SampleLimit(),
) -> QualityModel:
    """Fit a quality classifier on a sample of ``docs`` capped by ``sample_limit``.

    ``labels`` holds a ``quality`` of 0 or 1 per ``doc_id``. ``metadata`` lists columns of ``docs``
    to use as categorical features, with null as its own category. Rows with a null id, text or
    label are ignored. A model fitted on no rows always scores 0.5.
    """
    inputs = {"categories": _hash_metadata(metadata)}
    features, targets = collect_training_sample(
        docs, labels, ["quality"], _extract_features, sample_limit, **inputs
    )
    # Individual words are weak signals; with a large step size, rare words would overfit.
    step_sizes = np.repeat([0.1, 0.5], [_WORD_SLOTS, _METADATA_SLOTS + _NUM_STATISTICS])
    fm = FactorizationMachine.fit(features, targets[:, 0], step_sizes, rank)
    return QualityModel(fm, tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``, the probability of label 1 given the full ``text`` and the metadata.

    All rows are kept and scored independently. Null text is treated as empty. An existing
    ``quality_score`` column is replaced.
    """
    broadcast_fm = docs.sparkSession.sparkContext.broadcast(model.machine)
    return with_text_columns(
        docs,
        lambda chunk: {
            "quality_score": broadcast_fm.value.probabilities(_extract_features(chunk))
        },
        "quality_score double",
        categories=_hash_metadata(model.metadata),
    )


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = (xxhash64(lit(name), col(name).cast("string")) for name in metadata)
    return array(*(_WORD_SLOTS + pmod(h, _METADATA_SLOTS) for h in hashes)).cast(
        "array<long>"
    )


def _extract_features(chunk: pa.RecordBatch) -> SparseRows:
    words = Words.between_spaces(chunk["text"])
    hashes = words.hashes()
    bag = SparseRows.of_hashes(words.counts, hashes, _WORD_SLOTS)
    l2_normalized = np.sqrt(
        bag.values / np.repeat(words.counts, bag.counts), dtype=np.float32
    )
    categories = np.asarray(chunk["categories"].flatten()).reshape(len(chunk), -1)
    statistics = _compute_text_statistics(words, hashes, bag)
    stat_slots = np.broadcast_to(
        _STATISTICS_OFFSET + np.arange(_NUM_STATISTICS), statistics.shape
    )
    return replace(bag, values=l2_normalized).extend(
        np.hstack([categories, stat_slots]),
        np.hstack([np.ones(categories.shape), statistics]),
    )


def _compute_text_statistics(
    words: Words, hashes: np.ndarray, bag: SparseRows
) -> np.ndarray:
    """Return one row of structural statistics per text, each scaled to roughly unit magnitude."""
    texts = words.texts
    data = words.texts.data
    doc_indices = lengths_to_parent_indices(words.counts)
    is_letter = texts.is_letter()
    is_digit = texts.is_digit()
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    is_symbol = ~(is_letter | is_digit | is_period_or_comma) & (data > ord(" "))
    trigram_doc_indices, trigram_starts = words.windows(3)
    trigram_hashes = (rolling_hashes(hashes, trigram_starts, 3) >> 24).view(np.int64)
    trigram_keys = np.sort(trigram_doc_indices << 40 | trigram_hashes)

    def byte_ratio(mask: np.ndarray) -> np.ndarray:
        return texts.count(mask) / texts.lengths

    def word_ratio(matched_doc_indices: np.ndarray) -> np.ndarray:
        return np.bincount(matched_doc_indices, minlength=len(bag)) / np.maximum(
            words.counts, 1
        )

    ratios = [
        byte_ratio(data - ord("A") < 26),
        byte_ratio(is_digit),
        byte_ratio(is_symbol),
        byte_ratio(data == ord("\n")),
        word_ratio(doc_indices[is_period_or_comma[words.ends - 1]]),
        word_ratio(doc_indices[is_symbol[words.ends - 1]]),
        word_ratio(doc_indices[~is_letter[words.starts]]),
        word_ratio(doc_indices[words.ends - words.starts <= 3]),
        word_ratio(doc_indices[words.ends - words.starts > 20]),
        word_ratio(doc_indices[~mark_run_starts(doc_indices, hashes)]),
        word_ratio(trigram_keys[~mark_run_starts(trigram_keys)] >> 40),
        np.maximum(bag.reduce(bag.values, np.maximum) - 1, 0)
        / np.maximum(words.counts, 1),
    ]
    return np.column_stack([*(2 * np.sqrt(ratios)), np.log1p(words.counts) / 8])
