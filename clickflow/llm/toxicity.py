"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Categories are predicted in order, each by a linear model over hashed word features and the
predicted probabilities of the preceding categories. In-sample probabilities look more accurate
than they will be on unseen texts, so later models are trained on out-of-fold predictions: each
comes from a model that was not trained on that document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickflow.llm.factorization import FactorizationMachine
from clickflow.llm.features import SampleLimit, SparseRows, collect_training_sample
from clickflow.llm.tasks import with_text_columns
from clickflow.llm.texts import Words

_WORD_SLOTS = 1 << 21


@dataclass(frozen=True)
class ToxicityChain:
    """A classifier chain with one 8 MB linear model per category."""

    categories: tuple[str, ...]
    links: tuple[FactorizationMachine, ...]

    def probabilities(self, words: SparseRows) -> np.ndarray:
        """Return predicted probabilities with one row per text and one column per category."""
        predictions = np.zeros((len(words), 0))
        for model in self.links:
            predictions = np.column_stack(
                [
                    predictions,
                    model.probabilities(
                        _append_previous_predictions(words, predictions)
                    ),
                ]
            )
        return predictions


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int = 3,
    sample_limit: SampleLimit = SampleLimit(),
) -> ToxicityChain:
    """Fit a classifier chain on a training sample capped by ``sample_limit``.

    ``categories`` names the 0/1 columns in ``labels``. A document is used for each category it has
    a label for, and rows with a null id or text are excluded. A category with no training data
    scores 0.5.
    """
    if folds < 2 or not categories:
        raise ValueError("a chain needs a category and at least two folds")
    words, targets = collect_training_sample(
        docs, labels, list(categories), _extract_word_features, sample_limit
    )
    fold_ids = np.random.default_rng(0).permutation(len(words)) % folds
    predictions = np.zeros((len(words), 0))
    models = []
    for target in targets.T:
        models.append(_fit_link(words, predictions, target))
        if len(models) < len(categories):
            out_of_fold = np.zeros(len(words))
            for held_out in (fold_ids == fold for fold in range(folds)):
                fold_model = _fit_link(
                    words, predictions, np.where(held_out, np.nan, target)
                )
                held_out_features = _append_previous_predictions(
                    words.take(np.flatnonzero(held_out)), predictions[held_out]
                )
                out_of_fold[held_out] = fold_model.probabilities(held_out_features)
            predictions = np.column_stack([predictions, out_of_fold])
    return ToxicityChain(tuple(categories), tuple(models))


def score_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """Add a ``<category>_score`` column in [0, 1] per category, based only on the full ``text``.

    All rows are preserved and scored independently. Null text is treated as empty. Existing
    columns with the same names are replaced.
    """
    chain_bc = docs.sparkSession.sparkContext.broadcast(chain)
    score_cols = [f"{category}_score" for category in chain.categories]

    def score_chunk(chunk: pa.RecordBatch) -> dict:
        return dict(
            zip(
                score_cols,
                chain_bc.value.probabilities(_extract_word_features(chunk)).T,
            )
        )

    return with_text_columns(
        docs, score_chunk, ", ".join(f"`{name}` double" for name in score_cols)
    )


def _extract_word_features(chunk: pa.RecordBatch) -> SparseRows:
    """Build hashed bag-of-words features.

    Length normalization is mild so that a short toxic passage is still detected in a long text.
    """
    words = Words.normalized(chunk["text"])
    term_counts = SparseRows.of_hashes(words.counts, words.hashes(), _WORD_SLOTS)
    length_norm = np.repeat((0.2 + words.counts / 100) ** 0.25, term_counts.counts)
    return replace(
        term_counts,
        values=(np.sqrt(term_counts.values) / length_norm).astype(np.float32),
    )


def _append_previous_predictions(words: SparseRows, earlier: np.ndarray) -> SparseRows:
    return words.extend(_WORD_SLOTS + np.arange(earlier.shape[1]), 2 * earlier - 1)


def _fit_link(
    words: SparseRows, earlier: np.ndarray, target: np.ndarray
) -> FactorizationMachine:
    """Fit a linear model on the labeled rows, keeping only words predictive of ``target``."""
    labeled_indices = np.flatnonzero(~np.isnan(target))
    predictive_words = words.keep(_is_predictive(words, target)[words.indices])
    step_sizes = np.full(_WORD_SLOTS + earlier.shape[1], 2.0)
    features = _append_previous_predictions(predictive_words, earlier).take(
        labeled_indices
    )
    return FactorizationMachine.fit(
        features, target[labeled_indices], step_sizes, rank=0
    )


def _is_predictive(words: SparseRows, target: np.ndarray) -> np.ndarray:
    """Return a mask of words found in several times more positive texts than expected by chance."""
    positive_counts, negative_counts = (
        np.bincount(
            words.indices[np.repeat(class_mask, words.counts)], minlength=_WORD_SLOTS
        )
        for class_mask in (target >= 0.5, target < 0.5)
    )
    expected = (
        (negative_counts + 0.5)
        * (positive_counts.sum() + 1)
        / (negative_counts.sum() + 1)
    )
    return positive_counts > 2 * expected + 4 * np.sqrt(expected) + 1
