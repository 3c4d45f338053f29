"""Tests for near-duplicate grouping against a brute-force all-pairs reference."""

from __future__ import annotations

import random
import string
from itertools import combinations

import numpy as np
import pytest

from clickflow.llm import near_duplicates
from clickflow.llm.arrays import mix
from clickflow.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from clickflow.llm.sketching import compute_similarity_sketches
from tests.llm.corpora import (
    Rows,
    documents,
    apply_random_edits,
    in_any_order,
    generate_text,
    generate_corpus_rows,
    split_words,
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def extract_shingles(text: str | None) -> set[tuple]:
    words = split_words((text or "").translate(_LOWER))
    starts = range(max(len(words) - 4, 1) if words else 0)
    return {tuple(words[start : start + 5]) for start in starts}


def group_duplicates_brute_force(rows: Rows, threshold_pct: int) -> list[tuple]:
    shingles = [extract_shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    valid_indices = [
        i for i, row in enumerate(rows) if row[0] is not None and shingles[i]
    ]
    for a, b in combinations(valid_indices, 2):
        if b not in groups[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_pct * len(shingles[a] | shingles[b]):
            groups[a] |= groups[b]
            for member in groups[b]:
                groups[member] = groups[a]
    min_ids = [min(rows[member][0] for member in group) for group in groups]
    return in_any_order(
        (row[0], len(doc_shingles), root, row[0] == root)
        for row, doc_shingles, root in zip(rows, shingles, min_ids)
    )


def assert_groups_match_brute_force(spark, rows: Rows, threshold_pct: int) -> None:
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(threshold_pct)
    )
    assert in_any_order(groups_df.collect()) == group_duplicates_brute_force(
        rows, threshold_pct
    )


def test_handles_overlapping_edge_case_and_long_documents(spark):
    rng = random.Random(0)
    long_text = generate_text(rng, 100_000)
    rows = [
        (9001, long_text),
        (9002, apply_random_edits(rng, long_text, 50)),
        (9003, long_text[: len(long_text) // 2]),
    ]
    assert_groups_match_brute_force(spark, generate_corpus_rows(seed=1) + rows, 80)


def test_large_clusters_preserve_edges_between_members_far_from_hub(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, 150)]
    while len(texts) < 400:
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(1, 4)))
    rng.shuffle(texts)
    assert_groups_match_brute_force(
        spark, list(enumerate(texts + [texts[0]] * 200)), 85
    )


def test_large_cluster_near_threshold_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(4)
    base_words = generate_text(rng, 200).split()

    def make_variant(doc_id: int) -> str:
        positions = rng.sample(range(len(base_words)), rng.randint(1, 4))
        return " ".join(
            f"x{doc_id}" if n in positions else word
            for n, word in enumerate(base_words)
        )

    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def confirmed_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    rows = [(doc_id, make_variant(doc_id)) for doc_id in range(800)]
    assert_groups_match_brute_force(spark, rows, 85)
    assert sum(pair_counts) < 25 * len(rows)


def test_similarity_threshold_is_exact(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    rows = list(
        enumerate(
            [
                make_text("a", 100),
                make_text("a", 85),
                make_text("b", 100),
                make_text("b", 84),
            ]
        )
    )
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(85)
    ).orderBy("doc_id")
    assert [row.component_id for row in groups_df.collect()] == [0, 0, 2, 3]


def test_handles_empty_table(spark):
    assert_groups_match_brute_force(spark, [], 80)


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    text = generate_text(random.Random(3), 100)
    rows = [
        (5, text),
        (5, text),
        (7, f"{text} more"),
        (7, "Its own."),
        (8, None),
        (9, None),
    ]
    docs_df = documents(spark, [*rows, (None, text), (None, text)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (5, text),
        (7, "Its own."),
        (8, None),
        (9, None),
        (None, text),
        (None, text),
    ]
    assert in_any_order(
        deduplicated_df.select("doc_id", "text").collect()
    ) == in_any_order(expected)


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    num_pairs, num_bins, offset = 300, 160, size // 3
    starts = np.arange(num_pairs)[:, None] * 10 * size + [0, offset]
    elements = mix((starts.reshape(-1, 1) + np.arange(size)).ravel())
    sketches = compute_similarity_sketches(
        elements, np.full(2 * num_pairs, size), num_bins
    )
    assert (sketches >> 32 < 2 * num_bins).all()
    jaccard_estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert jaccard_estimates.std() < 1.1 * (0.25 / num_bins) ** 0.5
