"""Tests for source mixing against hand-computed targets."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from clickflow.llm.mixing import mix_sources, round_robin_weights
from tests.llm.corpora import documents, in_any_order, split_words

# Sorted by code point with nulls last, so the round-robin weights are 1, 2, 3, 1, 2, 3.
SOURCE_WORDS = {"B": 9000, "a": 3000, "b": 100, "c": 0, "é": 1300, None: 2600}
# Of the 16,000 words, b is capped at 300 and c at 0. That raises é to 3,925, which exceeds its cap
# of 3,900. The remaining 11,800 words are split across the other sources, whose weights sum to 6.
TARGETS = {"B": 11800 / 6, "a": 11800 / 3, "b": 300, "c": 0, "é": 3900, None: 5900}
MAX_DOCUMENT_WORDS = 20


def make_documents_with_source(spark, rows: list[tuple]):
    return documents(spark, [row[:2] for row in rows], source=[row[2] for row in rows])


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    doc_rows = [(-1, None, "c"), (-2, " \t", "c"), (-3, "", "B")]
    for source, remaining_words in SOURCE_WORDS.items():
        while remaining_words:
            num_words = min(remaining_words, rng.randint(1, MAX_DOCUMENT_WORDS))
            doc_rows.append((len(doc_rows), "\n".join(["word"] * num_words), source))
            remaining_words -= num_words
    return doc_rows


@pytest.fixture(scope="module")
def mix(first_session, rows):
    return mix_sources(
        make_documents_with_source(first_session, rows), round_robin_weights([1, 2, 3])
    )


def test_sampled_word_counts_match_capped_targets(mix, rows):
    usage_by_id = {row.doc_id: row for row in mix.usage().collect()}
    sampled_words = Counter()
    assert len(usage_by_id) == len(rows)
    for doc_id, text, source in rows:
        num_words, row = len(split_words(text)), usage_by_id[doc_id]
        assert row[1:4] == (
            num_words,
            SOURCE_WORDS[source],
            pytest.approx(TARGETS[source]),
        )
        assert row.taken in (0, num_words, 2 * num_words, 3 * num_words)
        sampled_words[source] += row.taken
    assert sampled_words == pytest.approx(TARGETS, abs=2 * MAX_DOCUMENT_WORDS)
    assert 16_000 - MAX_DOCUMENT_WORDS < sampled_words.total() <= 16_000


def test_every_mix_prefix_matches_target_proportions(mix):
    mixed_rows = mix.documents(position="position").orderBy("position").collect()
    cumulative_words = Counter()
    assert [row.position for row in mixed_rows] == list(range(len(mixed_rows)))
    for row in mixed_rows:
        cumulative_words[row.source] += len(split_words(row.text))
        expected_words = TARGETS[row.source] * cumulative_words.total() / 16_000
        assert cumulative_words[row.source] == pytest.approx(
            expected_words, abs=2 * MAX_DOCUMENT_WORDS
        )
    copy_counts = {
        row.doc_id: row.taken // row.size for row in mix.usage().collect() if row.taken
    }
    assert Counter(row.doc_id for row in mixed_rows) == copy_counts
    assert mix.documents().columns == mix.docs.columns


def test_mix_depends_on_seed_but_not_partitioning_or_row_order(spark, mix, rows):
    spark.conf.set("spark.sql.shuffle.partitions", 9)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)

    def collect_usage(seed: int) -> list[tuple]:
        other_mix = mix_sources(
            make_documents_with_source(spark, rows[::-1]),
            round_robin_weights([1, 2, 3]),
            seed=seed,
        )
        return in_any_order(other_mix.usage().collect())

    assert (
        collect_usage(seed=0)
        == in_any_order(mix.usage().collect())
        != collect_usage(seed=1)
    )


def test_handles_duplicate_rows_null_ids_and_long_text(spark):
    rows = (
        [(1, "a b", "x")] * 30 + [(None, "a b", "y")] * 10 + [(2, "w " * 200_000, "z")]
    )
    weight = expr("IF(source = 'z', NULL, 1)")
    fraction = 80 / 200_080
    mix = mix_sources(
        make_documents_with_source(spark, rows),
        lambda df: df.withColumn("weight", weight),
        fraction,
    )
    usage_df = mix.usage().groupBy("doc_id").agg(count("*"), F.sum("taken"))
    assert in_any_order(usage_df.collect()) == [(1, 30, 40), (2, 1, 0), (None, 10, 40)]
    assert Counter(row.source for row in mix.documents().collect()) == {
        "x": 20,
        "y": 20,
    }


@pytest.mark.parametrize("blank", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_empty_input_produces_empty_mix(spark, blank):
    mix = mix_sources(
        make_documents_with_source(spark, blank), round_robin_weights([1])
    )
    assert in_any_order(mix.usage().collect()) == [(1, 0, 0, 0, 0)] * len(blank)
    assert not mix.documents().collect()
