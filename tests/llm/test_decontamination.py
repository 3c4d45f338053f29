"""Tests for BM25 retrieval against exhaustive scoring, and for leak detection on synthetic data."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from clickflow.llm.bm25 import BlockMaxIndex
from clickflow.llm.decontamination import (
    LeakRule,
    split_completion_items,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpora import documents, apply_random_edits, in_any_order, generate_text

ITEM_SCHEMA = "item_id long, question string, answer string"
SYLLABLES = "ka lo mi ne ru sa ti vé do gu pe zi"


def compute_exhaustive_scores(entries: list[list[int]], query: set[int]) -> list[float]:
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    mean_length = sum(map(len, entries)) / len(entries)

    def bm25(entry: list[int], terms: set[int]) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        return sum(
            math.log(
                1 + (len(entries) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            * (2.2 * term_freq / (term_freq + length_norm))
            for term, term_freq in Counter(entry).items()
            if term in terms
        )

    return [bm25(entry, query) / bm25(entry, set(entry)) for entry in entries]


@pytest.mark.parametrize("threshold", [0.05, 0.4, 0.75, 1.0])
def test_block_max_wand_matches_exhaustive_scoring(threshold):
    rng = random.Random(0)
    terms = range(150)
    zipf_weights = [1 / (rank + 1) for rank in range(150)]
    entries = [
        rng.choices(terms, zipf_weights, k=rng.randint(1, 30)) for _ in range(90)
    ]
    entries.append(list(terms))
    queries = [
        set(rng.choices(terms, zipf_weights, k=rng.randint(0, 120))) for _ in range(150)
    ]
    expected = {
        (query_id, entry_id): score
        for query_id in range(len(queries))
        for entry_id, score in enumerate(
            compute_exhaustive_scores(entries, queries[query_id])
        )
        if score >= threshold - 1e-9
    }

    def to_ragged(rows):
        return np.array([term for row in rows for term in row]), np.array(
            list(map(len, rows))
        )

    query_ids, entry_ids, scores = BlockMaxIndex.build(*to_ragged(entries)).search(
        *to_ragged(queries), threshold
    )
    assert expected and len(scores) == len(expected)
    assert dict(
        zip(zip(query_ids.tolist(), entry_ids.tolist()), scores)
    ) == pytest.approx(expected)


@pytest.fixture
def planted(spark):
    rng = random.Random(1)

    def make_text(num_words: int) -> str:
        return generate_text(rng, num_words, SYLLABLES)

    items = [(item_id, make_text(24), make_text(10)) for item_id in range(40)]
    items += [
        (40, make_text(400), make_text(100)),
        (41, make_text(20), "Yes."),
        (42, make_text(15), None),
    ]
    items += [items[0], (None, make_text(20), ""), (43, None, None), (44, "?!", "")]
    item_texts = [" ".join(filter(None, item[1:])) for item in items]
    leaks = {
        (1, 0): f"{make_text(70)} {item_texts[0]} {make_text(200)}",
        (2, 1): item_texts[1].upper().replace(" ", ",\n “"),
        (3, 2): f"{make_text(50)} {apply_random_edits(rng, item_texts[2], 2)}",
        (4, 3): f"{items[3][1]} {make_text(100)}",
        (5, 4): f"{make_text(120_000)} {item_texts[4]}",
        (6, 40): f"{make_text(33)} {item_texts[40]}",
        (7, 41): item_texts[41],
        (None, 42): item_texts[42],
        (8, None): item_texts[44],
    }
    scrambled = " ".join(sorted(item_texts[5].split()))
    prefix = " ".join(item_texts[6].split()[:6])
    clean_rows = list(
        enumerate(
            [make_text(5000), scrambled, prefix, "Yes.", "?!", "", None], start=20
        )
    )
    contaminated_rows = [(doc_id, text) for (doc_id, _), text in leaks.items()]
    docs_df = documents(
        spark, contaminated_rows + contaminated_rows[:1] + clean_rows + clean_rows[:1]
    )
    return (
        docs_df,
        spark.createDataFrame(items, ITEM_SCHEMA),
        [*leaks, (1, 0)],
        clean_rows + clean_rows[:1],
    )


@pytest.mark.parametrize("shard_bytes", [6000, 1 << 20])
def test_finds_injected_leaks_without_false_positives(planted, shard_bytes):
    docs_df, items_df, expected_leaks, _ = planted
    leaks = find_leaks(docs_df, items_df, shard_bytes=shard_bytes).collect()
    assert in_any_order(row[:2] for row in leaks) == in_any_order(expected_leaks)
    overlaps = {row.doc_id: (row.question_overlap, row.answer_overlap) for row in leaks}
    assert (overlaps[1], overlaps[4], overlaps[7], overlaps[None]) == (
        (1, 1),
        (1, 0),
    ) * 2


@pytest.mark.parametrize("shard_bytes", [6000, 1 << 20])
def test_drop_contaminated_preserves_clean_rows_and_columns(planted, shard_bytes):
    docs_df, items_df, _, clean_rows = planted
    clean_df = drop_contaminated(docs_df, items_df, shard_bytes=shard_bytes)
    assert clean_df.columns == docs_df.columns
    assert in_any_order(clean_df.select("doc_id", "text").collect()) == in_any_order(
        clean_rows
    )


def test_finds_item_at_any_offset_in_document(spark):
    rng = random.Random(2)
    texts = [(item_id, generate_text(rng, 64, SYLLABLES)) for item_id in range(20)]
    benchmark_df = spark.createDataFrame(
        [*texts, (20, None)], "item_id long, text string"
    )
    items_df = split_completion_items(benchmark_df)
    docs_df = documents(
        spark, [(n, "a " * n + texts[0][1] + " a" * (n % 7)) for n in range(200)]
    )
    leaks = find_leaks(docs_df, items_df).collect()
    assert in_any_order(leaks) == in_any_order(
        (n, 0, 1.0, 1.0, 1.0) for n in range(200)
    )


def count_covered_words(words: list[str], text: str, ngram_size: int) -> int:
    width = min(len(words), ngram_size)
    spans = (range(start, start + width) for start in range(len(words) - width + 1))
    matches = (
        span
        for span in spans
        if f" {' '.join(words[span.start : span.stop])} " in f" {text} "
    )
    return len(set().union(*matches))


def find_leaks_brute_force(
    rows: list[tuple], items: list[tuple], rule: LeakRule
) -> list[tuple]:
    leaks = []
    for (doc_id, text), (item_id, question, answer) in product(rows, items):
        parts = question.split(), answer.split()
        covered_counts = [
            count_covered_words(part, text, rule.run_words) for part in parts
        ]
        overlaps = [
            count / max(len(part), 1) for count, part in zip(covered_counts, parts)
        ]
        has_min_words = sum(covered_counts) >= min(rule.min_words, sum(map(len, parts)))
        total_covered = count_covered_words(parts[0] + parts[1], text, rule.run_words)
        if (
            has_min_words and max(overlaps) >= rule.min_overlap
        ) or total_covered >= rule.sure_words:
            leaks.append((doc_id, item_id, *overlaps))
    return in_any_order(leaks)


def make_partial_quotes() -> tuple[list[tuple], list[tuple]]:
    """Build documents quoting part of a question or answer: standalone, embedded or fragmented."""
    rng = random.Random(3)

    def make_text(num_words: int) -> str:
        return generate_text(rng, num_words, SYLLABLES)

    sizes = [
        (8, 7),
        (20, 20),
        (30, 29),
        (40, 10),
        (15, 0),
        (0, 12),
        (20, 2),
        (3, 2),
        (150, 70),
    ]
    items = [
        (item_id, make_text(q_len), make_text(a_len))
        for item_id, (q_len, a_len) in enumerate(sizes)
    ]
    items += [
        (item_id, "ka lo " * 6 + make_text(8), make_text(20))
        for item_id in range(20, 24)
    ]
    texts = []
    for item, field_index, fraction in product(items, (1, 2), (0.3, 0.5, 0.6, 0.8, 1)):
        words = item[field_index].split()
        count = math.ceil(fraction * len(words))
        quote = words[rng.choice([0, len(words) - count]) :][:count]
        fragments = [" ".join(quote[start : start + 5]) for start in range(0, count, 5)]
        texts += [" ".join(quote), " ".join([make_text(90), *quote, make_text(90)])]
        texts.append(f" {'a ' * 140}".join(fragments))
    return list(enumerate(texts)), items


@pytest.mark.parametrize(
    "rule", [LeakRule(), LeakRule(run_words=2, min_overlap=0.25), LeakRule(run_words=9)]
)
def test_partial_quote_detection_matches_brute_force(spark, rule):
    rows, items = make_partial_quotes()
    leaks_df = find_leaks(
        documents(spark, rows), spark.createDataFrame(items, ITEM_SCHEMA), rule
    )
    expected = find_leaks_brute_force(rows, items, rule)
    assert expected and in_any_order(leaks_df.drop("bm25").collect()) == expected


@pytest.mark.parametrize("rule", [LeakRule(), LeakRule(run_words=9)])
def test_finds_13_gram_overlap_at_any_offset_in_item(spark, rule):
    rng = random.Random(4)
    texts = [(size, generate_text(rng, size, SYLLABLES)) for size in (59, 500)]
    items_df = split_completion_items(
        spark.createDataFrame(texts, "item_id long, text string")
    )
    quotes = [
        (size, text.split()[start : start + count])
        for (size, text), count in product(texts, (12, 13, 34, 149))
        for start in range(size - count + 1)
    ]
    docs_df = documents(
        spark, [(n, " ".join(words)) for n, (_, words) in enumerate(quotes)]
    )
    expected = [
        (n, item_id) for n, (item_id, words) in enumerate(quotes) if len(words) >= 13
    ]
    assert (
        sorted(row[:2] for row in find_leaks(docs_df, items_df, rule).collect())
        == expected
    )


@pytest.mark.parametrize("shard_bytes", [1500, 1 << 20])
def test_scores_use_global_statistics_regardless_of_sharding(spark, shard_bytes):
    rng = random.Random(5)
    items = [
        (n, generate_text(rng, 14 + n), generate_text(rng, 20 * (n % 2)))
        for n in range(16)
    ]
    entries = [part.split() for item in items for part in item[1:] if part]
    quotes = {n: question.split()[:13] for n, question, answer in items if not answer}
    expected = {
        n: compute_exhaustive_scores(entries, set(words))[
            entries.index(items[n][1].split())
        ]
        for n, words in quotes.items()
    }
    docs_df = documents(spark, [(n, " ".join(words)) for n, words in quotes.items()])
    leaks_df = find_leaks(
        docs_df, spark.createDataFrame(items, ITEM_SCHEMA), shard_bytes=shard_bytes
    )
    assert {row.item_id: row.bm25 for row in leaks_df.collect()} == pytest.approx(
        expected
    )


def test_ignores_items_without_words(spark):
    items_df = spark.createDataFrame([(1, "?!", None)], ITEM_SCHEMA)
    assert not find_leaks(documents(spark, [(1, "?!")]), items_df).collect()


def test_handles_empty_tables(spark, planted):
    docs_df, items_df, _, _ = planted
    assert not find_leaks(documents(spark, []), items_df).collect()
    assert (
        drop_contaminated(docs_df, spark.createDataFrame([], ITEM_SCHEMA)).count()
        == docs_df.count()
    )
