"""Tests for word- and byte-level substring deduplication against a sliding-window reference."""

from __future__ import annotations

import random
from functools import partial
from itertools import groupby

import numpy as np
import pytest

from clickflow.llm import spans, substrings, suffix_array
from clickflow.llm.parcels import Shuffle
from clickflow.llm.string_sort import multikey_quicksort
from clickflow.llm.substrings import remove_repeated_passages
from clickflow.llm.suffix_array import remove_repeated_bytes
from tests.llm.corpora import (
    Rows,
    documents,
    in_any_order,
    generate_text,
    generate_corpus_rows,
    split_words,
)


def remove_repeats_brute_force(rows: Rows, width: int, split, join) -> list[tuple]:
    sequences = [(doc_id, split(text)) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, tokens in sorted(row for row in sequences if row[0] is not None):
        for start in range(len(tokens) - width + 1):
            min_id_by_window.setdefault(tokens[start : start + width], doc_id)
    results = []
    for doc_id, tokens in sequences:
        is_removed = [False] * len(tokens)
        for start in range(0 if doc_id is None else len(tokens) - width + 1):
            if min_id_by_window[tokens[start : start + width]] < doc_id:
                is_removed[start : start + width] = [True] * width
        runs = [
            list(run)
            for removed, run in groupby(range(len(tokens)), is_removed.__getitem__)
            if removed
        ]
        deduplicated = join(
            token for token, removed in zip(tokens, is_removed) if not removed
        )
        results.append(
            (
                doc_id,
                len(tokens),
                sum(is_removed),
                [(r[0], r[-1] + 1) for r in runs],
                deduplicated,
            )
        )
    return in_any_order(results)


def collect_rows(df) -> list[tuple]:
    return in_any_order(
        (*row[:3], list(map(tuple, row[3])), row[4]) for row in df.collect()
    )


def assert_words_cut(spark, rows: Rows, width: int = 50) -> None:
    expected = remove_repeats_brute_force(
        rows, width, lambda text: tuple(split_words(text)), " ".join
    )
    assert (
        collect_rows(remove_repeated_passages(documents(spark, rows), width))
        == expected
    )


def assert_bytes_cut(spark, rows: Rows, width: int = 50, **settings) -> None:
    expected = remove_repeats_brute_force(
        rows, width, lambda text: (text or "").encode(), bytes
    )
    assert (
        collect_rows(remove_repeated_bytes(documents(spark, rows), width, **settings))
        == expected
    )


both_operators = pytest.mark.parametrize(
    "assert_cut", [assert_words_cut, assert_bytes_cut]
)


@both_operators
@pytest.mark.parametrize("width", [1, 7, 50])
def test_handles_overlapping_and_edge_case_documents(spark, assert_cut, width):
    assert_cut(spark, generate_corpus_rows(seed=width), width)


@both_operators
@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (None, "a b")]], ids=["none", "blank"]
)
def test_handles_empty_and_null_input(spark, assert_cut, rows):
    assert_cut(spark, rows)


@both_operators
def test_removes_duplicate_at_end_of_long_text(spark, assert_cut):
    long_text = generate_text(random.Random(1), 130_000)
    assert_cut(
        spark, [(1, long_text[-2000:]), (2, long_text), (3, long_text[131_000:132_000])]
    )


@both_operators
def test_handles_skew_from_shared_passage_and_duplicate_documents(spark, assert_cut):
    rng = random.Random(2)
    passage = generate_text(rng, 45)
    suffix = generate_text(rng, 8)
    texts = [f"{generate_text(rng, rng.randint(1, 30))} {passage}" for _ in range(400)]
    texts = [f"{text} {rng.choice([suffix, generate_text(rng, 8)])}" for text in texts]
    texts += [texts[7]] * 300
    rng.shuffle(texts)
    spark.conf.set("spark.sql.shuffle.partitions", 16)
    assert_cut(spark, list(enumerate(texts)))


@both_operators
def test_handles_multi_hop_shuffle(spark, assert_cut, monkeypatch):
    for module in (spans, substrings, suffix_array):
        monkeypatch.setattr(module, "Shuffle", partial(Shuffle, fan_out=3))
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert_cut(spark, generate_corpus_rows(seed=3))


def test_minimum_passage_length_is_exact_at_every_alignment(spark):
    rows = []
    for shift in range(26):
        for length in (49, 50):
            passage = [f"w{shift}-{length}-{i}" for i in range(length)]
            for prefix_length in (shift, 3):
                rows.append(
                    (len(rows), " ".join([f"own{len(rows)}"] * prefix_length + passage))
                )
    results = (
        remove_repeated_passages(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.n_removed for row in results] == [0, 0, 0, 50] * 26


def test_handles_equal_suffixes_spanning_many_small_buckets(spark):
    rows = [(doc_id, "ab" * 60 + str(doc_id % 3)) for doc_id in range(60, -60, -1)]
    assert_bytes_cut(
        spark, rows + generate_corpus_rows(seed=4, count=30), bucket_suffixes=64
    )


@pytest.mark.parametrize("count, width", [(0, 5), (1, 1), (500, 3), (3000, 21)])
def test_multikey_quicksort_sorts_and_marks_distinct_strings(count, width):
    rng = np.random.default_rng(count)
    strings = rng.choice(np.uint8([0, 1, 255]), (count, width), p=[0.9, 0.05, 0.05])
    order, is_first_occurrence = multikey_quicksort(strings)
    expected = sorted(map(bytes, strings))
    assert sorted(order) == list(range(count))
    assert list(map(bytes, strings[order])) == expected
    assert list(map(bytes, strings[order[is_first_occurrence]])) == sorted(
        set(expected)
    )
