"""Test corpus queries on the shared tables against SQL, brute-force results and held-out labels."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickflow.llm import queries
from tests.comparing import assert_matches_sql
from tests.llm.corpora import in_any_order
from tests.llm.test_repeats import remove_repeats_brute_force


def read_table_rows(data_dir, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assign_fold(row: dict, num_folds: int) -> int:
    return zlib.crc32(str(row["doc_id"]).encode()) % num_folds


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_vectors,
        queries.near_duplicate_components,
        queries.passage_dedup_digests,
    ],
)
def test_query_matches_equivalent_sql(spark, medium_archive, query):
    assert assert_matches_sql(spark, query, medium_archive)


def test_byte_digests_match_brute_force(spark, small_archive):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(small_archive, "documents")
    ]
    expected = [
        (*counts, len(spans), hashlib.sha256(deduplicated_bytes).hexdigest())
        for *counts, spans, deduplicated_bytes in remove_repeats_brute_force(
            rows, 50, str.encode, bytes
        )
    ]
    assert (
        in_any_order(queries.byte_dedup_digests(spark, small_archive).collect())
        == expected
    )


def test_benchmark_leaks_match_ngram_overlap(spark, medium_archive):
    def extract_ngrams(row: dict) -> set[tuple]:
        words = re.findall(r"\w+", row["text"].lower())
        return set(zip(*(words[offset:] for offset in range(10))))

    benchmark = read_table_rows(medium_archive, "benchmark")
    item_id_by_ngram = {
        ngram: row["item_id"] for row in benchmark for ngram in extract_ngrams(row)
    }
    expected = {
        (row["doc_id"], item_id_by_ngram[ngram])
        for row in read_table_rows(medium_archive, "documents")
        for ngram in extract_ngrams(row) & item_id_by_ngram.keys()
    }
    assert {
        row[:2] for row in queries.benchmark_leaks(spark, medium_archive).collect()
    } == expected


def test_predicts_held_out_quality_without_label_leakage(
    spark, medium_archive, tmp_path
):
    labels = read_table_rows(medium_archive, "labels")
    docs = read_table_rows(medium_archive, "documents")
    scores = {
        row.doc_id: row
        for row in queries.quality_scores(spark, medium_archive).collect()
    }
    held_out_labels = [row for row in labels if assign_fold(row, 4) == 2]
    assert all(
        scores[row["doc_id"]].held_out == (assign_fold(row, 4) == 2) for row in docs
    )
    assert (
        np.mean(
            [
                scores[row["doc_id"]].predicted == row["quality"]
                for row in held_out_labels
            ]
        )
        > 0.97
    )

    for row in held_out_labels:
        row["quality"] = 1 - row["quality"]
    modified_docs = [row | {"lang": "xx", "source": "elsewhere"} for row in docs]
    for name, rows in (("labels", labels), ("documents", modified_docs)):
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    assert {
        row.doc_id: row for row in queries.quality_scores(spark, tmp_path).collect()
    } == scores


def test_predicts_held_out_languages_without_label_leakage(
    spark, medium_archive, tmp_path
):
    docs = read_table_rows(medium_archive, "documents")
    predictions = {
        r.doc_id: r
        for r in queries.language_predictions(spark, medium_archive).collect()
    }
    held_out_docs = [row for row in docs if assign_fold(row, 5) == 0]
    assert all(
        predictions[row["doc_id"]].held_out == (assign_fold(row, 5) == 0)
        for row in docs
    )
    assert (
        np.mean(
            [
                predictions[row["doc_id"]].lang_pred == row["lang"]
                for row in held_out_docs
            ]
        )
        > 0.99
    )

    for row in held_out_docs:
        row["lang"] = "xx"
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")
    assert {
        r.doc_id: r for r in queries.language_predictions(spark, tmp_path).collect()
    } == predictions
