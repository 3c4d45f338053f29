"""End-to-end tests for the corpus pipeline on synthetic documents."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from clickflow.llm.queries import read_table
from clickflow.llm.token_files import read_token_files
from clickflow.storage import materialize
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    generate_corpus_rows,
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(0)
    item_text = generate_text(rng, 30)
    clean_rows = [
        (n, generate_text(rng, 100), "big" if n < 50 else "small") for n in range(60)
    ]
    texts_to_drop = [
        None,
        "1234 !!!",
        clean_rows[0][1],
        apply_random_edits(rng, clean_rows[55][1], 1),
        f"Kalo {item_text} mi.",
    ]
    rows = clean_rows + [
        (doc_id, text, "small") for doc_id, text in enumerate(texts_to_drop, start=100)
    ]
    extra_columns = {"source": [row[2] for row in rows], "lang": ["xx"] * len(rows)}
    docs_df = documents(spark, [row[:2] for row in rows], **extra_columns)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = spark.createDataFrame([(1, item_text)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    output_rows = corpus_pipeline.run(
        spark, str(tmp_path), f"{tmp_path}/tokens"
    ).collect()

    # The small source's target is 4,000 of the 6,000 words, but it is capped at 3x its 1,000 words.
    copy_counts = Counter(row.doc_id for row in output_rows)
    assert [copy_counts[doc_id] for doc_id in range(50, 60)] == [3] * 10
    assert sorted(copy_counts[doc_id] for doc_id in range(50)) == [0] * 20 + [1] * 30
    assert (
        len(output_rows) == read_token_files(spark, f"{tmp_path}/tokens").count() == 60
    )


def test_language_filter_drops_only_unlabelled_languages_of_same_script(
    spark, large_archive
):
    unlabelled_rows = [
        (
            -1,
            "Morgen gaan wij met de kinderen naar het strand, als het weer mooi blijft.",
        ),
        (-2, "Domani andiamo al mare con i bambini, se il tempo rimane bello."),
        (-3, "Huomenna menemme lasten kanssa rannalle, jos sää pysyy kauniina."),
    ]
    archive_df = read_table(spark, large_archive, "documents")
    docs_df = archive_df.unionByName(
        documents(spark, unlabelled_rows), allowMissingColumns=True
    )
    filtered_df = corpus_pipeline.filter_languages(spark, docs_df, large_archive)
    assert filtered_df.selectExpr("count_if(doc_id < 0)", "count(*)").first() == (
        0,
        archive_df.count(),
    )


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, small_archive):
    rows = [
        *generate_corpus_rows(seed=2, count=20),
        (900, generate_text(random.Random(1), 100_000)),
    ]
    labels = [None if i % 5 == 0 else "xx" for i in range(len(rows))]
    docs_df = documents(spark, rows, lang=labels, source=[None] * len(rows))
    *filters, (_, export) = corpus_pipeline.STAGES
    for _, stage in filters:
        input_df, docs_df = docs_df, materialize(
            stage(spark, docs_df, small_archive), "stage"
        )
        assert docs_df.dtypes == input_df.dtypes and set(docs_df.collect()) <= set(
            input_df.collect()
        )
    export_counts = Counter(
        row.doc_id for row in export(spark, docs_df, small_archive).collect()
    )
    assert export_counts == Counter(row.doc_id for row in docs_df.collect())
    assert export_counts[900] == export_counts[None] == 1


def test_stages_handle_empty_table(spark, small_archive):
    docs_df = documents(spark, [], source=[], lang=[])
    *filters, (_, export) = corpus_pipeline.STAGES
    for _, stage in filters:
        result_df = stage(spark, docs_df, small_archive)
        assert result_df.dtypes == docs_df.dtypes and not result_df.collect()
    assert not export(spark, docs_df, small_archive).collect()
