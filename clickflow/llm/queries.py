"""Queries that run each corpus operator with its production settings on one data directory.

The directory holds the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id,
embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, floor, length, log2, sha2, size

from clickflow.llm.decontamination import split_completion_items, find_leaks
from clickflow.llm.language import fit_language_filters, identify_language
from clickflow.llm.mixing import MixPlan, mix_sources, round_robin_weights
from clickflow.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from clickflow.llm.quality import fit_quality_model, score_quality
from clickflow.llm.search import quantize_embeddings, search_top_k
from clickflow.llm.substrings import remove_repeated_passages
from clickflow.llm.suffix_array import remove_repeated_bytes
from clickflow.llm.token_files import read_token_files, write_token_files
from clickflow.llm.toxicity import fit_toxicity_chain, score_toxicity
from clickflow.operators.columns import ensure_parallelism
from clickflow.storage import scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that leak a benchmark item, with the item and the amount of overlap."""
    items = split_completion_items(read_table(spark, data_dir, "benchmark"))
    return find_leaks(read_table(spark, data_dir, "documents"), items)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training.

    The only metadata feature is the log2 bucket of the recorded length. Language and source are
    excluded to avoid biasing scores by a document's origin.
    """
    length_class = floor(log2(coalesce("n_chars", length("text"))))
    docs = read_table(spark, data_dir, "documents").withColumn(
        "length_class", length_class
    )
    held_out = _is_in_fold(2, of=4)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = fit_quality_model(docs, labels, metadata=["length_class"])
    score = col("quality_score")
    return score_quality(ensure_parallelism(docs, col("doc_id")), model).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.7).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors of every 50th id by quantized inner product, excluding self."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"), scale=256)
    return search_top_k(
        vectors.where(col("vec_id") % 50 == 0), vectors, k=5, skip_own_id=True
    )


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with round-robin source weights 1, 2, 3 and at most three epochs.

    The word budget equals the total word count of ``docs``.
    """
    return mix_sources(
        docs, round_robin_weights([1, 2, 3]), budget_share=1.0, max_epochs=3
    )


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix uses from each document."""
    return build_standard_mix(read_table(spark, data_dir, "documents")).usage()


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% similarity of five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def passage_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return per-document counts and digests."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=50
    )
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, of=5)
    filters = fit_language_filters(docs.where(~held_out))
    return identify_language(ensure_parallelism(docs, col("doc_id")), filters).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each document is toxic, weighting a false negative as two false positives.

    The labels cover two kinds of unwanted text, so the classifier chain predicts junk first and
    then toxicity.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").withColumn(
        "junk", 1 - col("quality")
    )
    chain = fit_toxicity_chain(docs, labels, ["junk", "toxic"])
    scored = score_toxicity(ensure_parallelism(docs, col("doc_id")), chain)
    is_toxic = (col("toxic_score") > 1 / 3).alias("toxic")
    return scored.select("doc_id", is_toxic, "toxic_score", "junk_score")


def byte_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte strings seen in earlier documents; return per-document counts and digests."""
    deduped = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=50
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def export_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token files, then read back each document's location and checksum.

    If ``output`` is omitted, the files stay in shared scratch storage until the program exits.
    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    output = output or scratch_folder(docs.sparkSession, "tokens").path
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs, output, tokenizer_path, END_OF_DOCUMENT_ID)
    return read_token_files(docs.sparkSession, output, with_ids=False)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus to token files; return each document's location and token id checksum."""
    return export_tokens(read_table(spark, data_dir, "documents"))


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
