"""Five-stage pipeline that converts raw documents into token files for training.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains the Parquet tables ``documents`` and ``benchmark``. Each stage takes
(spark, docs, sf_dir). All but the last return rows of ``docs``, with their columns unchanged.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickflow import build_session
from clickflow.llm.decontamination import split_completion_items, drop_contaminated
from clickflow.llm.language import fit_language_filters, filter_known_languages
from clickflow.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from clickflow.llm.queries import export_tokens, read_table, build_standard_mix
from clickflow.llm.stages import run_stage


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``."""
    return filter_known_languages(docs, fit_language_filters(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (80% similarity on 5-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(percent=80, shingle_words=5))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item."""
    return drop_contaminated(
        docs, split_completion_items(read_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard source mix, emitting each document zero to three times."""
    return build_standard_mix(docs).documents()


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, to token files and return their manifest."""
    return export_tokens(docs, output)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", drop_near_copies),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the manifest of rows in the token files.

    Each stage's result is materialized in the shared directory and released once the next result
    is stored. Without ``output``, the token files are also kept there until the program exits.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        name, stage = stages[-1]
        return run_stage(
            spark, name, lambda: stage(spark, run_stages(stages[:-1]), sf_dir)
        )

    *upstream_stages, (name, export_stage) = STAGES
    return run_stages([*upstream_stages, (name, partial(export_stage, output=output))])


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument(
        "data_dir", help="the folder with the tables documents and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token files")
    args = parser.parse_args()
    manifest_df = run(build_session("corpus pipeline"), args.data_dir, args.output)
    manifest_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
