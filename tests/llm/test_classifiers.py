"""Tests for the language, quality and toxicity classifiers on held-out documents."""

from __future__ import annotations

import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from clickflow.llm import toxicity
from clickflow.llm.factorization import FactorizationMachine
from clickflow.llm.features import SampleLimit, SparseRows, collect_training_sample
from clickflow.llm.language import (
    fit_language_filters,
    identify_language,
    filter_known_languages,
)
from clickflow.llm.quality import fit_quality_model, score_quality
from clickflow.llm.queries import read_table
from clickflow.llm.toxicity import fit_toxicity_chain, score_toxicity
from tests.llm.corpora import documents, generate_text

# Synthetic languages: more than eight, so that the filters need a second plane.
SYLLABLES = {
    "aa": "ka lo mi ne",
    "bb": "str eng wick ham",
    "cc": "ção inh ões lha",
    "dd": "жи ко ве да",
    "ee": "φι λο σο θε",
    "ff": "山 川 田 中",
    "gg": "uu ää öö yy",
    "hh": "zq xj qz jx",
    "ii": "bab dad gag pap",
}
EDGE_CASE_TEXTS = [None, "", " \n", "12 + 34 = 46 !", "€ … ★", "x", "word " * 300_000]
EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS), (5, "x"), (None, "x")]


def make_multilingual_documents(spark, seed: int, docs_per_language: int):
    rng = random.Random(seed)
    languages = list(SYLLABLES) * docs_per_language
    texts = [
        generate_text(rng, rng.randint(3, 40), SYLLABLES[language])
        for language in languages
    ]
    return documents(spark, list(enumerate(texts)), lang=languages)


@pytest.fixture(scope="module")
def filters(first_session):
    invalid_docs = documents(first_session, [(1, "kalo"), (2, None)], lang=[None, "zz"])
    return fit_language_filters(
        make_multilingual_documents(first_session, 1, 30).union(invalid_docs)
    )


def test_identifies_language_of_unseen_texts(spark, filters):
    assert filters.languages == sorted(SYLLABLES)
    for row in identify_language(
        make_multilingual_documents(spark, 2, 20), filters
    ).collect():
        assert row.lang_pred == row.lang and 0.8 < row.lang_score <= 1


def test_language_identification_uses_full_text(spark, filters):
    rng = random.Random(3)
    text = f"{generate_text(rng, 80_000, SYLLABLES['aa'])} {generate_text(rng, 90_000, SYLLABLES['bb'])}"
    assert (
        identify_language(documents(spark, [(1, text)]), filters).first().lang_pred
        == "bb"
    )


def test_language_is_undetermined_for_texts_without_letters(spark, filters):
    docs = documents(spark, EDGE_CASE_ROWS).withColumn("lang_pred", lit(7))
    rows = identify_language(docs, filters).select("lang_pred", "lang_score").collect()
    assert [tuple(row) for row in rows[:5]] == [("und", 0)] * 5
    assert all(row.lang_pred in SYLLABLES for row in rows[5:]) and len(rows) == len(
        EDGE_CASE_ROWS
    )


def test_filter_keeps_only_known_languages(spark, filters):
    docs = documents(
        spark, [(1, "Kalo minene"), (2, "שלום עולם"), (3, None), (None, "коже да")]
    )
    filtered_docs = filter_known_languages(docs, filters)
    assert filtered_docs.columns == docs.columns
    assert [row.doc_id for row in filtered_docs.collect()] == [1, None]


def test_language_scores_correct_for_saturated_filter_false_positives(filters):
    planes = filters.planes.copy()
    planes[0] |= np.random.default_rng(0).random(planes.shape[1]) < 0.9
    rates = np.append(0.81, filters.false_positive_rates[1:])
    saturated_filters = replace(filters, planes=planes, false_positive_rates=rates)
    rng = random.Random(4)
    text = f"{generate_text(rng, 2000, SYLLABLES['bb'])} {generate_text(rng, 6000, 'c f h r t v w')}"
    shares = saturated_filters.shares(pa.array([text]))[0]
    assert shares.argmax() == 1 and abs(shares[0]) < 0.25


def test_models_trained_on_empty_tables_return_default_scores(spark):
    empty_docs = documents(spark, [], lang=[])
    docs = documents(spark, [(1, "Some text")])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    language_filters = fit_language_filters(empty_docs)
    quality_model = fit_quality_model(empty_docs, labels)
    chain = fit_toxicity_chain(empty_docs, labels, ["quality"])
    assert tuple(identify_language(docs, language_filters).first())[-2:] == ("und", 0)
    assert score_quality(docs, quality_model).first().quality_score == 0.5
    assert score_toxicity(docs, chain).first().quality_score == 0.5
    scored_docs = score_toxicity(
        score_quality(identify_language(empty_docs, language_filters), quality_model),
        chain,
    )
    assert not scored_docs.collect()


def test_factorization_machine_score_matches_naive_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(size=20), rng.normal(0, 0.3, (4, 20)))
    features = SparseRows(
        np.array([0, 7, 0]), rng.permutation(20)[:7], rng.normal(size=7)
    )
    entries = list(zip(features.indices, features.values))
    logit = 0.3 + sum(model.weights[i] * x for i, x in entries)
    for (i, x), (j, y) in combinations(entries, 2):
        logit += model.factors[:, i] @ model.factors[:, j] * x * y
    assert model.probabilities(features) == pytest.approx(
        1 / (1 + np.exp([-0.3, -logit, -0.3]))
    )


def test_quality_model_learns_word_metadata_interactions(spark):
    rng = random.Random(5)
    word_site_pairs = [
        tuple(map(rng.choice, [["recipe", "listing"], ["a", None]]))
        for _ in range(1500)
    ]
    rows = [
        (doc_id, f"{word} " * 6 + generate_text(rng, 5))
        for doc_id, (word, _) in enumerate(word_site_pairs)
    ]
    true_labels = [
        int((word == "recipe") == (site is None)) for word, site in word_site_pairs
    ]
    docs = documents(spark, rows, site=[site for _, site in word_site_pairs])
    labels = spark.createDataFrame(
        list(enumerate(true_labels[:1200])), "doc_id long, quality int"
    )

    def compute_accuracy(rank: int) -> float:
        scored_docs = score_quality(
            docs, fit_quality_model(docs, labels, ["site"], rank)
        )
        held_out_rows = scored_docs.where("doc_id >= 1200").collect()
        return np.mean(
            [
                (row.quality_score > 0.5) == true_labels[row.doc_id]
                for row in held_out_rows
            ]
        )

    assert compute_accuracy(rank=8) > 0.97
    assert compute_accuracy(rank=0) < 0.8


def test_training_and_scoring_handle_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS).withColumn("quality_score", lit("other"))
    label_rows = [(0, 1, 0), (1, 0, None), (5, 1, 1), (5, 0, 1), (6, 0, 0)]
    label_rows += [(3, None, None), (None, 1, 1)]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")
    scored_docs = score_quality(docs, fit_quality_model(docs, labels))
    rows = score_toxicity(
        scored_docs, fit_toxicity_chain(docs, labels, ["toxic"])
    ).collect()
    scores = [(row.quality_score, row.toxic_score) for row in rows]
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= s <= 1 for pair in scores for s in pair
    )
    assert scores[0] == scores[1] and scores[5] == scores[7] == scores[8]


@pytest.mark.parametrize(
    "bound, size", [(SampleLimit(rows=7), 7), (SampleLimit(text_bytes=25), 3)]
)
def test_training_sample_respects_limits(spark, bound, size):
    docs = documents(spark, [(doc_id, "ten bytes.") for doc_id in range(50)] * 2)
    labels = spark.range(100).selectExpr("id AS doc_id", "1 AS toxic")
    features, targets = collect_training_sample(
        docs, labels, ["toxic"], toxicity._extract_word_features, bound
    )
    assert len(features) == len(targets) == size


def test_classifier_chain_passes_out_of_fold_predictions_to_next_link(
    spark, monkeypatch
):
    # The insults are synthetic. Too few documents have an abuse label to learn them from it alone.
    rng = random.Random(6)
    insults = [
        f"grr{rng.randrange(40)} " * 2 if n % 3 == 0 else "" for n in range(3000)
    ]
    docs = documents(
        spark,
        [(i, insult + generate_text(rng, 20)) for i, insult in enumerate(insults)],
    )
    labels = spark.range(2400).selectExpr(
        "id AS doc_id",
        "int(id % 3 = 0) AS insult",
        "IF(id < 90, int(id % 3 = 0), NULL) AS abuse",
    )
    fit_calls = []
    original_fit_link = toxicity._fit_link

    def fit_link_spy(word_features, upstream_scores, target):
        fit_calls.append(
            (
                word_features,
                upstream_scores,
                target,
                original_fit_link(word_features, upstream_scores, target),
            )
        )
        return fit_calls[-1][-1]

    monkeypatch.setattr(toxicity, "_fit_link", fit_link_spy)
    chain = fit_toxicity_chain(docs, labels, ["insult", "abuse"], folds=3)
    for row in score_toxicity(docs.where("doc_id >= 2400"), chain).collect():
        assert (
            (row.insult_score > 0.5) == (row.abuse_score > 0.5) == (row.doc_id % 3 == 0)
        )

    second_link_inputs = fit_calls[-1][1][:, 0]
    assert (sum(np.isnan(target) for _, _, target, _ in fit_calls[1:4]) == 1).all()
    for word_features, _, target, fold_model in fit_calls[1:4]:
        held_out_mask = np.isnan(target)
        assert second_link_inputs[held_out_mask] == pytest.approx(
            fold_model.probabilities(word_features)[held_out_mask]
        )


def test_flags_held_out_toxic_documents(spark, large_archive):
    docs, labels = (
        read_table(spark, large_archive, name) for name in ("documents", "labels")
    )
    chain = fit_toxicity_chain(
        docs, labels.where("doc_id % 4 != 1"), ["quality", "toxic"]
    )
    held_out_docs = score_toxicity(
        docs.join(labels.where("doc_id % 4 = 1"), "doc_id"), chain
    )
    flag_rates = dict(
        held_out_docs.groupBy("toxic")
        .agg(expr("avg(int(toxic_score > 1 / 3))"))
        .collect()
    )
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.01
