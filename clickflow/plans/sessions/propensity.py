"""Purchase propensity model that scores each session after its first three events."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    log1p,
    max_by,
    unix_seconds,
    when,
)

from clickflow.functions.branches import is_purchase
from clickflow.functions.times import DAY, timestamp_literal, add_seconds
from clickflow.operators.ordered import running_count
from clickflow.operators.sessions import at_session_start
from clickflow.plans.model_reports import record_model_metric
from clickflow.plans.sessions.history import index_session_events, summarize_sessions
from clickflow.sources.archive import SERVER_LOGS, last_arrival
from clickflow.storage import Folder, materialize, scratch_folder
from clickflow.streaming.tables import SnapshotTable

PROPENSITY_SCORES = SnapshotTable(
    "propensity_scores",
    "customer_id string, session_no bigint, bought boolean, held_out boolean, score double",
)

OPENING_EVENTS = 3
HOLDOUT_SECONDS = 2 * DAY

# Smoothing strength: a customer's rates outweigh the global prior after about this many events.
_PRIOR_EVENTS = 25


def session_openings(logs: DataFrame) -> DataFrame:
    """Return sessions that reach ``OPENING_EVENTS`` events without a purchase.

    ``bought`` is the label. To avoid leakage, all other columns use only those opening events and
    the customer's earlier history.
    """
    added = col("added")
    purchased = col("purchased")
    events = index_session_events(
        logs,
        columns={
            "added": col("event_type.add_to_cart").isNotNull(),
            "purchased": is_purchase(),
        },
        measures={
            "adds_so_far": running_count(added),
            "purchases_so_far": running_count(purchased),
        },
    )
    in_feature_window = col("event_no") <= OPENING_EVENTS

    def get_value_at_cutoff(column: Column | str) -> Column:
        return max_by(column, when(in_feature_window, col("event_no")))

    sessions = summarize_sessions(
        events,
        bought=bool_or(purchased),
        bought_at_once=bool_or(purchased & in_feature_window),
        opening_adds=count_if(added & in_feature_window),
        opening_end=get_value_at_cutoff("event_time"),
        ends_with_add=get_value_at_cutoff(added),
        ends_with_logout=get_value_at_cutoff("is_logout"),
        events_so_far=get_value_at_cutoff("place"),
        adds_so_far=get_value_at_cutoff("adds_so_far"),
        purchases_so_far=at_session_start("purchases_so_far"),
    )
    has_min_events = col("total_events") >= OPENING_EVENTS
    return sessions.where(has_min_events & ~col("bought_at_once")).drop(
        "bought_at_once", "session_end", "total_events", "logged_out"
    )


def _features() -> dict[str, Column]:
    smoothed_count = col("events_so_far") + _PRIOR_EVENTS
    return {
        "x_opening_adds": col("opening_adds").cast("double"),
        "x_any_add": (col("opening_adds") > 0).cast("double"),
        "x_ends_with_add": col("ends_with_add").cast("double"),
        "x_ends_with_logout": col("ends_with_logout").cast("double"),
        "x_pace": log1p(unix_seconds("opening_end") - unix_seconds("session_start")),
        "x_add_rate": log((col("adds_so_far") + 3) / smoothed_count),
        "x_purchase_rate": log((col("purchases_so_far") + 1) / smoothed_count),
        "x_session_depth": log(smoothed_count / (col("session_no") + 3)),
    }


def train_scorer(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return a scoring expression that also works on streams."""
    num_sessions, num_positives = train_df.select(
        count("*"), count_if("bought")
    ).first()
    if num_positives in (0, num_sessions):
        return lit((num_positives + 1) / (num_sessions + 2))
    features = _features()
    labelled = train_df.withColumns({**features, "label": col("bought").cast("double")})
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labelled)
    model = LogisticRegression(regParam=0.005, maxIter=30, tol=1e-4).fit(examples)
    terms = (
        float(weight) * value
        for weight, value in zip(model.coefficients, features.values())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def roc_auc(sessions: DataFrame, score_column: str) -> float:
    """Return the area under the ROC curve for ``score_column`` against the ``bought`` label."""
    predictions = sessions.selectExpr(
        f"double({score_column}) AS rawPrediction", "double(bought) AS label"
    )
    return BinaryClassificationEvaluator().evaluate(predictions)


def load_propensity_scores(spark: SparkSession, data_dir: str, output: str) -> dict:
    """Overwrite ``propensity_scores`` using a model trained with the last two days held out.

    Return the holdout ROC AUC of the model and of a cart-add count baseline, and record both in
    ``model_reports``.
    """
    logs = SERVER_LOGS.read(spark, data_dir)
    train_cutoff = add_seconds(timestamp_literal(last_arrival(logs)), -HOLDOUT_SECONDS)
    dataset = session_openings(logs).withColumn(
        "held_out", col("session_start") > train_cutoff
    )
    dataset = materialize(dataset, "session-openings")
    scored = dataset.withColumn("score", train_scorer(dataset.where(~col("held_out"))))
    folder = Folder(spark, output)
    holdout = scored.where("held_out")
    PROPENSITY_SCORES.replace(folder, scored)
    model_auc, baseline_auc = (
        roc_auc(holdout, column) for column in ("score", "opening_adds")
    )
    return record_model_metric(folder, "purchase ROC AUC", model_auc, baseline_auc)


def purchase_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each session's purchase probability, holding out the last two days from training."""
    output = scratch_folder(spark, "propensity")
    load_propensity_scores(spark, data_dir, output.path)
    return PROPENSITY_SCORES.read(output)
