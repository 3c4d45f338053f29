"""Score streaming sessions for scraping and account sharing against a historical baseline.

A session gets its final score when it closes. Continuously active accounts are the most suspicious,
so a session also gets an interim score for each full clock hour of activity.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    hll_sketch_estimate,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.branches import has_source_site, is_add, is_purchase
from clickflow.functions.sketches import distinct_sketch
from clickflow.functions.times import (
    HOUR,
    MINUTE,
    parse_event_time,
    period_number,
    seconds_between,
)
from clickflow.operators.columns import alias_columns, stack
from clickflow.plans.sessions.closed import activity_bursts
from clickflow.plans.sessions.history import GAP_SECONDS
from clickflow.sources.archive import SERVER_LOGS, arrived_before, get_last_arrival_day
from clickflow.sources.events import customer_events
from clickflow.storage import Folder, cached
from clickflow.streaming.replay import Replay
from clickflow.streaming.runs import StreamRun
from clickflow.streaming.tables import AppendTable, SnapshotTable
from clickflow.streaming.watermarks import aggregate_with_watermark

SESSION_SCORES = AppendTable(
    "session_scores",
    "customer_id string, session_start timestamp, session_end timestamp, total_events bigint,"
    " events_per_minute double, sources int, anomaly_score double, main_signal string,"
    " is_anomaly boolean, is_interim boolean",
)
SESSION_MODEL = SnapshotTable("session_model", "model string")

# Prevents a near-constant signal from inflating small deviations into extreme scores.
_MIN_SPREAD = 0.25


def compute_session_features(
    events: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Compute each session's event count, event rate, shopping action count and source count.

    Accepts a batch or streaming DataFrame.
    """
    # Streaming does not support distinct counts, so use an HLL sketch. It is exact at low
    # cardinality and a close approximation at high cardinality.
    source_sketch = distinct_sketch(when(has_source_site(), col("event_source")))
    sessions = activity_bursts(
        events,
        GAP_SECONDS,
        within=within,
        actions=count_if(is_add() | is_purchase()),
        sources=hll_sketch_estimate(source_sketch),
        last_time=F.max("event_time"),
    )
    duration_minutes = seconds_between("session_start", "last_time") / MINUTE + 1
    return sessions.withColumns(
        {
            "session_end": col("last_time"),
            "events_per_minute": col("total_events") / duration_minutes,
        }
    )


def _compute_final_and_interim_features(events: DataFrame) -> DataFrame:
    events_with_hour = events.withColumn("hour", period_number("event_time", HOUR))
    hourly_features = compute_session_features(events_with_hour, within=["hour"])
    is_full_hour = (
        seconds_between("session_start", "session_end") >= HOUR - 2 * GAP_SECONDS
    )
    return stack(
        compute_session_features(events).withColumn("is_interim", lit(False)),
        hourly_features.where(is_full_hour).withColumn("is_interim", lit(True)),
    )


def _anomaly_signals() -> dict[str, Column]:
    """Return log-scaled signals for which high values suggest abuse."""
    return {
        "volume": log("total_events"),
        "pace": log("events_per_minute"),
        "only_looking": log(col("total_events") / (col("actions") + 1)),
        "many_sources": log1p("sources"),
    }


@dataclass(frozen=True)
class SessionAnomalyModel:
    """Per-signal medians and spreads, and the threshold above which a session is anomalous."""

    medians: dict[str, float]
    spreads: dict[str, float]
    threshold: float = 0.0

    @classmethod
    def learn(
        cls, sessions: DataFrame, contamination: float = 0.01
    ) -> SessionAnomalyModel:
        """Fit the model using quantiles, which are robust to abuse in the training data."""
        quantiles = {
            name: percentile_approx(signal, [0.5, 0.9])
            for name, signal in _anomaly_signals().items()
        }
        medians, spreads = {}, {}
        with cached(sessions):
            for name, percentiles in (
                sessions.select(*alias_columns(quantiles)).first().asDict().items()
            ):
                medians[name], p90 = percentiles or (0.0, 0.0)
                spreads[name] = max(p90 - medians[name], _MIN_SPREAD)
            scores = cls(medians, spreads).score(sessions)
            threshold_row = scores.select(
                percentile_approx("anomaly_score", 1 - contamination)
            ).first()
        return cls(medians, spreads, threshold_row[0] or 0.0)

    @classmethod
    def read(cls, output: Folder) -> SessionAnomalyModel | None:
        model_row = SESSION_MODEL.read(output).first()
        return cls(**json.loads(model_row.model)) if model_row else None

    def write(self, output: Folder) -> None:
        model_json = lit(json.dumps(asdict(self))).alias("model")
        SESSION_MODEL.replace(
            output, output.spark.range(1, numPartitions=1).select(model_json)
        )

    def score(self, sessions: DataFrame) -> DataFrame:
        """Add each session's anomaly score, top contributing signal and anomaly flag.

        The score is the L2 norm of the signals' deviations above their medians, scaled by spread.
        """
        deviations = {
            name: greatest((signal - self.medians[name]) / self.spreads[name], lit(0.0))
            for name, signal in _anomaly_signals().items()
        }
        labelled_deviations = [
            struct(deviation.alias("size"), lit(name).alias("signal"))
            for name, deviation in deviations.items()
        ]
        score = col("anomaly_score")
        return (
            sessions.withColumn(
                "anomaly_score",
                sqrt(sum(deviation**2 for deviation in deviations.values())),
            )
            .withColumn(
                "main_signal", when(score > 0, greatest(*labelled_deviations).signal)
            )
            .withColumn("is_anomaly", score > self.threshold)
        )


def start_session_scoring(
    run: StreamRun,
    history_path: str,
    cutover_date: date,
    delay_seconds: int = 15 * MINUTE,
) -> list[StreamingQuery]:
    """Append a score to ``session_scores`` for each session arriving on or after ``cutover_date``.

    The first run fits the model on the archived server logs at ``history_path`` that arrived before
    the cutover, and saves it to ``session_model``.
    """
    is_training = arrived_before(cutover_date)
    model = SessionAnomalyModel.read(run.output_folder)
    if model is None:
        training_logs = SERVER_LOGS.read_at(run.spark, history_path).where(is_training)
        model = SessionAnomalyModel.learn(
            compute_session_features(customer_events(training_logs))
        )
        model.write(run.output_folder)
    events = customer_events(run.feed.server_logs().where(~is_training))
    sessions = aggregate_with_watermark(
        events, _compute_final_and_interim_features, delay_seconds
    )
    return [run.append(model.score(sessions), SESSION_SCORES)]


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last arrival day's closed sessions with a model fitted on the preceding days."""
    history_path = SERVER_LOGS.location(spark, data_dir).path
    cutover_date = get_last_arrival_day(SERVER_LOGS.read(spark, data_dir))
    output = Replay(spark, data_dir, SERVER_LOGS, since=cutover_date).in_order(
        lambda run: start_session_scoring(run, history_path, cutover_date),
        parse_event_time("time_text"),
    )
    return SESSION_SCORES.read(output)
