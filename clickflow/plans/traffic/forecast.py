"""Day-ahead forecasts of hourly event counts per source.

Each count is modelled as source level * hourly seasonality * daily traffic factor. Trimmed means
make all three robust to spikes and outages. Low-volume sources are shrunk towards the global hourly
profile, and the daily factor is estimated from earlier days of the same type (weekday or weekend).

The full history is used, but older days and days with very few logs are downweighted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    timestamp_seconds,
    try_divide,
    zeroifnull,
)

from clickflow.functions.times import DAY, HOUR, to_epoch_day, period_number
from clickflow.operators.columns import stack
from clickflow.plans.model_reports import record_model_metric
from clickflow.sources.archive import SERVER_LOGS, arrived_before, get_last_arrival_day
from clickflow.sources.events import timed_events
from clickflow.storage import Folder, materialize, scratch_folder
from clickflow.streaming.tables import SnapshotTable

FORECASTS = SnapshotTable(
    "forecasts",
    "event_source string, hour_start timestamp, actual_count bigint, naive_count bigint,"
    " forecast_count double",
)

MIN_HISTORY_EVENTS = 100

_HOURS_PER_DAY = DAY // HOUR
# Expected hourly event count at which source and global seasonality are weighted equally.
_SEASONALITY_PRIOR_EVENTS = 500
# Fraction of the total day weight trimmed from each tail, and the relative weight it retains.
_TRIM_FRACTION = 1 / 7
_OUTLIER_WEIGHT = 0.02


def forecast_day(logs: DataFrame, day: date, half_weight_days: float = 14) -> DataFrame:
    """Forecast 24 hourly counts per source using only logs that arrived before the given UTC day.

    Each row also has the actual count and a naive forecast that repeats the previous day. A day
    that is ``half_weight_days`` old gets half the weight.
    """
    counts = materialize(_count_hourly_events(logs, day), "hourly-counts")
    history = counts.where("days_ago > 0 AND known > 0")
    day_weights = materialize(_compute_day_weights(history, half_weight_days), "days")
    is_weekend = pmod(day.weekday() - col("days_ago"), 7) >= 5
    same_type_days = day_weights.where(is_weekend == (day.weekday() >= 5))
    factor = same_type_days.select(_weighted_median("factor")).first()[0] or 1.0

    def sum_for_day(days_ago: int, column: str) -> Column:
        return expr(f"sum(IF(days_ago = {days_ago}, {column}, 0))")

    source_hours = (
        counts.groupBy("event_source")
        .agg(F.sum("known").alias("history_events"))
        .where(col("history_events") >= MIN_HISTORY_EVENTS)
        .select("event_source", _explode_hours_of_day())
    )
    counts_and_baselines = stack(counts, _compute_baseline_counts(history, day_weights))
    hourly_stats = (
        source_hours.join(counts_and_baselines, ["event_source", "hour"], "left")
        .groupBy("event_source", "hour")
        .agg(
            sum_for_day(0, "events").alias("actual_count"),
            sum_for_day(1, "known").alias("naive_count"),
            zeroifnull(F.sum("own")).alias("own"),
        )
    )
    global_baseline = hourly_stats.groupBy("hour").agg(F.sum("own").alias("shop"))
    source_window = Window.partitionBy("event_source")
    global_share = zeroifnull(
        try_divide(col("shop"), F.sum("shop").over(source_window))
    )
    prior = col("borrowed")
    weight = prior / (prior + _SEASONALITY_PRIOR_EVENTS)
    hour_start = timestamp_seconds(
        col("hour").cast("long") * HOUR + to_epoch_day(day) * DAY
    )
    return (
        hourly_stats.join(broadcast(global_baseline), "hour")
        .withColumn("borrowed", F.sum("own").over(source_window) * global_share)
        .select(
            "event_source",
            hour_start.alias("hour_start"),
            "actual_count",
            "naive_count",
            (factor * (weight * col("own") + (1 - weight) * prior)).alias(
                "forecast_count"
            ),
        )
    )


def compute_forecast_errors(forecasts: DataFrame) -> Row:
    """Return the mean absolute error of the model (``forecast``) and the baseline (``naive``)."""
    return forecasts.selectExpr(
        "avg(abs(forecast_count - actual_count)) AS forecast",
        "avg(abs(naive_count - actual_count)) AS naive",
    ).first()


def _count_hourly_events(logs: DataFrame, day: date) -> DataFrame:
    return (
        timed_events(logs.where(col("event_source").isNotNull()))
        .groupBy(
            "event_source",
            (to_epoch_day(day) - period_number("event_time", DAY)).alias("days_ago"),
            pmod(period_number("event_time", HOUR), lit(_HOURS_PER_DAY))
            .cast("int")
            .alias("hour"),
        )
        .agg(count("*").alias("events"), count_if(arrived_before(day)).alias("known"))
    )


def _compute_day_weights(history: DataFrame, half_weight_days: float) -> DataFrame:
    """Compute each day's normalized ``weight`` and traffic ``factor`` relative to a typical day."""
    hourly = history.groupBy("days_ago", "hour").agg(F.sum("known").alias("events"))
    daily = materialize(
        hourly.groupBy("days_ago").agg(F.sum("events").alias("total")), "day-totals"
    )
    median_total = (
        daily.select(percentile("total", 0.5, col("total"))).first()[0] or 1.0
    )
    completeness = least(4 * col("total") / median_total, lit(1.0))
    weight = completeness**2 / (1 + (col("days_ago") / half_weight_days) ** 2)
    weighted = daily.withColumn(
        "weight", weight / (daily.select(F.sum(weight)).first()[0] or 1.0)
    )
    grid = (
        weighted.select("*", _explode_hours_of_day())
        .join(hourly, ["days_ago", "hour"], "left")
        .fillna(0)
    )
    typical_count = col("usual")
    clipped_count = least(
        greatest(col("events") + 1, typical_count / 2), typical_count * 2
    )
    hourly_medians = grid.groupBy("hour").agg(
        (_weighted_median("events") + 1).alias("usual")
    )
    return (
        grid.join(broadcast(hourly_medians), "hour")
        .groupBy("days_ago", "weight")
        .agg((F.sum(clipped_count) / F.sum(typical_count)).alias("factor"))
    )


def _compute_baseline_counts(history: DataFrame, day_weights: DataFrame) -> DataFrame:
    """Compute each day's term of ``own``, the weighted trimmed mean count per source and hour."""
    adjusted_count = col("known") / col("factor")
    weight = col("weight")
    # Sort descending so that days without a row, which are implicit zeros, would come last.
    window = Window.partitionBy("event_source", "hour").orderBy(
        adjusted_count.desc(), "days_ago"
    )
    cum_weight = F.sum(weight).over(window)
    low = lit(_TRIM_FRACTION)
    high = lit(1 - _TRIM_FRACTION)
    inlier_weight = greatest(
        least(cum_weight, high) - greatest(cum_weight - weight, low), lit(0.0)
    )
    final_weight = (1 - _OUTLIER_WEIGHT) * inlier_weight / (
        high - low
    ) + _OUTLIER_WEIGHT * weight
    contribution = (adjusted_count * final_weight).alias("own")
    return history.join(day_weights, "days_ago").select(
        "event_source", "hour", contribution
    )


def _weighted_median(column: str) -> Column:
    return percentile(column, 0.5, F.round(col("weight") * 1e6).cast("long"))


def _explode_hours_of_day() -> Column:
    return explode(sequence(lit(0), lit(_HOURS_PER_DAY - 1))).alias("hour")


def load_forecasts(spark: SparkSession, data_dir: str, output: str) -> dict:
    """Forecast the last arrival day from earlier days and overwrite the ``forecasts`` table.

    Return the model and naive forecast errors and record them in ``model_reports``.
    """
    logs = SERVER_LOGS.read(spark, data_dir)
    folder = Folder(spark, output)
    FORECASTS.replace(folder, forecast_day(logs, get_last_arrival_day(logs)))
    errors = compute_forecast_errors(FORECASTS.read(folder))
    return record_model_metric(folder, "mean absolute error of hourly traffic", *errors)


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each source's hourly counts for the last arrival day from earlier days."""
    output = scratch_folder(spark, "forecast")
    load_forecasts(spark, data_dir, output.path)
    return FORECASTS.read(output)
