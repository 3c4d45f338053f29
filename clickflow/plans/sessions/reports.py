"""Session reports computed from archived logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    median,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    when,
)

from clickflow.functions.branches import (
    is_add,
    is_logout,
    is_purchase,
    is_view,
    viewed_product,
)
from clickflow.functions.times import MINUTE, period_number, seconds_between, utc_date
from clickflow.operators.ordered import Lead, Lag, RunningMax
from clickflow.operators.sessions import at_session_start
from clickflow.plans.sessions.history import (
    session_events,
    sessions,
    summarize_sessions,
)
from clickflow.sources.archive import SERVER_LOGS
from clickflow.sources.events import build_customer_timelines

CANDIDATE_GAP_SECONDS = (5, 60, 300, 1800, 3600)


def count_sessions_per_minute(all_sessions: DataFrame) -> DataFrame:
    """Count active, started and ended sessions per minute."""
    spans = all_sessions.groupBy(
        period_number("session_start", MINUTE).alias("first_minute"),
        period_number("session_end", MINUTE).alias("last_minute"),
    ).agg(count("*").alias("sessions"))
    minute = col("minute")
    session_count = col("sessions")

    def count_at_boundary(boundary_column: str) -> Column:
        return F.sum(when(minute == col(boundary_column), session_count).otherwise(0))

    return (
        spans.withColumn("minute", explode(sequence("first_minute", "last_minute")))
        .groupBy(timestamp_seconds(minute * MINUTE).alias("minute_start"))
        .agg(
            F.sum(session_count).alias("active_sessions"),
            count_at_boundary("first_minute").alias("started_sessions"),
            count_at_boundary("last_minute").alias("ended_sessions"),
        )
    )


def compute_daily_metrics(logs: DataFrame) -> DataFrame:
    """Aggregate session count, depth and duration by start date and entry source."""
    events = session_events(logs, event_source=col("event_source"))
    return (
        summarize_sessions(events, entry_source=at_session_start("event_source"))
        .groupBy(utc_date("session_start").alias("session_day"), "entry_source")
        .agg(
            count("*").alias("sessions"),
            count_distinct("customer_id").alias("customers"),
            count_if(col("total_events") == 1).alias("bounces"),
            count_if("logged_out").alias("logouts"),
            avg("total_events").alias("mean_events"),
            # The median keeps one counter per distinct whole second, not one per session.
            median(seconds_between("session_start", "session_end")).alias(
                "median_seconds"
            ),
        )
    )


def compute_funnel(logs: DataFrame) -> DataFrame:
    """Count daily sessions reaching each step of the ordered view, cart add, purchase funnel."""
    session_no = col("session_no")

    def get_last_session_with(step: str) -> RunningMax:
        return RunningMax(when(col(step), session_no), inclusive=False)

    events = (
        session_events(
            logs, viewed=is_view(), is_add=is_add(), is_purchase=is_purchase()
        )
        .annotate(viewed_in=get_last_session_with("viewed"))
        .with_columns(added=col("is_add") & (col("viewed_in") == session_no))
        .annotate(added_in=get_last_session_with("added"))
        .with_columns(purchased=col("is_purchase") & (col("added_in") == session_no))
    )
    steps = ("viewed", "added", "purchased")
    return (
        summarize_sessions(events, **{step: bool_or(step) for step in steps})
        .groupBy(utc_date("session_start").alias("session_day"))
        .agg(
            count("*").alias("sessions"),
            *(count_if(step).alias(step) for step in steps),
        )
    )


def find_frequent_view_paths(logs: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Return sequences of three product views that occur in at least ``min_sessions`` sessions.

    Consecutive views of the same product are deduplicated.
    """
    view = struct("session_no", "product_id")
    paths = (
        session_events(logs, product_id=viewed_product())
        .where(col("product_id").isNotNull())
        .annotate(last_view=Lag(view))
        .where(~col("last_view").eqNullSafe(view))
        .annotate(before=Lag(view), after=Lead(view))
        .where(col("before.session_no") == col("after.session_no"))
        .rows()
    )
    return (
        paths.groupBy(
            col("before.product_id").alias("first_product"),
            col("product_id").alias("second_product"),
            col("after.product_id").alias("third_product"),
        )
        .agg(
            count_distinct("customer_id", "session_no").alias("sessions"),
            count("*").alias("occurrences"),
        )
        .where(col("sessions") >= min_sessions)
    )


def compare_session_gaps(
    logs: DataFrame, gaps: Sequence[int] = CANDIDATE_GAP_SECONDS
) -> DataFrame:
    """Compute session counts and sizes for each candidate timeout using a single sort."""
    logged_in = ~col("is_logout")
    events = build_customer_timelines(logs, is_logout=is_logout()).annotate(
        last_time=Lag(when(logged_in, col("event_time"))), next_time=Lead("event_time")
    )
    gap_before = seconds_between("last_time", "event_time")
    gap_after = when(logged_in, seconds_between("event_time", "next_time"))

    def build_metrics(timeout: int) -> Column:
        is_start, is_end = (
            ~(gap <= timeout).eqNullSafe(True) for gap in (gap_before, gap_after)
        )
        total_seconds = F.sum(when(is_start, 0).otherwise(gap_before))
        return struct(
            lit(timeout).alias("gap_seconds"),
            count_if(is_start).alias("sessions"),
            count_if(is_start & is_end).alias("bounces"),
            try_divide(count("*"), count_if(is_start)).alias("mean_events"),
            try_divide(total_seconds, count_if(is_start)).alias("mean_seconds"),
        )

    metrics = array(*map(build_metrics, gaps))
    return events.rows().agg(metrics.alias("outcomes")).select(inline("outcomes"))


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active, started and ended session counts per minute, for capacity planning."""
    return count_sessions_per_minute(sessions(SERVER_LOGS.read(spark, data_dir)))


def daily_session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions, bounces, logouts, depth and duration per day and entry source."""
    return compute_daily_metrics(SERVER_LOGS.read(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily conversion funnel from product view to cart add to purchase."""
    return compute_funnel(SERVER_LOGS.read(spark, data_dir))


def common_view_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent sequences of three consecutively viewed products."""
    return find_frequent_view_paths(SERVER_LOGS.read(spark, data_dir))


def session_gap_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session metrics across inactivity timeouts from five seconds to one hour."""
    return compare_session_gaps(SERVER_LOGS.read(spark, data_dir))
