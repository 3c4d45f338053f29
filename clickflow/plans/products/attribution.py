"""Attribution of purchased products to the sources on which the buyer viewed them.

A purchase line's touches are the buyer's earlier views of the product within a one-day lookback
window. Touches are numbered per buyer and product, so each line maps to a range of touch numbers.
Its linear (equal-share) credit is added at the start of that range and subtracted after its end,
and a running sum gives each touch its credit. This avoids a range join between lines and touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
)

from clickflow.functions.branches import has_source_site, is_purchase, viewed_product
from clickflow.functions.times import DAY, add_seconds
from clickflow.operators.columns import alias_columns, stack
from clickflow.operators.joins import skew_join
from clickflow.operators.ordered import OrderedGroups, RunningSum, running_count
from clickflow.sources.archive import SERVER_LOGS
from clickflow.sources.events import (
    EVENT_ORDER,
    customer_events,
    filter_known_customers,
    timed_events,
)
from clickflow.storage import materialize

_ATTRIBUTION_KEYS = ["customer_id", "product_id"]

# Use decimals so that adding and later subtracting a share cancels exactly in the running sum.
_SHARE_DECIMAL_TYPE = "decimal(36,20)"


def attribute_purchases_to_sources(
    logs: DataFrame, lookback_seconds: int = DAY
) -> DataFrame:
    """Count purchase lines per source using first-touch, last-touch and linear attribution.

    Lines without a touch are attributed to the null source.
    """
    timeline = _build_touch_timeline(logs, lookback_seconds)
    touch_ranges = (
        timeline.where(~col("is_touch"))
        .groupBy(*_ATTRIBUTION_KEYS, "file_id", "line_no", "lines")
        .agg((F.min("touch_no") + 1).alias("first"), F.max("touch_no").alias("last"))
    )
    has_touches = col("first") <= col("last")
    unattributed = touch_ranges.where(~has_touches).selectExpr(
        "lines AS first_lines", "lines AS last_lines", "double(lines) AS share"
    )
    touches = timeline.where("is_touch").select(
        *_ATTRIBUTION_KEYS, "touch_no", "event_source"
    )
    return (
        stack(
            _assign_touch_credit(touches, touch_ranges.where(has_touches)), unattributed
        )
        .groupBy("event_source")
        .agg(
            F.sum("first_lines").alias("first_touch_lines"),
            F.sum("last_lines").alias("last_touch_lines"),
            F.sum("share").alias("shared_lines"),
        )
    )


def _build_touch_timeline(logs: DataFrame, lookback_seconds: int) -> DataFrame:
    """Return touches and lookback markers, each with a running touch count.

    Each purchased product gets two markers: the start and the end of its lookback window.
    """
    purchases = (
        customer_events(logs.where(is_purchase()))
        .withColumn(
            "product_id", explode(array_compact("event_type.purchase.product_id"))
        )
        .groupBy(*_ATTRIBUTION_KEYS, *EVENT_ORDER)
        .agg(count("*").alias("lines"))
        .withColumn("is_touch", lit(False))
    )
    purchases = materialize(purchases, "purchase-lines")
    # Subtract an extra half second so the lookback start sorts before all touches in that second.
    lookback_starts = purchases.withColumn(
        "event_time", add_seconds("event_time", -lookback_seconds - 0.5)
    )
    views = (
        filter_known_customers(
            logs.where(has_source_site() & viewed_product().isNotNull())
        )
        .withColumn("product_id", viewed_product())
        .select(*_ATTRIBUTION_KEYS, "file_id", "line_no", "time_text", "event_source")
    )
    touches = timed_events(
        skew_join(
            views,
            purchases.select(*_ATTRIBUTION_KEYS).distinct(),
            _ATTRIBUTION_KEYS,
            "left_semi",
        )
    )
    touches = touches.drop("time_text").withColumn("is_touch", lit(True))
    events = materialize(stack(touches, purchases, lookback_starts), "touches")
    timeline = OrderedGroups.of(events, _ATTRIBUTION_KEYS, [*EVENT_ORDER, "is_touch"])
    numbered = timeline.annotate(touch_no=running_count(col("is_touch")))
    return materialize(numbered.rows(), "timeline")


def _assign_touch_credit(touches: DataFrame, touch_ranges: DataFrame) -> DataFrame:
    """Return first-touch, last-touch and linear credit for each touch within at least one range."""
    line_count = col("lines")
    zero = lit(0).cast("long")
    share = (line_count / (col("last") - col("first") + 1)).cast(_SHARE_DECIMAL_TYPE)

    def build_marker(
        touch_no: Column, sign: int, first_lines: Column, last_lines: Column
    ) -> Column:
        fields = {
            "touch_no": touch_no,
            "open_spans": lit(sign),
            "share_step": {1: share, 0: zero.cast(_SHARE_DECIMAL_TYPE), -1: -share}[
                sign
            ],
            "first_lines": first_lines,
            "last_lines": last_lines,
        }
        return struct(*alias_columns(fields))

    markers = array(
        build_marker(col("first"), 1, line_count, zero),
        build_marker(col("last"), 0, zero, line_count),
        build_marker(col("last") + 1, -1, zero, zero),
    )
    sum_cols = ("open_spans", "share_step", "first_lines", "last_lines")
    deltas = (
        stack(touch_ranges.select(*_ATTRIBUTION_KEYS, inline(markers)), touches)
        .groupBy(*_ATTRIBUTION_KEYS, "touch_no")
        .agg(
            F.max("event_source").alias("event_source"),
            *(F.sum(c).alias(c) for c in sum_cols),
        )
        .fillna(0, sum_cols)
    )
    return (
        OrderedGroups.of(deltas, _ATTRIBUTION_KEYS, ["touch_no"], sized_by=touches)
        .annotate(covering=RunningSum("open_spans"), share=RunningSum("share_step"))
        .where(col("covering") > 0)
        .rows()
        .select(
            "event_source", "first_lines", "last_lines", col("share").cast("double")
        )
    )


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchased products to sources using first-touch, last-touch and linear models."""
    return attribute_purchases_to_sources(SERVER_LOGS.read(spark, data_dir))
