"""Stateless streams that ingest the JSON log, or one event type from it, into a flat table.

Strings are not trimmed or validated, timestamps are not parsed, and duplicates are preserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.json_text import as_number, restore_original_text, may_have_key
from clickflow.sources.archive import LOG_LINES
from clickflow.sources.log_formats import (
    decode_cart_lines,
    decode_flat_lines,
    decode_purchase_lines,
    is_blank,
)
from clickflow.streaming.replay import JSON_LINES, Replay
from clickflow.streaming.runs import StreamRun
from clickflow.streaming.tables import Table

_EVENT_SCHEMA = "time_text string, customer_id string, event_source string"

RAW_EVENTS = Table(
    "raw_events",
    "time_text string, customer_id string, event_type string, event_source string",
)
CART_ADDS = Table("cart_adds", f"{_EVENT_SCHEMA}, product_id string, price double")
PRICED_CART_ADDS = Table(
    "priced_cart_adds", f"{_EVENT_SCHEMA}, product_id string, price_text string"
)
PURCHASE_LINES = Table(
    "purchase_lines",
    f"{_EVENT_SCHEMA}, product_id string, price_text string, quantity_text string",
)


def raw_events(lines: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with the event type as a JSON string.

    A malformed line produces a row of nulls so that it can still be counted.
    """
    non_blank_lines = lines.where(~is_blank(col("line_text")))
    return decode_flat_lines(non_blank_lines).drop("line_text")


def cart_adds(lines: DataFrame) -> DataFrame:
    """Return cart adds that have a product ID. The price is null unless it is a JSON number."""
    cart_add = col("event_type.AddToCart")
    return (
        decode_cart_lines(_prefilter_by_event_type(lines, "AddToCart"))
        .withColumns(
            {
                "product_id": restore_original_text(cart_add.ProductId),
                "price": as_number(cart_add.Price),
            }
        )
        .where(col("product_id").isNotNull())
        .drop("event_type", "line_text")
    )


def priced_cart_adds(lines: DataFrame) -> DataFrame:
    """Return cart adds that have a price, keeping the price as a raw string."""
    cart_add = col("event_type.AddToCart")
    return (
        decode_cart_lines(_prefilter_by_event_type(lines, "AddToCart"))
        .withColumns(
            {
                "product_id": restore_original_text(cart_add.ProductId),
                "price_text": restore_original_text(cart_add.Price),
            }
        )
        .where(col("price_text").isNotNull())
        .drop("event_type", "line_text")
    )


def purchase_lines(lines: DataFrame) -> DataFrame:
    """Explode purchases into one row per line item, keeping price and quantity as raw strings."""
    line_item = col("element")
    fields = {
        "product_id": line_item.ProductId,
        "price_text": line_item.Price,
        "quantity_text": line_item.Quantity,
    }
    return (
        decode_purchase_lines(_prefilter_by_event_type(lines, "Purchase"))
        .withColumn("element", explode("event_type"))
        .withColumns(fields)
        .drop("element", "event_type", "line_text")
    )


def _prefilter_by_event_type(lines: DataFrame, event_type: str) -> DataFrame:
    """Drop lines that cannot contain ``event_type`` before parsing, since most lines are views."""
    return lines.where(may_have_key(col("line_text"), event_type))


def start_log_ingest(run: StreamRun) -> list[StreamingQuery]:
    """Stream every line from a directory of JSON logs into the table ``raw_events``."""
    return [run.append(raw_events(run.feed.lines()), RAW_EVENTS)]


def start_cart_adds(run: StreamRun) -> list[StreamingQuery]:
    """Append the log's cart adds to the table ``cart_adds``."""
    return [run.append(cart_adds(run.feed.lines()), CART_ADDS)]


def start_priced_cart_adds(run: StreamRun) -> list[StreamingQuery]:
    """Append the log's cart adds that have a price to the table ``priced_cart_adds``."""
    return [run.append(priced_cart_adds(run.feed.lines()), PRICED_CART_ADDS)]


def start_purchase_lines(run: StreamRun) -> list[StreamingQuery]:
    """Append the log's purchase line items to the table ``purchase_lines``."""
    return [run.append(purchase_lines(run.feed.lines()), PURCHASE_LINES)]


def log_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all log lines with a flat schema of time, customer, event type and source."""
    replay = Replay(spark, data_dir, LOG_LINES, JSON_LINES)
    return RAW_EVENTS.read(replay.in_any_order(start_log_ingest))


def add_to_cart_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's cart adds as typed rows."""
    replay = Replay(spark, data_dir, LOG_LINES, JSON_LINES)
    return CART_ADDS.read(replay.in_any_order(start_cart_adds))


def priced_cart_adds_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's cart adds that have a price, keeping the price as a raw string."""
    replay = Replay(spark, data_dir, LOG_LINES, JSON_LINES)
    return PRICED_CART_ADDS.read(replay.in_any_order(start_priced_cart_adds))


def purchase_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's purchases with one row per line item."""
    replay = Replay(spark, data_dir, LOG_LINES, JSON_LINES)
    return PURCHASE_LINES.read(replay.in_any_order(start_purchase_lines))
