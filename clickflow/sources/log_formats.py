"""Decoders for the JSON log format.

A log contains all event types, so each job decodes it with the narrowest schema it needs.
The parser skips nested fields that the schema omits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    isnotnull,
    lit,
    ltrim,
    struct,
    transform,
    when,
)

from clickflow.functions.json_text import (
    restore_original_text,
    parse_object,
    extract_plain_values,
    protect_numbers,
    protect_string_elements,
)
from clickflow.operators.columns import with_computed_once
from clickflow.sources.archive import EVENT_TYPE
from clickflow.sources.events import with_event_time

# Schemas for the EventType key. Purchase elements are decoded individually, so that one
# malformed element does not invalidate the whole array.
FLAT_EVENT_TYPE = "string"
TEXT_CART_EVENT_TYPE = "struct<AddToCart struct<ProductId string, Price string>>"
PURCHASE_EVENT_TYPE = "struct<Purchase array<string>>"
ANY_EVENT_TYPE = """struct<
    ProductView struct<ProductId string, Price double>,
    AddToCart struct<ProductId string, Price double>,
    Purchase array<string>>"""

_TEXT_KEYS = {
    "time_text": "timestamp",
    "customer_id": "CustomerId",
    "event_source": "Source",
}
# Keys in the order the servers write them, mapped to the nesting depth of their values.
_FAST_PATH_LAYOUT = {"timestamp": 0, "CustomerId": 0, "EventType": 3, "Source": 0}
_ELEMENT_KEYS = ("ProductId", "Price", "Quantity")


def is_blank(line: Column) -> Column:
    return line.isNull() | (ltrim(line, lit(" \t\r\n")) == "")


def decode_lines(lines_df: DataFrame, event_schema: str, text: Column) -> DataFrame:
    """Add ``time_text``, ``customer_id``, ``event_source`` and ``event_type``.

    ``text`` is the line, optionally preprocessed by the ``protect_*`` functions. The added columns
    are null unless it is one complete JSON object.
    """
    record = col("_record")
    fields_ddl = ", ".join(f"{key} string" for key in _TEXT_KEYS.values())
    parsed = parse_object("_text", f"{fields_ddl}, EventType {event_schema}")
    text_df = with_computed_once(lines_df, "_text", text)
    return (
        with_computed_once(text_df, "_record", when(isnotnull("_text"), parsed))
        .withColumns(
            {
                name: restore_original_text(record[key])
                for name, key in _TEXT_KEYS.items()
            }
        )
        .withColumn("event_type", record.EventType)
        .drop("_text", "_record")
    )


def decode_flat_lines(lines_df: DataFrame) -> DataFrame:
    """Decode the four keys as strings, using the JSON parser only when the fast path fails."""
    line = col("line_text")
    fast_path_values = col("_plain")
    key_indices = {key: index for index, key in enumerate(_FAST_PATH_LAYOUT)}
    is_fast_path = fast_path_values[key_indices["EventType"]] != ""
    extracted_df = with_computed_once(
        lines_df, "_plain", extract_plain_values(line, _FAST_PATH_LAYOUT)
    )
    parsed_df = decode_lines(
        extracted_df, FLAT_EVENT_TYPE, when(~is_fast_path, protect_numbers(line))
    )
    columns = {
        name: when(is_fast_path, fast_path_values[key_indices[key]]).otherwise(
            restore_original_text(col(name))
        )
        for name, key in (_TEXT_KEYS | {"event_type": "EventType"}).items()
    }
    return parsed_df.withColumns(columns).drop("_plain")


def decode_cart_lines(lines_df: DataFrame) -> DataFrame:
    """Decode ``AddToCart``. Read its fields with ``restore_original_text`` or ``as_number``."""
    return decode_lines(
        lines_df, TEXT_CART_EVENT_TYPE, protect_numbers(col("line_text"))
    )


def decode_purchase_lines(lines_df: DataFrame) -> DataFrame:
    """Decode purchase events, storing the array of purchase elements in ``event_type``."""
    decoded_df = decode_lines(lines_df, PURCHASE_EVENT_TYPE, _purchase_text())
    return decoded_df.withColumn(
        "event_type", _parse_purchase_elements(col("event_type"))
    )


def decode_timed_lines(lines_df: DataFrame) -> DataFrame:
    """Decode all fields except the event type, and add ``event_time`` (null if invalid)."""
    return with_event_time(decode_flat_lines(lines_df).drop("event_type"))


def decode_server_logs(lines_df: DataFrame) -> DataFrame:
    """Decode all event types from raw lines into the columns of the archived server logs."""
    event = col("event_type")
    decoded_df = decode_lines(lines_df, ANY_EVENT_TYPE, col("line_text"))
    # Reparse only purchases, which are rare, to preserve their original number formatting.
    purchase_json = when(event.Purchase.isNotNull(), _purchase_text())
    text_df = with_computed_once(decoded_df, "_text", purchase_json)
    purchase = _parse_purchase_elements(
        parse_object("_text", f"EventType {PURCHASE_EVENT_TYPE}").EventType
    )
    event_struct = when(
        event.isNotNull(), struct(event.ProductView, event.AddToCart, purchase)
    )
    return text_df.withColumn("event_type", event_struct.cast(EVENT_TYPE)).drop("_text")


def _purchase_text() -> Column:
    return protect_numbers(protect_string_elements(col("line_text")))


def _parse_purchase_elements(event: Column) -> Column:
    """Parse each purchase element into string fields, all null if it is not a JSON object."""
    element_schema = ", ".join(f"{key} string" for key in _ELEMENT_KEYS)
    return transform(
        transform(event.Purchase, lambda element: from_json(element, element_schema)),
        lambda element: when(
            element.isNotNull(),
            struct(
                *(restore_original_text(element[k]).alias(k) for k in _ELEMENT_KEYS)
            ),
        ),
    )
