"""Validation of raw lines from the sales folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trim, when

from clickflow.functions.csv_text import is_plain_decimal, is_well_formed
from clickflow.operators.columns import with_computed_once
from clickflow.operators.joins import skew_join
from clickflow.plans.quarantine import (
    REJECTED_LINE_SCHEMA,
    write_clean_and_quarantined,
    first_failed_check,
)
from clickflow.sources.archive import TXN_LINES, TXN_RECORDS
from clickflow.sources.sales_formats import (
    CUSTOMER_HEADER,
    HEADER_LINE_NO,
    split_sales_line,
    cast_transaction_fields,
)
from clickflow.storage import Folder, scratch_folder
from clickflow.streaming.tables import SnapshotTable

CLEAN_TRANSACTIONS = SnapshotTable("clean_transactions", TXN_RECORDS.schema)
QUARANTINED_SALES_LINES = SnapshotTable("quarantined_sales_lines", REJECTED_LINE_SCHEMA)

_BYTE_ORDER_MARK = "\ufeff"


def validate_sales_lines(lines: DataFrame) -> DataFrame:
    """Parse non-header lines into typed transactions, with the first failed check as ``reason``.

    A customer list misplaced in the sales folder is detected by its header and rejected entirely.
    """
    text = col("line_text")
    is_header = col("line_no") == HEADER_LINE_NO
    customer_files = lines.where(
        is_header & text.isin(CUSTOMER_HEADER, _BYTE_ORDER_MARK + CUSTOMER_HEADER)
    ).select("file_id", lit(True).alias("is_foreign"))
    data_lines = skew_join(lines.where(~is_header), customer_files, ["file_id"], "left")
    fields = col("fields")
    reason = first_failed_check(
        foreign_file=col("is_foreign"),
        blank=text.isNull() | (trim(text) == ""),
        bad_shape=fields.isNull(),
        bad_transaction_id=col("transaction_id").isNull(),
        no_customer=col("customer_id").isNull(),
        bad_item_id=col("item_id").isNull(),
        bad_amount=~is_plain_decimal(fields.amountId),
    )
    return (
        with_computed_once(
            data_lines, "fields", when(is_well_formed(text, 4), split_sales_line(text))
        )
        .select("*", *cast_transaction_fields(fields))
        .withColumn("reason", reason)
        .withColumn("line_text", when(col("reason").isNotNull(), text))
        .drop("fields", "is_foreign")
    )


def load_clean_transactions(
    spark: SparkSession, data_dir: str, output: str
) -> dict[str, int]:
    """Route sales lines to ``clean_transactions`` or ``quarantined_sales_lines``.

    Return the number of rejected lines per reason.
    """
    validated_lines = validate_sales_lines(TXN_LINES.read(spark, data_dir))
    return write_clean_and_quarantined(
        validated_lines,
        Folder(spark, output),
        CLEAN_TRANSACTIONS,
        QUARANTINED_SALES_LINES,
    )


def transaction_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined sales lines, each with its first rejection reason."""
    output = scratch_folder(spark, "sales-quarantine")
    load_clean_transactions(spark, data_dir, output.path)
    return QUARANTINED_SALES_LINES.read(output)
