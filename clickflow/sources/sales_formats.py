"""CSV formats for the sales files and the customer list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_csv

from clickflow.functions.csv_text import (
    CSV_DIALECT,
    truncate_fields,
    to_double,
    to_long,
)

HEADER_LINE_NO = 1

# Schemas for the two file types. Fields are matched by position, regardless of the header.
SALES_CSV_SCHEMA = (
    "transactionId string, customerId string, itemId string, amountId string"
)
CUSTOMER_CSV_SCHEMA = "customerId string, customerName string"

# Standard header rows.
SALES_HEADER = "transactionId,customerId,itemId,amountId"
CUSTOMER_HEADER = "customerId,customerName"


def split_sales_line(line: Column) -> Column:
    """Parse a line into four string fields. Missing or empty ones are null; extras are ignored."""
    return from_csv(
        truncate_fields(line, len(SALES_HEADER.split(","))),
        SALES_CSV_SCHEMA,
        CSV_DIALECT,
    )


def cast_transaction_fields(fields: Column) -> list[Column]:
    """Cast string fields to typed transaction columns. Invalid numbers become null."""
    return [
        to_long(fields.transactionId).alias("transaction_id"),
        fields.customerId.alias("customer_id"),
        to_long(fields.itemId).alias("item_id"),
        to_double(fields.amountId).alias("amount"),
    ]


def read_customer_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the customer list as untrimmed strings from CSV files with a header.

    An empty field is null, but a quoted empty field is an empty string. Names may span lines.
    """
    # Spark distinguishes quoted from unquoted empty fields only when nullValue is non-empty.
    reader = spark.read.options(
        header=True, multiLine=True, nullValue="\0", **CSV_DIALECT
    )
    return (
        reader.schema(CUSTOMER_CSV_SCHEMA)
        .csv(path)
        .toDF("customer_id", "customer_name")
    )


def write_customer_list(customers_df: DataFrame, path: str) -> None:
    """Write the customer list in the CSV format that ``read_customer_list`` expects."""
    output_df = customers_df.select("customer_id", "customer_name").toDF(
        *CUSTOMER_HEADER.split(",")
    )
    output_df.write.options(header=True, **CSV_DIALECT).csv(path)


def deduplicate_customers(customers_df: DataFrame) -> DataFrame:
    """Return one row per non-null customer ID, keeping the name that sorts first."""
    valid_df = customers_df.where(col("customer_id").isNotNull())
    return valid_df.groupBy("customer_id").agg(
        F.min("customer_name").alias("customer_name")
    )
