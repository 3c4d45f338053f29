"""Streaming jobs for person records consumed from a topic as JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    first,
    lit,
    make_valid_utf8,
    posexplode,
    struct,
    try_validate_utf8,
)
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.json_text import parse_object
from clickflow.functions.times import utc_date
from clickflow.operators.columns import with_computed_once
from clickflow.plans.quarantine import first_failed_check
from clickflow.sources.archive import TOPIC_MESSAGES
from clickflow.storage import Folder, cached
from clickflow.streaming.dedup import deduplicate_stream
from clickflow.streaming.replay import Replay
from clickflow.streaming.runs import StreamRun
from clickflow.streaming.tables import (
    AppendTable,
    Batch,
    MergedTable,
    SnapshotTable,
    Table,
)

# The person topic and the schema of its JSON message values.
PERSON_TOPIC = "Topic1"
PERSON_SCHEMA = "Name string, Age int, Salary double"

SOURCE_SCHEMA = SnapshotTable(
    "source_schema", "position int, field string, data_type string"
)
PERSON_MESSAGES = Table("person_messages", "name string, salary double, age int")
# Retain tombstones as the key's latest message so that a late record cannot restore a deleted key.
PERSONS = MergedTable(
    "persons",
    """msg_key binary, latest struct<msg_time timestamp, msg_partition int, msg_offset bigint,
                                     is_record boolean, name string, age int, salary double>""",
    keys=["msg_key"],
    merge={"latest": F.max},
)
DEAD_LETTERS = AppendTable("dead_letters", f"{TOPIC_MESSAGES.schema}, reason string")
SALARY_TOTALS = MergedTable(
    "salary_totals",
    "message_day date, age_band int, messages bigint, salary_sum double, min_salary double,"
    " max_salary double",
    keys=["message_day", "age_band"],
    merge={
        "messages": F.sum,
        "salary_sum": F.sum,
        "min_salary": F.min,
        "max_salary": F.max,
    },
)


def decode_persons(messages: DataFrame) -> DataFrame:
    """Add ``name``, ``age`` and ``salary``, each null if it is missing or of the wrong type.

    ``is_record`` indicates whether the message value is a complete JSON object in valid UTF-8.
    """
    json_text = try_validate_utf8(col("msg_value").cast("string"))
    person = col("person")
    fields = {
        "is_record": person.isNotNull(),
        "name": person.Name,
        "age": person.Age,
        "salary": person.Salary,
    }
    decoded = with_computed_once(
        messages, "person", parse_object(json_text, PERSON_SCHEMA)
    )
    return decoded.withColumns(fields).drop("person")


def start_person_decoding(
    run: StreamRun, topic: str = PERSON_TOPIC
) -> list[StreamingQuery]:
    """Append one decoded row per topic message to the ``person_messages`` table.

    Each start overwrites ``source_schema`` with the source's current schema.
    """
    messages = run.feed.topic(topic)
    field_types = create_map(
        *(lit(part) for field in messages.dtypes for part in field)
    )
    schema_rows = run.spark.range(1, numPartitions=1).select(posexplode(field_types))
    SOURCE_SCHEMA.replace(run.output_folder, schema_rows.toDF(*SOURCE_SCHEMA.columns))
    return [run.append(decode_persons(messages), PERSON_MESSAGES)]


def start_person_upsert(
    run: StreamRun, topic: str = PERSON_TOPIC
) -> list[StreamingQuery]:
    """Upsert the latest message per key into ``persons``, treating null values as tombstones.

    Malformed and keyless messages are routed to ``dead_letters`` and do not affect ``persons``.
    """
    rejection_reason = first_failed_check(
        no_key=col("msg_key").isNull(),
        malformed=col("msg_value").isNotNull() & ~col("is_record"),
    )
    message = struct(
        "msg_time", "msg_partition", "msg_offset", "is_record", "name", "age", "salary"
    )

    def upsert_batch(batch: Batch) -> None:
        with cached(batch.rows) as messages:
            valid_messages = messages.where(col("reason").isNull())
            batch.write_all(
                (
                    PERSONS,
                    valid_messages.groupBy("msg_key").agg(
                        F.max(message).alias("latest")
                    ),
                ),
                (DEAD_LETTERS, messages.where(col("reason").isNotNull())),
            )

    validated = decode_persons(run.feed.topic(topic)).withColumn(
        "reason", rejection_reason
    )
    return [run.each_batch(validated, PERSONS.name, upsert_batch)]


def read_current_persons(output: Folder) -> DataFrame:
    """Return the persons whose latest message is not a tombstone."""
    return (
        PERSONS.read(output)
        .where("latest.is_record")
        .select(
            make_valid_utf8(col("msg_key").cast("string")).alias("person_key"),
            "latest.name",
            "latest.age",
            "latest.salary",
            col("latest.msg_time").alias("updated_at"),
        )
    )


def start_salary_statistics(
    run: StreamRun, topic: str = PERSON_TOPIC
) -> list[StreamingQuery]:
    """Deduplicate valid messages and sum salaries by day and age band in ``salary_totals``."""
    valid_messages = (
        decode_persons(run.feed.topic(topic))
        .where(col("age").between(0, 119) & (col("salary") >= 0))
        .withColumn("message_day", utc_date("msg_time"))
        .withColumn("age_band", col("age") - col("age") % 10)
    )
    aggregates = {name: first(name) for name in (*SALARY_TOTALS.keys, "salary")}
    deduplicated = deduplicate_stream(
        valid_messages, ["msg_partition", "msg_offset"], **aggregates
    )

    def aggregate_batch(batch: Batch) -> None:
        totals = batch.rows.groupBy(*SALARY_TOTALS.keys).agg(
            count("*").alias("messages"),
            F.sum("salary").alias("salary_sum"),
            F.min("salary").alias("min_salary"),
            F.max("salary").alias("max_salary"),
        )
        batch.write(SALARY_TOTALS, totals)

    return [
        run.each_batch(deduplicated, SALARY_TOTALS.name, aggregate_batch, mode="update")
    ]


def read_salary_statistics(output: Folder) -> DataFrame:
    mean_salary = (col("salary_sum") / col("messages")).alias("mean_salary")
    return SALARY_TOTALS.read(output).select(
        *SALARY_TOTALS.keys, "messages", mean_salary, "min_salary", "max_salary"
    )


def topic_person_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, salary and age from every message in the person topic."""
    replay = Replay(spark, data_dir, TOPIC_MESSAGES)
    return PERSON_MESSAGES.read(replay.in_any_order(start_person_decoding))


def person_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each person that has not been deleted."""
    replay = Replay(spark, data_dir, TOPIC_MESSAGES)
    return read_current_persons(replay.in_any_order(start_person_upsert))


def salary_by_age_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily salary statistics per ten-year age band, deduplicating redelivered messages."""
    replay = Replay(spark, data_dir, TOPIC_MESSAGES)
    return read_salary_statistics(replay.in_any_order(start_salary_statistics))
