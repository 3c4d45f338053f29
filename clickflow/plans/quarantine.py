"""Route validated lines to a clean table or a quarantine table."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from clickflow.storage import Folder
from clickflow.streaming.tables import SnapshotTable, staged

log = logging.getLogger(__name__)

REJECTED_LINE_SCHEMA = "file_id bigint, line_no int, reason string, line_text string"


def first_failed_check(**checks: Column) -> Column:
    """Return the name of the first failure condition that is true, or null if none is."""
    return coalesce(*(when(failed, reason) for reason, failed in checks.items()))


def write_clean_and_quarantined(
    validated_lines: DataFrame,
    output: Folder,
    clean_table: SnapshotTable,
    quarantine_table: SnapshotTable,
) -> dict[str, int]:
    """Route lines to the two tables by ``reason`` in one pass and return counts per reason."""
    flagged_lines = validated_lines.withColumn("accepted", col("reason").isNull())
    with staged(output, flagged_lines, partition_by=["accepted"]) as staging_dir:
        clean_table.publish(
            output, staging_dir / "accepted=true", clean_table.next_version(output)
        )
        quarantine_table.publish(
            output,
            staging_dir / "accepted=false",
            quarantine_table.next_version(output),
        )
    counts = dict(quarantine_table.read(output).groupBy("reason").count().collect())
    log.info("lines in %s by reason: %s", quarantine_table.name, counts)
    return counts
