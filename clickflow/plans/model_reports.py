"""Evaluation metrics for trained models on held-out data, compared with a simple baseline."""

from __future__ import annotations

from pyspark.sql.functions import lit

from clickflow.storage import Folder
from clickflow.streaming.tables import AppendTable

MODEL_REPORTS = AppendTable(
    "model_reports", "measure string, model double, baseline double"
)


def record_model_metric(
    output: Folder,
    metric_name: str,
    model_score: float | None,
    baseline_score: float | None,
) -> dict:
    """Append a row to ``model_reports`` and return it as a dict."""
    report = {"measure": metric_name, "model": model_score, "baseline": baseline_score}
    columns = (lit(value).alias(name) for name, value in report.items())
    report_df = output.spark.range(1, numPartitions=1).select(*columns)
    MODEL_REPORTS.write(
        output, report_df, max(MODEL_REPORTS.batch_ids(output), default=-1) + 1
    )
    return report
