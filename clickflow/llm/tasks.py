"""Helpers for running Python functions over Arrow batches on executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextvars import Context
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct

import clickflow
from clickflow.llm.texts import iter_chunks
from clickflow.storage import scratch_folder

Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    ship_package(df.sparkSession.sparkContext)
    return df.mapInArrow(func, schema)


def with_text_columns(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    **inputs: Column,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to chunks of ``text`` and ``inputs``.

    Existing columns with the same names are replaced. All other columns stay in the JVM, and no
    shuffle is required.
    """
    ship_package(docs.sparkSession.sparkContext)

    @arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            outputs = map(func, iter_chunks([pa.RecordBatch.from_struct_array(batch)]))
            yield pa.concat_arrays(
                [pa.record_batch(output).to_struct_array() for output in outputs]
            )

    input_struct = struct(
        sanitize_utf8(), *(column.alias(name) for name, column in inputs.items())
    )
    result = compute_columns(input_struct)
    return docs.withColumns(
        {name: result[name] for name in compute_columns.returnType.names}
    )


def sanitize_utf8(name: str = "text") -> Column:
    """Return a text column with invalid UTF-8 bytes converted to replacement characters."""
    return make_valid_utf8(col(name).cast("string")).alias(name)


@cache
def ship_package(context: SparkContext) -> None:
    """Distribute this package to the executors, unless it was already deployed as an archive."""
    package_dir = Path(clickflow.__file__).parent
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    # Executors that start later also fetch the archive, so create it outside any scratch scope.
    folder = Context().run(scratch_folder, SparkSession.builder.getOrCreate(), "code")
    context.addPyFile(folder.add_file("clickflow-tasks.zip", zip_buffer.getvalue()))
