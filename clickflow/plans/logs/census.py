"""Profiling of the raw logs' observed schema, as opposed to the declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    inline,
    lit,
    map_entries,
    parse_json,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    try_variant_get,
)

from clickflow.functions.json_text import parse_object, mask_values
from clickflow.operators.columns import ensure_parallelism, stack
from clickflow.session import scoped_settings
from clickflow.sources.archive import LOG_LINES
from clickflow.storage import materialize_with_metrics

# Maps a JSON value's first character to its type. Any other character indicates a number.
_JSON_TYPES = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}
_LEVELS_PER_PASS = 6


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Return the value count, line count and first arrival per path and JSON type, at any depth.

    Paths use dot notation with ``[]`` for array elements, e.g. ``EventType.Purchase[].Price``.
    There are few distinct shapes (lines with their values masked), so lines are aggregated by
    shape and only the shapes are flattened.
    """
    shapes = (
        lines.where(parse_object("line_text").isNotNull())
        .groupBy(mask_values(col("line_text")).alias("shape"))
        .agg(count("*").alias("lines"), F.min("arrived_at").alias("first_arrival"))
    )
    shape = struct(sha2("shape", 256).alias("id"), "lines", "first_arrival").alias(
        "shape"
    )
    root = _build_json_node(lit(None).cast("string"), parse_json("shape"))
    pass_results, metrics = [], {"unopened": 1}
    with scoped_settings(lines.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
        pending = shapes.select(shape, inline(array(root)))
        while metrics["unopened"]:
            for _ in range(_LEVELS_PER_PASS):
                pending = pending.select("shape", inline(_expand_json_node()))
            nodes, metrics = materialize_with_metrics(
                pending, "values", unopened=count("value")
            )
            pass_results.append(nodes.drop("value").dropna())
            pending = nodes.where(col("value").isNotNull())
    counts_by_shape = (
        stack(*pass_results).groupBy("field_path", "json_type", "shape").count()
    )
    return counts_by_shape.groupBy("field_path", "json_type").agg(
        F.sum(col("count") * col("shape.lines")).alias("value_count"),
        F.sum("shape.lines").alias("line_count"),
        F.min("shape.first_arrival").alias("first_arrival"),
    )


def _build_json_node(
    path: Column, value: Column | None, json_type: Column | None = None
) -> Column:
    """Build a traversal node, which holds ``value`` before expansion and ``json_type`` after."""
    return struct(
        path.alias("field_path"),
        lit(value).cast("variant").alias("value"),
        lit(json_type).cast("string").alias("json_type"),
    )


def _expand_json_node() -> Column:
    """Return an array of the current node, with its type resolved, and its direct children."""
    path, value = col("field_path"), col("value")
    type_map = create_map(*(lit(item) for pair in _JSON_TYPES.items() for item in pair))
    first_char = substring(to_json(value), 1, 1)
    parent = _build_json_node(
        path, None, coalesce("json_type", type_map[first_char], lit("number"))
    )
    members = transform(
        map_entries(try_variant_get(value, "$", "map<string, variant>")),
        lambda member: _build_json_node(concat_ws(".", path, member.key), member.value),
    )
    elements = transform(
        try_variant_get(value, "$", "array<variant>"),
        lambda element: _build_json_node(concat(path, lit("[]")), element),
    )
    return concat(array(parent), coalesce(members, elements, array()))


def log_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field path and JSON type found in the raw logs."""
    return profile_json_fields(ensure_parallelism(LOG_LINES.read(spark, data_dir)))
