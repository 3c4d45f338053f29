"""Strict JSON parsing on top of ``from_json``, with helpers to preserve the raw text of values."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    schema_of_variant,
    split,
    substr,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unfit",
}

# Randomly generated on each run so that it does not collide with input data.
_SENTINEL = f"m{uuid.uuid4().hex[-16:]}"

# Printable ASCII, excluding double quotes and backslashes.
_PLAIN_TEXT = r"[ !#-\[\]-~]*"
_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_STRING = f'"{_STRING_REST}'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_BEFORE_CLOSING_BRACE = r"(?s)\A(.*[^ \t\r\n])[ \t\r\n]*+\}[ \t\r\n]*+\z"
_IS_ELEMENT = rf"{_STRING_REST}\s*+[,\]]"

# Each match is anchored to the end of the previous one and skips whole string literals, so text
# inside a string is never mistaken for a value.
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|{_STRING})*+)({_NUMBER})(?=\s*+[,\]}}])'
_NEXT_STRING_ELEMENT = rf'\G((?:[^"\[,]++|{_STRING}|[\[,](?!\s*+"{_IS_ELEMENT}))*+[\[,]\s*+")({_STRING_REST})'
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|{_STRING}\s*+:)*+){_STRING}'


def parse_object(text: Column | str, schema: str = "") -> Column:
    """Parse ``text`` into a struct using ``schema``; null unless it is exactly one JSON object.

    Keys are case-sensitive. String fields accept any value and return non-strings as JSON text.
    For other types, a type mismatch yields null without affecting the remaining fields.

    ``from_json`` ignores content after the first value, so a sentinel key is inserted before the
    final closing brace and must appear in the result. ``from_json`` also continues after an error
    inside a declared field. Only in that case is the text reparsed without ``schema``, to
    distinguish a type mismatch from malformed JSON.
    """
    with_sentinel = concat(
        regexp_extract(text, _BEFORE_CLOSING_BRACE, 1), lit(f',"{_SENTINEL}":1}}')
    )
    marked_json = replace(
        with_sentinel, lit(f'{{,"{_SENTINEL}'), lit(f'{{"{_SENTINEL}')
    )

    def parse(*fields: str) -> Column:
        return from_json(
            marked_json,
            ", ".join([*fields, f"{_SENTINEL} int", "_unfit string"]),
            _STRICT_JSON_OPTIONS,
        )

    def is_valid_object(record: Column) -> Column:
        has_valid_syntax = record["_unfit"].isNull() | parse()[_SENTINEL].isNotNull()
        return record[_SENTINEL].isNotNull() & has_valid_syntax

    return get(
        F.filter(F.array(parse(schema) if schema else parse()), is_valid_object), 0
    )


def extract_plain_values(text: Column, max_depths: Mapping[str, int]) -> Column:
    """Extract raw values from an object with exactly the given keys, in order, and no escapes.

    A key with depth 0 must hold a string; any other must hold an object within its maximum nesting
    depth. Non-matching text yields empty strings. This single regex pass is cheaper than
    protecting numbers and then parsing.
    """
    member_patterns = (
        f'"{key}" *: *'
        + (f"({_plain_object_pattern(depth)})" if depth else f'"({_PLAIN_TEXT})"')
        for key, depth in max_depths.items()
    )
    pattern = rf"\A\{{ *{' *, *'.join(member_patterns)} *\}}\z|(?s)\A.*"
    replacement = "\t".join(f"${i + 1}" for i in range(len(max_depths)))
    return split(regexp_replace(text, pattern, replacement), "\t")


def _plain_object_pattern(depth: int) -> str:
    return rf'\{{ *(?:"{_PLAIN_TEXT}" *: *{_plain_value_pattern(depth - 1)} *(?:, *(?=")|(?=\}})))*+\}}'


def _plain_value_pattern(depth: int) -> str:
    scalar = f'"{_PLAIN_TEXT}"|{_NUMBER}|null'
    if not depth:
        return f"(?:{scalar})"
    array = rf"\[ *(?:{_plain_value_pattern(depth - 1)} *(?:, *(?!\])|(?=\])))*+\]"
    return f"(?:{scalar}|{_plain_object_pattern(depth)}|{array})"


def protect_numbers(text: Column) -> Column:
    """Encode JSON numbers as tagged strings; read them back with ``restore_original_text``.

    Otherwise the parser converts numbers to doubles: 4.50 becomes 4.5, and 1e400 "Infinity".
    """
    return regexp_replace(text, _NEXT_NUMBER, f'$1"{_SENTINEL}n$2"')


def protect_string_elements(text: Column) -> Column:
    """Tag strings in arrays so they are not mistaken for objects; see ``restore_original_text``."""
    return regexp_replace(text, _NEXT_STRING_ELEMENT, f"$1{_SENTINEL}s$2")


def restore_original_text(value: Column) -> Column:
    """Strip sentinel tags from a string field, restoring the original number formatting."""
    restored = regexp_replace(value, f'"?{_SENTINEL}n([^"]*+)"?|{_SENTINEL}s', "$1")
    return when(value.contains(_SENTINEL), restored).otherwise(value)


def as_number(value: Column) -> Column:
    """Cast a string field of protected JSON to a double; null unless it was a JSON number."""
    number_text = substr(value, lit(len(_SENTINEL) + 2))
    return when(value.startswith(f"{_SENTINEL}n"), number_text.cast("double"))


def mask_values(text: Column) -> Column:
    """Replace string values with empty strings and numbers with zero in valid JSON text."""
    strings_masked = regexp_replace(text, _NEXT_STRING_VALUE, '$1""')
    return regexp_replace(strings_masked, _NEXT_NUMBER, "$1 0")


def may_have_key(text: Column, key: str) -> Column:
    """Cheaply check whether JSON text may contain an alphabetic ``key``; no false negatives."""
    return text.contains(key) | text.contains("\\u")


def string_value(value: Column) -> Column:
    """Cast a ``variant`` field to a string; null unless it was a JSON string."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
