"""Tests for timestamp, JSON and CSV parsing. The deliberately malformed inputs are synthetic."""

import json
from datetime import datetime
from random import Random

import pytest
from pyspark.sql.functions import col, current_timestamp

from clickflow.functions.csv_text import is_well_formed, to_double, to_long
from clickflow.functions.json_text import parse_object
from clickflow.functions.times import parse_event_time
from clickflow.plans.logs.census import profile_json_fields
from clickflow.plans.logs.ingest import (
    cart_adds,
    priced_cart_adds,
    purchase_lines,
    raw_events,
)
from clickflow.plans.logs.validation import validate_log_lines
from clickflow.plans.topics.persons import decode_persons
from clickflow.sources.archive import CUSTOMER_NAMES, TOPIC_MESSAGES
from clickflow.sources.feeds import Feed, from_kafka_columns
from clickflow.sources.log_formats import (
    ANY_EVENT_TYPE,
    FLAT_EVENT_TYPE,
    TEXT_CART_EVENT_TYPE,
)
from clickflow.sources.sales_formats import read_customer_list, write_customer_list
from tests.building import START, make_log_line
from tests.comparing import assert_same_table, sorted_rows


def make_lines_df(spark, lines):
    return spark.createDataFrame(
        list(enumerate(lines)), "line_no int, line_text string"
    )


def evaluate(spark, expression, lines):
    """Evaluate an expression over ``line_text`` and return the results keyed by input line."""
    rows = sorted_rows(
        make_lines_df(spark, lines).select("line_no", expression.alias("value"))
    )
    return {line: value for line, (_, value) in zip(lines, rows)}


def with_add(price):
    return '{"EventType": {"AddToCart": {"ProductId": "p", "Price": %s}}}' % price


def test_parse_event_time_requires_exact_format_and_valid_date(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    expected = {
        "01:03:2024 7:05:09": datetime(2024, 3, 1, 7, 5, 9),
        "29:2:2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "10:3:2024 2:30:0": datetime(2024, 3, 10, 2, 30),
        "1:1:0001 0:0:0": datetime(1, 1, 1),
        "31:12:9999 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
    }
    invalid = [
        *(
            "29:2:2023 0:0:0",
            "0:1:2024 0:0:0",
            "1:13:2024 0:0:0",
            "1:1:0000 0:0:0",
            "1:1:24 0:0:0",
        ),
        *("1:1:2024 24:0:0", "1:1:2024 0:60:0", "1:1:2024 0:0:60", "1:1:2024 0:0:0.5"),
        *("1:1:2024 0:0:0\n", " 1:1:2024 0:0:0", "1:1:2024  0:0:0", "001:1:2024 0:0:0"),
        *("1:1:2024 0:0", "2024-01-01 00:00:00", "now", "", None),
    ]
    expected |= dict.fromkeys(invalid)
    assert evaluate(spark, parse_event_time("line_text"), expected) == expected


def test_parse_object_requires_single_complete_json_object(spark):
    valid = [
        "{}",
        ' {"a": 1}\r\n',
        '{"a": "text"}',
        '{"b": [1, {"c": null}]}',
        '{"a": {"a": 1}}',
    ]
    invalid = [
        None,
        "",
        "null",
        "1",
        '"a"',
        "[]",
        "[{}]",
        "{",
        '{"a": 1',
        "{} x",
        "{}{}",
        "{},{}",
    ]
    invalid += [
        "{}]",
        "{'a': 1}",
        "{a: 1}",
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
        '{"b": "\t"}',
    ]
    invalid += [
        '{"a": "text", "b": tru}',
        '{"a": "\\x"}',
        '{"a": [1 2]}',
        '{"a": "\t"}',
    ]
    invalid += [
        '],"_decoded":{"a": 1}}',
        '{"a": 1}}',
        '{"a": 1} {}',
        '{"a": "}',
        '{"a": {}',
        "}",
    ]
    valid += ["{ \n}", '{"a": "{"}', '{"_unfit": 1}', '{"é": "}"}']
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    for schema in ("a int", "a string", "a struct<a int>"):
        assert (
            evaluate(spark, parse_object("line_text", schema).isNotNull(), expected)
            == expected
        )


@pytest.mark.parametrize(
    "event_type", [FLAT_EVENT_TYPE, TEXT_CART_EVENT_TYPE, ANY_EVENT_TYPE, "variant"]
)
def test_fuzzed_line_validation_matches_strict_parser(spark, event_type):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng = Random(1)
    product = {"ProductId": "p", "Price": 1.5}
    line = make_log_line("c", 0, AddToCart=product, Purchase=[product, None, [7]])
    fuzzed_lines = [
        line[:pos]
        + rng.choice(["", *'{}[]",:\\1x '])
        + line[pos + rng.choice([0, 1, 9]) :]
        for pos in rng.choices(range(len(line) + 1), k=4000)
    ]
    expected = {
        text: is_json_object(text)
        for text in fuzzed_lines + [line[:n] for n in range(len(line))]
    }
    is_parsed = parse_object(
        "line_text", f"Source string, EventType {event_type}"
    ).isNotNull()
    assert evaluate(spark, is_parsed, expected) == expected


def test_raw_events_matches_strict_parser_on_fuzzed_standard_layout(spark):
    def parse_expected_fields(text):
        try:
            record = json.loads(text)
        except ValueError:
            record = {}
        return record.get("CustomerId"), record.get("EventType")

    rng = Random(1)
    event = {"Purchase": [{"ProductId": "p", "Price": 1.5}, None, 7]}
    line = json.dumps(
        {"timestamp": "t", "CustomerId": "c", "EventType": event, "Source": ""}
    )
    fuzzed_lines = [
        line[:pos]
        + rng.choice(["", *'{}[]",:\\0e\t '])
        + line[pos + rng.choice([0, 1, 9]) :]
        for pos in rng.choices(range(len(line) + 1), k=4000)
    ]
    rows = sorted_rows(raw_events(make_lines_df(spark, fuzzed_lines)))
    assert [(row[2], row[4] and json.loads(row[4])) for row in rows] == list(
        map(parse_expected_fields, fuzzed_lines)
    )


def test_handles_very_long_line_and_truncated_utf8(spark):
    event = {"Purchase": [{"ProductId": "p", "Price": 1.5}] * 50_000}
    long_line = json.dumps(
        {"timestamp": "t", "CustomerId": "c", "EventType": event, "Source": ""}
    )
    lines_df = spark.createDataFrame(
        [(long_line.encode(),), (b'{"Purchase": "\xe2\x82',)], "raw binary"
    )
    lines_df = lines_df.selectExpr("string(raw) AS line_text")
    assert sorted_rows(raw_events(lines_df).select("customer_id")) == [(None,), ("c",)]
    assert purchase_lines(lines_df).count() == 50_000


def test_flat_schema_reads_any_value_as_string(spark):
    line = '{"Source":"a", "timestamp":5, "customerid":"c", "EventType":{"k":[1]}, "Source":" b"}'
    events_df = raw_events(make_lines_df(spark, [line, "broken", " \t", None]))
    valid_row, malformed_row = sorted_rows(events_df)
    assert valid_row[:4] == (0, "5", None, " b") and json.loads(valid_row[4]) == {
        "k": [1]
    }
    assert malformed_row == (1, None, None, None, None)


def test_price_requires_json_number_and_price_text_preserves_raw_value(spark):
    prices = ["2", "1.0", "4.50", "1E2", "-0", '"4.00"', '"NaN"', "true", "null"]
    lines_df = make_lines_df(spark, list(map(with_add, prices)))
    typed_rows = sorted_rows(cart_adds(lines_df).select("line_no", "price"))
    assert [price for _, price in typed_rows] == [
        2.0,
        1.0,
        4.5,
        100.0,
        0.0,
        None,
        None,
        None,
        None,
    ]
    raw_rows = sorted_rows(priced_cart_adds(lines_df).select("line_no", "price_text"))
    assert [text for _, text in raw_rows] == [price.strip('"') for price in prices[:-1]]


def test_purchase_array_explodes_to_one_row_per_element(spark):
    elements = '[{"ProductId": "p", "Price": 3.50, "Quantity": "two"}, null, 7, {"Quantity": 2}]'
    payloads = [elements, "[]", "null", '"p"']
    lines_df = make_lines_df(
        spark, ['{"EventType": {"Purchase": %s}}' % text for text in payloads]
    )
    rows = sorted_rows(
        purchase_lines(lines_df).select("product_id", "price_text", "quantity_text")
    )
    assert rows == [(None,) * 3, (None,) * 3, (None, None, "2"), ("p", "3.50", "two")]


def test_preserves_numeric_literals_with_escaped_keys(spark):
    product = r'{"ProductId": 1.10, "Pr\u0069ce": 4.50, "note": "\": 1.0,"}'
    line = '{"EventType": {"AddToCart": %s, "Purchase": [%s]}}' % (product, product)
    lines_df = make_lines_df(spark, [line, with_add("01"), with_add("1.")])
    assert sorted_rows(cart_adds(lines_df).select("product_id", "price")) == [
        ("1.10", 4.5)
    ]
    for transform in (priced_cart_adds, purchase_lines):
        assert sorted_rows(transform(lines_df).select("product_id", "price_text")) == [
            ("1.10", "4.50")
        ]


def test_flat_schema_preserves_numbers_beyond_double_range_or_precision(spark):
    event = '{"a":[1e400,0.12345678901234567890123],"b":"2e1"}'
    lines_df = make_lines_df(spark, ['{"CustomerId": 1E400, "EventType": %s}' % event])
    assert sorted_rows(raw_events(lines_df).select("customer_id", "event_type")) == [
        ("1E400", event)
    ]


def test_double_encoded_json_is_not_parsed_as_purchase_element(spark):
    elements = [
        json.dumps({"ProductId": "p"}),
        {"ProductId": ["a,", 1.5], "Price": '["'},
        "x",
    ]
    lines_df = make_lines_df(spark, [make_log_line("c", 0, Purchase=elements)])
    rows = sorted_rows(purchase_lines(lines_df).select("product_id", "price_text"))
    assert rows == [(None, None), (None, None), ('["a,",1.5]', '["')]


def test_reject_reason_is_first_failed_validation(spark):
    expected = {
        make_log_line("c", 0, Purchase=[]): None,
        make_log_line(" ", 0, ProductView=0): None,
        "\r\n": "blank",
        "[]": "malformed",
        '],"_decoded":%s}' % make_log_line("c", 0, Purchase=[]): "malformed",
        "{}": "bad_time",
        make_log_line(7, 0): "no_customer",
        make_log_line("", 0): "no_customer",
        make_log_line("c", 0, ProductView=None, Search={}): "unknown_event",
    }
    validated_df = validate_log_lines(make_lines_df(spark, expected))
    assert dict(sorted_rows(validated_df.select("line_text", "reason"))) == expected


def test_field_profile_traverses_nested_values_and_keeps_last_duplicate_key(spark):
    lines_df = make_lines_df(
        spark, ['{"a": "x", "a": [[1, 2], null]}', '{"a": []}', '{"a": NaN}', "[1]"]
    )
    profile_df = profile_json_fields(
        lines_df.withColumn("arrived_at", current_timestamp())
    )
    assert sorted_rows(profile_df.drop("first_arrival")) == [
        ("a", "array", 2, 2),
        ("a[]", "array", 1, 1),
        ("a[]", "null", 1, 1),
        ("a[][]", "number", 2, 1),
    ]


def test_field_profile_handles_nesting_beyond_single_pass_depth(spark):
    lines_df = make_lines_df(
        spark, ['{"a": %s"x"%s, "b\\"": "1,"}' % ("[" * 30, "]" * 30)]
    )
    profile_df = profile_json_fields(
        lines_df.withColumn("arrived_at", current_timestamp())
    )
    string_fields_df = profile_df.where("json_type = 'string'").select("field_path")
    assert (
        sorted_rows(string_fields_df) == [("a" + "[]" * 30,), ('b"',)]
        and profile_df.count() == 32
    )


def test_csv_number_parsing_and_quote_validation(spark):
    text_col = col("line_text")
    long_cases = {
        "007": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "1.0": None,
        "1x": None,
    }
    assert evaluate(spark, to_long(text_col), long_cases) == long_cases
    double_cases = {
        "-1.5": -1.5,
        "1e3": 1000.0,
        ".5": 0.5,
        "12,50": None,
        "NaN": None,
        "1d": None,
    }
    assert evaluate(spark, to_double(text_col), double_cases) == double_cases
    format_cases = {
        ",": True,
        '"a,""b""",c': True,
        "a": False,
        'a"b,c': False,
        '"a"b,c': False,
    }
    format_cases['"' + 'x""' * 100_000 + '",c'] = True
    assert evaluate(spark, is_well_formed(text_col, 2), format_cases) == format_cases


def test_customer_list_csv_round_trip(spark, odd_archive, tmp_path):
    customers_df = CUSTOMER_NAMES.read(spark, odd_archive)
    write_customer_list(customers_df, str(tmp_path / "list"))
    assert_same_table(read_customer_list(spark, str(tmp_path / "list")), customers_df)


def test_kafka_records_match_archived_topic_schema_and_decode(spark, empty_archive):
    payload = b'{"Name": "Ada Example", "Age": "x", "Salary": 2}'
    kafka_df = spark.createDataFrame(
        [(b"k", payload, "people", 0, 5, START, 0)],
        "key binary, value binary, topic string, partition int, offset bigint,"
        " timestamp timestamp, timestampType int",
    )
    messages_df = from_kafka_columns(kafka_df)
    assert messages_df.dtypes == TOPIC_MESSAGES.read(spark, empty_archive).dtypes
    persons_df = decode_persons(messages_df).select("name", "age", "salary")
    assert sorted_rows(persons_df) == [("Ada Example", None, 2.0)]


def test_kafka_starting_offsets_default_to_earliest_unless_overridden(spark):
    assert Feed(spark, "broker.example:9092").kafka_options("people") == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "people",
        "startingOffsets": "earliest",
    }
    latest_feed = Feed(
        spark, "broker.example:9092", options={"startingOffsets": "latest"}
    )
    assert latest_feed.kafka_options("people")["startingOffsets"] == "latest"
