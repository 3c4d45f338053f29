"""Generate a small archive with many ties, boundary values, hot keys and malformed records.

All names and deliberately corrupted strings are synthetic test data.
"""

from __future__ import annotations

import json
from random import Random

from tests.building import at, time_text

NAN, INFINITY = float("nan"), float("inf")

_SECONDS_PER_DAY = 86400
_EVENT_GAPS = [0, 0, 0, 1, 1, 2, 5, 6, 30, 59, 60, 299, 300, 301, 1500, 1800, 1801]
_ARRIVAL_DELAYS = [0] * 12 + [-3, 0.5, 1, 5, 6, 300, 900, 3600, 3601, _SECONDS_PER_DAY]
_CUSTOMERS = [f"{number}_CId" for number in range(1, 25)] + [
    "",
    " 1_CId",
    "1_cid",
    None,
]
# These two symbols sort in opposite orders by code point and by UTF-16 code unit.
_EDGE_CASE_PRODUCTS = ["", "\N{FULLWIDTH TILDE}", "\N{SHOPPING TROLLEY}", None]
_PRODUCTS = ["best"] * 7 + [f"p{number}" for number in range(8)] + _EDGE_CASE_PRODUCTS
_SOURCES = (
    ["web"] * 10 + ["app"] * 5 + ["LoggedOut", "LoggedOut", "loggedout", "", None]
)
_PRICES = [1.5] * 6 + [2.0, 2.0, 19.99, 0.0, -1.0, None, NAN, INFINITY]
_PRICE_TEXTS = [
    "1.5",
    "1.50",
    "2",
    "999999999.99",
    "1.234",
    "12,5",
    "n/a",
    " 2",
    "2\n",
    None,
]
_QUANTITIES = ["1"] * 5 + ["3", "0", "007", "999999", "-1", "two", None]
_EDGE_CASE_TIMES = [
    "30:02:2024 1:00:00",
    "1:3:2024 24:00:00",
    "1:3:2024 1:00:60",
    "1:3:2024 1:00:00.5",
    " 1:3:2024 1:00:00",
    "2024-03-01 01:00:00",
    "",
    None,
    "1:3:2024 1:0:0",
    "1:1:2001 0:0:7",
    "31:12:1969 23:50:01",
]
_BROKEN_JSON = [
    None,
    "",
    " \t",
    "oops",
    "null",
    "7",
    "[]",
    "[{}]",
    "{}",
    "{} {}",
    "{'a': 1}",
    "{",
]
_EDGE_CASE_EVENT_TYPES = [
    "Ping",
    "",
    7,
    [],
    {},
    {"Search": {"Terms": ["a", ["b", None]], "Exact": True}},
    {"addtocart": {"ProductId": "p1", "Price": 1}},
    {"AddToCart": "p1"},
    {"AddToCart": {"ProductId": 17, "Price": "4.00"}},
    {"AddToCart": {"Price": "NaN", "ProductId": "p2"}},
    {"Purchase": {"ProductId": "p1"}},
    {"Purchase": [{"ProductId": "p1", "Price": 3.5, "Quantity": 2}, None, {}]},
]
_EDGE_CASE_SALES = [
    None,
    "",
    "  ",
    "1,2",
    "1,2,3,4.5,extra",
    '"1","2","3","4.50"',
    '1,2,3,"12,50"',
    '1,"say ""2""",3,4',
    "1,2,3,n/a",
    "1,,3,4",
    "1, 2,3,4",
    "1,002,3,4",
    "x1,2,3,4",
    "1,2,9223372036854775808,4",
    "-9223372036854775808,2,3,-4.5",
    "1,2,3,1e3",
    ",2,,",
    "transactionId,customerId,itemId,amountId",
]
_EDGE_CASE_PERSONS = [
    None,
    None,
    b"",
    b"\xff\xfe",
    b'{"Name": "\xff", "Age": 30, "Salary": 1}',
    b'{"Name": "Cut", "Age": 3',
    b"plain",
    b"{}",
    b'{"name": "Lower", "Age": 41, "Salary": 10}',
    b'{"Name": 5, "Age": "41", "Salary": "10"}',
    b'{"Name": " Zo\\u00eb ", "Age": 41.0, "Salary": 1e3}',
    b'{"Age": 2147483648, "Salary": 5, "Name": "Old"}',
    b'{"Name": null, "Age": -1, "Salary": -1}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "server_logs": _assign_file_positions(rng, _generate_log_rows(rng)),
        "log_lines": _assign_file_positions(
            rng, [_to_log_line(rng, row) for row in _generate_log_rows(rng)]
        ),
        "txn_records": _assign_file_positions(
            rng, [_generate_transaction(rng) for _ in range(600)]
        ),
        "txn_lines": _generate_sales_lines(rng),
        "customer_names": _generate_customer_names(),
        "topic_messages": _generate_messages(rng),
    }


def _assign_file_positions(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=40)
    rows += [
        {**row, "arrived_at": at(2 * _SECONDS_PER_DAY)}
        for row in rng.choices(rows, k=20)
    ]
    rng.shuffle(rows)
    return [
        {**row, "file_id": n % 7 - 2, "line_no": n // 7 + 1}
        for n, row in enumerate(rows)
    ]


def _generate_log_rows(rng: Random) -> list[dict]:
    """Generate three days of visits. Customer 7 has over a third of the events, some in a burst."""
    rows = []
    for visit in range(100):
        customer_id = "7_CId" if visit < 35 else rng.choice(_CUSTOMERS)
        second = rng.choice(
            [0, _SECONDS_PER_DAY - 1800, _SECONDS_PER_DAY + 3600, 2 * _SECONDS_PER_DAY]
        ) + 300 * rng.randrange(30)
        for _ in range(60 if visit == 0 else rng.randrange(1, 20)):
            second += rng.choice(_EVENT_GAPS[:6] if visit == 0 else _EVENT_GAPS)
            use_edge_case_time = rng.random() < 0.04
            row = {
                "arrived_at": at(
                    max(
                        min(
                            second + rng.choice(_ARRIVAL_DELAYS), 2.3 * _SECONDS_PER_DAY
                        ),
                        0,
                    )
                ),
                "time_text": (
                    rng.choice(_EDGE_CASE_TIMES)
                    if use_edge_case_time
                    else time_text(second)
                ),
                "customer_id": customer_id,
                "event_type": _generate_event_type(rng),
                "event_source": rng.choice(_SOURCES),
            }
            rows.append(row)
    return rows


def _generate_event_type(rng: Random) -> dict | None:
    def make_product_event(probability: float) -> dict | None:
        event = {"product_id": rng.choice(_PRODUCTS), "price": rng.choice(_PRICES)}
        return event if rng.random() < probability else None

    def make_line_item(product_id: str | None) -> dict | None:
        fields = {
            "price": rng.choice(_PRICE_TEXTS),
            "quantity": rng.choice(_QUANTITIES),
        }
        return {"product_id": product_id, **fields} if rng.random() < 0.95 else None

    products = rng.choices(_PRODUCTS, k=rng.randrange(6))
    if rng.random() < 0.025:
        products += [f"p{number}" for number in rng.sample(range(70), 36)]
    purchase = list(map(make_line_item, products)) if rng.random() < 0.2 else None
    payloads = {
        "product_view": make_product_event(0.65),
        "add_to_cart": make_product_event(0.3),
        "purchase": purchase,
    }
    return payloads if rng.random() < 0.98 else None


def _to_log_line(rng: Random, row: dict) -> dict:
    def to_json_fields(fields: dict | None) -> dict | None:
        valid_fields = {
            k: v for k, v in (fields or {}).items() if v not in (NAN, INFINITY)
        }
        return fields and {
            name.title().replace("_", ""): value for name, value in valid_fields.items()
        }

    payloads = to_json_fields(row["event_type"]) or {}
    event_type = {
        name: (
            list(map(to_json_fields, payload))
            if isinstance(payload, list)
            else to_json_fields(payload)
        )
        for name, payload in payloads.items()
    }
    record = {
        "timestamp": row["time_text"],
        "CustomerId": 7 if rng.random() < 0.01 else row["customer_id"],
        "EventType": (
            rng.choice(_EDGE_CASE_EVENT_TYPES) if rng.random() < 0.1 else event_type
        ),
        "Source": row["event_source"],
    }
    keys = rng.sample(list(record), 4 if rng.random() < 0.95 else 3)
    text = json.dumps(
        {key: record[key] for key in keys}, ensure_ascii=rng.random() < 0.5
    )
    variants = [
        text[:-1],
        text + "x",
        f" {text} ",
        text.replace("AddToCart", "Add\\u0054oCart"),
    ]
    if rng.random() < 0.12:
        text = rng.choice(_BROKEN_JSON + 3 * variants)
    return {"arrived_at": row["arrived_at"], "line_text": text}


def _generate_transaction(rng: Random) -> dict:
    customers = ["7"] * 8 + [
        "1",
        "2",
        "3",
        "4",
        "99",
        "002",
        " 3 ",
        "0",
        "",
        "walk-in",
        None,
    ]
    amounts = [10.0] * 8 + [
        9.99,
        12.5,
        100.0,
        100.01,
        1.0,
        0.99,
        0.0,
        -10.0,
        None,
        NAN,
        INFINITY,
    ]
    return {
        "arrived_at": at(rng.randrange(6) * _SECONDS_PER_DAY / 2),
        "transaction_id": rng.choices([2**40, rng.randrange(200), None], [7, 12, 1])[0],
        "customer_id": rng.choice(customers),
        "item_id": rng.choice([1, 1, 1, 1, 2, 3, 4, rng.randrange(5, 50), None]),
        "amount": rng.choice(amounts),
    }


def _generate_sales_lines(rng: Random) -> list[dict]:
    def sample_sales() -> list[str | None]:
        lines = [
            f"{n},{rng.choice([7, 7, 1, 2, 3, 99])},{n % 5},{n}.25" for n in range(30)
        ]
        return rng.sample(lines + _EDGE_CASE_SALES, 45)

    files = [
        ["transactionId,customerId,itemId,amountId", *sample_sales()],
        [
            "\N{BYTE ORDER MARK}transactionId,customerId,itemId,amountId",
            *sample_sales(),
        ],
        ["1,2,3,4", *sample_sales()],
        [None, *sample_sales()],
        ["id,who,what,sum"],
        ["\N{BYTE ORDER MARK}customerId,customerName", "1,Ada Example", "", "3,2"],
    ]
    return [
        {
            "file_id": file_id,
            "line_no": n,
            "arrived_at": at(file_id % 3 * _SECONDS_PER_DAY),
            "line_text": line,
        }
        for file_id, lines in enumerate(files)
        for n, line in enumerate(lines, start=1)
    ]


def _generate_customer_names() -> list[dict]:
    customers = [
        ("1", "Ada Example"),
        ("1", "Ada Example"),
        ("2", 'Example, "Bo"'),
        ("2", None),
        ("3", " two\nlines "),
        ("3", ""),
        ("4", None),
        ("5", "Never Seen"),
        ("7", "Guest"),
        (" 0 ", "Padded"),
        (None, "Nobody"),
    ]
    return [
        {"customer_id": customer_id, "customer_name": name}
        for customer_id, name in customers
    ]


def _generate_messages(rng: Random) -> list[dict]:
    def make_payload() -> bytes | None:
        person = {
            "Name": "Cy Example",
            "Age": rng.randrange(125),
            "Salary": rng.random(),
        }
        return (
            rng.choice(_EDGE_CASE_PERSONS)
            if rng.random() < 0.4
            else json.dumps(person).encode()
        )

    messages = [
        {
            "msg_key": rng.choices(
                [b"hot", b"p%d" % (offset % 40), b"", None], [6, 9, 1, 1]
            )[0],
            "msg_value": make_payload(),
            "topic": rng.choices(["Topic1", "Topic2", "topic1"], [10, 1, 1])[0],
            "msg_partition": rng.choice([0, 0, 1, 5]),
            "msg_offset": 2**33 + offset,
            "msg_time": at(
                offset // 20 * 9000 - rng.choice([0] * 9 + [_SECONDS_PER_DAY])
            ),
            "msg_time_type": offset % 2,
        }
        for offset in range(400)
    ]
    return messages + rng.choices(messages, k=40)
