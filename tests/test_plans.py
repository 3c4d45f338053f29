"""Test physical plan properties and read volumes that affect performance on large tables."""

import re

import pytest

from clickflow.functions.times import DAY, HOUR
from clickflow.plans.carts.open_lines import OPEN_CART_LINES, start_open_carts
from clickflow.plans.carts.totals import start_cart_changelog
from clickflow.plans.carts.viewed_adds import start_viewed_adds
from clickflow.plans.customers.activity import rapid_fire_customers
from clickflow.plans.logs.ingest import cart_adds
from clickflow.plans.logs.sample import customer_log_sample
from clickflow.plans.products.audiences import product_conversion
from clickflow.plans.products.recommendations import rank_recommendations
from clickflow.plans.sales.spend import CUSTOMER_SPEND, start_customer_spend
from clickflow.plans.sessions.history import customer_sessions, session_event_numbers
from clickflow.plans.sessions.merge import start_session_table
from clickflow.sources.archive import LOG_LINES
from clickflow.sources.sales_formats import SALES_HEADER
from tests.building import StreamHarness, at, make_log_line


@pytest.fixture
def plan_of(spark, capsys):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "query, shuffles",
    [(customer_log_sample, 0), (customer_sessions, 1), (session_event_numbers, 1)],
)
def test_number_of_shuffles(spark, small_archive, plan_of, query, shuffles):
    assert plan_of(query(spark, small_archive)).count("Exchange") == shuffles


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_archive, plan_of):
    plan = plan_of(rapid_fire_customers(spark, small_archive))
    assert "ReadSchema: struct<time_text:string,customer_id:string>" in plan
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan
    [read_schema] = re.findall(
        "ReadSchema: .*", plan_of(product_conversion(spark, small_archive))
    )
    assert "price" not in read_schema and "quantity" not in read_schema


def test_text_is_parsed_once_per_row(spark, small_archive, plan_of):
    plan = plan_of(cart_adds(LOG_LINES.read(spark, small_archive)))
    fallback_parse_count = plan.count("_unfit) OR isnotnull(from_json")
    assert plan.count("from_json") - fallback_parse_count == 1
    assert plan_of(customer_sessions(spark, small_archive)).count("regexp_replace") == 1


def test_top_k_limit_is_applied_before_shuffle(spark, plan_of):
    scores_df = spark.range(99).selectExpr(
        "id % 3 AS customer_id", "id AS product_id", "id AS score"
    )
    assert re.search(
        "WindowGroupLimit .*Partial", plan_of(rank_recommendations(scores_df))
    )


def get_records_read(spark):
    """Return the cumulative number of records read from files or caches by all tasks."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    registry = (
        sc.env().metricsSystem().getSourcesByName("executor").head().metricRegistry()
    )
    return registry.counter("recordsRead").getCount()


@pytest.mark.parametrize(
    "job",
    [start_cart_changelog, start_viewed_adds, start_session_table, start_open_carts],
)
def test_records_read_per_batch_do_not_grow_with_history(spark, tmp_path_factory, job):
    def make_daily_logs(day):
        event = {"AddToCart": {"ProductId": "tea"}, "ProductView": {"ProductId": "tea"}}
        return [
            make_log_line(f"c{day}-{n}", day * DAY + HOUR + n, **event)
            for n in range(200)
        ]

    def measure_records_read(days):
        harness = StreamHarness(spark, tmp_path_factory.mktemp("job"))
        harness.drop(
            "history.json",
            [line for day in range(-days, 1) for line in make_daily_logs(day)],
        )
        harness.drain(job)
        harness.drop("batch.json", make_daily_logs(0)[:5], arrived=DAY)
        records_before = get_records_read(spark)
        harness.drain(job)
        return get_records_read(spark) - records_before

    # Allow for the five-row batch being read a varying number of times across runs.
    # Scanning one extra day of history would add 200 rows.
    assert 0 < measure_records_read(days=20) < measure_records_read(days=2) + 50


def test_late_purchase_between_cart_adds_reads_only_days_since_purchase(
    spark, tmp_path_factory
):
    def measure_records_read(days):
        harness = StreamHarness(spark, tmp_path_factory.mktemp("job"))
        item = {"ProductId": "tea", "Price": 2}
        event_times = [day * DAY + HOUR for day in range(-days, 1)]
        adds = [
            make_log_line(f"c{n}", ts, AddToCart=item)
            for ts in event_times
            for n in range(200)
        ]
        harness.drop("history.json", adds)
        harness.drain(start_open_carts)
        harness.drop(
            "batch.json", [make_log_line("c0", -DAY, Purchase=[item])], arrived=DAY
        )
        records_before = get_records_read(spark)
        harness.drain(start_open_carts)
        records_read = get_records_read(spark) - records_before
        assert ("c0", "tea", 2, 4.0, at(HOUR - DAY)) in harness.rows(OPEN_CART_LINES)
        return records_read

    assert 0 < measure_records_read(days=20) < measure_records_read(days=2) + 50


def test_restatement_reads_only_days_containing_its_transaction(
    spark, tmp_path_factory, tmp_path
):
    customers_path = tmp_path / "customers.csv"
    customers_path.write_text("customerId,customerName\n1,Ada\n2,Bo")

    def measure_records_read(days):
        harness = StreamHarness(spark, tmp_path_factory.mktemp("job"))
        for day in range(days):
            sales = [f"{n * days + day},1,5,1" for n in range(200)]
            harness.drop(f"{day}.csv", [SALES_HEADER, *sales], arrived=day * DAY)
        harness.drain(start_customer_spend, customers=str(customers_path))
        restated = [f"{n * days},2,5,3" for n in (0, 199)]
        harness.drop("batch.csv", [SALES_HEADER, *restated], arrived=days * DAY)
        records_before = get_records_read(spark)
        harness.drain(start_customer_spend, customers=str(customers_path))
        records_read = get_records_read(spark) - records_before
        remaining = 200 * days - 2
        assert harness.rows(CUSTOMER_SPEND) == [
            ("1", "Ada", remaining, remaining),
            ("2", "Bo", 2, 6),
        ]
        return records_read

    assert 0 < measure_records_read(days=20) < measure_records_read(days=2) + 50
