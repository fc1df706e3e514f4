"""Test analytics jobs on small synthetic datasets against hand-calculated results."""

import datetime as dt
import random

import pytest
from pyspark.sql.functions import sign

from tests.comparing import assert_same_rows, read_json_output
from tests.worked_example import LINES, to_raw_rows
from tillwise.operators import companions, trends
from tillwise.plans import (
    customers,
    dashboard,
    exports,
    ledger,
    pricing,
    profiling,
    report,
    returns,
)
from tillwise.sources.exports import HEADER


@pytest.fixture
def posted(tables):
    """Return a factory that writes posted transactions and returns the data directory.

    The factory takes space-separated column names and row tuples, with dates as ISO strings.
    """

    def write(column_names: str, *rows: tuple, **other_tables) -> str:
        sales = [
            dict(transaction_id=f"T{n}", row_seq=n, revenue=1.0)
            | dict(zip(column_names.split(), row))
            for n, row in enumerate(rows)
        ]
        for sale in sales:
            sale["date"] = sale.get("date") and dt.date.fromisoformat(sale["date"])
        return tables(posted_transactions=sales, **other_tables)

    return write


@pytest.mark.parametrize("volume", [500, 500_000])
def test_detects_only_injected_spike_and_outage_at_any_volume(
    spark, monkeypatch, volume
):
    rng = random.Random(1)
    days = [dt.date(2023, 1, 1) + dt.timedelta(n) for n in range(364)]
    orders = {
        day: round(volume * rng.gauss(1, 0.05) * (1 + day.weekday() / 9))
        for day in days
    }
    orders[days[100]] *= 2
    del orders[days[200]]
    daily_df = spark.createDataFrame(
        [("A", day, count, 0.0) for day, count in orders.items()],
        "category string, date date, orders bigint, revenue double",
    )
    monkeypatch.setattr(trends, "daily_totals", lambda totals: totals)
    actual = trends.detect_anomalous_days(daily_df).select("date", sign("deviations"))
    assert_same_rows(actual, [(days[100], 1.0), (days[200], -1.0)])


def test_spelling_variants_detects_case_and_unicode_whitespace_differences(
    spark, tables
):
    variants = ["web shop", "Web\xa0Shop", "Web\u3000Shop", " Web \t Shop "]
    channels = ["Web Shop", "Web Shop", "WebShop", *variants]
    rows = [{"row_seq": n, "channel": channel} for n, channel in enumerate(channels)]
    actual = profiling.spelling_variants(spark, tables(raw_transactions=rows))
    assert_same_rows(
        actual, [("channel", variant, 1, "Web Shop", 2) for variant in variants]
    )


def test_revenue_bridge(spark, posted):
    data_dir = posted(
        "category product_name date quantity revenue",
        ("A", "cheap", "2022-05-01", 10, 100.0),
        ("A", "cheap", "2023-05-01", 10, 120.0),
        ("A", "dear", "2022-05-01", 10, 300.0),
        ("A", "dear", "2023-05-01", 30, 900.0),
        ("A", "gone", "2022-05-01", 1, 7.0),
        ("A", "new", "2023-05-01", 1, 50.0),
    )
    expected = [("A", 407.0, 400.0, 200.0, 20.0, 50.0, -7.0, 1070.0)]
    assert_same_rows(report.revenue_bridge(spark, data_dir), expected)


def test_resent_sale_conflicts(spark, posted):
    resent_rows = to_raw_rows(
        ["T0,,,,,,,,1,North", "T1,,,,,,,,4,South", "T1,,,,,,,,9", "T7,,,,,,,,1"]
    )
    data_dir = posted("city", ("North",), ("North",), raw_transactions=resent_rows)
    conflicts_df = ledger.resent_sale_conflicts(spark, data_dir)
    assert_same_rows(conflicts_df, [("T1", 1, "revenue,city", 3.0)])


def test_cohort_retention(spark, posted):
    data_dir = posted(
        "customer_id date",
        ("a", "2022-12-31"),
        ("a", "2023-02-01"),
        ("a", "2023-02-28"),
        ("b", "2022-12-01"),
        ("b", None),
        (None, "2022-12-01"),
    )
    cohort_month = dt.date(2022, 12, 1)
    expected = [(cohort_month, 0, 2, 2, 100.0, 2.0), (cohort_month, 2, 1, 2, 50.0, 2.0)]
    assert_same_rows(customers.cohort_retention(spark, data_dir), expected)


def test_segment_migration(spark, posted):
    data_dir = posted(
        "customer_id date customer_segment",
        ("a", "2023-01-03", "Loyal"),
        ("a", "2023-01-02", "vip"),
        ("a", "2023-01-01", "New"),
        ("b", "2023-01-01", "New"),
        ("b", "2023-01-01", "Regular"),
    )
    transitions_df = customers.segment_migration(spark, data_dir)
    assert transitions_df.count() == 16
    expected = [("New", "Loyal", 1, 50.0), ("New", "Regular", 1, 50.0)]
    assert_same_rows(transitions_df.filter("moves > 0"), expected)


def test_year_over_year_revenue(spark, posted):
    sales = ("2022-01-09", 8.0), ("2022-12-09", 5.0), ("2023-01-09", 10.0)
    data_dir = posted("date revenue", *sales)
    assert_same_rows(
        report.year_over_year_revenue(spark, data_dir),
        [
            (2022, 1, 8.0, None, None, None, None),
            (2022, 12, 5.0, None, None, None, None),
            (2023, 1, 10.0, 5.0, 8.0, 100.0, 25.0),
        ],
    )


def test_discount_effect(spark, posted):
    data_dir = posted(
        "category discount_pct base_price quantity revenue",
        ("A", 0.0, 100, 1, 100.0),
        ("A", 0.125, 100, 2, 175.0),
        ("A", 0.12, None, None, 125.0),
        ("A", None, 100, 1, 100.0),
    )
    assert_same_rows(
        report.discount_effect(spark, data_dir),
        [
            ("A", 0, 1, 100.0, 100.0, 1.0, 0.0, 0.0),
            ("A", 12, 2, 300.0, 150.0, 2.0, 25.0, 50.0),
        ],
    )


def test_audit_prices(spark, posted):
    # The seasonal factor for March is 1.
    common_fields = ("A", "2023-03-01", 2, 0.5)
    data_dir = posted(
        "category date quantity discount_pct product_name base_price revenue",
        (*common_fields, "Lamp", 9000, 10_000.0),
        (*common_fields, "Lamp", 9000, 10_001.0),
        (*common_fields, "Lamp", 8000, 1.0),
        (*common_fields, "lamp", 9000, 9000.0),
        product_catalog=[
            {
                "category": "A",
                "products": [{"product_name": "Lamp", "base_price": 9000}],
            }
        ],
    )
    assert_same_rows(
        pricing.audit_prices(spark, data_dir),
        [
            ("T1", "revenue", 9000, 9000, 10_001.0, 9000.0),
            ("T2", "price", 8000, 9000, 1.0, 8000.0),
            ("T3", "unlisted", 9000, None, 9000.0, 9000.0),
        ],
    )


def test_match_returns_to_sales(spark, tables):
    transactions = [
        (1, "a", 5),
        (3, "a", 6),
        (3, "a", 7),
        (9, "a", 8),
        (5, "a", -6),
        (5, "b", -1),
    ]
    lines = [
        f"T,2023-01-0{day},{customer},Lamp,,,,,{amount}"
        for day, customer, amount in transactions
    ]
    sale_date = dt.date(2023, 1, 3)
    return_date = dt.date(2023, 1, 5)
    assert_same_rows(
        returns.match_returns_to_sales(
            spark, tables(raw_transactions=to_raw_rows(lines))
        ),
        [
            (4, return_date, 6.0, 1, sale_date, 6.0, 2),
            (5, return_date, 1.0, None, None, None, None),
        ],
    )


@pytest.mark.parametrize("masked", [0, 1, 8])
def test_products_also_bought_is_independent_of_masked_customer_count(
    spark, posted, monkeypatch, masked
):
    monkeypatch.setattr(companions, "MASKED_CUSTOMERS", masked)
    monkeypatch.setattr(companions, "PRODUCTS_PER_BLOCK", 2)
    baskets = {"guest": "wxyz", "a": "xzz", "b": "v", "c": "x"}
    rows = [
        (customer, name, "A") for customer, names in baskets.items() for name in names
    ]
    actual = customers.products_also_bought(
        spark, posted("customer_id product_name category", *rows), k=1
    )
    assert_same_rows(
        actual.select("product_name", "companion_name", "shared_buyers", "lift"),
        [
            ("w", "x", 1, 4 / 3),
            ("x", "z", 2, 4 / 3),
            ("y", "w", 1, 4.0),
            ("z", "x", 2, 4 / 3),
        ],
    )


def test_worked_example_end_to_end_from_csv_to_dashboard(spark, tmp_path):
    (tmp_path / "raw.csv").write_text("\n".join([HEADER, *LINES]))
    exports.clean_csv_exports(spark, str(tmp_path / "raw.csv"), tmp_path / "cleaned")
    clean_dir = str(tmp_path / "cleaned" / "clean")

    options_df = dashboard.filter_options_from_csv(spark, clean_dir).filter(
        "dimension = 'channel'"
    )
    channels = [row.value for row in options_df.orderBy("position").collect()]
    assert channels == ["All", "Email", "Organic", "Marketplace"]

    dashboard.dashboard_view_from_csv(
        spark, clean_dir, channel="Email", output_dir=tmp_path
    )
    cards = {
        card["title"]: card["label"]
        for card in read_json_output(tmp_path / "kpi_cards")
    }
    assert (cards["Total Orders"], cards["Avg Order Value"]) == ("2", "Rp 200K")
    (top_product,) = read_json_output(tmp_path / "top_products")
    assert list(top_product.values()) == [
        1,
        "Soap",
        "Beauty",
        2,
        4e5,
        2e5,
        "Rp 0.4M",
        "Rp 200K",
    ]
