import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows, read_csv_output, read_json_output
from tests.worked_example import LINES, to_raw_rows
from tillwise.domains import MONTHS, SEGMENTS, WEEKDAYS
from tillwise.operators import insights, panels, ranking, revenue, slices, validation
from tillwise.operators.cleaning import clean_transactions, coerce_numeric
from tillwise.plans import dashboard, profiling, read_sales, report
from tillwise.schema import TABLE_SCHEMAS, SchemaError
from tillwise.sources.tables import read_posted, read_table


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(to_raw_rows(LINES), TABLE_SCHEMAS["raw_transactions"])


@pytest.fixture(scope="module")
def clean(raw):
    return clean_transactions(raw)


@pytest.fixture
def posted_dir(clean, tables):
    return tables(posted_transactions=[row.asDict() for row in clean.collect()])


def test_key_insights_match_worked_example(clean):
    actual = insights.key_insights(clean).first()
    assert (actual.loyal_label, actual.q4_label, actual.uplift_label) == (
        "70.0%",
        "40.0%",
        "+33.3%",
    )


def test_top_products_breaks_ties_by_name_ascending(clean):
    assert revenue.top_products(clean, k=1).collect() == [("Lamp", 1, 4e5)]


def test_return_rate_is_zero_on_cleaned_data_and_correct_on_raw_data(raw, clean):
    def get_return_rate(**kwargs):
        return (
            panels.dashboard_snapshot(clean, **kwargs)
            .filter("panel = 'kpi'")
            .first()
            .pct
        )

    assert (get_return_rate(), get_return_rate(returns_base=coerce_numeric(raw))) == (
        0.0,
        10.0,
    )


def test_missing_segment_is_zero_filled_in_dashboard_and_raises_in_report(clean):
    assert ("Occasional", 2, 0.0) in revenue.segment_revenue_dense(clean).collect()
    with pytest.raises(Exception, match="no rows for customer_segment Occasional"):
        revenue.segment_summary(clean).count()


def test_empty_slice_returns_zero_filled_rows(clean):
    view_df = panels.dashboard_snapshot(clean, quarter=3)
    assert_same_rows(
        view_df.groupBy("panel", "orders", "revenue", "aov").count(),
        [
            (panel, 0, 0.0, None, row_count)
            for panel, row_count in {
                "kpi": 1,
                "month": 12,
                "segment": 4,
                "heatmap": 84,
            }.items()
        ],
    )
    kpi_df = insights.kpi_summary(slices.slice_transactions(clean, quarter=3), clean)
    assert [kpi.label for kpi in kpi_df.collect()] == ["Rp 0.00B", "0", None, "0.0%"]


def test_rejects_invalid_quarter(clean):
    with pytest.raises(ValueError, match="quarter must be"):
        slices.slice_transactions(clean, quarter="Q4")


@pytest.mark.parametrize(
    "setting", [("All", "All", "All"), ("Apparel", "Web Shop", "4")]
)
def test_single_scan_view_matches_individual_panels(spark, medium_dir, setting):
    view_rows = dashboard.dashboard_view(spark, medium_dir, *setting).collect()
    sliced_df = slices.slice_transactions(read_sales(spark, medium_dir), *setting)

    def get_panel_rows(name, *columns):
        return [
            [row[column] for column in columns]
            for row in view_rows
            if row.panel == name
        ]

    assert_same_rows(
        get_panel_rows("month", "item", "revenue"),
        revenue.monthly_revenue_dense(sliced_df).drop("month"),
    )
    assert_same_rows(
        get_panel_rows("category", "item", "revenue", "pct"),
        revenue.category_revenue_share(sliced_df),
    )
    assert_same_rows(
        get_panel_rows("segment", "item", "revenue"),
        revenue.segment_revenue_dense(sliced_df).drop("position"),
    )
    assert_same_rows(
        get_panel_rows("product", "item", "sub_item", "orders", "revenue", "aov"),
        revenue.top_products_table(sliced_df).drop(
            "position", "revenue_fmt", "aov_fmt"
        ),
    )
    heatmap_rows = revenue.weekday_month_heatmap_dense(sliced_df).collect()
    assert_same_rows(
        get_panel_rows("heatmap", "item", "sub_item", "revenue"),
        [
            (row.weekday, month, row[month.lower()] * 1e6)
            for row in heatmap_rows
            for month in MONTHS
        ],
    )
    kpi_values = [
        kpi.value for kpi in insights.kpi_summary(sliced_df, sliced_df).collect()
    ]
    assert get_panel_rows("kpi", "revenue", "orders", "aov", "pct") == [
        pytest.approx(kpi_values)
    ]


def test_report_writes_all_sections_and_preserves_them_on_failed_rerun(
    spark, odd_dir, posted_dir, tmp_path
):
    row_count = report.revenue_report(spark, odd_dir, tmp_path).count()
    sections = {
        partition_dir.name.removeprefix("section=")
        for partition_dir in tmp_path.glob("sections/section=*")
    }
    assert sections == {"trend", "peak", "category", "segment", "heatmap", "product"}
    expected_insights = report.key_insights(spark, odd_dir).first().asDict()
    assert read_json_output(tmp_path / "key_insights") == [
        pytest.approx(expected_insights)
    ]

    with pytest.raises(Exception, match="no rows for customer_segment Occasional"):
        report.revenue_report(spark, posted_dir, tmp_path)
    assert spark.read.parquet(str(tmp_path / "sections")).count() == row_count


def test_heatmap_csv_omits_months_without_data(spark, posted_dir, tmp_path):
    report.weekday_month_heatmap(spark, posted_dir, tmp_path)
    heatmap_rows = read_csv_output(tmp_path / "heatmap")
    assert [row["day_of_week"] for row in heatmap_rows] == list(WEEKDAYS)
    assert heatmap_rows[-1] == dict(
        day_of_week="Sunday", position="7", apr="", jan="0.1", oct="0.4"
    )


def test_top_products_are_also_written_as_json(spark, odd_dir, tmp_path):
    products_df = report.top_products_table(spark, odd_dir, tmp_path).orderBy(
        "position"
    )
    assert read_json_output(tmp_path / "top_products") == [
        row.asDict() for row in products_df.collect()
    ]


@pytest.mark.parametrize("job", [dashboard.kpi_cube, dashboard.panel_cube])
def test_cube_overwrites_previous_output(spark, odd_dir, posted_dir, tmp_path, job):
    job(spark, odd_dir, tmp_path)
    job(spark, posted_dir, tmp_path)
    categories_df = (
        spark.read.parquet(str(tmp_path / job.__name__)).select("category").distinct()
    )
    assert_same_rows(
        categories_df, [("All",), ("Beauty",), ("Electronics",), ("Fashion",)]
    )


def test_sorting_puts_unlisted_values_and_nulls_last(spark):
    df = spark.createDataFrame(
        [(x,) for x in ["Loyal", None, "Staff", "New", "Guest"]], "x string"
    )

    def collect_values(sorted_df):
        return [row.x for row in sorted_df.collect()]

    domain_sorted_df = ranking.sort_by_domain(df, "x", SEGMENTS)
    assert collect_values(domain_sorted_df) == ["New", "Loyal", "Guest", "Staff", None]
    assert collect_values(ranking.sort_by(df, "x")) == [
        "Guest",
        "Loyal",
        "New",
        "Staff",
        None,
    ]
    descending_df = ranking.sort_by(df, "x", ascending=False)
    assert collect_values(descending_df) == ["Staff", "New", "Loyal", "Guest", None]


def test_validation_lists_invalid_rows_with_violated_rules(
    spark, clean, tables, tmp_path
):
    valid_row = clean.filter("transaction_id = 'T1'").first().asDict()
    invalid_row = valid_row | {
        "transaction_id": "T2",
        "revenue": -1.0,
        "quantity": None,
        "product_name": "Sope",
    }
    catalog = [{"category": "Beauty", "products": [{"product_name": "Soap"}] * 2}]
    profiling.validate_posted(
        spark,
        tables(posted_transactions=[valid_row, invalid_row], product_catalog=catalog),
        tmp_path,
    )
    assert spark.read.parquet(str(tmp_path / "offenders")).collect() == [
        ("T2", ["missing_field", "negative_revenue", "odd_revenue", "unknown_product"])
    ]


def test_validation_rejects_wrong_column_type(spark, odd_dir):
    posted_df = read_posted(spark, odd_dir).withColumn(
        "revenue", col("revenue").cast("string")
    )
    with pytest.raises(SchemaError, match="revenue is string, not double"):
        validation.offenders(posted_df, read_table(spark, odd_dir, "product_catalog"))
