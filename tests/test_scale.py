"""Tests for query plan properties that determine whether jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.comparing import assert_same_rows
from tests.plan_shapes import UNSCALABLE_OPERATORS, get_physical_plan
from tillwise.operators import skew, slices
from tillwise.plans import (
    assignment,
    cleaning,
    customers,
    dashboard,
    ledger,
    modeling,
    outliers,
    pricing,
    profiling,
    report,
    returns,
)
from tillwise.session import overriding
from tillwise.sources.scratch import materialize

NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def test_lookup_is_broadcast_only_below_size_threshold(spark, monkeypatch):
    fact_df = spark.range(10)
    lookup_df = materialize(spark.range(1000))
    with overriding(spark, NO_BROADCAST_NO_AQE_CONF):
        assert "hashpartitioning" not in get_physical_plan(
            skew.join_lookup(fact_df, lookup_df, ["id"], "id")
        )
        monkeypatch.setattr(skew, "BROADCAST_BYTES", 1000)
        assert "SortMergeJoin" in get_physical_plan(
            skew.join_lookup(fact_df, lookup_df, ["id"], "id")
        )


def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark):
    lookup_df = materialize(spark.range(100_000).withColumn("padding", lit("x" * 1000)))
    with overriding(spark, NO_BROADCAST_NO_AQE_CONF):
        assert "SortMergeJoin" in get_physical_plan(
            skew.join_lookup(spark.range(10), lookup_df, ["id"], "id")
        )


@pytest.mark.parametrize("hot_key", [7, None])
def test_shuffle_join_spreads_hot_key_across_partitions(spark, hot_key):
    num_rows, id_col = 60_000, col("id")
    fact_df = spark.range(num_rows).withColumn(
        "key", when(id_col % 2 == 0, hot_key).otherwise(id_col)
    )
    lookup_df = spark.range(num_rows).toDF("key")
    with overriding(
        spark, NO_BROADCAST_NO_AQE_CONF | {"spark.sql.shuffle.partitions": "40"}
    ):
        joined_df = skew.join_lookup(fact_df, lookup_df, ["key"], "id")
        partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert sum(size for _, size in partition_sizes) == num_rows
    assert max(size for _, size in partition_sizes) < num_rows / 10


@pytest.mark.parametrize(
    "job",
    [
        outliers.outliers_by_product,
        profiling.duplicate_id_conflicts,
        profiling.validate_posted,
        returns.match_returns_to_sales,
        pricing.price_orders,
        ledger.transaction_history,
        customers.products_also_bought,
        assignment.assign_uniform,
        modeling.predict_returns,
        dashboard.answer_dashboard_requests,
    ],
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, odd_dir, monkeypatch, job
):
    expected = job(spark, odd_dir).collect()
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    with overriding(spark, NO_BROADCAST_NO_AQE_CONF):
        assert_same_rows(job(spark, odd_dir), expected)


@pytest.mark.parametrize(
    "job",
    [
        cleaning.dedup_keep_first,
        returns.net_revenue_by_month,
        profiling.sample_by_category,
        dashboard.top_products_per_slice,
        dashboard.dashboard_snapshot,
    ],
)
def test_top_n_per_key_applies_partial_limit_before_shuffle(spark, medium_dir, job):
    plan = get_physical_plan(job(spark, medium_dir))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize("job", [report.top_products, profiling.preview_rows])
def test_top_n_avoids_global_sort(spark, medium_dir, job):
    plan = get_physical_plan(job(spark, medium_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_dashboard_view_scans_slice_once_with_predicate_pushdown(spark, medium_dir):
    with overriding(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        scans = re.findall(
            r"FileScan .*",
            get_physical_plan(dashboard.dashboard_snapshot(spark, medium_dir)),
        )
    return_rate_scan, panels_scan = sorted(scans, key=len)
    assert "ReadSchema: struct<revenue:double>" in return_rate_scan
    assert "EqualTo(category,Gadgets), EqualTo(channel,Newsletter)" in panels_scan
    assert "customer_id" not in panels_scan


@pytest.mark.parametrize("job", [report.monthly_trend, dashboard.sales_of_year])
def test_year_filter_is_pushed_down_to_scan(spark, medium_dir, job):
    with overriding(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(date,2023-01-01)" in get_physical_plan(
            job(spark, medium_dir)
        )


def test_quarter_filter_prunes_partitions_of_published_table(
    spark, medium_dir, tmp_path
):
    ledger.publish_by_quarter(spark, medium_dir, tmp_path)
    sliced_df = slices.slice_transactions(
        spark.read.parquet(str(tmp_path / "sales")), quarter=4
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*quarter#\d+ = 4", get_physical_plan(sliced_df)
    )


def _capture_plans(spark, monkeypatch, job, data_dir) -> list[str]:
    """Return the physical plan of each DataFrame ``job`` writes, followed by that of its result."""
    plans = []
    original_write = type(spark.range(0)).write.fget
    write_spy = property(
        lambda df: plans.append(get_physical_plan(df)) or original_write(df)
    )
    monkeypatch.setattr(type(spark.range(0)), "write", write_spy)
    result_df = job(spark, data_dir)
    return [*plans, get_physical_plan(result_df)]


@pytest.mark.parametrize(
    "job",
    [
        cleaning.clean_transactions,
        ledger.transaction_history,
        ledger.restate_monthly_revenue,
        dashboard.kpi_cube,
    ],
)
def test_written_tables_have_scalable_plans(spark, odd_dir, monkeypatch, job):
    plans = _capture_plans(spark, monkeypatch, job, odd_dir)
    assert len(plans) > 1
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in plans
        if operator in plan
    ]


@pytest.mark.parametrize(
    ("job", "parsed_fields"),
    [(report.top_products_table, 3), (cleaning.clean_summary, 5)],
)
def test_cleaning_parses_once_and_prunes_columns_before_shuffle(
    spark, odd_dir, monkeypatch, job, parsed_fields
):
    plan = _capture_plans(spark, monkeypatch, job, odd_dir)[0]
    assert plan.count("RLIKE") == parsed_fields
    assert "customer_id" not in plan.partition("Exchange")[0]


def test_raw_overview_shuffles_only_row_hashes(spark, odd_dir):
    plan = get_physical_plan(profiling.raw_overview(spark, odd_dir))
    (shuffle_keys,) = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert "," not in shuffle_keys
