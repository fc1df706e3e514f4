"""Test that approximate results stay within their documented error bounds."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from tests.comparing import assert_same_rows, run_query
from tillwise.operators import sketches
from tillwise.plans import dashboard, outliers, profiling
from tillwise.schema import FIELDS
from tillwise.sources.tables import read_posted, read_raw


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    """Provide a dataset large enough to exceed sketch capacity, then edge-case and empty ones."""
    return request.getfixturevalue(request.param)


def _assert_within_rank_error(values, estimate, quantile, rank_error):
    values = np.array(values)
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1
    assert values.min() <= estimate <= values.max()


def test_approx_percentiles_per_category_are_within_rank_error(spark, data_dir):
    revenues_by_category = dict(
        run_query(
            "SELECT category, list(revenue) FROM posted_transactions GROUP BY 1",
            data_dir,
        )
    )
    actual = outliers.approx_quantile_bounds(spark, data_dir).collect()
    expected_keys = product(revenues_by_category.keys() - {None}, [1, 25, 50, 75, 99])
    assert sorted(row[:2] for row in actual) == sorted(expected_keys)
    for row in actual:
        assert row.row_count == len(revenues_by_category[row.category])
        _assert_within_rank_error(
            revenues_by_category[row.category], row.revenue, row.percent / 100, 0.001
        )


def test_outlier_flags_use_single_pair_of_bounds(spark, data_dir):
    actual = outliers.approx_trim_outliers(spark, data_dir).collect()
    amounts = run_query(
        "SELECT transaction_id, revenue FROM posted_transactions", data_dir
    )
    assert sorted(row[:2] for row in actual) == sorted(amounts)
    bounds = {row[2:4] for row in actual}
    assert len(bounds) == min(len(actual), 1)
    for lower, upper in bounds:
        _assert_within_rank_error(
            [revenue for _, revenue in amounts], lower, 0.01, 0.0005
        )
        _assert_within_rank_error(
            [revenue for _, revenue in amounts], upper, 0.99, 0.0005
        )
        assert all(row.is_kept == (lower <= row.revenue <= upper) for row in actual)


def test_approx_distinct_customers_per_filter_combination(spark, data_dir):
    order_counts = Counter()
    distinct_customers = defaultdict(set)
    groups_sql = """SELECT category, channel, quarter(date)::VARCHAR, list(customer_id)
               FROM posted_transactions GROUP BY ALL"""
    for *group_key, customer_ids in run_query(groups_sql, data_dir):
        for filters in product(*({"All", value} - {None} for value in group_key)):
            order_counts[filters] += len(customer_ids)
            distinct_customers[filters] |= set(customer_ids) - {None}
    actual = dashboard.approx_distinct_customers(spark, data_dir).collect()
    assert sorted((row[:3], row.orders) for row in actual) == sorted(
        order_counts.items()
    )
    for row in actual:
        assert row.customers == pytest.approx(
            len(distinct_customers[row[:3]]), rel=0.05
        )


def test_approx_raw_profile_matches_sql_within_tolerance(spark, data_dir):
    profile = profiling.approx_raw_profile(spark, data_dir).collect()
    assert [row.field for row in profile] == list(FIELDS)
    for name, *exact_metrics, approx_distinct in profile:
        agg_exprs = f"count(*), count(*) - count({name}), max(length({name})), count(DISTINCT {name})"
        *expected, exact_distinct = run_query(
            f"SELECT {agg_exprs} FROM raw_transactions", data_dir
        )[0]
        assert exact_metrics == expected
        assert approx_distinct == pytest.approx(exact_distinct, rel=0.03)


@pytest.mark.parametrize("partitions", [1, 30])
def test_frequent_values_reports_heavy_hitters_and_excludes_rare_keys(
    spark, data_dir, partitions
):
    raw_df = read_raw(spark, data_dir).repartition(partitions)
    actual = sketches.frequent_values(raw_df, profiling.KEY_FIELDS).collect()
    for field in profiling.KEY_FIELDS:
        counts = dict(
            run_query(
                f"SELECT {field}, count({field}) FROM raw_transactions GROUP BY 1",
                data_dir,
            )
        )
        non_null_count = sum(counts.values())
        reported = [row for row in actual if row.field == field]
        heavy_hitters = {
            key for key, count in counts.items() if count >= 0.002 * non_null_count
        }
        assert {row.value for row in reported} >= heavy_hitters
        for row in reported:
            assert row.field_rows == non_null_count
            assert counts[row.value] >= 0.001 * non_null_count
            assert abs(row.estimated_rows - counts[row.value]) <= 0.001 * non_null_count


def test_frequent_keys_include_guest_account_and_placeholder_id(spark, medium_dir):
    actual = profiling.frequent_keys(spark, medium_dir).collect()
    assert {"CUST00000", "TXN00000"} <= {row.value for row in actual}


def test_stratified_sample_is_representative_of_each_category(spark, data_dir):
    sample_by_id = {
        row.transaction_id: row
        for row in profiling.sample_by_category(spark, data_dir).collect()
    }
    strata_sql = """SELECT category, list(transaction_id), list(revenue), list(row_seq)
                FROM posted_transactions GROUP BY 1"""
    for category, ids, *measures in run_query(strata_sql, data_dir):
        sample_mask = np.array([txn_id in sample_by_id for txn_id in ids])
        sampled_rows = [
            sample_by_id[txn_id] for txn_id in ids if txn_id in sample_by_id
        ]
        assert len(sampled_rows) == min(len(ids), 200)
        assert {(row.category, row.weight) for row in sampled_rows} == {
            (category, len(ids) / len(sampled_rows))
        }
        for values in map(np.array, measures):
            sample_cdf, population_cdf = (
                np.searchsorted(np.sort(observations), values, "right")
                / len(observations)
                for observations in (values[sample_mask], values)
            )
            assert np.abs(sample_cdf - population_cdf).max() <= 0.2


def test_stratified_sample_is_independent_of_partitioning(spark, medium_dir):
    posted_df = read_posted(spark, medium_dir)
    sample_df, repartitioned_sample_df = (
        sketches.stratified_sample(df, "category", "transaction_id", 20)
        for df in (posted_df, posted_df.repartition(13))
    )
    assert_same_rows(sample_df, repartitioned_sample_df)
