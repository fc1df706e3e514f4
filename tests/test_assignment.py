"""Test that random assignments are correctly distributed, independent and fixed by seed and key."""

import datetime as dt
import math
from collections import Counter
from itertools import product

import pytest

from tests.comparing import run_query
from tests.odd_tables import generate_edge_case_tables
from tillwise.domains import CHANNELS
from tillwise.operators import assignment as steps
from tillwise.plans import assignment

JOBS = [
    assignment.assign_weighted,
    assignment.assign_uniform,
    assignment.assign_range,
    assignment.mask_values,
    assignment.mark_returns,
]


def assert_independent(outcomes, *distributions: dict) -> None:
    """Assert that joint frequencies approximate the product of the marginal probabilities."""
    counts = Counter(outcomes)
    assert set(counts) <= set(product(*distributions))
    for outcome in product(*distributions):
        expected = counts.total() * math.prod(
            dist[value] for dist, value in zip(distributions, outcome)
        )
        assert abs(counts[outcome] - expected) <= 6 * math.sqrt(expected) + 5


def uniform_distribution(values) -> dict:
    return dict.fromkeys(values, 1 / len(values))


def test_weighted_assignment_matches_weights(spark, large_dir):
    assert_independent(
        (row[1:] for row in assignment.assign_weighted(spark, large_dir).collect()),
        {"New": 0.3, "Occasional": 0.25, "Regular": 0.25, "Loyal": 0.2},
        {0.0: 0.5, 0.05: 0.2, 0.1: 0.2, 0.2: 0.1},
    )


def test_uniform_assignment_samples_products_from_matching_category(spark, data_dir):
    catalog = dict(run_query("FROM product_catalog", data_dir))
    rows = assignment.assign_uniform(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        run_query("SELECT transaction_id, category FROM posted_transactions", data_dir)
    )
    assert_independent(
        ((row.assigned_channel,) for row in rows), uniform_distribution(CHANNELS)
    )
    for row in rows:
        if products := catalog.get(row.category):
            assert row.assigned_product == (products[row.assigned_slot] or {}).get(
                "product_name"
            )
        else:
            assert row[3:] == (None, None)
    slots = ((row.assigned_slot,) for row in rows if row.category == "Gadgets")
    assert_independent(slots, uniform_distribution(range(len(catalog["Gadgets"]))))


def test_range_bounds_are_inclusive(spark, large_dir):
    rows = assignment.assign_range(spark, large_dir).collect()
    assert {row[1:3] for row in rows} == {
        (days, dt.date(2023, 1, 1) + dt.timedelta(days)) for days in range(365)
    }
    assert {row[3:] for row in rows} == {(n, f"CUST{n:05d}") for n in range(1, 5001)}
    quintiles = ((row.day_offset // 73, (row.customer_no - 1) // 1000) for row in rows)
    assert_independent(
        quintiles, uniform_distribution(range(5)), uniform_distribution(range(5))
    )


def test_masks_are_independent_and_preserve_unmasked_values(spark, large_dir):
    rows = assignment.mask_values(spark, large_dir).collect()
    assert all(row.masked_city in (None, row.city) for row in rows)
    assert all(row.masked_revenue in (None, row.revenue) for row in rows)
    masks = ((row.masked_city is None, row.masked_revenue is None) for row in rows)
    assert_independent(masks, {True: 0.03, False: 0.97}, {True: 0.02, False: 0.98})


def test_marked_rows_become_returns(spark, large_dir):
    rows = assignment.mark_returns(spark, large_dir).collect()
    assert_independent(((row.is_marked,) for row in rows), {True: 0.01, False: 0.99})
    for _, revenue, is_marked, new_revenue in rows:
        assert repr(new_revenue) == repr(
            0.0 - abs(revenue or 0.0) if is_marked else revenue
        )


@pytest.mark.parametrize("job", JOBS)
def test_assignment_depends_on_seed_but_not_on_other_rows_or_order(
    spark, odd_dir, tables, job
):
    rows = generate_edge_case_tables()
    for name in ("raw_transactions", "posted_transactions"):
        rows[name] = rows[name][::-2]
    full_result = set(job(spark, odd_dir).collect())
    subset_result = set(job(spark, tables(**rows)).collect())
    assert subset_result < full_result
    assert set(job(spark, odd_dir, seed=43).collect()) != full_result


def test_zero_weight_value_is_never_sampled(spark):
    assigned_df = steps.assign_weighted(
        spark.range(2000), "id", "x", {"a": 0, "b": 3, "c": 1, "d": 0}
    )
    assert_independent(
        ((row.x,) for row in assigned_df.collect()), {"b": 0.75, "c": 0.25}
    )


def test_rejects_negative_weights_and_empty_ranges(spark):
    with pytest.raises(ValueError, match="weights"):
        steps.assign_weighted(spark.range(1), "id", "x", {"a": 2, "b": -1})
    with pytest.raises(ValueError, match="empty"):
        steps.assign_range(spark.range(1), "id", "x", 2, 1)
