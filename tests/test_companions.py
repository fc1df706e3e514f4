import random
import re
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from tests.comparing import assert_same_rows
from tests.plan_shapes import get_physical_plan
from tillwise.operators import companions
from tillwise.session import overriding
from tillwise.sources.scratch import materialize

SCHEMA = "customer_id string, product_name string, category string"


@pytest.fixture
def steps(monkeypatch) -> list:
    """Capture the physical plan and DataFrame of each table the operator materializes."""
    captured = []

    def materialize_spy(df):
        captured.append((get_physical_plan(df), materialize(df)))
        return captured[-1][1]

    monkeypatch.setattr(companions, "materialize", materialize_spy)
    return captured


def _brute_force_top_pairs(rows: list[tuple], k: int) -> list[tuple]:
    baskets = defaultdict(set)
    for customer, *product in rows:
        if None not in (customer, *product):
            baskets[customer].add(tuple(product))
    buyer_counts = Counter(product for basket in baskets.values() for product in basket)
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in permutations(basket, 2)
    )
    expected = []
    for product, buyer_count in buyer_counts.items():
        ranked = sorted(
            (-n, other) for (first, other), n in pair_counts.items() if first == product
        )
        for position, (_, other) in enumerate(ranked[:k], 1):
            n = pair_counts[product, other]
            lift = n * len(baskets) / (buyer_count * buyer_counts[other])
            expected.append(
                (*product, position, *other, buyer_count, buyer_counts[other], n, lift)
            )
    return expected


@pytest.mark.parametrize(("masked", "block"), [(0, 3), (2, 3), (8, 1024)])
def test_handles_null_empty_and_duplicate_purchases(spark, monkeypatch, masked, block):
    monkeypatch.setattr(companions, "MASKED_CUSTOMERS", masked)
    monkeypatch.setattr(companions, "PRODUCTS_PER_BLOCK", block)
    rng = random.Random(1)
    customers = [None, "", *["guest"] * 20, *map(str, range(40))]
    names = [None, "", "É", "Z", *"abcdefgh"]
    categories = [None, "", "A", "B"]
    rows = [tuple(map(rng.choice, (customers, names, categories))) for _ in range(250)]
    rows += rows[:40] + [("loyal", "a", "A")] * 9 + [("alone", "only", "A")]
    actual = companions.products_also_bought(spark.createDataFrame(rows, SCHEMA), k=3)
    assert_same_rows(actual, _brute_force_top_pairs(rows, 3))


def test_returns_empty_when_every_purchase_has_a_null_key(spark):
    rows = [(None, "a", "A"), ("x", None, "A"), ("x", "b", None)]
    assert (
        companions.products_also_bought(spark.createDataFrame(rows, SCHEMA)).collect()
        == []
    )


def test_counts_each_pair_once_without_shuffling_purchases_by_product_name(
    spark, steps
):
    rows = [(str(customer), name, "A") for customer in range(12) for name in "abcd"]
    companions.products_also_bought(spark.createDataFrame(rows, SCHEMA))
    (pair_counts_df,) = (df for _, df in steps if "paired" in df.columns)
    unmasked_count = 12 - companions.MASKED_CUSTOMERS
    assert_same_rows(
        pair_counts_df,
        [(*pair, unmasked_count) for pair in combinations(range(1, 5), 2)],
    )
    for plan, _ in steps:
        assert not re.search(r"hashpartitioning\(customer_id#\d+, product_name", plan)


def test_basket_size_is_bounded_and_partitions_scale_with_pair_count(
    spark, steps, monkeypatch
):
    monkeypatch.setattr(companions, "MASKED_CUSTOMERS", 0)
    monkeypatch.setattr(companions, "PRODUCTS_PER_BLOCK", 4)
    num_tasks = spark.sparkContext.defaultParallelism + 3
    num_products = 2 * num_tasks + 1
    monkeypatch.setattr(companions, "PAIRS_PER_TASK", num_products)
    rows = [("guest", str(name), "A") for name in range(num_products)]
    with overriding(spark, {"spark.sql.shuffle.partitions": str(2 * num_tasks)}):
        companions.products_also_bought(spark.createDataFrame(rows, SCHEMA))
    (baskets_df,) = (df for _, df in steps if "numbers" in df.columns)
    assert max(len(row.numbers) for row in baskets_df.collect()) == 4
    assert any(f"RoundRobinPartitioning({num_tasks})" in plan for plan, _ in steps)
