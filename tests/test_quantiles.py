import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tillwise.operators import outliers
from tillwise.operators.quantiles import OrderStatistics, group_percentiles

_rng = random.Random(5)

SAMPLE_DISTRIBUTIONS = {
    "money": [round(_rng.lognormvariate(13, 1), -3) for _ in range(3000)],
    "both signs": [
        _rng.gauss(0, 1) * 10.0 ** _rng.randint(-300, 300) for _ in range(2000)
    ],
    "neighbouring doubles": [1e9 + n * math.ulp(1e9) for n in range(2000)] + [1.001e9],
    "mostly zero": [0.0] * 900 + [-0.0] * 900 + [-5e-324, 5e-324, 1e-323, 1.7e308],
    "single": [7.0],
}


def _create_revenue_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "revenue double")


@pytest.mark.parametrize("name", SAMPLE_DISTRIBUTIONS)
def test_order_statistics_match_sorted_values(spark, name):
    values = sorted(SAMPLE_DISTRIBUTIONS[name])
    ranks = [0, len(values) - 1, *random.Random(0).choices(range(len(values)), k=6)]
    statistics = OrderStatistics(
        _create_revenue_df(spark, [*SAMPLE_DISTRIBUTIONS[name], None, math.nan]),
        "revenue",
    )
    assert statistics.count == len(values)
    assert statistics.at(ranks) == [values[rank] for rank in ranks]


def test_weights_count_as_repeated_rows(spark):
    counts_df = spark.createDataFrame(
        Counter(SAMPLE_DISTRIBUTIONS["money"]).items(), "revenue double, n bigint"
    )
    probs = [0, 0.01, 1 / 3, 0.5, 0.99, 1]
    actual = OrderStatistics(counts_df, "revenue", weight="n").percentiles(probs)
    assert actual == pytest.approx(
        np.quantile(SAMPLE_DISTRIBUTIONS["money"], probs), rel=1e-12
    )


def test_percentiles_interpolate(spark):
    bounds_df = outliers.quantile_bounds(
        _create_revenue_df(spark, map(float, range(1, 11)))
    )
    assert_same_rows(bounds_df, [(10, 1.09, 9.91, 1, 1)])


def test_percentile_at_integer_rank_returns_exact_value(spark):
    # In double precision, 100 * 0.07 is slightly greater than 7.
    values = [0.0] * 8 + [1e18] * 93
    assert OrderStatistics(_create_revenue_df(spark, values), "revenue").percentiles(
        [0.07]
    ) == [0.0]


def test_rejects_percentile_outside_unit_interval(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        outliers.trim_outliers(_create_revenue_df(spark, [1.0]), hi=99)


@pytest.mark.parametrize(
    ("values", "kept"), [([5.0], 1), ([5.0] * 4, 4), ([1.0, 2.0], 0)]
)
def test_trim_outliers_handles_tiny_inputs(spark, values, kept):
    assert outliers.trim_outliers(_create_revenue_df(spark, values)).count() == kept


@pytest.mark.parametrize(
    ("values", "sizes"),
    [
        ([1.0, 2.0, 3.0, 4.0], [(4, 2), (2, 0)]),
        ([1.0, 2.0, 2.0, 3.0], [(4, 2), (2, 2)]),
    ],
)
def test_iterative_trimming_stops_when_converged_or_empty(spark, values, sizes):
    iterations_df = outliers.trim_iteratively(
        _create_revenue_df(spark, values)
    ).orderBy("round_no")
    assert iterations_df.select("rows_before", "rows_after").collect() == sizes


def test_group_percentiles_match_numpy(spark):
    rows = [
        (name, value)
        for name, values in SAMPLE_DISTRIBUTIONS.items()
        for value in values
    ]
    df = spark.createDataFrame([*rows, ("money", None)], "name string, value double")
    assert_same_rows(
        group_percentiles(df, ["name"], "value", low=0.01, middle=0.5, most=1),
        [
            (name, len(values), *np.quantile(values, [0.01, 0.5, 1]).tolist())
            for name, values in SAMPLE_DISTRIBUTIONS.items()
        ],
    )
