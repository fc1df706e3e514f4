"""Test each model against a reference computation, synthetic ground truth or held-out data."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    run_query,
    read_json_output,
)
from tillwise.domains import MONTHS, WEEKDAYS
from tillwise.models import clustering, forecast, return_risk
from tillwise.operators.returns import parse_dated_amounts
from tillwise.plans import modeling
from tillwise.plans.customers_sql import CUSTOMER_VALUE_SCORES
from tillwise.sources.tables import read_posted, read_raw

FORECAST_START = dt.date(2024, 4, 1)


def frame(sql: str, data_dir: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


@pytest.mark.parametrize(
    "job",
    [
        modeling.calendar_effects,
        modeling.fit_seasonal_curve,
        modeling.forecast_category_revenue,
        modeling.predict_returns,
        modeling.cluster_customers,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_seasonal_curve_matches_numpy_least_squares(spark, data_dir):
    sales_pdf = frame(
        """SELECT category, month(date) * pi() / 6 AS angle,
                  base_price * quantity * (1 - discount_pct) AS amount, revenue / amount AS y
           FROM posted_transactions WHERE amount > 0 AND date IS NOT NULL""",
        data_dir,
    )
    expected = []
    for category, group in sales_pdf.groupby("category"):
        if group.angle.nunique() >= 3:
            design_matrix = np.column_stack(
                [np.ones(len(group)), np.sin(group.angle), np.cos(group.angle)]
            )
            level, sin_coef, cos_coef = coefs = np.linalg.lstsq(design_matrix, group.y)[
                0
            ]
            rmse = math.sqrt(((design_matrix @ coefs - group.y) ** 2).mean())
            phase = math.atan2(-cos_coef, sin_coef) * 6 / math.pi % 12
            expected.append(
                (
                    category,
                    len(group),
                    level,
                    math.hypot(sin_coef, cos_coef),
                    phase,
                    rmse,
                )
            )
    assert_same_rows(modeling.fit_seasonal_curve(spark, data_dir), expected)


def test_seasonal_curve_has_null_phase_when_flat_and_requires_three_months(
    spark, tables
):
    sale = {"base_price": 3000, "quantity": 1, "discount_pct": 0.1, "revenue": 5400.0}
    rows = [
        sale | {"category": category, "date": dt.date(2023, month, 1)}
        for category, months in {"flat": [1, 2, 3], "short": [1, 7, 7]}.items()
        for month in months
    ]
    curves_df = modeling.fit_seasonal_curve(spark, tables(posted_transactions=rows))
    assert_same_rows(curves_df, [("flat", 3, 2.0, 0.0, None, 0.0)])


def test_calendar_effects_match_month_and_weekday_marginals(spark, data_dir, tmp_path):
    effects_pdf = (
        modeling.calendar_effects(spark, data_dir, tmp_path)
        .toPandas()
        .set_index("item")
    )
    sales_pdf = frame(
        """SELECT hex(product_name) AS product, strftime(date, '%b') AS month,
                  dayname(date) AS weekday, revenue
           FROM posted_transactions
           WHERE revenue > 0 AND date IS NOT NULL AND product_name IS NOT NULL""",
        data_dir,
    )
    sales_pdf["effect"] = sales_pdf.month.map(
        effects_pdf.effect
    ) * sales_pdf.weekday.map(effects_pdf.effect)
    product_totals = sales_pdf.groupby("product")[["revenue", "effect"]].transform(
        "sum"
    )
    sales_pdf["fitted"] = (
        sales_pdf.effect * product_totals.revenue / product_totals.effect
    )
    for dimension in ("month", "weekday"):
        grouped = sales_pdf.groupby(dimension)
        actual = effects_pdf[effects_pdf.dimension == dimension].sort_index()
        assert actual.orders.tolist() == grouped.size().tolist()
        assert actual.revenue.tolist() == pytest.approx(grouped.revenue.sum().tolist())
        assert actual.revenue.tolist() == pytest.approx(
            grouped.fitted.sum().tolist(), rel=1e-9
        )
        assert actual.effect.mean() == pytest.approx(1)
    assert read_json_output(tmp_path / "report")[0]["mismatch"] < 1e-9


def test_calendar_effects_control_for_monthly_changes_in_product_mix(
    spark, tables, tmp_path
):
    month_effects = np.linspace(0.5, 1.5, 12)
    weekday_effects = np.linspace(1.2, 0.8, 7)
    rows = [
        {
            "date": day,
            "product_name": f"P{day.month + product_offset}",
            "revenue": math.ldexp(
                month_effects[day.month - 1] * weekday_effects[day.weekday()],
                day.month + product_offset,
            ),
        }
        for day in (dt.date(2023, 1, 1) + dt.timedelta(n) for n in range(365))
        for product_offset in ([0, 1] if day.day == 28 else [0])
    ]
    effects_df = modeling.calendar_effects(
        spark, tables(posted_transactions=rows), tmp_path
    )
    true_effects = dict(zip(MONTHS + WEEKDAYS, [*month_effects, *weekday_effects]))
    assert dict(effects_df.select("item", "effect").collect()) == pytest.approx(
        true_effects, rel=1e-6
    )
    assert read_json_output(tmp_path / "report")[0]["iterations"] < 60


def test_forecast_beats_baseline_on_held_out_quarter(spark, large_dir, tmp_path):
    modeling.forecast_category_revenue(spark, large_dir, tmp_path)
    train_counts = dict(
        run_query(
            """SELECT category, count(*) FROM posted_transactions
               WHERE date < '2024-04-01' GROUP BY 1""",
            large_dir,
        )
    )
    errors = read_json_output(tmp_path / "errors")
    error_ratios = [
        row["error_ratio"] for row in errors if train_counts[row["category"]] >= 20_000
    ]
    assert error_ratios and max(error_ratios) <= 0.9


def test_forecast_includes_correct_actuals_and_baselines(spark, data_dir):
    forecast_df = modeling.forecast_category_revenue(spark, data_dir)
    expected_sql = """
        WITH days AS (
            SELECT category, DATE '2024-04-01' + unnest(range(91))::INT AS date,
                   coalesce(sum(revenue) FILTER (t.date >= '2023-04-02'), 0) / 365 AS baseline
            FROM posted_transactions t WHERE t.date < '2024-04-01' AND category IS NOT NULL
            GROUP BY category)
        SELECT category, date, coalesce(sum(revenue), 0), baseline
        FROM days LEFT JOIN posted_transactions USING (category, date) GROUP BY ALL"""
    assert_same_rows(forecast_df.drop("forecast"), run_query(expected_sql, data_dir))
    assert all(0 <= row.forecast < math.inf for row in forecast_df.collect())


def test_future_sales_do_not_leak_into_forecast(spark, medium_dir):
    posted_df = read_posted(spark, medium_dir)
    with_future_df, without_future_df = (
        forecast.forecast_category_revenue(df, FORECAST_START, 91).drop(
            "actual_revenue"
        )
        for df in (posted_df, posted_df.where(col("date") < FORECAST_START))
    )
    assert_same_rows(with_future_df, without_future_df)


def test_forecast_uses_sales_of_any_age(spark, tables):
    def make_daily_sales(category, min_age_days, num_days):
        dates = (
            FORECAST_START - dt.timedelta(min_age_days + n) for n in range(num_days)
        )
        return [{"category": category, "date": date, "revenue": 1e6} for date in dates]

    date_outlier = {"category": "typo", "date": dt.date(1023, 1, 1), "revenue": 1.0}
    rows = [
        *make_daily_sales("old", 4 * 365, 800),
        *make_daily_sales("typo", 1, 800),
        date_outlier,
    ]
    forecasts = modeling.forecast_category_revenue(
        spark, tables(posted_transactions=rows)
    ).collect()
    assert all(0 < row.forecast < 2e6 for row in forecasts)
    assert all(
        0.8e6 < row.forecast < 1.2e6 for row in forecasts if row.category == "typo"
    )


def test_return_risk_meets_auc_and_calibration_targets_on_holdout(
    spark, large_dir, tmp_path
):
    scores_pdf = modeling.predict_returns(spark, large_dir, tmp_path).toPandas()
    num_returns = scores_pdf.is_return.sum()
    num_sales = (~scores_pdf.is_return).sum()
    rank_sum = scores_pdf.return_probability.rank()[scores_pdf.is_return].sum()
    roc_auc = (rank_sum - num_returns * (num_returns + 1) / 2) / (
        num_returns * num_sales
    )
    assert roc_auc >= 0.68
    assert (
        0.5 <= scores_pdf.return_probability.mean() / scores_pdf.is_return.mean() <= 2
    )
    assert read_json_output(tmp_path / "quality")[0]["roc_auc"] == pytest.approx(
        roc_auc
    )


def test_saved_model_scores_without_retraining_or_revenue_column(
    spark, odd_dir, tmp_path
):
    scores_df = modeling.predict_returns(spark, odd_dir, tmp_path).drop("is_return")
    assert all(0 < row.return_probability < 1 for row in scores_df.collect())

    holdout_df = parse_dated_amounts(read_raw(spark, odd_dir)).where(
        "date >= '2024-01-01'"
    )
    unlabeled_df = holdout_df.drop(
        "revenue", "is_return", "transaction_id", "received_at"
    )
    rescored_df = return_risk.score(
        unlabeled_df, spark.read.parquet(str(tmp_path / "model"))
    )
    assert_same_rows(rescored_df.select(*scores_df.columns), scores_df)
    all_scores_df = modeling.score_returns(spark, odd_dir, str(tmp_path / "model"))
    assert set(all_scores_df.collect()) > set(scores_df.collect())


def test_holdout_labels_do_not_leak_into_scores(spark, tables):
    def compute_scores(holdout_amount):
        rows = [
            {"row_seq": n, "date": date, "category": f"C{n % 2}", "revenue": amount}
            for n, (date, amount) in enumerate(
                [("2023-12-31", "-1"), ("2023-12-31", "1")] * 5
                + [("2024-01-01", holdout_amount)] * 2
            )
        ]
        return modeling.predict_returns(spark, tables(raw_transactions=rows)).drop(
            "is_return"
        )

    assert_same_rows(compute_scores("1"), compute_scores("-1"))


def _standardize_features(customers_pdf: pd.DataFrame) -> np.ndarray:
    features = np.column_stack(
        [
            customers_pdf.recency_days,
            np.log1p(customers_pdf.orders),
            np.log1p(customers_pdf.revenue.clip(lower=0)),
        ]
    )
    return (features - features.mean(axis=0)) / features.std(axis=0)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_customer_clusters_converge_with_low_inertia(spark, data_root, tmp_path, scale):
    customers_pdf = modeling.cluster_customers(
        spark, str(data_root / scale), tmp_path
    ).toPandas()
    points = _standardize_features(customers_pdf)
    labels = customers_pdf.cluster_no.to_numpy()
    means = np.array([points[labels == cluster].mean(axis=0) for cluster in range(4)])
    squared_distances = ((points[:, None] - means) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - means[labels]) ** 2).sum() <= 0.4 * (points**2).sum()

    centroids_pdf = pd.DataFrame(read_json_output(tmp_path / "centres")).sort_values(
        "cluster_no"
    )
    assert centroids_pdf.customers.tolist() == np.bincount(labels).tolist()
    assert centroids_pdf[list(clustering.FEATURES)].to_numpy() == pytest.approx(
        means, abs=1e-6
    )
    scaling = read_json_output(tmp_path / "scaling")[0]
    assert scaling["recency"]["mean"] == pytest.approx(
        customers_pdf.recency_days.mean()
    )
    assert read_json_output(tmp_path / "report")[0]["settled"]


def test_clustering_covers_all_customers_and_is_independent_of_partitioning(
    spark, data_dir
):
    clusters_df = modeling.cluster_customers(spark, data_dir)
    totals_sql = f"SELECT customer_id, recency_days, orders, revenue FROM ({CUSTOMER_VALUE_SCORES})"
    assert_same_rows(clusters_df.drop("cluster_no"), run_query(totals_sql, data_dir))
    repartitioned_df = read_posted(spark, data_dir).repartition(11)
    assert_same_rows(
        clustering.cluster_customers(repartitioned_df).customers, clusters_df
    )


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_rare_customer_profiles_get_separate_clusters(spark, tables, kinds):
    amounts = [1000.0] * 5000 + [10.0**n for n in range(4, 3 + kinds)]
    rows = [
        {"customer_id": f"C{n}", "date": dt.date(2023, 1, 1), "revenue": amount}
        for n, amount in enumerate(amounts)
    ]
    assignments = modeling.cluster_customers(
        spark, tables(posted_transactions=rows)
    ).collect()
    assert len({row.cluster_no for row in assignments}) == kinds
    assert len({(row.revenue, row.cluster_no) for row in assignments}) == kinds
