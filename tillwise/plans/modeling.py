"""Jobs that train models on the transactions and report evaluation metrics."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.models import clustering, forecast, return_risk, seasonal_curve
from tillwise.models.calendar_effects import fit_calendar_effects
from tillwise.operators.returns import parse_dated_amounts
from tillwise.sources.records import write_records
from tillwise.sources.scratch import resolve_output_folder
from tillwise.sources.tables import read_posted, read_raw, write_report, write_table


def calendar_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate month and weekday effects on order value, controlling for product mix.

    Writes a ``report`` with the iteration count and the residual mismatch.
    """
    output_path = resolve_output_folder(spark, output_dir, "calendar_effects")
    fit = fit_calendar_effects(read_posted(spark, data_dir))
    write_report(
        spark,
        f"{output_path}/report",
        {"iterations": fit.iterations, "mismatch": fit.mismatch},
    )
    return fit.effects


def fit_seasonal_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a seasonal price curve per category to validate the fixed amplitude and phase."""
    return seasonal_curve.fit_seasonal_curve(read_posted(spark, data_dir))


def forecast_category_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: dt.date = dt.date(2024, 4, 1),
    days: int = 91,
) -> DataFrame:
    """Forecast daily revenue per category from sales before ``start``, alongside the actuals.

    Writes ``forecast`` and per-category ``errors`` for both the forecast and a flat baseline.
    """
    output_path = resolve_output_folder(spark, output_dir, "forecast_category_revenue")
    forecast_df = forecast.forecast_category_revenue(
        read_posted(spark, data_dir), start, days
    )
    saved_forecast_df = write_table(forecast_df, f"{output_path}/forecast")
    write_records(forecast.forecast_errors(saved_forecast_df), f"{output_path}/errors")
    return saved_forecast_df


def predict_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: dt.date = dt.date(2024, 1, 1),
) -> DataFrame:
    """Train a return-risk model on raw rows before ``start`` and score rows from that date on.

    Writes ``scores``, evaluation metrics in ``quality``, and the ``model`` for `score_returns`.
    """
    output_path = resolve_output_folder(spark, output_dir, "predict_returns")
    parsed_df = parse_dated_amounts(read_raw(spark, data_dir))
    model_df = write_table(
        return_risk.train(parsed_df.filter(col("date") < start)), f"{output_path}/model"
    )
    predictions_df = return_risk.score(parsed_df.filter(col("date") >= start), model_df)
    scores_df = write_table(
        predictions_df.select("row_seq", "is_return", "return_probability"),
        f"{output_path}/scores",
    )
    write_records(return_risk.quality(scores_df), f"{output_path}/quality")
    return scores_df


def score_returns(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Predict each raw row's return probability using a saved model, without retraining."""
    predictions_df = return_risk.score(
        read_raw(spark, data_dir), spark.read.parquet(model_dir)
    )
    return predictions_df.select("row_seq", "return_probability")


def cluster_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, groups: int = 4
) -> DataFrame:
    """Cluster customers by purchasing behaviour, as an alternative to the predefined segments.

    Writes cluster centroids and sizes to ``centres``, feature scaling parameters to ``scaling``,
    and the convergence status to ``report``.
    """
    output_path = resolve_output_folder(spark, output_dir, "cluster_customers")
    fit = clustering.cluster_customers(read_posted(spark, data_dir), groups)
    write_records(fit.centres, f"{output_path}/centres")
    write_report(spark, f"{output_path}/scaling", fit.scaling)
    write_report(
        spark,
        f"{output_path}/report",
        {"iterations": fit.iterations, "settled": fit.settled},
    )
    return fit.customers
