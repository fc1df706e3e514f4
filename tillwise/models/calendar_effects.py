"""Estimate month and weekday effects on order value, controlling for the product mix.

The model is a Poisson regression: a sale's fitted revenue is product level * month effect * weekday
effect, and fitted and actual revenue totals must match for every product, month and weekday.
Given the 19 effects, each product's level has a closed form, so Newton's method runs on the effects
alone. The levels stay on the executors; each iteration collects one row per (month, weekday) pair.
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    inline,
    struct,
)

from tillwise.domains import MONTHS, WEEKDAYS
from tillwise.functions.literals import array_literal
from tillwise.functions.measures import sum_measures, order_and_revenue_aggs
from tillwise.operators.cleaning import drop_missing
from tillwise.sources.scratch import materialize

log = logging.getLogger(__name__)

# The (dimension, item) of each effect. A cell's ``month`` and ``weekday`` index into this list.
_CALENDAR_LEVELS = [("month", month) for month in MONTHS] + [
    ("weekday", day) for day in WEEKDAYS
]

# Ridge term that keeps steps finite in unidentified directions, such as the overall scale.
_RIDGE = 1e-9


@dataclass(frozen=True)
class CalendarFit:
    """The fitted effects, iteration count, and largest relative residual of a month or weekday."""

    effects: DataFrame
    iterations: int
    mismatch: float


def fit_calendar_effects(
    transactions: DataFrame, tolerance: float = 1e-10, max_iterations: int = 100
) -> CalendarFit:
    """Fit on sales with a date, product name and positive revenue. Each dimension averages 1."""
    products = materialize(_aggregate_product_cells(transactions))
    effects = np.ones(len(_CALENDAR_LEVELS))
    for iteration in range(1, max_iterations + 1):
        actual, fitted, hessian = _evaluate_fit(products, effects)
        scale = np.where(actual > 0, actual, 1.0)
        max_residual = float(np.abs((fitted - actual) / scale).max())
        if max_residual <= tolerance:
            break
        if iteration == 1:
            # Initialize with actual/fitted ratios, which are close unless the product mix varies a lot.
            effects = scale / np.where(actual > 0, fitted, 1.0)
        else:
            effects *= np.exp(
                _newton_step(hessian + np.diag(_RIDGE * scale), actual - fitted)
            )
    else:
        log.warning(
            "calendar effects are still off by %g after %d iterations",
            max_residual,
            iteration,
        )

    for dimension in (slice(len(MONTHS)), slice(len(MONTHS), None)):
        observed_effects = effects[dimension][actual[dimension] > 0]
        effects[dimension] /= observed_effects.mean() if observed_effects.size else 1
    return CalendarFit(_build_effect_table(products, effects), iteration, max_residual)


def _newton_step(hessian: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Compute a Newton step in the log effects, damped so that it always improves the fit.

    See Bach, "Self-concordant analysis for logistic regression", 2010.
    """
    step = np.linalg.solve(hessian, residuals)
    step_range = sum(map(np.ptp, np.split(step, [len(MONTHS)])))
    return step * np.log1p(step_range) / step_range


def _aggregate_product_cells(transactions: DataFrame) -> DataFrame:
    """Aggregate to one row per product, with its revenue and up to 84 month-weekday ``cells``."""
    return (
        drop_missing(transactions, ["date", "product_name"])
        .filter(col("revenue") > 0)
        .withColumns(
            {"month": F.month("date") - 1, "weekday": F.weekday("date") + len(MONTHS)}
        )
        .groupBy("product_name", "month", "weekday")
        .agg(*order_and_revenue_aggs())
        .groupBy("product_name")
        .agg(
            F.sum("revenue").alias("product_revenue"),
            collect_list(struct("month", "weekday", "orders", "revenue")).alias(
                "cells"
            ),
        )
        .drop("product_name")
    )


def _evaluate_fit(
    products: DataFrame, effects: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return actual and fitted revenue per month and weekday, and the Hessian in the log effects."""
    weight_sql = "c.orders * effects[c.month] * effects[c.weekday]"

    def sum_weights_sql(cells_sql: str) -> str:
        return f"aggregate({cells_sql}, 0D, (so_far, c) -> so_far + {weight_sql})"

    item_exposure_sql = sum_weights_sql(
        "filter(cells, c -> item IN (c.month, c.weekday))"
    )
    cell_totals = (
        products.withColumn("effects", array_literal(effects.tolist(), "double"))
        .selectExpr("*", f"{sum_weights_sql('cells')} AS exposure")
        .selectExpr(
            "*",
            f"transform(effects, (effect, item) -> {item_exposure_sql} / exposure) AS shares",
        )
        .selectExpr("*", "product_revenue / exposure AS level", "explode(cells) AS c")
        .selectExpr("c.*", "shares", f"level * {weight_sql} AS fitted")
        .groupBy("month", "weekday")
        .agg(
            F.sum("revenue"),
            F.sum("fitted"),
            expr(
                f"array({', '.join(f'sum(fitted * shares[{i}])' for i in range(len(_CALENDAR_LEVELS)))})"
            ),
        )
    )
    actual = np.zeros_like(effects)
    fitted = np.zeros_like(effects)
    hessian = np.diag(0 * effects)
    for (
        month,
        weekday,
        revenue,
        fitted_revenue,
        level_correction,
    ) in cell_totals.collect():
        indicator = np.isin(range(len(_CALENDAR_LEVELS)), [month, weekday])
        actual += indicator * revenue
        fitted += indicator * fitted_revenue
        hessian += np.outer(indicator, indicator * fitted_revenue - level_correction)
    return actual, fitted, hessian


def _build_effect_table(products: DataFrame, effects: np.ndarray) -> DataFrame:
    effect_lookup = array_literal(
        (
            {"dimension": dimension, "item": item, "effect": effect}
            for (dimension, item), effect in zip(_CALENDAR_LEVELS, effects.tolist())
        ),
        "struct<dimension: string, item: string, effect: double>",
    )
    return (
        products.select(inline("cells"))
        .withColumn("position", explode(array("month", "weekday")))
        .groupBy("position")
        .agg(*sum_measures("orders", "revenue"))
        .withColumn("fit", effect_lookup[col("position")])
        .select("fit.dimension", "fit.item", "orders", "revenue", "fit.effect")
    )
