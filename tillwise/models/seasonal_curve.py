"""Fit each category's seasonal price curve, to validate or replace the fixed one."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    col,
    cos,
    count,
    hypot,
    month,
    pmod,
    sin,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tillwise.functions.money import discounted_amount
from tillwise.operators.cleaning import drop_missing

# A curve has three parameters, so fewer months cannot determine it.
MIN_MONTHS = 3

# An amplitude or error below this is rounding noise and is reported as 0.
ZERO_TOLERANCE = 1e-6

_RADIANS_PER_MONTH = math.pi / 6


def fit_seasonal_curve(transactions: DataFrame) -> DataFrame:
    """Fit ``level + amplitude * sin((month - phase) * pi / 6)`` per category by least squares.

    The target is revenue divided by the discounted list amount. The curve is linear in the sine
    and cosine of the month, so the count, mean and variance of each month determine the fit over
    all rows exactly, and it is solved from at most twelve rows per category.
    """
    amount = discounted_amount()
    row_count = col("rows")
    ratio = try_divide("revenue", amount)
    angle = col("month") * _RADIANS_PER_MONTH
    category_window = Window.partitionBy("category")
    monthly_stats = (
        drop_missing(transactions, ["category", "date", "revenue"])
        .filter(amount > 0)
        .groupBy("category", month("date").alias("month"))
        .agg(
            count("*").alias("rows"),
            avg(ratio).alias("y"),
            var_pop(ratio).alias("spread"),
        )
        .withColumns({"sin": sin(angle), "cos": cos(angle)})
    )

    def mean(value: Column) -> Column:
        return F.sum(row_count * value).over(category_window) / F.sum(row_count).over(
            category_window
        )

    centred = monthly_stats.withColumns(
        {f"d{x}": col(x) - mean(col(x)) for x in ("y", "sin", "cos")}
    )
    y = col("dy")
    s = col("dsin")
    c = col("dcos")
    ss = mean(s * s)
    cc = mean(c * c)
    sc = mean(s * c)
    sy = mean(s * y)
    cy = mean(c * y)
    determinant = ss * cc - sc * sc
    coefficients = centred.withColumns(
        {
            "a": try_divide(sy * cc - cy * sc, determinant),
            "b": try_divide(cy * ss - sy * sc, determinant),
        }
    )

    def agg_mean(value: Column) -> Column:
        return F.sum(row_count * value) / F.sum(row_count)

    def snap_to_zero(value: Column) -> Column:
        return when(value < ZERO_TOLERANCE, 0.0).otherwise(value)

    a, b = col("a"), col("b")
    amplitude = snap_to_zero(hypot(F.max(a), F.max(b)))
    phase = pmod(atan2(-F.max(b), F.max(a)) / _RADIANS_PER_MONTH, 12)
    return (
        coefficients.groupBy("category")
        .agg(
            count("*").alias("months"),
            F.sum(row_count).alias("training_rows"),
            agg_mean(col("y") - a * col("sin") - b * col("cos")).alias("level"),
            amplitude.alias("amplitude"),
            when(amplitude > 0, phase).alias("phase"),
            snap_to_zero(
                sqrt(agg_mean(col("spread") + (y - a * s - b * c) ** 2))
            ).alias("rmse"),
        )
        .filter(col("months") >= MIN_MONTHS)
        .drop("months")
    )
