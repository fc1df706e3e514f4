"""Daily revenue forecasts per category: yearly growth times month, weekday and payday factors.

All categories are fitted at once, using window functions over their daily totals. A window
partition holds at most one row per calendar day, regardless of sales volume.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_add,
    dayofmonth,
    explode,
    greatest,
    least,
    lit,
    median,
    month,
    rint,
    sequence,
    trunc,
    try_divide,
    weekday,
    when,
)

from tillwise.functions.dates import days_between
from tillwise.operators.trends import daily_totals
from tillwise.sources.scratch import materialize

DAYS_PER_YEAR = 365

# Training uses the full history, with sample weights that halve every this many days.
HALF_LIFE_DAYS = 2 * DAYS_PER_YEAR

# Yearly growth is clamped to this range, and the trend is flat more than GROWTH_YEARS years back.
MIN_GROWTH, MAX_GROWTH, GROWTH_YEARS = 0.5, 2.0, 5

# Each calendar factor's date part, and the strength in days of the prior that shrinks it towards 1.
CALENDAR_FACTORS = ((month, 2), (weekday, 20), (dayofmonth, 40))

# In training, daily revenue is capped at this multiple of its month's median: a flash sale or one
# bulk order says little about other days.
SPIKE_LIMIT = 2.0


def forecast_category_revenue(
    transactions: DataFrame,
    start: dt.date,
    days: int,
    half_life_days: int = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return ``actual_revenue``, ``baseline`` and ``forecast`` for ``days`` days from ``start``.

    Trains on all rows before ``start``; categories without such rows are omitted. The baseline is
    the daily mean of the 365 days before ``start``. The forecast targets the median day, which
    keeps absolute errors low; rare large orders put the true total somewhat above it.
    """
    observed, fit = col("seen"), col("fit")
    cap = SPIKE_LIMIT * median(when(observed > 0, observed)).over(
        _category_window(trunc("date", "month"))
    )
    clipped = when(observed > cap, cap).when(observed < 0, 0.0).otherwise(observed)
    series = (
        _build_daily_series(materialize(daily_totals(transactions)), start, days)
        .withColumn("baseline", _observed_year_revenue(1) / DAYS_PER_YEAR)
        .withColumns({"seen": clipped, "in_selling_month": cap.isNotNull()})
        .withColumn(
            "weight", when(observed.isNotNull(), 0.5 ** (col("age") / half_life_days))
        )
        .withColumn(
            "fit",
            _yearly_growth_factor()
            ** -least(col("age") / DAYS_PER_YEAR, lit(GROWTH_YEARS)),
        )
        .withColumn("fit", fit * _calendar_factor(0))
    )
    for date_part, prior_days in CALENDAR_FACTORS:
        series = series.withColumn(
            "fit", fit * _calendar_factor(prior_days, date_part("date"))
        )

    # Fall back to the mean for a category with no sales on most days: a zero forecast is useless.
    median_ratio = median(
        when(col("in_selling_month"), try_divide(observed, fit))
    ).over(_category_window())
    forecast = rint(fit * when(median_ratio > 0, median_ratio).otherwise(1.0))
    return (
        series.withColumn("forecast", forecast)
        .filter(col("age") <= 0)
        .selectExpr(
            "category", "date", "revenue AS actual_revenue", "baseline", "forecast"
        )
    )


def _category_window(*partition_cols: Column) -> WindowSpec:
    return Window.partitionBy("category", *partition_cols)


def _build_daily_series(daily_df: DataFrame, start: dt.date, days: int) -> DataFrame:
    """Build a zero-filled daily series per category, from its first sale to the forecast horizon.

    ``age`` is the number of days before ``start``. ``seen`` is the revenue available for training,
    and is null from ``start`` onwards.
    """
    age = days_between("date", lit(start))
    last_day = date_add(lit(start), days - 1)
    return (
        daily_df.filter(age > 0)
        .groupBy("category")
        .agg(F.min("date").alias("first_day"))
        .select("category", explode(sequence("first_day", last_day)).alias("date"))
        .join(daily_df, ["category", "date"], "left")
        .fillna(0)
        .withColumns({"age": age, "seen": when(age > 0, col("revenue"))})
    )


def _observed_year_revenue(years_back: int) -> Column:
    in_year = ceil(col("age") / DAYS_PER_YEAR) == years_back
    return F.sum(when(in_year, col("seen"))).over(_category_window())


def _yearly_growth_factor() -> Column:
    """Return the clamped year-over-year revenue ratio, or 1 with under two years of history."""
    has_two_years = F.max("age").over(_category_window()) >= 2 * DAYS_PER_YEAR
    yoy_ratio = when(
        has_two_years, try_divide(_observed_year_revenue(1), _observed_year_revenue(2))
    )
    growth = coalesce(yoy_ratio, lit(1.0))
    return least(greatest(growth, lit(MIN_GROWTH)), lit(MAX_GROWTH))


def _calendar_factor(prior_days: int, *partition_cols: Column) -> Column:
    """Return the recency-weighted ratio of observed to fitted revenue per window partition."""
    observed_sum, fitted_sum, weight_sum = (
        F.sum(col("weight") * value).over(_category_window(*partition_cols))
        for value in (col("seen"), col("fit"), 1)
    )
    prior = prior_days * try_divide(fitted_sum, weight_sum)
    ratio = try_divide(observed_sum + prior, fitted_sum + prior)
    return coalesce(ratio, lit(1.0))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return each category's total absolute error for forecast and baseline, and their ratio."""
    forecast_error, baseline_error = (
        F.sum(F.abs(col(name) - col("actual_revenue")))
        for name in ("forecast", "baseline")
    )
    return forecasts.groupBy("category").agg(
        forecast_error.alias("forecast_error"),
        baseline_error.alias("baseline_error"),
        try_divide(forecast_error, baseline_error).alias("error_ratio"),
    )
