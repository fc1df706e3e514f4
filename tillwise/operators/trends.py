"""Revenue trends over time and across discount levels.

The window functions here run on aggregated rows, so their input size is bounded by the number of
dates or discount levels rather than by the number of sales.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    median,
    rint,
    sequence,
    sort_array,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tillwise.functions.measures import order_and_revenue_aggs, percent_change, total
from tillwise.operators.alignment import attach_scalars
from tillwise.operators.cleaning import drop_missing
from tillwise.operators.profiling import date_range
from tillwise.operators.ranking import unpartitioned_window
from tillwise.operators.revenue import monthly_revenue
from tillwise.operators.slices import filter_years
from tillwise.sources.scratch import materialize

# Converts a median absolute deviation (MAD) to a standard deviation, assuming normality.
_MAD_SCALE_FACTOR = 1.4826


def year_over_year(sales: DataFrame) -> DataFrame:
    """Return monthly revenue with month-over-month and year-over-year comparisons."""
    month_window = unpartitioned_window().orderBy(col("year") * 12 + col("month"))
    prior_cols = {
        "prior_month_revenue": F.max("revenue").over(month_window.rangeBetween(-1, -1)),
        "prior_year_revenue": F.max("revenue").over(
            month_window.rangeBetween(-12, -12)
        ),
    }
    change_cols = {
        "month_change_pct": percent_change("revenue", "prior_month_revenue"),
        "year_change_pct": percent_change("revenue", "prior_year_revenue"),
    }
    return monthly_revenue(sales).withColumns(prior_cols).withColumns(change_cols)


def daily_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate ``orders`` and ``revenue`` by category and date, omitting days without rows."""
    keys = ["category", "date"]
    return (
        drop_missing(transactions, keys).groupBy(*keys).agg(*order_and_revenue_aggs())
    )


def fill_missing_days(daily: DataFrame) -> DataFrame:
    """Zero-fill `daily_totals` output so that every category covers the overall date range."""
    ranges = attach_scalars(daily.select("category").distinct(), date_range(daily))
    date_spine = ranges.select(
        "category", explode(sequence("first_date", "last_date")).alias("date")
    )
    return date_spine.join(daily, ["category", "date"], "left").fillna(0)


def daily_rolling(transactions: DataFrame) -> DataFrame:
    """Return a gap-filled daily series per category with rolling 7-day and year-to-date revenue."""
    window_7d = Window.partitionBy("category").orderBy("date").rowsBetween(-6, 0)
    window_ytd = Window.partitionBy("category", F.year("date")).orderBy("date")
    return fill_missing_days(materialize(daily_totals(transactions))).withColumns(
        {
            "revenue_7d": F.sum("revenue").over(window_7d),
            "revenue_ytd": F.sum("revenue").over(window_ytd),
        }
    )


def discount_effect(transactions: DataFrame) -> DataFrame:
    """Aggregate order size and value by category and discount level.

    Average order value (AOV) is compared with that of the category's undiscounted orders.
    """
    discount = col("discount_pct")
    keys = ["category", "discount_points"]
    discount_amount = col("base_price").cast("double") * col("quantity") * discount
    level_metrics = (
        transactions.withColumn("discount_points", rint(100 * discount).try_cast("int"))
        .transform(drop_missing, keys)
        .groupBy(*keys)
        .agg(
            *order_and_revenue_aggs(),
            avg("revenue").alias("aov"),
            avg("quantity").alias("mean_quantity"),
            total(discount_amount).alias("discount_given"),
        )
    )
    undiscounted_aov = F.max(when(col("discount_points") == 0, col("aov")))
    baseline_aov = undiscounted_aov.over(Window.partitionBy("category"))
    return level_metrics.withColumn(
        "aov_change_pct", percent_change("aov", baseline_aov)
    )


def detect_anomalous_days(
    transactions: DataFrame,
    min_deviations: float = 5.0,
    weeks: int = 4,
    min_change_ratio: float = 0.25,
) -> DataFrame:
    """Return the days on which a category's order count is far above or below its baseline.

    The baseline is the median for the same weekday over the ``weeks`` weeks before and after. A day
    is flagged if it deviates by at least ``min_change_ratio`` of the baseline and by at least
    ``min_deviations`` estimated standard deviations. The estimate uses the category's median
    absolute relative deviation, so it scales with volume, and is floored at the Poisson noise of a
    count. Only days with orders on that day or on one of its comparison days are evaluated.
    """
    daily = materialize(daily_totals(transactions))
    day_offsets = array(*(lit(7 * week) for week in range(-weeks, weeks + 1)))
    is_target_day = col("shift") == 0
    candidate_days = (
        daily.select("*", explode(day_offsets).alias("shift"))
        .groupBy("category", date_add("date", "shift").alias("date"))
        .agg(
            total("orders", is_target_day).alias("orders"),
            total("revenue", is_target_day).alias("revenue"),
            sort_array(collect_list(when(~is_target_day, col("orders"))), False).alias(
                "others"
            ),
        )
    )

    def capped_weeks_between(start: str, end: str) -> Column:
        return least(floor(datediff(end, start) / 7), lit(weeks))

    # Comparison days without orders are absent from the descending array. They would sort last,
    # so an index past the end is treated as zero.
    median_index = (
        capped_weeks_between("first_date", "date")
        + capped_weeks_between("date", "last_date")
        - 1
    ) / 2
    floor_value, ceil_value = (
        zeroifnull(get("others", round_fn(median_index).cast("int")))
        for round_fn in (floor, ceil)
    )
    baseline = col("usual_orders")
    residual = col("orders") - col("usual_orders")
    relative_mad = median(F.abs(try_divide("orders", baseline) - 1)).over(
        Window.partitionBy("category")
    )
    return (
        attach_scalars(candidate_days, date_range(daily))
        .filter(expr("date BETWEEN first_date AND last_date") & (median_index >= 0))
        .select(*daily.columns, ((floor_value + ceil_value) / 2).alias("usual_orders"))
        .withColumn(
            "deviations",
            residual
            / greatest(_MAD_SCALE_FACTOR * relative_mad * baseline, sqrt(baseline + 1)),
        )
        .filter(
            (F.abs("deviations") >= min_deviations)
            & (F.abs(residual) >= min_change_ratio * baseline)
        )
    )


def revenue_bridge(sales: DataFrame, year: int) -> DataFrame:
    """Decompose each category's year-over-year revenue change into five additive components.

    Products sold in both years contribute to ``volume`` (change in total units), ``mix`` (shift in
    units between products) and ``price`` (change in each product's revenue per unit). The rest are
    ``launched`` or ``discontinued``. Only rows with a product name and a positive quantity count.
    """
    periods = {"before": col("year") == year - 1, "after": col("year") == year}
    product_totals = (
        drop_missing(sales, ["category", "product_name"])
        .transform(filter_years, year - 1, year)
        .filter(col("quantity") > 0)
        .groupBy("category", "product_name")
        .agg(
            *(
                total("revenue", in_period).alias(period)
                for period, in_period in periods.items()
            ),
            *(
                total("quantity", in_period).alias(f"units_{period}")
                for period, in_period in periods.items()
            ),
        )
    )
    revenue_before, revenue_after, units_before, units_after = map(
        col, product_totals.columns[2:]
    )
    in_both_years = (units_before > 0) & (units_after > 0)
    base_revenue = total(revenue_before, in_both_years)
    revenue_at_prior_mix = base_revenue * zeroifnull(
        try_divide(
            total(units_after, in_both_years), total(units_before, in_both_years)
        )
    )
    revenue_at_prior_prices = total(
        units_after * try_divide(revenue_before, units_before), in_both_years
    )
    return product_totals.groupBy("category").agg(
        total(revenue_before).alias("revenue_before"),
        (revenue_at_prior_mix - base_revenue).alias("volume"),
        (revenue_at_prior_prices - revenue_at_prior_mix).alias("mix"),
        (total(revenue_after, in_both_years) - revenue_at_prior_prices).alias("price"),
        total(revenue_after, ~in_both_years).alias("launched"),
        (0.0 - total(revenue_before, ~in_both_years)).alias("discontinued"),
        total(revenue_after).alias("revenue_after"),
    )
