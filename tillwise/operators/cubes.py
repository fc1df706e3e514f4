"""Dashboard aggregates precomputed for every slice, or combination of the three filter values.

Sales are aggregated once by category, channel and quarter. Only those few cells, not the raw sales,
are then exploded into the slices that include them, at most eight per cell.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_union_agg,
    inline,
    lit,
    map_from_entries,
    max_by,
    sequence,
    struct,
    substring,
    try_element_at,
    when,
    zeroifnull,
)

from tillwise.domains import ALL, MONTHS, QUARTERS, SEGMENTS, SHORT_WEEKDAYS
from tillwise.functions import ColumnOrName
from tillwise.functions.dates import month_label
from tillwise.functions.literals import array_literal
from tillwise.functions.measures import (
    sum_measures,
    average_order_value,
    order_and_revenue_aggs,
)
from tillwise.functions.money import estimated_margin
from tillwise.operators.cleaning import drop_missing
from tillwise.operators.profiling import distinct_sorted
from tillwise.operators.ranking import top_per_group
from tillwise.operators.revenue import TOP_PRODUCTS
from tillwise.operators.sketches import (
    distinct_estimate,
    merge_group_id,
    to_sketch_input,
)
from tillwise.operators.skew import join_lookup
from tillwise.operators.slices import FILTERS
from tillwise.session import overriding
from tillwise.sources.scratch import materialize

# Log2 of the number of registers in each customer HLL sketch, giving a standard error of 0.8%.
BUYER_PRECISION = 14

# By default a task falls back to sort-based aggregation beyond 128 groups. The sketches are small
# enough to keep far more in memory.
_SKETCH_AGG_CONF = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048"}

_PANEL_ITEMS = (
    [("month", month) for month in MONTHS]
    + [("segment", segment) for segment in SEGMENTS]
    + [("heatmap", f"{day} {month}") for day in SHORT_WEEKDAYS for month in MONTHS]
)


def _explode_to_slices(cells: DataFrame) -> DataFrame:
    """Explode each cell into one row per slice that includes it. Nulls map only to ``All``."""
    all_value = lit(ALL)
    for name in FILTERS:
        cell_value = coalesce(col(name).cast("string"), all_value)
        cells = cells.withColumn(
            name, explode(array_distinct(array(all_value, cell_value)))
        )
    return cells


def _aggregate_by_slice(sales: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate ``orders`` and ``revenue`` by non-empty slice and any additional ``keys``."""
    cells = sales.groupBy(*FILTERS, *keys).agg(*order_and_revenue_aggs())
    grouped = _explode_to_slices(cells).groupBy(*cells.columns[:-2])
    return grouped.agg(*sum_measures("orders", "revenue"))


def kpi_cube(sales: DataFrame) -> DataFrame:
    """Compute the KPIs for every selectable slice, including slices without sales."""
    totals = materialize(_aggregate_by_slice(sales))
    filter_options = totals.select("category", "channel").union(
        sales.sparkSession.range(0, 1, numPartitions=1).select(lit(ALL), lit(ALL))
    )
    # Build the cross product by exploding each category into one row per channel position and
    # joining the channels on that position, so neither list has to fit in memory.
    channels = distinct_sorted(filter_options, "channel")
    channel_positions = sequence(lit(1), channels.agg(F.max("position")).scalar())
    quarters = array_literal([ALL, *map(str, QUARTERS)], "string")
    slices = (
        filter_options.select("category")
        .distinct()
        .withColumn("places", channel_positions)
        .select("category", explode("places").alias("position"))
        .join(channels, "position")
        .select("category", "channel", explode(quarters).alias("quarter"))
    )
    zero_filled = slices.join(totals, list(FILTERS), "left").fillna(0)
    return zero_filled.select(
        "*", average_order_value(), estimated_margin("revenue").alias("margin_est")
    )


def panel_cube(sales: DataFrame) -> DataFrame:
    """Compute the zero-filled month, segment and heatmap panels for every non-empty slice."""
    segment = col("customer_segment")
    cells = sales.groupBy(
        *FILTERS,
        "month_name",
        "day_of_week",
        when(segment.isin(*SEGMENTS), segment).alias("segment"),
    ).agg(*sum_measures("revenue"))

    # Null items are kept as empty strings so that a cell matching no item still emits its slice.
    day_and_month = concat(substring("day_of_week", 1, 3), lit(" "), "month_name")
    items = cells.withColumn(
        "item", explode(array("month_name", "segment", day_and_month))
    )
    slices = (
        _explode_to_slices(items.fillna({"item": ""}))
        .groupBy(*FILTERS, "item")
        .agg(*sum_measures("revenue"))
        .groupBy(*FILTERS)
        .agg(map_from_entries(collect_list(struct("item", "revenue"))).alias("by_item"))
    )
    panels = array_literal(
        ({"panel": panel, "item": item} for panel, item in _PANEL_ITEMS),
        "struct<panel: string, item: string>",
    )
    revenue = zeroifnull(try_element_at("by_item", "item")).alias("revenue")
    return slices.select("*", inline(panels)).select(*FILTERS, "panel", "item", revenue)


def top_products_per_slice(sales: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``k`` products by revenue in each slice."""
    product_sales = drop_missing(sales, ["product_name", "category"])
    product_keys = ("product_name", "product_category")
    totals = _aggregate_by_slice(
        product_sales.withColumn("product_category", col("category")), *product_keys
    )
    top_k = top_per_group(totals, FILTERS, k, desc("revenue"), *product_keys)
    return top_k.select(
        *FILTERS, "position", *product_keys, "orders", "revenue", average_order_value()
    )


def approx_distinct_customers(sales: DataFrame) -> DataFrame:
    """Return exact ``orders`` and approximate distinct ``customers`` for every non-empty slice."""
    cells = (
        sales.select(
            *FILTERS, merge_group_id(), to_sketch_input("customer_id").alias("buyer")
        )
        .groupBy(*FILTERS, "_merge_group")
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("buyer", BUYER_PRECISION).alias("buyers"),
        )
        .groupBy(*FILTERS)
        .agg(*sum_measures("orders"), hll_union_agg("buyers").alias("buyers"))
    )
    with overriding(sales.sparkSession, _SKETCH_AGG_CONF):
        cells = materialize(cells)
    by_slice = _explode_to_slices(cells).groupBy(*FILTERS)
    return by_slice.agg(
        *sum_measures("orders"), distinct_estimate("buyers").alias("customers")
    )


def answer_filter_requests(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the KPIs and peak month for each request in a log of filter requests.

    Each slice is computed once, regardless of how often it was requested.
    """
    month = col("month")
    peak_sort_key = when(month.isNotNull(), struct("revenue", -month))
    slice_kpis = (
        _aggregate_by_slice(sales, month)
        .groupBy(*FILTERS)
        .agg(
            *sum_measures("orders", "revenue"),
            month_label(max_by(month, peak_sort_key)).alias("peak_month"),
        )
    )
    joined = join_lookup(requests, materialize(slice_kpis), FILTERS, "request_id")
    return joined.fillna(0, ["orders", "revenue"]).select(
        "request_id", "orders", "revenue", average_order_value(), "peak_month"
    )
