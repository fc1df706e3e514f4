"""Compute all dashboard panels, or all report sections, from a single scan of the sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    desc,
    expr,
    grouping,
    inline,
    isnull,
    lit,
    raise_error,
    row_number,
    struct,
    substring,
    when,
)

from tillwise.domains import (
    ALL,
    MONTHS,
    REPORT_YEAR,
    SEGMENTS,
    SHORT_WEEKDAYS,
    WEEKDAYS,
)
from tillwise.functions import ColumnOrName, to_column
from tillwise.functions.measures import (
    sum_measures,
    average_order_value,
    order_and_revenue_aggs,
    percent,
)
from tillwise.operators.cleaning import add_features, drop_missing
from tillwise.operators.insights import return_rate
from tillwise.operators.ranking import domain_position, top_per_group
from tillwise.operators.revenue import TOP_PRODUCTS
from tillwise.operators.slices import slice_transactions
from tillwise.sources.tables import create_constant_table

_PANEL_KEY_COLUMNS = ("panel", "item", "sub_item")
_MEASURES = ("orders", "revenue", "anonymous")

# Panel keys that appear in the output even when they have no sales.
_SEGMENT_PANEL_KEYS = [("segment", segment, "") for segment in SEGMENTS]
_DASHBOARD_PANEL_KEYS = [
    ("kpi", "total", ""),
    *(("month", month, "") for month in MONTHS),
    *_SEGMENT_PANEL_KEYS,
    *(("heatmap", day, month) for day in SHORT_WEEKDAYS for month in MONTHS),
]


def summary_cells(transactions: DataFrame, ids_only: bool = False) -> DataFrame:
    """Aggregate ``orders`` and ``revenue`` by day and segment, and by product and category.

    Every panel rolls up one of these two grouping sets. ``by_day`` identifies a cell's set, and the
    other set's keys are null. The calendar columns of the clean schema are derived after
    aggregating. With ``ids_only``, rows without a transaction id are also counted as ``anonymous``,
    which the report and the product panel subtract from their order counts. Otherwise the id column
    is not read.
    """
    day_keys = ["date", "customer_segment"]
    product_keys = ["product_name", "category"]
    cells = transactions.groupingSets(
        [day_keys, product_keys], *day_keys, *product_keys
    ).agg(
        *order_and_revenue_aggs(),
        (count_if(isnull("transaction_id")) if ids_only else lit(0)).alias("anonymous"),
        (grouping("date") == 0).alias("by_day"),
    )
    return add_features(cells)


def _panel_key(
    panel: str, item: ColumnOrName, sub_item: ColumnOrName | None = None
) -> Column:
    """Build a cell's grouping key for one panel. A null item or sub-item excludes the cell."""
    parts = (
        lit(panel),
        to_column(item),
        lit("") if sub_item is None else to_column(sub_item),
    )
    return struct(*(part.alias(name) for part, name in zip(parts, _PANEL_KEY_COLUMNS)))


def _segment_panel_key() -> Column:
    segment = col("customer_segment")
    return _panel_key("segment", when(segment.isin(*SEGMENTS), segment))


def _aggregate_panels(
    cells: DataFrame, panel_keys: Sequence[Column], required_keys: Sequence[tuple]
) -> DataFrame:
    """Aggregate cells by each of ``panel_keys``. The ``required_keys`` appear even if empty."""
    placeholders = create_constant_table(
        cells.sparkSession, required_keys, **dict.fromkeys(_PANEL_KEY_COLUMNS, "string")
    )
    return (
        cells.select(inline(array(*panel_keys)), *_MEASURES)
        .transform(drop_missing, _PANEL_KEY_COLUMNS)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy(*_PANEL_KEY_COLUMNS)
        .agg(*sum_measures(*_MEASURES))
    )


def _keep_top_products(totals: DataFrame) -> DataFrame:
    # The top-N limit applies only to products. Every other row gets its own group, so it is kept.
    group_key = when(col("panel") != "product", struct(*_PANEL_KEY_COLUMNS))
    sort_order = (desc("revenue"), "item", "sub_item")
    return top_per_group(totals, [group_key], TOP_PRODUCTS, *sort_order).drop(
        "position"
    )


def dashboard_snapshot(
    sales: DataFrame,
    category: str = ALL,
    channel: str = ALL,
    quarter: int | str = ALL,
    returns_base: DataFrame | None = None,
    ids_only: bool = False,
) -> DataFrame:
    """Compute the KPIs and five panels for one filter combination, as rows tagged by ``panel``.

    On category rows, ``pct`` is the share of the panel's revenue. On the KPI row it is the return
    rate of ``returns_base``, which defaults to the unfiltered ``sales``. See `summary_cells` for
    ``ids_only``.
    """
    panel_keys = [
        _panel_key("kpi", when(col("by_day"), "total")),
        _panel_key("month", "month_name"),
        _panel_key("category", "category"),
        _segment_panel_key(),
        _panel_key("heatmap", substring("day_of_week", 1, 3), "month_name"),
        _panel_key("product", "product_name", "category"),
    ]
    cells = summary_cells(
        slice_transactions(sales, category, channel, quarter), ids_only
    )
    panel_rows = _keep_top_products(
        _aggregate_panels(cells, panel_keys, _DASHBOARD_PANEL_KEYS)
    )

    panel = col("panel")
    share_pct = percent("revenue", F.sum("revenue").over(Window.partitionBy(panel)))
    return_rate_pct = return_rate(
        sales if returns_base is None else returns_base
    ).scalar()
    pct = when(panel == "category", share_pct).when(panel == "kpi", return_rate_pct)
    orders = expr("orders - if(panel = 'product', anonymous, 0) AS orders")
    return panel_rows.select(
        *_PANEL_KEY_COLUMNS, orders, "revenue", average_order_value(), pct.alias("pct")
    )


def report_sections(cells: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Compute the report's five charts and peak month from `summary_cells`, tagged by ``section``.

    Only the trend and the peak are limited to ``year``. Fails if a customer segment has no rows.
    """
    month = when(col("year") == year, col("month_name"))
    panel_keys = [
        _panel_key("trend", month),
        _panel_key("peak", month),
        _panel_key("category", "category"),
        _segment_panel_key(),
        _panel_key("heatmap", "day_of_week", "month_name"),
        _panel_key("product", "product_name"),
    ]
    empty_segment_error = raise_error(
        concat(lit("no rows for customer_segment "), "item")
    )
    totals = _aggregate_panels(cells, panel_keys, _SEGMENT_PANEL_KEYS)
    has_orders = when(col("orders") > 0, True).otherwise(empty_segment_error)
    section_rows = _keep_top_products(totals.filter(has_orders))

    section = col("panel")
    month_no = domain_position("item", MONTHS)

    def rank_in_section(*order_by: ColumnOrName) -> Column:
        return row_number().over(Window.partitionBy(section).orderBy(*order_by))

    position = (
        when(section == "trend", month_no)
        .when(section == "peak", rank_in_section(desc("revenue"), month_no))
        .when(section == "segment", domain_position("item", SEGMENTS))
        .when(section == "heatmap", domain_position("item", WEEKDAYS))
        .otherwise(rank_in_section("revenue", "item"))
    )
    orders = expr("orders - anonymous AS orders")
    return (
        section_rows.select(
            *_PANEL_KEY_COLUMNS,
            position.alias("position"),
            orders,
            "revenue",
            average_order_value(),
        )
        .filter((section != "peak") | (col("position") == 1))
        .withColumnRenamed("panel", "section")
    )
