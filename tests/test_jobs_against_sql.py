"""Compare each deterministic job with its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tests.plan_shapes import assert_scalable
from tillwise.plans import (
    cleaning,
    cleaning_sql,
    columns,
    columns_sql,
    customers,
    customers_sql,
    dashboard,
    dashboard_sql,
    exchange,
    exchange_sql,
    ledger,
    ledger_sql,
    outliers,
    outliers_sql,
    pricing,
    pricing_sql,
    profiling,
    profiling_sql,
    refresh,
    report,
    report_sql,
    returns,
    returns_sql,
)
from tillwise.streaming import intake, results_sql, sales, totals

SQL_BY_JOB = {
    cleaning.clean_transactions: cleaning_sql.CLEAN_TRANSACTIONS,
    cleaning.clean_table_changes: cleaning_sql.CLEAN_TABLE_CHANGES,
    cleaning.export_returns: cleaning_sql.EXPORTED_RETURNS,
    cleaning.clean_summary: cleaning_sql.CLEAN_SUMMARY,
    cleaning.cleaning_reconciliation: cleaning_sql.CLEANING_RECONCILIATION,
    cleaning.type_raw_fields: cleaning_sql.TYPED_RAW_FIELDS,
    cleaning.parse_date: cleaning_sql.PARSED_DATES,
    cleaning.narrow_integer: cleaning_sql.NARROW_QUANTITIES,
    cleaning.coerce_numeric: cleaning_sql.NUMERIC_REVENUE,
    cleaning.select_returns: cleaning_sql.RETURN_ROWS,
    cleaning.select_sales: cleaning_sql.SALE_ROWS,
    cleaning.drop_missing: cleaning_sql.ROWS_WITH_REVENUE,
    cleaning.fill_missing: cleaning_sql.FILLED_CITIES,
    cleaning.dedup_keep_first: cleaning_sql.FIRST_ROW_PER_ID,
    cleaning.add_features: cleaning_sql.SALE_FEATURES,
    outliers.quantile_bounds: outliers_sql.QUANTILE_BOUNDS,
    outliers.trim_outliers: outliers_sql.TRIMMED_SALES,
    outliers.outlier_count: outliers_sql.OUTLIER_COUNT,
    outliers.attach_scalars: outliers_sql.AMOUNTS_WITH_BOUNDS,
    outliers.outliers_by_product: outliers_sql.OUTLIERS_BY_PRODUCT,
    outliers.repeated_trim: outliers_sql.REPEATED_TRIM,
    profiling.raw_overview: profiling_sql.RAW_OVERVIEW,
    profiling.table_shape: profiling_sql.TABLE_SHAPE,
    profiling.duplicate_row_count: profiling_sql.DUPLICATE_ROW_COUNT,
    profiling.null_counts: profiling_sql.NULL_COUNTS,
    profiling.total_null_count: profiling_sql.TOTAL_NULL_COUNT,
    profiling.negative_count: profiling_sql.NEGATIVE_COUNT,
    profiling.value_shares: profiling_sql.VALUE_SHARES,
    profiling.spelling_variants: profiling_sql.SPELLING_VARIANTS,
    profiling.duplicate_id_conflicts: profiling_sql.DUPLICATE_ID_CONFLICTS,
    profiling.preview_rows: profiling_sql.FIRST_RAW_ROWS,
    profiling.preview: profiling_sql.FIRST_POSTED_ROWS,
    profiling.date_range: profiling_sql.DATE_RANGE,
    profiling.value_share: profiling_sql.CATEGORY_ROW_SHARES,
    profiling.distinct_sorted: profiling_sql.SORTED_CATEGORIES,
    profiling.distinct_first_seen: profiling_sql.CHANNELS_AS_FIRST_SEEN,
    profiling.validate_posted: profiling_sql.RULE_VIOLATIONS,
    report.revenue_report: report_sql.REVENUE_REPORT,
    report.top_products_table: report_sql.TOP_PRODUCTS_TABLE,
    report.top_products: report_sql.TOP_PRODUCTS,
    report.product_summary: report_sql.PRODUCT_SUMMARY,
    report.total_revenue: report_sql.TOTAL_REVENUE,
    report.mean_revenue: report_sql.MEAN_REVENUE,
    report.monthly_revenue: report_sql.MONTHLY_REVENUE,
    report.monthly_trend: report_sql.MONTHLY_TREND,
    report.peak_month: report_sql.PEAK_MONTH,
    report.year_over_year_revenue: report_sql.YEAR_OVER_YEAR_REVENUE,
    report.daily_revenue_rolling: report_sql.DAILY_REVENUE_ROLLING,
    report.unusual_days: report_sql.UNUSUAL_DAYS,
    report.revenue_bridge: report_sql.REVENUE_BRIDGE,
    report.category_revenue: report_sql.CATEGORY_REVENUE,
    report.discount_effect: report_sql.DISCOUNT_EFFECT,
    report.segment_summary: report_sql.SEGMENT_SUMMARY,
    report.weekday_month_heatmap: report_sql.WEEKDAY_MONTH_HEATMAP,
    report.key_insights: report_sql.KEY_INSIGHTS,
    report.insights_by_city: report_sql.INSIGHTS_BY_CITY,
    report.segment_revenue_share: report_sql.LOYAL_REVENUE_SHARE,
    report.quarter_revenue_share: report_sql.FOURTH_QUARTER_SHARE,
    report.weekend_aov_uplift: report_sql.WEEKEND_AOV_UPLIFT,
    report.cities_by_revenue: report_sql.CITIES_BY_REVENUE,
    report.channel_revenue_share: report_sql.CHANNEL_REVENUE_SHARE,
    report.weekday_revenue: report_sql.WEEKDAY_REVENUE,
    report.weekday_channel_revenue: report_sql.WEEKDAY_CHANNEL_REVENUE,
    dashboard.dashboard_snapshot: dashboard_sql.DASHBOARD_SNAPSHOT,
    dashboard.filter_options: dashboard_sql.FILTER_OPTIONS,
    dashboard.slice_transactions: dashboard_sql.SLICED_TRANSACTIONS,
    dashboard.sales_of_year: dashboard_sql.SALES_OF_YEAR,
    dashboard.weekend_sales: dashboard_sql.WEEKEND_SALES,
    dashboard.kpi_cards: dashboard_sql.KPI_CARDS,
    dashboard.kpi_summary: dashboard_sql.KPI_SUMMARY,
    dashboard.return_rate: dashboard_sql.RETURN_RATE,
    dashboard.monthly_revenue_dense: dashboard_sql.MONTHLY_REVENUE_DENSE,
    dashboard.category_revenue_share: dashboard_sql.CATEGORY_REVENUE_SHARE,
    dashboard.segment_revenue_dense: dashboard_sql.SEGMENT_REVENUE_DENSE,
    dashboard.weekday_month_heatmap_dense: dashboard_sql.WEEKDAY_MONTH_HEATMAP_DENSE,
    dashboard.quarterly_revenue_dense: dashboard_sql.QUARTERLY_REVENUE_DENSE,
    dashboard.new_and_loyal_revenue: dashboard_sql.NEW_AND_LOYAL_REVENUE,
    dashboard.kpi_cube: dashboard_sql.KPI_CUBE,
    dashboard.panel_cube: dashboard_sql.PANEL_CUBE,
    dashboard.top_products_per_slice: dashboard_sql.TOP_PRODUCTS_PER_SLICE,
    dashboard.answer_dashboard_requests: dashboard_sql.REQUEST_ANSWERS,
    refresh.refresh_dashboard: dashboard_sql.OPENING_VIEW,
    customers.customer_value_scores: customers_sql.CUSTOMER_VALUE_SCORES,
    customers.customer_order_sequence: customers_sql.CUSTOMER_ORDER_SEQUENCE,
    customers.products_also_bought: customers_sql.PRODUCT_COMPANIONS,
    customers.cohort_retention: customers_sql.COHORT_RETENTION,
    customers.segment_migration: customers_sql.SEGMENT_MIGRATION,
    customers.revenue_concentration: customers_sql.REVENUE_CONCENTRATION,
    returns.return_rate_by_product: returns_sql.RETURN_RATE_BY_PRODUCT,
    returns.net_revenue_by_month: returns_sql.NET_REVENUE_BY_MONTH,
    returns.match_returns_to_sales: returns_sql.RETURNS_WITH_SALES,
    pricing.flatten_catalog: pricing_sql.FLAT_CATALOG,
    pricing.lookup_product: pricing_sql.ORDERS_WITH_PRODUCTS,
    pricing.price_orders: pricing_sql.PRICED_ORDERS,
    pricing.audit_prices: pricing_sql.PRICE_ISSUES,
    pricing.estimate_missing_revenue: pricing_sql.MISSING_REVENUE,
    ledger.publish_by_quarter: ledger_sql.QUARTER_FIGURES,
    ledger.merge_new_sales: ledger_sql.MERGED_SALES,
    ledger.resent_sale_conflicts: ledger_sql.RESENT_SALE_CONFLICTS,
    ledger.transaction_history: ledger_sql.SALE_VERSIONS,
    ledger.upsert_corrections: ledger_sql.CORRECTED_SALES,
    ledger.restate_monthly_revenue: ledger_sql.RESTATED_MONTHS,
    exchange.clean_csv_round_trip: exchange_sql.CLEAN_ROWS_FROM_CSV,
    exchange.raw_csv_round_trip: exchange_sql.RAW_ROWS_FROM_CSV,
    exchange.decode_deliveries: exchange_sql.DECODED_DELIVERIES,
    exchange.ingest_records: exchange_sql.INGESTED_RECORDS,
    sales.stream_clean_sales: results_sql.CURRENT_SALES,
    sales.stream_apply_corrections: results_sql.CURRENT_CORRECTED_SALES,
    totals.stream_dashboard_totals: results_sql.DASHBOARD_TOTALS,
    totals.stream_quality_monitor: results_sql.DAILY_DEFECT_COUNTS,
    totals.stream_top_products: results_sql.SLIDING_TOP_PRODUCTS,
    intake.stream_ingest_records: results_sql.DAILY_MESSAGE_TOTALS,
    intake.stream_price_orders: results_sql.DAILY_ORDER_INTAKE,
    columns.year_of: columns_sql.SALE_YEARS,
    columns.month_of: columns_sql.SALE_MONTHS,
    columns.month_abbrev: columns_sql.SALE_MONTH_NAMES,
    columns.quarter_of: columns_sql.SALE_QUARTERS,
    columns.quarter_label: columns_sql.QUARTER_LABELS,
    columns.day_name: columns_sql.WEEKDAY_NAMES,
    columns.day_abbrev: columns_sql.SHORT_WEEKDAY_NAMES,
    columns.is_weekend: columns_sql.WEEKEND_FLAGS,
    columns.iso_date: columns_sql.DATE_TEXTS,
    columns.estimated_margin: columns_sql.MARGINS,
    columns.seasonal_factor: columns_sql.SEASONAL_FACTORS,
    columns.net_revenue: columns_sql.BILLED_AMOUNTS,
    columns.as_return: columns_sql.REFUNDS,
    columns.scale_units: columns_sql.REVENUE_IN_MILLIONS,
    columns.format_currency: columns_sql.REVENUE_LABELS,
    columns.format_percent: columns_sql.DISCOUNT_LABELS,
    columns.format_count: columns_sql.BOOKING_LABELS,
    columns.with_display_columns: columns_sql.LABELLED_AMOUNTS,
    columns.format_id: columns_sql.ORDER_IDS,
    columns.offset_date: columns_sql.ORDER_DATES,
    columns.month_label: columns_sql.ORDER_MONTH_NAMES,
    columns.days_between: columns_sql.ARRIVAL_DELAYS,
}

JOBS_REQUIRING_ROWS = {
    report.revenue_report,
    report.segment_summary,
    dashboard.new_and_loyal_revenue,
}


def _assert_job_matches_sql(spark, job, data_dir, is_empty):
    session = spark.newSession()
    if is_empty and job in JOBS_REQUIRING_ROWS:
        with pytest.raises(Exception, match="no rows for"):
            job(session, data_dir).count()
        return
    result = job(session, data_dir)
    assert_matches_sql(result, SQL_BY_JOB[job], data_dir)
    assert_scalable(result)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected test cases concurrently, since one small job leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    executor = ThreadPoolExecutor(6)
    yield {
        (job, folder): executor.submit(
            _assert_job_matches_sql,
            spark,
            job,
            request.getfixturevalue(folder),
            folder == "empty_dir",
        )
        for job, folder in ((case["job"], case["folder"]) for case in cases)
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB)
@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir", "empty_dir"])
def test_job_matches_reference_sql(comparisons, job, folder):
    comparisons[job, folder].result()
