"""Runnable jobs: each takes a Spark session and the folder holding the exports.

A job reads ``operations``, ``barcode_match``, ``products`` and ``cards`` from
``folder`` (``<name>.parquet``), builds its plan and returns the result as a
lazy DataFrame. Jobs that publish tables or run streams write under the
session's table and checkpoint folders and return the published table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import (
    analytics,
    approximate,
    audits,
    books,
    cleaning,
    families,
    levels,
    mapping,
    models,
    publish,
    reports,
    sales,
)
from ledgerlens.sources.tables import LedgerTables


def _job(plan: Callable[[LedgerTables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """``plan`` with its defaults, over the exports in a folder."""

    @wraps(plan, assigned=("__module__", "__name__", "__doc__"), updated=())
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return plan(LedgerTables.open(spark, folder))

    return job


# ---------------------------------------------------------------- reports
product_commission_summary = _job(reports.product_commission_summary)
barcode_commission_summary = _job(reports.barcode_commission_summary)
product_daily_means = _job(reports.product_daily_means)
product_daily_rates = _job(reports.product_daily_rates)
barcode_daily_rates = _job(reports.barcode_daily_rates)
product_attribute_block = _job(reports.product_attribute_block)
products_missing_for_report = _job(reports.products_missing_for_report)
barcode_attribute_block = _job(reports.barcode_attribute_block)
barcode_first_ledger_row = _job(reports.barcode_first_ledger_row)
cards_first_per_listing = _job(reports.cards_first_per_listing)
product_commission_report = _job(reports.product_commission_report)
barcode_commission_report = _job(reports.barcode_commission_report)

# ---------------------------------------------------------------- loading and parsing
load_ledger_text = _job(cleaning.load_ledger_text)
load_catalogue_tables = _job(cleaning.load_catalogue_tables)
parse_decimal_comma = _job(cleaning.parse_decimal_comma)
parse_operation_day = _job(cleaning.parse_operation_day)
ledger_max_date = _job(cleaning.ledger_max_date)
window_calendar = _job(cleaning.window_calendar)
trailing_window_rows = _job(cleaning.trailing_window_rows)
row_commission_metrics = _job(cleaning.row_commission_metrics)
first_photo_url = _job(cleaning.first_photo_url_per_card)
card_photo_link_audit = _job(cleaning.card_photo_link_audit)
ledger_with_product = _job(cleaning.ledger_with_product)
ledger_star_join = _job(cleaning.ledger_star_join)

# ---------------------------------------------------------------- analytics
category_commission_summary = _job(analytics.category_commission_summary)
seller_article_commission = _job(analytics.seller_article_commission)
monthly_commission_by_product = _job(analytics.monthly_commission_by_product)
barcode_commission_history = _job(analytics.barcode_commission_history)
weekly_commission_trend = _job(analytics.weekly_commission_trend)
daily_ledger_totals = _job(analytics.daily_ledger_totals)
commission_by_report = _job(analytics.commission_by_report)
rolling_7day_rates = _job(analytics.rolling_7day_rates)
commission_anomaly_days = _job(analytics.commission_anomaly_days)
logistics_cost_share_by_product = _job(analytics.logistics_cost_share_by_product)
return_rate_by_product = _job(analytics.return_rate_by_product)
product_margin_after_commission = _job(analytics.product_margin_after_commission)
sales_gap_periods = _job(sales.sales_gap_periods)
product_abc_classes = _job(sales.product_abc_classes)
product_rate_change = _job(analytics.product_rate_change)
window_restatement = _job(analytics.window_restatement)
top_products_by_commission = _job(analytics.top_products_by_commission)
report_as_of_date = _job(analytics.report_as_of_date)
deduplicated_product_summary = _job(analytics.deduplicated_product_summary)
unmapped_barcodes = _job(analytics.unmapped_barcodes)
barcode_product_reconciliation = _job(analytics.barcode_product_reconciliation)
suggest_barcode_mappings = _job(mapping.suggest_barcode_mappings)
commission_level_periods = _job(levels.commission_level_periods)
shared_charges_by_product = _job(books.shared_charges_by_product)
ledger_month_close = _job(books.ledger_month_close)

# ---------------------------------------------------------------- audits
operation_type_counts = _job(audits.operation_type_counts)
listings_without_card = _job(audits.listings_without_card)
duplicate_dimension_keys = _job(audits.duplicate_dimension_keys)
article_name_drift = _job(audits.article_name_drift)
redelivered_lines = _job(audits.redelivered_lines)
late_lines_report = _job(audits.late_lines_report)
negative_rate_lines = _job(audits.negative_rate_lines)
zero_retail_sales = _job(audits.zero_retail_sales)
rate_outlier_lines = _job(audits.rate_outlier_lines)
commission_rate_histogram = _job(audits.commission_rate_histogram)
discount_band_summary = _job(audits.discount_band_summary)

# ---------------------------------------------------------------- approximate statistics
approx_distinct_barcodes_per_day = _job(approximate.approx_distinct_barcodes_per_day)
approx_rate_quantiles_by_category = _job(approximate.approx_rate_quantiles_by_category)
approx_window_commission_percentiles = _job(approximate.approx_window_commission_percentiles)
heavy_hitter_barcodes = _job(approximate.heavy_hitter_barcodes)
sampled_commission_estimate = _job(approximate.sampled_commission_estimate)

# ---------------------------------------------------------------- models and families
payout_rate_model_by_category = _job(models.payout_rate_model_by_category)
commission_rate_forecast = _job(models.commission_rate_forecast)
product_rate_clusters = _job(models.product_rate_clusters)
return_likelihood_model = _job(models.return_likelihood_model)
product_family_components = _job(families.product_family_components)
family_commission_summary = _job(families.family_commission_summary)

# ---------------------------------------------------------------- publishing
clean_ledger = _job(publish.clean_ledger_table)
ledger_validation_report = _job(publish.validated_ledger_report)
report_column_labels = _job(publish.report_column_labels)
stage_counts = _job(publish.stage_counts)
write_report_folder = _job(publish.write_report_folder)
run_commission_reports = _job(publish.run_commission_reports)
