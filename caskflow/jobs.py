"""Runnable jobs: each takes a SparkSession and the folder holding the six extracts
(``<data_dir>/<source>.parquet``) and returns the job's result as a lazy DataFrame.

These are the entry points a scheduler or notebook calls; they only wire sources to the
operators in ``caskflow.operators``.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from caskflow.operators import (
    activity, concentration, delivery, entities, forecast, freight, inventory, lines, lookalikes, matching, names, open_orders,
    price_list, profitability, purchases, quality, risk, rollups, sales, scorecard, stock, summary, trends,
    working_capital,
)
from caskflow.plans import analysis, rebuild
from caskflow.session import checkpoint_dir, join_path
from caskflow.sources import samples
from caskflow.sources.landing import SOURCE_NAMES, Sources, load_sources, source_path


def _src(spark: SparkSession, data_dir: str) -> Sources:
    return load_sources(spark, data_dir)


def _summary(src: Sources) -> DataFrame:
    return summary.vendor_summary(src)


def _orders(src: Sources) -> DataFrame:
    return purchases.purchase_order_receipts(src.purchases)


def _rollups(spark: SparkSession, src: Sources) -> rollups.LineRollups:
    """The line rollups, computed in one pass over each source and kept."""
    lines_of = rollups.line_rollups(src)
    return rollups.LineRollups(*[_kept(spark, frame) for frame in (lines_of.purchases, lines_of.sales, lines_of.invoices)])


def _summary_from(src: Sources, sums: rollups.LineRollups, names_map: DataFrame | None = None) -> DataFrame:
    """vendor_summary built on kept line rollups."""
    return summary.build_vendor_summary(summary.SummaryParts(
        purchase_pairs=sums.purchase_pairs, sales_pairs=sums.sales_pairs, names=sums.names if names_map is None else names_map,
        prices=price_list.price_list_clean(src.prices), freight=sums.freight,
        avg_inventory=inventory.brand_average_inventory(src.begin_inventory, src.end_inventory)))


def _kept(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` computed once and checkpointed into the shared folder.

    The one-row records read the same pair, order and vendor tables from many aggregates;
    without this each of them would re-derive its table from the raw lines, scanning the
    largest tables again every time."""
    checkpoint_dir(spark)
    return df.checkpoint()


# Names and catalogue -------------------------------------------------------------------

def vendor_entity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    return entities.vendor_entity_groups(_src(spark, data_dir))


def vendor_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.vendor_name_map(_src(spark, data_dir))


def vendor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.vendor_name_variants(_src(spark, data_dir))


def vendor_name_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.spellings_of_counts(_kept(spark, names.name_counts(_src(spark, data_dir))))


def vendor_name_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of vendor numbers that may be one supplier booked under a misspelt name."""
    counts = _kept(spark, names.name_counts(_src(spark, data_dir)))
    return lookalikes.vendor_name_lookalikes(counts, names.pick_canonical(counts))


def price_list_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_list.price_list_clean(_src(spark, data_dir).prices)


def price_list_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_list.price_list_quality(_src(spark, data_dir).prices)


def price_list_repeated_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_list.price_list_repeated_brands(_src(spark, data_dir).prices)


# Totals and allocations ----------------------------------------------------------------

def purchase_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.purchase_pair_totals(_src(spark, data_dir).purchases)


def zero_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.zero_price_audit(_src(spark, data_dir).purchases)


def purchase_order_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _orders(_src(spark, data_dir))


def sales_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_pair_totals(_src(spark, data_dir).sales)


def vendor_freight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return freight.vendor_freight_totals(_src(spark, data_dir).invoices)


def pair_freight_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _src(spark, data_dir)
    return freight.pair_freight_allocation(purchases.purchase_pair_totals(src.purchases),
                                           freight.vendor_freight_totals(src.invoices))


def unallocated_freight_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _src(spark, data_dir)
    return freight.unallocated_freight_vendors(purchases.purchase_pair_totals(src.purchases),
                                               freight.vendor_freight_totals(src.invoices))


def brand_average_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _src(spark, data_dir)
    return inventory.brand_average_inventory(src.begin_inventory, src.end_inventory)


def pair_inventory_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _src(spark, data_dir)
    return inventory.pair_inventory_allocation(
        purchases.purchase_pair_totals(src.purchases),
        inventory.brand_average_inventory(src.begin_inventory, src.end_inventory))


def pair_stock_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _src(spark, data_dir)
    return inventory.pair_stock_turnover(
        purchases.purchase_pair_totals(src.purchases),
        inventory.brand_average_inventory(src.begin_inventory, src.end_inventory))


def unmatched_inventory_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _src(spark, data_dir)
    return inventory.unmatched_inventory_brands(
        purchases.purchase_pair_totals(src.purchases),
        inventory.brand_average_inventory(src.begin_inventory, src.end_inventory))


def sales_only_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _src(spark, data_dir)
    return summary.sales_only_pairs(sales.sales_pair_totals(src.sales),
                                    purchases.purchase_pair_totals(src.purchases),
                                    price_list.price_list_clean(src.prices))


# KPI tables ----------------------------------------------------------------------------

def vendor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary(_src(spark, data_dir))


def vendor_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _src(spark, data_dir)
    return delivery.vendor_lead_time(_orders(src), names.vendor_name_map(src))


def vendor_otif(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _src(spark, data_dir)
    return delivery.vendor_otif(_orders(src), names.vendor_name_map(src))


def vendor_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _src(spark, data_dir)
    return sales.vendor_sales_monthly(src.sales, names.vendor_name_map(src))


def otif_sla_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _src(spark, data_dir)
    return delivery.otif_sla_what_if(_orders(src), names.vendor_name_map(src))


def otif_tier_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _src(spark, data_dir)
    return delivery.otif_tier_spread(delivery.vendor_otif(_orders(src),
                                                          names.vendor_name_map(src)))


def portfolio_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _src(spark, data_dir)
    return delivery.portfolio_lead_time(delivery.vendor_lead_time(_orders(src),
                                                                  names.vendor_name_map(src)))


def approx_vendor_median_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.approx_vendor_median_lead(_orders(_src(spark, data_dir)))


# SQL-layer analyses --------------------------------------------------------------------

def vendor_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return concentration.vendor_spend_concentration(_src(spark, data_dir).purchases)


def vendor_abc_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return concentration.vendor_abc_tiers(_src(spark, data_dir).purchases)


def top_vendor_spend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return concentration.top_vendor_spend_share(_src(spark, data_dir).purchases)


def vendor_profit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return profitability.vendor_profit_ranking(_summary(_src(spark, data_dir)))


def negative_margin_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    return profitability.negative_margin_skus(_summary(_src(spark, data_dir)))


def margin_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profitability.margin_quartiles(_summary(_src(spark, data_dir)))


def approx_margin_quartile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return profitability.approx_margin_quartile_bounds(_summary(_src(spark, data_dir)))


def portfolio_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return profitability.portfolio_margin(_summary(_src(spark, data_dir)))


def top_profit_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    return profitability.top_profit_skus(_summary(_src(spark, data_dir)))


def unsold_capital_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return working_capital.unsold_capital_by_vendor(_summary(_src(spark, data_dir)))


def top_unsold_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    return working_capital.top_unsold_skus(_summary(_src(spark, data_dir)))


def low_sell_through_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return working_capital.low_sell_through_vendors(_summary(_src(spark, data_dir)))


def stalled_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return working_capital.stalled_vendors(_summary(_src(spark, data_dir)))


def top_vendor_unsold_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return working_capital.top_vendor_unsold_share(_summary(_src(spark, data_dir)))


def lead_time_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.lead_time_variability(_src(spark, data_dir).purchases)


def monthly_purchase_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_purchase_trend(_src(spark, data_dir).purchases)


def approx_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.approx_monthly_activity(_src(spark, data_dir).purchases)


def negative_lead_time_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.negative_lead_time_lines(_src(spark, data_dir).purchases)


def monthly_sales_vs_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _src(spark, data_dir)
    return trends.monthly_sales_vs_purchases(src.sales, src.purchases)


def vendor_monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.vendor_monthly_sales_trend(vendor_sales_monthly(spark, data_dir))


def sales_seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.sales_seasonality_index(vendor_sales_monthly(spark, data_dir))


def quarterly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.quarterly_sales(vendor_sales_monthly(spark, data_dir))


# Planning models ---------------------------------------------------------------------------

def brand_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.brand_demand_forecast(_src(spark, data_dir).sales)


def po_late_receipt_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.po_late_receipt_risk(_src(spark, data_dir).purchases)


# Reviews and dashboards ----------------------------------------------------------------

def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _src(spark, data_dir)
    sums, orders = _rollups(spark, src), _kept(spark, _orders(src))
    nm = _kept(spark, sums.names)
    return scorecard.vendor_scorecard(_kept(spark, _summary_from(src, sums, nm)),
                                      delivery.vendor_lead_time(orders, nm),
                                      delivery.vendor_otif(orders, nm), nm)


def dashboard_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard.dashboard_scope(_summary(_src(spark, data_dir)))


def top_volume_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard.top_volume_skus(_summary(_src(spark, data_dir)))


# Validation ----------------------------------------------------------------------------

def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _src(spark, data_dir)
    sums = _rollups(spark, src)
    return quality.reconcile_totals(sums.raw_totals, _kept(spark, _summary_from(src, sums)))


def summary_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.summary_shape(_kept(spark, _summary(_src(spark, data_dir))))


def kpi_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.kpi_profile(_summary(_src(spark, data_dir)))


def integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _src(spark, data_dir)
    sums = _rollups(spark, src)
    nm = _kept(spark, sums.names)
    return quality.integrity_checks(
        sums.raw_totals, _kept(spark, _summary_from(src, sums, nm)),
        sales.vendor_sales_monthly(src.sales, nm), delivery.vendor_otif(_orders(src), nm))


def validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation record. Sales and invoices are read once, purchases twice."""
    src = _src(spark, data_dir)
    sums, orders = _rollups(spark, src), _kept(spark, _orders(src))
    nm = _kept(spark, sums.names)
    return quality.validation_metrics(
        sums.raw_totals, _kept(spark, _summary_from(src, sums, nm)), names.variants_of_counts(sums.name_counts),
        price_list.price_list_quality(src.prices), orders,
        delivery.vendor_lead_time(orders, nm), delivery.vendor_otif(orders, nm),
        inventory.unmatched_inventory_brands(
            sums.purchase_pairs, inventory.brand_average_inventory(src.begin_inventory, src.end_inventory)))


def vendor_lead_time_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median lead time per vendor at each month's end of 2024, with the orders still open."""
    return open_orders.lead_time_with_open_orders(_src(spark, data_dir).purchases, open_orders.month_ends(2024))


# Stock, matching and ordering -------------------------------------------------------------

def stock_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.stock_roll_forward(_src(spark, data_dir))


def period_matched_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.period_matched_profit(_src(spark, data_dir))


def invoice_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.invoice_order_match(_src(spark, data_dir))


def sole_source_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    return matching.sole_source_exposure(_src(spark, data_dir))


def repeated_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows of each source as delivered, before any cleaning."""
    dollars = {"store_sales": "SalesDollars", "purchase_lines": "Dollars", "vendor_invoices": "Dollars"}
    return reduce(DataFrame.union, [
        matching.repeated_rows(name, spark.read.parquet(source_path(data_dir, name)), dollars.get(name)) for name in SOURCE_NAMES])


def purchase_order_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _src(spark, data_dir)
    return forecast.purchase_order_calendar(src.sales, src.end_inventory)


def any_period_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase dollars, vendors and orders of every span of months, from a store of daily
    summaries that is made first."""
    folder = run_folder(spark, "any_period_activity")
    store = activity.ActivityStore(folder)
    store.add(_src(spark, data_dir).purchases, 1)
    return activity.period_activity(store.days(spark))


# Jobs that write tables ------------------------------------------------------------------

def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a writing job, inside the shared checkpoint folder."""
    return join_path(checkpoint_dir(spark), "caskflow-runs", job, uuid.uuid4().hex)


def land_raw_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebuild.land_raw_sources(spark, data_dir, run_folder(spark, "land_raw_sources"))


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebuild.full_rebuild(spark, data_dir, run_folder(spark, "full_rebuild"))


def analysis_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.analysis_suite(spark, data_dir, run_folder(spark, "analysis_suite"))


def source_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples.source_samples(spark, data_dir, run_folder(spark, "source_samples"))
