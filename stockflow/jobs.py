"""Runnable jobs: each takes (spark, source_dir) and returns a DataFrame.

``source_dir`` is the folder holding the raw feeds (``order_book``,
``plant_output``, ``stock_positions`` and ``landing_lines`` as Parquet). Jobs
that must store tables write them under the session's shared folder
(``spark.checkpoint.dir``), in a layer root of their own per source folder.

Most jobs are lazy plans from the raw feeds to one answer: the silver and
gold steps they need are part of the same plan, and Catalyst prunes what the
answer does not use. Dashboard-style jobs, which ask many questions of the
daily table, first write it and then read the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import (
    causes,
    delivery,
    distributions,
    episodes,
    fulfilment,
    gold,
    inventory,
    outlook,
    policies,
    production,
    quality,
    silver,
    transfers,
)
from stockflow.plans import dashboard, incremental, pipeline, reviews, slices
from stockflow.session import lake_root
from stockflow.sources import landing, tables
from stockflow.sources.lake import Lake

# Slice used by filter_slice and the sliced jobs.
DEFAULT_REQUEST = dashboard.Request()
# What a dashboard opens with: all regions, products and dates.
WHOLE_REQUEST = dashboard.Request(regions=None, products=None, start=None, end=None)


def _lake(spark: SparkSession, source_dir: str, area: str = "") -> Lake:
    root = lake_root(spark, source_dir)
    return Lake(spark, f"{root}/{area}" if area else root)


def _silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.enrich_orders(tables.read_orders(spark, source_dir))


def _silver_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.enrich_inventory(tables.read_inventory(spark, source_dir))


def _silver_production(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.enrich_production(tables.read_production(spark, source_dir))


def _daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline.daily_from_feeds(tables.read_feeds(spark, source_dir))


def _exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    # The lowest stock of a repeated cell survives, so rows with stock left change no stockout.
    empty = tables.read_inventory(spark, source_dir).where("stock_level <= 0")
    return causes.stockout_exposure(_silver_orders(spark, source_dir), silver.enrich_inventory(empty))


def _stored_slice(
    spark: SparkSession, source_dir: str, request: dashboard.Request
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The requested slice of the daily table and its extracts, stored once for all tables of a tab.

    It is cut before it is stored, so the filters reach the raw feeds. No tab
    uses the supply gap, whose window would keep them from it.
    """
    lake = _lake(spark, source_dir, "dashboard")
    sliced = lake.write(request.slice(_daily(spark, source_dir).drop("supply_gap")), "gold", "daily_slice")
    return sliced, lake.write_together(dashboard.extracts(sliced), "gold", "slice_extracts")


# Layers ------------------------------------------------------------------


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders: every order row with lead time, delay and on-time flag (written)."""
    return _lake(spark, source_dir).write(_silver_orders(spark, source_dir), "silver", "orders")


def silver_production(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver production: one row per daily cell with utilization (written)."""
    return _lake(spark, source_dir).write(
        _silver_production(spark, source_dir), "silver", "production"
    )


def silver_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver inventory: one row per daily cell with stock flags (written)."""
    return _lake(spark, source_dir).write(
        _silver_inventory(spark, source_dir), "silver", "inventory"
    )


def daily_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders rolled up per order date, region and product."""
    return gold.daily_orders(_silver_orders(spark, source_dir))


def gold_daily_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The one big daily table, written sorted by region, product, date."""
    feeds = tables.read_feeds(spark, source_dir)
    return _lake(spark, source_dir).write(pipeline.daily_from_feeds(feeds, in_order=True), "gold", "daily_table")


def distinct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders without exact copies (opt-in cleaning)."""
    return silver.distinct_orders(tables.read_orders(spark, source_dir))


def filter_slice(spark: SparkSession, source_dir: str, request: dashboard.Request = DEFAULT_REQUEST) -> DataFrame:
    """The daily table cut to the slice of one dashboard request."""
    return request.slice(_daily(spark, source_dir))


def filter_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regions, products and first and last date a user may filter on."""
    return gold.filter_domain(_daily(spark, source_dir))


def period_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarter label of every daily-table row."""
    return gold.add_period(_daily(spark, source_dir), "quarter").select(
        "date", "region", "product", "period"
    )


def bronze_load_and_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze tables and the quality report written; the report as read back."""
    _, report = pipeline.bronze_load_and_profile(
        _lake(spark, source_dir), tables.read_feeds(spark, source_dir)
    )
    return report


def silver_refine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver tables written from the raw feeds, with row reconciliation."""
    _, reconciliation = pipeline.silver_refine(
        _lake(spark, source_dir), tables.read_feeds(spark, source_dir)
    )
    return reconciliation


def full_refresh_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze, silver and gold rebuilt in order; input rows and duplicates removed."""
    return pipeline.run_pipeline(
        spark, tables.read_feeds(spark, source_dir), lake_root(spark, source_dir)
    )


def refresh_from_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """All layers rebuilt from a folder of CSV files (orders/, production/, inventory/).

    Files that the strict loader rejects contribute nothing; ``landing.file_audit`` names them.
    """
    lines = landing.lines_from_csv_files(spark, source_dir)
    feeds = {
        feed: landing.load_feed_files(lines, feed).drop("file_name", "line_no") for feed in landing.FEED_SCHEMAS
    }
    return pipeline.run_pipeline(spark, feeds, lake_root(spark, source_dir))


# Landing area ----------------------------------------------------------------


def _landing_load(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    rows = landing.load_feed_files(tables.read_landing_lines(spark, source_dir), feed)
    return _lake(spark, source_dir, "landing").write(rows, "bronze", feed)


def landing_order_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed order rows of every accepted landing file (written as bronze orders)."""
    return _landing_load(spark, source_dir, "orders")


def landing_production_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed production rows of every accepted landing file (written as bronze production)."""
    return _landing_load(spark, source_dir, "production")


def landing_inventory_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed inventory rows of every accepted landing file (written as bronze inventory)."""
    return _landing_load(spark, source_dir, "inventory")


def landing_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing file: feed, data lines, accepted and reason (written beside the rows)."""
    audit = landing.file_audit(tables.read_landing_lines(spark, source_dir))
    return _lake(spark, source_dir, "landing").write(audit, "reports", "file_audit")


def landing_daily_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily table built from the accepted landing CSV files alone.

    The landing loads of the three feeds become the bronze tables; silver and
    gold follow as for the Parquet feeds. Rejected files contribute nothing.
    """
    lines = tables.read_landing_lines(spark, source_dir)
    feeds = {
        feed: landing.load_feed_files(lines, feed).drop("file_name", "line_no")
        for feed in landing.FEED_SCHEMAS
    }
    return pipeline.daily_from_feeds(feeds)


def incremental_daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take in the landing files that no earlier run has seen and return the daily table as it now stands."""
    lines = tables.read_landing_lines(spark, source_dir)
    return incremental.refresh_daily_table(_lake(spark, source_dir, "incremental"), lines)


# Quality -----------------------------------------------------------------------


def row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each raw feed."""
    return quality.row_counts(tables.read_feeds(spark, source_dir))


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs in every column of each raw feed."""
    return quality.null_counts(tables.read_feeds(spark, source_dir))


def duplicate_key_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checked-key values held by more than one row, per feed."""
    return quality.duplicate_key_groups(tables.read_feeds(spark, source_dir))


def rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows breaking the stock and capacity rules."""
    return quality.rule_violations(
        tables.read_inventory(spark, source_dir), tables.read_production(spark, source_dir)
    )


def grid_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock rows against the full day x region x product grid."""
    return quality.grid_completeness(tables.read_inventory(spark, source_dir))


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of every product and region value in the raw stock feed."""
    return quality.value_counts(tables.read_inventory(spark, source_dir))


def stockout_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw stock rows at or below zero per region and product."""
    return quality.stockout_anomalies(tables.read_inventory(spark, source_dir))


def overflow_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw stock rows above warehouse capacity per region and product."""
    return quality.overflow_anomalies(tables.read_inventory(spark, source_dir))


def overcapacity_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw output rows above plant capacity per plant and product."""
    return quality.overcapacity_anomalies(tables.read_production(spark, source_dir))


def duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw order row whose order id repeats, for review."""
    return quality.duplicate_rows(tables.read_orders(spark, source_dir))


def duplicate_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated keys per feed split into identical and conflicting copies."""
    return quality.duplicate_classification_all(tables.read_feeds(spark, source_dir))


def conflicting_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order rows of every order id whose copies disagree."""
    return quality.conflicting_duplicates(tables.read_orders(spark, source_dir))


def obt_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of orders never delivered and rows with negative stock in the daily table."""
    return inventory.obt_quality(_daily(spark, source_dir))


def bronze_anomaly_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw-layer review of all three feeds as one report."""
    return reviews.bronze_anomaly_review(tables.read_feeds(spark, source_dir))


# Delivery ----------------------------------------------------------------------


def delivery_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-level delivery figures over delivered orders."""
    return delivery.delivery_summary(_silver_orders(spark, source_dir))


def otif_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overall on-time rate with mean, median and P90 of the daily mean delay."""
    return delivery.otif_summary(_daily(spark, source_dir))


def otif_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time rate and mean daily delay per region, worst first."""
    return delivery.otif_by_region(_daily(spark, source_dir))


def otif_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time rate and mean daily delay per product, worst first."""
    return delivery.otif_by_product(_daily(spark, source_dir))


def otif_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly on-time trend."""
    return delivery.otif_by_month(_daily(spark, source_dir))


def otif_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seasonal on-time profile by calendar quarter, years pooled."""
    return delivery.otif_by_quarter(_daily(spark, source_dir))


def otif_period_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarters ranked by on-time rate against the mean of quarter rates."""
    return delivery.otif_period_ranking(_daily(spark, source_dir), "quarter")


def otif_period_ranking_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months ranked by on-time rate against the mean of month rates."""
    return delivery.otif_period_ranking(_daily(spark, source_dir), "month")


def otif_vs_overall_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each quarter's on-time rate (years pooled) against the pooled rate, with the spread."""
    return delivery.otif_vs_overall(_daily(spark, source_dir), "quarter")


def otif_vs_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each region's on-time rate against the pooled rate, with the spread."""
    return delivery.otif_vs_overall(_daily(spark, source_dir), "region")


def otif_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time rate for every product and region pair (long form)."""
    return delivery.otif_matrix(_daily(spark, source_dir))


def delivery_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline delivery figures for a 5-day promise."""
    return delivery.delivery_kpis(_daily(spark, source_dir), sla_days=5)


def sla_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promised lead time from the data against the actual lead time."""
    return delivery.sla_check(_silver_orders(spark, source_dir))


def undelivered_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region and product segments with undelivered orders, most first."""
    return delivery.undelivered_by_segment(_daily(spark, source_dir))


def order_fulfilment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order row: units received, complete and on time or not, and whether its delivery went unrecorded."""
    return fulfilment.order_fulfilment(_silver_orders(spark, source_dir), tables.read_receipts(spark, source_dir))


def otif_in_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders delivered on time and in the ordered quantity, per region and product."""
    return fulfilment.otif_in_full(order_fulfilment(spark, source_dir))


def order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open and overdue orders at the close of every day, per region and product."""
    return fulfilment.order_backlog(_silver_orders(spark, source_dir), tables.read_receipts(spark, source_dir))


def promise_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivery promise that nine in ten orders would have met, per region and product."""
    return policies.promise_review(_silver_orders(spark, source_dir))


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly demand per region and product for eight weeks ahead, beside what came."""
    return outlook.demand_forecast(_silver_orders(spark, source_dir))


def late_order_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late orders by likely cause: stock in the wrong region, none to spare, or no stockout."""
    return causes.late_order_causes(_silver_orders(spark, source_dir), _silver_inventory(spark, source_dir))


# Stock and production ------------------------------------------------------------


def transfer_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units to move from overflowing regions to empty ones, per day and product."""
    return transfers.transfer_plan(_silver_inventory(spark, source_dir))


def stockout_warning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's risk of a stockout within a week, and the region that could help."""
    return outlook.stockout_warning(_silver_inventory(spark, source_dir))


def stockout_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of stockout days per region and product, with the orders they met."""
    return episodes.stockout_episodes(_daily(spark, source_dir))


def replenishment_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reorder points that cover five days' demand on 95 % of days, per region, product and quarter."""
    by_day = gold.daily_orders(_silver_orders(spark, source_dir))
    return policies.replenishment_policy(_silver_inventory(spark, source_dir), by_day)


def inventory_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stockout and overflow counts and mean warehouse utilization."""
    return inventory.inventory_summary(_silver_inventory(spark, source_dir))


def stockout_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of stock days out of stock per region and product."""
    return inventory.stockout_frequency(_daily(spark, source_dir))


def overflow_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of stock days above capacity per region and product."""
    return inventory.overflow_frequency(_daily(spark, source_dir))


def region_stock_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stockout and overflow shares and mean stock per region."""
    return inventory.region_stock_profile(_daily(spark, source_dir))


def flag_rate_by_region_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stockout rate per region and quarter (heat-map data)."""
    return inventory.flag_rate_by_region_period(_daily(spark, source_dir), "stockout", "quarter")


def overflow_rate_by_region_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overflow rate per region and quarter (heat-map data)."""
    return inventory.flag_rate_by_region_period(_daily(spark, source_dir), "overflow", "quarter")


def stockout_by_product_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stockout rate per product and quarter."""
    return inventory.stockout_by_product_period(_daily(spark, source_dir), "quarter")


def stockout_days_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct stockout days per region, marking the worst."""
    return inventory.stockout_days_by_region(_daily(spark, source_dir))


def imbalance_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days and products where one region overflows while another is empty."""
    return inventory.imbalance_events(_daily(spark, source_dir))


def imbalance_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Imbalance days and mean idle stock."""
    return inventory.imbalance_kpis(_daily(spark, source_dir))


def imbalance_by_donor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Imbalance days and idle stock per product and overflowing region."""
    return inventory.imbalance_by_donor(_daily(spark, source_dir))


def imbalance_by_pair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock transfer candidates per product and region pair."""
    return inventory.imbalance_by_pair(inventory.imbalance_events(_daily(spark, source_dir)))


def stock_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of daily stock between every two regions per product."""
    return inventory.stock_correlation(_daily(spark, source_dir))


def negative_gap_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which supply did not cover demand, per region and product."""
    return inventory.negative_gap_days(_daily(spark, source_dir))


def plant_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean utilization and over-capacity share per plant and product."""
    return production.plant_utilization(_silver_production(spark, source_dir))


def plant_region_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Utilization per plant, region and product of the daily table."""
    return production.plant_region_utilization(_daily(spark, source_dir))


def utilization_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean utilization for every plant and product pair (long form)."""
    return production.utilization_matrix(_daily(spark, source_dir))


def sliced_imbalance_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Imbalance headline figures for the default dashboard slice."""
    return inventory.imbalance_kpis(DEFAULT_REQUEST.slice(_daily(spark, source_dir)))


# Causes and scenarios -------------------------------------------------------------


def stockout_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders flagged when their series ran out of stock in their cycle."""
    return _exposure(spark, source_dir)


def exposure_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, share and on-time rate of exposed and unexposed delivered orders."""
    return causes.exposure_impact(_exposure(spark, source_dir))


def otif_by_same_day_stockout(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time rate of orders placed on stockout days against other days."""
    return causes.otif_by_same_day_stockout(_daily(spark, source_dir))


def delay_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of orders late and share of days with any stockout."""
    return causes.delay_kpis(_daily(spark, source_dir))


def stockout_delay_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stockout rate beside mean daily delay per quarter, marking the peak."""
    return causes.stockout_delay_by_period(_daily(spark, source_dir), "quarter")


def stockout_free_otif(spark: SparkSession, source_dir: str) -> DataFrame:
    """What-if on-time rate if exposed orders did as well as unexposed ones."""
    return causes.stockout_free_otif(_daily(spark, source_dir), _exposure(spark, source_dir))


def sliced_stockout_free_otif(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stockout what-if for the default dashboard slice."""
    r = DEFAULT_REQUEST
    return causes.sliced_stockout_free_otif(
        _daily(spark, source_dir), _exposure(spark, source_dir), r.regions, r.products, r.start, r.end
    )


def sla_scenarios(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time rate under promises of 5, 6, 7, 8 and 10 days."""
    return causes.sla_scenarios(_daily(spark, source_dir))


def stockout_impact_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exposure, group comparison and stockout-free estimate as one report."""
    return reviews.stockout_impact_study(_daily(spark, source_dir), _exposure(spark, source_dir))


# Distributions --------------------------------------------------------------------


def excess_production_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of output above capacity, 40 bins."""
    return distributions.excess_production_histogram(tables.read_production(spark, source_dir))


def lead_time_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of lead time of delivered orders, 30 bins."""
    return distributions.lead_time_histogram(_silver_orders(spark, source_dir))


def delay_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of signed delay against the promise, 40 bins."""
    return distributions.delay_histogram(_silver_orders(spark, source_dir))


def warehouse_utilization_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of warehouse utilization in [-0.5, 2], 50 bins."""
    return distributions.warehouse_utilization_histogram(_silver_inventory(spark, source_dir))


# Dashboard ------------------------------------------------------------------------


def chosen_slices_report(
    spark: SparkSession, source_dir: str, requests: dict[str, dashboard.Request] = slices.DEFAULT_SLICES
) -> DataFrame:
    """Headline figures per period for several named slices in one run."""
    return slices.chosen_slices_report(_daily(spark, source_dir), requests)


def refresh_dashboard(spark: SparkSession, source_dir: str) -> None:
    """Store the daily table and the orders' stockout exposure of one refresh together."""
    _lake(spark, source_dir, "dashboard").write_together(
        {
            "daily_table": pipeline.daily_from_feeds(tables.read_feeds(spark, source_dir), in_order=True),
            "exposure": _exposure(spark, source_dir),
        },
        "gold",
        "refresh",
    )


def dashboard_answers(
    spark: SparkSession, source_dir: str, requests: dict[str, dashboard.Request] = slices.DEFAULT_SLICES
) -> DataFrame:
    """Answer several dashboard requests from what the last refresh stored, without the raw feeds."""
    stored = _lake(spark, source_dir, "dashboard").read_together(["daily_table", "exposure"], "gold", "refresh")
    return slices.stored_answers(stored["daily_table"], stored["exposure"], requests)


def stored_dashboard_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh what the dashboard reads, then answer the default requests from it."""
    refresh_dashboard(spark, source_dir)
    return dashboard_answers(spark, source_dir)


def dashboard_request(
    spark: SparkSession, source_dir: str, request: dashboard.Request = WHOLE_REQUEST
) -> DataFrame:
    """Every tab of one dashboard request over its stored slice."""
    sliced, parts = _stored_slice(spark, source_dir, request)
    return dashboard.dashboard_request(sliced, _exposure(spark, source_dir), request, parts)


def problem_tab(spark: SparkSession, source_dir: str, request: dashboard.Request = WHOLE_REQUEST) -> DataFrame:
    """Delivery tab of one dashboard request as one report."""
    sliced, parts = _stored_slice(spark, source_dir, request)
    return dashboard.problem_tab(sliced, request.grain, parts=parts)


def stock_tab(spark: SparkSession, source_dir: str, request: dashboard.Request = WHOLE_REQUEST) -> DataFrame:
    """Stock tab of one dashboard request as one report."""
    sliced, parts = _stored_slice(spark, source_dir, request)
    return dashboard.stock_tab(sliced, request.grain, parts)


def causes_tab(spark: SparkSession, source_dir: str, request: dashboard.Request = WHOLE_REQUEST) -> DataFrame:
    """Root-cause tab of one dashboard request as one report."""
    sliced, parts = _stored_slice(spark, source_dir, request)
    return dashboard.causes_tab(sliced, _exposure(spark, source_dir), request.grain, parts)
