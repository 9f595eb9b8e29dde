"""Batch jobs: each reads the tables at ``location`` and runs one operator with its defaults.

Every job has the signature ``job(spark, location) -> DataFrame`` and returns a lazy plan;
the caller decides whether to show, count, export or publish it. The report clock is
``REPORT_CLOCK``; operators themselves always take the clock as an argument.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import (
    analytics,
    catalog,
    checkout,
    customers,
    directory,
    masterdata,
    movements,
    orders,
    pricing,
    references,
    reports,
    sales_analysis,
    stock,
)
from tillbook.operators.changes import ChangeSet
from tillbook.plans import replay
from tillbook.schemas import STORED_TABLES
from tillbook.session import checkpoint_location, materialize
from tillbook.sources import images, publish
from tillbook.sources import requests as requests_io
from tillbook.sources import tables as tables_io
from tillbook.streaming import checkout as checkout_stream
from tillbook.streaming import revenue as revenue_stream
from tillbook.streaming import sessions as session_stream
from tillbook.streaming import status_changes as status_stream
from tillbook.sources.tables import Tables

# The back office's reference clock for reports and checks on the stored tables.
REPORT_CLOCK = datetime(2026, 6, 30, 12, 0, 0)


def _tables(spark: SparkSession, location: str) -> Tables:
    return Tables.read(spark, location)


# Sales reports -----------------------------------------------------------------------------

def sales_overview(spark: SparkSession, location: str) -> DataFrame:
    return reports.sales_overview(_tables(spark, location))


def daily_revenue(spark: SparkSession, location: str) -> DataFrame:
    return reports.daily_revenue(_tables(spark, location), "all", REPORT_CLOCK)


def monthly_revenue(spark: SparkSession, location: str) -> DataFrame:
    return reports.monthly_revenue(_tables(spark, location), REPORT_CLOCK)


def top_products(spark: SparkSession, location: str) -> DataFrame:
    return reports.top_products(_tables(spark, location), "all", REPORT_CLOCK)


def order_status_counts(spark: SparkSession, location: str) -> DataFrame:
    return reports.order_status_counts(_tables(spark, location), "all", REPORT_CLOCK)


def revenue_by_staff(spark: SparkSession, location: str) -> DataFrame:
    return reports.revenue_by_staff(_tables(spark, location), "all", REPORT_CLOCK)


def revenue_by_shop(spark: SparkSession, location: str) -> DataFrame:
    return reports.revenue_by_shop(_tables(spark, location), "all", REPORT_CLOCK)


def today_revenue_by_staff(spark: SparkSession, location: str) -> DataFrame:
    return reports.today_revenue_by_staff(_tables(spark, location), REPORT_CLOCK)


def staff_units_sold(spark: SparkSession, location: str) -> DataFrame:
    return reports.staff_units_sold(_tables(spark, location), "all", REPORT_CLOCK)


def staff_shop_revenue(spark: SparkSession, location: str) -> DataFrame:
    return reports.staff_shop_revenue(_tables(spark, location), "all", REPORT_CLOCK)


def staff_top_products(spark: SparkSession, location: str) -> DataFrame:
    return reports.staff_top_products(_tables(spark, location), "all", REPORT_CLOCK)


def staff_recent_orders(spark: SparkSession, location: str) -> DataFrame:
    return reports.staff_recent_orders(_tables(spark, location), "all", REPORT_CLOCK)


# Order queries -----------------------------------------------------------------------------

def search_orders(spark: SparkSession, location: str) -> DataFrame:
    return orders.search_orders(_tables(spark, location))


def staff_orders(spark: SparkSession, location: str) -> DataFrame:
    return orders.staff_orders(_tables(spark, location))


def order_headers(spark: SparkSession, location: str) -> DataFrame:
    return orders.order_headers(_tables(spark, location))


def order_lines(spark: SparkSession, location: str) -> DataFrame:
    return orders.order_lines(_tables(spark, location))


# Stock views -------------------------------------------------------------------------------

def sellable_lots(spark: SparkSession, location: str) -> DataFrame:
    return stock.sellable_lots(_tables(spark, location), REPORT_CLOCK)


def category_lots(spark: SparkSession, location: str) -> DataFrame:
    return stock.category_lots(_tables(spark, location))


def staff_sellable_stock(spark: SparkSession, location: str) -> DataFrame:
    return stock.staff_sellable_stock(_tables(spark, location), REPORT_CLOCK)


def stock_listing(spark: SparkSession, location: str) -> DataFrame:
    return stock.stock_listing(_tables(spark, location))


def staff_stock_listing(spark: SparkSession, location: str) -> DataFrame:
    return stock.staff_stock_listing(_tables(spark, location))


def warehouse_stock_listing(spark: SparkSession, location: str) -> DataFrame:
    return stock.warehouse_stock_listing(_tables(spark, location))


def shop_stock_listing(spark: SparkSession, location: str) -> DataFrame:
    return stock.shop_stock_listing(_tables(spark, location))


def priced_lots(spark: SparkSession, location: str) -> DataFrame:
    return stock.priced_lots(_tables(spark, location))


def stock_by_product(spark: SparkSession, location: str) -> DataFrame:
    return stock.stock_by_product(_tables(spark, location))


def current_quantities(spark: SparkSession, location: str) -> DataFrame:
    return stock.current_quantities(_tables(spark, location), stock.SAMPLE_PRODUCT_ID_TEXT)


def available_stock(spark: SparkSession, location: str) -> DataFrame:
    return stock.available_stock(_tables(spark, location), REPORT_CLOCK)


def stock_expiry_exposure(spark: SparkSession, location: str) -> DataFrame:
    return stock.stock_expiry_exposure(_tables(spark, location), REPORT_CLOCK)


def stock_cover_days(spark: SparkSession, location: str) -> DataFrame:
    return stock.stock_cover_days(_tables(spark, location), REPORT_CLOCK)


def stock_transfers(spark: SparkSession, location: str) -> DataFrame:
    return stock.stock_transfers(_tables(spark, location), REPORT_CLOCK)


# Catalogue and directory -------------------------------------------------------------------

def product_details(spark: SparkSession, location: str) -> DataFrame:
    return catalog.product_details(_tables(spark, location))


def product_catalog(spark: SparkSession, location: str) -> DataFrame:
    return catalog.product_catalog(_tables(spark, location))


def category_products_cover(spark: SparkSession, location: str) -> DataFrame:
    return catalog.category_products_cover(_tables(spark, location))


def category_products_gallery(spark: SparkSession, location: str) -> DataFrame:
    return catalog.category_products_gallery(_tables(spark, location))


def stocked_categories(spark: SparkSession, location: str) -> DataFrame:
    return catalog.stocked_categories(_tables(spark, location))


def staff_shop_products(spark: SparkSession, location: str) -> DataFrame:
    return catalog.staff_shop_products(_tables(spark, location))


def product_primary_category(spark: SparkSession, location: str) -> DataFrame:
    return catalog.product_primary_category(_tables(spark, location))


def warehouse_categories(spark: SparkSession, location: str) -> DataFrame:
    return catalog.warehouse_categories(_tables(spark, location))


def product_images(spark: SparkSession, location: str) -> DataFrame:
    return catalog.product_images(_tables(spark, location))


def search_shops(spark: SparkSession, location: str) -> DataFrame:
    return directory.search_shops(_tables(spark, location))


def active_shops(spark: SparkSession, location: str) -> DataFrame:
    return directory.active_shops(_tables(spark, location))


def warehouses_with_shop(spark: SparkSession, location: str) -> DataFrame:
    return directory.warehouses_with_shop(_tables(spark, location))


def staff_warehouses(spark: SparkSession, location: str) -> DataFrame:
    return directory.staff_warehouses(_tables(spark, location))


def customer_list(spark: SparkSession, location: str) -> DataFrame:
    return directory.customer_list(_tables(spark, location))


def staff_list(spark: SparkSession, location: str) -> DataFrame:
    return directory.staff_list(_tables(spark, location))


def users_with_shop(spark: SparkSession, location: str) -> DataFrame:
    return directory.users_with_shop(_tables(spark, location))


def staff_profiles(spark: SparkSession, location: str) -> DataFrame:
    return directory.staff_profiles(_tables(spark, location))


def lookup(spark: SparkSession, location: str) -> DataFrame:
    return directory.lookup_references(_tables(spark, location))


# Analytics ---------------------------------------------------------------------------------

def regional_revenue(spark: SparkSession, location: str) -> DataFrame:
    return analytics.regional_revenue(_tables(spark, location))


def sales_cube(spark: SparkSession, location: str) -> DataFrame:
    return analytics.sales_cube(_tables(spark, location))


def buyers_in_range(spark: SparkSession, location: str) -> DataFrame:
    """Store the buyer summaries, then answer every range of whole months from them."""
    summaries = materialize(customers.buyer_summaries(_tables(spark, location).shop_order))
    return customers.buyers_in_range(summaries, customers.month_ranges(summaries))


def customer_segments(spark: SparkSession, location: str) -> DataFrame:
    return customers.customer_segments(_tables(spark, location), REPORT_CLOCK)


def price_at_sale(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return pricing.price_at_sale(t, _log(t))


def customer_purchase_summary(spark: SparkSession, location: str) -> DataFrame:
    return analytics.customer_purchase_summary(_tables(spark, location))


def order_total_check(spark: SparkSession, location: str) -> DataFrame:
    return analytics.order_total_check(_tables(spark, location))


def approx_top_products(spark: SparkSession, location: str) -> DataFrame:
    return analytics.approx_top_products(_tables(spark, location))


def approx_daily_buyers(spark: SparkSession, location: str) -> DataFrame:
    return analytics.approx_daily_buyers(_tables(spark, location))


def request_latency_report(spark: SparkSession, location: str) -> DataFrame:
    return analytics.request_latency_report(_tables(spark, location))


def product_demand_forecast(spark: SparkSession, location: str) -> DataFrame:
    return analytics.product_demand_forecast(_tables(spark, location), REPORT_CLOCK)


def customer_retention(spark: SparkSession, location: str) -> DataFrame:
    return sales_analysis.customer_retention(_tables(spark, location))


def products_bought_together(spark: SparkSession, location: str) -> DataFrame:
    return sales_analysis.products_bought_together(_tables(spark, location))


def expected_waste(spark: SparkSession, location: str) -> DataFrame:
    return sales_analysis.expected_waste(_tables(spark, location), REPORT_CLOCK)


def sales_mart(spark: SparkSession, location: str) -> DataFrame:
    """Publish the wide sales table, which replaces that of the last run; return its rows."""
    mart = sales_analysis.sales_mart(_tables(spark, location))
    root = f"{checkpoint_location(spark)}/sales_mart"
    return sales_analysis.publish_sales_mart(spark, mart, root).select(*mart.columns)


# Sources -----------------------------------------------------------------------------------

def read_tables(spark: SparkSession, location: str) -> DataFrame:
    _, health, _ = tables_io.read_tables(spark, location)
    return health


def table_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """The stored rows that read_tables sets aside, with table, reason and the row as JSON."""
    _, _, quarantine = tables_io.read_tables(spark, location)
    return quarantine


def dangling_references(spark: SparkSession, location: str) -> DataFrame:
    return references.dangling_references(_tables(spark, location))


def read_requests(spark: SparkSession, location: str) -> DataFrame:
    return requests_io.read_requests(_tables(spark, location)).summary()


def _log(t: Tables) -> requests_io.RequestLog:
    return requests_io.read_requests(t)


def classify_region(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return masterdata.classify_region_inputs(t, _log(t))


# Stock movements and status changes --------------------------------------------------------

def _change(op, spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return op(t, _log(t)).result


def set_order_status(spark: SparkSession, location: str) -> DataFrame:
    return _change(movements.set_order_status, spark, location)


def receive_stock(spark: SparkSession, location: str) -> DataFrame:
    return _change(movements.receive_stock, spark, location)


def restock_upsert(spark: SparkSession, location: str) -> DataFrame:
    return _change(movements.restock_upsert, spark, location)


def append_warehouse_lots(spark: SparkSession, location: str) -> DataFrame:
    return _change(movements.append_warehouse_lots, spark, location)


def append_dated_lots(spark: SparkSession, location: str) -> DataFrame:
    return _change(movements.append_dated_lots, spark, location)


def seed_assortment(spark: SparkSession, location: str) -> DataFrame:
    return _change(movements.seed_assortment, spark, location)


def set_lot_quantity(spark: SparkSession, location: str) -> DataFrame:
    return _change(movements.set_lot_quantity, spark, location)


def delete_empty_lots(spark: SparkSession, location: str) -> DataFrame:
    return _change(movements.delete_empty_lots, spark, location)


# Master data -------------------------------------------------------------------------------

def load_shops(spark: SparkSession, location: str) -> DataFrame:
    return _change(masterdata.load_shops, spark, location)


def update_shops(spark: SparkSession, location: str) -> DataFrame:
    return _change(masterdata.update_shops, spark, location)


def resolve_customers(spark: SparkSession, location: str) -> DataFrame:
    return _change(masterdata.resolve_customers, spark, location)


def load_customers(spark: SparkSession, location: str) -> DataFrame:
    return _change(masterdata.load_customers, spark, location)


def assign_product_codes(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return masterdata.assign_product_codes(t, _log(t).kind("product_new"))


def load_products(spark: SparkSession, location: str) -> DataFrame:
    return _change(masterdata.load_products, spark, location)


def update_products(spark: SparkSession, location: str) -> DataFrame:
    return _change(masterdata.update_products, spark, location)


def delete_products(spark: SparkSession, location: str) -> DataFrame:
    return _change(masterdata.delete_products, spark, location)


def load_users(spark: SparkSession, location: str) -> DataFrame:
    return _change(masterdata.load_users, spark, location)


def update_staff(spark: SparkSession, location: str) -> DataFrame:
    return _change(masterdata.update_staff, spark, location)


def delete_staff(spark: SparkSession, location: str) -> DataFrame:
    return _change(masterdata.delete_staff, spark, location)


# Checkout and write-off --------------------------------------------------------------------

def screen_order_items(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return checkout.screen_order_items(t, _log(t), REPORT_CLOCK)


def validate_staff_orders(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return checkout.validate_staff_orders(t, _log(t), REPORT_CLOCK)


def price_orders(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return checkout.price_orders(_log(t))


def snapshot_order_lines(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return checkout.snapshot_order_lines(t, _log(t))


def assign_order_codes(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return checkout.assign_order_codes(t, checkout.new_order_requests(t, _log(t)))


def allocate_fefo(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return checkout.allocate_fefo(t, checkout.checkout_lines(_log(t)), REPORT_CLOCK)


def deduct_each_lot(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return checkout.deduct_each_lot(t, checkout.accepted_demands(t, _log(t), REPORT_CLOCK),
                                    REPORT_CLOCK)


def checkout_warehouse(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return _published(spark, location, checkout.checkout_warehouse(t, _log(t), REPORT_CLOCK))


def checkout_shop(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return _published(spark, location, checkout.checkout_shop(t, _log(t), REPORT_CLOCK))


def stock_out(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return _published(spark, location, checkout.stock_out(t, _log(t), REPORT_CLOCK))


def _published(spark: SparkSession, location: str, changes: ChangeSet) -> DataFrame:
    """Publish everything a batch changed as one version; return the batch's report.

    Orders, lines, stock, logs and rejects appear together or not at all; new rows are
    added to the tables at ``location`` without rewriting those.
    """
    appended = {**changes.appended, "rejects": changes.rejects}
    changed = {name: df for name, df in changes.changed.items() if name not in appended}
    base = {name: [f"{location.rstrip('/')}/{name}.parquet"] for name in STORED_TABLES if name not in changed}
    publish.write_tables(spark, _scratch(spark, "published"), changed, base, appended)
    return changes.result


# Sinks -------------------------------------------------------------------------------------

def _scratch(spark: SparkSession, what: str) -> str:
    """A fresh folder for this run under the shared checkpoint location."""
    return f"{checkpoint_location(spark)}/{what}/{uuid.uuid4().hex}"


def write_tables(spark: SparkSession, location: str) -> DataFrame:
    """Publish the stock receipts batch (lots changed) as a version; report its tables."""
    t = _tables(spark, location)
    changes = movements.receive_stock(t, _log(t))
    root = _scratch(spark, "published")
    version = publish.publish_from_location(spark, location, root, changes.changed,
                                            STORED_TABLES)
    published = publish.read_published(spark, root, version)
    counts = [published[n].agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(n).alias("table_name"), F.lit(version).alias("version"), "rows")
        for n in sorted(published.names())]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def ingest_images(spark: SparkSession, location: str) -> DataFrame:
    """Check every uploaded file; its path is the upload's id and the name it was sent under."""
    uploads = spark.read.parquet(f"{location.rstrip('/')}/upload_file.parquet")
    return images.check_images(uploads.select(
        F.concat_ws("/", "id", "file_name").alias("path"),
        F.octet_length("content").cast("long").alias("length"), "content"))


def export_json(spark: SparkSession, location: str) -> DataFrame:
    """Export the catalogue (nested image lists) as JSON and read it back."""
    catalog_df = catalog.product_catalog(_tables(spark, location))
    path = publish.export_json(catalog_df, _scratch(spark, "exports"))
    return spark.read.schema(catalog_df.schema).json(path)


# Streams -----------------------------------------------------------------------------------

def daily_revenue_stream(spark: SparkSession, location: str) -> DataFrame:
    """Run the revenue stream over the order table until caught up; return its table."""
    output, ckpt = _scratch(spark, "streams/revenue"), _scratch(spark, "streams/ckpt")
    query = revenue_stream.start_revenue_stream(
        spark, f"{location.rstrip('/')}/shop_order.parquet", output, ckpt)
    query.awaitTermination()
    return revenue_stream.current_revenue(spark, output)


def revenue_after_changes(spark: SparkSession, location: str) -> DataFrame:
    """Apply all status changes of the request log as a stream; return the revenue per day."""
    output, ckpt = _scratch(spark, "streams/status"), _scratch(spark, "streams/ckpt")
    query = status_stream.start_status_stream(
        _tables(spark, location), f"{location.rstrip('/')}/api_request.parquet", output, ckpt)
    query.awaitTermination()
    return status_stream.revenue_after_changes(spark, output)


def staff_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Run the session stream over the request log until caught up; return all spells."""
    output, ckpt = _scratch(spark, "streams/sessions"), _scratch(spark, "streams/ckpt")
    query = session_stream.start_session_stream(
        spark, f"{location.rstrip('/')}/api_request.parquet", output, ckpt)
    query.awaitTermination()
    return session_stream.staff_sessions(spark, output)


def checkout_request_stream(spark: SparkSession, location: str) -> DataFrame:
    """Run warehouse checkouts from the request log as a stream; return all results."""
    state, ckpt = _scratch(spark, "streams/checkout"), _scratch(spark, "streams/ckpt")
    query = checkout_stream.start_checkout_stream(
        spark, f"{location.rstrip('/')}/api_request.parquet", location, state, ckpt,
        REPORT_CLOCK)
    query.awaitTermination()
    return checkout_stream.stream_results(spark, state)


# Whole-log replay --------------------------------------------------------------------------

def replay_request_log(spark: SparkSession, location: str) -> DataFrame:
    """Apply the whole request log, publish the new version, report requests per kind."""
    outcome = replay.replay_request_log(spark, location, REPORT_CLOCK,
                                        root=_scratch(spark, "replays"))
    return outcome.summary.withColumn("version", F.lit(outcome.version))
