"""Runnable jobs: each takes a Spark session and the folder holding the raw tables
(``customers_raw``, ``products_raw``, ``orders_raw``, ``feed_lines`` as Parquet) and
returns a DataFrame.

Reports need the gold star schema "after the last delivery". The warehouse for a
given input folder lives under the session's shared checkpoint folder. Every job first
refreshes it from its load log: finished deliveries are reused, new ones are loaded and an
interrupted refresh is completed.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar import __version__
from ledgerstar.operators import cleanse
from ledgerstar.operators.star import constraint_audit
from ledgerstar.plans import analyses, corrections, performance, reports
from ledgerstar.plans.ingest import ingest_feed
from ledgerstar.plans.late_orders import late_order_lines
from ledgerstar.plans.refresh import data_quality_report as _dq_report
from ledgerstar.plans.refresh import load_audit_summary as _audit_summary
from ledgerstar.plans.refresh import refresh_warehouse as _refresh
from ledgerstar.plans.refresh import rejected_rows as _rejected_rows
from ledgerstar.plans.refresh import refresh_layers as _refresh_layers
from ledgerstar.plans.refresh import rerun_delivery, step_report
from ledgerstar.plans.refresh import rerun_failed_deliveries as _rerun_failed
from ledgerstar.plans.star import Star, read_star
from ledgerstar.plans.store import Warehouse, shared_root
from ledgerstar.sources.raw import deliveries_of, read_delivery_lines, read_raw_table, read_raw_tables

# Open warehouses by folder; each holds its load log, of which this process is the only writer.
_OPEN: dict[str, Warehouse] = {}


def warehouse_root(spark: SparkSession, tables_dir: str, purpose: str = "main") -> str:
    """The shared folder of the warehouse built from ``tables_dir``."""
    digest = hashlib.sha1(f"{tables_dir.rstrip('/')}|{__version__}".encode()).hexdigest()[:16]
    return shared_root(spark, f"{purpose}-{digest}")


def warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The warehouse of ``tables_dir`` with every delivery that has arrived. Deliveries that
    the load log has as finished are not run again."""
    root = warehouse_root(spark, tables_dir)
    if root not in _OPEN or _OPEN[root].spark is not spark:
        _OPEN[root] = Warehouse(spark, root)
    _refresh(spark, read_raw_tables(spark, tables_dir), _OPEN[root])
    return _OPEN[root]


def star(spark: SparkSession, tables_dir: str) -> Star:
    return read_star(warehouse(spark, tables_dir))


def _on_star(report: Callable[[Star], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return report(star(spark, tables_dir))

    job.__name__ = report.__name__
    job.__doc__ = report.__doc__
    return job


# ----------------------------------------------------------------- star reports
gold_table_profile = _on_star(reports.gold_table_profile)
gold_column_profile = _on_star(reports.gold_column_profile)
distinct_geography = _on_star(reports.distinct_geography)
distinct_product_hierarchy = _on_star(reports.distinct_product_hierarchy)
order_date_range = _on_star(reports.order_date_range)
kpi_report = _on_star(reports.kpi_report)
sales_by_country = _on_star(reports.sales_by_country)
sales_by_city = _on_star(reports.sales_by_city)
sales_by_category = _on_star(reports.sales_by_category)
sales_by_subcategory = _on_star(reports.sales_by_subcategory)
sales_by_product = _on_star(reports.sales_by_product)
sales_by_year = _on_star(reports.sales_by_year)
sales_by_month = _on_star(reports.sales_by_month)
sales_by_quarter = _on_star(reports.sales_by_quarter)
sales_by_country_quarter = _on_star(reports.sales_by_country_quarter)
sales_by_category_year = _on_star(reports.sales_by_category_year)
sales_by_subcategory_year = _on_star(reports.sales_by_subcategory_year)
sales_by_product_year = _on_star(reports.sales_by_product_year)
approx_sales_by_country = _on_star(reports.approx_sales_by_country)
rank_categories_by_orders = _on_star(reports.rank_categories_by_orders)
rank_categories_by_quantity = _on_star(reports.rank_categories_by_quantity)
rank_categories_by_customers = _on_star(reports.rank_categories_by_customers)
rank_categories_by_coverage = _on_star(reports.rank_categories_by_coverage)
rank_categories_by_sales = _on_star(reports.rank_categories_by_sales)
rank_categories_by_profit = _on_star(reports.rank_categories_by_profit)
category_rank_matrix = _on_star(reports.category_rank_matrix)
top_countries_by_customers = _on_star(reports.top_countries_by_customers)
rank_countries_by_conversion = _on_star(reports.rank_countries_by_conversion)
top_countries_by_orders = _on_star(reports.top_countries_by_orders)
top_countries_by_quantity = _on_star(reports.top_countries_by_quantity)
top_countries_by_sales = _on_star(reports.top_countries_by_sales)
top_countries_by_profit = _on_star(reports.top_countries_by_profit)
country_rank_matrix = _on_star(reports.country_rank_matrix)
top_customers_by_profit = _on_star(reports.top_customers_by_profit)
top_customers_by_sales = _on_star(reports.top_customers_by_sales)
top_customers_rank_gap = _on_star(reports.top_customers_rank_gap)
top_customers_by_orders = _on_star(reports.top_customers_by_orders)
top_customers_by_quantity = _on_star(reports.top_customers_by_quantity)
best_product_by_orders = _on_star(reports.best_product_by_orders)
best_product_by_quantity = _on_star(reports.best_product_by_quantity)
best_product_by_customers = _on_star(reports.best_product_by_customers)
best_product_by_sales = _on_star(reports.best_product_by_sales)
best_product_by_profit = _on_star(reports.best_product_by_profit)
best_product_rank_gap = _on_star(reports.best_product_rank_gap)
top_products_by_profit = _on_star(reports.top_products_by_profit)
top_products_by_sales = _on_star(reports.top_products_by_sales)
top_products_rank_gap = _on_star(reports.top_products_rank_gap)
top_subcategories_by_orders = _on_star(reports.top_subcategories_by_orders)
top_subcategories_by_quantity = _on_star(reports.top_subcategories_by_quantity)
top_subcategories_by_customers = _on_star(reports.top_subcategories_by_customers)
top_subcategories_by_coverage = _on_star(reports.top_subcategories_by_coverage)
top_subcategories_by_sales = _on_star(reports.top_subcategories_by_sales)
top_subcategories_by_profit = _on_star(reports.top_subcategories_by_profit)
subcategory_rank_gap = _on_star(reports.subcategory_rank_gap)
sales_trend = _on_star(analyses.sales_trend)
customer_retention = _on_star(analyses.customer_retention)
products_bought_together = _on_star(analyses.products_bought_together)
sales_change_drivers = _on_star(performance.sales_change_drivers)


def customer_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each customer bought, when and how often, and the share of the largest customers."""
    wh = warehouse(spark, tables_dir)
    return analyses.customer_performance(read_star(wh), wh.stage)


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers scored by how recently, how often and for how much they ordered."""
    wh = warehouse(spark, tables_dir)
    return performance.customer_segments(read_star(wh), wh.stage)


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each product sold, how its sales develop, what came back and its weight in its group."""
    wh = warehouse(spark, tables_dir)
    returns = spark.read.parquet(f"{tables_dir.rstrip('/')}/returns_raw.parquet")
    return performance.product_performance(read_star(wh), returns, wh.stage)


def net_sales_after_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net sales per order month after refunds for returned and cancelled order lines."""
    wh = warehouse(spark, tables_dir)
    returns = spark.read.parquet(f"{tables_dir.rstrip('/')}/returns_raw.parquet")
    return corrections.net_sales_after_returns(read_star(wh), returns, wh.stage)


def restated_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines that a later delivery restated while the star holds the first version."""
    wh = warehouse(spark, tables_dir)
    buckets = wh.buckets_for(wh.table_rows("gold.fact_orders"))
    parts = wh.history("gold.fact_orders") if buckets else ()
    return corrections.restated_order_lines(read_star(wh), read_raw_table(spark, tables_dir, "orders"), wh.stage, parts, buckets)


def gold_constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of every gold constraint after the last delivery (all zero when the
    audited loads did their job)."""
    s = star(spark, tables_dir)
    return constraint_audit(s.dim_customers, s.dim_products, s.fact_orders)


# ------------------------------------------------------------- cleansing steps
def clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw customer rows, trimmed and with one spelling of the United States."""
    return cleanse.clean_customers(read_raw_table(spark, tables_dir, "customers"))


def clean_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw product rows with trimmed text."""
    return cleanse.clean_products(read_raw_table(spark, tables_dir, "products"))


def parse_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order lines with typed dates and amounts; one bad value fails the job."""
    return cleanse.parse_orders(read_raw_table(spark, tables_dir, "orders"))


def repair_order_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed order lines with repaired gross sales and unit price, and net sales."""
    parsed = cleanse.parse_orders(read_raw_table(spark, tables_dir, "orders"))
    # Always true, but it reads the parsed values that the result does not need, so that an
    # unreadable one fails the job as well.
    parsed = parsed.where(F.xxhash64("order_date", "shipping_date", "profit").cast("string") != "")
    repaired = cleanse.repair_order_amounts(parsed)
    return repaired.select(
        "order_id", "customer_id", "product_id", "quantity", "delivery", "gross_sales", "unit_price", "net_sales"
    )


# ------------------------------------------------------------------ the loads
def _table(name: str, doc: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return warehouse(spark, tables_dir).read(name)

    job.__name__ = name.replace(".", "_")
    job.__doc__ = doc
    return job


load_silver_customers = _table("silver.customers", "Silver customers after every delivery was loaded.")
load_silver_products = _table("silver.products", "Silver products after every delivery was loaded.")
load_silver_orders = _table("silver.orders", "Silver order lines after every delivery was loaded.")
load_gold_dim_customers = _table("gold.dim_customers", "dim_customers after every delivery was loaded.")
load_gold_dim_products = _table("gold.dim_products", "dim_products after every delivery was loaded.")
load_gold_fact_orders = _table("gold.fact_orders", "fact_orders after every delivery was loaded.")


def refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run (or resume) the nine loads of every delivery; one row per delivery and step."""
    return step_report(warehouse(spark, tables_dir))


def load_audit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per job run of the refresh, with its status and step outcomes."""
    return _audit_summary(warehouse(spark, tables_dir))


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver check results of every delivery whose delta was not empty."""
    return _dq_report(warehouse(spark, tables_dir))


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every rejected silver delivery with the checks each row fails."""
    return _rejected_rows(warehouse(spark, tables_dir))


def warehouse_rerun_noop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the last delivery again after the refresh; its nine step rows."""
    wh = warehouse(spark, tables_dir)
    raw = read_raw_tables(spark, tables_dir)
    return rerun_delivery(spark, raw, wh, deliveries_of(raw)[-1])


def load_delivery_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carry each delivery's extract files through bronze and silver to the star schema, in a
    warehouse of their own; fact_orders after the last delivery."""
    wh = Warehouse(spark, warehouse_root(spark, tables_dir, "files"))
    _refresh(spark, read_delivery_lines(spark, tables_dir), wh)
    return wh.read("gold.fact_orders")


def refresh_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh a warehouse of its own with bronze, silver and gold as separate jobs."""
    wh = Warehouse(spark, warehouse_root(spark, tables_dir, "layers"))
    return _refresh_layers(wh, read_raw_tables(spark, tables_dir))


def rerun_failed_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the deliveries with a failed step again, twice. An old delivery changes the tables,
    so this happens in a new warehouse, not in the one that the reports read."""
    wh = Warehouse(spark, warehouse_root(spark, tables_dir, f"reruns-{uuid.uuid4().hex[:12]}"))
    raw = read_raw_tables(spark, tables_dir)
    _refresh(spark, raw, wh)
    return _rerun_failed(wh, raw, rounds=2)


# ------------------------------------------------------------------- ingestion
def _ingest(feed: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        lines = spark.read.parquet(f"{tables_dir.rstrip('/')}/feed_lines.parquet")
        root = warehouse_root(spark, tables_dir, "feeds")
        return ingest_feed(spark, lines, feed, Warehouse(spark, root))

    job.__name__ = f"ingest_{feed}_files"
    job.__doc__ = f"Load every {feed} extract file into bronze, one full load per file; a malformed file loads nothing."
    return job


ingest_customer_files = _ingest("customers")
ingest_product_files = _ingest("products")
ingest_order_files = _ingest("orders")


def deliveries(spark: SparkSession, tables_dir: str) -> list[int]:
    return deliveries_of(read_raw_tables(spark, tables_dir))


__all__ = [
    n for n, v in list(globals().items()) if callable(v) and not n.startswith("_") and getattr(v, "__module__", None) == __name__
] + ["late_order_lines"]
