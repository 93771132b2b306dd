"""The gold star schema as DataFrames, and building it from raw extract tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.plans.refresh import refresh_warehouse
from ledgerstar.plans.store import Warehouse
from ledgerstar.sources.raw import read_raw_tables


@dataclass(frozen=True)
class Star:
    dim_customers: DataFrame
    dim_products: DataFrame
    fact_orders: DataFrame
    # Exact row counts of the tables (customers, products, orders), where known: a small dimension is
    # sent to every executor, and many order lines are counted in more parts.
    rows: dict[str, int] = field(default_factory=dict)


def read_star(wh: Warehouse) -> Star:
    """The committed gold tables of a warehouse."""
    rows = {side: wh.table_rows(f"gold.dim_{side}") for side in ("customers", "products")}
    rows["orders"] = wh.table_rows("gold.fact_orders")
    return Star(wh.read("gold.dim_customers"), wh.read("gold.dim_products"), wh.read("gold.fact_orders"), rows)


def build_warehouse(spark: SparkSession, tables_dir: str, root: str) -> Warehouse:
    """Refresh (or resume) the warehouse at ``root`` from the raw tables in
    ``tables_dir``, every delivery in order. A finished warehouse is left as it is."""
    wh = Warehouse(spark, root)
    refresh_warehouse(spark, read_raw_tables(spark, tables_dir), wh)
    return wh


def build_star(spark: SparkSession, tables_dir: str, root: str) -> Star:
    return read_star(build_warehouse(spark, tables_dir, root))
