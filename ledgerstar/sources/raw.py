"""Raw extract tables: one row per line of a delivery, typed as in the source files
(money and dates still text), with the ``delivery`` number that produced it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerstar.schemas import RAW_SCHEMAS

RAW_TABLE_NAMES = {"customers": "customers_raw", "products": "products_raw", "orders": "orders_raw"}


def raw_schema(kind: str) -> StructType:
    return StructType([*RAW_SCHEMAS[kind].fields, StructField("delivery", IntegerType(), True)])


def read_raw_table(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """Raw rows of ``customers``, ``products`` or ``orders`` from ``<tables_dir>/<name>.parquet``."""
    path = f"{tables_dir.rstrip('/')}/{RAW_TABLE_NAMES[kind]}.parquet"
    return spark.read.schema(raw_schema(kind)).parquet(path)


def read_raw_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {kind: read_raw_table(spark, tables_dir, kind) for kind in RAW_TABLE_NAMES}


def read_delivery_lines(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Text lines of every delivery's extract files, by feed, from ``delivery_lines.parquet``."""
    lines = spark.read.parquet(f"{tables_dir.rstrip('/')}/delivery_lines.parquet")
    return {kind: lines.where(F.col("feed") == kind) for kind in RAW_TABLE_NAMES}


def deliveries_of(raw: dict[str, DataFrame]) -> list[int]:
    """Delivery numbers present in any raw table, ascending (a handful of values)."""
    numbers = None
    for df in raw.values():
        d = df.select("delivery").distinct()
        numbers = d if numbers is None else numbers.union(d)
    return sorted(r[0] for r in numbers.distinct().where(F.col("delivery").isNotNull()).collect())
