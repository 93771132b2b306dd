"""Order lines that arrive after their quarter was delivered.

From the second delivery on, each covers one quarter. Lines dated before it restate figures
that were already reported, so they are written out for follow-up and summed per delivery.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.operators import cleanse
from ledgerstar.plans.store import shared_root
from ledgerstar.sources.raw import read_raw_table

# The second delivery covers the quarter that starts here; each later one the next quarter.
FIRST_QUARTER, FIRST_DELIVERY, LAST_PLANNED = "2024-01-01", 2, 4


def find_late_lines(raw_orders: DataFrame) -> DataFrame:
    """Typed and repaired lines dated before their delivery's quarter, with ``resent``: whether
    an earlier delivery held the same order and product. Equal lines of a delivery count once."""
    lines = cleanse.repair_order_amounts(cleanse.parse_orders(raw_orders).distinct())
    start = F.add_months(F.lit(FIRST_QUARTER).cast("date"), (F.col("delivery") - FIRST_DELIVERY) * 3)
    late = lines.where((F.col("delivery") >= FIRST_DELIVERY) & (F.col("order_date") < start))
    first = raw_orders.groupBy("order_id", "product_id").agg(F.min("delivery").alias("_first"))
    resent = F.coalesce(F.col("_first") < F.col("delivery"), F.lit(False))
    return late.join(first, ["order_id", "product_id"], "left").withColumn("resent", resent).drop("_first")


def late_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and sales of late lines per delivery; the lines are written as a table."""
    raw = read_raw_table(spark, tables_dir, "orders")
    target = shared_root(spark, f"late-order-lines/{uuid.uuid4().hex[:16]}")
    find_late_lines(raw).write.parquet(target)
    late = spark.read.parquet(target)

    def total(column: str, when: str = "true") -> Column:
        return F.coalesce(F.sum(F.when(F.expr(when), F.col(column))), F.lit(0)).cast("decimal(20,2)")

    sums = late.groupBy("delivery").agg(
        F.count(F.lit(1)).alias("late_lines"),
        total("gross_sales").alias("late_gross_sales"),
        total("net_sales").alias("late_net_sales"),
        F.count_if("resent").alias("resent_lines"),
        total("net_sales", "resent").alias("resent_net_sales"),
    )
    last = F.greatest(F.coalesce(F.max("delivery"), F.lit(0)), F.lit(LAST_PLANNED))
    every = raw.agg(F.explode(F.sequence(F.lit(FIRST_DELIVERY), last)).alias("delivery"))
    return every.join(sums, "delivery", "left").na.fill(0).orderBy("delivery")
