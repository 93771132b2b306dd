"""Analyses of the star schema that follow customers, categories and products over time.

Each takes the :class:`~ledgerstar.plans.star.Star`; :func:`customer_performance` also takes
``stage``, which writes a DataFrame to shared storage and reads it back. Order lines without
an order date belong to no month and are left out of the monthly figures.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.functions.measures import measures_by_group
from ledgerstar.functions.rounding import ratio
from ledgerstar.plans.star import Star

MONEY_TOTAL = "decimal(20,2)"
MONTHS_AVERAGED = 3


def _month(date: str) -> Column:
    return F.trunc(date, "month")


def _total(column: str, kind: str = MONEY_TOTAL) -> Column:
    """Exact sum, 0 where there is nothing to add."""
    return F.coalesce(F.sum(column), F.lit(0)).cast(kind)


def share_of_larger(amounts: DataFrame, column: str, stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """One row per distinct ``column`` value with ``share_pct``: the part of the whole sum, in
    percent, that rows with at least this value hold.

    The values are sorted into range partitions. Each partition sums up its own values and adds
    the sum of the partitions before it, so no task sees them all. ``stage`` fixes the
    partitions between the two steps."""
    value = F.col(column)
    held = amounts.groupBy(column).agg(F.sum(column).alias("_held"))
    ranged = stage(held.repartitionByRange(value.desc()).withColumn("_part", F.spark_partition_id()), "amounts")
    parts = ranged.groupBy("_part").agg(F.sum("_held").alias("_in_part"))
    # One row per partition: these windows run over a bounded input.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "_part",
        F.coalesce(F.sum("_in_part").over(before), F.lit(0)).alias("_before"),
        F.sum("_in_part").over(Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_all"),
    )
    within = F.sum("_held").over(Window.partitionBy("_part").orderBy(value.desc()))
    return (
        ranged.withColumn("_within", within)
        .join(F.broadcast(offsets), "_part")
        .select(column, ratio(F.col("_before") + F.col("_within"), F.col("_all"), 100.0).alias("share_pct"))
    )


def customer_performance(star: Star, stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """What each customer bought, when and how often, and how far sales depend on the largest
    customers. Customers without orders have zero totals and no dates."""
    sums = {
        "total_quantity": F.sum("quantity"),
        **{f"total_{c}": _total(c) for c in ("gross_sales", "net_sales", "profit")},
        "first_order_date": F.min("order_date"),
        "last_order_date": F.max("order_date"),
    }
    counted = {"total_orders": F.col("order_id"), "total_products_ordered": F.col("product_key"), "active_months": _month("order_date")}
    bought = measures_by_group(star.fact_orders, ["customer_key"], sums, counted, star.rows.get("orders", 0))
    totals = ["total_orders", "total_products_ordered", *(c for c in sums if c.startswith("total_")), "active_months"]
    people = star.dim_customers.select("customer_key", "customer_id", "first_name", "last_name", "country")
    each = stage(people.join(bought, "customer_key", "left").na.fill(0, totals), "customers")
    shares = share_of_larger(each.select("total_net_sales"), "total_net_sales", stage)
    latest = star.fact_orders.agg(F.max("order_date")).scalar()
    return each.join(shares, "total_net_sales", "left").select(
        "customer_id",
        "first_name",
        "last_name",
        "country",
        *totals[:-1],
        "active_months",
        "first_order_date",
        "last_order_date",
        F.date_diff(latest, "last_order_date").alias("days_since_last_order"),
        ratio(F.col("total_net_sales"), F.col("total_orders")).alias("avg_net_sales_per_order"),
        F.col("share_pct").alias("cumulative_sales_pct"),
    )


def sales_trend(star: Star) -> DataFrame:
    """Monthly net sales per product category, with running total, moving average and change on
    the month and the year before. Months without sales count as zero."""
    fact = star.fact_orders
    monthly = (
        fact.join(star.dim_products.select("product_key", "category"), "product_key", "left")
        .groupBy("category", _month("order_date").alias("order_month"))
        .agg(F.count_distinct("order_id").alias("total_orders"), F.sum("net_sales").alias("total_net_sales"))
    )
    first, last = F.min(_month("order_date")), F.max(_month("order_date"))
    calendar = fact.agg(F.sequence(first, last, F.expr("interval 1 month")).alias("months")).scalar()
    every = monthly.select(F.col("category").alias("_category")).distinct().select("_category", F.explode(calendar).alias("_month"))
    same = F.col("_category").eqNullSafe(F.col("category")) & (F.col("_month") == F.col("order_month"))
    filled = every.join(monthly, same, "left").select(
        F.col("_category").alias("category"),
        F.col("_month").alias("order_month"),
        F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
        F.coalesce("total_net_sales", F.lit(0)).cast(MONEY_TOTAL).alias("total_net_sales"),
    )
    by_month = Window.partitionBy("category").orderBy("order_month")
    recent = by_month.rowsBetween(1 - MONTHS_AVERAGED, 0)
    sales = F.col("total_net_sales")

    def change_on(months: int) -> Column:
        earlier = F.lag(sales, months).over(by_month)
        return ratio(sales - earlier, earlier, 100.0)

    return filled.select(
        "category",
        "order_month",
        "total_orders",
        "total_net_sales",
        F.sum(sales).over(by_month).cast(MONEY_TOTAL).alias("running_net_sales"),
        ratio(F.sum(sales).over(recent), F.count(sales).over(recent)).alias("moving_avg_net_sales"),
        change_on(1).alias("change_month_pct"),
        change_on(12).alias("change_year_pct"),
    ).orderBy("category", "order_month")


def customer_retention(star: Star) -> DataFrame:
    """How many customers of each first-order month order again in later months, and for how
    much."""
    dated = star.fact_orders.where(F.col("order_date").isNotNull())
    active = dated.groupBy("customer_key", _month("order_date").alias("_month")).agg(F.sum("net_sales").alias("_sales"))
    active = active.withColumn("cohort_month", F.min("_month").over(Window.partitionBy("customer_key")))
    passed = F.months_between("_month", "cohort_month").cast("int")
    cohorts = active.groupBy("cohort_month", passed.alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("active_customers"), _total("_sales").alias("total_net_sales")
    )
    # Every customer is active in the first month of their cohort.
    everyone = F.first("active_customers").over(Window.partitionBy("cohort_month").orderBy("months_since_first"))
    return (
        cohorts.withColumn("cohort_customers", everyone)
        .select(
            "cohort_month",
            "months_since_first",
            "cohort_customers",
            "active_customers",
            ratio(F.col("active_customers"), F.col("cohort_customers"), 100.0).alias("retention_pct"),
            "total_net_sales",
        )
        .orderBy("cohort_month", "months_since_first")
    )


def products_bought_together(star: Star) -> DataFrame:
    """Pairs of products that share orders, and how much more often than chance (``lift``).

    The fact holds each product of an order once, so lines of one order are joined with each
    other; pairs are counted by surrogate key before their names are looked up."""
    lines = star.fact_orders.select("order_id", "product_key")
    other = lines.withColumnRenamed("product_key", "_other")
    pairs = (
        lines.join(other, "order_id")
        .where("product_key < _other")
        .groupBy("product_key", "_other")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    orders = lines.groupBy("product_key").agg(F.count(F.lit(1)).alias("orders"))
    products = star.dim_products.join(orders, "product_key").select(
        "product_key", F.struct("product_id", "product_name", "orders").alias("_a")
    )
    others = products.select(F.col("product_key").alias("_other"), F.col("_a").alias("_b"))
    named = pairs.join(products, "product_key").join(others, "_other")
    # Structs compare by their first field, the product id.
    named = named.select("orders_together", F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))
    all_orders = lines.agg(F.count_distinct("order_id")).scalar()
    by_chance = F.col("a.orders").cast("double") * F.col("b.orders")
    return named.select(
        F.col("a.product_id").alias("product_id_a"),
        F.col("b.product_id").alias("product_id_b"),
        F.col("a.product_name").alias("product_name_a"),
        F.col("b.product_name").alias("product_name_b"),
        "orders_together",
        F.col("a.orders").alias("orders_a"),
        F.col("b.orders").alias("orders_b"),
        (F.col("orders_together").cast("double") * all_orders / by_chance).alias("lift"),
    )
