"""Business reports over the gold star schema.

Every report is a function ``report(star) -> DataFrame``, declared on top of three
building blocks:

* :func:`summarize` - fact rows grouped by dimension attributes. When every measure
  is a sum (or a distinct count of the dimension key itself) the facts are first
  aggregated per dimension key, so the join sees one row per member instead of one
  per order line: hot customers or products cannot skew it. Other measures join
  fact rows to the dimension (fact side first, so adaptive execution can split a
  skewed key) and aggregate after the join. They carry the number of their group, not
  its texts (:func:`lines_by_group`), and each distinct count is taken on its own
  (:func:`~ledgerstar.functions.measures.measures_by_group`).
* :func:`sales_breakdown` - the magnitude reports (core measures plus reach or basket).
* ranking helpers - dense ranks (optionally per partition) and unique ranks with a
  tie-break, filtered to the top of the list; Spark pushes the rank filter below the
  shuffle (``WindowGroupLimit``), so only candidate rows reach the final window.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.functions.measures import (
    COUNTED,
    COUNTED_FOR_REACH,
    base_aggregates,
    basket_measures,
    core_measures,
    days_to_ship,
    measures_by_group,
)
from ledgerstar.functions.rounding import r2, ratio, truncated_div
from ledgerstar.operators.incremental import small_dimension
from ledgerstar.plans.star import Star

MONEY_TOTAL = "decimal(20,2)"
MONEY_TOTALS = ("total_gross_sales", "total_net_sales", "total_profit")

DIMENSIONS = {
    "customers": ("customer_key", lambda s: s.dim_customers),
    "products": ("product_key", lambda s: s.dim_products),
}


# --------------------------------------------------------------------------- measures
# A measure is (kind, column): "sum" of a fact column, or "distinct" count of one.
def _sum(col: str) -> tuple[str, str]:
    return ("sum", col)


def _distinct(col: str) -> tuple[str, str]:
    return ("distinct", col)


def _typed(name: str, col: Column) -> Column:
    if name in MONEY_TOTALS:
        return col.cast(MONEY_TOTAL).alias(name)
    if name == "total_quantity":
        return col.cast("long").alias(name)
    return col.alias(name)


def lines_by_group(star: Star, side: str, attrs: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Fact rows with the number ``_group`` of their member's ``attrs``, and the ``attrs`` of each number.

    Order lines are then joined, counted and moved with one number each, however long the texts are. A
    group's number is its smallest key; rows without a member, or with one without any of ``attrs``,
    have none."""
    key, dim_of = DIMENSIONS[side]
    dim = dim_of(star).select(key, *attrs)
    names = dim.dropna("all", subset=list(attrs)).groupBy(*attrs).agg(F.min(key).alias("_group"))
    members = _null_safe_join(dim, names, attrs).select(key, "_group")
    if side in star.rows:
        members = small_dimension(members, star.rows[side])
    return star.fact_orders.join(members, key, "left"), names


def summarize(
    star: Star,
    side: str | None,
    grain: Sequence[str | Column],
    measures: dict[str, tuple[str, str]],
) -> DataFrame:
    """Fact rows left-joined to the ``side`` dimension, grouped by ``grain``.

    ``grain`` names dimension attributes (or expressions over fact columns when
    ``side`` is None); ``measures`` map output names to (kind, fact column)."""
    fact = star.fact_orders
    grain_cols = [F.col(g) if isinstance(g, str) else g for g in grain]
    if side is None:
        aggs = [_typed(n, F.sum(c) if k == "sum" else F.count_distinct(c)) for n, (k, c) in measures.items()]
        return fact.groupBy(*grain_cols).agg(*aggs)
    key, dim_of = DIMENSIONS[side]
    attrs = [g for g in grain if isinstance(g, str) and g != key]
    dim = dim_of(star).select(key, *attrs)
    if key in grain:
        # Each member is a group: counted before the join, which would gather all lines of a large
        # customer in one task.
        aggs = [_typed(n, F.sum(c) if k == "sum" else F.count_distinct(c)) for n, (k, c) in measures.items()]
        return fact.groupBy(key).agg(*aggs).join(dim, key, "left").select(*grain_cols, *measures)
    per_member = all(k == "sum" or c == key for k, c in measures.values())
    if per_member:
        sums = {n: c for n, (k, c) in measures.items() if k == "sum"}
        members = fact.groupBy(key).agg(*[F.sum(c).alias(n) for n, c in sums.items()])
        joined = members.join(dim, key, "left")
        aggs = [
            _typed(n, F.sum(n) if k == "sum" else F.count_distinct(key)) for n, (k, c) in measures.items()
        ]
        return joined.groupBy(*grain_cols).agg(*aggs)
    lines, names = lines_by_group(star, side, attrs)
    sums = {n: F.sum(c) for n, (k, c) in measures.items() if k == "sum"}
    distinct = {n: F.col(c) for n, (k, c) in measures.items() if k == "distinct"}
    groups = measures_by_group(lines, ["_group"], sums, distinct, star.rows.get("orders", 0)).join(names, "_group", "left")
    return groups.select(*grain_cols, *[_typed(n, F.col(n)) for n in measures])


# ------------------------------------------------------------------ sales breakdowns
def sales_breakdown(
    star: Star,
    side: str | None,
    grain: Sequence[tuple[str, Column | str]],
    extra: str | None,
    order: Sequence[Column],
    approximate: bool = False,
) -> DataFrame:
    """Core sales measures per ``grain`` (output name, expression), plus ``reach``
    (distinct products) or ``basket`` (per-order, per-unit) measures, sorted."""
    texts = [e for _, e in grain if isinstance(e, str)]
    computed = {n: e for n, e in grain if not isinstance(e, str)}
    lines, names = (star.fact_orders, None) if side is None else lines_by_group(star, side, sorted(set(texts)))
    sums = base_aggregates()
    counted = {n: F.col(c) for n, c in (COUNTED | (COUNTED_FOR_REACH if extra == "reach" else {})).items()}
    if approximate:
        # HLL sketches (2^14 buckets, about 0.8% relative standard error) merge in
        # constant space per group instead of shuffling every distinct value.
        sums |= {n: F.hll_sketch_estimate(F.hll_sketch_agg(c, 14)) for n, c in counted.items()}
        counted = {}
    groups = [*(["_group"] if names is not None else []), *computed]
    grouped = measures_by_group(lines.withColumns(computed), groups, sums, counted, star.rows.get("orders", 0))
    if names is not None:
        grouped = grouped.join(names, "_group", "left")
    grouped = grouped.select(*[(F.col(e) if isinstance(e, str) else F.col(n)).alias(n) for n, e in grain], *sums, *counted)
    finish = core_measures()
    if extra == "reach":
        finish["total_products_ordered"] = F.col("total_products_ordered")
    elif extra == "basket":
        finish.update(basket_measures())
    cols = [F.col(n) for n, _ in grain] + [_typed(n, c) for n, c in finish.items()]
    cols = [c.cast("long").alias(n) if n in ("total_customers_ordered", "total_orders", "total_products_ordered") else c for n, c in zip([n for n, _ in grain] + list(finish), cols)]
    return grouped.select(*cols).orderBy(*order)


def _year() -> Column:
    return F.year("order_date")


def _month_name() -> Column:
    return F.date_format("order_date", "MMMM")


def _gross_desc() -> Column:
    return F.col("total_gross_sales").desc_nulls_last()


def _profit_desc() -> Column:
    return F.col("total_profit").desc_nulls_last()


def sales_by_country(star: Star) -> DataFrame:
    """Core and reach measures per customer country, by gross sales."""
    return sales_breakdown(star, "customers", [("country", "country")], "reach", [_gross_desc(), F.col("country")])


def approx_sales_by_country(star: Star) -> DataFrame:
    """``sales_by_country`` with sketch-based distinct counts (within a few percent),
    for very large fact tables where exact distinct counts dominate the cost."""
    return sales_breakdown(star, "customers", [("country", "country")], "reach", [_gross_desc(), F.col("country")], approximate=True)


def sales_by_city(star: Star) -> DataFrame:
    """Core and reach measures per customer country and city."""
    return sales_breakdown(
        star, "customers", [("country", "country"), ("city", "city")], "reach", [F.col("country"), _gross_desc(), F.col("city")]
    )


def sales_by_category(star: Star) -> DataFrame:
    """Core and basket measures per product category, by profit."""
    return sales_breakdown(star, "products", [("category", "category")], "basket", [_profit_desc(), F.col("category")])


def sales_by_subcategory(star: Star) -> DataFrame:
    """Core and basket measures per category and sub-category."""
    return sales_breakdown(
        star,
        "products",
        [("category", "category"), ("sub_category", "sub_category")],
        "basket",
        [F.col("category"), _profit_desc(), F.col("sub_category")],
    )


def sales_by_product(star: Star) -> DataFrame:
    """Core and basket measures per product name within its sub-category."""
    grain = [("category", "category"), ("sub_category", "sub_category"), ("product_name", "product_name")]
    return sales_breakdown(
        star, "products", grain, "basket", [F.col("category"), F.col("sub_category"), _profit_desc(), F.col("product_name")]
    )


def sales_by_year(star: Star) -> DataFrame:
    """Core and reach measures per order year, by gross sales."""
    return sales_breakdown(star, None, [("order_date_year", _year())], "reach", [_gross_desc(), F.col("order_date_year")])


def sales_by_month(star: Star) -> DataFrame:
    """Core and reach measures per order year and month name, newest year first."""
    return sales_breakdown(
        star,
        None,
        [("order_date_year", _year()), ("month_name", _month_name())],
        "reach",
        [F.col("order_date_year").desc(), _gross_desc(), F.col("month_name")],
    )


def sales_by_quarter(star: Star) -> DataFrame:
    """Core and reach measures per order year and calendar quarter, newest first."""
    return sales_breakdown(
        star,
        None,
        [("order_date_year", _year()), ("order_date_quarter", F.quarter("order_date"))],
        "reach",
        [F.col("order_date_year").desc(), F.col("order_date_quarter").desc()],
    )


def sales_by_country_quarter(star: Star) -> DataFrame:
    """Core and reach measures per customer country, order year and calendar quarter."""
    grain = [("country", "country"), ("order_date_year", _year()), ("order_date_quarter", F.quarter("order_date"))]
    return sales_breakdown(star, "customers", grain, "reach", [F.col(name) for name, _ in grain])


def sales_by_category_year(star: Star) -> DataFrame:
    """Core measures per product category and order year."""
    return sales_breakdown(
        star, "products", [("category", "category"), ("order_date_year", _year())], None, [F.col("category"), _profit_desc(), F.col("order_date_year")]
    )


def sales_by_subcategory_year(star: Star) -> DataFrame:
    """Core measures per category, sub-category and order year."""
    grain = [("category", "category"), ("sub_category", "sub_category"), ("order_date_year", _year())]
    return sales_breakdown(
        star, "products", grain, None, [F.col("category"), F.col("sub_category"), _profit_desc(), F.col("order_date_year")]
    )


def sales_by_product_year(star: Star) -> DataFrame:
    """Core measures per product name and order year."""
    grain = [("category", "category"), ("sub_category", "sub_category"), ("product_name", "product_name"), ("order_date_year", _year())]
    order = [F.col("category"), F.col("sub_category"), F.col("product_name"), _profit_desc(), F.col("order_date_year")]
    return sales_breakdown(star, "products", grain, None, order)


# ------------------------------------------------------------------------- KPIs
KPI_LABELS = [
    ("total_gross_sales", "Total Gross Sales"),
    ("total_net_sales", "Total Net Sales"),
    ("total_quantity", "Total Quantity"),
    ("total_orders", "Total Orders"),
    ("total_profit", "Total Profit"),
    ("profit_ratio", "Profit Ratio (%)"),
    ("weighted_avg_price", "Weighted Average Price"),
    ("highest_selling_price", "Highest Selling Price"),
    ("lowest_selling_price", "Lowest Selling Price"),
    ("percent_weighted_discount", "Weighted Discount (%)"),
    ("highest_discount", "Highest Discount (%)"),
    ("lowest_discount", "Lowest Discount (%)"),
    ("avg_days_to_ship", "Avg Days to Ship"),
    ("highest_days_to_ship", "Highest Shipping Days"),
    ("lowest_days_to_ship", "Lowest Shipping Days"),
    ("total_customers", "Total Customers"),
    ("total_customers_ordered", "Total Customers Ordered"),
    ("total_products", "Total Products"),
    ("total_products_ordered", "Total Products Ordered"),
    ("percent_product_not_ordered", "Products Not Ordered (%)"),
]


def kpi_values(star: Star) -> DataFrame:
    """The twenty headline measures as one wide row, joined from single rows. Each distinct count
    reads its own column of the facts: in one aggregate with the rest, every order line would be
    held once per count, with the buffers of all measures."""
    f = star.fact_orders.agg(
        F.sum("gross_sales").alias("g"),
        F.sum("net_sales").alias("n"),
        F.sum("quantity").alias("q"),
        F.sum("profit").alias("p"),
        F.max("unit_price").alias("max_price"),
        F.min("unit_price").alias("min_price"),
        F.sum(F.col("gross_sales") * F.col("discount")).alias("gd"),
        F.max("discount").alias("max_disc"),
        F.min("discount").alias("min_disc"),
        F.sum(days_to_ship()).alias("days"),
        F.count(days_to_ship()).alias("day_lines"),
        F.max(days_to_ship()).alias("max_days"),
        F.min(days_to_ship()).alias("min_days"),
    )
    ordered = {"o": "order_id", "cust_ordered": "customer_key", "prod_ordered": "product_key"}
    distinct = [star.fact_orders.agg(F.count_distinct(c).alias(n)) for n, c in ordered.items()]
    c = star.dim_customers.agg(F.count("customer_key").alias("customers"))
    p = star.dim_products.agg(F.count("product_key").alias("products"))
    row = reduce(lambda a, b: a.join(b, how="inner", on=F.lit(True)), [f, *distinct, c, p])
    return row.select(
        F.col("g").alias("total_gross_sales"),
        F.col("n").alias("total_net_sales"),
        F.col("q").alias("total_quantity"),
        F.col("o").alias("total_orders"),
        F.col("p").alias("total_profit"),
        r2(ratio(F.col("p"), F.col("g"), 100.0)).alias("profit_ratio"),
        r2(ratio(F.col("g"), F.col("q"))).alias("weighted_avg_price"),
        F.col("max_price").alias("highest_selling_price"),
        F.col("min_price").alias("lowest_selling_price"),
        r2(ratio(F.col("gd"), F.col("g"), 100.0)).alias("percent_weighted_discount"),
        F.col("max_disc").alias("highest_discount"),
        F.col("min_disc").alias("lowest_discount"),
        truncated_div(F.col("days"), F.col("day_lines")).alias("avg_days_to_ship"),
        F.col("max_days").alias("highest_days_to_ship"),
        F.col("min_days").alias("lowest_days_to_ship"),
        F.col("customers").alias("total_customers"),
        F.col("cust_ordered").alias("total_customers_ordered"),
        F.col("products").alias("total_products"),
        F.col("prod_ordered").alias("total_products_ordered"),
        r2(ratio(F.col("products") - F.col("prod_ordered"), F.col("products"), 100.0)).alias("percent_product_not_ordered"),
    )


def kpi_report(star: Star) -> DataFrame:
    """The twenty measures as (measure_name, measure_value) rows."""
    wide = kpi_values(star)
    wide = wide.select(*[F.col(n).cast("double").alias(label) for n, label in KPI_LABELS])
    return wide.unpivot([], [label for _, label in KPI_LABELS], "measure_name", "measure_value")


# ------------------------------------------------------------------ exploration
def gold_table_profile(star: Star) -> DataFrame:
    """Each gold table with its row count."""
    tables = [("dim_customers", star.dim_customers), ("dim_products", star.dim_products), ("fact_orders", star.fact_orders)]
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables]
    return reduce(DataFrame.unionByName, parts)


def gold_column_profile(star: Star) -> DataFrame:
    """Every gold column with its 1-based position and NULL count; one aggregate per
    table, unpivoted."""
    parts = []
    for name, df in (("dim_customers", star.dim_customers), ("dim_products", star.dim_products), ("fact_orders", star.fact_orders)):
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        entries = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("ordinal_position"), F.col(c).cast("long").alias("null_count"))
                for i, c in enumerate(df.columns)
            ]
        )
        parts.append(counts.select(F.lit(name).alias("table_name"), F.explode(entries).alias("e")).select("table_name", "e.*"))
    return reduce(DataFrame.unionByName, parts).orderBy("table_name", "ordinal_position")


def distinct_geography(star: Star) -> DataFrame:
    """Distinct (country, city, postal code) of the customers; NULL is a value of its own."""
    return star.dim_customers.select("country", "city", "postal_code").distinct()


def distinct_product_hierarchy(star: Star) -> DataFrame:
    """Distinct (category, sub-category, product name), sorted; namesakes give one row."""
    return star.dim_products.select("category", "sub_category", "product_name").distinct().orderBy(
        "category", "sub_category", "product_name"
    )


def order_date_range(star: Star) -> DataFrame:
    """First and last order date and the number of calendar years between them."""
    return star.fact_orders.agg(F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date")).select(
        "first_order_date", "last_order_date", (F.year("last_order_date") - F.year("first_order_date")).alias("order_date_scope_yr")
    )


# ---------------------------------------------------------------------- rankings
MEASURES = {
    "total_orders": _distinct("order_id"),
    "total_quantity": _sum("quantity"),
    "total_customers_ordered": _distinct("customer_key"),
    "total_gross_sales": _sum("gross_sales"),
    "total_profit": _sum("profit"),
}
RANK_NAMES = {
    "total_orders": "rank_orders",
    "total_quantity": "rank_quantity",
    "total_customers_ordered": "rank_customer_ordered",
    "total_gross_sales": "rank_sales",
    "total_profit": "rank_profit",
}


def dense_ranked(df: DataFrame, measure: str, rank_col: str, within: Sequence[str] = ()) -> DataFrame:
    """Dense rank, highest first; NULL measures rank after every value."""
    w = Window.partitionBy(*within).orderBy(F.col(measure).desc_nulls_last())
    return df.withColumn(rank_col, F.dense_rank().over(w))


def unique_ranked(df: DataFrame, measure: str, rank_col: str, tiebreak: Sequence[str]) -> DataFrame:
    """Position in (measure desc, NULL last; tie-break columns asc)."""
    w = Window.orderBy(F.col(measure).desc_nulls_last(), *[F.col(c).asc() for c in tiebreak])
    return df.withColumn(rank_col, F.row_number().over(w))


def _ranking(star: Star, side: str, grain: list[str], measure: str, within: Sequence[str] = (), top: int | None = None, exact_top: int | None = None) -> DataFrame:
    groups = summarize(star, side, grain, {measure: MEASURES[measure]})
    rank_col = RANK_NAMES[measure]
    ranked = dense_ranked(groups, measure, rank_col, within)
    if top is not None:
        ranked = ranked.where(F.col(rank_col) <= top)
    if exact_top is not None:
        ranked = ranked.where(F.col(rank_col) == exact_top)
    return ranked.select(*grain, measure, rank_col)


def _category_rank(measure: str):
    def report(star: Star) -> DataFrame:
        return _ranking(star, "products", ["category"], measure)

    report.__doc__ = f"Every product category ranked by {measure} (dense, highest first)."
    return report


rank_categories_by_orders = _category_rank("total_orders")
rank_categories_by_quantity = _category_rank("total_quantity")
rank_categories_by_customers = _category_rank("total_customers_ordered")
rank_categories_by_sales = _category_rank("total_gross_sales")
rank_categories_by_profit = _category_rank("total_profit")


def _country_top(measure: str):
    def report(star: Star) -> DataFrame:
        return _ranking(star, "customers", ["country"], measure, top=3)

    report.__doc__ = f"Customer countries ranked 3 or better by {measure}; ties may add rows."
    return report


top_countries_by_orders = _country_top("total_orders")
top_countries_by_quantity = _country_top("total_quantity")
top_countries_by_sales = _country_top("total_gross_sales")
top_countries_by_profit = _country_top("total_profit")


def _subcategory_top(measure: str):
    def report(star: Star) -> DataFrame:
        return _ranking(star, "products", ["category", "sub_category"], measure, within=["category"], top=3)

    report.__doc__ = f"Top three sub-categories within each category by {measure}; ties may add rows."
    return report


top_subcategories_by_orders = _subcategory_top("total_orders")
top_subcategories_by_quantity = _subcategory_top("total_quantity")
top_subcategories_by_customers = _subcategory_top("total_customers_ordered")
top_subcategories_by_sales = _subcategory_top("total_gross_sales")
top_subcategories_by_profit = _subcategory_top("total_profit")


def _best_product(measure: str):
    def report(star: Star) -> DataFrame:
        return _ranking(
            star, "products", ["category", "sub_category", "product_name"], measure, within=["category", "sub_category"], exact_top=1
        )

    report.__doc__ = f"Best product name by {measure} in each sub-category; ties keep all."
    return report


best_product_by_orders = _best_product("total_orders")
best_product_by_quantity = _best_product("total_quantity")
best_product_by_customers = _best_product("total_customers_ordered")
best_product_by_sales = _best_product("total_gross_sales")
best_product_by_profit = _best_product("total_profit")


def top_countries_by_customers(star: Star) -> DataFrame:
    """Countries ranked 3 or better by their number of customers in the dimension."""
    counts = star.dim_customers.groupBy("country").agg(F.count(F.lit(1)).cast("long").alias("total_customers"))
    ranked = dense_ranked(counts, "total_customers", "rank_count_customers")
    return ranked.where(F.col("rank_count_customers") <= 3)


def _members_with_orders(dim: DataFrame, fact: DataFrame, key: str, attr: str) -> DataFrame:
    """Per ``attr``: members in the dimension and members with at least one fact.
    Facts are reduced to their distinct keys first, so the join sees one row per member."""
    ordered = fact.select(key).distinct().select(key, F.lit(1).alias("_ordered"))
    return dim.select(key, attr).join(ordered, key, "left").groupBy(attr).agg(
        F.count(F.lit(1)).cast("long").alias("_members"), F.count("_ordered").cast("long").alias("_with_orders")
    )


def rank_countries_by_conversion(star: Star) -> DataFrame:
    """Every country ranked by the unrounded share of its customers who ordered."""
    m = _members_with_orders(star.dim_customers, star.fact_orders, "customer_key", "country")
    pct = m.select("country", ratio(F.col("_with_orders"), F.col("_members"), 100.0).alias("percent_customers_ordered"))
    return dense_ranked(pct, "percent_customers_ordered", "rank_percent_cust_ordered")


def _coverage(star: Star, grain: list[str]) -> DataFrame:
    ordered = star.fact_orders.select("product_key").distinct().select("product_key", F.lit(1).alias("_ordered"))
    return (
        star.dim_products.select("product_key", *grain)
        .join(ordered, "product_key", "left")
        .groupBy(*grain)
        .agg(F.count(F.lit(1)).cast("long").alias("total_products"), F.count("_ordered").cast("long").alias("total_products_ordered"))
        .withColumn("percent_products_ordered", r2(ratio(F.col("total_products_ordered"), F.col("total_products"), 100.0)))
    )


def rank_categories_by_coverage(star: Star) -> DataFrame:
    """Every category ranked by the rounded share of its products that sold at all."""
    cov = _coverage(star, ["category"])
    return dense_ranked(cov, "percent_products_ordered", "rank_percent_products_ordered").select(
        "category", "total_products", "total_products_ordered", "percent_products_ordered", "rank_percent_products_ordered"
    )


def top_subcategories_by_coverage(star: Star) -> DataFrame:
    """Top three sub-categories per category by the rounded share of products sold."""
    cov = _coverage(star, ["category", "sub_category"])
    ranked = dense_ranked(cov, "percent_products_ordered", "rank_percent_products_ordered", ["category"])
    return ranked.where(F.col("rank_percent_products_ordered") <= 3).select(
        "category", "sub_category", "total_products", "total_products_ordered", "percent_products_ordered", "rank_percent_products_ordered"
    )


def _null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join where NULL keys match each other (NULL is a group of its own)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in on], *[c for c in right.columns if c not in on])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in on])
    return left.join(r, cond, "left").drop(*[f"_r_{c}" for c in on])


def country_rank_matrix(star: Star) -> DataFrame:
    """Six dense ranks of every customer country, customers without orders included;
    missing sums count as 0."""
    members = _members_with_orders(star.dim_customers, star.fact_orders, "customer_key", "country")
    sales = summarize(
        star,
        "customers",
        ["country"],
        {"total_orders": _distinct("order_id"), "total_quantity": _sum("quantity"), "total_gross_sales": _sum("gross_sales"), "total_profit": _sum("profit")},
    )
    m = _null_safe_join(members, sales, ["country"]).select(
        "country",
        F.col("_members").alias("total_customers"),
        ratio(F.col("_with_orders"), F.col("_members"), 100.0).alias("percent_customers_ordered"),
        F.coalesce(F.col("total_orders"), F.lit(0)).alias("total_orders"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("total_quantity", "total_gross_sales", "total_profit")],
    )
    ranks = [
        ("total_customers", "rank_count_customers"),
        ("percent_customers_ordered", "rank_percent_cust_ordered"),
        ("total_orders", "rank_orders"),
        ("total_quantity", "rank_quantity"),
        ("total_gross_sales", "rank_sales"),
        ("total_profit", "rank_profit"),
    ]
    for measure, rank_col in ranks:
        m = dense_ranked(m, measure, rank_col)
    return m.select("country", *[r for _, r in ranks])


def category_rank_matrix(star: Star) -> DataFrame:
    """Six dense ranks of every product category, products without orders included;
    a sum over no facts stays NULL and ranks last."""
    cov = _coverage(star, ["category"])
    sales = summarize(
        star,
        "products",
        ["category"],
        {
            "total_orders": _distinct("order_id"),
            "total_quantity": _sum("quantity"),
            "total_customers_ordered": _distinct("customer_key"),
            "total_gross_sales": _sum("gross_sales"),
            "total_profit": _sum("profit"),
        },
    )
    m = _null_safe_join(cov, sales, ["category"]).select(
        "category",
        F.coalesce(F.col("total_orders"), F.lit(0)).alias("total_orders"),
        "total_quantity",
        F.coalesce(F.col("total_customers_ordered"), F.lit(0)).alias("total_customers_ordered"),
        "percent_products_ordered",
        "total_gross_sales",
        "total_profit",
    )
    ranks = [
        ("total_orders", "rank_orders"),
        ("total_quantity", "rank_quantity"),
        ("total_customers_ordered", "rank_customers_ordered"),
        ("percent_products_ordered", "rank_percent_products_ordered"),
        ("total_gross_sales", "rank_sales"),
        ("total_profit", "rank_profit"),
    ]
    for measure, rank_col in ranks:
        m = dense_ranked(m, measure, rank_col)
    return m.select("category", *[r for _, r in ranks])


def _rank_gap_dense(star: Star, grain: list[str], within: list[str], keep: int) -> DataFrame:
    """Rows ranked ``keep`` or better by sales within their group, with their dense
    profit rank over the whole group.

    The sales rank is a filtered window (Spark limits each partition before the final
    window). The profit rank of a kept row is 1 + the number of distinct profits in
    its group above its own (a NULL profit comes after every value): the kept rows are
    matched against the distinct (group, profit) values."""
    groups = summarize(star, "products", grain, {"total_gross_sales": _sum("gross_sales"), "total_profit": _sum("profit")})
    top = dense_ranked(groups, "total_gross_sales", "rank_sales", within).where(F.col("rank_sales") <= keep)
    levels = top.select(*within, F.col("total_profit").alias("_level")).distinct()
    values = groups.where(F.col("total_profit").isNotNull()).select(*[F.col(c).alias(f"_v_{c}") for c in within], "total_profit").distinct()
    same_group = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_v_{c}")) for c in within])
    above = F.col("_level").isNull() | (F.col("total_profit") > F.col("_level"))
    ahead = (
        values.join(levels, same_group & above, "inner")
        .groupBy(*within, "_level")
        .agg(F.count(F.lit(1)).alias("_ahead"))
    )
    match = reduce(
        lambda a, b: a & b,
        [F.col(c).eqNullSafe(F.col(f"_a_{c}")) for c in within] + [F.col("total_profit").eqNullSafe(F.col("_a_level"))],
    )
    counted = ahead.select(*[F.col(c).alias(f"_a_{c}") for c in within], F.col("_level").alias("_a_level"), "_ahead")
    ranked = top.join(counted, match, "left").withColumn(
        "rank_profit", (F.coalesce(F.col("_ahead"), F.lit(0)) + 1).cast("int")
    )
    return ranked.select(
        *grain, "total_gross_sales", "total_profit", "rank_sales", "rank_profit", F.abs(F.col("rank_sales") - F.col("rank_profit")).alias("rank_diff")
    )


def subcategory_rank_gap(star: Star) -> DataFrame:
    """Top three sub-categories by sales per category, with how far their profit rank differs."""
    return _rank_gap_dense(star, ["category", "sub_category"], ["category"], 3)


def best_product_rank_gap(star: Star) -> DataFrame:
    """Each sub-category's top product name by sales, with how far its profit rank differs."""
    return _rank_gap_dense(star, ["category", "sub_category", "product_name"], ["category", "sub_category"], 1)


# Unique-rank (top-N) reports of product names and customers.
def _product_groups(star: Star, measures: dict[str, tuple[str, str]]) -> DataFrame:
    return summarize(star, "products", ["product_name"], measures)


def _customer_groups(star: Star, measures: dict[str, tuple[str, str]]) -> DataFrame:
    return summarize(star, "customers", ["customer_key", "first_name", "last_name"], measures)


def _top_unique(groups: DataFrame, measure: str, rank_col: str, tiebreak: list[str], top: int, output: list[str]) -> DataFrame:
    ranked = unique_ranked(groups, measure, rank_col, tiebreak)
    return ranked.where(F.col(rank_col) <= top).select(*output, measure, rank_col)


def top_products_by_profit(star: Star) -> DataFrame:
    """The ten most profitable product names (unique ranks, ties by name)."""
    g = _product_groups(star, {"total_profit": _sum("profit")})
    return _top_unique(g, "total_profit", "rank_profit", ["product_name"], 10, ["product_name"])


def top_products_by_sales(star: Star) -> DataFrame:
    """The ten product names with the highest gross sales (unique ranks)."""
    g = _product_groups(star, {"total_gross_sales": _sum("gross_sales")})
    return _top_unique(g, "total_gross_sales", "rank_sales", ["product_name"], 10, ["product_name"])


def top_customers_by_profit(star: Star) -> DataFrame:
    """The ten most profitable customers (unique ranks, ties by customer key)."""
    g = _customer_groups(star, {"total_profit": _sum("profit")})
    return _top_unique(g, "total_profit", "rank_profit", ["customer_key"], 10, ["first_name", "last_name"])


def top_customers_by_sales(star: Star) -> DataFrame:
    """The ten customers with the highest gross sales (unique ranks)."""
    g = _customer_groups(star, {"total_gross_sales": _sum("gross_sales")})
    return _top_unique(g, "total_gross_sales", "rank_sales", ["customer_key"], 10, ["first_name", "last_name"])


def _top_customers_dense(measure: str, top: int):
    def report(star: Star) -> DataFrame:
        g = _customer_groups(star, {measure: MEASURES[measure]})
        rank_col = RANK_NAMES[measure]
        return dense_ranked(g, measure, rank_col).where(F.col(rank_col) <= top).select("first_name", "last_name", measure, rank_col)

    report.__doc__ = f"Customers ranked {top} or better by {measure} (dense); ties may add rows."
    return report


top_customers_by_orders = _top_customers_dense("total_orders", 3)
top_customers_by_quantity = _top_customers_dense("total_quantity", 5)


def _top_rank_gap(groups: DataFrame, tiebreak: str, output: list[str], top: int) -> DataFrame:
    """Top ``top`` groups by sales with their profit position among all groups.

    The sales ranking is a filtered row number (a per-partition top-k before the final
    single-partition window). The profit position of those few rows is the number of groups
    before them (profit descending, NULL last; tie-break ascending, NULL first), counted
    where the groups lie, so no window ever holds every group."""
    best = unique_ranked(groups, "total_gross_sales", "rank_sales", [tiebreak]).where(F.col("rank_sales") <= top)
    few = F.broadcast(best.select("rank_sales", F.col("total_profit").alias("_profit"), F.col(tiebreak).alias("_tie")))
    profit, tie = F.col("total_profit"), F.col(tiebreak)
    higher = (profit > F.col("_profit")) | (profit.isNotNull() & F.col("_profit").isNull())
    earlier = (tie < F.col("_tie")) | (tie.isNull() & F.col("_tie").isNotNull())
    before = groups.select("total_profit", tiebreak).join(few, higher | (profit.eqNullSafe(F.col("_profit")) & earlier))
    before = before.groupBy("rank_sales").agg(F.count(F.lit(1)).alias("_before"))
    rank_profit = (F.coalesce("_before", F.lit(0)) + 1).cast("int")
    return (
        best.join(before, "rank_sales", "left")
        .select(*output, "total_gross_sales", "total_profit", "rank_sales", rank_profit.alias("rank_profit"))
        .withColumn("rank_diff", F.abs(F.col("rank_sales") - F.col("rank_profit")))
        .orderBy("rank_sales")
    )


def top_products_rank_gap(star: Star) -> DataFrame:
    """The ten product names with the highest sales and how far their profit rank differs."""
    g = _product_groups(star, {"total_gross_sales": _sum("gross_sales"), "total_profit": _sum("profit")})
    return _top_rank_gap(g, "product_name", ["product_name"], 10)


def top_customers_rank_gap(star: Star) -> DataFrame:
    """The ten customers with the highest sales and how far their profit rank differs."""
    g = _customer_groups(star, {"total_gross_sales": _sum("gross_sales"), "total_profit": _sum("profit")})
    out = _top_rank_gap(g, "customer_key", ["customer_key", "first_name", "last_name"], 10)
    return out.drop("customer_key")
