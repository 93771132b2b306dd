"""The star-schema reports as plain SQL statements over the tables
``dim_customers``, ``dim_products`` and ``fact_orders`` (written for DuckDB).

The DataFrame reports are planned for scale (pre-aggregation, bounded windows); the
statements here say the same thing in the most direct way and serve as their test.
"""

from __future__ import annotations


def r2(x: str) -> str:
    """Round a double half away from zero to 2 places."""
    return f"(sign({x}) * floor(abs({x}) * 100 + 0.5) / 100)"


def ratio(num: str, den: str, scale: str = "") -> str:
    value = f"CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0)"
    return f"({value}{' * ' + scale if scale else ''})"


def tdiv(num: str, den: str) -> str:
    return f"(CAST({num} AS BIGINT) // NULLIF(CAST({den} AS BIGINT), 0))"


DAYS = "date_diff('day', f.order_date, f.shipping_date)"

CORE = f"""
  count(DISTINCT f.customer_key) AS total_customers_ordered,
  count(DISTINCT f.order_id) AS total_orders,
  CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
  sum(f.gross_sales) AS total_gross_sales,
  sum(f.net_sales) AS total_net_sales,
  sum(f.profit) AS total_profit,
  {r2(ratio('sum(f.gross_sales)', 'sum(f.quantity)'))} AS weighted_avg_price,
  {r2(ratio('sum(f.profit)', 'sum(f.gross_sales)', '100'))} AS profit_margin_pct,
  {r2(ratio('sum(f.gross_sales * f.discount)', 'sum(f.gross_sales)', '100'))} AS weighted_discount_pct,
  {tdiv(f'sum({DAYS})', f'count({DAYS})')} AS avg_days_to_ship"""
REACH = ",\n  count(DISTINCT f.product_key) AS total_products_ordered"
BASKET = f""",
  {tdiv('sum(f.quantity)', 'count(DISTINCT f.order_id)')} AS avg_quantity_per_order,
  {r2(ratio('sum(f.net_sales)', 'count(DISTINCT f.order_id)'))} AS avg_net_sales_per_order,
  {r2(ratio('sum(f.profit)', 'sum(f.quantity)'))} AS avg_profit_per_quantity"""

FROM = {
    "customers": "fact_orders f LEFT JOIN dim_customers d ON f.customer_key = d.customer_key",
    "products": "fact_orders f LEFT JOIN dim_products d ON f.product_key = d.product_key",
    None: "fact_orders f",
}


def breakdown(keys: list[tuple[str, str]], side: str | None, extra: str, order: str) -> str:
    select = ", ".join(f"{expr} AS {name}" for name, expr in keys)
    group = ", ".join(str(i + 1) for i in range(len(keys)))
    return f"SELECT {select},{CORE}{REACH if extra == 'reach' else BASKET if extra == 'basket' else ''}\nFROM {FROM[side]}\nGROUP BY {group}\nORDER BY {order}"


YEAR = "CAST(year(f.order_date) AS INTEGER)"
SALES_BY_COUNTRY_SQL = breakdown([("country", "d.country")], "customers", "reach", "total_gross_sales DESC, country")
SALES_BY_CITY_SQL = breakdown([("country", "d.country"), ("city", "d.city")], "customers", "reach", "country NULLS FIRST, total_gross_sales DESC, city")
SALES_BY_CATEGORY_SQL = breakdown([("category", "d.category")], "products", "basket", "total_profit DESC, category")
SALES_BY_SUBCATEGORY_SQL = breakdown(
    [("category", "d.category"), ("sub_category", "d.sub_category")], "products", "basket", "category NULLS FIRST, total_profit DESC, sub_category"
)
SALES_BY_PRODUCT_SQL = breakdown(
    [("category", "d.category"), ("sub_category", "d.sub_category"), ("product_name", "d.product_name")],
    "products",
    "basket",
    "category NULLS FIRST, sub_category NULLS FIRST, total_profit DESC, product_name",
)
SALES_BY_YEAR_SQL = breakdown([("order_date_year", YEAR)], None, "reach", "total_gross_sales DESC, order_date_year")
SALES_BY_MONTH_SQL = breakdown(
    [("order_date_year", YEAR), ("month_name", "monthname(f.order_date)")], None, "reach", "order_date_year DESC, total_gross_sales DESC, month_name"
)
SALES_BY_QUARTER_SQL = breakdown(
    [("order_date_year", YEAR), ("order_date_quarter", "CAST(quarter(f.order_date) AS INTEGER)")],
    None,
    "reach",
    "order_date_year DESC, order_date_quarter DESC",
)
SALES_BY_CATEGORY_YEAR_SQL = breakdown(
    [("category", "d.category"), ("order_date_year", YEAR)], "products", "", "category NULLS FIRST, total_profit DESC, order_date_year"
)
SALES_BY_SUBCATEGORY_YEAR_SQL = breakdown(
    [("category", "d.category"), ("sub_category", "d.sub_category"), ("order_date_year", YEAR)],
    "products",
    "",
    "category NULLS FIRST, sub_category NULLS FIRST, total_profit DESC, order_date_year",
)
SALES_BY_PRODUCT_YEAR_SQL = breakdown(
    [("category", "d.category"), ("sub_category", "d.sub_category"), ("product_name", "d.product_name"), ("order_date_year", YEAR)],
    "products",
    "",
    "category NULLS FIRST, sub_category NULLS FIRST, product_name NULLS FIRST, total_profit DESC, order_date_year",
)

KPI_REPORT_SQL = f"""
WITH f AS (SELECT * FROM fact_orders),
m AS (
  SELECT sum(gross_sales) g, sum(net_sales) n, sum(quantity) q, count(DISTINCT order_id) o, sum(profit) p,
         max(unit_price) max_price, min(unit_price) min_price, sum(gross_sales * discount) gd,
         max(discount) max_disc, min(discount) min_disc,
         sum(date_diff('day', order_date, shipping_date)) ship_days, count(date_diff('day', order_date, shipping_date)) day_lines,
         max(date_diff('day', order_date, shipping_date)) max_days, min(date_diff('day', order_date, shipping_date)) min_days,
         count(DISTINCT customer_key) cust_ordered, count(DISTINCT product_key) prod_ordered,
         (SELECT count(customer_key) FROM dim_customers) customers, (SELECT count(product_key) FROM dim_products) products
  FROM f)
SELECT * FROM (
  SELECT 'Total Gross Sales' AS measure_name, CAST(g AS DOUBLE) AS measure_value FROM m UNION ALL
  SELECT 'Total Net Sales', CAST(n AS DOUBLE) FROM m UNION ALL
  SELECT 'Total Quantity', CAST(q AS DOUBLE) FROM m UNION ALL
  SELECT 'Total Orders', CAST(o AS DOUBLE) FROM m UNION ALL
  SELECT 'Total Profit', CAST(p AS DOUBLE) FROM m UNION ALL
  SELECT 'Profit Ratio (%)', {r2(ratio('p', 'g', '100'))} FROM m UNION ALL
  SELECT 'Weighted Average Price', {r2(ratio('g', 'q'))} FROM m UNION ALL
  SELECT 'Highest Selling Price', CAST(max_price AS DOUBLE) FROM m UNION ALL
  SELECT 'Lowest Selling Price', CAST(min_price AS DOUBLE) FROM m UNION ALL
  SELECT 'Weighted Discount (%)', {r2(ratio('gd', 'g', '100'))} FROM m UNION ALL
  SELECT 'Highest Discount (%)', CAST(max_disc AS DOUBLE) FROM m UNION ALL
  SELECT 'Lowest Discount (%)', CAST(min_disc AS DOUBLE) FROM m UNION ALL
  SELECT 'Avg Days to Ship', CAST({tdiv('ship_days', 'day_lines')} AS DOUBLE) FROM m UNION ALL
  SELECT 'Highest Shipping Days', CAST(max_days AS DOUBLE) FROM m UNION ALL
  SELECT 'Lowest Shipping Days', CAST(min_days AS DOUBLE) FROM m UNION ALL
  SELECT 'Total Customers', CAST(customers AS DOUBLE) FROM m UNION ALL
  SELECT 'Total Customers Ordered', CAST(cust_ordered AS DOUBLE) FROM m UNION ALL
  SELECT 'Total Products', CAST(products AS DOUBLE) FROM m UNION ALL
  SELECT 'Total Products Ordered', CAST(prod_ordered AS DOUBLE) FROM m UNION ALL
  SELECT 'Products Not Ordered (%)', {r2(ratio('products - prod_ordered', 'products', '100'))} FROM m)
"""

GOLD_TABLE_PROFILE_SQL = """
SELECT 'dim_customers' AS table_name, count(*) AS row_count FROM dim_customers UNION ALL
SELECT 'dim_products', count(*) FROM dim_products UNION ALL
SELECT 'fact_orders', count(*) FROM fact_orders"""
DISTINCT_GEOGRAPHY_SQL = "SELECT DISTINCT country, city, postal_code FROM dim_customers"
DISTINCT_PRODUCT_HIERARCHY_SQL = """
SELECT DISTINCT category, sub_category, product_name FROM dim_products
ORDER BY category NULLS FIRST, sub_category NULLS FIRST, product_name NULLS FIRST"""
ORDER_DATE_RANGE_SQL = """
SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(year(max(order_date)) - year(min(order_date)) AS INTEGER) AS order_date_scope_yr
FROM fact_orders"""

MEASURE_SQL = {
    "total_orders": "count(DISTINCT f.order_id)",
    "total_quantity": "CAST(sum(f.quantity) AS BIGINT)",
    "total_customers_ordered": "count(DISTINCT f.customer_key)",
    "total_gross_sales": "sum(f.gross_sales)",
    "total_profit": "sum(f.profit)",
}
RANK_SQL = {
    "total_orders": "rank_orders",
    "total_quantity": "rank_quantity",
    "total_customers_ordered": "rank_customer_ordered",
    "total_gross_sales": "rank_sales",
    "total_profit": "rank_profit",
}


def dense_top(side: str, grain: list[str], measure: str, within: list[str], keep: str) -> str:
    cols = ", ".join(f"d.{g} AS {g}" for g in grain)
    part = f"PARTITION BY {', '.join(within)} " if within else ""
    rank = RANK_SQL[measure]
    return f"""
SELECT {', '.join(grain)}, {measure}, {rank} FROM (
  SELECT *, CAST(dense_rank() OVER ({part}ORDER BY {measure} DESC NULLS LAST) AS INTEGER) AS {rank} FROM (
    SELECT {cols}, {MEASURE_SQL[measure]} AS {measure} FROM {FROM[side]} GROUP BY ALL))
{keep}"""


def unique_top(side: str, grain: list[str], measure: str, tiebreak: str, output: list[str]) -> str:
    cols = ", ".join(f"d.{g} AS {g}" for g in grain)
    rank = RANK_SQL[measure]
    return f"""
SELECT {', '.join(output)}, {measure}, {rank} FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY {measure} DESC NULLS LAST, {tiebreak} ASC NULLS FIRST) AS INTEGER) AS {rank} FROM (
    SELECT {cols}, {MEASURE_SQL[measure]} AS {measure} FROM {FROM[side]} GROUP BY ALL))
WHERE {rank} <= 10"""


RANKING_SQL: dict[str, str] = {}
for _m, _suffix in (("total_orders", "orders"), ("total_quantity", "quantity"), ("total_customers_ordered", "customers"), ("total_gross_sales", "sales"), ("total_profit", "profit")):
    RANKING_SQL[f"rank_categories_by_{_suffix}"] = dense_top("products", ["category"], _m, [], "")
    RANKING_SQL[f"top_subcategories_by_{_suffix}"] = dense_top("products", ["category", "sub_category"], _m, ["category"], f"WHERE {RANK_SQL[_m]} <= 3")
    RANKING_SQL[f"best_product_by_{_suffix}"] = dense_top(
        "products", ["category", "sub_category", "product_name"], _m, ["category", "sub_category"], f"WHERE {RANK_SQL[_m]} = 1"
    )
    if _m != "total_customers_ordered":
        RANKING_SQL[f"top_countries_by_{_suffix}"] = dense_top("customers", ["country"], _m, [], f"WHERE {RANK_SQL[_m]} <= 3")
RANKING_SQL["top_customers_by_orders"] = dense_top("customers", ["customer_key", "first_name", "last_name"], "total_orders", [], "WHERE rank_orders <= 3").replace(
    "SELECT customer_key, first_name, last_name,", "SELECT first_name, last_name,", 1
)
RANKING_SQL["top_customers_by_quantity"] = dense_top(
    "customers", ["customer_key", "first_name", "last_name"], "total_quantity", [], "WHERE rank_quantity <= 5"
).replace("SELECT customer_key, first_name, last_name,", "SELECT first_name, last_name,", 1)
RANKING_SQL["top_products_by_profit"] = unique_top("products", ["product_name"], "total_profit", "product_name", ["product_name"])
RANKING_SQL["top_products_by_sales"] = unique_top("products", ["product_name"], "total_gross_sales", "product_name", ["product_name"])
RANKING_SQL["top_customers_by_profit"] = unique_top(
    "customers", ["customer_key", "first_name", "last_name"], "total_profit", "customer_key", ["first_name", "last_name"]
)
RANKING_SQL["top_customers_by_sales"] = unique_top(
    "customers", ["customer_key", "first_name", "last_name"], "total_gross_sales", "customer_key", ["first_name", "last_name"]
)

TOP_COUNTRIES_BY_CUSTOMERS_SQL = """
SELECT * FROM (
  SELECT country, count(*) AS total_customers,
         CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank_count_customers
  FROM dim_customers GROUP BY country)
WHERE rank_count_customers <= 3"""

RANK_COUNTRIES_BY_CONVERSION_SQL = f"""
SELECT country, pct AS percent_customers_ordered,
       CAST(dense_rank() OVER (ORDER BY pct DESC NULLS LAST) AS INTEGER) AS rank_percent_cust_ordered
FROM (SELECT d.country, {ratio('count(DISTINCT f.customer_key)', 'count(DISTINCT d.customer_key)', '100')} AS pct
      FROM dim_customers d LEFT JOIN fact_orders f ON f.customer_key = d.customer_key GROUP BY d.country)"""


def coverage(grain: list[str], within: list[str], keep: str) -> str:
    cols = ", ".join(f"d.{g}" for g in grain)
    part = f"PARTITION BY {', '.join(within)} " if within else ""
    pct = r2(ratio("count(DISTINCT f.product_key)", "count(DISTINCT d.product_key)", "100"))
    return f"""
SELECT * FROM (
  SELECT *, CAST(dense_rank() OVER ({part}ORDER BY percent_products_ordered DESC NULLS LAST) AS INTEGER) AS rank_percent_products_ordered
  FROM (SELECT {cols}, count(DISTINCT d.product_key) AS total_products, count(DISTINCT f.product_key) AS total_products_ordered,
               {pct} AS percent_products_ordered
        FROM dim_products d LEFT JOIN fact_orders f ON f.product_key = d.product_key GROUP BY ALL))
{keep}"""


RANK_CATEGORIES_BY_COVERAGE_SQL = coverage(["category"], [], "")
TOP_SUBCATEGORIES_BY_COVERAGE_SQL = coverage(["category", "sub_category"], ["category"], "WHERE rank_percent_products_ordered <= 3")


def _dense(measure: str, name: str) -> str:
    return f"CAST(dense_rank() OVER (ORDER BY {measure} DESC NULLS LAST) AS INTEGER) AS {name}"


COUNTRY_RANK_MATRIX_SQL = f"""
SELECT country, {_dense('tc', 'rank_count_customers')}, {_dense('pct', 'rank_percent_cust_ordered')},
       {_dense('o', 'rank_orders')}, {_dense('q', 'rank_quantity')}, {_dense('g', 'rank_sales')}, {_dense('p', 'rank_profit')}
FROM (SELECT d.country, count(DISTINCT d.customer_key) tc,
             {ratio('count(DISTINCT f.customer_key)', 'count(DISTINCT d.customer_key)', '100')} pct,
             count(DISTINCT f.order_id) o, coalesce(sum(f.quantity), 0) q, coalesce(sum(f.gross_sales), 0) g, coalesce(sum(f.profit), 0) p
      FROM dim_customers d LEFT JOIN fact_orders f ON f.customer_key = d.customer_key GROUP BY d.country)"""

CATEGORY_RANK_MATRIX_SQL = f"""
SELECT category, {_dense('o', 'rank_orders')}, {_dense('q', 'rank_quantity')}, {_dense('c', 'rank_customers_ordered')},
       {_dense('pct', 'rank_percent_products_ordered')}, {_dense('g', 'rank_sales')}, {_dense('p', 'rank_profit')}
FROM (SELECT d.category, count(DISTINCT f.order_id) o, sum(f.quantity) q, count(DISTINCT f.customer_key) c,
             {r2(ratio('count(DISTINCT f.product_key)', 'count(DISTINCT d.product_key)', '100'))} pct,
             sum(f.gross_sales) g, sum(f.profit) p
      FROM dim_products d LEFT JOIN fact_orders f ON f.product_key = d.product_key GROUP BY d.category)"""


def dense_gap(grain: list[str], within: list[str], keep: int) -> str:
    cols = ", ".join(f"d.{g} AS {g}" for g in grain)
    part = f"PARTITION BY {', '.join(within)} "
    return f"""
SELECT {', '.join(grain)}, total_gross_sales, total_profit, rank_sales, rank_profit, abs(rank_sales - rank_profit) AS rank_diff FROM (
  SELECT *, CAST(dense_rank() OVER ({part}ORDER BY total_gross_sales DESC NULLS LAST) AS INTEGER) AS rank_sales,
            CAST(dense_rank() OVER ({part}ORDER BY total_profit DESC NULLS LAST) AS INTEGER) AS rank_profit
  FROM (SELECT {cols}, sum(f.gross_sales) AS total_gross_sales, sum(f.profit) AS total_profit FROM {FROM['products']} GROUP BY ALL))
WHERE rank_sales <= {keep}"""


def unique_gap(side: str, grain: list[str], tiebreak: str, output: list[str]) -> str:
    cols = ", ".join(f"d.{g} AS {g}" for g in grain)
    order = f"{tiebreak} ASC NULLS FIRST"
    return f"""
SELECT {', '.join(output)}, total_gross_sales, total_profit, rank_sales, rank_profit, abs(rank_sales - rank_profit) AS rank_diff FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY total_gross_sales DESC NULLS LAST, {order}) AS INTEGER) AS rank_sales,
            CAST(row_number() OVER (ORDER BY total_profit DESC NULLS LAST, {order}) AS INTEGER) AS rank_profit
  FROM (SELECT {cols}, sum(f.gross_sales) AS total_gross_sales, sum(f.profit) AS total_profit FROM {FROM[side]} GROUP BY ALL))
WHERE rank_sales <= 10"""


SUBCATEGORY_RANK_GAP_SQL = dense_gap(["category", "sub_category"], ["category"], 3)
BEST_PRODUCT_RANK_GAP_SQL = dense_gap(["category", "sub_category", "product_name"], ["category", "sub_category"], 1)
TOP_PRODUCTS_RANK_GAP_SQL = unique_gap("products", ["product_name"], "product_name", ["product_name"])
TOP_CUSTOMERS_RANK_GAP_SQL = unique_gap("customers", ["customer_key", "first_name", "last_name"], "customer_key", ["first_name", "last_name"])

# Report name -> its plain-SQL statement.
REPORT_SQL: dict[str, str] = {
    "sales_by_country": SALES_BY_COUNTRY_SQL,
    "approx_sales_by_country": SALES_BY_COUNTRY_SQL,
    "sales_by_city": SALES_BY_CITY_SQL,
    "sales_by_category": SALES_BY_CATEGORY_SQL,
    "sales_by_subcategory": SALES_BY_SUBCATEGORY_SQL,
    "sales_by_product": SALES_BY_PRODUCT_SQL,
    "sales_by_year": SALES_BY_YEAR_SQL,
    "sales_by_month": SALES_BY_MONTH_SQL,
    "sales_by_quarter": SALES_BY_QUARTER_SQL,
    "sales_by_category_year": SALES_BY_CATEGORY_YEAR_SQL,
    "sales_by_subcategory_year": SALES_BY_SUBCATEGORY_YEAR_SQL,
    "sales_by_product_year": SALES_BY_PRODUCT_YEAR_SQL,
    "kpi_report": KPI_REPORT_SQL,
    "gold_table_profile": GOLD_TABLE_PROFILE_SQL,
    "distinct_geography": DISTINCT_GEOGRAPHY_SQL,
    "distinct_product_hierarchy": DISTINCT_PRODUCT_HIERARCHY_SQL,
    "order_date_range": ORDER_DATE_RANGE_SQL,
    "top_countries_by_customers": TOP_COUNTRIES_BY_CUSTOMERS_SQL,
    "rank_countries_by_conversion": RANK_COUNTRIES_BY_CONVERSION_SQL,
    "rank_categories_by_coverage": RANK_CATEGORIES_BY_COVERAGE_SQL,
    "top_subcategories_by_coverage": TOP_SUBCATEGORIES_BY_COVERAGE_SQL,
    "country_rank_matrix": COUNTRY_RANK_MATRIX_SQL,
    "category_rank_matrix": CATEGORY_RANK_MATRIX_SQL,
    "subcategory_rank_gap": SUBCATEGORY_RANK_GAP_SQL,
    "best_product_rank_gap": BEST_PRODUCT_RANK_GAP_SQL,
    "top_products_rank_gap": TOP_PRODUCTS_RANK_GAP_SQL,
    "top_customers_rank_gap": TOP_CUSTOMERS_RANK_GAP_SQL,
    **RANKING_SQL,
}
