"""The analyses and correction reports as plain SQL (written for DuckDB), as their test.

They read ``dim_customers``, ``dim_products`` and ``fact_orders``; the corrections also read
``returns_raw`` and ``sent``, the typed and repaired order lines of every delivery.
"""

CUSTOMER_PERFORMANCE_SQL = """
WITH t AS (
  SELECT d.customer_id, d.first_name, d.last_name, d.country,
    count(DISTINCT f.order_id) AS total_orders, count(DISTINCT f.product_key) AS total_products_ordered,
    coalesce(sum(f.quantity), 0) AS total_quantity, coalesce(sum(f.gross_sales), 0) AS total_gross_sales,
    coalesce(sum(f.net_sales), 0) AS total_net_sales, coalesce(sum(f.profit), 0) AS total_profit,
    count(DISTINCT date_trunc('month', f.order_date)) AS active_months,
    min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date
  FROM dim_customers d LEFT JOIN fact_orders f USING (customer_key)
  GROUP BY d.customer_key, 1, 2, 3, 4)
SELECT *, (SELECT max(order_date) FROM fact_orders) - last_order_date AS days_since_last_order,
  total_net_sales::DOUBLE / nullif(total_orders, 0) AS avg_net_sales_per_order,
  (SELECT sum(o.total_net_sales) FROM t o WHERE o.total_net_sales >= t.total_net_sales)::DOUBLE
    / nullif((SELECT sum(total_net_sales) FROM t)::DOUBLE, 0) * 100 AS cumulative_sales_pct
FROM t"""

SALES_TREND_SQL = """
WITH f AS (
  SELECT d.category, date_trunc('month', f.order_date)::DATE AS m, f.order_id, f.net_sales
  FROM fact_orders f LEFT JOIN dim_products d USING (product_key)),
months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m FROM f),
t AS (
  SELECT c.category, months.m, count(DISTINCT f.order_id) AS n, coalesce(sum(f.net_sales), 0) AS s
  FROM (SELECT DISTINCT category FROM f) c CROSS JOIN months
  LEFT JOIN f ON f.category IS NOT DISTINCT FROM c.category AND f.m = months.m
  GROUP BY 1, 2)
SELECT a.category, a.m AS order_month, a.n AS total_orders, a.s AS total_net_sales,
  (SELECT sum(b.s) FROM t b WHERE b.category IS NOT DISTINCT FROM a.category AND b.m <= a.m) AS running_net_sales,
  (SELECT sum(b.s)::DOUBLE / count(*) FROM t b WHERE b.category IS NOT DISTINCT FROM a.category
    AND b.m BETWEEN a.m - INTERVAL 2 MONTH AND a.m) AS moving_avg_net_sales,
  (a.s - p.s)::DOUBLE / nullif(p.s, 0)::DOUBLE * 100 AS change_month_pct,
  (a.s - y.s)::DOUBLE / nullif(y.s, 0)::DOUBLE * 100 AS change_year_pct
FROM t a
LEFT JOIN t p ON p.category IS NOT DISTINCT FROM a.category AND p.m = a.m - INTERVAL 1 MONTH
LEFT JOIN t y ON y.category IS NOT DISTINCT FROM a.category AND y.m = a.m - INTERVAL 1 YEAR"""

CUSTOMER_RETENTION_SQL = """
WITH f AS (SELECT customer_key, date_trunc('month', order_date)::DATE AS m, net_sales FROM fact_orders WHERE order_date IS NOT NULL),
c AS (SELECT customer_key, min(m) AS cohort_month FROM f GROUP BY 1),
size AS (SELECT cohort_month, count(*) AS cohort_customers FROM c GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, m) AS months_since_first, cohort_customers,
  count(DISTINCT customer_key) AS active_customers,
  count(DISTINCT customer_key)::DOUBLE / cohort_customers * 100 AS retention_pct, sum(net_sales) AS total_net_sales
FROM f JOIN c USING (customer_key) JOIN size USING (cohort_month)
GROUP BY cohort_month, m, cohort_customers"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH f AS (SELECT DISTINCT order_id, product_id, product_name FROM fact_orders JOIN dim_products USING (product_key)),
n AS (SELECT product_id, count(*) AS orders FROM f GROUP BY 1)
SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, a.product_name AS product_name_a, b.product_name AS product_name_b,
  count(*) AS orders_together, na.orders AS orders_a, nb.orders AS orders_b,
  count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM fact_orders) / (na.orders::DOUBLE * nb.orders) AS lift
FROM f a JOIN f b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
GROUP BY 1, 2, 3, 4, 6, 7"""

NET_SALES_AFTER_RETURNS_SQL = """
WITH r AS (
  SELECT DISTINCT return_id, order_id, product_id, quantity, CAST(replace(refund, ',', '.') AS DECIMAL(10, 2)) AS refund
  FROM returns_raw a WHERE delivery = (SELECT max(delivery) FROM returns_raw b WHERE b.return_id = a.return_id)),
f AS (
  SELECT f.*, (SELECT count(*) FROM r WHERE r.order_id = f.order_id AND r.product_id = d.product_id) AS n_returns,
    (SELECT sum(refund) FROM r WHERE r.order_id = f.order_id AND r.product_id = d.product_id) AS refund,
    (SELECT sum(quantity) FROM r WHERE r.order_id = f.order_id AND r.product_id = d.product_id) AS units
  FROM fact_orders f JOIN dim_products d USING (product_key))
SELECT year(order_date)::INT AS order_date_year, month(order_date)::INT AS order_date_month, count(*) AS order_lines,
  sum(net_sales) AS net_sales, coalesce(sum(refund), 0) AS refunds, sum(net_sales) - coalesce(sum(refund), 0) AS net_sales_after_returns,
  coalesce(sum(units), 0)::BIGINT AS returned_quantity, count(*) FILTER (n_returns > 0) AS lines_returned,
  (count(*) FILTER (n_returns > 0))::DOUBLE / count(*) * 100 AS return_rate_pct
FROM f GROUP BY 1, 2"""

CUSTOMER_SEGMENTS_SQL = """
WITH t AS (
  SELECT d.customer_id, (SELECT max(order_date) FROM fact_orders) - max(f.order_date) AS days_since_last_order,
    count(DISTINCT f.order_id) AS total_orders, sum(f.net_sales) AS total_net_sales
  FROM fact_orders f JOIN dim_customers d USING (customer_key) GROUP BY 1)
SELECT *,
  1 + 5 * (SELECT count(*) FROM t o WHERE o.days_since_last_order > t.days_since_last_order) // (SELECT count(*) FROM t) AS recency_score,
  1 + 5 * (SELECT count(*) FROM t o WHERE o.total_orders < t.total_orders) // (SELECT count(*) FROM t) AS frequency_score,
  1 + 5 * (SELECT count(*) FROM t o WHERE o.total_net_sales < t.total_net_sales) // (SELECT count(*) FROM t) AS sales_score
FROM t"""

PRODUCT_PERFORMANCE_SQL = """
WITH r AS (
  SELECT DISTINCT return_id, order_id, product_id, quantity, CAST(replace(refund, ',', '.') AS DECIMAL(10, 2)) AS refund
  FROM returns_raw a WHERE delivery = (SELECT max(delivery) FROM returns_raw b WHERE b.return_id = a.return_id)),
back AS (
  SELECT product_id, sum(r.quantity) AS units, sum(refund) AS refund
  FROM r JOIN (SELECT order_id, product_id FROM fact_orders JOIN dim_products USING (product_key)) USING (order_id, product_id) GROUP BY 1),
f AS (SELECT *, date_diff('month', order_date, (SELECT max(order_date) FROM fact_orders)) AS age FROM fact_orders),
t AS (
  SELECT d.product_id, d.product_name, d.category, d.sub_category, count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_key) AS total_customers_ordered, coalesce(sum(quantity), 0) AS total_quantity,
    coalesce(sum(gross_sales), 0) AS total_gross_sales, coalesce(sum(net_sales), 0) AS total_net_sales, coalesce(sum(profit), 0) AS total_profit,
    coalesce((SELECT units FROM back WHERE back.product_id = d.product_id), 0) AS returned_quantity,
    coalesce((SELECT refund FROM back WHERE back.product_id = d.product_id), 0) AS refunds,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    coalesce(sum(net_sales) FILTER (age < 12), 0) AS last_year_net_sales,
    coalesce(sum(net_sales) FILTER (age BETWEEN 12 AND 23), 0) AS previous_year_net_sales
  FROM dim_products d LEFT JOIN f USING (product_key) GROUP BY 1, 2, 3, 4)
SELECT *, (last_year_net_sales - previous_year_net_sales)::DOUBLE / nullif(previous_year_net_sales, 0)::DOUBLE * 100 AS change_year_pct,
  total_net_sales::DOUBLE / nullif(sum(total_net_sales) OVER (PARTITION BY category, sub_category), 0)::DOUBLE * 100 AS subcategory_sales_pct
FROM t"""

SALES_CHANGE_DRIVERS_SQL = """
WITH s AS (
  SELECT product_key, date_trunc('quarter', order_date)::DATE AS m, sum(quantity)::DOUBLE AS q, sum(net_sales) AS n FROM fact_orders GROUP BY 1, 2),
p AS (
  SELECT coalesce(a.product_key, b.product_key) AS product_key, coalesce(a.m, (b.m + INTERVAL 1 YEAR)::DATE) AS m,
    coalesce(a.q, 0) AS q, coalesce(a.n, 0) AS n, coalesce(b.q, 0) AS q0, coalesce(b.n, 0) AS n0
  FROM s a FULL JOIN s b ON a.product_key = b.product_key AND a.m = b.m + INTERVAL 1 YEAR)
SELECT category, sub_category, year(m)::INT AS order_date_year, quarter(m)::INT AS order_date_quarter, sum(n) AS net_sales,
  sum(n0) AS previous_net_sales, sum(n) - sum(n0) AS net_sales_change,
  round(coalesce(sum((q - q0) * n0::DOUBLE / q0) FILTER (q > 0 AND q0 > 0), 0), 6) AS volume_effect,
  round(coalesce(sum(n::DOUBLE - q * n0::DOUBLE / q0) FILTER (q > 0 AND q0 > 0), 0), 6) AS price_effect,
  round(coalesce(sum((n - n0)::DOUBLE) FILTER (NOT (q > 0 AND q0 > 0)), 0), 6) AS assortment_effect
FROM p JOIN dim_products USING (product_key)
WHERE m BETWEEN (SELECT min(m) + INTERVAL 1 YEAR FROM s) AND (SELECT max(m) FROM s)
GROUP BY category, sub_category, m"""

RESTATED_ORDER_LINES_SQL = """
WITH v AS (
  SELECT DISTINCT order_id, product_id, delivery, quantity, gross_sales::DECIMAL(10, 2) AS gross_sales,
    net_sales::DECIMAL(10, 2) AS net_sales, profit::DECIMAL(10, 2) AS profit
  FROM sent a
  WHERE delivery = (SELECT max(delivery) FROM sent b WHERE b.order_id = a.order_id AND b.product_id = a.product_id)),
one AS (SELECT order_id, product_id FROM v GROUP BY 1, 2 HAVING count(*) = 1)
SELECT order_id, product_id, v.delivery AS latest_delivery, f.quantity AS loaded_quantity, v.quantity AS latest_quantity,
  f.gross_sales AS loaded_gross_sales, v.gross_sales AS latest_gross_sales, f.net_sales AS loaded_net_sales,
  v.net_sales AS latest_net_sales, f.profit AS loaded_profit, v.profit AS latest_profit, v.net_sales - f.net_sales AS net_sales_change
FROM fact_orders f JOIN dim_products USING (product_key) JOIN v USING (order_id, product_id) JOIN one USING (order_id, product_id)
WHERE (f.quantity, f.gross_sales, f.net_sales, f.profit) IS DISTINCT FROM (v.quantity, v.gross_sales, v.net_sales, v.profit)"""
