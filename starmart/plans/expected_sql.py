"""Expected results of the star and its reports, stated as SQL in DuckDB's dialect.

Each constant states what one job returns, over the landed tables
registered as views under their own names. The SQL is written
independently of the DataFrame plans (grouped joins instead of windows),
so the test suite can hold one against the other.
"""

from __future__ import annotations


def _band(x: str) -> str:
    return (f"CASE WHEN {x} < 100 THEN 'Small (<$100)' WHEN {x} < 500 THEN 'Medium ($100-$500)' "
            f"WHEN {x} < 1000 THEN 'Large ($500-$1000)' ELSE 'Extra Large (>$1000)' END")


# Staging as typed, the fact's building blocks, and the fact without calendar keys.
STAR_CTES = f"""
p AS (SELECT product_id, product_name, supplier_id, category_id, unit,
             CAST(round(price) AS DECIMAL(38,0)) AS price FROM products_staging),
oq AS (SELECT order_id, CAST(sum(quantity) AS BIGINT) AS total_quantity,
              count(*) AS items_per_order
       FROM order_details_staging WHERE order_id IS NOT NULL GROUP BY order_id),
lv AS (SELECT l.order_detail_id, l.order_id, l.product_id, p.supplier_id, l.quantity,
              CAST(l.quantity * p.price AS DECIMAL(10,0)) AS order_price
       FROM order_details_staging l JOIN p ON l.product_id = p.product_id),
ot AS (SELECT order_id, sum(order_price) AS total_order_price
       FROM lv WHERE order_id IS NOT NULL GROUP BY order_id),
fact AS (SELECT lv.order_detail_id, lv.order_id, o.order_date, lv.quantity,
                oq.total_quantity, oq.items_per_order, lv.order_price,
                {_band('lv.order_price')} AS order_value,
                CAST(ot.total_order_price AS DECIMAL(10,0)) AS total_order_price,
                {_band('ot.total_order_price')} AS total_order_value,
                o.customer_id, o.shipper_id, o.employee_id, lv.product_id, lv.supplier_id
         FROM lv JOIN orders_staging o ON lv.order_id = o.order_id AND o.order_date IS NOT NULL
                 JOIN oq ON oq.order_id = lv.order_id
                 JOIN ot ON ot.order_id = lv.order_id),
dim_products AS (SELECT p.product_id, p.product_name, p.unit,
                        CAST(p.price AS DECIMAL(10,0)) AS price, c.category_name
                 FROM p JOIN categories_staging c ON p.category_id = c.category_id),
dates AS (SELECT DISTINCT CAST(order_date AS DATE) AS full_date FROM orders_staging),
dim_order_date AS (
  SELECT (SELECT count(*) FROM dates d2
          WHERE d.full_date IS NULL OR (d2.full_date IS NOT NULL AND d2.full_date <= d.full_date))
           AS order_date_id,
         full_date, CAST(day(full_date) AS BIGINT) AS day,
         CAST(dayofweek(full_date) AS BIGINT) AS day_of_week,
         strftime(full_date, '%a') AS day_of_week_string,
         CAST(weekofyear(full_date) AS BIGINT) AS week,
         CAST(month(full_date) AS BIGINT) AS month, strftime(full_date, '%b') AS month_string,
         CAST(year(full_date) AS BIGINT) AS year, CAST(quarter(full_date) AS BIGINT) AS quarter
  FROM dates d),
times AS (SELECT DISTINCT strftime(order_date, '%H:%M:%S.%f') AS full_time,
                 CAST(hour(order_date) AS BIGINT) AS hour,
                 CAST(minute(order_date) AS BIGINT) AS minute,
                 CAST(second(order_date) AS BIGINT) AS second,
                 CASE WHEN hour(order_date) < 12 THEN 'AM' ELSE 'PM' END AS ampm
          FROM orders_staging WHERE order_date IS NOT NULL),
dim_order_time AS (
  SELECT (SELECT count(*) FROM times t2 WHERE t2.full_time <= t.full_time) AS order_time_id, t.*
  FROM times t)
"""


def _with(body: str) -> str:
    return f"WITH {STAR_CTES.strip()}\n{body.strip()}\n"


DIM_CUSTOMERS_SQL = "SELECT * FROM customers_staging"
DIM_SHIPPERS_SQL = "SELECT * FROM shippers_staging"
DIM_EMPLOYEES_SQL = "SELECT employee_id, last_name, first_name, birth_date FROM employees_staging"
DIM_SUPPLIERS_SQL = "SELECT * FROM suppliers_staging"
DIM_PRODUCTS_SQL = _with("SELECT * FROM dim_products")
DIM_ORDER_DATE_SQL = _with("SELECT * FROM dim_order_date")
DIM_ORDER_TIME_SQL = _with("SELECT * FROM dim_order_time")

FACT_ORDER_DETAILS_SQL = _with("""
SELECT f.*, d.order_date_id, t.order_time_id
FROM fact f JOIN dim_order_date d ON CAST(f.order_date AS DATE) = d.full_date
            JOIN dim_order_time t ON strftime(f.order_date, '%H:%M:%S.%f') = t.full_time
""")

ORDER_QUANTITIES_SQL = _with("""
SELECT l.order_detail_id, l.order_id, l.quantity, oq.total_quantity, oq.items_per_order
FROM order_details_staging l JOIN oq ON l.order_id = oq.order_id
""")

LINE_VALUES_SQL = _with(f"""
SELECT order_detail_id, order_id, product_id, supplier_id, quantity, order_price,
       {_band('order_price')} AS order_value FROM lv
""")

ORDER_TOTALS_SQL = _with(f"""
SELECT order_id, CAST(total_order_price AS DECIMAL(20,0)) AS total_order_price,
       {_band('total_order_price')} AS total_order_value FROM ot
""")

ORDER_REVENUE_TIMELINE_SQL = _with("""
SELECT DISTINCT order_id, CAST(order_date AS DATE) AS full_date, total_order_price FROM fact
ORDER BY full_date, order_id
""")

REVENUE_BY_COUNTRY_SQL = _with("""
SELECT c.country, CAST(sum(f.total_order_price) AS DECIMAL(20,0)) AS price_sum
FROM (SELECT DISTINCT order_id, total_order_price, customer_id FROM fact) f
JOIN customers_staging c ON f.customer_id = c.customer_id
GROUP BY c.country ORDER BY price_sum DESC NULLS FIRST, c.country
""")

LINE_VALUE_MIX_BY_COUNTRY_SQL = _with("""
SELECT c.country, f.order_value, count(*) AS order_count
FROM fact f JOIN customers_staging c ON f.customer_id = c.customer_id
GROUP BY c.country, f.order_value ORDER BY c.country NULLS LAST, f.order_value NULLS LAST
""")

PRODUCT_SALES_BY_YEAR_SQL = _with("""
SELECT dp.product_name, CAST(year(f.order_date) AS BIGINT) AS year,
       CAST(sum(f.quantity) AS BIGINT) AS total_sold
FROM fact f JOIN dim_products dp ON f.product_id = dp.product_id
GROUP BY dp.product_name, year ORDER BY dp.product_name, year
""")

REVENUE_BY_CATEGORY_SQL = _with("""
SELECT dp.category_name, CAST(sum(f.order_price) AS DECIMAL(20,0)) AS revenue
FROM fact f JOIN dim_products dp ON f.product_id = dp.product_id
GROUP BY dp.category_name ORDER BY revenue DESC NULLS FIRST, dp.category_name
""")

TOP_EMPLOYEES_SQL = _with("""
SELECT e.first_name || ' ' || e.last_name AS employee_name,
       count(DISTINCT f.order_id) AS total_orders
FROM fact f JOIN employees_staging e ON f.employee_id = e.employee_id
GROUP BY employee_name ORDER BY total_orders DESC, employee_name NULLS LAST LIMIT 10
""")

DAILY_REVENUE_SQL = _with("""
SELECT CAST(order_date AS DATE) AS full_date, CAST(sum(order_price) AS DECIMAL(20,0)) AS revenue
FROM fact GROUP BY full_date ORDER BY full_date
""")

ORDER_VALUE_MIX_BY_COUNTRY_SQL = _with("""
SELECT c.country, f.total_order_value, count(DISTINCT f.order_id) AS order_count
FROM fact f JOIN customers_staging c ON f.customer_id = c.customer_id
GROUP BY c.country, f.total_order_value
ORDER BY c.country NULLS LAST, f.total_order_value NULLS LAST
""")

MONTHLY_REVENUE_BY_CATEGORY_SQL = _with("""
SELECT CAST(year(f.order_date) AS BIGINT) AS year, CAST(month(f.order_date) AS BIGINT) AS month,
       dp.category_name, CAST(sum(f.order_price) AS DECIMAL(20,0)) AS revenue,
       CAST(sum(f.quantity) AS BIGINT) AS units
FROM fact f JOIN dim_products dp ON f.product_id = dp.product_id
GROUP BY 1, 2, 3
""")

REVENUE_BY_SUPPLIER_COUNTRY_SQL = _with("""
SELECT s.country, CAST(sum(f.order_price) AS DECIMAL(20,0)) AS revenue,
       count(DISTINCT f.order_id) AS orders
FROM fact f JOIN suppliers_staging s ON f.supplier_id = s.supplier_id
GROUP BY s.country ORDER BY revenue DESC NULLS FIRST, s.country
""")

SHIPPER_MONTHLY_VOLUME_SQL = _with("""
SELECT s.shipper_name, CAST(year(f.order_date) AS BIGINT) AS year,
       CAST(month(f.order_date) AS BIGINT) AS month, count(DISTINCT f.order_id) AS orders,
       CAST(sum(f.order_price) AS DECIMAL(20,0)) AS revenue
FROM fact f JOIN shippers_staging s ON f.shipper_id = s.shipper_id
GROUP BY 1, 2, 3
""")

CUSTOMER_ORDER_SUMMARY_SQL = _with("""
SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(order_price) AS DECIMAL(20,0)) AS revenue,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id
""")

EMPLOYEE_SALES_BY_QUARTER_SQL = _with("""
SELECT employee_id, CAST(year(order_date) AS BIGINT) AS year,
       CAST(quarter(order_date) AS BIGINT) AS quarter, count(DISTINCT order_id) AS orders,
       CAST(sum(order_price) AS DECIMAL(20,0)) AS revenue
FROM fact WHERE employee_id IS NOT NULL GROUP BY 1, 2, 3
""")

TOP_PRODUCTS_PER_CATEGORY_SQL = _with("""
SELECT category_name, rank, product_id, revenue FROM (
  SELECT a.category_name, a.product_id, a.revenue,
         (SELECT count(*) FROM (
            SELECT dp.category_name, f.product_id, sum(f.order_price) AS revenue
            FROM fact f JOIN dim_products dp ON f.product_id = dp.product_id GROUP BY 1, 2) b
          WHERE b.category_name = a.category_name
            AND ((a.revenue IS NULL AND (b.revenue IS NOT NULL OR b.product_id <= a.product_id))
                 OR (a.revenue IS NOT NULL AND b.revenue IS NOT NULL
                     AND (b.revenue > a.revenue
                          OR (b.revenue = a.revenue AND b.product_id <= a.product_id))))) AS rank
  FROM (SELECT dp.category_name, f.product_id,
               CAST(sum(f.order_price) AS DECIMAL(20,0)) AS revenue
        FROM fact f JOIN dim_products dp ON f.product_id = dp.product_id GROUP BY 1, 2) a)
WHERE rank <= 5
""")

PRODUCT_SALES_YOY_GROWTH_SQL = _with("""
SELECT u.product_id, u.year, u.units, pu.units AS prev_units,
       CASE WHEN pu.units = 0 THEN NULL ELSE CAST(u.units AS DOUBLE) / pu.units - 1 END AS growth
FROM (SELECT product_id, CAST(year(order_date) AS BIGINT) AS year,
             CAST(sum(quantity) AS BIGINT) AS units FROM fact GROUP BY 1, 2) u
LEFT JOIN (SELECT product_id, CAST(year(order_date) AS BIGINT) AS year,
                  CAST(sum(quantity) AS BIGINT) AS units FROM fact GROUP BY 1, 2) pu
  ON pu.product_id = u.product_id AND pu.year = u.year - 1
""")

RUNNING_REVENUE_BY_DAY_SQL = _with("""
SELECT d.full_date, d.revenue,
       CAST((SELECT sum(d2.revenue) FROM (
               SELECT CAST(order_date AS DATE) AS full_date, sum(order_price) AS revenue
               FROM fact GROUP BY 1) d2 WHERE d2.full_date <= d.full_date) AS DECIMAL(38,0))
         AS cumulative_revenue
FROM (SELECT CAST(order_date AS DATE) AS full_date,
             CAST(sum(order_price) AS DECIMAL(20,0)) AS revenue FROM fact GROUP BY 1) d
ORDER BY d.full_date
""")

REVENUE_7DAY_MOVING_AVERAGE_SQL = _with("""
SELECT d.full_date,
       coalesce((SELECT sum(CAST(d2.revenue AS DOUBLE)) FROM (
                   SELECT CAST(order_date AS DATE) AS full_date, sum(order_price) AS revenue
                   FROM fact GROUP BY 1) d2
                 WHERE d2.full_date BETWEEN d.full_date - 6 AND d.full_date), 0) / 7.0 AS avg_7d
FROM (SELECT DISTINCT CAST(order_date AS DATE) AS full_date FROM fact) d
ORDER BY d.full_date
""")

ORDERS_BY_WEEKDAY_AND_HOUR_SQL = _with("""
SELECT CAST(dayofweek(order_date) AS BIGINT) AS day_of_week,
       CAST(hour(order_date) AS BIGINT) AS hour, count(DISTINCT order_id) AS orders,
       CAST(sum(order_price) AS DECIMAL(20,0)) AS revenue
FROM fact GROUP BY 1, 2
""")

ORDER_SIZE_DISTRIBUTION_SQL = _with("""
SELECT items_per_order, count(DISTINCT order_id) AS orders FROM fact GROUP BY 1
""")

CUSTOMER_COHORT_RETENTION_SQL = _with("""
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, m.month) AS BIGINT) AS months_since,
       count(DISTINCT m.customer_id) AS active_customers,
       (SELECT count(*) FROM (SELECT customer_id, min(date_trunc('month', order_date)) AS cm
                              FROM fact WHERE customer_id IS NOT NULL GROUP BY 1) z
        WHERE z.cm = c.cohort_month) AS cohort_size
FROM (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
      FROM fact WHERE customer_id IS NOT NULL) m
JOIN (SELECT customer_id, CAST(min(date_trunc('month', order_date)) AS DATE) AS cohort_month
      FROM fact WHERE customer_id IS NOT NULL GROUP BY 1) c ON m.customer_id = c.customer_id
GROUP BY 1, 2
""")

REVENUE_ROLLUP_COUNTRY_CATEGORY_YEAR_SQL = _with("""
SELECT c.country, dp.category_name, CAST(year(f.order_date) AS BIGINT) AS year,
       CAST(grouping(c.country) + grouping(dp.category_name) + grouping(year(f.order_date))
            AS BIGINT) AS grouping_level,
       CAST(sum(f.order_price) AS DECIMAL(38,0)) AS revenue
FROM fact f JOIN customers_staging c ON f.customer_id = c.customer_id
            JOIN dim_products dp ON f.product_id = dp.product_id
GROUP BY ROLLUP (c.country, dp.category_name, year(f.order_date))
""")

SUPPLIER_PRODUCT_COUNTS_SQL = """
SELECT s.supplier_id,
       (SELECT count(DISTINCT p.product_id) FROM products_staging p
        WHERE p.supplier_id = s.supplier_id) AS products,
       (SELECT count(DISTINCT p.category_id) FROM products_staging p
        WHERE p.supplier_id = s.supplier_id) AS categories
FROM suppliers_staging s
"""

REVENUE_SHARE_BY_COUNTRY_SQL = _with("""
SELECT country, price_sum,
       CAST(price_sum AS DOUBLE) / sum(CAST(price_sum AS DOUBLE)) OVER () AS share
FROM (SELECT c.country, CAST(sum(f.total_order_price) AS DECIMAL(20,0)) AS price_sum
      FROM (SELECT DISTINCT order_id, total_order_price, customer_id FROM fact) f
      JOIN customers_staging c ON f.customer_id = c.customer_id GROUP BY c.country) r
ORDER BY price_sum DESC NULLS FIRST, country
""")

EMPLOYEE_RANK_BY_YEAR_SQL = _with("""
SELECT a.year, a.employee_id, a.orders,
       (SELECT count(DISTINCT b.orders) FROM (
          SELECT CAST(year(order_date) AS BIGINT) AS year, employee_id,
                 count(DISTINCT order_id) AS orders
          FROM fact WHERE employee_id IS NOT NULL GROUP BY 1, 2) b
        WHERE b.year = a.year AND b.orders >= a.orders) AS rank
FROM (SELECT CAST(year(order_date) AS BIGINT) AS year, employee_id,
             count(DISTINCT order_id) AS orders
      FROM fact WHERE employee_id IS NOT NULL GROUP BY 1, 2) a
""")

UNSOLD_PRODUCTS_SQL = _with("""
SELECT DISTINCT product_id, product_name FROM products_staging
WHERE product_id NOT IN (SELECT product_id FROM fact)
""")

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, customer_name, country FROM customers_staging c
WHERE NOT EXISTS (SELECT 1 FROM orders_staging o WHERE o.customer_id = c.customer_id)
"""

FACT_ORDER_DETAILS_DEDUP_SQL = FACT_ORDER_DETAILS_SQL.replace(
    "FROM products_staging)", "FROM (SELECT DISTINCT * FROM products_staging))").replace(
    "FROM order_details_staging WHERE order_id IS NOT NULL GROUP BY order_id)",
    "FROM (SELECT DISTINCT * FROM order_details_staging) WHERE order_id IS NOT NULL GROUP BY order_id)").replace(
    "FROM order_details_staging l JOIN p", "FROM (SELECT DISTINCT * FROM order_details_staging) l JOIN p").replace(
    "JOIN orders_staging o ON lv.order_id", "JOIN (SELECT DISTINCT * FROM orders_staging) o ON lv.order_id")

SUPPLIER_SHIPPER_MIX_SQL = _with("""
SELECT s.country AS supplier_country, h.shipper_name,
       CAST(sum(f.order_price) AS DECIMAL(20,0)) AS revenue, count(*) AS lines,
       count(DISTINCT f.order_id) AS orders
FROM fact f JOIN suppliers_staging s ON f.supplier_id = s.supplier_id
            JOIN shippers_staging h ON f.shipper_id = h.shipper_id
GROUP BY 1, 2
""")

EMPLOYEE_CUSTOMER_REACH_SQL = _with("""
SELECT f.employee_id, CAST(year(f.order_date) AS BIGINT) AS year,
       count(DISTINCT f.order_id) AS orders, count(DISTINCT f.customer_id) AS customers,
       count(DISTINCT c.country) AS countries
FROM fact f LEFT JOIN customers_staging c ON f.customer_id = c.customer_id
WHERE f.employee_id IS NOT NULL
GROUP BY 1, 2
""")

SHIPPER_SHARE_BY_MONTH_SQL = _with("""
SELECT year, month, shipper_name, orders, orders / sum(orders) OVER (PARTITION BY year, month) AS share
FROM (SELECT CAST(year(f.order_date) AS BIGINT) AS year, CAST(month(f.order_date) AS BIGINT) AS month,
             h.shipper_name, count(DISTINCT f.order_id) AS orders
      FROM fact f JOIN shippers_staging h ON f.shipper_id = h.shipper_id GROUP BY 1, 2, 3)
""")
