"""Expected results of the quality, behaviour and history jobs, as SQL in DuckDB's dialect.

Each constant states what one job returns over the landed tables
registered as views under their own names. Where the DataFrame plan scans
block-wise, the SQL uses plain window functions, so the two are
independent.
"""

from __future__ import annotations

from starmart.plans.expected_sql import STAR_CTES

_STAGING = ["categories_staging", "customers_staging", "employees_staging", "shippers_staging",
            "suppliers_staging", "products_staging", "orders_staging", "order_details_staging"]
_KEYS = ["category_id", "customer_id", "employee_id", "shipper_id", "supplier_id", "product_id",
         "order_id", "order_detail_id"]


def _with(body: str) -> str:
    return f"WITH {STAR_CTES.strip()}\n{body.strip()}\n"


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS occurrences,
       count(DISTINCT t) = 1 AS identical
FROM {t} t GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL"""
    for t, k in zip(_STAGING, _KEYS))

_FK = [
    ("products_staging", "product_id", "supplier_id", "suppliers_staging", "supplier_id"),
    ("products_staging", "product_id", "category_id", "categories_staging", "category_id"),
    ("orders_staging", "order_id", "customer_id", "customers_staging", "customer_id"),
    ("orders_staging", "order_id", "employee_id", "employees_staging", "employee_id"),
    ("orders_staging", "order_id", "shipper_id", "shippers_staging", "shipper_id"),
    ("order_details_staging", "order_detail_id", "order_id", "orders_staging", "order_id"),
    ("order_details_staging", "order_detail_id", "product_id", "products_staging", "product_id"),
    ("fact", "order_detail_id", "customer_id", "customers_staging", "customer_id"),
    ("fact", "order_detail_id", "shipper_id", "shippers_staging", "shipper_id"),
    ("fact", "order_detail_id", "employee_id", "employees_staging", "employee_id"),
    ("fact", "order_detail_id", "supplier_id", "suppliers_staging", "supplier_id"),
    ("fact", "order_detail_id", "product_id", "dim_products", "product_id"),
]

CHECK_FOREIGN_KEYS_SQL = _with("\nUNION\n".join(
    f"""SELECT '{"fact_order_details" if c == "fact" else c}.{fk}' AS relation, c.{ck} AS child_key,
       c.{fk} AS missing_value
FROM {c} c WHERE c.{fk} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {p} p WHERE p.{pk} = c.{fk})"""
    for c, ck, fk, p, pk in _FK))

_WIDTHS = {
    "categories_staging": {"category_name": 25, "description": 255},
    "customers_staging": {"customer_name": 50, "contact_name": 50, "address": 50, "city": 20,
                          "postal_code": 10, "country": 15},
    "employees_staging": {"last_name": 15, "first_name": 15, "photo": 25, "notes": 1024},
    "shippers_staging": {"shipper_name": 25, "phone": 15},
    "suppliers_staging": {"supplier_name": 50, "contact_name": 50, "address": 50, "city": 20,
                          "postal_code": 10, "country": 15, "phone": 15},
    "products_staging": {"product_name": 50, "unit": 25},
    "customer_updates": {"customer_name": 50, "contact_name": 50, "address": 50, "city": 20,
                         "postal_code": 10, "country": 15},
    "product_updates": {"product_name": 50, "unit": 25},
    "employee_updates": {"last_name": 15, "first_name": 15, "photo": 25, "notes": 1024},
}


def _limit_checks():
    for table, widths in _WIDTHS.items():
        for col, width in widths.items():
            yield table, col, width, f"length({col})"
        if table in ("products_staging", "product_updates"):
            yield table, "price", 10, "length(CAST(abs(round(price)) AS DECIMAL(38,0))::VARCHAR)"


CHECK_COLUMN_LIMITS_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({w} AS BIGINT) AS max_width,
       count(*) FILTER (WHERE {e} > {w}) AS violations, CAST(max({e}) AS BIGINT) AS longest
FROM {t}) WHERE violations > 0"""
    for t, c, w, e in _limit_checks())

_DROPPED = """
dropped AS (
  SELECT l.order_detail_id, l.order_id, l.product_id, l.quantity,
         CASE WHEN l.order_id IS NULL
                   OR NOT EXISTS (SELECT 1 FROM orders_staging o WHERE o.order_id = l.order_id)
                THEN 'no_order'
              WHEN l.product_id IS NULL
                   OR NOT EXISTS (SELECT 1 FROM products_staging p WHERE p.product_id = l.product_id)
                THEN 'no_product'
              WHEN NOT EXISTS (SELECT 1 FROM orders_staging o
                               WHERE o.order_id = l.order_id AND o.order_date IS NOT NULL)
                THEN 'no_order_date'
         END AS reason
  FROM order_details_staging l)
"""

FACT_REJECTS_QUARANTINE_SQL = f"""
WITH {_DROPPED.strip()}
SELECT * FROM dropped WHERE reason IS NOT NULL
"""

LOAD_AUDIT_SQL = _with(f", {_DROPPED.strip()}\n" + "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS item, count(*) AS row_count FROM {t}" for t in _STAGING]
    + [f"SELECT '{t}', count(*) FROM {v}" for t, v in [
        ("dim_customers", "customers_staging"), ("dim_shippers", "shippers_staging"),
        ("dim_employees", "employees_staging"), ("dim_products", "dim_products"),
        ("dim_suppliers", "suppliers_staging"), ("dim_order_date", "dim_order_date"),
        ("dim_order_time", "dim_order_time"), ("fact_order_details", "fact")]]
    + [f"SELECT '{i}', count(*) FILTER (WHERE reason = '{r}') FROM dropped" for r, i in [
        ("no_order", "lines_without_order"), ("no_product", "lines_without_product"),
        ("no_order_date", "lines_without_order_date")]]))

DUPLICATE_LINE_REPORT_SQL = """
SELECT order_detail_id, count(*) AS copies, count(DISTINCT l) AS distinct_versions
FROM order_details_staging l GROUP BY order_detail_id HAVING count(*) > 1
"""

COUNTRY_VARIANTS_REPORT_SQL = """
WITH v AS (SELECT country FROM customers_staging WHERE country IS NOT NULL
           UNION ALL SELECT country FROM suppliers_staging WHERE country IS NOT NULL),
c AS (SELECT country, count(*) AS rows,
             lower(regexp_replace(nfc_normalize(country), '^\\s+|\\s+$', '', 'g')) AS canonical
      FROM v GROUP BY country)
SELECT canonical, country AS variant, rows FROM c
WHERE canonical IN (SELECT canonical FROM c GROUP BY canonical HAVING count(*) >= 2)
"""

LATE_ORDER_REPORT_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date FROM orders_staging WHERE order_date IS NOT NULL),
m AS (SELECT order_id, order_date,
             max(order_date) OVER (ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS prior_max FROM o)
SELECT order_id, order_date, prior_max,
       (epoch_us(prior_max) - epoch_us(order_date)) / 1e6 / 86400 AS lateness_days
FROM m WHERE (epoch_us(prior_max) - epoch_us(order_date)) > 604800 * 1e6
"""

_SEQ = """
o AS (SELECT DISTINCT order_id, customer_id, order_date FROM orders_staging
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
s AS (SELECT *, lag(order_id) OVER w AS prev_order_id, lag(order_date) OVER w AS prev_order_date
      FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id))
"""

DAYS_BETWEEN_ORDERS_SQL = f"""
WITH {_SEQ.strip()}
SELECT order_id, customer_id, order_date, prev_order_id,
       (epoch_us(order_date) - epoch_us(prev_order_date)) / 1e6 / 86400 AS gap_days FROM s
"""

CUSTOMER_PURCHASE_SESSIONS_SQL = f"""
WITH {_SEQ.strip()},
f AS (SELECT *, sum(CASE WHEN prev_order_id IS NULL
                           OR epoch_us(order_date) - epoch_us(prev_order_date) > 2592000 * 1e6
                         THEN 1 ELSE 0 END)
                  OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS session
      FROM s)
SELECT customer_id, min(order_date) AS session_start, max(order_date) AS session_end,
       count(*) AS orders
FROM f GROUP BY customer_id, session
"""

_NORM = "lower(regexp_replace(regexp_replace(nfc_normalize({c}), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"

CUSTOMER_HOUSEHOLDS_SQL = f"""
WITH n AS (SELECT customer_id, {_NORM.format(c='address')} AS a, {_NORM.format(c='postal_code')} AS p
           FROM customers_staging WHERE address IS NOT NULL AND postal_code IS NOT NULL),
g AS (SELECT a, p, min(customer_id) AS household_id, count(*) AS size FROM n
      WHERE a <> '' AND p <> '' GROUP BY a, p HAVING count(*) >= 2)
SELECT n.customer_id, g.household_id, g.size FROM n JOIN g ON n.a = g.a AND n.p = g.p
"""

CUSTOMER_RFM_SCORES_SQL = _with("""
, v AS (SELECT customer_id,
               (epoch_us((SELECT max(order_date) FROM fact)) - epoch_us(max(order_date))) / 1e6 / 86400
                 AS recency_days,
               count(DISTINCT order_id) AS frequency,
               CAST(sum(order_price) AS DECIMAL(20,0)) AS monetary
        FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT *, row_number() OVER (ORDER BY recency_days DESC, customer_id) AS rr,
             row_number() OVER (ORDER BY frequency, customer_id) AS fr,
             row_number() OVER (ORDER BY monetary NULLS FIRST, customer_id) AS mr,
             count(*) OVER () AS n FROM v)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rr - 1) / n) AS BIGINT) AS r_score,
       CAST(1 + floor(5 * (fr - 1) / n) AS BIGINT) AS f_score,
       CAST(1 + floor(5 * (mr - 1) / n) AS BIGINT) AS m_score
FROM r
""")

SCD1_UPSERT_EMPLOYEES_SQL = """
WITH c AS (SELECT DISTINCT * FROM employee_updates),
latest AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY employee_id
                                                      ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT coalesce(l.employee_id, e.employee_id) AS employee_id,
       CASE WHEN l.employee_id IS NOT NULL THEN l.last_name ELSE e.last_name END AS last_name,
       CASE WHEN l.employee_id IS NOT NULL THEN l.first_name ELSE e.first_name END AS first_name,
       CASE WHEN l.employee_id IS NOT NULL THEN l.birth_date ELSE e.birth_date END AS birth_date
FROM employees_staging e FULL OUTER JOIN latest l ON e.employee_id = l.employee_id
"""


def _history_sql(base: str, feed: str, key: str, attrs: list[str], price: bool) -> str:
    cols = ", ".join(attrs)
    sel = ", ".join("CAST(round(price) AS DECIMAL(38,0)) AS price" if a == "price" else a
                    for a in attrs)
    differs = " OR ".join(f"{a} IS DISTINCT FROM lag({a}) OVER w" for a in attrs)
    out_attrs = ", ".join("CAST(price AS DECIMAL(10,0)) AS price" if a == "price" and price else a
                          for a in attrs)
    return f"""
WITH base AS (SELECT DISTINCT {key}, {sel} FROM {base}),
feed AS (SELECT DISTINCT change_id, {key}, changed_at, {sel} FROM {feed}),
log AS (SELECT {key}, TIMESTAMP '2019-01-01 00:00:00' AS changed_at, 0 AS src,
               NULL::BIGINT AS change_id, {cols} FROM base
        UNION ALL
        SELECT {key}, changed_at, 1, change_id, {cols} FROM feed),
flagged AS (
  SELECT {key}, changed_at, src, change_id, {cols},
         (lag({key}) OVER w IS NULL OR {differs}) AS opens
  FROM log WINDOW w AS (PARTITION BY {key} ORDER BY changed_at, src, change_id)),
starts AS (SELECT * FROM flagged WHERE opens)
SELECT {key}, row_number() OVER w2 AS version, changed_at AS valid_from,
       lead(changed_at) OVER w2 AS valid_to, lead(changed_at) OVER w2 IS NULL AS is_current,
       {out_attrs}
FROM starts WINDOW w2 AS (PARTITION BY {key} ORDER BY changed_at, src, change_id)
"""


_CUSTOMER_ATTRS = ["customer_name", "contact_name", "address", "city", "postal_code", "country"]
_PRODUCT_ATTRS = ["product_name", "supplier_id", "category_id", "unit", "price"]

SCD2_CUSTOMER_HISTORY_SQL = _history_sql("customers_staging", "customer_updates", "customer_id",
                                         _CUSTOMER_ATTRS, False)
SCD2_PRODUCT_HISTORY_SQL = _history_sql("products_staging", "product_updates", "product_id",
                                        _PRODUCT_ATTRS, True)


def _with_history(name: str, history_sql: str, body: str) -> str:
    return _with(f", {name} AS ({history_sql.strip()})\n{body.strip()}")


SCD2_LOOKUP_CUSTOMER_COUNTRY_SQL = _with_history("h", SCD2_CUSTOMER_HISTORY_SQL, """
SELECT f.order_detail_id, f.order_id, f.order_date, f.customer_id, h.version, h.country
FROM fact f LEFT JOIN h ON h.customer_id = f.customer_id AND h.valid_from <= f.order_date
                       AND (h.valid_to IS NULL OR f.order_date < h.valid_to)
""")

REVENUE_BY_COUNTRY_AT_ORDER_TIME_SQL = _with_history("h", SCD2_CUSTOMER_HISTORY_SQL, """
SELECT h.country, CAST(sum(f.total_order_price) AS DECIMAL(20,0)) AS price_sum
FROM (SELECT DISTINCT order_id, total_order_price, customer_id, order_date FROM fact) f
JOIN h ON h.customer_id = f.customer_id AND h.valid_from <= f.order_date
      AND (h.valid_to IS NULL OR f.order_date < h.valid_to)
GROUP BY h.country ORDER BY price_sum DESC NULLS FIRST, h.country
""")

REVENUE_AT_HISTORICAL_PRICES_SQL = _with_history("h", SCD2_PRODUCT_HISTORY_SQL, """
SELECT CAST(year(f.order_date) AS BIGINT) AS year, c.category_name,
       CAST(sum(CAST(f.quantity * h.price AS DECIMAL(10,0))) AS DECIMAL(20,0)) AS revenue_then,
       CAST(sum(f.order_price) AS DECIMAL(20,0)) AS revenue_now
FROM fact f JOIN h ON h.product_id = f.product_id AND h.valid_from <= f.order_date
                   AND (h.valid_to IS NULL OR f.order_date < h.valid_to)
JOIN categories_staging c ON c.category_id = h.category_id
GROUP BY 1, 2
""")

PRODUCT_PRICE_CHANGES_SQL = f"""
WITH h AS ({SCD2_PRODUCT_HISTORY_SQL.strip()})
SELECT product_id, version, valid_from AS changed_at, old_price, price AS new_price,
       CASE WHEN old_price = 0 THEN NULL
            ELSE CAST(price - old_price AS DOUBLE) / CAST(old_price AS DOUBLE) END AS change_pct
FROM (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY version) AS old_price FROM h)
WHERE version > 1 AND price IS DISTINCT FROM old_price
"""

_BASKETS = """
, b AS (SELECT DISTINCT order_id, product_id FROM fact),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
i1 AS (SELECT product_id AS a, count(*) AS orders FROM b GROUP BY 1),
i2 AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS orders
       FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2),
i3 AS (SELECT x.product_id AS a, y.product_id AS b, z.product_id AS c, count(*) AS orders
       FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
                JOIN b z ON z.order_id = x.order_id AND y.product_id < z.product_id
       WHERE x.product_id IN (SELECT a FROM i1 WHERE orders * 500 >= (SELECT n FROM n))
         AND y.product_id IN (SELECT a FROM i1 WHERE orders * 500 >= (SELECT n FROM n))
         AND z.product_id IN (SELECT a FROM i1 WHERE orders * 500 >= (SELECT n FROM n))
       GROUP BY 1, 2, 3),
sets AS (SELECT [a] AS items, 1 AS size, orders FROM i1
         UNION ALL SELECT [a, b], 2, orders FROM i2
         UNION ALL SELECT [a, b, c], 3, orders FROM i3),
frequent AS (SELECT items, CAST(size AS BIGINT) AS size, orders,
                    orders / (SELECT n FROM n) AS support
             FROM sets WHERE orders * 500 >= (SELECT n FROM n))
"""

PRODUCT_PAIR_COUNTS_SQL = _with(_BASKETS + """
SELECT a AS product_a, b AS product_b, orders FROM i2 WHERE orders >= 5
""")

FREQUENT_ITEMSETS_SQL = _with(_BASKETS + "SELECT * FROM frequent")

ASSOCIATION_RULES_SQL = _with(_BASKETS + """
, r AS (SELECT s.items, s.orders, s.support, unnest(s.items) AS consequent
        FROM frequent s WHERE s.size >= 2)
SELECT list_filter(r.items, lambda x: x <> r.consequent) AS antecedent, r.consequent, r.support,
       r.orders / a.orders AS confidence, (r.orders / a.orders) / c.support AS lift
FROM r JOIN frequent a ON a.items = list_filter(r.items, lambda x: x <> r.consequent)
       JOIN frequent c ON c.items = [r.consequent]
WHERE r.orders / a.orders >= 0.2
""")

# Exact counterparts of the approximate jobs; tests hold the estimates to
# their error bounds against these.
EXACT_DISTINCT_CUSTOMERS_BY_COUNTRY_MONTH_SQL = _with("""
SELECT c.country, CAST(year(f.order_date) AS BIGINT) AS year, CAST(month(f.order_date) AS BIGINT) AS month,
       count(DISTINCT f.customer_id) AS customers
FROM fact f JOIN customers_staging c ON f.customer_id = c.customer_id GROUP BY 1, 2, 3
""")

EXACT_ORDER_TOTALS_BY_COUNTRY_SQL = _with("""
SELECT c.country, f.total_order_price
FROM (SELECT DISTINCT order_id, total_order_price, customer_id FROM fact) f
JOIN customers_staging c ON f.customer_id = c.customer_id WHERE f.total_order_price IS NOT NULL
""")

EXACT_LINES_PER_PRODUCT_SQL = _with("""
SELECT product_id, count(*) AS lines FROM fact GROUP BY product_id
""")

CUSTOMER_LAPSE_FLAGS_SQL = f"""
WITH {_SEQ.strip()},
g AS (SELECT customer_id, count(*) AS orders, max(order_date) AS last_order,
             avg((epoch_us(order_date) - epoch_us(prev_order_date)) / 1e6 / 86400) AS avg_gap_days
      FROM s GROUP BY customer_id),
n AS (SELECT max(last_order) AS now FROM g)
SELECT customer_id, orders, last_order, avg_gap_days,
       (epoch_us((SELECT now FROM n)) - epoch_us(last_order)) / 1e6 / 86400 AS days_since_last,
       (epoch_us((SELECT now FROM n)) - epoch_us(last_order)) / 1e6 / 86400 > 3 * avg_gap_days AS lapsing
FROM g WHERE avg_gap_days IS NOT NULL
"""

_SUPPLIER_ATTRS = ["supplier_name", "contact_name", "address", "city", "postal_code", "country", "phone"]
SCD2_SUPPLIER_HISTORY_SQL = _history_sql(
    "suppliers_staging", "(SELECT snapshot_row_id AS change_id, taken_at AS changed_at, * FROM supplier_snapshots)",
    "supplier_id", _SUPPLIER_ATTRS, False)


def _in_force(alias: str, key: str, at: str) -> str:
    return (f"{alias}.{alias}_key = {key} AND {alias}.valid_from <= {at} "
            f"AND ({alias}.valid_to IS NULL OR {at} < {alias}.valid_to)")


VERSIONED_ORDER_FACT_SQL = _with(f"""
, c AS (SELECT customer_id AS c_key, * FROM ({SCD2_CUSTOMER_HISTORY_SQL})),
h AS (SELECT product_id AS h_key, * FROM ({SCD2_PRODUCT_HISTORY_SQL})),
s AS (SELECT supplier_id AS s_key, * FROM ({SCD2_SUPPLIER_HISTORY_SQL}))
SELECT f.order_detail_id, f.order_id, f.order_date, f.quantity, f.customer_id, c.version AS customer_version,
       f.product_id, h.version AS product_version, h.supplier_id, s.version AS supplier_version
FROM fact f LEFT JOIN c ON {_in_force("c", "f.customer_id", "f.order_date")}
LEFT JOIN h ON {_in_force("h", "f.product_id", "f.order_date")}
LEFT JOIN s ON {_in_force("s", "h.supplier_id", "f.order_date")}
""")

SUPPLIER_ORPHAN_REVENUE_SQL = _with("""
, r AS (SELECT year(order_date) AS year, month(order_date) AS month, order_price,
               supplier_id IS NULL OR supplier_id NOT IN (SELECT supplier_id FROM suppliers_staging) AS orphan FROM fact)
SELECT year, month, count(*) FILTER (WHERE orphan) AS lines, sum(order_price) FILTER (WHERE orphan) AS revenue,
       CAST(sum(order_price) FILTER (WHERE orphan) AS DOUBLE) / nullif(sum(order_price), 0) AS revenue_share
FROM r GROUP BY 1, 2 HAVING count(*) FILTER (WHERE orphan) > 0
""")

BASKET_SIZE_BY_CATEGORY_SQL = _with("""
, o AS (SELECT order_id, count(DISTINCT product_id) AS products, min(total_quantity) AS units FROM fact GROUP BY order_id),
c AS (SELECT DISTINCT f.order_id, d.category_name FROM fact f JOIN dim_products d ON f.product_id = d.product_id)
SELECT category_name, count(*) AS orders, avg(products) AS mean_products, avg(units) AS mean_units
FROM c JOIN o ON c.order_id = o.order_id GROUP BY category_name
""")

PRODUCT_ABC_CLASSES_SQL = _with("""
, r AS (SELECT product_id, sum(order_price) AS revenue FROM fact GROUP BY product_id),
n AS (SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS revenue_rank FROM r),
s AS (SELECT *, CASE WHEN revenue > 0 THEN coalesce(CAST(sum(revenue) OVER (ORDER BY revenue_rank
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS DOUBLE), 0)
                     / (SELECT sum(revenue) FROM r WHERE revenue > 0) END AS share_before FROM n)
SELECT *, CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS abc_class FROM s
""")

PRICE_CHANGE_EFFECT_SQL = _with(f"""
, pc AS ({PRODUCT_PRICE_CHANGES_SQL})
SELECT pc.product_id, pc.version, pc.changed_at, pc.old_price, pc.new_price,
       coalesce(sum(f.quantity) FILTER (WHERE f.order_date < pc.changed_at), 0) AS units_before,
       coalesce(sum(f.quantity) FILTER (WHERE f.order_date >= pc.changed_at), 0) AS units_after
FROM pc LEFT JOIN fact f ON f.product_id = pc.product_id AND f.order_date >= pc.changed_at - INTERVAL 720 HOUR
                        AND f.order_date < pc.changed_at + INTERVAL 720 HOUR
GROUP BY ALL
""")

CHARGED_REVENUE_CHECK_SQL = _with(f"""
, h AS (SELECT product_id AS h_key, * FROM ({SCD2_PRODUCT_HISTORY_SQL})),
r AS (SELECT year(f.order_date) AS year, c.category_name, f.quantity, f.quantity * h.price AS amount, l.charged_price
      FROM fact f JOIN h ON {_in_force("h", "f.product_id", "f.order_date")}
      JOIN categories_staging c ON c.category_id = h.category_id
      LEFT JOIN (SELECT DISTINCT * FROM order_line_charges) l ON l.order_detail_id = f.order_detail_id)
SELECT year, category_name, sum(amount) AS revenue_then, coalesce(sum(quantity * charged_price), 0) AS revenue_charged,
       coalesce(sum(amount) FILTER (WHERE charged_price IS NULL), 0) AS revenue_uncharged
FROM r GROUP BY 1, 2
""")

CATEGORY_PRICE_INDEX_SQL = _with(f"""
, h AS (SELECT product_id AS h_key, * FROM ({SCD2_PRODUCT_HISTORY_SQL})),
w AS (SELECT product_id, sum(quantity) AS weight FROM fact WHERE year(order_date) = 2019 GROUP BY 1 HAVING sum(quantity) IS NOT NULL),
b AS (SELECT w.*, h.price AS base_price, h.category_id FROM w JOIN h ON {_in_force("h", "w.product_id", "TIMESTAMP '2019-01-01'")}),
m AS (SELECT unnest(generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH)) AS at)
SELECT c.category_name, year(m.at) AS year, month(m.at) AS month,
       100 * CAST(sum(b.weight * h.price) AS DOUBLE) / nullif(sum(b.weight * b.base_price), 0) AS price_index
FROM b JOIN categories_staging c ON c.category_id = b.category_id CROSS JOIN m
JOIN h ON {_in_force("h", "b.product_id", "m.at")}
WHERE h.price IS NOT NULL AND b.base_price IS NOT NULL GROUP BY 1, 2, 3
""")

TIME_TO_NEXT_ORDER_SQL = """
WITH o AS (SELECT DISTINCT o.order_id, o.customer_id, o.order_date, c.country
           FROM orders_staging o JOIN (SELECT DISTINCT customer_id, country FROM customers_staging) c ON o.customer_id = c.customer_id
           WHERE o.order_date IS NOT NULL),
w AS (SELECT country, order_date, lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS next FROM o),
d AS (SELECT country, next IS NOT NULL AS ended,
             (epoch_us(coalesce(next, (SELECT max(order_date) FROM o))) - epoch_us(order_date)) // 86400000000 AS days FROM w),
e AS (SELECT country, days, count(*) AS reordered FROM d WHERE ended GROUP BY 1, 2),
r AS (SELECT e.country, e.days, count(*) AS at_risk, any_value(e.reordered) AS reordered
      FROM e JOIN d ON d.country IS NOT DISTINCT FROM e.country AND d.days >= e.days GROUP BY 1, 2)
SELECT *, product(1 - reordered / at_risk) OVER (PARTITION BY country ORDER BY days) AS still_waiting FROM r
"""

PURCHASE_SEQUENCES_SQL = _with("""
, b AS (SELECT DISTINCT customer_id AS c, product_id AS p, order_date AS t FROM fact WHERE customer_id IS NOT NULL),
n AS (SELECT count(DISTINCT c) AS n FROM b),
f AS (SELECT b.* FROM b WHERE p IN (SELECT p FROM b GROUP BY p HAVING count(DISTINCT c) >= 0.02 * (SELECT n FROM n))),
s AS (SELECT [p] AS items, c FROM f
      UNION ALL SELECT [x.p, y.p], x.c FROM f x JOIN f y ON x.c = y.c AND y.t > x.t
      UNION ALL SELECT [x.p, y.p, z.p], x.c FROM f x JOIN f y ON x.c = y.c AND y.t > x.t JOIN f z ON z.c = y.c AND z.t > y.t)
SELECT items, CAST(len(items) AS BIGINT) AS length, count(DISTINCT c) AS customers, count(DISTINCT c) / (SELECT n FROM n) AS support
FROM s GROUP BY items HAVING count(DISTINCT c) >= 0.02 * (SELECT n FROM n)
""")

CATEGORY_SEASONALITY_SQL = _with("""
, r AS (SELECT p.category_name, date_trunc('month', f.order_date) AS moment, f.order_price
        FROM fact f JOIN dim_products p ON f.product_id = p.product_id),
m AS (SELECT unnest(generate_series((SELECT min(moment) FROM r), (SELECT max(moment) FROM r), INTERVAL 1 MONTH)) AS moment),
s AS (SELECT c.category_name, m.moment, CAST(coalesce((SELECT sum(order_price) FROM r WHERE r.category_name = c.category_name AND r.moment = m.moment), 0) AS DOUBLE) AS v
      FROM (SELECT DISTINCT category_name FROM r) c CROSS JOIN m),
t AS (SELECT a.category_name, a.moment, any_value(a.v) AS v, count(*) AS n,
             sum(CASE WHEN abs(datediff('month', a.moment, b.moment)) = 6 THEN b.v / 2 ELSE b.v END) / 12 AS trend
      FROM s a JOIN s b ON a.category_name = b.category_name AND abs(datediff('month', a.moment, b.moment)) <= 6 GROUP BY 1, 2)
SELECT category_name, month(moment) AS month, avg(v / trend) AS seasonal_index, count(*) AS years
FROM t WHERE n = 13 AND trend > 0 GROUP BY 1, 2
""")

REVENUE_CHANGE_DRIVERS_SQL = """
WITH p AS (SELECT DISTINCT p.product_id, c.category_name FROM products_staging p JOIN categories_staging c ON p.category_id = c.category_id),
y AS (SELECT p.category_name, l.product_id, year(o.order_date) AS year, sum(l.quantity) AS units, sum(l.quantity * h.charged_price) AS revenue
      FROM (SELECT DISTINCT * FROM order_details_staging) l
      JOIN (SELECT DISTINCT * FROM orders_staging) o ON l.order_id = o.order_id AND o.order_date IS NOT NULL
      JOIN p ON l.product_id = p.product_id
      JOIN (SELECT DISTINCT * FROM order_line_charges) h ON h.order_detail_id = l.order_detail_id
      WHERE l.quantity IS NOT NULL AND h.charged_price IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT category_name, year, sum(revenue) AS revenue FROM y GROUP BY 1, 2),
b AS (SELECT a.category_name, a.year, sum((a.units - b.units) * CAST(b.revenue AS DOUBLE) / b.units) AS volume,
             sum(a.units * (CAST(a.revenue AS DOUBLE) / a.units - CAST(b.revenue AS DOUBLE) / b.units)) AS price, sum(a.revenue - b.revenue) AS change
      FROM y a JOIN y b ON a.product_id = b.product_id AND a.year = b.year + 1 WHERE a.units > 0 AND b.units > 0 GROUP BY 1, 2)
SELECT c.category_name, c.year, CAST(c.revenue AS DECIMAL(22,2)) AS revenue, CAST(d.revenue AS DECIMAL(22,2)) AS previous_revenue,
       coalesce(b.volume, 0) AS volume_effect, coalesce(b.price, 0) AS price_effect,
       CAST(c.revenue - d.revenue - coalesce(b.change, 0) AS DOUBLE) AS range_effect
FROM c JOIN c d ON c.category_name = d.category_name AND c.year = d.year + 1
LEFT JOIN b ON b.category_name = c.category_name AND b.year = c.year
"""

# Text columns of the staging tables by their key.
_TEXTS = {
    "categories": ("category_id", ["category_name", "description"]),
    "customers": ("customer_id", _CUSTOMER_ATTRS),
    "employees": ("employee_id", ["last_name", "first_name", "photo", "notes"]),
    "shippers": ("shipper_id", ["shipper_name", "phone"]),
    "suppliers": ("supplier_id", _SUPPLIER_ATTRS),
    "products": ("product_id", ["product_name", "unit"]),
}
_SPACES = r"[\x{9}-\x{d} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

CLEANED_WAREHOUSE_REFRESH_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{table}_staging' AS table_name, {key} AS row_id, '{column}' AS column_name, {column} AS raw_value "
    f"FROM (SELECT DISTINCT * FROM {table}_staging)" for table, (key, columns) in _TEXTS.items() for column in columns) + f"""),
c AS (SELECT *, nullif(trim(regexp_replace(nfc_normalize(raw_value), '{_SPACES}', ' ', 'g'), ' '), '') AS clean FROM v),
n AS (SELECT clean, count(*) AS n FROM c WHERE column_name = 'country' AND clean IS NOT NULL GROUP BY clean),
s AS (SELECT lower(clean) AS form, first(clean ORDER BY n DESC, clean) AS best FROM n GROUP BY 1),
r AS (SELECT table_name, row_id, column_name, raw_value, CASE WHEN column_name = 'country' THEN s.best ELSE clean END AS clean_value
      FROM c LEFT JOIN s ON s.form = lower(c.clean) AND column_name = 'country')
SELECT * FROM r WHERE raw_value IS DISTINCT FROM clean_value
"""
