"""DuckDB statements stating what the warehouse jobs return.

Each constant is one SELECT over the bronze tables registered as views under
their own names (customers, stores, employees, products, discounts,
invoice_lines).  They are written independently of the Spark code, as a
second statement of the same semantics for tests; surrogate keys follow the
same md5 rule (see `tallyhouse.functions.keys`), so ids compare exactly.
Inputs are assumed well formed: DuckDB casts are more lenient than the
strict Spark ones.
"""

from __future__ import annotations


def _part(expr: str) -> str:
    text = f"CAST({expr} AS VARCHAR)"
    return f"COALESCE(CAST(strlen({text}) AS VARCHAR) || ':' || {text}, '~')"


def _key(entity: str, cols: list[str], copy: str = "1", prefix: str = "") -> str:
    parts = ", ".join(_part(f"{prefix}{c}") for c in cols)
    h = f"md5(concat_ws('|', '{entity}', '', {parts}, CAST({copy} AS VARCHAR)))"
    return (f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' || "
            f"substr({h}, 17, 4) || '-' || substr({h}, 21, 12))")


CUSTOMER_COLS = ["customer_id", "name", "email", "telephone", "city", "country", "gender", "date_of_birth", "job_title"]
STORE_COLS = ["store_id", "country", "city", "store_name", "number_of_employees", "zip_code", "latitude", "longitude"]
PRODUCT_COLS = ["product_id", "category", "sub_category", "description_pt", "description_de", "description_fr",
                "description_es", "description_en", "description_zh", "color", "production_cost"]
EMPLOYEE_COLS = ["employee_id", "store_id", "name", "position"]
DISCOUNT_COLS = ["discount", "description", "start_date", "end_date"]

_WS = r"'^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$'"

KEYED_CTES = f"""
customers_numbered AS (
    SELECT {", ".join(CUSTOMER_COLS)},
           row_number() OVER (PARTITION BY {", ".join(CUSTOMER_COLS)}) AS n
    FROM customers),
customers_keyed AS (
    SELECT {_key("customers", CUSTOMER_COLS, "n")} AS id, {", ".join(CUSTOMER_COLS)} FROM customers_numbered),
stores_t1 AS (
    SELECT store_id, country, city, store_name, CAST(number_of_employees AS BIGINT) AS number_of_employees,
           zip_code, latitude, longitude
    FROM stores),
stores_numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {", ".join(STORE_COLS)}) AS n FROM stores_t1),
stores_keyed AS (
    SELECT {_key("stores", STORE_COLS, "n")} AS id, {", ".join(STORE_COLS)} FROM stores_numbered),
products_unique AS (
    SELECT DISTINCT product_id, category, sub_category, description_pt, description_de, description_fr,
           description_es, description_en, description_zh, color,
           CAST(production_cost AS DOUBLE) AS production_cost
    FROM products),
products_keyed AS (
    SELECT {_key("products", PRODUCT_COLS)} AS id, * FROM products_unique),
size_tokens AS (
    SELECT product_id, regexp_replace(tok, {_WS}, '', 'g') AS size
    FROM (SELECT product_id, unnest(string_split(sizes, '|')) AS tok FROM products WHERE sizes IS NOT NULL)),
sizes_keyed AS (
    SELECT {_key("sizes", ["size"])} AS id, size FROM (SELECT DISTINCT size FROM size_tokens)),
discounts_unique AS (
    SELECT DISTINCT CAST(discont AS DOUBLE) AS discount, description,
           CAST("start" AS DATE) AS start_date, CAST("end" AS DATE) AS end_date
    FROM discounts),
discounts_keyed AS (
    SELECT {_key("discounts", DISCOUNT_COLS)} AS id, discount, description, start_date, end_date,
           CASE WHEN dense_rank() OVER (PARTITION BY discount
                     ORDER BY start_date DESC NULLS LAST, end_date DESC NULLS LAST) = 1
                THEN 'Y' ELSE 'N' END AS is_current
    FROM discounts_unique),
employees_swapped AS (
    SELECT e.employee_id, s.id AS store_id, e.name, e.position
    FROM employees e JOIN stores_keyed s ON e.store_id = s.store_id),
employees_numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {", ".join(EMPLOYEE_COLS)}) AS n FROM employees_swapped),
employees_keyed AS (
    SELECT {_key("employees", EMPLOYEE_COLS, "n")} AS id, {", ".join(EMPLOYEE_COLS)} FROM employees_numbered)
"""

SALES_CTE = """
sales AS (
    SELECT invoice_id, CAST(line AS BIGINT) AS line, customer_id, product_id, size,
           CAST(discount AS DOUBLE) AS rate, store_id, employee_id, color, CAST(date AS TIMESTAMP) AS date,
           CAST(quantity AS BIGINT) AS quantity, CAST(unit_price AS DOUBLE) AS unit_price, payment_method,
           transaction_type, sku, currency, currency_symbol, CAST(invoice_total AS DOUBLE) AS invoice_total,
           CAST(line_total AS DOUBLE) AS line_total
    FROM invoice_lines)
"""

SILVER_CUSTOMERS = f"""WITH {KEYED_CTES}
SELECT id, name, email, telephone, city, country, gender, date_of_birth, job_title FROM customers_keyed"""

SILVER_STORES = f"""WITH {KEYED_CTES}
SELECT id, country, city, store_name, number_of_employees, zip_code, latitude, longitude FROM stores_keyed"""

SILVER_PRODUCTS = f"""WITH {KEYED_CTES}
SELECT id, category, sub_category, description_pt, description_de, description_fr, description_es,
       description_en, description_zh, color, production_cost FROM products_keyed"""

SILVER_SIZES = f"""WITH {KEYED_CTES}
SELECT id, size FROM sizes_keyed"""

SILVER_DISCOUNTS = f"""WITH {KEYED_CTES}
SELECT id, discount, description, start_date, end_date, is_current FROM discounts_keyed"""

SILVER_EMPLOYEES = f"""WITH {KEYED_CTES}
SELECT id, store_id, name, position FROM employees_keyed"""

SILVER_PRODUCT_SIZE = f"""WITH {KEYED_CTES}
SELECT DISTINCT p.id AS product_id, z.id AS size_id
FROM size_tokens t JOIN products_keyed p ON p.product_id = t.product_id JOIN sizes_keyed z ON z.size = t.size"""

SILVER_TRANSACTIONS = f"""WITH {KEYED_CTES}, {SALES_CTE}
SELECT s.invoice_id, s.line, c.id AS customer_id, p.id AS product_id, z.id AS size_id, d.id AS discount_id,
       st.id AS store_id, e.id AS employee_id, s.color, s.date, s.quantity, s.unit_price, s.payment_method,
       s.transaction_type, s.sku, s.currency, s.currency_symbol, s.invoice_total, s.line_total
FROM sales s
LEFT JOIN customers_keyed c ON c.customer_id = s.customer_id
LEFT JOIN products_keyed p ON p.product_id = s.product_id
LEFT JOIN sizes_keyed z ON z.size = s.size
LEFT JOIN discounts_keyed d
       ON d.discount = s.rate AND CAST(s.date AS DATE) BETWEEN d.start_date AND d.end_date
LEFT JOIN stores_keyed st ON st.store_id = s.store_id
LEFT JOIN employees_keyed e ON e.employee_id = s.employee_id"""

SALE_DISCOUNT_MATCH = f"""WITH {KEYED_CTES}, {SALES_CTE}
SELECT s.invoice_id, s.line, s.date AS sale_date, s.rate, d.description, d.start_date, d.end_date
FROM sales s
LEFT JOIN discounts_unique d
       ON d.discount = s.rate AND CAST(s.date AS DATE) BETWEEN d.start_date AND d.end_date"""

DISTINCT_DISCOUNT_ROWS = """SELECT DISTINCT discont, description, "start", "end" FROM discounts"""

RANKED_DISCOUNTS = f"""WITH {KEYED_CTES}
SELECT discount, description, start_date, end_date,
       CAST(dense_rank() OVER (PARTITION BY discount
            ORDER BY start_date DESC NULLS LAST, end_date DESC NULLS LAST) AS BIGINT) AS ranking
FROM discounts_unique"""

FLAGGED_DISCOUNTS = f"""WITH {KEYED_CTES}
SELECT discount, description, start_date, end_date, is_current FROM discounts_keyed"""

TYPED_INTEGERS = """SELECT invoice_id, CAST(line AS BIGINT) AS line, CAST(quantity AS BIGINT) AS quantity
FROM invoice_lines"""

TYPED_MONEY = """SELECT invoice_id, line, CAST(unit_price AS DOUBLE) AS unit_price,
       CAST(invoice_total AS DOUBLE) AS invoice_total, CAST(line_total AS DOUBLE) AS line_total
FROM invoice_lines"""

RATE_KEYS = """SELECT invoice_id, line, discount, CAST(CAST(discount AS DOUBLE) AS VARCHAR) AS rate_key
FROM invoice_lines"""

PARSED_DISCOUNT_DATES = """SELECT discont, description, CAST("start" AS DATE) AS start_date, CAST("end" AS DATE) AS end_date
FROM discounts"""

PARSED_SALE_TIMES = """SELECT invoice_id, line, CAST(date AS TIMESTAMP) AS sale_time FROM invoice_lines"""

SALE_DAYS = """SELECT invoice_id, line, CAST(CAST(date AS TIMESTAMP) AS DATE) AS sale_day FROM invoice_lines"""

# Asia/Bangkok is UTC+7 all year, with no daylight saving.
SALE_LOCAL_TIMES = """SELECT invoice_id, line,
       strftime(CAST(date AS TIMESTAMP) + INTERVAL 7 HOUR, '%Y-%m-%d %H:%M:%S') AS local_time
FROM invoice_lines"""

SPLIT_SIZES = """SELECT product_id, sizes, string_split(sizes, '|') AS tokens FROM products"""

SIZE_TOKEN_ROWS = """SELECT product_id, unnest(string_split(sizes, '|')) AS size FROM products WHERE sizes IS NOT NULL"""

TRIMMED_SIZE_TOKENS = f"""SELECT product_id, size, regexp_replace(size, {_WS}, '', 'g') AS size_trimmed
FROM (SELECT product_id, unnest(string_split(sizes, '|')) AS size FROM products WHERE sizes IS NOT NULL)"""

KEYED_CUSTOMER_IDS = f"""WITH {KEYED_CTES}
SELECT customer_id, id FROM customers_keyed"""

PUBLISHED_CUSTOMERS = SILVER_CUSTOMERS

EMPLOYEES_WITH_STORE_KEYS = f"""WITH {KEYED_CTES}
SELECT employee_id, store_id, name, position FROM employees_swapped"""

PRODUCT_SIZE_PAIRS = f"""WITH {KEYED_CTES}
SELECT p.id AS product_id, z.id AS size_id
FROM size_tokens t JOIN products_keyed p ON p.product_id = t.product_id JOIN sizes_keyed z ON z.size = t.size"""

SALES_KEY_LOOKUPS = f"""WITH {KEYED_CTES}
SELECT s.invoice_id, s.line, c.id AS customer_id, p.id AS product_id, z.id AS size_id, st.id AS store_id,
       e.id AS employee_id
FROM invoice_lines s
LEFT JOIN customers_keyed c ON c.customer_id = s.customer_id
LEFT JOIN products_keyed p ON p.product_id = s.product_id
LEFT JOIN sizes_keyed z ON z.size = s.size
LEFT JOIN stores_keyed st ON st.store_id = s.store_id
LEFT JOIN employees_keyed e ON e.employee_id = s.employee_id"""

SALES_DISCOUNT_IDS = f"""WITH {KEYED_CTES}
SELECT s.invoice_id, s.line, s.date, d.id AS discount_id
FROM invoice_lines s
LEFT JOIN discounts_keyed d
       ON d.discount = CAST(s.discount AS DOUBLE)
      AND CAST(CAST(s.date AS TIMESTAMP) AS DATE) BETWEEN d.start_date AND d.end_date"""

TABLE_ROW_COUNTS_SORTED = """SELECT * FROM (
    SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customers
    UNION ALL SELECT 'discounts', CAST(count(*) AS BIGINT) FROM discounts
    UNION ALL SELECT 'employees', CAST(count(*) AS BIGINT) FROM employees
    UNION ALL SELECT 'invoice_lines', CAST(count(*) AS BIGINT) FROM invoice_lines
    UNION ALL SELECT 'products', CAST(count(*) AS BIGINT) FROM products
    UNION ALL SELECT 'stores', CAST(count(*) AS BIGINT) FROM stores)
ORDER BY table_name"""

DUPLICATE_KEY_REPORT = """WITH keyed AS (
    SELECT 'customers' AS table_name, customer_id AS natural_key, to_json(c) AS row_text FROM customers c
    WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'stores', store_id, to_json(s) FROM stores s WHERE store_id IS NOT NULL
    UNION ALL SELECT 'employees', employee_id, to_json(e) FROM employees e WHERE employee_id IS NOT NULL
    UNION ALL SELECT 'products', product_id, to_json(p) FROM products p WHERE product_id IS NOT NULL
    UNION ALL SELECT 'invoice_lines', invoice_id || '|' || line, to_json(i) FROM invoice_lines i
    WHERE invoice_id IS NOT NULL AND line IS NOT NULL
    UNION ALL SELECT 'discounts', CAST(CAST(discont AS DOUBLE) AS VARCHAR) || '|' || "start" || '|' || "end",
           to_json(d) FROM discounts d
    WHERE discont IS NOT NULL AND "start" IS NOT NULL AND "end" IS NOT NULL)
SELECT table_name, natural_key, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT row_text) AS BIGINT) AS distinct_rows
FROM keyed GROUP BY table_name, natural_key HAVING count(*) > 1"""

DISCOUNT_OVERLAP_REPORT = f"""WITH {KEYED_CTES}
SELECT a.discount, a.description AS description_a, a.start_date AS start_a, a.end_date AS end_a,
       b.description AS description_b, b.start_date AS start_b, b.end_date AS end_b
FROM discounts_unique a JOIN discounts_unique b
  ON a.discount = b.discount AND a.start_date <= b.end_date AND b.start_date <= a.end_date
 AND (a.start_date, a.end_date, a.description) IS DISTINCT FROM (b.start_date, b.end_date, b.description)
 AND (a.start_date < b.start_date
      OR (a.start_date = b.start_date AND (a.end_date < b.end_date
          OR (a.end_date = b.end_date AND ((a.description IS NULL AND b.description IS NOT NULL)
                                           OR a.description < b.description)))))"""

ORPHAN_KEY_REPORT = f"""WITH {KEYED_CTES}, {SALES_CTE},
d_match AS (
    SELECT DISTINCT i.discount, i.date
    FROM invoice_lines i JOIN discounts_keyed d
      ON d.discount = CAST(i.discount AS DOUBLE)
     AND CAST(CAST(i.date AS TIMESTAMP) AS DATE) BETWEEN d.start_date AND d.end_date)
SELECT 'customer' AS lookup, CAST(count(*) AS BIGINT) AS unmatched_rows,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unmatched_keys
FROM invoice_lines WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers_keyed WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'product', count(*), count(DISTINCT product_id)
FROM invoice_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products_keyed WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'size', count(*), count(DISTINCT size)
FROM invoice_lines WHERE size IS NOT NULL AND size NOT IN (SELECT size FROM sizes_keyed WHERE size IS NOT NULL)
UNION ALL
SELECT 'store', count(*), count(DISTINCT store_id)
FROM invoice_lines WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores_keyed WHERE store_id IS NOT NULL)
UNION ALL
SELECT 'employee', count(*), count(DISTINCT employee_id)
FROM invoice_lines WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees_keyed WHERE employee_id IS NOT NULL)
UNION ALL
SELECT 'discount', count(*), count(DISTINCT i.discount)
FROM invoice_lines i WHERE i.discount IS NOT NULL
 AND NOT EXISTS (SELECT 1 FROM d_match m WHERE m.discount = i.discount AND m.date = i.date)"""

FACT_FANOUT_REPORT = f"""WITH fact AS ({SILVER_TRANSACTIONS}),
bronze AS (SELECT invoice_id, CAST(line AS BIGINT) AS line, count(*) AS bronze_rows FROM invoice_lines
           WHERE invoice_id IS NOT NULL AND line IS NOT NULL GROUP BY 1, 2),
fact_counts AS (SELECT invoice_id, line, count(*) AS fact_rows FROM fact GROUP BY 1, 2)
SELECT b.invoice_id, b.line, CAST(b.bronze_rows AS BIGINT) AS bronze_rows, CAST(f.fact_rows AS BIGINT) AS fact_rows
FROM bronze b JOIN fact_counts f ON f.invoice_id = b.invoice_id AND f.line = b.line
WHERE f.fact_rows > b.bronze_rows"""

BRONZE_CAST_CHECK = """WITH cells AS (
    SELECT 'invoice_lines' AS table_name, 'line' AS column_name, line AS value FROM invoice_lines
    UNION ALL SELECT 'invoice_lines', 'quantity', quantity FROM invoice_lines
    UNION ALL SELECT 'invoice_lines', 'unit_price', unit_price FROM invoice_lines
    UNION ALL SELECT 'invoice_lines', 'invoice_total', invoice_total FROM invoice_lines
    UNION ALL SELECT 'invoice_lines', 'line_total', line_total FROM invoice_lines
    UNION ALL SELECT 'invoice_lines', 'discount', discount FROM invoice_lines
    UNION ALL SELECT 'invoice_lines', 'date', date FROM invoice_lines
    UNION ALL SELECT 'stores', 'number_of_employees', number_of_employees FROM stores
    UNION ALL SELECT 'products', 'production_cost', production_cost FROM products
    UNION ALL SELECT 'discounts', 'discont', discont FROM discounts
    UNION ALL SELECT 'discounts', 'start', "start" FROM discounts
    UNION ALL SELECT 'discounts', 'end', "end" FROM discounts),
judged AS (
    SELECT *, CASE
        WHEN column_name IN ('line', 'quantity', 'number_of_employees')
            THEN regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL
        WHEN column_name IN ('start', 'end')
            THEN regexp_full_match(value, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND TRY_CAST(value AS DATE) IS NOT NULL
        WHEN column_name = 'date'
            THEN regexp_full_match(value, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                 AND TRY_CAST(value AS TIMESTAMP) IS NOT NULL
        ELSE regexp_full_match(value, '[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))')
        END AS ok
    FROM cells WHERE value IS NOT NULL)
SELECT table_name, column_name, value, CAST(count(*) AS BIGINT) AS rows
FROM judged WHERE NOT ok GROUP BY 1, 2, 3"""

UNIQUE_SALES_CTE = """lines AS (
    SELECT DISTINCT * FROM invoice_lines),
unique_sales AS (
    SELECT invoice_id, store_id, currency, transaction_type, CAST(CAST(date AS TIMESTAMP) AS DATE) AS day,
           CAST(discount AS DOUBLE) AS rate, CAST(line_total AS DOUBLE) AS line_total,
           CAST(quantity AS BIGINT) * CAST(unit_price AS DOUBLE) - CAST(line_total AS DOUBLE) AS given
    FROM lines)"""

PROMOTION_RESULTS = f"""WITH {UNIQUE_SALES_CTE}, campaigns AS (
    SELECT DISTINCT CAST(discont AS DOUBLE) AS discount, description, CAST("start" AS DATE) AS start_date,
           CAST("end" AS DATE) AS end_date
    FROM discounts)
SELECT c.discount, c.description, c.start_date, c.end_date, s.currency, count(DISTINCT s.invoice_id) AS invoices,
       coalesce(sum(s.line_total) FILTER (s.transaction_type = 'Sale'), 0) AS sales,
       coalesce(sum(s.line_total) FILTER (s.transaction_type = 'Return'), 0) AS returns,
       coalesce(sum(s.given) FILTER (s.transaction_type = 'Sale'), 0) AS discount_given
FROM campaigns c
LEFT JOIN unique_sales s ON s.rate = c.discount AND s.day BETWEEN c.start_date AND c.end_date
GROUP BY ALL"""

STORE_SALES_MONTHLY = f"""WITH {UNIQUE_SALES_CTE}, monthly AS (
    SELECT store_id, CAST(date_trunc('month', day) AS DATE) AS month, currency,
           count(DISTINCT invoice_id) AS invoices,
           coalesce(sum(line_total) FILTER (transaction_type = 'Sale'), 0) AS sales,
           coalesce(sum(line_total) FILTER (transaction_type = 'Return'), 0) AS returns
    FROM unique_sales WHERE day IS NOT NULL GROUP BY ALL)
SELECT m.*, y.sales AS sales_year_before
FROM monthly m
LEFT JOIN monthly y ON y.store_id IS NOT DISTINCT FROM m.store_id AND y.currency IS NOT DISTINCT FROM m.currency
                   AND y.month + INTERVAL 1 YEAR = m.month"""

CUSTOMER_COHORTS = """WITH months AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', CAST(date AS TIMESTAMP)) AS DATE) AS month
    FROM invoice_lines
    WHERE transaction_type = 'Sale' AND customer_id IS NOT NULL AND date IS NOT NULL),
cohorts AS (
    SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY customer_id),
sizes AS (
    SELECT cohort_month, count(*) AS size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
       count(*) AS customers, count(*) / any_value(size) AS share
FROM months JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY ALL"""

INVOICE_TOTAL_CHECK = """WITH invoices AS (
    SELECT invoice_id, count(*) AS n, max(CAST(invoice_total AS DOUBLE)) AS stated,
           sum(coalesce(CAST(line_total AS DOUBLE), 0)) AS total,
           list(CAST(invoice_total AS DOUBLE)) AS totals
    FROM invoice_lines GROUP BY invoice_id),
once AS (
    SELECT invoice_id, count(*) AS n, sum(coalesce(CAST(line_total AS DOUBLE), 0)) AS total
    FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY invoice_id)
SELECT i.invoice_id, i.n AS "rows", i.n - o.n AS repeated_rows, i.stated AS stated_total,
       round(i.total, 2) AS lines_total,
       i.n > o.n AND len(list_filter(i.totals, lambda t: t IS NULL OR abs(t - o.total) > 0.005)) = 0 AS explained
FROM invoices i JOIN once o USING (invoice_id)
WHERE len(list_filter(i.totals, lambda t: t IS NULL OR abs(t - i.total) > 0.005)) > 0"""
