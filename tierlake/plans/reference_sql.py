"""Reference SQL for the jobs, in the DuckDB dialect.

Each constant states a job's result directly over the raw tables, registered
as views under their names (``orders_raw``, ``payments_raw``, ...). They are
written the straightforward way, with row-level joins and no pre-aggregation,
so they check the jobs' optimised plans rather than repeat them. The tests run
them with DuckDB and compare the rows with what the Spark jobs return.

Shared fragments below spell out the lake's parsing rules and the
reproducible money sum in SQL.
"""

from __future__ import annotations

RUN_DATE = "DATE '2026-04-01'"
AS_OF = "DATE '2025-01-15'"

_NUMBER = r"\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|Infinity|Inf)\s*"
_INTEGER = r"\s*[+-]?\d+\s*"
_TS = r"(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)(Z|[+-]\d{2}:\d{2})?"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def num(x: str) -> str:
    """Text to DOUBLE under the lake's number rule."""
    return f"(CASE WHEN regexp_full_match({x}, '{_NUMBER}') THEN TRY_CAST({_strip(x)} AS DOUBLE) END)"


def integer(x: str) -> str:
    """Text to INTEGER when it is an integer after trimming white space."""
    return f"(CASE WHEN regexp_full_match({x}, '{_INTEGER}') THEN TRY_CAST({_strip(x)} AS INTEGER) END)"


def ts(x: str) -> str:
    """ISO-8601 text to a UTC TIMESTAMP; no offset means UTC."""
    def part(i: int) -> str:
        return f"regexp_extract({x}, '{_TS}', {i})"

    text = (
        f"{part(1)} || ' ' || {part(2)} || "
        f"CASE WHEN {part(3)} IN ('', 'Z') THEN '+00:00' ELSE {part(3)} END"
    )
    return f"(CASE WHEN regexp_full_match({x}, '{_TS}') THEN (TRY_CAST({text} AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END)"


def money_sum(v: str) -> str:
    exact = f"(NOT isnan({v}) AND abs({v}) < 1e18)"
    return (
        f"(CASE WHEN COUNT({v}) > 0 THEN "
        f"COALESCE(CAST(SUM(CASE WHEN {exact} THEN CAST({v} AS DECIMAL(38,6)) END) AS DOUBLE), 0.0) "
        f"+ SUM(CASE WHEN {v} IS NOT NULL AND NOT {exact} THEN {v} ELSE 0.0 END) END)"
    )


def money_avg(v: str) -> str:
    return f"(CASE WHEN COUNT({v}) > 0 THEN {money_sum(v)} / COUNT({v}) END)"


TYPED_ORDERS = f"""
typed_orders AS (
  SELECT order_id, customer_id, order_status,
         {ts('order_purchase_timestamp')} AS order_purchase_timestamp,
         {ts('order_approved_at')} AS order_approved_at,
         {ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
         {ts('order_delivered_customer_date')} AS order_delivered_customer_date,
         {ts('order_estimated_delivery_date')} AS order_estimated_delivery_date,
         ingestion_date
  FROM orders_raw)"""

CLEAN_CTES = {
    "customers": f"""
clean_customers AS (
  SELECT customer_id, customer_unique_id, substr(customer_zip_code_prefix, 1, 2) AS customer_zip_code_prefix,
         'REDACTED' AS customer_city, customer_state, {RUN_DATE} AS ingestion_date
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_date DESC NULLS LAST,
               customer_unique_id ASC NULLS LAST, customer_zip_code_prefix ASC NULLS LAST,
               customer_city ASC NULLS LAST, customer_state ASC NULLS LAST) AS rn
        FROM customers_raw WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL)
  WHERE rn = 1)""",
    "orders": f"""{TYPED_ORDERS},
clean_orders AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
         order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
         ingestion_date, CAST(year(order_purchase_timestamp) AS INTEGER) AS order_year,
         CAST(month(order_purchase_timestamp) AS INTEGER) AS order_month
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date DESC NULLS LAST,
               customer_id ASC NULLS LAST, order_status ASC NULLS LAST,
               order_purchase_timestamp ASC NULLS LAST, order_approved_at ASC NULLS LAST,
               order_delivered_carrier_date ASC NULLS LAST, order_delivered_customer_date ASC NULLS LAST,
               order_estimated_delivery_date ASC NULLS LAST) AS rn
        FROM typed_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL)
  WHERE rn = 1)""",
    "order_items": f"""
typed_items AS (
  SELECT order_id, {integer('order_item_id')} AS order_item_id, product_id, seller_id,
         {ts('shipping_limit_date')} AS shipping_limit_date, {num('price')} AS price,
         {num('freight_value')} AS freight_value, ingestion_date
  FROM order_items_raw WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
clean_order_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
         {RUN_DATE} AS ingestion_date
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY ingestion_date DESC NULLS LAST,
               product_id ASC NULLS LAST, seller_id ASC NULLS LAST, shipping_limit_date ASC NULLS LAST,
               price ASC NULLS LAST, freight_value ASC NULLS LAST) AS rn
        FROM typed_items WHERE price >= 0 AND freight_value >= 0)
  WHERE rn = 1)""",
    "payments": f"""
typed_payments AS (
  SELECT order_id, {integer('payment_sequential')} AS payment_sequential, payment_type,
         {integer('payment_installments')} AS payment_installments, {num('payment_value')} AS payment_value,
         ingestion_date
  FROM payments_raw WHERE order_id IS NOT NULL),
clean_payments AS (
  SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value,
         {RUN_DATE} AS ingestion_date
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY ingestion_date DESC NULLS LAST,
               payment_type ASC NULLS LAST, payment_installments ASC NULLS LAST, payment_value ASC NULLS LAST) AS rn
        FROM typed_payments WHERE payment_value >= 0)
  WHERE rn = 1)""",
    "products": f"""
typed_products AS (
  SELECT product_id, product_category_name,
         {integer('product_name_lenght')} AS product_name_lenght,
         {integer('product_description_lenght')} AS product_description_lenght,
         {integer('product_photos_qty')} AS product_photos_qty,
         {integer('product_weight_g')} AS product_weight_g,
         {integer('product_length_cm')} AS product_length_cm,
         {integer('product_height_cm')} AS product_height_cm,
         {integer('product_width_cm')} AS product_width_cm,
         ingestion_date
  FROM products_raw WHERE product_id IS NOT NULL),
clean_products AS (
  SELECT product_id, product_category_name, product_name_lenght, product_description_lenght,
         product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
         {RUN_DATE} AS ingestion_date
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ingestion_date DESC NULLS LAST,
               product_category_name ASC NULLS LAST, product_name_lenght ASC NULLS LAST,
               product_description_lenght ASC NULLS LAST, product_photos_qty ASC NULLS LAST,
               product_weight_g ASC NULLS LAST, product_length_cm ASC NULLS LAST,
               product_height_cm ASC NULLS LAST, product_width_cm ASC NULLS LAST) AS rn
        FROM typed_products)
  WHERE rn = 1)""",
}


def with_clean(*tables: str) -> str:
    return "WITH " + ",".join(CLEAN_CTES[t] for t in tables)


CLEAN_CUSTOMERS_SQL = with_clean("customers") + "\nSELECT * FROM clean_customers"
CLEAN_ORDERS_SQL = with_clean("orders") + "\nSELECT * FROM clean_orders"
CLEAN_ORDER_ITEMS_SQL = with_clean("order_items") + "\nSELECT * FROM clean_order_items"
CLEAN_PAYMENTS_SQL = with_clean("payments") + "\nSELECT * FROM clean_payments"
CLEAN_PRODUCTS_SQL = with_clean("products") + "\nSELECT * FROM clean_products"

TYPED_ORDER_ITEMS_SCAN_SQL = f"""
SELECT order_id, {integer('order_item_id')} AS order_item_id, product_id, seller_id,
       {ts('shipping_limit_date')} AS shipping_limit_date, {num('price')} AS price,
       {num('freight_value')} AS freight_value, ingestion_date
FROM order_items_raw"""

TYPED_PAYMENTS_SCAN_SQL = f"""
SELECT order_id, {integer('payment_sequential')} AS payment_sequential, payment_type,
       {integer('payment_installments')} AS payment_installments, {num('payment_value')} AS payment_value,
       ingestion_date
FROM payments_raw"""

TYPED_PRODUCTS_SCAN_SQL = f"""
SELECT product_id, product_category_name,
       {integer('product_name_lenght')} AS product_name_lenght,
       {integer('product_description_lenght')} AS product_description_lenght,
       {integer('product_photos_qty')} AS product_photos_qty,
       {integer('product_weight_g')} AS product_weight_g,
       {integer('product_length_cm')} AS product_length_cm,
       {integer('product_height_cm')} AS product_height_cm,
       {integer('product_width_cm')} AS product_width_cm,
       ingestion_date
FROM products_raw"""

_TS_COLS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]

NORMALIZE_ORDER_TIMESTAMPS_SQL = (
    "SELECT order_id, customer_id, order_status, "
    + ", ".join(f"{ts(c)} AS {c}" for c in _TS_COLS)
    + ", ingestion_date, CAST("
    + " + ".join(f"(CASE WHEN {c} IS NOT NULL AND {ts(c)} IS NULL THEN 1 ELSE 0 END)" for c in _TS_COLS)
    + " AS INTEGER) AS bad_timestamps FROM orders_raw"
)

CUSTOMER_ORDERS_SUMMARY_SQL = with_clean("customers", "orders", "payments") + f"""
SELECT c.customer_id, COUNT(DISTINCT o.order_id) AS total_orders,
       {money_sum('p.payment_value')} AS total_spent, {money_avg('p.payment_value')} AS avg_order_value,
       'REDACTED' AS customer_city
FROM clean_customers c JOIN clean_orders o ON c.customer_id = o.customer_id
LEFT JOIN clean_payments p ON o.order_id = p.order_id
GROUP BY c.customer_id"""

CUSTOMER_SUMMARY_BY_PERSON_SQL = with_clean("customers", "orders", "payments") + f"""
SELECT c.customer_unique_id, COUNT(DISTINCT c.customer_id) AS customer_ids,
       COUNT(DISTINCT o.order_id) AS total_orders,
       {money_sum('p.payment_value')} AS total_spent, {money_avg('p.payment_value')} AS avg_order_value
FROM clean_customers c JOIN clean_orders o ON c.customer_id = o.customer_id
LEFT JOIN clean_payments p ON o.order_id = p.order_id
GROUP BY c.customer_unique_id"""

ORDER_DETAILS_ENRICHED_SQL = with_clean("orders", "order_items", "products", "payments") + """
SELECT o.order_id, o.customer_id, o.order_purchase_timestamp, i.product_id, i.price, i.freight_value,
       p.product_category_name, i.price + i.freight_value AS total_price
FROM clean_order_items i JOIN clean_orders o ON i.order_id = o.order_id
JOIN clean_products p ON i.product_id = p.product_id
LEFT JOIN (SELECT order_id FROM clean_payments) pay ON o.order_id = pay.order_id"""

ORDER_DETAILS_ITEM_GRAIN_SQL = with_clean("orders", "order_items", "products") + """
SELECT o.order_id, i.order_item_id, o.customer_id, o.order_purchase_timestamp, i.product_id, i.price,
       i.freight_value, p.product_category_name, i.price + i.freight_value AS total_price
FROM clean_order_items i JOIN clean_orders o ON i.order_id = o.order_id
JOIN clean_products p ON i.product_id = p.product_id"""

SALES_METRICS_SQL = with_clean("orders", "payments") + f"""
SELECT o.order_year, o.order_month, {money_sum('p.payment_value')} AS total_revenue,
       COUNT(DISTINCT o.order_id) AS total_orders, {money_avg('p.payment_value')} AS avg_order_value
FROM clean_orders o JOIN clean_payments p ON o.order_id = p.order_id
GROUP BY o.order_year, o.order_month"""

PAYMENT_TYPE_MIX_SQL = with_clean("orders", "payments") + f"""
SELECT o.order_year, o.order_month, p.payment_type, COUNT(DISTINCT o.order_id) AS orders, COUNT(*) AS payments,
       {money_sum('p.payment_value')} AS revenue
FROM clean_orders o JOIN clean_payments p ON o.order_id = p.order_id
GROUP BY o.order_year, o.order_month, p.payment_type"""

MONTHLY_CATEGORY_REVENUE_SQL = with_clean("orders", "order_items", "products") + f"""
SELECT CAST(year(o.order_purchase_timestamp) AS INTEGER) AS order_year,
       CAST(month(o.order_purchase_timestamp) AS INTEGER) AS order_month,
       p.product_category_name, COUNT(*) AS items, {money_sum('(i.price + i.freight_value)')} AS item_revenue
FROM clean_order_items i JOIN clean_orders o ON i.order_id = o.order_id
JOIN clean_products p ON i.product_id = p.product_id
GROUP BY 1, 2, 3"""

ORDER_FANOUT_CHECK_SQL = with_clean("orders", "order_items", "products", "payments") + """,
grain AS (
  SELECT i.order_id FROM clean_order_items i JOIN clean_orders o ON i.order_id = o.order_id
  JOIN clean_products p ON i.product_id = p.product_id),
per_order AS (SELECT order_id, COUNT(*) AS items FROM grain GROUP BY order_id),
pay AS (SELECT order_id, COUNT(*) AS payments FROM clean_payments GROUP BY order_id)
SELECT g.order_id, g.items, COALESCE(pay.payments, 0) AS payments,
       g.items * greatest(1, COALESCE(pay.payments, 0)) AS detail_rows
FROM per_order g LEFT JOIN pay ON g.order_id = pay.order_id"""

ANALYST_SUMMARY_VIEW_SQL = with_clean("customers", "orders") + """
SELECT c.customer_id, COUNT(DISTINCT o.order_id) AS total_orders
FROM clean_customers c JOIN clean_orders o ON c.customer_id = o.customer_id
GROUP BY c.customer_id"""

ANALYST_SALES_METRICS_VIEW_SQL = SALES_METRICS_SQL

EFFECTIVE_COLUMN_GRANTS_SQL = """
SELECT DISTINCT principal, database_name, table_name, column_name
FROM (SELECT principal, database_name, table_name,
             unnest(CASE WHEN column_names IS NULL THEN ['*'] ELSE column_names END) AS column_name
      FROM lake_grants WHERE list_contains(permissions, 'SELECT'))
WHERE column_name IS NOT NULL"""

RAW_RETENTION_ORDERS_SQL = f"""
SELECT * FROM orders_raw WHERE ingestion_date > {AS_OF} - INTERVAL 30 DAY"""

PROCESSED_RETENTION_ORDERS_SQL = with_clean("orders") + f"""
SELECT * FROM clean_orders WHERE ingestion_date > {AS_OF} - INTERVAL 90 DAY"""

PARTITION_PRUNED_ORDERS_SQL = with_clean("orders") + """
SELECT * FROM clean_orders WHERE order_year = 2024 AND order_month IN (11, 12)"""

REPAIR_PARTITIONS_SQL = with_clean("orders") + """
SELECT order_year, order_month, COUNT(*) AS rows FROM clean_orders GROUP BY order_year, order_month"""

ORDERS_VOLUME_REPORT_SQL = with_clean("orders") + """
SELECT order_year, order_month, COUNT(*) AS total_orders FROM clean_orders GROUP BY order_year, order_month"""

CUSTOMER_DATA_QUALITY_REPORT_SQL = with_clean("customers") + f"""
SELECT {RUN_DATE} AS report_date, COUNT(*) AS total_records, COUNT(customer_id) AS non_null_customer_id,
       COUNT(*) - COUNT(customer_id) AS null_customer_id
FROM clean_customers"""

DATA_FRESHNESS_REPORT_SQL = with_clean("orders") + f"""
SELECT {RUN_DATE} AS report_date, MAX(order_purchase_timestamp) AS latest_order_time FROM clean_orders"""

RAW_CUSTOMER_DATA_QUALITY_SQL = f"""
SELECT {RUN_DATE} AS report_date, COUNT(*) AS total_records, COUNT(customer_id) AS non_null_customer_id,
       COUNT(*) - COUNT(customer_id) AS null_customer_id
FROM customers_raw"""

_RAW_COLUMNS = {
    "customers_raw": ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
                      "customer_state", "ingestion_date"],
    "orders_raw": ["order_id", "customer_id", "order_status"] + _TS_COLS + ["ingestion_date"],
    "order_items_raw": ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
                        "freight_value", "ingestion_date"],
    "payments_raw": ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
                     "ingestion_date"],
    "products_raw": ["product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
                     "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
                     "product_width_cm", "ingestion_date"],
}

RAW_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS total_records, COUNT({c}) AS non_null, "
    f"COUNT(*) - COUNT({c}) AS null_count FROM {t}"
    for t, cols in _RAW_COLUMNS.items()
    for c in cols
)

_KEYS = {
    "customers_raw": ("customer_id", None),
    "orders_raw": ("order_id", None),
    "order_items_raw": ("order_id", "order_item_id"),
    "payments_raw": ("order_id", "payment_sequential"),
    "products_raw": ("product_id", None),
}

DUPLICATE_KEYS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k1} AS key_1, {k2 or 'CAST(NULL AS VARCHAR)'} AS key_2, "
    f"COUNT(*) AS occurrences, COUNT(DISTINCT ingestion_date) AS batches FROM {t} "
    f"WHERE {k1} IS NOT NULL GROUP BY {k1}{', ' + k2 if k2 else ''} HAVING COUNT(*) > 1"
    for t, (k1, k2) in _KEYS.items()
)

QUARANTINE_INVALID_ROWS_SQL = f"""
SELECT *, CASE WHEN order_id IS NULL OR product_id IS NULL THEN 'missing_required' ELSE 'invalid_amount' END AS reason
FROM order_items_raw
WHERE order_id IS NULL OR product_id IS NULL
   OR NOT COALESCE({num('price')} >= 0 AND {num('freight_value')} >= 0, FALSE)"""

_REQUIRED = {
    "customers_raw": "customer_id IS NOT NULL AND customer_unique_id IS NOT NULL",
    "orders_raw": "order_id IS NOT NULL AND customer_id IS NOT NULL",
    "order_items_raw": "order_id IS NOT NULL AND product_id IS NOT NULL",
    "payments_raw": "order_id IS NOT NULL",
    "products_raw": "product_id IS NOT NULL",
}
_AMOUNTS = {
    "order_items_raw": f"COALESCE({num('price')} >= 0 AND {num('freight_value')} >= 0, FALSE)",
    "payments_raw": f"COALESCE({num('payment_value')} >= 0, FALSE)",
}
_KEPT = {
    "customers_raw": ("clean_customers", "customers"),
    "orders_raw": ("clean_orders", "orders"),
    "order_items_raw": ("clean_order_items", "order_items"),
    "payments_raw": ("clean_payments", "payments"),
    "products_raw": ("clean_products", "products"),
}

VALIDATION_SUMMARY_SQL = with_clean("customers", "orders", "order_items", "payments", "products") + "\n" + (
    "\nUNION ALL\n".join(
        f"""SELECT '{t}' AS table_name, raw_rows, missing_required, invalid_amount,
       raw_rows - missing_required - invalid_amount - kept AS duplicates_removed, kept
FROM (SELECT COUNT(*) AS raw_rows,
             COUNT(*) FILTER (WHERE NOT ({_REQUIRED[t]})) AS missing_required,
             COUNT(*) FILTER (WHERE ({_REQUIRED[t]}) AND NOT ({_AMOUNTS.get(t, 'TRUE')})) AS invalid_amount
      FROM {t}), (SELECT COUNT(*) AS kept FROM {_KEPT[t][0]})"""
        for t in _RAW_COLUMNS
    )
)

RESENT_KEY_CHANGES_SQL = TYPED_ORDERS.replace("typed_orders AS (", "WITH typed_orders AS (", 1) + """,
rows AS (SELECT * FROM orders_raw WHERE order_id IS NOT NULL),
summary AS (
  SELECT order_id, COUNT(DISTINCT ingestion_date) AS batches, MIN(ingestion_date) AS first_ingestion_date,
         MAX(ingestion_date) AS last_ingestion_date,
         COUNT(DISTINCT (customer_id, order_status, order_purchase_timestamp, order_approved_at,
                         order_delivered_carrier_date, order_delivered_customer_date,
                         order_estimated_delivery_date)) AS variants
  FROM rows GROUP BY order_id),
ranked AS (
  SELECT order_id, order_status, ingestion_date,
         row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date ASC, customer_id ASC NULLS LAST,
           order_status ASC NULLS LAST, order_purchase_timestamp ASC NULLS LAST, order_approved_at ASC NULLS LAST,
           order_delivered_carrier_date ASC NULLS LAST, order_delivered_customer_date ASC NULLS LAST,
           order_estimated_delivery_date ASC NULLS LAST) AS first_rank,
         row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date DESC, customer_id ASC NULLS LAST,
           order_status ASC NULLS LAST, order_purchase_timestamp ASC NULLS LAST, order_approved_at ASC NULLS LAST,
           order_delivered_carrier_date ASC NULLS LAST, order_delivered_customer_date ASC NULLS LAST,
           order_estimated_delivery_date ASC NULLS LAST) AS last_rank
  FROM typed_orders WHERE order_id IS NOT NULL)
SELECT s.order_id, s.batches, s.first_ingestion_date, s.last_ingestion_date,
       f.order_status AS first_status, l.order_status AS last_status
FROM summary s
JOIN ranked f ON f.order_id = s.order_id AND f.first_rank = 1
JOIN ranked l ON l.order_id = s.order_id AND l.last_rank = 1
WHERE s.batches >= 2 AND s.variants >= 2"""

LATE_ORDER_BATCHES_SQL = f"""
WITH t AS (SELECT {ts('order_purchase_timestamp')} AS purchase, ingestion_date FROM orders_raw)
SELECT CAST(year(purchase) AS INTEGER) AS order_year, CAST(month(purchase) AS INTEGER) AS order_month,
       COUNT(*) AS raw_rows, COUNT(*) FILTER (WHERE date_diff('day', CAST(purchase AS DATE), ingestion_date) > 30) AS late_rows,
       CAST(MAX(date_diff('day', CAST(purchase AS DATE), ingestion_date)) AS INTEGER) AS max_lag_days
FROM t GROUP BY 1, 2"""

ORPHAN_REFERENCES_SQL = with_clean("customers", "orders", "order_items", "payments", "products") + "\n" + (
    "\nUNION ALL\n".join(
        f"""SELECT '{rel}' AS relation, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{ccol})) AS orphan_rows,
       COUNT(DISTINCT CASE WHEN NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{ccol}) THEN c.{ccol} END)
         AS orphan_keys
FROM {child} c"""
        for rel, child, ccol, parent, pcol in [
            ("orders.customer_id", "clean_orders", "customer_id", "clean_customers", "customer_id"),
            ("order_items.order_id", "clean_order_items", "order_id", "clean_orders", "order_id"),
            ("order_items.product_id", "clean_order_items", "product_id", "clean_products", "product_id"),
            ("payments.order_id", "clean_payments", "order_id", "clean_orders", "order_id"),
        ]
    )
)

INGESTION_BATCH_VOLUME_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, ingestion_date, COUNT(*) AS rows, "
    f"COUNT(*) FILTER (WHERE {cols[0]} IS NULL) AS null_first_column FROM {t} GROUP BY ingestion_date"
    for t, cols in _RAW_COLUMNS.items()
)

RAW_TABLE_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, MAX(ingestion_date) AS latest_batch, MIN(ingestion_date) AS first_batch, "
    f"COUNT(DISTINCT ingestion_date) AS batches, COUNT(*) AS rows FROM {t}"
    for t in _RAW_COLUMNS
)

_COUNTS_OF_CLEAN = {
    "customers": "clean_customers",
    "products": "clean_products",
    "orders": "clean_orders",
    "order_items": "clean_order_items",
    "payments": "clean_payments",
}

_CURATED_COUNTS = f"""
summary AS (
  SELECT COUNT(DISTINCT c.customer_id) AS n FROM clean_customers c JOIN clean_orders o ON c.customer_id = o.customer_id),
enriched AS (
  SELECT COUNT(*) AS n FROM clean_order_items i JOIN clean_orders o ON i.order_id = o.order_id
  JOIN clean_products p ON i.product_id = p.product_id
  LEFT JOIN (SELECT order_id FROM clean_payments) pay ON o.order_id = pay.order_id),
metrics AS (
  SELECT COUNT(*) AS n FROM (SELECT DISTINCT o.order_year, o.order_month
                             FROM clean_orders o JOIN clean_payments p ON o.order_id = p.order_id))"""

REFRESH_CURATED_SQL = with_clean("customers", "orders", "order_items", "payments", "products") + "," + (
    _CURATED_COUNTS
) + """
SELECT 'customer_orders_summary' AS table_name, n AS rows FROM summary
UNION ALL SELECT 'order_details_enriched', n FROM enriched
UNION ALL SELECT 'sales_metrics', n FROM metrics"""

REFRESH_LAKE_SQL = with_clean("customers", "orders", "order_items", "payments", "products") + "," + (
    _CURATED_COUNTS
) + "\n" + "\nUNION ALL\n".join(
    [
        f"SELECT 'processed' AS layer, '{name}' AS table_name, {step} AS step, COUNT(*) AS rows FROM {cte}"
        for step, (name, cte) in enumerate(_COUNTS_OF_CLEAN.items(), start=1)
    ]
    + [
        "SELECT 'curated', 'customer_orders_summary', 6, n FROM summary",
        "SELECT 'curated', 'order_details_enriched', 7, n FROM enriched",
        "SELECT 'curated', 'sales_metrics', 8, n FROM metrics",
    ]
)

REGISTER_LAKE_TABLES_SQL = with_clean("customers", "orders", "order_items", "payments", "products") + "," + (
    _CURATED_COUNTS
) + "\n" + "\nUNION ALL\n".join(
    [f"SELECT 'raw' AS database_name, '{n}' AS table_name, COUNT(*) AS rows FROM {n}_raw" for n in _COUNTS_OF_CLEAN]
    + [f"SELECT 'processed', '{n}', COUNT(*) FROM {cte}" for n, cte in _COUNTS_OF_CLEAN.items()]
    + [
        "SELECT 'curated', 'customer_orders_summary', n FROM summary",
        "SELECT 'curated', 'order_details_enriched', n FROM enriched",
        "SELECT 'curated', 'sales_metrics', n FROM metrics",
    ]
)

REFRESH_REPORT_TABLES_SQL = with_clean("orders") + """
SELECT 'customer_data_quality' AS table_name, 1 AS rows
UNION ALL SELECT 'data_freshness', 1
UNION ALL SELECT 'orders_volume', COUNT(*) FROM (SELECT DISTINCT order_year, order_month FROM clean_orders)"""

# Every date on which an order has a batch, with its survivor among all rows up to then.
ORDERS_HISTORY_SQL = TYPED_ORDERS.replace("typed_orders AS (", "WITH typed_orders AS (", 1) + """,
valid AS (SELECT * FROM typed_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL),
days AS (SELECT DISTINCT order_id AS id, ingestion_date AS day FROM valid),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, day ORDER BY ingestion_date DESC NULLS LAST, customer_id NULLS LAST,
    order_status NULLS LAST, order_purchase_timestamp NULLS LAST, order_approved_at NULLS LAST,
    order_delivered_carrier_date NULLS LAST, order_delivered_customer_date NULLS LAST,
    order_estimated_delivery_date NULLS LAST) AS place
  FROM days JOIN valid ON order_id = id AND ingestion_date <= day),
winners AS (
  SELECT * EXCLUDE (id, place, ingestion_date), row(customer_id, order_status, order_purchase_timestamp, order_approved_at,
    order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date) AS v
  FROM ranked WHERE place = 1),
compared AS (SELECT *, row_number() OVER w AS nth, lag(v) OVER w AS earlier FROM winners WINDOW w AS (PARTITION BY order_id ORDER BY day))
SELECT * EXCLUDE (day, v, nth, earlier), day AS valid_from, lead(day) OVER (PARTITION BY order_id ORDER BY day) AS valid_to
FROM compared WHERE nth = 1 OR v IS DISTINCT FROM earlier"""

PRODUCTS_BOUGHT_TOGETHER_SQL = with_clean("orders", "order_items", "products") + """,
lines AS (
  SELECT DISTINCT o.order_id, i.product_id FROM clean_order_items i JOIN clean_orders o ON i.order_id = o.order_id
  JOIN clean_products p ON i.product_id = p.product_id),
n AS (SELECT product_id, COUNT(*) AS orders FROM lines GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders_together, any_value(a.orders) AS orders_a,
       any_value(b.orders) AS orders_b,
       COUNT(*) * (SELECT COUNT(DISTINCT order_id) FROM lines)::DOUBLE / (any_value(a.orders)::DOUBLE * any_value(b.orders)) AS lift
FROM lines x JOIN lines y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN n a ON a.product_id = x.product_id JOIN n b ON b.product_id = y.product_id
GROUP BY 1, 2"""

BATCH_VOLUME_ANOMALIES_SQL = "WITH batches AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, ingestion_date FROM {t}" for t in _RAW_COLUMNS
) + """),
days AS (
  SELECT table_name, first, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS ingestion_date
  FROM (SELECT table_name, min(ingestion_date) AS first, max(ingestion_date) AS last FROM batches GROUP BY 1)),
daily AS (
  SELECT d.table_name, d.first, d.ingestion_date, COUNT(b.ingestion_date) AS rows
  FROM days d LEFT JOIN batches b USING (table_name, ingestion_date) GROUP BY 1, 2, 3),
judged AS (
  SELECT d.table_name, d.ingestion_date, d.rows, median(e.rows) AS typical_rows
  FROM daily d JOIN daily e ON e.table_name = d.table_name AND e.ingestion_date BETWEEN d.ingestion_date - 28 AND d.ingestion_date - 1
  WHERE d.ingestion_date >= d.first + 28 GROUP BY 1, 2, 3)
SELECT *, CASE WHEN rows = 0 THEN 'missing' WHEN rows < typical_rows / 2 THEN 'low' ELSE 'high' END AS anomaly
FROM judged WHERE typical_rows > 0 AND (rows < typical_rows / 2 OR rows > 2 * typical_rows)"""

CUSTOMER_COHORT_RETENTION_SQL = with_clean("customers", "orders") + """,
placed AS (
  SELECT c.customer_unique_id AS person, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
  FROM clean_orders o JOIN clean_customers c ON o.customer_id = c.customer_id WHERE o.order_purchase_timestamp IS NOT NULL),
firsts AS (SELECT person, min(month) AS cohort_month FROM placed GROUP BY 1),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, any_value(cohort_size) AS cohort_size,
       COUNT(DISTINCT person) AS active_customers, COUNT(*) AS orders, COUNT(DISTINCT person) / any_value(cohort_size) AS retention
FROM placed JOIN firsts USING (person) JOIN sizes USING (cohort_month) GROUP BY 1, 2"""

PAYMENT_RECONCILIATION_SQL = with_clean("orders", "order_items", "payments") + f""",
cost AS (SELECT order_id, {money_sum("(price + freight_value)")} AS items_total FROM clean_order_items GROUP BY order_id),
paid AS (SELECT order_id, {money_sum("payment_value")} AS paid_total FROM clean_payments GROUP BY order_id),
totals AS (
  SELECT o.order_id, order_status, items_total, paid_total, coalesce(paid_total, 0) - coalesce(items_total, 0) AS gap,
         c.order_id IS NULL AS no_items, p.order_id IS NULL AS unpaid
  FROM clean_orders o LEFT JOIN cost c ON c.order_id = o.order_id LEFT JOIN paid p ON p.order_id = o.order_id),
judged AS (
  SELECT *, CASE WHEN NOT isfinite(gap) THEN 'unknown' WHEN no_items THEN 'no_items' WHEN unpaid THEN 'unpaid'
                 WHEN abs(gap) < 0.005 THEN 'matched' WHEN gap > 0 THEN 'overpaid' ELSE 'underpaid' END AS outcome
  FROM totals)
SELECT order_id, order_status, items_total, paid_total,
       CASE outcome WHEN 'matched' THEN 0.0::DOUBLE WHEN 'unknown' THEN NULL ELSE gap END AS difference, outcome
FROM judged"""

DELIVERY_PERFORMANCE_SQL = with_clean("customers", "orders") + """
SELECT order_year, order_month, customer_state, COUNT(*) AS orders, COUNT(order_delivered_customer_date) AS delivered_orders,
       COUNT(*) FILTER (order_delivered_customer_date > order_estimated_delivery_date) AS late_orders,
       AVG((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6) AS avg_delivery_days
FROM clean_orders o LEFT JOIN clean_customers c ON c.customer_id = o.customer_id
GROUP BY ALL"""

SELLER_SCORECARD_SQL = with_clean("orders", "order_items") + f"""
SELECT seller_id, COUNT(DISTINCT i.order_id) AS orders, COUNT(*) AS items, {money_sum("price")} AS item_revenue,
       COUNT(*) FILTER (order_delivered_carrier_date IS NOT NULL AND shipping_limit_date IS NOT NULL) AS shipped_items,
       COUNT(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS late_items
FROM clean_order_items i LEFT JOIN clean_orders o ON o.order_id = i.order_id
GROUP BY seller_id"""

SALES_CUBE_SQL = with_clean("customers", "orders", "order_items", "products") + f""",
lines AS (
  SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month, customer_state, product_category_name,
         o.order_id, customer_unique_id, price + freight_value AS total_price
  FROM clean_order_items i JOIN clean_orders o ON o.order_id = i.order_id JOIN clean_products p ON p.product_id = i.product_id
  LEFT JOIN clean_customers c ON c.customer_id = o.customer_id)
SELECT grouping(purchase_month) = 0 AS by_month, grouping(customer_state) = 0 AS by_state,
       grouping(product_category_name) = 0 AS by_category, purchase_month, customer_state, product_category_name,
       COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT customer_unique_id) AS customers, COUNT(*) AS items,
       {money_sum("total_price")} AS revenue
FROM lines GROUP BY CUBE (purchase_month, customer_state, product_category_name)"""

_JOB_EVENTS = """
job_events AS (
  SELECT DISTINCT event_id, event_time AT TIME ZONE 'UTC' AS event_time, detail.job_name AS job_name,
         detail.job_run_id AS job_run_id, detail.state AS state, detail.message AS message,
         detail.execution_seconds AS execution_seconds
  FROM job_runs WHERE source = 'lake.jobs' AND detail_type = 'Job State Change')"""

_WINDOWED = _JOB_EVENTS + """,
windowed AS (
  SELECT *, make_timestamp(CAST(floor(epoch_us(event_time) / 300000000) * 300000000 AS BIGINT)) AS window_start
  FROM job_events WHERE state IN ('SUCCEEDED', 'FAILED', 'TIMEOUT', 'STOPPED'))"""

JOB_FAILURE_ALERTS_SQL = "WITH" + _JOB_EVENTS + """
SELECT event_id, event_time, job_name, job_run_id, state, message
FROM job_events WHERE state IN ('FAILED', 'TIMEOUT', 'STOPPED')"""

JOB_SUCCESS_COUNTS_SQL = "WITH" + _WINDOWED + """
SELECT window_start, window_start + INTERVAL 300 SECOND AS window_end, job_name, COUNT(*) AS succeeded
FROM windowed WHERE state = 'SUCCEEDED' GROUP BY window_start, job_name"""

JOB_FAILURE_COUNTS_SQL = "WITH" + _WINDOWED + """
SELECT window_start, window_start + INTERVAL 300 SECOND AS window_end, job_name, COUNT(*) AS failed
FROM windowed WHERE state = 'FAILED' GROUP BY window_start, job_name"""

JOB_AVG_DURATION_SQL = "WITH" + _WINDOWED + """
SELECT window_start, window_start + INTERVAL 300 SECOND AS window_end, job_name, COUNT(*) AS runs,
       AVG(execution_seconds) AS avg_execution_seconds
FROM windowed WHERE execution_seconds IS NOT NULL GROUP BY window_start, job_name"""

JOB_MONITOR_DASHBOARD_SQL = "WITH" + _WINDOWED + """
SELECT window_start, job_name, COUNT(*) FILTER (WHERE state = 'SUCCEEDED') AS succeeded,
       COUNT(*) FILTER (WHERE state = 'FAILED') AS failed, AVG(execution_seconds) AS avg_execution_seconds
FROM windowed GROUP BY window_start, job_name"""

JOB_RUN_OUTCOMES_SQL = "WITH" + _JOB_EVENTS + """,
runs AS (SELECT job_run_id, MIN(job_name) AS job_name, MIN(event_time) AS started_at
         FROM job_events WHERE job_run_id IS NOT NULL GROUP BY job_run_id),
finals AS (
  SELECT job_run_id, state, event_time, execution_seconds,
         row_number() OVER (PARTITION BY job_run_id ORDER BY event_time DESC, event_id DESC) AS rn
  FROM job_events WHERE job_run_id IS NOT NULL AND state IN ('SUCCEEDED', 'FAILED', 'TIMEOUT', 'STOPPED'))
SELECT r.job_run_id, r.job_name, r.started_at, f.state AS final_state, f.event_time AS ended_at,
       f.execution_seconds
FROM runs r LEFT JOIN finals f ON f.job_run_id = r.job_run_id AND f.rn = 1"""

JOB_INCIDENTS_SQL = "WITH" + _JOB_EVENTS + """,
outcomes AS (
  SELECT *, COUNT(*) FILTER (state = 'SUCCEEDED') OVER (PARTITION BY job_name ORDER BY event_time, event_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS successes
  FROM job_events WHERE job_name IS NOT NULL AND state IN ('FAILED', 'TIMEOUT', 'STOPPED', 'SUCCEEDED')),
incidents AS (
  SELECT job_name, arg_min(event_id, (event_time, event_id)) FILTER (state <> 'SUCCEEDED') AS first_event_id,
    min(event_time) FILTER (state <> 'SUCCEEDED') AS started_at, max(event_time) FILTER (state <> 'SUCCEEDED') AS last_failure_at,
    COUNT(*) FILTER (state <> 'SUCCEEDED') AS failures, max((event_time, event_id, state, message)) FILTER (state <> 'SUCCEEDED') AS latest,
    min(event_time) FILTER (state = 'SUCCEEDED') AS resolved_at
  FROM outcomes GROUP BY job_name, successes)
SELECT first_event_id, job_name, started_at, last_failure_at, failures, latest[3] AS last_state, latest[4] AS last_message, resolved_at
FROM incidents WHERE failures > 0"""

_ARRIVALS = r"""
arrivals AS (
  SELECT DISTINCT event_id, event_time AT TIME ZONE 'UTC' AS event_time,
         regexp_extract(detail.object.key, '^(customers|orders|order_items|payments|products)/ingestion_date=(\d{4}-\d{2}-\d{2})/([^/]+)$', 1) AS table_name,
         TRY_CAST(regexp_extract(detail.object.key, '^(customers|orders|order_items|payments|products)/ingestion_date=(\d{4}-\d{2}-\d{2})/([^/]+)$', 2) AS DATE) AS batch_date,
         detail.object.key AS object_key, detail.object.size AS object_size
  FROM object_events
  WHERE source = 'lake.storage' AND detail_type = 'Object Created' AND detail.bucket.name = 'tl-raw-zone'
    AND detail.object.size > 0
    AND regexp_matches(detail.object.key, '^(customers|orders|order_items|payments|products)/ingestion_date=(\d{4}-\d{2}-\d{2})/([^/]+)$'))"""

SKIP_EMPTY_FILES_SQL = "WITH" + _ARRIVALS + "\nSELECT * FROM arrivals"

REFRESH_ON_ARRIVAL_SQL = with_clean("customers", "orders", "order_items", "payments", "products") + "," + (
    _ARRIVALS
) + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, COUNT(*) AS rows FROM {cte} WHERE EXISTS (SELECT 1 FROM arrivals)"
    for n, cte in _COUNTS_OF_CLEAN.items()
)

STREAM_ORDERS_UPSERT_SQL = CLEAN_ORDERS_SQL

# Reference SQL by job name.
BY_JOB: dict[str, str] = {
    "job_incidents": JOB_INCIDENTS_SQL,
    "orders_history": ORDERS_HISTORY_SQL,
    "payment_reconciliation": PAYMENT_RECONCILIATION_SQL,
    "delivery_performance": DELIVERY_PERFORMANCE_SQL,
    "seller_scorecard": SELLER_SCORECARD_SQL,
    "sales_cube": SALES_CUBE_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "batch_volume_anomalies": BATCH_VOLUME_ANOMALIES_SQL,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
    "clean_customers": CLEAN_CUSTOMERS_SQL,
    "clean_orders": CLEAN_ORDERS_SQL,
    "clean_order_items": CLEAN_ORDER_ITEMS_SQL,
    "clean_payments": CLEAN_PAYMENTS_SQL,
    "clean_products": CLEAN_PRODUCTS_SQL,
    "typed_order_items_scan": TYPED_ORDER_ITEMS_SCAN_SQL,
    "typed_payments_scan": TYPED_PAYMENTS_SCAN_SQL,
    "typed_products_scan": TYPED_PRODUCTS_SCAN_SQL,
    "normalize_order_timestamps": NORMALIZE_ORDER_TIMESTAMPS_SQL,
    "customer_orders_summary": CUSTOMER_ORDERS_SUMMARY_SQL,
    "customer_summary_by_person": CUSTOMER_SUMMARY_BY_PERSON_SQL,
    "order_details_enriched": ORDER_DETAILS_ENRICHED_SQL,
    "order_details_item_grain": ORDER_DETAILS_ITEM_GRAIN_SQL,
    "sales_metrics": SALES_METRICS_SQL,
    "monthly_category_revenue": MONTHLY_CATEGORY_REVENUE_SQL,
    "payment_type_mix": PAYMENT_TYPE_MIX_SQL,
    "late_order_batches": LATE_ORDER_BATCHES_SQL,
    "order_fanout_check": ORDER_FANOUT_CHECK_SQL,
    "analyst_summary_view": ANALYST_SUMMARY_VIEW_SQL,
    "analyst_sales_metrics_view": ANALYST_SALES_METRICS_VIEW_SQL,
    "effective_column_grants": EFFECTIVE_COLUMN_GRANTS_SQL,
    "raw_retention_orders": RAW_RETENTION_ORDERS_SQL,
    "processed_retention_orders": PROCESSED_RETENTION_ORDERS_SQL,
    "partition_pruned_orders": PARTITION_PRUNED_ORDERS_SQL,
    "repair_partitions": REPAIR_PARTITIONS_SQL,
    "orders_volume_report": ORDERS_VOLUME_REPORT_SQL,
    "customer_data_quality_report": CUSTOMER_DATA_QUALITY_REPORT_SQL,
    "data_freshness_report": DATA_FRESHNESS_REPORT_SQL,
    "raw_customer_data_quality": RAW_CUSTOMER_DATA_QUALITY_SQL,
    "raw_null_profile": RAW_NULL_PROFILE_SQL,
    "duplicate_keys_report": DUPLICATE_KEYS_REPORT_SQL,
    "quarantine_invalid_rows": QUARANTINE_INVALID_ROWS_SQL,
    "validation_summary": VALIDATION_SUMMARY_SQL,
    "resent_key_changes": RESENT_KEY_CHANGES_SQL,
    "orphan_references": ORPHAN_REFERENCES_SQL,
    "ingestion_batch_volume": INGESTION_BATCH_VOLUME_SQL,
    "raw_table_freshness": RAW_TABLE_FRESHNESS_SQL,
    "refresh_curated": REFRESH_CURATED_SQL,
    "refresh_lake": REFRESH_LAKE_SQL,
    "register_lake_tables": REGISTER_LAKE_TABLES_SQL,
    "refresh_report_tables": REFRESH_REPORT_TABLES_SQL,
    "job_failure_alerts": JOB_FAILURE_ALERTS_SQL,
    "job_success_counts": JOB_SUCCESS_COUNTS_SQL,
    "job_failure_counts": JOB_FAILURE_COUNTS_SQL,
    "job_avg_duration": JOB_AVG_DURATION_SQL,
    "job_monitor_dashboard": JOB_MONITOR_DASHBOARD_SQL,
    "job_run_outcomes": JOB_RUN_OUTCOMES_SQL,
    "skip_empty_files": SKIP_EMPTY_FILES_SQL,
    "refresh_on_arrival": REFRESH_ON_ARRIVAL_SQL,
    "stream_orders_upsert": STREAM_ORDERS_UPSERT_SQL,
}
