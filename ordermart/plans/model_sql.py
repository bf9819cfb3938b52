"""Check SQL (DuckDB dialect) for the clean tables, dimensions and facts.

These statements restate what the Spark jobs compute, over views named
after the raw tables, so that tests can compare the two independently. The
common table expressions are shared by the check SQL of the analytical
queries and measures.
"""

from __future__ import annotations

_TIME_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
DAY_US = 86400000000


def parsed_time_sql(c: str) -> str:
    """SQL for a strictly parsed time column (invalid text gives NULL)."""
    return (f"CASE WHEN regexp_full_match({c}, '{_TIME_RE}') "
            f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")


_ORDER_TIMES = ("order_purchase_timestamp", "order_approved_at",
                "order_delivered_carrier_date", "order_delivered_customer_date",
                "order_estimated_delivery_date")

# Common table expressions: parsed orders, flagged orders, distinct orders,
# the two facts and the product dimension.
MODEL_CTES = f"""
parsed_orders AS (
  SELECT order_id, customer_id, order_status,
         {", ".join(f"{parsed_time_sql(c)} AS {c}" for c in _ORDER_TIMES)}
  FROM order_headers
),
clean_orders AS (
  SELECT *,
    coalesce(order_status = 'delivered' AND order_delivered_customer_date IS NULL, false)
      AS delivery_date_missing_flag,
    coalesce(epoch_us(order_approved_at) - epoch_us(order_delivered_carrier_date)
             > 7 * {DAY_US}, false) AS approval_date_suspicious_flag,
    CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp))
               / {DAY_US}.0) AS DOUBLE) AS delivery_time_days,
    coalesce(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp))
                   / {DAY_US}.0) > 60, false) AS extreme_delivery_delay_flag
  FROM parsed_orders
),
distinct_orders AS (SELECT DISTINCT * FROM clean_orders),
payments_by_order AS (
  SELECT order_id, sum(payment_value) AS total_payment_value, count(*) AS payment_count
  FROM order_payments GROUP BY order_id
),
reviews_by_order AS (
  SELECT order_id, avg(CAST(review_score AS DOUBLE)) AS avg_review_score,
         count(*) AS review_count
  FROM order_reviews GROUP BY order_id
),
fact_orders AS (
  SELECT o.*, CAST(o.order_purchase_timestamp AS DATE) AS order_date_key,
         p.total_payment_value, p.payment_count, r.avg_review_score, r.review_count,
         date_diff('day', CAST(o.order_purchase_timestamp AS DATE),
                   CAST(o.order_estimated_delivery_date AS DATE)) AS estimated_delivery_days,
         CAST(round(r.avg_review_score) AS INTEGER) AS review_score_whole,
         CASE WHEN o.delivery_time_days IS NULL THEN 'Unknown / Not Delivered'
              WHEN o.delivery_time_days <= 7 THEN '0-7 days'
              WHEN o.delivery_time_days <= 14 THEN '8-14 days'
              WHEN o.delivery_time_days <= 30 THEN '15-30 days'
              ELSE '30+ days' END AS delivery_bucket,
         CASE WHEN o.delivery_time_days IS NULL THEN 5
              WHEN o.delivery_time_days <= 7 THEN 1
              WHEN o.delivery_time_days <= 14 THEN 2
              WHEN o.delivery_time_days <= 30 THEN 3
              ELSE 4 END AS delivery_bucket_sort
  FROM distinct_orders o
  LEFT JOIN payments_by_order p ON o.order_id = p.order_id
  LEFT JOIN reviews_by_order r ON o.order_id = r.order_id
),
fact_order_items AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, o.customer_id,
         CAST(o.order_purchase_timestamp AS DATE) AS order_date_key,
         i.price, i.freight_value, i.price + i.freight_value AS item_total,
         {parsed_time_sql("i.shipping_limit_date")} AS shipping_limit_date
  FROM order_items i
  JOIN (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp FROM parsed_orders) o
    ON i.order_id = o.order_id
),
dim_products AS (
  SELECT p.product_id, p.product_category_name,
         coalesce(t.product_category_name_english, 'unknown') AS product_category_english,
         p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
         coalesce(p.product_weight_g = 0, false) AS zero_weight_flag,
         p.product_category_name IS NULL AS missing_category_flag
  FROM products p
  LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
)
"""

CLEAN_ORDERS_SQL = f"WITH {MODEL_CTES} SELECT * FROM clean_orders"

CLEAN_ORDER_ITEMS_SQL = f"""
SELECT order_id, order_item_id, product_id, seller_id,
       {parsed_time_sql("shipping_limit_date")} AS shipping_limit_date, price, freight_value
FROM order_items
"""

CLEAN_ORDER_REVIEWS_SQL = f"""
SELECT r.review_id, r.order_id, r.review_score, r.review_comment_title,
       r.review_comment_message,
       {parsed_time_sql("r.review_creation_date")} AS review_creation_date,
       {parsed_time_sql("r.review_answer_timestamp")} AS review_answer_timestamp,
       count(*) OVER (PARTITION BY r.review_id) > 1 AS shared_review_id_flag
FROM order_reviews r
"""

CLEAN_PRODUCTS_SQL = """
SELECT *, coalesce(product_weight_g = 0, false) AS zero_weight_flag,
       product_category_name IS NULL AS missing_category_flag
FROM products
"""

DIM_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city,
       customer_state, coalesce(customer_state, '') || ', Brazil' AS state_location
FROM customers
"""

DIM_SELLERS_SQL = "SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM sellers"

DIM_PRODUCTS_SQL = f"WITH {MODEL_CTES} SELECT * FROM dim_products"

FACT_ORDER_ITEMS_SQL = f"WITH {MODEL_CTES} SELECT * FROM fact_order_items"

FACT_ORDERS_SQL = f"""WITH {MODEL_CTES}
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date,
       order_estimated_delivery_date, delivery_date_missing_flag,
       approval_date_suspicious_flag, delivery_time_days, extreme_delivery_delay_flag,
       order_date_key, total_payment_value, payment_count, avg_review_score, review_count
FROM fact_orders"""

PAYMENTS_BY_ORDER_SQL = f"WITH {MODEL_CTES} SELECT * FROM payments_by_order"

REVIEWS_BY_ORDER_SQL = f"WITH {MODEL_CTES} SELECT * FROM reviews_by_order"

ORDER_LABELS_SQL = f"""WITH {MODEL_CTES}
SELECT order_id, CAST(estimated_delivery_days AS INTEGER) AS estimated_delivery_days,
       review_score_whole, delivery_bucket, delivery_bucket_sort
FROM fact_orders"""
