"""Star-schema builders: four dimensions, the calendar and two facts.

Grain and join discipline:

- ``fact_orders`` has one row per order. Payments and reviews are rolled up
  to the order *before* joining, so nothing fans out and each roll-up
  shuffles one row per order; both roll-ups come out hash-partitioned on
  ``order_id`` and join the orders without a further exchange of their own.
- ``fact_order_items`` keeps every item of a known order; repeated order rows
  (exact copies) are collapsed first so an item is never doubled.
- The calendar is generated from its bounds with ``range``, so its size is
  known from the arguments alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import labels as L
from ..functions.blanks import money_sum
from ..functions.times import calendar_days, date_key

CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2018, 12, 31)
UNKNOWN_CATEGORY = "unknown"


def _date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def dim_customers(customers: DataFrame) -> DataFrame:
    """One row per customer id, with the map label state + ', Brazil'."""
    return customers.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state",
        L.state_location("customer_state").alias("state_location"))


def dim_sellers(sellers: DataFrame) -> DataFrame:
    return sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def dim_products(clean_products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with the English category; null and untranslated both become 'unknown'.

    The translation is a small lookup with a unique key; the optimizer
    broadcasts it when its measured size is under the broadcast threshold
    and shuffles otherwise.
    """
    tr = translation.select(
        F.col("product_category_name").alias("_cat"),
        F.col("product_category_name_english").alias("_english"))
    p = clean_products
    return (p.join(tr, p["product_category_name"] == tr["_cat"], "left")
             .select("product_id", "product_category_name",
                     F.coalesce(F.col("_english"), F.lit(UNKNOWN_CATEGORY))
                      .alias("product_category_english"),
                     "product_weight_g", "product_length_cm", "product_height_cm",
                     "product_width_cm", "zero_weight_flag", "missing_category_flag"))


def calendar_days_between(start: dt.date | str = CALENDAR_START,
                          end: dt.date | str = CALENDAR_END) -> int:
    return (_date(end) - _date(start)).days + 1


def dim_date(spark: SparkSession, start: dt.date | str = CALENDAR_START,
             end: dt.date | str = CALENDAR_END) -> DataFrame:
    """One row per day from start to end inclusive (2016-2018 gives 1,096)."""
    start_d = _date(start)
    n = calendar_days_between(start_d, end)
    d = F.date_add(F.lit(start_d), F.col("id").cast("int"))
    days = spark.range(0, max(n, 0), 1, 1).select(d.alias("date_key"))
    return calendar_attributes(days, "date_key")


def calendar_attributes(df: DataFrame, date_col: str = "date_key") -> DataFrame:
    """Add the calendar attributes of a date column, with the labels and sort
    keys the dashboards use (weekday number Monday = 1, 'Jan', 'Q1')."""
    d = F.col(date_col)
    return df.select(
        "*",
        F.year(d).alias("year"), F.month(d).alias("month"),
        L.month_name(d).alias("month_name"), F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"), L.weekday_name(d).alias("weekday_name"),
        L.is_weekend(d).alias("is_weekend"), L.weekday_number(d).alias("weekday_number"),
        L.month_abbr(d).alias("month_abbr"), L.quarter_label(F.quarter(d)).alias("quarter_label"))


def distinct_orders(clean_orders: DataFrame) -> DataFrame:
    """One row per order id.

    Rows sharing an order id are exact copies, so any copy stands for the
    order. Keeping one row per id lets the optimizer prune every column a
    consumer does not use, so scans and shuffles carry only what is needed;
    the per-id aggregation runs map-side, so many copies of one order
    collapse before the shuffle. Callers that already hold a narrow
    projection can use ``distinct()`` (a hash aggregation) instead."""
    return clean_orders.dropDuplicates(["order_id"])


def items_with_orders(clean_items: DataFrame, clean_orders: DataFrame, *columns: str) -> DataFrame:
    """Items of known orders, each with these ``columns`` of its order."""
    # a narrow projection: copies collapse by a hash aggregation
    orders = clean_orders.select(F.col("order_id").alias("_oid"), *columns).distinct()
    return clean_items.join(orders, clean_items["order_id"] == orders["_oid"], "inner").drop("_oid")


def fact_order_items(clean_items: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Items of known orders with the order's customer, purchase date and item total."""
    items = items_with_orders(clean_items, clean_orders, "customer_id", "order_purchase_timestamp")
    return items.select("order_id", "order_item_id", "product_id", "seller_id", "customer_id",
                        date_key("order_purchase_timestamp").alias("order_date_key"),
                        "price", "freight_value",
                        (F.col("price") + F.col("freight_value")).alias("item_total"),
                        "shipping_limit_date")


def payments_by_order(payments: DataFrame) -> DataFrame:
    """Total paid and number of payment rows per order id (null id is one group)."""
    return payments.groupBy("order_id").agg(
        money_sum("payment_value").alias("total_payment_value"),
        F.count(F.lit(1)).alias("payment_count"))


def reviews_by_order(reviews: DataFrame) -> DataFrame:
    """Mean score as a fraction and number of review rows per order id."""
    return reviews.groupBy("order_id").agg(
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score"),
        F.count(F.lit(1)).alias("review_count"))


ORDER_FACT_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date", "delivery_date_missing_flag",
    "approval_date_suspicious_flag", "delivery_time_days", "extreme_delivery_delay_flag",
    "order_date_key", "total_payment_value", "payment_count", "avg_review_score",
    "review_count",
)


def fact_orders(clean_orders: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order with payment totals and review means attached
    (null, not 0, when an order has no payment or review)."""
    o = distinct_orders(clean_orders).withColumn(
        "order_date_key", date_key("order_purchase_timestamp"))
    pay = payments_by_order(payments).withColumnRenamed("order_id", "_pid")
    rev = reviews_by_order(reviews).withColumnRenamed("order_id", "_rid")
    out = (o.join(pay, o["order_id"] == pay["_pid"], "left")
            .join(rev, o["order_id"] == rev["_rid"], "left"))
    return out.select(*ORDER_FACT_COLUMNS)


def order_labels(fact: DataFrame) -> DataFrame:
    """Per-order labels: promised days, whole review score, speed bucket and sort key."""
    return fact.select(*label_columns(fact_has_id=True))


def label_columns(fact_has_id: bool = True) -> list:
    cols = [F.col("order_id")] if fact_has_id else []
    return cols + [
        calendar_days("order_purchase_timestamp", "order_estimated_delivery_date")
        .alias("estimated_delivery_days"),
        L.review_score_whole("avg_review_score").alias("review_score_whole"),
        L.delivery_bucket("delivery_time_days").alias("delivery_bucket"),
        L.delivery_bucket_sort("delivery_time_days").alias("delivery_bucket_sort"),
    ]


def with_labels(fact: DataFrame) -> DataFrame:
    """The order fact with its label columns added."""
    return fact.select("*", *label_columns(fact_has_id=False))
