"""Incremental merge of arriving orders, payments and reviews into a stored
order fact keyed by order id.

Payments and reviews are kept as additive sums (cents and remainder, rows,
scores), from which the fact derives totals and means: it equals a full
rebuild over all rows merged so far. ``order_state`` says how batches are
stored: a stopped merge loses nothing, and one that is repeated changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import clean_orders
from ..session import work_dir
from .order_state import OrderState

ORDER_COLUMNS = {"customer_id": "string", "order_status": "string", "order_purchase_timestamp": "timestamp_ntz",
                 "order_delivered_customer_date": "timestamp_ntz", "delivery_time_days": "double"}
SUM_COLUMNS = {"pay_cents": "long", "pay_rest": "double", "pay_rows": "long", "pay_values": "long",
               "score_sum": "long", "score_n": "long", "review_rows": "long"}

FACT_COLUMNS = ("order_id", "order_status", "delivery_time_days", "total_payment_value",
                "payment_count", "avg_review_score", "review_count")


def order_fact(table_dir: str) -> OrderState:
    """The stored order fact at ``table_dir``."""
    return OrderState(table_dir, ORDER_COLUMNS, SUM_COLUMNS, "order_purchase_timestamp")


def batch_contributions(orders: DataFrame, payments: DataFrame,
                        reviews: DataFrame) -> DataFrame:
    """One row per order id touched by the batch, with its additive roll-ups."""
    o = (clean_orders(orders).select("order_id", *ORDER_COLUMNS)
         .distinct().withColumn("has_order", F.lit(True)))
    v = F.nanvl("payment_value", F.lit(None).cast("double"))
    cents = F.rint(v * 100)
    p = (payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum(cents.cast("long")).alias("pay_cents"), F.sum(v - cents / 100).alias("pay_rest"),
        F.count(F.lit(1)).alias("pay_rows"), F.count(v).alias("pay_values")))
    s = F.col("review_score").cast("long")
    r = (reviews.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum(s).alias("score_sum"), F.count(s).alias("score_n"),
        F.count(F.lit(1)).alias("review_rows")))
    joined = o.join(p, "order_id", "full").join(r, "order_id", "full")
    return joined.select("order_id", *ORDER_COLUMNS, "has_order", *SUM_COLUMNS)


def merge_batch(spark: SparkSession, table_dir: str, batch_id: str, orders: DataFrame,
                payments: DataFrame, reviews: DataFrame) -> int:
    """Merge one batch into the order fact at ``table_dir``; returns the number
    of orders it touched, or 0 if the table has it already."""
    return order_fact(table_dir).merge(spark, batch_id, batch_contributions(orders, payments, reviews))


def order_fact_view(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored order fact: one row per order id with payment and review roll-ups."""
    s = order_fact(table_dir).orders(spark).where(F.col("has_order"))
    return s.select(
        "order_id", "order_status", "delivery_time_days",
        F.when(F.col("pay_values") > 0, F.col("pay_cents").cast("double") / 100
               + F.col("pay_rest")).alias("total_payment_value"),
        F.when(F.col("pay_rows") > 0, F.col("pay_rows")).alias("payment_count"),
        F.when(F.col("score_n") > 0, F.col("score_sum") / F.col("score_n"))
         .alias("avg_review_score"),
        F.when(F.col("review_rows") > 0, F.col("review_rows")).alias("review_count"))


def default_table_dir(spark: SparkSession) -> str:
    return work_dir(spark, "ordermart", "fact_orders_incremental")
