"""Daily revenue kept up to date while orders and items stream in.

An item may arrive before its order or long after it, so there is no
lateness bound to expire state with. Both streams add to one stored row per order
(purchase date; item money and items), and the daily totals of every month they touch are renewed. A late item therefore
changes the day of its order's purchase, a repeated order row counts once,
and an item whose order never arrives never counts. Money is kept as exact cents plus a sub-cent
remainder, so sums over batches equal sums over rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import date_key, parse_time
from .batches import arriving, run_batches
from .order_state import OrderState

VALUES = {"order_date_key": "date"}
SUMS = {"cents": "long", "rest": "double", "priced": "long", "items": "long"}


def _order_dates(batch: DataFrame) -> DataFrame:
    dated = batch.select("order_id", date_key(parse_time("order_purchase_timestamp")).alias("order_date_key")).distinct()
    return dated.select("*", F.lit(True).alias("has_order"), *[F.lit(0).cast(kind).alias(c) for c, kind in SUMS.items()])


def _item_money(batch: DataFrame) -> DataFrame:
    total = F.col("price") + F.col("freight_value")
    cents = F.rint(total * 100)
    return batch.where("order_id IS NOT NULL").groupBy("order_id").agg(
        F.lit(None).cast("date").alias("order_date_key"), F.lit(False).alias("has_order"),
        F.sum(cents.cast("long")).alias("cents"), F.sum(total - cents / 100).alias("rest"),
        F.count(total).alias("priced"), F.count(F.lit(1)).alias("items"))


def _daily_totals(orders: DataFrame) -> DataFrame:
    sold = orders.where("has_order AND order_date_key IS NOT NULL AND items > 0")
    money = F.sum("cents").cast("double") / 100 + F.sum("rest")
    return sold.groupBy("month", "order_date_key").agg(
        F.when(F.sum("priced") > 0, money).alias("total_revenue"), F.count(F.lit(1)).alias("order_count"))


def revenue_state(state_dir: str) -> OrderState:
    """The stored orders and daily totals at ``state_dir``."""
    return OrderState(os.path.join(state_dir, "revenue"), VALUES, SUMS, "order_date_key", _daily_totals)


def run_daily_revenue_streams(spark: SparkSession, orders_landing: str, items_landing: str,
                              state_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Start (or resume) both streams and run them until they have caught up."""
    state = revenue_state(state_dir)
    for table, landing, reduce in (("order_headers", orders_landing, _order_dates), ("order_items", items_landing, _item_money)):
        run_batches(arriving(spark, table, landing, max_files_per_trigger), os.path.join(state_dir, f"_checkpoint_{table}"),
                    lambda batch, number: state.merge(batch.sparkSession, f"{table}-{number}", reduce(batch)))


def daily_revenue_view(spark: SparkSession, state_dir: str) -> DataFrame:
    """Daily revenue and distinct orders with items, from everything merged so far."""
    return revenue_state(state_dir).read_totals(
        spark, "order_date_key date, total_revenue double, order_count long").orderBy("order_date_key")
