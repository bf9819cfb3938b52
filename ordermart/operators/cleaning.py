"""Cleaning: parse times and add anomaly flags, never dropping a row.

Every flag is true or false, never null: a rule whose inputs are missing is
false. Only the review flag needs a shuffle (to count rows per review id);
the rest are row-level expressions that stay inside one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import elapsed_days, micros_between, parse_time
from ..sources.schemas import CLEAN_TABLES, FLAG_COLUMNS, ORDER_TIME_COLUMNS

SUSPICIOUS_APPROVAL_DAYS = 7
EXTREME_DELAY_DAYS = 60
DELIVERED = "delivered"


def _flag(rule) -> F.Column:
    return F.coalesce(rule, F.lit(False))


def clean_orders(orders: DataFrame, suspicious_days: int = SUSPICIOUS_APPROVAL_DAYS,
                 extreme_days: int = EXTREME_DELAY_DAYS) -> DataFrame:
    """Parse the five order times and add the delivery and approval columns.

    - delivery_date_missing_flag: status exactly 'delivered' and no valid delivery time;
    - approval_date_suspicious_flag: approval more than ``suspicious_days`` after
      carrier hand-over (exactly that many days is not suspicious);
    - delivery_time_days: whole elapsed days from purchase to delivery, floored;
    - extreme_delivery_delay_flag: delivery_time_days above ``extreme_days``, any status.
    """
    parsed = orders.select(
        "order_id", "customer_id", "order_status",
        *[parse_time(c).alias(c) for c in ORDER_TIME_COLUMNS])
    days = elapsed_days("order_purchase_timestamp", "order_delivered_customer_date")
    gap = micros_between("order_delivered_carrier_date", "order_approved_at")
    return parsed.select(
        "*",
        _flag((F.col("order_status") == DELIVERED)
              & F.col("order_delivered_customer_date").isNull()
              ).alias("delivery_date_missing_flag"),
        _flag(gap > F.lit(suspicious_days * 86_400_000_000)).alias("approval_date_suspicious_flag"),
        days.alias("delivery_time_days"),
        _flag(days > extreme_days).alias("extreme_delivery_delay_flag"),
    )


def clean_order_items(items: DataFrame) -> DataFrame:
    """Parse the shipping limit time; every other value and row is kept."""
    return items.select(
        "order_id", "order_item_id", "product_id", "seller_id",
        parse_time("shipping_limit_date").alias("shipping_limit_date"),
        "price", "freight_value")


def repeated_key_marks(df: DataFrame, key: str, mark: str) -> DataFrame:
    """Distinct values of ``key`` on two or more rows, with a true ``mark`` column.

    Counting is a grouped aggregate with map-side partial counts, so a key
    holding a large share of the rows costs no more than any other key.
    """
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
              .where(F.col("_rows") > 1)
              .select(F.col(key).alias(f"_{key}"), F.lit(True).alias(mark)))


def clean_order_reviews(reviews: DataFrame) -> DataFrame:
    """Parse review times and mark every row whose review id repeats.

    All members of a repeated id are marked, not only the later ones; null
    ids form one group. The repeated ids are joined back null-safely; with
    adaptive execution a small id set is broadcast and a hot id's partition
    is split.
    """
    parsed = reviews.select(
        "review_id", "order_id", "review_score", "review_comment_title",
        "review_comment_message",
        parse_time("review_creation_date").alias("review_creation_date"),
        parse_time("review_answer_timestamp").alias("review_answer_timestamp"))
    marks = repeated_key_marks(reviews, "review_id", "_shared")
    joined = parsed.join(marks, parsed["review_id"].eqNullSafe(marks["_review_id"]), "left")
    return joined.select(*[parsed[c] for c in parsed.columns],
                         _flag(F.col("_shared")).alias("shared_review_id_flag"))


def clean_products(products: DataFrame) -> DataFrame:
    """Add the zero-weight and missing-category flags; nothing is imputed."""
    return products.select(
        "*",
        _flag(F.col("product_weight_g") == 0).alias("zero_weight_flag"),
        _flag(F.col("product_category_name").isNull()).alias("missing_category_flag"))


def clean_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight clean tables; customers, sellers, payments and the
    category translation pass through unchanged."""
    cleaners = {
        "order_headers": clean_orders,
        "order_items": clean_order_items,
        "order_reviews": clean_order_reviews,
        "products": clean_products,
    }
    return {t: cleaners.get(t, lambda df: df)(raw[t]) for t in CLEAN_TABLES}


def flag_totals(clean: dict[str, DataFrame]) -> DataFrame:
    """One row per flag: rows where it is true and the table's row count.

    Each table is scanned once; all its flags are counted in one aggregate.
    """
    parts = []
    for table, flags in FLAG_COLUMNS.items():
        agg = clean[table].agg(
            F.count(F.lit(1)).alias("table_rows"),
            *[F.count_if(F.col(f)).alias(f) for f in flags])
        stacked = agg.select(
            F.lit(table).alias("table_name"),
            F.explode(F.array(*[
                F.struct(F.lit(f).alias("flag_name"), F.col(f).alias("flagged_rows"))
                for f in flags])).alias("s"),
            "table_rows")
        parts.append(stacked.select("table_name", "s.flag_name", "s.flagged_rows",
                                    "table_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
