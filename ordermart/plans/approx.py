"""Approximate profiles for very large histories, with bounded memory.

Quartiles use Spark's ``percentile_approx`` (a Greenwald-Khanna style
summary): each group keeps a summary whose size depends on the accuracy, not
on the rows, and the returned quantile is a value present in the data whose
rank is within ``1/accuracy`` of the exact rank. Distinct counts use
HyperLogLog++ (``approx_count_distinct``) with a chosen relative standard
deviation. Both merge partial summaries map-side, so a state or month holding
a large share of the rows costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profiling as P
from ..operators.profiling import from_micros, to_micros, unpivot_struct
from ..sources.schemas import ORDER_TIME_COLUMNS
from ..sources.tables import read_raw
from .model import Mart

# Rank error 1/accuracy = 0.0001 of the group's rows.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01


def approx_quartiles(col: str, accuracy: int = QUANTILE_ACCURACY):
    return F.percentile_approx(col, [0.25, 0.5, 0.75], accuracy)


def approx_delivery_quartiles(spark: SparkSession, source_dir: str,
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of delivery days per customer state, delivered orders only."""
    m = Mart(spark, source_dir)
    o = (m.fact_orders.where((F.col("order_status") == "delivered")
                             & F.col("delivery_time_days").isNotNull())
         .select("customer_id", "delivery_time_days"))
    c = m.raw("customers").select(F.col("customer_id").alias("_cid"), "customer_state")
    g = (o.join(c, o["customer_id"] == c["_cid"], "inner")
          .groupBy("customer_state")
          .agg(F.count(F.lit(1)).alias("order_count"),
               approx_quartiles("delivery_time_days", accuracy).alias("q")))
    return g.select("customer_state", "order_count", F.col("q")[0].alias("p25"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
                    ).orderBy("customer_state")


def approx_unique_customers_by_month(spark: SparkSession, source_dir: str,
                                     rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact orders and approximate distinct people per purchase month."""
    m = Mart(spark, source_dir)
    o = m.fact_orders.where(m.in_calendar()).select("customer_id", "order_date_key")
    c = m.raw("customers").select(F.col("customer_id").alias("_cid"), "customer_unique_id")
    d = F.col("order_date_key")
    return (o.join(c, o["customer_id"] == c["_cid"], "inner")
             .groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
             .agg(F.count(F.lit(1)).alias("order_count"),
                  F.approx_count_distinct("customer_unique_id", rsd).cast("double")
                  .alias("approx_unique_customers"))
             .orderBy("year", "month"))


def approx_price_outliers(spark: SparkSession, source_dir: str,
                          accuracy: int = QUANTILE_ACCURACY, k: float = 1.5) -> DataFrame:
    """Upper IQR fence on item price from approximate quartiles, and rows above it."""
    items = read_raw(spark, source_dir, "order_items").where(F.col("price").isNotNull())
    q = items.agg(F.count(F.lit(1)).alias("row_count"),
                  F.percentile_approx("price", [0.25, 0.75], accuracy).alias("q"))
    q = q.select("row_count", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p75"))
    q = q.select("*", (F.col("p75") + k * (F.col("p75") - F.col("p25"))).alias("fence"))
    with_fence = P.attach_scalars(items, q.select("fence"))
    above = with_fence.agg(F.count_if(F.col("price") > F.col("fence")).alias("outlier_count"))
    return P.attach_scalars(q, above).select("row_count", "p25", "p75", "fence",
                                             "outlier_count")


def approx_describe_temporal(spark: SparkSession, source_dir: str,
                             accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count, min and max and approximate quartiles of the five order times."""
    o = Mart(spark, source_dir).clean_orders
    aggs = []
    for c in ORDER_TIME_COLUMNS:
        aggs += [F.count(c).alias(f"{c}__n"), F.min(c).alias(f"{c}__min"),
                 F.max(c).alias(f"{c}__max"),
                 F.percentile_approx(to_micros(F.col(c)), [0.25, 0.5, 0.75], accuracy)
                 .alias(f"{c}__q")]
    one = o.agg(*aggs)
    items = [F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("count"),
        F.col(f"{c}__min").alias("min"),
        from_micros(F.col(f"{c}__q")[0]).alias("p25"),
        from_micros(F.col(f"{c}__q")[1]).alias("p50"),
        from_micros(F.col(f"{c}__q")[2]).alias("p75"),
        F.col(f"{c}__max").alias("max")) for c in ORDER_TIME_COLUMNS]
    return unpivot_struct(one, [], items)
