"""The seven analytical queries over the star schema.

Revenue always includes freight and every order status. Where a query
groups by a dimension attribute, the fact is aggregated on the dimension key
first when that shrinks the join (top sellers), and skewed keys (one seller
with a tenth of the items, one person with many orders) are absorbed by
map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.blanks import blank_divide, money_sum
from .model import Mart
from .model_sql import MODEL_CTES


def revenue_by_category_of(items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and distinct orders per English category from the item fact and products."""
    p = products.select(F.col("product_id").alias("_pid"), "product_category_english")
    return (items.join(p, items["product_id"] == p["_pid"], "inner")
                 .groupBy("product_category_english")
                 .agg(F.count_distinct("order_id").alias("order_count"),
                      money_sum("item_total").alias("total_revenue"))
                 .orderBy(F.desc("total_revenue"), "product_category_english"))


def revenue_by_category(spark: SparkSession, source_dir: str,
        mart: Mart | None = None) -> DataFrame:
    """Revenue (price + freight) and distinct orders per English category."""
    m = mart or Mart(spark, source_dir)
    return revenue_by_category_of(m.fact_order_items, m.dim_products)


REVENUE_BY_CATEGORY_SQL = f"""WITH {MODEL_CTES}
SELECT p.product_category_english, count(DISTINCT i.order_id) AS order_count,
       sum(i.item_total) AS total_revenue
FROM fact_order_items i JOIN dim_products p ON i.product_id = p.product_id
GROUP BY 1 ORDER BY total_revenue DESC, 1"""


def top_sellers_of(items: DataFrame, sellers: DataFrame, n: int = 10) -> DataFrame:
    """Top-n sellers by revenue: items are aggregated per seller before joining sellers."""
    per_seller = items.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        money_sum("item_total").alias("total_revenue"))
    s = sellers.select(F.col("seller_id").alias("_sid"), "seller_state")
    return (per_seller.join(s, per_seller["seller_id"] == s["_sid"], "inner")
                      .select("seller_id", "seller_state", "order_count", "total_revenue")
                      .orderBy(F.desc("total_revenue"), "seller_id")
                      .limit(n))


def top_sellers(spark: SparkSession, source_dir: str, n: int = 10,
        mart: Mart | None = None) -> DataFrame:
    """The n sellers with the most revenue, ties by seller id."""
    m = mart or Mart(spark, source_dir)
    return top_sellers_of(m.fact_order_items, m.dim_sellers, n)


TOP_SELLERS_SQL = f"""WITH {MODEL_CTES}
SELECT i.seller_id, s.seller_state, count(DISTINCT i.order_id) AS order_count,
       sum(i.item_total) AS total_revenue
FROM fact_order_items i JOIN sellers s ON i.seller_id = s.seller_id
GROUP BY 1, 2 ORDER BY total_revenue DESC, 1 LIMIT 10"""


def delivery_by_state_of(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders per customer state with mean days and extreme-delay share."""
    o = orders.where(F.col("order_status") == "delivered")
    c = customers.select(F.col("customer_id").alias("_cid"), "customer_state")
    g = (o.join(c, o["customer_id"] == c["_cid"], "inner")
          .groupBy("customer_state")
          .agg(F.count(F.lit(1)).alias("total_orders"),
               F.avg("delivery_time_days").alias("avg_delivery_days"),
               F.count_if(F.col("extreme_delivery_delay_flag")).alias("extreme_delay_orders")))
    return (g.select("customer_state", "total_orders", "avg_delivery_days",
                     "extreme_delay_orders",
                     blank_divide("extreme_delay_orders", "total_orders")
                     .alias("extreme_delay_rate"))
             .orderBy(F.desc_nulls_last("avg_delivery_days"), "customer_state"))


def delivery_by_state(spark: SparkSession, source_dir: str,
        mart: Mart | None = None) -> DataFrame:
    """Delivered orders per customer state: mean days and extreme-delay share."""
    m = mart or Mart(spark, source_dir)
    return delivery_by_state_of(m.fact_orders, m.raw("customers"))


DELIVERY_BY_STATE_SQL = f"""WITH {MODEL_CTES}
SELECT c.customer_state, count(*) AS total_orders, avg(o.delivery_time_days) AS avg_delivery_days,
       count(*) FILTER (WHERE o.extreme_delivery_delay_flag) AS extreme_delay_orders,
       count(*) FILTER (WHERE o.extreme_delivery_delay_flag) / count(*) AS extreme_delay_rate
FROM fact_orders o JOIN customers c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered'
GROUP BY 1 ORDER BY avg_delivery_days DESC NULLS LAST, 1"""


def monthly_revenue_of(items: DataFrame, in_calendar) -> DataFrame:
    """Revenue and distinct orders per purchase month of items inside the calendar."""
    d = F.col("order_date_key")
    return (items.where(in_calendar)
                 .groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
                 .agg(F.first(F.date_format(d, "MMMM")).alias("month_name"),
                      money_sum("item_total").alias("total_revenue"),
                      F.count_distinct("order_id").alias("order_count"))
                 .orderBy("year", "month"))


def monthly_revenue(spark: SparkSession, source_dir: str,
        mart: Mart | None = None) -> DataFrame:
    """Revenue and distinct orders per purchase month inside the calendar.

    Reaching the calendar is a date-range filter on the fact, so no join is
    needed and the range can prune stored partitions."""
    m = mart or Mart(spark, source_dir)
    return monthly_revenue_of(m.fact_order_items, m.in_calendar())


MONTHLY_REVENUE_SQL = f"""WITH {MODEL_CTES}
SELECT CAST(year(order_date_key) AS INTEGER) AS year, CAST(month(order_date_key) AS INTEGER) AS month,
       strftime(min(order_date_key), '%B') AS month_name,
       sum(item_total) AS total_revenue, count(DISTINCT order_id) AS order_count
FROM fact_order_items
WHERE order_date_key BETWEEN DATE '2016-01-01' AND DATE '2018-12-31'
GROUP BY 1, 2 ORDER BY 1, 2"""


def payment_breakdown_of(payments: DataFrame) -> DataFrame:
    """Per payment type: rows, distinct orders, value and whole-number mean instalments."""
    inst = F.col("payment_installments")
    g = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
        money_sum("payment_value").alias("total_value"),
        F.sum(inst.cast("long")).alias("_inst_sum"),
        F.count(inst).alias("_inst_n"))
    avg_inst = F.when(F.col("_inst_n") > 0,
                      F.expr("_inst_sum div _inst_n")).cast("int")
    return (g.select("payment_type", "payment_rows", "distinct_orders", "total_value",
                     avg_inst.alias("avg_installments"))
             .orderBy(F.desc_nulls_last("total_value"), "payment_type"))


def payment_breakdown(spark: SparkSession, source_dir: str,
        mart: Mart | None = None) -> DataFrame:
    """Per payment type: rows, distinct orders, value and whole-number mean instalments."""
    return payment_breakdown_of((mart or Mart(spark, source_dir)).raw("order_payments"))


PAYMENT_BREAKDOWN_SQL = """
SELECT payment_type, count(*) AS payment_rows, count(DISTINCT order_id) AS distinct_orders,
       sum(payment_value) AS total_value,
       CAST(sum(payment_installments) // count(payment_installments) AS INTEGER) AS avg_installments
FROM order_payments GROUP BY 1 ORDER BY total_value DESC NULLS LAST, 1"""


def review_by_delivery_bucket_of(labelled_orders: DataFrame) -> DataFrame:
    """Orders and mean per-order score per delivery bucket, by smallest days (unknown first)."""
    return (labelled_orders.groupBy("delivery_bucket")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.avg("avg_review_score").alias("avg_review_score"),
                 F.min("delivery_time_days").alias("_min_days"))
            .orderBy(F.asc_nulls_first("_min_days"), "delivery_bucket")
            .select("delivery_bucket", "order_count", "avg_review_score"))


def review_by_delivery_bucket(spark: SparkSession, source_dir: str,
        mart: Mart | None = None) -> DataFrame:
    """Orders and mean per-order review score per delivery-speed bucket, unknown first."""
    return review_by_delivery_bucket_of((mart or Mart(spark, source_dir)).fact_orders_labelled)


REVIEW_BY_DELIVERY_BUCKET_SQL = f"""WITH {MODEL_CTES}
SELECT delivery_bucket, count(*) AS order_count, avg(avg_review_score) AS avg_review_score
FROM fact_orders GROUP BY 1 ORDER BY min(delivery_time_days) ASC NULLS FIRST, 1"""


def repeat_customer_summary_of(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """People, people with more than one order, and their share (null person is one person)."""
    c = customers.select(F.col("customer_id").alias("_cid"), "customer_unique_id")
    per_person = (orders.select("customer_id")
                  .join(c, F.col("customer_id") == c["_cid"], "inner")
                  .groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("n")))
    return per_person.agg(
        F.count(F.lit(1)).alias("total_unique_customers"),
        F.count_if(F.col("n") > 1).alias("repeat_customers")).select(
        "total_unique_customers", "repeat_customers",
        blank_divide("repeat_customers", "total_unique_customers").alias("repeat_customer_rate"))


def repeat_customer_summary(spark: SparkSession, source_dir: str,
        mart: Mart | None = None) -> DataFrame:
    """Share of people (customer_unique_id) with more than one order."""
    m = mart or Mart(spark, source_dir)
    return repeat_customer_summary_of(m.fact_orders, m.raw("customers"))


REPEAT_CUSTOMER_SUMMARY_SQL = f"""WITH {MODEL_CTES},
per_person AS (
  SELECT c.customer_unique_id, count(*) AS n
  FROM distinct_orders o JOIN customers c ON o.customer_id = c.customer_id GROUP BY 1)
SELECT count(*) AS total_unique_customers, count(*) FILTER (WHERE n > 1) AS repeat_customers,
       count(*) FILTER (WHERE n > 1) / count(*) AS repeat_customer_rate
FROM per_person"""
