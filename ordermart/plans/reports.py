"""Report datasets of the dashboards, built from the measure layer.

Each job is one ``evaluate`` call (or a short composition of them) over the
star schema, so every dataset shares the same measure definitions, blank
rules and filter reachability.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import labels as L
from ..functions.blanks import BAD_COLOR, GOOD_COLOR, blank_divide, money_sum, status
from ..operators.profiling import attach_scalars, union_all
from .analytics import top_sellers_of
from .measures import evaluate, filtered_items
from .model import Mart
from .model_sql import MODEL_CTES

CAL = "order_date_key BETWEEN DATE '2016-01-01' AND DATE '2018-12-31'"
CAL_MONTHS = ("SELECT DISTINCT CAST(year(d) AS INTEGER) AS y, CAST(month(d) AS INTEGER) AS m "
              "FROM range(TIMESTAMP '2016-01-01', TIMESTAMP '2019-01-01', INTERVAL 1 DAY) t(d)")
CAL_QUARTERS = ("SELECT DISTINCT CAST(year(d) AS INTEGER) AS y, CAST(quarter(d) AS INTEGER) AS m "
                "FROM range(TIMESTAMP '2016-01-01', TIMESTAMP '2019-01-01', INTERVAL 1 DAY) t(d)")


def _sub_sql(a: str, b: str) -> str:
    return f"(CASE WHEN {a} IS NULL AND {b} IS NULL THEN NULL ELSE coalesce({a}, 0) - coalesce({b}, 0) END)"


def _chg_sql(a: str, b: str) -> str:
    return f"({_sub_sql(a, b)} / nullif({b}, 0))"


# Measures by year ----------------------------------------------------------

def sales_measures_by_year(spark: SparkSession, source_dir: str,
        mart: Mart | None = None) -> DataFrame:
    """Per purchase year: revenue, orders, order value, freight, selling sellers, orders with items."""
    return evaluate((mart or Mart(spark, source_dir)),
                    ["total_revenue", "total_orders", "average_order_value",
                     "total_freight_value", "total_sellers", "total_orders_by_category"],
                    by=["year"]).orderBy("year")


SALES_MEASURES_BY_YEAR_SQL = f"""WITH {MODEL_CTES},
a AS (SELECT CAST(year(order_date_key) AS INTEGER) AS y, sum(item_total) AS rev,
             sum(freight_value) AS fr, nullif(count(DISTINCT seller_id), 0) AS s,
             nullif(count(DISTINCT order_id), 0) AS obc
      FROM fact_order_items WHERE {CAL} GROUP BY 1),
b AS (SELECT CAST(year(order_date_key) AS INTEGER) AS y, count(*) AS o
      FROM fact_orders WHERE {CAL} GROUP BY 1)
SELECT coalesce(a.y, b.y) AS year, a.rev AS total_revenue, b.o AS total_orders,
       a.rev / b.o AS average_order_value, a.fr AS total_freight_value, a.s AS total_sellers,
       a.obc AS total_orders_by_category
FROM a FULL JOIN b ON a.y = b.y ORDER BY 1"""


def delivery_measures_by_year(spark: SparkSession, source_dir: str,
        mart: Mart | None = None) -> DataFrame:
    """Per purchase year: delivered orders, extreme delays, delay rate, actual and promised days."""
    return evaluate((mart or Mart(spark, source_dir)),
                    ["delivered_orders", "extreme_delay_orders", "delivery_delay_rate",
                     "avg_delivery_days", "avg_estimated_delivery_days"],
                    by=["year"]).orderBy("year")


DELIVERY_MEASURES_BY_YEAR_SQL = f"""WITH {MODEL_CTES},
a AS (SELECT CAST(year(order_date_key) AS INTEGER) AS year,
             nullif(count(*) FILTER (WHERE order_status = 'delivered'), 0) AS delivered_orders,
             nullif(count(*) FILTER (WHERE extreme_delivery_delay_flag), 0) AS extreme_delay_orders,
             avg(delivery_time_days) AS avg_delivery_days,
             avg(estimated_delivery_days) AS avg_estimated_delivery_days
      FROM fact_orders WHERE {CAL} GROUP BY 1)
SELECT year, delivered_orders, extreme_delay_orders,
       extreme_delay_orders / delivered_orders AS delivery_delay_rate,
       avg_delivery_days, avg_estimated_delivery_days
FROM a WHERE delivered_orders IS NOT NULL OR extreme_delay_orders IS NOT NULL
   OR avg_delivery_days IS NOT NULL OR avg_estimated_delivery_days IS NOT NULL
ORDER BY 1"""


def customer_loyalty_by_year(spark: SparkSession, source_dir: str,
        mart: Mart | None = None) -> DataFrame:
    """Per purchase year: people ordering, repeat buyers that year, shares and the all-time rate."""
    return evaluate((mart or Mart(spark, source_dir)),
                    ["total_unique_customers", "repeat_customers", "repeat_customer_rate",
                     "one_time_customers", "repeat_customer_rate_all_time"],
                    by=["year"]).orderBy("year")


CUSTOMER_LOYALTY_BY_YEAR_SQL = f"""WITH {MODEL_CTES},
pp AS (SELECT CAST(year(o.order_date_key) AS INTEGER) AS y, c.customer_unique_id AS u, count(*) AS n
       FROM fact_orders o JOIN customers c ON o.customer_id = c.customer_id
       WHERE o.{CAL} GROUP BY 1, 2),
yr AS (SELECT y, count(*) AS t, nullif(count(*) FILTER (WHERE n > 1), 0) AS r FROM pp GROUP BY y),
al AS (SELECT nullif(count(*) FILTER (WHERE n > 1), 0) / nullif(count(*), 0) AS rate
       FROM (SELECT c.customer_unique_id, count(*) AS n FROM fact_orders o
             JOIN customers c ON o.customer_id = c.customer_id GROUP BY 1))
SELECT y AS year, t AS total_unique_customers, r AS repeat_customers,
       r / t AS repeat_customer_rate, t - coalesce(r, 0) AS one_time_customers,
       (SELECT rate FROM al) AS repeat_customer_rate_all_time
FROM yr ORDER BY 1"""


# Trends -----------------------------------------------------------------------

def monthly_revenue_trend(spark: SparkSession, source_dir: str,
        mart: Mart | None = None) -> DataFrame:
    """Monthly revenue with year to date, same month last year and both changes."""
    return evaluate((mart or Mart(spark, source_dir)),
                    ["total_revenue", "revenue_ytd", "revenue_py", "revenue_ytd_py",
                     "revenue_yoy_pct", "revenue_ytd_yoy_pct"],
                    by=["year", "month"]).orderBy("year", "month")


MONTHLY_REVENUE_TREND_SQL = f"""WITH {MODEL_CTES},
cal AS ({CAL_MONTHS}),
rev AS (SELECT CAST(year(order_date_key) AS INTEGER) AS y, CAST(month(order_date_key) AS INTEGER) AS m,
               sum(item_total) AS r FROM fact_order_items WHERE {CAL} GROUP BY 1, 2),
dense AS (SELECT cal.y, cal.m, rev.r,
                 sum(rev.r) OVER (PARTITION BY cal.y ORDER BY cal.m
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd
          FROM cal LEFT JOIN rev ON cal.y = rev.y AND cal.m = rev.m),
j AS (SELECT d.*, p.r AS py, p.ytd AS ytd_py FROM dense d
      LEFT JOIN dense p ON p.y = d.y - 1 AND p.m = d.m)
SELECT y AS year, m AS month, r AS total_revenue, ytd AS revenue_ytd, py AS revenue_py,
       ytd_py AS revenue_ytd_py, {_chg_sql("r", "py")} AS revenue_yoy_pct,
       {_chg_sql("ytd", "ytd_py")} AS revenue_ytd_yoy_pct
FROM j WHERE r IS NOT NULL OR ytd IS NOT NULL OR py IS NOT NULL OR ytd_py IS NOT NULL
ORDER BY 1, 2"""


def monthly_order_trend(spark: SparkSession, source_dir: str,
        mart: Mart | None = None) -> DataFrame:
    """Monthly distinct orders with year to date, same month last year and the change."""
    return evaluate((mart or Mart(spark, source_dir)),
                    ["total_orders", "orders_ytd", "orders_py", "orders_yoy_pct"],
                    by=["year", "month"]).orderBy("year", "month")


MONTHLY_ORDER_TREND_SQL = f"""WITH {MODEL_CTES},
cal AS ({CAL_MONTHS}),
o AS (SELECT CAST(year(order_date_key) AS INTEGER) AS y, CAST(month(order_date_key) AS INTEGER) AS m,
             count(*) AS n FROM fact_orders WHERE {CAL} GROUP BY 1, 2),
dense AS (SELECT cal.y, cal.m, o.n,
                 CAST(sum(o.n) OVER (PARTITION BY cal.y ORDER BY cal.m
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS ytd
          FROM cal LEFT JOIN o ON cal.y = o.y AND cal.m = o.m),
j AS (SELECT d.*, p.n AS py FROM dense d LEFT JOIN dense p ON p.y = d.y - 1 AND p.m = d.m)
SELECT y AS year, m AS month, n AS total_orders, ytd AS orders_ytd, py AS orders_py,
       {_chg_sql("n", "py")} AS orders_yoy_pct
FROM j WHERE n IS NOT NULL OR ytd IS NOT NULL OR py IS NOT NULL ORDER BY 1, 2"""


def quarterly_trend(spark: SparkSession, source_dir: str,
        mart: Mart | None = None) -> DataFrame:
    """Revenue and orders per year and quarter, with the same quarter last year."""
    out = evaluate((mart or Mart(spark, source_dir)),
                   ["total_revenue", "total_orders", "revenue_py", "revenue_yoy_pct"],
                   by=["year", "quarter"])
    return out.select("year", "quarter", L.quarter_label("quarter").alias("quarter_label"),
                      "total_revenue", "total_orders", "revenue_py", "revenue_yoy_pct"
                      ).orderBy("year", "quarter")


QUARTERLY_TREND_SQL = f"""WITH {MODEL_CTES},
cal AS ({CAL_QUARTERS}),
rev AS (SELECT CAST(year(order_date_key) AS INTEGER) AS y, CAST(quarter(order_date_key) AS INTEGER) AS m,
               sum(item_total) AS r FROM fact_order_items WHERE {CAL} GROUP BY 1, 2),
o AS (SELECT CAST(year(order_date_key) AS INTEGER) AS y, CAST(quarter(order_date_key) AS INTEGER) AS m,
             count(*) AS n FROM fact_orders WHERE {CAL} GROUP BY 1, 2),
dense AS (SELECT cal.y, cal.m, rev.r, o.n FROM cal LEFT JOIN rev ON cal.y = rev.y AND cal.m = rev.m
          LEFT JOIN o ON cal.y = o.y AND cal.m = o.m),
j AS (SELECT d.*, p.r AS py FROM dense d LEFT JOIN dense p ON p.y = d.y - 1 AND p.m = d.m)
SELECT y AS year, m AS quarter, 'Q' || m AS quarter_label, r AS total_revenue, n AS total_orders,
       py AS revenue_py, {_chg_sql("r", "py")} AS revenue_yoy_pct
FROM j WHERE r IS NOT NULL OR n IS NOT NULL OR py IS NOT NULL ORDER BY 1, 2"""


def coverage_window_trend(spark: SparkSession, source_dir: str, start: str = "2016-09",
                          end: str = "2018-08",
        mart: Mart | None = None) -> DataFrame:
    """Monthly revenue trend shown only for months in [start, end] ('yyyy-MM').

    Comparisons are computed over all data first; the window only hides
    months and never changes a value."""
    s_y, s_m = (int(x) for x in start.split("-"))
    e_y, e_m = (int(x) for x in end.split("-"))
    trend = evaluate((mart or Mart(spark, source_dir)),
                     ["total_revenue", "revenue_py", "revenue_yoy_pct"], by=["year", "month"])
    ym = F.col("year") * 100 + F.col("month")
    return trend.where(ym.between(s_y * 100 + s_m, e_y * 100 + e_m)).orderBy("year", "month")


COVERAGE_WINDOW_TREND_SQL = f"""WITH {MODEL_CTES},
cal AS ({CAL_MONTHS}),
rev AS (SELECT CAST(year(order_date_key) AS INTEGER) AS y, CAST(month(order_date_key) AS INTEGER) AS m,
               sum(item_total) AS r FROM fact_order_items WHERE {CAL} GROUP BY 1, 2),
dense AS (SELECT cal.y, cal.m, rev.r FROM cal LEFT JOIN rev ON cal.y = rev.y AND cal.m = rev.m),
j AS (SELECT d.*, p.r AS py FROM dense d LEFT JOIN dense p ON p.y = d.y - 1 AND p.m = d.m)
SELECT y AS year, m AS month, r AS total_revenue, py AS revenue_py,
       {_chg_sql("r", "py")} AS revenue_yoy_pct
FROM j WHERE (r IS NOT NULL OR py IS NOT NULL) AND y * 100 + m BETWEEN 201609 AND 201808
ORDER BY 1, 2"""


KPI_DEFINITIONS = (
    # (kpi, current measure, prior-year measure, change measure, higher is better)
    ("revenue", "total_revenue", "revenue_py", "revenue_yoy_pct", True),
    ("orders", "total_orders", "orders_py", "orders_yoy_pct", True),
    ("average_order_value", "average_order_value", "average_order_value_py",
     "average_order_value_yoy_pct", True),
    ("review_score", "avg_review_score", "avg_review_score_py", "review_score_point_diff", True),
    ("delivery_delay_rate", "delivery_delay_rate", "delivery_delay_rate_py",
     "delivery_delay_rate_point_diff", False),
)


def kpi_scorecard(spark: SparkSession, source_dir: str, year: int = 2018,
        mart: Mart | None = None) -> DataFrame:
    """Five headline KPIs for a year: current, last year, change and a status colour."""
    measures = [m for k in KPI_DEFINITIONS for m in k[1:4]]
    wide = evaluate((mart or Mart(spark, source_dir)), measures, by=[], where={"year": year})
    rows = []
    for kpi, cur, prior, change, higher in KPI_DEFINITIONS:
        st = status(F.col(change), higher)
        rows.append(F.struct(
            F.lit(kpi).alias("kpi"), F.col(cur).cast("double").alias("current_value"),
            F.col(prior).cast("double").alias("prior_year_value"),
            F.col(change).cast("double").alias("change"), st.alias("status"),
            F.when(st == "good", F.lit(GOOD_COLOR)).otherwise(F.lit(BAD_COLOR)).alias("color")))
    # a global aggregate over the (at most one) row always yields one row,
    # so a year with no values still reports its five KPIs
    base = wide.agg(*[F.max(m).alias(m) for m in dict.fromkeys(measures)])
    return base.select(F.explode(F.array(*rows)).alias("k")).select("k.*")


# Slices -------------------------------------------------------------------

def delivered_orders_by_status(spark: SparkSession, source_dir: str,
        mart: Mart | None = None) -> DataFrame:
    """Orders per status beside the delivered-orders measure, whose own status
    condition replaces the row's status (so it is the same on every row)."""
    return evaluate((mart or Mart(spark, source_dir)), ["total_orders", "delivered_orders"],
                    by=["order_status"]).orderBy("order_status")


DELIVERED_ORDERS_BY_STATUS_SQL = f"""WITH {MODEL_CTES}
SELECT order_status, count(*) AS total_orders,
       (SELECT nullif(count(*), 0) FROM fact_orders WHERE order_status = 'delivered') AS delivered_orders
FROM fact_orders GROUP BY 1"""


CATEGORY_METRICS = ("total_revenue", "total_orders_by_category", "average_order_value",
                    "total_freight_value")


def category_metric_breakdown(spark: SparkSession, source_dir: str,
                              metrics: tuple[str, ...] = CATEGORY_METRICS,
        mart: Mart | None = None) -> DataFrame:
    """Per English category, the switchable metrics in long form (category, metric, value).

    The order fact is not reached by category, so average order value divides
    category revenue by all orders."""
    wide = evaluate((mart or Mart(spark, source_dir)), list(metrics), by=["product_category_english"])
    items = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
             for m in metrics]
    return (wide.select("product_category_english", F.explode(F.array(*items)).alias("m"))
                .select("product_category_english", "m.metric", "m.value"))


def trend(spark: SparkSession, source_dir: str, measures: list[str], grain: str = "month",
          mart: Mart | None = None) -> DataFrame:
    """The same trend by month or by quarter (the dashboard's time grain switch).

    Years are always kept apart, since month or quarter labels alone would
    merge them; prior-year and year-to-date measures work at either grain."""
    if grain not in ("month", "quarter"):
        raise ValueError("grain must be 'month' or 'quarter'")
    out = evaluate(mart or Mart(spark, source_dir), measures, by=["year", grain])
    if grain == "month":
        lab = F.substring(F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM"), 1, 3)
    else:
        lab = L.quarter_label(grain)
    return out.select("year", grain, lab.alias("period_label"), *measures).orderBy("year", grain)


def by_metric(spark: SparkSession, source_dir: str, metric: str, by: list[str],
        mart: Mart | None = None) -> DataFrame:
    """One breakdown with a switchable metric (the dashboard's metric selector)."""
    return evaluate((mart or Mart(spark, source_dir)), [metric], by=by).withColumnRenamed(metric, "value")


CATEGORY_METRIC_BREAKDOWN_SQL = f"""WITH {MODEL_CTES},
c AS (SELECT p.product_category_english AS cat, sum(i.item_total) AS rev,
             count(DISTINCT i.order_id) AS obc, sum(i.freight_value) AS fr
      FROM fact_order_items i JOIN dim_products p ON i.product_id = p.product_id GROUP BY 1),
n AS (SELECT count(*) AS n FROM fact_orders)
SELECT cat AS product_category_english, 'total_revenue' AS metric, rev AS value FROM c
UNION ALL SELECT cat, 'total_orders_by_category', CAST(obc AS DOUBLE) FROM c
UNION ALL SELECT cat, 'average_order_value', rev / (SELECT n FROM n) FROM c
UNION ALL SELECT cat, 'total_freight_value', fr FROM c"""


def revenue_decomposition(spark: SparkSession, source_dir: str,
        mart: Mart | None = None) -> DataFrame:
    """Revenue drilled from category to seller state to customer state, with subtotals.

    One ``rollup`` pass: the hierarchy's subtotals come from the same
    partial aggregates, and null states stay ordinary members because the
    level is taken from ``grouping`` rather than from nulls."""
    m = mart or Mart(spark, source_dir)
    items = m.fact_order_items
    prod = m.dim_products.select(F.col("product_id").alias("_pid"), "product_category_english")
    sel = m.dim_sellers.select(F.col("seller_id").alias("_sid"), "seller_state")
    cust = m.dim_customers.select(F.col("customer_id").alias("_cid"), "customer_state")
    df = (items.join(prod, items["product_id"] == prod["_pid"], "left")
               .join(sel, items["seller_id"] == sel["_sid"], "left")
               .join(cust, items["customer_id"] == cust["_cid"], "left")
               .select(F.coalesce("product_category_english", F.lit("unknown"))
                       .alias("product_category_english"),
                       "seller_state", "customer_state", "item_total"))
    g = df.rollup("product_category_english", "seller_state", "customer_state").agg(
        money_sum("item_total").alias("total_revenue"),
        F.grouping("product_category_english").alias("_g1"),
        F.grouping("seller_state").alias("_g2"), F.grouping("customer_state").alias("_g3"))
    level = (F.lit(3) - F.col("_g1") - F.col("_g2") - F.col("_g3")).cast("int")
    return (g.select(level.alias("level"), "product_category_english", "seller_state",
                     "customer_state", "total_revenue")
             .orderBy("level", "product_category_english", "seller_state", "customer_state"))


REVENUE_DECOMPOSITION_SQL = f"""WITH {MODEL_CTES},
d AS (SELECT coalesce(p.product_category_english, 'unknown') AS cat, s.seller_state AS ss,
             c.customer_state AS cs, i.item_total
      FROM fact_order_items i LEFT JOIN dim_products p ON i.product_id = p.product_id
      LEFT JOIN sellers s ON i.seller_id = s.seller_id
      LEFT JOIN customers c ON i.customer_id = c.customer_id)
SELECT CAST(3 - grouping(cat) - grouping(ss) - grouping(cs) AS INTEGER) AS level,
       cat AS product_category_english, ss AS seller_state, cs AS customer_state,
       sum(item_total) AS total_revenue
FROM d GROUP BY ROLLUP (cat, ss, cs)"""


def payment_mix(spark: SparkSession, source_dir: str, year: int | None = 2018,
                customer_state: str | None = "SP",
        mart: Mart | None = None) -> DataFrame:
    """Payment mix by type for orders chosen by purchase year and customer state.

    Payments reach only through their order: the selected order ids filter
    the payments with a semi-join, so an order's payments are never
    duplicated."""
    m = mart or Mart(spark, source_dir)
    orders = m.fact_orders.select("order_id", "customer_id", "order_date_key")
    if year is not None:
        orders = orders.where(F.year("order_date_key") == year)
    if customer_state is not None:
        cust = m.raw("customers").select(F.col("customer_id").alias("_cid"), "customer_state")
        orders = (orders.join(cust, orders["customer_id"] == cust["_cid"], "inner")
                        .where(F.col("customer_state") == customer_state))
    pays = m.raw("order_payments")
    chosen = pays.join(orders.select(F.col("order_id").alias("_oid")),
                       pays["order_id"] == F.col("_oid"), "left_semi")
    mix = chosen.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_rows"), money_sum("payment_value").alias("total_value"))
    total = mix.agg(F.sum("total_value").alias("_all"))
    return (attach_scalars(mix, total)
            .select("payment_type", "payment_rows", "total_value",
                    blank_divide(F.col("total_value"), F.col("_all")).alias("share"))
            .orderBy(F.desc_nulls_last("total_value"), "payment_type"))


PAYMENT_MIX_SQL = f"""WITH {MODEL_CTES},
sel AS (SELECT o.order_id FROM fact_orders o JOIN customers c ON o.customer_id = c.customer_id
        WHERE year(o.order_date_key) = 2018 AND c.customer_state = 'SP'),
p AS (SELECT payment_type, count(*) AS payment_rows, sum(payment_value) AS total_value
      FROM order_payments WHERE order_id IN (SELECT order_id FROM sel) GROUP BY 1)
SELECT payment_type, payment_rows, total_value,
       total_value / nullif((SELECT sum(total_value) FROM p), 0) AS share
FROM p ORDER BY total_value DESC NULLS LAST, payment_type"""


def regional_delivery(spark: SparkSession, source_dir: str,
        mart: Mart | None = None) -> DataFrame:
    """Per customer state: map label, orders, delivered orders, delay rate and mean days."""
    return evaluate((mart or Mart(spark, source_dir)),
                    ["total_orders", "delivered_orders", "delivery_delay_rate",
                     "avg_delivery_days"],
                    by=["customer_state", "state_location"]).orderBy("customer_state")


REGIONAL_DELIVERY_SQL = f"""WITH {MODEL_CTES},
a AS (SELECT c.customer_state, count(*) AS total_orders,
             nullif(count(*) FILTER (WHERE o.order_status = 'delivered'), 0) AS delivered_orders,
             nullif(count(*) FILTER (WHERE o.extreme_delivery_delay_flag), 0) AS ext,
             avg(o.delivery_time_days) AS avg_delivery_days
      FROM fact_orders o JOIN customers c ON o.customer_id = c.customer_id GROUP BY 1)
SELECT customer_state, coalesce(customer_state, '') || ', Brazil' AS state_location, total_orders,
       delivered_orders, ext / delivered_orders AS delivery_delay_rate, avg_delivery_days
FROM a ORDER BY 1"""


def delivery_by_weekday(spark: SparkSession, source_dir: str,
        mart: Mart | None = None) -> DataFrame:
    """Mean delivery days and orders by weekday of purchase, Monday first."""
    out = evaluate((mart or Mart(spark, source_dir)), ["total_orders", "avg_delivery_days"],
                   by=["weekday_name", "weekday_number"])
    return out.select("weekday_name", "weekday_number",
                      F.col("total_orders").alias("order_count"), "avg_delivery_days"
                      ).orderBy("weekday_number")


DELIVERY_BY_WEEKDAY_SQL = f"""WITH {MODEL_CTES}
SELECT strftime(order_date_key, '%A') AS weekday_name,
       CAST(isodow(order_date_key) AS INTEGER) AS weekday_number,
       count(*) AS order_count, avg(delivery_time_days) AS avg_delivery_days
FROM fact_orders WHERE {CAL} GROUP BY 1, 2 ORDER BY 2"""


def estimated_vs_actual(spark: SparkSession, source_dir: str,
        mart: Mart | None = None) -> DataFrame:
    """Per purchase month: mean promised days against mean actual days."""
    out = evaluate((mart or Mart(spark, source_dir)),
                   ["total_orders", "avg_estimated_delivery_days", "avg_delivery_days"],
                   by=["year", "month"])
    return out.select("year", "month", "avg_estimated_delivery_days", "avg_delivery_days"
                      ).orderBy("year", "month")


ESTIMATED_VS_ACTUAL_SQL = f"""WITH {MODEL_CTES}
SELECT CAST(year(order_date_key) AS INTEGER) AS year, CAST(month(order_date_key) AS INTEGER) AS month,
       avg(estimated_delivery_days) AS avg_estimated_delivery_days,
       avg(delivery_time_days) AS avg_delivery_days
FROM fact_orders WHERE {CAL} GROUP BY 1, 2 ORDER BY 1, 2"""


def review_trend_of(orders: DataFrame) -> DataFrame:
    """Mean of per-order mean scores and reviewed orders per purchase month."""
    d = F.col("order_date_key")
    return (orders.groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
                  .agg(F.avg("avg_review_score").alias("avg_review_score"),
                       F.count("avg_review_score").alias("reviewed_orders"))
                  .orderBy("year", "month"))


def review_trend(spark: SparkSession, source_dir: str,
        mart: Mart | None = None) -> DataFrame:
    """Mean of per-order mean review scores per purchase month, and reviewed orders."""
    m = mart or Mart(spark, source_dir)
    return review_trend_of(m.fact_orders.where(m.in_calendar()))


REVIEW_TREND_SQL = f"""WITH {MODEL_CTES}
SELECT CAST(year(order_date_key) AS INTEGER) AS year, CAST(month(order_date_key) AS INTEGER) AS month,
       avg(avg_review_score) AS avg_review_score, count(avg_review_score) AS reviewed_orders
FROM fact_orders WHERE {CAL} GROUP BY 1, 2 ORDER BY 1, 2"""


def review_score_distribution(spark: SparkSession, source_dir: str,
        mart: Mart | None = None) -> DataFrame:
    """Orders per whole review score (halves up); unreviewed orders in their own row, last."""
    o = (mart or Mart(spark, source_dir)).fact_orders_labelled
    return (o.groupBy("review_score_whole").agg(F.count(F.lit(1)).alias("order_count"))
             .orderBy(F.asc_nulls_last("review_score_whole")))


REVIEW_SCORE_DISTRIBUTION_SQL = f"""WITH {MODEL_CTES}
SELECT review_score_whole, count(*) AS order_count FROM fact_orders
GROUP BY 1 ORDER BY 1 NULLS LAST"""


def satisfaction_by_speed(spark: SparkSession, source_dir: str,
        mart: Mart | None = None) -> DataFrame:
    """Mean review score and orders per delivery-speed bucket, unknown last,
    over orders purchased inside the calendar."""
    m = mart or Mart(spark, source_dir)
    o = m.fact_orders_labelled.where(m.in_calendar())
    return (o.groupBy("delivery_bucket", "delivery_bucket_sort")
             .agg(F.count(F.lit(1)).alias("order_count"),
                  F.avg("avg_review_score").alias("avg_review_score"))
             .orderBy("delivery_bucket_sort"))


SATISFACTION_BY_SPEED_SQL = f"""WITH {MODEL_CTES}
SELECT delivery_bucket, delivery_bucket_sort, count(*) AS order_count,
       avg(avg_review_score) AS avg_review_score
FROM fact_orders WHERE {CAL} GROUP BY 1, 2 ORDER BY 2"""


def seller_reach_by_state(spark: SparkSession, source_dir: str,
        mart: Mart | None = None) -> DataFrame:
    """Per seller state: sellers with a sale, distinct orders and revenue."""
    return evaluate((mart or Mart(spark, source_dir)),
                    ["total_sellers", "total_orders_by_category", "total_revenue"],
                    by=["seller_state"]).orderBy("seller_state")


SELLER_REACH_BY_STATE_SQL = f"""WITH {MODEL_CTES}
SELECT s.seller_state, count(DISTINCT i.seller_id) AS total_sellers,
       count(DISTINCT i.order_id) AS total_orders_by_category, sum(i.item_total) AS total_revenue
FROM fact_order_items i JOIN sellers s ON i.seller_id = s.seller_id GROUP BY 1 ORDER BY 1"""


def executive_breakdowns(spark: SparkSession, source_dir: str,
                         where: dict | None = None,
        mart: Mart | None = None) -> DataFrame:
    """Overview page data under the viewer's filters, in long form.

    Rows are (breakdown, member, measure, value): revenue, orders and order
    value by English category and by customer state, and orders per
    delivery bucket."""
    m = mart or Mart(spark, source_dir)
    parts = []
    for breakdown, by, measures in (
            ("category", "product_category_english",
             ["total_revenue", "total_orders_by_category", "average_order_value"]),
            ("customer_state", "customer_state",
             ["total_revenue", "total_orders", "average_order_value"]),
            ("delivery_bucket", "delivery_bucket", ["total_orders"])):
        wide = evaluate(m, measures, by=[by], where=where)
        items = [F.struct(F.lit(x).alias("measure"), F.col(x).cast("double").alias("value"))
                 for x in measures]
        parts.append(wide.select(F.lit(breakdown).alias("breakdown"),
                                 F.col(by).cast("string").alias("member"),
                                 F.explode(F.array(*items)).alias("x"))
                         .select("breakdown", "member", "x.measure", "x.value"))
    return union_all(parts)


def sales_page(spark: SparkSession, source_dir: str, year: int | None = None,
               customer_state: str | None = None, mart: Mart | None = None,
               top_n: int = 10) -> dict[str, DataFrame]:
    """The sales page's datasets under its year and customer-state filters.

    ``categories``: the four switchable metrics per English category;
    ``top_sellers``: the sellers with the most revenue (ties by seller id);
    ``sellers``: how many sellers sold anything (null if none did);
    ``payment_mix``: payments of the selected orders by type."""
    m = mart or Mart(spark, source_dir)
    where = {k: v for k, v in (("year", year), ("customer_state", customer_state))
             if v is not None}
    wide = evaluate(m, list(CATEGORY_METRICS), by=["product_category_english"], where=where)
    items = [F.struct(F.lit(x).alias("metric"), F.col(x).cast("double").alias("value"))
             for x in CATEGORY_METRICS]
    categories = (wide.select("product_category_english", F.explode(F.array(*items)).alias("x"))
                      .select("product_category_english", "x.metric", "x.value"))
    items = filtered_items(m, where)
    return {"categories": categories, "top_sellers": top_sellers_of(items, m.dim_sellers, top_n),
            "sellers": items.agg(F.nullif(F.count_distinct("seller_id"), F.lit(0)).alias("total_sellers")),
            "payment_mix": payment_mix(spark, source_dir, year, customer_state, mart=m)}


def sales_performance(spark: SparkSession, source_dir: str, year: int | None = 2018,
                      customer_state: str | None = "SP", mart: Mart | None = None) -> DataFrame:
    """The whole sales page in long form: (part, member, metric, value).

    Parts are ``page`` (member null), ``category``, ``seller`` and
    ``payment``. Both filters select orders; items and payments follow their
    order. None switches a filter off."""
    page = sales_page(spark, source_dir, year, customer_state, mart)

    def part(name: str, df: DataFrame, member: Column, metrics: dict[str, str]) -> DataFrame:
        values = [F.struct(F.lit(metric).alias("metric"), F.col(column).cast("double").alias("value"))
                  for metric, column in metrics.items()]
        return (df.select(F.lit(name).alias("part"), member.cast("string").alias("member"),
                          F.explode(F.array(*values)).alias("x"))
                  .select("part", "member", "x.metric", "x.value"))

    categories = page["categories"].select(
        F.lit("category").alias("part"), F.col("product_category_english").alias("member"), "metric", "value")
    return union_all([
        part("page", page["sellers"], F.lit(None), {"total_sellers": "total_sellers"}), categories,
        part("seller", page["top_sellers"], F.col("seller_id"),
             {"total_revenue": "total_revenue", "total_orders_by_category": "order_count"}),
        part("payment", page["payment_mix"], F.col("payment_type"),
             {x: x for x in ("payment_rows", "total_value", "share")})])
