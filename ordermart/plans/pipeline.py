"""End-to-end jobs that write: cleaning, exports, warehouse loads, the published
model, the dashboard refresh and the data-quality report.

Output goes under a folder given as an argument; the (spark, source_dir)
forms put it under the shared ``spark.checkpoint.dir`` (see
``ordermart.session.work_dir``). Every job returns a small DataFrame that
describes what it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import flag_totals
from ..operators import profiling as P
from ..operators.profiling import attach_scalars, union_all
from ..operators.quantiles import exact_quantiles
from ..session import work_dir
from ..sources import csv_io, warehouse
from ..sources.outputs import guarded_write
from ..sources.schemas import CLEAN_TABLES, RAW_TABLES, clean_schema
from ..sources.tables import read_raw
from . import analytics, measures, quality, reports
from .model import Mart, PublishedMart

MODEL_OBJECTS = ("dim_customers", "dim_sellers", "dim_products", "dim_date",
                 "fact_order_items", "fact_orders")


def write_clean_tables(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Write the eight clean tables as Parquet and report flag totals from what was written."""
    m = Mart(spark, source_dir)
    for t, df in m.clean().items():
        path = os.path.join(out_dir, t)
        guarded_write(spark, path, lambda: df.write.mode("overwrite").parquet(path))
    stored = {t: spark.read.parquet(os.path.join(out_dir, t)) for t in CLEAN_TABLES}
    return flag_totals(stored)


def clean_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean all eight tables (no row dropped) and report the six flag totals."""
    return write_clean_tables(spark, source_dir, work_dir(spark, "ordermart", "clean"))


def export_clean_csv_to(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Write each clean table as headered CSV in ``out_dir/<table>``, replacing old output."""
    rows = [(t, csv_io.write_csv(df, os.path.join(out_dir, t)))
            for t, df in Mart(spark, source_dir).clean().items()]
    return spark.createDataFrame(rows, "table_name string, rows_written long")


def export_clean_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the eight clean tables as headered CSV under the shared folder; rows per table."""
    return export_clean_csv_to(spark, source_dir, work_dir(spark, "ordermart", "clean_csv"))


def read_clean_csv(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Read an exported clean table back with its clean schema."""
    return csv_io.read_csv(spark, os.path.join(out_dir, table), clean_schema(table))


def warehouse_append_to(spark: SparkSession, source_dir: str, warehouse_dir: str,
                        load_id: str | None = None) -> DataFrame:
    """Append the clean tables to the warehouse as one load.

    A run that was stopped part-way is finished by the next one; every other
    run appends. Running an explicit ``load_id`` again replaces that load."""
    return warehouse.append_tables(spark, Mart(spark, source_dir).clean(), warehouse_dir, source_dir, load_id)


def warehouse_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the eight clean tables to the warehouse under the shared folder as one
    load; rows loaded per table."""
    return warehouse_append_to(spark, source_dir, work_dir(spark, "ordermart", "warehouse"))


def publish_model(spark: SparkSession, source_dir: str, model_dir: str) -> DataFrame:
    """Write the four dimensions, the calendar and the two facts, replacing
    earlier versions; returns their row counts."""
    m = Mart(spark, source_dir)
    rows = []
    for name in MODEL_OBJECTS:
        df = getattr(m, name)
        path = os.path.join(model_dir, name)
        if name.startswith("fact_"):
            n = warehouse.replace_table(df, path, date_col="order_date_key", key_col="order_id")
        else:
            n = warehouse.replace_table(df, path)
        rows.append((name, n))
    return spark.createDataFrame(rows, "object_name string, row_count long")


def publish_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the dimensions, the calendar and both facts under the shared folder,
    replacing earlier versions; rows per object."""
    return publish_model(spark, source_dir, work_dir(spark, "ordermart", "model"))


# Report datasets of the four dashboard pages.
DASHBOARD_DATASETS = {
    "overview_kpis": reports.kpi_scorecard,
    "overview_breakdowns": reports.executive_breakdowns,
    "overview_monthly_trend": reports.coverage_window_trend,
    "overview_quarterly_trend": reports.quarterly_trend,
    "sales_categories": reports.category_metric_breakdown,
    "sales_top_sellers": analytics.top_sellers,
    "sales_payment_mix": reports.payment_mix,
    "sales_decomposition": reports.revenue_decomposition,
    "delivery_regions": reports.regional_delivery,
    "delivery_weekdays": reports.delivery_by_weekday,
    "delivery_estimated_vs_actual": reports.estimated_vs_actual,
    "satisfaction_trend": reports.review_trend,
    "satisfaction_by_speed": reports.satisfaction_by_speed,
    "satisfaction_scores": reports.review_score_distribution,
    "customer_loyalty": reports.customer_loyalty_by_year,
}


def refresh_dashboard(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Rebuild the model and recompute every dashboard dataset in one run.

    The model is published once; every dataset is then computed from the
    stored dimensions and facts (not rebuilt from the raw tables per
    dataset) and written under ``out_dir/reports/<name>``, replacing the
    previous refresh. Returns one row per written object with its rows."""
    model_dir = os.path.join(out_dir, "model")
    published = publish_model(spark, source_dir, model_dir)
    rows = [("model", r.object_name, r.row_count) for r in published.collect()]
    mart = PublishedMart(spark, source_dir, model_dir)
    for name, job in DASHBOARD_DATASETS.items():
        n = warehouse.replace_table(job(spark, source_dir, mart=mart).coalesce(1),
                                    os.path.join(out_dir, "reports", name))
        rows.append(("report", name, n))
    return spark.createDataFrame(rows, "kind string, name string, row_count long")


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the model and every dashboard dataset under the shared folder."""
    return refresh_dashboard(spark, source_dir, work_dir(spark, "ordermart", "dashboard"))


def quality_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All profiles and checks of the raw tables as one long findings table:
    (check_name, table_name, column_name, metric, value).

    Single-pass statistics are fused into one aggregate per table, and the
    exact quartiles of all numeric columns share one distributed pass, so
    each raw table is scanned a handful of times rather than once per check."""
    def longform(df: DataFrame, check: str, table: str | None, column: str | None,
                 metrics: list[str]) -> DataFrame:
        t = F.col(table) if table else F.lit(None).cast("string")
        c = F.col(column) if column else F.lit(None).cast("string")
        items = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                 for m in metrics]
        return (df.select(F.lit(check).alias("check_name"), t.alias("table_name"),
                          c.cast("string").alias("column_name"),
                          F.explode(F.array(*items)).alias("x"))
                  .select("check_name", "table_name", "column_name", "x.metric", "x.value"))

    raw = {t: read_raw(spark, source_dir, t) for t in RAW_TABLES}
    hygiene = {}
    for t, c in quality.HYGIENE_COLUMNS:
        hygiene.setdefault(t, []).append(c)
    rules = quality.value_rules()
    rules.setdefault("order_headers", {}).update(quality.sequence_rules(parsed=False))
    # one scan per table for every single-pass statistic
    parts = [P.fused_profile(df, t, tuple(hygiene.get(t, ())), rules.get(t))
             for t, df in raw.items()]
    # exact quartiles of every numeric column in one distributed pass
    numeric = P.union_all([
        P.unpivot_struct(raw[t].select(F.lit(t).alias("table_name"), *cols), ["table_name"],
                         [F.struct(F.lit(c).alias("column_name"),
                                   F.col(c).cast("double").alias("value")) for c in cols])
        for t in quality.NUMERIC_PROFILE_TABLES
        for cols in [P.numeric_columns(raw[t])] if cols])
    q = exact_quantiles(numeric, ["table_name", "column_name"], "value")
    parts.append(longform(q.withColumnsRenamed({"q0": "p25", "q1": "p50", "q2": "p75"}),
                          "numeric_profile", "table_name", "column_name", ["p25", "p50", "p75"]))
    parts += [
        longform(quality.duplicate_counts(spark, source_dir), "duplicates", "table_name",
                 "subset", ["surplus_rows", "repeated_keys"]),
        longform(quality.key_constraints(spark, source_dir)
                 .withColumn("cc", F.concat_ws(":", "column_name", "check_name")),
                 "key_constraint", "table_name", "cc", ["violations"]),
        longform(quality.null_breakdown(spark, source_dir)
                 .withColumn("t", F.lit("order_headers")), "missing_delivery_by_status", "t",
                 "order_status", ["row_count"]),
        longform(quality.anomaly_rows(spark, source_dir).agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("t", F.lit("order_headers")), "delivered_without_delivery_time",
                 "t", None, ["rows"]),
        longform(quality.delivery_days_outliers(spark, source_dir).limit(1)
                 .withColumn("t", F.lit("order_headers")), "delivery_days_fence", "t", None,
                 ["p25", "p75", "fence", "outlier_count"]),
        longform(quality.approval_gap_analysis(spark, source_dir).limit(1)
                 .withColumn("t", F.lit("order_headers")), "approval_gaps", "t", None,
                 ["total_gaps", "over_7_days_count"]),
    ]
    return union_all(parts)


def write_quality_report(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Profile and check every raw table, store one findings report, return it."""
    path = os.path.join(out_dir, "data_quality_report")
    findings = quality_findings(spark, source_dir).coalesce(1)
    guarded_write(spark, path, lambda: findings.write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile and check every raw table and store the findings under the shared folder."""
    return write_quality_report(spark, source_dir, work_dir(spark, "ordermart", "reports"))


CONSISTENCY_TOLERANCE = 1e-9


def model_consistency_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks that analytical queries and measures agree where they must.

    Each check compares two independently computed values; all are small
    aggregates attached as scalar subqueries to one row per check."""
    m = Mart(spark, source_dir)
    checks: list[tuple[str, DataFrame, DataFrame]] = []

    def one(df: DataFrame, expr) -> DataFrame:
        return df.agg(expr.cast("double").alias("v"))

    fo = m.fact_orders
    checks.append(("fact_orders_grain", one(fo, F.count(F.lit(1))),
                   one(m.clean_orders, F.count_distinct("order_id"))))
    by_cat = analytics.revenue_by_category_of(m.fact_order_items, m.dim_products)
    known = m.fact_order_items.join(
        m.raw("products").select(F.col("product_id").alias("_pid")),
        F.col("product_id") == F.col("_pid"), "left_semi")
    checks.append(("category_total", one(by_cat, F.sum("total_revenue")),
                   one(known, F.sum("item_total"))))
    monthly = analytics.monthly_revenue_of(m.fact_order_items, m.in_calendar())
    year_rev = measures.evaluate(m, ["total_revenue"], by=["year"])
    checks.append(("monthly_total", one(monthly, F.sum("total_revenue")),
                   one(year_rev, F.sum("total_revenue"))))
    summary = analytics.repeat_customer_summary_of(m.fact_orders, m.raw("customers"))
    all_time = measures.evaluate(m, ["repeat_customer_rate_all_time"], by=[])
    checks.append(("repeat_rate", one(summary, F.max("repeat_customer_rate")),
                   one(all_time, F.max("repeat_customer_rate_all_time"))))
    cleaned = one(m.clean_orders, F.count(F.lit(1)))
    raw = one(m.raw("order_headers"), F.count(F.lit(1)))
    checks.append(("cleaning_rows", cleaned, raw))

    parts = [attach_scalars(attach_scalars(spark.range(1).select(F.lit(name).alias("check_name")),
                                           left.withColumnRenamed("v", "left_value")),
                            right.withColumnRenamed("v", "right_value"))
             for name, left, right in checks]
    # December year-to-date revenue equals the year's revenue, per year with sales
    trend = measures.evaluate(m, ["revenue_ytd"], by=["year", "month"])
    dec = trend.where(F.col("month") == 12).select("year", F.col("revenue_ytd").alias("l"))
    dec = dec.join(year_rev.select("year", F.col("total_revenue").alias("r")), "year")
    parts.append(dec.select(F.concat(F.lit("december_ytd_"), F.col("year").cast("string"))
                            .alias("check_name"), F.col("l").cast("double").alias("left_value"),
                            F.col("r").cast("double").alias("right_value")))
    out = union_all(parts)
    l, r = F.col("left_value"), F.col("right_value")
    close = (l == r) | (F.abs(l - r) <= CONSISTENCY_TOLERANCE * F.greatest(F.abs(l), F.abs(r)))
    return out.select("check_name", "left_value", "right_value",
                      F.coalesce(close, F.lit(False)).alias("passed")).orderBy("check_name")
