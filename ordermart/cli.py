"""Command line: run one job over a folder of raw tables.

    python -m ordermart JOB --source DIR [--output PATH] [--show N]

On a cluster, ship the package (``--py-files ordermart.zip``) and submit a
one-line launcher: ``from ordermart.cli import main; raise SystemExit(main())``.

The job's result is written as Parquet to ``--output`` (replacing it) or
shown. Jobs that write their own output (clean tables, exports, loads,
publishing, refresh, reports) put it under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from .plans import analytics, approx, measures, model, pipeline, quality, reports, studies
from .plans.model import CALENDAR_END_KEY, CALENDAR_START_KEY
from .session import build_session
from .sources.outputs import guarded_write

JOBS = {
    # model
    "clean_orders": model.clean_orders, "clean_order_items": model.clean_order_items,
    "clean_order_reviews": model.clean_order_reviews, "clean_products": model.clean_products,
    "dim_customers": model.dim_customers, "dim_sellers": model.dim_sellers,
    "dim_products": model.dim_products, "dim_date": model.dim_date,
    "fact_order_items": model.fact_order_items, "fact_orders": model.fact_orders,
    "payments_by_order": model.payments_by_order, "reviews_by_order": model.reviews_by_order,
    "order_labels": model.order_labels,
    # analytical queries
    "revenue_by_category": analytics.revenue_by_category, "top_sellers": analytics.top_sellers,
    "delivery_by_state": analytics.delivery_by_state, "monthly_revenue": analytics.monthly_revenue,
    "payment_breakdown": analytics.payment_breakdown,
    "review_by_delivery_bucket": analytics.review_by_delivery_bucket,
    "repeat_customer_summary": analytics.repeat_customer_summary,
    # profiling and checks
    "table_shapes": quality.table_shapes, "column_profile": quality.column_profile,
    "describe_numeric": quality.describe_numeric,
    "describe_categorical": quality.describe_categorical,
    "describe_temporal": quality.describe_temporal, "null_counts": quality.null_counts,
    "null_breakdown": quality.null_breakdown, "value_counts": quality.value_counts,
    "distinct_values": quality.distinct_values, "duplicate_counts": quality.duplicate_counts,
    "duplicate_rows": quality.duplicate_rows, "text_hygiene": quality.text_hygiene,
    "rule_violations": quality.rule_violations,
    "sequence_violations": quality.sequence_violations,
    "approval_gap_analysis": quality.approval_gap_analysis,
    "delivery_days_outliers": quality.delivery_days_outliers,
    "key_constraints": quality.key_constraints, "validation_pass": quality.validation_pass,
    "anomaly_rows": quality.anomaly_rows, "preview_rows": quality.preview_rows,
    "relationship_checks": quality.relationship_checks,
    # studies
    "satisfaction_drivers": studies.satisfaction_drivers,
    "shipping_routes": studies.shipping_routes, "cohort_retention": studies.cohort_retention,
    "seller_scorecard": studies.seller_scorecard,
    "payment_reconciliation": studies.payment_reconciliation,
    # measures and report datasets
    "slice_measures": measures.slice_measures, "measures_by_year": measures.measures_by_year,
    "sales_measures_by_year": reports.sales_measures_by_year,
    "delivery_measures_by_year": reports.delivery_measures_by_year,
    "customer_loyalty_by_year": reports.customer_loyalty_by_year,
    "monthly_revenue_trend": reports.monthly_revenue_trend,
    "monthly_order_trend": reports.monthly_order_trend,
    "quarterly_trend": reports.quarterly_trend,
    "coverage_window_trend": reports.coverage_window_trend,
    "kpi_scorecard": reports.kpi_scorecard,
    "delivered_orders_by_status": reports.delivered_orders_by_status,
    "category_metric_breakdown": reports.category_metric_breakdown,
    "revenue_decomposition": reports.revenue_decomposition, "payment_mix": reports.payment_mix,
    "regional_delivery": reports.regional_delivery,
    "delivery_by_weekday": reports.delivery_by_weekday,
    "estimated_vs_actual": reports.estimated_vs_actual, "review_trend": reports.review_trend,
    "review_score_distribution": reports.review_score_distribution,
    "satisfaction_by_speed": reports.satisfaction_by_speed,
    "seller_reach_by_state": reports.seller_reach_by_state,
    "executive_breakdowns": reports.executive_breakdowns,
    # approximate profiles
    "approx_delivery_quartiles": approx.approx_delivery_quartiles,
    "approx_unique_customers_by_month": approx.approx_unique_customers_by_month,
    "approx_price_outliers": approx.approx_price_outliers,
    "approx_describe_temporal": approx.approx_describe_temporal,
    # writing jobs
    "clean_tables": pipeline.clean_tables, "export_clean_csv": pipeline.export_clean_csv,
    "warehouse_append": pipeline.warehouse_append,
    "publish_star_schema": pipeline.publish_star_schema,
    "model_consistency_checks": pipeline.model_consistency_checks,
    "dashboard_refresh": pipeline.dashboard_refresh,
    "data_quality_report": pipeline.data_quality_report,
}


def parse_args(argv: list[str]) -> argparse.Namespace:
    ap = argparse.ArgumentParser(prog="ordermart", description=__doc__.splitlines()[0])
    ap.add_argument("job", choices=sorted(JOBS))
    ap.add_argument("--source", required=True, help="folder with one <table>.parquet per raw table")
    ap.add_argument("--output", help="write the result as Parquet here (replacing it)")
    ap.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    ap.add_argument("--master", help="Spark master, when not set by spark-submit")
    ap.add_argument("--calendar-start", help="first calendar day (ISO date)")
    ap.add_argument("--calendar-end", help="last calendar day (ISO date)")
    return ap.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session(master=args.master, app_name=f"ordermart-{args.job}")
    if args.calendar_start:
        spark.conf.set(CALENDAR_START_KEY, args.calendar_start)
    if args.calendar_end:
        spark.conf.set(CALENDAR_END_KEY, args.calendar_end)
    result = JOBS[args.job](spark, args.source)
    if args.output:
        guarded_write(spark, args.output,
                      lambda: result.write.mode("overwrite").parquet(args.output))
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
