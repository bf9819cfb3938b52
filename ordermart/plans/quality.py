"""Profiling and data-quality jobs over the raw tables, run before cleaning.

Every job returns its findings as a DataFrame instead of printing them, so a
report can be stored, compared between loads, or alerted on. Each table is
scanned once per job; per-column statistics are fused into one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import micros_between, parse_time, seconds_between
from ..operators import profiling as P
from ..operators.cleaning import repeated_key_marks
from ..sources.schemas import (CLEAN_TABLES, DECLARED_LENGTHS, ORDER_TIME_COLUMNS,
                               PRIMARY_KEYS, RAW_SCHEMAS, RAW_TABLES)
from ..sources.tables import read_raw, read_stored
from .model import Mart
from .model_sql import MODEL_CTES, parsed_time_sql


def _raw(spark, source_dir, tables=RAW_TABLES) -> dict[str, DataFrame]:
    return {t: read_raw(spark, source_dir, t) for t in tables}


def table_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column count of each of the nine raw tables, as stored."""
    return P.union_all([P.table_shape(read_stored(spark, source_dir, t), t) for t in RAW_TABLES])


TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"CAST({len(RAW_SCHEMAS[t].fields)} AS INTEGER) AS column_count FROM {t}"
    for t in RAW_TABLES)


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stored column: position, type, non-null count and longest text in characters."""
    return P.union_all([P.column_profile(read_stored(spark, source_dir, t), t) for t in RAW_TABLES])


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, CAST({i} AS INTEGER) AS position, "
    f"'{f.dataType.simpleString()}' AS data_type, count({f.name}) AS non_null_count, "
    + (f"CAST(max(length({f.name})) AS INTEGER)" if f.dataType.simpleString() == "string"
       else "CAST(NULL AS INTEGER)")
    + f" AS max_length FROM {t}"
    for t in RAW_TABLES for i, f in enumerate(RAW_SCHEMAS[t].fields, start=1))


NUMERIC_PROFILE_TABLES = ("customers", "sellers", "products", "order_items",
                          "order_payments", "order_reviews", "geolocation")


def describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of every numeric column."""
    return P.describe_numeric_tables(_raw(spark, source_dir, NUMERIC_PROFILE_TABLES))


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS count, "
    f"avg({c}) AS mean, stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    f"quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM {t}"
    for t in NUMERIC_PROFILE_TABLES
    for c in [f.name for f in RAW_SCHEMAS[t].fields if f.dataType.simpleString() in ("int", "double")])


CATEGORICAL_COLUMNS = (
    ("order_headers", "order_status"), ("customers", "customer_city"),
    ("customers", "customer_state"), ("sellers", "seller_city"), ("sellers", "seller_state"),
    ("products", "product_category_name"), ("order_payments", "payment_type"),
)


def _long_values(spark, source_dir, pairs) -> DataFrame:
    by_table: dict[str, list[str]] = {}
    for t, c in pairs:
        by_table.setdefault(t, []).append(c)
    return P.union_all([P.long_values(read_raw(spark, source_dir, t), t, cols)
                        for t, cols in by_table.items()])


def describe_categorical(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-null count, distinct values, most frequent value and its frequency."""
    columns = spark.createDataFrame(list(CATEGORICAL_COLUMNS), "table_name string, column_name string")
    found = P.describe_categorical(_long_values(spark, source_dir, CATEGORICAL_COLUMNS))
    return columns.join(found, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.coalesce("count", F.lit(0)).alias("count"),
        F.coalesce("unique", F.lit(0)).alias("unique"), "top", "freq")


DESCRIBE_CATEGORICAL_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS count,
       count(DISTINCT {c}) AS "unique",
       (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}
        ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
       (SELECT count(*) FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}
        ORDER BY count(*) DESC LIMIT 1) AS freq
FROM {t}""" for t, c in CATEGORICAL_COLUMNS)


def describe_temporal(spark: SparkSession, source_dir: str) -> DataFrame:
    """count, mean, min, exact quartiles and max of the five parsed order times."""
    return P.describe_temporal(Mart(spark, source_dir).clean_orders, list(ORDER_TIME_COLUMNS))


DESCRIBE_TEMPORAL_SQL = f"WITH {MODEL_CTES} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, "
    f"make_timestamp(CAST(round(avg(epoch_us({c}))) AS BIGINT)) AS mean, min({c}) AS min, "
    f"make_timestamp(CAST(round(quantile_cont(epoch_us({c}), 0.25)) AS BIGINT)) AS p25, "
    f"make_timestamp(CAST(round(quantile_cont(epoch_us({c}), 0.5)) AS BIGINT)) AS p50, "
    f"make_timestamp(CAST(round(quantile_cont(epoch_us({c}), 0.75)) AS BIGINT)) AS p75, "
    f"max({c}) AS max FROM parsed_orders" for c in ORDER_TIME_COLUMNS)


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null values per column of the nine raw tables (empty and junk text are not null)."""
    return P.union_all([P.null_counts(df, t) for t, df in _raw(spark, source_dir).items()])


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
    f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_count FROM {t}"
    for t in RAW_TABLES for f in RAW_SCHEMAS[t].fields)


def null_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows without a valid delivery time, per status as written."""
    return P.null_breakdown(Mart(spark, source_dir).clean_orders,
                            "order_delivered_customer_date", "order_status")


NULL_BREAKDOWN_SQL = f"""WITH {MODEL_CTES}
SELECT order_status, count(*) AS row_count FROM parsed_orders
WHERE order_delivered_customer_date IS NULL GROUP BY 1"""


VALUE_COUNT_COLUMNS = (("order_headers", "order_status"), ("order_payments", "payment_type"),
                       ("order_reviews", "review_score"))


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency tables of status, payment type and review score, nulls left out."""
    values = _long_values(spark, source_dir, VALUE_COUNT_COLUMNS)
    return (values.where(F.col("value").isNotNull())
            .groupBy("table_name", "column_name", "value")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy("table_name", "column_name", F.desc("row_count"), "value"))


VALUE_COUNTS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"count(*) AS row_count FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}"
    for t, c in VALUE_COUNT_COLUMNS) + ") ORDER BY table_name, column_name, row_count DESC, value"


DOMAIN_COLUMNS = (("order_headers", "order_status"), ("customers", "customer_state"),
                  ("sellers", "seller_state"), ("order_payments", "payment_type"),
                  ("products", "product_category_name"))


def distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted domain (byte order) of status, states, payment type and category."""
    values = _long_values(spark, source_dir, DOMAIN_COLUMNS)
    return (values.where(F.col("value").isNotNull()).distinct()
            .orderBy("table_name", "column_name", "value"))


DISTINCT_VALUES_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT DISTINCT '{t}' AS table_name, '{c}' AS column_name, {c} AS value "
    f"FROM {t} WHERE {c} IS NOT NULL" for t, c in DOMAIN_COLUMNS
) + ") ORDER BY table_name, column_name, value"


DUPLICATE_SUBSETS = (
    *[(t, None) for t in RAW_TABLES],
    ("order_headers", ["order_id"]), ("customers", ["customer_id"]),
    ("customers", ["customer_unique_id"]), ("sellers", ["seller_id"]),
    ("products", ["product_id"]), ("order_reviews", ["review_id"]),
    ("order_reviews", ["order_id"]), ("order_items", ["order_id", "order_item_id"]),
    ("order_payments", ["order_id", "payment_sequential"]),
)


def duplicate_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus rows and repeated keys per table, by whole row and by key columns."""
    raw = _raw(spark, source_dir)
    return P.union_all([P.duplicate_summaries(raw[t], t, [s for of, s in DUPLICATE_SUBSETS if of == t and s])
                        for t in RAW_TABLES])


def _dup_sql(t, subset):
    cols = ", ".join(subset) if subset else ", ".join(f.name for f in RAW_SCHEMAS[t].fields)
    label = ",".join(subset) if subset else "*"
    return (f"SELECT '{t}' AS table_name, '{label}' AS subset, "
            f"CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows, "
            f"count(*) FILTER (WHERE n > 1) AS repeated_keys "
            f"FROM (SELECT count(*) AS n FROM {t} GROUP BY {cols})")


DUPLICATE_COUNTS_SQL = " UNION ALL ".join(_dup_sql(t, s) for t, s in DUPLICATE_SUBSETS)


def duplicate_rows(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The first n review rows whose review id is shared with another row."""
    reviews = read_raw(spark, source_dir, "order_reviews")
    marks = repeated_key_marks(reviews, "review_id", "_shared")
    members = reviews.join(marks, reviews["review_id"].eqNullSafe(marks["_review_id"]), "left_semi")
    return members.orderBy(F.asc_nulls_last("review_id"), F.asc_nulls_last("order_id"),
                           F.asc_nulls_last("review_creation_date")).limit(n)


DUPLICATE_ROWS_SQL = """
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp
FROM (SELECT *, count(*) OVER (PARTITION BY review_id) AS n FROM order_reviews)
WHERE n > 1
ORDER BY review_id NULLS LAST, order_id NULLS LAST,
         review_creation_date NULLS LAST
LIMIT 10"""


HYGIENE_COLUMNS = (("order_headers", "order_status"), ("customers", "customer_city"),
                   ("sellers", "seller_city"), ("geolocation", "geolocation_city"))


def text_hygiene(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values not already edge-trimmed and lower case, and nulls, per column."""
    return P.union_all([P.text_hygiene(read_raw(spark, source_dir, t), t, c)
                        for t, c in HYGIENE_COLUMNS])


TEXT_HYGIENE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND "
    f"{c} <> lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))) AS dirty_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {t}" for t, c in HYGIENE_COLUMNS)


def value_rules() -> dict[str, dict]:
    """Simple value rules per raw table; a null value breaks no rule."""
    c = F.col
    return {
        "order_items": {"negative_price": c("price") < 0,
                        "negative_freight": c("freight_value") < 0},
        "order_payments": {"zero_installments": c("payment_installments") == 0,
                           "zero_payment_value": c("payment_value") == 0},
        "products": {"zero_weight": c("product_weight_g") == 0,
                     "zero_dimension": (F.coalesce(c("product_length_cm") == 0, F.lit(False))
                                        | F.coalesce(c("product_height_cm") == 0, F.lit(False))
                                        | F.coalesce(c("product_width_cm") == 0, F.lit(False)))},
    }


def rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking simple value rules; a null value breaks no rule."""
    return P.union_all([P.count_rules(read_raw(spark, source_dir, t), t, rules)
                        for t, rules in value_rules().items()]
                       ).select("table_name", "rule_name", "violating_rows")


RULE_VIOLATIONS_SQL = """
SELECT 'order_items' AS table_name, 'negative_price' AS rule_name,
       count(*) FILTER (WHERE price < 0) AS violating_rows FROM order_items
UNION ALL SELECT 'order_items', 'negative_freight', count(*) FILTER (WHERE freight_value < 0) FROM order_items
UNION ALL SELECT 'order_payments', 'zero_installments', count(*) FILTER (WHERE payment_installments = 0) FROM order_payments
UNION ALL SELECT 'order_payments', 'zero_payment_value', count(*) FILTER (WHERE payment_value = 0) FROM order_payments
UNION ALL SELECT 'products', 'zero_weight', count(*) FILTER (WHERE product_weight_g = 0) FROM products
UNION ALL SELECT 'products', 'zero_dimension', count(*) FILTER (
  WHERE product_length_cm = 0 OR product_height_cm = 0 OR product_width_cm = 0) FROM products"""


def sequence_rules(parsed: bool = True) -> dict:
    """Impossible time orders of an order row; ``parsed=False`` parses the raw text."""
    t = (lambda c: F.col(c)) if parsed else parse_time
    return {
        "delivered_before_purchase":
            t("order_delivered_customer_date") < t("order_purchase_timestamp"),
        "shipped_before_approval": t("order_delivered_carrier_date") < t("order_approved_at"),
    }


def sequence_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows delivered before purchase, or handed to the carrier before approval."""
    o = Mart(spark, source_dir).clean_orders
    return P.count_rules(o, "order_headers", sequence_rules()).select("rule_name", "violating_rows")


SEQUENCE_VIOLATIONS_SQL = f"""WITH {MODEL_CTES}
SELECT 'delivered_before_purchase' AS rule_name,
       count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) AS violating_rows
FROM parsed_orders
UNION ALL
SELECT 'shipped_before_approval',
       count(*) FILTER (WHERE order_delivered_carrier_date < order_approved_at) FROM parsed_orders"""


SUSPICIOUS_GAP_SECONDS = 7 * 86400


def approval_gap_analysis(spark: SparkSession, source_dir: str, n: int = 15) -> DataFrame:
    """The n largest carrier-before-approval gaps, with totals on every row.

    The totals are a scalar subquery over all such orders; the list is a
    bounded top-n, so neither step gathers the orders in one place."""
    o = Mart(spark, source_dir).clean_orders.select(
        "order_id", "order_approved_at", "order_delivered_carrier_date").distinct()
    # strictly more than 7 days, at full precision
    over = micros_between("order_delivered_carrier_date",
                          "order_approved_at") > SUSPICIOUS_GAP_SECONDS * 1_000_000
    gaps = (o.where(F.col("order_delivered_carrier_date") < F.col("order_approved_at"))
             .select("order_id",
                     seconds_between("order_delivered_carrier_date", "order_approved_at")
                     .alias("gap_seconds"), over.alias("over_7_days")))
    totals = gaps.agg(F.count(F.lit(1)).alias("total_gaps"),
                      F.count_if("over_7_days").alias("over_7_days_count"))
    top = gaps.orderBy(F.desc("gap_seconds"), "order_id").limit(n)
    return P.attach_scalars(top, totals)


APPROVAL_GAP_ANALYSIS_SQL = f"""WITH {MODEL_CTES},
gaps AS (
  SELECT order_id, date_diff('second', order_delivered_carrier_date, order_approved_at) AS gap_seconds,
         epoch_us(order_approved_at) - epoch_us(order_delivered_carrier_date) > 7 * {86400 * 1000000} AS over_7_days
  FROM (SELECT DISTINCT order_id, order_approved_at, order_delivered_carrier_date FROM parsed_orders)
  WHERE order_delivered_carrier_date < order_approved_at)
SELECT order_id, gap_seconds, over_7_days,
       (SELECT count(*) FROM gaps) AS total_gaps,
       (SELECT count(*) FILTER (WHERE over_7_days) FROM gaps) AS over_7_days_count
FROM gaps ORDER BY gap_seconds DESC, order_id LIMIT 15"""


def delivery_days_outliers(spark: SparkSession, source_dir: str, n: int = 15,
                           k: float = 1.5) -> DataFrame:
    """Upper IQR fence on delivery days, orders above it, and the n largest values."""
    o = (Mart(spark, source_dir).clean_orders.select("order_id", "delivery_time_days")
         .distinct().where(F.col("delivery_time_days").isNotNull()))
    return P.upper_fence_outliers(o, "delivery_time_days", "order_id", k, n)


DELIVERY_DAYS_OUTLIERS_SQL = f"""WITH {MODEL_CTES},
o AS (SELECT DISTINCT order_id, delivery_time_days FROM clean_orders WHERE delivery_time_days IS NOT NULL),
q AS (SELECT quantile_cont(delivery_time_days, 0.25) AS p25,
             quantile_cont(delivery_time_days, 0.75) AS p75 FROM o),
f AS (SELECT p25, p75, p75 + 1.5 * (p75 - p25) AS fence FROM q)
SELECT o.order_id, o.delivery_time_days, f.p25, f.p75, f.fence,
       (SELECT count(*) FROM o, f WHERE o.delivery_time_days > f.fence) AS outlier_count
FROM o, f ORDER BY o.delivery_time_days DESC, o.order_id LIMIT 15"""


KEY_TABLES = ("order_headers", "customers", "sellers", "products", "category_translation",
              "order_items", "order_reviews")


def key_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null and repeated primary keys, and text longer than its declared length.

    Only column-and-check pairs with at least one violation are returned."""
    parts = []
    for t in KEY_TABLES:
        key, lengths = PRIMARY_KEYS.get(t), DECLARED_LENGTHS.get(t, {})
        df = read_raw(spark, source_dir, t)
        totals = [F.count_if(F.char_length(F.col(c)) > n).alias(f"long_{c}") for c, n in lengths.items()]
        checks = [(c, "too_long", f"long_{c}") for c in lengths]
        if key:  # rows are counted per key first, so that one scan serves all checks
            n = F.col("_n")
            df = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), *totals)
            totals = [F.sum(f"long_{c}").alias(f"long_{c}") for c in lengths] + [
                F.sum(F.when(F.col(key).isNull(), n)).alias("nulls"),
                F.count_if(F.col(key).isNotNull() & (n > 1)).alias("repeated")]
            checks += [(key, "null_key", "nulls"), (key, "repeated_key", "repeated")]
        parts.append(P.unpivot_struct(df.agg(*totals), [], [
            F.struct(F.lit(t).alias("table_name"), F.lit(column).alias("column_name"), F.lit(check).alias("check_name"),
                     F.col(total).alias("violations")) for column, check, total in checks]))
    return P.union_all(parts).where(F.col("violations") > 0)


def _key_sql():
    parts = []
    for t in KEY_TABLES:
        key = PRIMARY_KEYS.get(t)
        if key:
            parts.append(f"SELECT '{t}' AS table_name, '{key}' AS column_name, "
                         f"'null_key' AS check_name, count(*) FILTER (WHERE {key} IS NULL) AS violations FROM {t}")
            parts.append(f"SELECT '{t}', '{key}', 'repeated_key', count(*) FILTER (WHERE n > 1) "
                         f"FROM (SELECT count(*) AS n FROM {t} WHERE {key} IS NOT NULL GROUP BY {key})")
        for c, n in DECLARED_LENGTHS.get(t, {}).items():
            parts.append(f"SELECT '{t}', '{c}', 'too_long', count(*) FILTER (WHERE length({c}) > {n}) FROM {t}")
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE violations > 0"


KEY_CONSTRAINTS_SQL = _key_sql()


# Links of the model: child table, its column, and the parent table, whose
# column has the same name.
LINKS = (
    ("order_headers", "customer_id", "customers"),
    ("order_items", "order_id", "order_headers"),
    ("order_payments", "order_id", "order_headers"),
    ("order_reviews", "order_id", "order_headers"),
    ("order_items", "product_id", "products"),
    ("order_items", "seller_id", "sellers"),
    ("products", "product_category_name", "category_translation"),
)


def relationship_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per link between tables: child rows, those without a value, those whose
    parent is missing (rows and distinct values), and parents without children.

    Every table is read once: each row gives out its values as a child's or a
    parent's, equal values of a parent table are counted together, and the
    links are summed up from these counts."""
    parts = []
    for table in dict.fromkeys([c for c, _, _ in LINKS] + [p for _, _, p in LINKS]):
        held = [(parent, column, i) for i, (child, column, parent) in enumerate(LINKS) if child == table]
        held += dict.fromkeys((table, column, -1) for _, column, parent in LINKS if parent == table)
        parts.append(P.unpivot_struct(read_raw(spark, source_dir, table), [], [
            F.struct(F.lit(parent).alias("parent"), F.col(column).alias("key"), F.lit(link).alias("link"))
            for parent, column, link in held]))
    rows = [F.count_if(F.col("link") == i).alias(f"rows{i}") for i in range(len(LINKS))]
    keys = P.union_all(parts).groupBy("parent", "key").agg(F.max((F.col("link") == -1).cast("int")).alias("exists"), *rows)

    known, orphan = F.col("key").isNotNull(), F.col("key").isNotNull() & (F.col("exists") == 0)
    totals, links = [], []
    for i, (child, column, parent) in enumerate(LINKS):
        n = F.col(f"rows{i}")
        counts = {"child_rows": F.sum(n), "null_rows": F.sum(F.when(~known, n)), "orphan_rows": F.sum(F.when(orphan, n)),
                  "orphan_keys": F.count_if(orphan & (n > 0)),
                  "childless_parents": F.count_if((F.col("parent") == parent) & known & (F.col("exists") == 1) & (n == 0))}
        totals += [F.coalesce(c, F.lit(0)).alias(f"{name}{i}") for name, c in counts.items()]
        links.append(F.struct(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                              F.lit(parent).alias("parent_table"), *[F.col(f"{name}{i}").alias(name) for name in counts]))
    return P.unpivot_struct(keys.agg(*totals), [], links)


RELATIONSHIP_CHECKS_SQL = " UNION ALL ".join(f"""
SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, count(*) AS child_rows,
       count(*) FILTER (WHERE {column} IS NULL) AS null_rows,
       count(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent} WHERE {column} IS NOT NULL)) AS orphan_rows,
       count(DISTINCT {column}) FILTER (WHERE {column} NOT IN (SELECT {column} FROM {parent} WHERE {column} IS NOT NULL)) AS orphan_keys,
       (SELECT count(DISTINCT {column}) FROM {parent} WHERE {column} NOT IN (SELECT {column} FROM {child} WHERE {column} IS NOT NULL)) AS childless_parents
FROM {child}""" for child, column, parent in LINKS)


def validation_pass(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per clean table: rows before and after cleaning, null cells and surplus rows."""
    m = Mart(spark, source_dir)
    clean = m.clean()
    parts = []
    for t in CLEAN_TABLES:
        raw_rows = m.raw(t).agg(F.count(F.lit(1)).alias("rows_before"))
        df = clean[t]
        # equal rows are counted first: rows, nulls and surplus rows come from one scan
        nulls = sum((F.col(c).isNull().cast("long") for c in df.columns), F.lit(0))
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        stats = rows.agg(*[F.coalesce(F.sum(total), F.lit(0)).alias(name) for name, total in (
            ("rows_after", F.col("_n")), ("null_cells", F.col("_n") * nulls), ("surplus_rows", F.col("_n") - 1))])
        row = P.attach_scalars(stats, raw_rows)
        parts.append(row.select(
            F.lit(t).alias("table_name"), "rows_before", "rows_after",
            (F.col("rows_after") == F.col("rows_before")).alias("rows_kept"), "null_cells",
            "surplus_rows"))
    return P.union_all(parts)


def anomaly_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows marked delivered with no valid delivery time, times as raw text."""
    raw = read_raw(spark, source_dir, "order_headers")
    rule = (F.col("order_status") == "delivered") & parse_time("order_delivered_customer_date").isNull()
    return P.rows_breaking(raw, rule, ["order_id", "order_status", *ORDER_TIME_COLUMNS])


ANOMALY_ROWS_SQL = f"""
SELECT order_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM order_headers
WHERE order_status = 'delivered' AND ({parsed_time_sql("order_delivered_customer_date")}) IS NULL"""


def preview_rows(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The n raw order rows with the smallest order id, all columns as text."""
    return P.preview(read_raw(spark, source_dir, "order_headers"), n, order_by=["order_id"])


PREVIEW_ROWS_SQL = "SELECT * FROM order_headers ORDER BY order_id LIMIT 5"
