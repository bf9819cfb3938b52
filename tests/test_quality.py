import pytest
from pyspark.sql import functions as F

from ordermart.operators import profiling as P
from ordermart.plans import quality as Q

from .conftest import check_against_sql, data_dir

CASES = [
    (Q.table_shapes, Q.TABLE_SHAPES_SQL, False),
    (Q.column_profile, Q.COLUMN_PROFILE_SQL, False),
    (Q.describe_numeric, Q.DESCRIBE_NUMERIC_SQL, False),
    (Q.describe_categorical, Q.DESCRIBE_CATEGORICAL_SQL, False),
    (Q.describe_temporal, Q.DESCRIBE_TEMPORAL_SQL, False),
    (Q.null_counts, Q.NULL_COUNTS_SQL, False),
    (Q.null_breakdown, Q.NULL_BREAKDOWN_SQL, False),
    (Q.value_counts, Q.VALUE_COUNTS_SQL, True),
    (Q.distinct_values, Q.DISTINCT_VALUES_SQL, True),
    (Q.duplicate_counts, Q.DUPLICATE_COUNTS_SQL, False),
    (Q.duplicate_rows, Q.DUPLICATE_ROWS_SQL, False),
    (Q.text_hygiene, Q.TEXT_HYGIENE_SQL, False),
    (Q.rule_violations, Q.RULE_VIOLATIONS_SQL, False),
    (Q.sequence_violations, Q.SEQUENCE_VIOLATIONS_SQL, False),
    (Q.approval_gap_analysis, Q.APPROVAL_GAP_ANALYSIS_SQL, True),
    (Q.delivery_days_outliers, Q.DELIVERY_DAYS_OUTLIERS_SQL, True),
    (Q.key_constraints, Q.KEY_CONSTRAINTS_SQL, False),
    (Q.anomaly_rows, Q.ANOMALY_ROWS_SQL, False),
    (Q.preview_rows, Q.PREVIEW_ROWS_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_check_sql(spark, folder, job, sql, ordered):
    src = data_dir(folder)
    check_against_sql(job(spark, src), sql, src, ordered=ordered)


def test_validation_pass_keeps_every_row(spark):
    out = Q.validation_pass(spark, data_dir("odd")).collect()
    assert len(out) == 8
    assert all(r.rows_kept and r.rows_before == r.rows_after for r in out)
    orders = next(r for r in out if r.table_name == "order_headers")
    assert orders.surplus_rows > 0


def test_text_hygiene_unicode_rules(spark):
    # made-up city names for the test
    df = spark.createDataFrame(
        [("são paulo",), ("SÃO PAULO",), (" rio",), ("rio\t",), ("rio ",), ("sao paulo",),
         (None,)], "city string")
    r = P.text_hygiene(df, "t", "city").first()
    assert (r.dirty_count, r.null_count) == (4, 1)


def test_describe_categorical_ties_and_all_null(spark):
    df = spark.createDataFrame([("b", None), ("a", None), ("b", None), ("a", None), ("c", None)],
                               "x string, y string")
    out = {r.column_name: r for r in P.describe_categorical(
        P.long_values(df, "t", ["x", "y"])).collect()}
    assert (out["x"]["count"], out["x"]["unique"], out["x"]["top"], out["x"]["freq"]) == (5, 3, "a", 2)
    assert (out["y"]["count"], out["y"]["top"], out["y"]["freq"]) == (0, None, None)


def test_exact_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "v int")
    r = P.describe_numeric(df, "t").first()
    assert (r.p25, r.p50, r.p75, r["count"]) == (1.75, 2.5, 3.25, 4)
    assert r.std == pytest.approx(1.2909944)


def test_duplicate_summary_null_equals_null(spark):
    df = spark.createDataFrame([(None, 1), (None, 1), ("a", 2), ("a", 3), ("b", 4)],
                               "k string, v int")
    r = P.duplicate_summary(df, "t", ["k"]).first()
    assert (r.surplus_rows, r.repeated_keys) == (2, 2)
    r = P.duplicate_summary(df, "t", None).first()
    assert (r.surplus_rows, r.repeated_keys) == (1, 1)
    assert P.count_rules(df, "t", {"neg": F.col("v") < 0}).first().violating_rows == 0


def test_key_constraints_and_column_profile_on_built_rows(spark):
    import os
    import tempfile

    from ordermart.sources.schemas import RAW_SCHEMAS
    root = tempfile.mkdtemp(prefix="ordermart-keys-")
    long_id = "p" * 51
    # made-up products: a null id, a repeated id, an over-long id and category name
    products = [("p1", "cat", None, None, None, 1.0, None, None, None),
                ("p1", "cat", None, None, None, 1.0, None, None, None),
                (None, "cat", None, None, None, 2.0, None, None, None),
                (long_id, "c" * 101, None, None, None, 3.0, None, None, None)]
    tables = {t: [] for t in RAW_SCHEMAS}
    tables["products"] = products
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(root, f"{name}.parquet"))
    got = {(r.table_name, r.column_name, r.check_name): r.violations
           for r in Q.key_constraints(spark, root).collect()}
    assert got == {("products", "product_id", "null_key"): 1,
                   ("products", "product_id", "repeated_key"): 1,
                   ("products", "product_id", "too_long"): 1,
                   ("products", "product_category_name", "too_long"): 1}
    prof = {(r.table_name, r.column_name): r for r in Q.column_profile(spark, root).collect()}
    assert prof[("products", "product_id")].non_null_count == 3
    assert prof[("products", "product_id")].max_length == 51
    assert prof[("products", "product_name_lenght")].max_length is None
    assert prof[("products", "product_name_lenght")].data_type == "double"
    assert prof[("order_headers", "order_id")].non_null_count == 0
    assert prof[("order_headers", "order_id")].max_length is None
