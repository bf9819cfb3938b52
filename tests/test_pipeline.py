import os
import tempfile
import threading

from pyspark.sql import functions as F

from ordermart.plans import pipeline
from ordermart.plans.model import Mart
from ordermart.sources import csv_io, warehouse
from ordermart.sources.schemas import CLEAN_TABLES, clean_schema

from .conftest import data_dir


def _scratch():
    return tempfile.mkdtemp(prefix="ordermart-pipeline-")


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean_tables_reports_six_flags_and_keeps_rows(spark):
    src = data_dir("odd")
    out = pipeline.write_clean_tables(spark, src, _scratch())
    rows = {(r.table_name, r.flag_name): r for r in out.collect()}
    assert len(rows) == 6
    m = Mart(spark, src)
    assert rows[("order_headers", "delivery_date_missing_flag")].table_rows == \
        m.raw("order_headers").count()
    assert rows[("order_reviews", "shared_review_id_flag")].flagged_rows == \
        m.clean_reviews.where("shared_review_id_flag").count()


def test_export_round_trips_awkward_text(spark):
    out_dir = _scratch()
    # made-up review text for the test: commas, doubled quotes, line breaks, accents, emoji
    awkward = ["a, b", 'she said "ok"', "line1\nline2", "crlf\r\nend", "  edge  ",
               "ação ✓ 😀", "", None, '"', ",", "\n"]
    schema = clean_schema("order_reviews")
    rows = [(f"r{i}", f"o{i}", 5, t, t, None, None, False) for i, t in enumerate(awkward)]
    df = spark.createDataFrame(rows, schema)
    assert csv_io.write_csv(df, os.path.join(out_dir, "order_reviews")) == len(awkward)
    back = pipeline.read_clean_csv(spark, out_dir, "order_reviews")
    got = {r.review_id: r.review_comment_message for r in back.collect()}
    for i, t in enumerate(awkward):
        assert got[f"r{i}"] == t or (t == "" and got[f"r{i}"] is None), (t, got[f"r{i}"])
    assert back.columns == schema.fieldNames()


def test_export_clean_csv_reads_back_equal(spark):
    src = data_dir("odd")
    out_dir = _scratch()
    written = {r.table_name: r.rows_written
               for r in pipeline.export_clean_csv_to(spark, src, out_dir).collect()}
    clean = Mart(spark, src).clean()
    for t in CLEAN_TABLES:
        assert written[t] == clean[t].count()
    for t in ("order_headers", "order_reviews", "products"):
        back = pipeline.read_clean_csv(spark, out_dir, t)
        expected = clean[t]
        text_cols = [f.name for f in expected.schema.fields if f.dataType.simpleString() == "string"]
        # only an empty text may come back null
        norm = lambda d: d.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in text_cols
                                    else F.col(c) for c in d.columns])
        assert _same_rows(norm(back), norm(expected)), t
    # a second export replaces the first
    pipeline.export_clean_csv_to(spark, src, out_dir)
    assert pipeline.read_clean_csv(spark, out_dir, "sellers").count() == written["sellers"]


def test_every_complete_warehouse_run_appends(spark):
    src, wh = data_dir("sf0.001"), _scratch()
    first = {r.table_name: r.rows_loaded for r in pipeline.warehouse_append_to(spark, src, wh).collect()}
    pipeline.warehouse_append_to(spark, src, wh)
    for t in CLEAN_TABLES:
        assert spark.read.parquet(os.path.join(wh, t)).count() == 2 * first[t]
    stored = spark.read.parquet(os.path.join(wh, "order_headers"))
    assert dict(stored.dtypes)["order_purchase_timestamp"] == "timestamp_ntz"


def test_new_rows_under_the_same_file_name_append(spark):
    wh, src = _scratch(), _scratch() + "/rows"
    for n in (5, 3):
        spark.range(n).write.mode("overwrite").parquet(src)
        warehouse.append_tables(spark, {"t": spark.read.parquet(src)}, wh, src)
    assert spark.read.parquet(wh + "/t").count() == 8


def test_stopped_warehouse_load_is_finished_once(spark, monkeypatch):
    import pytest
    wh, tables = _scratch(), {"a": spark.range(4), "b": spark.range(6)}
    warehouse.append_tables(spark, tables, wh, "source")
    append = warehouse.append_load

    def stops_at_b(df, path, load_id):
        if path.endswith("/b"):
            raise KeyboardInterrupt
        return append(df, path, load_id)

    monkeypatch.setattr(warehouse, "append_load", stops_at_b)
    with pytest.raises(KeyboardInterrupt):
        warehouse.append_tables(spark, tables, wh, "source")
    monkeypatch.setattr(warehouse, "append_load", append)
    warehouse.append_tables(spark, tables, wh, "source")
    assert [spark.read.parquet(f"{wh}/{t}").count() for t in "ab"] == [8, 12]


def test_loads_at_the_same_time_both_stay(spark, monkeypatch):
    wh, tables = _scratch(), {"a": spark.range(4), "b": spark.range(6)}
    monkeypatch.setattr(warehouse, "RENEWED", 0.2)
    append, halfway, go_on = warehouse.append_load, threading.Event(), threading.Event()

    def waits_at_b(df, path, load_id):
        if path.endswith("/b") and threading.current_thread() is first:
            halfway.set()
            go_on.wait(120)
        return append(df, path, load_id)

    monkeypatch.setattr(warehouse, "append_load", waits_at_b)
    first = threading.Thread(target=warehouse.append_tables, args=(spark, tables, wh, "source"))
    first.start()
    assert halfway.wait(120)
    warehouse.append_tables(spark, tables, wh, "source")
    go_on.set()
    first.join()
    assert [spark.read.parquet(f"{wh}/{t}").count() for t in "ab"] == [8, 12]


def test_load_of_a_killed_process_is_finished(spark, monkeypatch):
    wh = _scratch()
    monkeypatch.setattr(warehouse, "RENEWED", 0.1)
    warehouse.append_tables(spark, {"a": spark.range(4)}, wh, "source")
    loads = warehouse.Folder(spark, f"{wh}/{warehouse.LOADS}")
    done = next(name for name in loads.names() if name.endswith(".finished")).removesuffix(".finished")
    killed = f"{done.split('-')[0]}-killed"
    warehouse.append_load(spark.range(4), f"{wh}/a", killed)
    loads.write(f"{killed}.1", "")  # all that a killed run leaves: its rows and a record that nobody renews
    warehouse.append_tables(spark, {"a": spark.range(4), "b": spark.range(6)}, wh, "source")
    assert [spark.read.parquet(f"{wh}/{t}").count() for t in "ab"] == [8, 6]


def test_publish_star_schema_replaces(spark):
    src = data_dir("sf0.001")
    out = _scratch()
    first = {r.object_name: r.row_count for r in pipeline.publish_model(spark, src, out).collect()}
    assert first["dim_date"] == 1096
    m = Mart(spark, src)
    assert first["fact_orders"] == m.raw("order_headers").select("order_id").distinct().count()
    pipeline.publish_model(spark, src, out)
    assert spark.read.parquet(os.path.join(out, "fact_orders")).count() == first["fact_orders"]


def test_model_consistency_checks_pass(spark):
    for folder in ("sf0.01", "odd"):
        out = pipeline.model_consistency_checks(spark, data_dir(folder)).collect()
        names = {r.check_name for r in out}
        assert {"fact_orders_grain", "category_total", "monthly_total", "repeat_rate",
                "cleaning_rows"} <= names
        assert any(n.startswith("december_ytd_") for n in names)
        assert all(r.passed for r in out), [r for r in out if not r.passed]


def test_quality_report_and_refresh_run(spark):
    src = data_dir("sf0.001")
    out = _scratch()
    report = pipeline.write_quality_report(spark, src, out)
    assert report.where("check_name = 'table_shape'").count() == 18
    refreshed = pipeline.refresh_dashboard(spark, src, out).collect()
    assert {r.name for r in refreshed if r.kind == "report"} == set(pipeline.DASHBOARD_DATASETS)


def test_reports_from_published_model_equal_rebuilt(spark):
    from ordermart.plans import reports, analytics
    from ordermart.plans.model import PublishedMart
    src = data_dir("odd")
    out = _scratch()
    pipeline.publish_model(spark, src, out)
    mart = PublishedMart(spark, src, out)
    for job in (reports.kpi_scorecard, reports.regional_delivery, reports.monthly_revenue_trend,
                analytics.revenue_by_category, reports.review_score_distribution):
        stored = job(spark, src, mart=mart)
        rebuilt = job(spark, src)
        key = lambda r: tuple((v is None, str(v)) for v in r)
        norm = lambda rows: sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r)
                                    for r in rows), key=key)
        assert norm(stored.collect()) == norm(rebuilt.collect()), job.__name__


def test_quality_report_agrees_with_separate_checks(spark):
    from ordermart.plans import quality
    src = data_dir("odd")
    report = pipeline.quality_findings(spark, src)
    got = {(r.check_name, r.table_name, r.column_name, r.metric): r.value
           for r in report.collect()}
    for r in quality.null_counts(spark, src).collect():
        assert got[("null_count", r.table_name, r.column_name, "null_count")] == r.null_count
    for r in quality.rule_violations(spark, src).collect():
        assert got[("rule_violation", r.table_name, r.rule_name, "violating_rows")] == \
            r.violating_rows
    for r in quality.sequence_violations(spark, src).collect():
        assert got[("rule_violation", "order_headers", r.rule_name, "violating_rows")] == \
            r.violating_rows
    for r in quality.text_hygiene(spark, src).collect():
        assert got[("text_hygiene", r.table_name, r.column_name, "dirty_count")] == r.dirty_count
    for r in quality.describe_numeric(spark, src).collect():
        for metric in ("mean", "min", "max", "p25", "p50", "p75"):
            want = r[metric]
            have = got[("numeric_profile", r.table_name, r.column_name, metric)]
            assert (want is None and have is None) or abs(have - want) <= 1e-9 * max(1, abs(want))
    for r in quality.table_shapes(spark, src).collect():
        assert got[("table_shape", r.table_name, None, "row_count")] == r.row_count


def test_csv_null_tokens_and_conform(spark):
    from pyspark.sql import types as T
    from ordermart.sources.tables import conform
    path = _scratch() + "/t"
    # made-up rows: "NA" and "NaN" mean missing, "x" is not a number
    spark.createDataFrame([("1", "NA", "a"), ("NaN", "2.5", "NA"), ("x", "3", None)],
                          "a string, b string, c string").write.csv(path, header=True)
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.DoubleType()),
                           T.StructField("c", T.StringType())])
    rows = sorted(csv_io.read_csv(spark, path, schema, null_tokens=("NA", "NaN")).collect(),
                  key=lambda r: str(r))
    assert [tuple(r) for r in rows] == sorted([(1, None, "a"), (None, 2.5, None), (None, 3.0, None)],
                                              key=lambda r: str(r))
    df = spark.createDataFrame([("7", "x", "y")], "b string, a string, c string")
    assert tuple(conform(df, schema).first()) == (None, 7.0, "y")


def test_published_ids_take_little_more_than_their_information(spark, tmp_path):
    ids = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("order_id"), F.lit("2018-01-01").alias("day"))
    for name, how in (("plain", {}), ("dated", {"date_col": "day", "key_col": "order_id", "partitions": 1})):
        assert warehouse.replace_table(ids.coalesce(1), str(tmp_path / name), **how) == 20_000
        size = sum(f.stat().st_size for f in (tmp_path / name).rglob("*.parquet"))
        assert size < 24 * 20_000  # 32 hexadecimal digits hold 16 bytes
