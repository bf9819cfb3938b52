import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermart.functions.blanks import money_sum
from ordermart.operators.cleaning import clean_order_reviews
from ordermart.sources.schemas import RAW_SCHEMAS

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

cents = st.integers(min_value=-10_000_000, max_value=10_000_000)


@SETTINGS
@given(st.lists(st.one_of(st.none(), cents), min_size=1, max_size=60))
def test_money_sum_is_exact(spark, values):
    rows = [(None if v is None else v / 100,) for v in values]
    got = spark.createDataFrame(rows, "x double").repartition(3).agg(
        money_sum("x").alias("s")).first().s
    present = [Decimal(v) / 100 for v in values if v is not None]
    if not present:
        assert got is None
    else:
        assert got == float(sum(present))


def test_shared_review_flag_with_a_hot_id_and_null_ids(spark):
    # made-up reviews: one id holds a third of the rows, null ids form one group
    rows = []
    for i in range(300):
        rid = "hot" if i % 3 == 0 else (None if i % 7 == 0 else f"r{i}")
        rows.append((rid, f"o{i}", 1 + i % 5, None, None, None, None))
    rows.append(("lonely", "o-x", 5, None, None, None, None))
    df = spark.createDataFrame(rows, RAW_SCHEMAS["order_reviews"]).repartition(4)
    out = clean_order_reviews(df)
    assert out.count() == len(rows)
    flags = {(r.review_id, r.order_id): r.shared_review_id_flag for r in out.collect()}
    for rid, oid, *_ in rows:
        shared = sum(1 for r in rows if r[0] == rid) > 1
        assert flags[(rid, oid)] is shared
    assert out.where(F.col("review_id").isNull() & ~F.col("shared_review_id_flag")).count() == 0


def _expected_time(text):
    import re
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


time_parts = st.tuples(st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
                       st.integers(0, 25), st.integers(0, 61), st.integers(0, 61))
time_text = st.one_of(
    time_parts.map(lambda p: "%04d-%02d-%02d %02d:%02d:%02d" % p),
    time_parts.map(lambda p: "%d-%d-%d %d:%d:%d" % p),
    time_parts.map(lambda p: "%04d-%02d-%02dT%02d:%02d:%02d" % p),
    st.sampled_from(["", "junk", "n/a", "NaT", "0000-00-00 00:00:00", " 2018-01-05 10:00:00",
                     "2018-01-05 10:00:00 ", "2018-01-05 10:00:00\n", "2018"]),
)


@SETTINGS
@given(st.lists(time_text, min_size=1, max_size=40))
def test_parse_time_accepts_exactly_real_instants(spark, texts):
    from ordermart.functions.times import parse_time
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", parse_time("t").alias("p")).collect()
    for r in rows:
        assert r.p == _expected_time(r.t), r.t


instants = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2030, 12, 31))


@SETTINGS
@given(st.lists(st.tuples(instants, instants), min_size=1, max_size=40))
def test_day_counts_match_python(spark, pairs):
    from ordermart.functions.times import (calendar_days, elapsed_days, parse_time,
                                           seconds_between)
    texts = [(a.strftime("%Y-%m-%d %H:%M:%S"), b.strftime("%Y-%m-%d %H:%M:%S")) for a, b in pairs]
    df = spark.createDataFrame(texts, "a string, b string").select(
        parse_time("a").alias("a"), parse_time("b").alias("b"))
    rows = df.select("a", "b", elapsed_days("a", "b").alias("d"),
                     calendar_days("a", "b").alias("c"), seconds_between("a", "b").alias("s")
                     ).collect()
    for r in rows:
        delta = (r.b - r.a).total_seconds()
        assert r.d == math.floor(delta / 86400)
        assert r.c == (r.b.date() - r.a.date()).days
        assert r.s == int(delta)


def _bucket(days):
    if days is None:
        return "Unknown / Not Delivered", 5
    for bound, label, key in ((7, "0-7 days", 1), (14, "8-14 days", 2), (30, "15-30 days", 3)):
        if days <= bound:
            return label, key
    return "30+ days", 4


def _sub(a, b):
    return None if a is None and b is None else (a or 0) - (b or 0)


def _ratio(a, b):
    d = _sub(a, b)
    return None if d is None or not b else d / b


maybe = st.one_of(st.none(), st.integers(-50, 200).map(float))


@SETTINGS
@given(st.lists(st.tuples(maybe, maybe, st.one_of(st.none(), st.integers(2, 10).map(lambda x: x / 2))),
                min_size=1, max_size=40))
def test_labels_and_blank_rules_match_definitions(spark, rows):
    from ordermart.functions import blanks, labels
    df = spark.createDataFrame(rows, "a double, b double, s double")
    out = df.select(
        "a", "b", "s",
        labels.delivery_bucket("a").alias("bucket"), labels.delivery_bucket_sort("a").alias("key"),
        labels.review_score_whole("s").alias("whole"),
        blanks.blank_sub("a", "b").alias("sub"), blanks.change_ratio("a", "b").alias("ratio"),
        blanks.status_color(blanks.change_ratio("a", "b")).alias("color"),
        blanks.status_color(blanks.blank_sub("a", "b"), higher_is_better=False).alias("rcolor"),
    ).collect()
    for r in out:
        assert (r.bucket, r.key) == _bucket(r.a)
        assert r.whole == (None if r.s is None else int(Decimal(str(r.s)).to_integral_value(
            rounding="ROUND_HALF_UP")))
        assert r.sub == _sub(r.a, r.b)
        want = _ratio(r.a, r.b)
        assert (r.ratio is None and want is None) or math.isclose(r.ratio, want, rel_tol=1e-12)
        assert r.color == ("#00D9A3" if (want or 0) >= 0 else "#FF5C5C")
        assert r.rcolor == ("#00D9A3" if (_sub(r.a, r.b) or 0) <= 0 else "#FF5C5C")


small_text = st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a", "ä", "c"]))


@SETTINGS
@given(st.lists(st.tuples(small_text, st.one_of(st.none(), st.integers(0, 3))),
                min_size=1, max_size=60))
def test_duplicates_and_categorical_profile_match_counter(spark, rows):
    from collections import Counter

    from ordermart.operators import profiling as P
    df = spark.createDataFrame(rows, "k string, v int")
    whole = P.duplicate_summary(df, "t", None).first()
    counts = Counter(rows)
    assert whole.surplus_rows == sum(n - 1 for n in counts.values())
    assert whole.repeated_keys == sum(1 for n in counts.values() if n > 1)
    by_key = P.duplicate_summary(df, "t", ["k"]).first()
    kc = Counter(k for k, _ in rows)
    assert by_key.surplus_rows == sum(n - 1 for n in kc.values())
    cat = P.describe_categorical(P.long_values(df, "t", ["k"])).first()
    present = Counter(k for k, _ in rows if k is not None)
    assert cat["count"] == sum(present.values()) and cat["unique"] == len(present)
    if present:
        top = min(present, key=lambda x: (-present[x], x.encode("utf-8")))
        assert (cat["top"], cat["freq"]) == (top, present[top])
    else:
        assert cat["top"] is None and cat["freq"] is None


awkward_text = st.one_of(
    st.none(),
    st.lists(st.sampled_from(list('ab ,"\'\n\tçãé😀;') + ["\r\n"]), max_size=12).map("".join))


@SETTINGS
@given(st.lists(awkward_text, min_size=1, max_size=30))
def test_csv_round_trip_keeps_text(spark, values):
    import tempfile

    from pyspark.sql import types as T

    from ordermart.sources import csv_io
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("t", T.StringType())])
    df = spark.createDataFrame(list(enumerate(values)), schema)
    path = tempfile.mkdtemp(prefix="csv-prop-") + "/t"
    assert csv_io.write_csv(df, path) == len(values)
    back = {r.i: r.t for r in csv_io.read_csv(spark, path, schema).collect()}
    for i, v in enumerate(values):
        # only an empty text may come back null
        assert back[i] == v or (v == "" and back[i] is None), (v, back[i])
