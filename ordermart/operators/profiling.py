"""Generic profiling operators over any DataFrame.

Each profile scans a table once: all per-column statistics of a table are
computed in a single aggregate and then unpivoted into one row per column.
Frequency-based profiles (distinct values, top values, duplicates) group by
the value first, which aggregates map-side, so a value held by a large share
of the rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import from_wall_micros, wall_micros
from .quantiles import exact_quantiles

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType,
                 T.ByteType, T.DecimalType)
QUARTILES = (0.25, 0.5, 0.75)


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def unpivot_struct(df: DataFrame, keep: list[str], items: list[Column]) -> DataFrame:
    """Turn one row of per-column structs into one row per struct."""
    return df.select(*keep, F.explode(F.array(*items)).alias("_s")).select(*keep, "_s.*")


def table_shape(df: DataFrame, table: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table).alias("table_name"), "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"))


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Position, stored type, non-null count and longest text (characters) per column."""
    aggs = []
    for f in df.schema.fields:
        aggs.append(F.count(F.col(f.name)).alias(f"n_{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.max(F.char_length(F.col(f.name))).alias(f"l_{f.name}"))
    one = df.agg(*aggs)
    items = []
    for pos, f in enumerate(df.schema.fields, start=1):
        is_text = isinstance(f.dataType, T.StringType)
        items.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(pos).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"n_{f.name}").alias("non_null_count"),
            (F.col(f"l_{f.name}") if is_text else F.lit(None)).cast("int").alias("max_length")))
    return unpivot_struct(one.select(F.lit(table).alias("table_name"), "*"), ["table_name"], items)


def null_counts(df: DataFrame, table: str) -> DataFrame:
    one = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("null_count"))
             for c in df.columns]
    return unpivot_struct(one.select(F.lit(table).alias("table_name"), "*"), ["table_name"], items)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _numeric_moments(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    items = [F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"),
        F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("std"),
        F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max")) for c in columns]
    return unpivot_struct(df.agg(*aggs).select(F.lit(table).alias("table_name"), "*"),
                          ["table_name"], items)


def _numeric_values(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    return unpivot_struct(df.select(F.lit(table).alias("table_name"), *columns), ["table_name"],
                          [F.struct(F.lit(c).alias("column_name"),
                                    F.col(c).cast("double").alias("value")) for c in columns])


def describe_numeric_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max of
    every numeric column of several tables.

    The moments come from one aggregate per table; the quartiles of all
    columns of all tables from one ``exact_quantiles`` pass over the long
    (table, column, value) form, which never gathers a column's distinct
    values in one task."""
    cols = {t: numeric_columns(df) for t, df in tables.items()}
    cols = {t: c for t, c in cols.items() if c}
    moments = union_all([_numeric_moments(tables[t], t, c) for t, c in cols.items()])
    values = union_all([_numeric_values(tables[t], t, c) for t, c in cols.items()])
    q = exact_quantiles(values, ["table_name", "column_name"], "value")
    return (moments.join(q, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", "count", "mean", "std", "min",
                    F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"),
                    "max"))


def describe_numeric(df: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per column."""
    if columns:
        df = df.select(*columns)
    return describe_numeric_tables({table: df})


def to_micros(ts: Column) -> Column:
    return wall_micros(ts)


def from_micros(micros: Column) -> Column:
    return from_wall_micros(F.round(micros))


def describe_temporal(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, min, exact quartiles and max of timestamp columns, as timestamps.

    Quartiles are interpolated on the time line (microseconds from the epoch)."""
    aggs = []
    for c in columns:
        us = to_micros(F.col(c))
        # an exact decimal mean: averaging 16-digit microsecond values as
        # doubles would drift by a microsecond or so on large tables
        aggs += [F.count(F.col(c)).alias(f"{c}__count"),
                 F.avg(us.cast("decimal(20,0)")).alias(f"{c}__mean"),
                 F.min(F.col(c)).alias(f"{c}__min"), F.max(F.col(c)).alias(f"{c}__max")]
    one = df.agg(*aggs)
    items = [F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"),
        from_micros(F.col(f"{c}__mean")).alias("mean"), F.col(f"{c}__min").alias("min"),
        F.col(f"{c}__max").alias("max")) for c in columns]
    moments = unpivot_struct(one, [], items)
    long = unpivot_struct(df.select(*columns), [],
                          [F.struct(F.lit(c).alias("column_name"),
                                    to_micros(F.col(c)).alias("value")) for c in columns])
    q = exact_quantiles(long, ["column_name"], "value")
    return (moments.join(q, ["column_name"], "left")
            .select("column_name", "count", "mean", "min",
                    from_micros(F.col("q0")).alias("p25"), from_micros(F.col("q1")).alias("p50"),
                    from_micros(F.col("q2")).alias("p75"), "max"))


def long_values(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, value) for chosen columns, values as text."""
    items = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
             for c in columns]
    return unpivot_struct(df.select(F.lit(table).alias("table_name"), *columns),
                          ["table_name"], items)


def value_frequencies(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Rows per distinct non-null value of each column."""
    return (long_values(df, table, columns).where(F.col("value").isNotNull())
            .groupBy("table_name", "column_name", "value")
            .agg(F.count(F.lit(1)).alias("row_count")))


def describe_categorical(values: DataFrame) -> DataFrame:
    """count, distinct values, most frequent value (ties: smallest value) and its rows.

    ``values`` is the long (table_name, column_name, value) form; nulls are
    skipped, but a column with only nulls still gets a row with count 0.
    """
    freqs = values.groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("row_count"))
    present = F.col("value").isNotNull()
    key = F.when(present, F.struct((-F.col("row_count")).alias("neg"),
                                   F.col("value").alias("v")))
    return freqs.groupBy("table_name", "column_name").agg(
        F.coalesce(F.sum(F.when(present, F.col("row_count"))), F.lit(0)).alias("count"),
        F.count_if(present).alias("unique"),
        F.min_by("value", key).alias("top"),
        F.max(F.when(present, F.col("row_count"))).alias("freq"))


def duplicate_summary(df: DataFrame, table: str, subset: list[str] | None) -> DataFrame:
    """Surplus rows (rows minus distinct combinations) and combinations on 2+ rows.

    Null equals null, as in grouping. ``subset`` None means the whole row.
    """
    cols = subset or df.columns
    label = ",".join(subset) if subset else "*"
    per_key = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
        F.count_if(F.col("_n") > 1).alias("repeated_keys")).select(
        F.lit(table).alias("table_name"), F.lit(label).alias("subset"),
        "surplus_rows", "repeated_keys")


def duplicate_summaries(df: DataFrame, table: str, subsets: list[list[str]]) -> DataFrame:
    """``duplicate_summary`` by whole row and by every subset, from one scan:
    equal rows are counted first, and the counts are then summed up per subset.
    Subset columns are compared as text, so they should be ids or whole numbers."""
    if not subsets:
        return duplicate_summary(df, table, None)
    n = F.col("_n")
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    keys = unpivot_struct(rows, ["_n"], [
        F.struct(F.lit(i).alias("_subset"), F.array(*[F.col(c).cast("string") for c in subset]).alias("_key"))
        for i, subset in enumerate(subsets)]).groupBy("_subset", "_key").agg(
            F.sum(n).alias("_rows"), F.sum(n - 1).alias("_surplus"), F.count_if(n > 1).alias("_repeated"))
    of, at_first = (lambda i: F.col("_subset") == i), F.col("_subset") == 0
    totals = {"*": (F.sum(F.when(at_first, F.col("_surplus"))), F.sum(F.when(at_first, F.col("_repeated"))))}
    for i, subset in enumerate(subsets):
        totals[",".join(subset)] = (F.sum(F.when(of(i), F.col("_rows") - 1)), F.count_if(of(i) & (F.col("_rows") > 1)))
    one = keys.agg(*[F.coalesce(c, F.lit(0)).alias(f"{name}{i}") for i, pair in enumerate(totals.values())
                     for name, c in zip(("surplus", "repeated"), pair)])
    return unpivot_struct(one, [], [
        F.struct(F.lit(table).alias("table_name"), F.lit(label).alias("subset"), F.col(f"surplus{i}").alias("surplus_rows"),
                 F.col(f"repeated{i}").alias("repeated_keys")) for i, label in enumerate(totals)])


EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def normalized_text(c: Column) -> Column:
    """Text with Unicode edge white space removed and lower-cased."""
    return F.lower(F.regexp_replace(c, EDGE_WHITESPACE, ""))


def text_hygiene(df: DataFrame, table: str, column: str) -> DataFrame:
    c = F.col(column)
    return df.agg(
        F.count_if(c.isNotNull() & (c != normalized_text(c))).alias("dirty_count"),
        F.count_if(c.isNull()).alias("null_count")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        "dirty_count", "null_count")


def count_rules(df: DataFrame, table: str, rules: dict[str, Column],
                label: str = "violating_rows") -> DataFrame:
    """One row per named rule with the rows where it holds (null never holds)."""
    one = df.agg(*[F.count_if(F.coalesce(rule, F.lit(False))).alias(name)
                   for name, rule in rules.items()])
    items = [F.struct(F.lit(name).alias("rule_name"), F.col(name).alias(label))
             for name in rules]
    return unpivot_struct(one.select(F.lit(table).alias("table_name"), "*"), ["table_name"], items)


def attach_scalars(df: DataFrame, one_row: DataFrame, prefix: str = "") -> DataFrame:
    """Add every column of a one-row result to each row of ``df``.

    The row travels as one struct-valued scalar subquery, so the one-row
    result is computed once however many columns it has, and no join is
    planned. An empty result attaches nulls."""
    packed = one_row.select(F.struct(*one_row.columns).alias("_s")).scalar()
    out = df.withColumn("_attached", packed)
    return out.select(*df.columns, *[F.col(f"_attached.`{c}`").alias(prefix + c)
                                     for c in one_row.columns])


def preview(df: DataFrame, n: int = 5, columns: list[str] | None = None,
            order_by: list[str] | None = None) -> DataFrame:
    """The first n rows by ``order_by`` (default: the first column), optionally
    only some columns. A bounded top-n, so no task sorts the whole table."""
    order_by = order_by or [df.columns[0]]
    return df.orderBy(*order_by).select(*(columns or df.columns)).limit(n)


def null_breakdown(df: DataFrame, column: str | Column, by: str) -> DataFrame:
    """Rows where ``column`` is null, counted per value of ``by`` (null is its own group)."""
    c = F.col(column) if isinstance(column, str) else column
    return df.where(c.isNull()).groupBy(by).agg(F.count(F.lit(1)).alias("row_count"))


def rows_breaking(df: DataFrame, rule: Column, columns: list[str]) -> DataFrame:
    """The rows where ``rule`` holds, with their evidence columns."""
    return df.where(F.coalesce(rule, F.lit(False))).select(*columns)


def fused_profile(df: DataFrame, table: str, hygiene_columns: tuple[str, ...] = (),
                  rules: dict[str, Column] | None = None) -> DataFrame:
    """Every single-pass statistic of a table from one scan, in long form.

    Rows are (check_name, table_name, column_name, metric, value): the row
    count; per column the non-null and null counts, the longest text and,
    for numbers, mean, sample deviation, minimum and maximum; edge-space or
    case dirt for ``hygiene_columns``; and the rows breaking each rule."""
    rules = rules or {}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    items = [("table_shape", None, "row_count", "__rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"__n{i}"))
        items += [("column_profile", f.name, "non_null_count", f"__n{i}")]
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.max(F.char_length(c)).alias(f"__l{i}"))
            items.append(("column_profile", f.name, "max_length", f"__l{i}"))
        if isinstance(f.dataType, NUMERIC_TYPES):
            x = c.cast("double")
            aggs += [F.avg(x).alias(f"__a{i}"), F.stddev_samp(x).alias(f"__s{i}"),
                     F.min(x).alias(f"__lo{i}"), F.max(x).alias(f"__hi{i}")]
            items += [("numeric_profile", f.name, "mean", f"__a{i}"),
                      ("numeric_profile", f.name, "std", f"__s{i}"),
                      ("numeric_profile", f.name, "min", f"__lo{i}"),
                      ("numeric_profile", f.name, "max", f"__hi{i}")]
    for j, name in enumerate(hygiene_columns):
        c = F.col(name)
        aggs.append(F.count_if(c.isNotNull() & (c != normalized_text(c))).alias(f"__h{j}"))
        items.append(("text_hygiene", name, "dirty_count", f"__h{j}"))
    for k, (name, rule) in enumerate(rules.items()):
        aggs.append(F.count_if(F.coalesce(rule, F.lit(False))).alias(f"__r{k}"))
        items.append(("rule_violation", name, "violating_rows", f"__r{k}"))
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(check).alias("check_name"),
                        F.lit(column).cast("string").alias("column_name"),
                        F.lit(metric).alias("metric"), F.col(src).cast("double").alias("value"))
               for check, column, metric, src in items]
    structs.append(F.struct(F.lit("table_shape").alias("check_name"),
                            F.lit(None).cast("string").alias("column_name"),
                            F.lit("column_count").alias("metric"),
                            F.lit(float(len(df.columns))).alias("value")))
    nulls = [F.struct(F.lit("null_count").alias("check_name"), F.lit(f.name).alias("column_name"),
                      F.lit("null_count").alias("metric"),
                      (F.col("__rows") - F.col(f"__n{i}")).cast("double").alias("value"))
             for i, f in enumerate(df.schema.fields)]
    return unpivot_struct(one.select(F.lit(table).alias("table_name"), "*"), ["table_name"],
                          structs + nulls).select("check_name", "table_name", "column_name",
                                                  "metric", "value")


def upper_fence_outliers(df: DataFrame, value: str, key: str, k: float = 1.5,
                         n: int = 15) -> DataFrame:
    """Upper interquartile fence p75 + k * (p75 - p25) on ``value`` (exact,
    interpolated quartiles), the count of rows strictly above it, and the n
    rows with the largest values (ties by ``key``), with the statistics on
    every row. Only the upper side counts."""
    rows = df.select(key, value).where(F.col(value).isNotNull())
    q = exact_quantiles(rows, [], value, (0.25, 0.75)).select(
        F.col("q0").alias("p25"), F.col("q1").alias("p75"))
    fence = q.select("p25", "p75",
                     (F.col("p75") + k * (F.col("p75") - F.col("p25"))).alias("fence"))
    with_fence = attach_scalars(rows, fence)
    outliers = with_fence.agg(F.count_if(F.col(value) > F.col("fence")).alias("outlier_count"))
    top = attach_scalars(with_fence.orderBy(F.desc(value), key).limit(n), outliers)
    return top.select(key, value, "p25", "p75", "fence", "outlier_count")
