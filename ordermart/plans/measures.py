"""The measure layer: 36 named measures evaluated for any slice.

A measure is a named aggregate bound to one fact. ``evaluate`` takes the
measures, the columns to group by and the filters, and:

1. works out which base aggregates the measures need, and in which variant
   (current, prior year, year to date, all time, own-filter override);
2. groups the requests that share a fact, grouping and filters, and runs one
   aggregation per group over the fact, enriched only with the dimensions
   the grouping and filters use;
3. joins the small aggregated results on the shared grouping keys (null-safe)
   and computes ratios, differences and status colours last.

Filter reachability follows the star schema: dates and customers reach both
facts, products and sellers reach only the line-item fact, order attributes
(status, flags, buckets) reach only the order fact. A filter on a column a
fact does not reach leaves that fact unfiltered, and its values repeat
across the members of a grouping column it does not reach.

Time intelligence works on periods, not rows: facts are aggregated to
(year, period), laid over the dense calendar of periods, and the prior year
is an equi-join on (year - 1, period), so gaps and leap days need no care.
Date selections (year, quarter, month) are applied after shifting, so a
prior-year value always sees the data a year earlier.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import labels as L
from ..functions.blanks import (blank_divide, blank_if_zero, blank_sub, change_ratio,
                                money_sum, status_color)
from ..operators.profiling import attach_scalars
from .model import Mart

# Dimension columns and the facts they reach.
DATE_COLUMNS = ("date_key", "year", "quarter", "quarter_label", "month", "month_name",
                "month_abbr", "day", "weekday_name", "weekday_number", "is_weekend")
CUSTOMER_COLUMNS = ("customer_unique_id", "customer_zip_code_prefix", "customer_city",
                    "customer_state", "state_location")
PRODUCT_COLUMNS = ("product_id", "product_category_name", "product_category_english",
                   "zero_weight_flag", "missing_category_flag")
SELLER_COLUMNS = ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")
ORDER_COLUMNS = ("order_status", "delivery_bucket", "delivery_bucket_sort",
                 "review_score_whole", "delivery_date_missing_flag",
                 "approval_date_suspicious_flag", "extreme_delivery_delay_flag")

REACH = {
    "orders": set(DATE_COLUMNS) | set(CUSTOMER_COLUMNS) | set(ORDER_COLUMNS),
    "items": set(DATE_COLUMNS) | set(CUSTOMER_COLUMNS) | set(PRODUCT_COLUMNS)
             | set(SELLER_COLUMNS),
}
REACH["people"] = REACH["orders"]
PERIOD_COLUMNS = ("quarter", "month")
PERIOD_LABELS = {"quarter_label": "quarter", "month_abbr": "month"}


@dataclass(frozen=True)
class Base:
    """A base aggregate on one fact."""
    fact: str
    agg: Callable[[], Column]
    replaces: tuple[str, ...] = ()   # columns whose filters its own condition replaces
    additive: bool = False           # may be summed over periods (year to date)


BASES: dict[str, Base] = {
    "total_revenue": Base("items", lambda: money_sum("item_total"), additive=True),
    "total_freight_value": Base("items", lambda: money_sum("freight_value"), additive=True),
    "total_sellers": Base("items", lambda: blank_if_zero(F.count_distinct("seller_id"))),
    "total_orders_by_category": Base(
        "items", lambda: blank_if_zero(F.count_distinct("order_id"))),
    # order ids are unique in the order fact, so distinct orders are rows
    "total_orders": Base("orders", lambda: blank_if_zero(F.count(F.lit(1))), additive=True),
    "delivered_orders": Base(
        "orders", lambda: blank_if_zero(F.count_if(F.col("order_status") == "delivered")),
        replaces=("order_status",)),
    "extreme_delay_orders": Base(
        "orders", lambda: blank_if_zero(F.count_if(F.col("extreme_delivery_delay_flag"))),
        replaces=("extreme_delivery_delay_flag",)),
    "avg_delivery_days": Base("orders", lambda: F.avg("delivery_time_days")),
    "avg_review_score": Base("orders", lambda: F.avg("avg_review_score")),
    "avg_estimated_delivery_days": Base(
        "orders", lambda: F.avg(F.col("estimated_delivery_days").cast("double"))),
    # people-level bases are computed by a two-level grouping (see _aggregate)
    "total_unique_customers": Base("people", lambda: blank_if_zero(F.count(F.lit(1)))),
    "repeat_customers": Base("people", lambda: blank_if_zero(F.count_if(F.col("_n") > 1))),
}


@dataclass(frozen=True)
class Need:
    base: str
    variant: str = "cur"   # cur | py | ytd | ytd_py | all_time


def _v(name: str, variant: str = "cur") -> str:
    return name if variant == "cur" else f"{name}__{variant}"


# Derived measures: inputs they need and how to compute them from the
# base columns (named by _v).
c = F.col
DERIVED: dict[str, tuple[tuple[Need, ...], Callable[[], Column]]] = {
    "average_order_value": ((Need("total_revenue"), Need("total_orders")),
                            lambda: blank_divide(c("total_revenue"), c("total_orders"))),
    "delivery_delay_rate": ((Need("extreme_delay_orders"), Need("delivered_orders")),
                            lambda: blank_divide(c("extreme_delay_orders"), c("delivered_orders"))),
    "repeat_customer_rate": ((Need("repeat_customers"), Need("total_unique_customers")),
                             lambda: blank_divide(c("repeat_customers"),
                                                  c("total_unique_customers"))),
    "one_time_customers": ((Need("total_unique_customers"), Need("repeat_customers")),
                           lambda: blank_sub(c("total_unique_customers"),
                                             c("repeat_customers")).cast("long")),
    "repeat_customer_rate_all_time": (
        (Need("repeat_customers", "all_time"), Need("total_unique_customers", "all_time")),
        lambda: blank_divide(c(_v("repeat_customers", "all_time")),
                             c(_v("total_unique_customers", "all_time")))),
    "revenue_ytd": ((Need("total_revenue", "ytd"),), lambda: c(_v("total_revenue", "ytd"))),
    "revenue_py": ((Need("total_revenue", "py"),), lambda: c(_v("total_revenue", "py"))),
    "revenue_ytd_py": ((Need("total_revenue", "ytd_py"),),
                       lambda: c(_v("total_revenue", "ytd_py"))),
    "revenue_yoy_pct": ((Need("total_revenue"), Need("total_revenue", "py")),
                        lambda: change_ratio(c("total_revenue"), c(_v("total_revenue", "py")))),
    "revenue_ytd_yoy_pct": ((Need("total_revenue", "ytd"), Need("total_revenue", "ytd_py")),
                            lambda: change_ratio(c(_v("total_revenue", "ytd")),
                                                 c(_v("total_revenue", "ytd_py")))),
    "orders_ytd": ((Need("total_orders", "ytd"),), lambda: c(_v("total_orders", "ytd"))),
    "orders_py": ((Need("total_orders", "py"),), lambda: c(_v("total_orders", "py"))),
    "orders_yoy_pct": ((Need("total_orders"), Need("total_orders", "py")),
                       lambda: change_ratio(c("total_orders"), c(_v("total_orders", "py")))),
    "average_order_value_py": ((Need("total_revenue", "py"), Need("total_orders", "py")),
                               lambda: _aov_py()),
    "average_order_value_yoy_pct": (
        (Need("total_revenue"), Need("total_orders"), Need("total_revenue", "py"),
         Need("total_orders", "py")),
        lambda: change_ratio(blank_divide(c("total_revenue"), c("total_orders")), _aov_py())),
    "avg_review_score_py": ((Need("avg_review_score", "py"),),
                            lambda: c(_v("avg_review_score", "py"))),
    "review_score_point_diff": ((Need("avg_review_score"), Need("avg_review_score", "py")),
                                lambda: _review_diff()),
    "delivery_delay_rate_py": ((Need("extreme_delay_orders", "py"),
                                Need("delivered_orders", "py")), lambda: _rate_py()),
    "delivery_delay_rate_point_diff": (
        (Need("extreme_delay_orders"), Need("delivered_orders"),
         Need("extreme_delay_orders", "py"), Need("delivered_orders", "py")),
        lambda: _rate_diff()),
    "revenue_yoy_color": ((Need("total_revenue"), Need("total_revenue", "py")),
                          lambda: status_color(change_ratio(c("total_revenue"),
                                                            c(_v("total_revenue", "py"))))),
    "orders_yoy_color": ((Need("total_orders"), Need("total_orders", "py")),
                         lambda: status_color(change_ratio(c("total_orders"),
                                                           c(_v("total_orders", "py"))))),
    "aov_yoy_color": ((Need("total_revenue"), Need("total_orders"), Need("total_revenue", "py"),
                       Need("total_orders", "py")),
                      lambda: status_color(change_ratio(
                          blank_divide(c("total_revenue"), c("total_orders")), _aov_py()))),
    "review_score_diff_color": ((Need("avg_review_score"), Need("avg_review_score", "py")),
                                lambda: status_color(_review_diff())),
    "delivery_delay_rate_color": (
        (Need("extreme_delay_orders"), Need("delivered_orders"),
         Need("extreme_delay_orders", "py"), Need("delivered_orders", "py")),
        lambda: status_color(_rate_diff(), higher_is_better=False)),
}


def _aov_py() -> Column:
    return blank_divide(c(_v("total_revenue", "py")), c(_v("total_orders", "py")))


def _review_diff() -> Column:
    return blank_sub(c("avg_review_score"), c(_v("avg_review_score", "py")))


def _rate_py() -> Column:
    return blank_divide(c(_v("extreme_delay_orders", "py")), c(_v("delivered_orders", "py")))


def _rate_diff() -> Column:
    return blank_sub(blank_divide(c("extreme_delay_orders"), c("delivered_orders")), _rate_py())


# The 36 measures in their catalogue order.
MEASURES = (
    "total_revenue", "total_orders", "average_order_value", "total_freight_value",
    "delivered_orders", "extreme_delay_orders", "delivery_delay_rate", "avg_delivery_days",
    "avg_review_score", "total_unique_customers", "repeat_customers", "repeat_customer_rate",
    "one_time_customers", "repeat_customer_rate_all_time", "revenue_ytd", "revenue_py",
    "revenue_ytd_py", "revenue_yoy_pct", "revenue_ytd_yoy_pct", "orders_ytd", "orders_py",
    "orders_yoy_pct", "average_order_value_py", "average_order_value_yoy_pct",
    "avg_review_score_py", "review_score_point_diff", "delivery_delay_rate_py",
    "delivery_delay_rate_point_diff", "revenue_yoy_color", "orders_yoy_color", "aov_yoy_color",
    "review_score_diff_color", "delivery_delay_rate_color", "total_sellers",
    "total_orders_by_category", "avg_estimated_delivery_days",
)


def needs_of(measure: str) -> tuple[Need, ...]:
    if measure in BASES:
        return (Need(measure),)
    if measure in DERIVED:
        return DERIVED[measure][0]
    raise KeyError(f"unknown measure {measure!r}; known: {', '.join(MEASURES)}")


def measure_column(measure: str) -> Column:
    if measure in BASES:
        return F.col(measure)
    return DERIVED[measure][1]()


# Fact frames -------------------------------------------------------------

def _date_attrs(date_col: str, wanted: set[str]) -> list[Column]:
    d = F.col(date_col)
    exprs = {
        "date_key": d, "year": F.year(d), "quarter": F.quarter(d),
        "quarter_label": L.quarter_label(F.quarter(d)), "month": F.month(d),
        "month_name": L.month_name(d), "month_abbr": L.month_abbr(d), "day": F.dayofmonth(d),
        "weekday_name": L.weekday_name(d), "weekday_number": L.weekday_number(d),
        "is_weekend": L.is_weekend(d),
    }
    return [exprs[k].alias(k) for k in DATE_COLUMNS if k in wanted]


def fact_frame(mart: Mart, fact: str, columns: set[str]) -> DataFrame:
    """The fact with the dimension columns in ``columns`` attached.

    Dimensions are joined only when a requested column comes from them;
    rows without a matching dimension row drop out of such a slice."""
    base = mart.fact_orders_labelled if fact in ("orders", "people") else mart.fact_order_items
    df = base.select("*", *_date_attrs("order_date_key", columns & set(DATE_COLUMNS)))
    if fact == "people" or columns & set(CUSTOMER_COLUMNS):
        cust = mart.dim_customers.withColumnRenamed("customer_id", "_cid")
        df = df.join(cust, df["customer_id"] == cust["_cid"], "inner").drop("_cid")
    if fact == "items" and columns & set(PRODUCT_COLUMNS):
        prod = mart.dim_products.select(
            F.col("product_id").alias("_pid"),
            *[x for x in PRODUCT_COLUMNS if x != "product_id"])
        df = df.join(prod, df["product_id"] == prod["_pid"], "inner").drop("_pid")
    if fact == "items" and columns & (set(SELLER_COLUMNS) - {"seller_id"}):
        sel = mart.dim_sellers.withColumnRenamed("seller_id", "_sid")
        df = df.join(sel, df["seller_id"] == sel["_sid"], "inner").drop("_sid")
    return df


def _values(v) -> list:
    return list(v) if isinstance(v, (list, tuple, set, frozenset)) else [v]


def _filter(df: DataFrame, where: dict) -> DataFrame:
    for col, v in where.items():
        vals = _values(v)
        present = [x for x in vals if x is not None]
        cond = F.col(col).isin(present) if present else F.lit(False)
        if len(present) < len(vals):
            cond = cond | F.col(col).isNull()
        df = df.where(cond)
    return df


def filtered_items(mart: Mart, where: dict) -> DataFrame:
    """Order items under filters on any dimension columns that reach them."""
    df = fact_frame(mart, "items", set(where))
    if set(where) & set(DATE_COLUMNS):
        df = df.where(mart.in_calendar())
    return _filter(df, where)


def _aggregate(mart: Mart, fact: str, bases: list[str], by: list[str], where: dict,
               in_calendar: bool) -> DataFrame:
    df = fact_frame(mart, fact, set(by) | set(where))
    if in_calendar:
        df = df.where(mart.in_calendar())
    df = _filter(df, where)
    aggs = [BASES[b].agg().alias(b) for b in bases]
    if fact == "people":
        # count each person's orders in the slice, then count people
        person = [] if "customer_unique_id" in by else ["customer_unique_id"]
        per_person = df.groupBy(*by, *person).agg(F.count(F.lit(1)).alias("_n"))
        return per_person.groupBy(*by).agg(*aggs)
    return df.groupBy(*by).agg(*aggs)


@dataclass
class _Group:
    fact: str
    by: tuple[str, ...]
    where: tuple
    in_calendar: bool
    time: bool
    prior: bool
    bases: list[str] = field(default_factory=list)
    variants: dict = field(default_factory=dict)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    if not keys:
        return _attach(left, right)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[x for x in right.columns if x not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    out = left.join(r, cond, how)
    if how == "full":
        out = out.select(*[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys],
                         *[x for x in out.columns if x not in keys and not x.startswith("_r_")])
    return out.drop(*[f"_r_{k}" for k in keys])


def _attach(left: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``left``
    (one scalar subquery, no join)."""
    return attach_scalars(left, one_row)


def evaluate(mart: Mart, measures: list[str], by: list[str] | None = None,
             where: dict | None = None) -> DataFrame:
    """Evaluate measures grouped by ``by`` under the filters ``where``.

    ``where`` maps a column to a value or a list of values (None matches
    null). Returns the ``by`` columns and one column per measure, one row per
    group where at least one measure is not null.

    Prior-year measures cover the same selection a year earlier, so several
    years or a few quarters may be selected without grouping by them.
    Year-to-date measures have no single value there and raise an error.
    """
    by = list(by or [])
    where = dict(where or {})
    for col in list(by) + list(where):
        if not any(col in r for r in REACH.values()):
            raise ValueError(f"unknown dimension column {col!r}")
    needs = list(dict.fromkeys(n for m in measures for n in needs_of(m)))
    timed = any(n.variant in ("py", "ytd", "ytd_py") for n in needs)
    date_by = [x for x in by if x in DATE_COLUMNS]
    date_where = {k: v for k, v in where.items() if k in DATE_COLUMNS}
    grain = None
    if timed and any(x in PERIOD_LABELS for x in by):
        numbered = evaluate(mart, measures, list(dict.fromkeys(PERIOD_LABELS.get(x, x) for x in by)), where)
        labels = {"quarter_label": lambda: L.quarter_label("quarter"),
                  "month_abbr": lambda: L.month_abbr(F.make_date(F.lit(2000), F.col("month"), F.lit(1)))}
        return numbered.select(*[labels[x]().alias(x) if x in labels else x for x in by], *measures)

    # A date selection that the groups don't show: prior-year values are
    # aggregates of their own, over the selection moved back by a year.
    moved = timed and ("year" in by or "year" in where) and (
        "year" not in by and len(_values(where["year"])) != 1 or bool(set(date_where) - {"year", *by}))
    if moved:
        if any(n.variant in ("ytd", "ytd_py") for n in needs):
            raise ValueError("year-to-date measures need one year, or groups by every date column in where")
        if (set(date_by) | set(date_where)) - {"year", *PERIOD_COLUMNS, *PERIOD_LABELS}:
            raise ValueError("prior-year measures take date columns of years, quarters and months only")
        timed = False
    if timed:
        extra = set(date_by) - {"year", *PERIOD_COLUMNS}
        periods = [p for p in PERIOD_COLUMNS if p in date_by]
        if extra or len(periods) > 1 or ("year" not in date_by and "year" not in date_where):
            raise ValueError("prior-year and year-to-date measures need 'year' in by or where, "
                             "optionally one of 'quarter' or 'month', and no other date column")
        if set(date_where) - {"year", *PERIOD_COLUMNS}:
            raise ValueError("date filters with time intelligence must be on year/quarter/month")
        grain = periods[0] if periods else None

    # internal grouping keys: with time intelligence, year and the period are
    # always grouped and the date selection applied after shifting
    time_keys = ["year"] + ([grain] if grain else []) if timed else []
    keys = list(dict.fromkeys(time_keys + by)) if timed else list(by)

    years_needed = None
    if timed and "year" in date_where:
        chosen = [y for y in _values(date_where["year"]) if y is not None]
        years_needed = sorted({int(y) for y in chosen} | {int(y) - 1 for y in chosen})

    groups: dict[tuple, _Group] = {}
    for n in needs:
        b = BASES[n.base]
        reach = REACH[b.fact]
        drop = set(b.replaces)
        if n.variant == "all_time":
            drop |= set(DATE_COLUMNS)
        g_by = tuple(k for k in keys if k in reach and k not in drop)
        if timed:
            g_where = {k: v for k, v in where.items()
                       if k in reach and k not in drop and k not in DATE_COLUMNS}
        else:
            g_where = {k: v for k, v in where.items() if k in reach and k not in drop}
        uses_dates = any(k in DATE_COLUMNS for k in (*g_by, *g_where))
        prior = moved and n.variant == "py"
        if prior and "year" in g_where:
            g_where["year"] = [y if y is None else int(y) - 1 for y in _values(g_where["year"])]
        is_time = timed and n.variant != "all_time" and "year" in g_by
        if is_time and years_needed:
            # a year selection needs only those years and the years before
            g_where["year"] = years_needed
        key = (b.fact, g_by, tuple(sorted((k, tuple(_values(v))) for k, v in g_where.items())),
               uses_dates or is_time, is_time, prior)
        grp = groups.setdefault(key, _Group(b.fact, g_by, key[2], key[3], is_time, prior))
        if n.base not in grp.bases:
            grp.bases.append(n.base)
        grp.variants.setdefault(n.base, set()).add(n.variant)

    frames: list[tuple[tuple[str, ...], DataFrame]] = []
    for grp in groups.values():
        g_where = {k: v for k, v in grp.where}
        agg = _aggregate(mart, grp.fact, grp.bases, list(grp.by), g_where, grp.in_calendar)
        if grp.time:
            agg = _time_shift(mart, agg, grp, grain)
        elif grp.prior:
            agg = agg.withColumnsRenamed({base: _v(base, "py") for base in grp.bases})
            if "year" in grp.by:
                agg = agg.withColumn("year", F.col("year") + 1).where(F.col("year") <= mart.calendar_end.year)
        else:
            for base in grp.bases:
                variants = grp.variants[base]
                if "all_time" in variants and "cur" not in variants:
                    agg = agg.withColumnRenamed(base, _v(base, "all_time"))
                elif "all_time" in variants:
                    agg = agg.withColumn(_v(base, "all_time"), F.col(base))
        frames.append((grp.by, agg))

    full = [f for k, f in frames if set(k) == set(keys)]
    partial = [(k, f) for k, f in frames if set(k) != set(keys)]
    if not full:
        full = [_members(mart, keys, where, timed)]
    out = full[0]
    for f in full[1:]:
        out = _null_safe_join(out, f, keys, "full")
    for k, f in partial:
        out = _null_safe_join(out, f, list(k), "left")

    if timed and date_where:
        out = _filter(out, date_where)
    values = [measure_column(m).alias(m) for m in measures]
    result = out.select(*by, *values)
    any_value = reduce(lambda a, b: a | b, [F.col(m).isNotNull() for m in measures
                                              if not m.endswith("_color")] or [F.lit(True)])
    return result.where(any_value)


def _calendar_periods(mart: Mart, grain: str | None) -> tuple[int, int, int]:
    """(periods per year, first period of the first year, last period of the last year)."""
    start, end = mart.calendar_start, mart.calendar_end
    if grain == "month":
        return 12, start.month, end.month
    if grain == "quarter":
        return 4, (start.month - 1) // 3 + 1, (end.month - 1) // 3 + 1
    return 1, 1, 1


def _in_calendar_periods(mart: Mart, grain: str | None) -> Column:
    per_year, first, last = _calendar_periods(mart, grain)
    key = F.col("year") * 100 + (F.col(grain) if grain else F.lit(1))
    return key.between(mart.calendar_start.year * 100 + first,
                       mart.calendar_end.year * 100 + last)


def _members(mart: Mart, keys: list[str], where: dict, timed: bool) -> DataFrame:
    """The grouping members when no requested aggregate carries every key:
    the distinct key combinations of a fact that reaches all of them."""
    for fact in ("orders", "items"):
        if all(k in REACH[fact] for k in keys):
            g_where = {k: v for k, v in where.items() if k in REACH[fact]
                       and not (timed and k in DATE_COLUMNS)}
            df = fact_frame(mart, fact, set(keys) | set(g_where))
            if any(k in DATE_COLUMNS for k in (*keys, *g_where)):
                df = df.where(mart.in_calendar())
            return _filter(df, g_where).select(*keys).distinct()
    raise ValueError(f"no single fact reaches all of {keys}")


def _time_shift(mart: Mart, agg: DataFrame, grp: _Group, grain: str | None) -> DataFrame:
    """Add year-to-date and prior-year values to period aggregates.

    Without other grouping keys the aggregates are laid over the dense
    calendar of periods. With other keys (a category, a state), each member
    and year gets every period from its first one with data to the year's
    last calendar period (a series of at most 12 per member and year, so
    year-to-date carries through empty periods), and the prior year is a
    full outer join on (member, year - 1, period), so a period that only had
    sales a year earlier still shows its comparison."""
    bases = grp.bases
    periods = ["year"] + ([grain] if grain else [])
    others = [k for k in grp.by if k not in periods]
    wants_ytd = any(grp.variants[b] & {"ytd", "ytd_py"} for b in bases)
    if not others:
        cal = mart.dim_date.select(*periods).distinct()
        dense = _null_safe_join(cal, agg, periods, "left")
    elif wants_ytd and grain:
        per_year, _, last = _calendar_periods(mart, grain)
        year_end = F.when(F.col("year") == mart.calendar_end.year, F.lit(last)) \
                    .otherwise(F.lit(per_year))
        spans = agg.groupBy(*others, "year").agg(F.min(grain).alias("_first"))
        grid = spans.select(*others, "year",
                            F.explode(F.sequence(F.col("_first"), year_end)).alias(grain))
        dense = _null_safe_join(grid, agg, [*others, *periods], "left")
    else:
        dense = agg
    for base in bases:
        vs = grp.variants[base]
        if vs & {"ytd", "ytd_py"}:
            if not BASES[base].additive:
                raise ValueError(f"{base} is not additive over periods")
            if grain:
                w = (Window.partitionBy(*others, "year").orderBy(grain)
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
                dense = dense.withColumn(_v(base, "ytd"), F.sum(base).over(w))
            else:
                dense = dense.withColumn(_v(base, "ytd"), F.col(base))
    prior_cols = []
    for base in bases:
        vs = grp.variants[base]
        if "py" in vs:
            prior_cols.append((base, _v(base, "py")))
        if "ytd_py" in vs:
            prior_cols.append((_v(base, "ytd"), _v(base, "ytd_py")))
    if prior_cols:
        prior = dense.select(*others, (F.col("year") + 1).alias("year"),
                             *([F.col(grain)] if grain else []),
                             *[F.col(src).alias(dst) for src, dst in prior_cols])
        if others:
            dense = _null_safe_join(dense, prior, [*others, *periods], "full")
            dense = dense.where(_in_calendar_periods(mart, grain))
        else:
            dense = _null_safe_join(dense, prior, periods, "left")
    return dense


# Jobs ---------------------------------------------------------------------

def slice_measures(spark: SparkSession, source_dir: str, measures: list[str] | None = None,
                   by: list[str] | None = None, where: dict | None = None) -> DataFrame:
    """Evaluate any measures by any dimension columns under any filters.

    The default evaluates the headline measures per year and customer state."""
    measures = measures or ["total_revenue", "total_orders", "average_order_value",
                            "delivered_orders", "delivery_delay_rate", "avg_review_score",
                            "total_unique_customers", "repeat_customer_rate",
                            "repeat_customer_rate_all_time", "total_sellers"]
    by = ["year", "customer_state"] if by is None else by
    return evaluate(Mart(spark, source_dir), measures, by, where).orderBy(*by)


def measures_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every one of the 36 measures per purchase year, in long form.

    Rows are (year, measure, value, label): numeric measures fill ``value``,
    the five status colours fill ``label``."""
    wide = evaluate(Mart(spark, source_dir), list(MEASURES), by=["year"])
    items = [F.struct(F.lit(m).alias("measure"),
                      (F.lit(None) if m.endswith("_color") else F.col(m)).cast("double")
                      .alias("value"),
                      (F.col(m) if m.endswith("_color") else F.lit(None)).cast("string")
                      .alias("label"))
             for m in MEASURES]
    return (wide.select("year", F.explode(F.array(*items)).alias("x"))
                .select("year", "x.measure", "x.value", "x.label").orderBy("year", "measure"))
