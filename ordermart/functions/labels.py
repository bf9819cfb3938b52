"""Row-level labels used by the model and the dashboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delivery-speed buckets: (upper bound in days inclusive, label, sort key);
# a missing day count is the unknown bucket, sorted last.
DELIVERY_BUCKETS = (
    (7, "0-7 days", 1),
    (14, "8-14 days", 2),
    (30, "15-30 days", 3),
)
LONGEST_BUCKET = ("30+ days", 4)
UNKNOWN_BUCKET = ("Unknown / Not Delivered", 5)

COUNTRY_SUFFIX = ", Brazil"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def delivery_bucket(days: Column | str) -> Column:
    d = _c(days)
    expr = F.when(d.isNull(), F.lit(UNKNOWN_BUCKET[0]))
    for bound, label, _ in DELIVERY_BUCKETS:
        expr = expr.when(d <= bound, F.lit(label))
    return expr.otherwise(F.lit(LONGEST_BUCKET[0]))


def delivery_bucket_sort(days: Column | str) -> Column:
    d = _c(days)
    expr = F.when(d.isNull(), F.lit(UNKNOWN_BUCKET[1]))
    for bound, _, key in DELIVERY_BUCKETS:
        expr = expr.when(d <= bound, F.lit(key))
    return expr.otherwise(F.lit(LONGEST_BUCKET[1]))


def review_score_whole(score: Column | str) -> Column:
    """Mean score rounded to a whole number, halves up (2.5 gives 3)."""
    return F.round(_c(score), 0).cast("int")


def state_location(state: Column | str) -> Column:
    """Map label: the state followed by the country; a null state gives ', Brazil'."""
    return F.concat(F.coalesce(_c(state), F.lit("")), F.lit(COUNTRY_SUFFIX))


def month_name(d: Column | str) -> Column:
    return F.date_format(_c(d), "MMMM")


def month_abbr(d: Column | str) -> Column:
    return F.substring(month_name(d), 1, 3)


def weekday_name(d: Column | str) -> Column:
    return F.date_format(_c(d), "EEEE")


def weekday_number(d: Column | str) -> Column:
    """Monday = 1 to Sunday = 7."""
    return (F.weekday(_c(d)) + 1).cast("int")


def quarter_label(quarter: Column | str) -> Column:
    return F.concat(F.lit("Q"), _c(quarter).cast("string"))


def is_weekend(d: Column | str) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return F.when(F.dayofweek(_c(d)).isin(1, 7), F.lit(1)).otherwise(F.lit(0))
