"""Blank-aware arithmetic for measures, and exact money sums.

Measures follow the BI semantics the dashboards were designed with:

- an empty count is blank (null), not 0;
- division by zero or by a blank is blank;
- in a difference a blank counts as 0 unless both sides are blank, so a
  period without sales after one with sales shows -100%;
- a blank change counts as 0 when choosing a status colour.

Keeping these rules here means a correction is one edit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD_COLOR = "#00D9A3"
BAD_COLOR = "#FF5C5C"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_if_zero(c: Column | str) -> Column:
    """An empty count becomes blank."""
    return F.nullif(_c(c), F.lit(0))


def blank_sub(a: Column | str, b: Column | str) -> Column:
    """a - b, blank only when both are blank, otherwise a blank acts as 0."""
    a, b = _c(a), _c(b)
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0)))


def blank_divide(a: Column | str, b: Column | str) -> Column:
    """a / b as a double; blank when either is blank or b is 0."""
    return F.try_divide(_c(a).cast("double"), _c(b).cast("double"))


def change_ratio(cur: Column | str, prior: Column | str) -> Column:
    """(cur - prior) / prior with blank handling, as a fraction."""
    return blank_divide(blank_sub(cur, prior), prior)


def status(change: Column | str, higher_is_better: bool = True) -> Column:
    """'good' or 'bad' for a change; a blank change counts as 0."""
    x = F.coalesce(_c(change).cast("double"), F.lit(0.0))
    good = (x >= 0) if higher_is_better else (x <= 0)
    return F.when(good, F.lit("good")).otherwise(F.lit("bad"))


def status_color(change: Column | str, higher_is_better: bool = True) -> Column:
    """Status colour of a change: green for good, red for bad."""
    return F.when(status(change, higher_is_better) == "good", F.lit(GOOD_COLOR)).otherwise(
        F.lit(BAD_COLOR))


def money_sum(c: Column | str) -> Column:
    """Exact, order-independent sum of money values.

    Whole cents are summed as 64-bit integers, which keeps the aggregation
    in fast fixed-width code and makes the result independent of partition
    order; any sub-cent remainder (none for two-decimal money) is summed as a
    double and added back, so no value is rounded away. NaN counts as null. Null
    when every input is null.
    """
    x = F.nanvl(_c(c), F.lit(None).cast("double"))
    cents = F.rint(x * 100)
    whole = F.sum(cents.cast("long"))
    rest = F.sum(x - cents / 100)
    return (whole.cast("double") / 100 + rest).alias("money_sum")
