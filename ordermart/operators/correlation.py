"""Correlation coefficients per group, by values and by ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .quantiles import ranked_values


def _mean_ranks(pairs: DataFrame, key: str, value: str) -> DataFrame:
    """Per distinct value its mean rank among the group's rows, counted from
    the group's middle, so that large groups lose no precision."""
    r = ranked_values(pairs, [key], value, times="w")
    return r.select(F.col(key).alias(f"_{value}_key"), F.col("_v").alias(f"_{value}"),
                    ((F.col("_first") + F.col("_last") - F.col("_n") + 1) / 2).alias(f"_{value}_rank"))


def _coefficient(x: Column, y: Column) -> Column:
    """Correlation of values counted from their means, each pair ``w`` times.
    Null without variation; rounding errors never lead beyond -1 and 1."""
    w, xx, yy = F.col("w"), F.sqrt(F.sum(F.col("w") * x * x)), F.sqrt(F.sum(F.col("w") * y * y))
    r = F.try_divide(F.sum(w * x * y), xx * yy)
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varies, F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0)))


def correlations(rows: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """Pearson and Spearman coefficients of ``x`` and ``y`` per ``key``, over
    the rows where both are non-null.

    Returns ``key``, ``row_count``, ``pearson`` and ``spearman`` (equal values share their
    mean rank). Both are null where x or y doesn't vary.

    Equal pairs of values are counted once, and everything after works on the
    counts. Ranks come from range partitions, so no task holds a column."""
    work_dir(rows.sparkSession)  # the checkpoint needs the shared folder
    pairs = (rows.where(F.col(x).isNotNull() & F.col(y).isNotNull())
                 .groupBy(key, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
                 .agg(F.count(F.lit(1)).alias("w")).checkpoint())
    means = pairs.groupBy(F.col(key).alias("_key")).agg(
        F.sum("w").alias("row_count"), (F.sum(F.col("w") * F.col("x")) / F.sum("w")).alias("_mean_x"),
        (F.sum(F.col("w") * F.col("y")) / F.sum("w")).alias("_mean_y"))
    of_x, of_y = _mean_ranks(pairs, key, "x"), _mean_ranks(pairs, key, "y")
    return (pairs.join(means, F.col(key) == F.col("_key"))
                 .join(of_x, (F.col(key) == F.col("_x_key")) & (F.col("x") == F.col("_x")))
                 .join(of_y, (F.col(key) == F.col("_y_key")) & (F.col("y") == F.col("_y")))
                 .groupBy(key).agg(F.max("row_count").alias("row_count"),
                                   _coefficient(F.col("x") - F.col("_mean_x"), F.col("y") - F.col("_mean_y")).alias("pearson"),
                                   _coefficient(F.col("_x_rank"), F.col("_y_rank")).alias("spearman")))
