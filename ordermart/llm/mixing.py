"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight
(Efraimidis-Spirakis); a source's documents are taken in key order until its
word budget is used up. A budget above the source's size first takes whole
epochs; only the rest is a selection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.text import WORD, saved

# Key buckets for each factor of e.
BUCKETS = 384


def word_shape_quality(text: Column, size: Column) -> Column:
    """Quality weight in (0, 1]: highest for texts of six characters a word,
    white space included, as prose has in many languages."""
    mean = (F.char_length(text) + 1) / F.greatest(size, F.lit(1))
    return F.greatest(F.exp(-F.abs(F.log(mean / 6.5))), F.lit(0.05))


def key_bucket(key: Column) -> Column:
    """Bucket of a sampling key, in key order. Its width is a share of the
    key, as a quality weight only scales keys: whatever the weights, a bucket
    gets about a thousandth of a source's rows at most."""
    return F.floor(F.log(key) * BUCKETS)


def source_targets(sources: DataFrame, weights: Sequence[float], share: float,
                   most_epochs: int) -> DataFrame:
    """Add ``target`` to rows of (source, source_size).

    Weights go to sources in code point order, null last, repeating. The
    total of ``share`` times all words is shared by weight; a source stops at
    ``most_epochs`` times its size and the excess goes to the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = level.rowsBetween(Window.unboundedPreceding, -1)
    onward = level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # A source is full once the words per unit of weight reach full_at. Going
    # through sources in that order, the first that isn't full sets the level.
    return (sources
            .withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
            .withColumn("most", F.col("source_size") * float(most_epochs))
            .withColumn("full_at", F.col("most") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) * float(share)
                                  - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                        / F.sum("weight").over(onward))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.least("most", F.col("weight") * F.coalesce("level", F.lit(0.0))).alias("target")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: Sequence[float] = (5, 2, 1),
                share: float = 1.5, most_epochs: int = 2, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per input row: ``doc_id``, ``size`` (words), ``source``,
    ``source_size``, ``target`` (words of its source in the mix) and
    ``taken`` (words taken, repeats counted). Only the last document that a
    source's budget reaches is taken in part. The same input and seed give
    the same mix.

    A null text has size 0 and is never taken; a null source is a source of
    its own; rows with equal ids and texts are drawn one after the other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    drawn = (F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 52)) + F.lit(0.5)) / float(1 << 52)
    sized = saved(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), text.alias("text"),
                    F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"))
            .select("doc_id", "source", "size",
                    (-F.log(drawn) / word_shape_quality(F.col("text"), F.col("size"))).alias("key"))
            .withColumn("bucket", key_bucket(F.col("key"))))

    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, most_epochs)
    budgets = sources.select(
        F.col("source").alias("of"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("epochs"),
    ).withColumn("budget", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))

    # Prefix sums in two steps, so that no task sorts a whole source: first
    # over the sizes of its key buckets, then inside each bucket.
    in_source = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
                    .select("source", "bucket", F.coalesce(F.sum("bucket_size").over(in_source), F.lit(0)).alias("ahead")))
    plan = saved(buckets.join(budgets, F.col("source").eqNullSafe(F.col("of")))
                        .select("of", F.col("bucket").alias("in_bucket"), "source_size", "target", "epochs",
                                (F.col("budget") - F.col("ahead")).alias("left")))
    in_bucket = (Window.partitionBy("source", "bucket").orderBy("key", "doc_id")
                       .rowsBetween(Window.unboundedPreceding, -1))
    rest = F.col("left") - F.coalesce(F.col("ahead_in_bucket"), F.lit(0))
    return (sized.withColumn("ahead_in_bucket", F.sum("size").over(in_bucket))
                 .join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in_bucket")))
                 .select("doc_id", "size", "source", "source_size", "target",
                         (F.col("epochs") * F.col("size")
                          + F.greatest(F.lit(0), F.least(rest, F.col("size")))).cast("long").alias("taken")))


def take_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length_col: str | None = None, whole: bool = False) -> DataFrame:
    """The mixed corpus: rows of ``docs`` as often as ``mix`` takes them.

    A document taken in part comes once more with its first words only or, if
    ``whole`` is set, as a whole or not at all, whichever is nearer to the target;
    ``length_col``, if given, is set to the characters of each text. Rows with
    a null id are left out, as the mix can't name them.
    """
    taken = (mix.where("taken > 0").groupBy(F.col("doc_id").alias("_taken_id"))
                .agg(F.max("taken").alias("_taken"), F.max("size").alias("_size")))
    words = F.when(F.col("_part") == F.col("_size"), F.col(text_col)).otherwise(
        F.concat_ws("", F.slice(F.regexp_extract_all(text_col, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), 1, F.col("_part"))))
    times = F.col("_taken") / F.col("_size")
    full = F.array_repeat("_size", (F.round(times) if whole else times).cast("int"))
    rest = F.lit(0) if whole else F.col("_taken") % F.col("_size")
    mixed = (docs.join(taken, docs[id_col] == taken["_taken_id"])
                 .withColumn("_part", F.explode(F.when(rest > 0, F.concat(full, F.array(rest.cast("long")))).otherwise(full)))
                 .withColumn(text_col, words))
    if length_col:
        mixed = mixed.withColumn(length_col, F.char_length(text_col).cast(docs.schema[length_col].dataType))
    return mixed.select(docs.columns)
