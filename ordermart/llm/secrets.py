"""Secrets in text: fixed formats, and strings too random to be written text.

Long tokens go through a battery of randomness tests under the encoding that
their characters suggest: chi-squared uniformity over the alphabet, the
number of runs, and serial correlation. A token is reported when it looks
random enough for its length, where "enough" holds the expected share of
ordinary text among the reported tokens below a limit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.text import saved

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# The kinds of fixed format in report order: pattern, group that is measured, its least length.
FORMATS = {"assign": (ASSIGN, 2, 12), "access": ("AKIA[A-Z0-9]+", 0, 18), "hex": ("[0-9a-f]+", 0, 16)}
# Each run of these characters is one token for the randomness tests.
TOKEN = "[A-Za-z0-9+/_-]{20,}"
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Encodings, narrowest first: a token has the first whose characters cover it.
ENCODINGS = (("^[0-9a-f]+$", DIGITS + "abcdef"), ("^[0-9A-F]+$", DIGITS + "ABCDEF"), ("^[A-Z2-7]+$", "234567" + UPPER),
             ("^[0-9A-Za-z]+$", DIGITS + UPPER + LOWER), ("^[0-9A-Za-z+/]+$", "+/" + DIGITS + UPPER + LOWER),
             ("^[0-9A-Za-z_-]+$", "-" + DIGITS + UPPER + "_" + LOWER))
LEVELS = (0.001, 0.003, 0.01, 0.03, 0.1, 0.2, 0.3, 0.4, 0.5)
# Length classes, two for each doubling of the length, that the longest string can need.
CLASSES = 63
BLOCK = 256


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once for each row, however
    often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array of whole numbers, from 0, under ``combine``.

    Appending to an array copies it, so totals are built in blocks: the cost
    of each value doesn't depend on how many there are.
    """
    def totals(array: Column, first: Column) -> Column:
        return F.aggregate(array, F.array(first), lambda done, x: F.concat(done, F.array(combine(F.element_at(done, -1), x))))

    def joined(blocks: Column) -> Column:
        firsts = totals(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), combine)), F.lit(0))
        return F.flatten(F.zip_with(blocks, F.slice(firsts, 1, F.size(blocks)),
                                    lambda b, first: F.slice(totals(b, first), 2, F.size(b))))

    return once(values, lambda v: once(
        F.transform(F.sequence(F.lit(0), (F.size(v) / BLOCK).cast("int")), lambda i: F.slice(v, i * BLOCK + 1, BLOCK)), joined))


def located(text: Column, pattern: str, found: Column) -> Column:
    """Matches as (start, end, match), counted in code points, end exclusive.

    ``found`` holds the matches of ``pattern`` in ``text``; the lengths of the
    gaps between them give the places.
    """
    steps = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(found)), found,
                       lambda gap, match: F.char_length(gap) + F.char_length(match))
    return F.zip_with(running(steps, lambda a, b: a + b), found, lambda end, match: F.struct(
        (end - F.char_length(match)).alias("start"), end.alias("end"), match.alias("match")))


def apart(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of the ``others``, in one pass over
    both by their starts. The spans must not overlap among themselves."""
    side = lambda array, other: F.transform(array, lambda s: F.struct(
        s["start"].alias("start"), F.lit(other).alias("span"), s["end"].alias("end"), s["match"].alias("match")))

    def clear(both: Column) -> Column:
        reach = running(F.transform(both, lambda s: F.when(s["span"], 0).otherwise(s["end"])), lambda a, b: F.greatest(a, b))
        # Only the next of the others can start inside a span, and nothing then lies between.
        following = F.concat(F.slice(both, 2, F.size(both)), F.array(F.lit(None)))
        ahead = F.zip_with(reach, following, lambda r, s: F.struct(r.alias("reach"), s.alias("next")))
        pairs = F.zip_with(both, ahead, lambda s, a: F.struct(s.alias("s"), a.alias("a")))
        free = lambda p: (p["s"]["span"] & (p["a"]["reach"] <= p["s"]["start"]) & (
            p["a"]["next"].isNull() | p["a"]["next"]["span"] | (p["a"]["next"]["start"] >= p["s"]["end"])))
        return F.transform(F.filter(pairs, free), lambda p: p["s"])

    return F.when(F.size(others) == 0, side(spans, True)).otherwise(
        once(F.array_sort(F.concat(side(spans, True), side(others, False))), clear))


def randomness(token: Column) -> Column:
    """Probability that a uniformly random string of the token's encoding
    would look less random than the token: near 0 for written text, spread
    evenly over 0 to 1 for random strings."""
    alphabet = F.coalesce(*[F.when(token.rlike(chars), F.lit(a)) for chars, a in ENCODINGS],
                          F.lit("+-/" + DIGITS + UPPER + "_" + LOWER))
    k, n = F.char_length(alphabet).cast("double"), F.char_length(token).cast("double")
    squares = F.aggregate(F.split(alphabet, ""), F.lit(0.0), lambda total, c: total + F.pow(
        n - F.char_length(F.replace(token, c)), F.lit(2.0)))
    uniform = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1))
    values = F.transform(F.split(token, ""), lambda c: F.position(c, alphabet) - (k + 1) / 2)
    pairs = F.zip_with(F.slice(values, 1, F.size(values) - 1), F.slice(values, 2, F.size(values) - 1),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    changes = F.size(F.filter(pairs, lambda p: (p["a"] < 0) != (p["b"] < 0)))
    runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    serial = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + p["a"] * p["b"]) * 12 / (k * k - 1) / F.sqrt(n - 1)
    z = F.greatest(F.abs(uniform), F.abs(runs), F.abs(serial))
    # Logistic form of the normal tail, then the chance that the worst of three tests is as bad.
    tail = 2 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0))))
    return 1 - F.pow(1 - tail, F.lit(3.0))


def random_levels(tokens: DataFrame, false_share: float, enough: int = 100) -> DataFrame:
    """For each length class of tokens (length_class, token, p), the lowest level of
    ``p`` above which no more than ``false_share`` of the different tokens are
    ordinary text, as far as their number tells.

    Random tokens spread evenly over ``p``, and hardly any text lies above
    one half, so the count there estimates the random ones below. What a level
    has beyond them is text, unless it is within three standard errors.
    A class with fewer than ``enough`` different tokens above the lowest level
    is judged together with its nearest classes, as many as that takes.
    """
    above = lambda level: F.count(F.when(F.col("p") > level, 1))
    counts = (tokens.select("length_class", "token", "p").distinct()
                    .groupBy("length_class").agg(*[above(x).alias(f"above_{i}") for i, x in enumerate(LEVELS)]))
    names = counts.columns[1:]
    # At most CLASSES rows for each class.
    nearest = Window.partitionBy("class").orderBy("distance")
    pools = (counts.withColumn("class", F.explode(F.sequence(F.lit(0), F.lit(CLASSES - 1))))
                   .withColumn("distance", F.abs(F.col("length_class") - F.col("class")))
                   .select("class", "distance", *[F.sum(n).over(nearest).alias(n) for n in names]))
    # The smallest pool that has enough, or else the largest.
    rank = F.when(F.col("above_0") >= enough, F.col("distance")).otherwise(2 * CLASSES - F.col("distance"))
    counts = (pools.groupBy(F.col("class").alias("length_class")).agg(F.min_by(F.struct(*names), rank).alias("pool"))
                   .select("length_class", "pool.*"))
    half = F.col(f"above_{len(LEVELS) - 1}")

    def fits(i: int, level: float) -> Column:
        total, scale = F.col(f"above_{i}"), 1 - 2 * level
        below = total - half
        text = below - half * scale - 3 * F.sqrt(below + half * scale * scale)
        return F.when(text <= false_share * total, F.lit(level))

    # The last level, one half, always fits.
    return counts.select("length_class", F.coalesce(*[fits(i, x) for i, x in enumerate(LEVELS)]).alias("level"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 false_share: float = 0.05) -> DataFrame:
    """Locate secrets in every text.

    Returns one row per input row: ``doc_id``, ``secrets`` (array of kind,
    start, end by start, then kind; places in code points, end exclusive).
    Kinds: ``assign`` (a value assigned to a telling name), ``access`` (access
    key ids), ``hex`` (long hexadecimal strings) and ``random`` (other tokens
    that the randomness tests report; none overlaps the first three).

    Matches of one kind don't overlap. A null or empty text has no secrets;
    rows with equal texts get equal results.
    """
    scans = [(kind, pattern) for kind, (pattern, _, _) in FORMATS.items()] + [("random", TOKEN)]
    # Failing hexadecimal runs are the many short words; their least length in the pattern spares them.
    exact = {"hex": "[0-9a-f]{16,}"}
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = docs.select("*", *[F.regexp_extract_all("text", F.lit(exact.get(k, p)), F.lit(0)).alias(k) for k, p in scans])
    placed = found.select("doc_id", *[located(F.col("text"), exact.get(k, p), F.col(k)).alias(k) for k, p in scans])

    def lasting(kind: str) -> Column:
        pattern, group, least = FORMATS[kind]
        measured = lambda m: F.regexp_extract(m, pattern, group) if group else m
        return F.filter(kind, lambda s: F.char_length(measured(s["match"])) >= least)

    fixed = placed.select("doc_id", "random", *[lasting(k).alias(k) for k in FORMATS])
    clear = apart(F.col("random"), F.concat(*FORMATS))
    tested = saved(fixed.withColumn("random", F.transform(clear, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), randomness(s["match"]).alias("p"), F.xxhash64(s["match"]).alias("token"),
        F.floor(2 * F.log2(F.char_length(s["match"]))).cast("int").alias("length_class")))))

    levels = random_levels(tested.select(F.explode("random").alias("t")).select("t.*"), false_share)
    # One entry for each length class, of which 64 cover any text.
    level_of = levels.agg(F.map_from_entries(F.collect_list(F.struct("length_class", "level"))).alias("m")).scalar()
    place = lambda i, kind: lambda s: F.struct(s["start"].alias("start"), F.lit(i).alias("order"), s["end"].alias("end"),
                                               F.lit(kind).alias("kind"))
    reported = F.filter("random", lambda s: s["p"] > F.element_at("level_of", s["length_class"]))
    every = F.concat(*[F.transform(k, place(i, k)) for i, k in enumerate(FORMATS)],
                     F.transform(reported, place(len(FORMATS), "random")))
    return (tested.withColumn("level_of", level_of)
                  .select("doc_id", F.transform(F.array_sort(every), lambda s: F.struct(
                      s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("secrets")))
