"""Exact duplicates by content-defined chunk recipes.

Long texts are cut where their content says so, each chunk gets a short
verified identifier, and two texts are equal when their ordered identifier
lists are. Only identifiers and digests are shuffled, never the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.text import ascii_lower, saved


def chunk_pattern(shortest: int, longest: int) -> str:
    """A chunk ends at the first sentence or line end after ``shortest``
    characters; text without one is cut after ``longest``."""
    return rf"(?s).{{{shortest},{longest}}}?(?:[.!?\n]|\z)|.{{1,{longest}}}"


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shortest: int = 1024, longest: int = 8192) -> DataFrame:
    """Group texts that are identical after lower-casing A-Z.

    Returns one row per document: ``doc_id``, ``keep_id`` (largest id of its
    group, which stays), ``group_size``, ``kept`` and ``text_sha256``.

    A null text counts as empty, and empty texts form a group. Rows that
    repeat both id and text are one document and return one row. A null id
    stays only in a group without any other id. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"),
                        ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    chunks = F.regexp_extract_all("text", F.lit(chunk_pattern(shortest, longest)), F.lit(0))
    pieces = saved(texts.select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"),
        F.posexplode_outer(F.transform(chunks, lambda c: F.struct(
            F.xxhash64(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest")))).alias("at", "chunk"),
    ).select("doc_id", "text_sha256", "at", "chunk.id", "chunk.digest"))

    # The chunk dictionary: an identifier stands for one content. Where two
    # contents share a 64-bit hash, their place among its digests tells them apart.
    shared = saved(pieces.groupBy("id").agg(F.array_sort(F.collect_set("digest")).alias("digests"))
                         .where(F.size("digests") > 1))
    named = pieces.join(shared, "id", "left").select(
        "doc_id", "text_sha256",
        F.struct("at", "id", F.coalesce(F.array_position("digests", F.col("digest")),
                                        F.lit(0)).alias("variant")).alias("part"))
    recipes = saved(named.groupBy("doc_id", "text_sha256")
                         .agg(F.array_sort(F.collect_set("part")).alias("parts"))
                         .select("doc_id", "text_sha256",
                                 F.transform("parts", lambda p: F.struct(p["id"], p["variant"])).alias("recipe")))

    groups = (recipes.groupBy("recipe")
                     .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                     .withColumn("recipe_hash", F.xxhash64("recipe")))
    # Joining on the hash too deals both sides out anew, so that a recipe
    # shared by very many documents can be split over tasks.
    return (recipes.withColumn("recipe_hash", F.xxhash64("recipe"))
                   .join(groups, ["recipe_hash", "recipe"])
                   .select("doc_id", "keep_id", "group_size",
                           F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
