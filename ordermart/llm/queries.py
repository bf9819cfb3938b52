"""The corpus operators applied to the tables of a source folder.

Each function takes (spark, source_dir) and returns the operator's whole
result, with a few digest columns for comparing runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import (alignment, boilerplate, clustering, exact_dedup, mixing, near_dedup, packing, passages, repeats, secrets,
                           toxicity, url_rules)


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts of each kind and their places."""
    found = secrets.find_secrets(documents(spark, source_dir))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in (*secrets.FORMATS, "random")],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of identical texts that each document belongs to."""
    return exact_dedup.exact_duplicates(documents(spark, source_dir))


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the mix of all sources takes from each document."""
    return mixing.mix_sources(documents(spark, source_dir))


def page_text_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The text of every web page without the lines its site repeats."""
    return boilerplate.drop_boilerplate(spark.read.parquet(f"{source_dir.rstrip('/')}/pages.parquet"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(documents(spark, source_dir), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are for measuring a model, never for fitting."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, from labels that aren't held out."""
    labels = spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet")
    scores = toxicity.score_toxicity(documents(spark, source_dir), labels.where(~held_out(F.col("doc_id"))))
    return scores.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", "predicted")


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that earlier documents don't have already."""
    return passages.drop_repeated_passages(documents(spark, source_dir))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of similar texts that each document belongs to."""
    return near_dedup.near_duplicates(documents(spark, source_dir))


def documents_without_repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes of every document outside strings that the corpus repeats."""
    return repeats.drop_repeated_strings(documents(spark, source_dir))


def token_alignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer and a piece model cover every document."""
    byte_level, pieces = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = alignment.align_tokens(documents(spark, source_dir), byte_level, pieces, keep=lambda groups: F.sha2(groups, 256))
    return aligned.select("doc_id", *alignment.MEASURES, F.coalesce("groups", F.lit("")).alias("groups_sha256"))


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every embedding, with a digest of its centroid."""
    found = clustering.cluster_vectors(spark.read.parquet(f"{source_dir.rstrip('/')}/embeddings.parquet"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


# Which web addresses may be used.
ADDRESS_RULES = """VALUES
    ('com', '/', 'allow'),
    ('example.com', '/en/', 'block'),
    ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'),
    ('net', '/fr/', 'block')
    AS rules (host, path, verdict)"""


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the rules allow or block the address of every web page."""
    pages = spark.read.parquet(f"{source_dir.rstrip('/')}/pages.parquet")
    return url_rules.judge_urls(pages, spark.sql(f"SELECT * FROM {ADDRESS_RULES}"))
