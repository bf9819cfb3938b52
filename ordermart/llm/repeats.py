"""Long byte strings that occur more than once, from partial suffix arrays.

A suffix array of the whole corpus would take many times its size. To find
repeats of ``length`` bytes, it is enough to sort the suffixes that can have
one, a bucket at a time. A cover sample holds a place in every string of
that length, chosen by the content around it, so that equal strings have it
at the same distance from their start. Sample places are ranked first, by
the half-length string there; only ranks with several places go on. The
suffixes before them form one bucket each: their long common part is settled
by the rank, and sorting the bucket shows which are equal over the whole
length.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.anchors import WindowHashes
from ordermart.llm.passages import covered
from ordermart.llm.text import saved, written

_BYTES = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
PART = 1 << 20  # texts are searched in overlapping parts of this size, which bounds memory


def byte_units(raw: bytes) -> np.ndarray:
    return _BYTES[np.frombuffer(raw, np.uint8)]


def cover_sample(raw: bytes, length: int, hasher: WindowHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample places that cover every string of ``length`` bytes.

    Returns (rank, first, count): a hash of the half-length string at each
    place, and the run of starts whose string has its sample there. A place
    is where that hash is smallest within the string.
    """
    half = length // 2
    hashes = hasher(byte_units(raw), half)
    n = len(raw) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = np.uint64((1 << (PART + length).bit_length()) - 1)  # room for a place in a part
    least, width, span = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1, length - half + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    places = (np.minimum(least[:n], least[span - width:span - width + n]) & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    return hashes[places[first]], first, np.diff(np.append(first, n))


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length: int = 400, most_sorted: int = 20_000) -> DataFrame:
    """Remove every byte in a string of ``length`` bytes that starts more than
    once in the corpus, all occurrences included.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (of the text in
    UTF-8), ``n_removed``, ``n_spans`` (maximal runs removed) and
    ``kept_sha256`` (of the remaining bytes).

    A bucket of up to ``most_sorted`` different runs is sorted in one task.
    Strings are judged on the input and never span two documents. A null text
    is empty; repeated rows are copies of each other; ids may be null.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.unhex(F.md5("text")))
    rows = saved(texts.select("doc_id", "key", F.octet_length("text").cast("long").alias("n_bytes"),
                              F.sha2("text", 256).alias("whole_sha256")))
    copies = rows.groupBy("key").agg(F.count("*").alias("copies"))

    def parts(text: str) -> Iterator[tuple[int, bytes]]:
        raw = text.encode()
        for at in range(0, max(len(raw) - length + 1, 1), PART):
            yield at, raw[at:at + PART + length - 1]

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WindowHashes()
        for batch in batches:
            ranks, starts, keys = [], [], []
            for key, text in zip(batch["key"], batch["text"]):
                for at, raw in parts(text):
                    rank, first, _ = cover_sample(raw, length, hasher)
                    ranks.append(rank.view(np.int64))
                    starts.append(first + at)
                    keys += [key] * len(first)
            yield pd.DataFrame({"key": keys, "rank": np.concatenate(ranks), "start": np.concatenate(starts)})

    ranked = written(texts.mapInPandas(sample, "key binary, rank long, start long"), "sample")
    place = F.xxhash64("key", "start")
    several = (ranked.groupBy("rank").agg(F.min(place).alias("one"), F.max(place).alias("other"))
                     .where("one != other").select("rank", F.xxhash64("rank").alias("again")))
    # The second join key deals both sides out anew, so that a rank with very many places can be split.
    wanted = (ranked.withColumn("again", F.xxhash64("rank")).join(several, ["again", "rank"])
                    .groupBy("key").agg(F.collect_set("start").alias("starts")))
    repeating = written(texts.join(wanted, "key").dropDuplicates(["key"]).select("key", "text", "starts"), "repeating")

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WindowHashes()
        for batch in batches:
            for key, text, starts in zip(batch["key"], batch["text"], batch["starts"]):
                for at, raw in parts(text):
                    rank, first, count = cover_sample(raw, length, hasher)
                    chosen = np.flatnonzero(np.isin(first + at, starts))
                    strings = [raw[first[i]:first[i] + count[i] + length - 1] for i in chosen]
                    yield pd.DataFrame({
                        "rank": rank[chosen].view(np.int64), "key": key, "start": first[chosen] + at,
                        "run": [xxhash.xxh3_128_digest(s) for s in strings], "bytes": strings})

    # Equal runs of suffixes are equal throughout, so one of each is sorted with the rest of its bucket.
    runs = written(repeating.mapInPandas(suffixes, "rank long, key binary, start long, run binary, bytes binary"), "suffixes")
    different = written(runs.groupBy("rank", "run").agg(F.count("*").alias("places"), F.max("bytes").alias("bytes")), "runs")
    buckets = (different.groupBy("rank").agg(F.count("*").alias("runs")).where("runs > 1")
                        .withColumn("again", F.xxhash64("rank")))
    mixed = written(different.withColumn("again", F.xxhash64("rank")).join(buckets, ["again", "rank"])
                             .select("rank", "run", "places", "bytes", "runs"), "buckets")

    def repeated(strings: list[np.ndarray]) -> list[np.ndarray]:
        """Places in each array whose value occurs again in any of them."""
        every = np.concatenate(strings)
        order = np.argsort(every, kind="stable")
        same = every[order][1:] == every[order][:-1]
        again = np.zeros(len(every), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        return [np.flatnonzero(a) for a in np.split(again, np.cumsum([len(s) for s in strings])[:-1])]

    def sort_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, held = WindowHashes(), None
        for batch in itertools.chain(batches, [None]):
            rows = held if batch is None else batch if held is None else pd.concat([held, batch], ignore_index=True)
            if rows is None or not len(rows):
                continue
            # The last bucket may go on in the next batch.
            ended = np.ones(len(rows), bool) if batch is None else (rows["rank"] != rows["rank"].iloc[-1]).to_numpy()
            held, rows = rows[~ended], rows[ended]
            if len(rows):
                found = repeated([hasher(byte_units(raw), length) for raw in rows["bytes"]])
                yield pd.DataFrame({"rank": rows["rank"], "run": rows["run"], "offsets": found})

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WindowHashes()
        for batch in batches:
            for rank, run, raw in zip(batch["rank"], batch["run"], batch["bytes"]):
                strings = hasher(byte_units(raw), length)
                yield pd.DataFrame({"string": strings.view(np.int64), "offset": np.arange(len(strings))}).assign(rank=rank, run=run)

    found = "rank long, run binary, offsets array<long>"
    small = (mixed.where(F.col("runs") <= most_sorted).select("rank", "run", "bytes").repartition("rank")
                  .sortWithinPartitions("rank").mapInPandas(sort_buckets, found))
    # A bucket too large for one task is split into its strings.
    strings = mixed.where(F.col("runs") > most_sorted).mapInPandas(split, "string long, offset long, rank long, run binary")
    twice = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string", F.xxhash64("string").alias("again"))
    large = (strings.withColumn("again", F.xxhash64("string")).join(twice, ["again", "string"])
                    .groupBy("rank", "run").agg(F.collect_list("offset").alias("offsets")))
    partly = small.unionByName(large)
    all_offsets = F.sequence(F.lit(0).cast("long"), F.octet_length("bytes").cast("long") - length)
    offsets = (different.where("places > 1").select("rank", "run", all_offsets.alias("offsets"))
                        .unionByName(partly.join(different.where("places = 1").select("run"), "run", "left_semi")))
    offsets = saved(offsets)
    removed = (runs.select("run", "key", "start").join(offsets.select("run", "offsets"), "run")
                   .select("key", F.transform("offsets", lambda o: o + F.col("start")).alias("starts"))
                   .groupBy("key").agg(F.flatten(F.collect_list("starts")).alias("starts")))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, starts in zip(batch["text"], batch["starts"]):
                raw = np.frombuffer(text.encode(), np.uint8)
                gone = covered(np.asarray(starts), length, len(raw))
                spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
                out.append((int(gone.sum()), int(spans), hashlib.sha256(raw[~gone].tobytes()).hexdigest()))
            yield pd.DataFrame(out, columns=["gone", "spans", "rest_sha256"]).assign(changed=batch["key"].to_numpy())

    changed = saved(repeating.select("key", "text").join(removed, "key")
                             .mapInPandas(remove, "gone long, spans long, rest_sha256 string, changed binary"))
    copied = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    return (rows.join(saved(copies), "key").join(changed, F.col("key") == F.col("changed"), "left")
                .select("doc_id", "n_bytes",
                        F.when(copied, F.col("n_bytes")).otherwise(F.coalesce("gone", F.lit(0))).alias("n_removed"),
                        F.when(copied, 1).otherwise(F.coalesce("spans", F.lit(0))).cast("long").alias("n_spans"),
                        F.when(copied, hashlib.sha256(b"").hexdigest())
                         .otherwise(F.coalesce("rest_sha256", "whole_sha256")).alias("kept_sha256")))
