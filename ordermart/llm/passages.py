"""Passages that repeat an earlier document, word for word."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.anchors import BASES, WindowHashes, shared_windows, starts_around
from ordermart.llm.text import saved, text_groups, written


class WordHashes(dict):
    """64-bit hash of each word, remembered for some ``MOST`` words: about 30 MB
    of a worker, which keeps them for later tasks."""

    MOST = 250_000

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def units(self, texts: list[str]) -> list[np.ndarray]:
        if len(self) > self.MOST:
            self.clear()
        split = [text.encode().split() for text in texts]
        return [np.fromiter(map(self.__getitem__, words), np.uint64, len(words)) for words in split]


def word_units(texts: list[str]) -> list[np.ndarray]:
    return _HASHES.units(texts)


_HASHES = WordHashes()


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` units lie in a window of ``length`` from one of ``starts``."""
    change = np.zeros(n + length + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change)[:n] > 0


def digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           window: int = 50, table_bits: int = 28) -> DataFrame:
    """Remove every word in a window of ``window`` words (an even number)
    that also starts in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_sha256`` (of the remaining words, joined by one space).

    Windows are judged on the input. A null text has no words. A null id
    counts as larger than any other; rows that repeat an id don't remove each
    other's words. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.unhex(F.md5("text")))

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [text.encode().split() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "key": batch["key"], "n_words": list(map(len, words)),
                                "whole_sha256": list(map(digest, words))})

    id_type = texts.schema["doc_id"].dataType.simpleString()
    rows = saved(texts.mapInPandas(whole, f"doc_id {id_type}, key binary, n_words long, whole_sha256 string"))
    firsts = saved(rows.groupBy("key").agg(F.min("doc_id").alias("first_id")))

    # Of equal texts only the first document is searched: the others repeat it from end to end.
    places = shared_windows(texts.select("key", "text"), word_units, window // 2, table_bits)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(text=[zlib.compress(text.encode()) for text in batch["text"]])

    # All texts are shuffled to find those with places, so they travel compressed.
    packed = texts.mapInPandas(pack, f"doc_id {id_type}, text binary, key binary")
    repeating = written(packed.join(places.join(firsts, "key"), "key")
                             .where(F.col("doc_id").eqNullSafe(F.col("first_id")))
                             .dropDuplicates(["key"]).select(F.monotonically_increasing_id().alias("row"), "key", "first_id", "text", "places"),
                        "repeating")

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        one, two = map(WindowHashes, BASES)
        for batch in batches:
            for first, group in text_groups(zlib.decompress(text).decode() for text in batch["text"]):
                for i, units in enumerate(word_units(group), first):
                    starts = starts_around(np.asarray(batch["places"].iloc[i]), window // 2, len(units) - window + 1)
                    yield pd.DataFrame({"one": one(units, window)[starts].view(np.int64),
                                        "two": two(units, window)[starts].view(np.int64),
                                        "start": starts.astype(np.int32)}).assign(
                        row=batch["row"].iloc[i], first_id=batch["first_id"].iloc[i])

    # There are many more windows than texts: they are shuffled once, with a short number for their text.
    found = repeating.mapInPandas(windows, f"one long, two long, start int, row long, first_id {id_type}")
    later = F.col("earliest").isNotNull() & (F.col("first_id").isNull() | (F.col("earliest") < F.col("first_id")))
    removed = (found.withColumn("earliest", F.min("first_id").over(Window.partitionBy("one", "two"))).where(later)
                    .groupBy("row").agg(F.collect_set("start").alias("starts")))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, starts in zip(batch["text"], batch["starts"]):
                words = zlib.decompress(text).split()
                gone = covered(np.asarray(starts), window, len(words))
                out.append((int(gone.sum()), digest([words[i] for i in np.flatnonzero(~gone)])))
            yield pd.DataFrame(out, columns=["gone", "rest_sha256"]).assign(changed=batch["key"].to_numpy())

    changed = saved(repeating.select("row", "key", "text").join(removed, "row")
                             .mapInPandas(remove, "gone long, rest_sha256 string, changed binary"))
    copies = (F.col("n_words") >= window) & ~F.col("doc_id").eqNullSafe(F.col("first_id"))
    return (rows.join(firsts, "key").join(changed, F.col("key") == F.col("changed"), "left")
                .select("doc_id", "n_words",
                        F.when(copies, F.col("n_words")).otherwise(F.coalesce("gone", F.lit(0))).alias("n_removed"),
                        F.when(copies, digest([])).otherwise(F.coalesce("rest_sha256", "whole_sha256")).alias("kept_sha256")))
