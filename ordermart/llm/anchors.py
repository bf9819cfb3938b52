"""Where texts may repeat each other: fixed blocks and rolling windows.

A text is a sequence of units (words or bytes). Any repeat of ``length`` =
2 * ``block`` units holds a whole block of the text it repeats, when that is
cut into consecutive blocks. So only blocks are indexed, and every rolling
window of a block's length is held against the index.

The index is a bit table of fixed size. It never misses a block; the more
blocks it holds, the more other windows pass, which costs time but changes
no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.text import text_groups, written

BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd, so that they have inverses modulo 2^64
PIECE_BITS = 22  # the bit table travels in pieces of this size
Units = Callable[[list[str]], list[np.ndarray]]


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class WindowHashes:
    """64-bit hashes of all windows of a sequence of 64-bit units."""

    def __init__(self, base: int = BASES[0]) -> None:
        self.base, self.up, self.down = base, _powers(base, 0), _powers(base, 0)

    def __call__(self, units: np.ndarray, length: int, step: int = 1) -> np.ndarray:
        n = len(units) - length + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        if len(self.up) < len(units):
            self.up = _powers(self.base, 2 * len(units))
            self.down = _powers(pow(self.base, -1, 1 << 64), 2 * len(units))
        sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * self.up[:len(units)], out=sums[1:])
        hashes = (sums[length::step] - sums[:n:step]) * self.down[:n:step]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        return hashes


def _bits(hashes: np.ndarray, table_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of the table that stand for each hash."""
    return hashes >> np.uint64(64 - table_bits), hashes & np.uint64((1 << table_bits) - 1)


def block_table(texts: DataFrame, units: Units, block: int, table_bits: int) -> np.ndarray:
    """Bit table of the consecutive blocks of all rows (text), as bytes."""

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WindowHashes()
        for batch in batches:
            for _, group in text_groups(batch["text"]):
                found = [hasher(u, block, block) for u in units(group)]
                bits = np.unique(np.concatenate([b for h in found for b in _bits(h, table_bits)]))
                slots, first = np.unique(bits >> np.uint64(6), return_index=True)
                masks = np.bitwise_or.reduceat(np.uint64(1) << (bits & np.uint64(63)), first) if len(first) else bits
                yield pd.DataFrame({"slot": slots.astype(np.int64), "mask": masks.view(np.int64)})

    def assemble(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        piece = np.zeros(1 << (PIECE_BITS - 6), np.int64)
        piece[rows["slot"].to_numpy() & (len(piece) - 1)] = rows["mask"]
        return pd.DataFrame({"piece": [key[0]], "bits": [piece.tobytes()]})

    slots = (texts.mapInPandas(mark, "slot long, mask long").groupBy("slot").agg(F.bit_or("mask").alias("mask")))
    table = np.zeros((1 << table_bits) // 8, np.uint8)
    size = (1 << PIECE_BITS) // 8
    for row in (slots.groupBy(F.shiftright("slot", PIECE_BITS - 6).alias("piece"))
                     .applyInPandas(assemble, "piece long, bits binary").toLocalIterator()):
        table[row["piece"] * size:(row["piece"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return table


def shared_windows(texts: DataFrame, units: Units, block: int, table_bits: int = 28,
                   inside: bool = False) -> DataFrame:
    """Places where a text has a block-long window that another text has too.

    ``texts`` has rows (key, text), where equal texts have equal keys. Returns
    rows (key, places): the starts of such windows. Every repeat of twice the
    block's length holds one of them, in both texts. With ``inside``, windows
    that one text has twice count as well.
    """
    table = texts.sparkSession.sparkContext.broadcast(block_table(texts.select("text"), units, block, table_bits))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, bits = WindowHashes(), table.value
        for batch in batches:
            for first, group in text_groups(batch["text"]):
                keys, places, hashes = [], [], []
                for key, u in zip(batch["key"].iloc[first:], units(group)):
                    windows = hasher(u, block)
                    passed = np.flatnonzero(np.logical_and(*[
                        bits[b >> np.uint64(3)] >> (b & np.uint64(7)).astype(np.uint8) & 1
                        for b in _bits(windows, table_bits)]))
                    keys += [key] * len(passed)
                    places.append(passed)
                    hashes.append(windows[passed])
                yield pd.DataFrame({"key": keys, "place": np.concatenate(places).astype(np.int32),
                                    "window": np.concatenate(hashes).view(np.int64)})

    probes = written(texts.mapInPandas(probe, "key binary, place int, window long"), "windows")
    owner = F.xxhash64("key", "place") if inside else F.xxhash64("key")
    shared = (probes.groupBy("window").agg(F.min(owner).alias("one"), F.max(owner).alias("other"))
                    .where("one != other").select("window", F.xxhash64("window").alias("again")))
    # The second join key deals both sides out anew, so that a window of very many texts can be split.
    return (probes.withColumn("again", F.xxhash64("window")).join(shared, ["again", "window"])
                  .groupBy("key").agg(F.array_sort(F.collect_set("place")).alias("places")))


def starts_around(places: np.ndarray, block: int, most: int) -> np.ndarray:
    """Starts, below ``most``, of the double-length windows that hold a block at one of ``places``."""
    change = np.zeros(most + block + 2, np.int32)
    np.add.at(change, np.maximum(places - block, 0), 1)
    np.add.at(change, places + 1, -1)
    return np.flatnonzero(np.cumsum(change)[:max(most, 0)] > 0)
