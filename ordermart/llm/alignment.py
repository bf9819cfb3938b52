"""How the tokens of two tokenizers cover the same text.

Each distinct text is tokenized and aligned once. Counts of linked token ids
weigh it by its copies, and its measures go back to all documents with it.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.text import text_groups, written

# Where byte-level tokenizers cut a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
ALIGNED = ("text_key binary, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary, "
           "block long, pair array<long>, total array<long>")


def byte_level_tokens(definition: str) -> dict[bytes, int]:
    """Ids of the tokens of a byte-level tokenizer file by their bytes. The
    file writes a printable Latin-1 byte as itself and the others, in order,
    as the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(other)}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in json.loads(definition)["model"]["vocab"].items()}


def ends_before(marks: np.ndarray) -> np.ndarray:
    """For each offset, how many marked ones are smaller."""
    return np.cumsum(marks) - marks


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different values, and the number of each value among them. Values
    are sorted together with their places, so both must fit in 63 bits."""
    bits = len(values).bit_length()
    ordered = np.sort(values << bits | np.arange(len(values)))
    places, ordered = ordered & (1 << bits) - 1, ordered >> bits
    new = np.append(True, ordered[1:] != ordered[:-1])
    numbers = np.empty(len(values), np.int64)
    numbers[places] = np.cumsum(new) - 1
    return ordered[new], numbers


class Aligner:
    """Tokenizes texts in two ways and finds the tokens that meet."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        ids = byte_level_tokens(byte_level)
        self.one = Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ids, special_tokens={})
        self.two = SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.bytes_a[i] = token
        self.bytes_b = [bytes([int(piece[3:-1], 16)]) if self.two.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.two.id_to_piece, range(len(self.two))))]
        self.lengths_a, self.lengths_b = np.array([*map(len, self.bytes_a)]), np.array([*map(len, self.bytes_b)])
        a, b = range(len(self.bytes_a)), range(len(self.bytes_b))
        self.written = [f"{i}," for i in a] + [f"{i}|" for i in a] + [f"{i}," for i in b] + [f"{i};" for i in b]

    def tokens(self, texts: list[str]) -> Iterator[tuple[int, list[int], list[int]]]:
        """Place and token ids of the texts that both tokenizers give back unchanged."""
        for i, (text, b) in enumerate(zip(texts, self.two.encode(texts, num_threads=1))):
            a, whole = self.one.encode_ordinary(" " + text), b" " + text.encode()
            if text and b"".join(map(self.bytes_a.__getitem__, a)) == whole == b"".join(map(self.bytes_b.__getitem__, b)):
                yield i, a, b

    def align(self, texts: list[str], copies: np.ndarray) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
        """Measures of the texts in rows (``at`` is a text's place), and how often
        each pair of ids is linked in all copies. ``pairs`` holds the places of a text's pairs."""
        found = list(self.tokens(texts))
        if not found:
            return pd.DataFrame(), np.empty(0, np.int64), np.empty(0, np.int64)
        at, n = np.array([i for i, *_ in found]), len(found)
        n_a, n_b = np.array([len(a) for _, a, _ in found]), np.array([len(b) for *_, b in found])
        a, b = np.concatenate([a for _, a, _ in found]), np.concatenate([b for *_, b in found])

        # All texts laid end to end have the same length in both tokenizations.
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        text_ends = ends_a[np.cumsum(n_a) - 1]
        in_a, in_b = (np.bincount(ends, minlength=text_ends[-1] + 1).astype(bool) for ends in (ends_a, ends_b))
        cuts, meets = np.flatnonzero(in_a | in_b), in_a & in_b
        met = np.flatnonzero(meets)
        n_links = np.diff(np.searchsorted(cuts, text_ends, "right"), prepend=0)
        # Between two cuts lie one token of each kind, which are linked.
        linked = a[ends_before(in_a)[cuts]] * len(self.bytes_b) + b[ends_before(in_b)[cuts]]
        pairs, place = numbered(linked)
        text_of = np.repeat(np.arange(n), n_links)
        of_text, times = np.unique(text_of * len(pairs) + place, return_counts=True)
        of_text, places = np.divmod(of_text, len(pairs))
        totals = np.zeros(len(pairs), np.int64)
        np.add.at(totals, places, times * copies[at][of_text])
        starts = np.searchsorted(of_text, np.arange(1, n))

        group_a, group_b = ends_before(meets)[ends_a], ends_before(meets)[ends_b]
        last = lambda group: np.append(group[1:] != group[:-1], True)
        # A group's tokens of A come after all tokens of earlier groups, and those of B after them.
        signs = np.empty(len(a) + len(b), np.int64)
        signs[np.arange(len(a)) + np.searchsorted(group_b, np.arange(len(met)))[group_a]] = a + len(self.bytes_a) * last(group_a)
        signs[np.arange(len(b)) + np.cumsum(np.bincount(group_a))[group_b]] = 2 * len(self.bytes_a) + b + len(self.bytes_b) * last(group_b)
        groups = ["".join(map(self.written.__getitem__, part.tolist()))[:-1] for part in np.split(signs, np.cumsum(n_a + n_b)[:-1])]
        return pd.DataFrame({
            "at": at, "n_a": n_a, "n_b": n_b, "n_groups": np.diff(np.searchsorted(met, text_ends, "right"), prepend=0),
            "n_links": n_links, "groups": groups,
            "pairs": [part.astype(np.uint32).tobytes() for part in np.split(places, starts)],
            "times": [part.astype(np.uint32).tobytes() for part in np.split(times, starts)]}), pairs, totals


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: bytes) -> Aligner:
    """The worker's tokenizers, read once."""
    return Aligner(byte_level, pieces)


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text",
                 keep: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) with those of a
    sentencepiece model (B) by the bytes that they cover.

    Both read the text after a space. Offsets where tokens of both end cut
    them into groups. Tokens that share a byte are linked; a pair of ids counts
    as often as it is linked in all documents.

    Returns one row per input row: ``doc_id``; tokens ``n_a`` and ``n_b``;
    ``n_groups``; ``n_links``; ``n_best``, the links to the id of A that the id of B is
    linked with most often, ties included; ``count_sum``, the counts of all its
    links; and ``groups``, as ``a1,a2|b1;a3|b2,b3`` with the ids of A and B. ``keep``
    turns ``groups`` into what is wanted of it, such as a digest, before anything is stored.

    A text that is null, empty or changed by a tokenizer has no tokens: its
    numbers are 0 and its ``groups`` null. Strings of special tokens are plain
    text. Repeated rows stay and count; other columns are ignored.
    """
    with open(byte_level_file, encoding="utf-8") as one, open(piece_file, "rb") as two:
        definitions = one.read(), two.read()
    size_b, files = len(aligner(*definitions).bytes_b), docs.sparkSession.sparkContext.broadcast(definitions)
    key = F.unhex(F.sha2("text", 256)).alias("text_key")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    distinct = texts.where("text != ''").groupBy("text").agg(F.count("*").alias("copies")).select("text", "copies", key)

    names = [field.split()[0] for field in ALIGNED.split(", ")]

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizers, block = aligner(*files.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, group in text_groups(batch["text"], 1_000_000):
                rows, pairs, totals = tokenizers.align(group, batch["copies"].to_numpy()[first:])
                if len(rows):
                    yield rows.assign(text_key=batch["text_key"].to_numpy()[first:][rows.pop("at")], block=block, pair=None, total=None)
                    yield pd.DataFrame([dict.fromkeys(names) | {"block": block, "pair": pairs, "total": totals}])
                    block += 1

    aligned = written(distinct.mapInPandas(align, ALIGNED).withColumn("groups", keep(F.col("groups"))), "aligned")
    # A block of texts asks for the counts of the pairs it holds, once each.
    held = aligned.where("pair is not null").select("block", F.inline(F.arrays_zip("pair", "total")))
    of_b = Window.partitionBy(F.col("pair") % size_b)  # as many rows as A has ids at most
    counts = held.groupBy("pair").agg(F.sum("total").alias("count")).withColumn("best", F.col("count") == F.max("count").over(of_b))
    asked = held.join(counts, "pair").select(F.col("block").alias("asking"), "pair", "count", "best")

    def look_up(rows: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("pair")
        count, best = counts["count"].to_numpy(), counts["best"].to_numpy()
        found = [(np.frombuffer(pairs, np.uint32), np.frombuffer(times, np.uint32).astype(np.int64)) for pairs, times in zip(rows["pairs"], rows["times"])]
        return rows.drop(columns=["pairs", "times", "block"]).assign(
            n_best=[times[best[pairs]].sum() for pairs, times in found], count_sum=[(times * count[pairs]).sum() for pairs, times in found])

    measured = aligned.where("pair is null").drop("pair", "total")
    kind = measured.schema["groups"].dataType.simpleString()
    measured = measured.groupBy("block").cogroup(asked.groupBy("asking")).applyInPandas(
        look_up, f"text_key binary, n_a long, n_b long, n_groups long, n_links long, groups {kind}, n_best long, count_sum long")
    return texts.select("doc_id", key).join(measured, "text_key", "left").select(
        "doc_id", *[F.coalesce(name, F.lit(0)).alias(name) for name in MEASURES], "groups")
