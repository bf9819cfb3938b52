"""Packing token sequences with a bounded number of open windows."""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.text import text_groups, written

PIECE = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


SIGNS = b".,;:!?*&$#%"


class Known(dict):
    """Answers of ``find``, remembered for at least the latest ``most`` / 2 and
    at most ``most`` keys."""

    def __init__(self, find: Callable[[bytes], bytes], most: int) -> None:
        self.find, self.half, self.older = find, most // 2, {}

    def __missing__(self, key: bytes) -> bytes:
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        found = self.older.get(key)
        self[key] = found = self.find(key) if found is None else found
        return found


class WordTokenizer:
    """Token ids of whole texts, for tokenizers that join neither words across
    white space nor a letter or digit with ``SIGNS`` after it.

    A new word is looked up without the signs at its end, and without case
    where the tokenizer ignores that of A-Z. Where the tokenizer hands the
    alphabet to its model as it is, so are all words of a-z. The ids of up to
    ``most_known`` parts, and of half as many words, are remembered. Ids come as packed
    little-endian 32-bit numbers.
    """

    def __init__(self, definition: str, most_known: int = 1_600_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        normalizer = self.tokenizer.normalizer
        self.ignores_case = normalizer is not None and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        self.model = self.tokenizer.model
        self.letters_as_they_are = self._of_model(ascii_lowercase) == self._of_text(ascii_lowercase)
        # Added tokens keep their case.
        self.added = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.parts, self.known = Known(self._part, most_known), Known(self._word, most_known // 2)

    def _of_text(self, part: str) -> list[int]:
        return self.tokenizer.encode(part, add_special_tokens=False).ids

    def _of_model(self, part: str) -> list[int]:
        return [token.id for token in self.model.tokenize(part)]

    def _part(self, part: bytes) -> bytes:
        letters = self.letters_as_they_are and part.isalpha() and part.islower()
        return array("I", (self._of_model if letters else self._of_text)(part.decode())).tobytes()

    def _word(self, word: bytes) -> bytes:
        stem = word.rstrip(SIGNS)
        if stem[-1:].isalnum() and stem != word:
            return self.parts[stem] + self.parts[word[len(stem):]]
        return self.parts[word]

    def encode(self, text: str) -> bytes:
        written = text.encode()
        if self.ignores_case:
            lower = written.lower()
            if not any(token in lower for token in self.added):
                written = lower
        return b"".join(map(self.known.__getitem__, written.split()))


@lru_cache(maxsize=1)
def word_tokenizer(definition: str, most_known: int) -> WordTokenizer:
    """The worker's tokenizer: tasks that follow in the same worker find the
    words known that earlier ones have met."""
    return WordTokenizer(definition, most_known)


class Packer:
    """Places texts in sequences of ``size`` tokens as they come.

    At most ``most_open`` sequences are open. A piece goes where it leaves
    the least room. Where none fits, the fullest sequence is filled up with
    the start of the piece and given out.
    """

    def __init__(self, first_id: int, size: int, most_open: int) -> None:
        self.next_id, self.size, self.most_open = first_id, size, most_open
        self.open: list[tuple[int, int, list[tuple]]] = []  # by room left: room, sequence, its pieces

    def add(self, doc: object, start: int, total: int, ids: bytes) -> Iterator[tuple]:
        """Place one text; yield the pieces of sequences that it fills."""
        while ids:
            need = len(ids) // 4
            at = bisect_left(self.open, (need,)) if need <= self.size else len(self.open)
            if at < len(self.open):
                room, sequence, pieces = self.open.pop(at)
            elif need >= self.size or len(self.open) < self.most_open:
                room, sequence, pieces = self.size, self.next_id, []
                self.next_id += 1
            else:
                room, sequence, pieces = self.open.pop(0)
            taken = min(room, need)
            pieces.append((doc, start, taken, total, sequence, self.size - room, ids[:4 * taken]))
            if room > taken:
                insort(self.open, (room - taken, sequence, pieces))
            else:
                yield from pieces
            start, ids = start + taken, ids[4 * taken:]

    def rest(self) -> Iterator[tuple]:
        """Pieces of the sequences still open."""
        for _, _, pieces in self.open:
            yield from pieces


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   size: int = 2048, end_id: int = 1, most_open: int = 64, merged_tasks: int = 16,
                   most_known: int = 1_600_000) -> DataFrame:
    """Tokenize all texts and pack them into sequences of ``size`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (tokens of
    the document before it), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (its place in the sequence) and ``ids`` (packed little-endian
    32-bit token ids). Each document ends with ``end_id``. All sequences are
    full except one for each ``merged_tasks`` tasks.

    A worker remembers the tokens of ``most_known`` parts of words, some 180 MB for a million.

    ``WordTokenizer`` says which tokenizers fit. A null or empty
    text is the end id alone; repeated rows are packed as often as they come;
    an empty table gives no piece. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    columns = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def frame(pieces: Iterable[tuple], task: int | None) -> pd.DataFrame:
        rows = pd.DataFrame(list(pieces), columns=columns)
        return rows.assign(open_in=pd.Series(task, index=rows.index, dtype="Int64"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        tokenizer, packer = word_tokenizer(definition.value, most_known), Packer(task << 32, size, most_open)
        for batch in batches:
            for first, group in text_groups(batch["text"]):
                full: list[tuple] = []
                for doc, ids in zip(batch["doc_id"].iloc[first:], map(tokenizer.encode, group)):
                    full += packer.add(doc, 0, len(ids) // 4 + 1, ids + end)
                yield frame(full, None)
        yield frame(packer.rest(), task)

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        packer = Packer((1 << 62) + (key[0] << 32), size, 1)
        rows = rows.sort_values(["sequence_id", "offset"])
        done: list[tuple] = []
        for row in rows.itertuples():
            done += packer.add(row.doc_id, row.start, row.doc_tokens, bytes(row.ids))
        return pd.DataFrame([*done, *packer.rest()], columns=columns)

    schema = f"doc_id {id_type}, {PIECE}"
    packed = written(texts.mapInPandas(pack, f"{schema}, open_in long"), "packed")
    # A task leaves most_open sequences at most, so a group holds a bounded number of tokens.
    merged = (packed.where(F.col("open_in").isNotNull()).withColumn("group", F.floor(F.col("open_in") / merged_tasks))
                    .groupBy("group").applyInPandas(merge, schema))
    return packed.where(F.col("open_in").isNull()).select(columns).unionByName(merged)
