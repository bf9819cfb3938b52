"""Token alignment against linking every pair of tokens one by one."""

import collections
import os
import random
import time

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordermart.llm.alignment import MEASURES, Aligner, align_tokens

BYTE_LEVEL, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = [None, "", " ", "plain words, and more words.", "plain words, and more words.", "Ünïcödé 漢字かな 🙂 ﬁ", "tabs\tand\n\n lines  ", "a▁b", "<|endoftext|> <s></s> <unk> <0x41>",
         "the cat and the cat " * 40, "x" * 5000, " " * 3000 + "end", "don't 12345 \x00\x7f \u0085 ok", "the cat", "é é"]


def _spans(tokens):
    at, out = 0, []
    for i, piece in tokens:
        out.append((i, at, at + len(piece)))
        at += len(piece)
    return out


def _plain(texts):
    one, two = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    one.encode_special_tokens = True
    aligned = []
    for text in texts:
        if text:
            encoded = one.encode(" " + text, add_special_tokens=False)
            # The file writes every byte as one printable character.
            printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
            byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
            a = [(i, bytes(byte_of[c] for c in token)) for i, token in zip(encoded.ids, encoded.tokens)]
            b = [(i, bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode()) for i in two.encode(text)]
            if b"".join(p for _, p in a) == b"".join(p for _, p in b) == (" " + text).encode():
                aligned.append((_spans(a), _spans(b)))
                continue
        aligned.append(([], []))
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in aligned]
    counts = collections.Counter(link for found in links for link in found)
    best = collections.defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    for (a, b), found in zip(aligned, links):
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [";".join("|".join(",".join(str(i) for i, s, e in side if start <= s < end) for side in (a, b)) for start, end in zip([0, *ends], ends))]
        yield (len(a), len(b), len(ends), len(found), sum(counts[link] == best[link[1]] for link in found), sum(counts[link] for link in found), *(groups if a else [None]))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "k", 3, "b") for i, text in enumerate(TEXTS)] + [(None, TEXTS[3], "k", 3, "b"), (13, TEXTS[13], "k", 3, "b")]
    return spark.createDataFrame(rows, "doc_id long, text string, text_key string, n_a int, block string")


def test_alignment_equals_linking_tokens_one_by_one(docs):
    rows = docs.collect()
    key = lambda row: str(tuple(row))
    got = align_tokens(docs, BYTE_LEVEL, PIECES).select("doc_id", *MEASURES, "groups").collect()
    assert sorted(map(tuple, got), key=key) == sorted([(row.doc_id, *found) for row, found in zip(rows, _plain([r.text for r in rows]))], key=key)
    assert sum(row.n_a > 0 for row in got) > 10


def test_no_documents(docs):
    assert align_tokens(docs.where("false"), BYTE_LEVEL, PIECES).collect() == []
    assert [tuple(r) for r in align_tokens(docs.where("doc_id < 2"), BYTE_LEVEL, PIECES).orderBy("doc_id").collect()] == [
        (0, 0, 0, 0, 0, 0, 0, None), (1, 0, 0, 0, 0, 0, 0, None)]


def test_aligning_takes_little_longer_than_tokenizing():
    r = random.Random(4)
    syllables = ["ba", "con", "di", "ment", "ge", "lo", "ter", "re", "sing", "to"]
    texts = [" ".join("".join(r.choices(syllables, k=r.randint(1, 4))) for _ in range(1_000)) for _ in range(75)]
    with open(BYTE_LEVEL, encoding="utf-8") as one, open(PIECES, "rb") as two:
        tokenizers = Aligner(one.read(), two.read())

    def seconds(work):
        start = time.process_time()
        work()
        return time.process_time() - start

    # Taken in turns, so that a busy machine slows both.
    rounds = [(seconds(lambda: list(tokenizers.tokens(texts))), seconds(lambda: tokenizers.align(texts, np.ones(len(texts), np.int64))))
              for _ in range(8)]
    tokenizing, aligning = map(min, zip(*rounds))
    assert aligning < 1.6 * tokenizing
