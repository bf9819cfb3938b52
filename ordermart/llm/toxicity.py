"""Toxicity scores from gradient-boosted trees over a few dense features.

The lexicon, the trees and the isotonic calibration are fitted on a bounded
sample of labelled documents; scoring then reads every whole text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.text import saved

SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine deiner ihr euch tú tu te ti tus "
                          "usted ustedes vos vosotros toi ton ta tes vous votre vos".split())
# Common insults; most of the lexicon is learned from the labels.
INSULTS = frozenset("idiot moron stupid loser scum pathetic worthless clown trash disgusting dumb imbecile "
                    "dummkopf trottel abschaum versager imbécile crétin connard idiota imbécil estúpido basura".split())
# Signs and digits written in place of letters.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
MARKS = ".,;:!?\"'()[]|*#%&…"
# The calibration sees each labelled text under trees fitted on the other parts.
PARTS = 3
# What a word can be, as bits.
INSULT, YOU, CAPITALS, EXCLAIMED, DISGUISED, HIDDEN_INSULT = (1 << i for i in range(6))
FEATURES = ("insults", "insult_density", "insults_together", "insults_near_you", "hidden_insult_density",
            "capitals", "exclamations", "disguises", "length")


def stems(word: str) -> set[str]:
    """The word and its first four and five letters, as lexicon entries."""
    return {word, *(word[:n] + "-" for n in (4, 5) if len(word) > n)}


class WordKinds(dict):
    """Bits of each word, worked out once for a word."""

    def __init__(self, lexicon: frozenset[str]) -> None:
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> int:
        bare = word.strip(MARKS)
        plain, bits = bare.lower(), 0
        if not self.lexicon.isdisjoint(stems(plain)):
            bits |= INSULT
        if plain in SECOND_PERSON:
            bits |= YOU
        if len(bare) > 1 and bare.isupper():
            bits |= CAPITALS
        if "!" in word[len(word.rstrip(MARKS)):]:
            bits |= EXCLAIMED
        if plain and not plain.isalpha() and not plain.isdigit() and any(map(str.isalpha, plain)):
            bits |= DISGUISED
            if not self.lexicon.isdisjoint(stems("".join(filter(str.isalpha, plain.translate(DISGUISES))))):
                bits |= HIDDEN_INSULT
        self[word] = bits
        return bits


def features(text: str | None, kinds: WordKinds) -> list[float]:
    """The values of ``FEATURES`` for one text; all 0 without words."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    bits = np.fromiter(map(kinds.__getitem__, words), np.uint8, len(words))
    share = lambda kind: 100 * np.count_nonzero(bits & kind) / len(words)
    insults = np.flatnonzero(bits & (INSULT | HIDDEN_INSULT))
    together = near = 0
    if len(insults):
        together = int((np.searchsorted(insults, insults + 100) - np.arange(len(insults))).max())
        you = np.flatnonzero(bits & YOU)
        near = int((np.searchsorted(you, insults + 6) > np.searchsorted(you, insults - 5)).sum())
    return [float(len(insults)), share(INSULT | HIDDEN_INSULT), float(together), float(near), share(HIDDEN_INSULT),
            share(CAPITALS), share(EXCLAIMED), share(DISGUISED), float(np.log(len(words)))]


def _count_stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for toxic, text in zip(batch["toxic"], batch["text"]):
            found = {word.strip(MARKS).lower() for word in text.split()}
            counts[toxic].update(set().union(*map(stems, found)))
        yield pd.DataFrame([(stem, n, counts[0][stem]) for stem, n in counts[1].items() if stem] +
                           [(stem, 0, n) for stem, n in counts[0].items() if stem and stem not in counts[1]],
                           columns=["stem", "toxic", "clean"])


def learn_lexicon(labelled: DataFrame, most: int = 500) -> frozenset[str]:
    """Common insults, and stems that mark toxic texts among rows (text,
    toxic): in 0.5 % of the toxic texts at least, and nine times as common
    there as elsewhere."""
    sizes = labelled.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    if not sizes["toxic"]:
        return INSULTS
    rate = F.col("toxic") / sizes["toxic"]
    counts = (labelled.select("toxic", F.coalesce("text", F.lit("")).alias("text"))
                      .mapInPandas(_count_stems, "stem string, toxic long, clean long")
                      .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                      .where((F.col("toxic") >= 3) & (rate >= 0.005)
                             & (rate >= 9 * (F.col("clean") + 1) / (sizes["clean"] + 1))))
    return INSULTS.union(row["stem"] for row in counts.orderBy(F.desc("toxic"), "stem").limit(most).collect())


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   most_labelled: int = 20_000, threshold: float = 0.7) -> DataFrame:
    """Score every text with a model fitted on ``labels`` (doc_id, toxic).

    At most ``most_labelled`` labelled documents, drawn by a hash of their
    ids, are used for fitting: trees on all of them, and the calibration on
    scores from trees that hadn't seen the text. Returns one row per input row: ``doc_id``,
    ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    A null text counts as empty and is scored like any text without words.
    Labels that are null, or without a document, are ignored. If the labels
    don't hold both classes, every score is the share of toxic ones (0
    without labels). Rows with equal texts get equal scores.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sample = saved(labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
                         .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
                         .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled))
    lexicon = learn_lexicon(texts.join(F.broadcast(sample), "doc_id"))

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kinds = WordKinds(lexicon)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                rows.append(features(text, kinds))
                if len(kinds) > 1_000_000:
                    kinds.clear()
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "features": rows})

    id_type = texts.schema["doc_id"].dataType.simpleString()
    vectors = lambda df: df.withColumn("features", array_to_vector("features"))
    measured = saved(texts.withColumn("text_hash", F.xxhash64("text")).mapInPandas(
        featured, f"doc_id {id_type}, text_hash long, features array<double>"))
    # Copies of a text share a part, so that no trees have seen what they are held against.
    # A class is ranked in one task: at most ``most_labelled`` rows.
    part = F.dense_rank().over(Window.partitionBy("toxic").orderBy("row.text_hash")) + F.col("toxic")
    known = saved(vectors(measured.join(F.broadcast(sample), "doc_id")
                                  .groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.max(F.struct("text_hash", "features")).alias("row"))
                                  .select("toxic", "row.features", (part % PARTS).alias("part"))).coalesce(2))
    toxic, total = known.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not 0 < toxic < total:
        scores = measured.withColumn("score", F.lit(toxic / total if total else 0.0))
    else:
        fit = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=1).fit
        chance = lambda trees, df: trees.transform(df).withColumn("chance", vector_to_array("probability")[1])
        unseen = [chance(fit(known.where(F.col("part") != i)), known.where(F.col("part") == i)) for i in range(PARTS)]
        calibration = IsotonicRegression(featuresCol="chance", labelCol="toxic", predictionCol="score").fit(
            reduce(DataFrame.union, unseen).select("chance", F.col("toxic").cast("double").alias("toxic")))
        scores = calibration.transform(chance(fit(known), vectors(measured)))
    return scores.select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
