"""Near duplicates: SetSketch registers, bands, likelihood, exact check."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.anchors import WindowHashes
from ordermart.llm.components import connected_components
from ordermart.llm.passages import word_units
from ordermart.llm.text import saved, text_groups, written

# Registers fall into bands of ROWS. Pairs that agree in two bands are compared; at a similarity of 0.75
# a pair agrees in fewer about twice in a million times.
BANDS, ROWS = 60, 5
BASE, RATE = 1.001, 20.0
BLOCK = 2000  # sets of a band that one task compares with as many others
SLICES, SLICE_BYTES = 40, 8_000_000  # least number of slices of all shingles, and the size from which there are more
_MULTIPLIERS = np.random.default_rng(2024).integers(0, 1 << 31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """Sketch of a set of 64-bit hashes: the least of its exponential values
    for each register, truncated to powers of ``BASE``. The sketch of a union
    is the larger of the two registers everywhere."""
    folded = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    least = np.full(len(_MULTIPLIERS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(folded), 2048):
        least = np.minimum(least, (_MULTIPLIERS[:, None] * folded[None, at:at + 2048]).min(1))
    values = -np.log1p(-(least + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(values) / np.log(BASE)), 0, 65535).astype(np.uint16)


def may_be_similar(higher: np.ndarray, lower: np.ndarray, a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Whether a similarity of ``least`` or more is plausible for pairs of
    sets with ``a`` and ``b`` members, of whose registers so many
    are higher or lower in the first set.

    The joint likelihood of the three counts at ``least`` is held against
    their own best fit; 4.5 standard deviations below it rule a pair out.
    """
    equal = len(_MULTIPLIERS) - higher - lower
    union = (a + b) / (1 + least)
    shares = (np.full(len(equal), least), a / union - least, b / union - least)
    possible = (shares[1] >= -1e-9) & (shares[2] >= -1e-9)  # else the sizes rule it out
    gap = sum(count * np.log(np.maximum(count, 1) / len(_MULTIPLIERS) / np.maximum(share, 2e-3))
              for count, share in zip((equal, higher, lower), shares))
    return possible & ((equal >= least * len(_MULTIPLIERS)) | (2 * gap <= 4.5 ** 2))


def are_similar(one: np.ndarray, two: np.ndarray, least: float) -> bool:
    """Whether two sorted sets have a Jaccard similarity of ``least`` or more."""
    small, large = (one, two) if len(one) < len(two) else (two, one)
    common = np.count_nonzero(large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small)
    return common >= least * (len(one) + len(two) - common)


def _numbers(packed: pd.Series, kind: type) -> np.ndarray:
    return np.stack([np.frombuffer(p, kind) for p in packed])


def _bands_of_several_groups(labelled: DataFrame) -> DataFrame:
    """Rows (band, node, component) of bands with more than one component,
    with the number of nodes in the band."""
    several = (labelled.groupBy("band").agg(F.min("component").alias("one"), F.max("component").alias("other"), F.count("*").alias("nodes"))
                       .where("one != other").select("band", "nodes", F.xxhash64("band").alias("again")))
    return saved(labelled.withColumn("again", F.xxhash64("band")).join(several, ["again", "band"]).drop("again"))


def _in_blocks(bands: DataFrame) -> DataFrame:
    """Deal the nodes of each band into blocks of about ``BLOCK``, and repeat
    them for each pair (low, high) of blocks, which bounds a task's rows."""
    blocks = F.ceil(F.col("nodes") / BLOCK)
    dealt = bands.withColumn("block", F.pmod(F.xxhash64("node"), blocks)).withColumn(
        "with", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    return dealt.select("band", "node", "component", "block", F.least("block", "with").alias("low"),
                        F.greatest("block", "with").alias("high"))


def _shared_with_other_groups(sets: DataFrame, id_type: str) -> DataFrame:
    """How many shingles of each set occur in a set of another component:
    (node, shared). No set of another component has more in common with it.

    Sets (node, component, members) are cut into slices by hash, and each
    slice is counted by itself.
    """
    slices = SLICES + int(sets.agg(F.coalesce(F.sum(F.octet_length("members")), F.lit(0))).first()[0]) // SLICE_BYTES

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for node, component, members in zip(batch["node"], batch["component"], batch["members"]):
                hashes = np.frombuffer(members, np.uint64)
                places = (hashes % np.uint64(slices)).astype(np.int64)
                order = np.argsort(places, kind="stable")
                filled, starts = np.unique(places[order], return_index=True)
                rows += [(int(at), node, component, part.tobytes()) for at, part in zip(filled, np.split(hashes[order], starts[1:]))]
            yield pd.DataFrame(rows, columns=["slice", "node", "component", "members"])

    def count(batch: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(m, np.uint64) for m in batch["members"]]
        owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        group = pd.Series(pd.factorize(batch["component"])[0][owner]).groupby(np.concatenate(parts))
        several = group.transform("min") != group.transform("max")
        return pd.DataFrame({"node": batch["node"], "shared": np.bincount(owner, several, len(parts)).astype(np.int64)})

    return (sets.select("node", "component", "members")
                .mapInPandas(cut, f"slice long, node {id_type}, component {id_type}, members binary")
                .groupBy("slice").applyInPandas(count, f"node {id_type}, shared long")
                .groupBy("node").agg(F.sum("shared").alias("shared")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 5, similarity: float = 0.75) -> DataFrame:
    """Group documents whose sets of ``shingle``-word sequences have a Jaccard
    similarity of ``similarity`` or more, directly or over others.

    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id of the group) and ``kept`` (true for that
    document). A-Z are lower-cased first. A text with fewer words is one
    shingle; a text without words links with nothing and is kept.

    Links are confirmed on the full sets. Equal sets are compared once. A row
    with a null id only joins documents with its very set and is never kept
    beside them; rows that repeat an id share its result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def shingles(group: list[str]) -> Iterator[np.ndarray]:
        hasher = WindowHashes()
        for units in word_units([text.encode().lower().decode() for text in group]):
            yield np.unique(hasher(units, min(shingle, len(units)) or 1))

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, group in text_groups(batch["text"]):
                rows = [(len(s), xxhash.xxh3_128_digest(s.tobytes()), registers(s).tobytes() if len(s) else b"")
                        for s in shingles(group)]
                yield pd.DataFrame(rows, columns=["n_shingles", "set_key", "registers"]).assign(
                    doc_id=batch["doc_id"].iloc[first:first + len(rows)].to_numpy())

    rows = written(texts.mapInPandas(sketch, f"doc_id {id_type}, n_shingles long, set_key binary, registers binary"), "sketches")
    nodes = written(rows.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.max("n_shingles").alias("size"), F.max("registers").alias("registers")), "sets")

    # Sets that agree in bands are candidates. The first set of a band is held against all others.
    # The last six bits of a band's key are its place.
    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.substring("registers", i * 2 * ROWS + 1, F.lit(2 * ROWS))).bitwiseAND(F.lit(-64)).bitwiseOR(i.cast("long")))
    bands = nodes.where("node is not null").select("node", F.explode(keys).alias("band"))
    crowded = (bands.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
                    .where("hub != last").select("band", "hub", F.xxhash64("band").alias("again")))
    members = written(bands.withColumn("again", F.xxhash64("band")).join(crowded, ["again", "band"])
                           .where("node != hub").select("band", "hub", "node"), "bands")
    sketches = nodes.select("node", "size", "registers")

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, group in text_groups(batch["text"]):
                yield pd.DataFrame({"node": batch["doc_id"].iloc[first:first + len(group)].to_numpy(),
                                    "members": [s.tobytes() for s in shingles(group)]})

    candidates = members.select("node").union(members.select("hub")).distinct()
    sets = written(texts.join(candidates, texts["doc_id"] == candidates["node"], "left_semi").dropDuplicates(["doc_id"])
                        .mapInPandas(full_sets, f"node {id_type}, members binary"), "shingles")

    def plausible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            if len(pairs):
                one, two = _numbers(pairs["registers"], np.uint16), _numbers(pairs["b_registers"], np.uint16)
                fits = may_be_similar((one > two).sum(1), (one < two).sum(1), pairs["size"].to_numpy(),
                                      pairs["b_size"].to_numpy(), similarity)
                yield pairs.loc[fits, ["a", "b"]]

    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            yield pairs.loc[[are_similar(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), similarity)
                             for a, b in zip(pairs["a_members"], pairs["b_members"])], ["a", "b"]]

    def estimated(pairs: DataFrame) -> DataFrame:
        side = sketches.select(F.col("node").alias("b"), F.col("size").alias("b_size"), F.col("registers").alias("b_registers"))
        return written(pairs.join(sketches.withColumnRenamed("node", "a"), "a").join(side, "b")
                            .mapInPandas(plausible, f"a {id_type}, b {id_type}"), "pairs")

    def confirmed(pairs: DataFrame) -> DataFrame:
        side = lambda name: sets.select(F.col("node").alias(name), F.col("members").alias(f"{name}_members"))
        return saved(pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(similar, f"a {id_type}, b {id_type}"))

    # Each set is first held against the one it shares most bands with, which
    # joins most groups; then against the first sets of other groups in its bands.
    pairs = saved(members.groupBy(F.col("hub").alias("a"), F.col("node").alias("b")).agg(F.count("*").alias("bands")).where("bands > 1"))
    links = confirmed(estimated(pairs.groupBy("b").agg(F.max_by("a", F.struct("bands", "a")).alias("a"))))
    groups = connected_components(links)
    group_of = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"{name}_group"))
    apart = (pairs.join(group_of("a"), "a", "left").join(group_of("b"), "b", "left")
                  .where(F.coalesce("a_group", "a") != F.coalesce("b_group", "b")).select("a", "b"))
    links = saved(links.union(confirmed(estimated(apart))))
    groups = connected_components(links)

    # Where a band still holds several groups, its other pairs are compared too.
    labelled = members.join(groups, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
    unsettled = _bands_of_several_groups(saved(labelled))
    shared = _shared_with_other_groups(
        sets.join(unsettled.select("node", "component").distinct(), "node"), id_type)

    def across(batch: pd.DataFrame) -> pd.DataFrame:
        sketched, sizes, most = _numbers(batch["registers"], np.uint16), batch["size"].to_numpy(), batch["shared"].to_numpy()
        group, node, block = batch["component"].to_numpy(), batch["node"].to_numpy(), batch["block"].to_numpy()
        apart, place = batch["low"].iloc[0] != batch["high"].iloc[0], batch["band"].iloc[0] & 63
        partners, needed = [node[:0]] * len(batch), np.zeros(len(batch), bool)
        for i in np.flatnonzero(block == batch["low"].iloc[0]):
            other = np.flatnonzero((group != group[i]) & ((block != block[i]) if apart else (np.arange(len(batch)) > i)))
            common = np.minimum(most[i], most[other])
            other = other[common >= similarity * (sizes[i] + sizes[other] - common)]
            higher, lower = sketched[i] > sketched[other], sketched[i] < sketched[other]
            bands = ~(higher | lower).reshape(-1, BANDS, ROWS).any(2)
            # A pair belongs to the first two bands it shares; if one set leads both, they have been compared.
            fits = other[(bands.sum(1) > 1) & (bands[:, :place].sum(1) < 2)
                         & may_be_similar(higher.sum(1), lower.sum(1), np.full(len(other), sizes[i]), sizes[other], similarity)]
            partners[i], needed[i], needed[fits] = node[fits], needed[i] or len(fits) > 0, True
        return batch[["band", "low", "high", "node", "component"]].assign(partners=partners)[needed]

    def similar_partners(batch: pd.DataFrame) -> pd.DataFrame:
        """Similar pairs, as far as they join groups: one link joins two groups, however many pairs they share."""
        hashes = {node: np.frombuffer(m, np.uint64) for node, m in zip(batch["node"], batch["members"])}
        group_of, joined, links = dict(zip(batch["node"], batch["component"])), {}, []

        def group(node: object) -> object:
            found = group_of[node]
            while found in joined:
                found = joined[found]
            group_of[node] = found
            return found

        for a, partners in zip(batch["node"], batch["partners"]):
            for b in partners:
                one, two = group(a), group(b)
                if one != two and are_similar(hashes[a], hashes[b], similarity):
                    joined[two] = one
                    links.append((min(a, b), max(a, b)))
        return pd.DataFrame(links, columns=["a", "b"])

    blocks = ["band", "low", "high"]
    rest = written(_in_blocks(unsettled).join(sketches, "node").join(shared, "node").where(F.col("shared") >= similarity * F.col("size"))
                   .groupBy(blocks).applyInPandas(across, f"band long, low long, high long, node {id_type}, component {id_type}, partners array<{id_type}>"), "partners")
    more = saved(rest.join(sets, "node").groupBy(blocks).applyInPandas(similar_partners, f"a {id_type}, b {id_type}").distinct())
    groups = groups if more.isEmpty() else connected_components(links.union(more))

    named = saved(nodes.join(groups, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id")))
    return (rows.join(named, "set_key", "left")
                .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
                .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
