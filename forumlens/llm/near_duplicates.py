"""Near-duplicate documents by circulant MinHash.

A signature needs many random orders of all shingles. Here two permutations
give them all: the first scatters the shingles, and the second, shifted by one
place for each coordinate, ranks them. A shingle's ranks under all shifts lie
side by side in memory, so a signature is the minimum of a few rows.

Documents with equal shingle sets are first reduced to one. Signatures are cut
into bands; sets that agree on a whole band are candidates. Each candidate is first
compared with one other, the smallest of those it shares a band with and most like
it. That connects most groups of near copies, however large, at one comparison a text.
Families in which candidates are still apart are then examined pair by pair, by a
bound on the overlap first and then by the full sets. Large families are dealt out
as pairs of blocks, so no task holds a whole one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from forumlens.llm.batches import map_columns
from forumlens.llm.components import connected_components
from forumlens.llm.shingles import mix, shingle_sets
from forumlens.session import checkpoint_root

PLACES = 1 << 20
BANDS, ROWS = 45, 6  # a pair at similarity 0.8 shares no band with probability 1.1e-6
SHARES = 256  # parts of a shingle set, by hash, whose sizes bound how much two sets can share
BLOCK = 512  # documents of a family in one block
_ranks: tuple[np.ndarray, np.ndarray] | None = None


def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and for each place its ranks under all shifts of the other one."""
    global _ranks
    if _ranks is None:
        rng = np.random.default_rng(7)
        scatter = rng.permutation(PLACES).astype(np.int32)
        order = rng.permutation(PLACES).astype(np.uint32)
        around = np.concatenate([order, order[:BANDS * ROWS - 1]])
        _ranks = scatter, np.lib.stride_tricks.sliding_window_view(around, BANDS * ROWS)
    return _ranks


def signature(shingles: np.ndarray) -> np.ndarray:
    """All coordinates for one non-empty shingle set."""
    scatter, ranks = _permutations()
    places = scatter[(shingles >> np.uint64(44)).astype(np.int32)]
    lowest = ranks[places[:1024]].min(axis=0)
    for start in range(1024, len(places), 1024):
        np.minimum(lowest, ranks[places[start:start + 1024]].min(axis=0), out=lowest)
    return lowest


def _fingerprints(size: int):
    def build():
        step = np.uint64(0x9E3779B97F4A7C15)
        salt = np.arange(BANDS, dtype=np.uint64) * step

        def work(ids, texts):
            sets = shingle_sets(texts, size)
            bands = []
            for s in sets:
                if len(s):
                    keys = salt.copy()
                    for column in signature(s).reshape(BANDS, ROWS).T:
                        keys = mix(keys * step + column)
                    bands.append(keys.view(np.int64))
                else:
                    bands.append(np.empty(0, np.int64))
            keys = [set_key(s) for s in sets]
            return ids, [len(s) for s in sets], [k[0] for k in keys], [k[1] for k in keys], bands
        return work
    return build


def set_key(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a shingle set: two sums over its scrambled hashes."""
    sums = mix(shingles).sum(dtype=np.uint64), mix(shingles ^ np.uint64(0xA5A5A5A55A5A5A5A)).sum(dtype=np.uint64)
    return tuple(int(s.view(np.int64)) for s in sums)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets overlap.

    Two documents are linked if at least ``percent`` of the union of their
    sets of ``shingle_words``-word shingles is shared. Reads ``doc_id`` and
    ``text``; other columns are ignored. Returns one row per row of ``docs``:

    * ``doc_id``, ``n_shingles`` (size of the set);
    * ``component_id``: smallest doc_id reachable over links, itself included;
    * ``kept``: whether that is the document itself.

    Null and empty texts, and texts of white space alone, have no shingles and
    are linked with nothing. Repeated texts are linked; among rows with one id
    and one text all are ``kept``. A row with a null id is never linked and has
    a null ``component_id`` and ``kept`` false.
    """
    checkpoint_root(docs.sparkSession)
    prints = map_columns(docs.select("doc_id", "text"), _fingerprints(shingle_words),
                         "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>").checkpoint()
    usable = prints.where("n_shingles > 0 and doc_id is not null")
    sets = usable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    candidates = _candidates(sets)
    linked = connected_components(_links_to_hubs(docs, candidates, shingle_words, percent))
    more = _links_in_families(docs, candidates, linked, shingle_words, percent)
    found = connected_components(linked.toDF("a", "b").unionByName(more))
    groups = (sets.select("set_a", "set_b", "first_id")
              .join(found, F.col("first_id") == F.col("node"), "left")
              .select("set_a", "set_b", F.coalesce("component", "first_id").alias("group_id")))
    known = F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id"))
    return (prints.drop("bands").join(groups, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", known.alias("component_id"),
                    F.coalesce(known == F.col("doc_id"), F.lit(False)).alias("kept")))


def _candidates(sets: DataFrame) -> DataFrame:
    """Each set with the smallest set of every band it shares, its hubs: ``node``, ``hub``, ``bands`` shared."""
    banded = sets.select(F.col("first_id").alias("node"), F.explode("bands").alias("band"))
    hubs = (banded.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n"))
            .where("n > 1").drop("n"))
    return (banded.join(hubs, "band").where("node != hub")
            .groupBy("node", "hub").agg(F.count("*").alias("bands")).checkpoint())


def _links_to_hubs(docs: DataFrame, candidates: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between documents and the hub that each shares most bands with."""
    nearest = candidates.groupBy("node").agg(F.max_by("hub", F.struct("bands", -F.col("hub"))).alias("hub"))
    parts = nearest.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    around = nearest.join(parts, "hub").select(
        "node", F.col("hub").alias("family"), F.pmod(F.xxhash64("node"), "parts").cast("int").alias("one"), F.lit(1).alias("block"))
    centres = parts.select(F.col("hub").alias("node"), F.col("hub").alias("family"),
                           F.explode(F.expr("sequence(0, parts - 1)")).alias("one"), F.lit(0).alias("block"))
    # No block has the number -1, so a group compares its two blocks: the hub, and the documents around it.
    return _links(docs, around.unionByName(centres).withColumn("two", F.lit(-1)), shingle_words, percent)


def _links_in_families(docs: DataFrame, candidates: DataFrame, linked: DataFrame, shingle_words: int,
                       percent: int) -> DataFrame:
    """Links that connect, within every family, all that any links connect and ``linked`` does not yet.

    A family holds all documents that shared bands connect. Its largest linked
    group is compared with the other documents, but not within itself.
    """
    families = connected_components(candidates.select("node", "hub")).withColumnRenamed("component", "family")
    members = (families.join(linked, "node", "left")
               .select("node", "family", F.coalesce("component", "node").alias("linked")))
    sizes = (members.groupBy("family", "linked").agg(F.count("*").alias("n")).groupBy("family")
             .agg(F.max_by("linked", F.struct("n", -F.col("linked"))).alias("largest"),
                  F.max("n").alias("n_largest"), F.sum("n").alias("n")).where("n > n_largest"))
    small = F.col("n") <= BLOCK  # the whole family is one block
    sizes = sizes.select("family", "largest",
                         F.when(small, 1).otherwise(F.ceil((F.col("n") - F.col("n_largest")) / BLOCK)).cast("int").alias("others"),
                         F.when(small, 0).otherwise(F.ceil(F.col("n_largest") / BLOCK)).cast("int").alias("own"))
    inside = (F.col("linked") == F.col("largest")) & (F.col("own") > 0)
    spread = F.xxhash64("node")
    block = F.when(inside, F.col("others") + F.pmod(spread, "own")).otherwise(F.pmod(spread, "others")).cast("int")
    last = F.when(inside, F.col("others")).otherwise(F.col("others") + F.col("own")) - 1
    places = (members.join(sizes, "family").select("node", "family", block.alias("block"), F.explode(F.sequence(F.lit(0), last)).alias("with"))
              .select("node", "family", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("two"), "block"))
    return _links(docs, places, shingle_words, percent)


def _links(docs: DataFrame, places: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links found by comparing texts in groups ``family``, ``one``, ``two``; those of one ``block`` only if it is both."""
    keys = ["family", "one", "two"]
    return (docs.select("doc_id", "text").join(places, F.col("doc_id") == F.col("node"))
            .select(*keys, "block", "doc_id", "text").distinct()
            .repartition(*keys).sortWithinPartitions(*keys, "doc_id")
            .mapInArrow(_search(shingle_words, percent), "a long, b long"))


def _search(shingle_words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, group = None, []
        for batch in batches:
            for row in zip(*[column.to_pylist() for column in batch.columns]):
                if row[:3] != key:
                    if len(group) > 1:
                        yield _as_batch(linked_pairs(group, shingle_words, percent))
                    key, group = row[:3], []
                group.append((row[3] if row[1] != row[2] else None, row[4], row[5]))
        if len(group) > 1:
            yield _as_batch(linked_pairs(group, shingle_words, percent))
    return run


def _as_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], names=["a", "b"])


def linked_pairs(group: list[tuple], shingle_words: int, percent: int) -> list[tuple[int, int]]:
    """Links among (block, id, text) rows that join all that are connected; none between rows of one block.

    Rows whose block is null are all compared with each other. Pairs that are
    already connected are skipped, so copies cost about one comparison each.
    """
    blocks, ids, texts = zip(*group)
    sets = shingle_sets(list(texts), shingle_words)
    sizes = np.array([len(s) for s in sets])
    shares = np.stack([np.bincount((s % np.uint64(SHARES)).astype(np.int64), minlength=SHARES) for s in sets])
    apart = np.array([-1 if b is None else b for b in blocks])
    leader = list(range(len(group)))

    def find(x: int) -> int:
        while leader[x] != x:
            leader[x] = x = leader[leader[x]]
        return x

    pairs = []
    for a in range(len(group) - 1):
        rest = np.arange(a + 1, len(group))
        small, large = np.minimum(sizes[a], sizes[rest]), np.maximum(sizes[a], sizes[rest])
        rest = rest[(100 * small >= percent * large) & (small > 0) & ((apart[rest] != apart[a]) | (apart[rest] < 0))]
        # Sets share no more shingles than their parts could: this bounds the overlap, so no link is missed.
        most = np.minimum(shares[rest], shares[a]).sum(axis=1)
        order = np.argsort(-most, kind="stable")
        order = order[(100 + percent) * most[order] >= percent * (sizes[a] + sizes[rest[order]])]
        rest = rest[order]
        for b in rest.tolist():
            if find(a) != find(b) and similar(sets[a], sets[b], percent):
                leader[find(b)] = find(a)
                pairs.append((ids[a], ids[b]))
    return pairs


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    places = np.minimum(np.searchsorted(b, a), len(b) - 1)
    shared = int((b[places] == a).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)
