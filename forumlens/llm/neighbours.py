"""Approximate nearest neighbours from balanced posting lists.

Vectors are gathered into posting lists around centroids. A vector near a border
goes to every list that is almost as close as its own, so a query finds it from
either side. The centroids are few enough to keep in memory as a neighbour graph;
a search walks this graph and reads only lists whose distance is within a ratio of
the nearest one's. The ratio isn't guessed: it is the one that covers the wanted
share of true neighbours in a sample searched by brute force. Where these lists hold
few vectors, the search goes on to the next nearest lists.

Nearness is the inner product. It becomes a distance once every vector is given
one more coordinate that brings all to the same length. Long lists are dealt out
in parts, so a very common vector burdens no single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from forumlens.session import checkpoint_root

SAMPLE = 20_000  # vectors that centroids are fitted on
LEAST_IN_LIST = 100  # vectors in a list on average, before replication
MOST_LISTS = 4096
COPIES, BORDER = 4, 1.15  # lists that may hold a vector, and how much farther than the nearest they may be
DEGREE = 24  # neighbours of a centroid in the graph
COVERED = 0.97  # share of true neighbours in the sample that lists within the ratio hold
SMALLEST = 0.25  # share of the average size below which a list is given up
SPARE = 4  # times the wanted neighbours that the lists read for a query hold at least
FIRST = 2  # lists a query reads before it knows how near others must be
PART = 4096  # vectors of a list that one task compares at a time


@dataclass
class ListIndex:
    """Centroids with their neighbour graph, the longest vector's length, and the ratio for searches."""

    centroids: np.ndarray
    graph: np.ndarray
    longest: float
    ratio: float = 1.0

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors as points of one sphere, on which the nearest point has the largest inner product."""
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(axis=1, keepdims=True)))
        return np.hstack([scaled, rest])

    def near(self, points: np.ndarray, ratio: float) -> np.ndarray:
        """Distances to centroids found by walking the graph; infinite where the walk had no need to go."""
        rows = np.arange(len(points))
        found = np.full((len(points), len(self.centroids)), np.inf)
        starts = np.arange(0, len(self.centroids), max(1, len(self.centroids) // 16))
        found[:, starts] = _distances(points, self.centroids[starts])
        fresh = np.isfinite(found)
        while len(rows):
            ahead = np.where(fresh[rows], found[rows], np.inf)
            best = ahead.argmin(axis=1)
            # A little slack lets the walk cross places from which every step leads away.
            going = ahead[np.arange(len(rows)), best] <= found[rows].min(axis=1) * ratio * 1.05
            rows, best = rows[going], best[going]
            fresh[rows, best] = False
            nexts = self.graph[best]
            new = np.isinf(found[rows[:, None], nexts])
            r, c = np.repeat(rows, new.sum(axis=1)), nexts[new]
            gaps = points[r] - self.centroids[c]
            found[r, c] = np.sqrt((gaps * gaps).sum(axis=1))
            fresh[r, c] = True
        return found


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T))


def _nearest_lists(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate([_distances(points[i:i + 2048], centroids).argmin(axis=1) for i in range(0, len(points), 2048)])


def balanced_centroids(points: np.ndarray, lists: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Means of at most ``lists`` groups of points, none of them much smaller than the average.

    The centroid of a small group moves into a large one and splits it. Groups that
    are still small at the end join their neighbours.
    """
    centroids = points[rng.choice(len(points), lists, replace=False)]
    average = len(points) / lists
    for i in range(rounds):
        own = _nearest_lists(points, centroids)
        order = np.argsort(own, kind="stable")
        used, first = np.unique(own[order], return_index=True)
        centroids[used] = np.add.reduceat(points[order], first, axis=0) / np.diff(np.append(first, len(own)))[:, None]
        sizes = np.bincount(own, minlength=lists)
        small, crowded = np.flatnonzero(sizes < SMALLEST * average), np.flatnonzero(sizes[own] > average)
        if i < rounds // 2 and len(crowded):
            centroids[small] = points[rng.choice(crowded, len(small))]
    return centroids[np.bincount(_nearest_lists(points, centroids), minlength=lists) >= SMALLEST * average]


def build_index(sample: np.ndarray, total: int, longest: float, neighbours: int = 20, seed: int = 5) -> ListIndex:
    """Fit centroids on sampled vectors of a table with ``total`` of them, and measure the search ratio."""
    rng = np.random.default_rng(seed)
    # Half the root: both the lists a query reads and what it compares there grow slower than the table.
    lists = int(max(1, min(MOST_LISTS, total ** 0.5 / 2, total / LEAST_IN_LIST, len(sample))))
    index = ListIndex(np.empty((0, 0)), np.empty((0, 0), int), longest)
    points = index.lift(sample)
    index.centroids = balanced_centroids(points, lists, rng)
    index.graph = np.argsort(_distances(index.centroids, index.centroids), axis=1)[:, :DEGREE]
    chosen = rng.choice(len(sample), min(256, len(sample)), replace=False)
    products = sample[chosen] @ sample.T
    products[np.arange(len(chosen)), chosen] = -np.inf
    true = np.argsort(-products, axis=1)[:, :min(neighbours, len(sample) - 1)]
    asked = _distances(query_points(sample[chosen]), index.centroids)
    holds = lists_of(_distances(points[true.reshape(-1)], index.centroids), BORDER, COPIES)
    by_list = np.repeat(asked, true.shape[1], axis=0) if true.size else np.ones((1, 1))
    by_list = np.maximum(by_list, 1e-9)  # a query may lie on a centroid
    reached = np.where(holds, by_list, np.inf).min(axis=1) / by_list.min(axis=1) if true.size else np.ones(1)
    index.ratio = float(np.quantile(reached, COVERED))
    return index


def query_points(vectors: np.ndarray) -> np.ndarray:
    """Queries as points of the same sphere; their length doesn't change which vectors are nearest."""
    return np.hstack([vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.zeros((len(vectors), 1))])


def lists_of(distances: np.ndarray, ratio: float, most: int | None = None) -> np.ndarray:
    """Which lists lie within ``ratio`` of the nearest, at most so many of them."""
    within = distances <= distances.min(axis=1, keepdims=True) * ratio + 1e-12
    if most and most < distances.shape[1]:
        within &= distances <= np.partition(distances, most - 1, axis=1)[:, most - 1:most]
    return within


def widen(taken: np.ndarray, points: np.ndarray, centroids: np.ndarray, held: np.ndarray, least: int) -> np.ndarray:
    """``taken`` lists and, where they hold fewer than ``least`` vectors, the next nearest until they do."""
    short = np.flatnonzero(taken @ held < least)
    order = np.argsort(_distances(points[short], centroids), axis=1)
    row, place = np.nonzero(np.cumsum(held[order], axis=1) - held[order] < least)
    taken = taken.copy()
    taken[short[row], order[row, place]] = True
    return taken


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def few_of_equal(rows: DataFrame, most: int) -> DataFrame:
    """Each id once and, of vectors that are equal, the ``most`` smallest ids: others can't be among the nearest."""
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return rows.distinct().withColumn("place", smallest).where(F.col("place") <= most).drop("place")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors found for every query, by largest inner product.

    Both tables have ``vec_id`` and ``embedding`` (array of numbers); other columns
    are ignored. A query's own id is no neighbour of it. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double
    precision; ties go to the smaller id. Null, zero and non-finite vectors, those
    with a null id and those of another length than most take no part. Of repeated
    rows each id is returned once.

    Equal queries are searched once. A search reads the nearest lists first; from the
    others it takes only vectors that are at least as near as the last one it needs.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    clean = [t.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
             .where(F.col("vec_id").isNotNull() & usable(F.col("vector"))) for t in (vectors, queries)]
    widths = clean[0].groupBy(F.size("vector").alias("width")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("square"))
    widths = sorted(widths.collect(), key=lambda r: (-r.n, r.width))
    if not widths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, _, square = widths[0]
    rows, asked = [t.where(F.size("vector") == width) for t in clean]
    rows = few_of_equal(rows, k + 1).checkpoint()
    total = rows.count()
    chance = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(min(1.0, SAMPLE / total) * (1 << 30))
    sample = rows.where(chance).toArrow() if total > 1 else rows.toArrow()
    sample = sample if len(sample) else rows.limit(1).toArrow()
    ids, sampled = sample["vec_id"].to_numpy(), _matrix(sample["vector"].combine_chunks())
    index = spark.sparkContext.broadcast(build_index(sampled[np.argsort(ids)], total, square ** 0.5, k))

    posted = rows.mapInArrow(_lists(index), "list int, nearest boolean, vec_id long, vector array<double>").checkpoint()
    # Each vector counts in its nearest list only, so that lists read together hold at least the sum.
    sizes = posted.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"),
                                       F.count_if("nearest").alias("held")).collect()
    held = np.zeros(len(index.value.centroids), np.int64)
    held[[r.list for r in sizes]] = [r.held for r in sizes]
    parts = F.broadcast(spark.createDataFrame([(r.list, r.parts) for r in sizes], "list int, parts int"))
    dealt = (posted.join(parts, "list")
             .select("list", F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part"),
                     F.lit(False).alias("asks"), "vec_id", F.lit(0.0).alias("least"), "vector"))

    def search(wanted: DataFrame, first: bool) -> DataFrame:
        """The best ``k + 1`` of every list that is read, if they reach ``least``."""
        probes = (wanted.mapInArrow(_lists_to_read(index, held, SPARE * k + 1, first),
                                    "list int, vec_id long, least double, vector array<double>")
                  .join(parts, "list").select("list", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"),
                                              F.lit(True).alias("asks"), "vec_id", "least", "vector"))
        return (dealt.unionByName(probes).repartition("list", "part").sortWithinPartitions("list", "part", "asks")
                .mapInArrow(_compare(k + 1), "query_id long, vec_id long, score double"))

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)

    wanted = asked.groupBy("vector").agg(F.min("vec_id").alias("vec_id")).checkpoint()
    near = best(search(wanted.select("vec_id", F.lit(float("-inf")).alias("least"), "vector"), first=True)).checkpoint()
    reached = near.where(F.col("rank") == k + 1).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    further = wanted.join(reached, "vec_id", "left").select(
        "vec_id", F.coalesce("least", F.lit(float("-inf"))).alias("least"), "vector")
    found = best(near.drop("rank").unionByName(search(further, first=False)))
    ranked = found.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("found"))
    answers = wanted.join(ranked, F.col("vec_id") == F.col("query_id")).select("vector", "found").checkpoint()
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, k)
    return (asked.distinct().withColumnRenamed("vec_id", "query_id").join(answers, "vector")
            .select("query_id", F.posexplode(others).alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(index):
    """Lists that store each vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built = index.value
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                distances = built.near(built.lift(_matrix(part.column(1))), BORDER)
                row, chosen = np.nonzero(lists_of(distances, BORDER, COPIES))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(chosen, pa.int32()), pa.array(chosen == distances.argmin(axis=1)[row]),
                     part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row))],
                    names=["list", "nearest", "vec_id", "vector"])
    return run


def _lists_to_read(index, held: np.ndarray, least: int, first: bool):
    """Lists that are read for each query: the ``FIRST`` nearest, or all others that it needs.

    ``held`` tells how many vectors each list has; together they hold at least ``least``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built = index.value
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                points = query_points(_matrix(part.column(2)))
                distances = built.near(points, built.ratio)
                taken = widen(lists_of(distances, built.ratio), points, built.centroids, held, least)
                last = min(FIRST, distances.shape[1]) - 1
                nearest = distances <= np.partition(distances, last, axis=1)[:, [last]]
                taken &= nearest == first
                row, chosen = np.nonzero(taken)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(chosen, pa.int32()), *[part.column(i).take(pa.array(row)) for i in range(3)]],
                    names=["list", "vec_id", "least", "vector"])
    return run


def _compare(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, vectors = None, [], []
        for batch in batches:
            lists, parts, asks, names, least = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(5)]
            rows = _matrix(batch.column(5))
            edges = np.flatnonzero((np.diff(lists) != 0) | (np.diff(parts) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for a, b in zip([0, *edges], [*edges, batch.num_rows]):
                if a == b:
                    continue
                if (lists[a], parts[a]) != key:
                    key, ids, vectors = (lists[a], parts[a]), [], []
                if not asks[a]:
                    ids.append(names[a:b])
                    vectors.append(rows[a:b])
                elif ids:
                    ids, vectors = [np.concatenate(ids)], [np.concatenate(vectors)]
                    for i in range(a, b, 256):
                        j = min(b, i + 256)
                        yield _nearest_in(names[i:j], rows[i:j], least[i:j], ids[0], vectors[0], k)
    return run


def _nearest_in(query_ids, queries, least, ids, vectors, k: int) -> pa.RecordBatch:
    """The k nearest of one block for each query, if their products reach ``least``.

    Products of equal vectors are equal to the last bit.
    """
    rough = queries @ vectors.T
    if rough.shape[1] > k:
        least = np.maximum(least, np.partition(rough, -k, axis=1)[:, -k])
    slack = 1e-9 * np.maximum(1.0, np.abs(np.where(np.isfinite(least), least, 0)))
    row, close = np.nonzero(rough >= (least - slack)[:, None])
    exact = (vectors[close] * queries[row]).sum(axis=1)
    order = np.lexsort((ids[close], -exact, row))
    row, close, exact = row[order], close[order], exact[order]
    first = np.searchsorted(row, np.arange(len(queries)))
    top = np.arange(len(row)) - first[row] < k
    return pa.RecordBatch.from_arrays(
        [pa.array(query_ids[row[top]], pa.int64()), pa.array(ids[close[top]], pa.int64()), pa.array(exact[top], pa.float64())],
        names=["query_id", "vec_id", "score"])
