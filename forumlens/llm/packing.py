"""Pack tokenised documents into as few fixed-length sequences as possible.

How many pieces there are of each length decides the packing; which document a
piece comes from doesn't. So the search works on a histogram, which has at most
one entry per length, however large the corpus is. It is a bin completion: the
best-fit packing comes first, and if it takes more sequences than a lower bound,
branch and bound looks for a better one. A branch completes a sequence with the
longest piece left and uses that filling as often as the histogram allows, then
less often. Only undominated fillings are tried, those that waste least first, and
a branch is left when the room it must waste is too much to beat the best packing
so far. Nor is a filling tried that an exchange of pieces turns into one tried before. Which sums the pieces can reach is kept as bits of whole numbers, so no
filling is tried in vain. Every piece then finds its place from its rank among the
pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from forumlens.llm.batches import map_columns
from forumlens.llm.bpe import read_definition, vocabulary
from forumlens.session import checkpoint_root

CAPACITY = 4096
SEPARATOR = 1  # id that ends every document
WORDS_KEPT = 800_000  # words that a worker remembers the ids of; fewer need less memory and more time
STEPS = 20_000  # branches after which the best packing so far is taken: the search for the very best can take for ever
SHARES = 256  # parts in which pieces of one length are ranked

Place = tuple[int, int, int, int, int, int]  # length, first rank, ranks, uses per sequence, first sequence, offset


def pieces(docs: DataFrame, capacity: int = CAPACITY, vocabulary_path: str | None = None,
           words_kept: int = WORDS_KEPT) -> DataFrame:
    """Token pieces of every document: its ids and a separator, cut only where longer than ``capacity``."""
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(vocabulary_path))
    end = np.array([SEPARATOR], "<u4").tobytes()

    def build():
        model = vocabulary(definition.value, words_kept)

        def work(ids, texts):
            found = []
            for doc_id, text in zip(ids, texts):
                data = model.encode(text) + end
                for i, start in enumerate(range(0, len(data), 4 * capacity)):
                    cut = data[start:start + 4 * capacity]
                    found.append((doc_id, i, start // 4, len(cut) // 4, zlib.crc32(cut)))
            return list(zip(*found)) or [[]] * 5
        return work

    return map_columns(docs.select("doc_id", "text"), build,
                       "doc_id long, piece int, start long, length long, ids_crc32 long")


def sums(reached: int, length: int, n: int, capacity: int) -> int:
    """Bits of all sums up to ``capacity`` once up to ``n`` pieces of ``length`` may join those in ``reached``."""
    n, step = min(n, capacity // length), 1
    while n > 0:
        taken = min(step, n)
        reached |= reached << taken * length
        n, step = n - taken, 2 * step
    return reached & (2 << capacity) - 1


def best_fit(histogram: dict[int, int], capacity: int) -> tuple[int, list[Place]]:
    """Sequences and places when every piece, longest first, joins the fullest sequence that has room for it."""
    places, rooms, alike, sequences = [], [], {}, 0  # alike: runs of sequences with the same room
    for length in sorted(histogram, reverse=True):
        used, left = 0, histogram[length]
        while left:
            i = bisect_left(rooms, length)
            if i < len(rooms):
                room = rooms[i]
                first, n = alike[room].pop()
                if not alike[room]:
                    del alike[room], rooms[i]
            else:
                room, first, n = capacity, sequences, max(1, left // (capacity // length))
                sequences += n
            uses = min(room // length, left)
            times = min(n, left // uses)
            places.append((length, used, uses * times, uses, first, capacity - room))
            used, left = used + uses * times, left - uses * times
            for rest, start, count in ((room - uses * length, first, times), (room, first + times, n - times)):
                if count and rest:
                    if rest not in alike:
                        insort(rooms, rest)
                    alike.setdefault(rest, []).append((start, count))
    return sequences, places


class Stock:
    """Pieces not yet placed: how many there are of each length, and which sums they can reach."""

    def __init__(self, histogram: dict[int, int], capacity: int):
        self.counts, self.lengths, self.capacity = dict(histogram), sorted(histogram), capacity
        self.reach, self.full = [1], (2 << capacity) - 1  # bit s of reach[i]: pieces of the first i lengths can add up to s

    def take(self, filling: dict[int, int], times: int) -> None:
        """Take the pieces of ``times`` such fillings; put them back if it is negative."""
        for length, n in filling.items():
            before, most, i = self.counts[length], self.capacity // length, bisect_left(self.lengths, length)
            now = self.counts[length] = before - n * times
            if min(before, most) != min(now, most):
                del self.reach[i + 1:]
            if not before:
                self.lengths.insert(i, length)
            elif not now:
                del self.lengths[i]

    def reached(self, i: int) -> int:
        while len(self.reach) <= i and self.reach[-1] != self.full:
            length = self.lengths[len(self.reach) - 1]
            self.reach.append(sums(self.reach[-1], length, self.counts[length], self.capacity))
        return self.reach[min(i, len(self.reach) - 1)]

    def wasted(self) -> int:
        """Room that stays empty in any packing: beside a piece of over half a sequence only short ones fit."""
        waste = short = i = 0
        for length in reversed(self.lengths):
            if 2 * length <= self.capacity:
                break
            while self.lengths[i] <= self.capacity - length:
                short += self.lengths[i] * self.counts[self.lengths[i]]
                i += 1
            short -= (self.capacity - length) * self.counts[length]
            if short < 0:
                waste, short = waste - short, 0
        return waste

    def fillings(self, waste: int) -> Iterator[tuple[dict[int, int], int]]:
        """Undominated ways to complete a sequence with the longest piece, and the room they leave, at most ``waste``.

        Those that leave least come first; of these, the ones with the longest pieces.
        The pieces may change between two fillings if they are put back before the next.
        """
        longest = self.lengths[-1]
        space = self.capacity - longest
        top = bisect_right(self.lengths, space)
        within = 1
        if top:
            length = self.lengths[top - 1]
            within = sums(self.reached(top - 1), length, self.counts[length] - (length == longest), space)
        for rest in range(min(space, waste) + 1):
            if within >> space - rest & 1:
                for filling in self._adding_up(space - rest, top, longest):
                    yield {longest: filling.pop(longest, 0) + 1, **filling}, rest

    def _adding_up(self, total: int, i: int, longest: int) -> Iterator[dict[int, int]]:
        """Choices among the first ``i`` lengths that add up to ``total``, which they are known to reach."""
        if not total:
            yield {}
            return
        i = min(i, bisect_right(self.lengths, total))
        while i:
            length = self.lengths[i - 1]
            for n in range(min(self.counts[length] - (length == longest), total // length), 0, -1):
                if self.reached(i - 1) >> total - n * length & 1:
                    for others in self._adding_up(total - n * length, i - 1, longest):
                        yield {length: n, **others}
            i -= 1
            if not self.reached(i) >> total & 1:
                return

    def dominated(self, filling: dict[int, int], rest: int) -> bool:
        """Whether one longer piece could stand for some of those beside the longest, which then fit where it would."""
        some, several = 1, 0  # bits of the sums of any pieces, and of two or more
        for length, n in filling.items():
            for _ in range(n - (length == self.lengths[-1])):
                several |= (several | some & ~1) << length
                some |= some << length
        near, width = some << 1, 1  # sums that are up to ``rest`` too small
        while width < rest:
            near |= near << min(width, rest - width)
            width *= 2
        better = several | near if rest else several
        space = self.capacity - self.lengths[-1]
        return any(better >> length & 1 for length in self.lengths[:bisect_right(self.lengths, space)]
                   if self.counts[length] > filling.get(length, 0))


@dataclass
class Branch:
    """Sequences with the longest piece left: the filling in use, how often, and what was tried before it."""

    fillings: Iterator[tuple[dict[int, int], int]]
    filling: dict[int, int] = field(default_factory=dict)
    times: int = 0
    rest: int = 0
    tried: set[frozenset] = field(default_factory=set)
    done: list[dict[int, int]] = field(default_factory=list)  # pieces beside the longest in the fillings used before


def plan(histogram: dict[int, int], capacity: int = CAPACITY, steps: int = STEPS) -> list[Place]:
    """Places for all pieces in the fewest sequences, or in the fewest found after ``steps`` branches."""
    stock = Stock({length: n for length, n in histogram.items() if n}, capacity)
    total = sum(length * n for length, n in stock.counts.items())
    fewest, places = best_fit(stock.counts, capacity)
    least = -(-(total + stock.wasted()) // capacity)
    path, tried, lost = [Branch(stock.fillings((fewest - 1) * capacity - total))] if fewest > least else [], set(), 0
    while path and fewest > least and steps:
        steps -= 1
        branch = path[-1]
        if branch.times:  # all packings with so many of these sequences are done; go on with one fewer
            stock.take(branch.filling, -branch.times)
            lost -= branch.rest * branch.times
            branch.times -= 1
            if not branch.times:
                longest = max(branch.filling)
                branch.done.append({**branch.filling, longest: branch.filling[longest] - 1})
        spare = (fewest - 1) * capacity - total - lost  # room to waste in a packing that beats the best
        if not branch.times:
            branch.filling, branch.rest = next(branch.fillings, ({}, 0))
            key = frozenset(branch.filling.items())
            if not key or branch.rest > spare:
                tried -= branch.tried
                path.pop()
                continue
            if key in tried or exchangeable(branch.filling, path[:-1]) or stock.dominated(branch.filling, branch.rest):
                continue
            tried.add(key)
            branch.tried.add(key)
            branch.times = min(stock.counts[length] // n for length, n in branch.filling.items())
            if branch.rest:
                branch.times = min(branch.times, spare // branch.rest)
        stock.take(branch.filling, branch.times)
        lost += branch.rest * branch.times
        spare -= branch.rest * branch.times
        if not stock.lengths:
            fewest, places = sum(b.times for b in path), placed(path)
        elif stock.wasted() <= spare:
            path.append(Branch(stock.fillings(spare)))
    return places


def exchangeable(filling: dict[int, int], path: list[Branch]) -> bool:
    """Whether ``filling`` holds all pieces that a branch of ``path`` has tried beside its longest piece.

    Exchanged with those that stand there now, which are no longer in all, they give a packing already covered.
    """
    return any(all(filling.get(length, 0) >= n for length, n in others.items())
               for branch in path if branch.done for others in branch.done)


def placed(path: list[Branch]) -> list[Place]:
    """Places of all pieces when the filling of each branch is used as often as it says."""
    places, used, sequence = [], Counter(), 0
    for branch in path:
        offset = 0
        for length, n in branch.filling.items():
            places.append((length, used[length], n * branch.times, n, sequence, offset))
            offset += n * length
            used[length] += n * branch.times
        sequence += branch.times
    return places


def pack(docs: DataFrame, capacity: int = CAPACITY, vocabulary_path: str | None = None,
         words_kept: int = WORDS_KEPT) -> DataFrame:
    """Place every token of ``docs`` in sequences of at most ``capacity`` tokens.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (place
    in the sequence; there are no gaps). Null and empty texts have only the
    separator. Repeated rows and null ids are packed like any others.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    share = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SHARES)).alias("share")
    cut = pieces(docs, capacity, vocabulary_path, words_kept).select("*", share).checkpoint()
    shares = cut.groupBy("length", "share").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in shares.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece")
    ranked = (cut.withColumn("place", F.row_number().over(within) - 1).join(shares, ["length", "share"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("place") + F.col("before")).alias("rank")))
    places = spark.sparkContext.broadcast(np.array(sorted(plan(histogram, capacity)), np.int64).reshape(-1, 6))

    def build():
        table = places.value
        keys = table[:, 0] << 44 | table[:, 1]

        def work(ids, piece, start, length, crc, rank):
            length, rank = np.array(length, np.int64), np.array(rank, np.int64)
            row = table[np.searchsorted(keys, length << 44 | rank, side="right") - 1]
            nth, slot = np.divmod(rank - row[:, 1], row[:, 3])
            return ids, piece, start, length, crc, row[:, 4] + nth, row[:, 5] + slot * length
        return work

    return map_columns(ranked, build, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                      "sequence_id long, offset long")
