"""Allow or block pages by a list of canonical URLs, which may hold many millions of them.

An entry of the list is a host and the start of a path. It fits its host and all
subdomains. A page is first asked for in a blocked Bloom filter of the list, which is
small enough for every worker: each entry sets eight bits of one 32-byte block, so a
question costs one memory access. Only possible hits go on to a hash join with
the list itself, which removes false positives.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from forumlens.llm.batches import map_columns
from forumlens.session import work_dir

WORDS = 8  # of 32 bits in a block; an entry sets one bit in each
ENTRY_BITS = 12  # of the filter for an entry, which lets about 1 in 200 unlisted questions pass
MOST_BLOCKS = 1 << 19  # 16 MB; longer lists fill the filter more, and the join gets more to remove


def canonical(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path without query and fragment; both empty without a ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = [F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2)]
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


class BlockedBloom:
    """The filter's blocks, and the lengths of hosts and paths that the list has."""

    def __init__(self, blocks: np.ndarray, lengths: dict[int, list[int]]):
        self.blocks, self.lengths = blocks, lengths

    @staticmethod
    def places(keys: list[str], n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of every key and the bit it sets in each of the block's words."""
        hashes = np.fromiter((xxhash.xxh64_intdigest(k.encode()) for k in keys), np.uint64, len(keys))
        bits = hashes[:, None] >> (5 * np.arange(WORDS, dtype=np.uint64)) & np.uint64(31)
        return (hashes >> np.uint64(40)) % np.uint64(n_blocks), np.left_shift(np.uint32(1), bits.astype(np.uint32))

    def questions(self, host: str, path: str) -> list[str]:
        """All keys that could stand for a host and path in the list."""
        return [_key(host[len(host) - h:], path[:p]) for h, paths in self.lengths.items()
                if h == len(host) or h < len(host) and host[-h - 1] == "."
                for p in paths if p <= len(path)]

    def possible(self, keys: list[str]) -> np.ndarray:
        block, bits = self.places(keys, len(self.blocks))
        return ((self.blocks[block] & bits) == bits).all(axis=1)


def _key(host: str, path: str) -> str:
    return f"{host} {path}"


def build_filter(listed: DataFrame) -> BlockedBloom:
    """Fill the filter on all workers; the blocks and lengths that come back don't grow beyond a bound.

    ``listed`` has ``host`` and ``path``. The lengths are at most as many as hosts and paths have.
    """
    n_blocks = int(min(MOST_BLOCKS, max(1, listed.count() * ENTRY_BITS // (32 * WORDS) + 1)))

    def build():
        def run(hosts, paths):
            block, bits = BlockedBloom.places([_key(h, p) for h, p in zip(hosts, paths)], n_blocks)
            return [block.astype(np.int64), *bits.astype(np.int64).T]
        return run

    words = [f"w{i}" for i in range(WORDS)]
    set_bits = map_columns(listed.select("host", "path"), build, "block long," + ",".join(f"{w} long" for w in words))
    filled = set_bits.groupBy("block").agg(*[F.bit_or(w).alias(w) for w in words]).toArrow()
    blocks = np.zeros((n_blocks, WORDS), np.uint32)
    blocks[filled["block"].to_numpy()] = np.stack([filled[w].to_numpy() for w in words], axis=1)
    lengths = defaultdict(list)
    for row in listed.select(F.length("host").alias("host"), F.length("path").alias("path")).distinct().collect():
        lengths[row.host].append(row.path)
    return BlockedBloom(blocks, dict(lengths))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge the ``url`` of every page by the longest rule that fits it.

    ``rules`` has ``host`` (lower-case, not empty), ``path`` and ``verdict``. A rule
    fits its host and all subdomains if the page's path starts with the rule's. Of
    rules that fit, the one with the longest host and path together wins, then
    the one with the longer host. Of rules that repeat a host and path, the verdict
    that comes last in the alphabet counts (``block`` over ``allow``). Rules with a null are ignored.

    Returns all rows and columns of ``pages`` with ``host``, ``path``, ``rule`` (host
    and path of the rule, else null) and ``verdict``: the rule's, else ``default``. Columns
    of ``pages`` with these names are replaced. A null url and one without ``://`` have an empty host and path.
    """
    spark = pages.sparkSession
    rules = (rules.where("length(host) > 0 and path is not null and verdict is not null")
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict")))
    bloom = spark.sparkContext.broadcast(build_filter(rules))
    host, path = canonical(F.col("url"))
    added = ("host", "path", "rule", "verdict")
    judged = pages.select(*[c for c in pages.columns if c.lower() not in added], host.alias("host"), path.alias("path"))

    # Only different URLs are asked for, so that very common ones cost no more than rare ones.
    possible = map_columns(judged.select("host", "path").distinct(), lambda: _hits(bloom.value),
                           "host string,path string,fits_host string,fits_path string")
    listed = rules.select(F.col("host").alias("fits_host"), F.col("path").alias("fits_path"), "verdict")
    length = F.length("fits_host") + F.length("fits_path")
    best = F.max_by(F.struct(F.concat("fits_host", "fits_path").alias("rule"), "verdict"),
                    F.struct(length, F.length("fits_host")))
    fitted = possible.join(listed, ["fits_host", "fits_path"]).groupBy("host", "path").agg(best.alias("best"))
    folder = work_dir(spark, "urls")
    fitted.select("host", "path", "best.*").write.parquet(folder)
    # Stored, so that Spark knows the size and can split a very common URL among tasks.
    return (judged.join(spark.read.parquet(folder), ["host", "path"], "left")
            .select(*judged.columns, "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")))


def _hits(bloom: BlockedBloom):
    def run(hosts: Iterator[str], paths: Iterator[str]) -> list[list[str]]:
        found = [], [], [], []
        for host, path in zip(hosts, paths):
            keys = bloom.questions(host, path)
            for i in np.flatnonzero(bloom.possible(keys)) if keys else ():
                fits_host, fits_path = keys[i].split(" ", 1)
                for column, value in zip(found, (host, path, fits_host, fits_path)):
                    column.append(value)
        return found
    return run
