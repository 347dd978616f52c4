"""Exact duplicates: groups of identical texts, found with built-in functions only.

Rows are grouped by a 128-bit hash of their text. A hash could in principle
stand for two texts, so the different texts of every hash are counted; should a
hash ever have several, its rows are grouped by the text itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from forumlens.session import checkpoint_root


def content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, keep: str = "smallest", hashed=content_hash) -> DataFrame:
    """Group identical texts and choose the row that stays.

    Reads ``doc_id`` and ``text``; other columns are ignored. ``keep`` is
    ``smallest`` or ``largest``: which id of a group stays. A null text counts as
    empty. Returns one row per row of ``docs``: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``. Rows that repeat an id with the
    same text are all kept or all dropped; a null id stays only in a group that
    has no other.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", hashed(text.cast("binary")).alias("hash"), text.alias("text"))
    collided = _collided(rows).checkpoint()
    digests = docs.select("doc_id", hashed(text.cast("binary")).alias("hash"), F.sha2(text, 256).alias("text_sha256"))
    if not collided.isEmpty():
        exact = rows.join(collided, "hash", "left_semi").select("doc_id", F.sha2("text", 256).alias("text_sha256"))
        digests = (digests.join(collided, "hash", "left_anti")
                   .unionByName(exact.withColumn("hash", F.encode("text_sha256", "utf-8"))))
    chosen = {"smallest": F.min, "largest": F.max}[keep]("doc_id")
    # Stored, so that the join doesn't depend on how the groups were dealt out and Spark can split a very large one.
    groups = digests.groupBy("hash").agg(chosen.alias("keep_id"), F.count("*").alias("group_size")).checkpoint()
    return (digests.join(groups, "hash")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def _collided(rows: DataFrame) -> DataFrame:
    """Hashes that stand for more than one text.

    Copies of a text become one row before anything is shuffled, and texts are
    dealt out by hash and text, so a very common text burdens no single task.
    """
    return rows.select("hash", "text").distinct().groupBy("hash").count().where("count > 1").select("hash")
