"""Keeping stored tables current: the post-state table and curated questions.

Layout under a table root ``out``::

    out/curated_unmerged/    curated questions as curated
    out/curated_questions/   the same after all changes so far
    out/post_state/          latest state per post id (the change feed, merged)

All three are kept in hash buckets of the post id, and a feed reads and rewrites
only the buckets of the posts it names.

Applying a feed first merges it into ``post_state`` with the idempotent
"preferred latest change" maximum, then derives curated questions anew from the
unmerged rows and the merged states. No change is ever applied to rows that an
earlier one has altered, so feeds may come in any order and more than once: a
removed question returns if a later change restores it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from forumlens import schemas
from forumlens.operators import updates
from forumlens.session import checkpoint_root
from forumlens.sources.buckets import BUCKETS, bucket_of, is_whole, read_buckets, replace_buckets, touched_buckets, write_buckets
from forumlens.sources.tables import path_exists

STATE_SCHEMA = schemas.struct(
    ("post_id", schemas.S), ("updated_at", schemas.TS), ("score", schemas.L),
    ("closed_at", schemas.TS), ("deleted", schemas.B))


def store_curated_questions(curated_questions: DataFrame, out: str) -> str:
    """Store curated questions as the start of later merges; returns the path of the merged table."""
    spark, unmerged = curated_questions.sparkSession, f"{out}/curated_unmerged"
    write_buckets(curated_questions, unmerged, "id")
    write_buckets(read_buckets(spark, unmerged, schemas.CURATED_QUESTIONS, "id"), f"{out}/curated_questions", "id")
    return f"{out}/curated_questions"


def read_states(spark: SparkSession, out: str) -> DataFrame:
    """The stored post states (one row per post id)."""
    path = f"{out}/post_state"
    if path_exists(spark, path):
        return spark.read.parquet(path).select(*STATE_SCHEMA.names)
    return spark.createDataFrame([], STATE_SCHEMA)


def upsert_states(spark: SparkSession, changes: DataFrame, out: str, buckets: int = BUCKETS) -> DataFrame:
    """Merge ``changes`` into ``out/post_state``; an older change never replaces a newer one.

    The table is partitioned by a hash bucket of the post id. Only the
    buckets the changes touch are read (partition pruning) and rewritten
    (dynamic partition overwrite), so a batch costs in proportion to the
    buckets it touches rather than to the whole table.
    """
    checkpoint_root(spark)
    path = f"{out}/post_state"
    latest = updates.latest_post_state(changes).withColumn("bucket", bucket_of("post_id", buckets))
    latest = latest.checkpoint(eager=True)
    touched = latest.select("bucket").distinct()
    if path_exists(spark, path):
        stored = (spark.read.parquet(path).join(F.broadcast(touched), "bucket", "left_semi")
                  .select(*STATE_SCHEMA.names))
    else:
        stored = spark.createDataFrame([], STATE_SCHEMA)
    merged = (updates.merge_states(stored, latest.select(*STATE_SCHEMA.names))
              .withColumn("bucket", bucket_of("post_id", buckets))
              .checkpoint(eager=True))
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))
    return read_states(spark, out)


def merge_feed_into_curated(spark: SparkSession, changes: DataFrame, out: str) -> DataFrame:
    """Bring the stored curated questions up to date with a change feed; returns the stored table.

    Running again with the same feed changes nothing, and feeds may arrive in any order. After a merge
    that was cut short, all buckets are derived anew.
    """
    path = f"{out}/curated_questions"
    touched = touched_buckets(changes, "post_id") if is_whole(spark, path) else list(range(BUCKETS))
    states = upsert_states(spark, changes, out).where(bucket_of("post_id").isin(touched))
    unmerged = read_buckets(spark, f"{out}/curated_unmerged", schemas.CURATED_QUESTIONS, "id", touched)
    replace_buckets(updates.apply_post_states(unmerged, states), path, "id", touched)
    return read_buckets(spark, path, schemas.CURATED_QUESTIONS, "id")
