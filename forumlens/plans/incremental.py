"""Curating exports that arrive in batches, with restarts between them.

Layout under ``store``::

    raw/<table>/batch=<id>/      each arriving batch of questions, answers, tags
    state/tag_counts/batch=<id>/ rows per tag in that batch (a few rows per tag)
    state/top/                   the top tags the stored curated tables were built with
    curated/<table>/             curated questions, answers and corpus, in hash buckets of the question id

Storing a batch again replaces its folders, so a restart that replays a batch
neither loses nor repeats rows.

After a batch only the affected question ids are recomputed. A curated row
depends on its question's rows, its answers, its tag rows and whether each
of its tags is a top tag, so the affected ids are the questions of the batch,
the parents of its answers, the questions of its tag rows, and every question
carrying a tag that entered or left the top set. Those ids are curated again
from all stored raw rows of those ids. Only the buckets of those ids are read
and replaced, with the rows of their other ids as they were; all other buckets
keep their files. The top tags come from the per-batch tag counts, which are tiny.

The new contents are materialised with a reliable ``checkpoint()`` before they
replace stored buckets. If a stored table is incomplete (the first batch, or a
write cut short), everything is rebuilt from the stored raw batches instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from forumlens import schemas
from forumlens.operators import curation
from forumlens.session import checkpoint_root
from forumlens.sources.buckets import is_whole, read_buckets, replace_buckets, touched_buckets, write_buckets
from forumlens.sources.tables import path_exists

RAW_TABLES = ("questions", "answers", "tags")
QUESTION_ID = {"questions": "id", "answers": "question_id", "corpus": "id"}
TAG_COUNTS = schemas.struct(("tag", schemas.S), ("n_rows", schemas.L))
TOP = schemas.struct(("tag", schemas.S), ("n_rows", schemas.L), ("rank", schemas.I))


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def store_batch(batch: dict[str, DataFrame], store: str, batch_id: str) -> None:
    """Store one arriving batch of raw tables and its tag counts under ``batch_id`` (idempotent)."""
    for name in RAW_TABLES:
        batch[name].write.mode("overwrite").parquet(f"{store}/raw/{name}/batch={batch_id}")
    tags = _read(batch["tags"].sparkSession, f"{store}/raw/tags/batch={batch_id}", schemas.RAW["tags"])
    counts = (tags.where(F.col("tag").isNotNull() & (F.col("tag") != ""))
              .groupBy("tag").agg(F.count(F.lit(1)).alias("n_rows")))
    counts.write.mode("overwrite").parquet(f"{store}/state/tag_counts/batch={batch_id}")


def stored_raw(spark: SparkSession, store: str, name: str) -> DataFrame:
    return _read(spark, f"{store}/raw/{name}", schemas.RAW[name]).select(*schemas.RAW[name].names)


def current_top(spark: SparkSession, store: str, n: int = curation.TOP_N) -> DataFrame:
    """Top tags over every stored batch, from the per-batch tag counts: ``(tag, n_rows, rank)``."""
    counts = (_read(spark, f"{store}/state/tag_counts", TAG_COUNTS)
              .groupBy("tag").agg(F.sum("n_rows").alias("n_rows")))
    best = counts.orderBy(F.desc("n_rows"), F.asc("tag")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc("tag")))
    return best.select("tag", "n_rows", rank.alias("rank"))


def _curate_ids(spark: SparkSession, store: str, top: DataFrame, ids: DataFrame | None) -> dict[str, DataFrame]:
    """Curated tables from the stored raw rows of ``ids`` (all ids when ``None``).

    All three need the same top-tag rows, two short columns, so these are found once and materialised.
    """
    q, a, t = (stored_raw(spark, store, name) for name in RAW_TABLES)
    if ids is not None:
        q = q.join(ids.withColumnRenamed("_qid", "id"), "id", "left_semi")
        a = a.join(ids.withColumnRenamed("_qid", "question_id"), "question_id", "left_semi")
        t = t.join(ids.withColumnRenamed("_qid", "question_id"), "question_id", "left_semi")
    rows = curation.top_tag_rows(t, top).checkpoint(eager=True)
    return {"questions": curation.curated_questions(q, rows),
            "answers": curation.curated_answers(a, q, rows),
            "corpus": curation.tagged_corpus(q, rows)}


def _touched_ids(spark: SparkSession, store: str, batch_id: str,
                 old_top: DataFrame, new_top: DataFrame) -> DataFrame:
    """Question ids whose curated rows may change with this batch: ``(_qid)``.

    Earlier batches are read only if a tag entered or left the top set.
    """
    arrived = {name: _read(spark, f"{store}/raw/{name}/batch={batch_id}", schemas.RAW[name])
               for name in RAW_TABLES}
    ids = (arrived["questions"].select(F.col("id").alias("_qid"))
           .unionByName(arrived["answers"].select(F.col("question_id").alias("_qid")))
           .unionByName(arrived["tags"].select(F.col("question_id").alias("_qid"))))
    before, after = ({r.tag for r in top.select("tag").collect()} for top in (old_top, new_top))
    if changed := before ^ after:
        moved = curation.filter_tags(stored_raw(spark, store, "tags"), sorted(changed))
        ids = ids.unionByName(moved.select(F.col("question_id").alias("_qid")))
    return ids.where(F.col("_qid").isNotNull()).distinct()


def stored_curated(spark: SparkSession, store: str, name: str, buckets: list[int] | None = None) -> DataFrame:
    """A stored curated table (``questions``, ``answers`` or ``corpus``), or some of its buckets."""
    return read_buckets(spark, f"{store}/curated/{name}", schemas.CURATED[name], QUESTION_ID[name], buckets)


def refresh_curated(spark: SparkSession, store: str, batch_id: str | None = None,
                    n: int = curation.TOP_N) -> None:
    """Bring the stored curated tables up to date with every stored batch.

    With ``batch_id`` only the ids that batch touches are recomputed; without
    it (or when a stored table is incomplete) everything is rebuilt.
    """
    checkpoint_root(spark)
    new_top = current_top(spark, store, n)
    complete = path_exists(spark, f"{store}/state/top/_SUCCESS") \
        and all(is_whole(spark, f"{store}/curated/{name}") for name in QUESTION_ID)
    if batch_id is None or not complete:
        for name, df in _curate_ids(spark, store, new_top, None).items():
            write_buckets(df, f"{store}/curated/{name}", QUESTION_ID[name])
    else:
        old_top = spark.read.schema(TOP).parquet(f"{store}/state/top")
        touched = _touched_ids(spark, store, batch_id, old_top, new_top).checkpoint(eager=True)
        buckets = touched_buckets(touched, "_qid")
        for name, fresh in _curate_ids(spark, store, new_top, touched).items():
            key = QUESTION_ID[name]
            kept = stored_curated(spark, store, name, buckets).join(touched.withColumnRenamed("_qid", key), key, "left_anti")
            replace_buckets(kept.unionByName(fresh).checkpoint(eager=True), f"{store}/curated/{name}", key, buckets)
    new_top.write.mode("overwrite").parquet(f"{store}/state/top")


def apply_batch(spark: SparkSession, batch: dict[str, DataFrame], store: str, batch_id: str,
                n: int = curation.TOP_N) -> DataFrame:
    """Store a batch, bring the curated tables up to date, and return the stored curated answers."""
    store_batch(batch, store, batch_id)
    refresh_curated(spark, store, batch_id, n)
    return stored_curated(spark, store, "answers")
