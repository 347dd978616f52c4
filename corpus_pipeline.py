"""Turn raw documents into packed training sequences.

Each stage works on what the one before kept: low-quality documents go, then
exact and near duplicates, then secrets are masked, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from forumlens.llm import exact_duplicates, near_duplicates, packing, quality, secret_scan
from forumlens.llm.queries import table
from forumlens.session import work_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
WORDS_KEPT = 300_000  # remembered by a worker while packing; workers still hold memory from earlier stages
REJECT = 0.5  # documents less likely than this to be good are dropped


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; empty texts count as it scores them."""
    score = quality.quality_score(spark, quality.learn_quality(docs, table(spark, sf_dir, "labels")))
    return docs.select(COLUMNS).where(score("text") >= REJECT)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of identical texts.

    Of rows that repeat an id, those with the same text become one; other texts under that id stay.
    A row without an id stays only as the single row of a text that no row with an id has.
    """
    found = exact_duplicates.exact_duplicates(docs)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    nameless = _stored(spark, found.where("doc_id is null and keep_id is null").select("text_sha256").distinct())
    if not found.where("doc_id is null").isEmpty():
        single = (docs.where("doc_id is null").select(*COLUMNS, digest.alias("text_sha256"))
                  .join(nameless, "text_sha256", "left_semi").dropDuplicates(["text_sha256"]))
        docs = docs.select(COLUMNS).where("doc_id is not null").unionByName(single.select(COLUMNS))
    ids = _stored(spark, found.where("doc_id is not null").groupBy("doc_id")
                  .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1"))
    left = docs.select(COLUMNS).join(ids.where("not kept"), "doc_id", "left_anti").select(COLUMNS)
    repeated = ids.where("kept").select("doc_id")
    if repeated.isEmpty():
        return left
    texts = found.where("kept").join(repeated, "doc_id", "left_semi").select("doc_id", "text_sha256").distinct()
    again = (left.join(repeated, "doc_id", "left_semi")
             .withColumn("text_sha256", digest)
             .join(texts, ["doc_id", "text_sha256"], "left_semi").dropDuplicates(["doc_id", "text_sha256"]))
    return left.join(repeated, "doc_id", "left_anti").unionByName(again.select(COLUMNS)).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates.

    Texts that share an id are told apart by a hash of id and text. Those without an id can't be named and stay.
    """
    repeated = _stored(spark, docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    named = docs.select(*COLUMNS, F.col("doc_id").alias("name"))
    if not repeated.isEmpty():
        own = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
        named = (named.join(repeated, "doc_id", "left_anti")
                 .unionByName(named.join(repeated, "doc_id", "left_semi").withColumn("name", own)))
    found = near_duplicates.near_duplicates(named.select(F.col("name").alias("doc_id"), "text"))
    dropped = _stored(spark, found.where("not kept").select(F.col("doc_id").alias("name")))
    return named.join(dropped, "name", "left_anti").select(COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the values of secrets in all texts and bring the lengths up to date."""
    return secret_scan.mask_secrets(docs.select(COLUMNS)).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences."""
    return packing.pack(docs, words_kept=WORDS_KEPT)


STAGES = [("quality", keep_good), ("exact duplicates", drop_copies), ("near duplicates", drop_near_copies),
          ("secrets", mask_secrets), ("packing", pack)]


def _stored(spark: SparkSession, ids: DataFrame) -> DataFrame:
    """Ids in a table of known size, so that Spark broadcasts them in joins exactly if they are few."""
    path = work_dir(spark, "ids")
    ids.write.parquet(path)
    return spark.read.parquet(path)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    folder = work_dir(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
