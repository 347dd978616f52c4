"""Each operator applied to its whole table, with the settings used in production.

Every function takes a session and the folder of the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from forumlens.llm import (
    bpe, exact_duplicates, fill_in_middle, language, near_duplicates as near, neighbours, packing, quality, secret_scan, toxicity,
)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def fold(parts: int) -> Column:
    """Stable part of a document's id, from 0."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copies among all documents, on four-word shingles and a similarity of 0.8."""
    return near.near_duplicates(table(spark, sf_dir, "documents"), shingle_words=4, percent=80)


def token_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as counts and digests."""
    return bpe.round_trip_digests(bpe.encode(table(spark, sf_dir, "documents")))


def _predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; a third of the ids is held out from training."""
    docs = table(spark, sf_dir, "documents")
    model = quality.learn_quality(docs, table(spark, sf_dir, "labels").where(fold(3) != 1))
    return _predictions(quality.score_quality(docs, model), fold(3) == 1)


def hidden_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: how many of each fixed shape, and all spans."""
    found = secret_scan.scan_secrets(table(spark, sf_dir, "documents"))
    spans = F.transform(F.arrays_zip("kinds", "starts", "ends"), lambda s: F.struct(s["kinds"].alias("kind"), F.concat_ws(
        ":", s["kinds"], s["starts"].cast("string"), s["ends"].cast("string")).alias("span")))
    listed = lambda rows: F.array_join(F.transform(rows, lambda s: s["span"]), ",")
    count = lambda kind: F.size(F.filter("kinds", lambda k: k == kind)).cast("long").alias(f"n_{kind}")
    return found.withColumn("all", spans).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter("all", lambda s: s["kind"] != "literal")), 256).alias("base_sha256"),
        listed(F.col("all")).alias("spans"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a fifth of the ids is held out from learning."""
    docs = table(spark, sf_dir, "documents")
    learned = language.learn_languages(docs.where(fold(5) != 0))
    return language.identify_languages(docs, learned).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score", "reliable")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack(table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    vectors = table(spark, sf_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def identical_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of identical documents; the latest copy stays."""
    return exact_duplicates.exact_duplicates(table(spark, sf_dir, "documents"), keep="largest")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training."""
    docs = table(spark, sf_dir, "documents")
    model = toxicity.learn_toxicity(docs, table(spark, sf_dir, "labels").where(fold(5) != 0))
    return _predictions(toxicity.score_toxicity(docs, model), fold(5) == 0)


def middle_last_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, and the text rebuilt from it, as digests."""
    return fill_in_middle.fill_in_middle(table(spark, sf_dir, "documents"), digests=True)
