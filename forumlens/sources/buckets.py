"""Tables kept in hash buckets of a key, so that a change rewrites only the buckets it touches.

A table is a folder with one sub-folder per bucket. Spark replaces just those
sub-folders for which it writes rows, so every replaced bucket also gets one row
without a key: a bucket that loses its last real row is replaced too. Readers
never see these rows, and rows without a key can't be stored.

Beside the table, ``<path>_status`` says whether the last write came to its end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from forumlens.sources.tables import path_exists

BUCKETS = 64  # choose more for larger tables: a bucket is the least that a change rewrites


def bucket_of(key: Column | str, buckets: int = BUCKETS) -> Column:
    """Number of the bucket that a key belongs to, from 0; the same in every run."""
    return F.pmod(F.xxhash64(F.col(key) if isinstance(key, str) else key), F.lit(buckets)).cast("int")


def touched_buckets(rows: DataFrame, key: str, buckets: int = BUCKETS) -> list[int]:
    """Buckets that hold the keys of ``rows``: at most as many numbers as there are buckets."""
    keys = rows.where(F.col(key).isNotNull())
    return sorted(r.bucket for r in keys.select(bucket_of(key, buckets).alias("bucket")).distinct().collect())


def _set_status(spark: SparkSession, path: str, whole: bool) -> None:
    spark.range(1).select(F.lit(whole).alias("whole")).write.mode("overwrite").parquet(f"{path}_status")


def is_whole(spark: SparkSession, path: str) -> bool:
    """Whether the table exists and no write to it was cut short."""
    if not (path_exists(spark, f"{path}/_SUCCESS") and path_exists(spark, f"{path}_status/_SUCCESS")):
        return False
    return spark.read.parquet(f"{path}_status").first().whole


def _store(rows: DataFrame, path: str, mode: str) -> None:
    _set_status(rows.sparkSession, path, False)
    (rows.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy("bucket").parquet(path))
    _set_status(rows.sparkSession, path, True)


def _dealt(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.where(F.col(key).isNotNull()).withColumn("bucket", bucket_of(key, buckets))


def write_buckets(df: DataFrame, path: str, key: str, buckets: int = BUCKETS) -> None:
    """Store ``df`` as the whole table."""
    _store(_dealt(df, key, buckets), path, "static")


def replace_buckets(df: DataFrame, path: str, key: str, touched: list[int], buckets: int = BUCKETS) -> None:
    """Put ``df`` in place of the ``touched`` buckets, which must be those of all its keys.

    Other buckets keep their files. ``df`` must not read the same table, unless it was checkpointed.
    """
    if touched:
        marks = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, touched))).alias("bucket"))
        _store(_dealt(df, key, buckets).unionByName(marks, allowMissingColumns=True), path, "dynamic")


def read_buckets(spark: SparkSession, path: str, schema: StructType, key: str, only: list[int] | None = None) -> DataFrame:
    """Rows of the table, or of the buckets ``only``; other buckets are not opened."""
    stored = spark.read.schema(StructType([*schema.fields, StructField("bucket", IntegerType())])).parquet(path)
    if only is not None:
        stored = stored.where(F.col("bucket").isin(only))
    return stored.where(F.col(key).isNotNull()).select(schema.names)
