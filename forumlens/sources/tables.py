"""Parquet scans and sinks for the forum tables.

Raw inputs live as ``<root>/<name>.parquet`` (a file or a folder of files);
curated and result tables are folders written by the jobs. Every scan passes
its declared schema, so column pruning and filter pushdown reach the Parquet
reader and no inference pass runs.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from forumlens import schemas


def _require(path: str, what: str) -> str:
    if not path or not str(path).strip():
        raise ValueError(f"{what} path is empty")
    return str(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that the path belongs to.

    A path without a scheme belongs to the session's default file system, as
    it does for reads and writes. A store that can't answer raises its error.
    """
    sc = spark.sparkContext
    location = sc._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(sc._jsc.hadoopConfiguration()).exists(location)


def raw_path(root: str, name: str) -> str:
    return f"{_require(root, 'input root').rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan one raw export stored as Parquet with its declared schema."""
    return spark.read.schema(schemas.RAW[name]).parquet(_require(path, name))


def read_forum_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` (questions, answers, tags, post_updates, trend_coefficients)."""
    return read_raw(spark, raw_path(root, name), name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a curated or result table written by :func:`write_curated` or :func:`write_result`."""
    schema = {**schemas.CURATED, **schemas.RESULTS}.get(name)
    path = f"{_require(root, 'table root').rstrip('/')}/{name}"
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_partitioned_by_tag(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, one folder per tag value.

    The rebalance hint shuffles by tag and lets adaptive execution split the
    partitions of hot tags, so one popular tag is written by many tasks
    instead of one, while each task still writes few folders.
    """
    (df.hint("rebalance", "tag")
       .write.mode("overwrite").partitionBy("tag").parquet(_require(path, "output")))


def run_concurrently(steps: list[Callable[[], object]], parallelism: int = 8) -> list:
    """Run independent Spark actions as concurrent jobs; returns their results in order.

    Independent outputs (several tables from the same inputs) are written as
    separate jobs; submitting them together lets their stages share the
    cluster instead of queueing one behind another.
    """
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(steps))) as pool:
        return list(pool.map(lambda step: step(), steps))


def write_curated(tables: dict[str, DataFrame], root: str) -> None:
    """Write the curated tables (``questions``, ``answers``, ``corpus``) under ``root``, concurrently."""
    base = _require(root, "output root").rstrip("/")
    run_concurrently([lambda df=df, name=name: write_partitioned_by_tag(df, f"{base}/{name}")
                      for name, df in tables.items()])


def write_result(df: DataFrame, root: str, name: str) -> str:
    """Overwrite the result table ``name`` under ``root``; returns its path."""
    path = f"{_require(root, 'output root').rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def register_results(spark: SparkSession, root: str, names: list[str]) -> None:
    """Make written result tables queryable by name in SQL (temporary views)."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
