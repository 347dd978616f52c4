"""Streaming versions of the forum reports (Structured Streaming).

Sources are folders of Parquet files that grow as exports arrive
(``readStream`` with the declared schema). Every query keeps its progress in
a checkpoint folder, so a stopped job restarts where it left off. Sinks are
idempotent per micro-batch: a batch replayed after a failure overwrites its
own ``batch=<id>`` folder, or the whole (bounded) result, so no row is lost
or counted twice.

Each job drains what is available (``trigger(availableNow=True)``) and
returns; run it again when more files arrive. The static tables a stream is
joined with (top-tag assignments, question times) are computed once per run
and stored, so micro-batches do not recompute them.

No watermark drops late rows: the reports must count every row however late
it arrives. The stateful aggregations keep one row per (tag, month) or (tag,
day), which the calendar bounds. The first answer of each (question, tag)
is kept by a custom stateful operator (``applyInPandasWithState``) in the
checkpointed state store. Posts and window pairs for the session and
sliding-window reports are de-duplicated inside each micro-batch and stored
per batch; those reports are computed when read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from forumlens import schemas
from forumlens.functions import utc_month, utc_year
from forumlens.operators import curation, quality, response, sessions, trends
from forumlens.plans.maintenance import read_states, upsert_states
from forumlens.sources.tables import path_exists


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A growing folder of Parquet files of one raw table, as a stream.

    A micro-batch takes all files that have arrived, or at most ``max_files_per_trigger``.
    """
    reader = spark.readStream.schema(schemas.RAW[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def drain(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
          output_mode: str = "append") -> None:
    """Process everything available, checkpointing progress, then return."""
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _batch_writer(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch) if prepare else batch
        out.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def _read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


# Monthly and daily counts: bounded aggregation state, complete output.

def stream_monthly_tag_usage(spark: SparkSession, questions_path: str, tags: DataFrame, out: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Questions stream in; monthly counts per top tag are kept current in ``out/result``."""
    rows = _store(curation.top_tag_rows(tags, curation.top_tags(tags)), f"{out}/static/top_tag_rows")
    asked = stream_table(spark, questions_path, "questions", max_files_per_trigger).select("id", "created_at")
    counts = (asked.join(rows.select(F.col("question_id").alias("id"), "tag"), "id")
              .groupBy("tag", utc_year("created_at").alias("year"), utc_month("created_at").alias("month"))
              .agg(F.count(F.lit(1)).alias("n_questions")))
    drain(counts, f"{out}/checkpoint", _overwrite(f"{out}/result"), "complete")
    return read_monthly_tag_usage(spark, out)


def read_monthly_tag_usage(spark: SparkSession, out: str) -> DataFrame:
    result = spark.read.schema(schemas.RESULTS["monthly_tag_usage"]).parquet(f"{out}/result")
    totals = result.groupBy("tag").agg(F.sum("n_questions").alias("_t"))
    top = totals.orderBy(F.desc("_t"), "tag").limit(curation.TOP_N).select("tag")
    return result.join(F.broadcast(top), "tag", "left_semi")


def stream_daily_tag_counts(spark: SparkSession, questions_path: str, tags: DataFrame, out: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Curated question rows per top tag in tumbling UTC days, as questions stream in."""
    rows = _store(curation.top_tag_rows(tags, curation.top_tags(tags)), f"{out}/static/top_tag_rows")
    asked = (stream_table(spark, questions_path, "questions", max_files_per_trigger)
             .where(F.col("created_at").isNotNull()).select("id", "created_at"))
    counts = (asked.join(rows.select(F.col("question_id").alias("id"), "tag"), "id")
              .groupBy("tag", F.window("created_at", "1 day").alias("w"))
              .agg(F.count(F.lit(1)).alias("n_questions"))
              .select("tag", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "n_questions"))
    drain(counts, f"{out}/checkpoint", _overwrite(f"{out}/result"), "complete")
    return spark.read.parquet(f"{out}/result")


# First answers: per-(question, tag) state in the state store, per-tag deltas out.

DELTA_SCHEMA = "tag string, d_seconds long, d_count long"
FIRST_STATE_SCHEMA = "asked_s long, answered_s long"
SPEED_PARTS = schemas.struct(("tag", schemas.S), ("d_seconds", schemas.L), ("d_count", schemas.L))


def _first_answer_deltas(key, frames, state):
    """Keep the earliest good answer of one (question, tag); emit how the tag's totals change.

    State: the question time and the current first answer time (epoch
    seconds). When a batch brings an earlier answer, the old contribution is
    withdrawn and the new one added, so the per-tag sums stay exact integers.
    """
    import pandas as pd

    asked = answered = None
    if state.exists:
        asked, answered = state.get
    for frame in frames:
        if frame.empty:
            continue
        low = int(frame["answered_s"].min())
        if asked is None:
            asked = int(frame["asked_s"].min())
        if answered is None or low < answered:
            old = answered
            answered = low
            rows = [(key[1], answered - asked, 1)]
            if old is not None:
                rows.append((key[1], -(old - asked), -1))
            state.update((asked, answered))
            yield pd.DataFrame(rows, columns=["tag", "d_seconds", "d_count"])


def stream_answer_speed(spark: SparkSession, answers_path: str, questions: DataFrame, tags: DataFrame,
                        out: str, min_score: int = response.MIN_SCORE,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Answers stream in; mean hours to the first good answer per top tag stays current.

    A late answer earlier than the stored first answer of its question
    replaces it. The per-(question, tag) first answers live in the checkpointed
    state store (one small entry per answered pair); each micro-batch adds only
    its per-tag changes to ``out/speed_parts``, and ``out/result`` is the
    per-tag sum of those parts, so a batch costs in proportion to its size.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    rows = _store(curation.top_tag_rows(tags, curation.top_tags(tags)), f"{out}/static/top_tag_rows")
    first = _store(curation.question_first_times(questions), f"{out}/static/question_times")
    good = (stream_table(spark, answers_path, "answers", max_files_per_trigger)
            .where(F.col("score") >= min_score).select("created_at", "question_id"))
    valid = good.join(first, (good["question_id"] == first["id"])
                      & (first["first_asked_at"] < good["created_at"]))
    tagged = (valid.select("question_id", F.unix_seconds("first_asked_at").alias("asked_s"),
                           F.unix_seconds("created_at").alias("answered_s"))
              .join(rows, "question_id"))
    deltas = tagged.groupBy("question_id", "tag").applyInPandasWithState(
        _first_answer_deltas, DELTA_SCHEMA, FIRST_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)

    def sink(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("tag").agg(F.sum("d_seconds").alias("d_seconds"), F.sum("d_count").alias("d_count"))
         .write.mode("overwrite").parquet(f"{out}/speed_parts/batch={batch_id}"))
        read_answer_speed(batch.sparkSession, out).write.mode("overwrite").parquet(f"{out}/result")

    drain(deltas, f"{out}/checkpoint", sink)
    return spark.read.schema(schemas.RESULTS["answer_speed"]).parquet(f"{out}/result")


def read_answer_speed(spark: SparkSession, out: str) -> DataFrame:
    """Per-tag mean hours from the stored per-batch parts: ``(tag, avg_answer_hours)``."""
    parts = _read_batches(spark, f"{out}/speed_parts", SPEED_PARTS)
    totals = parts.groupBy("tag").agg(F.sum("d_seconds").alias("_s"), F.sum("d_count").alias("_n"))
    return totals.where(F.col("_n") > 0).select(
        "tag", (F.col("_s") / F.col("_n") / 3600.0).alias("avg_answer_hours"))


# Change feed upsert into a keyed table.

def stream_post_updates_upsert(spark: SparkSession, updates_path: str, out: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed streams in and is merged batch by batch into ``out/post_state``."""
    feed = stream_table(spark, updates_path, "post_updates", max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_states(batch.sparkSession, batch, out)

    drain(feed, f"{out}/checkpoint", sink)
    return read_states(spark, out)


# Sliding-window trends, sessions and validation: stored per batch, reported on read.

def stream_trending_tags(spark: SparkSession, questions_path: str, tags: DataFrame, out: str,
                         k: int = 3, max_files_per_trigger: int | None = None) -> DataFrame:
    """Questions stream in as (id, seven-day window) pairs; the top ``k`` tags per window on read."""
    asked = (stream_table(spark, questions_path, "questions", max_files_per_trigger)
             .where(F.col("id").isNotNull() & F.col("created_at").isNotNull())
             .select("id", F.window("created_at", "7 days", "1 day").alias("w"))
             .select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")))
    drain(asked, f"{out}/checkpoint", _batch_writer(f"{out}/pairs", lambda b: b.distinct()))
    pairs = spark.read.parquet(f"{out}/pairs").select("id", "window_start", "window_end").distinct()
    tagged = (tags.where(F.col("tag").isNotNull() & (F.col("tag") != ""))
              .select(F.col("question_id").alias("id"), "tag").distinct())
    counts = (pairs.join(tagged, "id").groupBy("window_start", "window_end", "tag")
              .agg(F.count(F.lit(1)).alias("n_questions")))
    return trends.rank_window_tags(counts, k)


def stream_tag_rank_by_year(spark: SparkSession, questions_path: str, tags: DataFrame, out: str,
                            k: int = 10, max_files_per_trigger: int | None = None) -> DataFrame:
    """Questions stream in; the ``k`` most asked-about tags of each year on read.

    Each micro-batch stores the earliest creation time of every question id
    it carries; a question's year is taken from the minimum over all stored
    batches, so a late row with an earlier time moves it to the right year.
    """
    asked = (stream_table(spark, questions_path, "questions", max_files_per_trigger)
             .where(F.col("id").isNotNull() & F.col("created_at").isNotNull())
             .select("id", "created_at"))
    earliest = _batch_writer(f"{out}/earliest",
                             lambda b: b.groupBy("id").agg(F.min("created_at").alias("created_at")))
    drain(asked, f"{out}/checkpoint", earliest)
    stored = spark.read.parquet(f"{out}/earliest").select("id", "created_at")
    return trends.tag_rank_by_year(stored, tags, k)


def stream_user_sessions(spark: SparkSession, questions_path: str, answers_path: str, out: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Posts of both kinds stream in; sessions of each known user on read."""
    posts = sessions.known_posts(
        stream_table(spark, questions_path, "questions", max_files_per_trigger),
        stream_table(spark, answers_path, "answers", max_files_per_trigger))
    drain(posts, f"{out}/checkpoint", _batch_writer(f"{out}/posts", lambda b: b.distinct()))
    stored = spark.read.parquet(f"{out}/posts").select("owner_id", "kind", "id", "created_at").distinct()
    return sessions.sessionize(stored)


def stream_validate_answers(spark: SparkSession, answers_path: str, questions: DataFrame, out: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Answers stream in; valid rows go to ``out/clean``, the others with their reason to ``out/quarantine``.

    Returns the rows per reason over both sinks.
    """
    answers = stream_table(spark, answers_path, "answers", max_files_per_trigger)
    asked = questions.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("created_at").alias("created_at"))
    reasons = quality.answer_reasons(answers, _store(asked, f"{out}/static/question_times"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.where(F.col("reason") == "valid").write.mode("overwrite").parquet(
                f"{out}/clean/batch={batch_id}")
            batch.where(F.col("reason") != "valid").write.mode("overwrite").parquet(
                f"{out}/quarantine/batch={batch_id}")
        finally:
            batch.unpersist()

    drain(reasons, f"{out}/checkpoint", sink)
    both = (spark.read.parquet(f"{out}/clean").select("reason")
            .unionByName(spark.read.parquet(f"{out}/quarantine").select("reason")))
    return both.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))


__all__ = [
    "stream_table", "drain", "stream_monthly_tag_usage", "stream_daily_tag_counts",
    "stream_answer_speed", "stream_post_updates_upsert", "stream_trending_tags",
    "stream_user_sessions", "stream_validate_answers", "stream_tag_rank_by_year",
]
