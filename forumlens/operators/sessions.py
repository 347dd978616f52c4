"""Per-user activity sessions: posts separated by more than a gap of silence.

A plain ``Window.partitionBy(owner)`` would put every post of the system
account (a tenth of all answers) into one task. Sessions are instead found
with windows whose partitions are bounded by the calendar, not by the data:

1. posts at the same instant of one owner are collapsed into one row with a
   count (partial aggregation), so a partition never holds repeated instants;
2. within each owner and UTC hour, a post more than ``gap`` after the
   previous one starts a new session; such a partition holds at most 3,600
   distinct seconds;
3. the posts of each hour are reduced to its local runs, and the hours are
   stitched per owner from one summary row per active hour:
   the first post of an hour starts a session only if it is more than
   ``gap`` after the owner's last post of an earlier hour, and a post without
   a start in its own hour belongs to the latest start of the hours before.
   An owner has at most one summary row per hour of the forum's history.

The result is aggregated per (owner, session start) with partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

ANONYMOUS = "NA"
GAP_SECONDS = 30 * 60
SLOT_SECONDS = 3600


def known_posts(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Posts of known users with an id and a time: ``(owner_id, kind, id, created_at)``, repeats kept."""
    def known(df: DataFrame, kind: str) -> DataFrame:
        return (df.where(F.col("id").isNotNull() & F.col("created_at").isNotNull()
                         & F.col("owner_id").isNotNull() & (F.col("owner_id") != ANONYMOUS))
                .select("owner_id", F.lit(kind).alias("kind"), "id", "created_at"))
    return known(questions, "question").unionByName(known(answers, "answer"))


def activity_posts(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Distinct posts of known users: ``(owner_id, kind, id, created_at)``."""
    return known_posts(questions, answers).distinct()


def sessionize(posts: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sessions of ``(owner_id, created_at)`` rows: ``(owner_id, session_start, session_end, n_posts)``.

    A post more than ``gap_seconds`` after the previous post of its owner
    starts a new session; a gap of exactly ``gap_seconds`` does not.
    """
    t = F.unix_seconds("created_at")
    p = (posts.groupBy("owner_id", "created_at").agg(F.count(F.lit(1)).alias("_n"))
         .withColumn("_slot", F.floor(F.unix_seconds("created_at") / SLOT_SECONDS)))

    in_slot = Window.partitionBy("owner_id", "_slot").orderBy("created_at")
    so_far = in_slot.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("created_at").over(in_slot)
    starts_here = prev.isNotNull() & (t - F.unix_seconds(prev) > gap_seconds)
    p = p.withColumn("_start_here", F.when(starts_here, F.col("created_at")))
    p = p.withColumn("_slot_start", F.max("_start_here").over(so_far))

    # Local sessions: the runs inside one slot (the leading run has no start
    # of its own yet). Everything after this works on them, not on posts.
    local = p.groupBy("owner_id", "_slot", "_slot_start").agg(
        F.min("created_at").alias("_lfirst"), F.max("created_at").alias("_llast"),
        F.sum("_n").alias("_ln"))
    slots = local.groupBy("owner_id", "_slot").agg(
        F.min("_lfirst").alias("_first"), F.max("_llast").alias("_last"),
        F.max("_slot_start").alias("_last_start_in_slot"))
    by_slot = Window.partitionBy("owner_id").orderBy("_slot")
    before = by_slot.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("_last").over(by_slot)
    opens = prev_last.isNull() | (F.unix_seconds("_first") - F.unix_seconds(prev_last) > gap_seconds)
    # Latest session start strictly before this slot: a start inside an earlier
    # slot, or the first post of an earlier slot that opened a session.
    slots = slots.withColumn("_opens", opens)
    slots = slots.withColumn("_slot_latest_start", F.greatest(
        F.col("_last_start_in_slot"), F.when(F.col("_opens"), F.col("_first"))))
    slots = slots.withColumn("_carry", F.max("_slot_latest_start").over(before))
    slots = slots.select("owner_id", "_slot", "_first", "_opens", "_carry")

    joined = local.join(slots, ["owner_id", "_slot"])
    start = F.coalesce(F.col("_slot_start"),
                       F.when(F.col("_opens"), F.col("_first")),
                       F.col("_carry"))
    return (joined.withColumn("session_start", start)
            .groupBy("owner_id", "session_start")
            .agg(F.max("_llast").alias("session_end"), F.sum("_ln").alias("n_posts"))
            .select("owner_id", "session_start", "session_end", "n_posts"))


def user_activity_sessions(questions: DataFrame, answers: DataFrame,
                           gap_seconds: int = GAP_SECONDS) -> DataFrame:
    return sessionize(activity_posts(questions, answers), gap_seconds)


# Reference SQL (DuckDB): classic gaps and islands over each owner's posts.

USER_ACTIVITY_SESSIONS_SQL = """
WITH posts AS (
    SELECT DISTINCT owner_id, 'question' AS kind, id, created_at FROM questions
    WHERE id IS NOT NULL AND created_at IS NOT NULL AND owner_id IS NOT NULL AND owner_id <> 'NA'
    UNION
    SELECT DISTINCT owner_id, 'answer', id, created_at FROM answers
    WHERE id IS NOT NULL AND created_at IS NOT NULL AND owner_id IS NOT NULL AND owner_id <> 'NA'
), marked AS (
    SELECT owner_id, created_at,
           CASE WHEN lag(created_at) OVER w IS NULL
                  OR epoch(created_at) - epoch(lag(created_at) OVER w) > 1800 THEN 1 ELSE 0 END AS new_session
    FROM posts WINDOW w AS (PARTITION BY owner_id ORDER BY created_at)
), numbered AS (
    SELECT owner_id, created_at,
           sum(new_session) OVER (PARTITION BY owner_id ORDER BY created_at, new_session DESC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM marked
)
SELECT owner_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS n_posts
FROM numbered GROUP BY owner_id, session_no"""
