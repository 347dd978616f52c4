"""User contribution: how much of the forum its most active users write.

Activity is counted in curated rows, so a post with two top tags counts twice.
The owner ``'NA'`` (anonymous or removed users) is an ordinary group in the
totals but not a known user; null owners count nowhere.

Exact percentiles come from the activity histogram, not from the users: with
N known users and G grid points, grid point i takes the count of the user at
ascending rank ceil(i*N/G), so the level c, held by the users ranked
(below, upto], owns the grid points ``below*G div N + 1`` to
``min(G - 1, upto*G div N)``. The histogram has fewer than sqrt(2P) rows for
P posts, so its global windows stay tiny at any scale, and the 9,999 grid
points are generated from its rows with ``sequence``. Per-user counts are
plain aggregates with partial aggregation, so the system account that owns
a tenth of all answers costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from forumlens.operators.curation import CURATION_CTES, with_ctes

ANONYMOUS = "NA"
GRID = 10000
KINDS = {"question": "questions", "answer": "answers"}


def owner_counts(posts: DataFrame, kind: str) -> DataFrame:
    """Curated rows per non-null owner of one kind: ``(kind, owner_id, n_posts)``, 'NA' included."""
    return (posts.where(F.col("owner_id").isNotNull())
            .groupBy("owner_id").agg(F.count(F.lit(1)).alias("n_posts"))
            .select(F.lit(kind).alias("kind"), "owner_id", "n_posts"))


def posts_per_user(curated_questions: DataFrame, curated_answers: DataFrame) -> DataFrame:
    """Curated rows per owner, questions and answers apart."""
    return owner_counts(curated_questions, "question").unionByName(
        owner_counts(curated_answers, "answer"))


def known_users(df: DataFrame, anonymous: str = ANONYMOUS) -> DataFrame:
    """Rows of known owners: the anonymous owner and (three-valued logic) null owners drop out."""
    return df.where(F.col("owner_id") != anonymous)


def total_posts(counts: DataFrame) -> DataFrame:
    """Posts per kind over all non-null owners, the anonymous owner included: ``(kind, total_posts)``."""
    return counts.groupBy("kind").agg(F.sum("n_posts").alias("total_posts"))


def _levels(counts: DataFrame) -> DataFrame:
    """Histogram of all non-null owners: ``(kind, n_posts, known, n_users)``.

    ``known`` is false for the anonymous owner, whose posts count in the
    totals but who is not a user. The histogram has fewer than sqrt(2P) + 1
    rows per kind, so windows over a kind are tiny; no per-kind totals table
    has to be joined back.
    """
    return (counts.groupBy("kind", "n_posts", (F.col("owner_id") != ANONYMOUS).alias("known"))
            .agg(F.count(F.lit(1)).alias("n_users")))


def activity_histogram(counts: DataFrame) -> DataFrame:
    """Per kind and activity level: known users with it and the posts they wrote."""
    return (known_users(counts)
            .groupBy("kind", "n_posts").agg(F.count(F.lit(1)).alias("n_users"))
            .select("kind", "n_posts", "n_users", (F.col("n_posts") * F.col("n_users")).alias("total_posts")))


def _grid_ranges(histogram: DataFrame, grid: int) -> DataFrame:
    """The histogram with the range [_lo, _hi] of grid points each level owns."""
    by_level = Window.partitionBy("kind").orderBy("n_posts").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("kind")
    h = (histogram.withColumn("_upto", F.sum("n_users").over(by_level))
         .withColumn("_n", F.sum("n_users").over(whole))
         .withColumn("_below", F.col("_upto") - F.col("n_users")))
    lo = F.expr(f"(_below * {grid}) div _n") + 1
    hi = F.least(F.lit(grid - 1).cast("long"), F.expr(f"(_upto * {grid}) div _n"))
    return h.withColumn("_lo", lo).withColumn("_hi", hi)


def activity_quantiles(histogram: DataFrame, grid: int = GRID) -> DataFrame:
    """Posts per known user at grid points 1..grid-1, exactly: ``(kind, percentile, n_posts)``."""
    ranges = _grid_ranges(histogram, grid).where(F.col("_lo") <= F.col("_hi"))
    return ranges.select("kind", F.explode(F.sequence("_lo", "_hi")).alias("_i"), "n_posts").select(
        "kind", (F.col("_i") * 100.0 / grid).alias("percentile"), "n_posts")


def percentile_breakpoints(histogram: DataFrame, grid: int = GRID) -> DataFrame:
    """The lowest percentile at which each activity level is reached; untaken levels are absent."""
    ranges = _grid_ranges(histogram, grid).where(F.col("_lo") <= F.col("_hi"))
    return ranges.select("kind", "n_posts", (F.col("_lo") * 100.0 / grid).alias("percentile"))


def _shares(counts: DataFrame) -> DataFrame:
    """Known levels with ``fraction``: posts by known users at or above the level / all posts."""
    levels = _levels(counts).withColumn("_posts", F.col("n_posts") * F.col("n_users"))
    from_top = Window.partitionBy("kind").orderBy(F.desc("n_posts"), F.desc("known")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    known_posts = F.when(F.col("known"), F.col("_posts")).otherwise(F.lit(0))
    return (levels.withColumn("_total", F.sum("_posts").over(Window.partitionBy("kind")))
            .withColumn("_written", F.sum(known_posts).over(from_top))
            .where(F.col("known"))
            .withColumn("fraction", F.col("_written") / F.col("_total"))
            .select("kind", "n_posts", "n_users", "fraction"))


def cumulative_share(counts: DataFrame) -> DataFrame:
    """Share of all posts (anonymous included) written by known users at or above each level."""
    return _shares(counts).select("kind", "n_posts", "fraction")


def user_percentiles(counts: DataFrame, kind: str, grid: int = GRID, method: str = "exact") -> DataFrame:
    """Result table for one kind: ``(percentile, fraction_of_<kind>s_created, n_posts)``.

    "Users from this percentile up have at least n_posts posts and wrote this
    fraction of all posts". In exact mode the breakpoints and the shares come
    from the same small histogram in one pass (no join). ``method="approx"``
    takes the grid from a quantile sketch and joins it to the shares on the
    activity level.
    """
    counts = counts.where(F.col("kind") == kind)
    label = f"fraction_of_{KINDS[kind]}_created"
    shares = _shares(counts)
    if method == "exact":
        ranges = _grid_ranges(shares, grid).where(F.col("_lo") <= F.col("_hi"))
        return ranges.select((F.col("_lo") * 100.0 / grid).alias("percentile"),
                             F.col("fraction").alias(label), "n_posts")
    if method == "approx":
        points = (approx_activity_quantiles(counts, grid)
                  .groupBy("n_posts").agg(F.min("percentile").alias("percentile")))
        return (points.join(shares.select("n_posts", "fraction"), "n_posts")
                .select("percentile", F.col("fraction").alias(label), "n_posts"))
    raise ValueError(f"unknown method {method!r}")


def approx_activity_quantiles(counts: DataFrame, grid: int = GRID, accuracy: int = 10000) -> DataFrame:
    """Posts per known user at grid points 1..grid-1 from a mergeable quantile sketch.

    The sketch's rank error is at most N/accuracy; levels at the extreme grid
    points follow the sketch (the very top point returns the maximum).
    """
    fractions = [i / grid for i in range(1, grid)]
    sketch = (known_users(counts).groupBy("kind")
              .agg(F.percentile_approx("n_posts", fractions, accuracy).alias("_q")))
    return sketch.select("kind", F.posexplode("_q").alias("_pos", "n_posts")).select(
        "kind", ((F.col("_pos") + 1) * 100.0 / grid).alias("percentile"), F.col("n_posts").cast("long"))


def approx_user_percentiles(curated_questions: DataFrame, curated_answers: DataFrame,
                            grid: int = GRID) -> DataFrame:
    """Both user-percentile results from sketch quantiles: ``(kind, percentile, fraction, n_posts)``."""
    counts = posts_per_user(curated_questions, curated_answers)
    parts = [user_percentiles(counts, kind, grid, "approx")
             .select(F.lit(kind).alias("kind"), "percentile",
                     F.col(f"fraction_of_{KINDS[kind]}_created").alias("fraction"), "n_posts")
             for kind in KINDS]
    return parts[0].unionByName(parts[1])


# Reference SQL (DuckDB).

COUNTS_CTE = """owner_counts AS (
    SELECT 'question' AS kind, owner_id, count(*) AS n_posts FROM curated_questions
    WHERE owner_id IS NOT NULL GROUP BY owner_id
    UNION ALL
    SELECT 'answer', owner_id, count(*) FROM curated_answers
    WHERE owner_id IS NOT NULL GROUP BY owner_id
),
histogram AS (
    SELECT kind, n_posts, count(*) AS n_users, n_posts * count(*) AS total_posts
    FROM owner_counts WHERE owner_id <> 'NA' GROUP BY kind, n_posts
),
ranked AS (
    SELECT kind, owner_id, n_posts,
           row_number() OVER (PARTITION BY kind ORDER BY n_posts) AS r,
           count(*) OVER (PARTITION BY kind) AS n
    FROM owner_counts WHERE owner_id <> 'NA'
),
quantiles AS (
    SELECT k.kind, g.i / 100 AS percentile, k.n_posts
    FROM (SELECT DISTINCT kind, n FROM ranked) n
    CROSS JOIN (SELECT unnest(range(1, 10000)) AS i) g
    JOIN ranked k ON k.kind = n.kind AND k.r = (g.i * n.n + 9999) // 10000
),
breakpoints AS (
    SELECT kind, n_posts, min(percentile) AS percentile FROM quantiles GROUP BY kind, n_posts
),
shares AS (
    SELECT h.kind, h.n_posts,
           sum(h.total_posts) OVER (PARTITION BY h.kind ORDER BY h.n_posts DESC
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / t.total AS fraction
    FROM histogram h JOIN (SELECT kind, sum(n_posts) AS total FROM owner_counts GROUP BY kind) t
      ON t.kind = h.kind
)"""

CONTRIBUTION_CTES = CURATION_CTES + (COUNTS_CTE,)

POSTS_PER_USER_SQL = with_ctes(*CONTRIBUTION_CTES, body="SELECT * FROM owner_counts")

ACTIVITY_HISTOGRAM_SQL = with_ctes(*CONTRIBUTION_CTES, body="SELECT * FROM histogram")

ACTIVITY_QUANTILES_SQL = with_ctes(*CONTRIBUTION_CTES, body="SELECT * FROM quantiles")

PERCENTILE_BREAKPOINTS_SQL = with_ctes(*CONTRIBUTION_CTES, body="SELECT * FROM breakpoints")

CUMULATIVE_SHARE_SQL = with_ctes(*CONTRIBUTION_CTES, body="SELECT kind, n_posts, fraction FROM shares")

QUESTION_USER_PERCENTILES_SQL = with_ctes(*CONTRIBUTION_CTES, body="""
SELECT b.percentile, s.fraction AS fraction_of_questions_created, b.n_posts
FROM breakpoints b JOIN shares s ON s.kind = b.kind AND s.n_posts = b.n_posts
WHERE b.kind = 'question'""")

ANSWER_USER_PERCENTILES_SQL = with_ctes(*CONTRIBUTION_CTES, body="""
SELECT b.percentile, s.fraction AS fraction_of_answers_created, b.n_posts
FROM breakpoints b JOIN shares s ON s.kind = b.kind AND s.n_posts = b.n_posts
WHERE b.kind = 'answer'""")
