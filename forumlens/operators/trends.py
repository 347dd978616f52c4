"""Technology trends: questions per tag over years, months and days, and fits.

All counts are aggregated first (partial aggregation on every task, so the
hot tag costs one partial row per task) and only the small count tables are
ranked, joined or windowed afterwards. The year, month and day are UTC
calendar parts (``forumlens.functions.time``), independent of the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from forumlens.functions import utc_month, utc_year
from forumlens.operators.curation import CURATION_CTES, FIRST_TIMES_CTE, with_ctes

TOP_N = 10


def calendar_parts(posts: DataFrame, ts: str = "created_at") -> DataFrame:
    """Adds the UTC ``year`` and ``month`` of a timestamp column (null for a null time)."""
    return posts.withColumn("year", utc_year(ts)).withColumn("month", utc_month(ts))


def top_tags_by_total(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` tags with the largest summed ``n_questions`` (ties by tag ascending): ``(tag)``."""
    totals = counts.groupBy("tag").agg(F.sum("n_questions").alias("_total"))
    return totals.orderBy(F.desc("_total"), F.asc("tag")).limit(n).select("tag")



def top_tags_by_year(curated_questions: DataFrame, n: int = TOP_N) -> DataFrame:
    """Curated question rows per year for the ``n`` tags with most rows overall.

    Null times form a null-year group. The top tags are chosen from the
    aggregated counts (tags by total, not a per-year ranking).
    """
    counts = (curated_questions.groupBy("tag", utc_year("created_at").alias("year"))
              .agg(F.count(F.lit(1)).alias("n_questions")))
    return counts.join(F.broadcast(top_tags_by_total(counts, n)), "tag", "left_semi")


def monthly_tag_usage(curated_questions: DataFrame, n: int = TOP_N) -> DataFrame:
    """Curated question rows per year and month for the ``n`` tags with most rows."""
    counts = (curated_questions.groupBy("tag", utc_year("created_at").alias("year"),
                                        utc_month("created_at").alias("month"))
              .agg(F.count(F.lit(1)).alias("n_questions")))
    return counts.join(F.broadcast(top_tags_by_total(counts, n)), "tag", "left_semi")


def seasonal_profile(monthly: DataFrame) -> DataFrame:
    """Mean monthly questions per tag and calendar month over the years with a row."""
    return (monthly.where(F.col("month").isNotNull()).groupBy("tag", "month")
            .agg(F.avg("n_questions").alias("avg_questions")))


def yearly_profile(yearly: DataFrame) -> DataFrame:
    """Mean questions per tag and year (each group has one row, so its count)."""
    return (yearly.where(F.col("year").isNotNull()).groupBy("tag", "year")
            .agg(F.avg("n_questions").alias("avg_questions")))


def _fit(points: DataFrame, keys: list[str]) -> DataFrame:
    """Ordinary least squares of y on x per group; null when x has one distinct value."""
    return points.groupBy(*keys).agg(F.regr_slope("y", "x").alias("slope"),
                                     F.regr_intercept("y", "x").alias("intercept"))


def fit_trend(seasonal: DataFrame, yearly_prof: DataFrame) -> DataFrame:
    """Least-squares trend lines per tag: ``(axis, tag, slope, intercept)``.

    axis ``month`` fits the seasonal profile over the month of the year,
    axis ``year`` the yearly profile over the calendar year.
    """
    by_month = seasonal.select(F.lit("month").alias("axis"), "tag",
                               F.col("month").cast("double").alias("x"),
                               F.col("avg_questions").alias("y"))
    by_year = yearly_prof.select(F.lit("year").alias("axis"), "tag",
                                 F.col("year").cast("double").alias("x"),
                                 F.col("avg_questions").alias("y"))
    return _fit(by_month.unionByName(by_year), ["axis", "tag"])


def _with_given_line(df: DataFrame, coefficients: DataFrame, x: str) -> DataFrame:
    """Add ``fitted = slope * x + intercept`` from the line of the lower-cased tag.

    A tag without a line gets 0.0; a null x gives null. The coefficient table
    is joined without a hint: the planner broadcasts it when its size is
    small, and falls back to a shuffle join otherwise.
    """
    lines = coefficients.select(F.col("tag").alias("_line_tag"), "slope", "intercept")
    joined = df.join(lines, F.lower(df["tag"]) == lines["_line_tag"], "left")
    fitted = (F.when(F.col(x).isNull(), F.lit(None).cast("double"))
              .when(F.col("_line_tag").isNull(), F.lit(0.0))
              .otherwise(F.col("slope") * F.col(x) + F.col("intercept")))
    return joined.withColumn("fitted", fitted).drop("_line_tag", "slope", "intercept")


def apply_trend(monthly: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Every monthly usage row with the given trend line's value at its month."""
    return _with_given_line(monthly, coefficients, "month").select(
        "tag", "year", "month", "n_questions", "fitted")


def monthly_trend(monthly: DataFrame, coefficients: DataFrame | None = None) -> DataFrame:
    """Seasonality chart data: mean questions per tag and calendar month beside a trend line.

    With ``coefficients`` the given lines are used (0.0 for a tag without
    one); without, a least-squares line is fitted per tag.
    """
    seasonal = seasonal_profile(monthly)
    if coefficients is None:
        points = seasonal.select("tag", F.col("month").cast("double").alias("x"),
                                 F.col("avg_questions").alias("y"))
        lines = _fit(points, ["tag"])
        return (seasonal.join(lines, "tag")
                .select("tag", "month", "avg_questions",
                        (F.col("slope") * F.col("month") + F.col("intercept")).alias("fitted")))
    return _with_given_line(seasonal, coefficients, "month").select(
        "tag", "month", "avg_questions", "fitted")


def yearly_trend(yearly: DataFrame, coefficients: DataFrame | None = None) -> DataFrame:
    """Long-term chart data: questions per tag and year beside a straight line.

    Without ``coefficients`` the line is the least-squares fit over the tag's
    years (null for a tag with a single year).
    """
    profile = yearly_profile(yearly)
    if coefficients is not None:
        return _with_given_line(profile, coefficients, "year").select(
            "tag", "year", "avg_questions", "fitted")
    points = profile.select("tag", F.col("year").cast("double").alias("x"),
                            F.col("avg_questions").alias("y"))
    lines = _fit(points, ["tag"])
    return (profile.join(lines, "tag")
            .select("tag", "year", "avg_questions",
                    (F.col("slope") * F.col("year") + F.col("intercept")).alias("fitted")))


def monthly_tag_usage_filled(monthly: DataFrame) -> DataFrame:
    """Monthly counts per tag with every month of the overall span present (0 if empty).

    Tags whose questions all lack a time have no dated month and get zeros.
    Each tag row generates its own month sequence from the overall first to
    last month (a generator per tag, not a cross join); the span is bounded
    by the calendar, and the tags by the top-tag count.
    """
    dated = monthly.withColumn("_m", F.make_date("year", "month", F.lit(1)))
    span = (dated.groupBy("tag").agg(F.min("_m").alias("_lo"), F.max("_m").alias("_hi"))
            .withColumn("_lo", F.min("_lo").over(Window.partitionBy()))
            .withColumn("_hi", F.max("_hi").over(Window.partitionBy())))
    grid = span.where(F.col("_lo").isNotNull()).select("tag", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("_m"))
    filled = grid.join(dated.select("tag", "_m", "n_questions"), ["tag", "_m"], "left")
    return filled.select("tag", F.year("_m").alias("year"), F.month("_m").alias("month"),
                         F.coalesce("n_questions", F.lit(0)).cast("bigint").alias("n_questions"))


def monthly_tag_share(monthly: DataFrame, questions: DataFrame) -> DataFrame:
    """Each tag's share of all distinct questions asked in its UTC month."""
    asked = (questions.where(F.col("id").isNotNull() & F.col("created_at").isNotNull())
             .groupBy(utc_year("created_at").alias("year"), utc_month("created_at").alias("month"))
             .agg(F.countDistinct("id").alias("all_questions")))
    return (monthly.where(F.col("month").isNotNull()).join(asked, ["year", "month"])
            .select("tag", "year", "month", "n_questions", "all_questions",
                    (F.col("n_questions") / F.col("all_questions")).alias("share")))


def yoy_tag_growth(yearly: DataFrame) -> DataFrame:
    """Year-over-year growth of questions per tag (null without a row for the year before)."""
    w = Window.partitionBy("tag").orderBy("year")
    rows = yearly.where(F.col("year").isNotNull())
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("n_questions").over(w))
    return (rows.withColumn("prev_questions", prev)
            .withColumn("growth", F.col("n_questions") / F.col("prev_questions") - 1)
            .select("tag", "year", "n_questions", "prev_questions", "growth"))


def tag_rank_by_year(questions: DataFrame, tags: DataFrame, k: int = TOP_N) -> DataFrame:
    """The ``k`` tags with most distinct questions in each year, ranked within the year.

    A question's year is that of its earliest non-null creation time. All
    non-empty tags compete (not only the overall top tags). The per-year
    ranking keeps a partial top ``k`` per task before the shuffle.
    """
    first = (questions.where(F.col("id").isNotNull() & F.col("created_at").isNotNull())
             .groupBy("id").agg(F.min("created_at").alias("_first")))
    tagged = (tags.where(F.col("tag").isNotNull() & (F.col("tag") != ""))
              .select(F.col("question_id").alias("id"), "tag"))
    counts = (first.join(tagged, "id")
              .select(utc_year("_first").alias("year"), "tag", "id").distinct()
              .groupBy("year", "tag").agg(F.count(F.lit(1)).alias("n_questions")))
    rank = F.row_number().over(Window.partitionBy("year").orderBy(F.desc("n_questions"), "tag"))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("year", "rank", "tag", "n_questions"))


def tag_cooccurrence(curated_questions: DataFrame) -> DataFrame:
    """Distinct questions carrying both tags, for every pair of different top tags.

    Each question's sorted set of top tags (at most the number of top tags)
    is expanded into its pairs with array functions, so no self-join runs.
    """
    sets = (curated_questions.groupBy("id").agg(F.array_sort(F.collect_set("tag")).alias("_tags")))
    pairs = sets.select(F.explode(F.expr(
        "flatten(transform(_tags, (a, i) -> "
        "transform(slice(_tags, i + 2, size(_tags)), b -> named_struct('tag_a', a, 'tag_b', b))))"
    )).alias("_p"))
    return (pairs.groupBy(F.col("_p.tag_a").alias("tag_a"), F.col("_p.tag_b").alias("tag_b"))
            .agg(F.count(F.lit(1)).alias("n_questions")))


def approx_distinct_askers(curated_questions: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct known askers per tag and UTC month (HyperLogLog sketch).

    The sketch keeps exact counts while a group is small and stays within a
    few per cent above that; it is merged across tasks, so hot groups cost one
    fixed-size sketch per task.
    """
    known = curated_questions.where(F.col("created_at").isNotNull() & F.col("owner_id").isNotNull()
                                    & (F.col("owner_id") != "NA"))
    return (known.groupBy("tag", utc_year("created_at").alias("year"),
                          utc_month("created_at").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("owner_id", lg_config_k)).alias("n_askers")))


def daily_tag_counts(curated_questions: DataFrame) -> DataFrame:
    """Curated question rows per tag in tumbling UTC days of creation time."""
    day = F.window("created_at", "1 day")
    return (curated_questions.where(F.col("created_at").isNotNull())
            .groupBy("tag", day.alias("w")).agg(F.count(F.lit(1)).alias("n_questions"))
            .select("tag", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n_questions"))


def trending_tags_sliding(questions: DataFrame, tags: DataFrame, k: int = 3,
                          length: str = "7 days", slide: str = "1 day") -> DataFrame:
    """The ``k`` busiest tags in each sliding window of creation time.

    A question id counts once per window it was created in (any of its rows)
    and once per non-empty tag it carries.
    """
    asked = (questions.where(F.col("id").isNotNull() & F.col("created_at").isNotNull())
             .select("id", F.window("created_at", length, slide).alias("w"))
             .select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))
             .distinct())
    tagged = (tags.where(F.col("tag").isNotNull() & (F.col("tag") != ""))
              .select(F.col("question_id").alias("id"), "tag").distinct())
    counts = (asked.join(tagged, "id")
              .groupBy("window_start", "window_end", "tag")
              .agg(F.count(F.lit(1)).alias("n_questions")))
    return rank_window_tags(counts, k)


def rank_window_tags(counts: DataFrame, k: int) -> DataFrame:
    """Rank tags within each window by count (ties by tag) and keep the top ``k``."""
    rank = F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("n_questions"), "tag"))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("window_start", "window_end", "rank", "tag", "n_questions"))


# Reference SQL (DuckDB).

YEARLY_CTE = """yearly_counts AS (
    SELECT tag, CAST(year(created_at AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS n_questions
    FROM curated_questions GROUP BY 1, 2
),
yearly AS (
    SELECT * FROM yearly_counts WHERE tag IN (
        SELECT tag FROM yearly_counts GROUP BY tag ORDER BY sum(n_questions) DESC, tag LIMIT 10)
)"""

MONTHLY_CTE = """monthly_counts AS (
    SELECT tag, CAST(year(created_at AT TIME ZONE 'UTC') AS INTEGER) AS year,
           CAST(month(created_at AT TIME ZONE 'UTC') AS INTEGER) AS month, count(*) AS n_questions
    FROM curated_questions GROUP BY 1, 2, 3
),
monthly AS (
    SELECT * FROM monthly_counts WHERE tag IN (
        SELECT tag FROM monthly_counts GROUP BY tag ORDER BY sum(n_questions) DESC, tag LIMIT 10)
)"""

TREND_CTES = CURATION_CTES + (YEARLY_CTE, MONTHLY_CTE)

TOP_TAGS_BY_YEAR_SQL = with_ctes(*TREND_CTES, body="SELECT * FROM yearly")

MONTHLY_TAG_USAGE_SQL = with_ctes(*TREND_CTES, body="SELECT * FROM monthly")

SEASONAL_PROFILE_SQL = with_ctes(*TREND_CTES, body="""
SELECT tag, month, avg(n_questions) AS avg_questions FROM monthly
WHERE month IS NOT NULL GROUP BY tag, month""")

YEARLY_PROFILE_SQL = with_ctes(*TREND_CTES, body="""
SELECT tag, year, avg(n_questions) AS avg_questions FROM yearly
WHERE year IS NOT NULL GROUP BY tag, year""")

FIT_TREND_SQL = with_ctes(*TREND_CTES, body="""
SELECT axis, tag,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept
FROM (SELECT 'month' AS axis, tag, CAST(month AS DOUBLE) AS x, avg(n_questions) AS y
      FROM monthly WHERE month IS NOT NULL GROUP BY tag, month
      UNION ALL
      SELECT 'year', tag, CAST(year AS DOUBLE), avg(n_questions)
      FROM yearly WHERE year IS NOT NULL GROUP BY tag, year) p
GROUP BY axis, tag""")

APPLY_TREND_SQL = with_ctes(*TREND_CTES, body="""
SELECT m.tag, m.year, m.month, m.n_questions,
       CASE WHEN m.month IS NULL THEN NULL
            WHEN c.tag IS NULL THEN 0.0
            ELSE c.slope * m.month + c.intercept END AS fitted
FROM monthly m LEFT JOIN trend_coefficients c ON c.tag = lower(m.tag)""")

MONTHLY_TREND_SQL = with_ctes(*TREND_CTES, body="""
SELECT s.tag, s.month, s.avg_questions,
       CASE WHEN c.tag IS NULL THEN 0.0 ELSE c.slope * s.month + c.intercept END AS fitted
FROM (SELECT tag, month, avg(n_questions) AS avg_questions FROM monthly
      WHERE month IS NOT NULL GROUP BY tag, month) s
LEFT JOIN trend_coefficients c ON c.tag = lower(s.tag)""")

YEARLY_TREND_SQL = with_ctes(*TREND_CTES, body="""
SELECT p.tag, p.year, p.avg_questions,
       CASE WHEN l.n_years > 1 THEN l.slope * p.year + l.intercept END AS fitted
FROM (SELECT tag, year, avg(n_questions) AS avg_questions FROM yearly
      WHERE year IS NOT NULL GROUP BY tag, year) p
JOIN (SELECT tag, count(DISTINCT year) AS n_years,
             regr_slope(n_questions, CAST(year AS DOUBLE)) AS slope,
             regr_intercept(n_questions, CAST(year AS DOUBLE)) AS intercept
      FROM yearly WHERE year IS NOT NULL GROUP BY tag) l USING (tag)""")

MONTHLY_TAG_USAGE_FILLED_SQL = with_ctes(*TREND_CTES, body="""
SELECT t.tag, CAST(year(g.m) AS INTEGER) AS year, CAST(month(g.m) AS INTEGER) AS month,
       coalesce(m.n_questions, 0) AS n_questions
FROM (SELECT DISTINCT tag FROM monthly) t
CROSS JOIN (SELECT unnest(generate_series(min(make_date(year, month, 1)), max(make_date(year, month, 1)),
                                          INTERVAL 1 MONTH)) AS m
            FROM monthly WHERE month IS NOT NULL) g
LEFT JOIN monthly m ON m.tag = t.tag AND m.year = year(g.m) AND m.month = month(g.m)""")

MONTHLY_TAG_SHARE_SQL = with_ctes(*TREND_CTES, body="""
SELECT m.tag, m.year, m.month, m.n_questions, a.all_questions,
       m.n_questions / a.all_questions AS share
FROM monthly m JOIN (
    SELECT CAST(year(created_at AT TIME ZONE 'UTC') AS INTEGER) AS year,
           CAST(month(created_at AT TIME ZONE 'UTC') AS INTEGER) AS month,
           count(DISTINCT id) AS all_questions
    FROM questions WHERE id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2) a
  ON a.year = m.year AND a.month = m.month""")

YOY_TAG_GROWTH_SQL = with_ctes(*TREND_CTES, body="""
SELECT y.tag, y.year, y.n_questions, p.n_questions AS prev_questions,
       y.n_questions / p.n_questions - 1 AS growth
FROM yearly y LEFT JOIN yearly p ON p.tag = y.tag AND p.year = y.year - 1
WHERE y.year IS NOT NULL""")

TAG_RANK_BY_YEAR_SQL = with_ctes(FIRST_TIMES_CTE, body="""
SELECT year, CAST(rank AS INTEGER) AS rank, tag, n_questions FROM (
  SELECT year, tag, n_questions,
         row_number() OVER (PARTITION BY year ORDER BY n_questions DESC, tag) AS rank
  FROM (SELECT CAST(year(f.first_asked_at AT TIME ZONE 'UTC') AS INTEGER) AS year, t.tag,
               count(DISTINCT f.id) AS n_questions
        FROM first_times f JOIN tags t ON t.question_id = f.id
        WHERE t.tag IS NOT NULL AND t.tag <> ''
        GROUP BY 1, 2)) WHERE rank <= 10""")

TAG_COOCCURRENCE_SQL = with_ctes(*CURATION_CTES, body="""
SELECT a.tag AS tag_a, b.tag AS tag_b, count(DISTINCT a.id) AS n_questions
FROM (SELECT DISTINCT id, tag FROM curated_questions) a
JOIN (SELECT DISTINCT id, tag FROM curated_questions) b ON a.id = b.id AND a.tag < b.tag
GROUP BY 1, 2""")

APPROX_DISTINCT_ASKERS_SQL = with_ctes(*CURATION_CTES, body="""
SELECT tag, CAST(year(created_at AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(created_at AT TIME ZONE 'UTC') AS INTEGER) AS month,
       count(DISTINCT owner_id) AS n_askers
FROM curated_questions
WHERE created_at IS NOT NULL AND owner_id IS NOT NULL AND owner_id <> 'NA'
GROUP BY 1, 2, 3""")

DAILY_TAG_COUNTS_SQL = with_ctes(*CURATION_CTES, body="""
SELECT tag, time_bucket(INTERVAL 1 DAY, created_at, 'UTC') AS window_start,
       time_bucket(INTERVAL 1 DAY, created_at, 'UTC') + INTERVAL 1 DAY AS window_end,
       count(*) AS n_questions
FROM curated_questions WHERE created_at IS NOT NULL GROUP BY 1, 2, 3""")

TRENDING_TAGS_SLIDING_SQL = """
WITH asked AS (
    SELECT DISTINCT id, time_bucket(INTERVAL 1 DAY, created_at, 'UTC') AS day
    FROM questions WHERE id IS NOT NULL AND created_at IS NOT NULL
), windows AS (
    SELECT DISTINCT a.id, a.day - INTERVAL 1 DAY * r.k AS window_start
    FROM asked a CROSS JOIN range(0, 7) AS r(k)
), tagged AS (
    SELECT DISTINCT question_id AS id, tag FROM tags WHERE tag IS NOT NULL AND tag <> ''
), counts AS (
    SELECT w.window_start, t.tag, count(*) AS n_questions
    FROM windows w JOIN tagged t USING (id) GROUP BY 1, 2
)
SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, CAST(rank AS INTEGER) AS rank, tag, n_questions
FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n_questions DESC, tag) AS rank FROM counts)
WHERE rank <= 3"""
