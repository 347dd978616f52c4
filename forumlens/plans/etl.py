"""The cleaning job and the application that publishes every result.

``run_etl`` reads the three exports with their declared schemas (empty paths
are rejected), ranks the top tags over the whole tags input, and writes the
curated questions, curated answers and tagged corpus as Parquet partitioned
by tag, replacing earlier output. ``run_all`` then reads the curated tables
back, computes the six published results from them, writes each (sorted where
the consumer expects an order) and registers all six as SQL views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from forumlens.operators import contribution, curation, engagement, response, trends
from forumlens.sources.csv_export import read_exports
from forumlens.session import work_dir
from forumlens.sources.tables import (
    read_raw, read_table, register_results, run_concurrently, write_curated, write_result,
)

CURATED_NAMES = {"questions": "curated_questions", "answers": "curated_answers", "corpus": "corpus"}
RESULT_NAMES = ["answer_speed", "engagement_by_tag", "top_tags_by_year", "monthly_tag_usage",
                "question_user_percentiles", "answer_user_percentiles"]


def curate_and_write(questions: DataFrame, answers: DataFrame, tags: DataFrame, out: str,
                     n: int = curation.TOP_N) -> None:
    c = curation.curate(questions, answers, tags, n)
    write_curated({"questions": c.questions, "answers": c.answers, "corpus": c.corpus}, out)


def manifest(spark: SparkSession, out: str) -> DataFrame:
    """Rows written per curated table and tag: ``(table_name, tag, n_rows)``."""
    parts = [read_table(spark, out, name).groupBy("tag").agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "tag", "n_rows")
             for name in ("questions", "answers", "corpus")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def land_exports(spark: SparkSession, exports: tuple[DataFrame, DataFrame, DataFrame]) -> list[DataFrame]:
    """Store parsed exports as Parquet, so that three curated tables don't parse each of them again.

    A CSV file whose fields span lines can't be split either; its stored copy can.
    """
    folder = work_dir(spark, "exports")
    names = ("questions", "answers", "tags")
    run_concurrently([lambda df=df, name=name: df.write.parquet(f"{folder}/{name}")
                      for name, df in zip(names, exports)])
    return [read_raw(spark, f"{folder}/{name}", name) for name in names]


def run_etl(spark: SparkSession, questions: str, answers: str, tags: str, out: str,
            fmt: str = "csv", n: int = curation.TOP_N) -> DataFrame:
    """Curate three exports into ``out``; returns the manifest of what was written."""
    if not out or not str(out).strip():
        raise ValueError("output path is empty")
    exports = read_exports(spark, questions, answers, tags, fmt)
    if fmt == "csv":
        exports = land_exports(spark, exports)
    curate_and_write(*exports, out, n)
    return manifest(spark, out)


# Order in which each published result is written, as (column, descending);
# the other results are unordered.
RESULT_ORDER = {
    "top_tags_by_year": [("year", True), ("n_questions", True)],
    "monthly_tag_usage": [("tag", False), ("year", False), ("month", False)],
    "question_user_percentiles": [("percentile", True)],
    "answer_user_percentiles": [("percentile", True)],
}


def order_result(df: DataFrame, name: str) -> DataFrame:
    """Sort a result table the way its readers expect, once, just before it is written."""
    order = RESULT_ORDER.get(name)
    if not order:
        return df
    return df.orderBy(*[F.desc(c) if descending else F.asc(c) for c, descending in order])


def results_from_curated(curated_q: DataFrame, curated_a: DataFrame) -> dict[str, DataFrame]:
    """The six published results, each in the order its consumers read it."""
    first = response.first_answers_from_curated(curated_q, curated_a)
    q_counts = contribution.owner_counts(curated_q, "question")
    a_counts = contribution.owner_counts(curated_a, "answer")
    results = {
        "answer_speed": response.answer_speed(first),
        "engagement_by_tag": engagement.engagement_by_tag(curated_q, curated_a),
        "top_tags_by_year": trends.top_tags_by_year(curated_q),
        "monthly_tag_usage": trends.monthly_tag_usage(curated_q),
        "question_user_percentiles": contribution.user_percentiles(q_counts, "question"),
        "answer_user_percentiles": contribution.user_percentiles(a_counts, "answer"),
    }
    return {name: order_result(df, name) for name, df in results.items()}


def publish_result(spark: SparkSession, curated_root: str, out: str, name: str) -> DataFrame:
    """Refresh one published result from stored curated tables; returns its stored table."""
    results = results_from_curated(read_table(spark, curated_root, "questions"),
                                   read_table(spark, curated_root, "answers"))
    return store_result(spark, results[name], out, name)


def store_result(spark: SparkSession, result: DataFrame, out: str, name: str) -> DataFrame:
    """Replace the stored table of a published result, in its readers' order; returns it."""
    write_result(order_result(result, name), out, name)
    return read_table(spark, out, name)


def publish_results(spark: SparkSession, curated_root: str, out: str) -> None:
    """Compute the six results from stored curated tables, write them and register SQL views."""
    cq = read_table(spark, curated_root, "questions")
    ca = read_table(spark, curated_root, "answers")
    run_concurrently([lambda df=df, name=name: write_result(df, out, name)
                      for name, df in results_from_curated(cq, ca).items()])
    register_results(spark, out, RESULT_NAMES)


def run_all(spark: SparkSession, questions: str, answers: str, tags: str, out: str,
            fmt: str = "csv", n: int = curation.TOP_N) -> DataFrame:
    """The cleaning job then every analysis in one application.

    Writes ``out/curated/{questions,answers,corpus}`` and ``out/results/<name>``;
    returns ``(table_name, n_rows)`` per written table. A rerun replaces the
    previous output.
    """
    if not out or not str(out).strip():
        raise ValueError("output path is empty")
    curated_root = f"{out.rstrip('/')}/curated"
    results_root = f"{out.rstrip('/')}/results"
    run_etl(spark, questions, answers, tags, curated_root, fmt, n)
    publish_results(spark, curated_root, results_root)
    counts = [read_table(spark, curated_root, stored).agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias("table_name"), "n_rows")
              for stored, name in CURATED_NAMES.items()]
    counts += [read_table(spark, results_root, name).agg(F.count(F.lit(1)).alias("n_rows"))
               .select(F.lit(name).alias("table_name"), "n_rows") for name in RESULT_NAMES]
    out_df = counts[0]
    for part in counts[1:]:
        out_df = out_df.unionByName(part)
    return out_df


# The dashboard's question over the registered result views, in SQL.
RESULT_VIEWS_QUERY = """
SELECT e.tag, s.avg_answer_hours, e.avg_question_score, e.avg_answer_score,
       e.total_questions, e.total_answers,
       coalesce(y.n_years, 0) AS n_years, coalesce(m.n_months, 0) AS n_months
FROM engagement_by_tag e
LEFT JOIN answer_speed s ON s.tag = e.tag
LEFT JOIN (SELECT tag, count(*) AS n_years FROM top_tags_by_year GROUP BY tag) y ON y.tag = e.tag
LEFT JOIN (SELECT tag, count(*) AS n_months FROM monthly_tag_usage GROUP BY tag) m ON m.tag = e.tag"""


def query_result_views(spark: SparkSession, questions: str, answers: str, tags: str, out: str,
                       fmt: str = "csv") -> DataFrame:
    """Publish the six results, then answer the dashboard's question in SQL over their names."""
    run_all(spark, questions, answers, tags, out, fmt)
    return spark.sql(RESULT_VIEWS_QUERY)



# Reference SQL (DuckDB) for the written outputs.

def _nest(name: str, sql: str) -> str:
    return f"{name} AS ({sql})"


def _result_ctes() -> str:
    from forumlens.operators.contribution import (
        ANSWER_USER_PERCENTILES_SQL, QUESTION_USER_PERCENTILES_SQL,
    )
    from forumlens.operators.engagement import ENGAGEMENT_BY_TAG_SQL
    from forumlens.operators.response import ANSWER_SPEED_SQL
    from forumlens.operators.trends import MONTHLY_TAG_USAGE_SQL, TOP_TAGS_BY_YEAR_SQL
    parts = {
        "answer_speed": ANSWER_SPEED_SQL, "engagement_by_tag": ENGAGEMENT_BY_TAG_SQL,
        "top_tags_by_year": TOP_TAGS_BY_YEAR_SQL, "monthly_tag_usage": MONTHLY_TAG_USAGE_SQL,
        "question_user_percentiles": QUESTION_USER_PERCENTILES_SQL,
        "answer_user_percentiles": ANSWER_USER_PERCENTILES_SQL,
    }
    return ",\n".join(_nest(name, sql) for name, sql in parts.items())


def _curated_ctes() -> str:
    return ",\n".join([
        _nest("curated_questions_out", curation.CURATED_QUESTIONS_SQL),
        _nest("curated_answers_out", curation.CURATED_ANSWERS_SQL),
        _nest("corpus_out", curation.TAGGED_CORPUS_SQL),
    ])


FORUM_ETL_SQL = "WITH " + _curated_ctes() + """
SELECT 'questions' AS table_name, tag, count(*) AS n_rows FROM curated_questions_out GROUP BY tag
UNION ALL SELECT 'answers', tag, count(*) FROM curated_answers_out GROUP BY tag
UNION ALL SELECT 'corpus', tag, count(*) FROM corpus_out GROUP BY tag"""

RUN_ALL_RESULTS_SQL = "WITH " + _curated_ctes() + ",\n" + _result_ctes() + """
SELECT 'curated_questions' AS table_name, count(*) AS n_rows FROM curated_questions_out
UNION ALL SELECT 'curated_answers', count(*) FROM curated_answers_out
UNION ALL SELECT 'corpus', count(*) FROM corpus_out
UNION ALL SELECT 'answer_speed', count(*) FROM answer_speed
UNION ALL SELECT 'engagement_by_tag', count(*) FROM engagement_by_tag
UNION ALL SELECT 'top_tags_by_year', count(*) FROM top_tags_by_year
UNION ALL SELECT 'monthly_tag_usage', count(*) FROM monthly_tag_usage
UNION ALL SELECT 'question_user_percentiles', count(*) FROM question_user_percentiles
UNION ALL SELECT 'answer_user_percentiles', count(*) FROM answer_user_percentiles"""

QUERY_RESULT_VIEWS_SQL = "WITH " + _result_ctes() + RESULT_VIEWS_QUERY
