"""Ready-to-run reports over a folder of forum tables.

Each function takes a session and the folder holding ``questions.parquet``,
``answers.parquet``, ``tags.parquet``, ``post_updates.parquet`` and
``trend_coefficients.parquet``, and returns one lazy result DataFrame. Jobs
that publish tables write them under a fresh folder of the session's
checkpoint root (see :func:`forumlens.session.work_dir`) unless given one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from forumlens.operators import (
    contribution, corpus, curation, engagement, engagement_history, expertise, forecast, profiles, quality, response, sessions, terms, trend_breaks, trends,
    updates, waiting,
)
from forumlens.plans.forum import Forum
from forumlens.session import work_dir
from forumlens.sources.tables import run_concurrently


# Cleaning job outputs

def top_tags(spark: SparkSession, root: str) -> DataFrame:
    """The ten most used tags, which decide what every curated table keeps."""
    return Forum(spark, root).top


def curated_questions(spark: SparkSession, root: str) -> DataFrame:
    """Questions paired with each of their top tags."""
    return Forum(spark, root).curated_questions


def curated_answers(spark: SparkSession, root: str) -> DataFrame:
    """Answers posted after their question, with each top tag of the question."""
    return Forum(spark, root).curated_answers


def tagged_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Question bodies with each top tag: the tag model's input."""
    return Forum(spark, root).corpus


def valid_answers(spark: SparkSession, root: str) -> DataFrame:
    """Raw answers posted strictly after their question."""
    f = Forum(spark, root)
    return curation.valid_answers(f.answers, f.questions)


# Response speed

def question_answer_pairs(spark: SparkSession, root: str) -> DataFrame:
    f = Forum(spark, root)
    return response.question_answer_pairs(f.curated_questions, f.curated_answers)


def first_answers(spark: SparkSession, root: str) -> DataFrame:
    return Forum(spark, root).first_answers


def answer_speed(spark: SparkSession, root: str) -> DataFrame:
    """Mean hours from question to its first good answer, per top tag."""
    return response.answer_speed(Forum(spark, root).first_answers)


def answer_speed_by_year(spark: SparkSession, root: str) -> DataFrame:
    return response.answer_speed_by_year(Forum(spark, root).first_answers)


def answer_speed_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean hours to the first good answer per top tag and UTC hour asked."""
    return response.answer_speed_by_hour(Forum(spark, root).first_answers)


def unanswered_share_by_tag(spark: SparkSession, root: str) -> DataFrame:
    f = Forum(spark, root)
    return response.unanswered_share_by_tag(f.curated_questions, f.first_answers)


def approx_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return response.approx_latency_quantiles(Forum(spark, root).first_answers)


def answer_wait_curve(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How long questions wait for a good answer, open ones included; stores every top tag's median wait."""
    f = Forum(spark, root)
    out = out or work_dir(spark, "answer_wait_curve")
    waiting.answer_wait_curve(f.curated_questions, f.first_answers, f.questions, f.answers).write.mode(
        "overwrite").parquet(f"{out}/answer_wait_curve")
    curve = spark.read.parquet(f"{out}/answer_wait_curve")
    waiting.median_wait(curve, f.top).write.mode("overwrite").parquet(f"{out}/median_wait")
    return curve


# Engagement

def question_stats_by_tag(spark: SparkSession, root: str) -> DataFrame:
    return engagement.question_stats_by_tag(Forum(spark, root).curated_questions)


def answer_stats_by_tag(spark: SparkSession, root: str) -> DataFrame:
    return engagement.answer_stats_by_tag(Forum(spark, root).curated_answers)


def engagement_by_tag(spark: SparkSession, root: str) -> DataFrame:
    f = Forum(spark, root)
    return engagement.engagement_by_tag(f.curated_questions, f.curated_answers)


def engagement_history_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Engagement per tag as it stood at the end of every month, by the change feed."""
    f = Forum(spark, root)
    return engagement_history.engagement_history_by_tag(f.curated_questions, f.curated_answers, f.post_updates)


def answers_per_question_by_tag(spark: SparkSession, root: str) -> DataFrame:
    f = Forum(spark, root)
    return engagement.answers_per_question_by_tag(f.curated_questions, f.curated_answers)


def top_answerers_by_tag(spark: SparkSession, root: str) -> DataFrame:
    return engagement.top_answerers_by_tag(Forum(spark, root).curated_answers)


def answerer_retention_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Known answerers per top tag and year, and the share who answer the tag again next year."""
    return engagement.answerer_retention_by_year(Forum(spark, root).curated_answers)


def top_answerers_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The ten most active known answerers per top tag and year: who carries a community over time."""
    return engagement.top_answerers_by_year(Forum(spark, root).curated_answers)


def first_answer_owner_share(spark: SparkSession, root: str) -> DataFrame:
    """Per top tag, the share of first good answers that its ten most active answerers wrote."""
    f = Forum(spark, root)
    return engagement.first_answer_owner_share(f.curated_answers, f.first_answers)


def top_questions_by_tag(spark: SparkSession, root: str) -> DataFrame:
    return engagement.top_questions_by_tag(Forum(spark, root).curated_questions)


def closure_rate_by_tag(spark: SparkSession, root: str) -> DataFrame:
    f = Forum(spark, root)
    return engagement.closure_rate_by_tag(f.curated_questions, f.questions)


# Trends

def top_tags_by_year(spark: SparkSession, root: str) -> DataFrame:
    return trends.top_tags_by_year(Forum(spark, root).curated_questions)


def monthly_tag_usage(spark: SparkSession, root: str) -> DataFrame:
    return trends.monthly_tag_usage(Forum(spark, root).curated_questions)


def seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    return trends.seasonal_profile(monthly_tag_usage(spark, root))


def yearly_profile(spark: SparkSession, root: str) -> DataFrame:
    return trends.yearly_profile(top_tags_by_year(spark, root))


def fit_trend(spark: SparkSession, root: str) -> DataFrame:
    f = Forum(spark, root)
    return trends.fit_trend(trends.seasonal_profile(trends.monthly_tag_usage(f.curated_questions)),
                            trends.yearly_profile(trends.top_tags_by_year(f.curated_questions)))


def apply_trend(spark: SparkSession, root: str) -> DataFrame:
    f = Forum(spark, root)
    return trends.apply_trend(trends.monthly_tag_usage(f.curated_questions), f.trend_coefficients)


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    f = Forum(spark, root)
    return trends.monthly_trend(trends.monthly_tag_usage(f.curated_questions), f.trend_coefficients)


def yearly_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.yearly_trend(top_tags_by_year(spark, root))


def monthly_tag_usage_filled(spark: SparkSession, root: str) -> DataFrame:
    return trends.monthly_tag_usage_filled(monthly_tag_usage(spark, root))


def monthly_tag_share(spark: SparkSession, root: str) -> DataFrame:
    f = Forum(spark, root)
    return trends.monthly_tag_share(trends.monthly_tag_usage(f.curated_questions), f.questions)


def yoy_tag_growth(spark: SparkSession, root: str) -> DataFrame:
    return trends.yoy_tag_growth(top_tags_by_year(spark, root))


def tag_rank_by_year(spark: SparkSession, root: str) -> DataFrame:
    f = Forum(spark, root)
    return trends.tag_rank_by_year(f.questions, f.tags)


def tag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return trends.tag_cooccurrence(Forum(spark, root).curated_questions)


def approx_distinct_askers(spark: SparkSession, root: str) -> DataFrame:
    return trends.approx_distinct_askers(Forum(spark, root).curated_questions)


def daily_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    return trends.daily_tag_counts(Forum(spark, root).curated_questions)


def trending_tags_sliding(spark: SparkSession, root: str) -> DataFrame:
    f = Forum(spark, root)
    return trends.trending_tags_sliding(f.questions, f.tags)


def trend_breaks_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Segments of each top tag's monthly questions with a trend line of their own."""
    return trend_breaks.trend_breaks_by_tag(monthly_tag_usage_filled(spark, root))


def forecast_tag_usage(spark: SparkSession, root: str) -> DataFrame:
    """Expected monthly questions of each top tag for the coming year, and for the last known one as a test."""
    return forecast.forecast_tag_usage(monthly_tag_usage_filled(spark, root))


def distinctive_terms_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """The ten title terms that most set each top tag's questions apart."""
    f = Forum(spark, root)
    return terms.distinctive_terms_by_tag(f.questions, f.tag_rows)


# Contribution

def _counts(spark: SparkSession, root: str) -> DataFrame:
    f = Forum(spark, root)
    return contribution.posts_per_user(f.curated_questions, f.curated_answers)


def posts_per_user(spark: SparkSession, root: str) -> DataFrame:
    return _counts(spark, root)


def activity_histogram(spark: SparkSession, root: str) -> DataFrame:
    return contribution.activity_histogram(_counts(spark, root))


def activity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return contribution.activity_quantiles(contribution.activity_histogram(_counts(spark, root)))


def percentile_breakpoints(spark: SparkSession, root: str) -> DataFrame:
    return contribution.percentile_breakpoints(contribution.activity_histogram(_counts(spark, root)))


def cumulative_share(spark: SparkSession, root: str) -> DataFrame:
    return contribution.cumulative_share(_counts(spark, root))


def question_user_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """How much of all questions the most active askers wrote, by percentile."""
    counts = contribution.owner_counts(Forum(spark, root).curated_questions, "question")
    return contribution.user_percentiles(counts, "question")


def answer_user_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """How much of all answers the most active answerers wrote, by percentile."""
    counts = contribution.owner_counts(Forum(spark, root).curated_answers, "answer")
    return contribution.user_percentiles(counts, "answer")


def approx_activity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return contribution.approx_activity_quantiles(_counts(spark, root))


def approx_user_percentiles(spark: SparkSession, root: str) -> DataFrame:
    f = Forum(spark, root)
    return contribution.approx_user_percentiles(f.curated_questions, f.curated_answers)


def expert_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Users by expertise: who answers the people that answer others."""
    return expertise.expert_ranking(expertise.help_graph(Forum(spark, root).questions, valid_answers(spark, root)))


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Posts, votes, active period and main subject of every known user."""
    f = Forum(spark, root)
    return profiles.user_profiles(f.questions, valid_answers(spark, root), f.tags)


# Data quality

def raw_post_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rule violations per raw table; writes quarantine and clean copies under ``out``.

    The checked versions of each table are computed once and written (whole
    rows with bodies do not belong in memory); the quarantine (every
    offending row with its rules), the clean copy and the counts are
    all read from that written table. Ids of more than one row are stored
    before that: they are few, and when the planner knows their size, it
    need not shuffle whole rows by id to find conflicting ones. The four
    tables are checked as concurrent jobs.
    """
    f = Forum(spark, root)
    out = out or work_dir(spark, "raw_post_validation")
    counts = None

    def stored(df: DataFrame, path: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out}/{path}")
        return spark.read.parquet(f"{out}/{path}")

    def repeated(name: str, posts: DataFrame) -> DataFrame:
        return stored(quality.repeated_ids(posts), f"repeated/{name}")

    rules = {
        "questions": lambda: quality.question_rules(f.questions, repeated("questions", f.questions)),
        "answers": lambda: quality.answer_rules(f.answers, f.questions, repeated("answers", f.answers)),
        "tags": lambda: quality.tag_rules(f.tags, f.questions),
        "post_updates": lambda: quality.post_update_rules(f.post_updates, f.questions, f.answers),
    }

    def check(name: str) -> None:
        split = quality.split_checked(stored(rules[name](), f"checked/{name}"))
        split.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine/{name}")
        split.clean.write.mode("overwrite").parquet(f"{out}/clean/{name}")

    run_concurrently([lambda name=name: check(name) for name in rules])
    for name in rules:
        part = quality.rule_counts(name, spark.read.parquet(f"{out}/quarantine/{name}"))
        counts = part if counts is None else counts.unionByName(part)
    return counts


def quarantine_invalid_answers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every raw answer with its reason; dropped rows to a quarantine table, valid ones to a clean table."""
    f = Forum(spark, root)
    out = out or work_dir(spark, "quarantine_invalid_answers")
    quality.answer_reasons(f.answers, f.questions).write.mode("overwrite").parquet(f"{out}/checked")
    reasons = spark.read.parquet(f"{out}/checked")
    reasons.where(reasons["reason"] != "valid").write.mode("overwrite").parquet(f"{out}/quarantine")
    reasons.where(reasons["reason"] == "valid").write.mode("overwrite").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/quarantine").unionByName(spark.read.parquet(f"{out}/clean"))


def orphan_tags(spark: SparkSession, root: str) -> DataFrame:
    f = Forum(spark, root)
    return quality.orphan_tags(f.tags, f.questions)


def duplicate_posts(spark: SparkSession, root: str) -> DataFrame:
    f = Forum(spark, root)
    return quality.duplicate_posts(f.questions, f.answers)


def tag_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.tag_spelling_variants(Forum(spark, root).tags)


# Change feed

def latest_post_state(spark: SparkSession, root: str) -> DataFrame:
    return updates.latest_post_state(Forum(spark, root).post_updates)


def merge_post_updates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store curated questions, upsert the change feed into a keyed state table, apply it in place."""
    from forumlens.plans.maintenance import merge_feed_into_curated, store_curated_questions
    f = Forum(spark, root)
    out = out or work_dir(spark, "merge_post_updates")
    store_curated_questions(f.curated_questions, out)
    return merge_feed_into_curated(spark, f.post_updates, out)


def refresh_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the curated tables, apply the change feed to them and rerun every analysis from them."""
    from forumlens.plans.refresh import refresh_results as refresh, start_tables
    f = Forum(spark, root)
    out = out or work_dir(spark, "refresh_results")
    start_tables(f.curated_questions, f.curated_answers, f.corpus, out)
    return refresh(spark, f.post_updates, out)


# Sessions

def user_activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    f = Forum(spark, root)
    return sessions.user_activity_sessions(f.questions, f.answers)


# Tag model

def label_sets(spark: SparkSession, root: str) -> DataFrame:
    """One example per question: its body and the sorted set of its top tags."""
    from forumlens.ml import tagging
    return tagging.label_sets(Forum(spark, root).corpus)


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    from forumlens.ml import tagging
    return tagging.normalize_text(tagging.label_sets(Forum(spark, root).corpus))


def split_dataset(spark: SparkSession, root: str) -> DataFrame:
    from forumlens.ml import tagging
    return tagging.split_dataset(tagging.label_sets(Forum(spark, root).corpus))


def featurize(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fixed-width features per example, fitted on the train split; the test split is stored once."""
    from forumlens.ml import tagging
    from forumlens.plans.tag_model import labelled_docs
    out = out or work_dir(spark, "featurize")
    docs = labelled_docs(Forum(spark, root))
    features, _ = tagging.featurize(docs)
    features.where(features["split"] == "test").write.mode("overwrite").parquet(f"{out}/test_features")
    return features


def train_tag_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train the tag model and report held-out quality per split (last round)."""
    from forumlens.plans.tag_model import train_and_evaluate
    out = out or work_dir(spark, "train_tag_model")
    return train_and_evaluate(spark, Forum(spark, root), out).quality


def train_from_stored_corpus(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the corpus, then train from it alone; one row of progress and held-out quality per round."""
    from forumlens.plans.corpus_training import train_from_corpus
    from forumlens.sources.tables import write_curated
    out = out or work_dir(spark, "train_from_stored_corpus")
    write_curated({"corpus": Forum(spark, root).corpus}, f"{out}/curated")
    train_from_corpus(spark, f"{out}/curated", out)
    return spark.read.parquet(f"{out}/log")


def train_dense_tag_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Held-out quality of the tag model on dense text vectors, beside that on word counts."""
    from forumlens.plans.tag_model import compare_features
    return compare_features(spark, Forum(spark, root), out or work_dir(spark, "train_dense_tag_model"))


def tune_tag_thresholds(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each top tag's own decision threshold, stored with the model, and the F1 it gives."""
    from forumlens.plans.tag_model import tune_thresholds
    return tune_thresholds(spark, Forum(spark, root), out or work_dir(spark, "tune_tag_thresholds"))


def epoch_metrics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validation and test quality after each training round."""
    from forumlens.plans.tag_model import train_and_evaluate
    out = out or work_dir(spark, "epoch_metrics")
    return train_and_evaluate(spark, Forum(spark, root), out).rounds


def training_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Loss per tag and iteration of the final round's fits."""
    from forumlens.plans.tag_model import ROUNDS, train_and_evaluate
    out = out or work_dir(spark, "training_history")
    return train_and_evaluate(spark, Forum(spark, root), out, ROUNDS[-1:]).history


def predict_tags(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Predicted tag sets of every example, from the saved and reloaded model."""
    from forumlens.ml import tagging
    from forumlens.plans.tag_model import ROUNDS, train_and_evaluate
    out = out or work_dir(spark, "predict_tags")
    run = train_and_evaluate(spark, Forum(spark, root), out, ROUNDS[-1:])
    loaded = tagging.load_tagger(spark, f"{out}/model")
    return tagging.predict_tags(loaded, run.docs).select("id", "split", "tags", "predicted")


def save_load_tagger(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Test-split predictions before saving and after reloading the model."""
    from forumlens.ml import tagging
    from forumlens.plans.tag_model import ROUNDS, train_and_evaluate
    out = out or work_dir(spark, "save_load_tagger")
    run = train_and_evaluate(spark, Forum(spark, root), out, ROUNDS[-1:])
    test = run.docs.where(run.docs["split"] == "test")
    before = tagging.predict_tags(run.tagger, test).select("id", F.col("predicted").alias("predicted_saved"))
    before.write.mode("overwrite").parquet(f"{out}/predicted_before_save")
    tagging.save_tagger(run.tagger, spark, f"{out}/model")
    loaded = tagging.load_tagger(spark, f"{out}/model")
    after = tagging.predict_tags(loaded, test).select("id", F.col("predicted").alias("predicted_loaded"))
    return spark.read.parquet(f"{out}/predicted_before_save").join(after, "id")


def label_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per held-out split and top tag: tp, fp, fn, precision, recall, F1 of the title rule."""
    from forumlens.ml import tagging
    f = Forum(spark, root)
    scored = tagging.title_rule_predictions(tagging.label_sets(f.corpus), f.questions, f.top)
    return tagging.truth_and_prediction_metrics(scored, f.top.select("tag"))


def summary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Micro and macro precision, recall and F1 of the title rule per held-out split."""
    from forumlens.ml import tagging
    return tagging.summary_metrics(label_metrics(spark, root))


def corpus_from_posts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Curated questions and answers as plain-text documents, stored as ``documents.parquet``."""
    f = Forum(spark, root)
    documents = corpus.post_documents(f.questions, valid_answers(spark, root), f.tag_rows)
    return corpus.store_documents(documents, f"{out or work_dir(spark, 'corpus_from_posts')}/documents.parquet")


def question_topics_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Ten topics of question texts, learned without tags, and their share of each year's questions."""
    from forumlens.ml.topics import question_topics_by_year as topics
    documents = corpus_from_posts(spark, root).where("source = 'question'")
    return topics(documents, Forum(spark, root).questions)


# Pipeline

def _inputs(root: str) -> tuple[str, str, str]:
    from forumlens.sources.tables import raw_path
    return raw_path(root, "questions"), raw_path(root, "answers"), raw_path(root, "tags")


def read_curated_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store curated questions partitioned by tag (replacing any copy) and read them back."""
    from forumlens.sources.tables import read_table, write_curated
    out = out or work_dir(spark, "read_curated_table")
    write_curated({"questions": Forum(spark, root).curated_questions}, out)
    return read_table(spark, out, "questions")


def forum_etl(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The cleaning job over the Parquet exports under ``root``; returns the written-rows manifest."""
    from forumlens.plans.etl import run_etl
    out = out or work_dir(spark, "forum_etl")
    return run_etl(spark, *_inputs(root), out, fmt="parquet")


def run_all_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The cleaning job and every published result in one run; rows written per table."""
    from forumlens.plans.etl import run_all
    out = out or work_dir(spark, "run_all_results")
    return run_all(spark, *_inputs(root), out, fmt="parquet")


def query_result_views(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the six results, register them by name and join them in SQL."""
    from forumlens.plans.etl import query_result_views as run_views
    out = out or work_dir(spark, "query_result_views")
    return run_views(spark, *_inputs(root), out, fmt="parquet")

__all__ = [name for name, value in dict(globals()).items()
           if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == __name__]

