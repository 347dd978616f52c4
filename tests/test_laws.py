"""Laws that hold without reference SQL: sketch error bounds, round trips,
idempotent merges, brute-force sessions and plan shapes."""

import datetime as dt
import math
import random
import tempfile

from pyspark.sql import functions as F

from forumlens import jobs, schemas
from forumlens.operators import contribution, sessions, updates
from forumlens.plans import maintenance
from forumlens.plans.forum import Forum
from forumlens.sources.tables import read_table, write_curated

from support import data_dir, spark_rows

ROOT = "sf0.01"


def test_approx_activity_quantiles_within_rank_error(spark):
    root = data_dir(ROOT)
    counts = jobs.posts_per_user(spark, root).where(F.col("owner_id") != "NA").collect()
    approx = jobs.approx_activity_quantiles(spark, root).collect()
    for kind in ("question", "answer"):
        values = sorted(r.n_posts for r in counts if r.kind == kind)
        n = len(values)
        got = sorted((r.percentile, r.n_posts) for r in approx if r.kind == kind)
        assert len(got) == 9999
        assert all(a[1] <= b[1] for a, b in zip(got, got[1:]))
        for i, (pct, value) in enumerate(got, start=1):
            assert math.isclose(pct, i / 100)
            exact = i * n / 10000
            lo = max(1, math.ceil(exact - 0.001 * n - 1))
            hi = min(n, math.floor(exact + 0.001 * n + 1))
            assert values[lo - 1] <= value <= values[hi - 1]


def test_approx_latency_quantiles_within_rank_error(spark):
    root = data_dir(ROOT)
    hours = {}
    for r in jobs.first_answers(spark, root).collect():
        hours.setdefault(r.tag, []).append(r.answer_hours)
    for r in jobs.approx_latency_quantiles(spark, root).collect():
        values = sorted(hours[r.tag])
        n = len(values)
        for q, got in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            rank = max(1, math.ceil(q * n))
            tol = math.ceil(0.01 * n)
            lo, hi = values[max(0, rank - 1 - tol)], values[min(n - 1, rank - 1 + tol)]
            assert got in values and lo <= got <= hi


def test_approx_distinct_askers_close_to_exact(spark):
    root = data_dir(ROOT)
    f = Forum(spark, root)
    exact = {(r.tag, r.year, r.month): r.n for r in
             f.curated_questions.where("created_at is not null and owner_id is not null and owner_id <> 'NA'")
             .groupBy("tag", F.year("created_at").alias("year"), F.month("created_at").alias("month"))
             .agg(F.countDistinct("owner_id").alias("n")).collect()}
    approx = {(r.tag, r.year, r.month): r.n_askers for r in jobs.approx_distinct_askers(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert approx[key] == n if n < 20 else abs(approx[key] - n) <= 0.1 * n


def test_partitioned_table_round_trip_keeps_tag_text(spark):
    # Tag names made up for the test, with characters that need escaping in folder names.
    rows = [("1", "u", None, 1, t) for t in ["007", "c#", "c++", ".net", "a-b", " spaced", "Tab\tbed", "x/y"]]
    df = spark.createDataFrame(rows, schemas.CURATED_QUESTIONS)
    out = tempfile.mkdtemp(prefix="curated-")
    write_curated({"questions": df}, out)
    write_curated({"questions": df}, out)
    back = read_table(spark, out, "questions")
    assert sorted(r.tag for r in back.collect()) == sorted(r[4] for r in rows)


def test_merge_is_idempotent_and_order_free(spark):
    f = Forum(spark, data_dir(ROOT))
    feed = f.post_updates
    first, second = feed.randomSplit([0.5, 0.5], seed=7)

    def run(parts):
        out = tempfile.mkdtemp(prefix="merge-")
        maintenance.store_curated_questions(f.curated_questions, out)
        result = None
        for part in parts:
            result = maintenance.merge_feed_into_curated(spark, part, out)
        return spark_rows(result)

    once = run([feed])
    assert run([feed, feed]) == once
    assert run([second, first]) == once
    assert once == spark_rows(updates.apply_post_states(f.curated_questions, updates.latest_post_state(feed)))


def brute_sessions(posts, gap=1800):
    by_owner = {}
    for owner, t in posts:
        by_owner.setdefault(owner, []).append(t)
    out = []
    for owner, times in by_owner.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > gap:
                out.append((owner, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((owner, start, prev, n))
    return sorted(out)


def test_sessions_match_brute_force(spark):
    # Posting times made up for the test: one very active user, many small ones,
    # gaps of exactly 30 minutes and sessions across midnight.
    rng = random.Random(3)
    base = dt.datetime(2015, 3, 1, 22, 0, 0)
    posts = []
    for owner in ["hot"] * 400 + [f"u{i}" for i in range(60)]:
        posts.append((owner, base + dt.timedelta(minutes=rng.choice([0, 10, 29, 30, 31, 45, 60, 24 * 60]) * rng.randint(0, 40))))
    posts += [("edge", base), ("edge", base + dt.timedelta(minutes=30)), ("edge", base + dt.timedelta(minutes=60, seconds=1))]
    posts += [("night", dt.datetime(2015, 3, 1, 23, 50)), ("night", dt.datetime(2015, 3, 2, 0, 10)),
              ("night", dt.datetime(2015, 3, 2, 0, 35)), ("night", dt.datetime(2015, 3, 3, 0, 0))]
    df = spark.createDataFrame(posts, "owner_id string, created_at timestamp")
    got = sorted(tuple(r) for r in sessions.sessionize(df).collect())
    assert got == brute_sessions(posts)


def test_latest_state_matches_brute_force(spark):
    f = Forum(spark, data_dir("odd"))
    rows = f.post_updates.collect()
    best = {}
    for r in rows:
        if r.updated_at is None or r.post_id is None:
            continue
        key = (r.updated_at, -math.inf if r.score is None else r.score, r.deleted,
               dt.datetime.min if r.closed_at is None else r.closed_at)
        if r.post_id not in best or key > best[r.post_id][0]:
            best[r.post_id] = (key, (r.post_id, r.updated_at, r.score, r.closed_at, r.deleted))
    got = sorted(tuple(r) for r in updates.latest_post_state(f.post_updates).collect())
    assert got == sorted(v[1] for v in best.values())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_stay_on_the_jvm_without_cartesian_products(spark):
    root = data_dir(ROOT)
    for name in ["answer_speed", "engagement_by_tag", "question_user_percentiles", "answer_user_percentiles",
                 "top_tags_by_year", "monthly_tag_usage", "tag_cooccurrence", "monthly_tag_usage_filled",
                 "user_activity_sessions", "top_answerers_by_tag", "label_metrics"]:
        plan = _plan(getattr(jobs, name)(spark, root))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_score_filter_and_pruning_reach_the_scan(spark):
    plan = _plan(jobs.answer_speed(spark, data_dir(ROOT)))
    answers_scan = [line for line in plan.splitlines() if "answers.parquet" in line][0]
    assert "GreaterThanOrEqual(score,3)" in answers_scan
    assert "body" not in answers_scan.split("ReadSchema:")[1]


def test_top_k_per_group_limits_before_the_shuffle(spark):
    plan = _plan(jobs.top_answerers_by_tag(spark, data_dir(ROOT)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_building_a_report_starts_no_job(spark):
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup())
    for name in ["answer_speed", "engagement_by_tag", "question_user_percentiles", "tag_rank_by_year"]:
        getattr(jobs, name)(spark, data_dir(ROOT))
    assert set(tracker.getJobIdsForGroup()) == before


def test_percentile_grid_matches_brute_force(spark):
    rng = random.Random(11)
    for _ in range(20):
        n = rng.randint(1, 300)
        values = [rng.choice([1, 1, 1, 2, 2, 3, 5, 8, 13, 40]) for _ in range(n)]
        counts = spark.createDataFrame([("question", f"u{i}", v) for i, v in enumerate(values)],
                                       "kind string, owner_id string, n_posts long")
        got = {(r.n_posts, r.percentile) for r in
               contribution.percentile_breakpoints(contribution.activity_histogram(counts)).collect()}
        ordered = sorted(values)
        want = {}
        for i in range(1, 10000):
            v = ordered[math.ceil(i * n / 10000) - 1]
            want.setdefault(v, i / 100)
        assert got == set(want.items())


def test_valid_answers_is_idempotent(spark):
    f = Forum(spark, data_dir("odd"))
    once = jobs.valid_answers(spark, data_dir("odd"))
    from forumlens.operators import curation
    assert spark_rows(curation.valid_answers(once, f.questions)) == spark_rows(once)


def test_monthly_counts_sum_to_yearly(spark):
    root = data_dir("odd")
    monthly = jobs.monthly_tag_usage(spark, root).groupBy("tag", "year").agg(F.sum("n_questions").alias("n"))
    yearly = jobs.top_tags_by_year(spark, root).withColumnRenamed("n_questions", "n")
    assert spark_rows(monthly) == spark_rows(yearly)


def test_shares_fall_with_activity_and_stay_below_one(spark):
    rows = jobs.cumulative_share(spark, data_dir("odd")).collect()
    for kind in ("question", "answer"):
        ordered = sorted((r.n_posts, r.fraction) for r in rows if r.kind == kind)
        assert all(a[1] >= b[1] for a, b in zip(ordered, ordered[1:]))
        assert all(0 < fr < 1 for _, fr in ordered)


def test_splits_are_disjoint_complete_and_stable(spark):
    root = data_dir("sf0.01")
    first = {r.id: r.split for r in jobs.split_dataset(spark, root).collect()}
    again = {r.id: r.split for r in jobs.split_dataset(spark, root).collect()}
    ids = {r.id for r in jobs.label_sets(spark, root).collect()}
    assert first == again and set(first) == ids
    assert set(first.values()) == {"train", "validation", "test"}
    shares = {s: sum(1 for v in first.values() if v == s) / len(first) for s in ("train", "validation", "test")}
    assert 0.6 < shares["train"] < 0.85 and shares["test"] > 0.1


def test_stored_tables_work_with_file_scheme_paths(spark):
    from forumlens.streaming import jobs as streaming
    f = Forum(spark, data_dir("odd"))
    base = "file:" + tempfile.mkdtemp(prefix="scheme-")
    feed = f.post_updates
    maintenance.store_curated_questions(f.curated_questions, f"{base}/merge")
    merged = maintenance.merge_feed_into_curated(spark, feed, f"{base}/merge")
    assert spark_rows(merged) == spark_rows(updates.apply_post_states(f.curated_questions,
                                                                      updates.latest_post_state(feed)))
    for piece in feed.randomSplit([0.5, 0.5], seed=3):
        piece.coalesce(1).write.mode("append").parquet(f"{base}/landing")
    states = streaming.stream_post_updates_upsert(spark, f"{base}/landing", f"{base}/stream")
    assert spark_rows(states) == spark_rows(updates.latest_post_state(feed))


def test_rerun_replaces_published_tables(spark):
    from forumlens.plans.etl import run_all
    from forumlens.sources.tables import raw_path
    root = data_dir("sf0.01")
    paths = [raw_path(root, n) for n in ("questions", "answers", "tags")]
    out = tempfile.mkdtemp(prefix="run-all-")
    first = spark_rows(run_all(spark, *paths, out, fmt="parquet"))
    second = spark_rows(run_all(spark, *paths, out, fmt="parquet"))
    assert first == second
    assert spark.sql("SELECT count(*) FROM answer_speed").first()[0] == dict(second)["answer_speed"]


def test_sketch_user_percentiles_use_exact_shares(spark):
    root = data_dir("sf0.01")
    shares = {(r.kind, r.n_posts): r.fraction for r in jobs.cumulative_share(spark, root).collect()}
    got = jobs.approx_user_percentiles(spark, root).collect()
    assert got
    for kind in ("question", "answer"):
        rows = sorted((r.n_posts, r.percentile) for r in got if r.kind == kind)
        assert all(a[1] < b[1] for a, b in zip(rows, rows[1:]))
    for r in got:
        assert math.isclose(r.fraction, shares[(r.kind, r.n_posts)])
        assert 0 < r.percentile < 100
