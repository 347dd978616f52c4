"""End-to-end results on a tiny hand-made forum read from CSV, with variants.

The three CSV exports below are made up for the test: eight questions, ten
answers and ten tag rows that hit the edge cases (a multi-line body with
doubled quotes, an unparseable time, answers before and at the same second
as their question, anonymous and missing owners, a tag row of a missing
question). The top-tag count is 3.
"""

import math

import pytest
from pyspark.sql import functions as F

from forumlens.operators import contribution, curation, engagement, response, trends
from forumlens.sources.csv_export import read_exports

QUESTIONS = '''Id,OwnerUserId,CreationDate,ClosedDate,Score,Title,Body
1,u1,2014-01-10T00:00:00Z,NA,10,Two tags,"<p>Say ""hi"",
then stop</p>"
2,u1,2015-01-05T00:00:00Z,NA,2,Early answers,b
3,u2,2015-01-20T00:00:00Z,2015-02-01T00:00:00Z,-1,Closed and unanswered,c
4,NA,2015-03-01T00:00:00Z,NA,0,Anonymous owner,d
5,,2016-03-01T00:00:00Z,NA,4,Null owner,e
6,u3,2016-12-31T23:30:00Z,NA,1,Year boundary,f
7,u3,2016-06-01T00:00:00Z,NA,9,Rare tag,g
8,u4,2016-07-01T00:00:00Z,NA,5,No tag,h
'''

ANSWERS = '''Id,OwnerUserId,CreationDate,ParentId,Score,Body
101,u2,2014-01-10T01:00:00Z,1,2,first but below the score threshold
102,u3,2014-01-10T02:00:00Z,1,3,on the threshold
103,u4,2014-01-10T02:00:00Z,1,7,tied with 102
104,u2,2015-01-05T00:00:00Z,2,9,same instant as the question
105,u2,2015-01-04T00:00:00Z,2,9,before the question
106,NA,2015-01-05T06:00:00Z,2,4,anonymous
107,u2,2015-03-01T00:30:00Z,4,5,half an hour
108,u2,2016-06-02T00:00:00Z,7,8,parent has no top tag
109,u2,2016-01-01T00:00:00Z,99,8,parent is tagged but missing
110,u3,NA,5,6,unparseable time
'''

TAGS = '''Id,Tag
1,python
1,java
2,python
3,python
3,c#
4,java
5,python
6,c#
7,rust
99,java
'''


@pytest.fixture()
def write(tmp_path):
    def _write(name, text):
        path = tmp_path / f"{name}.csv"
        path.write_text(text)
        return str(path)
    return _write


def forum(spark, write, questions=QUESTIONS, answers=ANSWERS, tags=TAGS):
    q, a, t = read_exports(spark, write("q", questions), write("a", answers), write("t", tags))
    return q, a, t, curation.curate(q, a, t, n=3)


def as_set(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_csv_dialect(spark, write):
    q, a, t, _ = forum(spark, write)
    rows = {r.id: r for r in q.collect()}
    assert rows["1"].body == '<p>Say "hi",\nthen stop</p>'
    assert rows["1"].closed_at is None and rows["5"].owner_id is None
    assert {r.id: r.created_at for r in a.collect()}["110"] is None
    assert q.count() == 8 and a.count() == 10 and t.count() == 10


def test_top_tags_and_curated_tables(spark, write):
    _, _, _, c = forum(spark, write)
    assert as_set(c.top, "tag", "n_rows", "rank") == {("python", 4, 1), ("java", 3, 2), ("c#", 2, 3)}
    assert sorted(as_set(c.questions, "tag", "id")) == sorted(
        {("python", "1"), ("python", "2"), ("python", "3"), ("python", "5"),
         ("java", "1"), ("java", "4"), ("c#", "3"), ("c#", "6")})
    assert c.questions.count() == 8
    assert as_set(c.answers, "tag", "id") == {
        ("python", "101"), ("python", "102"), ("python", "103"), ("python", "106"),
        ("java", "101"), ("java", "102"), ("java", "103"), ("java", "107")}


def test_answer_speed_and_engagement(spark, write):
    q, a, _, c = forum(spark, write)
    speed = as_set(response.answer_speed(response.first_answers(q, a, c.tag_rows)), "tag", "avg_answer_hours")
    assert speed == {("python", 4.0), ("java", 1.25)}
    again = as_set(response.answer_speed(response.first_answers_from_curated(c.questions, c.answers)),
                   "tag", "avg_answer_hours")
    assert again == speed
    eng = as_set(engagement.engagement_by_tag(c.questions, c.answers), "tag", "avg_question_score",
                 "avg_answer_score", "total_questions", "total_answers")
    assert eng == {("python", 3.75, 4.0, 4, 4), ("java", 5.0, 4.25, 2, 4), ("c#", 0.0, 0.0, 2, 0)}


def test_trends(spark, write):
    _, _, _, c = forum(spark, write)
    yearly = trends.top_tags_by_year(c.questions)
    assert as_set(yearly, "tag", "year", "n_questions") == {
        ("python", 2014, 1), ("python", 2015, 2), ("python", 2016, 1),
        ("java", 2014, 1), ("java", 2015, 1), ("c#", 2015, 1), ("c#", 2016, 1)}
    monthly = trends.monthly_tag_usage(c.questions)
    assert as_set(monthly, "tag", "year", "month", "n_questions") == {
        ("python", 2014, 1, 1), ("python", 2015, 1, 2), ("python", 2016, 3, 1),
        ("java", 2014, 1, 1), ("java", 2015, 3, 1), ("c#", 2015, 1, 1), ("c#", 2016, 12, 1)}
    seasonal = as_set(trends.seasonal_profile(monthly), "tag", "month", "avg_questions")
    assert ("python", 1, 1.5) in seasonal and len(seasonal) == 6
    assert all(v == 1.0 for t, m, v in seasonal if (t, m) != ("python", 1))
    fits = {(r.axis, r.tag): (r.slope, r.intercept)
            for r in trends.fit_trend(trends.seasonal_profile(monthly), trends.yearly_profile(yearly)).collect()}
    assert fits[("month", "python")] == pytest.approx((-0.25, 1.75))
    assert fits[("month", "java")] == pytest.approx((0.0, 1.0))
    assert fits[("year", "python")] == pytest.approx((0.0, 4 / 3))
    assert fits[("year", "c#")] == pytest.approx((0.0, 1.0))


def test_user_percentiles(spark, write):
    _, _, _, c = forum(spark, write)
    q = contribution.user_percentiles(contribution.owner_counts(c.questions, "question"), "question")
    got = sorted((r.percentile, r.fraction_of_questions_created, r.n_posts) for r in q.collect())
    want = sorted([(66.67, 3 / 7, 3), (33.34, 5 / 7, 2), (0.01, 6 / 7, 1)])
    assert [(p, n) for p, _, n in got] == [(p, n) for p, _, n in want]
    assert all(math.isclose(g[1], w[1]) for g, w in zip(got, want))
    a = contribution.user_percentiles(contribution.owner_counts(c.answers, "answer"), "answer")
    got = sorted((r.percentile, r.fraction_of_answers_created, r.n_posts) for r in a.collect())
    assert [(p, n) for p, _, n in got] == [(0.01, 2), (66.67, 3)]
    assert math.isclose(got[0][1], 7 / 8) and math.isclose(got[1][1], 3 / 8)


def test_tie_goes_to_smaller_tag(spark, write):
    _, _, _, c = forum(spark, write, tags=TAGS + "8,rust\n")
    assert as_set(c.top, "tag") == {("python",), ("java",), ("c#",)}


def test_empty_tags_never_count(spark, write):
    _, _, _, c = forum(spark, write, tags=TAGS + '2,""\n' * 5)
    assert as_set(c.top, "tag") == {("python",), ("java",), ("c#",)}


def test_repeated_tag_row(spark, write):
    q, a, _, c = forum(spark, write, tags=TAGS + "2,python\n")
    assert c.questions.count() == 9 and c.answers.count() == 8
    speed = as_set(response.answer_speed(response.first_answers(q, a, c.tag_rows)), "tag", "avg_answer_hours")
    assert speed == {("python", 4.0), ("java", 1.25)}


def test_validity_is_decided_per_row(spark, write):
    extra = "106,NA,2015-01-04T06:00:00Z,2,4,a second row of 106 before the question\n"
    _, _, _, c = forum(spark, write, answers=ANSWERS + extra)
    kept = [r for r in c.answers.collect() if r.id == "106"]
    assert len(kept) == 1 and kept[0].created_at.day == 5


def test_header_only_exports_give_empty_results(spark, write):
    q, a, _, c = forum(spark, write, questions=QUESTIONS.splitlines()[0] + "\n",
                       answers=ANSWERS.splitlines()[0] + "\n", tags=TAGS.splitlines()[0] + "\n")
    assert c.questions.count() == 0 and c.answers.count() == 0
    result = response.answer_speed(response.first_answers(q, a, c.tag_rows))
    assert result.columns == ["tag", "avg_answer_hours"] and result.count() == 0
    share = contribution.user_percentiles(contribution.owner_counts(c.questions, "question"), "question")
    assert share.count() == 0


def test_empty_path_is_rejected(spark, write):
    with pytest.raises(ValueError):
        read_exports(spark, "", write("a", ANSWERS), write("t", TAGS))
    with pytest.raises(ValueError):
        read_exports(spark, write("q", QUESTIONS), " ", write("t", TAGS))


def test_results_do_not_depend_on_partitioning(spark, write):
    q, a, t, c = forum(spark, write)
    q2, a2, t2 = q.repartition(7), a.repartition(5, "question_id"), t.repartition(3)
    c2 = curation.curate(q2, a2, t2, n=3)
    assert sorted(map(tuple, c2.answers.collect())) == sorted(map(tuple, c.answers.collect()))
    assert as_set(F.broadcast(c2.top), "tag") == as_set(c.top, "tag")
