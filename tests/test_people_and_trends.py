"""Expertise, waiting times and trend breaks on small made-up tables with known solutions."""

import datetime

import numpy as np
import pytest

from forumlens import jobs
from forumlens.operators.expertise import expert_ranking, help_graph
from forumlens.operators.trend_breaks import best_cuts, trend_breaks_by_tag
from forumlens.operators.waiting import answer_wait_curve, median_wait

from support import data_dir


def exact_expertise(links):
    """The ranking's definition as a system of linear equations."""
    users = sorted({u for link in links for u in link[:2]})
    place, n = {u: i for i, u in enumerate(users)}, len(users)
    w = np.zeros((n, n))
    for asker, helper, answers in links:
        w[place[helper], place[asker]] = answers
    total = w.sum(axis=0)
    step = np.where(total > 0, w / np.where(total > 0, total, 1), 1 / n)
    return dict(zip(users, np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("links", [
    [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "c", 1)],
    [("a", "b", 1), ("b", "a", 1), ("c", "d", 5), ("e", "d", 1), ("d", "f", 1)],
    [(f"u{i}", f"u{i * 7 % 40 + 1}", i % 3 + 1) for i in range(40) if i != i * 7 % 40 + 1],
])
def test_expertise_matches_the_exact_solution(spark, links):
    found = expert_ranking(spark.createDataFrame(links, "asker string, helper string, n_answers long")).collect()
    want = exact_expertise(links)
    assert {r.owner_id for r in found} == set(want)
    assert sum(r.expertise for r in found) == pytest.approx(1)
    assert all(r.expertise == pytest.approx(want[r.owner_id], rel=1e-3) for r in found)
    assert {r.owner_id: r.n_helped for r in found} == {u: sum(link[1] == u for link in links) for u in want}


def test_help_graph_counts_answers_between_known_users(spark):
    questions = spark.createDataFrame([("1", "a"), ("1", "a"), ("2", "NA"), ("3", None), ("4", "b"), (None, "a")],
                                      "id string, owner_id string")
    answers = spark.createDataFrame(
        [("9", "b", "1"), ("9", "b", "1"), ("8", "b", "1"), ("7", "a", "1"), ("6", "NA", "1"), (None, "c", "1"),
         ("5", "c", "2"), ("4", "c", "3"), ("3", "c", "4")], "id string, owner_id string, question_id string")
    assert sorted(map(tuple, help_graph(questions, answers).collect())) == [("a", "b", 2), ("b", "c", 1)]


def test_expertise_of_a_forum_and_of_nobody(spark):
    found = jobs.expert_ranking(spark, data_dir("sf0.001")).collect()
    assert found and sum(r.expertise for r in found) == pytest.approx(1)
    assert expert_ranking(spark.createDataFrame([], "asker string, helper string, n_answers long")).collect() == []


def test_open_questions_count_as_waiting(spark):
    at = lambda seconds: datetime.datetime(2020, 1, 1) + datetime.timedelta(seconds=seconds)
    # Six questions on "x": answered after 10, 10 and 200,000 seconds, open for 5, 100 and 500,000. One open one on "y".
    asked = [("1", "x", at(0)), ("2", "x", at(50)), ("3", "x", at(0)), ("4", "x", at(499_995)), ("5", "x", at(499_900)),
             ("6", "x", at(0)), ("6", "x", at(9)), ("7", "y", at(0)), ("8", "x", None)]
    questions = spark.createDataFrame(asked, "id string, tag string, created_at timestamp")
    first = spark.createDataFrame([("1", "x", at(10)), ("2", "x", at(60)), ("3", "x", at(200_000))],
                                  "question_id string, tag string, answered_at timestamp")
    answers = spark.createDataFrame([(at(500_000),), (None,)], "created_at timestamp")
    curve = answer_wait_curve(questions, first, questions, answers)
    found = sorted(map(tuple, curve.collect()))
    assert [f[:4] for f in found] == [("x", 10, 5, 2), ("x", 200_000, 2, 1)]
    assert [f[4] for f in found] == pytest.approx([0.6, 0.3])
    top = spark.createDataFrame([("x",), ("y",), ("z",)], "tag string")
    assert dict(map(tuple, median_wait(curve, top).collect())) == {"x": 200_000, "y": None, "z": None}


def cost_of(y, starts):
    errors = lambda a, b: np.polyfit(np.arange(b - a), y[a:b], 1, full=True)[1].sum()
    return (sum(errors(a, b) for a, b in zip(starts, [*starts[1:], len(y)]))
            + 0.1 * (len(starts) - 1) * errors(0, len(y)))


def every_cut(n, start=0):
    yield [start]
    for cut in range(start + 12, n - 11):
        for rest in every_cut(n, cut):
            yield [start, *rest]


def test_cuts_are_the_best_of_all():
    rng = np.random.default_rng(2)
    for n in (24, 37, 47):
        y = np.cumsum(rng.normal(size=n)) * 5 + rng.normal(size=n)
        best = min(every_cut(n), key=lambda starts: cost_of(y, starts))
        assert cost_of(y, best_cuts(y)) == pytest.approx(cost_of(y, best))


def test_planted_break_is_found_and_a_line_has_none(spark):
    months = [(2010 + i // 12, i % 12 + 1) for i in range(60)]
    rows = [("turns", *m, 10 + 5 * i if i < 30 else 400 - 3 * i) for i, m in enumerate(months)]
    rows += [("straight", *m, 7 + 2 * i) for i, m in enumerate(months)]
    rows += [("flat", *m, 0) for m in months] + [("short", *m, i * i) for i, m in enumerate(months[:23])] + [("one", 2010, 1, 4)]
    found = trend_breaks_by_tag(spark.createDataFrame(rows, "tag string, year int, month int, n_questions long"))
    day = lambda *m: datetime.date(*m, 1)
    got = {(r.tag, r.segment): (r.first_month, r.last_month, r.slope and round(r.slope, 6), round(r.start_value, 6))
           for r in found.collect()}
    assert got.pop(("short", 1))[:2] == (day(2010, 1), day(2011, 11))
    assert got == {("turns", 1): (day(2010, 1), day(2012, 6), 5, 10), ("turns", 2): (day(2012, 7), day(2014, 12), -3, 310),
                   ("straight", 1): (day(2010, 1), day(2014, 12), 2, 7), ("flat", 1): (day(2010, 1), day(2014, 12), 0, 0),
                   ("one", 1): (day(2010, 1), day(2010, 1), None, 4)}
