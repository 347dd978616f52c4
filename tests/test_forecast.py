"""Forecasts of made-up series, and their errors beside repeating the year before."""

import pytest

from forumlens import jobs
from forumlens.operators.forecast import forecast_tag_usage
from tests.support import data_dir


def series(spark, counts, tag="a"):
    rows = [(tag, 2019 + i // 12, i % 12 + 1, n) for i, n in enumerate(counts)]
    return spark.createDataFrame(rows, "tag string, year int, month int, n_questions long")


def test_seasons_and_levels_are_carried_on(spark):
    season = [10, 20, 30, 40, 50, 60, 60, 50, 40, 30, 20, 10]
    both = series(spark, season * 3).union(series(spark, [2 * n for n in season] * 3, "b"))
    got = {(r.tag, r.year, r.month): (r.n_questions, round(r.forecast, 6)) for r in forecast_tag_usage(both).collect()}
    assert got == {(tag, year, m + 1): (n * k if year == 2021 else None, n * k)
                   for tag, k in (("a", 1), ("b", 2)) for year in (2021, 2022) for m, n in enumerate(season)}


def test_growth_continues_in_part(spark):
    later = [r.forecast for r in forecast_tag_usage(series(spark, [99] * 12 + [199] * 12)).collect() if r.n_questions is None]
    assert len(later) == 12 and all(199 < f < 399 for f in later)


@pytest.mark.parametrize("counts, n", [([5], 12), ([0] * 12, 12), ([3] * 13, 24), ([], 0)])
def test_short_and_empty_series(spark, counts, n):
    rows = forecast_tag_usage(series(spark, counts)).collect()
    assert len(rows) == n and {round(r.forecast, 6) for r in rows} == set(counts[:1])


def test_errors_are_below_those_of_the_year_before(spark):
    root = data_dir("sf0.1")
    known = {(r.tag, 12 * r.year + r.month): r.n_questions for r in jobs.monthly_tag_usage_filled(spark, root).collect()}
    tested = [r for r in jobs.forecast_tag_usage(spark, root).collect() if r.n_questions is not None]
    error = sum(abs(r.forecast - r.n_questions) for r in tested)
    repeated = sum(abs(known[r.tag, 12 * r.year + r.month - 12] - r.n_questions) for r in tested)
    assert len(tested) == 12 * len({t for t, _ in known}) and error < repeated
