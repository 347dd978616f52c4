"""Months in which a tag's trend turned.

One straight line hides when a tag began to rise or fall. Here each monthly series is cut
into segments with a line of their own. More cuts always fit better, so each has to pay
for itself: it must take away at least a tenth of the error of one line. The best cuts
are found exactly, by dynamic programming over the months of one series.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

LEAST_MONTHS = 12
PRICE = 0.1  # of a break, as a share of the error of a single line


def line_errors(y: np.ndarray) -> np.ndarray:
    """Squared errors of the best line over months i to j - 1 of a series, at [i, j]."""
    n = len(y)
    x, y = np.arange(n) - (n - 1) / 2, y - y.mean()
    sums = [np.concatenate([[0.0], np.cumsum(v)]) for v in (np.ones(n), x, y, x * x, x * y, y * y)]
    count, sx, sy, sxx, sxy, syy = [s[None, :] - s[:, None] for s in sums]
    count = np.maximum(count, 1)
    spread, shared = sxx - sx * sx / count, sxy - sx * sy / count
    errors = syy - sy * sy / count - np.divide(shared * shared, spread, out=np.zeros_like(spread), where=spread > 1e-9)
    return np.maximum(errors, 0.0)


def best_cuts(y: np.ndarray, least: int = LEAST_MONTHS, price: float = PRICE) -> list[int]:
    """Where the segments of a series start, 0 first.

    Of equally good ways, the one with the fewest segments counts, then the one whose first different break is earlier.
    """
    n = len(y)
    errors = line_errors(y)
    close = 1e-9 * errors[0, n] + 1e-12 * float(((y - y.mean()) ** 2).sum()) + 1e-12
    # rest[i]: least error from month i on with so many segments; nexts: where the second of them starts.
    rest, ways = errors[:, n].copy(), []
    rest[n - least + 1:] = np.inf
    costs, nexts = [errors[0, n]], []
    for breaks in range(1, n // least):
        after = np.full(n + 1, np.inf)
        following = np.zeros(n + 1, int)
        for i in range(n - least + 1):
            ends = np.arange(i + least, n - least + 1)
            if len(ends):
                total = errors[i, ends] + rest[ends]
                after[i] = total.min()
                following[i] = ends[np.argmax(total <= after[i] + close)] if np.isfinite(after[i]) else 0
        rest = after
        nexts.append(following)
        costs.append(rest[0] + breaks * price * errors[0, n])
    breaks = int(np.argmax(np.array(costs) <= min(costs) + close))
    starts = [0]
    for following in reversed(nexts[:breaks]):
        starts.append(int(following[starts[-1]]))
    return starts


def _segments(series: pd.DataFrame) -> Iterator[tuple]:
    series = series.sort_values(["year", "month"])
    months = [datetime.date(int(y), int(m), 1) for y, m in zip(series["year"], series["month"])]
    y = series["n_questions"].to_numpy(float)
    starts = best_cuts(y)
    for number, (a, b) in enumerate(zip(starts, [*starts[1:], len(y)]), 1):
        slope, value = np.polyfit(np.arange(b - a), y[a:b], 1) if b - a > 1 else (None, y[a])
        yield series["tag"].iloc[0], number, months[a], months[b - 1], slope, value


def trend_breaks_by_tag(filled: DataFrame) -> DataFrame:
    """Segments of every tag's monthly series: ``(tag, segment, first_month, last_month, slope, start_value)``.

    ``filled`` has one row per tag and month without gaps, so a group is as long as the forum's history in months.
    """
    schema = "tag string, segment int, first_month date, last_month date, slope double, start_value double"
    names = [field.split()[0] for field in schema.split(", ")]

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(list(_segments(series)), columns=names)

    return filled.where(F.col("year").isNotNull()).groupBy("tag").applyInPandas(cut, schema)
