"""forumlens: Spark analytics for a programming question-and-answer forum.

The package turns raw exports of questions, answers and question-to-tag
assignments into curated tables, and computes the reports a forum team
watches: how fast each topic gets a good answer, how engaged its community
is, how topics rise and fall over the years and the months, and how much of
the content the most active users write. It also trains and evaluates a
multi-label tag predictor with Spark ML.

Every operator is a lazy ``DataFrame -> DataFrame`` function built on the
public PySpark API; I/O lives at the edges in :mod:`forumlens.sources`.
"""

from forumlens.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
