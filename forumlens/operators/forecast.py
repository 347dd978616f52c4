"""Expected monthly questions of each tag, with a test on the last known year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def forecast_tag_usage(filled: DataFrame) -> DataFrame:
    """Forecast the twelve months after a series, and its last twelve months from those before them.

    ``filled`` has one row per ``tag`` and month of the series (``year``,
    ``month``, ``n_questions``). A forecast is the tag's monthly mean over the
    last year, times the square root of its growth in that year (growth seldom
    lasts in full), times the season of the month over all tags and whole years.
    Returns ``tag``, ``year``, ``month``, ``n_questions`` (null after the end of
    the series) and ``forecast``. A series of twelve months or fewer has no test
    year, and one of less than a year no seasons; without months nothing comes back.
    """
    at = (F.col("year") * 12 + F.col("month") - 1).cast("int")
    series = filled.select("tag", at.alias("at"), "month", "n_questions")
    ends = (series.agg(F.min("at").alias("first"), F.max("at").alias("last"))
            .select("first", F.explode(F.array(F.col("last") - 12, F.col("last"))).alias("end")).where("end >= first"))
    # Every month is learned from at most twice: ends is a table of two rows.
    known = series.join(F.broadcast(ends), F.col("at") <= F.col("end"))
    months = F.col("end") - F.col("first") + 1
    in_year = lambda back: F.sum(F.when(F.ceil((F.col("end") - F.col("at") + 1) / 12) == back, F.col("n_questions")).otherwise(0))
    growth = F.least(F.lit(2.0), F.greatest(F.lit(0.5), (F.col("recent") + 1) / (F.col("before") + 1)))
    levels = (known.groupBy("tag", "first", "end").agg(in_year(1).alias("recent"), in_year(2).alias("before"))
              .select("tag", "end", (F.col("recent") / F.least(F.lit(12), months)
                                     * F.when(months >= 24, F.sqrt(growth)).otherwise(1.0)).alias("level"),
                      F.explode(F.sequence(F.col("end") + 1, F.col("end") + 12)).alias("at"))
              .withColumn("month", F.pmod("at", F.lit(12)) + 1))
    seasons = (known.where(F.col("at") > F.col("end") - F.floor(months / 12) * 12)
               .groupBy("end", "month").agg(F.sum("n_questions").alias("n"))
               .select("end", "month", F.try_divide("n", F.avg("n").over(Window.partitionBy("end"))).alias("season")))
    return (levels.join(seasons, ["end", "month"], "left").join(series.drop("month"), ["tag", "at"], "left")
            .select("tag", F.floor(F.col("at") / 12).cast("int").alias("year"), F.col("month").cast("int").alias("month"),
                    "n_questions", (F.col("level") * F.coalesce("season", F.lit(1.0))).alias("forecast")))
