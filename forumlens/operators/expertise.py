"""Expertise: users rank high when those they help are themselves helpful to others.

Every user passes their expertise on to the people who answered their questions, in
proportion to the answers. That is a random walk over a weighted graph, solved by
iteration: each step is one join of the users with the graph and one sum.

A user who asked nobody passes theirs on to all users alike, as a tenth and a half of
every user's is. All users get these two parts in equal amounts, so the solution is
that of a walk without them, scaled to a sum of one, and no step has to total anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from forumlens.operators.contribution import known_users
from forumlens.session import work_dir

PASSED_ON = 0.85
STEPS = 6  # between two looks at how much still changes
SETTLED = 2e-4  # largest share of a user's expertise that these steps may have added; later ones add less


def help_graph(questions: DataFrame, valid_answers: DataFrame) -> DataFrame:
    """Who was helped by whom: ``(asker, helper, n_answers)``, known and different users only."""
    asked = known_users(questions).where("id is not null").select(
        F.col("id").alias("question_id"), F.col("owner_id").alias("asker")).distinct()
    answered = known_users(valid_answers).where("id is not null").select(
        "question_id", "id", F.col("owner_id").alias("helper"))
    return (answered.join(asked, "question_id").where("asker != helper")
            .groupBy("asker", "helper").agg(F.countDistinct("id").alias("n_answers")))


def expert_ranking(graph: DataFrame) -> DataFrame:
    """Expertise of everyone in the graph: ``(owner_id, n_helped, expertise)``; it sums to one."""
    spark = graph.sparkSession
    folder = work_dir(spark, "expertise")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    graph = stored(graph, "graph")
    asked = graph.groupBy("asker").agg(F.sum("n_answers").alias("total"))
    shares = stored(graph.join(asked, "asker").select(
        "asker", "helper", (PASSED_ON * F.col("n_answers") / F.col("total")).alias("share")), "shares")
    users = stored(graph.select(F.explode(F.array(F.struct(F.col("helper").alias("owner_id"), F.lit(1).alias("helped")),
                                                  F.struct(F.col("asker").alias("owner_id"), F.lit(0).alias("helped"))))
                                .alias("user"))
                   .groupBy("user.owner_id").agg(F.sum("user.helped").alias("n_helped")), "users")

    own = users.select("owner_id", F.lit(1.0).alias("part"))
    ranked, turn, change = own.withColumnRenamed("part", "rank"), 0, 1.0
    while change > SETTLED:
        start = ranked.select("owner_id", F.col("rank").alias("before"))
        for _ in range(STEPS):
            received = shares.join(ranked, F.col("asker") == F.col("owner_id")).select(
                F.col("helper").alias("owner_id"), (F.col("share") * F.col("rank")).alias("part"))
            ranked = own.unionByName(received).groupBy("owner_id").agg(F.sum("part").alias("rank"))
        compared, turn = stored(ranked.join(start, "owner_id"), f"ranks-{turn}"), turn + 1
        total, change = compared.agg(F.sum("rank"), F.max(1 - F.col("before") / F.col("rank"))).first()
        ranked, change = compared.select("owner_id", "rank"), change or 0.0
    return ranked.join(users, "owner_id").select("owner_id", "n_helped", (F.col("rank") / F.lit(total)).alias("expertise"))
