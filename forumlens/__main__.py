"""Command line: the forum jobs as steps.

    python -m forumlens etl QUESTIONS ANSWERS TAGS OUT [--format csv|parquet]
    python -m forumlens results QUESTIONS ANSWERS TAGS OUT [--format csv|parquet]
    python -m forumlens result NAME CURATED OUT
    python -m forumlens train TABLES_ROOT OUT
    python -m forumlens train-corpus CURATED OUT

On a cluster, submit this file with the package shipped alongside:
``spark-submit --py-files forumlens.zip forumlens/__main__.py results ...``. ``etl`` writes
OUT/{questions,answers,corpus} partitioned by tag; ``results`` runs the
cleaning job and the six published results (OUT/curated, OUT/results) and
prints the rows written per table; ``result`` refreshes one of them from the stored
curated tables alone; ``train`` fits and saves the tag model
from a folder of raw Parquet tables and prints its held-out quality; ``train-corpus`` trains
in rounds from the stored corpus alone and prints the log.
"""

from __future__ import annotations

import argparse
import sys

from forumlens.plans.etl import RESULT_NAMES
from forumlens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="forumlens")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("etl", "results"):
        p = sub.add_parser(name)
        p.add_argument("questions")
        p.add_argument("answers")
        p.add_argument("tags")
        p.add_argument("out")
        p.add_argument("--format", default="csv", choices=["csv", "parquet"])
    r = sub.add_parser("result")
    r.add_argument("name", choices=RESULT_NAMES)
    r.add_argument("curated")
    r.add_argument("out")
    t = sub.add_parser("train")
    t.add_argument("tables")
    t.add_argument("out")
    c = sub.add_parser("train-corpus")
    c.add_argument("curated")
    c.add_argument("out")
    args = parser.parse_args(argv)

    spark = build_session(f"forumlens-{args.command}")
    if args.command == "etl":
        from forumlens.plans.etl import run_etl
        run_etl(spark, args.questions, args.answers, args.tags, args.out, args.format).show(100, False)
    elif args.command == "results":
        from forumlens.plans.etl import run_all
        run_all(spark, args.questions, args.answers, args.tags, args.out, args.format).show(100, False)
    elif args.command == "result":
        from forumlens.plans.etl import publish_result
        publish_result(spark, args.curated, args.out, args.name).show(truncate=False)
    elif args.command == "train-corpus":
        from forumlens.plans.corpus_training import train_from_corpus
        train_from_corpus(spark, args.curated, args.out)
        spark.read.parquet(f"{args.out}/log").orderBy("round").show(truncate=False)
    else:
        from forumlens.plans.forum import Forum
        from forumlens.plans.tag_model import train_and_evaluate
        train_and_evaluate(spark, Forum(spark, args.tables), args.out).quality.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
