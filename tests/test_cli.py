"""The command line runs the cleaning job and the published results from CSV exports."""

import pathlib
import subprocess
import sys

from test_golden_forum import ANSWERS, QUESTIONS, TAGS

REPO = pathlib.Path(__file__).resolve().parents[1]


def test_results_command_writes_every_table(tmp_path):
    paths = []
    for name, text in (("questions", QUESTIONS), ("answers", ANSWERS), ("tags", TAGS)):
        path = tmp_path / f"{name}.csv"
        path.write_text(text)
        paths.append(str(path))
    out = tmp_path / "out"
    done = subprocess.run([sys.executable, "-m", "forumlens", "results", *paths, str(out)],
                          cwd=REPO, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    for name in ("questions", "answers", "corpus"):
        assert (out / "curated" / name / "_SUCCESS").exists()
    for name in ("answer_speed", "engagement_by_tag", "top_tags_by_year", "monthly_tag_usage",
                 "question_user_percentiles", "answer_user_percentiles"):
        assert (out / "results" / name / "_SUCCESS").exists()
    assert "|curated_answers" in done.stdout


def test_empty_path_stops_the_run(tmp_path):
    done = subprocess.run([sys.executable, "-m", "forumlens", "etl", "", "a.csv", "t.csv", str(tmp_path / "o")],
                          cwd=REPO, capture_output=True, text=True, timeout=600)
    assert done.returncode != 0 and "path is empty" in done.stderr
