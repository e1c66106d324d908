"""Reading delimited files from disk, header repair and text cleaning.

The file contents below are made up for the tests, including the
deliberately untidy headers and broken rows.
"""

import os

import pytest

from sommelier.plans.intake_reports import prepare_files

OVER_QUOTED = '"""a b"""";""""c d"""";""""eF"""";""""y"""""'
NAMES = ["fixed acidity", "volatile acidity", "citric acid", "residual sugar", "chlorides",
         "free sulfur dioxide", "total sulfur dioxide", "density", "pH", "sulphates", "alcohol", "quality"]


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_sanitize_files_job_writes_each_file(spark, scratch_dir):
    from sommelier.plans.intake_reports import sanitize_files_job

    # Made-up lines: a byte-order mark, a carriage return, quotes, an empty line.
    lines = [("in/a/v.csv", 2, '1; "2"\r'), ("in/a/v.csv", 1, "\ufeffa b;c\r"), ("w x.csv", 1, ""), ("w x.csv", 2, "é é")]
    spark.createDataFrame(lines, "file_name string, line_no int, line string").write.parquet(
        os.path.join(scratch_dir, "intake_lines.parquet")
    )
    out = os.path.join(scratch_dir, "out")
    _write(os.path.join(out, "in/a/Sanitized_v.csv"), "an earlier and much longer file that must be gone afterwards\n")
    for _ in range(2):
        returned = sanitize_files_job(spark, scratch_dir, out)
        names = {r["file_name"] for r in returned.collect()}
        assert names == {"in/a/Sanitized_v.csv", "Sanitized_w x.csv"}
        found = {}
        for name in names:
            with open(os.path.join(out, name), encoding="utf-8", newline="") as fh:
                found[name] = fh.read()
        assert found == {"in/a/Sanitized_v.csv": "\ufeffa_b;c\r\n1;_2\r\n", "Sanitized_w x.csv": "\né_é\n"}
    assert sorted(os.listdir(os.path.join(out, "in/a"))) == ["Sanitized_v.csv"]


def _delivery(rows):
    # Made-up lab measurements for the tests.
    header = '"""' + '"""";""""'.join(NAMES) + '"""""'
    return "\r\n".join([header, *[";".join(str(v) for v in r) for r in rows]]) + "\r\n"


def _rows(n, seed):
    import random

    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        alcohol = round(rnd.uniform(8.5, 13.5), 1)
        grade = 5 if alcohol < 10 else 6 if alcohol < 11.5 else 7
        out.append([6.8, 0.41, 0.13, 2.3, 0.061, 17, 52, 0.9962, 3.27, 0.64, alcohol, grade])
    return out


def test_train_and_score_files_jobs(spark, scratch_dir):
    from sommelier.plans.training import score_files_job, train_files_job

    _write(os.path.join(scratch_dir, "train", "a.csv"), _delivery(_rows(120, 1)))
    _write(os.path.join(scratch_dir, "valid", "b.csv"), _delivery(_rows(60, 2)))
    model_dir = os.path.join(scratch_dir, "model")
    trained = train_files_job(spark, os.path.join(scratch_dir, "train"), model_dir).first()
    assert trained["rows"] == 120 and trained["num_classes"] == 8 and trained["accuracy"] > 0.95
    scored = score_files_job(spark, os.path.join(scratch_dir, "valid"), model_dir).first()
    assert scored["rows"] == 60 and scored["accuracy"] > 0.9


def test_command_line_runs_a_report(scratch_dir):
    import subprocess
    import sys

    out = os.path.join(scratch_dir, "labels")
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    # The web UI stays off for the test's own Spark process.
    env = dict(
        os.environ,
        PYTHONPATH=repo,
        PYSPARK_SUBMIT_ARGS="--master local[2] --conf spark.ui.enabled=false pyspark-shell",
    )
    done = subprocess.run(
        [sys.executable, "-m", "sommelier", "run", "label_distribution", small, "--out", out],
        env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(name.endswith(".parquet") for name in os.listdir(out))
    bad = subprocess.run(
        [sys.executable, "-m", "sommelier", "run", "no_such_report", small],
        env=env, capture_output=True, text=True, timeout=600,
    )
    assert bad.returncode != 0 and "unknown job or report" in bad.stderr
