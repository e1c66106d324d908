"""Command-line entry point, for ``spark-submit`` or ``python -m sommelier``.

    sommelier train-files PATH MODEL_DIR      fit on delimited files, save the model
    sommelier score-files PATH MODEL_DIR      score delimited files, print metrics
    sommelier run NAME DATA_DIR [--out DIR]   run a job or report over a data folder

``run`` takes any job or report name of ``sommelier.plans`` (for example
``prepare_dataset`` or ``eval_metrics_by_month``); with ``--out`` the
result is written as Parquet, otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from sommelier.plans import curation, intake_reports, prediction_reports, sample_reports, training

MODULES = (intake_reports, sample_reports, curation, prediction_reports, training)


def job(name: str):
    """The job or report function called ``name``: one defined in a plans
    module whose first parameters are ``(spark, data_dir)``."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None) == module.__name__:
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                return fn
    raise SystemExit(f"unknown job or report: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sommelier", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    tf = sub.add_parser("train-files", help="fit the quality forest on delimited files")
    tf.add_argument("path")
    tf.add_argument("model_dir")
    sf = sub.add_parser("score-files", help="score delimited files with a saved model")
    sf.add_argument("path")
    sf.add_argument("model_dir")
    run = sub.add_parser("run", help="run a job or report over a data folder")
    run.add_argument("name")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    fn = job(args.name) if args.command == "run" else None
    spark = SparkSession.builder.appName(f"sommelier {args.command}").getOrCreate()
    if args.command == "train-files":
        result = training.train_files_job(spark, args.path, args.model_dir)
    elif args.command == "score-files":
        result = training.score_files_job(spark, args.path, args.model_dir)
    else:
        result = fn(spark, args.data_dir)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
            return 0
        result.show(args.rows, truncate=False)
        return 0
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
