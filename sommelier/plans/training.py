"""Training, scoring and evaluation jobs for the quality forest.

Jobs take ``(spark, data_dir, ...)``.  Models and outputs go to the paths
given, or to fresh folders below the session's shared checkpoint directory.
Arguments are validated before any Spark job starts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sommelier.functions.patterns import glob_to_regex, matches
from sommelier.operators import forest as fo
from sommelier.operators.metrics import class_stats, confusion_counts, evaluate, summary_metrics
from sommelier.operators.samples import assemble, eligible, eligible_samples, feature_array, measurements_complete
from sommelier.plans.intake_reports import prepare_files
from sommelier.schema import MEASUREMENTS, TARGET
from sommelier.session import job_dir
from sommelier.sources import intake
from sommelier.sources.files import read_lab_files
from sommelier.sources.tables import read_table, stored

INTAKE_KEYS = ("file_name", "line_no")
# Partition count of the shuffled copy used to check repeatable training.
RESHUFFLED_PARTITIONS = 7


def _intake_lines(spark: SparkSession, data_dir: str, pattern: str | None) -> DataFrame:
    return read_table(spark, data_dir, "intake_lines").where(matches("file_name", pattern))


def _check_args(pattern: str | None, settings: fo.ForestSettings) -> None:
    if pattern is not None:
        glob_to_regex(pattern)
    settings.validate()


def train_job(
    spark: SparkSession,
    data_dir: str,
    pattern: str | None = None,
    model_dir: str | None = None,
    settings: fo.ForestSettings = fo.ForestSettings(),
) -> DataFrame:
    """Fit the quality forest on the prepared training files (``pattern``
    selects file names; default all), save it with its feature order,
    overwriting ``model_dir``, and return one row of training metrics:
    ``rows, num_classes, num_features, accuracy, weighted_f1``."""
    metrics, _ = train_model(spark, data_dir, pattern, model_dir, settings)
    return fo.metrics_frame(spark, metrics)


def train_model(
    spark: SparkSession,
    data_dir: str,
    pattern: str | None = None,
    model_dir: str | None = None,
    settings: fo.ForestSettings = fo.ForestSettings(),
) -> tuple[dict, str]:
    """:func:`train_job` returning the metrics and the model folder."""
    _check_args(pattern, settings)
    path = job_dir(spark, "model", model_dir)
    return train_on_lines(_intake_lines(spark, data_dir, pattern), path, settings), path


def train_on_lines(lines: DataFrame, model_dir: str, settings: fo.ForestSettings = fo.ForestSettings()) -> dict:
    """Prepare a line table of received files, fit the forest on it and save
    the model to ``model_dir``; returns the training metrics."""
    model, metrics = fo.fit_forest(prepare_files(lines), INTAKE_KEYS, settings)
    fo.save_model(lines.sparkSession, model, model_dir)
    return metrics


def train_files_job(
    spark: SparkSession,
    path: str,
    model_dir: str,
    settings: fo.ForestSettings = fo.ForestSettings(),
) -> DataFrame:
    """:func:`train_job` on delimited files below ``path`` (a file, folder
    or glob) instead of a stored line table."""
    settings.validate()
    if not model_dir:
        raise ValueError("model_dir is required")
    metrics = train_on_lines(read_lab_files(spark, path, root=path), model_dir, settings)
    return fo.metrics_frame(spark, metrics)


def score_files_job(spark: SparkSession, path: str, model_dir: str) -> DataFrame:
    """:func:`score_job` on delimited files below ``path``: one row of
    ``rows, accuracy, weighted_f1``."""
    model = load_checked(spark, model_dir)
    rows = prepare_files(read_lab_files(spark, path, root=path))
    return evaluate(fo.predict(model, rows, keep=["label"]))


def load_checked(spark: SparkSession, model_dir: str):
    """Load a saved model and refuse it unless it takes the eleven features
    in the standard vector order."""
    model, spec = fo.load_model(spark, model_dir)
    spec.check(model)
    return model


def score_job(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Score prepared validation files with a saved model and report
    ``rows, accuracy, weighted_f1`` in one row.

    Both metrics come from a single grouped count of the scored rows, so
    the files are prepared and scored once.  Without ``model_dir`` a model
    is first trained on the same files with :func:`train_job`.  Empty input
    gives null metrics.
    """
    if pattern is not None:
        glob_to_regex(pattern)
    if model_dir is None:
        _, model_dir = train_model(spark, data_dir, pattern)
    model = load_checked(spark, model_dir)
    rows = prepare_files(_intake_lines(spark, data_dir, pattern))
    scored = fo.predict(model, rows, keep=["label"])
    return evaluate(scored)


def train_and_validate(
    spark: SparkSession,
    data_dir: str,
    train_pattern: str = "inbox/*/20{19,20,21}-*/*",
    validation_pattern: str | None = None,
    model_dir: str | None = None,
    settings: fo.ForestSettings = fo.ForestSettings(),
) -> DataFrame:
    """Train on one set of received files and validate on another.

    ``validation_pattern`` defaults to every file the training pattern does
    not select; explicit patterns must not share a file.  The model is
    fitted, saved, loaded back and used on the validation rows.  Returns two
    rows, ``training`` (rescored training rows) and ``validation``.
    """
    glob_to_regex(train_pattern)
    if validation_pattern is not None:
        glob_to_regex(validation_pattern)
    settings.validate()
    path = job_dir(spark, "model", model_dir)
    lines = read_table(spark, data_dir, "intake_lines")
    in_train = matches("file_name", train_pattern)
    in_valid = ~in_train if validation_pattern is None else matches("file_name", validation_pattern)
    if validation_pattern is not None:
        shared = lines.where(in_train & in_valid).select("file_name").limit(1).collect()
        if shared:
            raise ValueError(f"training and validation patterns share {shared[0]['file_name']}")
    train_rows = prepare_files(lines.where(in_train))
    model, metrics = fo.fit_forest(train_rows, INTAKE_KEYS, settings)
    fo.save_model(spark, model, path)
    loaded = load_checked(spark, path)
    valid_rows = prepare_files(lines.where(in_valid))
    validation = evaluate(fo.predict(loaded, valid_rows, keep=["label"])).select(
        F.lit("validation").alias("split"), "rows", "accuracy", "weighted_f1"
    )
    training = fo.literal_rows(
        spark,
        [("training", metrics["rows"], metrics["accuracy"], metrics["weighted_f1"])],
        "split string, rows bigint, accuracy double, weighted_f1 double",
    )
    return training.unionByName(validation)


def forest_train(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: fo.ForestSettings = fo.ForestSettings(),
) -> DataFrame:
    """Fit the quality forest on every eligible stored sample, save it with
    its feature order and return one row of training metrics."""
    metrics, _ = train_on_samples(spark, data_dir, model_dir, settings)
    return fo.metrics_frame(spark, metrics)


def train_on_samples(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: fo.ForestSettings = fo.ForestSettings(),
) -> tuple[dict, str]:
    settings.validate()
    path = job_dir(spark, "model", model_dir)
    labelled = eligible_samples(read_table(spark, data_dir, "wine_samples"))
    model, metrics = fo.fit_forest(labelled, ["sample_id"], settings)
    fo.save_model(spark, model, path)
    return metrics, path


def _holdout_split() -> F.Column:
    return F.when(F.col("sample_id") % 5 != 0, F.lit("train")).otherwise(F.lit("holdout"))


def holdout_evaluation(
    spark: SparkSession, data_dir: str, settings: fo.ForestSettings = fo.ForestSettings()
) -> DataFrame:
    """Train on eligible samples whose id is not a multiple of five and
    evaluate on both splits, beside the accuracy of always predicting the
    training split's most frequent grade (lowest grade on ties).

    All figures come from one scoring pass over every eligible sample and
    one grouped count by split, label and prediction.
    """
    labelled = eligible_samples(read_table(spark, data_dir, "wine_samples"))
    model, _ = fo.fit_forest(labelled.where(F.col("sample_id") % 5 != 0), ["sample_id"], settings)
    scored = fo.predict(model, labelled.withColumn("split", _holdout_split()), keep=["split", "label"])
    # Only the counts are kept: a row per split, label and prediction.
    counts = confusion_counts(scored, ["split"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = class_stats(counts, ["split"])
        # The per-class table has at most 2 x classes rows.
        everything = Window.partitionBy()
        top = F.max(
            F.when(F.col("split") == "train", F.struct(F.col("support"), (-F.col("grade")).alias("g")))
        ).over(everything)
        stats = stats.withColumn("majority", -top["g"])
        majority = stats.groupBy("split").agg(
            (
                F.sum(F.when(F.col("grade") == F.col("majority"), F.col("support")).otherwise(0))
                / F.sum("support")
            ).alias("majority_accuracy")
        )
        rows = summary_metrics(stats, ["split"]).join(majority, "split").collect()
    finally:
        counts.unpersist()
    return fo.literal_rows(
        spark,
        [(r["split"], r["rows"], r["accuracy"], r["weighted_f1"], r["majority_accuracy"]) for r in rows],
        "split string, rows bigint, accuracy double, weighted_f1 double, majority_accuracy double",
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    test_from: str = "2024-01-01",
    first_trained_until: str = "2022-01-01",
    settings: fo.ForestSettings = fo.ForestSettings(),
) -> DataFrame:
    """Fit a challenger on the samples loaded before ``test_from`` (UTC) and let
    it replace the model in use at ``model_dir`` only if its weighted F1 on the
    later samples is greater.

    Without ``model_dir`` the model in use is first fitted on the samples loaded
    before ``first_trained_until``.  Returns a row for ``current`` and one for
    ``challenger``.  Without training or test samples the job fails and the
    model in use stays as it is.
    """
    settings.validate()
    keys = ("sample_id", "loaded_at")
    samples = read_table(spark, data_dir, "wine_samples").select(*keys, *MEASUREMENTS, TARGET)
    labelled = assemble(samples.where(eligible()).distinct(), keys)

    def before(day: str) -> F.Column:
        return F.col("loaded_at") < F.lit(f"{day}T00:00:00Z").cast("timestamp")

    test = labelled.where(~before(test_from))
    if test.isEmpty():
        raise ValueError(f"no samples loaded from {test_from} on to compare the models with")
    path = job_dir(spark, "model", model_dir)
    current_rows = None
    if model_dir is None:
        current, fitted = fo.fit_forest(labelled.where(before(first_trained_until)), ["sample_id"], settings)
        fo.save_model(spark, current, path)
        current_rows = fitted["rows"]
    else:
        current = load_checked(spark, path)
    challenger, fitted = fo.fit_forest(labelled.where(before(test_from)), ["sample_id"], settings)
    old, new = (evaluate(fo.predict(m, test, keep=["label"])).first() for m in (current, challenger))
    promoted = new["weighted_f1"] > old["weighted_f1"]
    if promoted:
        fo.save_model(spark, challenger, path)
    return fo.literal_rows(
        spark,
        [("current", current_rows, *old, False), ("challenger", fitted["rows"], *new, promoted)],
        "model string, train_rows bigint, test_rows bigint, accuracy double, weighted_f1 double, promoted boolean",
    )


def model_roundtrip(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: fo.ForestSettings = fo.ForestSettings(),
) -> DataFrame:
    """Save a forest trained on the holdout training split, load it back and
    compare both models' outputs on every eligible sample (predictions equal,
    probabilities within 1e-12), in one pass."""
    path = job_dir(spark, "model", model_dir)
    labelled = eligible_samples(read_table(spark, data_dir, "wine_samples"))
    model, _ = fo.fit_forest(labelled.where(F.col("sample_id") % 5 != 0), ["sample_id"], settings)
    fo.save_model(spark, model, path)
    loaded, _ = fo.load_model(spark, path)
    a = fo.predict(model, labelled, keep=["sample_id", "features"], prefix="a_")
    both = fo.predict(loaded, a, keep=["sample_id", "a_prediction", "a_probability"], prefix="b_")
    same = (
        (F.col("a_prediction") == F.col("b_prediction"))
        & (F.size("a_probability") == F.size("b_probability"))
        & F.forall(
            F.arrays_zip("a_probability", "b_probability"),
            lambda z: F.abs(z["a_probability"] - z["b_probability"]) <= 1e-12,
        )
    )
    return both.select("sample_id", same.alias("same_output"))


def repeatable_training(
    spark: SparkSession, data_dir: str, settings: fo.ForestSettings = fo.ForestSettings()
) -> DataFrame:
    """Fit the forest twice on the same eligible samples and seed, once from
    the table as read and once from a shuffled copy in a different number
    of partitions, and report whether the two forests are identical.

    Columns: ``layout, input_partitions (null for the table as read), rows,
    num_trees, model_digest, same_as_first``.
    """
    labelled = eligible_samples(read_table(spark, data_dir, "wine_samples"))
    layouts = {
        "as_read": (labelled, None),
        "reshuffled": (labelled.repartition(RESHUFFLED_PARTITIONS), RESHUFFLED_PARTITIONS),
    }
    out, first = [], None
    for name, (df, parts) in layouts.items():
        model, metrics = fo.fit_forest(df, ["sample_id"], settings)
        digest = fo.model_digest(model)
        first = first or digest
        out.append((name, parts, metrics["rows"], model.getNumTrees, digest, digest == first))
    return fo.literal_rows(
        spark,
        out,
        "layout string, input_partitions int, rows bigint, num_trees int, model_digest string, "
        "same_as_first boolean",
    )


def score_samples(
    spark: SparkSession, samples: DataFrame, model_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Score distinct stored samples with a saved model.

    Returns ``(predictions, rejected)``: one prediction row per distinct
    sample with complete measurements (``sample_id, quality, prediction,
    probability``, quality carried over unchanged) and the ids of samples
    with a null or NaN measurement.
    """
    model = load_checked(spark, model_dir)
    distinct = samples.select("sample_id", *MEASUREMENTS, TARGET).dropDuplicates(["sample_id"])
    return _score_distinct(model, distinct)


def _score_distinct(model, distinct: DataFrame) -> tuple[DataFrame, DataFrame]:
    ok = measurements_complete()
    rows = distinct.where(ok).select("sample_id", TARGET, feature_array().alias("features"))
    predictions = fo.predict(model, rows, keep=["sample_id", TARGET])
    rejected = distinct.where(~ok).select("sample_id")
    return predictions, rejected


def score_and_write(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Score every distinct stored sample with a saved model and write one
    prediction per sample (overwriting) plus the rejected sample ids.

    Without ``model_dir`` a model is first trained with :func:`train_job` on
    the received files of the same data folder.  The samples are
    de-duplicated once for both outputs.  Returns the written predictions; a
    rerun replaces them.
    """
    out = job_dir(spark, "score_and_write", out_dir)
    if model_dir is None:
        _, model_dir = train_model(spark, data_dir)
    model = load_checked(spark, model_dir)
    samples = read_table(spark, data_dir, "wine_samples")
    distinct = (
        samples.select("sample_id", *MEASUREMENTS, TARGET)
        .dropDuplicates(["sample_id"])
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        predictions, rejected = _score_distinct(model, distinct)
        predictions.write.mode("overwrite").parquet(f"{out}/predictions")
        rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    finally:
        distinct.unpersist()
    return spark.read.parquet(f"{out}/predictions")


def score_intake_files(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    out_dir: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Score every record of received files whose eleven features are
    numbers, graded or not, and write one prediction per record.  Files may
    lack the grade column.

    Records that cannot be scored are written to a quarantine beside the
    predictions.  The model's stored feature order and count are checked
    before scoring.  Without ``model_dir`` a model is first trained on the
    graded files with :func:`train_job`.  Returns the written predictions:
    ``file_name, line_no, quality, prediction, probability``.
    """
    if pattern is not None:
        glob_to_regex(pattern)
    out = job_dir(spark, "score_intake", out_dir)
    if model_dir is None:
        _, model_dir = train_model(spark, data_dir)
    model = load_checked(spark, model_dir)
    lines = _intake_lines(spark, data_dir, pattern)
    # Records are parsed once for the predictions and the quarantine.
    bound = stored(intake.bound_records(lines, graded=False).where("accepted").drop("fields"), "parsed-records")
    scorable = intake.scorable_condition()
    quality = F.col(intake.num_col(TARGET))
    rows = bound.where(scorable).select(
        "file_name",
        "line_no",
        F.when(quality == F.floor(quality), quality.try_cast("int")).alias(TARGET),
        intake.feature_values().alias("features"),
    )
    predictions = fo.predict(model, rows, keep=["file_name", "line_no", TARGET])
    quarantine = bound.where(~scorable).select("file_name", "line_no")
    predictions.write.mode("overwrite").parquet(f"{out}/predictions")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/predictions")
