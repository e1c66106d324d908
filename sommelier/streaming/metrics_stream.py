"""Per-model accuracy and weighted F1 kept current as predictions arrive.

Prediction rows are read as a file stream and de-duplicated per model and
sample with streaming state, so rewritten copies and later repeat scores
change nothing.  They are matched with the static table of graded samples
(a stream-static join) and counted per model, true grade and predicted
grade in a stateful aggregation.  The confusion counts are tiny; after every
micro-batch the metrics are recomputed from the complete counts and written
as a new version of the metrics table.  Readers take the newest whole version,
and a replayed batch replaces its own.  The checkpoint carries the de-duplication state and the counts across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sommelier.operators.metrics import class_stats, summary_metrics
from sommelier.operators.scores import sample_grades
from sommelier.schema import TARGET
from sommelier.session import job_dir

PREDICTION_SCHEMA = (
    "model_id bigint, sample_id bigint, scored_at timestamp, prediction double, "
    "probability array<double>"
)


def start_metrics_stream(
    spark: SparkSession,
    source_dir: str,
    samples: DataFrame,
    metrics_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining ``model_id, rows, accuracy, weighted_f1`` in
    ``metrics_dir`` from prediction files landing in ``source_dir``, matched
    with ``samples`` (the stored sample table); :func:`latest_metrics` reads them.

    The grades of the samples are written once as a compact table that every
    micro-batch joins; a restart takes the samples as they are then.  A new
    checkpoint needs a new ``metrics_dir``.
    """
    stream = (
        spark.readStream.schema(PREDICTION_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    scores = (
        stream.where(F.col("prediction").isNotNull())
        .select("model_id", "sample_id", "prediction")
        .dropDuplicates(["model_id", "sample_id"])
    )
    grades = sample_grades(samples).select("sample_id", F.col(TARGET).cast("double").alias("label"))
    grades_dir = job_dir(spark, "sample-grades")
    grades.write.parquet(grades_dir)
    grades = spark.read.schema(grades.schema).parquet(grades_dir)
    counts = (
        scores.join(grades, "sample_id")
        .groupBy("model_id", "label", "prediction")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        metrics = summary_metrics(class_stats(batch, ["model_id"]), ["model_id"])
        # A row per model in one file, so that the version appears at once.
        metrics.repartition(1).write.mode("overwrite").parquet(f"{metrics_dir}/version={batch_id}")

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_metrics(spark: SparkSession, metrics_dir: str) -> DataFrame:
    """The newest version of the metrics that a stream keeps in ``metrics_dir``."""
    schema = "model_id bigint, rows bigint, accuracy double, weighted_f1 double, version bigint"
    versions = spark.read.schema(schema).parquet(metrics_dir)
    return versions.join(versions.agg(F.max("version").alias("version")), "version").drop("version")
