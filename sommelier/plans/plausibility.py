"""Samples whose measurements do not fit together, wines measured more than
once, and estimates for missing measurements.

All work on curated samples, in which unusable readings are null.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sommelier.operators.moments import distance, moments, pulls
from sommelier.operators.neighbours import near_vectors
from sommelier.plans.curation import CURATE_SAMPLES_SQL, curated
from sommelier.schema import MEASUREMENTS, TARGET
from sommelier.session import job_dir
from sommelier.sources.tables import read_table, stored

# Squared distances of eleven jointly normal measurements that 97.5 % and
# 99.9 % of samples stay below.
USUAL_DISTANCE = 21.92
UNUSUAL_DISTANCE = 31.26

# Measurements of one wine differ by less than this.
TOLERANCES = {
    "fixed_acidity": 0.25,
    "volatile_acidity": 0.025,
    "citric_acid": 0.025,
    "residual_sugar": 0.25,
    "chlorides": 0.0025,
    "free_sulfur_dioxide": 2.5,
    "total_sulfur_dioxide": 2.5,
    "density": 0.000255,
    "pH": 0.025,
    "sulphates": 0.025,
    "alcohol": 0.25,
}
# Width of a grid cell in tolerances.  Narrower cells compare fewer samples and
# copy each into more cells.
CELL_WIDTH = 4


def _curated_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = read_table(spark, data_dir, "wine_samples").select("sample_id", *MEASUREMENTS, TARGET)
    return curated(samples).select("sample_id", *[F.col(c).cast("double").alias(c) for c in MEASUREMENTS], TARGET)


def unusual_samples(
    spark: SparkSession, data_dir: str, usual: float = USUAL_DISTANCE, unusual: float = UNUSUAL_DISTANCE
) -> DataFrame:
    """Samples whose measurements do not fit together, with the one that fits
    least and the value that the other ten predict.

    Means and covariances are taken over all complete samples first, then over
    those within ``usual`` of them, so that odd samples do not hide themselves.
    Samples farther than ``unusual`` from the second means are returned; none
    when the measurements depend on each other exactly.
    """
    table = stored(_curated_measurements(spark, data_dir).drop(TARGET).dropna(), "complete-samples")
    found = moments(table, MEASUREMENTS)
    inverse = found and found.inverse()
    if inverse is not None:
        found = moments(table.where(distance(found, inverse) <= usual), MEASUREMENTS)
        inverse = found and found.inverse()
    schema = "sample_id long, distance double, column string, value double, expected double"
    if inverse is None:
        return spark.createDataFrame([], schema)
    misfits = []
    for i, (name, pull) in enumerate(zip(MEASUREMENTS, pulls(found, inverse), strict=True)):
        own = float(inverse[i, i])
        misfits.append(
            F.struct(
                (F.abs(pull) / own**0.5).alias("deviations"),
                F.lit(name).alias("column"),
                F.col(name).alias("value"),
                (F.col(name) - pull / own).alias("expected"),
            )
        )
    far = table.withColumn("distance", distance(found, inverse)).where(F.col("distance") > unusual)
    worst = far.select("sample_id", "distance", F.array_max(F.array(*misfits)).alias("m"))
    return worst.select("sample_id", "distance", "m.column", "m.value", "m.expected")


def _estimates(known: np.ndarray, means: np.ndarray, covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Constants and weights of the best linear estimate of every missing
    measurement from those marked ``known``."""
    spread = np.sqrt(np.diag(covariance))
    spread[spread == 0] = 1
    scaled = covariance / np.outer(spread, spread)
    weights = np.linalg.pinv(scaled[np.ix_(known, known)], rcond=1e-10, hermitian=True) @ scaled[np.ix_(known, ~known)]
    weights = weights * spread[~known] / spread[known][:, None]
    return means[~known] - means[known] @ weights, weights


def fill_missing_measurements(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill every missing measurement with its least-squares estimate from the
    sample's other measurements, write the completed table, replacing earlier
    output in ``out_dir``, and return it.

    The estimates are fitted on the complete samples; a sample without any
    measurement gets their means.  ``filled`` names what was filled.  Without
    complete samples nothing is filled.  Only means and covariances reach the
    driver; each task solves once for every combination of missing columns.
    """
    out = job_dir(spark, "filled_samples", out_dir)
    table = stored(_curated_measurements(spark, data_dir), "measured-samples")
    found = moments(table.dropna(subset=list(MEASUREMENTS)), MEASUREMENTS)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solved: dict[bytes, tuple] = {}
        names = np.array(MEASUREMENTS, object)
        for batch in batches:
            columns = [batch.column(c) for c in MEASUREMENTS]
            known = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in columns])
            values = np.column_stack([c.fill_null(0).to_numpy(zero_copy_only=False) for c in columns])
            filled = np.empty(len(values), object)
            patterns, members = np.unique(known, axis=0, return_inverse=True)
            for k, pattern in enumerate(patterns):
                rows = np.flatnonzero(members.ravel() == k)
                for row in rows:
                    filled[row] = names[~pattern].tolist() if found else []
                if found and not pattern.all():
                    key = pattern.tobytes()
                    if key not in solved:
                        solved[key] = _estimates(pattern, found.means, found.covariance)
                    constants, weights = solved[key]
                    values[np.ix_(rows, ~pattern)] = constants + values[np.ix_(rows, pattern)] @ weights
            absent = np.zeros_like(known) if found else ~known
            arrays = [pa.array(values[:, i], mask=absent[:, i]) for i in range(len(columns))]
            filled = pa.array(filled.tolist(), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("sample_id"), *arrays, batch.column(TARGET), filled],
                ["sample_id", *MEASUREMENTS, TARGET, "filled"],
            )

    schema = f"sample_id long, {', '.join(f'{c} double' for c in MEASUREMENTS)}, {TARGET} int, filled array<string>"
    table.mapInArrow(fill, schema).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def near_repeated_measurements(
    spark: SparkSession, data_dir: str, tolerances: Mapping[str, float] = TOLERANCES, cell_width: int = CELL_WIDTH
) -> DataFrame:
    """Samples that are probably one wine measured more than once: every
    measurement differs by less than its tolerance.

    Returns the number of other samples that each matches directly and the
    smallest id among them.  Samples with equal measurements are counted
    together and compared once, however many there are.
    """
    if set(tolerances) != set(MEASUREMENTS) or min(tolerances.values()) <= 0 or cell_width < 2:
        raise ValueError("every measurement needs a positive tolerance, and cells a width of at least 2")
    samples = stored(_curated_measurements(spark, data_dir).drop(TARGET).dropna(), "complete-samples")
    vectors = samples.groupBy(*MEASUREMENTS).agg(F.count(F.lit(1)).alias("n"), F.min("sample_id").alias("first"))
    vectors = stored(vectors.withColumn("vector", F.col("first")), "distinct-measurements")
    near = near_vectors(vectors, tolerances, cell_width)
    matched = vectors.join(near, "vector", "left").where("n > 1 OR near > 0")
    members = samples.join(matched, list(MEASUREMENTS)).select("sample_id", "vector", "n", "near", "nearest")
    # The smallest sample of equal ones matches the second smallest.
    second = members.where("sample_id > vector").groupBy("vector").agg(F.min("sample_id").alias("second"))
    twin = F.when(F.col("sample_id") == F.col("vector"), F.col("second")).otherwise(F.col("vector"))
    return members.join(second, "vector", "left").select(
        "sample_id",
        (F.col("n") - 1 + F.coalesce("near", F.lit(0))).alias("matches"),
        F.least(twin, "nearest").alias("first_match"),
    )


NEAR_REPEATED_MEASUREMENTS_SQL = f"""
WITH c AS MATERIALIZED (SELECT sample_id, {', '.join(MEASUREMENTS)} FROM ({CURATE_SAMPLES_SQL})
  WHERE {' AND '.join(f'{c} IS NOT NULL' for c in MEASUREMENTS)})
SELECT a.sample_id, count(*) AS matches, min(b.sample_id) AS first_match
FROM c a JOIN c b ON a.sample_id <> b.sample_id AND {' AND '.join(f'abs(a.{c} - b.{c}) < {t}' for c, t in TOLERANCES.items())}
GROUP BY a.sample_id"""
