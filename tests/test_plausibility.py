"""Unusual samples, estimates of missing measurements and near repeats, against
plain numpy and SQL."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same

from sommelier.plans import plausibility
from sommelier.plans.curation import curated
from sommelier.schema import MEASUREMENTS
from sommelier.sources.tables import read_table


def _measured(spark, data_dir):
    rows = curated(read_table(spark, data_dir, "wine_samples")).select("sample_id", *MEASUREMENTS).toPandas()
    return rows["sample_id"].to_numpy(), rows[list(MEASUREMENTS)].to_numpy(float)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_near_repeats_match_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(plausibility.near_repeated_measurements(spark, data_dir), data_dir, plausibility.NEAR_REPEATED_MEASUREMENTS_SQL)


def test_near_repeats_across_cells(spark, scratch_dir):
    """Made-up samples packed around cell corners, with equal ones among them."""
    rng = np.random.default_rng(8)
    steps = rng.integers(-2, 3, (400, 11)) * 0.3 * np.r_[np.ones(4), np.full(7, 0.2)]
    tolerances = np.array([plausibility.TOLERANCES[c] for c in MEASUREMENTS])
    values = (steps + rng.choice([8, 16], (400, 1))) * tolerances
    values[:20] = values[20]
    rows = [(i, *map(float, v), 5) for i, v in enumerate(values)]
    schema = "sample_id long, " + ", ".join(f"{c} double" for c in MEASUREMENTS) + ", quality int"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/wine_samples.parquet")
    near = (np.abs(values[:, None] - values[None]) < tolerances).all(axis=2) & ~np.eye(400, dtype=bool)
    want = {i: (int(r.sum()), int(np.flatnonzero(r)[0])) for i, r in enumerate(near) if r.any()}
    for width in (2, 8):
        found = plausibility.near_repeated_measurements(spark, scratch_dir, cell_width=width).collect()
        assert {r["sample_id"]: (r["matches"], r["first_match"]) for r in found} == want
    assert 20 < len(want) and max(n for n, _ in want.values()) > 20


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_unusual_samples_match_numpy(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    ids, x = _measured(spark, data_dir)
    ids, x = ids[~np.isnan(x).any(axis=1)], x[~np.isnan(x).any(axis=1)]

    def distances(among):
        away = x - x[among].mean(axis=0)
        return np.einsum("ij,jk,ik->i", away, np.linalg.inv(np.cov(x[among].T)), away)

    usual = distances(np.ones(len(x), bool)) <= plausibility.USUAL_DISTANCE
    final = distances(usual)
    want = {int(i): d for i, d in zip(ids, final, strict=True) if d > plausibility.UNUSUAL_DISTANCE}
    found = {r["sample_id"]: r for r in plausibility.unusual_samples(spark, data_dir).collect()}
    assert found.keys() == want.keys() and len(found)
    mean, cov = x[usual].mean(axis=0), np.cov(x[usual].T)
    for i, r in found.items():
        assert r["distance"] == pytest.approx(want[i], rel=1e-6)
        row, fits = x[ids == i][0], {}
        for k, name in enumerate(MEASUREMENTS):
            rest = np.arange(11) != k
            weights = np.linalg.solve(cov[np.ix_(rest, rest)], cov[rest, k])
            expected = mean[k] + weights @ (row - mean)[rest]
            fits[name] = abs(row[k] - expected) / (cov[k, k] - weights @ cov[rest, k]) ** 0.5, row[k], expected
        worst = max(fits, key=fits.get)
        assert (r["column"], r["value"]) == (worst, fits[worst][1])
        assert r["expected"] == pytest.approx(fits[worst][2], rel=1e-6)


def test_dependent_measurements_give_no_rows(spark, small_dir, scratch_dir):
    samples = read_table(spark, small_dir, "wine_samples").withColumn("pH", F.col("alcohol") / 4)
    samples.write.parquet(f"{scratch_dir}/wine_samples.parquet")
    assert plausibility.unusual_samples(spark, scratch_dir).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_filled_values_match_least_squares(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    ids, x = _measured(spark, data_dir)
    whole = x[~np.isnan(x).any(axis=1)]
    found = {r["sample_id"]: r for r in plausibility.fill_missing_measurements(spark, data_dir).collect()}
    assert found.keys() == set(ids.tolist())
    filled = 0
    for i, row in zip(ids.tolist(), x, strict=True):
        gone = np.isnan(row)
        assert found[i]["filled"] == [c for c, g in zip(MEASUREMENTS, gone, strict=True) if g]
        if gone.any():
            inputs = np.c_[np.ones(len(whole)), whole[:, ~gone]]
            weights = np.linalg.lstsq(inputs / np.abs(inputs).max(axis=0), whole[:, gone], rcond=None)[0]
            row[gone] = (np.r_[1, row[~gone]] / np.abs(inputs).max(axis=0)) @ weights
            filled += 1
        assert [found[i][c] for c in MEASUREMENTS] == pytest.approx(row.tolist(), rel=1e-6, abs=1e-9)
    assert filled


def test_nothing_is_filled_without_complete_samples(spark, small_dir, scratch_dir):
    samples = read_table(spark, small_dir, "wine_samples").withColumn("pH", F.lit(None).cast("double"))
    samples.write.parquet(f"{scratch_dir}/wine_samples.parquet")
    found = plausibility.fill_missing_measurements(spark, scratch_dir)
    assert found.where("pH IS NOT NULL OR size(filled) > 0").count() == 0 < found.count()
