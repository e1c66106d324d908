"""Cross-validation and shuffled measurements, against separate fits and by law."""

import os

import numpy as np
import pytest
from sommelier.operators.metrics import evaluate
from sommelier.operators.running import random_ranks, running_totals


def test_random_ranks_deal_every_place_once(spark):
    table = spark.range(5000).withColumnRenamed("id", "k")
    first = {r["k"]: r["rank"] for r in random_ranks(table, "k", "a").collect()}
    again = {r["k"]: r["rank"] for r in random_ranks(table.repartition(3), "k", "a").collect()}
    other = {r["k"]: r["rank"] for r in random_ranks(table, "k", "b").collect()}
    assert first == again and sorted(first.values()) == sorted(other.values()) == list(range(1, 5001))
    assert abs(np.corrcoef(list(first.values()), [other[k] for k in first])[0, 1]) < 0.1


def test_running_totals_match_a_plain_sum(spark):
    rng = np.random.default_rng(5)
    values = {g: rng.permutation(3000)[:n].astype(float) for g, n in (("a", 2000), ("b", 1), ("c", 300))}
    rows = [(g, float(v), int(v) % 7) for g, vs in values.items() for v in vs]
    got = running_totals(spark.createDataFrame(rows, "g string, v double, n long"), ["g"], "v", ["n"], ranges=16).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r["n_so_far"] == sum(int(v) % 7 for v in values[r["g"]] if v <= r["v"])
