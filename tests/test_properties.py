"""Properties of preparation, training and scoring."""

import os
from sommelier.operators.samples import eligible_samples
from sommelier.plans.intake_reports import prepare_files
from sommelier.sources.tables import read_table

NAMES = ["fixed acidity", "volatile acidity", "citric acid", "residual sugar", "chlorides",
         "free sulfur dioxide", "total sulfur dioxide", "density", "pH", "sulphates", "alcohol", "quality"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_column_order_does_not_change_vectors(spark):
    # Made-up delivery: the same record in two column orders.
    values = ["6.8", "0.41", "0.13", "2.3", "0.061", "17", "52", "0.9962", "3.27", "0.64", "10.7", "5"]
    order = list(reversed(range(12)))
    rows = [
        ("a.csv", 1, ";".join(NAMES)),
        ("a.csv", 2, ";".join(values)),
        ("b.csv", 1, ";".join(NAMES[i] for i in order)),
        ("b.csv", 2, ";".join(values[i] for i in order)),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    out = {r["file_name"]: (r["label"], r["features"]) for r in prepare_files(lines).collect()}
    assert out["a.csv"] == out["b.csv"]
    assert out["a.csv"][1][0] == 10.7 and out["a.csv"][1][-1] == 6.8


def test_gini_stump_threshold_equals_mllib_tree(spark, small_dir, mid_dir):
    import re

    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.functions import array_to_vector
    from pyspark.sql import functions as F

    from sommelier.plans.sample_reports import gini_stump

    for folder in (small_dir, mid_dir):
        ours = {r["threshold"] for r in gini_stump(spark, folder).collect()}
        data = eligible_samples(read_table(spark, folder, "wine_samples")).select(
            "label", array_to_vector(F.array(F.floor(F.col("features")[0]).cast("double"))).alias("features")
        )
        tree = DecisionTreeClassifier(maxDepth=1, maxBins=128, impurity="gini").fit(data)
        threshold = float(re.search(r"<= ([0-9.eE+-]+)\)", tree.toDebugString).group(1))
        assert ours == {threshold}
