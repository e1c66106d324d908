"""Column names and fixed settings shared by every job."""

from __future__ import annotations

# The eleven measurements in the order lab files list them.
MEASUREMENTS = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "pH",
    "sulphates",
    "alcohol",
)

# Feature vector order used by every trained model: index 0 is alcohol.
FEATURES = (
    "alcohol",
    "sulphates",
    "pH",
    "density",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "chlorides",
    "residual_sugar",
    "citric_acid",
    "volatile_acidity",
    "fixed_acidity",
)

TARGET = "quality"

# Names a delivery header must carry (after repair), in reporting order.
REQUIRED_COLUMNS = MEASUREMENTS + (TARGET,)

# Measurements recorded as whole numbers; the others are decimals.
INT_MEASUREMENTS = ("free_sulfur_dioxide", "total_sulfur_dioxide")
DOUBLE_MEASUREMENTS = tuple(c for c in MEASUREMENTS if c not in INT_MEASUREMENTS)

# Valid grades are class indices; the forest does not re-index labels.
MIN_LABEL = 0
MAX_LABEL = 99

# Forest settings of the quality model: 20 trees of depth at most 5, Gini
# impurity, 32 bins, ceil(sqrt(11)) features per node, bootstrap sampling.
NUM_TREES = 20
MAX_DEPTH = 5
MAX_BINS = 32
IMPURITY = "gini"
FEATURE_SUBSET_STRATEGY = "sqrt"
SEED = 207336481

# Column that identifies the optional sample reference in a delivery.
SAMPLE_REF = "sample_ref"
