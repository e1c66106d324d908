"""Means and covariances of measurements, and what they tell of one from the others."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns count as dependent when the correlation matrix has a smaller eigenvalue.
LEAST_EIGENVALUE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Row count, means and covariance matrix (divisor n - 1) of ``columns``."""

    columns: tuple[str, ...]
    rows: int
    means: np.ndarray
    covariance: np.ndarray

    def inverse(self) -> np.ndarray | None:
        """The inverse of the covariance matrix, or None when it has none.
        Columns are brought to one scale first, so units do not matter."""
        spread = np.sqrt(np.diag(self.covariance))
        if self.rows < 2 or not (spread > 0).all():
            return None
        scale = np.outer(spread, spread)
        correlation = self.covariance / scale
        if np.linalg.eigvalsh(correlation)[0] < LEAST_EIGENVALUE:
            return None
        return np.linalg.inv(correlation) / scale


def moments(table: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Moments of rows without nulls, None when there are none.

    One pass finds the means and a second sums products of deviations, so
    nothing is lost to cancellation.  Only one row of sums reaches the driver.
    """
    first = table.agg(F.count(F.lit(1)).alias("rows"), *[F.avg(c).alias(c) for c in columns]).first()
    if not first["rows"]:
        return None
    means = np.array([first[c] for c in columns], float)
    away = [F.col(c) - F.lit(float(m)) for c, m in zip(columns, means, strict=True)]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    sums = table.agg(*[F.sum(away[i] * away[j]).alias(f"p{i}_{j}") for i, j in pairs]).first()
    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(pairs, sums, strict=True):
        covariance[i, j] = covariance[j, i] = total / max(1, first["rows"] - 1)
    return Moments(tuple(columns), first["rows"], means, covariance)


def pulls(found: Moments, inverse: np.ndarray) -> list[Column]:
    """The product of the inverse covariance with a row's deviations from the
    means, a column per measurement.

    Divided by its diagonal entry of ``inverse``, a pull is how far the
    measurement lies from the value that the others predict.
    """
    away = [F.col(c) - F.lit(float(m)) for c, m in zip(found.columns, found.means, strict=True)]
    return [sum((d * float(w) for d, w in zip(away[1:], row[1:], strict=True)), away[0] * float(row[0])) for row in inverse]


def distance(found: Moments, inverse: np.ndarray) -> Column:
    """Squared distance of a row from the means, in units of the covariance."""
    total = F.lit(0.0)
    for name, mean, pull in zip(found.columns, found.means, pulls(found, inverse), strict=True):
        total = total + (F.col(name) - F.lit(float(mean))) * pull
    return total
