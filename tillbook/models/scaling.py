"""Feature standardisation using training set statistics."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, var_pop

from tillbook.functions.arithmetic import FLOAT_TOLERANCE


@dataclass(frozen=True)
class Scaler:
    """Per-feature means and scales. The mean is None for a feature with no non-null values.

    The scale is the population standard deviation, or 1 for a constant feature. MLlib's
    ``StandardScaler`` uses the sample standard deviation and does not accept nulls.
    """

    means: Mapping[str, float | None]
    scales: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Compute the mean and scale of all ``features`` in a single pass, ignoring nulls."""
        means, variances = df.agg(
            array(*map(avg, features)), array(*map(var_pop, features))
        ).first()
        return cls(
            dict(zip(features, means)),
            dict(zip(features, map(_safe_stddev, means, variances))),
        )

    def standardised(self, feature: str) -> Column:
        """Return the feature's z-score, or null if the value or its fitted mean is null."""
        return (col(feature) - self.means[feature]) * (1 / self.scales[feature])


def _safe_stddev(mean: float | None, variance: float | None) -> float:
    is_constant = variance is None or variance <= (mean * FLOAT_TOLERANCE) ** 2
    return 1.0 if is_constant else math.sqrt(variance)
