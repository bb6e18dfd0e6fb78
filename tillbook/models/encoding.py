"""Encode feature table columns as model inputs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, coalesce, lit, signum

from tillbook.functions.arithmetic import as_double, coalesce_zero
from tillbook.models.examples import CORE_FEATURES
from tillbook.models.scaling import Scaler

# Sentinel for a missing distance from New Year. It exceeds any real value, so trees can isolate it.
_IMPUTED_DISTANCE = 400.0


@dataclass(frozen=True)
class FeatureEncoding:
    """A model's input ``features`` and their transforms. Values are never rounded or clipped.

    With a ``scaler``, every feature is converted to a z-score, with nulls imputed as 0. Otherwise,
    a feature with a scale in ``logarithmic`` is encoded as ``asinh(value / scale)``, which is
    logarithmic above that scale but also defined for zero and negative values. Other features are
    passed through.
    """

    features: Sequence[str] = CORE_FEATURES
    scaler: Scaler | None = None
    logarithmic: Mapping[str, float] = field(default_factory=dict)

    def inputs(self) -> dict[str, Column]:
        """Return each feature as a non-null double column."""
        return {feature: self._input(feature) for feature in self.features}

    def _input(self, feature: str) -> Column:
        if self.scaler:
            return coalesce_zero(self.scaler.standardised(feature))
        if feature in self.logarithmic:
            # Apply the sign separately: Spark's asinh returns -inf for large negative values.
            return signum(feature) * asinh(F.abs(feature) / self.logarithmic[feature])
        value = as_double(feature)
        return coalesce(value, lit(_IMPUTED_DISTANCE)) if feature == "tet" else value
