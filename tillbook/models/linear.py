"""Ensemble members with Tweedie and Huber loss, linear because MLlib cannot boost those losses."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, exp, lit

from tillbook.functions.arithmetic import clamp
from tillbook.models.base import AttributableMember
from tillbook.models.encoding import FeatureEncoding
from tillbook.models.examples import NEUTRAL_LABEL, Examples
from tillbook.models.huber import fit_huber_regression
from tillbook.models.tweedie import fit_tweedie_regression
from tillbook.operators.features import FACTOR_FEATURES, LAG_FEATURES

TWEEDIE_POWER = 1.5
# Residuals larger than half an average day's sales are treated as outliers.
HUBER_THRESHOLD = 0.5
# Seasonality is multiplicative, so factors are log-transformed down to nearly 0. A lag is a single
# noisy day, so only its spikes need to be compressed.
_TWEEDIE_KNEES = dict.fromkeys(FACTOR_FEATURES, 0.04) | dict.fromkeys(LAG_FEATURES, 1.0)
# Prevents overflow and underflow in exp(), even after squaring. Real data stays far from this bound.
_MAX_EXPONENT = 300.0


@dataclass(frozen=True)
class LinearMember(AttributableMember):
    """An ensemble member whose raw output is ``intercept`` plus the weighted sum of its inputs.

    ``means`` holds each input's mean over the training set.
    """

    intercept: float
    weights: Mapping[str, float]
    means: Mapping[str, float]
    log_link: bool

    def with_raw_output(self, df: DataFrame, output_col: str) -> DataFrame:
        terms = (self.inputs[name] * weight for name, weight in self.weights.items())
        return df.withColumn(output_col, sum(terms, lit(self.intercept)))

    def in_label_units(self, raw_output: Column) -> Column:
        exponent = clamp(raw_output, -_MAX_EXPONENT, _MAX_EXPONENT)
        return exp(exponent) if self.log_link else raw_output

    @property
    def base_value(self) -> float:
        return self.intercept + sum(
            self.means[name] * self.weights[name] for name in self.weights
        )

    def contributions(self) -> Column:
        # In a linear model, a feature's Shapley value is its weight times its mean-centred value.
        centred = {
            name: value - self.means[name] for name, value in self.inputs.items()
        }
        return array(*(value * self.weights[name] for name, value in centred.items()))


def fit_tweedie(name: str, examples: Examples) -> LinearMember:
    """Fit a linear member with Tweedie deviance, which suits skewed sales and zero-sales days.

    The log link keeps predictions positive and makes log-transformed seasonal factors
    multiplicative. Negative labels are excluded because their deviance is undefined.
    """
    encoding = FeatureEncoding(logarithmic=_TWEEDIE_KNEES)
    inputs = encoding.inputs()
    train_df = examples.training.filter(col("label") >= 0)
    intercept = 0.0
    weights = dict.fromkeys(inputs, 0.0)
    if not train_df.filter(col("label") > 0).isEmpty():
        columns = list(inputs.values())
        intercept, *coefs = fit_tweedie_regression(
            train_df, columns, col("label"), TWEEDIE_POWER
        )
        weights = dict(zip(inputs, coefs))
    means = _compute_feature_means(train_df, inputs)
    return LinearMember(
        name, examples, encoding, intercept, weights, means, log_link=True
    )


def fit_huber(name: str, examples: Examples, encoding: FeatureEncoding) -> LinearMember:
    """Fit a linear member with Huber loss, which limits the influence of outliers."""
    inputs = encoding.inputs()
    train_df = examples.training
    deviation = col("label") - NEUTRAL_LABEL
    offset, *coefs = fit_huber_regression(
        train_df, list(inputs.values()), deviation, HUBER_THRESHOLD
    )
    intercept = NEUTRAL_LABEL + offset
    weights = dict(zip(inputs, coefs))
    means = _compute_feature_means(train_df, inputs)
    return LinearMember(
        name, examples, encoding, intercept, weights, means, log_link=False
    )


def _compute_feature_means(
    train_df: DataFrame, inputs: Mapping[str, Column]
) -> dict[str, float]:
    means = train_df.agg(*map(avg, inputs.values())).first()
    return {name: mean or 0.0 for name, mean in zip(inputs, means)}
