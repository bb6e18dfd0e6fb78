"""Ensemble members that model interactions between standardised features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from tillbook.models.base import EnsembleMember
from tillbook.models.encoding import FeatureEncoding
from tillbook.models.examples import NEUTRAL_LABEL, Examples
from tillbook.models.factorization import (
    FactorizationMachine,
    compute_second_moments,
    solve_als,
)
from tillbook.models.network import RandomNetwork


@dataclass(frozen=True)
class InteractionMember(EnsembleMember):
    """An ensemble member whose ``machine`` predicts the label's deviation from an average day."""

    machine: FactorizationMachine | RandomNetwork

    def with_raw_output(self, df: DataFrame, output_col: str) -> DataFrame:
        model = self.machine

        @arrow_udf("double")
        def predict_interactions(*columns: pa.Array) -> pa.Array:
            return pa.array(model.predict(np.column_stack(columns)))

        return df.withColumn(
            output_col, predict_interactions(*self.inputs.values()) + NEUTRAL_LABEL
        )


def fit_pairwise(
    name: str, examples: Examples, encoding: FeatureEncoding, rank: int, seed: int
) -> InteractionMember:
    """Fit a factorization machine with ``rank`` latent factors per feature in a single pass."""
    inputs = list(encoding.inputs().values())
    moments = compute_second_moments(examples.training, inputs, _centered_label())
    return InteractionMember(
        name, examples, encoding, solve_als(moments, len(inputs), rank, seed)
    )


def fit_network(
    name: str, examples: Examples, encoding: FeatureEncoding, units: int, seed: int
) -> InteractionMember:
    """Fit a network with ``units`` hidden units for higher-order interactions in a single pass."""
    inputs = list(encoding.inputs().values())
    network = RandomNetwork.untrained(len(inputs), units, seed)
    moments = compute_second_moments(
        examples.training, inputs, _centered_label(), network.terms
    )
    return InteractionMember(name, examples, encoding, network.fitted(moments))


def _centered_label() -> Column:
    return col("label") - NEUTRAL_LABEL
