"""Test Tweedie regression against MLlib, and the memory use of second-moment aggregation."""

import numpy as np
import pytest
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql.functions import col, exp, lit, rand, when

from tillbook.models.ensemble import train
from tillbook.models.examples import CORE_FEATURES, Examples, assemble_features
from tillbook.models.factorization import compute_second_moments


@pytest.fixture(scope="module")
def examples(spark):
    features = {name: rand(seed) for seed, name in enumerate(CORE_FEATURES)}
    label = when(col("id") % 9 == 0, 0).otherwise(exp("tf") * col("mf") * rand(99))
    df = spark.range(3000, numPartitions=2).withColumns(
        features | {"split": lit("train")}
    )
    return Examples("revenue", (), df.withColumn("label", label).checkpoint())


def test_coefficients_match_mllib_without_date_partitioning(examples):
    (member,) = train([examples], ["tweedie"])
    mllib_model = GeneralizedLinearRegression(
        family="tweedie", variancePower=1.5, linkPower=0.0, regParam=1e-6, tol=1e-3
    ).fit(examples.rows.select("label", assemble_features(member.inputs.values())))
    actual = [member.intercept, *member.weights.values()]
    np.testing.assert_allclose(
        actual, [mllib_model.intercept, *mllib_model.coefficients], atol=1e-9
    )


def test_second_moments_are_exact_and_computed_in_chunks(examples):
    def expand_features(chunk):
        assert len(chunk) < 500
        return np.tile(chunk, 300)

    values = examples.rows.select("tf", "label").toPandas().to_numpy()
    moments = compute_second_moments(
        examples.rows, [col("tf")], col("label"), expand_features
    )
    np.testing.assert_allclose(moments[-2:, -2:], values.T @ values)
