"""Test the ensemble and forecast jobs on sales data with synthetic seasonality and edge cases."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tests.datasets import generate_seasonal_tables, write_tables
from tests.support import collect_sorted_rows
from tillbook.functions.dates import LUNAR_NEW_YEAR_DATES
from tillbook.models.boosting import BoostingConfig
from tillbook.operators.features import build_feature_table
from tillbook.operators.ledger import ForecastConfig
from tillbook.sources.schemas import InputError
from tillbook.sources.tables import SourceTables

MEASURES = ("revenue", "cogs")
SINGLE_TREE_CONFIG = BoostingConfig(trees=1, depth=2)


def assert_calibrated(forecast_pdf, baseline_pdf):
    forecast_pdf = forecast_pdf.set_index(["store_id", "date"]).sort_index()
    assert list(forecast_pdf.index) == sorted(baseline_pdf.index)
    for measure in MEASURES:
        target = baseline_pdf[measure].groupby("store_id").mean()
        np.testing.assert_allclose(
            forecast_pdf[measure].groupby("store_id").mean(), target, rtol=1e-9
        )
        np.testing.assert_allclose(
            forecast_pdf[f"target_{measure}"].groupby("store_id").max(), target
        )
        assert (
            np.isfinite(forecast_pdf[measure])
            == forecast_pdf[f"target_{measure}"].notna()
        ).all()


def test_forecast_requires_lunar_new_year_date_for_each_year(spark, seasonal_data):
    with pytest.raises(InputError, match="no Lunar New Year for 2025"):
        ForecastConfig(days=1096)
    config = ForecastConfig(days=1096, new_years=(*LUNAR_NEW_YEAR_DATES, "2025-01-29"))
    tables = map(SourceTables(spark, seasonal_data).read, ["daily_sales", "promotions"])
    holiday_df = build_feature_table(*tables, ["store_id"], config).where(
        "date = '2025-01-29'"
    )
    assert collect_sorted_rows(holiday_df, "tet", "tf") == [(0, 0)] * 3
