"""Test feature binning for tree splits."""

import numpy as np
import pytest

from tillbook.models import tree_growth


@pytest.mark.parametrize("count", [0, 1, 63, 300])
def test_bucketize_matches_searchsorted(count):
    rng = np.random.default_rng(0)
    thresholds = np.sort(rng.normal(size=count))
    values = np.concatenate(
        [rng.normal(size=999), thresholds, [np.nan, np.inf, -np.inf]]
    )
    bins = tree_growth._bucketize(thresholds, values)
    np.testing.assert_array_equal(bins, np.searchsorted(thresholds, values))
    assert count > 255 or bins.nbytes == len(values)
