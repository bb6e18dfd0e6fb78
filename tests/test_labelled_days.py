"""Test caching of the training set shared by the tree models."""

from pyspark.sql.functions import col, date_from_unix_date, lit

from tests.support import get_physical_plan
from tillbook.models import ensemble
from tillbook.models.examples import CORE_FEATURES, Examples


def test_tree_members_share_cached_training_set_and_unpersist_it(spark, monkeypatch):
    def fake_fit(_member_config, _examples, training_df, _boosting_config):
        return (
            training_df,
            get_physical_plan(training_df.select("label")),
            training_df.count(),
        )

    columns = dict.fromkeys([*CORE_FEATURES, "label"], col("id") / 7)
    columns |= {
        "date": date_from_unix_date(col("id").cast("int")),
        "split": lit("train"),
    }
    examples = Examples("revenue", (), spark.range(100).withColumns(columns))
    monkeypatch.setattr(ensemble, "fit_boosted_trees", fake_fit)
    (log_df, plan, row_count), (sqrt_df, *_) = ensemble.train(
        [examples], ["log", "sqrt"]
    )
    assert log_df is sqrt_df and row_count == 100
    assert "InMemoryTableScan [label" in plan
    assert not log_df.storageLevel.useDisk
