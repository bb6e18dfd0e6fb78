"""Define and train the seven ensemble members."""

from collections.abc import Collection, Sequence
from functools import partial
from itertools import chain

from tillbook.models.base import EnsembleMember
from tillbook.models.boosting import BoostingConfig, TreeMemberConfig, fit_boosted_trees
from tillbook.models.encoding import FeatureEncoding
from tillbook.models.examples import (
    ALL_FEATURES,
    CORE_FEATURES,
    Examples,
    build_training_set,
)
from tillbook.models.interactions import fit_network, fit_pairwise
from tillbook.models.linear import fit_huber, fit_tweedie
from tillbook.models.scaling import Scaler
from tillbook.session import run_concurrently

SEED = 42
_TREE_CONFIGS = (
    TreeMemberConfig("squared", SEED, stop_early=True),
    TreeMemberConfig("log", SEED + 1, "log"),
    TreeMemberConfig("sqrt", SEED + 2, "sqrt"),
)
TREE_MEMBER_NAMES = tuple(config.name for config in _TREE_CONFIGS)
ATTRIBUTABLE_MEMBER_NAMES = (*TREE_MEMBER_NAMES, "tweedie", "huber")
MEMBER_NAMES = (*ATTRIBUTABLE_MEMBER_NAMES, "small", "large")


def train(
    examples: Sequence[Examples],
    names: Collection[str] = MEMBER_NAMES,
    boosting: BoostingConfig = BoostingConfig(),
) -> list[EnsembleMember]:
    """Train the named members concurrently on all of each measure's examples.

    A member with no training labels falls back to predicting an average day for every row.
    """
    if unknown := set(names) - set(MEMBER_NAMES):
        raise ValueError(
            f"No member is called {sorted(unknown)}; choose from {MEMBER_NAMES}"
        )
    tasks = [
        partial(_fit_unscaled_members, dataset, names, boosting) for dataset in examples
    ]
    tasks += [partial(_fit_scaled_members, dataset, names) for dataset in examples]
    return list(chain.from_iterable(run_concurrently(tasks)))


def _fit_trees(
    examples: Examples, names: Collection[str], boosting: BoostingConfig
) -> list[EnsembleMember]:
    configs = [config for config in _TREE_CONFIGS if config.name in names]
    if not configs:
        return []
    labelled_df = build_training_set(examples)
    try:
        return run_concurrently(
            partial(fit_boosted_trees, config, examples, labelled_df, boosting)
            for config in configs
        )
    finally:
        labelled_df.unpersist()


def _fit_unscaled_members(
    examples: Examples, names: Collection[str], boosting: BoostingConfig
) -> list[EnsembleMember]:
    tasks = [partial(_fit_trees, examples, names, boosting)]
    if "tweedie" in names:
        tasks.append(partial(fit_tweedie, "tweedie", examples))
    tree_members, *other_members = run_concurrently(tasks)
    return tree_members + other_members


def _fit_scaled_members(
    examples: Examples, names: Collection[str]
) -> list[EnsembleMember]:
    member_specs = {
        "huber": (fit_huber, CORE_FEATURES),
        "small": (partial(fit_pairwise, rank=8, seed=SEED), ALL_FEATURES),
        "large": (partial(fit_network, units=256, seed=SEED + 1), ALL_FEATURES),
    }
    if member_specs.keys().isdisjoint(names):
        return []
    scaler = Scaler.fit(examples.split("train"), ALL_FEATURES)
    return run_concurrently(
        partial(fit, name, examples, FeatureEncoding(features, scaler))
        for name, (fit, features) in member_specs.items()
        if name in names
    )
