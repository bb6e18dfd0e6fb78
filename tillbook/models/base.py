"""Base classes for trained ensemble members."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import TypeVar

from pyspark.sql import Column, DataFrame

from tillbook.models.encoding import FeatureEncoding
from tillbook.models.examples import Examples


@dataclass(frozen=True)
class EnsembleMember(ABC):
    """A named model that can score any row of ``examples`` using its feature ``encoding``."""

    name: str
    examples: Examples
    encoding: FeatureEncoding

    @cached_property
    def inputs(self) -> dict[str, Column]:
        """The encoded input columns, keyed by feature name."""
        return self.encoding.inputs()

    @property
    def tags(self) -> dict[str, str]:
        """The ``measure`` and ``member`` values that identify this member's results."""
        return {"measure": self.examples.measure, "member": self.name}

    @abstractmethod
    def with_raw_output(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the model's raw output, on the scale it was trained on, as ``output_col``."""

    def in_label_units(self, raw_output: Column) -> Column:
        """Convert a raw output to a prediction on the label scale."""
        return raw_output


class AttributableMember(EnsembleMember):
    """A member whose raw output decomposes exactly into contributions from its core features."""

    @property
    @abstractmethod
    def base_value(self) -> float:
        """The mean raw output over the member's training rows."""

    @abstractmethod
    def contributions(self) -> Column:
        """Return an array of Shapley values: each core feature's addition to the base value."""


AnyMember = TypeVar("AnyMember", bound=EnsembleMember)


def group_by_measure(members: Iterable[AnyMember]) -> list[list[AnyMember]]:
    """Group members into one ensemble per measure. Members of an ensemble share their examples."""
    ensembles: dict[str, list[AnyMember]] = {}
    for member in members:
        ensembles.setdefault(member.examples.measure, []).append(member)
    return list(ensembles.values())
