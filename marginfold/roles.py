"""Column roles (key, target and feature types) and binning specifications for the workflow."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple


class Bins(NamedTuple):
    """Binning specification that maps a numeric column to the index of its right-closed interval.

    Bin 0 is ``(floor, edges[0]]`` and the last bin has no upper bound. Values at or below ``floor`` are
    invalid.
    """

    source: str
    output: str
    floor: float
    edges: tuple[float, ...]


@dataclass(frozen=True)
class ColumnRoles:
    """The key, target and feature columns of a table.

    Amounts are imputed with zero and log-transformed, binned columns are imputed with their median, and
    categorical columns with their mode. Columns without a role are never passed to a model.
    """

    keys: tuple[str, ...]
    target: str
    amounts: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()
    bins: tuple[Bins, ...] = ()

    @property
    def numbers(self) -> list[str]:
        """Raw numeric columns."""
        return [*self.amounts, *(bins.source for bins in self.bins)]

    @property
    def inputs(self) -> list[str]:
        """Raw columns that features are derived from."""
        return [*self.numbers, *self.categories]

    @property
    def numeric_features(self) -> list[str]:
        """Cleaned columns that are scaled."""
        return [*self.amounts, *(bins.output for bins in self.bins)]

    @property
    def features(self) -> list[str]:
        """Cleaned columns, in the order of the feature vector."""
        return [*self.numeric_features, *self.categories]
