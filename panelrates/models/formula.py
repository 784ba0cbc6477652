"""Model specification: the label, the features, and the ordering of categorical levels."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from panelrates.functions.columns import all_not_null

# Maximum total number of categorical levels for which X'X is held as one matrix. Wider models are fitted without it.
MAX_LEVELS = 4_096


class TooManyLevelsError(ValueError):
    """Raised when a model's categorical features have too many levels to hold X'X as a single matrix."""

    def __init__(self, categories: Iterable[str]):
        super().__init__(f"Too many levels in the categories {', '.join(categories)}")


@dataclass(frozen=True)
class Formula:
    """A label and its features, in model order. ``categories`` lists the features that are categorical.

    A feature's levels are sorted by code point, after any listed for it in ``leading_levels``.
    """

    label: str
    features: Sequence[str]
    categories: Sequence[str] = ()
    leading_levels: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def numbers(self) -> list[str]:
        """The numeric features."""
        return [feature for feature in self.features if feature not in self.categories]

    def complete(self, df: DataFrame) -> DataFrame:
        """Return the rows where the label and all features are non-null."""
        return df.filter(all_not_null(self.label, *self.features))

    def in_order(self, category: str, levels: Iterable[str]) -> list[str]:
        """Sort a categorical feature's levels in model order. The first is a linear model's reference level."""
        leading_ranks = {
            level: rank
            for rank, level in enumerate(self.leading_levels.get(category, ()))
        }
        return sorted(
            levels,
            key=lambda level: (leading_ranks.get(level, len(leading_ranks)), level),
        )
