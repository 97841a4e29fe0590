"""Column roles and feature sets. The defaults describe the racing tables."""

from __future__ import annotations

from dataclasses import dataclass

NUMERIC_FEATURES = (
    "body_weight",
    "weight_change",
    "carried_weight",
    "carried_ratio",
    "career_starts",
    "rest_interval",
    "starts_since_break",
)
CATEGORIES = ("sex", "coat", "going", "jockey", "trainer")

TRAIN_FRACTION = 0.7
DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class Features:
    """A model's ordered feature columns and the subset that is categorical (nominal)."""

    names: tuple[str, ...]
    categorical: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, numeric: tuple[str, ...], categorical: tuple[str, ...] = ()
    ) -> Features:
        """Create a feature set with the numeric features followed by the categorical ones."""
        return cls((*numeric, *categorical), tuple(categorical))

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(name for name in self.names if name not in self.categorical)

    def kind(self, name: str) -> str:
        return "category" if name in self.categorical else "numeric"


CORE_FEATURES = Features.of(NUMERIC_FEATURES, ("sex",))
WIDE_FEATURES = Features.of(NUMERIC_FEATURES, CATEGORIES)


@dataclass(frozen=True)
class ColumnSpec:
    """Column roles for a table of ranked outcomes.

    Attributes:
        key: Columns that uniquely identify a row. They break ties and seed all random sampling, so
            results do not depend on partitioning or row order.
        group: The contest within which rows are ranked.
        time: Any orderable column holding the contest's event time.
        position: The rank within the group; 1 is the winner.
        margin: How far the row finished behind the winner.
        label: The binary outcome used to evaluate models.
        features: The model's input features.
    """

    key: tuple[str, ...] = ("row_id",)
    group: str = "race_id"
    time: str = "race_date"
    position: str = "finish_pos"
    margin: str = "margin"
    label: str = "next_top3"
    features: Features = CORE_FEATURES

    @property
    def required(self) -> tuple[str, ...]:
        return (self.group, self.time, self.position, self.margin, self.label)

    @property
    def roles(self) -> dict[str, str]:
        """Map each expected column to its role: 'required', 'numeric' or 'category'."""
        roles = dict.fromkeys(self.required, "required")
        return roles | {
            name: self.features.kind(name)
            for name in self.features.names
            if name not in roles
        }


RACE_SPEC = ColumnSpec()
