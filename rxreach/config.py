"""Business settings: cleaning rules, and the policies that map tiers to visit quotas and rep headcount."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal, get_args

TileMethod = Literal["ntile", "qcut"]
Rounding = Literal["half_up", "half_even"]

# States by sales region. AK, DC, DE, HI, MD, NM and the territories are unmapped.
REGION_STATES = {
    "East": ["CT", "MA", "ME", "NH", "NJ", "NY", "PA", "RI", "VT"],
    "North": ["IA", "IL", "IN", "KS", "MI", "MN", "MO", "ND", "NE", "OH", "SD", "WI"],
    "South": [
        "AL",
        "AR",
        "FL",
        "GA",
        "KY",
        "LA",
        "MS",
        "NC",
        "OK",
        "SC",
        "TN",
        "TX",
        "VA",
        "WV",
    ],
    "West": ["AZ", "CA", "CO", "ID", "MT", "NV", "OR", "UT", "WA", "WY"],
}
STATE_REGIONS = {
    state: region for region, states in REGION_STATES.items() for state in states
}

# Maps each targeted provider type to its reporting specialty.
TARGET_SPECIALTIES = {
    "Cardiology": "Cardiology",
    "Hematology-Oncology": "Oncology",
    "Neurology": "Neurology",
}

# CSV values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "None", "NaN")

SAMPLE_SIZE = 500
SAMPLE_SEED = 42


@dataclass(frozen=True)
class CleaningRules:
    """Rules for transforming a raw extract into the working table.

    The extract has no count of new prescriptions, so they are estimated as ``new_per_fill`` times the 30-day
    fills. Missing fills are imputed as ``fills_per_claim`` times the claim count.
    """

    specialties: Mapping[str, str] = field(default_factory=TARGET_SPECIALTIES.copy)
    state_regions: Mapping[str, str] = field(default_factory=STATE_REGIONS.copy)
    default_region: str = "South"
    fills_per_claim: float = 0.3
    new_per_fill: float = 0.22

    def __post_init__(self) -> None:
        if not self.specialties:
            raise ValueError("at least one specialty must be targeted")

    @property
    def region_names(self) -> list[str]:
        return sorted({*self.state_regions.values(), self.default_region})

    @property
    def specialty_names(self) -> list[str]:
        return sorted(set(self.specialties.values()))


@dataclass(frozen=True)
class TierPolicy:
    """Tier labels (highest priority first), their monthly visit quotas, and the visit capacity per rep.

    ``method`` controls tier assignment when the rows do not divide evenly:

    * ``ntile``, as in SQL: remainder rows go to the first tiers, and ties favor the earlier row.
    * ``qcut``, as in quantile binning: remainder rows go to the outer tiers, and ties favor the later row.

    ``rounding`` is either ``half_up`` on the exact quotient, matching databases, or ``half_even`` in floating
    point, matching dataframe libraries.
    """

    labels: Sequence[str] = (
        "Tier 1 - High Priority",
        "Tier 2 - Medium Priority",
        "Tier 3 - Low Priority",
    )
    visit_quotas: Sequence[int] = (4, 2, 1)
    rep_capacity: int = 40
    method: TileMethod = "ntile"
    rounding: Rounding = "half_up"

    def __post_init__(self) -> None:
        if not self.labels or len(self.labels) != len(self.visit_quotas):
            raise ValueError("every tier needs exactly one label and one visit quota")
        if min(self.visit_quotas) < 0:
            raise ValueError("visit quotas cannot be negative")
        if self.rep_capacity <= 0:
            raise ValueError("rep capacity must be positive")
        if self.method not in get_args(TileMethod):
            raise ValueError(
                f"method must be one of {get_args(TileMethod)}, not {self.method!r}"
            )
        if self.rounding not in get_args(Rounding):
            raise ValueError(
                f"rounding must be one of {get_args(Rounding)}, not {self.rounding!r}"
            )

    @property
    def tier_count(self) -> int:
        return len(self.labels)

    @property
    def tiles(self) -> range:
        return range(1, self.tier_count + 1)


STANDARD_RULES = CleaningRules()

# Policies for the tier list that SQL users query and the target list exported for dashboards, respectively.
WAREHOUSE_POLICY = TierPolicy()
EXPORT_POLICY = TierPolicy(method="qcut", rounding="half_even")
