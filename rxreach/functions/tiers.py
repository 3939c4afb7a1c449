"""Column expressions derived from a provider's tile: tier label, visit target and required rep headcount."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit, when

from rxreach.config import WAREHOUSE_POLICY, TierPolicy
from rxreach.functions.arithmetic import round_quotient


def map_tile(tile: Column, values: Sequence[Any]) -> Column:
    """Map a 1-based tile number to its entry in ``values``. Null or out-of-range tiles map to the last entry."""
    case_expr = lit(values[-1])
    for tile_number in range(len(values) - 1, 0, -1):
        case_expr = when(tile == tile_number, values[tile_number - 1]).otherwise(
            case_expr
        )
    return case_expr


def tile_by_cutoffs(trx: Column, cutoffs: Sequence[int | None]) -> Column:
    """Return the first tile whose cutoff ``trx`` meets, or ``len(cutoffs) + 1`` if none. Null cutoffs never match."""
    branches = [
        when(trx >= lit(cutoff), tile) for tile, cutoff in enumerate(cutoffs, 1)
    ]
    return coalesce(*branches, lit(len(cutoffs) + 1)).cast("long")


def tier_label(tile: Column, policy: TierPolicy = WAREHOUSE_POLICY) -> Column:
    return map_tile(tile, policy.labels)


def visit_target(tile: Column, policy: TierPolicy = WAREHOUSE_POLICY) -> Column:
    """Return the monthly visit quota for a provider in this tile."""
    return map_tile(tile, policy.visit_quotas).cast("long")


def nrx_ratio(
    nrx: Column, trx: Column, policy: TierPolicy = WAREHOUSE_POLICY
) -> Column:
    """Return the ratio of new to total prescriptions, rounded to three decimals, or null when TRx is 0 or null."""
    return round_quotient(nrx, trx, 3, policy.rounding)


def reps_needed(visits: Column, policy: TierPolicy = WAREHOUSE_POLICY) -> Column:
    """Convert monthly visits to full-time equivalent reps, rounded to two decimals rather than up to whole reps."""
    return round_quotient(visits, lit(policy.rep_capacity), 2, policy.rounding)


def rep_capacity(
    monthly_capacity: Column, policy: TierPolicy = WAREHOUSE_POLICY
) -> Column:
    """Return a rep's monthly visit capacity, using the policy default for nulls and clamping negatives to 0."""
    return greatest(coalesce(monthly_capacity, lit(policy.rep_capacity)), lit(0)).cast(
        "long"
    )
