"""Column expressions that derive the working table's fields from a raw extract."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, greatest, least, lit, rint, when

from rxreach.config import STANDARD_RULES, CleaningRules
from rxreach.functions.arithmetic import is_finite, truncate_to_long


def _map_values(value: Column, mapping: Mapping[str, str]) -> Column:
    """Return the mapped value, or null if unmapped. One set lookup per target is faster than scanning a map literal."""
    sources_by_target = defaultdict(list)
    for source, target in mapping.items():
        sources_by_target[target].append(source)
    branches = [
        when(value.isin(sources), target)
        for target, sources in sources_by_target.items()
    ]
    return coalesce(*branches, lit(None).cast("string"))


def provider_id(npi: Column) -> Column:
    """Prefix the NPI with ``HCP``. Return null if the NPI is null."""
    return concat(lit("HCP"), npi)


def display_name(first: Column, last: Column) -> Column:
    """Format as ``Dr. First Last``. Null parts become empty but keep their space, so the parts stay distinguishable."""
    empty = lit("")
    return concat(lit("Dr. "), coalesce(first, empty), lit(" "), coalesce(last, empty))


def is_mapped_state(state: Column, rules: CleaningRules = STANDARD_RULES) -> Column:
    return coalesce(state.isin(list(rules.state_regions)), lit(False))


def map_region(state: Column, rules: CleaningRules = STANDARD_RULES) -> Column:
    """Map a state to its sales region, using the default region for unmapped or null states."""
    return coalesce(_map_values(state, rules.state_regions), lit(rules.default_region))


def is_targeted(provider_type: Column, rules: CleaningRules = STANDARD_RULES) -> Column:
    """Return whether the provider type exactly matches a targeted type, or null if the type is null."""
    return provider_type.isin(list(rules.specialties))


def map_specialty(
    provider_type: Column, rules: CleaningRules = STANDARD_RULES
) -> Column:
    """Map a targeted provider type to its reporting specialty. Return null for other types."""
    return _map_values(provider_type, rules.specialties)


def cast_claims(claims: Column) -> Column:
    """Truncate the claim count to get total prescriptions (TRx). Suppressed counts are null."""
    return truncate_to_long(claims)


def estimate_nrx(
    fills: Column, trx: Column, rules: CleaningRules = STANDARD_RULES
) -> Column:
    """Estimate new prescriptions (NRx) as a fixed share of the fills, rounded half to even and not yet clamped."""
    imputed_fills = when(is_finite(fills), fills).otherwise(trx * rules.fills_per_claim)
    return truncate_to_long(rint(imputed_fills * rules.new_per_fill))


def clamp_nrx(nrx: Column, trx: Column) -> Column:
    """Clamp an NRx estimate to ``[1, TRx - 1]``. The lower bound takes precedence when TRx is 1 or less."""
    return greatest(least(nrx, trx - 1), lit(1))
