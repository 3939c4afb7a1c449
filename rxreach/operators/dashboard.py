"""Dashboard tables: pivots with subtotals, KPI cards, the tier slicer and row highlights.

Grouping sets replicate every input row once per level, so subtotals are computed from pre-aggregated rows.
"""

from collections.abc import Collection, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when

from rxreach.config import EXPORT_POLICY, WAREHOUSE_POLICY, TierPolicy
from rxreach.functions.arithmetic import share, total
from rxreach.functions.tiers import map_tile
from rxreach.operators.summaries import (
    CALL_LIST_COLUMNS,
    preaggregate,
    count_rows_in_tile,
)

# Row colours by tier, highest first.
HIGHLIGHTS = ["red", "yellow", "green"]


def _pivot(
    tiered: DataFrame,
    grouping_sets: Mapping[str, Sequence[str]],
    measures: Sequence[Column],
) -> DataFrame:
    """Aggregate by each grouping set, named in ``row_kind``, and add a ``total`` row even for empty input.

    The first set must list all dimensions. ``row_kind`` distinguishes a subtotal from a group with a null key.
    """
    dimensions = next(iter(grouping_sets.values()))
    row_kind = lit("total")
    for kind, group_cols in grouping_sets.items():
        grouping_id = sum(
            1 << bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in group_cols
        )
        row_kind = when(col("_level") == grouping_id, kind).otherwise(row_kind)
    placeholder = tiered.sparkSession.sql("SELECT 0L AS provider_rows")
    return (
        preaggregate(tiered, dimensions)
        .unionByName(placeholder, allowMissingColumns=True)
        .groupingSets([*grouping_sets.values(), []], *dimensions)
        .agg(
            *measures,
            F.grouping_id().alias("_level"),
            F.sum("provider_rows").alias("_rows"),
        )
        .select(row_kind.alias("row_kind"), "*")
        .where("_rows > 0 OR row_kind = 'total'")
        .drop("_level", "_rows")
    )


def _unrounded_reps_needed(policy: TierPolicy) -> Column:
    return (total("monthly_visit_target") / policy.rep_capacity).alias(
        "estimated_reps_needed"
    )


def specialty_tier_pivot(tiered: DataFrame) -> DataFrame:
    """Sum TRx, NRx and identified providers by specialty and tier, with specialty subtotals and a grand total."""
    return _pivot(
        tiered,
        {"detail": ["specialty", "priority_tier"], "subtotal": ["specialty"]},
        [
            total("trx_count").alias("total_trx"),
            total("nrx_count").alias("total_nrx"),
            total("identified_rows").alias("hcp_count"),
        ],
    )


def region_workload_pivot(
    tiered: DataFrame, policy: TierPolicy = EXPORT_POLICY
) -> DataFrame:
    """Sum TRx, visits, identified providers and reps by region. Reps are unrounded so they add up to the total."""
    return _pivot(
        tiered,
        {"detail": ["region"]},
        [
            total("trx_count").alias("total_trx"),
            total("monthly_visit_target").alias("total_monthly_visits"),
            total("identified_rows").alias("hcp_count"),
            _unrounded_reps_needed(policy),
        ],
    )


def kpi_cards(region_pivot: DataFrame) -> DataFrame:
    """Return the headline KPIs from the regional pivot's grand total row, so the two are always consistent."""
    kpi_columns = [
        "hcp_count",
        "total_trx",
        "total_monthly_visits",
        "estimated_reps_needed",
    ]
    return region_pivot.where("row_kind = 'total'").select(*kpi_columns)


def workload_cube(
    tiered: DataFrame, policy: TierPolicy = WAREHOUSE_POLICY
) -> DataFrame:
    """Aggregate tier counts, volume and visits per market, per region, per specialty and overall."""
    return _pivot(
        tiered,
        {
            "market": ["region", "specialty"],
            "region": ["region"],
            "specialty": ["specialty"],
        },
        [
            *[
                count_rows_in_tile(tile).alias(f"tier{tile}_count")
                for tile in policy.tiles
            ],
            total("trx_count").alias("total_trx"),
            total("nrx_count").alias("total_nrx"),
            total("monthly_visit_target").alias("total_monthly_visits"),
        ],
    )


def slice_by_tier(tiered: DataFrame, tiles: Collection[int]) -> DataFrame:
    """Filter to the given tiles, as input to any pivot or summary. Tiers are not recomputed."""
    return tiered.where(col("volume_tile").isin(list(tiles)))


def all_tier_slices(tiered: DataFrame, policy: TierPolicy = EXPORT_POLICY) -> DataFrame:
    """Precompute the specialty, region and KPI panels for every tier combination, so a slicer only needs a lookup."""
    subsets = [
        subset for size in policy.tiles for subset in combinations(policy.tiles, size)
    ]
    keys_by_tile = [
        [",".join(map(str, subset)) for subset in subsets if tile in subset]
        for tile in policy.tiles
    ]
    panel = "CASE WHEN grouping(specialty) = 0 THEN 'specialty' WHEN grouping(region) = 0 THEN 'region' ELSE 'kpi' END"
    return (
        preaggregate(tiered, ["region", "specialty"])
        .withColumn(
            "tiers",
            explode(map_tile(col("volume_tile"), [lit(keys) for keys in keys_by_tile])),
        )
        .groupingSets(
            [["tiers", "specialty"], ["tiers", "region"], ["tiers"]],
            "tiers",
            "specialty",
            "region",
        )
        .agg(
            expr(f"{panel} AS panel"),
            expr("coalesce(specialty, region) AS group_label"),
            total("identified_rows").alias("hcp_count"),
            total("trx_count").alias("total_trx"),
            total("nrx_count").alias("total_nrx"),
            total("monthly_visit_target").alias("total_monthly_visits"),
            _unrounded_reps_needed(policy),
        )
        .drop("specialty", "region")
    )


def tier_call_list(
    tiered: DataFrame, tile: int = 1, keep: Sequence[str] = ()
) -> DataFrame:
    """Return every provider in one tier and their visit target, with the columns in ``keep`` first."""
    return slice_by_tier(tiered, [tile]).select(*keep, *CALL_LIST_COLUMNS)


def flag_priority(tiered: DataFrame, policy: TierPolicy = EXPORT_POLICY) -> DataFrame:
    """Add the row highlighting columns: a top-tier flag, a colour, and a bar length from 0 to 1."""
    tile = col("volume_tile")
    return tiered.withColumns(
        {
            "is_tier1": tile == 1,
            "highlight": map_tile(tile, HIGHLIGHTS),
            "visit_bar": share("monthly_visit_target", max(policy.visit_quotas)),
        }
    )
