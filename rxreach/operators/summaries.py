"""Aggregations for the executive report: totals, tiers, regions and specialties.

Every summary accepts either tiered rows or the output of ``preaggregate``. A job that needs several
summaries can pre-aggregate first, so that the providers are scanned only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, expr

from rxreach.config import EXPORT_POLICY, WAREHOUSE_POLICY, TierPolicy
from rxreach.functions.arithmetic import round_quotient, total
from rxreach.functions.tiers import reps_needed, tier_label
from rxreach.operators.ordering import key_struct, row_key, sort_columns
from rxreach.operators.tiling import tile_order

CALL_LIST_COLUMNS = [
    "hcp_id",
    "hcp_name",
    "region",
    "specialty",
    "trx_count",
    "monthly_visit_target",
]

# Extra columns of a pre-aggregated table, as name -> (required column, per-row expression, aggregate function).
_PREAGGREGATED_MEASURES = {
    "provider_rows": ("volume_tile", "1L", "sum"),
    "identified_rows": ("hcp_id", "if(hcp_id IS NULL, 0L, 1L)", "sum"),
    "trx_rows": ("trx_count", "if(trx_count IS NULL, 0L, 1L)", "sum"),
    "min_trx": ("trx_count", "trx_count", "min"),
    "max_trx": ("trx_count", "trx_count", "max"),
}


def as_preaggregated(tiered: DataFrame) -> DataFrame:
    """Add the measure columns, treating each row as a group of one. Pre-aggregated input is returned unchanged."""
    columns = tiered.columns
    if "provider_rows" in columns:
        return tiered
    return tiered.selectExpr(
        "*",
        *[
            f"{sql} AS {name}"
            for name, (source, sql, _) in _PREAGGREGATED_MEASURES.items()
            if source in columns
        ],
    )


def preaggregate(
    tiered: DataFrame, by: Sequence[str] = ("region", "specialty", "priority_tier")
) -> DataFrame:
    """Aggregate to one row per tile and group, summing TRx, NRx and visits."""
    preaggregated = as_preaggregated(tiered)
    agg_funcs = {
        name: agg_func for name, (_, _, agg_func) in _PREAGGREGATED_MEASURES.items()
    }
    agg_funcs |= dict.fromkeys(
        ["trx_count", "nrx_count", "monthly_visit_target"], "sum"
    )
    columns = preaggregated.columns
    measures = [
        expr(f"{agg_func}({name}) AS {name}")
        for name, agg_func in agg_funcs.items()
        if name in columns
    ]
    return preaggregated.groupBy(*by, "volume_tile").agg(*measures)


def count_rows_in_tile(tile: int) -> Column:
    """Return an aggregate expression that counts a group's providers in ``tile``, or 0 if there are none."""
    return expr(f"coalesce(sum(if(volume_tile = {tile}, provider_rows, 0L)), 0L)")


def sort_by_volume(
    summary: DataFrame, volume_column: str, label_column: str
) -> DataFrame:
    return summary.orderBy(desc_nulls_last(volume_column), label_column)


def tier_counts(
    tiered: DataFrame, by: Sequence[str], policy: TierPolicy = WAREHOUSE_POLICY
) -> DataFrame:
    """Count each group's providers per tier, as ``tier1_count``, ``tier2_count`` and so on."""
    return (
        as_preaggregated(tiered)
        .groupBy(*by)
        .agg(
            *[
                count_rows_in_tile(tile).alias(f"tier{tile}_count")
                for tile in policy.tiles
            ]
        )
    )


def regional_workload(
    tiered: DataFrame, policy: TierPolicy = WAREHOUSE_POLICY
) -> DataFrame:
    """Summarize providers, volume, tier counts, visits and reps per region, sorted by descending volume.

    Follows SQL semantics: every row counts as a provider, and the sum of all-null volumes is null.
    """
    by_region = as_preaggregated(tiered).groupBy("region")
    workload = by_region.agg(
        expr("sum(provider_rows) AS total_hcps"),
        expr("sum(trx_count) AS total_trx_volume"),
        expr("sum(nrx_count) AS total_nrx_volume"),
        *[
            count_rows_in_tile(tile).alias(f"tier{tile}_hcp_count")
            for tile in policy.tiles
        ],
        expr("sum(monthly_visit_target) AS total_monthly_visits_required"),
        reps_needed(F.sum("monthly_visit_target"), policy).alias(
            "estimated_reps_needed"
        ),
    )
    return sort_by_volume(workload, "total_trx_volume", "region")


def regional_summary(
    tiered: DataFrame, policy: TierPolicy = EXPORT_POLICY
) -> DataFrame:
    """Build the report's compact regional table. Only rows with an id count as providers, and null sums become 0."""
    by_region = as_preaggregated(tiered).groupBy("region")
    summary = by_region.agg(
        total("identified_rows").alias("total_hcps"),
        total("trx_count").alias("total_trx_volume"),
        total("nrx_count").alias("total_nrx_volume"),
        total("monthly_visit_target").alias("total_monthly_visits_required"),
        reps_needed(total("monthly_visit_target"), policy).alias(
            "estimated_reps_needed"
        ),
    )
    return sort_by_volume(summary, "total_trx_volume", "region")


def summarize_workload(
    tiered: DataFrame, by: Sequence[str], policy: TierPolicy = WAREHOUSE_POLICY
) -> DataFrame:
    """Summarize providers, top-tier providers, TRx, visits and unrounded required reps for each ``by`` group."""
    grouped = as_preaggregated(tiered).groupBy(*by)
    return grouped.agg(
        total("provider_rows").alias("total_hcps"),
        count_rows_in_tile(1).alias("tier1_count"),
        total("trx_count").alias("total_trx"),
        total("monthly_visit_target").alias("total_monthly_visits"),
        (total("monthly_visit_target") / policy.rep_capacity).alias(
            "estimated_reps_needed"
        ),
    )


def _summarize_by_specialty(
    tiered: DataFrame, policy: TierPolicy, count_column: str
) -> DataFrame:
    by_specialty = as_preaggregated(tiered).groupBy("specialty")
    summary = by_specialty.agg(
        F.sum(count_column).alias("hcp_count"),
        expr("sum(trx_count) AS total_trx"),
        round_quotient(F.sum("trx_count"), F.sum("trx_rows"), 1, policy.rounding).alias(
            "avg_trx_per_hcp"
        ),
        count_rows_in_tile(1).alias("tier1_count"),
    )
    return sort_by_volume(summary, "total_trx", "specialty")


def specialty_summary(
    tiered: DataFrame, policy: TierPolicy = WAREHOUSE_POLICY
) -> DataFrame:
    """Summarize providers, total and mean TRx, and top-tier providers per specialty, sorted by descending volume.

    Every row counts as a provider.
    """
    return _summarize_by_specialty(tiered, policy, "provider_rows")


def specialty_report(
    tiered: DataFrame, policy: TierPolicy = EXPORT_POLICY
) -> DataFrame:
    """Build the report's specialty table. As in ``regional_summary``, only rows with an id count as providers."""
    return _summarize_by_specialty(tiered, policy, "identified_rows")


def executive_kpis(tiered: DataFrame, policy: TierPolicy = EXPORT_POLICY) -> DataFrame:
    """Return a single row of KPIs. Required reps are derived from total visits, not from rounded regional figures."""
    return as_preaggregated(tiered).agg(
        total("provider_rows").alias("total_hcps"),
        total("trx_count").alias("total_trx"),
        total("nrx_count").alias("total_nrx"),
        total("monthly_visit_target").alias("total_monthly_visits"),
        reps_needed(total("monthly_visit_target"), policy).alias(
            "estimated_reps_needed"
        ),
    )


def tier_distribution(
    tiered: DataFrame, policy: TierPolicy = EXPORT_POLICY
) -> DataFrame:
    """Summarize the provider count, TRx range and volume per tier, in tier order. Empty tiers are included."""
    all_tiles = tiered.sparkSession.range(
        1, policy.tier_count + 1, numPartitions=1
    ).toDF("volume_tile")
    by_tile = (
        as_preaggregated(tiered)
        .unionByName(all_tiles, allowMissingColumns=True)
        .groupBy("volume_tile")
    )
    distribution = by_tile.agg(
        tier_label(col("volume_tile"), policy).alias("priority_tier"),
        total("provider_rows").alias("hcp_count"),
        expr("min(min_trx) AS min_trx"),
        expr("max(max_trx) AS max_trx"),
        total("trx_count").alias("total_trx"),
    )
    return distribution.orderBy("volume_tile")


def top_priority(
    prescribers: DataFrame, limit: int = 5, policy: TierPolicy = EXPORT_POLICY
) -> DataFrame:
    """Return the first ``limit`` top-tier providers, or all if there are fewer, numbered by ``list_position``.

    The input does not need to be tiered, but existing tiers are respected. The top tier has at least ``limit`` rows
    unless the table has fewer than ``limit`` rows per tier, so one top-k pass for ``limit * tier_count`` rows suffices.
    """
    tier_count = policy.tier_count
    key_columns = row_key(prescribers)
    if "volume_tile" in prescribers.columns:
        prescribers = prescribers.where("volume_tile = 1")
        tier_count = 1
    order = tile_order(policy.method, tie_break=key_columns)
    fields = ", ".join([*key_columns, *CALL_LIST_COLUMNS[:-1]])
    top_k = prescribers.orderBy(*sort_columns(order)).limit(limit * tier_count)
    collected = top_k.selectExpr(
        f"sort_array(collect_list(struct({key_struct(order)}, struct({fields}) AS row))) AS list"
    )
    top_tier_sql = f"slice(list.row, 1, int(ceil(size(list) / {tier_count})))"
    return collected.selectExpr(
        f"posexplode({top_tier_sql}) AS (place, row)"
    ).selectExpr(
        "place + 1L AS list_position",
        "row.*",
        f"{policy.visit_quotas[0]}L AS monthly_visit_target",
    )
