"""Sensitivity of the plan to the choice of tiering method."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from rxreach.config import (
    EXPORT_POLICY,
    SAMPLE_SEED,
    SAMPLE_SIZE,
    WAREHOUSE_POLICY,
    TierPolicy,
)
from rxreach.functions.arithmetic import total
from rxreach.functions.tiers import nrx_ratio, visit_target
from rxreach.operators.ordering import highest_first
from rxreach.operators.sampling import sample_fixed
from rxreach.operators.segmentation import with_tiers
from rxreach.operators.selection import select_keys
from rxreach.operators.tiling import tile_end_positions, with_tiles
from rxreach.scratch import stage


def reconcile_tier_lists(
    prescribers: DataFrame,
    warehouse_policy: TierPolicy = WAREHOUSE_POLICY,
    export_policy: TierPolicy = EXPORT_POLICY,
) -> DataFrame:
    """Return the rows whose tile or rounded NRx ratio differs between the two policies."""
    policies = {"warehouse": warehouse_policy, "export": export_policy}
    df = prescribers
    for name, policy in policies.items():
        df = with_tiles(
            df, tiles=policy.tier_count, method=policy.method, name=f"{name}_tile"
        )
    nrx, trx = col("nrx_count"), col("trx_count")
    df = df.withColumns(
        {
            f"{name}_ratio": nrx_ratio(nrx, trx, policy)
            for name, policy in policies.items()
        }
    )
    return df.where("warehouse_tile <> export_tile OR warehouse_ratio <> export_ratio")


def tier_boundary_ties(
    prescribers: DataFrame, policy: TierPolicy = WAREHOUSE_POLICY
) -> DataFrame:
    """Count the providers per region whose tile depends on the tie-break, with lower and upper bounds on visits.

    A value's best tile is 1 plus the number of boundaries whose preceding row has a greater value. Its worst
    tile is 1 plus the number of boundaries whose following row has a greater or equal value.
    """

    def boundary_positions(row_count: int) -> list[int]:
        ends = [
            end
            for end in tile_end_positions(row_count, policy.tier_count, policy.method)
            if end < row_count
        ]
        return [position for end in ends for position in (end, end + 1)]

    sort_key = highest_first("trx_count")
    boundary_keys = [
        key for (key,) in select_keys(prescribers, [sort_key], boundary_positions).keys
    ]
    best_tile = expr(
        " + ".join(["1", *[f"int({sort_key} > {key}L)" for key in boundary_keys[0::2]]])
    )
    worst_tile = expr(
        " + ".join(
            ["1", *[f"int({sort_key} >= {key}L)" for key in boundary_keys[1::2]]]
        )
    )
    return prescribers.groupBy("region").agg(
        expr("count(*) AS total_hcps"),
        count_if(best_tile != worst_tile).alias("tied_hcps"),
        F.sum(visit_target(worst_tile, policy)).alias("visits_low"),
        F.sum(visit_target(best_tile, policy)).alias("visits_high"),
    )


def within_specialty_impact(
    prescribers: DataFrame, policy: TierPolicy = WAREHOUSE_POLICY
) -> DataFrame:
    """Report per market how provider tiers, visits and reps would change if tiering were partitioned by specialty."""
    tiled = with_tiles(
        with_tiers(prescribers, policy),
        tiles=policy.tier_count,
        method=policy.method,
        by=["specialty"],
        name="specialty_tile",
    )
    markets = tiled.groupBy("region", "specialty").agg(
        expr("count(*) AS hcp_count"),
        expr("count_if(specialty_tile < volume_tile) AS promoted"),
        expr("count_if(specialty_tile > volume_tile) AS demoted"),
        expr("sum(monthly_visit_target) AS visits_overall"),
        F.sum(visit_target(col("specialty_tile"), policy)).alias("visits_within"),
    )
    return markets.withColumn(
        "reps_change", expr("visits_within - visits_overall") / policy.rep_capacity
    )


def trx_nrx_tier_matrix(
    prescribers: DataFrame, policy: TierPolicy = WAREHOUSE_POLICY
) -> DataFrame:
    """Aggregate provider counts and volume by specialty, TRx tile and NRx tile."""
    tiled = prescribers
    for metric in ("trx", "nrx"):
        tiled = with_tiles(
            tiled,
            f"{metric}_count",
            policy.tier_count,
            method=policy.method,
            name=f"{metric}_tile",
        )
    return tiled.groupBy("specialty", "trx_tile", "nrx_tile").agg(
        expr("count(*) AS hcp_count"),
        total("trx_count").alias("total_trx"),
        total("nrx_count").alias("total_nrx"),
    )


def sample_plan_vs_full(
    prescribers: DataFrame,
    size: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
    policy: TierPolicy = WAREHOUSE_POLICY,
) -> DataFrame:
    """Compare each region's required reps with an estimate scaled up from an independently tiered sample."""
    population = prescribers.select("row_no", "region", "trx_count")
    sample = stage(sample_fixed(population, size, seed))
    combined = with_tiers(population, policy).withColumn("drawn", lit(False))
    combined = combined.unionByName(
        with_tiers(sample.frame, policy).withColumn("drawn", lit(True))
    )
    regions = stage(
        combined.groupBy("region").agg(
            expr("count_if(NOT drawn) AS full_rows"),
            expr("sum(if(drawn, 0L, monthly_visit_target)) AS full_visits"),
            expr("count_if(drawn) AS sample_rows"),
            expr("sum(if(drawn, monthly_visit_target, 0L)) AS sample_visits"),
        ),
        providers=F.sum("full_rows"),
    )
    scaled_visits = (
        col("sample_visits").cast("double")
        * regions.totals["providers"]
        / max(sample.rows, 1)
    )
    return regions.frame.select(
        "region",
        (col("full_visits") / policy.rep_capacity).alias("full_reps"),
        "sample_rows",
        "sample_visits",
        (scaled_visits / policy.rep_capacity).alias("scaled_reps"),
    )
