"""Approximate aggregations using mergeable sketches, which take one pass and a fixed amount of memory per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, hll_sketch_agg, lit, percentile_approx

from rxreach.config import WAREHOUSE_POLICY, TierPolicy
from rxreach.functions.tiers import tile_by_cutoffs
from rxreach.operators.cleaning import drop_suppressed
from rxreach.operators.segmentation import with_tier_columns

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
DISTINCT_PRECISION = 14


def with_approx_tiers(
    prescribers: DataFrame, policy: TierPolicy = WAREHOUSE_POLICY
) -> DataFrame:
    """Assign tiers from approximate TRx cutoffs. Ties always share a tier, so tier sizes are only roughly equal."""
    tier_count = policy.tier_count
    fractions = [1 - tile / tier_count for tile in range(1, tier_count)]
    quantiles = percentile_approx("trx_count", fractions, QUANTILE_ACCURACY)
    cutoffs = prescribers.agg(quantiles).first()[0] if fractions else []
    tile = tile_by_cutoffs(col("trx_count"), cutoffs or [None] * len(fractions))
    return with_tier_columns(prescribers.withColumn("volume_tile", tile), policy)


def approx_claim_cutoffs(
    extract: DataFrame, percentiles: Sequence[int] = range(10, 100, 10)
) -> DataFrame:
    """Return approximate claim count percentiles, with one row per provider type and percentile."""
    cutoffs = percentile_approx(
        "tot_clms", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    by_type = drop_suppressed(extract).groupBy("prscrbr_type")
    return (
        by_type.agg(expr("count(*) AS value_count"), cutoffs.alias("cutoff"))
        .withColumn("pct_point", lit(list(percentiles)).cast("array<bigint>"))
        .selectExpr(
            "prscrbr_type", "value_count", "inline(arrays_zip(pct_point, cutoff))"
        )
        .select("prscrbr_type", "pct_point", "value_count", "cutoff")
    )


def approx_distinct_providers(snapshots: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct provider counts per region and year, per region, and overall.

    Sketches are built once, per region and year, and merged for the coarser rollup levels.
    """
    # Hash the id because the sketch skips empty strings, which count as a distinct value here.
    provider_hash = expr("if(hcp_id IS NULL, NULL, xxhash64(hcp_id))")
    sketches = snapshots.groupBy("region", "snapshot_year").agg(
        expr("count(*) AS row_count"),
        hll_sketch_agg(provider_hash, DISTINCT_PRECISION).alias("sketch"),
    )
    # A zero-count placeholder row ensures that empty input still produces a total row.
    placeholder = snapshots.sparkSession.sql("SELECT 0L AS row_count")
    return (
        sketches.unionByName(placeholder, allowMissingColumns=True)
        .rollup("region", "snapshot_year")
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'region_year' WHEN 1 THEN 'region' ELSE 'total' END AS row_kind"
            ),
            expr("sum(row_count) AS row_count"),
            expr("hll_sketch_estimate(hll_union_agg(sketch, true)) AS distinct_hcps"),
        )
        .select("row_kind", "region", "snapshot_year", "row_count", "distinct_hcps")
        .where("row_count > 0 OR row_kind = 'total'")
    )
