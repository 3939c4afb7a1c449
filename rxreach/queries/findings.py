"""Queries on prescription volume distribution and the plan's sensitivity to the tiering method."""

from pyspark.sql import DataFrame, SparkSession

from rxreach.operators import comparisons, markets
from rxreach.operators.segmentation import with_tiers
from rxreach.queries.sql_parts import (
    EXPORTED_TARGETS,
    PRIORITY_ORDER,
    VISITS_BY_TIER,
    WAREHOUSE_TARGETS,
    WAREHOUSE_TIERS,
    sum_or_zero,
)
from rxreach.sources.tables import read_table


def specialty_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each specialty's share of providers, TRx and top-tier providers."""
    return markets.specialty_shares(
        with_tiers(read_table(spark, data_dir, "prescribers"))
    )


SPECIALTY_SHARES_SQL = f"""
SELECT *, hcp_count / sum(hcp_count) OVER () AS hcp_share, total_trx / nullif(sum(total_trx) OVER (), 0) AS trx_share,
       tier1_count / nullif(sum(tier1_count) OVER (), 0) AS tier1_share
FROM (SELECT specialty, count(*) AS hcp_count, {sum_or_zero("trx_count")} AS total_trx,
             count(*) FILTER (volume_tile = 1) AS tier1_count
      FROM {WAREHOUSE_TIERS} GROUP BY specialty)"""


def regional_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by reps needed, with provider share and top-tier rate to show what drives the demand."""
    return markets.regional_concentration(
        with_tiers(read_table(spark, data_dir, "prescribers"))
    )


REGIONAL_CONCENTRATION_SQL = f"""
SELECT region, total_hcps, tier1_count, tier1_count / total_hcps AS tier1_rate,
       total_hcps / sum(total_hcps) OVER () AS hcp_share, visits / sum(visits) OVER () AS visit_share,
       visits / 40 AS estimated_reps_needed, rank() OVER (ORDER BY visits DESC) AS need_rank
FROM (SELECT region, count(*) AS total_hcps, count(*) FILTER (volume_tile = 1) AS tier1_count,
             sum(monthly_visit_target) AS visits
      FROM {WAREHOUSE_TIERS} GROUP BY region)"""


def decile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gains table with TRx volume and cumulative TRx share by decile."""
    return markets.decile_profile(read_table(spark, data_dir, "prescribers"))


DECILE_PROFILE_SQL = f"""
SELECT *, total_trx / nullif(sum(total_trx) OVER (), 0) AS trx_share,
       sum(total_trx) OVER (ORDER BY decile) / nullif(sum(total_trx) OVER (), 0) AS cumulative_trx_share
FROM (SELECT decile, count(*) AS hcp_count, min(trx_count) AS min_trx, max(trx_count) AS max_trx,
             {sum_or_zero("trx_count")} AS total_trx
      FROM (SELECT *, ntile(10) OVER (ORDER BY {PRIORITY_ORDER}) AS decile FROM prescribers) GROUP BY decile)"""


def top_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 prescribers by TRx for each region and specialty, with their market share."""
    return markets.top_per_market(read_table(spark, data_dir, "prescribers"))


TOP_PER_MARKET_SQL = f"""
SELECT region, specialty, row_number() OVER (market ORDER BY {PRIORITY_ORDER}) AS list_position, row_no, hcp_id, hcp_name,
       trx_count, trx_count / nullif(sum(trx_count) OVER market, 0) AS market_share
FROM prescribers WHERE trx_count IS NOT NULL
WINDOW market AS (PARTITION BY region, specialty) QUALIFY list_position <= 10"""


def volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return providers whose TRx exceeds Q3 + 3 * IQR for their specialty, for review before they are prioritized."""
    outliers = markets.volume_outliers(read_table(spark, data_dir, "prescribers"))
    return outliers.select(
        "row_no", "hcp_id", "specialty", "trx_count", "lower_quartile", "upper_quartile"
    )


VOLUME_OUTLIERS_SQL = """
SELECT row_no, hcp_id, specialty, trx_count, lower_quartile, upper_quartile
FROM prescribers
JOIN (SELECT specialty AS field, list(trx_count ORDER BY trx_count)[(count(*) + 3) // 4] AS lower_quartile,
             list(trx_count ORDER BY trx_count)[(3 * count(*) + 3) // 4] AS upper_quartile
      FROM prescribers WHERE trx_count IS NOT NULL GROUP BY specialty) ON specialty IS NOT DISTINCT FROM field
WHERE trx_count > upper_quartile + 3 * (upper_quartile - lower_quartile)"""


def volume_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each specialty's Gini coefficient and the number of providers needed to reach 50% and 80% of its TRx."""
    return markets.volume_concentration(read_table(spark, data_dir, "prescribers"))


VOLUME_CONCENTRATION_SQL = f"""
SELECT specialty, count(*) AS hcp_count, sum(trx_count)::BIGINT AS total_trx,
       min(place) FILTER (2 * through >= whole) AS hcps_for_50,
       min(place) FILTER (5 * through >= 4 * whole) AS hcps_for_80,
       sum((2 * (n + 1 - place) - n - 1) * trx_count::HUGEINT) / (count(*) * sum(trx_count)) AS gini
FROM (SELECT *, row_number() OVER (field ORDER BY {PRIORITY_ORDER}) AS place, count(*) OVER field AS n,
             sum(trx_count) OVER (field ORDER BY {PRIORITY_ORDER}) AS through, sum(trx_count) OVER field AS whole
      FROM prescribers WHERE trx_count > 0 WINDOW field AS (PARTITION BY specialty))
GROUP BY specialty"""


def within_specialty_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how switching from global to per-specialty tiering would change tiers, visits and reps in each market."""
    return comparisons.within_specialty_impact(
        read_table(spark, data_dir, "prescribers")
    )


WITHIN_SPECIALTY_IMPACT_SQL = f"""
SELECT region, specialty, count(*) AS hcp_count, count(*) FILTER (own_tile < volume_tile) AS promoted,
       count(*) FILTER (own_tile > volume_tile) AS demoted, sum(monthly_visit_target)::BIGINT AS visits_overall,
       sum(({VISITS_BY_TIER})[own_tile])::BIGINT AS visits_within, (visits_within - visits_overall) / 40 AS reps_change
FROM (SELECT *, ntile(3) OVER (PARTITION BY specialty ORDER BY {PRIORITY_ORDER}) AS own_tile FROM {WAREHOUSE_TIERS})
GROUP BY region, specialty"""


def trx_nrx_tier_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate TRx tiers against NRx tiers to find providers undervalued by TRx alone."""
    return comparisons.trx_nrx_tier_matrix(read_table(spark, data_dir, "prescribers"))


TRX_NRX_TIER_MATRIX_SQL = f"""
SELECT specialty, volume_tile AS trx_tile, nrx_tile, count(*) AS hcp_count, {sum_or_zero("trx_count")} AS total_trx,
       {sum_or_zero("nrx_count")} AS total_nrx
FROM (SELECT *, ntile(3) OVER (ORDER BY nrx_count DESC NULLS LAST, row_no) AS nrx_tile FROM {WAREHOUSE_TIERS})
GROUP BY specialty, volume_tile, nrx_tile"""


def reconcile_tier_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return providers whose tier or NRx/TRx ratio differs between the warehouse and exported target lists."""
    return comparisons.reconcile_tier_lists(
        read_table(spark, data_dir, "prescribers")
    ).select(
        "row_no",
        "hcp_id",
        "trx_count",
        "warehouse_tile",
        "export_tile",
        "warehouse_ratio",
        "export_ratio",
    )


RECONCILE_TIER_LISTS_SQL = f"""
SELECT row_no, w.hcp_id, w.trx_count, w.volume_tile AS warehouse_tile, e.volume_tile AS export_tile,
       w.nrx_to_trx_ratio AS warehouse_ratio, e.nrx_to_trx_ratio AS export_ratio
FROM {WAREHOUSE_TARGETS} AS w JOIN {EXPORTED_TARGETS} AS e USING (row_no)
WHERE w.volume_tile <> e.volume_tile OR w.nrx_to_trx_ratio IS DISTINCT FROM e.nrx_to_trx_ratio"""


def tier_boundary_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive each region's visit count is to tie-breaking at tier boundaries."""
    return comparisons.tier_boundary_ties(read_table(spark, data_dir, "prescribers"))


TIER_BOUNDARY_TIES_SQL = f"""
SELECT region, count(*) AS total_hcps, count(*) FILTER (best <> worst) AS tied_hcps,
       sum(({VISITS_BY_TIER})[worst])::BIGINT AS visits_low, sum(({VISITS_BY_TIER})[best])::BIGINT AS visits_high
FROM (SELECT region, min(volume_tile) OVER tie AS best, max(volume_tile) OVER tie AS worst
      FROM {WAREHOUSE_TIERS} WINDOW tie AS (PARTITION BY trx_count))
GROUP BY region"""
