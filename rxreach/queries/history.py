"""Queries over the prescriber change feed and yearly snapshots."""

from pyspark.sql import DataFrame, SparkSession

from rxreach.operators import history
from rxreach.operators.changes import tier_moves
from rxreach.plans import upkeep
from rxreach.queries.sql_parts import (
    MERGED_PRESCRIBERS,
    MERGED_TIERS,
    LATEST_SNAPSHOT,
    LATEST_YEAR,
    PRIORITY_ORDER,
    YEARLY_RECORDS,
    WAREHOUSE_TIERS,
    WORKLOAD_AGGREGATES,
    YEAR_PAIRS,
    warehouse_tiers_sql,
)
from rxreach.scratch import create_scratch_folder
from rxreach.sources.tables import read_table


def merge_prescriber_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed's upserts and deletes into the prescribers table and return the stored result."""
    prescribers = read_table(spark, data_dir, "prescribers")
    changes = read_table(spark, data_dir, "prescriber_changes")
    return upkeep.merge_changes(
        prescribers, changes, create_scratch_folder(spark, "merge")
    ).merged.frame


MERGE_PRESCRIBER_CHANGES_SQL = f"SELECT * FROM {MERGED_PRESCRIBERS}"


def retier_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return providers whose tier changes after corrections are merged, including those affected only indirectly."""
    return tier_moves(
        read_table(spark, data_dir, "prescribers"),
        read_table(spark, data_dir, "prescriber_changes"),
    )


RETIER_AFTER_CHANGES_SQL = f"""
SELECT hcp_id, old_tile, new_tile,
       hcp_id IN (SELECT hcp_id FROM prescriber_changes WHERE hcp_id IS NOT NULL) AS has_change
FROM (SELECT hcp_id, min(volume_tile) AS old_tile FROM {WAREHOUSE_TIERS} GROUP BY hcp_id)
FULL JOIN (SELECT hcp_id, min(volume_tile) AS new_tile FROM {MERGED_TIERS} GROUP BY hcp_id) USING (hcp_id)
WHERE hcp_id IS NOT NULL AND old_tile IS DISTINCT FROM new_tile"""


def backfill_yearly_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill targets for every snapshot year and return the rep workload by year and region."""
    snapshots = read_table(spark, data_dir, "prescriber_snapshots")
    return history.yearly_workload(
        upkeep.backfill_targets(snapshots, create_scratch_folder(spark, "backfill"))
    )


BACKFILL_YEARLY_WORKLOAD_SQL = f"""
WITH workload AS (
    SELECT snapshot_year, region, {WORKLOAD_AGGREGATES}
    FROM {warehouse_tiers_sql("prescriber_snapshots", "snapshot_year")} GROUP BY snapshot_year, region)
SELECT workload.*, workload.total_monthly_visits - earlier.total_monthly_visits AS visit_change
FROM workload LEFT JOIN workload AS earlier
  ON earlier.snapshot_year = workload.snapshot_year - 1 AND earlier.region IS NOT DISTINCT FROM workload.region"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return providers added, removed or changed in each snapshot relative to the previous year."""
    return history.snapshot_diff(read_table(spark, data_dir, "prescriber_snapshots"))


SNAPSHOT_DIFF_SQL = f"""
SELECT pair_year AS snapshot_year, hcp_id,
       CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'changed' END AS diff_kind,
       was.region AS old_region, now.region AS new_region, now.trx_count - was.trx_count AS trx_change
FROM {YEAR_PAIRS}
WHERE was IS NULL OR now IS NULL OR was.hcp_name IS DISTINCT FROM now.hcp_name
   OR was.region IS DISTINCT FROM now.region OR was.specialty IS DISTINCT FROM now.specialty
   OR was.trx_count IS DISTINCT FROM now.trx_count OR was.nrx_count IS DISTINCT FROM now.nrx_count"""


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year tier transitions, including added and removed providers."""
    return history.tier_migration(read_table(spark, data_dir, "prescriber_snapshots"))


TIER_MIGRATION_SQL = f"""
SELECT *, hcp_count / sum(hcp_count) OVER (PARTITION BY snapshot_year, from_tile) AS from_share
FROM (SELECT pair_year AS snapshot_year, coalesce(was.volume_tile, 0) AS from_tile,
             coalesce(now.volume_tile, 0) AS to_tile, count(*) AS hcp_count
      FROM {YEAR_PAIRS} GROUP BY ALL)"""


def tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each provider's tier and region."""
    return history.tier_history(read_table(spark, data_dir, "prescriber_snapshots"))


TIER_HISTORY_SQL = f"""
SELECT hcp_id, min(snapshot_year) AS first_year, max(snapshot_year) AS last_year, volume_tile, region,
       max(snapshot_year) = {LATEST_YEAR} AS is_current
FROM (SELECT *, snapshot_year - row_number() OVER (PARTITION BY hcp_id, volume_tile, region ORDER BY snapshot_year)
                AS period
      FROM {YEARLY_RECORDS})
GROUP BY hcp_id, volume_tile, region, period"""


def stable_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest tiers with hysteresis: providers keep last year's tier until they cross a boundary by a margin."""
    return history.stable_tiers(read_table(spark, data_dir, "prescriber_snapshots"))


STABLE_TIERS_SQL = f"""
WITH listed AS (
    SELECT row_no, volume_tile AS tile, row_number() OVER (ORDER BY {PRIORITY_ORDER}) AS place, count(*) OVER () AS n
    FROM {warehouse_tiers_sql(LATEST_SNAPSHOT)})
SELECT now.hcp_id, now.trx_count, was.volume_tile AS previous_tile, now.volume_tile,
       CASE WHEN previous_tile IS NULL THEN now.volume_tile WHEN previous_tile < above.tile THEN above.tile
            WHEN previous_tile > below.tile THEN below.tile ELSE previous_tile END AS stable_tile
FROM {YEARLY_RECORDS} AS now
JOIN listed ON listed.row_no = now.row_no
JOIN listed AS above ON above.place = greatest(listed.place - listed.n // 20, 1)
JOIN listed AS below ON below.place = least(listed.place + listed.n // 20, listed.n)
LEFT JOIN {YEARLY_RECORDS} AS was ON was.hcp_id = now.hcp_id AND was.snapshot_year = now.snapshot_year - 1"""


def rising_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 providers per specialty by year-over-year TRx gain in the latest snapshot."""
    return history.rising_prescribers(
        read_table(spark, data_dir, "prescriber_snapshots")
    )


RISING_PRESCRIBERS_SQL = f"""
SELECT specialty, row_number() OVER (PARTITION BY specialty ORDER BY trx_gain DESC, hcp_id) AS list_position, hcp_id,
       previous_trx, current_trx, trx_gain
FROM (SELECT now.specialty, hcp_id, was.trx_count AS previous_trx, now.trx_count AS current_trx,
             current_trx - previous_trx AS trx_gain
      FROM {YEAR_PAIRS} WHERE pair_year = {LATEST_YEAR})
WHERE trx_gain > 0 QUALIFY list_position <= 20"""


def project_tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's tier mix for the next five years from historical transition rates."""
    return history.project_tier_mix(read_table(spark, data_dir, "prescriber_snapshots"))


PROJECT_TIER_MIX_SQL = f"""
WITH RECURSIVE present AS (
    SELECT region, unnest([1, 2, 3]) AS tile, list(volume_tile) AS tiles
    FROM {YEARLY_RECORDS} WHERE snapshot_year = {LATEST_YEAR} GROUP BY region),
moves AS (
    SELECT was.region AS origin, was.volume_tile AS from_tile, list(now.volume_tile) AS ends
    FROM {YEAR_PAIRS} WHERE was IS NOT NULL AND now IS NOT NULL GROUP BY ALL),
rates AS (
    SELECT region, tile, to_tile,
           coalesce(len([e FOR e IN ends IF e = to_tile]) / len(ends), (tile = to_tile)::INT) AS rate
    FROM (SELECT region, tile, unnest([1, 2, 3]) AS to_tile FROM present)
    LEFT JOIN moves ON origin IS NOT DISTINCT FROM region AND from_tile = tile),
mix(region, years_ahead, volume_tile, expected_hcps) AS (
    SELECT region, 0::BIGINT, tile::BIGINT, len([t FOR t IN tiles IF t = tile])::DOUBLE FROM present
    UNION ALL
    SELECT mix.region, years_ahead + 1, to_tile, sum(expected_hcps * rate)
    FROM mix JOIN rates ON rates.region IS NOT DISTINCT FROM mix.region AND tile = volume_tile
    WHERE years_ahead < 5 GROUP BY ALL)
SELECT * FROM mix WHERE years_ahead > 0"""
