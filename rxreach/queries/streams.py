"""Queries that run each streaming job until it has processed all available files in its source table."""

from pyspark.sql import DataFrame, SparkSession

from rxreach.queries.sql_parts import (
    CLEANED_EXTRACT,
    LATEST_CHANGES,
    DERIVED_EXTRACT,
    MERGED_TIERS,
    LATEST_SNAPSHOT,
    VISITS_BY_TIER,
    WAREHOUSE_TIERS,
    WORKING_SELECT_LIST,
    WORKLOAD_AGGREGATES,
    export_tiers_sql,
    sum_or_zero,
)
from rxreach.scratch import create_scratch_folder
from rxreach.sources.tables import read_cleaning_rules, read_table, table_path
from rxreach.streaming import corrections, extracts, snapshots


def stream_clean_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean extract files as they arrive and append the rows to the working table."""
    source_path = table_path(data_dir, "provider_extract")
    rules = read_cleaning_rules(spark, data_dir)
    return extracts.clean_arrivals(
        spark, source_path, create_scratch_folder(spark, "stream"), rules
    ).result()


STREAM_CLEAN_EXTRACT_SQL = (
    f"SELECT row_no, {WORKING_SELECT_LIST} FROM {CLEANED_EXTRACT}"
)


def stream_market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running provider counts and TRx totals per region and specialty."""
    source_path = table_path(data_dir, "provider_extract")
    rules = read_cleaning_rules(spark, data_dir)
    return extracts.track_market_totals(
        spark, source_path, create_scratch_folder(spark, "stream"), rules
    ).result()


STREAM_MARKET_TOTALS_SQL = f"""
SELECT region, specialty, count(trx_count) AS hcp_count, count(*) - count(trx_count) AS suppressed_count,
       {sum_or_zero("trx_count")} AS total_trx, avg(trx_count) AS avg_trx
FROM {DERIVED_EXTRACT} WHERE specialty IS NOT NULL GROUP BY region, specialty"""


def stream_refresh_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard as snapshot rows arrive and return its published regional workload."""
    source_path = table_path(data_dir, "prescriber_snapshots")
    return snapshots.refresh_on_arrival(
        spark, source_path, create_scratch_folder(spark, "stream")
    ).result()


STREAM_REFRESH_SNAPSHOTS_SQL = f"""
SELECT region, snapshot_year, count(hcp_id) AS hcp_count, {sum_or_zero("trx_count")} AS total_trx,
       {sum_or_zero("monthly_visit_target")} AS total_monthly_visits, sum(monthly_visit_target) / 40 AS estimated_reps_needed
FROM {export_tiers_sql(LATEST_SNAPSHOT)} GROUP BY region, snapshot_year"""


def stream_upsert_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert records from the correction feed and return each provider's latest state."""
    source_path = table_path(data_dir, "prescriber_changes")
    return corrections.upsert_providers(
        spark, source_path, create_scratch_folder(spark, "stream")
    ).result()


STREAM_UPSERT_PRESCRIBERS_SQL = f"""
SELECT hcp_id, change_id, change_kind = 'delete' AS is_deleted,
       CASE WHEN NOT is_deleted THEN hcp_name END AS hcp_name, CASE WHEN NOT is_deleted THEN region END AS region,
       CASE WHEN NOT is_deleted THEN specialty END AS specialty,
       CASE WHEN NOT is_deleted THEN trx_count END AS trx_count,
       CASE WHEN NOT is_deleted THEN nrx_count END AS nrx_count
FROM {LATEST_CHANGES}"""


def stream_regional_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the reps needed per region as corrections shift the tier boundaries."""
    prescribers_df = read_table(spark, data_dir, "prescribers")
    source_path = table_path(data_dir, "prescriber_changes")
    return corrections.track_regional_workload(
        prescribers_df, source_path, create_scratch_folder(spark, "stream")
    ).result()


STREAM_REGIONAL_WORKLOAD_SQL = (
    f"SELECT region, {WORKLOAD_AGGREGATES} FROM {MERGED_TIERS} GROUP BY region"
)


def stream_provisional_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each correction a provisional tier and visit target using the last full run's cutoffs."""
    prescribers_df = read_table(spark, data_dir, "prescribers")
    source_path = table_path(data_dir, "prescriber_changes")
    return corrections.score_provisional_tiers(
        prescribers_df, source_path, create_scratch_folder(spark, "stream")
    ).result()


STREAM_PROVISIONAL_TIERS_SQL = f"""
WITH tiers AS {WAREHOUSE_TIERS}
SELECT *, ({VISITS_BY_TIER})[provisional_tile] AS monthly_visit_target
FROM (SELECT DISTINCT change_id, hcp_id, trx_count,
             CASE WHEN trx_count >= (SELECT min(trx_count) FROM tiers WHERE volume_tile = 1) THEN 1
                  WHEN trx_count >= (SELECT min(trx_count) FROM tiers WHERE volume_tile = 2) THEN 2
                  ELSE 3 END::BIGINT AS provisional_tile
      FROM prescriber_changes WHERE hcp_id IS NOT NULL AND change_kind <> 'delete')"""


def stream_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes, deletes, late arrivals and distinct providers per day in the correction feed."""
    source_path = table_path(data_dir, "prescriber_changes")
    return corrections.monitor_daily_changes(
        spark, source_path, create_scratch_folder(spark, "stream")
    ).result()


STREAM_DAILY_CHANGES_SQL = """
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_date, count(*) AS change_count,
       count(*) FILTER (change_kind = 'delete') AS delete_count,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 86400000000) AS late_count,
       count(DISTINCT hcp_id) AS provider_count
FROM (SELECT DISTINCT * FROM prescriber_changes) GROUP BY change_date"""
