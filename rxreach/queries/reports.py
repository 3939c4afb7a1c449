"""Executive report and dashboard queries."""

from pyspark.sql import DataFrame, SparkSession

from rxreach.config import EXPORT_POLICY
from rxreach.operators import dashboard, summaries
from rxreach.operators.segmentation import segment, with_tiers
from rxreach.plans import dashboards
from rxreach.plans.targeting import register_view, export_targets
from rxreach.queries.sql_parts import (
    EXPORT_TIERS,
    LABELS_BY_TIER,
    LATEST_SNAPSHOT,
    TRX_RANK,
    WAREHOUSE_TIERS,
    export_tiers_sql,
    half_even,
    half_up,
    regional_summary_sql,
    sum_or_zero,
)
from rxreach.scratch import create_scratch_folder
from rxreach.sources.tables import read_table


def _load_export_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_tiers(read_table(spark, data_dir, "prescribers"), EXPORT_POLICY)


def regional_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the reps needed per region and register the result as the `regional_workload` view."""
    tiered = with_tiers(read_table(spark, data_dir, "prescribers"))
    return register_view(summaries.regional_workload(tiered), "regional_workload")


REGIONAL_WORKLOAD_SQL = f"""
SELECT region, count(*) AS total_hcps, sum(trx_count)::BIGINT AS total_trx_volume,
       sum(nrx_count)::BIGINT AS total_nrx_volume, count(*) FILTER (volume_tile = 1) AS tier1_hcp_count,
       count(*) FILTER (volume_tile = 2) AS tier2_hcp_count, count(*) FILTER (volume_tile = 3) AS tier3_hcp_count,
       sum(monthly_visit_target)::BIGINT AS total_monthly_visits_required,
       {half_up("sum(monthly_visit_target)", "40", 2)} AS estimated_reps_needed
FROM {WAREHOUSE_TIERS} GROUP BY region ORDER BY total_trx_volume DESC NULLS LAST, region NULLS FIRST"""


def specialty_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate provider count, TRx and top-tier count by specialty and register the `specialty_summary` view."""
    tiered = with_tiers(read_table(spark, data_dir, "prescribers"))
    return register_view(summaries.specialty_summary(tiered), "specialty_summary")


SPECIALTY_SUMMARY_SQL = f"""
SELECT specialty, count(*) AS hcp_count, sum(trx_count)::BIGINT AS total_trx,
       {half_up("sum(trx_count)", "count(trx_count)", 1)} AS avg_trx_per_hcp,
       count(*) FILTER (volume_tile = 1) AS tier1_count
FROM {WAREHOUSE_TIERS} GROUP BY specialty ORDER BY total_trx DESC NULLS LAST, specialty NULLS FIRST"""


def regional_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the executive report's regional table using the export policy's tiers."""
    return summaries.regional_summary(_load_export_tiers(spark, data_dir))


REGIONAL_SUMMARY_SQL = (
    regional_summary_sql(EXPORT_TIERS)
    + " ORDER BY total_trx_volume DESC, region NULLS FIRST"
)


def specialty_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the executive report's specialty table using the export policy's tiers and rounding."""
    return summaries.specialty_report(_load_export_tiers(spark, data_dir))


SPECIALTY_REPORT_SQL = f"""
SELECT specialty, count(hcp_id) AS hcp_count, sum(trx_count)::BIGINT AS total_trx,
       {half_even("sum(trx_count)", "count(trx_count)", 1)} AS avg_trx_per_hcp,
       count(*) FILTER (volume_tile = 1) AS tier1_count
FROM {EXPORT_TIERS} GROUP BY specialty ORDER BY total_trx DESC NULLS LAST, specialty NULLS FIRST"""


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the executive KPIs: total providers, TRx, NRx, monthly visits and reps needed."""
    return summaries.executive_kpis(_load_export_tiers(spark, data_dir))


EXECUTIVE_KPIS_SQL = f"""
SELECT count(*) AS total_hcps, {sum_or_zero("trx_count")} AS total_trx, {sum_or_zero("nrx_count")} AS total_nrx,
       {sum_or_zero("monthly_visit_target")} AS total_monthly_visits,
       {half_even(sum_or_zero("monthly_visit_target"), "40", 2)} AS estimated_reps_needed
FROM {EXPORT_TIERS}"""


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider count, TRx range and total TRx for each tier."""
    return summaries.tier_distribution(_load_export_tiers(spark, data_dir))


TIER_DISTRIBUTION_SQL = f"""
SELECT volume_tile, {LABELS_BY_TIER}[volume_tile] AS priority_tier, count(row_no) AS hcp_count, min(trx_count) AS min_trx,
       max(trx_count) AS max_trx, {sum_or_zero("trx_count")} AS total_trx
FROM range(1, 4) AS tiles(volume_tile) LEFT JOIN {EXPORT_TIERS} USING (volume_tile)
GROUP BY volume_tile ORDER BY volume_tile"""


def top_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five top-tier prescribers with the highest TRx."""
    return summaries.top_priority(read_table(spark, data_dir, "prescribers"))


TOP_PRIORITY_SQL = f"""
SELECT place AS list_position, row_no, hcp_id, hcp_name, region, specialty, trx_count, monthly_visit_target
FROM {EXPORT_TIERS} WHERE volume_tile = 1 AND place <= 5 ORDER BY place"""


def specialty_tier_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate TRx, NRx and provider count by specialty and tier, with subtotals and a grand total."""
    return dashboard.specialty_tier_pivot(_load_export_tiers(spark, data_dir))


SPECIALTY_TIER_PIVOT_SQL = f"""
SELECT CASE grouping(specialty, priority_tier) WHEN 0 THEN 'detail' WHEN 1 THEN 'subtotal' ELSE 'total' END AS row_kind,
       specialty, priority_tier, {sum_or_zero("trx_count")} AS total_trx, {sum_or_zero("nrx_count")} AS total_nrx,
       count(hcp_id) AS hcp_count
FROM {EXPORT_TIERS} GROUP BY ROLLUP (specialty, priority_tier)"""


def region_workload_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate TRx, visits, provider count and unrounded reps needed by region, with a grand total."""
    return dashboard.region_workload_pivot(_load_export_tiers(spark, data_dir))


REGION_WORKLOAD_PIVOT_SQL = f"""
SELECT CASE grouping(region) WHEN 0 THEN 'detail' ELSE 'total' END AS row_kind, region,
       {sum_or_zero("trx_count")} AS total_trx, {sum_or_zero("monthly_visit_target")} AS total_monthly_visits,
       count(hcp_id) AS hcp_count, {sum_or_zero("monthly_visit_target")} / 40 AS estimated_reps_needed
FROM {EXPORT_TIERS} GROUP BY ROLLUP (region)"""


def slice_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's specialty, region and KPI metrics for every combination of tiers."""
    return dashboard.all_tier_slices(_load_export_tiers(spark, data_dir))


SLICE_BY_TIER_SQL = f"""
SELECT tiers, CASE grouping(specialty, region) WHEN 1 THEN 'specialty' WHEN 2 THEN 'region' ELSE 'kpi' END AS panel,
       coalesce(specialty, region) AS group_label, count(hcp_id) AS hcp_count, {sum_or_zero("trx_count")} AS total_trx,
       {sum_or_zero("nrx_count")} AS total_nrx, {sum_or_zero("monthly_visit_target")} AS total_monthly_visits,
       sum(monthly_visit_target) / 40 AS estimated_reps_needed
FROM {EXPORT_TIERS}
JOIN unnest(['1', '2', '3', '1,2', '1,3', '2,3', '1,2,3']) AS chosen(tiers) ON contains(tiers, volume_tile::VARCHAR)
GROUP BY GROUPING SETS ((tiers, specialty), (tiers, region), (tiers))"""


def workload_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tier counts, volume and visits, cubed by region and specialty, as the `workload_cube` catalog table."""
    return dashboards.publish_workload_cube(
        read_table(spark, data_dir, "prescribers"), create_scratch_folder(spark, "cube")
    )


WORKLOAD_CUBE_SQL = f"""
SELECT ['market', 'region', 'specialty', 'total'][1 + grouping(region, specialty)] AS row_kind, region, specialty,
       count(*) FILTER (volume_tile = 1) AS tier1_count, count(*) FILTER (volume_tile = 2) AS tier2_count,
       count(*) FILTER (volume_tile = 3) AS tier3_count, {sum_or_zero("trx_count")} AS total_trx,
       {sum_or_zero("nrx_count")} AS total_nrx, {sum_or_zero("monthly_visit_target")} AS total_monthly_visits
FROM {WAREHOUSE_TIERS} GROUP BY CUBE (region, specialty)"""


def build_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the targets, publish the five dashboard tables from that export and return their control totals."""
    output_dir = create_scratch_folder(spark, "dashboard")
    export_targets(
        segment(read_table(spark, data_dir, "prescribers"), EXPORT_POLICY),
        f"{output_dir}/targets_csv",
    )
    return dashboards.compute_control_totals(
        dashboards.build_dashboard(spark, f"{output_dir}/targets_csv", output_dir)
    )


def _control_totals_sql(tiers_sql: str) -> str:
    totals_sql = f"count(hcp_id) AS hcp_count, {sum_or_zero('trx_count')} AS total_trx FROM targets"
    return f"""
WITH targets AS {tiers_sql}
SELECT 'hcp_targets' AS table_name, count(*) AS row_count, {totals_sql}
UNION ALL SELECT 'specialty_tier_pivot', count(DISTINCT [specialty, priority_tier]) + count(DISTINCT [specialty]) + 1,
                 {totals_sql}
UNION ALL SELECT 'region_workload_pivot', count(DISTINCT [region]) + 1, {totals_sql}
UNION ALL SELECT 'kpi_cards', 1, {totals_sql}
UNION ALL SELECT 'tier_call_list', count(*), {totals_sql} WHERE volume_tile = 1"""


BUILD_DASHBOARD_TABLES_SQL = _control_totals_sql(EXPORT_TIERS)


def refresh_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard from the latest snapshot and return the published targets."""
    snapshots = read_table(spark, data_dir, "prescriber_snapshots")
    published_tables = dashboards.refresh_dashboard(
        snapshots, create_scratch_folder(spark, "refresh")
    )
    return published_tables["hcp_targets"].frame.select(
        "row_no",
        "snapshot_year",
        "hcp_id",
        "region",
        "trx_count",
        "trx_rank",
        "volume_tile",
        "monthly_visit_target",
    )


REFRESH_LATEST_SNAPSHOT_SQL = f"""
SELECT row_no, snapshot_year, hcp_id, region, trx_count, {TRX_RANK}, volume_tile, monthly_visit_target
FROM {export_tiers_sql(LATEST_SNAPSHOT)}"""


def refresh_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the five dashboard tables from the latest snapshot and return their control totals."""
    snapshots = read_table(spark, data_dir, "prescriber_snapshots")
    return dashboards.compute_control_totals(
        dashboards.refresh_dashboard(snapshots, create_scratch_folder(spark, "refresh"))
    )


REFRESH_OUTPUTS_SQL = _control_totals_sql(export_tiers_sql(LATEST_SNAPSHOT))
