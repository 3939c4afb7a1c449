"""Jobs that publish tables for dashboards and BI tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rxreach.config import EXPORT_POLICY, WAREHOUSE_POLICY, TierPolicy
from rxreach.operators import dashboard
from rxreach.operators.history import latest_snapshot
from rxreach.operators.joins import union_tables
from rxreach.operators.segmentation import project_targets, segment, with_tiers
from rxreach.operators.summaries import preaggregate
from rxreach.scratch import scratch_scope, stage
from rxreach.sources.csv_tables import load_targets
from rxreach.sources.sinks import (
    StoredTable,
    publish,
    require_no_path_overlap,
    require_safe_to_overwrite,
    write_table,
)

_LISTED = ("count(hcp_id)", "sum(trx_count)")
_PIVOTED = (
    "sum(hcp_count) FILTER (WHERE row_kind = 'detail')",
    "sum(total_trx) FILTER (WHERE row_kind = 'detail')",
)

# Maps each published table to its control total expressions: (count of providers with an ID, total TRx).
DASHBOARD_TABLES = {
    "hcp_targets": _LISTED,
    "specialty_tier_pivot": _PIVOTED,
    "region_workload_pivot": _PIVOTED,
    "kpi_cards": ("sum(hcp_count)", "sum(total_trx)"),
    "tier_call_list": _LISTED,
}


def publish_dashboard(
    targets: DataFrame, output: str, policy: TierPolicy = EXPORT_POLICY
) -> dict[str, StoredTable]:
    """Write the targets, register them as the view ``hcp_targets``, and derive the other tables from that copy."""
    stored = write_table(targets, f"{output}/hcp_targets")
    stored.frame.createOrReplaceTempView("hcp_targets")
    with scratch_scope():
        totals = stage(preaggregate(stored.frame)).frame
        region_pivot = dashboard.region_workload_pivot(totals, policy)
        tables = {
            "specialty_tier_pivot": dashboard.specialty_tier_pivot(totals),
            "region_workload_pivot": region_pivot,
            "kpi_cards": dashboard.kpi_cards(region_pivot),
            "tier_call_list": dashboard.tier_call_list(stored.frame),
        }
        return {"hcp_targets": stored, **publish(output, tables)}


def build_dashboard(
    spark: SparkSession,
    targets_csv: str,
    output: str,
    policy: TierPolicy = EXPORT_POLICY,
) -> dict[str, StoredTable]:
    """Load an exported target list once and publish all dashboard tables from it."""
    require_no_path_overlap(spark, [targets_csv], output, DASHBOARD_TABLES)
    return publish_dashboard(load_targets(spark, targets_csv), output, policy)


def publish_snapshot(
    snapshot: DataFrame,
    output: str,
    policy: TierPolicy = EXPORT_POLICY,
    by: Sequence[str] = (),
) -> dict[str, StoredTable]:
    """Segment a full snapshot and overwrite all dashboard tables with the result.

    A single new provider can shift every rank and both tier boundaries, so a full refresh is required.
    """
    with scratch_scope():
        targets = project_targets(
            segment(snapshot, policy, by), keep=["row_no", "snapshot_year"]
        )
        return publish_dashboard(targets, output, policy)


def refresh_dashboard(
    snapshots: DataFrame,
    output: str,
    policy: TierPolicy = EXPORT_POLICY,
    by: Sequence[str] = (),
) -> dict[str, StoredTable]:
    """Rebuild all dashboard tables from the latest year's snapshot, tiered within each ``by`` group."""
    require_no_path_overlap(
        snapshots.sparkSession, [snapshots], output, DASHBOARD_TABLES
    )
    return publish_snapshot(latest_snapshot(snapshots), output, policy, by)


def compute_control_totals(published: dict[str, StoredTable]) -> DataFrame:
    """Return each table's row count and its provider and TRx totals, which must reconcile except for the call list."""
    return union_tables(
        published[name].frame.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"coalesce({hcp_count_sql}, 0) AS hcp_count",
            f"coalesce({total_trx_sql}, 0) AS total_trx",
        )
        for name, (hcp_count_sql, total_trx_sql) in DASHBOARD_TABLES.items()
    )


def publish_workload_cube(
    prescribers: DataFrame,
    output: str,
    table_name: str = "workload_cube",
    policy: TierPolicy = WAREHOUSE_POLICY,
) -> DataFrame:
    """Write the workload cube under ``output`` and register it in the catalog as ``table_name``."""
    spark = prescribers.sparkSession
    path = f"{output}/workload_cube"
    require_no_path_overlap(spark, [prescribers], output, ["workload_cube"])
    require_safe_to_overwrite(spark, path)
    cube = dashboard.workload_cube(with_tiers(prescribers, policy), policy)
    cube.write.saveAsTable(table_name, format="parquet", mode="overwrite", path=path)
    return spark.table(table_name)
