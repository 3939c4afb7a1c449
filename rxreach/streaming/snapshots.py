"""Refresh the dashboard tables as rows for the latest snapshot arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rxreach.config import EXPORT_POLICY, TierPolicy
from rxreach.filesystem import list_matching_paths
from rxreach.plans.dashboards import publish_snapshot
from rxreach.sources.sinks import read_result_table, write_table
from rxreach.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    RunningStream,
    read_parquet_stream,
    start,
)

_REGION_PIVOT_SCHEMA = (
    "row_kind string, region string, hcp_count bigint, total_trx bigint, total_monthly_visits bigint, "
    "estimated_reps_needed double"
)


def _get_latest_archived_year(spark: SparkSession, archive_dir: str) -> int | None:
    return max(
        (
            int(path.rpartition("/year-")[2])
            for path in list_matching_paths(spark, f"{archive_dir}/year-*")
        ),
        default=None,
    )


def refresh_on_arrival(
    spark: SparkSession,
    source: str,
    output: str,
    policy: TierPolicy = EXPORT_POLICY,
    pace: Pace = AVAILABLE_NOW,
) -> RunningStream:
    """Keep the dashboard tables in sync with the latest snapshot; the stream's result is its regional workload.

    Tiers cannot be computed from a single micro-batch, so rows for the latest year are archived under ``arrived``
    and the full year is republished. Rows for earlier years are skipped.
    """
    archive_dir = f"{output}/arrived"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        year = batch_df.agg(F.max("snapshot_year")).first()[0]
        latest_archived_year = _get_latest_archived_year(spark, archive_dir)
        if year is None or (
            latest_archived_year is not None and year < latest_archived_year
        ):
            return
        write_table(
            batch_df.where(col("snapshot_year") == year),
            f"{archive_dir}/year-{year}/batch-{batch_id}",
        )
        snapshot_df = spark.read.schema(batch_df.schema).parquet(
            f"{archive_dir}/year-{year}", recursiveFileLookup=True
        )
        publish_snapshot(snapshot_df, output, policy)

    def read_region_workload() -> DataFrame:
        regions_df = read_result_table(
            spark, f"{output}/region_workload_pivot", _REGION_PIVOT_SCHEMA
        ).where("row_kind = 'detail'")
        year_col = (
            lit(_get_latest_archived_year(spark, archive_dir))
            .cast("int")
            .alias("snapshot_year")
        )
        return regions_df.select(
            "region", year_col, *regions_df.drop("row_kind", "region").columns
        )

    writer = read_parquet_stream(
        spark, source, "prescriber_snapshots", pace
    ).writeStream.foreachBatch(process_batch)
    return start(writer, output, pace, read_region_workload)
