"""Table maintenance jobs: merge corrections and backfill past years."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from rxreach.config import WAREHOUSE_POLICY, TierPolicy
from rxreach.filesystem import exists, touch
from rxreach.operators.changes import apply_corrections
from rxreach.operators.history import snapshot_years
from rxreach.operators.segmentation import project_targets, segment
from rxreach.schemas import INT, LONG, TABLE_SCHEMAS, TARGETS_SCHEMA
from rxreach.scratch import scratch_scope
from rxreach.session import run_concurrently
from rxreach.sources.change_store import ChangeStore
from rxreach.sources.sinks import (
    StoredTable,
    read_result_table,
    require_no_path_overlap,
    write_table,
)

MERGE_OUTPUTS = ["merged", "corrections", "changes_without_id"]
BACKFILL_OUTPUTS = ["yearly_targets"]

YEARLY_TARGETS = StructType(
    [StructField("row_no", LONG), *TARGETS_SCHEMA, StructField("snapshot_year", INT)]
)


@dataclass(frozen=True)
class MergeResult:
    merged: StoredTable
    changes_without_id: StoredTable


def _quarantine_changes(changes: DataFrame, path: str) -> StoredTable:
    """Append changes with a null ``hcp_id`` to ``path``, deduplicating repeated deliveries."""
    spark = changes.sparkSession
    schema = TABLE_SCHEMAS["prescriber_changes"]
    without_id = changes.where("hcp_id IS NULL").select(*schema.names).distinct()
    without_id.join(
        read_result_table(spark, path, schema), "change_id", "left_anti"
    ).write.mode("append").parquet(path)
    quarantined = read_result_table(spark, path, schema)
    return StoredTable(path, quarantined.count(), quarantined)


def merge_changes(
    prescribers: DataFrame, changes: DataFrame, output: str
) -> MergeResult:
    """Add ``changes`` to the corrections stored under ``output``, and write the corrected table to ``merged``.

    ``prescribers`` must always be the original, uncorrected table. Corrections persist across calls, including
    deletes, so the result is independent of batching, ordering and duplicate delivery. Changes with a null ``hcp_id``
    are quarantined in ``changes_without_id``.
    """
    spark = prescribers.sparkSession
    require_no_path_overlap(spark, [prescribers, changes], output, MERGE_OUTPUTS)

    def merge() -> StoredTable:
        store = ChangeStore(spark, f"{output}/corrections")
        store.add(changes)
        with scratch_scope():
            return write_table(
                apply_corrections(prescribers, store.latest()), f"{output}/merged"
            )

    return MergeResult(
        *run_concurrently(
            spark,
            [
                merge,
                partial(_quarantine_changes, changes, f"{output}/changes_without_id"),
            ],
        )
    )


def backfill_targets(
    snapshots: DataFrame,
    output: str,
    redo: Collection[int] = (),
    policy: TierPolicy = WAREHOUSE_POLICY,
) -> DataFrame:
    """Segment the years missing from ``yearly_targets``, plus those in ``redo``, and return all stored years.

    Pending years are segmented in a single job that overwrites only their partitions. A marker file in each
    partition records completion, so a rerun after a failure processes only the incomplete years.
    """
    spark = snapshots.sparkSession
    table_path = f"{output}/yearly_targets"
    require_no_path_overlap(spark, [snapshots], output, BACKFILL_OUTPUTS)
    markers = {
        year: f"{table_path}/snapshot_year={year}/_COMPLETE"
        for year in snapshot_years(snapshots)
    }
    if unknown_years := sorted(set(redo) - set(markers)):
        raise ValueError(f"there is no snapshot for {unknown_years}")
    pending_years = [
        year
        for year, marker in markers.items()
        if year in redo or not exists(spark, marker)
    ]
    if pending_years:
        with scratch_scope():
            targets = segment(
                snapshots.where(col("snapshot_year").isin(pending_years)),
                policy,
                by=["snapshot_year"],
            )
            writer = project_targets(
                targets, keep=["row_no", "snapshot_year"]
            ).write.partitionBy("snapshot_year")
            writer.option("partitionOverwriteMode", "dynamic").mode(
                "overwrite"
            ).parquet(table_path)
        for year in pending_years:
            touch(spark, markers[year])
    return read_result_table(spark, table_path, YEARLY_TARGETS)
