"""Jobs that produce the target list: segmentation, SQL views, and the end-to-end pipeline from raw files."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from rxreach.config import (
    EXPORT_POLICY,
    STANDARD_RULES,
    WAREHOUSE_POLICY,
    CleaningRules,
    TierPolicy,
)
from rxreach.functions.sql_text import quoted
from rxreach.operators import summaries
from rxreach.operators.cleaning import clean_prescribers
from rxreach.operators.ordering import row_key
from rxreach.operators.segmentation import (
    DERIVED_COLUMNS,
    WAREHOUSE_COLUMNS,
    project_targets,
    segment,
    sort_by_rank,
)
from rxreach.plans.intake import LOAD_OUTPUTS, LoadedExtract, load_extract
from rxreach.scratch import scratch_scope, stage
from rxreach.session import run_concurrently
from rxreach.sources.csv_tables import write_csv, write_targets
from rxreach.sources.sinks import (
    StoredTable,
    publish,
    require_no_path_overlap,
    write_table,
)
from rxreach.sources.tables import load_prescribers

SEGMENT_OUTPUTS = ["targets_csv", "report"]
FIELD_PLAN_OUTPUTS = [*LOAD_OUTPUTS, "prescribers", *SEGMENT_OUTPUTS]

TOP_PROVIDERS = 5


@dataclass(frozen=True)
class SegmentationResult:
    """The targets with their ``row_no``, the export path and row count, and the report tables keyed by name."""

    targets: DataFrame
    export_path: str
    exported_rows: int
    report: dict[str, StoredTable]

    def sorted_report(self) -> dict[str, DataFrame]:
        """Return the report tables sorted for display, since stored tables do not preserve row order."""
        tables = {name: stored.frame for name, stored in self.report.items()}
        return tables | {
            "tier_distribution": tables["tier_distribution"].orderBy("volume_tile"),
            "top_priority": tables["top_priority"].orderBy("list_position"),
            "regional_summary": summaries.sort_by_volume(
                tables["regional_summary"], "total_trx_volume", "region"
            ),
            "specialty_summary": summaries.sort_by_volume(
                tables["specialty_summary"], "total_trx", "specialty"
            ),
        }


@dataclass(frozen=True)
class FieldPlan:
    loaded: LoadedExtract
    prescribers: StoredTable
    segmentation: SegmentationResult


def _publish_report(
    targets: DataFrame, folder: str, policy: TierPolicy
) -> dict[str, StoredTable]:
    """Publish all five report tables from one pre-aggregation pass that keeps top-ranked providers as separate rows."""
    provider_struct = struct(
        *row_key(targets), "volume_tile", *summaries.CALL_LIST_COLUMNS
    )
    tagged = targets.withColumn(
        "leader", when(col("trx_rank") <= TOP_PROVIDERS, provider_struct)
    )
    with scratch_scope():
        totals = stage(
            summaries.preaggregate(tagged, ["region", "specialty", "leader"])
        ).frame
        tables = {
            "kpis": summaries.executive_kpis(totals, policy),
            "tier_distribution": summaries.tier_distribution(totals, policy),
            "top_priority": summaries.top_priority(
                totals.select("leader.*"), TOP_PROVIDERS, policy
            ),
            "regional_summary": summaries.regional_summary(totals, policy),
            "specialty_summary": summaries.specialty_report(totals, policy),
        }
        return publish(folder, tables)


def export_targets(
    targets: DataFrame,
    path: str,
    policy: TierPolicy = EXPORT_POLICY,
    by: Sequence[str] = (),
    keep_extras: bool = False,
) -> int:
    """Overwrite ``path`` with the targets as CSV in rank order and return the row count.

    Writes the twelve target columns, or all columns with ``keep_extras``.
    """
    return (write_csv if keep_extras else write_targets)(
        sort_by_rank(targets, policy, by), path
    )


def segment_and_export(
    spark: SparkSession,
    source: DataFrame | str,
    output: str,
    policy: TierPolicy = EXPORT_POLICY,
    by: Sequence[str] = (),
    keep_extras: bool = False,
    multiline: bool = True,
) -> SegmentationResult:
    """Rank and tier a working table (a DataFrame, or a CSV or Parquet path), then write its report and export.

    Tiers are computed once, within each ``by`` group if given, and used for both ``targets_csv`` and the five tables
    under ``report``. With ``keep_extras``, the export has every input column followed by the six derived columns.
    """
    require_no_path_overlap(spark, [source], output, SEGMENT_OUTPUTS)
    prescribers = load_prescribers(spark, source, multiline)
    segmented = segment(prescribers, policy, by)
    projected = project_targets(segmented)
    input_columns = map(quoted, prescribers.drop(*DERIVED_COLUMNS).columns)
    targets = (
        segmented.select(*input_columns, *DERIVED_COLUMNS) if keep_extras else projected
    )
    path = f"{output}/targets_csv"
    export_task = partial(
        export_targets,
        targets if keep_extras else segmented,
        path,
        policy,
        by,
        keep_extras,
    )
    report_task = partial(_publish_report, projected, f"{output}/report", policy)
    return SegmentationResult(
        targets, path, *run_concurrently(spark, [export_task, report_task])
    )


def plan_from_files(
    spark: SparkSession,
    source: DataFrame | str,
    output: str,
    rules: CleaningRules = STANDARD_RULES,
    policy: TierPolicy = EXPORT_POLICY,
    by: Sequence[str] = (),
    multiline: bool = False,
) -> FieldPlan:
    """Run the full pipeline: load raw files, write all cleaned rows to ``prescribers``, then segment that table."""
    require_no_path_overlap(spark, [source], output, FIELD_PLAN_OUTPUTS)
    loaded = load_extract(spark, source, output, multiline)
    cleaned = clean_prescribers(
        loaded.extract.frame.withColumnRenamed("line_id", "row_no"), rules
    )
    prescribers = write_table(cleaned, f"{output}/prescribers")
    return FieldPlan(
        loaded,
        prescribers,
        segment_and_export(spark, prescribers.frame, output, policy, by),
    )


def register_view(frame: DataFrame, name: str) -> DataFrame:
    frame.createOrReplaceTempView(name)
    return frame


def register_tier_list(
    prescribers: DataFrame,
    policy: TierPolicy = WAREHOUSE_POLICY,
    input_view: str = "prescribers",
) -> DataFrame:
    """Register the input as the view ``input_view`` and its unsorted warehouse tier list as ``tier_segmentation``."""
    targets = segment(register_view(prescribers, input_view), policy)
    return register_view(
        project_targets(targets, WAREHOUSE_COLUMNS), "tier_segmentation"
    )


def register_views(
    spark: SparkSession,
    source: DataFrame | str,
    policy: TierPolicy = WAREHOUSE_POLICY,
    input_view: str = "prescribers",
) -> None:
    """Register temp views for a working table, its tier list, ``regional_workload`` and ``specialty_summary``.

    All views share one set of tier boundaries, so tied providers are tiered consistently. The boundaries are
    computed at registration time: register the views again after the data changes.
    """
    tiered = register_tier_list(load_prescribers(spark, source), policy, input_view)
    register_view(summaries.regional_workload(tiered, policy), "regional_workload")
    register_view(summaries.specialty_summary(tiered, policy), "specialty_summary")
