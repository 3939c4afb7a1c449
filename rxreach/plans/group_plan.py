"""End-to-end planning pipeline with tiers computed within groups, such as specialties."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from rxreach.config import EXPORT_POLICY, TierPolicy
from rxreach.operators.staffing import assign_providers
from rxreach.plans.dashboards import DASHBOARD_TABLES, publish_dashboard
from rxreach.plans.field_force import CALL_PLAN_OUTPUTS, CallPlan, store_call_plan
from rxreach.plans.targeting import (
    SEGMENT_OUTPUTS,
    SegmentationResult,
    segment_and_export,
)
from rxreach.scratch import scratch_scope
from rxreach.sources.sinks import StoredTable, require_no_path_overlap

GROUP_PLAN_OUTPUTS = [*SEGMENT_OUTPUTS, *DASHBOARD_TABLES, *CALL_PLAN_OUTPUTS]


@dataclass(frozen=True)
class GroupPlan:
    segmentation: SegmentationResult
    dashboard: dict[str, StoredTable]
    call_plan: CallPlan


def publish_group_plan(
    spark: SparkSession,
    source: DataFrame | str,
    reps: DataFrame,
    output: str,
    by: Sequence[str] = ("specialty",),
    policy: TierPolicy = EXPORT_POLICY,
) -> GroupPlan:
    """Write the export, report, dashboard and call plan from one set of per-group tiers.

    Tiering per group keeps a high-volume group from dominating the top tier. The call plan holds the published targets
    with their reps. As in every call plan, ties go to the earlier row, and a rep may cover any group.
    """
    require_no_path_overlap(spark, [source, reps], output, GROUP_PLAN_OUTPUTS)
    segmentation = segment_and_export(spark, source, output, policy, by)
    dashboard = publish_dashboard(segmentation.targets, output, policy)
    with scratch_scope():
        assignments = assign_providers(
            dashboard["hcp_targets"].frame, reps, replace(policy, method="ntile")
        )
        return GroupPlan(segmentation, dashboard, store_call_plan(assignments, output))
