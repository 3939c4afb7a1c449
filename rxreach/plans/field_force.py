"""Jobs that build rep call plans and staffing scenarios."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rxreach.config import WAREHOUSE_POLICY, TierPolicy
from rxreach.operators.joins import join_null_safe
from rxreach.operators.ordering import row_key
from rxreach.operators.scenarios import invalid_plans, evaluate_scenarios
from rxreach.operators.segmentation import with_tiers
from rxreach.operators.staffing import assign_providers, reassign_providers
from rxreach.operators.summaries import CALL_LIST_COLUMNS
from rxreach.schemas import require_columns
from rxreach.scratch import scratch_scope
from rxreach.sources.sinks import (
    StoredTable,
    publish,
    require_no_path_overlap,
    write_by_status,
)

log = logging.getLogger(__name__)

CALL_PLAN_OUTPUTS = ["call_plan"]
SCENARIO_OUTPUTS = ["scenarios", "invalid_plans"]


@dataclass(frozen=True)
class CallPlan:
    assigned: StoredTable
    unassigned: StoredTable

    @property
    def everyone(self) -> DataFrame:
        return self.assigned.frame.union(self.unassigned.frame)


@dataclass(frozen=True)
class ScenarioResult:
    scenarios: StoredTable
    invalid_plans: StoredTable


def store_call_plan(plan: DataFrame, output: str) -> CallPlan:
    """Write ``call_plan``, split into assigned providers with their reps and providers that no rep has capacity for."""
    status = expr("if(is_assigned, 'assigned', 'unassigned')")
    columns_by_status = dict.fromkeys(["assigned", "unassigned"], plan.columns)
    return CallPlan(
        **write_by_status(plan, f"{output}/call_plan", status, columns_by_status)
    )


def _build_call_list(
    prescribers: DataFrame, policy: TierPolicy, by: Sequence[str]
) -> DataFrame:
    return with_tiers(prescribers, policy, by).select(
        *row_key(prescribers), "volume_tile", *CALL_LIST_COLUMNS
    )


def write_call_plan(
    prescribers: DataFrame,
    reps: DataFrame,
    output: str,
    policy: TierPolicy = WAREHOUSE_POLICY,
    by: Sequence[str] = (),
) -> CallPlan:
    """Tier the providers, within each ``by`` group if given, assign them to reps, and write ``call_plan``."""
    require_no_path_overlap(
        prescribers.sparkSession, [prescribers, reps], output, CALL_PLAN_OUTPUTS
    )
    with scratch_scope():
        return store_call_plan(
            assign_providers(_build_call_list(prescribers, policy, by), reps, policy),
            output,
        )


def repair_call_plan(
    stored_plan: DataFrame,
    merged: DataFrame,
    reps: DataFrame,
    output: str,
    policy: TierPolicy = WAREHOUSE_POLICY,
    by: Sequence[str] = (),
) -> CallPlan:
    """Write ``call_plan`` for a corrected table, preserving the rep assignments in ``stored_plan`` where possible.

    Rows are joined on ``row_no``. Providers inserted by a correction have no ``row_no`` and are joined on ``hcp_id``.
    """
    require_no_path_overlap(
        merged.sparkSession, [stored_plan, merged, reps], output, CALL_PLAN_OUTPUTS
    )
    require_columns(stored_plan, ["row_no", "hcp_id", "rep_id"], "the stored call plan")
    fallback_key = expr("if(row_no IS NULL, hcp_id, NULL) AS _inserted")
    old_assignments = stored_plan.where("rep_id IS NOT NULL").select(
        "row_no", fallback_key, col("rep_id").alias("old_rep_id")
    )
    with scratch_scope():
        tiered = join_null_safe(
            _build_call_list(merged, policy, by).select("*", fallback_key),
            old_assignments,
            ["row_no", "_inserted"],
        )
        return store_call_plan(
            reassign_providers(tiered.drop("_inserted"), reps, policy), output
        )


def write_scenarios(
    prescribers: DataFrame, plans: DataFrame, output: str
) -> ScenarioResult:
    """Write the reps required by each valid visit plan to ``scenarios``, and the other plans to ``invalid_plans``."""
    require_no_path_overlap(
        prescribers.sparkSession, [prescribers, plans], output, SCENARIO_OUTPUTS
    )
    tables = {
        "scenarios": evaluate_scenarios(prescribers, plans),
        "invalid_plans": invalid_plans(plans),
    }
    result = ScenarioResult(**publish(output, tables))
    if result.invalid_plans.rows:
        log.warning(
            "skipped %d invalid plans; see %s",
            result.invalid_plans.rows,
            result.invalid_plans.path,
        )
    return result
