"""Field force planning queries: staffing, call plans and territories."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rxreach.functions.providers import is_mapped_state
from rxreach.operators import bases, staffing, territories
from rxreach.operators.cleaning import targeted_providers
from rxreach.operators.segmentation import with_tiers
from rxreach.operators.summaries import summarize_workload
from rxreach.plans import field_force, group_plan, upkeep
from rxreach.queries.sql_parts import (
    REP_CAPACITY_EXPR,
    CLEANED_EXTRACT,
    PRIORITY_ORDER,
    WAREHOUSE_TIERS,
    WORKLOAD_AGGREGATES,
    half_up,
    sum_or_zero,
    warehouse_tiers_sql,
)
from rxreach.scratch import create_scratch_folder
from rxreach.session import run_concurrently
from rxreach.sources.tables import read_cleaning_rules, read_table

_DEMAND_AND_SUPPLY = f"""(
    SELECT coalesce(demand.region, supply.region) AS region, coalesce(visits, 0)::BIGINT AS visits_required,
           coalesce(reps, 0) AS rep_count, coalesce(capacity, 0)::BIGINT AS visit_capacity
    FROM (SELECT region, sum(monthly_visit_target) AS visits FROM {WAREHOUSE_TIERS} GROUP BY region) AS demand
    FULL JOIN (SELECT region, count(*) AS reps, sum({REP_CAPACITY_EXPR}) AS capacity FROM field_reps GROUP BY region) AS supply
      ON demand.region IS NOT DISTINCT FROM supply.region)"""


def _load_tiers_and_reps(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return with_tiers(read_table(spark, data_dir, "prescribers")), read_table(
        spark, data_dir, "field_reps"
    )


def staffing_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's required visits with its current rep capacity."""
    return staffing.staffing_gap(*_load_tiers_and_reps(spark, data_dir))


STAFFING_GAP_SQL = f"""
SELECT *, visits_required - visit_capacity AS visit_gap, visit_gap / 40 AS rep_gap FROM {_DEMAND_AND_SUPPLY}"""


def reallocate_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate current headcount across regions in whole reps, in proportion to required visits."""
    return staffing.reallocate_headcount(*_load_tiers_and_reps(spark, data_dir))


REALLOCATE_HEADCOUNT_SQL = f"""
WITH claims AS (
    SELECT *, sum(rep_count) OVER () AS headcount, nullif(sum(claim) OVER (), 0) AS visits
    FROM (SELECT *, CASE WHEN region IS NOT NULL THEN visits_required END AS claim FROM {_DEMAND_AND_SUPPLY})),
shares AS (SELECT *, headcount * claim // visits AS whole, headcount * claim % visits AS remainder FROM claims),
allocated AS (
    SELECT *, row_number() OVER (ORDER BY remainder DESC NULLS LAST, region) <= headcount - sum(whole) OVER () AS gains
    FROM shares)
SELECT region, visits_required, rep_count AS current_reps, coalesce(whole + gains::INT, 0)::BIGINT AS allocated_reps,
       allocated_reps - rep_count AS rep_change
FROM allocated"""


def capacity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each region's priority list its current reps can cover."""
    return staffing.capacity_coverage(*_load_tiers_and_reps(spark, data_dir))


CAPACITY_COVERAGE_SQL = f"""
SELECT region, visit_capacity, count(*) FILTER (visits <= visit_capacity) AS covered_hcps,
       count(*) FILTER (visits > visit_capacity) AS uncovered_hcps,
       {sum_or_zero("trx_count", "visits <= visit_capacity")} AS covered_trx,
       {sum_or_zero("trx_count", "visits > visit_capacity")} AS uncovered_trx,
       min(trx_count) FILTER (visits <= visit_capacity) AS lowest_covered_trx
FROM (SELECT *, sum(monthly_visit_target) OVER (PARTITION BY region ORDER BY {PRIORITY_ORDER}) AS visits
      FROM {WAREHOUSE_TIERS})
JOIN {_DEMAND_AND_SUPPLY} USING (region)
GROUP BY region, visit_capacity"""


def assign_providers_to_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the call plan and return each provider's rep, including providers left unassigned for lack of capacity."""
    prescribers = read_table(spark, data_dir, "prescribers")
    reps = read_table(spark, data_dir, "field_reps")
    plan = field_force.write_call_plan(
        prescribers, reps, create_scratch_folder(spark, "call-plan")
    )
    return plan.everyone.select(
        "row_no", "volume_tile", "monthly_visit_target", "is_assigned", "rep_id"
    )


def publish_specialty_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full planning pipeline with per-specialty tiers and return the published targets with their reps."""
    prescribers = read_table(spark, data_dir, "prescribers")
    reps = read_table(spark, data_dir, "field_reps")
    plan = group_plan.publish_group_plan(
        spark,
        prescribers,
        reps,
        create_scratch_folder(spark, "group-plan"),
        ["specialty"],
    )
    tier_columns = [
        "trx_rank",
        "nrx_rank",
        "volume_tile",
        "priority_tier",
        "monthly_visit_target",
    ]
    return plan.call_plan.everyone.select(
        "row_no", "hcp_id", "region", "specialty", "trx_count", *tier_columns, "rep_id"
    )


def repair_call_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's rep before and after corrections, minimizing reassignments subject to priority."""
    prescribers = read_table(spark, data_dir, "prescribers")
    reps = read_table(spark, data_dir, "field_reps")
    changes = read_table(spark, data_dir, "prescriber_changes")
    output_dir = create_scratch_folder(spark, "repair")
    write_baseline = partial(
        field_force.write_call_plan, prescribers, reps, f"{output_dir}/before"
    )
    baseline, merge_result = run_concurrently(
        spark,
        [
            write_baseline,
            partial(upkeep.merge_changes, prescribers, changes, output_dir),
        ],
    )
    repaired = field_force.repair_call_plan(
        baseline.everyone, merge_result.merged.frame, reps, f"{output_dir}/after"
    )
    return repaired.everyone.select(
        "row_no",
        "change_id",
        "hcp_id",
        "region",
        "volume_tile",
        "monthly_visit_target",
        "old_rep_id",
        "rep_id",
    )


def rep_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rep's capacity utilization and covered prescription volume."""
    tiered, reps = _load_tiers_and_reps(spark, data_dir)
    return staffing.rep_workload(staffing.assign_providers(tiered, reps), reps)


def weekly_visit_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each visit in the call plan to a week of the month."""
    visits = staffing.build_weekly_schedule(
        staffing.assign_providers(*_load_tiers_and_reps(spark, data_dir))
    )
    return visits.select(
        "rep_id", "week", "row_no", "hcp_id", "volume_tile", "visit_no"
    )


def visit_plan_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the reps needed per region under each valid what-if visit plan."""
    prescribers = read_table(spark, data_dir, "prescribers")
    plans = read_table(spark, data_dir, "visit_plans")
    return field_force.write_scenarios(
        prescribers, plans, create_scratch_folder(spark, "scenarios")
    ).scenarios.frame


VISIT_PLAN_SCENARIOS_SQL = f"""
SELECT plan.plan_id, region, count(*) FILTER (quota > 0) AS visited_hcps, sum(quota)::BIGINT AS total_monthly_visits,
       {half_up("sum(quota)", "plan.rep_capacity", 2)} AS estimated_reps_needed
FROM (SELECT *, plan.visit_quotas[ntile(len(plan.visit_quotas)) OVER (PARTITION BY plan ORDER BY {PRIORITY_ORDER})] AS quota
      FROM (SELECT *, unnest((SELECT list(visit_plans) FROM visit_plans
                              WHERE rep_capacity > 0 AND list_min(visit_quotas) >= 0
                                AND list_count(visit_quotas) = len(visit_quotas))) AS plan
            FROM prescribers))
GROUP BY plan, region"""


def state_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the reps needed per state, showing how much unmapped states add to the default region's workload."""
    rules = read_cleaning_rules(spark, data_dir)
    state = col("prscrbr_state_abrvtn")
    providers = targeted_providers(
        read_table(spark, data_dir, "provider_extract"), rules
    ).withColumns(
        {"state_code": state, "is_default_region": ~is_mapped_state(state, rules)}
    )
    return summarize_workload(
        with_tiers(providers), ["state_code", "region", "is_default_region"]
    )


STATE_WORKLOAD_SQL = f"""
SELECT prscrbr_state_abrvtn AS state_code, region, is_default_region, {WORKLOAD_AGGREGATES}
FROM {warehouse_tiers_sql(CLEANED_EXTRACT)} GROUP BY ALL"""


def _load_tiers_and_centroids(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    extract = read_table(spark, data_dir, "provider_extract")
    rules = read_cleaning_rules(spark, data_dir)
    return with_tiers(targeted_providers(extract, rules)), read_table(
        spark, data_dir, "zip_centroids"
    )


def align_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each region's ZIP codes into compact territories of about one rep's capacity, splitting high-workload ZIPs."""
    return territories.align_territories(*_load_tiers_and_centroids(spark, data_dir))


def choose_rep_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 20 base locations per region, each covering the most additional monthly visits within 50 km."""
    return bases.choose_bases(*_load_tiers_and_centroids(spark, data_dir))
