"""What-if analysis for alternative tier counts, visit quotas and rep capacities."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, size

from rxreach.functions.arithmetic import round_quotient
from rxreach.operators.ordering import priority_order, row_key
from rxreach.operators.selection import select_keys, with_range_ids
from rxreach.operators.tiling import tile_at_position, tile_end_positions

_INVALID_REASON_SQL = """CASE WHEN coalesce(rep_capacity, 0) <= 0 THEN 'rep capacity is missing or not positive'
                 WHEN visit_quotas IS NULL OR size(visit_quotas) = 0 THEN 'there are no visit quotas'
                 WHEN exists(visit_quotas, quota -> quota IS NULL) THEN 'a visit quota is missing'
                 WHEN array_min(visit_quotas) < 0 THEN 'a visit quota is negative' END"""


def invalid_plans(plans: DataFrame) -> DataFrame:
    """Return the plans that fail validation, with a ``reason`` column."""
    return plans.withColumn("reason", expr(_INVALID_REASON_SQL)).where(
        "reason IS NOT NULL"
    )


def evaluate_scenarios(prescribers: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute visited providers, total visits and required reps for each valid plan and region.

    The priority list is split into ranges once, using the tier boundaries of all plans. Each range falls within a
    single tier of every plan, so providers are aggregated by range and region once, regardless of the plan count.
    """
    valid_plans = plans.where(f"{_INVALID_REASON_SQL} IS NULL").withColumn(
        "tiles", size("visit_quotas")
    )
    tile_counts = [
        row.tiles for row in valid_plans.select("tiles").distinct().collect()
    ]

    def get_boundary_positions(row_count: int) -> list[int]:
        return sorted(
            {
                end
                for tile_count in tile_counts
                for end in tile_end_positions(row_count, tile_count)
            }
        )

    order = priority_order(tie_break=row_key(prescribers))
    selection = select_keys(prescribers, order, get_boundary_positions)
    by_range = with_range_ids(prescribers, order, selection.boundaries, "run").groupBy(
        "region", "run"
    )
    range_counts = by_range.agg(expr("count(*) AS providers"))
    range_ends_sql = ", ".join(
        f"{end}L" for end in [*get_boundary_positions(selection.rows), selection.rows]
    )
    tiled_ranges = (
        range_counts.withColumn(
            "run_end", expr(f"element_at(array({range_ends_sql}), int(run))")
        )
        .withColumn("tiles", explode(lit(tile_counts).cast("array<int>")))
        .withColumn("tile", tile_at_position("run_end", f"{selection.rows}L", "tiles"))
    )
    planned = tiled_ranges.join(valid_plans, "tiles").withColumn(
        "quota", expr("element_at(visit_quotas, int(tile))")
    )
    region_totals = planned.groupBy("plan_id", "region", "rep_capacity").agg(
        expr("sum(if(quota > 0, providers, 0L)) AS visited_hcps"),
        expr("sum(quota * providers) AS total_monthly_visits"),
    )
    required_reps = round_quotient(
        col("total_monthly_visits"), col("rep_capacity"), 2, "half_up"
    )
    return region_totals.withColumn("estimated_reps_needed", required_reps).drop(
        "rep_capacity"
    )
