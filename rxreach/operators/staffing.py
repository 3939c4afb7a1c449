"""Capacity planning and rep assignment: match the tiers' visit demand to the current sales force."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit

from rxreach.config import WAREHOUSE_POLICY, TierPolicy
from rxreach.functions.arithmetic import share, total
from rxreach.functions.tiers import rep_capacity
from rxreach.operators.joins import join_lookup, join_by_size, union_tables
from rxreach.operators.ordering import lowest_first, row_key
from rxreach.operators.ranking import with_top_n_flag
from rxreach.operators.running import with_summary_running_sums, with_row_numbers
from rxreach.operators.summaries import summarize_workload
from rxreach.operators.tiling import tile_order
from rxreach.scratch import Staged, stage

# Bin size, in list positions, for the range join between providers and reps. Bounds the work per join key.
SLOTS_PER_BLOCK = 32

# Providers with the same values in these columns compete for the same slots with their previous rep.
_QUEUE_KEY_COLUMNS = ["old_rep_id", "region", "volume_tile"]


def _aggregate_demand_and_supply(
    tiered: DataFrame,
    reps: DataFrame,
    policy: TierPolicy,
    per_tier: bool = False,
    providers: str = "1",
) -> DataFrame:
    """Aggregate visit demand and rep capacity for every region in either table.

    A union avoids an outer join and groups null regions together. ``providers`` is a SQL expression for the
    number of providers that a row of ``tiered`` represents.
    """
    demand = tiered.selectExpr(
        "region", "volume_tile", "monthly_visit_target", f"{providers} AS hcps"
    )
    supply = reps.select(
        "region", rep_capacity(col("monthly_capacity"), policy).alias("capacity")
    )
    by_region = union_tables([demand, supply]).groupBy("region")
    return by_region.agg(
        total("monthly_visit_target").alias("visits_required"),
        count("capacity").alias("rep_count"),
        total("capacity").alias("visit_capacity"),
        *[
            expr(f"sum(if(volume_tile = {tile}, hcps, 0)) AS tier{tile}_count")
            for tile in policy.tiles
            if per_tier
        ],
    )


def staffing_gap(
    tiered: DataFrame, reps: DataFrame, policy: TierPolicy = WAREHOUSE_POLICY
) -> DataFrame:
    """Compute demand minus capacity per region, in visits and in standard reps. Positive means understaffed."""
    gap = expr("visits_required - visit_capacity")
    regions = _aggregate_demand_and_supply(tiered, reps, policy)
    return regions.withColumns({"visit_gap": gap, "rep_gap": gap / policy.rep_capacity})


def reallocate_headcount(
    tiered: DataFrame, reps: DataFrame, policy: TierPolicy = WAREHOUSE_POLICY
) -> DataFrame:
    """Allocate the current headcount across non-null regions in proportion to required visits, in whole reps.

    Uses the largest-remainder method with exact arithmetic. Ties are broken by region name.
    """
    weight = "if(region IS NULL, 0L, visits_required)"
    regions = stage(
        _aggregate_demand_and_supply(tiered, reps, policy),
        headcount=F.sum("rep_count"),
        visits=expr(f"sum({weight})"),
    )
    total_visits = max(regions.totals["visits"], 1)
    numerator = f"({regions.totals['headcount']}BD * {weight})"
    remainder = f"bigint({numerator} % {total_visits})"
    ranked = with_summary_running_sums(
        regions,
        [f"-{remainder}", "coalesce(region, '')"],
        {"turn": lit(1), "remainders": expr(remainder)},
    )
    # The remainders sum to exactly the number of unallocated reps multiplied by total_visits.
    allocated = f"{numerator} div {total_visits} + if(turn <= remainders_total div {total_visits}, 1, 0)"
    return ranked.selectExpr(
        "region",
        "visits_required",
        "rep_count AS current_reps",
        f"{allocated} AS allocated_reps",
        f"{allocated} - rep_count AS rep_change",
    )


def _providers_within_capacity_sql(policy: TierPolicy) -> str:
    """Build SQL for the number of providers a region can cover when capacity is allocated from the top tier down."""
    remaining, covered_terms = "visit_capacity", []
    for tile, quota in zip(policy.tiles, policy.visit_quotas, strict=True):
        covered_count = (
            f"least(tier{tile}_count, ({remaining}) div {quota})"
            if quota
            else f"tier{tile}_count"
        )
        covered_terms.append(f"if({remaining} < 0, 0, {covered_count})")
        remaining += f" - {quota} * tier{tile}_count"
    return " + ".join(covered_terms)


def capacity_coverage(
    tiered: DataFrame, reps: DataFrame, policy: TierPolicy = WAREHOUSE_POLICY
) -> DataFrame:
    """Summarize covered and uncovered providers and TRx per region, allocating pooled capacity in priority order.

    All providers in a tier have the same visit quota, so the covered count can be derived from tier counts alone.
    """
    regions = _aggregate_demand_and_supply(tiered, reps, policy, per_tier=True)
    quotas = stage(
        regions.selectExpr(
            "region",
            "visit_capacity",
            f"{_providers_within_capacity_sql(policy)} AS quota",
        )
    )
    providers = tiered.where("region IS NOT NULL").select(
        "region", "row_no", "trx_count"
    )
    flagged = with_top_n_flag(
        providers, tile_order(policy.method), ["region"], quotas, "covered"
    )
    coverage = flagged.groupBy("region").agg(
        expr("count_if(covered) AS covered_hcps"),
        expr("count_if(NOT covered) AS uncovered_hcps"),
        expr("coalesce(sum(trx_count) FILTER (WHERE covered), 0) AS covered_trx"),
        expr("coalesce(sum(trx_count) FILTER (WHERE NOT covered), 0) AS uncovered_trx"),
        expr("min(trx_count) FILTER (WHERE covered) AS lowest_covered_trx"),
    )
    return quotas.frame.drop("quota").join(coverage, "region")


def _allocate_rep_slots(
    regions: DataFrame,
    reps: DataFrame,
    policy: TierPolicy,
    prior_counts: DataFrame | None = None,
) -> DataFrame:
    """Allocate each rep a slot range, ``first`` to ``last``, in its region's provider list for each tier.

    For each tier in order, a rep has as many slots as its remaining capacity allows. A running sum over the region's
    reps turns these counts into consecutive ranges, and unused capacity carries over to the next tier.
    A tier with a zero visit quota is distributed evenly.

    ``regions`` is the per-tier output of ``_aggregate_demand_and_supply``. ``prior_counts`` holds the number of
    providers previously assigned to each rep, by region and tier. A rep first retains as many from its own region
    as capacity allows. These are counted in ``kept`` and excluded from the list.
    """
    roster = reps.where("region IS NOT NULL").select(
        "rep_id", "region", rep_capacity(col("monthly_capacity"), policy).alias("room")
    )
    roster = join_lookup(
        roster, regions.drop("visits_required", "visit_capacity"), ["region"]
    )
    if prior_counts is not None:
        roster = roster.join(prior_counts, ["rep_id", "region"], "left")
    for tile, quota in zip(policy.tiles, policy.visit_quotas, strict=True):
        prior_count = (
            "0L" if prior_counts is None else f"coalesce(tier{tile}_claims, 0L)"
        )
        retained = f"least({prior_count}, room div {quota})" if quota else prior_count
        free_slots = (
            f"(room div {quota} - {retained})"
            if quota
            else f"(tier{tile}_count div rep_count + 1)"
        )
        sums = {"offered": expr(free_slots), "stayed": expr(retained)}
        cumulative = with_summary_running_sums(
            stage(roster), [lowest_first("rep_id")], sums, ["region"]
        )
        unassigned = f"tier{tile}_count - stayed_total"
        offset = f"least(offered - {free_slots}, {unassigned})"
        last = f"least(offered, {unassigned})"
        slot_range = f"struct({tile}L AS volume_tile, {retained} AS kept, {offset} + 1 AS first, {last} AS last)"
        roster = cumulative.withColumns(
            {
                f"run{tile}": expr(slot_range),
                "room": expr(f"room - {quota} * ({retained} + {last} - {offset})"),
            }
        ).drop("offered", "offered_total", "stayed", "stayed_total")
    return roster.select(
        "rep_id", "region", inline(array(*[f"run{tile}" for tile in policy.tiles]))
    )


def _assign_rep_slots(
    providers: DataFrame, row_count: int, slots: DataFrame, policy: TierPolicy
) -> DataFrame:
    """Add each provider's ``list_position`` within its region and tier, and the rep whose slot range contains it."""
    order = tile_order(policy.method, tie_break=row_key(providers))
    numbered = with_row_numbers(
        providers, order, "_place", ["region", "volume_tile"], row_count
    )
    slot_ranges = slots.where("first <= last").selectExpr(
        "rep_id",
        "region AS _region",
        "volume_tile AS _tile",
        "first AS _first",
        "last AS _last",
        f"explode(sequence(first div {SLOTS_PER_BLOCK}, last div {SLOTS_PER_BLOCK})) AS _block",
    )
    join_condition = expr(
        f"region = _region AND volume_tile = _tile AND _place div {SLOTS_PER_BLOCK} = _block"
        " AND _place BETWEEN _first AND _last"
    )
    assigned = numbered.join(slot_ranges, join_condition, "left")
    assignment_columns = [
        expr("_place AS list_position"),
        expr("rep_id IS NOT NULL AS is_assigned"),
        "rep_id",
    ]
    return assigned.select(*providers.columns, *assignment_columns)


def assign_providers(
    tiered: DataFrame, reps: DataFrame, policy: TierPolicy = WAREHOUSE_POLICY
) -> DataFrame:
    """Assign each provider to a rep in the same region with capacity for all its visits.

    Adds ``rep_id``, ``is_assigned`` and ``list_position``. Higher-priority tiers are assigned first, in
    ``list_position`` order within each region and tier. A provider is left unassigned only if no rep in its region
    has enough capacity after assignments in the same and higher-priority tiers.
    """
    providers = " + ".join(f"tier{tile}_count" for tile in policy.tiles)
    regions = stage(
        _aggregate_demand_and_supply(tiered, reps, policy, per_tier=True),
        providers=expr(f"sum({providers})"),
    )
    return _assign_rep_slots(
        tiered,
        regions.totals["providers"],
        _allocate_rep_slots(regions.frame, reps, policy),
        policy,
    )


def _count_queues(providers: DataFrame) -> Staged:
    """Stage each queue's ``length`` and total visits.

    The ``waiting`` and ``longest`` totals exclude providers with no previous rep.
    """
    visits = total("monthly_visit_target").alias("monthly_visit_target")
    queues = providers.groupBy(*_QUEUE_KEY_COLUMNS).agg(
        expr("count(*) AS length"), visits
    )
    queue_length = expr("if(old_rep_id IS NULL, 0, length)")
    return stage(queues, waiting=F.sum(queue_length), longest=F.max(queue_length))


def _with_queue_positions(
    providers: DataFrame, queues: Staged, slots: Staged, policy: TierPolicy
) -> DataFrame:
    """Add each provider's position in its previous rep's queue (``_place``) and whether it is retained (``_stays``).

    The lookup contains only over-capacity queues. A rep who has left or is in another region retains no providers.
    """
    limits = slots.frame.where("kept > 0").selectExpr(
        "rep_id AS old_rep_id", "region", "volume_tile", "kept"
    )
    queue_limits = join_by_size(
        queues.frame, limits, _QUEUE_KEY_COLUMNS, slots.size_in_bytes
    ).fillna(0, "kept")
    over_capacity = queue_limits.where("length > kept").selectExpr(
        *_QUEUE_KEY_COLUMNS, "kept AS _kept"
    )
    order = tile_order(policy.method, tie_break=row_key(providers))
    numbered = with_row_numbers(
        providers,
        order,
        "_place",
        _QUEUE_KEY_COLUMNS,
        queues.totals["waiting"],
        queues.totals["longest"],
    )
    is_retained = expr("_kept IS NULL OR _place <= _kept AS _stays")
    return join_lookup(numbered, over_capacity, _QUEUE_KEY_COLUMNS).select(
        *providers.columns, "_place", is_retained
    )


def reassign_providers(
    tiered: DataFrame, reps: DataFrame, policy: TierPolicy = WAREHOUSE_POLICY
) -> DataFrame:
    """Assign reps as in ``assign_providers``, keeping each row's ``old_rep_id`` where priority and capacity allow.

    A provider loses a rep in its region only if that rep's capacity is used up by higher-priority tiers and retained
    providers of the same tier. A retained provider's ``list_position`` is its position among those retained.
    """
    providers = stage(tiered).frame
    queues = _count_queues(providers)
    tier_exprs = [
        expr(f"sum(if(volume_tile = {tile}, length, 0)) AS tier{tile}_claims")
        for tile in policy.tiles
    ]
    prior_counts = queues.frame.groupBy(
        col("old_rep_id").alias("rep_id"), "region"
    ).agg(*tier_exprs)
    regions = _aggregate_demand_and_supply(
        queues.frame, reps, policy, per_tier=True, providers="length"
    )
    slots = stage(_allocate_rep_slots(regions, reps, policy, prior_counts))
    queued = stage(
        _with_queue_positions(
            providers.where("old_rep_id IS NOT NULL"), queues, slots, policy
        )
    ).frame

    assignment_columns = [
        "_place AS list_position",
        "true AS is_assigned",
        "old_rep_id AS rep_id",
    ]
    retained = queued.where("_stays").select(
        *tiered.columns, *map(expr, assignment_columns)
    )
    # Row numbering takes several passes, so stage the providers that need a rep separately from the retained majority.
    unassigned = stage(
        providers.where("old_rep_id IS NULL").union(
            queued.where("NOT _stays").select(*tiered.columns)
        )
    )
    return retained.union(
        _assign_rep_slots(unassigned.frame, unassigned.rows, slots.frame, policy)
    )


def rep_workload(
    assigned: DataFrame, reps: DataFrame, policy: TierPolicy = WAREHOUSE_POLICY
) -> DataFrame:
    """Summarize each rep's assigned providers, TRx, visits and capacity utilization."""
    workloads = summarize_workload(
        assigned.where("is_assigned"), ["rep_id"], policy
    ).drop("estimated_reps_needed")
    roster = reps.select(
        "rep_id",
        "region",
        rep_capacity(col("monthly_capacity"), policy).alias("visit_capacity"),
    )
    all_reps = roster.join(workloads, "rep_id", "left").fillna(0, workloads.columns)
    return all_reps.withColumn(
        "utilization", share("total_monthly_visits", col("visit_capacity"))
    )


def build_weekly_schedule(assigned: DataFrame, weeks: int = 4) -> DataFrame:
    """Explode assignments into one row per planned visit, with its ``visit_no`` and ``week`` of the month.

    Each provider's visits are evenly spaced. A rep's providers have consecutive list positions within a tier, so
    staggering their start weeks balances the rep's weekly load to within one visit per tier, without a shuffle.
    """
    visits = assigned.where("is_assigned AND monthly_visit_target > 0").withColumn(
        "visit_no", expr("explode(sequence(1L, monthly_visit_target))")
    )
    week_sql = f"1 + (list_position + (visit_no - 1) * {weeks} div monthly_visit_target) % {weeks}"
    return visits.withColumn("week", expr(week_sql))
