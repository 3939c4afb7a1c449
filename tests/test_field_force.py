"""Call plans and territories have many valid solutions, so these tests check their invariants."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr, isnotnull

from rxreach import WAREHOUSE_POLICY, TierPolicy
from rxreach.operators.bases import choose_bases
from rxreach.operators.joins import create_local_table
from rxreach.operators.segmentation import with_tiers
from rxreach.operators.staffing import assign_providers, reassign_providers
from rxreach.operators.territories import align_territories
from rxreach.queries import field_force, sql_parts
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    run_sql,
    create_table_df,
)


def get_rep_capacity(rep):
    return 40 if rep["monthly_capacity"] is None else max(rep["monthly_capacity"], 0)


def assert_valid_plan(plan, prescribers, reps):
    plan_by_row_no = {row.row_no: row for row in plan}
    assert len(plan) == len(plan_by_row_no) == len(prescribers)
    capacity = {rep["rep_id"]: get_rep_capacity(rep) for rep in reps}
    reps_by_region = defaultdict(list)
    for rep in reps:
        if rep["region"] is not None:
            reps_by_region[rep["region"]].append(rep["rep_id"])

    visits, full_queues = defaultdict(Counter), set()
    for provider in sorted(
        prescribers,
        key=lambda p: (p["trx_count"] is None, -(p["trx_count"] or 0), p["row_no"]),
    ):
        row = plan_by_row_no[provider["row_no"]]
        queue_key = (provider["region"], row.volume_tile, row.monthly_visit_target)
        assert row.is_assigned == (row.rep_id is not None)
        if row.is_assigned:
            assert (
                row.rep_id in reps_by_region[provider["region"]]
                and queue_key not in full_queues
            )
            visits[row.rep_id][row.volume_tile] += row.monthly_visit_target
        else:
            full_queues.add(queue_key)
    assert all(visits[rep].total() <= capacity[rep] for rep in capacity)
    for region, tile, quota in full_queues:
        for rep in reps_by_region[region]:
            assert (
                capacity[rep] - sum(visits[rep][t] for t in range(1, tile + 1)) < quota
            )


@pytest.mark.parametrize("dataset", ["delivered", "awkward", "empty"])
def test_call_plan_is_valid(spark, datasets, dataset):
    data_dir = datasets[dataset]
    plan = field_force.assign_providers_to_reps(spark, data_dir).collect()
    _, tiers = run_sql(
        f"SELECT row_no, volume_tile, monthly_visit_target FROM {sql_parts.WAREHOUSE_TIERS}",
        data_dir,
    )
    assert sorted(row[:3] for row in plan) == sorted(tiers)
    assert_valid_plan(
        plan, read_rows(data_dir, "prescribers"), read_rows(data_dir, "field_reps")
    )


@pytest.mark.parametrize(
    "policy",
    [WAREHOUSE_POLICY, TierPolicy("ABCD", [3, 5, 0, 2])],
    ids=["standard", "odd quotas"],
)
def test_call_plan_is_valid_with_many_reps_and_max_int_capacity(
    spark, lookup_size, policy
):
    rng = random.Random(8)
    prescribers = [
        {"row_no": n, "region": rng.choice("AAABC"), "trx_count": rng.randrange(9)}
        for n in range(1500)
    ]
    reps = [
        {"rep_id": n, "region": rng.choice("AB"), "monthly_capacity": rng.randrange(9)}
        for n in range(600)
    ]
    reps.append({"rep_id": -1, "region": "C", "monthly_capacity": 2**31 - 1})
    tiered = with_tiers(create_table_df(spark, "prescribers", prescribers), policy)
    assert_valid_plan(
        assign_providers(
            tiered, create_table_df(spark, "field_reps", reps), policy
        ).collect(),
        prescribers,
        reps,
    )


@pytest.mark.parametrize("dataset", ["delivered", "awkward"])
def test_rep_workloads_and_weekly_schedules_match_call_plan(spark, datasets, dataset):
    data_dir = datasets[dataset]
    plans_by_rep = defaultdict(list)
    weeks = defaultdict(list)
    for row in (
        field_force.assign_providers_to_reps(spark, data_dir)
        .where("is_assigned")
        .collect()
    ):
        plans_by_rep[row.rep_id].append(row)
    for visit in field_force.weekly_visit_schedule(spark, data_dir).collect():
        weeks[visit.rep_id, visit.row_no].append(visit.week)
    assert len(weeks) == sum(map(len, plans_by_rep.values()))

    trx = {
        row["row_no"]: row["trx_count"] or 0
        for row in read_rows(data_dir, "prescribers")
    }
    valid_schedules = {4: [[1, 2, 3, 4]], 2: [[1, 3], [2, 4]], 1: [[1], [2], [3], [4]]}
    expected = []
    for rep in read_rows(data_dir, "field_reps"):
        rep_id, capacity, plan = (
            rep["rep_id"],
            get_rep_capacity(rep),
            plans_by_rep[rep["rep_id"]],
        )
        assert all(
            sorted(weeks[rep_id, row.row_no])
            in valid_schedules[row.monthly_visit_target]
            for row in plan
        )
        loads = [
            sum(week in weeks[rep_id, row.row_no] for row in plan)
            for week in (1, 2, 3, 4)
        ]
        assert max(loads) - min(loads) <= 2
        metrics = (
            len(plan),
            sum(row.volume_tile == 1 for row in plan),
            sum(trx[row.row_no] for row in plan),
            sum(loads),
        )
        expected.append(
            (
                rep_id,
                rep["region"],
                capacity,
                *metrics,
                sum(loads) / capacity if capacity else None,
            )
        )
    assert_same_rows(field_force.rep_workload(spark, data_dir), expected)


@pytest.mark.parametrize("dataset", ["awkward", "empty"])
def test_specialty_plan_is_valid_with_per_specialty_tiers(spark, datasets, dataset):
    data_dir = datasets[dataset]
    plan = field_force.publish_specialty_plan(spark, data_dir)
    ranks = [
        f"rank() OVER (PARTITION BY specialty ORDER BY {measure}_count DESC NULLS LAST) AS {measure}_rank"
        for measure in ("trx", "nrx")
    ]
    tiers_sql = f"""SELECT row_no, hcp_id, region, specialty, trx_count, {", ".join(ranks)}, volume_tile, priority_tier,
                       monthly_visit_target FROM {sql_parts.export_tiers_sql(within="specialty")}"""
    assert_matches_sql(plan.drop("rep_id"), tiers_sql, data_dir)
    assignments = plan.withColumn("is_assigned", isnotnull("rep_id")).collect()
    assert_valid_plan(
        assignments,
        read_rows(data_dir, "prescribers"),
        read_rows(data_dir, "field_reps"),
    )


def assert_valid_repaired_plan(plan, reps):
    reps_by_id = {rep["rep_id"]: rep for rep in reps}
    rows_by_rep = defaultdict(list)
    for row in plan:
        rows_by_rep[row.rep_id].append(row)

    def has_capacity(rep, row, predicate):
        used_capacity = sum(
            other.monthly_visit_target
            for other in rows_by_rep[rep["rep_id"]]
            if predicate(other)
        )
        return used_capacity + row.monthly_visit_target <= get_rep_capacity(rep)

    for rep in reps:
        assert sum(
            row.monthly_visit_target for row in rows_by_rep[rep["rep_id"]]
        ) <= get_rep_capacity(rep)
        assert all(
            row.region is not None and row.region == rep["region"]
            for row in rows_by_rep[rep["rep_id"]]
        )
    for row in {
        (row.region, row.volume_tile): row
        for row in rows_by_rep[None]
        if row.region is not None
    }.values():
        region_reps = [rep for rep in reps if rep["region"] == row.region]
        assert not any(
            has_capacity(rep, row, lambda r: r.volume_tile <= row.volume_tile)
            for rep in region_reps
        )
    for row in plan:
        old_rep = reps_by_id.get(row.old_rep_id)
        if (
            old_rep
            and row.region is not None
            and old_rep["region"] == row.region
            and row.rep_id != row.old_rep_id
        ):
            priority = (row.volume_tile, False)
            assert not has_capacity(
                old_rep,
                row,
                lambda r: (r.volume_tile, r.rep_id != r.old_rep_id) <= priority,
            )


@pytest.mark.parametrize("dataset", ["delivered", "empty"])
def test_repaired_plan_is_valid(spark, datasets, dataset):
    data_dir = datasets[dataset]
    plan = field_force.repair_call_plan(spark, data_dir)
    sql = f"SELECT row_no, change_id, hcp_id, region, volume_tile, monthly_visit_target FROM {sql_parts.MERGED_TIERS}"
    assert_matches_sql(plan.drop("old_rep_id", "rep_id"), sql, data_dir)
    old_rep_ids = dict(
        field_force.assign_providers_to_reps(spark, data_dir)
        .select("row_no", "rep_id")
        .collect()
    )
    rows = plan.collect()
    assert all(row.old_rep_id == old_rep_ids.get(row.row_no) for row in rows)
    assert_valid_repaired_plan(rows, read_rows(data_dir, "field_reps"))


def test_repaired_plan_is_valid_with_overbooked_missing_or_out_of_region_reps(spark):
    rng = random.Random(13)
    policy = TierPolicy("ABCD", [3, 5, 0, 2])
    regions = [*"AAAB", None]
    prescribers = [
        {"row_no": n, "region": rng.choice(regions), "trx_count": rng.randrange(9)}
        for n in range(600)
    ]
    reps = [
        {
            "rep_id": n,
            "region": rng.choice(regions),
            "monthly_capacity": rng.randrange(-2, 30),
        }
        for n in range(70)
    ]
    tiered = with_tiers(create_table_df(spark, "prescribers", prescribers), policy)
    old_plan = tiered.withColumn(
        "old_rep_id", expr("if(row_no % 3 = 0, 1, nullif(row_no % 80, 2))")
    )
    plan = reassign_providers(
        old_plan, create_table_df(spark, "field_reps", reps), policy
    ).collect()
    assert sorted(row.row_no for row in plan) == list(range(600))
    assert_valid_repaired_plan(plan, reps)


def reference_repair(providers, reps):
    """Reassign providers sequentially and return ``(row_no, change_id, list_position, rep_id)`` tuples."""
    rep_regions = {
        rep["rep_id"]: rep["region"] for rep in reps if rep["region"] is not None
    }
    free_capacity = {rep["rep_id"]: get_rep_capacity(rep) for rep in reps}
    positions = Counter()
    plan = []

    def can_assign(row, rep):
        return (
            rep in rep_regions
            and rep_regions[rep] == row.region
            and free_capacity[rep] >= row.monthly_visit_target
        )

    def assign(row, rep, queue_key):
        positions[queue_key] += 1
        plan.append((row.row_no, row.change_id, positions[queue_key], rep))
        if rep is not None:
            free_capacity[rep] -= row.monthly_visit_target

    def priority_key(row):
        return (
            row.trx_count is None,
            -(row.trx_count or 0),
            row.row_no is None,
            row.row_no,
            row.change_id,
        )

    for tile in WAREHOUSE_POLICY.tiles:
        to_reassign = []
        for row in sorted(
            (row for row in providers if row.volume_tile == tile), key=priority_key
        ):
            if can_assign(row, row.old_rep_id):
                assign(row, row.old_rep_id, (row.old_rep_id, tile))
            else:
                to_reassign.append(row)
        for row in to_reassign:
            assign(
                row,
                min((rep for rep in rep_regions if can_assign(row, rep)), default=None),
                (row.region, tile),
            )
    return plan


@pytest.mark.parametrize(
    "old_rep",
    ["nullif(row_no % 80, 2)", "if(row_no % 2 = 0, 1, row_no % 80)", "bigint(NULL)"],
    ids=["short queues", "one long queue", "no old reps"],
)
def test_repair_matches_reference_reps_and_positions_on_edge_cases(
    spark, lookup_size, old_rep
):
    rng = random.Random(21)
    regions = [*"AAAB", "", None]
    prescribers = [
        {
            "row_no": n,
            "hcp_id": rng.choice(["H1", "", None]),
            "region": rng.choice(regions),
            "trx_count": trx,
        }
        for n, trx in enumerate(rng.choices([None, *range(-1, 6)], k=600))
    ]
    capacities = rng.choices([None, *range(-2, 20)], k=68)
    reps = [
        {"rep_id": n, "region": rng.choice(regions), "monthly_capacity": c}
        for n, c in enumerate(capacities, 2)
    ]
    reps.append({"rep_id": 1, "region": "A", "monthly_capacity": 250})
    old_plan = create_table_df(spark, "prescribers", prescribers).withColumn(
        "old_rep_id", expr(old_rep)
    )
    corrected = old_plan.withColumn("change_id", expr("if(row_no < 90, row_no, NULL)"))
    tiered = with_tiers(
        corrected.withColumn("row_no", expr("if(row_no < 50, NULL, row_no)"))
    )
    plan = reassign_providers(tiered, create_table_df(spark, "field_reps", reps))
    expected = reference_repair(tiered.collect(), reps)
    assert_same_rows(
        plan.select("row_no", "change_id", "list_position", "rep_id"), expected
    )


@pytest.mark.parametrize(
    ("assign", "passes"), [(assign_providers, 4), (reassign_providers, 1)]
)
def test_assignment_limits_provider_scans(spark, setting, assign, passes):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    providers = spark.range(300).selectExpr(
        "id AS row_no", "'A' AS region", "id AS trx_count", "id % 25 AS old_rep_id"
    )
    tiered = with_tiers(providers)
    reps = create_table_df(
        spark, "field_reps", [{"rep_id": n, "region": "A"} for n in range(20)]
    )
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = assign(tiered.mapInArrow(count_rows, tiered.schema), reps).collect()
    assert len(plan) == 300 and rows_read.value <= passes * 300


def reference_greedy_bases(data_dir):
    _, zip_rows = run_sql(
        f"""SELECT region, zip5, east_m, north_m, count(*), sum(monthly_visit_target)
            FROM {sql_parts.warehouse_tiers_sql(sql_parts.CLEANED_EXTRACT)} LEFT JOIN zip_centroids ON prscrbr_zip5 = zip5
            GROUP BY ALL ORDER BY zip5""",
        data_dir,
    )
    bases = []
    for region in {row[0] for row in zip_rows}:
        total_visits = sum(row[5] for row in zip_rows if row[0] == region)
        covered = 0
        geocoded = [row for row in zip_rows if row[0] == region and None not in row]
        neighbors = [
            {other for other in geocoded if math.dist(row[2:4], other[2:4]) <= 50_000}
            for row in geocoded
        ]
        for base_no in range(1, 21):
            gains = [sum(row[5] for row in in_range) for in_range in neighbors]
            if any(gains):
                best = gains.index(gain := max(gains))
                covered += gain
                hcp_count = sum(row[4] for row in neighbors[best])
                bases.append(
                    (
                        region,
                        base_no,
                        geocoded[best][1],
                        hcp_count,
                        gain,
                        gain / 40,
                        covered / total_visits,
                    )
                )
                neighbors = [in_range - neighbors[best] for in_range in neighbors]
    return bases


@pytest.mark.parametrize("dataset", ["delivered", "awkward", "empty"])
def test_bases_match_greedy_reference(spark, datasets, dataset):
    assert_same_rows(
        field_force.choose_rep_bases(spark, datasets[dataset]),
        reference_greedy_bases(datasets[dataset]),
    )


def create_providers_on_grid(spark, zip_visits):
    """Create single-state providers from ``(ZIP code, visits)`` pairs, and ZIP centroids on a 16 by 16 km grid."""
    schema = "row_no long, region string, prscrbr_state_abrvtn string, prscrbr_zip5 string, monthly_visit_target long"
    centroids = [
        {"zip5": f"{n:05d}", "east_m": n % 16 * 1024, "north_m": n // 16 * 1024}
        for n in range(256)
    ]
    rows = [(row_no, "West", "CA", *pair) for row_no, pair in enumerate(zip_visits)]
    return create_local_table(spark, rows, schema), create_table_df(
        spark, "zip_centroids", centroids
    )


def test_base_count_and_radius_are_configurable(spark):
    tiered, centroids = create_providers_on_grid(
        spark, [("00000", 4), ("00001", 1), ("00002", 4), ("00004", 2), ("00009", 1)]
    )
    assert_same_rows(
        choose_bases(tiered, centroids, sites=2, reach_m=1024),
        [
            ("West", 1, "00001", 3, 9, 0.225, 0.75),
            ("West", 2, "00004", 1, 2, 0.05, 11 / 12),
        ],
    )


def test_uniform_zip_grid_forms_square_territories(spark):
    parts = align_territories(
        *create_providers_on_grid(
            spark, [(f"{n:05d}", 10) for n in range(256)] + [("bad", 9)]
        )
    ).collect()
    cells_by_territory = defaultdict(set)
    for part in parts:
        cells_by_territory[part.territory_id].add(
            part.zip5 and (int(part.zip5) % 16 // 2, int(part.zip5) // 32)
        )
    assert len(cells_by_territory) == 65 and all(
        len(cells) == 1 for cells in cells_by_territory.values()
    )
    assert {(part.zip_part, part.territory_visits) for part in parts} == {
        (1, 40),
        (None, None),
    }


def test_skewed_zip_code_is_split_into_single_rep_workloads(spark, lookup_size):
    rng = random.Random(14)
    zip_visits = [
        ("00077" if n % 3 == 0 else f"{rng.randrange(300):05d}", rng.choice([4, 2, 1]))
        for n in range(1500)
    ]
    parts = align_territories(*create_providers_on_grid(spark, zip_visits)).collect()
    assert sum(part.monthly_visits for part in parts) == sum(
        visits for _, visits in zip_visits
    )
    assert all(29 <= part.territory_visits <= 51 for part in parts)
    part_numbers = sorted(part.zip_part for part in parts if part.zip5 == "00077")
    assert len(part_numbers) > 25 and part_numbers == list(
        range(1, len(part_numbers) + 1)
    )


@pytest.mark.parametrize("dataset", ["delivered", "awkward", "empty"])
def test_territories_preserve_totals_and_have_single_rep_workloads(
    spark, datasets, dataset
):
    parts = field_force.align_territories(spark, datasets[dataset]).collect()
    tiers = sql_parts.warehouse_tiers_sql(sql_parts.CLEANED_EXTRACT)
    _, [totals] = run_sql(
        f"SELECT count(*), coalesce(sum(monthly_visit_target), 0) FROM {tiers}",
        datasets[dataset],
    )
    assert (
        sum(part.hcp_count for part in parts),
        sum(part.monthly_visits for part in parts),
    ) == totals

    loads, states = Counter(), {}
    for part in (part for part in parts if part.zip5):
        loads[part.territory_id] += part.monthly_visits
        assert states.setdefault(part.territory_id, (part.region, part.state_code)) == (
            part.region,
            part.state_code,
        )
    assert all(part.territory_visits == loads.get(part.territory_id) for part in parts)
    territory_counts = Counter(states.values())
    assert all(
        load < 60 and (load >= 20 or territory_counts[states[key]] == 1)
        for key, load in loads.items()
    )
    if dataset == "delivered":
        assert sum(30 <= load <= 50 for load in loads.values()) >= 0.9 * len(loads)
