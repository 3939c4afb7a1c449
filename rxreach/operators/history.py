"""Year-over-year analysis of providers and tiers across snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rxreach.config import WAREHOUSE_POLICY, TierPolicy
from rxreach.operators.changes import VALUE_COLUMNS
from rxreach.operators.ordering import highest_first
from rxreach.operators.ranking import top_n_per_group
from rxreach.operators.segmentation import with_tiers
from rxreach.operators.selection import select_keys, with_range_ids
from rxreach.operators.summaries import summarize_workload
from rxreach.operators.tiling import tile_end_positions, tile_order

# Deduplication leaves one record per provider and year, so window partitions stay small even for skewed input.
PROVIDER_YEAR_WINDOW = "PARTITION BY hcp_id ORDER BY snapshot_year"

MAX_YEAR_COLUMNS = 12


def snapshot_years(snapshots: DataFrame) -> list[int]:
    return sorted(
        year for (year,) in snapshots.select("snapshot_year").distinct().collect()
    )


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the latest year's rows, regardless of arrival order. Filters on a literal to allow data skipping."""
    latest_year = snapshots.agg(F.max("snapshot_year")).first()[0]
    return snapshots.where(col("snapshot_year") == lit(latest_year))


def with_yearly_tiers(
    snapshots: DataFrame, policy: TierPolicy = WAREHOUSE_POLICY
) -> DataFrame:
    return with_tiers(snapshots, policy, by=["snapshot_year"])


def yearly_records(
    snapshots: DataFrame, years: Sequence[int], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate to the last row per provider in each of ``years``, keeping the keys and ``columns``.

    Partial aggregation reduces heavily duplicated IDs before the shuffle. When there are few years, this groups
    by provider only and pivots on year, so windows over ``PROVIDER_YEAR_WINDOW`` reuse the partitioning and
    avoid another shuffle.
    """
    valid_df = snapshots.where(
        col("hcp_id").isNotNull() & col("snapshot_year").isin(list(years))
    )
    last_row = f"max_by(struct(snapshot_year, {', '.join(columns)}), row_no)"
    if not 0 < len(years) <= MAX_YEAR_COLUMNS:
        per_year_df = valid_df.groupBy("hcp_id", "snapshot_year").agg(
            F.expr(f"{last_row} AS record")
        )
        return per_year_df.select("hcp_id", "record.*")
    last_rows = ", ".join(
        f"{last_row} FILTER (WHERE snapshot_year = {year})" for year in years
    )
    per_provider_df = valid_df.groupBy("hcp_id").agg(
        F.expr(f"array({last_rows}) AS records")
    )
    return per_provider_df.selectExpr("hcp_id", "inline(records)").where(
        "snapshot_year IS NOT NULL"
    )


def in_adjacent_year(
    expr: str, offset: int, window_spec: str = PROVIDER_YEAR_WINDOW
) -> str:
    """Build SQL for ``expr`` in the next (``offset=1``) or previous (``-1``) year, or null if that year is missing."""
    window_func = "lead" if offset > 0 else "lag"
    is_adjacent = (
        f"{window_func}(snapshot_year) OVER ({window_spec}) = snapshot_year + {offset}"
    )
    return f"if({is_adjacent}, {window_func}({expr}) OVER ({window_spec}), NULL)"


def yearly_workload(
    tiered_df: DataFrame, policy: TierPolicy = WAREHOUSE_POLICY
) -> DataFrame:
    """Summarize workload by year and region, with the year-over-year change in visits. Expects yearly tiers."""
    previous_visits = in_adjacent_year(
        "total_monthly_visits", -1, "PARTITION BY region ORDER BY snapshot_year"
    )
    workload_df = summarize_workload(tiered_df, ["snapshot_year", "region"], policy)
    return workload_df.withColumn(
        "visit_change", F.expr(f"total_monthly_visits - {previous_visits}")
    )


def year_over_year(
    snapshots: DataFrame, years: Sequence[int], columns: Sequence[str]
) -> DataFrame:
    """Return ``hcp_id, snapshot_year, old, new`` for each year in ``years`` whose previous year is also listed.

    ``old`` and ``new`` are structs of the provider's ``columns`` in the two years; either one may be null.
    """
    record_struct = f"struct({', '.join(columns)})"
    adjacent_df = yearly_records(snapshots, years, columns).selectExpr(
        "hcp_id",
        "snapshot_year AS year",
        f"{record_struct} AS record",
        f"{in_adjacent_year(record_struct, -1)} AS previous",
        f"{in_adjacent_year('snapshot_year', 1)} IS NULL AS leaves",
    )
    pairs = "stack(2, year, previous, record, if(leaves, year + 1, NULL), record, NULL) AS (snapshot_year, old, new)"
    comparable_years = [year for year in years if year - 1 in years]
    return adjacent_df.selectExpr("hcp_id", pairs).where(
        col("snapshot_year").isin(comparable_years)
    )


def snapshot_diff(snapshots: DataFrame) -> DataFrame:
    """Return the providers added, removed or changed in each snapshot relative to the previous year."""
    pairs_df = year_over_year(snapshots, snapshot_years(snapshots), VALUE_COLUMNS)
    return pairs_df.where("NOT old <=> new").selectExpr(
        "snapshot_year",
        "hcp_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS diff_kind",
        "old.region AS old_region",
        "new.region AS new_region",
        "new.trx_count - old.trx_count AS trx_change",
    )


def tier_migration(
    snapshots: DataFrame, policy: TierPolicy = WAREHOUSE_POLICY
) -> DataFrame:
    """Count providers per year and tile transition. Tile 0 means the provider has no record in that year."""
    pairs_df = year_over_year(
        with_yearly_tiers(snapshots, policy), snapshot_years(snapshots), ["volume_tile"]
    )
    transitions_df = pairs_df.groupBy(
        "snapshot_year",
        F.expr("coalesce(old.volume_tile, 0) AS from_tile"),
        F.expr("coalesce(new.volume_tile, 0) AS to_tile"),
    ).agg(F.expr("count(*) AS hcp_count"))
    from_tile_total = "sum(hcp_count) OVER (PARTITION BY snapshot_year, from_tile)"
    return transitions_df.withColumn(
        "from_share", F.expr(f"hcp_count / {from_tile_total}")
    )


def tier_history(
    snapshots: DataFrame, policy: TierPolicy = WAREHOUSE_POLICY
) -> DataFrame:
    """Build an SCD Type 2 history: one row per provider and run of consecutive years with the same tile and region."""
    years = snapshot_years(snapshots)
    tracked_attributes = "struct(volume_tile, region)"
    records_df = yearly_records(
        with_yearly_tiers(snapshots, policy), years, ["volume_tile", "region"]
    ).selectExpr(
        "*",
        f"NOT {tracked_attributes} <=> {in_adjacent_year(tracked_attributes, -1)} AS opens",
        f"NOT {tracked_attributes} <=> {in_adjacent_year(tracked_attributes, 1)} AS closes",
    )
    runs_df = records_df.selectExpr(
        "*",
        f"max(if(opens, snapshot_year, NULL)) OVER ({PROVIDER_YEAR_WINDOW}) AS first_year",
    )
    return runs_df.where("closes").selectExpr(
        "hcp_id",
        "first_year",
        "snapshot_year AS last_year",
        "volume_tile",
        "region",
        f"snapshot_year = {max(years, default=0)} AS is_current",
    )


def stable_tiers(
    snapshots: DataFrame, margin_percent: int = 5, policy: TierPolicy = WAREHOUSE_POLICY
) -> DataFrame:
    """Assign the latest year's providers a ``stable_tile``, using hysteresis so reps don't see noisy tier changes.

    Of the tiles within ``margin_percent`` percentile points of the provider's rank, the one closest to last
    year's tile is chosen. Providers with no record last year fall back to ``volume_tile``.
    """
    years = snapshot_years(snapshots)[-2:]
    order = tile_order(policy.method)
    is_latest = f"snapshot_year = {max(years, default=0)}"

    def get_shifted_boundaries(row_count: int) -> list[int]:
        margin = row_count * margin_percent // 100
        ends = tile_end_positions(row_count, policy.tier_count, policy.method)
        return [min(end + margin, row_count) for end in ends] + [
            max(end - margin, 1) for end in ends
        ]

    boundary_keys = select_keys(
        snapshots.where(is_latest), order, get_shifted_boundaries
    ).keys
    tiered_df = with_yearly_tiers(
        snapshots.where(col("snapshot_year").isin(years)), policy
    )
    tiered_df = with_range_ids(
        tiered_df, order, boundary_keys[: len(boundary_keys) // 2], "best_tile"
    )
    tiered_df = with_range_ids(
        tiered_df, order, boundary_keys[len(boundary_keys) // 2 :], "worst_tile"
    )
    records_df = yearly_records(
        tiered_df, years, ["trx_count", "volume_tile", "best_tile", "worst_tile"]
    )
    latest_df = records_df.withColumn(
        "previous_tile", F.expr(in_adjacent_year("volume_tile", -1))
    ).where(is_latest)
    clamped_tile = "if(previous_tile IS NULL, volume_tile, least(greatest(previous_tile, best_tile), worst_tile))"
    return latest_df.selectExpr(
        "hcp_id",
        "trx_count",
        "previous_tile",
        "volume_tile",
        f"{clamped_tile} AS stable_tile",
    )


def rising_prescribers(snapshots: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` providers per specialty by year-over-year TRx growth in the latest snapshot."""
    pairs_df = year_over_year(
        snapshots, snapshot_years(snapshots)[-2:], ["specialty", "trx_count"]
    )
    gains_df = pairs_df.selectExpr(
        "new.specialty",
        "hcp_id",
        "old.trx_count AS previous_trx",
        "new.trx_count AS current_trx",
        "new.trx_count - old.trx_count AS trx_gain",
    ).where("trx_gain > 0")
    top_df = top_n_per_group(
        gains_df,
        [highest_first("trx_gain"), "hcp_id"],
        ["specialty"],
        n,
        "list_position",
    )
    return top_df.select(
        "specialty",
        "list_position",
        "hcp_id",
        "previous_trx",
        "current_trx",
        "trx_gain",
    )


def _transition_probability(src: int, dst: int) -> Column:
    """Estimate the probability of moving from tile ``src`` to ``dst``. With no data for ``src``, assume no change."""
    return F.expr(
        f"coalesce(avg(int(next_tile = {dst})) FILTER (WHERE volume_tile = {src}), {int(src == dst)})"
    )


def project_tier_mix(
    snapshots: DataFrame, years_ahead: int = 5, policy: TierPolicy = WAREHOUSE_POLICY
) -> DataFrame:
    """Forecast provider counts per region and tile with a Markov chain fitted to each region's transitions.

    A region's transition matrix and current counts fit in one row, so each forecast year only adds a projection.
    """
    years = snapshot_years(snapshots)
    tiles = policy.tiles
    records_df = yearly_records(
        with_yearly_tiers(snapshots, policy), years, ["volume_tile", "region"]
    )
    transitions_df = records_df.selectExpr(
        "*", f"{in_adjacent_year('volume_tile', 1)} AS next_tile"
    )
    is_current = f"snapshot_year = {max(years, default=0)}"
    regions_df = transitions_df.groupBy("region").agg(
        F.expr(f"any({is_current}) AS is_current"),
        *[
            F.expr(
                f"double(count_if({is_current} AND volume_tile = {tile})) AS mix_0_{tile}"
            )
            for tile in tiles
        ],
        *[
            _transition_probability(src, dst).alias(f"rate_{src}_{dst}")
            for src in tiles
            for dst in tiles
        ],
    )
    horizon = range(1, years_ahead + 1)
    for year in horizon:
        mix_exprs = {
            dst: " + ".join(f"mix_{year - 1}_{src} * rate_{src}_{dst}" for src in tiles)
            for dst in tiles
        }
        regions_df = regions_df.selectExpr(
            "*", *[f"{expr} AS mix_{year}_{dst}" for dst, expr in mix_exprs.items()]
        )
    stack_rows = [
        f"{year}L, {tile}L, mix_{year}_{tile}" for year in horizon for tile in tiles
    ]
    unpivot_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (years_ahead, volume_tile, expected_hcps)"
    return regions_df.where("is_current").selectExpr("region", unpivot_expr)
