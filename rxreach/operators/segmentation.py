"""Build targets from the working table by adding each provider's ranks, tier, visit quota and NRx ratio."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by, struct

from rxreach.config import WAREHOUSE_POLICY, TierPolicy
from rxreach.functions.tiers import nrx_ratio, tier_label, visit_target
from rxreach.operators.ordering import priority_order, row_key, sort_columns
from rxreach.operators.ranking import count_values, counts_to_outline, with_ranks
from rxreach.operators.running import with_row_numbers, with_running_sums
from rxreach.operators.tiling import tile_at_position, tile_order, with_tiles
from rxreach.schemas import TARGETS_SCHEMA, WORKING_COLUMNS, require_columns

# Column order for the export and for the SQL view. Spreadsheet formulas depend on the export order.
EXPORT_COLUMNS = TARGETS_SCHEMA.names
DERIVED_COLUMNS = [column for column in EXPORT_COLUMNS if column not in WORKING_COLUMNS]
WAREHOUSE_COLUMNS = [
    *WORKING_COLUMNS,
    "nrx_to_trx_ratio",
    "volume_tile",
    "priority_tier",
    "monthly_visit_target",
    "trx_rank",
    "nrx_rank",
]


def with_tier_columns(
    tiled: DataFrame, policy: TierPolicy = WAREHOUSE_POLICY
) -> DataFrame:
    """Add the tier label and visit quota for each row's ``volume_tile``."""
    tile = col("volume_tile")
    return tiled.withColumns(
        {
            "priority_tier": tier_label(tile, policy),
            "monthly_visit_target": visit_target(tile, policy),
        }
    )


def with_tiers(
    prescribers: DataFrame,
    policy: TierPolicy = WAREHOUSE_POLICY,
    by: Sequence[str] = (),
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add ``volume_tile``, ``priority_tier`` and ``monthly_visit_target`` based on TRx. Sufficient for summaries."""
    tiled = with_tiles(
        prescribers,
        "trx_count",
        policy.tier_count,
        method=policy.method,
        by=by,
        tie_break=tie_break,
    )
    return with_tier_columns(tiled, policy)


def segment(
    prescribers: DataFrame,
    policy: TierPolicy = WAREHOUSE_POLICY,
    by: Sequence[str] = (),
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add the tier, TRx and NRx ranks, and NRx ratio to every row, within each ``by`` group if given.

    Extra columns are preserved. Tiers and ranks from an earlier segmentation are overwritten.
    """
    tie_break = tie_break or row_key(prescribers)
    ranks = {"trx_rank": "trx_count", "nrx_rank": "nrx_count"}
    base = require_columns(
        prescribers, [*WORKING_COLUMNS, *tie_break, *by], "the working table"
    ).drop(*DERIVED_COLUMNS)
    value_counts = count_values(base, list(ranks.values()), by, tie_break)
    outline = counts_to_outline(value_counts, "trx_count", by, tie_break)
    tiled = with_tiles(
        base,
        tiles=policy.tier_count,
        method=policy.method,
        by=by,
        tie_break=tie_break,
        outline=outline,
    )
    ranked = with_ranks(with_tier_columns(tiled, policy), ranks, by, value_counts)
    return ranked.withColumn(
        "nrx_to_trx_ratio", nrx_ratio(col("nrx_count"), col("trx_count"), policy)
    )


def sort_by_rank(
    targets: DataFrame, policy: TierPolicy = WAREHOUSE_POLICY, by: Sequence[str] = ()
) -> DataFrame:
    """Sort by TRx rank, breaking ties in tiling order so that tiers stay contiguous.

    Targets ranked within ``by`` groups are sorted by rank and then group, which interleaves the groups. The
    tie-break also lets the sort distribute a skewed TRx value across tasks.
    """
    sort_prefix = ["trx_rank", *by] if by else []
    return targets.orderBy(
        *sort_prefix,
        *sort_columns(tile_order(policy.method, "trx_count", row_key(targets))),
    )


def project_targets(
    targets: DataFrame,
    columns: Sequence[str] = tuple(EXPORT_COLUMNS),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Select the ``keep`` columns (the row key by default), followed by ``columns``."""
    return targets.select(*(row_key(targets) if keep is None else keep), *columns)


def with_deciles(prescribers: DataFrame, tile_count: int = 10) -> DataFrame:
    """Add each row's exact ``list_position`` by TRx and the corresponding ``decile``."""
    numbered = with_row_numbers(
        prescribers, priority_order(tie_break=row_key(prescribers)), "list_position"
    )
    decile = tile_at_position("list_position", "list_position_total", tile_count)
    return numbered.withColumn("decile", decile).drop("list_position_total")


def with_volume_deciles(prescribers: DataFrame, tile_count: int = 10) -> DataFrame:
    """Add ``cumulative_trx`` and ``volume_decile``, where each decile covers an equal share of prescription volume.

    A provider is assigned to the decile in which its volume starts. Rows without a positive TRx get nulls.
    """
    order = priority_order(tie_break=row_key(prescribers))
    cumulative = with_running_sums(
        prescribers, order, {"_volume": expr("greatest(trx_count, 0L)")}
    )
    decile_sql = f"1 + (cast(_volume - trx_count AS decimal(19, 0)) * {tile_count}) div _volume_total"
    return cumulative.withColumns(
        {
            "cumulative_trx": expr("if(trx_count > 0, _volume, NULL)"),
            "volume_decile": expr(f"if(trx_count > 0, {decile_sql}, NULL)"),
        }
    ).drop("_volume", "_volume_total")


def deduplicate_providers(prescribers: DataFrame) -> DataFrame:
    """Keep the row with the highest ``row_no`` per ``hcp_id``, and add the id's row count as ``source_rows``.

    All rows with a null id are kept. Partial aggregation reduces skewed ids in each partition before the shuffle.
    """
    value_columns = [column for column in prescribers.columns if column != "hcp_id"]
    return (
        prescribers.groupBy(
            "hcp_id", expr("if(hcp_id IS NULL, row_no, NULL) AS _unidentified")
        )
        .agg(
            max_by(struct(*value_columns), "row_no").alias("_kept"),
            expr("count(*) AS source_rows"),
        )
        .select("hcp_id", "_kept.*", "source_rows")
        .select(*prescribers.columns, "source_rows")
    )
