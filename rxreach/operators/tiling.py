"""Split a table into equal-sized tiles (quantile buckets), where tile 1 holds the highest values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from rxreach.config import TileMethod
from rxreach.operators.ordering import (
    SortKey,
    priority_order,
    require_integer_columns,
    row_key,
)
from rxreach.operators.running import with_row_numbers
from rxreach.operators.selection import (
    filter_top_n,
    select_keys,
    select_keys_by_group,
    with_range_ids,
    with_range_ids_by_group,
)


def tile_order(
    method: TileMethod,
    measure: str = "trx_count",
    tie_break: Sequence[str] = ("row_no",),
) -> list[SortKey]:
    return priority_order(measure, tie_break, later_wins=method == "qcut")


def tile_end_positions(
    row_count: int, tiles: int, method: TileMethod = "ntile"
) -> list[int]:
    """Return the last row position of every tile except the final one.

    ``ntile`` assigns the remainder rows to the first tiles. ``qcut`` distributes them between the first and the last
    tiles, starting with the first.
    """
    size, remainder = divmod(row_count, tiles)
    tail_extra = remainder // 2 if method == "qcut" else 0
    return [
        tile * size
        + min(tile, remainder - tail_extra)
        + max(tile - tiles + tail_extra, 0)
        for tile in range(1, tiles)
    ]


def tile_at_position(
    position: str, row_count: str, tiles: int | str, method: TileMethod = "ntile"
) -> Column:
    """Return the tile for a row position, consistent with ``tile_end_positions``. The arguments are SQL expressions."""
    size = f"({row_count} div {tiles})"
    remainder = f"({row_count} % {tiles})"
    tail_extra = f"({remainder} div 2)" if method == "qcut" else "0"
    head_extra = f"({remainder} - {tail_extra})"
    return expr(
        f"""CASE WHEN {position} <= {head_extra} * ({size} + 1) THEN ({position} - 1) div ({size} + 1) + 1
                 WHEN {row_count} - {position} < {tail_extra} * ({size} + 1)
                      THEN {tiles} - ({row_count} - {position}) div ({size} + 1)
                 ELSE ({position} - 1 - {head_extra}) div greatest({size}, 1) + 1 END"""
    )


def with_tiles(
    df: DataFrame,
    measure: str = "trx_count",
    tiles: int = 3,
    *,
    method: TileMethod = "ntile",
    by: Sequence[str] = (),
    tie_break: Sequence[str] = (),
    name: str = "volume_tile",
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add each row's exact tile by descending ``measure``, nulls last, within each ``by`` group if given.

    Tile boundaries are computed eagerly, in a few passes over the key columns, and each row is compared
    against them, so the table is neither sorted nor shuffled. ``df`` must be deterministic, and should be
    staged first if it is expensive to compute. ``tie_break`` defaults to the row key and must be unique among
    tied rows; a duplicate at a boundary fails the job rather than producing unequal tiles.
    """
    if tiles < 1:
        raise ValueError("there must be at least one tile")
    tie_break = tie_break or row_key(df)
    require_integer_columns(df, [measure, *tie_break])
    sort_keys = tile_order(method, measure, tie_break)
    if not by:
        selection = select_keys(
            df, sort_keys, lambda n: tile_end_positions(n, tiles, method), outline
        )
        return with_range_ids(df, sort_keys, selection.boundaries, name)

    selections = select_keys_by_group(
        df, sort_keys, by, lambda _, n: tile_end_positions(n, tiles, method), outline
    )
    if selections is not None:
        return with_range_ids_by_group(df, sort_keys, by, selections, name)
    numbered = with_row_numbers(df, sort_keys, "_place", by)
    return numbered.withColumn(
        name, tile_at_position("_place", "_place_total", tiles, method)
    ).drop("_place", "_place_total")


def filter_top_tile(
    df: DataFrame,
    measure: str = "trx_count",
    tiles: int = 3,
    *,
    method: TileMethod = "ntile",
    tie_break: Sequence[str] = (),
    name: str = "volume_tile",
) -> DataFrame:
    """Return the rows ``with_tiles`` assigns to tile 1, using one boundary and a filter pushed down to the scan."""
    tie_break = tie_break or row_key(df)
    require_integer_columns(df, [measure, *tie_break])
    sort_keys = tile_order(method, measure, tie_break)
    return filter_top_n(df, sort_keys, lambda n: -(-n // tiles)).withColumn(
        name, expr("1L")
    )
