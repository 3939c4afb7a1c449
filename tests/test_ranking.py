"""Test the distributed ranking operators against Spark's native window functions and pandas."""

import random

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    desc_nulls_last,
    expr,
    lit,
    ntile,
    pmod,
    rank,
    row_number,
    spark_partition_id,
    struct,
)

from rxreach.operators import selection
from rxreach.operators.joins import create_local_table
from rxreach.operators.ordering import band, priority_order, sort_columns
from rxreach.operators.ranking import top_n_per_group, with_top_n_flag, with_ranks
from rxreach.operators.running import with_row_numbers, with_running_sums
from rxreach.operators.selection import select_keys
from rxreach.operators.tiling import tile_at_position, tile_end_positions, with_tiles
from rxreach.scratch import stage

SCHEMA = "row_no long, team string, trx_count long"


def native_window(*by):
    return Window.partitionBy(*by).orderBy(desc_nulls_last("trx_count"), "row_no")


def assert_equal_columns(df, actual, expected):
    comparison_df = df.select("*", expected.alias("expected"))
    assert comparison_df.where(f"NOT ({actual} <=> expected)").take(3) == []


@pytest.fixture(scope="module")
def skewed(spark):
    """Return rows where one value and one team each make up a third; IDs and values span the 64-bit range."""
    rng = random.Random(7)
    ids = [
        *range(-500, 1500),
        *{rng.randrange(-(2**63), 2**63) for _ in range(1000)},
        2**63 - 1,
        -(2**63),
    ]

    def random_value():
        return rng.choice(
            [
                11,
                11,
                None,
                rng.randrange(-30, 30),
                rng.randrange(5000),
                rng.randrange(-(2**62), 2**62),
            ]
        )

    rows = [
        (
            row_no,
            rng.choice(["big", "big", None, "", "a", f"t{row_no % 40}"]),
            random_value(),
        )
        for row_no in ids
    ]
    return stage(create_local_table(spark, rows, SCHEMA)).frame


@given(st.integers(1, 10**12), st.integers(1, 40), st.sampled_from(["ntile", "qcut"]))
def test_tile_sizes_differ_by_at_most_one(row_count, tiles, method):
    boundaries = [0, *tile_end_positions(row_count, tiles, method), row_count]
    sizes = [end - start for start, end in zip(boundaries, boundaries[1:])]
    assert (
        len(sizes) == tiles and max(sizes) - min(sizes) <= 1 and sizes[0] == max(sizes)
    )


def test_qcut_tile_sizes_match_pandas():
    for row_count in [*range(2, 200), 15_000, 100_001]:
        sizes = pd.qcut(
            pd.Series(range(1, row_count + 1)), 3, labels=False
        ).value_counts()
        assert tile_end_positions(row_count, 3, "qcut") == [
            sizes[2],
            row_count - sizes[0],
        ]


@pytest.mark.parametrize("method", ["ntile", "qcut"])
def test_tile_at_position_matches_tile_end_positions(spark, method):
    cases = [
        (position, size, tiles)
        for size in range(1, 35)
        for tiles in range(1, 12)
        for position in range(1, size + 1)
    ]
    df = create_local_table(spark, cases, "place long, size long, tiles long")
    for position, size, tiles, tile in df.withColumn(
        "tile", tile_at_position("place", "size", "tiles", method)
    ).collect():
        assert tile == 1 + sum(
            end < position for end in tile_end_positions(size, tiles, method)
        )


@pytest.mark.parametrize("resolution", [64, 512])
def test_bands_preserve_sort_order(spark, resolution):
    edge_cases = {
        sign * 2**power + offset
        for sign in (1, -1)
        for power in range(64)
        for offset in (-2, -1, 0, 1)
    }
    values = sorted(value for value in edge_cases if -(2**63) <= value < 2**63)
    df = create_local_table(spark, [(value,) for value in values], "value long")
    bands = [
        row[1]
        for row in sorted(df.selectExpr("value", band("value", resolution)).collect())
    ]
    assert bands == sorted(bands) and bands[-1] - bands[0] < 88 * resolution


@pytest.mark.parametrize("tiles", [1, 3, 10, 100])
def test_tiles_match_ntile(skewed, tiles):
    assert_equal_columns(
        with_tiles(skewed, tiles=tiles),
        "volume_tile",
        ntile(tiles).over(native_window()),
    )


@pytest.mark.parametrize("rows", range(6))
def test_assigns_tiles_for_small_tables(spark, rows):
    df = create_local_table(spark, [(row_no, "a", 5) for row_no in range(rows)], SCHEMA)
    tiled_rows = (
        with_tiles(with_tiles(df), method="qcut", name="export_tile")
        .orderBy("row_no")
        .collect()
    )
    assert [row.volume_tile for row in tiled_rows] == [
        [],
        [1],
        [1, 2],
        [1, 2, 3],
        [1, 1, 2, 3],
        [1, 1, 2, 2, 3],
    ][rows]
    assert [row.export_tile for row in tiled_rows] == [
        [],
        [1],
        [3, 1],
        [3, 2, 1],
        [3, 2, 1, 1],
        [3, 3, 2, 1, 1],
    ][rows]


@pytest.mark.parametrize("by", [(), ("team",)])
def test_tiles_are_exact_with_multiple_selection_passes(skewed, monkeypatch, by):
    monkeypatch.setattr(selection, "MAX_CELLS", 32)
    monkeypatch.setattr(selection, "MAX_SORTED_ROWS", 20)
    assert_equal_columns(
        with_tiles(skewed, by=by), "volume_tile", ntile(3).over(native_window(*by))
    )


@pytest.mark.parametrize("limit", [None, "MAX_GROUPS", "MAX_BANDS"])
def test_grouped_tiles_match_ntile(skewed, monkeypatch, limit):
    if limit:
        monkeypatch.setattr(selection, limit, 5)
    tiled_df = with_tiles(skewed, tiles=4, by=["team"])
    assert (
        tiled_df.columns == [*skewed.columns, "volume_tile"]
        and tiled_df.count() == skewed.count()
    )
    assert_equal_columns(tiled_df, "volume_tile", ntile(4).over(native_window("team")))


@pytest.mark.parametrize(
    ("kind", "teams"),
    [
        ("string", ["it's", "${a}\\", "\n𝒜"]),
        ("boolean", [True, False, None]),
        ("double", [float("nan"), 0.5, None]),
    ],
)
def test_grouped_tiles_support_any_key_type(spark, kind, teams):
    rows = [(row_no, teams[row_no % 3], row_no % 2) for row_no in range(30)]
    df = create_local_table(spark, rows, f"row_no long, team {kind}, trx_count long")
    assert_equal_columns(
        with_tiles(df, by=["team"]), "volume_tile", ntile(3).over(native_window("team"))
    )


def test_select_keys_matches_full_sort(skewed):
    order = priority_order()
    keys = sorted(map(tuple, skewed.select(*sort_columns(order)).collect()))
    positions = [1, 2, 700, 1500, 1501, len(keys)]
    expected = (len(keys), [keys[position - 1] for position in positions], False)
    assert select_keys(skewed, order, lambda row_count: positions) == expected


def test_raises_when_input_changes_between_passes(spark):
    unstable_df = spark.range(20_000).selectExpr(
        "id AS row_no", "pmod(xxhash64(id, now()), 50) AS trx_count"
    )
    with pytest.raises(RuntimeError, match="changed"):
        with_tiles(unstable_df, tiles=10)


def test_rejects_non_integer_sort_keys(skewed):
    with pytest.raises(TypeError, match="team"):
        with_tiles(skewed, tie_break=["team"])


@pytest.mark.parametrize("by", [(), ("team",)])
def test_ranks_match_native_rank(skewed, lookup_size, by):
    ranked_df = with_ranks(skewed, {"place": "trx_count"}, by)
    assert ranked_df.count() == skewed.count()
    assert_equal_columns(
        ranked_df,
        "place",
        rank().over(Window.partitionBy(*by).orderBy(desc("trx_count"))),
    )


@pytest.mark.parametrize("by", [(), ("team",)])
def test_running_sums_match_native_window(skewed, by):
    weight = pmod("row_no", lit(9))
    running_sums_df = with_running_sums(
        skewed, priority_order(), {"so_far": weight, "place": lit(1)}, by
    )
    expected = struct(
        F.sum(weight).over(native_window(*by)).alias("so_far"),
        F.sum(weight).over(Window.partitionBy(*by)).alias("so_far_total"),
        row_number().over(native_window(*by)).cast("long").alias("place"),
    )
    assert_equal_columns(
        running_sums_df, "struct(so_far, so_far_total, place)", expected
    )


def test_row_numbering_distributes_hot_key_across_tasks(spark, setting):
    df = spark.range(40_000, numPartitions=4).selectExpr(
        "id AS row_no", "11L AS trx_count", "'big' AS team"
    )
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        numbered_df = with_row_numbers(df, priority_order(), "place", ["team"]).where(
            "place > 0"
        )
        partition_counts = (
            numbered_df.withColumn("task", spark_partition_id())
            .groupBy("task")
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_counts) < 40_000 / 3


@pytest.mark.parametrize("max_groups", [1000, 5])
def test_top_n_flag_uses_per_group_quota(skewed, monkeypatch, max_groups):
    monkeypatch.setattr(selection, "MAX_GROUPS", max_groups)
    quota = expr("decode(team, 'big', 400, 'a', 0, '', 99999, 7)")
    quotas = stage(skewed.select("team", quota.alias("quota")).distinct())
    flagged_df = with_top_n_flag(skewed, priority_order(), ["team"], quotas, "leads")
    assert_equal_columns(
        flagged_df, "leads", row_number().over(native_window("team")) <= quota
    )


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_n_per_group_matches_native_window(skewed, setting, threshold):
    expected_df = skewed.withColumn(
        "place", row_number().over(native_window("team"))
    ).where("place <= 3")
    with setting("spark.sql.optimizer.windowGroupLimitThreshold", threshold):
        assert set(
            top_n_per_group(skewed, priority_order(), ["team"], 3, "place").collect()
        ) == set(expected_df.collect())
