"""Running sums and row numbers over an order, without sending a table or a large group through one task.

A window that has no partition, or only a few, is sorted by a single task. Here the order is cut at sampled
keys into *slabs* of similar size. Each slab is summed by its own window, and the total of the slabs before it
is added on. The sample only balances the load: any cut points give the same result. They are literals in the
plan, so a retried task puts every row in the same slab again.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import isqrt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, get, lit, struct

from rxreach.operators.ordering import (
    Order,
    key_array,
    sort_columns,
    with_preceding_key_count,
)
from rxreach.scratch import Staged
from rxreach.session import get_shuffle_partitions

SLABS_PER_PARTITION = 8
MAX_RANGE_BUCKETS = 32_768
SAMPLED_KEYS_PER_BUCKET = 16


def _choose_bucket_count(frame: DataFrame, rows: int) -> int:
    # Every cut point weighs on the plan, so a moderate table gets few of them even on a large cluster.
    return min(
        SLABS_PER_PARTITION * get_shuffle_partitions(frame.sparkSession),
        MAX_RANGE_BUCKETS,
        2 + isqrt(rows) // 4,
    )


def _with_range_buckets(frame: DataFrame, order: Order, rows: int) -> DataFrame:
    """Add ``_slab``, the number of sampled cut points that come before the row."""
    fraction = min(
        SAMPLED_KEYS_PER_BUCKET * _choose_bucket_count(frame, rows) / max(rows, 1), 1.0
    )
    cuts = sorted(
        frame.select(*sort_columns(order)).sample(fraction, seed=0).collect()
    )[::SAMPLED_KEYS_PER_BUCKET]
    return with_preceding_key_count(
        frame, order, key_array(frame, order, cuts), len(cuts), "_slab"
    )


def _cumulative_window(by: Sequence[str], order: Order) -> WindowSpec:
    window = Window.partitionBy(*by).orderBy(*sort_columns(order))
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _with_global_offsets(
    slabbed: DataFrame, summed: DataFrame, weights: Mapping[str, Column]
) -> DataFrame:
    """Add the totals of the earlier slabs and of the table as literals; there are about ``MAX_SLABS`` at most."""
    subtotals = slabbed.groupBy("_slab").agg(
        *[F.sum(weight).alias(name) for name, weight in weights.items()]
    )
    by_slab = {row["_slab"]: row for row in subtotals.collect()}
    columns = {}
    for name in weights:
        sums = [
            by_slab[slab][name] if slab in by_slab else 0
            for slab in range(max(by_slab, default=0) + 1)
        ]
        before = list(accumulate(sums, initial=0))
        columns[f"_before_{name}"] = get(
            from_json(lit(json.dumps(before)), "array<bigint>"), col("_slab")
        )
        columns[f"{name}_total"] = lit(before[-1]).cast("long")
    return summed.withColumns(columns)


def _with_group_offsets(
    slabbed: DataFrame, summed: DataFrame, weights: Mapping[str, Column]
) -> DataFrame:
    """Join each group's totals on the columns that the window has already partitioned the rows by."""
    subtotals = slabbed.groupBy("_group", "_slab").agg(
        *[F.sum(weight).alias(name) for name, weight in weights.items()]
    )
    so_far = _cumulative_window(["_group"], ["_slab"])
    whole = Window.partitionBy("_group")
    offsets = subtotals.select(
        "_group",
        "_slab",
        *[
            (F.sum(name).over(so_far) - col(name)).alias(f"_before_{name}")
            for name in weights
        ],
        *[F.sum(name).over(whole).alias(f"{name}_total") for name in weights],
    )
    return summed.join(offsets, ["_slab", "_group"], "left")


def with_running_sums(
    frame: DataFrame,
    order: Order,
    weights: Mapping[str, Column],
    by: Sequence[str] = (),
    rows: int | None = None,
) -> DataFrame:
    """Add, for each entry of ``weights``, its sum through the current row and, as ``<name>_total``, over the group.

    Weights are integers and never null. The order must tell all rows of a group apart. Pass ``rows`` if the row
    count is known, to save counting it. The table is shuffled once.
    """
    slabbed = _with_range_buckets(frame, order, frame.count() if rows is None else rows)
    if by:
        # Structs are equal when their nulls match, so the join needs no null-safe keys of its own.
        slabbed = slabbed.withColumn("_group", struct(*by))
    within_slab = _cumulative_window(["_slab", "_group"] if by else ["_slab"], order)
    summed = slabbed.withColumns(
        {name: F.sum(weight).over(within_slab) for name, weight in weights.items()}
    )
    placed = (_with_group_offsets if by else _with_global_offsets)(
        slabbed, summed, weights
    )
    finished = placed.withColumns(
        {name: col(name) + col(f"_before_{name}") for name in weights}
    )
    return finished.drop("_group", "_slab", *[f"_before_{name}" for name in weights])


def with_summary_running_sums(
    summary: Staged, order: Order, weights: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """``with_running_sums`` over an aggregate. If that has turned out small, one window per group is enough."""
    if not (by and summary.is_small):
        return with_running_sums(summary.frame, order, weights, by, summary.rows)
    so_far = _cumulative_window(by, order)
    whole = Window.partitionBy(*by)
    running = {name: F.sum(weight).over(so_far) for name, weight in weights.items()}
    totals = {
        f"{name}_total": F.sum(weight).over(whole) for name, weight in weights.items()
    }
    return summary.frame.withColumns(running | totals)


def with_row_numbers(
    frame: DataFrame,
    order: Order,
    name: str,
    by: Sequence[str] = (),
    rows: int | None = None,
    largest_group: int | None = None,
) -> DataFrame:
    """Add the row's place in its group, from 1 and without gaps, and the group's size as ``<name>_total``.

    Pass ``rows`` if the row count is known, and with it the rows of the ``largest_group`` if that is known too.
    Groups no larger than a slab need not be cut, so the table is then read only once.
    """
    if (
        rows
        and largest_group
        and largest_group <= rows / _choose_bucket_count(frame, rows)
    ):
        so_far = _cumulative_window(by, order)
        whole = Window.partitionBy(*by)
        return frame.withColumns(
            {name: count("*").over(so_far), f"{name}_total": count("*").over(whole)}
        )
    return with_running_sums(frame, order, {name: lit(1)}, by, rows)
