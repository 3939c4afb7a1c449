"""Find the exact sort keys at given positions (order statistics) without a full sort or shuffle.

Splitting a table into tiers only requires the key of each tier's last row. A histogram over narrow bands of
the leading key identifies the bucket (or cell) containing each target position, and only that bucket is sorted.
A bucket too large for one task is first split into thousands of smaller ones, repeatedly if needed. This handles
skew: a value shared by a third of the table is split further on the tie-break.

Every pass reads only the key columns and returns a bounded number of rows. Passes after the first use range
filters, which allow Parquet data skipping.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from rxreach.functions.sql_text import all_of, any_of, first_true_index, literal, quoted
from rxreach.operators.joins import join_null_safe, create_local_table
from rxreach.operators.ordering import (
    Key,
    SortKey,
    at_or_before,
    band,
    key_array,
    key_struct,
    with_preceding_key_count,
)

# Limits on the rows collected by the first pass, the rows collected by later passes, and the groups in a query plan.
MAX_BANDS = 100_000
MAX_CELLS = 32_768
MAX_GROUPS = 1_000

# Maximum number of keys sorted by a single task.
MAX_SORTED_ROWS = 200_000

# Maximum number of key ranges inlined as predicates. Above this, a lookup keeps the generated code small.
MAX_CONDITIONS = 12

GroupKey = tuple
_GroupPosition = tuple[GroupKey, int]


class KeySelection(NamedTuple):
    """The row count of a table or group, and the keys at the requested positions.

    ``is_tied`` is true if a selected key equals the next row's key, making it unusable as a range boundary.
    """

    rows: int
    keys: list[Key]
    is_tied: bool = False

    @property
    def boundaries(self) -> list[Key]:
        if self.is_tied:
            raise ValueError(
                "a boundary falls among rows that their tie-break, such as row_no, does not tell apart"
            )
        return self.keys


class _KeyRangeStats(NamedTuple):
    """The min and max of each key column, and the row count, for a contiguous range of the sort order."""

    low: Key
    high: Key
    rows: int


class _Bucket(NamedTuple):
    group: GroupKey
    before: int
    count: _KeyRangeStats

    @property
    def has_one_key(self) -> bool:
        return self.count.low == self.count.high

    @property
    def needs_split(self) -> bool:
        return self.count.rows > MAX_SORTED_ROWS and not self.has_one_key


def _build_buckets(
    group: GroupKey, offset: int, range_stats: Iterable[_KeyRangeStats]
) -> list[_Bucket]:
    buckets = []
    for stats in sorted(range_stats):
        buckets.append(_Bucket(group, offset, stats))
        offset += stats.rows
    return buckets


def _find_bucket(cells: list[_Bucket], position: int) -> _Bucket:
    return cells[bisect_left(cells, position, key=lambda bucket: bucket.before) - 1]


def _require_unchanged_counts(
    cells: list[_Bucket], actual_counts: dict[int, int]
) -> None:
    if actual_counts != {
        bucket_id: bucket.count.rows for bucket_id, bucket in enumerate(cells, 1)
    }:
        raise RuntimeError(
            "the table changed while it was being ranked; write it out first"
        )


def _group_predicate_sql(by: Sequence[str], group: GroupKey) -> str:
    return all_of(
        f"{quoted(column)} <=> {literal(value)}"
        for column, value in zip(by, group, strict=True)
    )


def _compute_bit_shifts(count: _KeyRangeStats, bits: int) -> list[int | None]:
    """Return the right shift per key column that yields about ``2**bits`` ranges; None means ignore the column."""
    shifts = []
    for low, high in zip(count.low, count.high, strict=True):
        range_bits = (high - low).bit_length()
        shifts.append(max(range_bits - bits, 0) if bits > 0 else None)
        bits -= range_bits
    return shifts


class _KeyCounter:
    """Runs the histogram passes over a table's sort keys."""

    def __init__(self, frame: DataFrame, order: Sequence[SortKey], by: Sequence[str]):
        self.frame, self.order, self.by = frame, order, by
        self.keys = [f"_k{i}" for i in range(len(order))]
        self.key_columns = [
            f"{sort_key} AS {key}"
            for sort_key, key in zip(order, self.keys, strict=True)
        ]
        self.resolution = 32 if by else 256

    def _count(
        self,
        rows: DataFrame,
        labels: Sequence[str],
        ranges: Sequence[str],
        weight: str = "1",
    ) -> DataFrame:
        names = [f"_range{i}" for i in range(len(ranges))]
        grouped = rows.groupBy(
            *labels,
            *[
                expr(f"{sql} AS {name}")
                for sql, name in zip(ranges, names, strict=True)
            ],
        )
        min_max_exprs = [
            expr(f"{agg_func}({key})")
            for agg_func in ("min", "max")
            for key in self.keys
        ]
        return grouped.agg(expr(f"sum({weight})"), *min_max_exprs).drop(*names)

    def _by_label(self, rows: Iterable[Sequence]) -> dict[tuple, list[_KeyRangeStats]]:
        num_keys = len(self.keys)
        stats = defaultdict(list)
        for row in map(tuple, rows):
            *label, row_count = row[: -2 * num_keys]
            stats[tuple(label)].append(
                _KeyRangeStats(
                    row[-2 * num_keys : -num_keys], row[-num_keys:], row_count
                )
            )
        return stats

    def bands(self, outline: DataFrame | None) -> dict[GroupKey, list[_Bucket]] | None:
        """Bucket each group by band of the leading key. Return None if there are too many bands or groups."""
        source, weight = (self.frame, "1") if outline is None else (outline, "_rows")
        keyed = source.selectExpr(
            *map(quoted, self.by), *self.key_columns, f"{weight} AS _rows"
        )
        rows = self._count(
            keyed, self.by, [band("_k0", self.resolution)], "_rows"
        ).take(MAX_BANDS + 1)
        stats_by_group = self._by_label(rows)
        if len(rows) > MAX_BANDS or len(stats_by_group) > MAX_GROUPS:
            return None
        return {
            group: _build_buckets(group, 0, band_stats)
            for group, band_stats in stats_by_group.items()
        }

    def split(self, cells: list[_Bucket]) -> dict[_Bucket, list[_Bucket]]:
        """Split each bucket in ``cells`` into sub-buckets covering equal-width key ranges."""
        bits = max((MAX_CELLS // len(cells)).bit_length() - 2, 2)
        shifts_per_key = zip(
            *[_compute_bit_shifts(bucket.count, bits) for bucket in cells], strict=True
        )
        shift_exprs = [
            f"element_at(array({', '.join(map(literal, shifts))}), int(_cell))"
            for shifts in shifts_per_key
        ]
        ranges = [
            f"shiftright({key}, {shift})"
            for key, shift in zip(self.keys, shift_exprs, strict=True)
        ]
        stats = self._by_label(
            self._count(self._inside(cells), ["_cell"], ranges).collect()
        )
        _require_unchanged_counts(
            cells,
            {
                i: sum(child.rows for child in children)
                for (i,), children in stats.items()
            },
        )
        return {
            bucket: _build_buckets(bucket.group, bucket.before, stats[i,])
            for i, bucket in enumerate(cells, 1)
        }

    def pick(
        self, target_buckets: dict[_GroupPosition, _Bucket]
    ) -> dict[_GroupPosition, tuple[Key, bool]]:
        """Sort the target buckets and return the key at each position, and whether it ties with the next row."""
        bucket_ids = {
            bucket: bucket_id
            for bucket_id, bucket in enumerate(
                dict.fromkeys(target_buckets.values()), 1
            )
        }
        targets_by_row_id = {
            bucket_ids[bucket] * MAX_SORTED_ROWS
            + position
            - bucket.before: (group, position)
            for (group, position), bucket in target_buckets.items()
        }
        keys_sql = ", ".join(self.keys)
        window_sql = f"OVER (PARTITION BY _cell ORDER BY {keys_sql})"
        numbered = self._inside(list(bucket_ids)).selectExpr(
            f"_cell * {MAX_SORTED_ROWS} + row_number() {window_sql} AS _spot",
            "_cell",
            "count(*) OVER (PARTITION BY _cell)",
            f"lead(struct({keys_sql})) {window_sql} <=> struct({keys_sql})",
            *self.keys,
        )
        matches = numbered.where(
            f"_spot IN ({', '.join(map(str, targets_by_row_id))})"
        ).collect()
        _require_unchanged_counts(
            list(bucket_ids),
            {bucket_id: row_count for _, bucket_id, row_count, *_ in matches},
        )
        return {
            targets_by_row_id[row_id]: (tuple(key), is_tied)
            for row_id, _, _, is_tied, *key in matches
        }

    def _inside(self, cells: list[_Bucket]) -> DataFrame:
        """Return the keys of the rows in the given buckets, with the 1-based bucket id as ``_cell``."""
        return (
            self._filtered(cells)
            if len(cells) <= MAX_CONDITIONS
            else self._joined(cells)
        )

    def _filtered(self, cells: list[_Bucket]) -> DataFrame:
        filters = [
            all_of(
                [
                    key.between(low, high)
                    for key, low, high in zip(
                        self.order, stats.low, stats.high, strict=True
                    )
                ]
                + [_group_predicate_sql(self.by, group)]
            )
            for group, _, stats in cells
        ]
        return self.frame.where(any_of(filters)).selectExpr(
            f"{first_true_index(filters)} AS _cell", *self.key_columns
        )

    def _joined(self, cells: list[_Bucket]) -> DataFrame:
        """Match rows to buckets with a broadcast join on group and band. Relies on no bucket spanning two bands."""
        columns = [
            "_cell",
            *[f"{key}_{bound}" for bound in ("low", "high") for key in self.keys],
        ]
        bounds = create_local_table(
            self.frame.sparkSession,
            [
                (*group, bucket_id, *stats.low, *stats.high)
                for bucket_id, (group, _, stats) in enumerate(cells, 1)
            ],
            StructType(
                self.frame.select(*self.by).schema.fields
                + [StructField(name, LongType()) for name in columns]
            ),
        ).withColumn("_band", expr(band("_k0_low", self.resolution)))
        keyed = self.frame.selectExpr(*map(quoted, self.by), *self.key_columns)
        banded = keyed.withColumn("_band", expr(band("_k0", self.resolution)))
        joined = join_null_safe(banded, broadcast(bounds), [*self.by, "_band"], "inner")
        return joined.where(
            all_of(f"{key} BETWEEN {key}_low AND {key}_high" for key in self.keys)
        )


def select_keys_by_group(
    frame: DataFrame,
    order: Sequence[SortKey],
    by: Sequence[str],
    positions: Callable[[GroupKey, int], Sequence[int]],
    outline: DataFrame | None = None,
) -> dict[GroupKey, KeySelection] | None:
    """Return each group's keys at the 1-based positions given by ``positions(group, row_count)``.

    Returns None if the groups cannot be inlined in a query plan: there are too many groups or bands, or a grouping
    column is not a string, integer or boolean. Callers then fall back to ``with_row_numbers``, which has no such
    limit but requires a shuffle.

    ``outline`` is an optional pre-aggregated summary that avoids the first table scan. For each group and leading
    key value, its rows hold the min and max of the other keys, and their ``_rows`` sum to that value's row count.
    """
    supported_types = (StringType, IntegralType, BooleanType)
    if by and not all(
        isinstance(field.dataType, supported_types)
        for field in frame.select(*by).schema
    ):
        return None
    counter = _KeyCounter(frame, order, by)
    bands = counter.bands(outline)
    if bands is None:
        return None

    group_sizes = {
        group: buckets[-1].before + buckets[-1].count.rows
        for group, buckets in bands.items()
    }
    requested = {group: positions(group, size) for group, size in group_sizes.items()}
    target_buckets = {
        (group, pos): _find_bucket(bands[group], pos)
        for group in requested
        for pos in requested[group]
    }
    while oversized := [
        bucket
        for bucket in dict.fromkeys(target_buckets.values())
        if bucket.needs_split
    ]:
        sub_buckets = counter.split(oversized)
        for (group, pos), bucket in target_buckets.items():
            if bucket in sub_buckets:
                target_buckets[group, pos] = _find_bucket(sub_buckets[bucket], pos)
    resolved = {
        (group, pos): (bucket.count.low, pos < bucket.before + bucket.count.rows)
        for (group, pos), bucket in target_buckets.items()
        if bucket.has_one_key
    }
    if unresolved := {
        target: bucket
        for target, bucket in target_buckets.items()
        if not bucket.has_one_key
    }:
        resolved |= counter.pick(unresolved)
    tied_groups = {group for (group, _), (_, is_tied) in resolved.items() if is_tied}
    return {
        group: KeySelection(
            group_sizes[group],
            [resolved[group, pos][0] for pos in targets],
            group in tied_groups,
        )
        for group, targets in requested.items()
    }


def select_keys(
    frame: DataFrame,
    order: Sequence[SortKey],
    positions: Callable[[int], Sequence[int]],
    outline: DataFrame | None = None,
) -> KeySelection:
    """Return the keys at the 1-based positions given by ``positions(row_count)``. An empty table yields no keys."""
    return select_keys_by_group(
        frame, order, (), lambda _, rows: positions(rows), outline
    ).get((), KeySelection(0, []))


def filter_top_n(
    frame: DataFrame, order: Sequence[SortKey], count: Callable[[int], int]
) -> DataFrame:
    """Return the top ``count(row_count)`` rows, unsorted. Unlike a limit, this runs as a filter on each partition."""
    cutoff_keys = select_keys(frame, order, lambda rows: [count(rows)]).boundaries
    return frame.where(at_or_before(order, cutoff_keys[0])) if cutoff_keys else frame


def with_range_ids(
    frame: DataFrame, order: Sequence[SortKey], upper_bounds: Sequence[Key], name: str
) -> DataFrame:
    """Add a 1-based range id based on the ascending, inclusive ``upper_bounds``. This is only a projection."""
    if len(upper_bounds) <= MAX_CONDITIONS:
        return frame.withColumn(
            name,
            expr(first_true_index(at_or_before(order, key) for key in upper_bounds)),
        )
    indexed = with_preceding_key_count(
        frame, order, key_array(frame, order, upper_bounds), len(upper_bounds), name
    )
    return indexed.withColumn(name, expr(f"{quoted(name)} + 1L"))


def with_range_ids_by_group(
    frame: DataFrame,
    order: Sequence[SortKey],
    by: Sequence[str],
    selections: dict[GroupKey, KeySelection],
    name: str,
) -> DataFrame:
    """Add range ids within each group, as in ``with_range_ids``. Groups missing from ``selections`` get null.

    With many groups, the boundaries are broadcast. The lookup has one row per group, so at most ``MAX_GROUPS`` rows.
    """
    upper_bounds = {
        group: selection.boundaries for group, selection in selections.items()
    }
    max_keys = max(map(len, upper_bounds.values()), default=0)
    if len(selections) * max(max_keys, 1) <= MAX_CONDITIONS:
        when_clauses = [
            f"WHEN {_group_predicate_sql(by, group)} THEN {first_true_index(at_or_before(order, key) for key in keys)}"
            for group, keys in upper_bounds.items()
        ]
        return frame.withColumn(
            name,
            expr(
                f"CASE {' '.join(when_clauses)} END" if when_clauses else "bigint(NULL)"
            ),
        )

    *group_fields, key_field = frame.selectExpr(
        *map(quoted, by), key_struct(order)
    ).schema
    lookup = create_local_table(
        frame.sparkSession,
        [(*group, keys) for group, keys in upper_bounds.items()],
        StructType(group_fields).add("_last_keys", ArrayType(key_field.dataType)),
    )
    indexed = with_preceding_key_count(
        join_null_safe(frame, broadcast(lookup), by),
        order,
        col("_last_keys"),
        max_keys,
        name,
    )
    return indexed.withColumn(
        name, expr(f"if(_last_keys IS NULL, NULL, {quoted(name)} + 1L)")
    ).drop("_last_keys")
