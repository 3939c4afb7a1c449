"""Sort orders encoded as tuples of integers.

Each column's value, sort direction and null ordering are encoded in a single integer *key*, and rows are
compared by ascending keys. A sort position is therefore a plain tuple that can be compared, used as a range
boundary and inlined into a query.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit
from pyspark.sql.types import ArrayType, IntegralType

from rxreach.functions.sql_text import quoted

# Nulls sort last. This key only collides with the maximum bigint (ascending) or the minimum bigint (descending).
NULL_KEY = 2**63 - 1

Key = tuple[int, ...]

# Providers inserted by a correction have no source row number, so they sort last among tied rows.
MERGED_TIE_BREAK = ("row_no", "change_id")


@dataclass(frozen=True)
class SortKey:
    """An integer SQL sort expression with nulls last. ``str()`` returns the SQL for its encoded key."""

    value: str
    descending: bool = False

    def __str__(self) -> str:
        return f"coalesce({'~' if self.descending else ''}bigint({self.value}), {NULL_KEY}L)"

    def below(self, key: int) -> str:
        """Build a SQL predicate for keys below ``key``. Like ``between``, it tests the raw value to allow pushdown."""
        return (
            f"{self.value} > {~key}L" if self.descending else f"{self.value} < {key}L"
        )

    def between(self, low: int, high: int) -> str:
        min_value, max_value = (~high, ~low) if self.descending else (low, high)
        bounds = (
            [f"= {min_value}L"]
            if low == high
            else [f">= {min_value}L", f"<= {max_value}L"]
        )
        condition = " AND ".join(f"{self.value} {bound}" for bound in bounds)
        return (
            f"({condition} OR {self.value} IS NULL)"
            if high == NULL_KEY
            else f"({condition})"
        )


# If the order is only used for sorting, a term can also be any non-null SQL expression, such as a name column.
Order = Sequence[SortKey | str]


def highest_first(column: str) -> SortKey:
    return SortKey(quoted(column), descending=True)


def lowest_first(column: str) -> SortKey:
    return SortKey(quoted(column))


def row_key(df: DataFrame) -> Sequence[str]:
    """Return the unique key columns of a working table, for use as tie-breakers."""
    return MERGED_TIE_BREAK if "change_id" in df.columns else ("row_no",)


def priority_order(
    measure: str = "trx_count",
    tie_break: Sequence[str] = ("row_no",),
    later_wins: bool = False,
) -> list[SortKey]:
    """Order by ``measure`` descending with nulls last, then ``tie_break`` ascending (descending if ``later_wins``)."""
    direction = highest_first if later_wins else lowest_first
    return [highest_first(measure), *map(direction, tie_break)]


def sort_columns(order: Order) -> list[Column]:
    return [F.expr(str(term)) for term in order]


def require_integer_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``TypeError`` for non-integer columns, which would be silently truncated when ranking."""
    invalid_cols = [
        field.name
        for field in df.select(*columns).schema
        if not isinstance(field.dataType, IntegralType)
    ]
    if invalid_cols:
        raise TypeError(
            f"only integer columns can be ranked on, not: {', '.join(invalid_cols)}"
        )


def at_or_before(order: Sequence[SortKey], key: Key) -> str:
    """Build a SQL predicate for rows that sort at or before ``key``."""
    condition = "true"
    for term, key_part in zip(reversed(order), reversed(key), strict=True):
        condition = f"{term.below(key_part)} OR ({term.between(key_part, key_part)} AND ({condition}))"
    return condition


def key_struct(order: Order) -> str:
    return (
        "struct(" + ", ".join(f"{term} AS k{i}" for i, term in enumerate(order)) + ")"
    )


def key_array(df: DataFrame, order: Order, keys: Sequence[Sequence]) -> Column:
    """Convert sort keys to an array of structs. Spark constant-folds the JSON into a single literal."""
    key_type = df.selectExpr(key_struct(order)).schema[0].dataType
    keys_json = json.dumps(
        [dict(zip(key_type.names, key, strict=True)) for key in keys]
    )
    return from_json(lit(keys_json), ArrayType(key_type))


def with_preceding_key_count(
    df: DataFrame, order: Order, sorted_keys: Column, num_keys: int, name: str
) -> DataFrame:
    """Add the number of ``sorted_keys`` that precede each row, using a binary search with one projection per step."""
    search_df = df.withColumns(
        {"_key": F.expr(key_struct(order)), "_keys": sorted_keys, "_before": lit(0)}
    )
    for bit in reversed(range(num_keys.bit_length())):
        step = f"if(_key > get(_keys, _before + {(1 << bit) - 1}), {1 << bit}, 0)"
        search_df = search_df.withColumn("_before", F.expr(f"_before + {step}"))
    return search_df.withColumn(name, col("_before")).drop("_key", "_keys", "_before")


def band(expr: str, resolution: int) -> str:
    """Build SQL that maps an integer to a logarithmic bin. Values below ``resolution`` get separate bins.

    Binning preserves order and covers the full 64-bit range in fewer than ``88 * resolution`` bins, so the
    histogram size is bounded regardless of the data distribution.
    """
    return f"bigint(sign({expr}) * ln(1 + abs(double({expr}))) * {resolution})"
