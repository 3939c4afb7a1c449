"""Assign row numbers based on each row's position in its source file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit

from rxreach.operators.joins import join_by_size
from rxreach.operators.running import with_summary_running_sums
from rxreach.scratch import stage

_SPLIT = ["_file", "_split"]
ORIGIN = [*_SPLIT, "_place"]


def with_source_metadata(df: DataFrame) -> DataFrame:
    """Add the file path, split offset and a row ID that is consecutive within each split to a file scan."""
    split_exprs = [
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _split",
    ]
    return df.selectExpr("*", *split_exprs, "monotonically_increasing_id() AS _place")


def with_file_order(
    spark: SparkSession, rows: DataFrame, name: str, size: str | None = None
) -> DataFrame:
    """Add a 1-based row number, ordered by file path and then by position within the file.

    ``rows`` must contain every row from ``with_source_metadata``, though columns may have been parsed or pruned. The
    source metadata columns are replaced by ``_opens_file``. Large files are still read in parallel splits, and the
    numbering does not depend on split boundaries. Rows are staged once with their position in the split; per-split
    row counts then convert those positions to global row numbers without shuffling the rows.

    ``size`` names a column in which the reader has stored each split's row count on its last row, and null elsewhere.
    Parquet predicate pushdown can then skip to those rows, avoiding another full scan to count them.
    """
    staged_df = stage(rows).read_by(spark).frame
    if size:
        last_rows = staged_df.where(isnotnull(size))
        staged_df = staged_df.drop(size)
        split_counts = last_rows.selectExpr(
            *_SPLIT, f"{size} AS _rows", f"_place - {size} + 1 AS _first"
        )
    else:
        split_counts = staged_df.groupBy(*_SPLIT).agg(
            expr("count(*) AS _rows"), expr("min(_place) AS _first")
        )
    # A constant grouping key lets the running sum take a single pass when the split table is small enough to broadcast.
    splits = stage(split_counts.withColumn("_all", lit(True)))
    cumulative_counts = with_summary_running_sums(
        splits, _SPLIT, {"_through": col("_rows")}, ["_all"]
    )
    offsets = cumulative_counts.selectExpr(
        *_SPLIT, "_first", "_through - _rows AS _before"
    )
    numbered_df = join_by_size(
        staged_df, offsets, _SPLIT, splits.size_in_bytes
    ).selectExpr(
        f"_before + _place - _first + 1 AS {name}",
        "*",
        "_split = 0 AND _place = _first AS _opens_file",
    )
    return numbered_df.drop(*_SPLIT, "_place", "_first", "_before")
