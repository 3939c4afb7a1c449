"""Read and write the working table and the target list as spreadsheet-compatible CSV.

Spark's defaults would corrupt this data: they escape quotes with backslashes, trim surrounding whitespace, split
records at line breaks inside names, and apply a declared schema by position instead of by name.
"""

import logging
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructField, StructType

from rxreach.config import NULL_TOKENS
from rxreach.filesystem import escape_glob, group_files_by_header, require_files
from rxreach.functions.sql_text import quoted
from rxreach.operators.joins import union_tables
from rxreach.schemas import (
    TABLE_SCHEMAS,
    TARGETS_SCHEMA,
    TEXT,
    WORKING_COLUMNS,
    WORKING_SCHEMA,
    cast_to_field_type,
    require_columns,
    normalize_column_names,
)
from rxreach.scratch import measured_write
from rxreach.sources.file_order import ORIGIN, with_file_order, with_source_metadata
from rxreach.sources.sinks import require_safe_to_overwrite

log = logging.getLogger(__name__)

# If unset, charToEscapeQuoteEscaping defaults to NUL, which the reader then drops from quoted fields.
_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

# Cap the file size because multiline CSV is not splittable: each file is read by a single task.
ROWS_PER_FILE = 2_000_000


def write_csv(frame: DataFrame, path: str) -> int:
    """Overwrite a directory of CSV files, each with a header, and return the row count.

    For a sorted DataFrame, reading the files in name order preserves the sort order.
    """
    require_safe_to_overwrite(frame.sparkSession, path)

    def write(df: DataFrame) -> None:
        writer = df.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE)
        writer.csv(
            path,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            **_CSV_OPTIONS,
        )

    row_count = measured_write(frame, write)["rows"]
    log.info("wrote %d rows to %s", row_count, path)
    return row_count


def _scan_csv(
    spark: SparkSession,
    paths: list[str],
    required_columns: Sequence[str],
    multiline: bool,
) -> DataFrame:
    """Read files that share a header, with all columns as strings. Empty fields are null unless quoted.

    A file with a mismatched header fails the scan instead of being read into the wrong columns.
    """
    # Spark also reads quoted empty strings as null unless nullValue is a sentinel that never occurs in the data.
    df = spark.read.csv(
        paths,
        multiLine=multiline,
        enforceSchema=False,
        nullValue=uuid.uuid4().hex,
        **_CSV_OPTIONS,
    )
    return require_columns(df, required_columns, paths[0])


def _group_files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Group the files at ``path`` by header line. Usually the whole directory forms one group."""
    groups = group_files_by_header(spark, spark.read.text(path).inputFiles()).values()
    return (
        [[escape_glob(unquote(file)) for file in files] for files in groups]
        if len(groups) > 1
        else [[path]]
    )


def _parse_column(field: StructField, null_tokens: Sequence[str]) -> Column:
    raw_value = col(quoted(field.name))
    tokens = null_tokens if field.dataType == TEXT else NULL_TOKENS
    return when(~raw_value.isin(list(tokens)), cast_to_field_type(raw_value, field))


def _parse_columns(
    raw_df: DataFrame, schema: StructType, null_tokens: Sequence[str]
) -> DataFrame:
    return raw_df.withColumns(
        {field.name: _parse_column(field, null_tokens) for field in schema}
    )


def write_prescribers(
    prescribers: DataFrame, path: str, keep: Sequence[str] = ()
) -> int:
    """Overwrite ``path`` with a CSV of the ``keep`` columns, then the six working columns. Return the row count."""
    require_columns(prescribers, WORKING_COLUMNS, "the working table")
    return write_csv(prescribers.select(*keep, *WORKING_COLUMNS), path)


def read_prescribers_csv(
    spark: SparkSession,
    path: str,
    null_tokens: Sequence[str] = NULL_TOKENS,
    multiline: bool = True,
) -> DataFrame:
    """Read the working table from a CSV file or directory, resolving columns by name and casting them to the schema.

    Column order and case may vary between files. A missing column or a malformed or fractional count fails
    the job. Extra columns are kept as strings.
    ``row_no`` is derived from the row order unless every file has it. Pass ``multiline=False`` for a very large
    file without embedded line breaks so that Spark can split it.
    """
    require_files(spark, path)
    raw_dfs = [
        normalize_column_names(
            with_source_metadata(_scan_csv(spark, files, WORKING_COLUMNS, multiline)),
            TABLE_SCHEMAS["prescribers"],
        )
        for files in _group_files_by_header(spark, path)
    ]
    if all("row_no" in df.columns for df in raw_dfs):
        return _parse_columns(
            union_tables(raw_dfs).drop(*ORIGIN),
            TABLE_SCHEMAS["prescribers"],
            null_tokens,
        )
    typed_df = _parse_columns(
        union_tables(raw_dfs).drop("row_no"), WORKING_SCHEMA, null_tokens
    )
    return with_file_order(spark, typed_df, "row_no").drop("_opens_file")


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read the CSV files of a single export, selecting and casting the columns in ``schema``."""
    require_files(spark, path)
    raw_df = _scan_csv(spark, [path], schema.names, multiline=True)
    return _parse_columns(raw_df, schema, null_tokens).select(
        *map(quoted, schema.names)
    )


def write_targets(ranked_targets: DataFrame, path: str) -> int:
    """Overwrite ``path`` with a CSV of the twelve target columns, preserving row order. Return the row count."""
    return write_csv(
        require_columns(ranked_targets, TARGETS_SCHEMA.names, "the target list").select(
            *TARGETS_SCHEMA.names
        ),
        path,
    )


def load_targets(
    spark: SparkSession, path: str, view_name: str = "hcp_targets"
) -> DataFrame:
    """Load an exported target list with all twelve columns typed and unchanged, and register it as a temp view."""
    targets = read_export(spark, path, TARGETS_SCHEMA, null_tokens=())
    targets.createOrReplaceTempView(view_name)
    return targets
