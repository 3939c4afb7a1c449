"""Parse raw extract files: wide CSV with one record per line and columns that vary between files.

Spark's CSV reader applies one header to a whole directory and does not detect lines with the wrong field
count once columns are pruned. The files are therefore read as text, and each line is joined to the header
of its own file. Files of any size are processed in parallel without shuffling their lines. After each file's
header is inspected, the text is scanned once and only the parsed source columns are materialized.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    url_decode,
    when,
)

from rxreach.config import NULL_TOKENS
from rxreach.filesystem import (
    absolute_uri,
    group_files_by_header,
    is_file,
    require_files,
)
from rxreach.operators.joins import join_by_size, create_local_table, filter_by_keys
from rxreach.schemas import (
    DOUBLE,
    EXTRACT_HEADERS,
    SOURCE_COLUMNS,
    TABLE_SCHEMAS,
    require_columns,
)
from rxreach.scratch import Staged, stage
from rxreach.sources.file_order import ORIGIN, with_file_order, with_source_metadata
from rxreach.sources.multiline import (
    FIELD_PATTERN,
    QUOTED_TEXT_PATTERN,
    RECORD_PATTERN,
    multiline_records,
)

_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"

REJECTED_COLUMNS = ["line_id", "file_name", "line_text", "reason"]
_NUMERIC_COLUMNS = [
    header.lower()
    for header, data_type in EXTRACT_HEADERS.items()
    if data_type == DOUBLE
]


def _relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return ``_file`` relative to ``folder``, so files with the same name in different subdirectories are distinct."""
    root = absolute_uri(spark, folder)
    prefix = (root.rpartition("/")[0] if is_file(spark, folder) else root) + "/"
    path = replace(col("_file"), lit(prefix))
    return when(
        path.contains("%"), url_decode(replace(path, lit("+"), lit("%2B")))
    ).otherwise(path)


def _get_header_lines(raw_df: DataFrame) -> DataFrame:
    """Return the first line of each input file as ``_file, line_text``."""
    files_by_header = group_files_by_header(raw_df.sparkSession, raw_df.inputFiles())
    groups = create_local_table(
        raw_df.sparkSession,
        files_by_header.items(),
        "header string, files array<string>",
    )
    return groups.selectExpr("explode(files) AS _file", "header AS line_text")


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if a quote is unclosed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{RECORD_PATTERN}\z"), quoted_fields
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(
        regexp_replace(field, rf'\A"({QUOTED_TEXT_PATTERN})"', "$1"),
        lit('""'),
        lit('"'),
    )
    return when(field.startswith('"'), unquoted).otherwise(field)


def _with_columns_evaluated_once(
    df: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    """Add expensive columns via a single-row generator. A projection would be inlined into every downstream filter."""
    return df.select(
        "*",
        inline(array(struct(*[value.alias(name) for name, value in columns.items()]))),
    )


def _parse_header_layouts(headers: DataFrame, extras: Sequence[str]) -> DataFrame:
    """Replace each header's ``line_text`` with its field count, missing columns and column positions."""
    names = coalesce(
        transform(_split_fields(col("line_text")), _unquote_field), array()
    )
    positions = {
        header: array_position("names", header).cast("int")
        for header in [*EXTRACT_HEADERS, *extras]
    }
    missing_columns = [
        when(positions[header] == 0, header) for header in EXTRACT_HEADERS
    ]
    return headers.withColumn("names", names).select(
        *headers.drop("line_text").columns,
        size("names").alias("width"),
        concat_ws(",", *missing_columns).alias("missing_columns"),
        *[
            position.alias(f"place_of_{header.lower()}")
            for header, position in positions.items()
        ],
    )


def _with_field_values(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the named fields as string columns, plus a rejection ``reason`` for malformed lines."""
    split_df = _with_columns_evaluated_once(
        lines, {"fields": _split_fields(col("line_text"))}
    )
    # Repeating the array lookup in every unquoting branch, or using IN lists instead of a token array, would make
    # the generated method too large for the JVM to compile.
    fields_df = split_df.withColumns(
        {
            f"field_of_{name}": expr(f"get(fields, place_of_{name} - 1)")
            for name in names
        }
    )
    unquoted_fields = {name: _unquote_field(col(f"field_of_{name}")) for name in names}
    null_tokens = lit(list(NULL_TOKENS))
    values_df = _with_columns_evaluated_once(fields_df, unquoted_fields).withColumns(
        {
            name: when(~array_contains(null_tokens, col(name)), col(name))
            for name in names
        }
    )
    reason = (
        when(col("fields").isNull(), "unclosed_quote")
        .when(size("fields") != col("width"), "wrong_field_count")
        .when(
            reduce(
                or_, [~col(name).rlike(_DECIMAL_PATTERN) for name in _NUMERIC_COLUMNS]
            ),
            "bad_number",
        )
    )
    return values_df.withColumn("reason", reason)


def _parse_lines(
    lines: DataFrame,
    layouts: Staged,
    join_key: str,
    keep: list[str],
    extras: Sequence[str],
) -> DataFrame:
    """Return each line's ``keep`` columns, source columns and validation result. Only rejected lines keep raw text."""
    joined_df = join_by_size(lines, layouts.frame, [join_key], layouts.size_in_bytes)
    new_file_error = raise_error(
        concat(lit("this file arrived while the delivery was being read: "), join_key)
    )
    return _with_field_values(
        joined_df, [*SOURCE_COLUMNS, *map(str.lower, extras)]
    ).select(
        *keep,
        *map(str.lower, extras),
        "file_name",
        coalesce("missing_columns", new_file_error).alias("missing_columns"),
        *[
            col(header.lower()).try_cast(data_type)
            for header, data_type in EXTRACT_HEADERS.items()
        ],
        expr("line_text <> '' AS is_data"),
        expr(
            "if(reason IS NOT NULL AND missing_columns = '', line_text, NULL) AS line_text"
        ),
        "reason",
    )


@dataclass(frozen=True)
class ExtractFiles:
    """A delivery of raw extract files, parsed into accepted and rejected records.

    ``extras`` lists optional additional columns to load as strings, with their names lowercased.
    """

    headers: DataFrame
    lines: DataFrame
    extras: Sequence[str] = ()

    @classmethod
    def from_lines(cls, lines: DataFrame, extras: Sequence[str] = ()) -> "ExtractFiles":
        """Parse a table of ``line_id, file_name, line_text``. The lowest ``line_id`` in each file is its header."""
        columns = TABLE_SCHEMAS["extract_lines"].names
        lines = require_columns(lines, columns, "the line table").select(*columns)
        header_ids = stage(
            lines.groupBy("file_name")
            .agg(F.min("line_id").alias("line_id"))
            .select("line_id")
        )
        headers = filter_by_keys(lines, header_ids).withColumnRenamed(
            "line_id", "header_id"
        )
        layouts = stage(_parse_header_layouts(headers, extras))
        parsed_df = _parse_lines(
            lines, layouts, "file_name", ["line_id", "header_id"], extras
        )
        return cls(
            layouts.frame,
            parsed_df.withColumn("is_data", expr("is_data AND line_id <> header_id")),
            extras,
        )

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        multiline: bool = False,
        extras: Sequence[str] = (),
    ) -> "ExtractFiles":
        """Read a directory recursively, or a single file. Records are numbered from 1 across files in path order.

        With ``multiline``, quoted values may contain line breaks, and each file is read by a single task.
        """
        require_files(spark, folder)
        raw_df = spark.read.text(folder, recursiveFileLookup=True)
        layouts = stage(
            _parse_header_layouts(
                _get_header_lines(raw_df).withColumn(
                    "file_name", _relative_file_path(spark, folder)
                ),
                extras,
            )
        )
        if multiline:
            source_metadata = {
                "_split": lit(0),
                "_place": monotonically_increasing_id(),
            }
            lines = multiline_records(spark, folder).withColumns(source_metadata)
            keep = [*ORIGIN, "_records"]
        else:
            lines = with_source_metadata(raw_df).withColumnRenamed("value", "line_text")
            keep = ORIGIN
        parsed_df = _parse_lines(
            lines, layouts.read_by(lines.sparkSession), "_file", keep, extras
        )
        numbered_df = with_file_order(
            spark, parsed_df, "line_id", size="_records" if multiline else None
        )
        return cls(
            layouts.frame,
            numbered_df.withColumn("is_data", expr("is_data AND NOT _opens_file")),
            extras,
        )

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source: DataFrame | str,
        multiline: bool = False,
        extras: Sequence[str] = (),
    ) -> "ExtractFiles":
        """Load an extract from a directory, a single file, or a DataFrame of raw lines."""
        if isinstance(source, str):
            return cls.from_folder(spark, source, multiline, extras)
        return cls.from_lines(source, extras)

    @property
    def accepted_columns(self) -> list[str]:
        return ["line_id", "file_name", *SOURCE_COLUMNS, *map(str.lower, self.extras)]

    def records(self) -> DataFrame:
        """Return typed records from files with valid headers. Malformed records carry a ``reason`` and raw text."""
        data_lines = self.lines.where("is_data AND missing_columns = ''")
        return data_lines.select(*self.accepted_columns, "line_text", "reason")

    def accepted(self) -> DataFrame:
        return self.records().where("reason IS NULL").select(*self.accepted_columns)

    def rejected_lines(self) -> DataFrame:
        return self.records().where("reason IS NOT NULL").select(*REJECTED_COLUMNS)

    def refused_files(self) -> DataFrame:
        """Return the files whose header is missing a source column. None of their lines are loaded."""
        return self.headers.where("missing_columns <> ''").select(
            "file_name", "missing_columns"
        )

    def file_report(self) -> DataFrame:
        """Report missing columns and line counts per file. Lines in rejected files are not validated."""
        count_conditions = {
            "bad_width_lines": "reason IN ('unclosed_quote', 'wrong_field_count')",
            "bad_number_lines": "reason = 'bad_number'",
            "good_lines": "reason IS NULL",
        }
        return self.lines.groupBy("file_name", "missing_columns").agg(
            expr("count_if(is_data) AS data_lines"),
            *[
                expr(
                    f"if(missing_columns = '', count_if(is_data AND {condition}), NULL) AS {name}"
                )
                for name, condition in count_conditions.items()
            ],
        )
