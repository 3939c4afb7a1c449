"""Readers for the input tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from rxreach.config import STANDARD_RULES, CleaningRules
from rxreach.filesystem import exists, require_path
from rxreach.schemas import (
    SOURCE_COLUMNS,
    TABLE_SCHEMAS,
    WORKING_COLUMNS,
    require_columns,
    cast_to_schema,
)
from rxreach.scratch import stage
from rxreach.sources.csv_tables import read_prescribers_csv

# The state lookup is embedded in the query plan, so it must stay small.
MAX_STATES = 10_000


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_with_declared_schema(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Read a Parquet file or directory and cast it to the schema declared for ``table_name``.

    Raises if the table or a required column is missing. For the wide extract, only the source columns used
    in cleaning are required here.
    """
    require_path(spark, path)
    required_columns = (
        ["row_no", *SOURCE_COLUMNS]
        if table_name == "provider_extract"
        else TABLE_SCHEMAS[table_name].names
    )
    return cast_to_schema(
        require_columns(spark.read.parquet(path), required_columns, path),
        TABLE_SCHEMAS[table_name],
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` with its declared schema."""
    return read_with_declared_schema(
        spark, table_path(data_dir, table_name), table_name
    )


def read_cleaning_rules(
    spark: SparkSession, data_dir: str, rules: CleaningRules = STANDARD_RULES
) -> CleaningRules:
    """Return a copy of ``rules`` with the state lookup loaded from the ``state_regions`` table."""
    states = (
        read_table(spark, data_dir, "state_regions")
        .select("state_code", "region")
        .take(MAX_STATES + 1)
    )
    if len(states) > MAX_STATES:
        raise ValueError(f"state_regions has more than {MAX_STATES} rows")
    return replace(rules, state_regions=dict(sorted(states)))


def _is_parquet(spark: SparkSession, path: str) -> bool:
    return path.rstrip("/").endswith(".parquet") or exists(spark, f"{path}/*.parquet")


def load_prescribers(
    spark: SparkSession, source: DataFrame | str, multiline: bool = True
) -> DataFrame:
    """Load the working table for ranking from a DataFrame, a Parquet path or a CSV path.

    Ties are broken by ``row_no``, then by ``change_id`` in a merged table. If the source has no ``row_no``, it is
    derived from the stored row order. CSV is parsed once into a scratch table, because ranking scans the key columns
    several times. Pass ``multiline=False`` if no field contains a line break, so files can be split across tasks.
    """
    if isinstance(source, str):
        require_path(spark, source)
        if not _is_parquet(spark, source):
            return stage(read_prescribers_csv(spark, source, multiline=multiline)).frame
        source = spark.read.parquet(source)
    df = cast_to_schema(
        require_columns(source, WORKING_COLUMNS, "the working table"),
        TABLE_SCHEMAS["prescribers"],
    )
    if "row_no" in df.columns:
        return df
    return stage(df.select(monotonically_increasing_id().alias("row_no"), "*")).frame
