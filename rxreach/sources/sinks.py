"""Output writers. Every write overwrites the previous result, so rerunning a job is idempotent."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructType

from rxreach.filesystem import (
    escape_glob,
    count_matches,
    exists,
    is_file,
    is_subpath,
    list_matching_paths,
)
from rxreach.operators.joins import create_local_table
from rxreach.scratch import measured_write
from rxreach.session import run_concurrently

log = logging.getLogger(__name__)

_OUTPUT_FILES_GLOB = "{part-*,row_status=*,_*,.*.crc}"


@dataclass(frozen=True)
class StoredTable:
    """The path and row count of a written table, with a DataFrame that reads it back."""

    path: str
    rows: int
    frame: DataFrame


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` is unused or contains only previous Spark output, so a typo cannot cause data loss."""
    if escape_glob(path) != path:
        raise ValueError(
            f"the output {path} has wildcard characters, so Spark could not read it back"
        )
    if is_file(spark, path) or count_matches(spark, f"{path}/*") > count_matches(
        spark, f"{path}/{_OUTPUT_FILES_GLOB}"
    ):
        raise FileExistsError(
            f"{path} holds files that are not an earlier result and will not be overwritten"
        )


def require_no_path_overlap(
    spark: SparkSession,
    sources: Iterable[DataFrame | str],
    folder: str,
    outputs: Iterable[str],
) -> None:
    """Raise if a job would overwrite an input, or write inside one so that the next run reads its own output.

    Each source is a path, a glob pattern or a DataFrame. For a DataFrame, its input files are checked.
    """
    output_paths = [f"{folder}/{name}".rstrip("/") for name in outputs]
    for source in sources:
        if is_path := isinstance(source, str):
            input_paths = {source, *list_matching_paths(spark, source)}
        else:
            input_paths = {
                unquote(file).rpartition("/")[0] for file in source.inputFiles()
            }
        for input_path, output_path in product(input_paths, output_paths):
            if is_subpath(spark, input_path, output_path):
                raise ValueError(
                    f"the input {input_path} lies inside the output {output_path}"
                )
            if is_path and is_subpath(spark, output_path, input_path):
                raise ValueError(
                    f"the output {output_path} lies inside the input {input_path}"
                )


def write_table(frame: DataFrame, path: str) -> StoredTable:
    """Overwrite a Parquet table, counting its rows as they are written."""
    spark = frame.sparkSession
    require_safe_to_overwrite(spark, path)
    row_count = measured_write(
        frame, lambda df: df.write.mode("overwrite").parquet(path)
    )["rows"]
    log.info("wrote %d rows to %s", row_count, path)
    return StoredTable(path, row_count, spark.read.schema(frame.schema).parquet(path))


def write_by_status(
    frame: DataFrame,
    path: str,
    status: Column,
    columns_by_status: Mapping[str, Sequence[str]],
) -> dict[str, StoredTable]:
    """Overwrite a ``<path>/row_status=<name>`` partition per ``columns_by_status`` key, in one pass over ``frame``."""
    spark = frame.sparkSession
    require_safe_to_overwrite(spark, path)

    def write(df: DataFrame) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy("row_status").parquet(path)

    count_exprs = {
        name: count_if(col("row_status") == name) for name in columns_by_status
    }
    row_counts = measured_write(
        frame.select("*", status.alias("row_status")), write, **count_exprs
    )

    def get_or_create_partition(name: str) -> StoredTable:
        partition_path = f"{path}/row_status={name}"
        schema = frame.select(*columns_by_status[name]).schema
        if not row_counts[name]:
            return write_table(create_local_table(spark, [], schema), partition_path)
        log.info("wrote %d rows to %s", row_counts[name], partition_path)
        return StoredTable(
            partition_path,
            row_counts[name],
            spark.read.schema(schema).parquet(partition_path),
        )

    return {name: get_or_create_partition(name) for name in columns_by_status}


def publish(folder: str, tables: Mapping[str, DataFrame]) -> dict[str, StoredTable]:
    """Overwrite ``<folder>/<name>`` for each table, running the writes concurrently."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = [
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_actions), strict=True))


def read_result_table(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a result table with the given schema, or return an empty DataFrame if it does not exist yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else create_local_table(spark, [], schema)
    )
