"""Shared streaming utilities: file sources, query startup, state store configuration and deduplication."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rxreach.filesystem import is_file, require_path
from rxreach.schemas import TABLE_SCHEMAS
from rxreach.session import changed_settings

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Micro-batch settings: trigger every ``interval`` until stopped, or use ``availableNow`` if it is unset."""

    interval: str | None = None
    files_per_batch: int = 10_000


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to finish or be stopped, then return its output table."""
        self.query.awaitTermination()
        return self.read()


def read_parquet_stream(
    spark: SparkSession, source: str, table: str, trigger: Pace
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using the declared schema of ``table``."""
    require_path(spark, source)
    if is_file(spark, source):
        # The file source only accepts directories and globs, so wrap the file name in a glob.
        directory, separator, file_name = source.rpartition("/")
        source = f"{directory}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxFilesPerTrigger", trigger.files_per_batch
    )
    # The default maxFileAge would skip files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(source)


def start(
    writer: DataStreamWriter, output: str, trigger: Pace, read: Callable[[], DataFrame]
) -> RunningStream:
    configured_writer = (
        writer.trigger(processingTime=trigger.interval)
        if trigger.interval
        else writer.trigger(availableNow=True)
    )
    return RunningStream(
        configured_writer.option("checkpointLocation", f"{output}/checkpoint").start(),
        read,
    )


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use the RocksDB state store for streams started in this context, without overriding existing session settings."""
    missing_conf = {
        key: value
        for key, value in _ROCKSDB_STATE_STORE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    return changed_settings(spark, missing_conf)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial aggregation combines them
    before the shuffle. ``current_timestamp`` is constant within a micro-batch, so an updated row is new if and only
    if its first-seen and last-seen timestamps are equal.
    """
    grouped = stream_df.withColumn("_seen", current_timestamp()).groupBy(
        *stream_df.columns
    )
    seen_times_df = grouped.agg(
        F.min("_seen").alias("_first"), F.max("_seen").alias("_last")
    )
    return seen_times_df.where("_first = _last").drop("_first", "_last")
