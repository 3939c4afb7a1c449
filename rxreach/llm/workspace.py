"""Staging and lookup helpers for the intermediate tables of corpus jobs."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from rxreach.operators.joins import join_by_size
from rxreach.operators.ordering import band
from rxreach.scratch import Staged, stage
from rxreach.session import changed_settings

BROADCAST_BYTES = 32 * 2**20
BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_WRITE_SETTINGS = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures a limit.

    The setting is not restored, because results are evaluated lazily after an operator returns. It does not affect
    the results.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def save(frame: DataFrame, **totals: Column) -> Staged:
    """Materialize ``frame`` as a compressed scratch table, with skew join optimization enabled."""
    limit_arrow_batch_size(frame.sparkSession)
    with changed_settings(frame.sparkSession, _WRITE_SETTINGS):
        return stage(frame, **totals)


def join_saved(
    df: DataFrame, lookup: Staged, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a staged lookup table, broadcasting it if its measured size is small and salting hot keys otherwise."""
    return join_by_size(df, lookup.frame, join_keys, lookup.size_in_bytes, how)


def collect_frequent_entries(
    df: DataFrame, entry_bytes: Column, max_bytes: int = BROADCAST_BYTES
) -> pa.Table:
    """Collect the rows with the highest ``count``, in descending order, up to a total size of ``max_bytes``.

    Word and n-gram frequencies are so skewed that this subset serves most lookups without a shuffle, including those
    for all hot keys. The remaining lookups require a join against the full table.
    """
    banded = df.where("count > 1").withColumn("band", expr(band("count", 16)))
    min_band, total_bytes = None, 0
    for band_id, band_bytes in sorted(
        banded.groupBy("band").agg(F.sum(entry_bytes)).collect(), reverse=True
    ):
        total_bytes += band_bytes
        if total_bytes > max_bytes:
            break
        min_band = band_id
    frequent_entries = banded.where(
        lit(False) if min_band is None else col("band") >= min_band
    )
    return (
        frequent_entries.drop("band")
        .toArrow()
        .sort_by([("count", "descending")])
        .drop_columns("count")
        .combine_chunks()
    )
