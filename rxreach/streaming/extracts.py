"""Streaming jobs that process raw extract files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from rxreach.config import STANDARD_RULES, CleaningRules
from rxreach.functions.arithmetic import share, total
from rxreach.operators.cleaning import (
    clean_prescribers,
    filter_specialties,
    with_working_columns,
)
from rxreach.session import SHUFFLE_PARTITIONS, changed_settings
from rxreach.sources.sinks import read_result_table, write_table
from rxreach.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    RunningStream,
    read_parquet_stream,
    start,
)

# Keep this low: each state partition writes a file per batch, and the config allows only about a dozen markets.
MARKET_STATE_PARTITIONS = 4


def clean_arrivals(
    spark: SparkSession,
    source: str,
    output: str,
    rules: CleaningRules = STANDARD_RULES,
    pace: Pace = AVAILABLE_NOW,
) -> RunningStream:
    """Clean incoming extract rows and append them to ``prescribers`` in a stateless, exactly-once stream."""
    cleaned_df = clean_prescribers(
        read_parquet_stream(spark, source, "provider_extract", pace), rules
    )
    path = f"{output}/prescribers"
    writer = cleaned_df.writeStream.format("parquet").option("path", path)
    return start(
        writer, output, pace, lambda: read_result_table(spark, path, cleaned_df.schema)
    )


def market_totals(
    extract: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Aggregate TRx and count providers with and without a claim count, by region and specialty (batch or stream)."""
    markets = with_working_columns(filter_specialties(extract, rules), rules).groupBy(
        "region", "specialty"
    )
    return markets.agg(
        expr("count(trx_count) AS hcp_count"),
        expr("count_if(trx_count IS NULL) AS suppressed_count"),
        total("trx_count").alias("total_trx"),
        share(F.sum("trx_count"), count("trx_count")).alias("avg_trx"),
    )


def track_market_totals(
    spark: SparkSession,
    source: str,
    output: str,
    rules: CleaningRules = STANDARD_RULES,
    pace: Pace = AVAILABLE_NOW,
) -> RunningStream:
    """Overwrite ``market_totals`` after each batch. The streaming state holds one row per market."""
    totals = market_totals(
        read_parquet_stream(spark, source, "provider_extract", pace), rules
    )
    path = f"{output}/market_totals"
    writer = totals.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: write_table(batch_df, path)
    )
    with changed_settings(spark, {SHUFFLE_PARTITIONS: str(MARKET_STATE_PARTITIONS)}):
        return start(
            writer, output, pace, lambda: read_result_table(spark, path, totals.schema)
        )
