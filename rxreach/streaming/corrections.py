"""Streaming jobs for the correction feed, which contains late, out-of-order and duplicate changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from rxreach.config import WAREHOUSE_POLICY, TierPolicy
from rxreach.filesystem import exists, list_matching_paths, touch
from rxreach.functions.tiers import tile_by_cutoffs, visit_target
from rxreach.operators.changes import get_latest_corrections
from rxreach.operators.segmentation import with_tiers
from rxreach.operators.summaries import summarize_workload
from rxreach.scratch import scratch_scope
from rxreach.session import get_shuffle_partitions
from rxreach.sources.change_store import ChangeStore
from rxreach.sources.sinks import read_result_table, write_table
from rxreach.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    RunningStream,
    deduplicate_stream,
    read_parquet_stream,
    start,
    use_rocksdb_state_store,
)
from rxreach.streaming.workload import TierStateStore

SECONDS_PER_DAY = 86_400
LATE_THRESHOLD_MICROS = SECONDS_PER_DAY * 1_000_000

_DAILY_COUNTS = {
    "change_count": "count(change_id)",
    "delete_count": "count_if(is_delete)",
    "late_count": "count_if(is_late)",
    "provider_count": "count(hcp_id)",
}


def _read_change_stream(spark: SparkSession, source: str, pace: Pace) -> DataFrame:
    return read_parquet_stream(spark, source, "prescriber_changes", pace)


def _get_or_init_bucket_count(
    spark: SparkSession, output: str, requested_buckets: int | None
) -> int:
    """Return the bucket count, persisting it on the first run because a provider's bucket must never change."""
    if marker_paths := list_matching_paths(spark, f"{output}/_buckets-*"):
        return int(marker_paths[0].rpartition("-")[2])
    num_buckets = requested_buckets or get_shuffle_partitions(spark)
    touch(spark, f"{output}/_buckets-{num_buckets}")
    return num_buckets


def upsert_providers(
    spark: SparkSession,
    source: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
    buckets: int | None = None,
) -> RunningStream:
    """Upsert each provider's latest change into ``providers``, a plain Parquet table hash-partitioned by provider ID.

    Each batch is first committed to ``change_log``. Only the affected buckets are then rewritten from that log,
    so a replay also repairs any bucket left partially written by an interrupted run.
    """
    store = ChangeStore(spark, f"{output}/change_log")
    path = f"{output}/providers"
    bucket = pmod(
        F.hash("hcp_id"), lit(_get_or_init_bucket_count(spark, output, buckets))
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        affected_buckets = [
            bucket_id
            for (bucket_id,) in store.add(batch_df).select(bucket).distinct().collect()
        ]
        latest_df = get_latest_corrections(
            store.entries().where(bucket.isin(affected_buckets))
        ).drop("changed_micros")
        writer = (
            latest_df.withColumn("bucket", bucket)
            .repartition("bucket")
            .write.partitionBy("bucket")
        )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            path
        )

    schema = store.entries(0).drop("changed_micros").schema
    writer = _read_change_stream(spark, source, pace).writeStream.foreachBatch(
        upsert_batch
    )
    return start(
        writer,
        output,
        pace,
        lambda: read_result_table(spark, path, schema).drop("bucket"),
    )


def track_regional_workload(
    prescribers: DataFrame,
    source: str,
    output: str,
    policy: TierPolicy = WAREHOUSE_POLICY,
    pace: Pace = AVAILABLE_NOW,
) -> RunningStream:
    """Overwrite ``regional_workload`` after each batch, with tiers based on ``prescribers`` and all corrections so far.

    A single correction can shift a tier boundary and reassign providers in any region. ``TierStateStore`` tracks
    this using counts, so each batch reads only its own providers and those tied at a boundary.
    """
    spark = prescribers.sparkSession
    path = f"{output}/regional_workload"
    changes = _read_change_stream(spark, source, pace)
    state_store = TierStateStore(prescribers, f"{output}/ledger")

    def write_workload(num_batches: int) -> DataFrame:
        with scratch_scope():
            return write_table(
                summarize_workload(
                    state_store.tier_totals(num_batches, policy), ["region"], policy
                ),
                path,
            ).frame

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            state_store.take_in(batch_df, batch_id)
        write_workload(batch_id + 1)

    writer = changes.writeStream.foreachBatch(process_batch)
    return start(
        writer,
        output,
        pace,
        lambda: spark.read.parquet(path) if exists(spark, path) else write_workload(0),
    )


def _load_or_compute_tier_cutoffs(
    prescribers: DataFrame, path: str, policy: TierPolicy
) -> list[int | None]:
    """Return the minimum TRx of each tier except the last. Cutoffs are persisted so a restarted stream reuses them."""
    spark = prescribers.sparkSession
    if exists(spark, f"{path}/_SUCCESS"):
        cutoffs_df = spark.read.parquet(path)
    else:
        tiers = with_tiers(prescribers, policy).groupBy("volume_tile")
        cutoffs_df = write_table(
            tiers.agg(F.min("trx_count").alias("min_trx")), path
        ).frame
    min_trx_by_tile = dict(cutoffs_df.collect())
    return [min_trx_by_tile.get(tile) for tile in policy.tiles[:-1]]


def score_provisional_tiers(
    prescribers: DataFrame,
    source: str,
    output: str,
    policy: TierPolicy = WAREHOUSE_POLICY,
    pace: Pace = AVAILABLE_NOW,
) -> RunningStream:
    """Append deduplicated upserts to ``provisional_tiers``, assigning tiles from the last full run's TRx cutoffs."""
    spark = prescribers.sparkSession
    path = f"{output}/provisional_tiers"
    tile = tile_by_cutoffs(
        col("trx_count"),
        _load_or_compute_tier_cutoffs(prescribers, f"{output}/cutoffs", policy),
    )
    upserts = _read_change_stream(spark, source, pace).where(
        "hcp_id IS NOT NULL AND change_kind <> 'delete'"
    )
    scored_df = (
        deduplicate_stream(upserts.select("change_id", "hcp_id", "trx_count"))
        .withColumn("provisional_tile", tile)
        .withColumn(
            "monthly_visit_target", visit_target(col("provisional_tile"), policy)
        )
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_table(batch_df, f"{path}/batch={batch_id}")

    writer = scored_df.writeStream.outputMode("update").foreachBatch(append_batch)
    with use_rocksdb_state_store(spark):
        return start(
            writer,
            output,
            pace,
            lambda: read_result_table(spark, path, scored_df.schema).drop("batch"),
        )


def _build_daily_facts(changes: DataFrame) -> DataFrame:
    """Expand each change into a change fact and a provider fact, each to be counted once per UTC date."""
    is_late = (
        f"unix_micros(received_at) - unix_micros(changed_at) > {LATE_THRESHOLD_MICROS}"
    )
    change_fact = f"change_id, change_kind = 'delete', {is_late}, NULL"
    provider_fact = "NULL, false, false, hcp_id"
    return changes.selectExpr(
        f"date_from_unix_date(int(floor(unix_seconds(changed_at) / {SECONDS_PER_DAY}))) AS change_date",
        f"stack(2, {change_fact}, {provider_fact}) AS (change_id, is_delete, is_late, hcp_id)",
    )


def monitor_daily_changes(
    spark: SparkSession, source: str, output: str, pace: Pace = AVAILABLE_NOW
) -> RunningStream:
    """Maintain exact daily counts of changes, deletes, late arrivals and distinct providers in ``daily_changes``.

    Facts are deduplicated first, so all four counts can be added to the previous batch's running totals.
    The totals alternate between two directories, so a replayed batch starts from the same previous totals.
    """
    path = f"{output}/daily_changes"
    schema = "change_date date, " + ", ".join(
        f"{name} bigint" for name in _DAILY_COUNTS
    )

    def update_daily_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy("change_date").agg(
            *[F.expr(f"{expr} AS {name}") for name, expr in _DAILY_COUNTS.items()]
        )
        if batch_id:
            previous_counts = batch_df.sparkSession.read.schema(schema).parquet(
                f"{output}/running-{(batch_id - 1) % 2}"
            )
            counts = (
                counts.union(previous_counts)
                .groupBy("change_date")
                .agg(*[F.sum(name).alias(name) for name in _DAILY_COUNTS])
            )
        write_table(write_table(counts, f"{output}/running-{batch_id % 2}").frame, path)

    facts = deduplicate_stream(
        _build_daily_facts(_read_change_stream(spark, source, pace))
    )
    writer = facts.writeStream.outputMode("update").foreachBatch(update_daily_counts)
    with use_rocksdb_state_store(spark):
        return start(
            writer, output, pace, lambda: read_result_table(spark, path, schema)
        )
