"""Apply a change feed of corrections to the working table.

For each provider, the change with the latest effective time wins, regardless of arrival time. The result does not
depend on duplicates, ordering or batching, so merges and streams are idempotent and safe to replay.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from rxreach.config import WAREHOUSE_POLICY, TierPolicy
from rxreach.operators.joins import join_lookup, union_tables
from rxreach.operators.ordering import MERGED_TIE_BREAK
from rxreach.operators.segmentation import with_tiers
from rxreach.schemas import WORKING_COLUMNS
from rxreach.scratch import stage

VALUE_COLUMNS = [column for column in WORKING_COLUMNS if column != "hcp_id"]


def normalize_corrections(changes: DataFrame) -> DataFrame:
    """Drop changes with a null ``hcp_id``, add ``is_deleted`` and null out the value columns of deletes."""
    return changes.where("hcp_id IS NOT NULL").selectExpr(
        "hcp_id",
        "unix_micros(changed_at) AS changed_micros",
        "change_id",
        "change_kind = 'delete' AS is_deleted",
        *[
            f"if(change_kind = 'delete', NULL, {column}) AS {column}"
            for column in VALUE_COLUMNS
        ],
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each provider. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = [
        column for column in VALUE_COLUMNS if column in corrections.columns
    ]
    correction = struct("changed_micros", "change_id", "is_deleted", *value_columns)
    return (
        corrections.groupBy("hcp_id")
        .agg(F.max(correction).alias("latest"))
        .select("hcp_id", "latest.*")
    )


def apply_corrections(prescribers: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Merge the latest corrections into the working table, adding the ``change_id`` that produced each row, if any.

    An upsert replaces all of a provider's rows with one row that keeps the lowest ``row_no``; a delete removes them.
    ``latest_df`` is read twice and should be materialised. Working columns that it lacks are omitted.
    """
    flagged = join_lookup(
        prescribers, latest_df.selectExpr("hcp_id", "true AS _corrected"), ["hcp_id"]
    )
    unchanged = flagged.where("_corrected IS NULL")
    first_row_numbers = (
        flagged.where("_corrected")
        .groupBy("hcp_id")
        .agg(F.min("row_no").alias("row_no"))
    )
    upserts = latest_df.where("NOT is_deleted").join(
        first_row_numbers, "hcp_id", "left"
    )
    columns = [column for column in WORKING_COLUMNS if column in latest_df.columns]
    return union_tables(
        [unchanged, upserts.select(*MERGED_TIE_BREAK, *columns)]
    ).select(*MERGED_TIE_BREAK, *columns)


def tier_after_corrections(
    prescribers: DataFrame,
    latest_df: DataFrame,
    keep: list[str],
    policy: TierPolicy = WAREHOUSE_POLICY,
) -> DataFrame:
    """Apply the corrections and assign tiers. Only the sort keys and ``keep`` are staged for the tiering passes."""
    merged = apply_corrections(prescribers, latest_df).select(
        *keep, "trx_count", *MERGED_TIE_BREAK
    )
    return with_tiers(stage(merged).frame, policy)


def tier_moves(
    prescribers: DataFrame, changes: DataFrame, policy: TierPolicy = WAREHOUSE_POLICY
) -> DataFrame:
    """Return the providers whose best tile differs after merging ``changes``, whether or not they were corrected."""
    latest_df = stage(get_latest_corrections(normalize_corrections(changes))).frame
    before = with_tiers(prescribers, policy).selectExpr(
        "hcp_id", "volume_tile AS old_tile"
    )
    corrected = tier_after_corrections(prescribers, latest_df, ["hcp_id"], policy)
    after = corrected.selectExpr("hcp_id", "volume_tile AS new_tile")
    return (
        union_tables([before, after, latest_df.select("hcp_id", "change_id")])
        .where("hcp_id IS NOT NULL")
        .groupBy("hcp_id")
        .agg(
            expr("min(old_tile) AS old_tile"),
            expr("min(new_tile) AS new_tile"),
            expr("count(change_id) > 0 AS has_change"),
        )
        .where("NOT old_tile <=> new_tile")
    )
