"""Maintain tier counts incrementally as corrections arrive, without rebuilding the working table.

The state holds provider counts by region and TRx value. Each batch applies the delta between the affected
providers' rows before and after its corrections. The counts determine the tier of every TRx value except those
on a tier boundary, so only those few values require row-level reads.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from rxreach.config import TierPolicy
from rxreach.filesystem import exists
from rxreach.functions.sql_text import any_of, literal
from rxreach.operators.changes import apply_corrections, get_latest_corrections
from rxreach.operators.joins import join_lookup, filter_by_keys
from rxreach.operators.ordering import MERGED_TIE_BREAK, highest_first
from rxreach.operators.running import with_summary_running_sums
from rxreach.operators.segmentation import with_tier_columns
from rxreach.operators.selection import select_keys, with_range_ids
from rxreach.operators.tiling import tile_end_positions, tile_order
from rxreach.scratch import Staged, stage
from rxreach.sources.change_store import ChangeStore
from rxreach.sources.sinks import write_table

_CELL_COLUMNS = ["region", "trx_count"]
_KEY_COLUMNS = [*_CELL_COLUMNS, *MERGED_TIE_BREAK]


def _materialize(df: DataFrame, path: str) -> DataFrame:
    if exists(df.sparkSession, f"{path}/_SUCCESS"):
        return df.sparkSession.read.schema(df.schema).parquet(path)
    return write_table(df, path).frame


def _stage_distinct_hcp_ids(df: DataFrame) -> Staged:
    return stage(df.select("hcp_id").where("hcp_id IS NOT NULL").distinct())


class TierStateStore:
    """Tier state stored under ``state_dir``. Each batch derives its state from the previous one, so replay is safe.

    The working table's key columns are materialized once, sorted by ID and by TRx, to enable data skipping for
    lookups on either column. A restarted stream reuses these copies.
    """

    def __init__(self, prescribers: DataFrame, state_dir: str):
        keys_df = prescribers.select("row_no", "hcp_id", *_CELL_COLUMNS)
        self._folder = state_dir
        self._store = ChangeStore(prescribers.sparkSession, f"{state_dir}/corrections")
        self._by_id = _materialize(
            keys_df.sortWithinPartitions("hcp_id"), f"{state_dir}/delivered_by_id"
        )
        self._by_trx = _materialize(
            self._by_id.sortWithinPartitions("trx_count"),
            f"{state_dir}/delivered_by_trx",
        )
        counts_df = self._by_trx.groupBy(*_CELL_COLUMNS).agg(
            count("*").alias("provider_rows")
        )
        self._delivered = _materialize(counts_df, f"{state_dir}/delivered_counts")

    def _counts(self, num_batches: int) -> DataFrame:
        reader = self._delivered.sparkSession.read.schema(self._delivered.schema)
        return (
            reader.parquet(f"{self._folder}/counts-{num_batches % 2}")
            if num_batches
            else self._delivered
        )

    def _rows_of(self, hcp_ids: Staged, num_batches: int) -> DataFrame:
        """Return the given providers' rows after applying the first ``num_batches`` batches."""
        corrections_df = self._store.entries(num_batches).drop(
            "hcp_name", "specialty", "nrx_count"
        )
        latest_df = stage(
            get_latest_corrections(filter_by_keys(corrections_df, hcp_ids))
        ).frame
        return apply_corrections(filter_by_keys(self._by_id, hcp_ids), latest_df)

    def take_in(self, changes_df: DataFrame, batch_id: int) -> None:
        hcp_ids = _stage_distinct_hcp_ids(self._store.add(changes_df, batch_id))
        before_df = self._rows_of(hcp_ids, batch_id).select(*_CELL_COLUMNS, lit(-1))
        after_df = self._rows_of(hcp_ids, batch_id + 1).select(*_CELL_COLUMNS, lit(1))
        grouped = (
            self._counts(batch_id)
            .union(before_df)
            .union(after_df)
            .groupBy(*_CELL_COLUMNS)
        )
        counts_df = grouped.agg(F.sum("provider_rows").alias("provider_rows")).where(
            "provider_rows > 0"
        )
        write_table(counts_df, f"{self._folder}/counts-{(batch_id + 1) % 2}")

    def _rows_where(self, condition: str, num_batches: int) -> DataFrame:
        """Return the rows matching a TRx condition after applying the first ``num_batches`` batches."""
        corrections_df = self._store.entries(num_batches)
        base_df = self._by_trx.where(condition)
        changed_ids_df = (
            filter_by_keys(corrections_df, _stage_distinct_hcp_ids(base_df))
            .selectExpr("hcp_id", "true AS changed")
            .distinct()
        )
        unchanged_df = join_lookup(base_df, changed_ids_df, ["hcp_id"]).where(
            "changed IS NULL"
        )
        corrected_df = self._rows_of(
            _stage_distinct_hcp_ids(corrections_df.where(condition)), num_batches
        ).where(condition)
        return corrected_df.unionByName(unchanged_df, allowMissingColumns=True).select(
            *_KEY_COLUMNS
        )

    def tier_totals(self, num_batches: int, policy: TierPolicy) -> DataFrame:
        """Return the tiered table after ``num_batches`` batches, pre-aggregated for use in summaries."""
        counts_df = self._counts(num_batches)
        trx_histogram = stage(
            counts_df.groupBy("trx_count").agg(F.sum("provider_rows").alias("size")),
            all=F.sum("size"),
        )
        tile_ends = tile_end_positions(
            trx_histogram.totals["all"], policy.tier_count, policy.method
        )
        cumulative_df = with_summary_running_sums(
            trx_histogram, [highest_first("trx_count")], {"through": col("size")}
        )
        boundary_groups = cumulative_df.where(
            any_of(f"{end} BETWEEN through - size + 1 AND through" for end in tile_ends)
        ).collect()
        boundary_condition = any_of(
            f"trx_count <=> {literal(group.trx_count)}" for group in boundary_groups
        )

        def get_rank_in_boundary_rows(end: int) -> int:
            return sum(
                min(max(end - group.through + group.size, 0), group.size)
                for group in boundary_groups
            )

        boundary_rows_df = stage(
            self._rows_where(boundary_condition, num_batches).withColumn(
                "provider_rows", expr("1L")
            )
        ).frame
        sort_order = tile_order(policy.method, tie_break=MERGED_TIE_BREAK)
        boundary_keys = select_keys(
            boundary_rows_df,
            sort_order,
            lambda _: [get_rank_in_boundary_rows(end) for end in tile_ends],
        ).boundaries
        combined_df = boundary_rows_df.unionByName(
            counts_df.where(f"NOT ({boundary_condition})"), allowMissingColumns=True
        )
        tiered_df = with_tier_columns(
            with_range_ids(combined_df, sort_order, boundary_keys, "volume_tile"),
            policy,
        )
        total_exprs = [
            f"provider_rows * {column} AS {column}"
            for column in ("trx_count", "monthly_visit_target")
        ]
        return tiered_df.selectExpr(
            "region", "volume_tile", "provider_rows", *total_exprs
        )
