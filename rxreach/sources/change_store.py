"""Store for the latest correction per provider, backed by a directory of plain Parquet tables.

A commit normally writes only its own batch. Every ``BATCHES_PER_COMPACTION`` commits, the store is compacted
into one table to limit the number of parts that readers must merge. A commit becomes visible once its marker
file exists, and it only writes to a part that the current snapshot does not use, so a job that fails mid-write
leaves the snapshot intact. Selecting the latest change is insensitive to duplicates and ordering, so replaying
a batch is idempotent. A store supports only one writer at a time.
"""

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession

from rxreach.filesystem import exists, touch
from rxreach.operators.changes import normalize_corrections, get_latest_corrections
from rxreach.operators.joins import create_local_table
from rxreach.schemas import TABLE_SCHEMAS
from rxreach.sources.sinks import write_table

# Part of the storage layout: an existing store must be read with the same value it was written with.
BATCHES_PER_COMPACTION = 16


class ChangeStore:
    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def _additions(self) -> int:
        """Count the commits. Marker IDs are contiguous, so an exponential search avoids a directory listing."""

        def is_missing(commit_id: int) -> bool:
            return not exists(self._spark, f"{self._folder}/commits/{commit_id}")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_missing)

    def _part(self, commit_id: int) -> str:
        cycle, offset = divmod(commit_id, BATCHES_PER_COMPACTION)
        return (
            f"{self._folder}/batch-{offset}"
            if offset
            else f"{self._folder}/compacted-{cycle % 2}"
        )

    def _current_parts(self, num_commits: int) -> list[str]:
        last_compaction = (
            max(num_commits - 1, 0) // BATCHES_PER_COMPACTION * BATCHES_PER_COMPACTION
        )
        return [
            self._part(commit_id) for commit_id in range(last_compaction, num_commits)
        ]

    def add(self, changes: DataFrame, commit_id: int | None = None) -> DataFrame:
        """Commit a batch from the correction feed and return the normalized rows that have a provider ID.

        Streaming callers pass their batch ID as ``commit_id``, so a replay overwrites the same commit and the snapshot
        before the latest batch remains readable.
        """
        commit_id = self._additions() if commit_id is None else commit_id
        corrections = normalize_corrections(changes)
        entries_to_compact = self.entries(
            0 if commit_id % BATCHES_PER_COMPACTION else commit_id
        )
        write_table(
            get_latest_corrections(corrections.unionByName(entries_to_compact)),
            self._part(commit_id),
        )
        touch(self._spark, f"{self._folder}/commits/{commit_id}")
        return corrections

    def entries(self, num_commits: int | None = None) -> DataFrame:
        """Read the corrections as of ``num_commits`` commits (default: all). A provider may appear once per part."""
        part_paths = self._current_parts(
            self._additions() if num_commits is None else num_commits
        )
        empty_df = normalize_corrections(
            create_local_table(self._spark, [], TABLE_SCHEMAS["prescriber_changes"])
        )
        return (
            self._spark.read.schema(empty_df.schema).parquet(*part_paths)
            if part_paths
            else empty_df
        )

    def latest(self) -> DataFrame:
        """Return each provider's latest correction. Deletes remain as tombstones so older changes cannot undo them."""
        num_commits = self._additions()
        entries = self.entries(num_commits)
        return (
            get_latest_corrections(entries)
            if len(self._current_parts(num_commits)) > 1
            else entries
        )
