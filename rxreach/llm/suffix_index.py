"""A log-structured suffix array index for finding previously seen fixed-length substrings.

The index takes *passages*: text segments whose *windows* (substrings of that length) all have the same ``anchor``.
Identical windows must have the same anchor, so sharding by anchor gives independent shards of bounded size.

Each new batch gets one suffix array per shard, sorted by window-length prefix. It is merge-scanned against every
existing level, and its new windows form a new level. Two levels with the same number of batches are merged, like a
carry in a binary counter. After ``n`` batches there are at most ``log2(n) + 1`` levels, and each window has been
rewritten at most that many times.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from rxreach.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    pack_integers,
    concat_ranges,
    find_run_starts,
    unpack_integers,
)
from rxreach.llm.spans import SPAN_SCHEMA
from rxreach.llm.texts import KEY_COLUMNS
from rxreach.llm.workspace import save
from rxreach.operators.joins import create_local_table, union_tables
from rxreach.scratch import Staged

POSITION_COLUMNS = [*KEY_COLUMNS, "start"]
SCAN_SUFFIXES = 2048

_LEVEL_SCHEMA = "shard long, batches int, text binary, suffixes binary"
_STEP_SCHEMA = f"shard long, text binary, suffixes binary, {SPAN_SCHEMA}"


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array whose ``suffixes`` are offsets into ``text``, sorted by the ``length`` bytes at each offset."""

    text: bytes
    suffixes: np.ndarray
    length: int

    def _strings(self, width: int) -> np.ndarray:
        return np.ndarray(
            max(len(self.text) - width + 1, 0), f"S{width}", self.text, strides=1
        )

    @classmethod
    def of_first_occurrences(
        cls, text: bytes, offsets: np.ndarray, length: int
    ) -> "SuffixArray":
        """Build a suffix array from ``offsets``, keeping only the first occurrence of each distinct window."""
        unsorted = cls(text, offsets, length)
        # Presorting by the leading bytes as integers is fast, and leaves the full windows nearly sorted.
        offsets = offsets[
            np.argsort(unsorted._strings(8)[offsets].view(">u8").astype(np.uint64))
        ]
        windows = unsorted._strings(length)[offsets]
        order = np.argsort(windows, kind="stable")
        return cls(
            text,
            np.minimum.reduceat(offsets[order], find_run_starts(windows.take(order))),
            length,
        )

    def scan(self, other: "SuffixArray") -> tuple[np.ndarray, np.ndarray]:
        """For each suffix of ``other``, return its insertion point in this array and whether its window is present.

        The arrays are merge-scanned block by block, and only the current block's windows are materialized.
        """
        insertion_points = np.zeros(len(other.suffixes), np.int64)
        is_match = np.zeros(len(other.suffixes), bool)
        windows = self._strings(self.length)
        other_windows = other._strings(self.length)
        fence_keys = windows[self.suffixes[::64]]
        for start in range(
            0, len(insertion_points) if len(fence_keys) else 0, SCAN_SUFFIXES
        ):
            block = slice(start, start + SCAN_SUFFIXES)
            queries = other_windows[other.suffixes[block]]
            low, high = 64 * np.maximum(
                np.searchsorted(fence_keys, queries[[0, -1]], side="right") - [1, 0],
                [0, 1],
            )
            candidates = windows[self.suffixes[low:high]]
            indices = np.searchsorted(candidates, queries)
            insertion_points[block], is_match[block] = (
                low + indices,
                candidates.take(indices, mode="clip") == queries,
            )
        return insertion_points, is_match

    def without(self, other: "SuffixArray") -> "SuffixArray":
        return SuffixArray(self.text, self.suffixes[~other.scan(self)[1]], self.length)

    def merged(self, other: "SuffixArray") -> "SuffixArray":
        suffixes = np.insert(
            self.suffixes, self.scan(other)[0], other.suffixes + len(self.text)
        )
        return SuffixArray(self.text + other.text, suffixes, self.length)

    def compacted(self) -> "SuffixArray":
        """Return an equivalent suffix array that stores only the bytes covered by its windows."""
        coverage_deltas = np.zeros(len(self.text) + 1, np.int32)
        coverage_deltas[self.suffixes] += 1
        coverage_deltas[self.suffixes + self.length] -= 1
        covered = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0
        text = np.frombuffer(self.text, np.uint8)[covered].tobytes()
        return SuffixArray(
            text, np.cumsum(covered, dtype=np.int32)[self.suffixes] - 1, self.length
        )


def _index_batch(
    passages: pa.Table, levels: list[SuffixArray], length: int
) -> tuple[SuffixArray, pa.Table]:
    """Return a suffix array of the new windows, and the spans covered by duplicate windows."""
    passages = passages.sort_by([(name, "ascending") for name in POSITION_COLUMNS])
    passages = passages.take(
        find_run_starts(*(passages[name].to_numpy() for name in POSITION_COLUMNS))
    )
    # A duplicate passage has no new windows, so skip sorting its suffixes.
    encoded = passages["passage"].combine_chunks().dictionary_encode()
    first_rows = np.unique(encoded.indices.to_numpy(), return_index=True)[1]
    duplicate_rows = np.delete(np.arange(len(passages)), first_rows)
    sizes = pc.binary_length(passages["passage"]).to_numpy()

    text = b"".join(encoded.dictionary.to_pylist())
    passage_offsets = lengths_to_offsets(sizes[first_rows])
    window_counts = sizes[first_rows] - length + 1
    offsets = concat_ranges(passage_offsets[:-1], window_counts)
    new_windows = SuffixArray.of_first_occurrences(text, offsets, length)
    for level in levels:
        new_windows = new_windows.without(level)

    seen = np.ones(len(text), bool)
    seen[new_windows.suffixes] = False
    duplicate_offsets = offsets[seen[offsets]]
    passage_indices = parent_indices(window_counts)[seen[offsets]]
    run_starts = find_run_starts(duplicate_offsets - np.arange(len(duplicate_offsets)))
    rows = np.r_[first_rows[passage_indices[run_starts]], duplicate_rows]
    start = (
        passages["start"].to_numpy()[rows]
        + np.r_[
            duplicate_offsets[run_starts]
            - passage_offsets[passage_indices[run_starts]],
            np.zeros_like(duplicate_rows),
        ]
    )
    stop = (
        start
        + np.r_[
            np.diff(np.r_[run_starts, len(duplicate_offsets)]) + length - 1,
            sizes[duplicate_rows],
        ]
    )
    keys = {name: passages[name].take(rows) for name in KEY_COLUMNS}
    return new_windows, pa.table(
        {**keys, "start": start.astype(np.int32), "stop": stop.astype(np.int32)}
    )


def _update_shard(
    shard: int,
    passages: pa.Table,
    stored_levels: pa.Table,
    num_batches: int | None,
    length: int,
) -> pa.Table:
    """Return one row per duplicate span, plus a row with this shard of the new level if ``num_batches`` is set."""
    stored_levels = stored_levels.sort_by("batches").to_pylist()
    levels = [
        SuffixArray(row["text"], unpack_integers(row["suffixes"]), length)
        for row in stored_levels
    ]
    new_level, spans = _index_batch(passages, levels, length)
    level_rows = []
    if num_batches:
        new_level = new_level.compacted()
        for row, level in zip(stored_levels, levels, strict=True):
            new_level = (
                level.merged(new_level) if row["batches"] < num_batches else new_level
            )
        level_rows.append(
            {
                "shard": shard,
                "text": new_level.text,
                "suffixes": pack_integers(new_level.suffixes),
            }
        )
    schema = pa.schema(
        {"shard": pa.int64(), "text": pa.binary(), "suffixes": pa.binary()}
    )
    return pa.concat_tables(
        [pa.Table.from_pylist(level_rows, schema), spans], promote_options="default"
    )


@dataclass(frozen=True)
class Level:
    """An index level with one suffix array per shard. ``scratch`` is its backing table, if written by this run."""

    batches: int
    shards: DataFrame
    scratch: Staged | None = None


@dataclass
class SuffixIndex:
    """An index of ``length``-byte windows. Choose ``shards`` so that each shard stays under a million windows."""

    length: int
    shards: int
    levels: list[Level] = field(default_factory=list)

    def _stored(self, spark: SparkSession) -> DataFrame:
        return union_tables(
            [level.shards for level in self.levels]
            or [create_local_table(spark, [], _LEVEL_SCHEMA)]
        )

    def _step(self, passages: DataFrame, num_batches: int | None) -> DataFrame:
        length = self.length

        def update_shard(
            key: tuple, new_passages: pa.Table, stored_levels: pa.Table
        ) -> pa.Table:
            return _update_shard(
                key[0].as_py(), new_passages, stored_levels, num_batches, length
            )

        sharded = passages.select(
            pmod(xxhash64("anchor"), lit(self.shards)).alias("shard"),
            *POSITION_COLUMNS,
            "passage",
        )
        cogrouped = sharded.groupBy("shard").cogroup(
            self._stored(passages.sparkSession).groupBy("shard")
        )
        return cogrouped.applyInArrow(update_shard, _STEP_SCHEMA)

    def match(self, passages: DataFrame) -> Staged:
        """Return the spans of duplicate windows in a batch of ``doc_id, variant, start, anchor, passage`` rows.

        A window is a duplicate if it is already indexed, or occurs earlier in this batch by ``doc_id`` and ``start``.
        """
        return save(self._step(passages, None).select(*POSITION_COLUMNS, "stop"))

    def add(self, passages: DataFrame) -> Staged:
        """Return the same spans as ``match``, and add the batch's new windows to the index in the same pass."""
        retained_levels = list(self.levels)
        num_batches = 1
        while retained_levels and retained_levels[-1].batches == num_batches:
            num_batches += retained_levels.pop().batches
        step_output = save(self._step(passages, num_batches))
        for level in self.levels[len(retained_levels) :]:
            if level.scratch:
                level.scratch.drop()
        shards = step_output.frame.where("shard IS NOT NULL").selectExpr(
            "shard", f"{num_batches} AS batches", "text", "suffixes"
        )
        self.levels = [*retained_levels, Level(num_batches, shards, step_output)]
        return save(
            step_output.frame.where("shard IS NULL").select(*POSITION_COLUMNS, "stop")
        )

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the index to a new directory so that a later job can resume from it."""
        self._stored(spark).write.partitionBy("batches").parquet(
            f"{path}/levels", compression="zstd"
        )
        layout = [(self.length, self.shards, [level.batches for level in self.levels])]
        create_local_table(
            spark, layout, "length int, shards long, levels array<int>"
        ).write.parquet(f"{path}/layout")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "SuffixIndex":
        length, shards, batch_counts = spark.read.parquet(f"{path}/layout").first()
        stored_levels = spark.read.schema(_LEVEL_SCHEMA).parquet(f"{path}/levels")
        return cls(
            length,
            shards,
            [
                Level(count, stored_levels.where(col("batches") == count))
                for count in batch_counts
            ],
        )
