"""Exact deduplication using a tree merge of sorted digest runs.

Each input partition is a *lane* that starts with sorted runs of its texts' 64-bit digests. In each round, groups of
``fan_in`` lanes exchange runs: each lane takes ``1 / fan_in`` of the group's digest range and merges all runs in that
range. Each digest is therefore reduced along its own binomial tree, and task size does not grow between rounds.

Each merge keeps one entry per text, with the preferred id so far. Entries with the same digest are combined only if
their length and SHA-256 also match. Even a hot key covering a third of the corpus starts as just one entry per run.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    lower,
    pmod,
    sha2,
    spark_partition_id,
    unhex,
    xxhash64,
)

from rxreach.llm.arrays import find_run_starts
from rxreach.llm.texts import KEY_COLUMNS, keyed_bytes, keyed_rows, without
from rxreach.llm.workspace import join_saved, save
from rxreach.scratch import Staged

# Partitions with more rows than this are split across multiple lanes.
ROWS_PER_LANE = 2**18

# Fields are big-endian so that sorting the raw bytes sorts the entries. The id to keep has the smallest rank.
_ENTRY_DTYPE = np.dtype(
    [
        ("digest", ">u8"),
        ("length", ">u8"),
        ("sha256", "V32"),
        ("rank", ">u8"),
        ("rows", ">u8"),
    ]
)
_RAW_ENTRY_DTYPE = f"S{_ENTRY_DTYPE.itemsize}"
_RUN_SCHEMA = "lane long, part long, run binary"
_RANK_MASKS = {"smallest": 1 << 63, "largest": (1 << 63) - 1}


def merge_runs(runs: Iterable[bytes]) -> np.ndarray:
    """Merge runs into one sorted run with one entry per text. The stable sort detects and merges presorted runs."""
    entries = np.sort(
        np.frombuffer(b"".join(runs), _RAW_ENTRY_DTYPE), kind="stable"
    ).view(_ENTRY_DTYPE)
    group_starts = find_run_starts(
        entries["digest"], entries["length"], entries["sha256"]
    )
    merged = entries[group_starts]
    merged["rows"] = np.add.reduceat(entries["rows"], group_starts)
    return merged


def _partition_run(
    run: np.ndarray, lane: int, fan_in: int, round_number: int
) -> pa.RecordBatch:
    """Range-partition a lane's run by digest for the given merge round."""
    partition_ids = run["digest"] // np.uint64(2**64 // fan_in**round_number)
    starts = find_run_starts(partition_ids)
    chunks = [run[start:end].tobytes() for start, end in pairwise([*starts, len(run)])]
    lanes = np.full(len(starts), lane // fan_in)
    return pa.record_batch(
        {"lane": lanes, "part": partition_ids[starts].astype(np.int64), "run": chunks}
    )


def _find_duplicate_groups(digests: Staged, rank_mask: int, fan_in: int) -> DataFrame:
    """Return ``sha256, keep_id, group_size`` for each text that occurs more than once."""
    num_rounds = 1
    while fan_in**num_rounds < max(
        digests.totals["partitions"], digests.rows / ROWS_PER_LANE
    ):
        num_rounds += 1

    def build_initial_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = np.empty(len(batch), _ENTRY_DTYPE)
            entries["digest"] = batch["digest"].to_numpy().view(np.uint64)
            entries["length"] = batch["length"].to_numpy()
            entries["sha256"] = np.frombuffer(
                b"".join(batch["sha256"].to_pylist()), "V32"
            )
            entries["rank"] = batch["doc_id"].to_numpy().view(np.uint64) ^ np.uint64(
                rank_mask
            )
            entries["rows"] = 1
            lanes = batch["lane"].to_numpy()
            for lane in np.unique(lanes):
                yield _partition_run(
                    merge_runs([entries[lanes == lane].tobytes()]), lane, fan_in, 1
                )

    def merge_and_repartition(runs: DataFrame, next_round: int) -> DataFrame:
        def merge_group(group: pa.Table) -> pa.Table:
            run = merge_runs(group["run"].to_pylist())
            return pa.table(
                _partition_run(run, group["lane"][0].as_py(), fan_in, next_round)
            )

        return runs.groupBy("lane", "part").applyInArrow(merge_group, _RUN_SCHEMA)

    def merge_final_runs(group: pa.Table) -> pa.Table:
        run = merge_runs(group["run"].to_pylist())
        duplicates = run[run["rows"] > 1]
        return pa.table(
            {
                "sha256": pa.array(duplicates["sha256"].tolist(), pa.binary()),
                "keep_id": (duplicates["rank"] ^ np.uint64(rank_mask)).view(np.int64),
                "group_size": duplicates["rows"].astype(np.int64),
            }
        )

    lane = pmod(xxhash64("stretch"), lit(fan_in**num_rounds)).alias("lane")
    runs = digests.frame.select(
        lane, "digest", "length", "sha256", "doc_id"
    ).mapInArrow(build_initial_runs, _RUN_SCHEMA)
    for next_round in range(2, num_rounds + 1):
        runs = merge_and_repartition(runs, next_round)
    return runs.groupBy("lane", "part").applyInArrow(
        merge_final_runs, "sha256 binary, keep_id long, group_size long"
    )


def find_exact_duplicates(
    docs: DataFrame, keep: Literal["smallest", "largest"] = "smallest", fan_in: int = 8
) -> DataFrame:
    """Return ``doc_id, variant, keep_id, group_size, kept, text_sha256`` for each row.

    Texts are compared byte for byte; null and empty texts form one group. ``keep`` selects the id to retain in each
    group. Every duplicate row counts towards ``group_size``, and ``kept`` is true for all rows with the retained id.
    Texts are read once and never shuffled. ``fan_in``, a power of two, is the number of lanes in each merge.
    """
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError("fan_in must be a power of two, and at least 2")
    rank_mask = _RANK_MASKS[keep]
    digests = save(
        keyed_bytes(docs).select(
            *KEY_COLUMNS,
            xxhash64("text").alias("digest"),
            length("text").alias("length"),
            unhex(sha2("text", 256)).alias("sha256"),
            spark_partition_id().alias("partition"),
            expr(f"monotonically_increasing_id() div {ROWS_PER_LANE}").alias("stretch"),
        ),
        partitions=F.max("partition") + 1,
    )
    duplicate_groups = save(_find_duplicate_groups(digests, rank_mask, fan_in))
    keep_id = coalesce("keep_id", "doc_id")
    return join_saved(
        digests.frame.select(*KEY_COLUMNS, "sha256"),
        duplicate_groups,
        ["sha256"],
        "left",
    ).select(
        *KEY_COLUMNS,
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Deduplicate ``docs`` by text, preserving all columns. Identical rows are also reduced to one."""
    duplicate_keys = save(
        find_exact_duplicates(docs, keep)
        .groupBy(*KEY_COLUMNS, "kept")
        .count()
        .where("NOT kept OR count > 1")
    )
    retained_docs = without(docs, duplicate_keys.frame.where("NOT kept"))
    if duplicate_keys.frame.where("kept").isEmpty():
        return retained_docs
    return keyed_rows(retained_docs).dropDuplicates(KEY_COLUMNS).select("row.*")
