"""Compressed blocks for shuffling and storing large volumes of narrow numeric rows in Spark.

Storing each as a Spark row would take several times the space. Rows that must be co-located are assigned to the same
cell (a logical partition), and Spark shuffles the blocks by cell. Composite keys are identified by a 64-bit hash.
"""

import math
import struct
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from rxreach.llm.arrays import (
    chain_hash,
    pack_integers,
    find_run_starts,
    unpack_integers,
)
from rxreach.session import get_shuffle_partitions

BLOCK_SCHEMA = "cell long, width long, block binary"
MIN_CELL_ROWS, CELL_ROWS = 2**16, 2**20

_HEADER_FORMAT = "<BBII"


@dataclass(frozen=True)
class Rows:
    """Columnar batch of int64 keys and float64 values. Both arrays have shape ``(n_columns, n_rows)``."""

    keys: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return self.keys.shape[1]

    @property
    def width(self) -> int:
        return len(self.keys)

    def take(self, indices: np.ndarray) -> "Rows":
        return Rows(self.keys.take(indices, axis=1), self.values.take(indices, axis=1))

    def where(self, mask: np.ndarray) -> "Rows":
        return self.take(np.flatnonzero(mask))


def pack(rows: Rows) -> bytes:
    """Compress rows losslessly. Small non-negative keys take the least space."""
    keys = rows.keys.ravel()
    is_narrow = (keys >= 0) & (keys < 2**31 - 1)
    narrow = pack_integers(np.where(is_narrow, keys + 1, 0))
    wide = zstandard.compress(
        keys[~is_narrow].astype("<i8").tobytes() + rows.values.astype("<f8").tobytes(),
        1,
    )
    return (
        struct.pack(
            _HEADER_FORMAT, rows.width, len(rows.values), len(rows), len(narrow)
        )
        + narrow
        + wide
    )


def unpack(block: bytes) -> Rows:
    width, n_values, n_rows, narrow_size = struct.unpack_from(_HEADER_FORMAT, block)
    payload = block[struct.calcsize(_HEADER_FORMAT) :]
    keys = unpack_integers(payload[:narrow_size]).astype(np.int64) - 1
    wide = zstandard.decompress(payload[narrow_size:])
    wide_indices = np.flatnonzero(keys < 0)
    keys[wide_indices] = np.frombuffer(wide, "<i8", len(wide_indices))
    return Rows(
        keys.reshape(width, n_rows),
        np.frombuffer(wide, "<f8")[len(wide_indices) :].reshape(n_values, n_rows),
    )


def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Rows]:
    """Unpack each value of the ``block`` column into ``Rows``."""
    return (unpack(block.as_py()) for batch in batches for block in batch["block"])


def concat_rows(chunks: Sequence[Rows]) -> Rows:
    return Rows(
        np.hstack([rows.keys for rows in chunks]),
        np.hstack([rows.values for rows in chunks]),
    )


def rebatch_rows(chunks: Iterable[Rows], batch_size: int = CELL_ROWS) -> Iterator[Rows]:
    """Concatenate chunks of the same key width until they reach ``batch_size`` rows, skipping empty chunks."""
    buffers, row_counts = defaultdict(list), Counter()
    for rows in filter(len, chunks):
        buffers[rows.width].append(rows)
        row_counts[rows.width] += len(rows)
        if row_counts[rows.width] >= batch_size:
            del row_counts[rows.width]
            yield concat_rows(buffers.pop(rows.width))
    for width in list(buffers):
        yield concat_rows(buffers.pop(width))


def hash_keys(keys: Sequence[np.ndarray]) -> np.ndarray:
    return reduce(
        chain_hash,
        (column.view(np.uint64) for column in keys),
        np.ones(len(keys[0]), np.uint64),
    )


def add_up(rows: Rows) -> Rows:
    """Group rows by key and sum each value column."""
    group_ids, unique_hashes = pd.factorize(hash_keys(rows.keys))
    indices = np.empty(len(unique_hashes), np.int64)
    indices[group_ids] = np.arange(len(rows))
    return Rows(
        rows.keys.take(indices, axis=1),
        np.stack([np.bincount(group_ids, column) for column in rows.values]),
    )


def sum_by_key(chunks: Iterable[Rows]) -> Rows:
    """Apply ``add_up`` incrementally, without loading all chunks into memory. Requires at least one row."""
    return reduce(
        lambda acc, chunk: add_up(concat_rows([acc, chunk])),
        map(add_up, rebatch_rows(chunks)),
    )


def cell_count(spark: SparkSession, rows: int) -> int:
    """Choose a cell count so each cell fits in a task, scaling up to one per shuffle partition given enough rows."""
    return max(
        1,
        math.ceil(rows / CELL_ROWS),
        min(math.ceil(rows / MIN_CELL_ROWS), get_shuffle_partitions(spark)),
    )


def spread(keys: Sequence[np.ndarray], cells: int | np.ndarray) -> np.ndarray:
    """Hash each key to a cell id in ``[0, cells)``."""
    return (hash_keys(keys) >> np.uint64(1)).view(np.int64) % cells


def partition_rows(
    chunks: Iterable[Rows], partitioner: Callable[[np.ndarray], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Assign rows to cells by applying ``partitioner`` to their keys, and pack them into ``BLOCK_SCHEMA`` batches."""
    for rows in rebatch_rows(chunks):
        cells = partitioner(rows.keys)
        order = np.argsort(cells.astype(np.min_scalar_type(cells.max())), kind="stable")
        starts = find_run_starts(cells[order])
        blocks = [pack(rows.take(indices)) for indices in np.split(order, starts[1:])]
        yield pa.record_batch(
            {
                "cell": cells[order[starts]],
                "width": [rows.width] * len(blocks),
                "block": blocks,
            }
        )


def map_cells(
    blocks: DataFrame,
    func: Callable[[Iterator[Rows]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Shuffle ``BLOCK_SCHEMA`` blocks by cell and stream each cell's rows through ``func``, narrowest keys first."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stream = (
            pair
            for batch in batches
            for pair in zip(batch["cell"].to_pylist(), unpack_batches([batch]))
        )
        for _, pairs in groupby(stream, itemgetter(0)):
            yield from func(rows for _, rows in pairs)

    return (
        blocks.repartition("cell")
        .sortWithinPartitions("cell", "width")
        .mapInArrow(process_partition, schema)
    )
