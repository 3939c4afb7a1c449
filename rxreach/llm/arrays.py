"""NumPy and Arrow array helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from xxhash import xxh3_64_intdigest

# 2**64 divided by the golden ratio: an odd multiplier with well-distributed bits.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``size`` bytes or list elements in ``column``."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        slice_ids = (
            lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1] // size
        )
        for start, end in pairwise([*find_run_starts(slice_ids), len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any of the columns changes value, including index 0."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start, ..., start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def parent_indices(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the segment index of each element in a flattened array, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def to_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def pack_integers(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 32-bit integers. Small values have similar high bytes, which compress best together."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def unpack_integers(packed: bytes) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(4, -1)
        .T.tobytes(),
        "<i4",
    )


def chain_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned 64-bit values."""
    mixed = first * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed += second
    mixed *= _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_all(items: list[bytes] | np.ndarray) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, items), np.uint64, len(items))


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, delimited by ASCII whitespace, and the word count per text.

    Words are read in place in 8-byte blocks, which is several times faster than splitting them into substrings.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return chain_hash(
            blocks[positions] & _BYTE_MASKS.take(bytes_left, mode="clip"),
            bytes_left.view(np.uint64),
        )

    hashes = hash_blocks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, tail_counts)
    offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_hashes = chain_hash(
        hash_blocks(starts[word_idx] + offsets, lengths[word_idx] - offsets),
        offsets.view(np.uint64),
    )
    np.add.at(hashes, word_idx, tail_hashes)
    return hashes, np.diff(
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts]))
    )
