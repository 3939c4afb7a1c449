"""Build and query a broadcast lookup table of the most frequent words in a corpus."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length

from rxreach.llm.arrays import hash_all, slice_batches
from rxreach.llm.workspace import collect_frequent_entries


class RankedWords(NamedTuple):
    """A batch with its flattened words, per-row word counts, and each word's rank in the lookup (-1 if absent)."""

    rows: pa.RecordBatch
    words: pa.Array
    counts: np.ndarray
    ranks: np.ndarray


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count per text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), word_lists.value_lengths().fill_null(0).to_numpy()


def _compute_word_hashes(words: pa.Array | pa.ChunkedArray) -> np.ndarray:
    chunks = [
        words.slice(start, 2**16).cast(pa.binary())
        for start in range(0, len(words) + 1, 2**16)
    ]
    return np.concatenate(
        [hash_all(chunk.to_numpy(zero_copy_only=False)) for chunk in chunks]
    )


def broadcast_common_words(
    word_table: DataFrame, value_bytes: Column, max_bytes: int
) -> Broadcast:
    """Broadcast the rows for the most frequent words, up to ``max_bytes``, with a hash index on ``word``.

    Neither structure stores a Python object per word, so they use far less memory than a dict.
    """
    entries = collect_frequent_entries(
        word_table, octet_length("word") + 12 + value_bytes, max_bytes
    )
    hash_index = pd.Index(_compute_word_hashes(entries["word"]))
    is_first = ~hash_index.duplicated()
    return word_table.sparkSession.sparkContext.broadcast(
        (entries.filter(is_first).combine_chunks(), hash_index[is_first])
    )


def rank_words(
    batches: Iterable[pa.RecordBatch], common: Broadcast, lower: bool = False
) -> Iterator[RankedWords]:
    """Look up the rank of each word in ``text``, one batch slice at a time. ``lower`` lowercases ASCII letters only."""
    for batch in slice_batches(batches, "text", 2**21):
        entries, hash_index = common.value
        words, word_counts = split_words(
            pc.ascii_lower(batch["text"]) if lower else batch["text"]
        )
        encoded = words.dictionary_encode()
        ranks = hash_index.get_indexer(_compute_word_hashes(encoded.dictionary))
        hits = np.flatnonzero(ranks >= 0)
        ranks[
            hits[
                pc.not_equal(
                    encoded.dictionary.take(hits), entries["word"].take(ranks[hits])
                ).to_numpy()
            ]
        ] = -1
        yield RankedWords(batch, words, word_counts, ranks[encoded.indices.to_numpy()])
