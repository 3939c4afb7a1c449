"""Byte-pair encoding using a table of distinct words, and decoding using a token lookup table.

Spark splits the texts into words and counts them, and each distinct word is encoded once. Token ids are then mapped
back to word positions in two ways: a size-limited broadcast lookup for the most frequent words, and a join with the
word table for the rest. For that join, each text is shuffled as the compressed ranks of its common words.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, size, sort_array, struct
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from rxreach.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    pack_integers,
    slice_batches,
    unpack_integers,
)
from rxreach.llm.common_words import broadcast_common_words, rank_words
from rxreach.llm.texts import KEY_COLUMNS, KEY_SCHEMA, keyed_unicode, words
from rxreach.llm.workspace import BROADCAST_BYTES, save

_SPACING_PROBE = "It's a  test,\nisn't\tit? 12 34 "


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_batch(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def build_word_table(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``word, count, ids`` for each distinct word in the corpus."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    text_ids, *ids_per_word = _encode_batch(
        _load_tokenizer(tokenizer_json), [_SPACING_PROBE, *_SPACING_PROBE.split()]
    )
    if text_ids != [token_id for word_ids in ids_per_word for token_id in word_ids]:
        raise ValueError(
            f"{tokenizer_path} encodes white space, so its texts cannot be encoded word by word"
        )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = _load_tokenizer(tokenizer_broadcast.value)
        for batch in batches:
            ids = _encode_batch(tokenizer, batch["word"].to_pylist())
            yield batch.append_column("ids", pa.array(ids, pa.list_(pa.int32())))

    word_counts = (
        keyed_unicode(docs)
        .select(explode(words(col("text"))).alias("word"))
        .groupBy("word")
        .count()
    )
    return word_counts.mapInArrow(
        encode_words, "word string, count long, ids array<int>"
    )


def _extract_rare_words(texts: DataFrame, common: Broadcast) -> DataFrame:
    def select_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, flat_words, word_counts, ranks in rank_words(batches, common):
            rare_indices = np.flatnonzero(ranks < 0)
            row_indices = parent_indices(word_counts)[rare_indices]
            positions = (
                rare_indices - lengths_to_offsets(word_counts)[row_indices]
            ).astype(np.int32)
            keys = {name: batch[name].take(row_indices) for name in KEY_COLUMNS}
            yield pa.record_batch(
                {**keys, "position": positions, "word": flat_words.take(rare_indices)}
            )

    return texts.mapInArrow(
        select_rare_words, f"{KEY_SCHEMA}, position int, word string"
    )


def _pack_word_ranks(texts: DataFrame, common: Broadcast) -> DataFrame:
    def pack_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, word_counts, ranks in rank_words(batches, common):
            packed_ranks = [
                pack_integers(row)
                for row in np.split(ranks + 1, lengths_to_offsets(word_counts)[1:-1])
            ]
            yield batch.select(KEY_COLUMNS).append_column(
                "ranks", pa.array(packed_ranks)
            )

    return texts.mapInArrow(pack_ranks, f"{KEY_SCHEMA}, ranks binary")


def _assemble_token_ids(
    packed_docs: DataFrame, common: Broadcast, pieces: Broadcast | None
) -> DataFrame:
    def assemble_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ranks", 2**18):
            doc_ranks = [unpack_integers(row) for row in batch["ranks"].to_pylist()]
            ranks, (entries, _) = np.concatenate(doc_ranks) - 1, common.value
            is_rare = ranks < 0
            common_ids = entries["ids"].take(ranks[~is_rare]).combine_chunks()
            all_ids = pa.concat_arrays(
                [common_ids, batch["rare_ids"].flatten().cast(common_ids.type)]
            )
            ordered_ids = all_ids.take(
                np.where(
                    is_rare, len(common_ids) + np.cumsum(is_rare), np.cumsum(~is_rare)
                )
                - 1
            )
            offsets = lengths_to_offsets(ordered_ids.value_lengths().to_numpy())[
                lengths_to_offsets([len(row) for row in doc_ranks])
            ]
            ids = to_list_array(ordered_ids.flatten(), np.diff(offsets))
            decoded = {"decoded": _join_pieces(ids, pieces.value)} if pieces else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    return packed_docs.mapInArrow(
        assemble_ids,
        "doc_id long, ids array<int>" + (", decoded string" if pieces else ""),
    )


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    broadcast_bytes: int = BROADCAST_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id, ids`` per row, matching ``tokenizers`` on the full text with no special tokens added.

    The tokenizer must discard whitespace, which is validated. Its file is read only on the driver. Null, empty and
    blank texts produce no ids. ``broadcast_bytes`` limits the common-word broadcast and does not affect the result.
    ``round_trip`` adds the output of ``decode`` in the same pass, avoiding a second Python worker per task.
    """
    pieces = (
        docs.sparkSession.sparkContext.broadcast(build_piece_table(tokenizer_path))
        if round_trip
        else None
    )
    word_table = save(build_word_table(docs, tokenizer_path))
    common = broadcast_common_words(
        word_table.frame, 4 + 4 * size("ids"), broadcast_bytes
    )
    texts = keyed_unicode(docs)
    rare_words = save(
        _extract_rare_words(texts, common)
        .join(word_table.frame, "word")
        .select(*KEY_COLUMNS, "position", "ids")
    )
    word_table.drop()

    ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
    rare_ids = (
        rare_words.frame.repartition(*KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS)
        .agg(ordered_ids.alias("rare_ids"))
    )
    return _assemble_token_ids(
        _pack_word_ranks(texts, common).join(rare_ids, KEY_COLUMNS, "left"),
        common,
        pieces,
    )


def build_piece_table(tokenizer_path: str) -> pa.Array:
    """Return the pieces indexed by token id, including special tokens. Unused ids and a trailing sentinel are null."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    if tokenizer.decoder is not None:
        raise ValueError(
            f"{tokenizer_path} has a decoder of its own, which joining its pieces would bypass"
        )
    return pa.array(
        map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 2)),
        pa.string(),
    )


def _join_pieces(ids: pa.ListArray, pieces: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    matched = pieces.take(
        np.where((flat_ids >= 0) & (flat_ids < len(pieces)), flat_ids, len(pieces) - 1)
    )
    counts = ids.value_lengths().fill_null(0).to_numpy()
    if matched.null_count:
        counts = np.bincount(
            parent_indices(counts)[matched.is_valid().to_numpy(zero_copy_only=False)],
            minlength=len(ids),
        )
    return pc.binary_join(to_list_array(matched.drop_null(), counts), " ")


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``decoded`` with the space-separated pieces of ``ids``, including special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string. The piece table is the size of the
    tokenizer file and is broadcast. Lookups are vectorized per batch, so tokens are never exploded or shuffled.
    """
    pieces = encoded.sparkSession.sparkContext.broadcast(
        build_piece_table(tokenizer_path)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids", 2**19):
            yield batch.append_column(
                "decoded", _join_pieces(batch["ids"], pieces.value)
            )

    rows = encoded.drop("decoded")
    return rows.mapInArrow(
        decode_batches, StructType([*rows.schema, StructField("decoded", StringType())])
    )
