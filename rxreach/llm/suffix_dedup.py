"""Exact substring deduplication that processes a corpus in batches with a ``SuffixIndex``.

A window's anchor is its *minimizer*: the minimum hash of its 32-byte substrings. Identical windows share an anchor, as
do about 35 adjacent windows, which are shuffled together as one passage. Hashes are only used for partitioning;
matches are always determined by comparing bytes.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    isnull,
    percentile_approx,
    sort_array,
    struct,
    xxhash64,
)

from rxreach.llm.arrays import (
    chain_hash,
    find_run_starts,
    slice_batches,
    sliding_minimum,
)
from rxreach.llm.spans import remove_spans
from rxreach.llm.suffix_index import POSITION_COLUMNS, SuffixIndex
from rxreach.llm.texts import KEY_COLUMNS, KEY_SCHEMA, keyed_bytes
from rxreach.llm.workspace import save
from rxreach.operators.joins import join_shuffled, union_tables
from rxreach.scratch import Staged
from rxreach.session import get_shuffle_partitions

ANCHOR_BYTES = 32
CHUNK_WINDOWS = 2**14
SHARD_WINDOWS = 2**19
# An anchor with more windows than this is a hot key that would skew its shard.
CROWDED_WINDOWS = 2**17


def _find_anchor_runs(text: bytes, first: int, length: int) -> tuple[np.ndarray, ...]:
    """Return ``start, windows, anchor, periodic`` for each run of same-anchor windows in the chunk at offset ``first``.

    A run that is not ``periodic`` contains its anchor only once, so all of its windows are distinct.
    """
    chunk = text[first : first + CHUNK_WINDOWS + length - 1]
    grams_8 = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=1).copy()
    hashes_16 = chain_hash(grams_8[:-8], grams_8[8:])
    hashes_32 = chain_hash(hashes_16[:-16], hashes_16[16:])
    anchors = sliding_minimum(hashes_32, length - ANCHOR_BYTES + 1)
    starts = find_run_starts(anchors)
    anchor_recurs = np.append(hashes_32[: len(anchors) - 1] == anchors[1:], False)
    window_counts = np.append(starts[1:], len(anchors)) - starts
    return (
        first + starts,
        window_counts,
        anchors[starts],
        np.logical_or.reduceat(anchor_recurs, starts),
    )


def _find_anchors(texts: DataFrame, length: int) -> DataFrame:
    if length < ANCHOR_BYTES:
        raise ValueError(f"length must be at least {ANCHOR_BYTES}")

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            row_indices, chunk_runs = [], []
            for row_index, text in enumerate(batch["text"].to_pylist()):
                for chunk_start in range(0, len(text) - length + 1, CHUNK_WINDOWS):
                    row_indices.append(row_index)
                    chunk_runs.append(_find_anchor_runs(text, chunk_start, length))
            if chunk_runs:
                keys = batch.select(KEY_COLUMNS).take(
                    np.repeat(row_indices, [len(runs[0]) for runs in chunk_runs])
                )
                start, windows, anchor, periodic = map(
                    np.concatenate, zip(*chunk_runs, strict=True)
                )
                values = [
                    start.astype(np.int32),
                    windows.astype(np.int32),
                    anchor.view(np.int64),
                    periodic,
                ]
                yield pa.record_batch(
                    [*keys.columns, *values],
                    [*POSITION_COLUMNS, "windows", "anchor", "periodic"],
                )

    return texts.mapInArrow(
        find_runs,
        f"{KEY_SCHEMA}, start int, windows int, anchor long, periodic boolean",
    )


def _group_runs_by_text(runs: DataFrame) -> Staged:
    run_list = collect_list(struct("start", "windows", "anchor"))
    return save(
        runs.repartition(*KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS)
        .agg(sort_array(run_list).alias("runs"))
    )


def _extract_passages(texts: DataFrame, runs_by_text: Staged, length: int) -> DataFrame:
    """Return ``doc_id, variant, start, anchor, passage`` for the given runs."""
    passage_expr = (
        f"substring(text, run.start + 1, run.windows + {length - 1}) AS passage"
    )
    # Never broadcast either side: duplicate text compresses so well that file size is a poor estimate of memory use.
    return texts.join(runs_by_text.frame.hint("merge"), KEY_COLUMNS).selectExpr(
        *KEY_COLUMNS,
        f"inline(transform(runs, run -> struct(run.start, run.anchor, {passage_expr})))",
    )


def extract_all_passages(docs: DataFrame, length: int) -> DataFrame:
    """Return all windows of ``docs`` as passages for incremental indexing with ``SuffixIndex.add``.

    Future batches are unknown, so no passage can be pruned, and all passages with the same anchor go to one shard.
    """
    texts = keyed_bytes(docs)
    return _extract_passages(
        texts, _group_runs_by_text(_find_anchors(texts, length)), length
    )


def _find_candidate_passages(texts: DataFrame, length: int) -> Staged:
    """Return the passages whose anchor repeats, which include all duplicate windows. Skewed anchors are set to null."""
    runs = save(_find_anchors(texts, length))
    anchor_stats = runs.frame.groupBy("anchor").agg(
        expr("count(*) > 1 OR bool_or(periodic) AS repeats"),
        (F.sum("windows") > CROWDED_WINDOWS).alias("crowded"),
    )
    repeated_anchors = save(anchor_stats.where("repeats").drop("repeats"))
    candidate_runs = join_shuffled(
        runs.frame.drop("periodic"),
        repeated_anchors.frame,
        ["anchor"],
        repeated_anchors.size_in_bytes,
        "inner",
    )
    runs_by_text = _group_runs_by_text(
        candidate_runs.selectExpr(
            *POSITION_COLUMNS, "windows", "if(crowded, null, anchor) AS anchor"
        )
    )
    runs.drop()
    repeated_anchors.drop()
    totals = {
        "windows": F.sum(F.length("passage") - length + 1),
        "crowded": count_if(isnull("anchor")),
    }
    passages = save(_extract_passages(texts, runs_by_text, length), **totals)
    runs_by_text.drop()
    return passages


def _shard_count(spark: SparkSession, windows: int) -> int:
    return max(math.ceil(windows / SHARD_WINDOWS), get_shuffle_partitions(spark))


def _deduplicate_passages(
    passages: DataFrame, *extra_columns: str
) -> tuple[Staged, Staged]:
    """Return the distinct passages with their ``first`` position and ``extra_columns``, and the spans of duplicates."""
    first_position = F.min(struct(*POSITION_COLUMNS)).alias("first")
    distinct = save(
        passages.groupBy("passage", *extra_columns).agg(
            first_position, expr("count(*) copies")
        )
    )
    repeated_passages = distinct.frame.where("copies > 1").select("passage", "first")
    # Spark estimates the size of the exploded windows from their source file, and would otherwise broadcast them all.
    joined = join_shuffled(
        passages, repeated_passages, ["passage"], distinct.size_in_bytes, "inner"
    )
    duplicates = joined.where(struct(*POSITION_COLUMNS) > col("first"))
    return distinct, save(
        duplicates.selectExpr(*POSITION_COLUMNS, "start + length(passage) AS stop")
    )


def _split_skewed_passages(
    crowded: DataFrame, length: int
) -> tuple[DataFrame, list[Staged]]:
    """Explode skewed passages into distinct windows anchored by their own hash, and also return the duplicate spans."""
    passages, duplicate_passage_spans = _deduplicate_passages(crowded)
    window_expr = f"struct(first.start + shift AS start, substring(passage, shift + 1, {length}) AS passage)"
    explode_expr = f"inline(transform(sequence(0, length(passage) - {length}), shift -> {window_expr}))"
    # Each byte can start a window, so partitioning the passages by file size would produce too few tasks.
    repartitioned = passages.frame.repartition(
        _shard_count(crowded.sparkSession, passages.size_in_bytes), "first"
    )
    windows, duplicate_window_spans = _deduplicate_passages(
        repartitioned.selectExpr("first.doc_id", "first.variant", explode_expr)
    )
    passages.drop()
    anchored_windows = windows.frame.select(
        "first.*", "passage", xxhash64("passage").alias("anchor")
    )
    return anchored_windows, [duplicate_passage_spans, duplicate_window_spans]


def _remove_spans_and_release(docs: DataFrame, span_tables: list[Staged]) -> DataFrame:
    result = remove_spans(docs, union_tables(table.frame for table in span_tables))
    for table in span_tables:
        table.drop()
    return result


def remove_indexed_strings(docs: DataFrame, index: SuffixIndex) -> DataFrame:
    """Deduplicate an incremental batch as in ``remove_repeated_strings``, and add it to ``index``.

    Everything already indexed counts as an earlier occurrence. Identical passages are deduplicated before sharding,
    so they cannot skew a shard.
    """
    passages = save(extract_all_passages(docs, index.length))
    distinct, duplicate_passage_spans = _deduplicate_passages(passages.frame, "anchor")
    passages.drop()
    duplicate_window_spans = index.add(
        distinct.frame.select("first.*", "anchor", "passage")
    )
    distinct.drop()
    return _remove_spans_and_release(
        docs, [duplicate_passage_spans, duplicate_window_spans]
    )


def remove_repeated_strings(
    docs: DataFrame, length: int = 100, batches: int = 4
) -> DataFrame:
    """Remove duplicate substrings and return ``doc_id, n_bytes, removed, kept`` for every row.

    ``removed`` holds the merged byte ranges and ``kept`` holds the remaining bytes. A range boundary may fall inside a
    multi-byte character, so ``kept`` is binary.

    A byte is removed if it is part of a ``length``-byte substring that also starts in a document with a smaller ID, or
    earlier in the same document. Substrings may overlap, never cross documents, and are matched against the original
    input. Nothing is removed from null, empty or short texts. Identical rows are not deduplicated against each other,
    and different texts with the same ID are ordered by hash.

    The corpus is indexed in ``batches`` ID ranges. The number of batches does not affect the result.
    """
    passages = _find_candidate_passages(keyed_bytes(docs), length)
    anchored_passages = passages.frame.where("anchor IS NOT NULL")
    span_tables = []
    if passages.totals["crowded"]:
        anchored_windows, span_tables = _split_skewed_passages(
            passages.frame.where("anchor IS NULL"), length
        )
        anchored_passages = anchored_passages.unionByName(anchored_windows)

    index = SuffixIndex(
        length, _shard_count(docs.sparkSession, passages.totals["windows"])
    )
    quantiles = anchored_passages.select(
        percentile_approx("doc_id", [i / batches for i in range(batches)])
    )
    split_points = sorted(set((quantiles.first()[0] or [])[1:]))
    for low, high in pairwise([-(2**63), *split_points, 2**63]):
        # The last batch is only matched, since no later batch needs it in the index.
        process_batch = index.add if high < 2**63 else index.match
        if low < high:
            span_tables.append(
                process_batch(
                    anchored_passages.where(col("doc_id").between(low, high - 1))
                )
            )
    for table in [passages, *(level.scratch for level in index.levels)]:
        table.drop()
    return _remove_spans_and_release(docs, span_tables)
