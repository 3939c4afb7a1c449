"""Remove byte ranges from document text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, collect_list, struct

from rxreach.llm.arrays import slice_batches
from rxreach.llm.texts import KEY_COLUMNS, KEY_SCHEMA, keyed_bytes
from rxreach.llm.workspace import save

SPAN_SCHEMA = f"{KEY_SCHEMA}, start int, stop int"

_RUNS_TYPE = "array<struct<start: int, stop: int>>"


def _merge_intervals(spans: pa.StructArray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. A gap occurs where a span starts after all earlier spans have ended."""
    starts, stops = (np.sort(column.to_numpy()) for column in spans.flatten())
    gaps = starts[1:] > stops[:-1]
    return list(
        zip(
            starts[np.r_[True, gaps]].tolist(),
            stops[np.r_[gaps, True]].tolist(),
            strict=True,
        )
    )


def _merge_span_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ranges_type = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
    for batch in batches:
        merged_ranges = pa.array(
            [_merge_intervals(spans.values) for spans in batch["spans"]], ranges_type
        )
        yield batch.select(KEY_COLUMNS).append_column("removed", merged_ranges)


def _remove_byte_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        texts, cleaned_texts = batch["text"].to_pylist(), []
        for text, byte_ranges in zip(texts, batch["removed"].to_pylist(), strict=True):
            bounds = [
                0,
                *(bound for byte_range in byte_ranges for bound in byte_range.values()),
                len(text),
            ]
            cleaned_texts.append(
                b"".join(
                    text[start:stop]
                    for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
                )
            )
        sizes = [len(text) for text in texts]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": sizes,
                "removed": batch["removed"],
                "kept": cleaned_texts,
            }
        )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans`` from ``docs`` and return ``doc_id, n_bytes, removed, kept`` for every row.

    ``removed`` holds the merged byte ranges and ``kept`` holds the remaining bytes. ``spans`` is evaluated once,
    before this function returns.
    """
    spans_by_doc = (
        spans.repartition(*KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS)
        .agg(collect_list(struct("start", "stop")).alias("spans"))
    )
    merged_ranges = save(
        spans_by_doc.mapInArrow(
            _merge_span_batches, f"{KEY_SCHEMA}, removed {_RUNS_TYPE}"
        )
    )
    removed = coalesce("removed", array().cast(_RUNS_TYPE)).alias("removed")
    # Never broadcast the ranges: they grow with the corpus, and their on-disk size understates their size in memory.
    docs_with_ranges = (
        keyed_bytes(docs)
        .join(merged_ranges.frame.hint("merge"), KEY_COLUMNS, "left")
        .select("doc_id", "text", removed)
    )
    return docs_with_ranges.mapInArrow(
        _remove_byte_ranges,
        f"doc_id long, n_bytes long, removed {_RUNS_TYPE}, kept binary",
    )
