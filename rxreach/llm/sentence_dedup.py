"""Deduplicate repeated passages using a sliding window of sentences.

Each span of consecutive sentences is hashed to 128 bits. An aggregation finds the first document for each duplicate
hash, a join flags all later occurrences, and the sentences covered by a flagged span are removed.

Unpunctuated text, such as a transcript or a list, is parsed as one long sentence that never repeats in full. Long
sentences therefore also get inner spans, selected by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from rxreach.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    find_run_starts,
    slice_batches,
    sliding_minimum,
)
from rxreach.llm.spans import SPAN_SCHEMA, remove_spans
from rxreach.llm.texts import KEY_COLUMNS, keyed_bytes
from rxreach.llm.workspace import join_saved, save

# A sentence ends at a newline, at . ! or ? followed by whitespace, or at a full-width terminator. It includes closing
# quotes, closing brackets and trailing whitespace. E3 and EF are the UTF-8 lead bytes of the full-width terminators.
_SENTENCE_END_PATTERN = r"""\n|[.!?]["')\]]*(?=\s)|。|！|？"""
_SENTENCE_RE = re.compile(
    rf"\s*+(?=\S)(?:[^\n.!?\xe3\xef]++|(?!{_SENTENCE_END_PATTERN}).)*+(?:{_SENTENCE_END_PATTERN})?\s*".encode()
)
_WORD_RE = re.compile(rb"\S+")


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds for the spans used in deduplication.

    A span qualifies if it has at least ``sentences`` sentences and ``least_words`` words, or at least ``ample_words``
    words. The first condition excludes runs of very short sentences, which repeat by chance. The second admits
    passages of one or two long sentences. A sentence with more than ``ample_words`` words also gets inner spans of
    that many words: one at each end, and one in every window of ``passage_words`` words.
    """

    sentences: int = 3
    least_words: int = 15
    ample_words: int = 30
    passage_words: int = 50

    def __post_init__(self) -> None:
        if not (self.sentences > 0 and 0 < self.ample_words <= self.passage_words):
            raise ValueError(
                "sentences and ample_words must be above 0, and passage_words at least ample_words"
            )


def split_sentences(text: bytes) -> list[bytes]:
    """Split ``text`` into sentences that concatenate back to the input. Whitespace-only text has no sentences."""
    return [] if text.isspace() else _SENTENCE_RE.findall(text)


def _shortest_span_lengths(word_counts: np.ndarray, rule: SpanRule) -> np.ndarray:
    """Return the sentence count of the shortest span starting at each sentence. Spans may extend past the end."""
    word_offsets = lengths_to_offsets(word_counts)

    def count_sentences_needed(min_words: int) -> np.ndarray:
        return np.searchsorted(word_offsets, word_offsets[:-1] + min_words) - np.arange(
            len(word_counts)
        )

    return np.minimum(
        np.maximum(count_sentences_needed(rule.least_words), rule.sentences),
        count_sentences_needed(rule.ample_words),
    )


def _find_sentence_spans(
    word_counts: np.ndarray, doc_indices: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last sentence indices of the shortest spans starting and ending at each sentence.

    Together, these spans cover every sentence of any qualifying run without extending outside that run.
    """
    num_sentences = len(word_counts)
    indices = np.arange(len(word_counts))
    first = np.r_[
        indices, indices + 1 - _shortest_span_lengths(word_counts[::-1], rule)[::-1]
    ]
    last = np.r_[indices + _shortest_span_lengths(word_counts, rule) - 1, indices]
    in_bounds = (first >= 0) & (last < num_sentences)
    first, last = np.divmod(
        np.unique(first[in_bounds] * num_sentences + last[in_bounds]),
        max(num_sentences, 1),
    )
    same_doc = doc_indices[first] == doc_indices[last]
    return first[same_doc], last[same_doc]


def _winnow(words: list[bytes], rule: SpanRule) -> list[int]:
    """Return the start of the minimum-hash span in each window. Identical windows select the same spans in any text."""
    num_spans = len(words) - rule.ample_words + 1
    window_size = rule.passage_words - rule.ample_words + 1
    if num_spans < window_size:
        return []
    spans = (
        b" ".join(words[start : start + rule.ample_words]) for start in range(num_spans)
    )
    hashes = np.fromiter(map(xxh3_64_intdigest, spans), np.uint64, num_spans)
    max_window_min = ~sliding_minimum(
        ~np.pad(sliding_minimum(hashes, window_size), window_size - 1), window_size
    )
    selected = np.flatnonzero(hashes == max_window_min)
    # In a run of one repeated word all span hashes tie, so keep only one span per window.
    return selected[find_run_starts(hashes[selected], selected // window_size)].tolist()


def _hash_inner_spans(
    sentence: bytes, words: list[bytes], rule: SpanRule
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the byte range and hash of each inner span of a long sentence."""
    offsets = [*(match.start() for match in _WORD_RE.finditer(sentence)), len(sentence)]
    for start in sorted({0, *_winnow(words, rule), len(words) - rule.ample_words}):
        stop = start + rule.ample_words
        yield offsets[start], offsets[stop], xxh3_128_digest(
            b" ".join(words[start:stop])
        )


def _hash_spans(batch: pa.RecordBatch, rule: SpanRule) -> pa.RecordBatch:
    sentence_counts, byte_lengths, word_counts, digests = [], [], [], bytearray()
    inner_positions, inner_hashes = [], []
    for text in batch["text"].to_pylist():
        sentences = split_sentences(text)
        sentence_counts.append(len(sentences))
        for sentence in sentences:
            words = sentence.split()
            if len(words) > rule.ample_words:
                for start, stop, digest in _hash_inner_spans(sentence, words, rule):
                    inner_positions.append((len(byte_lengths), start, stop))
                    inner_hashes.append(digest)
            normalized = b" ".join(words)
            byte_lengths.append(len(sentence))
            # Estimate one word per 12 bytes for scripts that are written without spaces.
            word_counts.append(max(len(words), len(normalized) // 12))
            digests += xxh3_128_digest(normalized)

    doc_indices = parent_indices(sentence_counts)
    offsets = lengths_to_offsets(byte_lengths)
    first, last = _find_sentence_spans(
        np.array(word_counts, np.int64), doc_indices, rule
    )
    digest_ranges = zip((16 * first).tolist(), (16 * last + 16).tolist(), strict=True)
    sentence_span_hashes = [
        xxh3_128_digest(digests[start:stop]) for start, stop in digest_ranges
    ]
    hashes = np.frombuffer(b"".join(sentence_span_hashes + inner_hashes), np.int64)
    parent_sentence, inner_start, inner_stop = (
        np.array(inner_positions, np.int64).reshape(-1, 3).T
    )
    start = np.r_[offsets[first], offsets[parent_sentence] + inner_start]
    stop = np.r_[offsets[last + 1], offsets[parent_sentence] + inner_stop]
    high = hashes[::2]
    low = hashes[1::2]
    row_indices = doc_indices[np.r_[first, parent_sentence]]

    order = np.lexsort((low, high))
    is_repeat_in_doc = np.ones(len(row_indices), bool)
    is_repeat_in_doc[
        order[find_run_starts(high[order], low[order], row_indices[order])]
    ] = False
    doc_start = offsets[lengths_to_offsets(sentence_counts)[row_indices]]
    positions = {
        "start": (start - doc_start).astype(np.int32),
        "stop": (stop - doc_start).astype(np.int32),
    }
    keys = {name: batch[name].take(row_indices) for name in KEY_COLUMNS}
    return pa.record_batch(
        {**keys, **positions, "high": high, "low": low, "again": is_repeat_in_doc}
    )


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove duplicate sentence spans, keeping the first occurrence.

    Returns ``doc_id, text, n_bytes, n_removed, removed`` for every row, where ``text`` is the remaining text and
    ``removed`` lists the removed byte ranges.

    A sentence is removed if a span covering it also occurs in a document with a smaller ID, or earlier in the same
    document. Spans never cross documents, are matched against the original input, and ignore whitespace differences.
    Null texts become empty, texts too short for a span are unchanged, and rows with the same ID are not deduplicated
    against each other. Only a sentence longer than ``rule.ample_words`` words can be partially removed, in which case
    it loses the words covered by its duplicate inner spans.
    """

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_hash_spans(batch, rule) for batch in slice_batches(batches, "text"))

    spans = save(
        keyed_bytes(docs).mapInArrow(
            hash_spans, f"{SPAN_SCHEMA}, high long, low long, again boolean"
        )
    )
    first_in_doc = spans.frame.where("NOT again").drop("again")
    doc_id_ranges = first_in_doc.groupBy("high", "low").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    shared_hashes = save(doc_id_ranges.where("first_id < last_id").drop("last_id"))
    cross_doc_duplicates = join_saved(
        first_in_doc, shared_hashes, ["high", "low"]
    ).where("doc_id > first_id")

    columns = [*KEY_COLUMNS, "start", "stop"]
    result = remove_spans(
        docs,
        cross_doc_duplicates.select(*columns).union(
            spans.frame.where("again").select(*columns)
        ),
    )
    spans.drop()
    shared_hashes.drop()
    return result.selectExpr(
        "doc_id",
        "string(kept) AS text",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "removed",
    )
