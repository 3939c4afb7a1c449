"""Score texts by the marginal likelihood of their subword lattice.

A word's lattice has an edge for every vocabulary piece that occurs in it. The forward algorithm sums the probabilities
of all segmentations of the word in log space. Pieces never span whitespace, so a text's marginal probability is the
product over its words, and each distinct word's lattice is evaluated only once.

Edge probabilities are learned. Every training word has a whole-word edge weighted by its discounted count. The
discounted probability mass goes to the subword paths, and therefore to unseen words. Piece probabilities are fitted to
the distinct training words by expectation maximization (EM), using the forward-backward algorithm.
"""

import math
from collections import deque
from collections.abc import Iterator, Mapping
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
)
from sentencepiece import SentencePieceProcessor

from rxreach.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    slice_batches,
)
from rxreach.llm.common_words import broadcast_common_words, rank_words, split_words
from rxreach.llm.texts import keyed_unicode
from rxreach.llm.workspace import BROADCAST_BYTES, save
from rxreach.scratch import Staged

# Longer words would stall a vectorized batch, so they are scored individually in chunks of CHUNK_BYTES.
SHORT_WORD_BYTES = 256
CHUNK_BYTES = 2**14

DISCOUNT = 0.75
# Total pseudocount of the prior, so that pieces unused in training keep a nonzero probability.
PRIOR_USES = 100

_SUMS = ["known", "log_count", "log_marginal"]


def read_piece_scores(model_path: str) -> dict[bytes, float]:
    """Load a SentencePiece model's pieces and natural log probabilities. Word-initial pieces start with a space.

    Unigram model scores are already log probabilities. BPE model scores are negated ranks, which are converted to
    probabilities using Zipf's law. Bytes without a piece fall back to the rarest piece's probability, so that every
    text has a segmentation.
    """
    model = SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
    if np.array_equal(scores, scores.round()):
        scores = -np.log1p(np.clip(-scores, 1, len(model)))
    pieces = {bytes([byte]): scores.min() for byte in range(256)}
    pieces.update(
        zip(
            (
                model.id_to_piece(piece_id).replace("▁", " ").encode()
                for piece_id in piece_ids
            ),
            scores,
            strict=True,
        )
    )
    log_normalizer = np.logaddexp.reduce(list(pieces.values()))
    return {piece: float(score - log_normalizer) for piece, score in pieces.items()}


def build_piece_trie(pieces: Mapping[bytes, float]) -> tuple[pd.Index, np.ndarray, int]:
    """Build a byte trie of ``pieces`` and return its edge keys, node scores and depth.

    Each node has the edge key ``256 * (parent + 1) + byte`` and the score of the piece ending there. The root is
    node -1.
    """
    prefixes = sorted(
        {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
    )
    node_ids = {b"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
    edges = [256 * (node_ids[prefix[:-1]] + 1) + prefix[-1] for prefix in prefixes]
    return (
        pd.Index(edges),
        np.array([pieces.get(prefix, -np.inf) for prefix in prefixes]),
        max(map(len, pieces)),
    )


def _edge_nodes(data: np.ndarray, edges: pd.Index) -> np.ndarray:
    """Return the trie node of each substring, indexed by ``[length - 1, last byte index]``, or -1 if there is none."""
    nodes_by_length = []
    ends = np.arange(len(data))
    nodes = np.full(len(data), -1)
    while len(ends):
        nodes = edges.get_indexer(256 * (nodes + 1) + data[ends])
        ends, nodes = ends[nodes >= 0], nodes[nodes >= 0]
        nodes_by_length.append(np.full(len(data), -1))
        nodes_by_length[-1][ends] = nodes
        ends, nodes = ends[ends + 1 < len(data)] + 1, nodes[ends + 1 < len(data)]
    return np.array(nodes_by_length)


def _edge_scores(nodes: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return np.append(scores, -np.inf)[nodes]


def _forward_pass(
    lengths: np.ndarray, edge_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward algorithm, vectorized across strings. Return the forward values and each string's offset."""
    starts = lengths_to_offsets(lengths)[:-1]
    active = np.arange(len(lengths))
    # Each string has one forward value per byte plus one for the empty prefix, which stays at log(1).
    forward = np.zeros(lengths.sum() + len(lengths))
    offsets = starts + active
    for prefix_len in range(1, lengths.max() + 1):
        active = active[lengths[active] >= prefix_len]
        piece_lens = np.arange(1, min(prefix_len, len(edge_scores)) + 1)[:, None]
        positions = offsets[active] + prefix_len
        forward[positions] = np.logaddexp.reduce(
            forward[positions - piece_lens]
            + edge_scores[: len(piece_lens), starts[active] + prefix_len - 1]
        )
    return forward, offsets


def _short_word_marginals(
    words: list[bytes], edges: pd.Index, scores: np.ndarray
) -> np.ndarray:
    lengths = np.array([len(word) + 1 for word in words])
    nodes = _edge_nodes(np.frombuffer(b" " + b" ".join(words), np.uint8), edges)
    forward, offsets = _forward_pass(lengths, _edge_scores(nodes, scores))
    return forward[offsets + lengths]


def _expected_piece_counts(
    strings: list[bytes], edges: pd.Index, scores: np.ndarray
) -> np.ndarray:
    """Return the expected count of each trie node's piece, weighting segmentations by their posterior probability."""
    lengths = np.array([len(string) for string in strings])
    starts = lengths_to_offsets(lengths)[:-1]
    nodes = _edge_nodes(np.frombuffer(b"".join(strings), np.uint8), edges)
    edge_scores = _edge_scores(nodes, scores)
    forward, offsets = _forward_pass(lengths, edge_scores)
    # Backward pass: distribute the probability of a boundary at each position among the pieces ending there.
    boundary_probs = np.zeros(len(forward))
    expected_counts = np.zeros(len(scores))
    boundary_probs[offsets + lengths] = np.isfinite(forward[offsets + lengths])
    for prefix_len in range(lengths.max(), 0, -1):
        active = np.flatnonzero(lengths >= prefix_len)
        positions = offsets[active] + prefix_len
        ends = starts[active] + prefix_len - 1
        length_indices, active_indices = np.nonzero(
            (edge_scores[:prefix_len, ends] > -np.inf) & (boundary_probs[positions] > 0)
        )
        positions = positions[active_indices]
        piece_nodes = nodes[length_indices, ends[active_indices]]
        posteriors = boundary_probs[positions] * np.exp(
            forward[positions - length_indices - 1]
            + scores[piece_nodes]
            - forward[positions]
        )
        np.add.at(boundary_probs, positions - length_indices - 1, posteriors)
        np.add.at(expected_counts, piece_nodes, posteriors)
    return expected_counts


def _long_word_marginal(
    word: bytes, edges: pd.Index, scores: np.ndarray, depth: int
) -> float:
    data = np.frombuffer(b" " + word, np.uint8)
    forward_window = deque([0.0], depth)
    for start in range(0, len(data), CHUNK_BYTES):
        overlap = min(start, depth - 1)
        nodes = _edge_nodes(data[start - overlap : start + CHUNK_BYTES], edges)
        for edge_scores in _edge_scores(nodes[:, overlap:], scores).T.tolist():
            path_scores = [
                prefix_score + piece_score
                for prefix_score, piece_score in zip(forward_window, edge_scores)
                if piece_score > -math.inf
            ]
            max_score = max(path_scores)
            forward_window.appendleft(
                max_score
                + math.log(sum([math.exp(score - max_score) for score in path_scores]))
            )
    return forward_window[0]


def log_marginals(
    words: list[bytes], edges: pd.Index, scores: np.ndarray, depth: int
) -> np.ndarray:
    """Return each word's log probability marginalized over all segmentations, given a ``build_piece_trie`` trie."""
    log_probs = np.empty(len(words))
    is_short = np.array([len(word) <= SHORT_WORD_BYTES for word in words])
    if is_short.any():
        log_probs[is_short] = _short_word_marginals(
            list(compress(words, is_short)), edges, scores
        )
    log_probs[~is_short] = [
        _long_word_marginal(word, edges, scores, depth)
        for word in compress(words, ~is_short)
    ]
    return log_probs


def _refit_pieces(
    words: DataFrame, edges: pd.Index, scores: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Run one EM iteration and return the updated piece scores. Long words are split into chunks."""
    broadcast_trie = words.sparkSession.sparkContext.broadcast((edges, scores))
    chunk_size = SHORT_WORD_BYTES

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected_counts = np.zeros(len(broadcast_trie.value[1]))
        for batch in slice_batches(batches, "word", 2**16):
            prefixed = (
                b" " + word for word in batch["word"].cast(pa.binary()).to_pylist()
            )
            chunks = [
                word[start : start + chunk_size]
                for word in prefixed
                for start in range(0, len(word), chunk_size)
            ]
            for chunk_batch in slice_batches(
                [pa.record_batch({"stretch": chunks})], "stretch", 2**17
            ):
                expected_counts += _expected_piece_counts(
                    chunk_batch["stretch"].to_pylist(), *broadcast_trie.value
                )
        yield pa.record_batch(
            {
                "node": np.flatnonzero(expected_counts),
                "uses": expected_counts[expected_counts != 0],
            }
        )

    totals = (
        words.mapInArrow(run_e_step, "node long, uses double")
        .groupBy("node")
        .agg(F.sum("uses"))
        .toArrow()
    )
    piece_counts = PRIOR_USES * np.exp(prior)
    piece_counts[totals[0].to_numpy()] += totals[1].to_numpy()
    return np.log(
        piece_counts / piece_counts.sum(),
        out=np.full(len(piece_counts), -np.inf),
        where=piece_counts > 0,
    )


def _with_marginals(
    counts: Staged, pieces: Mapping[bytes, float], iterations: int
) -> DataFrame:
    """Add ``log_marginal`` to ``counts``: each word's log10 probability over its whole-word edge and subword paths."""
    edges, prior, depth = build_piece_trie(pieces)
    scores = prior
    for _ in range(iterations):
        scores = _refit_pieces(
            counts.frame.where("trained > 0").select("word"), edges, scores, prior
        )
    broadcast_trie = counts.frame.sparkSession.sparkContext.broadcast(
        (edges, scores, depth)
    )
    # Add one pseudocount to the subword paths so they get all the probability mass when there is no training data.
    backoff_mass = DISCOUNT * counts.totals["distinct"] + 1
    total_count = counts.totals["words"] + 1

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "word", 2**17):
            log_counts = log_marginals(
                batch["word"].cast(pa.binary()).to_pylist(), *broadcast_trie.value
            ) + math.log(backoff_mass)
            discounted = batch["trained"].to_numpy() - DISCOUNT
            log_counts[discounted > 0] = np.logaddexp(
                log_counts[discounted > 0], np.log(discounted[discounted > 0])
            )
            yield batch.append_column(
                "log_marginal",
                pa.array((log_counts - math.log(total_count)) / math.log(10)),
            )

    return counts.frame.mapInArrow(
        score_words, "word string, count long, trained long, log_marginal double"
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Return each distinct ASCII-lowercased ``word`` with its total ``count`` and training count (``trained``)."""

    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", 2**22):
            words, words_per_row = split_words(pc.ascii_lower(batch["text"]))
            encoded = words.dictionary_encode()
            codes = encoded.indices.to_numpy()
            num_distinct = len(encoded.dictionary)
            train_mask = np.repeat(
                batch["trains"].to_numpy(zero_copy_only=False), words_per_row
            )
            counts = np.bincount(codes, minlength=num_distinct), np.bincount(
                codes[train_mask], minlength=num_distinct
            )
            yield pa.record_batch(
                [encoded.dictionary, *counts], ["word", "count", "trained"]
            )

    partial_counts = texts.select("trains", "text").mapInArrow(
        count_batch_words, "word string, count long, trained long"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("count").alias("count"), F.sum("trained").alias("trained")
    )


def _sum_over_words(
    texts: DataFrame, word_stats: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Return ``doc_id, trains, n_words`` and the ``_SUMS`` columns of ``word_stats`` summed over each row's words."""
    common_words = broadcast_common_words(
        word_stats, lit(8 * len(_SUMS)), broadcast_bytes
    )

    def sum_common_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, words_per_row, ranks in rank_words(
            batches, common_words, lower=True
        ):
            row_indices, is_common, (entries, _) = (
                parent_indices(words_per_row),
                ranks >= 0,
                common_words.value,
            )
            result = {
                "doc_id": batch["doc_id"],
                "trains": batch["trains"],
                "n_words": words_per_row.astype(np.int64),
            }
            result["rare"] = to_list_array(
                words.filter(~is_common),
                np.bincount(row_indices[~is_common], minlength=len(batch)),
            )
            ranks = ranks[is_common]
            row_indices = row_indices[is_common]
            for name in _SUMS:
                result[name] = np.bincount(
                    row_indices, entries[name].to_numpy()[ranks], len(batch)
                ).astype(float)
            yield pa.record_batch(result)

    schema = f"doc_id long, trains boolean, n_words long, rare array<string>, {' double, '.join(_SUMS)} double"
    common_sums = save(
        texts.mapInArrow(sum_common_words, schema).withColumn(
            "row_id", monotonically_increasing_id()
        )
    ).frame
    rare_words = common_sums.select("row_id", explode("rare").alias("word")).join(
        word_stats, "word"
    )
    rare_sums = rare_words.groupBy("row_id").agg(
        *[F.sum(name).alias(f"rare_{name}") for name in _SUMS]
    )
    totals = [
        (col(name) + coalesce(f"rare_{name}", lit(0.0))).alias(name) for name in _SUMS
    ]
    return common_sums.join(rare_sums, "row_id", "left").select(
        "doc_id", "trains", "n_words", *totals
    )


def score_texts(
    docs: DataFrame,
    pieces: Mapping[bytes, float],
    trains: Column,
    broadcast_bytes: int = BROADCAST_BYTES,
    iterations: int = 3,
) -> DataFrame:
    """Return ``doc_id, trains, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    A text's tokens are its ASCII-lowercased words plus an end token. ``score`` is the text's log10 probability: the
    product of its word marginals and the probability of its length. Both are learned from the rows where ``trains`` is
    true, starting from ``pieces`` and running ``iterations`` EM steps. ``base_score`` is the baseline: a word unigram
    model of the same rows with add-0.5 smoothing. ``n_known`` counts the tokens in that model's vocabulary. The
    baseline maps all other words to a single unknown token, whereas ``score`` also models their spelling.

    Null and empty texts contain only the end token, duplicate rows are counted each time, and ``base_score`` is 0 when
    there are no training rows. ``broadcast_bytes`` limits the common words that are broadcast instead of joined, and
    does not affect the result.
    """
    texts = keyed_unicode(docs, coalesce(trains, lit(False)).alias("trains")).drop(
        "variant"
    )
    counts = save(
        _count_words(texts),
        words=F.sum("trained"),
        distinct=count_if(col("trained") > 0),
    )
    marginals = save(_with_marginals(counts, pieces, iterations))
    counts.drop()
    num_train_docs = texts.where("trains").count()
    num_train_tokens = counts.totals["words"] + num_train_docs
    vocab_size = counts.totals["distinct"] + (num_train_docs > 0)
    end_prob = (num_train_docs + 0.5) / (num_train_tokens + 1)

    word_stats = marginals.frame.selectExpr(
        "word",
        "count",
        "double(trained > 0) AS known",
        "log10(trained + 0.5D) AS log_count",
        "log_marginal",
    )
    n_tokens = col("n_words") + 1
    base_score = (
        col("log_count")
        + math.log10(num_train_docs + 0.5)
        - n_tokens * math.log10(num_train_tokens + 0.5 * (vocab_size + 1))
    )
    length_log_prob = col("n_words") * math.log10(1 - end_prob) + math.log10(end_prob)
    return _sum_over_words(texts, word_stats, broadcast_bytes).select(
        "doc_id",
        "trains",
        n_tokens.alias("n_tokens"),
        (col("known").cast("long") + int(num_train_docs > 0)).alias("n_known"),
        lit(num_train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (col("log_marginal") + length_log_prob).alias("score"),
    )
