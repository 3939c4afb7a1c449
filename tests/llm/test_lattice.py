import math
import random
import struct
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rxreach.llm import lattice, queries
from rxreach.llm.lattice import (
    log_marginals,
    build_piece_trie,
    read_piece_scores,
    score_texts,
)
from tests.llm.corpus import (
    documents,
    get_id_text_pairs,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def pieces():
    return read_piece_scores(queries.tokenizer_file(queries.PIECE_MODEL))


def compute_forward_backward(word, pieces):
    """Return a word's lattice edges and the forward and backward log probabilities at each position."""
    spans = [
        (start, end)
        for end in range(1, len(word) + 1)
        for start in range(max(end - 50, 0), end)
    ]
    edges = [
        (start, end, pieces[word[start:end]])
        for start, end in spans
        if word[start:end] in pieces
    ]
    forward = [0.0] + [-np.inf] * len(word)
    backward = [-np.inf] * len(word) + [0.0]
    for start, end, score in edges:
        forward[end] = np.logaddexp(forward[end], forward[start] + score)
    for start, end, score in reversed(edges):
        backward[start] = np.logaddexp(backward[start], score + backward[end])
    return edges, forward, backward


def fitted(words, prior_scores):
    pieces = prior_scores
    for _ in range(3):
        expected_counts = {
            piece: 100 * math.exp(score) for piece, score in prior_scores.items()
        }
        for chunk in (
            word[start : start + 256]
            for word in words
            for start in range(0, len(word), 256)
        ):
            edges, forward, backward = compute_forward_backward(chunk, pieces)
            for start, end, score in edges:
                expected_counts[chunk[start:end]] += math.exp(
                    forward[start] + score + backward[end] - forward[-1]
                )
        total = sum(expected_counts.values())
        pieces = {
            piece: math.log(count / total) for piece, count in expected_counts.items()
        }
    return pieces


def brute_force(rows, pieces, is_training):
    tokenized_docs = [
        (doc_id, [*text.encode().lower().split(), None])
        for doc_id, text in get_id_text_pairs(rows)
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training(doc_id)
        for token in tokens
    )
    total = counts.total()
    eos_prob = (counts[None] + 0.5) / (total + 1)
    discounted_counts = {
        b" " + word: count - 0.75 for word, count in counts.items() if word
    }
    fitted_scores = fitted(discounted_counts, pieces)

    @cache
    def compute_log_marginal(word):
        log_backoff_mass = compute_forward_backward(word, fitted_scores)[1][
            -1
        ] + math.log(0.75 * len(discounted_counts) + 1)
        log_total_mass = np.logaddexp(
            log_backoff_mass,
            math.log(discounted_counts[word]) if word in discounted_counts else -np.inf,
        )
        return log_total_mass / math.log(10) - math.log10(total - counts[None] + 1)

    return [
        (
            doc_id,
            is_training(doc_id),
            len(tokens),
            sum(counts[token] > 0 for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                for token in tokens
            ),
            float(
                sum(
                    compute_log_marginal(b" " + word) + math.log10(1 - eos_prob)
                    for word in tokens[:-1]
                )
                + math.log10(eos_prob)
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]


def test_word_probability_sums_over_all_segmentations():
    probs = {b" ": 0.1, b"a": 0.2, b"b": 0.3, b" a": 0.15, b"ab": 0.05, b" ab": 0.2}
    trie = build_piece_trie({piece: math.log(prob) for piece, prob in probs.items()})
    expected = [
        0.1 * 0.2 * 0.3 + 0.15 * 0.3 + 0.1 * 0.05 + 0.2,
        0.1 * 0.3,
        0.1 * 0.2 + 0.15,
    ]
    assert np.exp(log_marginals([b"ab", b"b", b"a"], *trie)) == pytest.approx(expected)


def test_chunking_long_words_preserves_log_marginals(pieces, monkeypatch):
    words = [("internationalisierungé" * 10).encode(), b"a"]
    trie = build_piece_trie(pieces)
    expected = log_marginals(words, *trie)
    monkeypatch.setattr(lattice, "SHORT_WORD_BYTES", 0)
    monkeypatch.setattr(lattice, "CHUNK_BYTES", 7)
    assert log_marginals(words, *trie) == pytest.approx(expected, rel=1e-12)


def test_piece_probabilities_sum_to_one_and_follow_rank_order(pieces):
    assert np.exp(list(pieces.values())).sum() == pytest.approx(1)
    assert pieces[b" the"] > pieces[b" device"] >= pieces[b"\xff"]


def serialize_unigram_model(probs):
    """Serialize a SentencePiece model to protobuf wire format: each piece, its score and type (1 normal, 2 unknown)."""
    entries = [
        ("<unk>", 0.0, 2),
        *((piece, math.log(prob), 1) for piece, prob in probs.items()),
    ]

    def encode_first_field(value):
        return bytes([0x0A, len(value)]) + value

    return b"".join(
        encode_first_field(
            encode_first_field(piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        for piece, score, piece_type in entries
    )


def test_reading_unigram_model_preserves_relative_probabilities(tmp_path):
    probs = {"▁": 0.3, "a": 0.4, "▁a": 0.2, "▁ab": 0.0999, "b": 0.0001}
    path = tmp_path / "unigram.model"
    path.write_bytes(serialize_unigram_model(probs))
    loaded_probs = {
        piece: math.exp(score) for piece, score in read_piece_scores(str(path)).items()
    }
    # Each of the 253 out-of-vocabulary bytes gets the probability of the rarest piece.
    total = 1 + 253 * probs["b"]
    for piece, prob in probs.items():
        assert loaded_probs[piece.replace("▁", " ").encode()] == pytest.approx(
            prob / total, rel=1e-5
        )
    assert b"<unk>" not in loaded_probs and loaded_probs[b"z"] == loaded_probs[b"b"]


@pytest.mark.parametrize(
    ("broadcast_bytes", "last_trained"), [(0, 1006), (2000, 1007), (2**20, None)]
)
def test_edge_case_scores_match_brute_force(
    spark, pieces, broadcast_bytes, last_trained
):
    scores_df = score_texts(
        documents(spark, make_edge_case_rows()),
        pieces,
        col("doc_id") <= lit(last_trained),
        broadcast_bytes,
    )
    expected = brute_force(
        make_edge_case_rows(),
        pieces,
        lambda doc_id: last_trained is not None and doc_id <= last_trained,
    )
    assert sorted(scores_df.collect()) == [
        pytest.approx(row, rel=1e-9, abs=1e-6) for row in sorted(expected)
    ]


def test_held_out_texts_score_near_baseline_and_do_not_leak_into_training(
    spark, pieces
):
    rng = random.Random(3)
    rows = [
        (doc_id, generate_text(rng, 20, ["en", "de", "fr"][doc_id % 3]))
        for doc_id in range(100)
    ]

    def sum_held_out_scores(rows):
        scores_df = score_texts(documents(spark, rows), pieces, col("doc_id") < 80)
        return (
            scores_df.where("doc_id BETWEEN 80 AND 99")
            .agg(F.sum("score"), F.sum("base_score"))
            .first()
        )

    score, base_score = sum_held_out_scores(rows)
    assert 1.15 * base_score < score < 0
    assert sum_held_out_scores(
        [*rows, (100, rows[90][1] + " unheard")]
    ) == pytest.approx((score, base_score), rel=1e-12)


def test_empty_input_returns_no_scores(spark, pieces):
    assert score_texts(documents(spark, []), pieces, lit(True)).collect() == []


def test_document_likelihoods_query_matches_brute_force(
    spark, pieces, corpus_dir, delivered_rows
):
    scored_rows = brute_force(
        delivered_rows, pieces, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 != 1
    )
    expected = [
        (doc_id, not is_training, *rest) for doc_id, is_training, *rest in scored_rows
    ]
    assert_same_rows(queries.document_likelihoods(spark, corpus_dir), expected)
