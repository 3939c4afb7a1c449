import hashlib
import random

import pytest
from tokenizers import Tokenizer

from rxreach.llm import bpe, queries
from rxreach.operators.joins import create_local_table
from tests.llm.corpus import documents, get_id_text_pairs, make_edge_case_rows
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_file(queries.WORD_TOKENIZER)


def tokenize_with_reference_library(rows, path):
    tokenizer = Tokenizer.from_file(path)
    encoded = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in get_id_text_pairs(rows)
    ]
    return [
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 400, 2**20])
def test_encode_and_decode_match_reference_library(spark, path, broadcast_bytes):
    # Deliberately jumbled synthetic text: special tokens, whitespace variants and standalone combining accents.
    fragments = [
        "<|endoftext|>",
        "<|startoftext|>",
        "'s",
        "'",
        "It",
        "ΟΔΟΣ",
        "İ",
        "é",
        "́",
        "12",
        "...",
        "🙂",
    ]
    fragments += [
        " ",
        " ",
        "\n",
        "\t",
        "\x0b",
        "\x0c",
        "\r",
        "\x1f",
        "\x85",
        "\xa0",
        "　",
        "\0",
    ]
    rng = random.Random(6)
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=30))) for doc_id in range(150)
    ] + make_edge_case_rows()
    encoded_df = bpe.encode(documents(spark, rows), path, broadcast_bytes)
    assert_same_rows(
        bpe.decode(encoded_df, path), tokenize_with_reference_library(rows, path)
    )


def test_decode_skips_invalid_token_ids_and_preserves_other_columns(spark, path):
    rows = [
        ("a", 1, "old", [320, None, 10**6, 49407]),
        ("b", None, None, None),
        (None, 3, None, []),
    ]
    decoded_df = bpe.decode(
        create_local_table(
            spark, rows, "piece string, row int, decoded string, ids array<int>"
        ),
        path,
    )
    expected = [("a", 1, "a</w> <|endoftext|>"), ("b", None, ""), (None, 3, "")]
    assert_same_rows(decoded_df.select("piece", "row", "decoded"), expected)


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word by word"):
        bpe.encode(documents(spark, []), queries.tokenizer_file("byte_bpe_50k.json"))


def test_empty_input_returns_no_tokens(spark, path):
    assert bpe.decode(bpe.encode(documents(spark, []), path), path).collect() == []


def test_token_digests_query_matches_reference_library(
    spark, path, corpus_dir, delivered_rows
):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = tokenize_with_reference_library(delivered_rows, path)
    expected = [
        (doc_id, len(ids), hash_text(" ".join(map(str, ids))), hash_text(text))
        for doc_id, ids, text in encoded
    ]
    assert_same_rows(queries.token_digests(spark, corpus_dir), expected)
