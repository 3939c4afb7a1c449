import random
import re
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh3_64_intdigest

from rxreach.llm import queries
from rxreach.llm.sentence_dedup import (
    SpanRule,
    remove_repeated_sentences,
    split_sentences,
)
from tests.llm.corpus import (
    documents,
    generate_words,
    get_id_text_pairs,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows


def find_inner_span_starts(words, rule):
    """Return the starting word offsets of spans within a sentence, using naive sliding-window winnowing."""
    span_count = len(words) - rule.ample_words + 1
    window_size = rule.passage_words - rule.ample_words + 1
    hashes = [
        xxh3_64_intdigest(b" ".join(words[i : i + rule.ample_words]))
        for i in range(span_count)
    ]
    minimizers = set()
    for start in range(span_count - window_size + 1):
        min_hash = min(hashes[start : start + window_size])
        minimizers.update(
            i for i in range(start, start + window_size) if hashes[i] == min_hash
        )
    deduped_starts = [
        next(group)
        for _, group in groupby(
            sorted(minimizers), lambda i: (hashes[i], i // window_size)
        )
    ]
    return sorted({0, *deduped_starts, span_count - 1}) if span_count > 1 else []


def remove_duplicate_inner_spans(sentence, seen, rule):
    words, removed_indices = sentence.split(), set()
    for start in find_inner_span_starts(words, rule):
        span = b" ".join(words[start : start + rule.ample_words])
        removed_indices.update(
            range(start, start + rule.ample_words) if span in seen else ()
        )
        seen.add(span)
    retained_words = (
        word
        for i, word in enumerate(re.findall(rb"\S+\s*", sentence))
        if i not in removed_indices
    )
    return re.match(rb"\s*", sentence)[0] + b"".join(retained_words)


def brute_force(rows, rule=SpanRule()):
    """Return expected ``doc_id, text`` rows by checking every span of up to 20 sentences, not just the shortest."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(get_id_text_pairs(rows))):
        sentences = split_sentences(text.encode())
        normalized, removed_indices = [
            b" ".join(sentence.split()) for sentence in sentences
        ], set()
        for first in range(len(normalized)):
            n_words = 0
            for last in range(first, min(first + 20, len(normalized))):
                n_words += max(
                    len(normalized[last].split()), len(normalized[last]) // 12
                )
                if n_words >= rule.ample_words or (
                    n_words >= rule.least_words and last - first + 1 >= rule.sentences
                ):
                    span = tuple(normalized[first : last + 1])
                    removed_indices.update(
                        range(first, last + 1) if span in seen else ()
                    )
                    seen.add(span)
        deduped_sentences = [
            remove_duplicate_inner_spans(sentence, seen, rule) for sentence in sentences
        ]
        retained_bytes = b"".join(
            sentence
            for i, sentence in enumerate(deduped_sentences)
            if i not in removed_indices
        )
        results[doc_id, text] = (doc_id, retained_bytes.decode() if sentences else text)
    return [results[row] for row in get_id_text_pairs(rows)]


def test_splits_sentences_on_terminal_punctuation_and_line_breaks():
    text = ' Pi is 3.14. "Really?!" Yes\n\n  そうです。はい！ a.b'
    expected = [
        " Pi is 3.14. ",
        '"Really?!" ',
        "Yes\n\n  ",
        "そうです。",
        "はい！ ",
        "a.b",
    ]
    assert [
        sentence.decode() for sentence in split_sentences(text.encode())
    ] == expected


@given(st.text(alphabet='a .!\n\t")。あ'))
def test_sentences_concatenate_to_original_text(text):
    assert b"".join(split_sentences(text.encode())) == (
        text.encode() if text.strip() else b""
    )


def test_keeps_only_first_occurrence_of_passage(spark, lookup_size):
    rng = random.Random(3)
    passage = generate_text(rng, 6) + " "
    long_sentence = " ".join(generate_words(rng, 55)) + ". "
    unique_texts = [generate_text(rng, 3) + " " for _ in range(8)]
    cases = [
        (unique_texts[0] + passage + long_sentence + "Yes. No. So. ", None),
        (
            unique_texts[1] + passage.replace(". ", ".\n") + unique_texts[2],
            unique_texts[1] + unique_texts[2],
        ),
        (
            unique_texts[3] + long_sentence + unique_texts[4],
            unique_texts[3] + unique_texts[4],
        ),
        (
            unique_texts[5] + unique_texts[6] + unique_texts[5],
            unique_texts[5] + unique_texts[6],
        ),
        (unique_texts[7] + "Yes. No. So. ", None),
        (passage, ""),
    ]
    result = remove_repeated_sentences(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    )
    expected = [
        (doc_id, text if deduped is None else deduped)
        for doc_id, (text, deduped) in enumerate(cases)
    ]
    assert_same_rows(result.select("doc_id", "text"), expected)


def test_deduplicates_unpunctuated_passage_at_any_offset_and_keeps_other_words(spark):
    rng, rows = random.Random(4), []
    for doc_id in range(200):
        passage = [f"shared{doc_id // 2}x{i}" for i in range(50)]
        unique_words = [f"own{doc_id}x{i}" for i in range(rng.randint(0, 150))]
        offset = rng.randint(0, len(unique_words))
        rows.append(
            (doc_id, " ".join(unique_words[:offset] + passage + unique_words[offset:]))
        )
    rows.append((200, "la " * 5000))
    deduped_by_id = dict(
        remove_repeated_sentences(documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )

    assert deduped_by_id.pop(200).count("la") <= 30
    for doc_id, text in deduped_by_id.items():
        removed_words = set(rows[doc_id][1].split()) - set(text.split())
        assert all(word.startswith("shared") for word in removed_words)
        assert len(removed_words) >= 30 if doc_id % 2 else text == rows[doc_id][1]


def test_span_rule_rejects_span_longer_than_passage():
    with pytest.raises(ValueError, match="passage_words"):
        SpanRule(ample_words=60)


def test_edge_cases_match_brute_force(spark):
    result = remove_repeated_sentences(documents(spark, make_edge_case_rows()))
    assert_same_rows(
        result.select("doc_id", "text"), brute_force(make_edge_case_rows())
    )


def test_handles_empty_input_and_null_text(spark):
    assert remove_repeated_sentences(documents(spark, [])).collect() == []
    assert_same_rows(
        remove_repeated_sentences(documents(spark, [(1, None)])), [(1, "", 0, 0, [])]
    )


def test_query_matches_brute_force_on_delivered_documents(
    spark, corpus_dir, delivered_rows
):
    result = queries.repeated_sentences(spark, corpus_dir).collect()
    assert_same_rows([row[:2] for row in result], brute_force(delivered_rows))
    assert all(
        row.n_removed == sum(span.stop - span.start for span in row.removed)
        for row in result
    )
