import hashlib
import random
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxreach.llm import queries, suffix_dedup
from rxreach.llm.spans import remove_spans
from rxreach.llm.suffix_dedup import (
    extract_all_passages,
    remove_indexed_strings,
    remove_repeated_strings,
)
from rxreach.llm.suffix_index import SuffixArray, SuffixIndex
from rxreach.operators.joins import HOT_KEYS, union_tables
from tests.llm.corpus import (
    documents,
    get_id_text_pairs,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows


def brute_force(rows, window_size):
    """Return expected ``doc_id, n_bytes, removed span count, kept`` rows by tracking every window seen."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(get_id_text_pairs(rows))):
        data = text.encode()
        is_removed = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                is_removed[start : start + window_size] = True
            seen.add(data[start : start + window_size])
        retained_bytes = np.frombuffer(data, np.uint8)[~is_removed].tobytes()
        results[doc_id, text] = (
            doc_id,
            len(data),
            sum(bool(flag) for flag, _ in groupby(is_removed)),
            retained_bytes,
        )
    return [results[row] for row in get_id_text_pairs(rows)]


def outcome(result):
    return result.selectExpr("doc_id", "n_bytes", "size(removed)", "kept")


def make_rows_with_duplicate_substrings():
    rng = random.Random(2)
    passage = generate_text(rng, 8)
    boilerplate = generate_text(rng, 2)[:90]
    texts = [
        generate_text(rng, 4)
        + passage[: rng.choice([98, 99, 100, 101, 300])]
        + generate_text(rng, 3)
        for _ in range(20)
    ]
    texts += [boilerplate + generate_text(rng, 3) for _ in range(30)]
    texts += [
        passage,
        passage,
        passage * 3,
        "ab" * 400,
        "abc" * 34,
        "z" * 100,
        "y" * 101,
        "\0" * 150,
        "é" * 70,
    ]
    texts += [
        "".join(rng.choices("ab", k=period)) * 8
        for period in (13, 40, 68, 69, 70, 99, 100, 101)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("length", "batches", "crowded"), [(100, 3, 2**17), (100, 2, 150), (32, 1, 2**17)]
)
def test_removed_bytes_match_brute_force(spark, monkeypatch, length, batches, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED_WINDOWS", crowded)
    rows = make_rows_with_duplicate_substrings() + make_edge_case_rows()
    result = remove_repeated_strings(documents(spark, rows), length, batches)
    assert_same_rows(outcome(result), brute_force(rows, length))


def test_only_bounded_lists_of_hot_keys_are_broadcast(spark, monkeypatch, capsys):
    original_save = suffix_dedup.save

    def explain_and_save(df, **totals):
        df.explain()
        return original_save(df, **totals)

    monkeypatch.setattr(suffix_dedup, "save", explain_and_save)
    monkeypatch.setattr(suffix_dedup, "CROWDED_WINDOWS", 150)
    result = remove_repeated_strings(
        documents(spark, make_rows_with_duplicate_substrings()), batches=1
    )
    plan_lines = capsys.readouterr().out.splitlines()
    broadcast_inputs = [
        child for parent, child in pairwise(plan_lines) if "BroadcastExchange" in parent
    ]
    assert broadcast_inputs and all(
        f"TakeOrderedAndProject(limit={HOT_KEYS}," in line for line in broadcast_inputs
    )
    assert_same_rows(
        outcome(result), brute_force(make_rows_with_duplicate_substrings(), 100)
    )


def test_indexes_incrementally_across_batches_and_jobs(spark, tmp_path):
    rows = make_rows_with_duplicate_substrings()
    index, spans, level_sizes = SuffixIndex(100, shards=3), [], []
    for start in range(0, len(rows), 17):
        spans.append(
            index.add(
                extract_all_passages(documents(spark, rows[start : start + 17]), 100)
            ).frame
        )
        level_sizes.append([level.batches for level in index.levels])
        if len(level_sizes) == 3:
            index.write(spark, str(tmp_path / "index"))
            index = SuffixIndex.read(spark, str(tmp_path / "index"))
    assert level_sizes == [[1], [2], [2, 1], [4]]
    assert_same_rows(
        outcome(remove_spans(documents(spark, rows), union_tables(spans))),
        brute_force(rows, 100),
    )


def test_passages_are_deduplicated_before_indexing(spark, monkeypatch):
    rows = make_rows_with_duplicate_substrings()
    index = SuffixIndex(100, shards=3)
    original_add = SuffixIndex.add
    batches = [
        rows[:30],
        rows[30:] + [(100 + i, rows[40][1]) for i in range(50)] + make_edge_case_rows(),
    ]

    def assert_distinct_and_add(self, passages):
        assert passages.groupBy("passage").count().where("count > 1").isEmpty()
        return original_add(self, passages)

    monkeypatch.setattr(SuffixIndex, "add", assert_distinct_and_add)
    results = [
        outcome(remove_indexed_strings(documents(spark, batch), index))
        for batch in batches
    ]
    assert_same_rows(union_tables(results), brute_force(batches[0] + batches[1], 100))


@settings(deadline=None, max_examples=40)
@given(st.integers(10, 9000), st.integers(10, 9000), st.integers(0, 99))
def test_merged_suffix_array_contains_each_window_once_in_sorted_order(
    first_size, second_size, seed
):
    rng, length = random.Random(seed), 10
    texts = [
        bytes(rng.choices(b"\0a\xff", k=size)) for size in (first_size, second_size)
    ]
    old, new = (
        SuffixArray.of_first_occurrences(
            text, np.arange(len(text) - length + 1), length
        )
        for text in texts
    )
    merged = old.compacted().merged(new.without(old).compacted())
    windows = {
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    }
    assert [merged.text[start : start + length] for start in merged.suffixes] == sorted(
        windows
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_strings(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_delivered_documents(
    spark, corpus_dir, delivered_rows
):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            span_count,
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, span_count, retained_bytes in brute_force(
            delivered_rows, 100
        )
    ]
    assert_same_rows(queries.repeated_strings(spark, corpus_dir), expected)
