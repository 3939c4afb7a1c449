import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from rxreach.llm import queries
from rxreach.llm.mixing import mix_sources, schedule_blocks, allocate_budget
from tests.llm.corpus import (
    documents,
    get_id_text_pairs,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows


def make_rows_with_skewed_source():
    rng = random.Random(8)
    sources = rng.choices(
        ["web", "Books", "code", "ñews", None], [10, 1, 3, 3, 2], k=300
    )
    return [
        (doc_id, generate_text(rng, rng.randint(1, 9)), "en", source)
        for doc_id, source in enumerate(sources)
    ]


def test_allocate_budget_redistributes_excess_until_within_limits():
    def allocate(budget, weights, limits):
        return allocate_budget(
            Fraction(budget), [*map(Fraction, weights)], [*map(Fraction, limits)]
        )

    assert allocate(80, [5, 2, 1], [100, 100, 100]) == [50, 20, 10]
    assert allocate(80, [5, 2, 1], [20, 30, 100]) == [20, 30, 30]
    assert allocate(80, [5, 0, 1], [20, 30, 10]) == [20, 0, 10]


def test_every_schedule_prefix_approximates_source_weights(spark):
    block_counts = [700, 0, 290, 10]
    slots = sorted(schedule_blocks(spark, block_counts).collect())
    for source, count in enumerate(block_counts):
        assert [slot.block for slot in slots if slot.source_no == source] == list(
            range(count)
        )
        cumulative_counts = np.cumsum([slot.source_no == source for slot in slots])
        assert np.abs(cumulative_counts - np.arange(1, 1001) * count / 1000).max() < 4


def test_sources_meet_word_targets_in_fixed_size_blocks(spark):
    rows = (
        make_rows_with_skewed_source()
        + make_edge_case_rows()
        + [(2000, None, "en", "silent")]
    )
    mix = mix_sources(
        documents(spark, rows), [5, 2, 1], budget=1.5, max_epochs=2, block_words=50
    )
    sampled_pdf = mix.taken().toPandas()
    sources_pdf = sampled_pdf.groupby("source", dropna=False).agg(
        {"size": "sum", "taken": "sum", "target": "max"}
    )
    assert (
        len(sampled_pdf) == len(rows) - 1
        and (sampled_pdf.taken <= 2 * sampled_pdf["size"]).all()
    )
    assert sources_pdf.target.sum() == pytest.approx(1.5 * sampled_pdf["size"].sum())
    assert (abs(sources_pdf.taken - sources_pdf.target) <= 0.5).all() and (
        sources_pdf.target <= 2 * sources_pdf["size"]
    ).all()

    pieces_pdf = mix.pieces.toPandas().sort_values(["slot", "offset"])
    slots = pieces_pdf.groupby("slot")
    assert (slots.n_words.cumsum() - pieces_pdf.n_words == pieces_pdf.offset).all()
    assert slots.n_words.sum().max() == 50 and (slots.n_words.sum() < 50).sum() <= len(
        sources_pdf
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    rows = [
        (doc_id, "w " * 100, "en", source)
        for doc_id, source in enumerate([None, "é", "a", "B"])
    ]
    sampled_df = mix_sources(documents(spark, rows), [5, 2, 1], budget=0.325).taken()
    assert_same_rows(
        sampled_df.select("source", "taken"),
        [("B", 50), ("a", 20), ("é", 10), (None, 50)],
    )


def test_document_sampling_is_independent_of_partitioning(spark):
    rows = make_rows_with_skewed_source()
    weights = {"web": 1, "Books": 5, None: 1}
    docs_df = documents(spark, rows)
    mixed_df = mix_sources(docs_df, weights, budget=0.4, max_epochs=2).documents(
        docs_df
    )
    counts_by_id = Counter(row.doc_id for row in mixed_df.collect())
    assert mixed_df.dtypes == docs_df.dtypes
    for source, expected in {
        "Books": {2},
        "web": {0, 1},
        "code": {0},
        None: {1, 2},
    }.items():
        assert {counts_by_id[row[0]] for row in rows if row[3] == source} == expected

    repartitioned_rows = (
        mix_sources(documents(spark, rows[::-1], 7), weights, budget=0.4, max_epochs=2)
        .taken()
        .collect()
    )
    assert all(
        counts_by_id[row.doc_id] == int(row.taken / row.size + 0.5)
        for row in repartitioned_rows
    )


def test_two_full_epochs_include_each_non_blank_document_twice(spark):
    docs_df = documents(spark, make_edge_case_rows())
    mixed_df = mix_sources(docs_df, [1], budget=3, max_epochs=2).documents(docs_df)
    assert_same_rows(
        mixed_df.select("doc_id", "text"),
        2 * [row for row in get_id_text_pairs(make_edge_case_rows()) if row[1].strip()],
    )


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(documents(spark, []), [1]).taken().collect() == []


def test_source_mix_query_counts_words_per_document(spark, corpus_dir, delivered_rows):
    word_counts_df = queries.source_mix(spark, corpus_dir).select("doc_id", "size")
    assert_same_rows(
        word_counts_df,
        [(row[0], len(row[1].encode().split())) for row in delivered_rows],
    )
