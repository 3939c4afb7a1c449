import hashlib
import random
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from rxreach.llm import exact_dedup, queries
from rxreach.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from tests.llm.corpus import documents, get_id_text_pairs, make_edge_case_rows
from tests.support import assert_same_rows


def make_rows_with_skewed_text():
    rng = random.Random(1)
    return [
        (doc_id, "hot" if doc_id % 3 == 0 else f"text {rng.randrange(150)}")
        for doc_id in range(600)
    ] + make_edge_case_rows()


@pytest.mark.parametrize(
    ("keep", "fan_in", "partitions"),
    [("smallest", 2, 7), ("largest", 4, 6), ("largest", 8, 1)],
)
def test_duplicate_groups_match_python_reference(spark, keep, fan_in, partitions):
    rows = make_rows_with_skewed_text()
    ids_by_text = defaultdict(list)
    for doc_id, text in get_id_text_pairs(rows):
        ids_by_text[text].append(doc_id)
    select_id = min if keep == "smallest" else max
    expected = [
        (
            doc_id,
            select_id(ids),
            len(ids),
            doc_id == select_id(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    assert_same_rows(
        find_exact_duplicates(documents(spark, rows, partitions), keep, fan_in).drop(
            "variant"
        ),
        expected,
    )


def test_hash_collisions_do_not_merge_distinct_texts():
    def make_run(*entries):
        return np.array(
            [
                (7, length, fingerprint * 32, rank, 1)
                for length, fingerprint, rank in entries
            ],
            exact_dedup._ENTRY_DTYPE,
        )

    merged = merge_runs(
        [
            make_run((5, b"a", 9), (5, b"b", 4)).tobytes(),
            make_run((5, b"a", 2), (6, b"b", 1)).tobytes(),
        ]
    )
    assert [(entry["length"], entry["rank"], entry["rows"]) for entry in merged] == [
        (5, 2, 2),
        (5, 4, 1),
        (6, 1, 1),
    ]


def test_keeps_one_row_per_text_and_preserves_schema(spark, lookup_size):
    rows = [
        (1, "a"),
        (2, "a"),
        (3, "a "),
        (4, None),
        (5, ""),
        (6, "b"),
        (6, "b"),
        (6, "c"),
        (7, "c"),
        (None, "d"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs_df, keep="largest")
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(2, "a"), (3, "a "), (5, ""), (6, "b"), (7, "c")],
    )


def test_empty_input_returns_no_duplicates(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_rejects_non_power_of_two_fan_in(spark):
    with pytest.raises(ValueError, match="power of two"):
        find_exact_duplicates(documents(spark, []), fan_in=6)


def test_exact_duplicates_query_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_COPIES_SQL).fetchall()
    assert_same_rows(queries.exact_duplicates(spark, corpus_dir), expected)
