import random
from itertools import combinations

import numpy as np
import pytest

from rxreach.llm import jaccard_join as join_module
from rxreach.llm import queries
from rxreach.llm.jaccard_join import drop_near_duplicates, jaccard_join
from rxreach.llm.lsh_forest import LSHForest
from tests.llm.corpus import (
    documents,
    generate_words,
    get_id_text_pairs,
    make_edge_case_rows,
)
from tests.support import assert_same_rows


def shingles(text):
    words = text.encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force(rows):
    """Compute the expected ``(doc_id, class_id, n_links, class_size)`` rows by comparing all document pairs."""
    ids = [doc_id for doc_id, _ in get_id_text_pairs(rows)]
    shingle_sets = [shingles(text) for _, text in get_id_text_pairs(rows)]
    link_counts = [0] * len(ids)
    clusters = [{index} for index in range(len(ids))]
    for a, b in combinations(range(len(ids)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            merged_cluster = clusters[a] | clusters[b]
            for member in merged_cluster:
                clusters[member] = merged_cluster
    return [
        (
            ids[n],
            min(ids[member] for member in clusters[n]),
            link_counts[n],
            len(clusters[n]),
        )
        for n in range(len(ids))
    ]


def make_near_duplicate_rows():
    """Return rows where a third are near duplicates of one text, plus an edit chain, boilerplate and borderline pairs."""
    rng = random.Random(4)

    def replace_random_words(words, num_edits):
        words = list(words)
        for index in rng.sample(range(len(words)), num_edits):
            words[index] = f"edit{rng.random()}"
        return words

    base, chain, boilerplate = (generate_words(rng, 150) for _ in range(3))
    texts = [replace_random_words(base, rng.randint(0, 4)) for _ in range(45)]
    texts += [chain := replace_random_words(chain, 3) for _ in range(15)]
    texts += [boilerplate + generate_words(rng, rng.randint(15, 80)) for _ in range(40)]
    for size in (4, 40):
        texts += [
            [f"w{size}.{n}" for n in range(count + 4)]
            for count in (size, size * 5 // 4, size - 1)
        ]
    texts += [
        ["Two", "words"],
        ["two", "WORDS"],
        ["two"],
        *(generate_words(rng, 40) for _ in range(20)),
    ]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.mark.parametrize("block_weight", [384, 6])
def test_clusters_and_link_counts_match_brute_force(spark, monkeypatch, block_weight):
    monkeypatch.setattr(join_module, "BLOCK_WEIGHT", block_weight)
    rows = make_near_duplicate_rows() + make_edge_case_rows()
    assert_same_rows(jaccard_join(documents(spark, rows)), brute_force(rows))


def test_keeps_lowest_id_per_cluster_when_large_groups_are_not_fully_compared(
    spark, monkeypatch
):
    monkeypatch.setattr(join_module, "BLOCK_WEIGHT", 4)
    rows = make_near_duplicate_rows() + make_edge_case_rows()
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [row[:1] for row in brute_force(rows) if row[0] == row[1]],
    )


@pytest.mark.parametrize(
    ("recall", "trees", "depth"), [(0.5, 4, 8), (0.85, 4, 4), (0.9999, 32, 6)]
)
def test_prefix_depth_meets_target_recall_at_similarity_threshold(recall, trees, depth):
    forest = LSHForest(recall=recall, trees=trees)
    hits = []
    for pair_id in range(400):
        words = [f"{pair_id}.{index}".encode() for index in range(104)]
        labels, sizes = zip(
            *(forest.labels(b" ".join(words[:count])) for count in (104, 84)),
            strict=True,
        )
        hits.append(
            forest.candidates(
                [doc_labels[None] for doc_labels in labels],
                [np.array([size]) for size in sizes],
            ).item()
        )
    assert forest.least_depth == depth
    assert recall - 0.04 <= np.mean(hits) <= forest.recall_at(depth, 0.8) + 0.06


def test_rejects_unachievable_recall():
    with pytest.raises(ValueError, match="recall"):
        LSHForest(trees=1)


def test_empty_input_returns_no_links(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_near_duplicates_query_matches_brute_force(spark, corpus_dir, delivered_rows):
    assert_same_rows(
        queries.near_duplicates(spark, corpus_dir), brute_force(delivered_rows)
    )
