import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from rxreach import scratch
from rxreach.llm import kneser_ney
from rxreach.llm.arrays import hash_words
from rxreach.llm.kneser_ney import discounts, compute_perplexities, train_ngram_model
from rxreach.llm.quality import classify_quality, select_trusted_documents
from rxreach.llm.queries import read_documents
from rxreach.operators.joins import create_local_table
from tests.llm.corpus import (
    documents,
    get_id_text_pairs,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.following = defaultdict(dict)
        self.taken = {}
        counts = Counter(ngram for text in set(texts) for ngram in self.ngrams(text))
        for length in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.taken[length] = [
                0,
                *discounts([counts_of_counts[count] for count in (1, 2, 3, 4)]),
            ]
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                sum(freqs.values()),
                sum(
                    self.taken[len(context) + 1][min(count, 3)]
                    for count in freqs.values()
                ),
            )
            for context, freqs in self.following.items()
        }

    def ngrams(self, text):
        tokens = ["begin"] * (self.order - 1) + text.encode().lower().split() + ["end"]
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.following[()]) + 1)
        if ngram[:-1] not in self.sums:
            return self.chance(ngram[1:])
        count, (total, backoff_mass) = (
            self.following[ngram[:-1]].get(ngram[-1], 0),
            self.sums[ngram[:-1]],
        )
        return (
            count
            - self.taken[len(ngram)][min(count, 3)]
            + backoff_mass * self.chance(ngram[1:])
        ) / total

    def perplexity(self, text):
        return 10 ** -np.mean(
            [math.log10(self.chance(ngram)) for ngram in self.ngrams(text)]
        )


def count_shuffled_text_rows(plan):
    """Count the rows an executed plan shuffled in exchanges that include a ``text`` column."""
    child_rows = sum(
        count_shuffled_text_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )
    if plan.nodeName() == "Exchange" and "text" in plan.schema().fieldNames():
        return child_rows + plan.metrics().apply("shuffleRecordsWritten").value()
    return child_rows


def test_discounts_are_derived_from_counts_of_counts():
    assert discounts([100, 50, 20, 10]) == pytest.approx([0.5, 1.4, 2.0])
    assert discounts([100, 0, 0, 0]) == [0.5, 1.0, 1.5]


@pytest.mark.parametrize(("order", "broadcast_bytes"), [(3, 1600), (1, 0)])
def test_perplexities_match_reference_model(spark, order, broadcast_bytes):
    rng = random.Random(7)
    trusted_rows = [(i, generate_text(rng, 8)) for i in range(60)] + [
        (60, None),
        (61, "twice"),
        (62, "twice"),
    ]
    reference = ReferenceKneserNeyModel(
        [text for _, text in get_id_text_pairs(trusted_rows)], order
    )
    context = reference.ngrams(trusted_rows[0][1])[3][:-1]
    assert sum(
        reference.chance((*context, word))
        for word in [*reference.following[()], "unknown"]
    ) == pytest.approx(1)

    rows = (
        trusted_rows[:5] + [(70, generate_text(rng, 8, "de"))] + make_edge_case_rows()
    )
    model = train_ngram_model(documents(spark, trusted_rows), order)
    result = compute_perplexities(
        documents(spark, rows), model, shards=2, broadcast_bytes=broadcast_bytes
    )
    expected = [
        (doc_id, len(reference.ngrams(text)), reference.perplexity(text))
        for doc_id, text in get_id_text_pairs(rows)
    ]
    assert sorted(result.collect()) == [
        pytest.approx(row, rel=1e-9) for row in sorted(expected)
    ]


def test_word_hashing_partitioning_and_hot_cell_replication_preserve_perplexity(
    spark, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "cell_count", lambda spark, rows: 19)
    monkeypatch.setattr(kneser_ney, "TOKENS_PER_COPY", 200)
    rng = random.Random(3)
    rows = [(f"text {i}", generate_text(rng, 6) + " hot pair" * 20) for i in range(50)]
    docs, trusted_docs = (
        create_local_table(spark, data, "doc_id string, text string").coalesce(3)
        for data in (rows, rows[:30])
    )
    model = train_ngram_model(trusted_docs, 4, broadcast_bytes=480)
    reference = ReferenceKneserNeyModel(dict(rows[:30]).values(), 4)
    expected = [
        (doc_id, len(reference.ngrams(text)), reference.perplexity(text))
        for doc_id, text in rows
    ]
    assert_same_rows(
        compute_perplexities(docs, model, shards=3, broadcast_bytes=240), expected
    )


def test_word_hashes_match_iff_bytes_match():
    # Synthetic inputs: invalid UTF-8, and words that differ by one byte or only in length.
    similar = [
        b"a" * prefix_len + b"b" + b"a" * suffix_len
        for prefix_len in range(26)
        for suffix_len in range(26)
    ]
    texts = [
        b"",
        bytes(range(256)),
        b" \t",
        b"\0 \0\0 a a\0",
        b" ".join(similar),
        b"\r\n".join(reversed(similar)),
        b"",
    ]
    words = [word for text in texts for word in text.split()]
    hashes, counts = hash_words(texts)
    assert counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_model_uses_under_five_bytes_of_scratch_space_per_ngram(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(scratch, "_scratch_root", lambda spark: str(tmp_path))
    rng = random.Random(5)
    texts = [generate_text(rng, 40) for _ in range(200)]
    train_ngram_model(documents(spark, enumerate(texts)))
    ngram_count = sum(
        len(freqs) for freqs in ReferenceKneserNeyModel(texts, 3).following.values()
    )
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 5 * ngram_count
    )


@pytest.mark.parametrize(
    ("limit", "most_rows"), [({}, 0), ({"broadcast_bytes": 800}, 200)]
)
def test_untrusted_texts_are_filtered_before_shuffle(spark, setting, limit, most_rows):
    docs = spark.range(2000).selectExpr(
        "id AS doc_id", "string(id) AS text", "0 AS slot", "0 AS bits"
    )
    labels = spark.range(0, 2000, 20).selectExpr(
        "int(id) AS doc_id", "1 AS quality", "0 AS toxic"
    )
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"), setting(
        "spark.sql.adaptive.enabled", "false"
    ):
        trusted_docs = select_trusted_documents(docs, labels, **limit)
        assert_same_rows(
            trusted_docs, [(doc_id, str(doc_id), 0, 0) for doc_id in range(0, 2000, 20)]
        )
        assert (
            count_shuffled_text_rows(trusted_docs._jdf.queryExecution().executedPlan())
            <= most_rows
        )


def test_selects_only_documents_trusted_by_all_labels(spark):
    rows = [
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, 0, 0),
        (5, None, 0),
        (6, 1, 0),
        (6, 0, 0),
        (None, 1, 0),
        (9, 1, 0),
    ]
    labels = create_local_table(spark, rows, "doc_id long, quality int, toxic int")
    docs = documents(spark, [(doc_id, "text") for doc_id in range(8)])
    assert_same_rows(
        select_trusted_documents(docs, labels).select("doc_id"), [(1,), (2,)]
    )
    assert select_trusted_documents(docs, labels, max_documents=1).count() == 1


def test_trains_on_all_trusted_documents(spark):
    labels = create_local_table(
        spark, [(i, 1, 0) for i in range(4500)], "doc_id long, quality int, toxic int"
    )
    docs = documents(spark, [(i, f"word{i}") for i in range(4500)])
    model = train_ngram_model(select_trusted_documents(docs, labels), order=1)
    expected = ReferenceKneserNeyModel([f"word{i}" for i in range(4500)], 1).perplexity(
        "word0"
    )
    assert [
        row.perplexity for row in compute_perplexities(docs, model, shards=1).collect()
    ] == pytest.approx([expected] * 4500)


def test_per_language_p90_threshold_rejects_low_quality_documents(spark, data_root):
    docs = read_documents(spark, f"{data_root}/sf0.01")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    model = train_ngram_model(
        select_trusted_documents(docs, labels.where("doc_id % 3 > 0"))
    )
    result = classify_quality(docs, model).toPandas()
    for _, rows in result.groupby("lang"):
        exact_p90 = np.quantile(rows.perplexity, 0.9, method="inverted_cdf")
        assert (
            exact_p90
            <= rows.threshold.min()
            == rows.threshold.max()
            <= exact_p90 * 1.0003
        )
    assert (result.keep == (result.perplexity <= result.threshold)).all()

    holdout = result.merge(
        pq.read_table(f"{data_root}/sf0.01/labels.parquet").to_pandas()
    ).query("doc_id % 3 == 0")
    assert (
        holdout.query("quality == 1").keep.mean() > 0.95
        and holdout.query("quality == 0").keep.mean() < 0.6
    )


def test_empty_training_set_keeps_all_nonblank_documents(spark):
    model = train_ngram_model(documents(spark, []), order=2)
    result = classify_quality(
        documents(spark, [(1, "some words"), (2, None, "en")]), model
    )
    assert_same_rows(
        result, [(1, None, 3, 1.0, 1.0, True), (2, "en", 1, 1.0, 1.0, False)]
    )
    assert classify_quality(documents(spark, []), model).collect() == []
