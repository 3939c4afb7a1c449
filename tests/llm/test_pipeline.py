import random
from collections import Counter

import pytest

import corpus_pipeline
from rxreach.scratch import stage
from tests.llm.corpus import SYLLABLES, documents, make_edge_case_rows, generate_text


def test_each_stage_removes_only_expected_rows(spark):
    rng = random.Random(11)
    languages = rng.choices(list(SYLLABLES), k=90)
    clean_rows = [
        (i, generate_text(rng, 20, lang), lang, f"site{i % 3}")
        for i, lang in enumerate(languages)
    ]
    duplicate_rows = [
        (100, clean_rows[0][1], None, "site0"),
        (101, clean_rows[1][1] + " Really.", None, None),
    ]
    docs = documents(spark, clean_rows + duplicate_rows + make_edge_case_rows())

    input_dtypes, id_counts_by_stage = docs.dtypes, []
    for _, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, "unused")).frame
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    identified, exact_deduped, near_deduped, mixed, tokenized = id_counts_by_stage
    assert set(identified) >= {*range(90), 100, 101, 1006, 1007} and not set(
        identified
    ) & {None, *range(1000, 1004)}
    assert identified - exact_deduped == {0: 1, 1007: 1}
    assert exact_deduped - near_deduped == {101: 1}
    # site2 has weight 5 and hits its epoch cap. The very long document's source has the same weight, giving 1.3 epochs.
    assert (
        set(mixed) <= set(near_deduped)
        and {mixed[doc_id] for doc_id in range(2, 90, 3)} == {2}
        and mixed[1006] == 1
    )
    assert tokenized == mixed


def test_failed_job_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    calls, output_dir = [], str(tmp_path / "out")

    def keep_even(spark, docs, sf_dir):
        calls.append("even")
        return docs.where("doc_id % 2 = 0")

    def fail_once(spark, docs, sf_dir):
        calls.append("small")
        return docs.where(
            "doc_id < 5"
            if calls.count("small") > 1
            else "assert_true(doc_id < 0, 'broke off') IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", keep_even), ("small", fail_once)]
    )
    for name in ("corpus", "other"):
        spark.range(10).toDF("doc_id").write.parquet(
            str(tmp_path / name / "documents.parquet")
        )
    with pytest.raises(Exception, match="broke off"):
        corpus_pipeline.publish(spark, str(tmp_path / "corpus"), output_dir)
    with pytest.raises(FileExistsError, match="other input"):
        corpus_pipeline.publish(spark, str(tmp_path / "other"), output_dir)
    with pytest.raises(ValueError, match="inside the input"):
        corpus_pipeline.publish(
            spark,
            str(tmp_path / "corpus"),
            str(tmp_path / "corpus" / "documents.parquet"),
        )

    for _ in range(2):
        tables = corpus_pipeline.publish(spark, str(tmp_path / "corpus"), output_dir)
        assert {name: table.rows for name, table in tables.items()} == {
            "even": 5,
            "small": 3,
        }
    assert calls == ["even", "small", "small"]


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"]
        and result.collect() == []
    )
