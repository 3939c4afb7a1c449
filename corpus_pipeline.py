"""Pipeline that turns raw documents into a mixed, tokenized training corpus.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last return rows of ``docs`` and preserve its columns, regardless of their names. Rows with a null id are dropped, and
empty input produces empty output.
"""

import argparse
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rxreach.filesystem import escape_glob, exists, touch
from rxreach.llm.exact_dedup import drop_exact_duplicates
from rxreach.llm.jaccard_join import drop_near_duplicates
from rxreach.llm.language_id import drop_unidentified, train_language_model
from rxreach.llm.queries import round_trip_tokenize, read_documents, build_standard_mix
from rxreach.scratch import create_owned_folder, scratch_scope
from rxreach.session import build_session
from rxreach.sources.sinks import StoredTable, require_no_path_overlap
from rxreach.sources.tables import table_path


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled rows and drop texts where no language exceeds 50% probability.

    Null texts and texts without letters are also dropped. Labels are optional, but at least one row must have one.
    """
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs, keep="largest")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words are always kept."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source, including null, meets its target. Drop empty texts."""
    return build_standard_mix(docs).documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, n_tokens, ids, decoded_sha256`` per row, including duplicates. Null texts have no tokens."""
    return round_trip_tokenize(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("source_mix", mix_to_weights),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``.

    Each result is written as Parquet and read again, and is kept only until the next one is complete.
    """
    docs = read_documents(spark, sf_dir)
    previous_dir = None
    for name, stage_fn in STAGES:
        stage_dir = create_owned_folder(spark, name)
        with scratch_scope():
            result_df = stage_fn(spark, docs, sf_dir)
            result_df.write.mode("append").parquet(stage_dir.path)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(result_df.schema).parquet(stage_dir.path)
        previous_dir = stage_dir
    return docs


def publish(spark: SparkSession, data_dir: str, output: str) -> dict[str, StoredTable]:
    """Like ``run``, but persist each stage's table at ``<output>/<stage>`` so that an interrupted job can resume.

    A stage that already completed for the same input file names is skipped. Nothing is overwritten: the job fails if
    a stage's directory has any other content. Use a new ``output`` after modifying an input file in place.
    """
    require_no_path_overlap(
        spark, [table_path(data_dir, "documents")], output, dict(STAGES)
    )
    docs, tables = read_documents(spark, data_dir), {}
    for name, stage_fn in STAGES:
        path = f"{output}/{name}"
        input_fingerprint = hashlib.sha256(
            "\n".join(sorted(docs.inputFiles())).encode()
        ).hexdigest()
        marker_path = f"{path}/_finished-{input_fingerprint}"
        if not exists(spark, escape_glob(marker_path)):
            if exists(spark, f"{escape_glob(path)}/*"):
                raise FileExistsError(
                    f"{path} is unfinished or stems from other input; remove it or write elsewhere"
                )
            with scratch_scope():
                stage_fn(spark, docs, data_dir).write.mode("append").parquet(path)
            touch(spark, marker_path)
        docs = spark.read.parquet(escape_glob(path))
        tables[name] = StoredTable(path, docs.count(), docs)
    return tables


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output",
        help="where the stages' tables go; give it again to go on after a failure",
    )
    parser.add_argument("--master", help="the Spark master, if not run by spark-submit")
    args = parser.parse_args(argv)
    for table in publish(
        build_session(args.master), args.data_dir, args.output
    ).values():
        print(f"{table.rows:>15,} rows in {table.path}")


if __name__ == "__main__":
    main()
