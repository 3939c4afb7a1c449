"""Corpus operators with their production settings, each exposed as a function of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet``, ``embeddings.parquet`` and ``labels.parquet``. Tokenizer files are loaded
from the directory set in the ``TOKENIZER_DIR`` environment variable. Where a query can be expressed in plain SQL, the
``<NAME>_SQL`` constant provides the DuckDB equivalent.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, sha2

from rxreach.llm import bpe
from rxreach.llm.exact_dedup import find_exact_duplicates
from rxreach.llm.jaccard_join import jaccard_join
from rxreach.llm.kneser_ney import train_ngram_model
from rxreach.llm.language_id import identify_languages, train_language_model
from rxreach.llm.lattice import read_piece_scores, score_texts
from rxreach.llm.mixing import SourceMix, mix_sources
from rxreach.llm.neighbours import nearest_neighbours
from rxreach.llm.quality import classify_quality, select_trusted_documents
from rxreach.llm.sentence_dedup import remove_repeated_sentences
from rxreach.llm.suffix_dedup import remove_repeated_strings
from rxreach.llm.texts import held_out
from rxreach.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(filename: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def build_standard_mix(docs: DataFrame) -> SourceMix:
    """Mix sources with cyclic weights 5, 2 and 1 to 150% of the corpus word count, with at most two epochs each."""
    return mix_sources(docs, weights=[5, 2, 1], budget=1.5, max_epochs=2)


def round_trip_tokenize(docs: DataFrame) -> DataFrame:
    """Encode and decode with the word tokenizer, returning ``doc_id, n_tokens, ids, decoded_sha256``."""
    path = tokenizer_file(WORD_TOKENIZER)
    return bpe.encode(docs, path, round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100, excluding the vector itself."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and return per-document removal statistics."""
    return remove_repeated_strings(
        read_documents(spark, data_dir), length=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard_join(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.where(~held_out(3)))
    )
    return predictions.select(
        "doc_id", held_out(3).alias("held_out"), "lang_pred", "score"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    return find_exact_duplicates(read_documents(spark, data_dir), keep="largest").drop(
        "variant"
    )


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WHERE doc_id IS NOT NULL
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    ids_digest = sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias(
        "ids_sha256"
    )
    tokens = round_trip_tokenize(read_documents(spark, data_dir))
    return tokens.select("doc_id", "n_tokens", ids_digest, "decoded_sha256")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a trigram model of trusted documents and flag the worst 10% per language for removal."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return classify_quality(
        docs, train_ngram_model(select_trusted_documents(docs, labels))
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's marginal likelihood over all subword segmentations and its word unigram likelihood."""
    piece_scores = read_piece_scores(tokenizer_file(PIECE_MODEL))
    scores = score_texts(
        read_documents(spark, data_dir), piece_scores, trains=~held_out(5)
    )
    return scores.withColumn("trains", ~col("trains")).withColumnRenamed(
        "trains", "held_out"
    )


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen sentence sequences from each document."""
    return remove_repeated_sentences(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with its source's size and target."""
    word_counts = build_standard_mix(read_documents(spark, data_dir)).taken()
    return word_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
