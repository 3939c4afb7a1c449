"""Column expressions and joins for document tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    replace,
    split,
    struct,
)

from rxreach.llm.workspace import limit_arrow_batch_size

# Documents are keyed by ID and text hash, so that different texts with the same ID get separate results.
KEY_COLUMNS = ["doc_id", "variant"]
KEY_SCHEMA = "doc_id long, variant int"


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _key_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        F.hash(text_or_empty()).alias("variant"),
    ]


def keyed_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id, variant, text`` and ``extra_columns`` from rows with a non-null ID. Null texts become empty."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.where("doc_id IS NOT NULL").select(
        *_key_columns(), text_or_empty().alias("text"), *extra_columns
    )


def keyed_unicode(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return ``keyed_texts`` with invalid UTF-8, which Spark allows in strings, replaced by U+FFFD."""
    return keyed_texts(docs, *extra_columns).withColumn("text", make_valid_utf8("text"))


def keyed_bytes(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return ``keyed_texts`` with the text cast to UTF-8 bytes."""
    return keyed_texts(docs, *extra_columns).withColumn(
        "text", col("text").cast("binary")
    )


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id, variant`` and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.where("doc_id IS NOT NULL").select(
        *_key_columns(), struct("*").alias("row")
    )


def without(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_keys`` on the document key, preserving all original columns."""
    return (
        keyed_rows(docs)
        .join(excluded_keys.select(*KEY_COLUMNS), KEY_COLUMNS, "left_anti")
        .select("row.*")
    )


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace. Literal replacement is much faster than a regex."""
    for whitespace in "\t\n\x0b\x0c\r":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, the one fold of ``num_folds`` excluded from training."""
    return crc32(col("doc_id").cast("string")) % num_folds == 1
