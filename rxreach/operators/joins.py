"""Join and union helpers, mainly for joining a large, possibly skewed table to a lookup table."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, desc, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxreach.functions.sql_text import all_of, quoted
from rxreach.scratch import Staged, fits_broadcast, stage
from rxreach.session import get_shuffle_partitions

# Maximum number of keys to salt. The top 1000 include every key with more than about 0.1% of the rows.
HOT_KEYS = 1000
HOT_KEY_SAMPLE = 0.01

MAX_LISTED_KEYS = 500


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan. Uses Arrow to avoid Python workers on the executors."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(schema)), schema
    )


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an inner or left join with null-safe equality, keeping one copy of each join key column."""
    key_aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    condition = all_of(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def _join_salted(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, join_hint: str
) -> DataFrame:
    """Perform a shuffle join, salting each hot key in proportion to its share of the rows to reduce skew.

    Sampling only affects salting; every row is still joined. The salt is derived from the input partition ID,
    so duplicate rows are also distributed, and a retried task sends its rows to the same shuffle partitions.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    key_counts_df = (
        rows.select(*keys)
        .sample(HOT_KEY_SAMPLE, seed=0)
        .groupBy(*keys)
        .agg(expr("count(*) AS _seen"))
    )
    staged_counts = stage(key_counts_df, seen=F.sum("_seen"))
    rows_per_salt = max(staged_counts.totals["seen"] / (4 * num_partitions), 1.0)
    hot_keys_df = (
        staged_counts.frame.where(col("_seen") > rows_per_salt)
        .orderBy(desc("_seen"), *keys)
        .limit(HOT_KEYS)
        .select(*keys, ceil(col("_seen") / rows_per_salt).alias("_salts"))
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            join_null_safe(df, broadcast(hot_keys_df), keys)
            .withColumn("_salt", expr(salt_expr))
            .drop("_salts")
        )

    salted_df = add_salt(rows, "pmod(spark_partition_id(), coalesce(_salts, 1L))")
    replicated_lookup_df = add_salt(
        lookup, "explode(sequence(0L, coalesce(_salts, 1L) - 1))"
    )
    return join_null_safe(
        salted_df, replicated_lookup_df.hint(join_hint), [*keys, "_salt"], how
    ).drop("_salt")


def join_shuffled(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_bytes: int,
    how: str = "left",
) -> DataFrame:
    """Perform a salted shuffle join without broadcasting either side.

    ``lookup_bytes`` is an approximate upper bound on the size of ``lookup``.
    """
    spark = rows.sparkSession
    # If each lookup partition fits in a hash table, use a shuffle hash join to avoid sorting the large side.
    use_hash_join = fits_broadcast(spark, lookup_bytes // get_shuffle_partitions(spark))
    return _join_salted(
        rows, lookup, keys, how, "shuffle_hash" if use_hash_join else "merge"
    )


def join_by_size(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_bytes: int,
    how: str = "left",
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, otherwise a salted shuffle join.

    ``lookup_bytes`` is an approximate upper bound on the size of ``lookup``.
    """
    if fits_broadcast(rows.sparkSession, lookup_bytes):
        return join_null_safe(rows, broadcast(lookup), keys, how)
    return join_shuffled(rows, lookup, keys, lookup_bytes, how)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Materialize ``lookup``, then join it using a strategy based on its measured size.

    Adaptive query execution would also broadcast a small aggregate, but only after shuffling ``rows``.
    Measuring the size first avoids that shuffle.
    """
    staged_lookup = stage(lookup)
    return join_by_size(
        rows, staged_lookup.frame, keys, staged_lookup.size_in_bytes, how
    )


def filter_by_keys(rows: DataFrame, keys: Staged) -> DataFrame:
    """Return the rows whose key is in ``keys``, which must be distinct and non-null.

    Small key sets use an IN filter instead of a join to enable data skipping.
    """
    (key_col,) = keys.frame.columns
    if keys.rows <= MAX_LISTED_KEYS:
        return rows.where(
            col(key_col).isin([value for (value,) in keys.frame.collect()])
        )
    return join_by_size(rows, keys.frame, [key_col], keys.size_in_bytes, "inner")
