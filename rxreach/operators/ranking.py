"""Ranking with ties and top-N selection per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    expr,
    inline,
    posexplode,
    row_number,
)

from rxreach.functions.sql_text import quoted
from rxreach.operators.joins import join_by_size
from rxreach.operators.ordering import (
    Order,
    SortKey,
    highest_first,
    require_integer_columns,
    sort_columns,
)
from rxreach.operators.running import with_summary_running_sums, with_row_numbers
from rxreach.operators.selection import (
    MAX_GROUPS,
    select_keys_by_group,
    with_range_ids_by_group,
)
from rxreach.scratch import Staged, stage


def count_values(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    tie_break: Sequence[str] = (),
) -> Staged:
    """Count rows (``_rows``) per measure index (``_measure``), group and ``_value``, with each tie-breaker's bounds."""
    require_integer_columns(df, [*measures, *tie_break])
    long_df = df.select(
        *by, *tie_break, posexplode(array(*measures)).alias("_measure", "_value")
    )
    bounds = [
        expr(
            f"array(min({key}), max({key}), if(count({key}) = count(*), min({key}), NULL)) AS {key}"
        )
        for key in map(quoted, tie_break)
    ]
    return stage(
        long_df.groupBy("_measure", *by, "_value").agg(
            expr("count(*) AS _rows"), *bounds
        )
    )


def counts_to_outline(
    counts: Staged, measure: str, by: Sequence[str], tie_break: Sequence[str]
) -> DataFrame:
    """Convert the first measure's value counts to the pre-aggregated input that ``select_keys_by_group`` accepts."""
    bounds = inline(arrays_zip(array("_rows"), *tie_break)).alias("_rows", *tie_break)
    return counts.frame.where("_measure = 0").select(
        *by, col("_value").alias(measure), bounds
    )


def with_ranks(
    df: DataFrame,
    rank_cols: Mapping[str, str],
    by: Sequence[str] = (),
    counts: Staged | None = None,
) -> DataFrame:
    """Add a descending rank within each group, like SQL ``RANK()``, for each ``name: measure`` in ``rank_cols``.

    Nulls rank last and tie with each other. Rank depends only on the value, so the distinct values of all
    measures are counted in one scan, ranked and joined back. The measures are low-cardinality counts, so this
    lookup is almost always small enough to broadcast, which avoids shuffling the table.
    """
    counts = counts or count_values(df, list(rank_cols.values()), by)
    cumulative_df = with_summary_running_sums(
        counts, [highest_first("_value")], {"_through": col("_rows")}, ["_measure", *by]
    )
    for measure_index, (name, measure) in enumerate(rank_cols.items()):
        lookup_df = cumulative_df.where(f"_measure = {measure_index}").select(
            *by, col("_value").alias(measure), expr("_through - _rows + 1").alias(name)
        )
        df = join_by_size(df, lookup_df, [*by, measure], counts.size_in_bytes)
    return df


def top_n_per_group(
    df: DataFrame, order: Order, by: Sequence[str], n: int, name: str
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in column ``name``.

    For small ``n``, Spark's window group limit prunes each input partition before the shuffle, so large groups
    cost no more than small ones. Above that threshold, rows are numbered using range buckets instead.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*by).orderBy(*sort_columns(order))
        ranked_df = df.withColumn(name, row_number().over(window))
    else:
        ranked_df = with_row_numbers(df, order, name, by).drop(f"{name}_total")
    return ranked_df.where(col(name) <= n).withColumn(name, col(name).cast("long"))


def with_top_n_flag(
    df: DataFrame,
    order: Sequence[SortKey],
    by: Sequence[str],
    quotas: Staged,
    name: str,
) -> DataFrame:
    """Flag the top ``quota`` rows in each group. ``quotas`` must provide a ``quota`` value for every group.

    Only each group's cutoff key is needed, so the table is not sorted unless the number of groups is very large.
    """
    lookup_df = quotas.frame.select(*by, col("quota").alias("_quota"))
    if quotas.rows <= MAX_GROUPS:
        group_quotas = {tuple(group): quota for *group, quota in lookup_df.collect()}
        group_keys = select_keys_by_group(
            df, order, by, lambda group, size: [min(max(group_quotas[group], 1), size)]
        )
        if group_keys is not None:
            cutoffs = {
                group: cutoff
                for group, cutoff in group_keys.items()
                if group_quotas[group] > 0
            }
            return with_range_ids_by_group(df, order, by, cutoffs, name).withColumn(
                name, col(name).eqNullSafe(1)
            )
    ranked_df = with_row_numbers(
        join_by_size(df, lookup_df, by, quotas.size_in_bytes), order, "_place", by
    )
    return ranked_df.withColumn(name, expr("_place <= _quota")).drop(
        "_place", "_place_total", "_quota"
    )
