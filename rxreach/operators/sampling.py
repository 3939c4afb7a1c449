"""Fixed-size sampling that is independent of input order and partitioning.

The sample is the top N rows ordered by a seeded hash of their id. Only the cutoff hash has to be computed,
after which sampling is a filter.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rxreach.config import SAMPLE_SEED, SAMPLE_SIZE
from rxreach.functions.sql_text import quoted
from rxreach.operators.joins import join_by_size
from rxreach.operators.ordering import SortKey, lowest_first
from rxreach.operators.ranking import with_top_n_flag
from rxreach.operators.selection import filter_top_n
from rxreach.scratch import stage


def _random_order(id_column: str, seed: int) -> list[SortKey]:
    # Use a non-negative hash so that a small sample's cutoff is near zero, where key selection has the finest bands.
    hash_sql = (
        f"shiftrightunsigned(xxhash64({int(seed)}L, bigint({quoted(id_column)})), 1)"
    )
    return [SortKey(hash_sql), lowest_first(id_column)]


def _require_positive(size: int) -> None:
    if size < 1:
        raise ValueError("the sample size must be at least 1")


def sample_fixed(
    frame: DataFrame,
    size: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
    id_column: str = "row_no",
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or all if there are fewer. ``id_column`` must be unique."""
    _require_positive(size)
    return filter_top_n(
        frame, _random_order(id_column, seed), lambda row_count: min(size, row_count)
    )


def sample_stratified(
    frame: DataFrame,
    by: Sequence[str],
    size: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
    id_column: str = "row_no",
) -> DataFrame:
    """Sample about ``size`` rows, rounding each stratum's share up so that every stratum is represented.

    Adds ``sample_weight``, the number of input rows that each sampled row represents.
    """
    _require_positive(size)
    total_rows = max(frame.count(), 1)
    quota = (
        f"least(count(*), ({size}BD * count(*) + {total_rows - 1}) div {total_rows})"
    )
    strata = stage(
        frame.groupBy(*by).agg(
            expr(f"{quota} AS quota"), expr(f"count(*) / {quota} AS sample_weight")
        )
    )
    sampled = with_top_n_flag(
        frame, _random_order(id_column, seed), by, strata, "_drawn"
    ).where("_drawn")
    return join_by_size(
        sampled.select(*frame.columns),
        strata.frame.drop("quota"),
        by,
        strata.size_in_bytes,
    )
