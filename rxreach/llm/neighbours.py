"""Approximate nearest neighbours along shifted Hilbert curves (Liao, Lopez and Leutenegger, ICDE 2001).

Rows and queries are sorted together along each curve, then partitioned into ranges with equal row counts. Each query
is compared with the rows within ``reach`` positions of it, in its own and neighbouring ranges. The top candidates from
all its windows are merged and ranked by exact distance.

The required window radius depends on the data, so ``reach`` is calibrated: exact neighbours are computed by brute force
for a bounded sample of queries, and the windows are made just wide enough to achieve the target recall on that sample.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    dense_rank,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    xxhash64,
)

from rxreach.llm.arrays import slice_batches
from rxreach.llm.hilbert import Curve
from rxreach.llm.workspace import save
from rxreach.operators.joins import create_local_table
from rxreach.operators.ordering import lowest_first
from rxreach.operators.running import with_running_sums
from rxreach.scratch import Staged

log = logging.getLogger(__name__)

RANGE_ROWS = 2048
TILE_QUERIES = 512

_FOUND = "query_id long, vec_id long, point long, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. ``fit_rows`` caps the curve-centring sample, ``test_queries`` the reach calibration sample."""

    k: int = 10
    curves: int = 6
    recall: float = 0.97
    fit_rows: int = 4096
    test_queries: int = 64
    seed: int = 0


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = pc.list_flatten(vectors).to_numpy()
    return flat.astype(np.float64).reshape(len(vectors), -1)


def _local_knn(
    queries: pa.RecordBatch, rows: pa.RecordBatch, k: int, reach: int | None = None
) -> pa.RecordBatch:
    """Return each query's ``k`` nearest rows, excluding its own id and limited to ``reach`` positions if given."""
    query_vectors = _to_matrix(queries["vector"])
    row_vectors = _to_matrix(rows["vector"])
    query_ids = queries["id"].to_numpy()
    row_ids = rows["id"].to_numpy()
    eligible = query_ids[:, None] != row_ids
    if reach is not None:
        eligible &= (
            np.abs(queries["place"].to_numpy()[:, None] - rows["place"].to_numpy())
            <= reach
        )

    # The matrix product is fast but inexact, so only prune rows that miss the top k by more than its rounding error.
    with np.errstate(over="ignore", invalid="ignore"):
        norms = (query_vectors**2).sum(axis=1)[:, None] + (row_vectors**2).sum(axis=1)
        sq_dists = norms - 2 * query_vectors @ row_vectors.T
        error = norms * (query_vectors.shape[1] + 4) * 2.0**-50
        kth = min(k, len(row_ids)) - 1
        upper_bound = np.partition(
            np.where(eligible, sq_dists + error, np.inf), kth, axis=1
        )[:, [kth]]
        query_idx, row_idx = np.nonzero(eligible & ~(sq_dists - error > upper_bound))
        chunks = [
            slice(start, start + 4096) for start in range(0, len(row_idx) + 1, 4096)
        ]
        differences = (
            query_vectors[query_idx[chunk]] - row_vectors[row_idx[chunk]]
            for chunk in chunks
        )
        scores = np.sqrt(
            np.concatenate([(diff**2).sum(axis=1) for diff in differences])
        )

    order = np.lexsort((row_ids[row_idx], scores, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    columns = [
        query_ids[query_idx[top_k]],
        row_ids[row_idx[top_k]],
        rows["point"].to_numpy()[row_idx[top_k]],
        scores[top_k],
    ]
    return pa.record_batch(columns, ["query_id", "vec_id", "point", "score"])


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows per query. Ranking before deduplication lets each task prune candidates locally."""
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    top_k = candidates.withColumn("rank", dense_rank().over(nearest_first)).where(
        col("rank") <= k
    )
    deduped = top_k.groupBy("query_id", "vec_id").agg(
        expr("min(score) score"), expr("min_by(point, score) point")
    )
    return deduped.withColumn("rank", row_number().over(nearest_first))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    valid = vectors.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    return valid.selectExpr("bigint(vec_id) AS id", "embedding AS vector")


def _stage_points(vectors: DataFrame, queries: DataFrame, k: int) -> Staged:
    """Stage ``point, id, vector, asks`` for the queries and all rows that could be among a query's ``k`` nearest."""
    rows = _filter_valid_vectors(vectors)
    modal_dim = (
        rows.groupBy(size("vector").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .first()
    )
    dim_matches = size("vector") == (modal_dim["size"] if modal_dim else 0)
    # Ties go to the smaller id and a query excludes one id, so only the first k + 1 duplicates of a vector are needed.
    dup_rank = dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    candidates = (
        rows.where(dim_matches)
        .withColumn("copy", dup_rank)
        .where(col("copy") <= k + 1)
        .drop("copy")
        .distinct()
    )
    valid_queries = _filter_valid_vectors(queries).where(dim_matches).distinct()
    points = candidates.withColumn("asks", lit(False)).union(
        valid_queries.withColumn("asks", lit(True))
    )
    return save(
        points.withColumn("point", monotonically_increasing_id()),
        queries=count_if("asks"),
    )


def _sample_points(points: DataFrame, rows: int, seed: int) -> pa.RecordBatch:
    sample = points.orderBy(xxhash64(lit(seed), "id"), "id").limit(rows)
    return sample.toArrow().combine_chunks().to_batches()[0]


def _compute_curve_positions(points: Staged, settings: SearchSettings) -> DataFrame:
    """Return ``curve, point, place, query_no``: the running row and query counts at each point along each curve."""
    sample = _to_matrix(
        _sample_points(
            points.frame.where("NOT asks"), settings.fit_rows, settings.seed
        )["vector"]
    )
    rng = np.random.default_rng(settings.seed)
    curves = [Curve.fitted(sample, rng) for _ in range(settings.curves)]

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "vector"):
            vectors = _to_matrix(batch["vector"])
            metadata = batch.select(["point", "id", "asks"])
            for curve_id, curve in enumerate(curves):
                curve_ids = pa.array(np.full(len(batch), curve_id))
                yield metadata.append_column("curve", curve_ids).append_column(
                    "key", pa.array(curve.keys(vectors))
                )

    keys = save(
        points.frame.mapInArrow(
            compute_keys, "point long, id long, asks boolean, curve long, key long"
        )
    )
    sort_keys = [lowest_first(name) for name in ("curve", "key", "id", "asks", "point")]
    count_exprs = {"place": expr("int(NOT asks)"), "query_no": expr("int(asks)")}
    running_counts = with_running_sums(
        keys.frame, sort_keys, count_exprs, rows=keys.rows
    )
    position = col("place") - col("curve") * (points.rows - points.totals["queries"])
    positions = save(
        running_counts.select("curve", "point", position.alias("place"), "query_no")
    )
    keys.drop()
    return positions.frame


def _calibrate_reach(
    points: DataFrame, positions: DataFrame, settings: SearchSettings
) -> int:
    """Return the smallest window radius that achieves the target recall on the test queries."""
    test_queries = _sample_points(
        points.where("asks"), settings.test_queries, settings.seed
    )
    k = settings.k

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _local_knn(test_queries, batch, k)
            for batch in slice_batches(batches, "vector")
        )

    ground_truth = (
        _top_k_per_query(
            points.where("NOT asks").mapInArrow(search_brute_force, _FOUND), k
        )
        .select("query_id", "point")
        .collect()
    )
    query_points = dict(
        zip(
            test_queries["id"].to_pylist(),
            test_queries["point"].to_pylist(),
            strict=True,
        )
    )
    point_ids = [
        (point,)
        for point in {*query_points.values(), *(row.point for row in ground_truth)}
    ]
    test_positions = positions.join(
        broadcast(create_local_table(positions.sparkSession, point_ids, "point long")),
        "point",
    )
    position = {(row.point, row.curve): row.place for row in test_positions.collect()}
    gaps = sorted(
        min(
            abs(position[query_points[query_id], curve] - position[point, curve])
            for curve in range(settings.curves)
        )
        for query_id, point in ground_truth
    )
    return max([k + 1, *gaps[: math.ceil(settings.recall * len(gaps))]])


def _search_windows(points: DataFrame, rows: int, reach: int, k: int) -> DataFrame:
    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(batch["queries"], batch["rows"], strict=True):
                yield _local_knn(
                    *(pa.RecordBatch.from_struct_array(side.values) for side in pair),
                    k,
                    reach,
                )

    point_list = collect_list(struct("id", "point", "place", "vector"))
    row_ranges = points.where("NOT asks").groupBy(
        "curve", expr(f"place div {RANGE_ROWS} AS part")
    )
    range_bounds = f"greatest(place - {reach}, 0) div {RANGE_ROWS}, least(place + {reach}, {rows}) div {RANGE_ROWS}"
    queries = points.where("asks").withColumn(
        "part", expr(f"explode(sequence({range_bounds}))")
    )
    tiles = queries.groupBy("curve", "part", expr(f"query_no div {TILE_QUERIES}")).agg(
        point_list.alias("queries")
    )
    joined = tiles.join(row_ranges.agg(point_list.alias("rows")), ["curve", "part"])
    return joined.select("queries", "rows").mapInArrow(search_tiles, _FOUND)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    settings: SearchSettings = SearchSettings(),
    reach: int | None = None,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score``: each query's approximate ``k`` nearest rows by Euclidean distance.

    Both inputs need ``vec_id`` and ``embedding`` columns. Ties go to the smaller id, and a query never matches its own
    id. Rows are ignored if the id is null, or if the vector is null, is all zeros, has non-finite values, or does not
    have the most common dimension. Rows that share an id are deduplicated, keeping the minimum distance. The result is
    empty if there are no rows or no queries. Pass ``reach`` to override the calibrated window radius.
    """
    points = _stage_points(vectors, queries, settings.k)
    n_rows = points.rows - points.totals["queries"]
    if not (n_rows and points.totals["queries"]):
        return create_local_table(
            vectors.sparkSession,
            [],
            "query_id long, rank int, vec_id long, score double",
        )
    positions = _compute_curve_positions(points, settings)
    reach = reach or _calibrate_reach(points.frame, positions, settings)
    log.info(
        "searching %d places to either side on %d curves of %d rows",
        reach,
        settings.curves,
        n_rows,
    )
    candidates = _search_windows(
        positions.join(points.frame, "point"), n_rows, reach, settings.k
    )
    return _top_k_per_query(candidates, settings.k).select(
        "query_id", "rank", "vec_id", "score"
    )
