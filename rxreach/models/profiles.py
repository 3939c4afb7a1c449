"""K-means segmentation of providers by prescribing behaviour rather than by volume alone."""

import math
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count

from rxreach.config import SAMPLE_SEED, STANDARD_RULES, CleaningRules
from rxreach.functions.sql_text import all_of, argmin_index
from rxreach.operators.cleaning import filter_specialties
from rxreach.scratch import stage
from rxreach.session import run_concurrently

_MEASURES = ["tot_clms", "tot_30day_fills", "tot_drug_cst", "tot_benes"]

# Volume, supply length, cost per claim and claims per patient.
PROFILE_FEATURES = [
    "ln(tot_clms)",
    "ln(tot_30day_fills) - ln(tot_clms)",
    "ln(tot_drug_cst) - ln(tot_clms)",
    "ln(tot_clms) - ln(tot_benes)",
]

# A feature with a standard deviation below this is constant apart from rounding error.
_MIN_SPREAD = 1e-12

# Grid used to initialise the centres: cells per standard deviation, and radius in standard deviations.
CELLS_PER_STDDEV = 4
GRID_RADIUS = 5

# Iteration stops once no centre moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.01
MAX_ITERATIONS = 100


def _standardise_features(providers: DataFrame) -> list[str]:
    """Return SQL expressions that scale each non-constant feature to mean 0 and variance 1."""
    moments = providers.selectExpr(
        *[f"array(avg({expr}), stddev_pop({expr}))" for expr in PROFILE_FEATURES]
    ).first()
    return [
        f"({expr} - ({mean!r}D)) / {stddev!r}D"
        for expr, (mean, stddev) in zip(PROFILE_FEATURES, moments, strict=True)
        if stddev and stddev > _MIN_SPREAD
    ]


def _init_centers(
    points: DataFrame, segments: int, seeds: Iterable[int]
) -> list[list[float]]:
    """Return the lowest-cost k-means centres across ``seeds``, since a single run can waste a segment on outliers.

    K-means runs on the weighted means of grid cells, so every point contributes but is read only once.
    """
    features = points.columns
    bins = [
        f"floor(greatest(least({name}, {GRID_RADIUS}), -{GRID_RADIUS}) * {CELLS_PER_STDDEV})"
        for name in features
    ]
    by_cell = points.groupBy(*map(F.expr, bins))
    cells = by_cell.agg(
        array(*map(avg, features)).alias("mean"), count("*").alias("weight")
    )
    means = stage(cells.select("mean", "weight")).frame.withColumn(
        "features", array_to_vector(col("mean"))
    )
    estimators = [
        KMeans(k=segments, seed=seed, weightCol="weight", maxIter=40, tol=0.01)
        for seed in seeds
    ]
    models = run_concurrently(
        points.sparkSession, [partial(estimator.fit, means) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [center.tolist() for center in best_model.clusterCenters()]


def _nearest_center(features: Sequence[str], centers: list[list[float]]) -> Column:
    distances = [
        " + ".join(
            f"({x} - ({mean!r}D)) * ({x} - ({mean!r}D))"
            for x, mean in zip(features, center, strict=True)
        )
        for center in centers
    ]
    return F.expr(argmin_index(distances))


def _refine_centers(points: DataFrame, centers: list[list[float]]) -> list[list[float]]:
    """Run Lloyd's algorithm on the full dataset, moving each centre to the mean of its assigned points."""
    for _ in range(MAX_ITERATIONS):
        means = points.groupBy(_nearest_center(points.columns, centers)).agg(
            array(*map(avg, points.columns))
        )
        new_centers = dict(means.collect())
        prev_centers, centers = centers, [
            new_centers.get(index, center) for index, center in enumerate(centers, 1)
        ]
        if max(map(math.dist, prev_centers, centers)) <= CONVERGENCE_TOLERANCE:
            break
    return sorted(centers, reverse=True)


def cluster_profiles(
    extract: DataFrame,
    segments: int = 5,
    n_init: int = 3,
    seed: int = SAMPLE_SEED,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Add ``segment_id`` to the targeted providers whose profile is complete. Segment 1 has the highest volume."""
    is_complete = all_of(
        f"{measure} > 0 AND {measure} < double('inf')" for measure in _MEASURES
    )
    providers = filter_specialties(extract, rules).where(is_complete)
    features = {
        f"_trait{index}": F.expr(sql)
        for index, sql in enumerate(_standardise_features(providers))
    }
    if not features:
        return providers.withColumn("segment_id", F.expr("1L"))

    features_df = providers.withColumns(features)
    points = stage(features_df.select(*features)).frame
    centers = _refine_centers(
        points, _init_centers(points, segments, range(seed, seed + n_init))
    )
    return features_df.withColumn(
        "segment_id", _nearest_center(list(features), centers)
    ).drop(*features)
