"""Natural-breaks volume tiers: exact one-dimensional k-means on ln(1 + TRx).

Providers are counted once per TRx value. In one dimension every cluster is an interval, so those counts are
aggregated into a bounded number of narrow bands, and each iteration only assigns whole bands. The counts are
re-aggregated only if a boundary falls inside a band. That cannot happen below a TRx of 4,000, where each value has
its own band.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rxreach.config import WAREHOUSE_POLICY, TierPolicy
from rxreach.functions.sql_text import argmin_index
from rxreach.functions.tiers import visit_target
from rxreach.operators.ordering import band, lowest_first
from rxreach.operators.selection import select_keys
from rxreach.scratch import stage

BAND_RESOLUTION = 4_000
MAX_ITERATIONS = 100

_LOG_TRX = "ln(1D + trx_count)"


def _nearest_tile(centers: np.ndarray) -> str:
    return argmin_index(f"abs({_LOG_TRX} - {center!r}D)" for center in centers.tolist())


def _aggregate_bands(value_counts: DataFrame, centers: np.ndarray) -> pd.DataFrame:
    """Aggregate provider counts per band, splitting any band that spans a cluster boundary."""
    bands = value_counts.groupBy(
        expr(band("trx_count", BAND_RESOLUTION)), expr(_nearest_tile(centers))
    ).agg(
        expr("min(trx_count) AS least_trx"),
        expr("sum(providers) AS providers"),
        expr(f"sum(providers * {_LOG_TRX}) AS levels"),
        expr(f"min({_LOG_TRX}) AS low"),
        expr(f"max({_LOG_TRX}) AS high"),
    )
    return (
        bands.select("least_trx", "providers", "levels", "low", "high")
        .toArrow()
        .sort_by("least_trx")
        .to_pandas()
    )


def _assign_clusters(log_trx: pd.Series, centers: np.ndarray) -> np.ndarray:
    return np.abs(log_trx.to_numpy()[:, None] - centers).argmin(axis=1)


def find_breaks(providers: DataFrame, num_tiles: int) -> list[tuple[int, int, float]]:
    """Return ``(minimum TRx, tile, centre)`` for each non-empty tile, highest TRx first.

    Centres are initialised at the medians of equal-sized tiles and updated until no provider changes tile.
    """

    def median_positions(row_count: int) -> list[int]:
        return [
            -(-row_count * (2 * tile - 1) // (2 * num_tiles))
            for tile in range(num_tiles, 0, -1)
        ]

    medians = select_keys(providers, [lowest_first("trx_count")], median_positions).keys
    if not medians:
        return []
    centers = np.log(1.0 + np.array([trx for (trx,) in medians], dtype=float))
    value_counts = stage(
        providers.groupBy("trx_count").agg(expr("count(*) AS providers"))
    ).frame
    bands, breaks = _aggregate_bands(value_counts, centers), None
    for _ in range(MAX_ITERATIONS):
        if (
            _assign_clusters(bands.low, centers)
            != _assign_clusters(bands.high, centers)
        ).any():
            bands = _aggregate_bands(value_counts, centers)
        clusters = bands.groupby(_assign_clusters(bands.low, centers)).agg(
            {
                "least_trx": "min",
                "providers": "sum",
                "levels": "sum",
                "low": "min",
                "high": "max",
            }
        )
        # Clip so that the mean of identical values is exact and floating-point error cannot break ties between centres.
        centers[clusters.index] = (clusters.levels / clusters.providers).clip(
            clusters.low, clusters.high
        )
        prev_breaks, breaks = breaks, clusters.least_trx.to_dict()
        if breaks == prev_breaks:
            break
    return sorted(
        (
            (int(trx), cluster + 1, float(centers[cluster]))
            for cluster, trx in breaks.items()
        ),
        reverse=True,
    )


def with_natural_tiers(
    prescribers: DataFrame, policy: TierPolicy = WAREHOUSE_POLICY
) -> DataFrame:
    """Filter to rows with non-negative TRx and add ``volume_tile``, ``center`` and ``monthly_visit_target``."""
    providers = prescribers.where("trx_count >= 0")
    branches = [
        f"WHEN trx_count >= {trx}L THEN struct({tile}L AS volume_tile, {center!r}D AS center)"
        for trx, tile, center in find_breaks(providers, policy.tier_count)
        or [(0, 1, 0.0)]
    ]
    tiled = (
        providers.selectExpr("*", f"CASE {' '.join(branches)} END AS _tier")
        .select("*", "_tier.*")
        .drop("_tier")
    )
    return tiled.withColumn(
        "monthly_visit_target", visit_target(col("volume_tile"), policy)
    )


def natural_break_tiers(
    prescribers: DataFrame, policy: TierPolicy = WAREHOUSE_POLICY
) -> DataFrame:
    """Summarise each natural-breaks tier: centre, provider count, TRx range and total, and required visits."""
    tiers = with_natural_tiers(prescribers, policy).groupBy("volume_tile", "center")
    return tiers.agg(
        expr("count(*) AS hcp_count"),
        expr("min(trx_count) AS min_trx"),
        expr("max(trx_count) AS max_trx"),
        expr("sum(trx_count) AS total_trx"),
        expr("sum(monthly_visit_target) AS total_monthly_visits"),
    )
