"""Greedy maximum-coverage selection of rep base locations.

Providers are first aggregated by region and ZIP code. The greedy selection then runs per region on those aggregates,
so its input is bounded by the number of ZIP codes in the lookup table, regardless of the provider count.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxreach.config import WAREHOUSE_POLICY, TierPolicy

_PICKS_SCHEMA = "region string, pick_no long, zip5 string, added_hcps long, added_visits long, reached_share double"


def choose_bases(
    tiered: DataFrame,
    centroids: DataFrame,
    sites: int = 20,
    reach_m: int = 50_000,
    policy: TierPolicy = WAREHOUSE_POLICY,
) -> DataFrame:
    """Greedily pick up to ``sites`` ZIP codes per region, each with the most uncovered visits within ``reach_m``.

    Candidates are the region's provider ZIP codes that have both coordinates; ties go to the lowest code. A region
    gets fewer sites if nothing is left to cover. ``reached_share`` is the cumulative share of all the region's
    visits, including visits to providers without a location.
    """
    if sites < 1 or not 0 <= reach_m < 2**31 - 1:
        raise ValueError(
            "there must be a site to choose, and the reach must be a distance in metres"
        )
    schema = StructType.fromDDL(_PICKS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def select_sites(zip_table: pa.Table) -> pa.Table:
        geocoded = zip_table.filter(zip_table["zip5"].is_valid()).sort_by("east_m")
        east, north, visits, providers = (
            geocoded[name].to_numpy().astype(np.int64)
            for name in ("east_m", "north_m", "visits", "providers")
        )
        zip_codes = geocoded["zip5"].to_pylist()
        total_visits = zip_table["visits"].to_numpy().sum()
        starts = np.searchsorted(east, east - reach_m)
        ends = np.searchsorted(east, east + reach_m, side="right")

        def find_neighbours(index: int) -> np.ndarray:
            window = slice(starts[index], ends[index])
            dx = east[window] - east[index]
            dy = np.minimum(np.abs(north[window] - north[index]), reach_m + 1)
            return starts[index] + np.flatnonzero(dx**2 + dy**2 <= reach_m**2)

        gains = np.array(
            [visits[find_neighbours(index)].sum() for index in range(len(zip_codes))]
        )
        covered = np.zeros(len(zip_codes), bool)
        picks = []
        while len(picks) < sites and gains.any():
            best_index = min(
                np.flatnonzero(gains == gains.max()), key=zip_codes.__getitem__
            )
            newly_covered = [
                index for index in find_neighbours(best_index) if not covered[index]
            ]
            covered[newly_covered] = True
            for index in newly_covered:
                gains[find_neighbours(index)] -= visits[index]
            metrics = (
                providers[newly_covered].sum(),
                visits[newly_covered].sum(),
                visits[covered].sum() / total_visits,
            )
            picks.append(
                (
                    zip_table["region"][0].as_py(),
                    len(picks) + 1,
                    zip_codes[best_index],
                    *metrics,
                )
            )
        return pa.Table.from_struct_array(pa.array(picks, pa.struct(arrow_schema)))

    sums = [F.sum("visits").alias("visits"), F.sum("providers").alias("providers")]
    demand = tiered.selectExpr(
        "region", "prscrbr_zip5", "monthly_visit_target AS visits", "1 AS providers"
    )
    coords = centroids.where("east_m IS NOT NULL AND north_m IS NOT NULL")
    joined = (
        demand.groupBy("region", "prscrbr_zip5")
        .agg(*sums)
        .join(coords, expr("prscrbr_zip5 = zip5"), "left")
    )
    zips = joined.groupBy("region", "zip5", "east_m", "north_m").agg(*sums)
    reps = (col("added_visits") / policy.rep_capacity).alias("estimated_reps_needed")
    return (
        zips.groupBy("region")
        .applyInArrow(select_sites, schema)
        .select(*schema.names[:-1], reps, "reached_share")
    )
