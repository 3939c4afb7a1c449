"""Sales territories: ranges of neighbouring ZIP codes that each need about one rep's monthly visit capacity.

A state's ZIP codes are sorted by the Hilbert index of their centroids, so any contiguous range is geographically
compact. The sequence is then split into one equal workload per required rep. A low-volume ZIP code is assigned whole,
and a busy one is split by provider. A territory never crosses a state or region boundary.

Providers are aggregated by ZIP code first. There are at most 100,000 five-digit codes, which bounds windows over them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, last, lit

from rxreach.config import WAREHOUSE_POLICY, TierPolicy
from rxreach.operators.joins import join_lookup
from rxreach.operators.ordering import lowest_first
from rxreach.operators.running import with_running_sums
from rxreach.scratch import stage

# A ZIP code is busy if its visits exceed this fraction of a rep's capacity.
BUSY_ZIP_SHARE = 0.25
# The curve covers a square 2**HILBERT_BITS metres wide, centred on the origin, which fits any map of the earth.
HILBERT_BITS = 26


def _hilbert_index_sql(easting: str, northing: str) -> str:
    """Build SQL for a point's Hilbert index. Each step finds the quadrant and rotates it to the base orientation."""
    x_bit = "getbit(at.x, bit)"
    y_bit = "getbit(at.y, bit)"
    return f"""aggregate(
        sequence({HILBERT_BITS - 1}, 0),
        named_struct('x', {easting} + {2 ** (HILBERT_BITS - 1)}L, 'y', {northing} + {2 ** (HILBERT_BITS - 1)}L, 'place', 0L),
        (at, bit) -> named_struct(
            'x', if({y_bit} = 1, at.x, at.y ^ -{x_bit}),
            'y', if({y_bit} = 1, at.y, at.x ^ -{x_bit}),
            'place', 4 * at.place + ((3 * {x_bit}) ^ {y_bit})),
        at -> at.place)"""


def _compute_zip_visit_ranges(
    providers: DataFrame, centroids: DataFrame, rep_capacity: int
) -> DataFrame:
    """Return each region and ZIP code's most common provider state and its range of that state's cumulative visits."""
    by_state = providers.groupBy(
        "region", "zip5", expr("upper(trim(prscrbr_state_abrvtn)) AS state")
    ).agg(expr("count(*) AS providers"), expr("sum(monthly_visit_target) AS visits"))
    zip_totals = by_state.groupBy("region", "zip5").agg(
        expr(
            "max_by(state, struct(state IS NOT NULL, providers, state)) AS state_code"
        ),
        expr("sum(visits) AS visits"),
    )
    state_window = Window.partitionBy("region", "state_code")
    hilbert_indexes = centroids.select(
        "zip5", expr(_hilbert_index_sql("east_m", "north_m")).alias("place")
    )
    # Forward-fill missing centroids: ZIP codes are allocated by town, so a code most likely lies near the previous one.
    filled_index = last("place", ignorenulls=True).over(state_window.orderBy("zip5"))
    state_visits = F.sum("visits").over(state_window)
    return (
        zip_totals.join(hilbert_indexes, "zip5", "left")
        .withColumn("place", filled_index)
        .select(
            "region",
            "zip5",
            "state_code",
            col("visits").alias("_visits"),
            (
                F.sum("visits").over(state_window.orderBy("place", "zip5"))
                - col("visits")
            ).alias("_start"),
            greatest(state_visits, lit(1)).alias("_whole"),
            greatest(F.round(state_visits / rep_capacity).cast("long"), lit(1)).alias(
                "_reps"
            ),
        )
    )


def with_territories(
    tiered: DataFrame, centroids: DataFrame, policy: TierPolicy = WAREHOUSE_POLICY
) -> DataFrame:
    """Add ``zip5``, ``state_code``, ``territory_no`` and ``territory_id`` to tiered extract rows.

    Territories are numbered from 1 per state, in Hilbert order. All four are null without a five-digit ZIP code.
    """
    with_zip = tiered.withColumn(
        "zip5", expr(r"regexp_substr(trim(prscrbr_zip5), r'\A[0-9]{5}\z')")
    )
    visit_ranges = _compute_zip_visit_ranges(
        with_zip.where("zip5 IS NOT NULL"), centroids, policy.rep_capacity
    )
    joined = join_lookup(with_zip, visit_ranges, ["region", "zip5"])

    # Assign by the midpoint of a visit range: the provider's own range in a busy ZIP code, otherwise the ZIP code's.
    is_busy = coalesce(
        col("_visits") > BUSY_ZIP_SHARE * policy.rep_capacity, lit(False)
    )
    running_sums = {"_through": col("monthly_visit_target")}
    busy = with_running_sums(
        joined.where(is_busy),
        [lowest_first("row_no")],
        running_sums,
        ["region", "zip5"],
    )
    busy_midpoints = busy.select(
        *joined.columns, expr("_through - monthly_visit_target / 2 AS _middle")
    )
    midpoints = busy_midpoints.union(
        joined.where(~is_busy).withColumn("_middle", expr("_visits / 2"))
    )
    territory_no = expr(
        "least(1 + floor((_start + _middle) * _reps / _whole), _reps) AS territory_no"
    )
    return midpoints.select(*with_zip.columns, "state_code", territory_no).withColumn(
        "territory_id",
        expr("concat(concat_ws('-', region, state_code), '-', territory_no)"),
    )


def align_territories(
    tiered: DataFrame, centroids: DataFrame, policy: TierPolicy = WAREHOUSE_POLICY
) -> DataFrame:
    """Return one row per territory and ZIP code, with its provider count, its visits and the territory's total visits.

    ``zip_part`` numbers the territories that share a ZIP code. Providers without a valid ZIP code are aggregated into
    one row per region with a null territory.
    """
    projected = tiered.select(
        "row_no",
        "region",
        "prscrbr_zip5",
        "prscrbr_state_abrvtn",
        "monthly_visit_target",
    )
    grouped = with_territories(projected, centroids, policy).groupBy(
        "region", "territory_id", "state_code", "zip5", "territory_no"
    )
    aggregates = expr("count(*) AS hcp_count"), expr(
        "sum(monthly_visit_target) AS monthly_visits"
    )
    workloads = stage(grouped.agg(*aggregates)).frame
    first_territories = workloads.groupBy("region", "zip5").agg(
        F.min("territory_no").alias("first_no")
    )
    territory_visits_sql = (
        "sum(monthly_visits) OVER (PARTITION BY region, territory_id)"
    )
    return join_lookup(workloads, first_territories, ["region", "zip5"]).selectExpr(
        "region",
        "territory_id",
        "state_code",
        "zip5",
        "territory_no - first_no + 1 AS zip_part",
        "hcp_count",
        "monthly_visits",
        f"if(territory_id IS NULL, NULL, {territory_visits_sql}) AS territory_visits",
    )
