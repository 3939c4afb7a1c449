"""Prescription volume analysis: market share, concentration, top prescribers and outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from rxreach.config import WAREHOUSE_POLICY, TierPolicy
from rxreach.functions.arithmetic import share, total
from rxreach.operators.joins import join_by_size, join_null_safe
from rxreach.operators.ordering import highest_first, lowest_first, priority_order
from rxreach.operators.ranking import top_n_per_group, with_ranks
from rxreach.operators.running import with_summary_running_sums
from rxreach.operators.summaries import summarize_workload
from rxreach.operators.tiling import with_tiles
from rxreach.scratch import Staged, stage

MARKET = ("region", "specialty")


def specialty_shares(tiered_df: DataFrame) -> DataFrame:
    """Compute each specialty's share of providers, TRx and top-tier providers."""
    share_cols = {
        "hcp_count": "hcp_share",
        "total_trx": "trx_share",
        "tier1_count": "tier1_share",
    }
    summary_df = summarize_workload(tiered_df, ["specialty"]).withColumnRenamed(
        "total_hcps", "hcp_count"
    )
    specialties = stage(
        summary_df.select("specialty", *share_cols),
        **{metric: F.sum(metric) for metric in share_cols},
    )
    return specialties.frame.withColumns(
        {
            name: share(metric, specialties.totals[metric])
            for metric, name in share_cols.items()
        }
    )


def regional_concentration(
    tiered_df: DataFrame, policy: TierPolicy = WAREHOUSE_POLICY
) -> DataFrame:
    """Rank regions by reps needed. Visit share above provider share means unusually many high-volume prescribers."""
    regions = stage(
        summarize_workload(tiered_df, ["region"], policy).drop("total_trx"),
        providers=F.sum("total_hcps"),
        visits=F.sum("total_monthly_visits"),
    )
    return with_ranks(regions.frame, {"need_rank": "total_monthly_visits"}).select(
        "region",
        "total_hcps",
        "tier1_count",
        expr("tier1_count / total_hcps AS tier1_rate"),
        share("total_hcps", regions.totals["providers"]).alias("hcp_share"),
        share("total_monthly_visits", regions.totals["visits"]).alias("visit_share"),
        "estimated_reps_needed",
        "need_rank",
    )


def decile_profile(prescribers: DataFrame, tiles: int = 10) -> DataFrame:
    """Build a gains table with each decile's volume, TRx share and cumulative share from the top decile down."""
    by_decile = with_tiles(prescribers, tiles=tiles, name="decile").groupBy("decile")
    deciles_df = by_decile.agg(
        expr("count(*) AS hcp_count"),
        expr("min(trx_count) AS min_trx"),
        expr("max(trx_count) AS max_trx"),
        total("trx_count").alias("total_trx"),
    )
    # An unpartitioned window is safe here because there is only one row per decile.
    window = Window.orderBy("decile")
    all_trx = F.sum("total_trx").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    cum_trx = F.sum("total_trx").over(window)
    return deciles_df.withColumns(
        {
            "trx_share": share("total_trx", all_trx),
            "cumulative_trx_share": share(cum_trx, all_trx),
        }
    )


def top_per_market(
    prescribers: DataFrame, n: int = 10, by: Sequence[str] = MARKET
) -> DataFrame:
    """Return the top ``n`` prescribers by TRx in each market, with their market share."""
    valid_df = prescribers.where("trx_count IS NOT NULL").select(
        *by, "row_no", "hcp_id", "hcp_name", "trx_count"
    )
    top_df = top_n_per_group(valid_df, priority_order(), by, n, "list_position")
    market_totals_df = valid_df.groupBy(*by).agg(F.sum("trx_count").alias("market_trx"))
    return join_null_safe(top_df, market_totals_df, by).select(
        *by,
        "list_position",
        "row_no",
        "hcp_id",
        "hcp_name",
        "trx_count",
        share("trx_count", col("market_trx")).alias("market_share"),
    )


def _trx_histogram(prescribers: DataFrame, by: Sequence[str]) -> Staged:
    """Count providers per group and TRx value. Exact order statistics can be derived from these counts."""
    return stage(
        prescribers.groupBy(*by, "trx_count").agg(expr("count(*) AS providers"))
    )


def volume_outliers(
    prescribers: DataFrame, by: Sequence[str] = ("specialty",), iqr_multiplier: int = 3
) -> DataFrame:
    """Return rows whose TRx exceeds their group's ``Q3 + iqr_multiplier * IQR`` (Tukey's outer fence by default)."""
    valid_df = prescribers.where("trx_count IS NOT NULL")
    histogram = _trx_histogram(valid_df, by)
    cumulative_df = with_summary_running_sums(
        histogram, [lowest_first("trx_count")], {"seen": col("providers")}, by
    )
    quartiles_df = cumulative_df.groupBy(*by).agg(
        expr("min(trx_count) FILTER (WHERE 4 * seen >= seen_total) AS lower_quartile"),
        expr(
            "min(trx_count) FILTER (WHERE 4 * seen >= 3 * seen_total) AS upper_quartile"
        ),
    )
    threshold = f"upper_quartile + {iqr_multiplier} * (upper_quartile - lower_quartile)"
    return join_by_size(
        valid_df, quartiles_df, by, histogram.size_in_bytes, "inner"
    ).where(f"trx_count > {threshold}")


def volume_concentration(
    prescribers: DataFrame,
    by: Sequence[str] = ("specialty",),
    percents: Sequence[int] = (50, 80),
) -> DataFrame:
    """Compute each group's Gini coefficient and the minimum number of providers to reach each percentage of TRx."""
    cumulative_df = with_summary_running_sums(
        _trx_histogram(prescribers.where("trx_count > 0"), by),
        [highest_first("trx_count")],
        {"seen": col("providers"), "volume": expr("providers * trx_count")},
        by,
    )

    def count_required_providers(percent: int):
        # Providers tied on TRx may overshoot the target together, so subtract those covered by the surplus.
        surplus = f"(100BD * volume - {percent}BD * volume_total)"
        required_count = f"seen - least(providers, {surplus} div (100BD * trx_count))"
        return expr(
            f"min({required_count}) FILTER (WHERE {surplus} >= 0) AS hcps_for_{percent}"
        )

    # For tied values, the mean Gini weight (2i - n - 1) is the count of smaller values minus the count of larger ones.
    gini_numerator = "sum(cast(providers * trx_count AS decimal(19, 0)) * ((seen_total - seen) - (seen - providers)))"
    return cumulative_df.groupBy(*by).agg(
        expr("max(seen) AS hcp_count"),
        expr("max(volume) AS total_trx"),
        *map(count_required_providers, percents),
        expr(f"double({gini_numerator}) / (double(max(seen)) * max(volume)) AS gini"),
    )
