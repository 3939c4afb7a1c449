"""One-year-ahead forecasts of each provider's TRx and of a lower-tier provider's probability of entering the top tier.

Both forecasts cover the next year and, as a backtest, the latest observed year. Each target year has its own model,
trained only on earlier years. Yearly volumes are noisy around a provider's baseline, so most of the predictive power
comes from shrinking the latest value towards the provider's historical mean.

A target year with no pair of consecutive years before it has no training data. Its forecast falls back to a fixed
prior, and a warning is logged.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr

from rxreach.config import STANDARD_RULES, WAREHOUSE_POLICY, CleaningRules, TierPolicy
from rxreach.models.linear import (
    LinearModel,
    category_index,
    clip,
    fit,
    fit_odds,
    indicator_features,
    numeric_features,
    one_hot,
)
from rxreach.operators.history import (
    PROVIDER_YEAR_WINDOW,
    in_adjacent_year,
    snapshot_years,
    with_yearly_tiers,
    yearly_records,
)
from rxreach.operators.joins import join_lookup
from rxreach.scratch import stage
from rxreach.session import run_concurrently

log = logging.getLogger(__name__)

# TRx forecast prior: shrink each volume towards its year's mean by this fraction, on a log scale. A count of 0 or 1 is
# treated as a data error and replaced by the mean.
PRIOR_SHRINKAGE = 0.1
# Top-tier entry prior: the odds are even at the top-tier cutoff, and scale with this power of the volume below it.
# A provider without a usable count is as likely to be in the top tier as in any other.
PRIOR_ODDS_POWER = 3

# NRx is a second measurement of the same volume, so it helps detect inaccurate TRx counts.
_NRX_GAP = clip("nrx_level - level", -2.5, 0)


def _build_histories(
    snapshots: DataFrame,
    years: Sequence[int],
    outcome_column: str,
    extra_columns: Sequence[str],
    rules: CleaningRules,
) -> DataFrame:
    """Build provider-year records with point-in-time log-scale features and the next year's ``outcome_column``."""
    records = yearly_records(
        snapshots.withColumn(
            "specialty_number", category_index("specialty", rules.specialty_names)
        ),
        years,
        ["specialty_number", "trx_count", "nrx_count", *extra_columns],
    )
    history_window = (
        f"{PROVIDER_YEAR_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return stage(
        records.selectExpr(
            "*",
            "log1p(trx_count) AS level",
            "log1p(nrx_count) AS nrx_level",
            f"avg(log1p(trx_count)) OVER ({history_window}) AS earlier_level",
            f"{in_adjacent_year(outcome_column, 1)} AS outcome",
        )
    ).frame


def _score_last_two_years(
    histories: DataFrame,
    years: Sequence[int],
    features: Sequence[str],
    label: str,
    fit_model: Callable[..., LinearModel],
    build_prior_expr: Callable[[DataFrame], str],
) -> DataFrame:
    """Return the last two years' records with ``target_year`` and ``score``, using a separate model for each year."""
    latest_year = max(years, default=0)
    origin_years = [latest_year - 1, latest_year]

    def fit_score_expr(origin_year: int) -> str:
        training_years = [
            year for year in years if year + 1 in years and year < origin_year
        ]
        training_data = histories.where(
            col("snapshot_year").isin(training_years)
        ).where(f"({label}) IS NOT NULL")
        if not training_data.isEmpty():
            return fit_model(training_data, features, label).score
        if origin_year in years:
            log.warning(
                "there is nothing to learn %d from; predicting it by the prior",
                origin_year + 1,
            )
        return build_prior_expr(histories.where(col("snapshot_year") == origin_year))

    backtest_expr, forecast_expr = run_concurrently(
        histories.sparkSession, [partial(fit_score_expr, year) for year in origin_years]
    )
    return histories.where(col("snapshot_year").isin(origin_years)).selectExpr(
        "*",
        "snapshot_year + 1 AS target_year",
        f"snapshot_year < {latest_year} AS is_backtest",
        f"if(snapshot_year < {latest_year}, {backtest_expr}, {forecast_expr}) AS score",
    )


def _prior_change(records: DataFrame) -> str:
    mean_level = records.where("trx_count >= 2").agg(avg("level")).first()[0] or 0
    return f"if(trx_count < 2, 1D, {PRIOR_SHRINKAGE}D) * ({mean_level:.7f}D - level)"


def forecast_trx(
    snapshots: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return ``predicted_trx`` for every provider with a TRx count in the year before the target year."""
    years = snapshot_years(snapshots)
    histories = _build_histories(snapshots, years, "trx_count", [], rules).where(
        "trx_count >= 0"
    )
    mean_reversion = "earlier_level - level"
    features = [
        *numeric_features(
            "level",
            mean_reversion,
            clip(mean_reversion, -1, 1),
            "if(earlier_level IS NULL, level, 0)",
            _NRX_GAP,
        ),
        *indicator_features("trx_count < 2"),
        *one_hot("specialty_number", rules.specialty_names),
    ]
    scored = _score_last_two_years(
        histories, years, features, "log1p(outcome) - level", fit, _prior_change
    )
    return scored.selectExpr(
        "hcp_id",
        "target_year",
        "trx_count AS previous_trx",
        "outcome AS actual_trx",
        "expm1(greatest(least(level + score, 44D), 0D)) AS predicted_trx",
    )


def predict_tier1_entrants(
    snapshots: DataFrame,
    policy: TierPolicy = WAREHOUSE_POLICY,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Return ``entry_probability`` for every provider below the top tier in the year before the target year."""
    years = snapshot_years(snapshots)
    tiered = with_yearly_tiers(snapshots, policy)
    cutoffs = (
        tiered.where("volume_tile = 1")
        .groupBy("snapshot_year")
        .agg(expr("log1p(min(trx_count)) AS cutoff"))
    )
    with_cutoffs = join_lookup(tiered, cutoffs, ["snapshot_year"])
    histories = _build_histories(
        with_cutoffs, years, "volume_tile", ["volume_tile", "cutoff"], rules
    )
    gap = "level - cutoff"
    features = [
        *numeric_features(
            gap,
            clip(gap, -2, 0),
            "earlier_level - cutoff",
            f"if(earlier_level IS NULL, {gap}, 0)",
        ),
        *numeric_features(_NRX_GAP, "if(level IS NULL, nrx_level - cutoff, 0)"),
        *one_hot("specialty_number", rules.specialty_names),
    ]
    prior_expr = f"if(trx_count >= 2, {PRIOR_ODDS_POWER} * ({gap}), -ln({policy.tier_count - 1}))"
    lower_tiers = histories.where("volume_tile > 1")
    scored = _score_last_two_years(
        lower_tiers, years, features, "outcome <=> 1", fit_odds, lambda _: prior_expr
    )
    return scored.selectExpr(
        "hcp_id",
        "target_year",
        "volume_tile AS previous_tile",
        "if(is_backtest, outcome <=> 1, NULL) AS entered",
        "1 / (1 + exp(-score)) AS entry_probability",
    )
