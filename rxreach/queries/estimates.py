"""Queries based on samples, sketches and ML models. Results are tested against error bounds, not reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from rxreach.models import forecasting, imputation, natural_breaks, profiles
from rxreach.operators import comparisons, estimates, sampling
from rxreach.operators.cleaning import project_prescribers
from rxreach.operators.markets import MARKET
from rxreach.sources.tables import read_table


def approx_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign tiers quickly from two approximate TRx cutoffs. Providers with equal volume always share a tier."""
    tiered = estimates.with_approx_tiers(read_table(spark, data_dir, "prescribers"))
    return tiered.select(
        "row_no", "hcp_id", "trx_count", "volume_tile", "monthly_visit_target"
    )


def approx_decile_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate claim count decile cutoffs per provider type, to support targeting decisions."""
    return estimates.approx_claim_cutoffs(
        read_table(spark, data_dir, "provider_extract")
    )


def approx_distinct_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's distinct provider count, per year and across all snapshots."""
    return estimates.approx_distinct_providers(
        read_table(spark, data_dir, "prescriber_snapshots")
    )


def sample_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible simple random sample of 500 rows from the working table."""
    return sampling.sample_fixed(
        project_prescribers(read_table(spark, data_dir, "prescribers"))
    )


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, weighted sample of about 500 providers that covers every region and specialty."""
    return sampling.sample_stratified(
        project_prescribers(read_table(spark, data_dir, "prescribers")), MARKET
    )


def sample_plan_vs_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's required reps, extrapolated from a 500-provider sample, with the full-table result."""
    return comparisons.sample_plan_vs_full(read_table(spark, data_dir, "prescribers"))


def natural_break_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tiers from natural breaks in volume instead of tertiles, with the visits they would require."""
    return natural_breaks.natural_break_tiers(
        read_table(spark, data_dir, "prescribers")
    )


def cluster_prescribing_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster targeted providers into five segments by volume, days' supply, cost and patient load."""
    segmented = profiles.cluster_profiles(
        read_table(spark, data_dir, "provider_extract")
    )
    return segmented.select("row_no", "prscrbr_npi", "segment_id")


def learn_missing_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing 30-day fills from each provider's other columns instead of using the fixed fallback."""
    imputed = imputation.impute_missing_fills(
        read_table(spark, data_dir, "provider_extract")
    )
    return imputed.select("row_no", "is_holdout", "predicted_fills", "completed_fills")


def learn_nrx_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate new prescriptions with a model trained on audited providers instead of a fixed fraction of fills."""
    extract = read_table(spark, data_dir, "provider_extract")
    audits = read_table(spark, data_dir, "nrx_audits")
    estimated = imputation.impute_nrx(extract, audits)
    return estimated.select(
        "row_no", "trx_count", "audited_nrx", "is_holdout", "predicted_nrx"
    )


def forecast_provider_trx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each provider's TRx for next year, with a backtest on the latest year."""
    return forecasting.forecast_trx(read_table(spark, data_dir, "prescriber_snapshots"))


def predict_tier1_entrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each lower-tier provider's probability of reaching the top tier next year, with a backtest."""
    return forecasting.predict_tier1_entrants(
        read_table(spark, data_dir, "prescriber_snapshots")
    )
