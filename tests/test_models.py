"""Tests for model prediction coverage, holdout accuracy and data leakage."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from rxreach.models import forecasting, imputation
from rxreach.models.natural_breaks import natural_break_tiers
from rxreach.models.profiles import cluster_profiles
from rxreach.queries import estimates
from rxreach.queries.sql_parts import (
    CLEANED_EXTRACT,
    IS_TARGETED,
    LATEST_YEAR,
    YEARLY_RECORDS,
)
from rxreach.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    create_table_df,
)

IS_HOLDOUT = "coalesce(prscrbr_npi LIKE '%0' OR prscrbr_npi LIKE '%1', false)"
MEASURES = ["tot_clms", "tot_30day_fills", "tot_drug_cst", "tot_benes"]
NEXT_YEAR_JOIN_SQL = f"""
    FROM {YEARLY_RECORDS} AS known LEFT JOIN {YEARLY_RECORDS} AS later
      ON known.hcp_id = later.hcp_id AND known.snapshot_year + 1 = later.snapshot_year
    WHERE known.snapshot_year >= {LATEST_YEAR} - 1"""

# Per query: reference SQL for the non-prediction columns, the prediction column dtypes, and their valid range.
COVERAGE = {
    estimates.learn_missing_fills: (
        f"SELECT row_no, {IS_HOLDOUT} AS is_holdout FROM provider_extract WHERE isfinite(tot_clms) AND tot_clms > 0",
        [("predicted_fills", "double"), ("completed_fills", "double")],
        "predicted_fills BETWEEN 0 AND 1e308 AND abs(completed_fills) <= 1e308",
    ),
    estimates.learn_nrx_estimate: (
        f"""SELECT row_no, trx_count, (SELECT arg_max(new_claims, audit_id) FROM nrx_audits AS audit
                                       WHERE audit.prscrbr_npi = kept.prscrbr_npi) AS audited_nrx,
                   {IS_HOLDOUT} AS is_holdout FROM {CLEANED_EXTRACT} AS kept""",
        [("predicted_nrx", "double")],
        "predicted_nrx BETWEEN 0 AND greatest(trx_count, 0)",
    ),
    estimates.forecast_provider_trx: (
        f"""SELECT known.hcp_id, known.snapshot_year + 1 AS target_year, known.trx_count AS previous_trx,
                   later.trx_count AS actual_trx {NEXT_YEAR_JOIN_SQL} AND known.trx_count >= 0""",
        [("predicted_trx", "double")],
        "predicted_trx BETWEEN 0 AND 1e308",
    ),
    estimates.predict_tier1_entrants: (
        f"""SELECT known.hcp_id, known.snapshot_year + 1 AS target_year, known.volume_tile AS previous_tile,
                   CASE WHEN target_year = {LATEST_YEAR} THEN later.volume_tile IS NOT DISTINCT FROM 1 END AS entered
            {NEXT_YEAR_JOIN_SQL} AND known.volume_tile > 1""",
        [("entry_probability", "double")],
        "entry_probability BETWEEN 0 AND 1",
    ),
    estimates.cluster_prescribing_profiles: (
        f"SELECT row_no, prscrbr_npi FROM provider_extract WHERE {IS_TARGETED}"
        + "".join(
            f" AND isfinite({measure}::DOUBLE) AND {measure} > 0"
            for measure in MEASURES
        ),
        [("segment_id", "bigint")],
        "segment_id BETWEEN 1 AND 5",
    ),
}


@pytest.fixture(scope="module")
def delivered(datasets):
    return datasets["delivered"]


@pytest.fixture(scope="module")
def results(spark, delivered):
    return {query: query(spark, delivered) for query in COVERAGE}


@pytest.fixture(scope="module")
def extract_rows(delivered):
    return pd.DataFrame(read_rows(delivered, "provider_extract"))


@pytest.mark.parametrize("dataset", ["delivered", "awkward", "empty"])
@pytest.mark.parametrize("query", COVERAGE, ids=lambda query: query.__name__)
def test_every_row_has_valid_prediction(spark, datasets, results, query, dataset):
    sql, prediction_dtypes, in_range = COVERAGE[query]
    result = (
        results[query] if dataset == "delivered" else query(spark, datasets[dataset])
    )
    assert result.dtypes[-len(prediction_dtypes) :] == prediction_dtypes
    assert_matches_sql(
        result.where(in_range).drop(*dict(prediction_dtypes)), sql, datasets[dataset]
    )


def test_imputed_fills_beat_median_ratio_baseline(results, extract_rows):
    rows = results[estimates.learn_missing_fills].toPandas().merge(extract_rows)
    has_fills = np.isfinite(rows.tot_30day_fills)
    assert (
        rows.completed_fills
        == rows.tot_30day_fills.where(has_fills, rows.predicted_fills)
    ).all()
    median_ratio = (rows.tot_30day_fills / rows.tot_clms)[
        has_fills & ~rows.is_holdout
    ].median()
    holdout = rows[has_fills & rows.is_holdout & (rows.tot_30day_fills > 0)]

    def median_ape(predicted):
        return (predicted / holdout.tot_30day_fills - 1).abs().median()

    assert len(holdout) >= 200 and median_ape(
        holdout.predicted_fills
    ) <= 0.4 * median_ape(holdout.tot_clms * median_ratio)


def test_imputed_nrx_beats_fixed_share_baseline(results, extract_rows):
    rows = results[estimates.learn_nrx_estimate].toPandas().merge(extract_rows)
    holdout = rows[rows.is_holdout & rows.audited_nrx.notna()]

    def median_log_error(predicted):
        return (np.log1p(predicted) - np.log1p(holdout.audited_nrx)).abs().median()

    baseline = 0.22 * holdout.tot_30day_fills.fillna(0.3 * holdout.trx_count)
    assert len(holdout) >= 100 and median_log_error(
        holdout.predicted_nrx
    ) <= 0.25 * median_log_error(baseline)


def compute_forecast_error_ratio(forecasts):
    holdout = forecasts.where("actual_trx >= 0").toPandas()

    def rmsle(predicted):
        return math.sqrt(
            ((np.log1p(predicted) - np.log1p(holdout.actual_trx)) ** 2).mean()
        )

    assert len(holdout) >= 1000
    return rmsle(holdout.predicted_trx) / rmsle(holdout.previous_trx)


def compute_auc_and_bias(predictions):
    holdout = predictions.where("entered IS NOT NULL").toPandas()
    positives = holdout.entered.sum()
    auc = (
        holdout.entry_probability.rank()[holdout.entered].mean() - (positives + 1) / 2
    ) / (len(holdout) - positives)
    assert len(holdout) >= 1000
    return auc, abs(holdout.entry_probability.mean() - holdout.entered.mean())


def test_forecast_beats_previous_year_baseline(results):
    assert compute_forecast_error_ratio(results[estimates.forecast_provider_trx]) <= 0.9


def test_entry_probabilities_meet_auc_and_calibration_thresholds(results):
    auc, bias = compute_auc_and_bias(results[estimates.predict_tier1_entrants])
    assert auc >= 0.87 and bias <= 0.02


def test_backtest_falls_back_to_priors_with_two_years_of_history(
    spark, delivered, caplog
):
    snapshots = read_table(spark, delivered, "prescriber_snapshots").where(
        "snapshot_year >= 2023"
    )
    assert compute_forecast_error_ratio(forecasting.forecast_trx(snapshots)) <= 0.95
    auc, bias = compute_auc_and_bias(forecasting.predict_tier1_entrants(snapshots))
    assert auc >= 0.82 and bias <= 0.04
    assert caplog.text.count("nothing to learn 2024 from") == 2


def test_imputation_falls_back_to_fixed_rules_without_training_data(spark, caplog):
    row = {
        "row_no": 1,
        "prscrbr_npi": "10",
        "prscrbr_type": "Neurology",
        "tot_clms": 200,
        "tot_30day_fills": 300,
    }
    extract = create_table_df(spark, "provider_extract", [row])
    assert (
        imputation.impute_nrx(extract, create_table_df(spark, "nrx_audits", []))
        .first()
        .predicted_nrx
        == 66
    )
    assert imputation.impute_missing_fills(extract).first().predicted_fills == 60
    assert "no audits" in caplog.text and "no fills" in caplog.text


def test_fills_imputation_handles_high_cardinality_provider_types(spark):
    """Use synthetic providers whose fills per claim depend only on their type."""
    rng = random.Random(12)
    fill_ratios = [rng.uniform(1, 3) for _ in range(600)]
    rows = [
        {
            "row_no": row_no,
            "prscrbr_npi": str(row_no),
            "prscrbr_type": f"type {type_id}",
            "tot_clms": claims,
        }
        | {"tot_30day_fills": claims * fill_ratios[type_id] * rng.gauss(1, 0.02)}
        for row_no in range(12_000)
        for type_id, claims in [(rng.randrange(600), rng.randrange(11, 5000))]
    ]
    holdout = (
        imputation.impute_missing_fills(
            create_table_df(spark, "provider_extract", rows)
        )
        .where("is_holdout")
        .toPandas()
    )
    predictions = holdout.predicted_fills, holdout.tot_clms * np.median(fill_ratios)
    model_error, baseline_error = [
        (pred / holdout.tot_30day_fills - 1).abs().median() for pred in predictions
    ]
    assert model_error <= 0.15 * baseline_error


def test_segments_have_low_within_cluster_variance(results, extract_rows):
    rows = (
        results[estimates.cluster_prescribing_profiles]
        .drop("prscrbr_npi")
        .toPandas()
        .merge(extract_rows)
    )
    claims, fills, cost, patients = [rows[measure] for measure in MEASURES]
    features = np.log(
        np.column_stack([claims, fills / claims, cost / claims, claims / patients])
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = rows.segment_id.to_numpy() - 1
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((features - centroids[labels]) ** 2).sum() <= 0.39 * (features**2).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.97


def test_models_recover_known_parameters_despite_outliers(spark):
    """Use synthetic providers whose type determines fills, costs and new prescriptions, with some 10x audit outliers."""
    params = {
        "Cardiology": (2.4, 0.1, 50),
        "Neurology": (1.6, 0.3, 900),
        "Hematology-Oncology": (1.1, 0.5, 20_000),
    }
    rng = random.Random(9)
    rows = []
    audits = []
    specialties = {}
    for n in range(600):
        specialty = specialties[n] = rng.choice(list(params))
        fill_ratio, nrx_share, cost_per_claim = params[specialty]
        claims = round(1000 * fill_ratio**3 * rng.uniform(0.9, 1.1))
        rows.append(
            {
                "row_no": n,
                "prscrbr_npi": str(n),
                "prscrbr_type": specialty,
                "tot_benes": int(claims * nrx_share),
            }
            | {
                "tot_clms": claims,
                "tot_30day_fills": claims * fill_ratio,
                "tot_drug_cst": claims * cost_per_claim,
            }
            | {"bene_avg_age": rng.choice([None, math.nan, 1e9, 70.0, 75.0])}
        )
        new_claims = int(claims * nrx_share) * (10 if n % 50 == 7 else 1)
        audits.append({"audit_id": n, "prscrbr_npi": str(n), "new_claims": new_claims})
    edge_case_rows = [
        {"row_no": -1},
        {"row_no": -2, "prscrbr_type": "Neurology", "tot_clms": math.inf},
    ]
    extract = create_table_df(spark, "provider_extract", rows + edge_case_rows)

    def max_holdout_error(df, predicted_col, actual_col):
        return (
            df.where("is_holdout")
            .selectExpr(f"max(abs({predicted_col} / {actual_col} - 1))")
            .first()[0]
        )

    assert (
        max_holdout_error(
            imputation.impute_missing_fills(extract),
            "predicted_fills",
            "tot_30day_fills",
        )
        < 0.01
    )
    imputed_nrx = imputation.impute_nrx(
        extract, create_table_df(spark, "nrx_audits", audits)
    )
    assert max_holdout_error(imputed_nrx, "predicted_nrx", "audited_nrx") < 0.02
    segments = cluster_profiles(extract, segments=3).collect()
    assert {(row.segment_id, specialties[row.row_no]) for row in segments} == set(
        enumerate(params, 1)
    )


def test_forecasts_account_for_mean_reversion(spark):
    """Use synthetic providers whose counts vary around a per-provider mean, with some null counts and IDs."""
    rng, rows = random.Random(10), []
    log_means = {f"H{n}": rng.gauss(6, 1) for n in range(400)}
    for year in range(2020, 2025):
        for hcp_id, log_mean in [*log_means.items(), (None, 6)]:
            trx = (
                None
                if rng.random() < 0.02
                else round(math.exp(rng.gauss(log_mean, 0.5)))
            )
            rows.append(
                {
                    "row_no": len(rows),
                    "snapshot_year": year,
                    "hcp_id": hcp_id,
                    "trx_count": trx,
                }
            )
    snapshots = create_table_df(spark, "prescriber_snapshots", rows)

    rmsle_exprs = [
        f"sqrt(avg(pow(log1p({col}) - log1p(actual_trx), 2)))"
        for col in ("predicted_trx", "previous_trx")
    ]
    model_error, baseline_error = (
        forecasting.forecast_trx(snapshots).selectExpr(*rmsle_exprs).first()
    )
    assert model_error < 0.9 * baseline_error
    scores = (
        forecasting.predict_tier1_entrants(snapshots)
        .groupBy("entered")
        .agg(avg("entry_probability"))
    )
    mean_probability = dict(scores.collect())
    assert mean_probability[True] > 2 * mean_probability[False]


def test_holdout_fills_do_not_leak_into_predictions(spark, delivered, results):
    perturbed = read_table(spark, delivered, "provider_extract").withColumn(
        "tot_30day_fills",
        expr(f"if({IS_HOLDOUT}, if(row_no % 2 = 0, 1e6, NULL), tot_30day_fills)"),
    )
    expected = results[estimates.learn_missing_fills].select(
        "row_no", "predicted_fills"
    )
    assert_same_rows(
        imputation.impute_missing_fills(perturbed).select("row_no", "predicted_fills"),
        expected,
    )


def test_holdout_audits_do_not_leak_into_predictions(spark, delivered, results):
    audits = read_table(spark, delivered, "nrx_audits")
    perturbed = audits.withColumn(
        "new_claims", expr(f"if({IS_HOLDOUT}, 7, new_claims)")
    )
    actual = imputation.impute_nrx(
        read_table(spark, delivered, "provider_extract"), perturbed
    )
    expected = results[estimates.learn_nrx_estimate].select("row_no", "predicted_nrx")
    assert_same_rows(actual.select("row_no", "predicted_nrx"), expected)


@pytest.mark.parametrize(
    ("query", "model", "prediction"),
    [
        (estimates.forecast_provider_trx, forecasting.forecast_trx, "predicted_trx"),
        (
            estimates.predict_tier1_entrants,
            forecasting.predict_tier1_entrants,
            "entry_probability",
        ),
    ],
)
def test_target_year_does_not_leak_into_backtest(
    spark, delivered, results, query, model, prediction
):
    snapshots = read_table(spark, delivered, "prescriber_snapshots")
    latest_year = snapshots.agg(F.max("snapshot_year")).first()[0]
    perturbed = snapshots.where(
        f"snapshot_year < {latest_year} OR row_no % 3 = 0"
    ).withColumn(
        "trx_count", expr(f"if(snapshot_year = {latest_year}, row_no % 97, trx_count)")
    )
    actual, expected = [
        df.where(f"target_year = {latest_year}")
        for df in (model(perturbed), results[query])
    ]
    assert_same_rows(
        actual.select("hcp_id", prediction), expected.select("hcp_id", prediction)
    )


def reference_k_means(counts):
    """Compute the expected tiers by running Lloyd's algorithm on unaggregated rows."""
    counts = np.array(
        sorted(count for count in counts if count is not None and count >= 0),
        dtype=np.int64,
    )
    log_counts, labels = np.log(1.0 + counts), None
    if not len(counts):
        return []
    centroids = np.array(
        [
            log_counts[math.ceil(len(log_counts) * sextile / 6) - 1]
            for sextile in (5, 3, 1)
        ]
    )
    for _ in range(100):
        previous_labels, labels = labels, np.abs(
            log_counts[:, None] - centroids
        ).argmin(axis=1)
        for label in set(labels):
            vals = log_counts[labels == label]
            centroids[label] = vals[0] + (vals - vals[0]).mean()
        if np.array_equal(previous_labels, labels):
            break
    tiers = {int(label): counts[labels == label].tolist() for label in set(labels)}
    return [
        (
            label + 1,
            float(centroids[label]),
            len(vals),
            min(vals),
            max(vals),
            sum(vals),
            len(vals) * [4, 2, 1][label],
        )
        for label, vals in tiers.items()
    ]


@pytest.mark.parametrize("dataset", ["delivered", "awkward", "empty"])
def test_natural_breaks_match_reference_k_means(spark, datasets, dataset):
    expected = reference_k_means(
        [row["trx_count"] for row in read_rows(datasets[dataset], "prescribers")]
    )
    assert_same_rows(estimates.natural_break_tiers(spark, datasets[dataset]), expected)


@pytest.mark.parametrize(
    "counts",
    [
        [11] * 7,
        [11] * 20 + [0, 900],
        [5],
        random.Random(1).choices(range(10**7, 10**7 + 50_000), k=60),
    ],
    ids=["all equal", "equal starts", "one row", "boundaries inside bands"],
)
def test_natural_breaks_match_reference_on_edge_cases(spark, counts):
    df = create_table_df(
        spark, "prescribers", [{"trx_count": count} for count in counts]
    )
    assert_same_rows(natural_break_tiers(df), reference_k_means(counts))
