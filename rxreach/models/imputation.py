"""Impute missing fills and new prescriptions (NRx), which cleaning otherwise derives from fixed ratios.

Both are modelled as a multiple of claims on a log scale, so that small and large prescribers are weighted equally.
One fifth of providers, selected by the last digit of their NPI, is held out from training so that prediction error
can be evaluated.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr, least, lit, when

from rxreach.config import STANDARD_RULES, CleaningRules
from rxreach.functions.arithmetic import is_finite
from rxreach.models.linear import (
    category_index,
    fit_robust,
    numeric_features,
    one_hot,
    with_grouped_score,
)
from rxreach.operators.cleaning import drop_suppressed, targeted_providers
from rxreach.operators.quality import with_audited_nrx
from rxreach.scratch import stage

log = logging.getLogger(__name__)

IS_HOLDOUT = "coalesce(right(prscrbr_npi, 1) IN ('0', '1'), false)"

# Most audit residuals are within this bound on a log scale, but a few outliers are off by a factor of ten.
USUAL_AUDIT_ERROR = 0.25

_PRACTICE_FEATURES = numeric_features(
    "ln(tot_clms)",
    "ln(tot_drug_cst) - ln(tot_clms)",
    "ln(tot_benes) - ln(tot_clms)",
    "if(bene_avg_age BETWEEN 0 AND 120, bene_avg_age - 70, NULL)",
)


def impute_missing_fills(
    extract: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Add ``is_holdout``, ``predicted_fills`` and ``completed_fills`` (observed or imputed) to rows with claims.

    The model fits a separate effect per provider type. Without training data, it falls back to the fixed ratio
    ``rules.fills_per_claim``.
    """
    providers = (
        drop_suppressed(extract)
        .where("tot_clms > 0")
        .withColumn("is_holdout", expr(IS_HOLDOUT))
    )
    training_filter = (
        "NOT is_holdout AND tot_30day_fills > 0 AND tot_30day_fills < double('inf')"
    )
    scored = with_grouped_score(
        providers,
        training_filter,
        _PRACTICE_FEATURES,
        "ln(tot_30day_fills) - ln(tot_clms)",
        "prscrbr_type",
    )
    fills_per_claim = exp("_score")
    if scored is None:
        log.warning(
            "there are no fills to learn from; assuming %s fills per claim",
            rules.fills_per_claim,
        )
        scored = providers
        fills_per_claim = lit(rules.fills_per_claim)
    fills = col("tot_30day_fills")
    return (
        scored.withColumn(
            "predicted_fills", least(col("tot_clms") * fills_per_claim, lit(1e308))
        )
        .withColumn(
            "completed_fills",
            when(is_finite(fills), fills).otherwise(col("predicted_fills")),
        )
        .drop("_score")
    )


def impute_nrx(
    extract: DataFrame, audits: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Add ``audited_nrx``, ``is_holdout`` and ``predicted_nrx`` (clipped to [0, TRx]) to rows that pass cleaning.

    Without audits to train on, the prediction falls back to the fixed NRx-per-fill ratio used in cleaning.
    """
    providers = with_audited_nrx(
        targeted_providers(extract, rules), audits
    ).withColumns(
        {
            "is_holdout": expr(IS_HOLDOUT),
            "_specialty": category_index("specialty", rules.specialty_names),
        }
    )
    input_columns = [
        "tot_clms",
        "tot_30day_fills",
        "tot_drug_cst",
        "tot_benes",
        "bene_avg_age",
        "_specialty",
    ]
    audited = providers.where("NOT is_holdout AND audited_nrx >= 0 AND trx_count > 0")
    training_data = stage(audited.select(*input_columns, "trx_count", "audited_nrx"))
    if training_data.rows:
        supply_features = numeric_features("ln(tot_30day_fills) - ln(tot_clms)")
        features = (
            _PRACTICE_FEATURES
            + supply_features
            + one_hot("_specialty", rules.specialty_names)
        )
        model = fit_robust(
            training_data.frame,
            features,
            "log1p(audited_nrx) - log1p(trx_count)",
            USUAL_AUDIT_ERROR,
        )
        prediction_expr = f"expm1(log1p(greatest(trx_count, 0)) + {model.score})"
    else:
        log.warning(
            "there are no audits to learn from; assuming %s new prescriptions per fill",
            rules.new_per_fill,
        )
        prediction_expr = "nrx_count"
    clipped_prediction = expr(f"greatest(least({prediction_expr}, trx_count), 0D)")
    return providers.withColumn("predicted_nrx", clipped_prediction).drop("_specialty")
