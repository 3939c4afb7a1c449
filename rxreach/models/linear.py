"""Generalised linear models whose features are SQL expressions.

MLlib fits them by weighted least squares, which needs one pass per iteration and returns only a small matrix to
the driver. The fitted model is itself a SQL expression, so scoring runs in generated code in the scan stage.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from rxreach.operators.joins import join_by_size
from rxreach.scratch import stage

# Just enough ridge penalty to keep the fit solvable with one-hot and sparse features.
RIDGE_PENALTY = 1e-4
# Weights are rounded so that task completion order cannot affect the predictions.
WEIGHT_DECIMALS = 7
# Shrinkage prior: each group is treated as having this many extra rows with zero effect.
GROUP_PRIOR_ROWS = 0.5


def numeric_features(*exprs: str) -> list[str]:
    """Return two features per expression: its value (0 if null or non-finite) and a missing-value indicator."""
    return [
        f"if(abs({expr}) < double('inf'), {if_finite}, {if_missing})"
        for expr in exprs
        for if_finite, if_missing in ((f"double({expr})", "0D"), ("0D", "1D"))
    ]


def indicator_features(*conditions: str) -> list[str]:
    return [f"if({condition}, 1D, 0D)" for condition in conditions]


def clip(expr: str, low: float, high: float) -> str:
    return f"CASE WHEN {expr} < {low} THEN {low}D WHEN {expr} > {high} THEN {high}D ELSE {expr} END"


def category_index(column: str, categories: Sequence[str]) -> Column:
    """Return the 1-based index of the column's value in ``categories``, for encoding with ``one_hot``."""
    return array_position(lit(list(categories)).cast("array<string>"), col(column))


def one_hot(index_expr: str, categories: Sequence[str]) -> list[str]:
    return indicator_features(
        *[f"{index_expr} = {index}" for index in range(1, len(categories) + 1)]
    )


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: Sequence[tuple[str, float]]

    @property
    def score(self) -> str:
        """SQL expression for the linear predictor."""
        terms = [
            f"{weight!r}D * {feature}" for feature, weight in self.weights if weight
        ]
        return "(" + " + ".join([f"{self.intercept!r}D", *terms]) + ")"

    def over(self, features: Sequence[str]) -> "LinearModel":
        """Return a model that applies the same weights to different feature expressions."""
        return LinearModel(
            self.intercept,
            [(expr, weight) for expr, (_, weight) in zip(features, self.weights)],
        )


def _fit_glm(df: DataFrame, features: Sequence[str], family: str) -> LinearModel:
    """Fit a GLM on rows of ``values, label, weight``. ``df`` must not be empty; callers choose their own fallback."""
    glm = GeneralizedLinearRegression(
        family=family, regParam=RIDGE_PENALTY, weightCol="weight", maxIter=15, tol=1e-2
    )
    model = glm.fit(
        df.select(array_to_vector(col("values")).alias("features"), "label", "weight")
    )
    weights = [
        round(float(coefficient), WEIGHT_DECIMALS)
        for coefficient in model.coefficients.toArray()
    ]
    return LinearModel(
        round(model.intercept, WEIGHT_DECIMALS),
        list(zip(features, weights, strict=True)),
    )


def _rows(
    examples: DataFrame, features: Sequence[str], label: str, weight: str = "1D"
) -> DataFrame:
    columns = [
        f"array({', '.join(features)}) AS values",
        f"double({label}) AS label",
        f"{weight} AS weight",
    ]
    return examples.selectExpr(*columns)


def fit(
    examples: DataFrame, features: Sequence[str], label: str, weight: str = "1D"
) -> LinearModel:
    """Fit a least-squares regression in a single pass over the examples."""
    return _fit_glm(_rows(examples, features, label, weight), features, "gaussian")


def fit_odds(examples: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit a logistic regression whose score is the log-odds that ``label`` is true.

    Fitting takes one pass per iteration, so the features are materialised once in a scratch table.
    """
    return _fit_glm(stage(_rows(examples, features, label)).frame, features, "binomial")


def with_grouped_score(
    df: DataFrame,
    train_filter: str,
    features: Sequence[str],
    label: str,
    group_col: str,
) -> DataFrame | None:
    """Add ``_score``: a linear estimate of ``label`` plus a per-group effect. ``group_col`` may have any cardinality.

    This is the random-effects estimator. The weights are fitted on the deviations from the group means of the rows
    matching ``train_filter``. A group's effect is its mean residual, shrunk towards zero for small groups, or zero
    if the group has no training rows. Returns None if no row matches ``train_filter``.
    """
    terms = {f"_mean{index}": term for index, term in enumerate([*features, label])}
    examples = df.where(train_filter)
    mean_aggs = [F.expr(f"avg({term}) AS {mean}") for mean, term in terms.items()]
    global_mean_aggs = {
        mean: F.expr(f"sum({mean} * _rows) / sum(_rows)") for mean in terms
    }
    means = stage(
        examples.groupBy(group_col).agg(F.expr("count(*) AS _rows"), *mean_aggs),
        **global_mean_aggs,
    )
    if not means.rows:
        return None

    shrinkage = f"{GROUP_PRIOR_ROWS}D / ({GROUP_PRIOR_ROWS}D + _rows)"
    *inputs, target = [
        f"(({term}) - (1 - sqrt({shrinkage})) * ({mean} - ({means.totals[mean]!r}D)))"
        for mean, term in terms.items()
    ]
    model = fit(
        join_by_size(examples, means.frame, [group_col], means.size_in_bytes),
        inputs,
        target,
    )
    *feature_means, label_mean = terms
    effect = f"round((1 - {shrinkage}) * ({label_mean} - {model.over(feature_means).score}), {WEIGHT_DECIMALS})"
    effects = means.frame.select(group_col, F.expr(effect).alias("_score"))
    score = F.expr(f"{model.over(features).score} + coalesce(_score, 0D)")
    return join_by_size(df, effects, [group_col], means.size_in_bytes).withColumn(
        "_score", score
    )


def fit_robust(
    examples: DataFrame, features: Sequence[str], label: str, error_scale: float
) -> LinearModel:
    """Fit least squares, then refit with Cauchy weights to downweight residuals far larger than ``error_scale``."""
    ols = fit(examples, features, label)
    return fit(
        examples,
        features,
        label,
        weight=f"1 / (1 + pow((({label}) - {ols.score}) / {error_scale}, 2))",
    )
