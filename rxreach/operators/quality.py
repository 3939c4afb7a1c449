"""Data profiling and quality checks to run before planning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    char_length,
    coalesce,
    col,
    lit,
    when,
)

from rxreach.config import STANDARD_RULES, CleaningRules
from rxreach.functions import providers
from rxreach.functions.arithmetic import is_finite, share
from rxreach.operators.cleaning import targeted_providers
from rxreach.operators.joins import join_lookup, create_local_table
from rxreach.schemas import (
    DOUBLE,
    EXTRACT_HEADERS,
    SOURCE_COLUMNS,
    WORKING_COLUMNS,
    require_columns,
)

# Constraints of the warehouse table that the working table is loaded into.
ID_PATTERN = r"\AHCP[0-9]{10}\z"
MAX_NAME_LENGTH = 100
MAX_COUNT = 2**31 - 1


def profile_extract(extract: DataFrame) -> DataFrame:
    """Profile each source column: missing and distinct counts, top value frequency, and max length or value range.

    Value counts for all columns are computed in one scan and one shuffle. All statistics are exact.
    """
    require_columns(extract, SOURCE_COLUMNS, "the extract")
    stack_rows = [
        (
            f"'{name}', string(NULL), nanvl({name}, NULL)"
            if data_type == DOUBLE
            else f"'{name}', {name}, double(NULL)"
        )
        for name, data_type in zip(
            SOURCE_COLUMNS, EXTRACT_HEADERS.values(), strict=True
        )
    ]
    long_df = extract.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_name, text, number)"
    )
    counts_df = long_df.groupBy("column_name", "text", "number").agg(
        F.expr("count(*) AS frequency")
    )
    columns_df = create_local_table(
        extract.sparkSession, [[name] for name in SOURCE_COLUMNS], "column_name string"
    )
    return (
        counts_df.unionByName(columns_df, allowMissingColumns=True)
        .withColumn("is_missing", F.expr("text IS NULL AND number IS NULL"))
        .groupBy("column_name")
        .agg(
            F.expr("coalesce(sum(if(is_missing, frequency, 0L)), 0L) AS missing_count"),
            F.expr("count_if(NOT is_missing) AS distinct_count"),
            F.expr("max(if(is_missing, 0L, frequency)) AS top_count"),
            F.expr("bigint(max(char_length(text))) AS max_length"),
            F.expr("min(number) AS min_value"),
            F.expr("max(number) AS max_value"),
        )
    )


def cleaning_funnel(
    extract: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Count the rows that cleaning drops, keeps, fills with a default or clamps, per provider type."""
    fills = col("tot_30day_fills")
    trx = col("trx")
    flags_df = extract.withColumn(
        "trx", providers.cast_claims(col("tot_clms"))
    ).withColumns(
        {
            "is_targeted": coalesce(
                providers.is_targeted(col("prscrbr_type"), rules), lit(False)
            ),
            "has_region": providers.is_mapped_state(col("prscrbr_state_abrvtn"), rules),
            "has_fills": is_finite(fills),
            "estimate": providers.estimate_nrx(fills, trx, rules),
        }
    )
    is_retained = "is_targeted AND trx IS NOT NULL"
    filters = {
        "raw_rows": "true",
        "untargeted": "NOT is_targeted",
        "suppressed": "is_targeted AND trx IS NULL",
        "kept": is_retained,
        "default_region": f"{is_retained} AND NOT has_region",
        "fills_fallback": f"{is_retained} AND NOT has_fills",
        "nrx_capped": f"{is_retained} AND estimate > trx - 1",
        "nrx_floored": f"{is_retained} AND least(estimate, trx - 1) < 1",
    }
    return flags_df.groupBy("prscrbr_type").agg(
        *[F.expr(f"count_if({expr}) AS {name}") for name, expr in filters.items()]
    )


def with_rule_violations(
    prescribers: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Add ``broken_rules``, an array of the checks each row fails. Nulls only fail ``missing_value``."""
    require_columns(prescribers, WORKING_COLUMNS, "the working table")
    id_counts_df = (
        prescribers.where("hcp_id IS NOT NULL")
        .groupBy("hcp_id")
        .agg(F.expr("count(*) AS _copies"))
    )
    checks = {
        "missing_value": F.expr(
            " OR ".join(f"{column} IS NULL" for column in WORKING_COLUMNS)
        ),
        "bad_id": ~col("hcp_id").rlike(ID_PATTERN),
        "repeated_id": col("_copies").isNotNull(),
        "long_name": char_length("hcp_name") > MAX_NAME_LENGTH,
        "unknown_region": ~col("region").isin(rules.region_names),
        "unknown_specialty": ~col("specialty").isin(rules.specialty_names),
        "trx_range": ~col("trx_count").between(0, MAX_COUNT),
        "nrx_range": F.expr(
            "trx_count IS NOT NULL AND (nrx_count < 1 OR nrx_count >= greatest(trx_count, 2))"
        ),
    }
    violations = array_remove(
        array(*[when(failed, name).otherwise("") for name, failed in checks.items()]),
        "",
    )
    joined_df = join_lookup(prescribers, id_counts_df.where("_copies > 1"), ["hcp_id"])
    return joined_df.withColumn("broken_rules", violations).drop("_copies")


def with_audited_nrx(
    extract: DataFrame, audits: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``audited_nrx``, the count from each provider's latest successful audit."""
    valid_df = audits.where("new_claims IS NOT NULL AND prscrbr_npi IS NOT NULL")
    latest_df = valid_df.groupBy("prscrbr_npi").agg(
        F.expr("max_by(new_claims, audit_id) AS audited_nrx")
    )
    return join_lookup(extract, latest_df, ["prscrbr_npi"], how)


def nrx_proxy_error(
    extract: DataFrame, audits: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Measure the error of the fixed new-prescription (NRx) estimate against audited counts, per specialty."""
    audited_df = with_audited_nrx(targeted_providers(extract, rules), audits, "inner")
    return audited_df.groupBy("specialty").agg(
        F.expr("count(*) AS audited_rows"),
        F.expr("sum(nrx_count) AS estimated_nrx"),
        F.expr("sum(audited_nrx) AS audited_nrx"),
        F.expr("sum(abs(nrx_count - audited_nrx)) / count(*) AS mean_abs_error"),
        share(F.sum("nrx_count"), F.sum("audited_nrx")).alias("estimate_ratio"),
    )
