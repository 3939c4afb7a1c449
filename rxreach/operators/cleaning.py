"""Clean the wide raw extract into the six-column working table.

Every step is a filter or a projection, so it runs in the scan stage and supports both batch and streaming input.
Strings are never trimmed or case-folded; ``quality.cleaning_funnel`` reports what is excluded as a result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rxreach.config import STANDARD_RULES, CleaningRules
from rxreach.functions import providers
from rxreach.schemas import SOURCE_COLUMNS, WORKING_COLUMNS, require_columns


def filter_specialties(
    extract: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    return extract.where(providers.is_targeted(col("prscrbr_type"), rules))


def drop_suppressed(extract: DataFrame) -> DataFrame:
    """Keep the rows with a finite claim count. A range predicate allows pushdown to the Parquet reader."""
    return extract.where("tot_clms > double('-inf') AND tot_clms < double('inf')")


def with_working_columns(
    extract: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Add the six working columns to rows that have a claim count."""
    trx = col("trx_count")
    return extract.withColumn(
        "trx_count", providers.cast_claims(col("tot_clms"))
    ).withColumns(
        {
            "hcp_id": providers.provider_id(col("prscrbr_npi")),
            "hcp_name": providers.display_name(
                col("prscrbr_first_name"), col("prscrbr_last_org_name")
            ),
            "region": providers.map_region(col("prscrbr_state_abrvtn"), rules),
            "specialty": providers.map_specialty(col("prscrbr_type"), rules),
            "nrx_count": providers.clamp_nrx(
                providers.estimate_nrx(col("tot_30day_fills"), trx, rules), trx
            ),
        }
    )


def targeted_providers(
    extract: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return the rows that pass the cleaning filters, with both source and working columns."""
    require_columns(extract, SOURCE_COLUMNS, "the extract")
    return with_working_columns(
        drop_suppressed(filter_specialties(extract, rules)), rules
    )


def project_prescribers(df: DataFrame, keep: Sequence[str] = ("row_no",)) -> DataFrame:
    return df.select(*keep, *WORKING_COLUMNS)


def clean_prescribers(
    extract: DataFrame,
    rules: CleaningRules = STANDARD_RULES,
    keep: Sequence[str] = ("row_no",),
) -> DataFrame:
    """Build the working table, with the source columns in ``keep`` first. Providers are not deduplicated."""
    return project_prescribers(targeted_providers(extract, rules), keep)
