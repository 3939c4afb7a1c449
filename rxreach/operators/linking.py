"""Entity resolution: link raw records that belong to the same provider."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    char_length,
    expr,
    lower,
    octet_length,
    translate,
    trim,
    when,
)

from rxreach.config import STANDARD_RULES, WAREHOUSE_POLICY, CleaningRules, TierPolicy
from rxreach.operators.cleaning import targeted_providers
from rxreach.operators.components import connected_components
from rxreach.operators.joins import join_lookup
from rxreach.operators.segmentation import with_tiers
from rxreach.scratch import stage

_NAME_ZIP_COLUMNS = {
    "first": "prscrbr_first_name",
    "last": "prscrbr_last_org_name",
    "zip": "prscrbr_zip5",
}


def _normalize_text(column: str) -> Column:
    """Trim spaces and lowercase ASCII letters, leaving non-ASCII characters unchanged."""
    text = trim(column)
    is_ascii = octet_length(text) == char_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def _build_match_keys(extract: DataFrame) -> DataFrame:
    """Build up to two match keys per record (NPI, name + ZIP) in a shared schema. NPI keys have empty name fields."""
    clean_df = extract.withColumns(
        {alias: _normalize_text(column) for alias, column in _NAME_ZIP_COLUMNS.items()}
    )
    npi_key = "prscrbr_npi IS NOT NULL, prscrbr_npi, '', ''"
    name_key = "first <> '' AND last <> '' AND zip <> '', zip, first, last"
    keys_df = clean_df.selectExpr(
        "row_no",
        f"stack(2, {npi_key}, {name_key}) AS (is_complete, code, given, family)",
    )
    return keys_df.where("is_complete").drop("is_complete")


def link_provider_records(extract: DataFrame) -> DataFrame:
    """Return ``row_no, group_row_no, group_size`` per record, identifying each group by its lowest ``row_no``.

    Records are linked transitively when they match on NPI or on name and ZIP code. Each record is connected
    only to the first record with the same match key, so the edge count is linear rather than quadratic in the
    number of records.
    """
    keys_df = _build_match_keys(extract)
    join_keys = ["code", "given", "family"]
    key_stats_df = keys_df.groupBy(*join_keys).agg(
        expr("min(row_no) AS first_row"), expr("count(*) AS records")
    )
    edges_df = join_lookup(
        keys_df, key_stats_df.where("records > 1").drop("records"), join_keys, "inner"
    )
    components_df = connected_components(
        edges_df.selectExpr("first_row AS a", "row_no AS b")
    )
    records_df = extract.select("row_no").join(
        components_df.withColumnRenamed("node", "row_no"), "row_no", "left"
    )
    return records_df.selectExpr(
        "row_no",
        "coalesce(component, row_no) AS group_row_no",
        "coalesce(component_size, 1) AS group_size",
    )


def tier_linked_providers(
    extract: DataFrame,
    rules: CleaningRules = STANDARD_RULES,
    policy: TierPolicy = WAREHOUSE_POLICY,
) -> DataFrame:
    """Return one row per group of linked records, tiered by total TRx, with the best record-level tile.

    Records in a group with the same NPI, ZIP code and TRx are resent duplicates, so their TRx is counted once.
    """
    records_df = with_tiers(targeted_providers(extract, rules), policy).join(
        link_provider_records(extract), "row_no"
    )
    deduplicated_df = records_df.groupBy(
        "group_row_no", "prscrbr_npi", "prscrbr_zip5", "trx_count"
    ).agg(expr("count(*) AS copies"), expr("min(volume_tile) AS best_tile"))
    providers_df = deduplicated_df.groupBy("group_row_no").agg(
        expr("sum(copies) AS record_count"),
        expr("sum(trx_count) AS trx_count"),
        expr("min(best_tile) AS best_record_tile"),
    )
    return with_tiers(stage(providers_df).frame, policy, tie_break=["group_row_no"])
