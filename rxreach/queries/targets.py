"""Queries that assign providers to tiers and build target lists."""

from pyspark.sql import DataFrame, SparkSession

from rxreach.config import EXPORT_POLICY
from rxreach.operators import dashboard, linking, segmentation
from rxreach.operators.cleaning import targeted_providers
from rxreach.operators.ranking import with_ranks
from rxreach.operators.segmentation import with_tiers
from rxreach.operators.tiling import filter_top_tile, with_tiles
from rxreach.plans import targeting
from rxreach.queries.sql_parts import (
    ACCEPTED_LINES,
    CLEANED_EXTRACT,
    EXPORT_TIERS,
    EXPORTED_TARGETS,
    LINKED_RECORDS,
    NRX_RANK,
    PRIORITY_ORDER,
    TRX_RANK,
    WAREHOUSE_TARGETS,
    csv_roundtrip_sql,
    cleaned_extract_sql,
    export_tiers_sql,
    half_even,
    regional_summary_sql,
    warehouse_tiers_sql,
)
from rxreach.schemas import WORKING_COLUMNS
from rxreach.scratch import create_scratch_folder, stage
from rxreach.sources.csv_tables import read_export
from rxreach.sources.tables import read_cleaning_rules, read_table


def segment_and_export_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the segmentation job and return its targets. Also writes the executive report and the target list as CSV."""
    prescribers_df = read_table(spark, data_dir, "prescribers")
    return targeting.segment_and_export(
        spark, prescribers_df, create_scratch_folder(spark, "segment")
    ).targets


SEGMENT_AND_EXPORT_TARGETS_SQL = f"SELECT * FROM {EXPORTED_TARGETS}"


def export_targets_with_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the target list with each provider's address and patient count, then read it back."""
    extract_df = read_table(spark, data_dir, "provider_extract")
    rules = read_cleaning_rules(spark, data_dir)
    extra_cols = ["prscrbr_city", "prscrbr_state_abrvtn", "prscrbr_zip5", "tot_benes"]
    prescribers_df = targeted_providers(extract_df, rules).select(
        "row_no", *WORKING_COLUMNS, *extra_cols
    )
    result = targeting.segment_and_export(
        spark, prescribers_df, create_scratch_folder(spark, "segment"), keep_extras=True
    )
    return read_export(spark, result.export_path, result.targets.schema)


EXPORT_TARGETS_WITH_EXTRAS_SQL = f"""
SELECT row_no, {csv_roundtrip_sql("hcp_id", "hcp_name", "region", "specialty")}, trx_count, nrx_count,
       {csv_roundtrip_sql("prscrbr_city", "prscrbr_state_abrvtn", "prscrbr_zip5")}, tot_benes, {TRX_RANK}, {NRX_RANK},
       volume_tile, priority_tier, monthly_visit_target, {half_even("nrx_count", "trx_count", 3)} AS nrx_to_trx_ratio
FROM {export_tiers_sql(CLEANED_EXTRACT)}"""


def csv_to_field_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end on the raw files and return the reps needed per region."""
    lines_df = read_table(spark, data_dir, "extract_lines")
    rules = read_cleaning_rules(spark, data_dir)
    plan = targeting.plan_from_files(
        spark, lines_df, create_scratch_folder(spark, "field-plan"), rules
    )
    return plan.segmentation.sorted_report()["regional_summary"]


CSV_TO_FIELD_PLAN_SQL = regional_summary_sql(
    export_tiers_sql(
        cleaned_extract_sql(f"(SELECT *, line_id AS row_no FROM {ACCEPTED_LINES})")
    )
)


def tier_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the warehouse tier list as the ``tier_segmentation`` view and return it sorted by rank."""
    return segmentation.sort_by_rank(
        targeting.register_tier_list(read_table(spark, data_dir, "prescribers"))
    )


TIER_SEGMENTATION_SQL = f"SELECT * FROM {WAREHOUSE_TARGETS} ORDER BY trx_rank, row_no"


def tier_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-tier providers with their visit targets."""
    top_tier_df = filter_top_tile(
        read_table(spark, data_dir, "prescribers"), method=EXPORT_POLICY.method
    )
    return dashboard.tier_call_list(
        segmentation.with_tier_columns(top_tier_df, EXPORT_POLICY), keep=["row_no"]
    )


TIER_CALL_LIST_SQL = f"""
SELECT row_no, hcp_id, hcp_name, region, specialty, trx_count, monthly_visit_target
FROM {EXPORT_TIERS} WHERE volume_tile = 1"""


def flag_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's top-tier flag, row colour and visit bar for the dashboard."""
    flagged_df = dashboard.flag_priority(
        with_tiers(read_table(spark, data_dir, "prescribers"), EXPORT_POLICY)
    )
    return flagged_df.select(
        "row_no", "hcp_id", "volume_tile", "is_tier1", "highlight", "visit_bar"
    )


FLAG_PRIORITY_SQL = f"""
SELECT row_no, hcp_id, volume_tile, volume_tile = 1 AS is_tier1, ['red', 'yellow', 'green'][volume_tile] AS highlight,
       monthly_visit_target / 4 AS visit_bar
FROM {EXPORT_TIERS}"""


def tile_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each provider a row number and decile by descending TRx."""
    deciles_df = segmentation.with_deciles(read_table(spark, data_dir, "prescribers"))
    return deciles_df.select("row_no", "hcp_id", "trx_count", "list_position", "decile")


TILE_DECILE_SQL = f"""
SELECT row_no, hcp_id, trx_count, row_number() OVER by_volume AS list_position, ntile(10) OVER by_volume AS decile
FROM prescribers WINDOW by_volume AS (ORDER BY {PRIORITY_ORDER})"""


def equal_volume_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deciles that each cover a tenth of prescription volume rather than a tenth of the providers."""
    deciles_df = segmentation.with_volume_deciles(
        read_table(spark, data_dir, "prescribers")
    )
    return deciles_df.select(
        "row_no", "hcp_id", "trx_count", "cumulative_trx", "volume_decile"
    )


EQUAL_VOLUME_DECILES_SQL = f"""
SELECT row_no, hcp_id, trx_count, through::BIGINT AS cumulative_trx,
       (1 + 10 * (through - trx_count) // whole)::BIGINT AS volume_decile
FROM prescribers
LEFT JOIN (SELECT row_no, sum(trx_count) OVER (ORDER BY {PRIORITY_ORDER}) AS through, sum(trx_count) OVER () AS whole
           FROM prescribers WHERE trx_count > 0) USING (row_no)"""


def tile_within_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ranks and tiers within each specialty, so a high-volume specialty cannot dominate the top tier."""
    tiered_df = with_tiers(read_table(spark, data_dir, "prescribers"), by=["specialty"])
    return with_ranks(tiered_df, {"specialty_rank": "trx_count"}, ["specialty"]).select(
        "row_no",
        "hcp_id",
        "specialty",
        "trx_count",
        "specialty_rank",
        "volume_tile",
        "monthly_visit_target",
    )


TILE_WITHIN_SPECIALTY_SQL = f"""
SELECT row_no, hcp_id, specialty, trx_count,
       rank() OVER (PARTITION BY specialty ORDER BY trx_count DESC NULLS LAST) AS specialty_rank,
       volume_tile, monthly_visit_target
FROM {warehouse_tiers_sql(within="specialty")}"""


def tile_within_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each targeted provider's state rank, state tier and national tier."""
    providers_df = targeted_providers(
        read_table(spark, data_dir, "provider_extract")
    ).selectExpr(
        "row_no", "prscrbr_npi", "prscrbr_state_abrvtn AS state_code", "trx_count"
    )
    tiled_df = with_tiles(
        with_tiles(providers_df, name="national_tile"),
        by=["state_code"],
        name="state_tile",
    )
    return with_ranks(tiled_df, {"state_rank": "trx_count"}, ["state_code"])


TILE_WITHIN_STATE_SQL = f"""
SELECT row_no, prscrbr_npi, prscrbr_state_abrvtn AS state_code, trx_count,
       ntile(3) OVER (ORDER BY {PRIORITY_ORDER}) AS national_tile,
       ntile(3) OVER (PARTITION BY prscrbr_state_abrvtn ORDER BY {PRIORITY_ORDER}) AS state_tile,
       rank() OVER (PARTITION BY prscrbr_state_abrvtn ORDER BY trx_count DESC) AS state_rank
FROM {CLEANED_EXTRACT}"""


def dedupe_and_retier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by provider ID and recompute tiers, so no provider's visits are planned twice."""
    prescribers_df = read_table(spark, data_dir, "prescribers").select(
        "row_no", "hcp_id", "region", "trx_count"
    )
    return with_tiers(
        stage(segmentation.deduplicate_providers(prescribers_df)).frame
    ).drop("priority_tier")


_DEDUPLICATED_PRESCRIBERS = """(
    SELECT *, greatest(count(hcp_id) OVER same_id, 1) AS source_rows FROM prescribers
    WINDOW same_id AS (PARTITION BY hcp_id) QUALIFY hcp_id IS NULL OR row_no = max(row_no) OVER same_id)"""

DEDUPE_AND_RETIER_SQL = f"""
SELECT row_no, hcp_id, region, trx_count, source_rows, volume_tile, monthly_visit_target
FROM {warehouse_tiers_sql(_DEDUPLICATED_PRESCRIBERS)}"""


def tier_linked_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign tiers by total TRx across linked records, revealing providers whose split volume lowers their tier."""
    return linking.tier_linked_providers(
        read_table(spark, data_dir, "provider_extract")
    ).drop("priority_tier")


_LINKED_PROVIDERS = f"""(
    SELECT group_row_no, count(*) AS record_count, sum(trx_count) FILTER (copy = 1)::BIGINT AS trx_count,
           min(volume_tile) AS best_record_tile
    FROM (SELECT *, row_number() OVER (PARTITION BY group_row_no, prscrbr_npi, prscrbr_zip5, trx_count) AS copy
          FROM {warehouse_tiers_sql(CLEANED_EXTRACT)} JOIN {LINKED_RECORDS} USING (row_no))
    GROUP BY group_row_no)"""

TIER_LINKED_PROVIDERS_SQL = f"""
SELECT * EXCLUDE (priority_tier) FROM {warehouse_tiers_sql(_LINKED_PROVIDERS, order="trx_count DESC, group_row_no")}"""
