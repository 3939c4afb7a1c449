"""Queries that return individual cleaning and segmentation steps with their inputs, to trace how a value is derived."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from rxreach import schemas
from rxreach.config import EXPORT_POLICY
from rxreach.functions import arithmetic, providers, tiers
from rxreach.operators import cleaning, segmentation, summaries
from rxreach.operators.ordering import priority_order
from rxreach.operators.ranking import with_ranks
from rxreach.operators.running import with_row_numbers
from rxreach.operators.segmentation import WAREHOUSE_COLUMNS, segment, with_tiers
from rxreach.operators.tiling import with_tiles
from rxreach.plans.targeting import export_targets
from rxreach.queries.sql_parts import (
    CLEANED_EXTRACT,
    DERIVED_EXTRACT,
    EXPORT_TIERS,
    EXPORTED_TARGETS,
    IS_TARGETED,
    NRX_RANK,
    SOURCE_HEADERS,
    TRX_RANK,
    WAREHOUSE_TARGETS,
    WAREHOUSE_TIERS,
    WORKING_SELECT_LIST,
    half_even,
    half_up,
    sum_or_zero,
)
from rxreach.schemas import SOURCE_COLUMNS
from rxreach.scratch import create_scratch_folder
from rxreach.sources import csv_tables
from rxreach.sources.tables import (
    load_prescribers,
    read_cleaning_rules,
    read_table,
    table_path,
)

_SOURCE_SELECT_LIST = ", ".join(SOURCE_HEADERS).lower()


def _read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "provider_extract").select(
        "row_no", *SOURCE_COLUMNS
    )


def _read_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prescribers")


def _select_step_result(
    df: DataFrame, input_cols: list[str], output_col: str, step: Callable[..., Column]
) -> DataFrame:
    """Select ``row_no``, ``input_cols`` and the result of applying ``step`` to the inputs as ``output_col``."""
    return df.select(
        "row_no", *input_cols, step(*map(col, input_cols)).alias(output_col)
    )


def scan_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the working table from a path, as the segmentation job does."""
    return cleaning.project_prescribers(
        load_prescribers(spark, table_path(data_dir, "prescribers"))
    )


SCAN_PRESCRIBERS_SQL = f"SELECT row_no, {WORKING_SELECT_LIST} FROM prescribers"


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that the extract has all required source columns and select them."""
    extract_df = spark.read.parquet(table_path(data_dir, "provider_extract"))
    return schemas.require_columns(extract_df, SOURCE_COLUMNS, "the extract").select(
        "row_no", *SOURCE_COLUMNS
    )


REQUIRE_COLUMNS_SQL = f"SELECT row_no, {_SOURCE_SELECT_LIST} FROM provider_extract"


def filter_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the extract to the targeted provider types."""
    return cleaning.filter_specialties(_read_extract(spark, data_dir))


FILTER_SPECIALTIES_SQL = (
    f"SELECT row_no, {_SOURCE_SELECT_LIST} FROM provider_extract WHERE {IS_TARGETED}"
)


def drop_suppressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop extract rows that have no claim count."""
    return cleaning.drop_suppressed(_read_extract(spark, data_dir))


DROP_SUPPRESSED_SQL = f"SELECT row_no, {_SOURCE_SELECT_LIST} FROM provider_extract WHERE isfinite(tot_clms)"


def cast_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each claim count to an integer TRx count."""
    return _select_step_result(
        _read_extract(spark, data_dir), ["tot_clms"], "trx_count", providers.cast_claims
    )


CAST_CLAIMS_SQL = f"SELECT row_no, tot_clms, trx_count FROM {DERIVED_EXTRACT}"


def provider_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the provider ID from each NPI."""
    return _select_step_result(
        _read_extract(spark, data_dir), ["prscrbr_npi"], "hcp_id", providers.provider_id
    )


PROVIDER_ID_SQL = f"SELECT row_no, prscrbr_npi, hcp_id FROM {DERIVED_EXTRACT}"


def display_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each provider's display name from their first and last names."""
    name_cols = ["prscrbr_first_name", "prscrbr_last_org_name"]
    return _select_step_result(
        _read_extract(spark, data_dir), name_cols, "hcp_name", providers.display_name
    )


DISPLAY_NAME_SQL = f"SELECT row_no, prscrbr_first_name, prscrbr_last_org_name, hcp_name FROM {DERIVED_EXTRACT}"


def map_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each state code to its region."""
    extract_df = _read_extract(spark, data_dir)
    rules = read_cleaning_rules(spark, data_dir)
    return _select_step_result(
        extract_df,
        ["prscrbr_state_abrvtn"],
        "region",
        lambda state: providers.map_region(state, rules),
    )


MAP_REGION_SQL = f"SELECT row_no, prscrbr_state_abrvtn, region FROM {DERIVED_EXTRACT}"


def map_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each provider type to its reporting specialty, or null if it has none."""
    return _select_step_result(
        _read_extract(spark, data_dir),
        ["prscrbr_type"],
        "specialty",
        providers.map_specialty,
    )


MAP_SPECIALTY_SQL = f"SELECT row_no, prscrbr_type, specialty FROM {DERIVED_EXTRACT}"


def estimate_nrx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate NRx for each cleaned row, before clamping."""
    cleaned_df = cleaning.targeted_providers(_read_extract(spark, data_dir))
    return _select_step_result(
        cleaned_df,
        ["tot_30day_fills", "trx_count"],
        "nrx_estimate",
        providers.estimate_nrx,
    )


ESTIMATE_NRX_SQL = (
    f"SELECT row_no, tot_30day_fills, trx_count, nrx_estimate FROM {CLEANED_EXTRACT}"
)


def clamp_nrx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each NRx estimate before and after clamping."""
    return _select_step_result(
        estimate_nrx(spark, data_dir),
        ["nrx_estimate", "trx_count"],
        "nrx_count",
        providers.clamp_nrx,
    )


CLAMP_NRX_SQL = (
    f"SELECT row_no, nrx_estimate, trx_count, nrx_count FROM {CLEANED_EXTRACT}"
)


def project_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six working columns from the cleaned extract without writing any output."""
    cleaned_df = cleaning.targeted_providers(
        _read_extract(spark, data_dir), read_cleaning_rules(spark, data_dir)
    )
    return cleaning.project_prescribers(cleaned_df, keep=())


PROJECT_PRESCRIBERS_SQL = f"SELECT {WORKING_SELECT_LIST} FROM {CLEANED_EXTRACT}"


def write_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the working table as CSV and return the reported row count with control totals from the files."""
    path = f"{create_scratch_folder(spark, 'handover')}/prescribers_csv"
    rows_written = csv_tables.write_prescribers(
        _read_prescribers(spark, data_dir), path, keep=["row_no"]
    )
    return csv_tables.read_prescribers_csv(spark, path).agg(
        expr(f"{rows_written}L AS rows_written"),
        expr("count(*) AS rows_stored"),
        arithmetic.total("trx_count").alias("total_trx"),
        arithmetic.total("nrx_count").alias("total_nrx"),
    )


WRITE_PRESCRIBERS_SQL = f"""
SELECT count(*) AS rows_written, count(*) AS rows_stored, {sum_or_zero("trx_count")} AS total_trx,
       {sum_or_zero("nrx_count")} AS total_nrx
FROM prescribers"""


def rank_trx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rows by TRx. Ties share a rank and leave a gap."""
    return with_ranks(
        _read_prescribers(spark, data_dir).select("row_no", "trx_count"),
        {"trx_rank": "trx_count"},
    )


RANK_TRX_SQL = f"SELECT row_no, trx_count, {TRX_RANK} FROM prescribers"


def rank_nrx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rows by NRx. This rank does not affect tier assignment."""
    return with_ranks(
        _read_prescribers(spark, data_dir).select("row_no", "nrx_count"),
        {"nrx_rank": "nrx_count"},
    )


RANK_NRX_SQL = f"SELECT row_no, nrx_count, {NRX_RANK} FROM prescribers"


def rank_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number rows by ascending TRx, breaking ties by file order. Export tiers are based on this position."""
    numbered_df = with_row_numbers(
        _read_prescribers(spark, data_dir), priority_order(later_wins=True), "place"
    )
    return numbered_df.selectExpr(
        "row_no", "trx_count", "place_total - place + 1 AS ascending_position"
    )


RANK_ORDINAL_SQL = """
SELECT row_no, trx_count, row_number() OVER (ORDER BY trx_count NULLS FIRST, row_no) AS ascending_position
FROM prescribers"""


def tile_ntile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row a tile using the warehouse method (``ntile``)."""
    return with_tiles(
        _read_prescribers(spark, data_dir).select("row_no", "trx_count"), method="ntile"
    )


TILE_NTILE_SQL = f"SELECT row_no, trx_count, volume_tile FROM {WAREHOUSE_TIERS}"


def tile_qcut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row a tile using the export method (``qcut``)."""
    return with_tiles(
        _read_prescribers(spark, data_dir).select("row_no", "trx_count"), method="qcut"
    )


TILE_QCUT_SQL = f"SELECT row_no, trx_count, volume_tile FROM {EXPORT_TIERS}"


def tier_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row's warehouse tile to its tier label."""
    return _select_step_result(
        tile_ntile(spark, data_dir), ["volume_tile"], "priority_tier", tiers.tier_label
    )


TIER_LABEL_SQL = f"SELECT row_no, volume_tile, priority_tier FROM {WAREHOUSE_TIERS}"


def visit_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row's warehouse tile to its monthly visit target."""
    return _select_step_result(
        tile_ntile(spark, data_dir),
        ["volume_tile"],
        "monthly_visit_target",
        tiers.visit_target,
    )


VISIT_TARGET_SQL = (
    f"SELECT row_no, volume_tile, monthly_visit_target FROM {WAREHOUSE_TIERS}"
)


def nrx_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's NRx-to-TRx ratio, rounded half up to three decimal places."""
    return _select_step_result(
        _read_prescribers(spark, data_dir),
        ["nrx_count", "trx_count"],
        "nrx_to_trx_ratio",
        tiers.nrx_ratio,
    )


NRX_RATIO_SQL = f"""
SELECT row_no, nrx_count, trx_count, {half_up("nrx_count", "trx_count", 3)} AS nrx_to_trx_ratio FROM prescribers"""


def round_quotient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each row's NRx-to-TRx ratio to one, two and three decimal places in both rounding modes."""
    nrx, trx = col("nrx_count"), col("trx_count")
    rounded_cols = [
        arithmetic.round_quotient(nrx, trx, places, mode).alias(f"{mode}_{places}")
        for places in (1, 2, 3)
        for mode in ("half_up", "half_even")
    ]
    return _read_prescribers(spark, data_dir).select("row_no", *rounded_cols)


_ROUNDED_QUOTIENT_EXPRS = ", ".join(
    f"{round_fn('nrx_count', 'trx_count', places)} AS {round_fn.__name__}_{places}"
    for places in (1, 2, 3)
    for round_fn in (half_up, half_even)
)
ROUND_QUOTIENT_SQL = f"SELECT row_no, {_ROUNDED_QUOTIENT_EXPRS} FROM prescribers"


def segment_ntile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build targets using the warehouse policy, without sorting or registering a view."""
    return segmentation.project_targets(
        segment(_read_prescribers(spark, data_dir)), WAREHOUSE_COLUMNS
    )


SEGMENT_NTILE_SQL = f"SELECT * FROM {WAREHOUSE_TARGETS}"


def segment_qcut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build targets using the export policy, without sorting or writing any output."""
    return segmentation.project_targets(
        segment(_read_prescribers(spark, data_dir), EXPORT_POLICY)
    )


SEGMENT_QCUT_SQL = f"SELECT * FROM {EXPORTED_TARGETS}"


def project_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the twelve export columns from the warehouse tier list, for spreadsheets that expect that layout."""
    return segmentation.project_targets(segment_ntile(spark, data_dir), keep=())


PROJECT_TARGETS_SQL = f"""
SELECT {WORKING_SELECT_LIST}, trx_rank, nrx_rank, volume_tile, priority_tier, monthly_visit_target, nrx_to_trx_ratio
FROM {WAREHOUSE_TARGETS}"""


def sort_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all providers by TRx rank."""
    prescribers_df = _read_prescribers(spark, data_dir).select(
        "row_no", "hcp_id", "trx_count"
    )
    return segmentation.sort_by_rank(
        with_ranks(prescribers_df, {"trx_rank": "trx_count"})
    )


SORT_BY_RANK_SQL = f"SELECT row_no, hcp_id, trx_count, {TRX_RANK} FROM prescribers ORDER BY trx_rank, row_no"


def _export_and_reload_targets(
    spark: SparkSession, data_dir: str
) -> tuple[int, DataFrame]:
    path = f"{create_scratch_folder(spark, 'export')}/targets_csv"
    return export_targets(segment_qcut(spark, data_dir), path), csv_tables.load_targets(
        spark, path
    )


def write_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the targets and return the reported row count with control totals from the files."""
    rows_written, reloaded_df = _export_and_reload_targets(spark, data_dir)
    return reloaded_df.agg(
        expr(f"{rows_written}L AS rows_written"),
        expr("count(*) AS rows_stored"),
        arithmetic.total("trx_count").alias("total_trx"),
        arithmetic.total("monthly_visit_target").alias("total_monthly_visits"),
    )


WRITE_TARGETS_SQL = f"""
SELECT count(*) AS rows_written, count(*) AS rows_stored, {sum_or_zero("trx_count")} AS total_trx,
       {sum_or_zero("monthly_visit_target")} AS total_monthly_visits
FROM {EXPORT_TIERS}"""


def load_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the targets, reload them as a dashboard would, and register the ``hcp_targets`` view."""
    return _export_and_reload_targets(spark, data_dir)[1]


LOAD_TARGETS_SQL = f"SELECT * EXCLUDE (row_no) FROM {EXPORTED_TARGETS}"


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the providers in each warehouse tier by region and specialty."""
    return summaries.tier_counts(
        with_tiers(_read_prescribers(spark, data_dir)), ["region", "specialty"]
    )


TIER_COUNTS_SQL = f"""
SELECT region, specialty, count(*) FILTER (volume_tile = 1) AS tier1_count,
       count(*) FILTER (volume_tile = 2) AS tier2_count, count(*) FILTER (volume_tile = 3) AS tier3_count
FROM {WAREHOUSE_TIERS} GROUP BY region, specialty"""


def reps_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly visits and reps needed per region and specialty."""
    workload_df = summaries.summarize_workload(
        with_tiers(_read_prescribers(spark, data_dir)), ["region", "specialty"]
    )
    reps_col = tiers.reps_needed(col("total_monthly_visits")).alias(
        "estimated_reps_needed"
    )
    return workload_df.select("region", "specialty", "total_monthly_visits", reps_col)


REPS_NEEDED_SQL = f"""
SELECT region, specialty, sum(monthly_visit_target)::BIGINT AS total_monthly_visits,
       {half_up("sum(monthly_visit_target)", "40", 2)} AS estimated_reps_needed
FROM {WAREHOUSE_TIERS} GROUP BY region, specialty"""


def sort_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort regions by descending total TRx, the order used in reports."""
    region_totals_df = (
        _read_prescribers(spark, data_dir)
        .groupBy("region")
        .agg(F.sum("trx_count").alias("total_trx"))
    )
    return summaries.sort_by_volume(region_totals_df, "total_trx", "region")


SORT_BY_VOLUME_SQL = """
SELECT region, sum(trx_count)::BIGINT AS total_trx FROM prescribers
GROUP BY region ORDER BY total_trx DESC NULLS LAST, region NULLS FIRST"""
