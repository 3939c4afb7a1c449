"""Ingestion, validation and cleaning queries."""

from pyspark.sql import DataFrame, SparkSession

from rxreach.operators import linking, quality
from rxreach.plans import intake
from rxreach.queries.sql_parts import (
    ACCEPTED_LINES,
    CHECKED_LINES,
    CLEANED_EXTRACT,
    DERIVED_EXTRACT,
    LINKED_RECORDS,
    NULL_TOKENS,
    SOURCE_HEADERS,
    WORKING_SELECT_LIST,
)
from rxreach.scratch import create_scratch_folder
from rxreach.sources.csv_tables import read_prescribers_csv, write_prescribers
from rxreach.sources.extract_files import ExtractFiles
from rxreach.sources.tables import read_cleaning_rules, read_table


def check_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns and counts of valid and malformed lines for each extract file."""
    return ExtractFiles.from_lines(
        read_table(spark, data_dir, "extract_lines")
    ).file_report()


CHECK_EXTRACT_FILES_SQL = f"""
SELECT file_name, missing_columns, count(*) FILTER (is_data) AS data_lines,
       CASE WHEN missing_columns = '' THEN count(*) FILTER (is_data AND outcome = 'width') END AS bad_width_lines,
       CASE WHEN missing_columns = '' THEN count(*) FILTER (is_data AND outcome = 'number') END AS bad_number_lines,
       CASE WHEN missing_columns = '' THEN count(*) FILTER (is_data AND outcome = 'good') END AS good_lines
FROM {CHECKED_LINES} GROUP BY file_name, missing_columns"""


def load_extract_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw lines into typed source columns, quarantining invalid files and malformed lines."""
    lines = read_table(spark, data_dir, "extract_lines")
    return intake.load_extract(
        spark, lines, create_scratch_folder(spark, "load")
    ).extract.frame


LOAD_EXTRACT_CSV_SQL = f"SELECT * FROM {ACCEPTED_LINES}"


def clean_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the full extract and return the prescribers table, also writing it as CSV."""
    extract = read_table(spark, data_dir, "provider_extract")
    rules = read_cleaning_rules(spark, data_dir)
    return intake.clean_extract(
        extract, create_scratch_folder(spark, "clean"), rules
    ).prescribers


CLEAN_PRESCRIBERS_SQL = f"SELECT row_no, {WORKING_SELECT_LIST} FROM {CLEANED_EXTRACT}"


def clean_and_sample_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw files and return a deterministic sample of 500 providers, also writing it as CSV."""
    lines = read_table(spark, data_dir, "extract_lines")
    rules = read_cleaning_rules(spark, data_dir)
    return intake.clean_files(
        spark, lines, create_scratch_folder(spark, "sample"), rules=rules
    ).prescribers


def prescribers_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prescribers table as CSV and read it back as a downstream job would."""
    path = f"{create_scratch_folder(spark, 'handover')}/prescribers_csv"
    write_prescribers(read_table(spark, data_dir, "prescribers"), path, keep=["row_no"])
    return read_prescribers_csv(spark, path)


PRESCRIBERS_CSV_ROUNDTRIP_SQL = f"""
SELECT row_no,
       CASE WHEN hcp_id NOT IN {NULL_TOKENS} THEN hcp_id END AS hcp_id,
       CASE WHEN hcp_name NOT IN {NULL_TOKENS} THEN hcp_name END AS hcp_name,
       CASE WHEN region NOT IN {NULL_TOKENS} THEN region END AS region,
       CASE WHEN specialty NOT IN {NULL_TOKENS} THEN specialty END AS specialty, trx_count, nrx_count
FROM prescribers"""


def profile_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the extract's source columns: missing values, cardinality, skew, maximum length and value range."""
    return quality.profile_extract(read_table(spark, data_dir, "provider_extract"))


def _profile_sql(column: str) -> str:
    is_numeric = column.startswith("tot_")
    value_expr = (
        f"CASE WHEN NOT isnan({column}) THEN {column} END" if is_numeric else column
    )
    max_length_expr, min_expr, max_expr = (
        ("NULL", "min(v)", "max(v)")
        if is_numeric
        else ("max(length(v))", "NULL", "NULL")
    )
    return f"""
SELECT '{column}' AS column_name, coalesce(max(n) FILTER (v IS NULL), 0) AS missing_count, count(v) AS distinct_count,
       coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count, {max_length_expr}::BIGINT AS max_length,
       {min_expr}::DOUBLE AS min_value, {max_expr}::DOUBLE AS max_value
FROM (SELECT {value_expr} AS v, count(*) AS n FROM provider_extract GROUP BY v)"""


PROFILE_EXTRACT_SQL = "\nUNION ALL".join(
    _profile_sql(header.lower()) for header in SOURCE_HEADERS
)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped, retained, defaulted and clamped during cleaning, by provider type."""
    extract = read_table(spark, data_dir, "provider_extract")
    return quality.cleaning_funnel(extract, read_cleaning_rules(spark, data_dir))


CLEANING_FUNNEL_SQL = f"""
SELECT prscrbr_type, count(*) AS raw_rows, count(*) FILTER (specialty IS NULL) AS untargeted,
       count(specialty) FILTER (trx_count IS NULL) AS suppressed, count(*) FILTER (is_kept) AS kept,
       count(*) FILTER (is_kept AND is_default_region) AS default_region,
       count(*) FILTER (is_kept AND isfinite(tot_30day_fills) IS NOT TRUE) AS fills_fallback,
       count(*) FILTER (is_kept AND nrx_estimate > trx_count - 1) AS nrx_capped,
       count(*) FILTER (is_kept AND least(nrx_estimate, trx_count - 1) < 1) AS nrx_floored
FROM (SELECT *, specialty IS NOT NULL AND trx_count IS NOT NULL AS is_kept FROM {DERIVED_EXTRACT}) GROUP BY prscrbr_type"""


def validate_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the prescribers table and return one row per rule violation from the quarantined records."""
    result = intake.validate_prescribers(
        read_table(spark, data_dir, "prescribers"),
        create_scratch_folder(spark, "validate"),
    )
    return result.quarantine.frame.selectExpr(
        "row_no", "explode(broken_rules) AS rule_name", "hcp_id"
    )


VALIDATE_PRESCRIBERS_SQL = """
SELECT row_no, rule_name, hcp_id
FROM (SELECT row_no, hcp_id,
             hcp_id IS NULL OR hcp_name IS NULL OR region IS NULL OR specialty IS NULL
                 OR trx_count IS NULL OR nrx_count IS NULL AS missing_value,
             NOT regexp_full_match(hcp_id, 'HCP[0-9]{10}') AS bad_id,
             count(hcp_id) OVER (PARTITION BY hcp_id) > 1 AS repeated_id,
             length(hcp_name) > 100 AS long_name,
             region NOT IN ('East', 'North', 'South', 'West') AS unknown_region,
             specialty NOT IN ('Cardiology', 'Neurology', 'Oncology') AS unknown_specialty,
             trx_count < 0 OR trx_count > 2147483647 AS trx_range,
             trx_count IS NOT NULL AND (nrx_count < 1 OR nrx_count > greatest(1, trx_count - 1)) AS nrx_range
      FROM prescribers)
UNPIVOT (is_broken FOR rule_name IN (missing_value, bad_id, repeated_id, long_name, unknown_region,
                                     unknown_specialty, trx_range, nrx_range))
WHERE is_broken"""


def nrx_proxy_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of the fixed NRx estimate against audited counts, by specialty."""
    extract = read_table(spark, data_dir, "provider_extract")
    return quality.nrx_proxy_error(extract, read_table(spark, data_dir, "nrx_audits"))


NRX_PROXY_ERROR_SQL = f"""
SELECT specialty, count(*) AS audited_rows, sum(nrx_count)::BIGINT AS estimated_nrx,
       sum(audited)::BIGINT AS audited_nrx, avg(abs(nrx_count - audited)) AS mean_abs_error,
       sum(nrx_count) / nullif(sum(audited), 0) AS estimate_ratio
FROM {CLEANED_EXTRACT}
JOIN (SELECT prscrbr_npi, arg_max(new_claims, audit_id) AS audited FROM nrx_audits
      WHERE new_claims IS NOT NULL GROUP BY prscrbr_npi) USING (prscrbr_npi)
GROUP BY specialty"""


def link_provider_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run entity resolution, assigning each raw record to a cluster of records for the same provider."""
    return linking.link_provider_records(
        read_table(spark, data_dir, "provider_extract")
    )


LINK_PROVIDER_RECORDS_SQL = f"SELECT * FROM {LINKED_RECORDS}"
