"""SQL fragments used to build the reference queries. They share no code with the Spark implementation."""

PRIORITY_ORDER = "trx_count DESC NULLS LAST, row_no"
EXPORT_PRIORITY_ORDER = "trx_count DESC NULLS LAST, row_no DESC"

VISITS_BY_TIER = "[4, 2, 1]::BIGINT[]"
LABELS_BY_TIER = (
    "['Tier 1 - High Priority', 'Tier 2 - Medium Priority', 'Tier 3 - Low Priority']"
)
_TIER_COLUMNS = f"({VISITS_BY_TIER})[volume_tile] AS monthly_visit_target, {LABELS_BY_TIER}[volume_tile] AS priority_tier"

WORKING_SELECT_LIST = "hcp_id, hcp_name, region, specialty, trx_count, nrx_count"
TRX_RANK = "rank() OVER (ORDER BY trx_count DESC NULLS LAST) AS trx_rank"
NRX_RANK = "rank() OVER (ORDER BY nrx_count DESC NULLS LAST) AS nrx_rank"
NULL_TOKENS = "('', 'NA', 'N/A', 'NULL', 'None', 'NaN')"
REP_CAPACITY_EXPR = "greatest(coalesce(monthly_capacity, 40), 0)"


def sum_or_zero(expr: str, where: str = "true") -> str:
    return f"coalesce(sum({expr}) FILTER ({where}), 0)::BIGINT"


def csv_roundtrip_sql(*columns: str) -> str:
    """Build a select list that simulates a CSV round trip by converting null tokens in string columns to NULL."""
    return ", ".join(
        f"CASE WHEN {column} NOT IN {NULL_TOKENS} THEN {column} END AS {column}"
        for column in columns
    )


def half_up(dividend: str, divisor: str, places: int) -> str:
    numerator = f"({dividend})::HUGEINT"
    denominator = f"nullif({divisor}, 0)::HUGEINT"
    scale = 10**places
    magnitude = f"((2 * {scale} * abs({numerator}) + abs({denominator})) // (2 * abs({denominator})))"
    return f"(sign({numerator}) * sign({denominator}) * {magnitude})::DOUBLE / {scale}"


def half_even(dividend: str, divisor: str, places: int) -> str:
    return f"round_even(({dividend})::DOUBLE / nullif({divisor}, 0) * {10**places}, 0) / {10**places}"


def warehouse_tiers_sql(
    source: str = "prescribers", within: str = "", order: str = PRIORITY_ORDER
) -> str:
    partition_clause = f"PARTITION BY {within}" if within else ""
    return f"""(
    SELECT *, {_TIER_COLUMNS}
    FROM (SELECT *, ntile(3) OVER ({partition_clause} ORDER BY {order}) AS volume_tile FROM {source}))"""


def export_tiers_sql(source: str = "prescribers", within: str = "") -> str:
    partition_clause = f"PARTITION BY {within}" if within else ""
    return f"""(
    SELECT *, {_TIER_COLUMNS}
    FROM (SELECT *, CASE WHEN place <= (n + 2) // 3 THEN 1 WHEN place <= (n + 2) // 3 + n // 3 THEN 2
                         ELSE 3 END::BIGINT AS volume_tile
          FROM (SELECT *, row_number() OVER ({partition_clause} ORDER BY {EXPORT_PRIORITY_ORDER}) AS place,
                       count(*) OVER ({partition_clause}) AS n
                FROM {source})))"""


def regional_summary_sql(tiers_sql: str) -> str:
    return f"""
SELECT region, count(hcp_id) AS total_hcps, {sum_or_zero("trx_count")} AS total_trx_volume,
       {sum_or_zero("nrx_count")} AS total_nrx_volume, {sum_or_zero("monthly_visit_target")} AS total_monthly_visits_required,
       {half_even("sum(monthly_visit_target)", "40", 2)} AS estimated_reps_needed
FROM {tiers_sql} GROUP BY region"""


WAREHOUSE_TIERS = warehouse_tiers_sql()
EXPORT_TIERS = export_tiers_sql()

EXPORTED_TARGETS = f"""(
    SELECT row_no, {WORKING_SELECT_LIST}, {TRX_RANK}, {NRX_RANK}, volume_tile, priority_tier, monthly_visit_target,
           {half_even("nrx_count", "trx_count", 3)} AS nrx_to_trx_ratio
    FROM {EXPORT_TIERS})"""

WAREHOUSE_TARGETS = f"""(
    SELECT row_no, {WORKING_SELECT_LIST}, {half_up("nrx_count", "trx_count", 3)} AS nrx_to_trx_ratio, volume_tile, priority_tier,
           monthly_visit_target, {TRX_RANK}, {NRX_RANK}
    FROM {WAREHOUSE_TIERS})"""

WORKLOAD_AGGREGATES = f"""count(*) AS total_hcps, count(*) FILTER (volume_tile = 1) AS tier1_count,
       {sum_or_zero("trx_count")} AS total_trx, {sum_or_zero("monthly_visit_target")} AS total_monthly_visits,
       sum(monthly_visit_target) / 40 AS estimated_reps_needed"""

SOURCE_HEADERS = [
    "Prscrbr_NPI",
    "Prscrbr_Last_Org_Name",
    "Prscrbr_First_Name",
    "Prscrbr_State_Abrvtn",
    "Prscrbr_Type",
    "Tot_Clms",
    "Tot_30day_Fills",
]
IS_TARGETED = "prscrbr_type IN ('Cardiology', 'Hematology-Oncology', 'Neurology')"


def derived_extract_sql(source: str = "provider_extract") -> str:
    """Build a subquery that adds the working columns, ``nrx_estimate`` and ``is_default_region`` to every extract row."""
    return f"""(
    SELECT raw.*, 'HCP' || prscrbr_npi AS hcp_id,
           'Dr. ' || coalesce(prscrbr_first_name, '') || ' ' || coalesce(prscrbr_last_org_name, '') AS hcp_name,
           coalesce(states.region, 'South') AS region, states.region IS NULL AS is_default_region,
           CASE WHEN {IS_TARGETED} THEN replace(prscrbr_type, 'Hematology-', '') END AS specialty,
           CASE WHEN isfinite(tot_clms) THEN trunc(tot_clms)::BIGINT END AS trx_count,
           round_even(CASE WHEN isfinite(tot_30day_fills) THEN tot_30day_fills ELSE trx_count * 0.3::DOUBLE END
                      * 0.22::DOUBLE, 0)::BIGINT AS nrx_estimate,
           greatest(least(nrx_estimate, trx_count - 1), 1) AS nrx_count
    FROM {source} AS raw LEFT JOIN state_regions AS states ON prscrbr_state_abrvtn = states.state_code)"""


def cleaned_extract_sql(source: str = "provider_extract") -> str:
    return f"(SELECT * FROM {derived_extract_sql(source)} WHERE specialty IS NOT NULL AND trx_count IS NOT NULL)"


DERIVED_EXTRACT = derived_extract_sql()
CLEANED_EXTRACT = cleaned_extract_sql()

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|)'
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_UNQUOTE_EXPR = r"""CASE WHEN starts_with(f, '"') THEN replace(regexp_replace(f, '^"((?:[^"]|"")*)"', '\1'), '""', '"')
                    ELSE f END"""
_SOURCE_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN cells[list_position(titles, '{header}')] NOT IN {NULL_TOKENS} "
    f"THEN cells[list_position(titles, '{header}')] END AS {header.lower()}"
    for header in SOURCE_HEADERS
)

# Every line with its file's missing columns, its source columns as strings, and its validation result.
CHECKED_LINES = f"""(
    WITH split AS (
        SELECT *, CASE WHEN regexp_full_match(line_text, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*')
                       THEN [{_UNQUOTE_EXPR} FOR f IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)]
                       ELSE [] END AS cells
        FROM extract_lines),
    headed AS (
        SELECT *, first_value(cells) OVER file AS titles, row_number() OVER file > 1 AND line_text <> '' AS is_data
        FROM split WINDOW file AS (PARTITION BY file_name ORDER BY line_id))
    SELECT line_id, file_name, is_data, {_SOURCE_COLUMN_EXPRS},
           coalesce(array_to_string([h FOR h IN {SOURCE_HEADERS} IF NOT list_contains(titles, h)], ','), '')
               AS missing_columns,
           CASE WHEN len(cells) <> len(titles) THEN 'width'
                WHEN NOT regexp_full_match(tot_clms, '{_DECIMAL_PATTERN}')
                  OR NOT regexp_full_match(tot_30day_fills, '{_DECIMAL_PATTERN}') THEN 'number'
                ELSE 'good' END AS outcome
    FROM headed)"""

ACCEPTED_LINES = f"""(
    SELECT line_id, file_name, prscrbr_npi, prscrbr_last_org_name, prscrbr_first_name, prscrbr_state_abrvtn,
           prscrbr_type, try_cast(tot_clms AS DOUBLE) AS tot_clms,
           try_cast(tot_30day_fills AS DOUBLE) AS tot_30day_fills
    FROM {CHECKED_LINES} WHERE is_data AND missing_columns = '' AND outcome = 'good')"""

LINKED_RECORDS = """(
WITH RECURSIVE named AS (
    SELECT row_no, prscrbr_npi,
           [translate(trim(part, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR part IN [prscrbr_first_name, prscrbr_last_org_name, prscrbr_zip5] IF trim(part, ' ') <> ''] AS parts
    FROM provider_extract),
links AS (
    SELECT row_no AS a, min(row_no) OVER (PARTITION BY prscrbr_npi) AS b FROM named WHERE prscrbr_npi IS NOT NULL
    UNION SELECT row_no, min(row_no) OVER (PARTITION BY parts) FROM named WHERE len(parts) = 3),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached(row_no, origin) AS (
    SELECT row_no, row_no FROM provider_extract
    UNION SELECT b, origin FROM reached JOIN edges ON row_no = a WHERE origin < b)
SELECT row_no, min(origin) AS group_row_no, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY row_no)"""

LATEST_CHANGES = """(
    SELECT * FROM prescriber_changes WHERE hcp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hcp_id ORDER BY changed_at DESC, change_id DESC) = 1)"""

MERGED_PRESCRIBERS = f"""(
    SELECT row_no, NULL::BIGINT AS change_id, {WORKING_SELECT_LIST} FROM prescribers ANTI JOIN prescriber_changes USING (hcp_id)
    UNION ALL
    SELECT (SELECT min(row_no) FROM prescribers WHERE prescribers.hcp_id = deciding.hcp_id), change_id, {WORKING_SELECT_LIST}
    FROM {LATEST_CHANGES} AS deciding WHERE change_kind <> 'delete')"""

MERGED_TIERS = warehouse_tiers_sql(
    MERGED_PRESCRIBERS, order="trx_count DESC NULLS LAST, row_no NULLS LAST, change_id"
)

LATEST_YEAR = "(SELECT max(snapshot_year) FROM prescriber_snapshots)"
LATEST_SNAPSHOT = (
    f"(SELECT * FROM prescriber_snapshots WHERE snapshot_year = {LATEST_YEAR})"
)

# The last row per provider and year. Tiles are computed over all rows of that year, before deduplication.
YEARLY_RECORDS = f"""(
    SELECT row_no, snapshot_year, {WORKING_SELECT_LIST}, volume_tile
    FROM {warehouse_tiers_sql("prescriber_snapshots", "snapshot_year")} WHERE hcp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hcp_id, snapshot_year ORDER BY row_no DESC) = 1)"""

# Each provider's records for two consecutive snapshot years, as a pair of structs. One of the two may be null.
YEAR_PAIRS = f"""(
    SELECT coalesce(later.hcp_id, earlier.hcp_id) AS hcp_id,
           coalesce(later.snapshot_year, earlier.snapshot_year + 1) AS pair_year,
           CASE WHEN earlier.hcp_id IS NOT NULL THEN earlier END AS was,
           CASE WHEN later.hcp_id IS NOT NULL THEN later END AS now
    FROM {YEARLY_RECORDS} AS earlier FULL JOIN {YEARLY_RECORDS} AS later
      ON earlier.hcp_id = later.hcp_id AND earlier.snapshot_year + 1 = later.snapshot_year
    WHERE pair_year IN (SELECT snapshot_year FROM prescriber_snapshots)
      AND pair_year - 1 IN (SELECT snapshot_year FROM prescriber_snapshots))"""
