"""Table schemas, with helpers for validation and casting. TRx is total prescriptions and NRx is new prescriptions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from rxreach.functions.arithmetic import cast_integer_strict

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
INSTANT = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Columns required for cleaning, named as they appear in the header of a raw extract file.
EXTRACT_HEADERS = {
    "Prscrbr_NPI": TEXT,
    "Prscrbr_Last_Org_Name": TEXT,
    "Prscrbr_First_Name": TEXT,
    "Prscrbr_State_Abrvtn": TEXT,
    "Prscrbr_Type": TEXT,
    "Tot_Clms": DOUBLE,
    "Tot_30day_Fills": DOUBLE,
}
_SOURCE_TYPES = {
    header.lower(): data_type for header, data_type in EXTRACT_HEADERS.items()
}
_WORKING_TYPES = {
    "hcp_id": TEXT,
    "hcp_name": TEXT,
    "region": TEXT,
    "specialty": TEXT,
    "trx_count": LONG,
    "nrx_count": LONG,
}

SOURCE_COLUMNS = list(_SOURCE_TYPES)
WORKING_COLUMNS = list(_WORKING_TYPES)

WORKING_SCHEMA = _build_schema(**_WORKING_TYPES)
TARGETS_SCHEMA = _build_schema(
    **_WORKING_TYPES,
    trx_rank=LONG,
    nrx_rank=LONG,
    volume_tile=LONG,
    priority_tier=TEXT,
    monthly_visit_target=LONG,
    nrx_to_trx_ratio=DOUBLE,
)

TABLE_SCHEMAS = {
    "provider_extract": _build_schema(
        row_no=LONG,
        **_SOURCE_TYPES,
        prscrbr_ent_cd=TEXT,
        prscrbr_city=TEXT,
        prscrbr_zip5=TEXT,
        tot_drug_cst=DOUBLE,
        tot_benes=LONG,
        bene_avg_age=DOUBLE,
    ),
    "extract_lines": _build_schema(line_id=LONG, file_name=TEXT, line_text=TEXT),
    "prescribers": _build_schema(row_no=LONG, **_WORKING_TYPES),
    "prescriber_snapshots": _build_schema(
        row_no=LONG, snapshot_year=INT, delivered_at=INSTANT, **_WORKING_TYPES
    ),
    "prescriber_changes": _build_schema(
        change_id=LONG,
        change_kind=TEXT,
        changed_at=INSTANT,
        received_at=INSTANT,
        **_WORKING_TYPES,
    ),
    "field_reps": _build_schema(
        rep_id=LONG, rep_name=TEXT, region=TEXT, monthly_capacity=INT
    ),
    "nrx_audits": _build_schema(audit_id=LONG, prscrbr_npi=TEXT, new_claims=LONG),
    "state_regions": _build_schema(state_code=TEXT, region=TEXT),
    "visit_plans": _build_schema(
        plan_id=LONG, plan_name=TEXT, visit_quotas=ArrayType(INT), rep_capacity=INT
    ),
    "zip_centroids": _build_schema(zip5=TEXT, east_m=INT, north_m=INT),
}


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` listing all missing required columns. Extra columns are allowed."""
    existing_cols = {column.lower() for column in df.columns}
    missing_cols = [
        column for column in required_cols if column.lower() not in existing_cols
    ]
    if missing_cols:
        raise ValueError(
            f"{table_name} lacks the required columns: {', '.join(missing_cols)}"
        )
    return df


def cast_to_field_type(column: Column, field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        return cast_integer_strict(column, field.dataType, field.name)
    return column.cast(field.dataType)


def normalize_column_names(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename columns to match the casing used in ``schema``."""
    canonical_names = {name.lower(): name for name in schema.names}
    normalized_names = [
        canonical_names.get(column.lower(), column) for column in df.columns
    ]
    return df if normalized_names == df.columns else df.toDF(*normalized_names)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns whose types differ from ``schema``. Fractional values are never truncated."""
    df = normalize_column_names(df, schema)
    actual_types = dict(df.dtypes)
    casts = {
        field.name: cast_to_field_type(col(field.name), field)
        for field in schema
        if field.name in actual_types
        and actual_types[field.name] != field.dataType.simpleString()
    }
    return df.withColumns(casts) if casts else df
