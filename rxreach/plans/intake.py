"""Ingestion jobs: load raw files, clean them, and validate the working table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rxreach.config import SAMPLE_SEED, SAMPLE_SIZE, STANDARD_RULES, CleaningRules
from rxreach.operators.cleaning import clean_prescribers
from rxreach.operators.quality import with_rule_violations
from rxreach.operators.sampling import sample_fixed
from rxreach.scratch import scratch_scope
from rxreach.sources.csv_tables import write_prescribers
from rxreach.sources.extract_files import REJECTED_COLUMNS, ExtractFiles
from rxreach.sources.sinks import (
    StoredTable,
    require_no_path_overlap,
    write_by_status,
    write_table,
)

log = logging.getLogger(__name__)

# Maximum number of rejected files to log; the refused_files table lists them all.
MAX_LOGGED_REJECTIONS = 100

LOAD_OUTPUTS = ["extract", "refused_files"]
CLEAN_OUTPUTS = [*LOAD_OUTPUTS, "prescribers_csv"]
VALIDATE_OUTPUTS = ["checked"]


@dataclass(frozen=True)
class LoadedExtract:
    extract: StoredTable
    rejected_lines: StoredTable
    refused_files: StoredTable


@dataclass(frozen=True)
class CleanedTable:
    """The cleaned rows with their source row IDs, and the path and row count of their six-column CSV export."""

    prescribers: DataFrame
    path: str
    rows: int


@dataclass(frozen=True)
class ValidationResult:
    validated: StoredTable
    quarantine: StoredTable


def load_extract(
    spark: SparkSession,
    source: DataFrame | str,
    output: str,
    multiline: bool = False,
    extra_columns: Sequence[str] = (),
) -> LoadedExtract:
    """Load a directory of raw CSV files, or a DataFrame of their lines, and quarantine malformed input.

    Writes ``extract``, split into accepted lines as typed rows and rejected lines with their raw text and
    reason, and ``refused_files`` with their missing columns. With ``multiline``, quoted fields may contain newlines.
    ``extra_columns`` lists additional columns to load as strings.
    """
    require_no_path_overlap(spark, [source], output, LOAD_OUTPUTS)
    with scratch_scope():
        files = ExtractFiles.open(spark, source, multiline, extra_columns)
        tables_by_status = write_by_status(
            files.records(),
            f"{output}/extract",
            expr("if(reason IS NULL, 'accepted', 'rejected')"),
            {"accepted": files.accepted_columns, "rejected": REJECTED_COLUMNS},
        )
        rejected_files = write_table(files.refused_files(), f"{output}/refused_files")
    loaded = LoadedExtract(
        tables_by_status["accepted"], tables_by_status["rejected"], rejected_files
    )
    if loaded.refused_files.rows:
        for file_name, missing_columns in loaded.refused_files.frame.take(
            MAX_LOGGED_REJECTIONS
        ):
            log.warning("refused %s, which lacks %s", file_name, missing_columns)
    if loaded.rejected_lines.rows:
        log.warning(
            "rejected %d lines; see %s",
            loaded.rejected_lines.rows,
            loaded.rejected_lines.path,
        )
    return loaded


def _export_cleaned_table(prescribers: DataFrame, output: str) -> CleanedTable:
    path = f"{output}/prescribers_csv"
    return CleanedTable(prescribers, path, write_prescribers(prescribers, path))


def clean_extract(
    extract: DataFrame, output: str, rules: CleaningRules = STANDARD_RULES
) -> CleanedTable:
    """Clean a full typed extract and write the working table to ``prescribers_csv``."""
    require_no_path_overlap(
        extract.sparkSession, [extract], output, ["prescribers_csv"]
    )
    id_columns = [
        column for column in ("row_no", "line_id") if column in extract.columns
    ]
    return _export_cleaned_table(
        clean_prescribers(extract, rules, keep=id_columns), output
    )


def clean_files(
    spark: SparkSession,
    source: DataFrame | str,
    output: str,
    sample_size: int | None = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
    rules: CleaningRules = STANDARD_RULES,
    multiline: bool = False,
) -> CleanedTable:
    """Load raw files, clean them, and write a sample to ``prescribers_csv``, or all rows if ``sample_size`` is None."""
    require_no_path_overlap(spark, [source], output, CLEAN_OUTPUTS)
    cleaned = clean_prescribers(
        load_extract(spark, source, output, multiline).extract.frame,
        rules,
        keep=["line_id"],
    )
    return _export_cleaned_table(
        (
            cleaned
            if sample_size is None
            else sample_fixed(cleaned, sample_size, seed, "line_id")
        ),
        output,
    )


def validate_prescribers(
    prescribers: DataFrame, output: str, rules: CleaningRules = STANDARD_RULES
) -> ValidationResult:
    """Write the working table to ``checked``, split into valid rows and quarantined rows with their rule violations."""
    require_no_path_overlap(
        prescribers.sparkSession, [prescribers], output, VALIDATE_OUTPUTS
    )
    with scratch_scope():
        checked = with_rule_violations(prescribers, rules)
        status = expr("if(size(broken_rules) = 0, 'validated', 'quarantine')")
        columns_by_status = {
            "validated": prescribers.columns,
            "quarantine": checked.columns,
        }
        return ValidationResult(
            **write_by_status(checked, f"{output}/checked", status, columns_by_status)
        )
