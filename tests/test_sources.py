"""Test sources and sinks against real files. Names and malformed lines are synthetic."""

import csv
import gzip
import random
import re
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import expr

from rxreach.config import NULL_TOKENS
from rxreach.operators import joins
from rxreach.operators.changes import normalize_corrections, get_latest_corrections
from rxreach.schemas import TABLE_SCHEMAS, WORKING_COLUMNS
from rxreach.scratch import create_scratch_folder, scratch_scope, stage
from rxreach.sources import change_store, file_order
from rxreach.sources.change_store import ChangeStore
from rxreach.sources.csv_tables import (
    load_targets,
    read_prescribers_csv,
    write_prescribers,
)
from rxreach.sources.extract_files import ExtractFiles
from rxreach.sources.multiline import join_quoted_lines
from rxreach.sources.sinks import write_by_status, write_table
from rxreach.sources.tables import load_prescribers, read_table
from tests import awkward_data
from tests.support import assert_same_rows, create_table_df, write_rows

WORKING_HEADER = ",".join(WORKING_COLUMNS)


def test_line_numbers_are_independent_of_split_size(
    spark, setting, tmp_path, lookup_size, monkeypatch
):
    files = awkward_data.generate_raw_lines(random.Random(3), 60) | {
        "z 2024/a+b%20.csv": ["x", "y"],
        "z 2025/plain.csv": ["z"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(
            "".join(line + "\r\n" for line in lines).encode("utf-8-sig")
        )
    ordered_lines = [(name, line) for name in sorted(files) for line in files[name]]
    numbered_lines = [(line_id, *line) for line_id, line in enumerate(ordered_lines, 1)]
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", 2)
    expected = ExtractFiles.from_lines(
        joins.create_local_table(spark, numbered_lines, TABLE_SCHEMAS["extract_lines"])
    )
    for split_size in ("128m", "700"):
        with setting("spark.sql.files.maxPartitionBytes", split_size):
            actual = ExtractFiles.from_folder(spark, str(tmp_path))
        assert_same_rows(
            actual.lines.select("line_id", "file_name"),
            [line[:2] for line in numbered_lines],
        )
        assert_same_rows(actual.records(), expected.records())
    assert_same_rows(actual.file_report(), expected.file_report())


def test_unused_extract_columns_are_not_staged(spark, tmp_path):
    lines = [
        ",".join([*awkward_data.HEADER, "Notes"]),
        *["1,a,b,NY,Cardiology,11,12,unused text"] * 3,
    ]
    (tmp_path / "wide.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    accepted_df = ExtractFiles.open(spark, str(tmp_path)).accepted()
    staged_data = [
        pd.read_parquet(file.removeprefix("file:")).to_json()
        for file in accepted_df.inputFiles()
    ]
    assert (
        accepted_df.count() == 3
        and "Cardiology" in str(staged_data)
        and "unused text" not in str(staged_data)
    )


def test_multiline_records_require_closing_quote():
    text = b'1,"a\r\nb",c\r\n2,5" nail,d\r3,"x""\n\n""y","z\nz"\n4,"open\n5,e'
    expected = [
        b'1,"a\r\nb",c',
        b'2,5" nail,d',
        b'3,"x""\n\n""y","z\nz"',
        b'4,"open',
        b"5,e",
    ]
    assert list(join_quoted_lines(text.split(b"\n"))) == expected


def test_multiline_option_preserves_line_breaks_in_names(spark, tmp_path):
    records = [
        ",".join(awkward_data.HEADER),
        '1,"a\r\nb","c\rd",NY,Cardiology,11,',
        '2,"e\nf",g,NY,Cardiology,*,',
    ]
    (tmp_path / "good.csv").write_bytes("\r\n".join(records).encode("utf-8-sig"))
    (tmp_path / "narrow.csv").write_text(",".join(awkward_data.HEADER[1:]))
    files = ExtractFiles.open(spark, str(tmp_path), multiline=True)
    assert files.accepted().collect() == [
        (2, "good.csv", "1", "a\r\nb", "c\rd", "NY", "Cardiology", 11.0, None)
    ]
    assert files.rejected_lines().collect() == [
        (3, "good.csv", records[2], "bad_number")
    ]
    assert files.refused_files().collect() == [("narrow.csv", "Prscrbr_NPI")]


def test_multiline_records_are_numbered_across_edge_case_files(
    spark, tmp_path, lookup_size
):
    # Synthetic records: duplicate, blank, all null, too few fields, and an unclosed quote.
    header = ",".join(awkward_data.HEADER)
    record = '1,"a\nb",c,NY,Cardiology,11,12'
    files = {
        "blank.csv": ["", ""],
        "empty.csv": [],
        "header.csv": [header],
        **{
            f"long{count}.csv": [header, *[record] * (count - 1)]
            for count in (4095, 4096, 4097)
        },
        "narrow.csv": ["Prscrbr_NPI", "1"],
        "odd.csv": [
            header,
            record,
            "",
            ",,,,,,",
            record,
            "2,NA",
            '3,"open',
            "4,d,e,NY,Neurology,NA,",
            "",
        ],
    }
    for name, records in files.items():
        (tmp_path / name).write_text("".join(text + "\n" for text in records))
    ordered_lines = [(name, text) for name in sorted(files) for text in files[name]]
    numbered_lines = [(line_id, *line) for line_id, line in enumerate(ordered_lines, 1)]
    expected = ExtractFiles.from_lines(
        joins.create_local_table(spark, numbered_lines, TABLE_SCHEMAS["extract_lines"])
    )
    actual = ExtractFiles.from_folder(spark, str(tmp_path), multiline=True)
    assert_same_rows(
        actual.lines.select("line_id", "file_name"),
        [line[:2] for line in numbered_lines],
    )
    assert_same_rows(actual.records(), expected.records())
    assert_same_rows(actual.file_report(), expected.file_report())


def test_multiline_records_are_counted_without_rescanning(
    spark, tmp_path, monkeypatch, capsys
):
    (tmp_path / "one.csv").write_text(
        ",".join(awkward_data.HEADER) + '\n1,"a\nb",c,NY,Cardiology,11,12'
    )
    monkeypatch.setattr(
        file_order, "stage", lambda df: df.explain("formatted") or stage(df)
    )
    ExtractFiles.from_folder(spark, str(tmp_path), multiline=True).records().explain()
    plans = capsys.readouterr().out
    assert "HashAggregate" not in plans and "_slab" not in plans
    assert "PushedFilters: [IsNotNull(_records)]" in plans


@pytest.mark.parametrize("multiline", [True, False])
def test_parser_codegen_fits_jit_method_size_limit(
    spark, setting, tmp_path, monkeypatch, capsys, multiline
):
    (tmp_path / "one.csv").write_text(",".join(awkward_data.HEADER))
    monkeypatch.setattr(
        file_order, "stage", lambda df: df.explain("codegen") or stage(df)
    )
    with setting("spark.sql.adaptive.enabled", "false"):
        ExtractFiles.from_folder(spark, str(tmp_path), multiline, extras=["row_no"])
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_extra_column_can_be_quoted_null_or_missing(spark, tmp_path):
    header = ",".join(awkward_data.HEADER)
    line = "1,a,b,NY,Cardiology,11,12"
    notes = ['"x,\n""y"""', '"NA"', "", " z "]
    (tmp_path / "a.csv").write_text(
        "\n".join([f"Note,{header}", *[f"{note},{line}" for note in notes]])
    )
    (tmp_path / "b.csv").write_text(f"{header}\n{line}")
    accepted_df = ExtractFiles.from_folder(
        spark, str(tmp_path), multiline=True, extras=["Note"]
    ).accepted()
    assert_same_rows(
        accepted_df.select("line_id", "note"),
        [(2, 'x,\n"y"'), (3, None), (4, None), (5, " z "), (7, None)],
    )


def test_parsed_fields_match_stdlib_csv_reader(spark):
    rng = random.Random(5)

    def random_field():
        text = "".join(
            rng.choices(
                ['"', '"', ",", "\\", " ", "a", "é", "\t", "#", "NA", " "],
                k=rng.randrange(4),
            )
        )
        can_omit_quotes = "," not in text and not text.startswith('"')
        return (
            text
            if can_omit_quotes and rng.random() < 0.6
            else '"' + text.replace('"', '""') + '"'
        )

    lines = [
        ",".join([*[random_field() for _ in range(5)], "1", '"2.5"'])
        for _ in range(1500)
    ]
    lines.append('"' + 'long""' * 50_000 + '",b,c,d,e,1,2.5')
    rows = [
        {"line_id": line_id, "file_name": "f", "line_text": text}
        for line_id, text in enumerate([",".join(awkward_data.HEADER), *lines])
    ]
    csv.field_size_limit(10**6)
    expected = [
        (
            line_id,
            "f",
            *[None if text in NULL_TOKENS else text for text in fields[:5]],
            1.0,
            2.5,
        )
        for line_id, fields in enumerate(csv.reader(lines), 1)
    ]
    assert_same_rows(
        ExtractFiles.from_lines(
            create_table_df(spark, "extract_lines", rows)
        ).accepted(),
        expected,
    )


def test_rejected_lines_include_reason(spark, tmp_path):
    expected_reasons = {
        "1,a,b,NY,Cardiology,11,12.0": None,
        '2,"a,b,NY,Cardiology,11,12': "unclosed_quote",
        "3,a,b,NY,Cardiology,11": "wrong_field_count",
        "4,a,b,NY,Cardiology,11,12,": "wrong_field_count",
        '5,a,b,NY,Cardiology,"1,204",': "bad_number",
        "6,a,b,NY,Cardiology,NA,<11": "bad_number",
    }
    (tmp_path / "one.csv").write_text(
        "\n".join([",".join(awkward_data.HEADER), "", *expected_reasons])
    )
    files = ExtractFiles.open(spark, str(tmp_path / "one.csv"))
    assert files.accepted().collect() == [
        (3, "one.csv", "1", "a", "b", "NY", "Cardiology", 11.0, 12.0)
    ]
    rejected_df = files.rejected_lines().select("line_text", "reason")
    assert_same_rows(
        rejected_df,
        [(line, reason) for line, reason in expected_reasons.items() if reason],
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(11)
    fragments = [
        '"',
        '"',
        ",",
        "\\",
        " ",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "\0",
        "#",
        "'",
        "a",
        "é",
        "﻿",
        "𝒜",
        "NA",
    ]

    def random_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(6)))] * 9]
        )

    rows = [
        (
            row_no,
            random_text(),
            random_text(),
            random_text(),
            random_text(),
            rng.choice([None, 2**63 - 1]),
            -row_no,
        )
        for row_no in range(3000)
    ]
    path = str(tmp_path / "csv")
    df = create_table_df(
        spark,
        "prescribers",
        [
            dict(zip(TABLE_SCHEMAS["prescribers"].names, row, strict=True))
            for row in rows
        ],
    )
    assert write_prescribers(df, path, keep=["row_no"]) == len(rows)
    assert_same_rows(read_prescribers_csv(spark, path, null_tokens=()), rows)
    expected_with_nulls = [
        tuple(None if value in NULL_TOKENS else value for value in row) for row in rows
    ]
    assert_same_rows(read_prescribers_csv(spark, path), expected_with_nulls)


def test_csv_output_is_readable_by_pandas(spark, tmp_path):
    names = [name for name in awkward_data.TEXTS if name]
    df = create_table_df(
        spark, "prescribers", [{"hcp_name": name, "trx_count": 1} for name in names]
    )
    write_prescribers(df, str(tmp_path / "csv"))
    pandas_df = pd.concat(
        pd.read_csv(part, keep_default_na=False)
        for part in (tmp_path / "csv").glob("part-*")
    )
    assert list(pandas_df.columns) == WORKING_COLUMNS and sorted(
        pandas_df.hcp_name
    ) == sorted(names)


@pytest.mark.parametrize("multiline", [True, False])
def test_resolves_columns_by_name_and_numbers_rows_in_file_order(
    spark, tmp_path, multiline
):
    lines = [
        "nrx_count,note,trx_count,specialty,region,hcp_name,hcp_id",
        '3,x,12.0,NA,East,"A, ""B""",H9',
        ",,7,,,,H1",
    ]
    (tmp_path / "table.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    loaded_df = read_prescribers_csv(
        spark, str(tmp_path / "table.csv"), multiline=multiline
    )
    assert_same_rows(
        loaded_df.select("row_no", *WORKING_COLUMNS, "note"),
        [
            (1, "H9", 'A, "B"', "East", None, 12, 3, "x"),
            (2, "H1", None, None, None, 7, None, None),
        ],
    )


def test_load_fails_on_missing_or_invalid_csv(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        load_prescribers(spark, str(tmp_path / "absent"))
    (tmp_path / "narrow.csv").write_text("hcp_id,hcp_name,specialty,trx_count\n")
    with pytest.raises(ValueError, match="region, nrx_count"):
        load_prescribers(spark, str(tmp_path / "narrow.csv"))
    (tmp_path / "junk.csv").write_text(f"{WORKING_HEADER}\nH1,A,East,Oncology,many,1\n")
    with pytest.raises(ValueError, match="trx_rank, nrx_rank"):
        load_targets(spark, str(tmp_path / "junk.csv"))
    with pytest.raises(Exception, match="trx_count is not a number: many"):
        load_prescribers(spark, str(tmp_path / "junk.csv"))


def test_reads_files_with_different_column_orders(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{WORKING_HEADER}\nH1,A,East,Oncology,9,1\n")
    (tmp_path / "b.csv").write_text(
        ",".join(reversed(WORKING_COLUMNS)) + ",note\n2,8,Neurology,West,B,H2,x\n"
    )
    (tmp_path / "c.csv").write_text(f"{WORKING_HEADER}\nH3,C,East,Oncology,7,3\n")
    assert_same_rows(
        read_prescribers_csv(spark, str(tmp_path)).select(
            "row_no", "hcp_id", "trx_count", "nrx_count", "note"
        ),
        [(1, "H1", 9, 1, None), (2, "H2", 8, 2, "x"), (3, "H3", 7, 3, None)],
    )


def test_files_with_different_headers_are_not_skipped(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{WORKING_HEADER}\nH1,A,East,Oncology,9,1\n")
    (tmp_path / "b.csv").write_text(
        ",".join(reversed(WORKING_COLUMNS)) + "\n2,8,Neurology,West,B,H2\n"
    )
    (tmp_path / "c.csv").write_text(
        f"{WORKING_HEADER.upper()}\nH3,C,East,Oncology,7,3\n"
    )
    assert_same_rows(
        load_prescribers(spark, str(tmp_path)).select("hcp_id"),
        [("H1",), ("H2",), ("H3",)],
    )
    (tmp_path / "d.csv").write_text(
        f"{WORKING_HEADER.replace('hcp_id', 'id')}\nH4,D,East,Oncology,6,4\n"
    )
    with pytest.raises(ValueError, match=r"d\.csv lacks the required columns: hcp_id"):
        load_prescribers(spark, str(tmp_path))


def test_load_fails_on_fractional_count(spark, tmp_path):
    def create_df(count):
        return spark.sql(f"SELECT 'H', 'A', 'East', 'Oncology', {count}D, 1").toDF(
            *WORKING_COLUMNS
        )

    assert load_prescribers(spark, create_df(12.0)).first().trx_count == 12
    (tmp_path / "table.csv").write_text(
        f"{WORKING_HEADER}\nH1,A,East,Oncology,12.7,1\n"
    )
    for source in (create_df(12.7), str(tmp_path / "table.csv")):
        with pytest.raises(
            Exception, match=r"trx_count is not a whole number in range: 12\.7"
        ):
            load_prescribers(spark, source)


def test_load_adds_missing_row_numbers_and_casts_to_schema(spark):
    df = (
        spark.range(9)
        .selectExpr("'H'", "'A'", "'East'", "'Oncology'", "int(id)", "1")
        .toDF(*WORKING_COLUMNS)
    )
    loaded_df = load_prescribers(spark, df)
    assert loaded_df.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in TABLE_SCHEMAS["prescribers"]
    ]
    assert [row.trx_count for row in loaded_df.orderBy("row_no").collect()] == list(
        range(9)
    )


def test_rejects_table_with_missing_columns(spark, tmp_path):
    write_rows(tmp_path / "prescribers.parquet", "field_reps", [])
    with pytest.raises(ValueError, match="hcp_id, hcp_name, specialty"):
        read_table(spark, str(tmp_path), "prescribers")


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(path))
    with pytest.raises(ValueError, match="wildcard"):
        write_table(spark.range(1), f"{tmp_path}/plan [v1]")
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_write_by_status_clears_stale_partitions(spark, setting, tmp_path):
    status = expr("if(id < 2, 'good', 'bad')")
    columns_by_status = {"good": ["id"], "bad": ["id"]}
    with setting("spark.sql.sources.partitionOverwriteMode", "dynamic"):
        for row_count, expected in [(5, [2, 3]), (1, [1, 0])]:
            outputs = write_by_status(
                spark.range(row_count), str(tmp_path), status, columns_by_status
            ).values()
            assert [output.rows for output in outputs] == expected
            assert [
                spark.read.parquet(output.path).count() for output in outputs
            ] == expected


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_table = stage(spark.range(3))
    with scratch_scope():
        folder = Path(create_scratch_folder(spark, "test").removeprefix("file:"))
        assert folder.is_dir()
    assert not folder.exists() and outer_table.rows == outer_table.frame.count() == 3


def test_change_store_is_consistent_after_compactions_and_failed_commits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_store, "BATCHES_PER_COMPACTION", 2)
    change_feed = awkward_data.changes(random.Random(2), 30, 12)
    store = ChangeStore(spark, str(tmp_path))

    def get_expected_df(count):
        return get_latest_corrections(
            normalize_corrections(
                create_table_df(spark, "prescriber_changes", change_feed[:count])
            )
        )

    for start in range(0, 50, 10):
        batch_df = create_table_df(
            spark, "prescriber_changes", change_feed[start : start + 10]
        )
        with monkeypatch.context() as commit_patch:
            commit_patch.setattr(change_store, "touch", lambda *_: None)
            store.add(batch_df)
        assert_same_rows(store.latest(), get_expected_df(start))
        store.add(batch_df)
    assert_same_rows(store.latest(), get_expected_df(50))
    assert {path.name for path in tmp_path.iterdir()} == {
        "commits",
        "batch-1",
        "compacted-0",
        "compacted-1",
    }
