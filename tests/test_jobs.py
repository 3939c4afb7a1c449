"""Tests for batch job outputs, idempotent reruns and recovery after interruption."""

import csv
import random
from collections import Counter
from pathlib import Path

import pytest

from rxreach import EXPORT_POLICY, cli
from rxreach.operators.history import yearly_workload
from rxreach.operators.segmentation import project_targets, segment
from rxreach.plans import dashboards, field_force, intake, targeting, upkeep
from rxreach.queries import history, reports, sql_parts, targets
from rxreach.schemas import TARGETS_SCHEMA, WORKING_COLUMNS
from rxreach.sources.tables import read_cleaning_rules, read_table, table_path
from tests import awkward_data
from tests.support import (
    CLEANED_LINES_SQL,
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    run_sql,
    create_table_df,
    write_rows,
)


class SimulatedJobKill(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__):
    raise SimulatedJobKill


def read_csv_records(directory):
    records = []
    for part in sorted(Path(directory).glob("part-*")):
        with open(part, newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


@pytest.fixture(scope="module")
def data_dir(datasets):
    return datasets["awkward"]


@pytest.fixture(scope="module")
def prescribers(spark, data_dir):
    return read_table(spark, data_dir, "prescribers")


@pytest.fixture(scope="module")
def snapshots(spark, data_dir):
    return read_table(spark, data_dir, "prescriber_snapshots")


@pytest.fixture(scope="module")
def raw_folder(datasets, tmp_path_factory):
    """Write the ``delivered`` dataset's extract lines to raw files and return their directory."""
    raw_dir = tmp_path_factory.mktemp("raw")
    for line in sorted(
        read_rows(datasets["delivered"], "extract_lines"),
        key=lambda line: line["line_id"],
    ):
        with open(raw_dir / line["file_name"], "a", encoding="utf-8") as file:
            file.write(line["line_text"] + "\n")
    return str(raw_dir)


def test_end_to_end_pipeline_recovers_from_interruption(
    spark, datasets, raw_folder, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobKill):
        patch.setattr(targeting, "export_targets", stop)
        targeting.plan_from_files(spark, raw_folder, str(tmp_path))
    plan = targeting.plan_from_files(spark, raw_folder, str(tmp_path))

    regional_summary = plan.segmentation.report["regional_summary"].frame
    assert_matches_sql(
        regional_summary, targets.CSV_TO_FIELD_PLAN_SQL, datasets["delivered"]
    )
    assert (
        plan.prescribers.rows
        == plan.segmentation.exported_rows
        == len(read_csv_records(tmp_path / "targets_csv"))
    )
    _, [(refused_file_count, rejected_line_count)] = run_sql(
        f"""SELECT count(DISTINCT file_name) FILTER (missing_columns <> ''),
                   count(*) FILTER (missing_columns = '' AND is_data AND outcome <> 'good')
            FROM {sql_parts.CHECKED_LINES}""",
        datasets["delivered"],
    )
    assert (plan.loaded.refused_files.rows, plan.loaded.rejected_lines.rows) == (
        refused_file_count,
        rejected_line_count,
    )


def test_sample_is_subset_of_cleaned_rows(spark, datasets, tmp_path):
    data_dir = datasets["delivered"]
    lines = read_table(spark, data_dir, "extract_lines")
    rules = read_cleaning_rules(spark, data_dir)
    result = intake.clean_files(spark, lines, str(tmp_path), 100, rules=rules)
    _, cleaned = run_sql(CLEANED_LINES_SQL, data_dir)
    sample = set(map(tuple, result.prescribers.collect()))
    written = read_csv_records(result.path)
    assert len(sample) == result.rows == len(written) == 100 and sample < set(cleaned)
    assert list(written[0]) == WORKING_COLUMNS
    assert sorted(record["hcp_name"] for record in written) == sorted(
        row[2] for row in sample
    )


def test_segmentation_exports_in_rank_order_and_builds_reports(
    spark, prescribers, data_dir, setting, tmp_path
):
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        result = targeting.segment_and_export(spark, prescribers, str(tmp_path))
    exported = read_csv_records(result.export_path)
    assert (
        list(exported[0]) == TARGETS_SCHEMA.names
        and len(exported) == result.exported_rows == prescribers.count()
    )
    for column in ("trx_rank", "volume_tile"):
        values = [int(record[column]) for record in exported]
        assert values == sorted(values)
    report = result.sorted_report()
    assert_matches_sql(report["kpis"], reports.EXECUTIVE_KPIS_SQL, data_dir)
    assert_matches_sql(
        report["tier_distribution"],
        reports.TIER_DISTRIBUTION_SQL,
        data_dir,
        ordered=True,
    )
    assert_matches_sql(
        report["top_priority"], reports.TOP_PRIORITY_SQL, data_dir, ordered=True
    )
    assert_matches_sql(
        report["regional_summary"], reports.REGIONAL_SUMMARY_SQL, data_dir, ordered=True
    )
    assert_matches_sql(
        report["specialty_summary"],
        reports.SPECIALTY_REPORT_SQL,
        data_dir,
        ordered=True,
    )


def test_jobs_reject_overlapping_input_and_output_paths(spark, tmp_path):
    with pytest.raises(ValueError, match="lies inside"):
        targeting.segment_and_export(
            spark, f"{tmp_path}/targets_csv/../targets_csv/", str(tmp_path)
        )
    with pytest.raises(ValueError, match="lies inside"):
        targeting.plan_from_files(spark, str(tmp_path), f"{tmp_path}/out")


@pytest.mark.parametrize(
    ("command", "endangered"),
    [
        ("load {input} {out}", "extract"),
        ("clean {input} {out}", "refused_files"),
        ("validate {input} {out}", "checked/row_status=validated"),
        ("segment {input} {out}", "targets_csv"),
        ("field-plan {input} {out}", "prescribers"),
        ("group-plan {other} {input} {out}", "hcp_targets"),
        ("dashboard {input} {out}", "kpi_cards"),
        ("refresh {input} {out}", "hcp_targets"),
        ("backfill {input} {out}", "yearly_targets"),
        ("merge {input} {other} {out}", "merged"),
        ("merge {other} {input} {out}", "changes_without_id"),
        ("call-plan {input} {other} {out}", "call_plan/row_status=assigned"),
        ("repair-plan {input} {other} {other} {out}", "call_plan"),
        ("scenarios {other} {input} {out}", "invalid_plans"),
        ("bases {input} {other} {out}", "rep_bases"),
        ("stream upsert {input} {out}", "providers"),
        ("stream workload {other} {out} --prescribers {input}", "regional_workload"),
        ("sql {input} TABLE(prescribers) --output {input}", "table"),
        ("query top_priority {out} --output {input}", "field_reps.parquet"),
    ],
)
def test_cli_commands_refuse_to_overwrite_input(
    spark, tmp_path, capsys, command, endangered
):
    file = tmp_path / "out" / endangered / "part-0.parquet"
    write_rows(file, "prescribers", [{"row_no": 1}])
    assert (
        cli.main(
            command.format(
                input=file.parent, other=tmp_path / "other", out=tmp_path / "out"
            ).split()
        )
        == 1
    )
    assert "lies inside the output" in capsys.readouterr().err
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == [file]


def test_jobs_refuse_to_overwrite_dataframe_input_files(spark, tmp_path):
    jobs = {
        "merged": lambda df: upkeep.merge_changes(
            df, create_table_df(spark, "prescriber_changes", []), str(tmp_path)
        ),
        "checked": lambda df: intake.validate_prescribers(df, str(tmp_path)),
    }
    for name, job in jobs.items():
        write_rows(tmp_path / name / "part-0.parquet", "prescribers", [{"row_no": 1}])
        df = spark.read.parquet(str(tmp_path / name))
        with pytest.raises(ValueError, match="lies inside"):
            job(df.where("row_no > 0"))
        assert df.count() == 1


def test_providers_inserted_by_merge_are_tiered_evenly(spark, tmp_path):
    tied_values = {"region": "East", "trx_count": 11}
    inserts = [
        {"change_id": n, "change_kind": "upsert", "hcp_id": f"new {n}"} | tied_values
        for n in range(27)
    ]
    base_df = create_table_df(
        spark, "prescribers", [{"row_no": row_no} | tied_values for row_no in range(3)]
    )
    merged_path = upkeep.merge_changes(
        base_df, create_table_df(spark, "prescriber_changes", inserts), str(tmp_path)
    ).merged.path
    write_rows(
        tmp_path / "reps.parquet", "field_reps", [{"rep_id": 1, "region": "East"}]
    )

    assert cli.main(["segment", merged_path, str(tmp_path)]) == 0
    assert (
        cli.main(["call-plan", merged_path, f"{tmp_path}/reps.parquet", str(tmp_path)])
        == 0
    )
    assert (
        cli.main(
            [
                "sql",
                merged_path,
                "SELECT * FROM tier_segmentation",
                "--output",
                f"{tmp_path}/listed",
            ]
        )
        == 0
    )
    expected = {1: 10, 2: 10, 3: 10}
    assert (
        Counter(
            int(record["volume_tile"])
            for record in read_csv_records(tmp_path / "targets_csv")
        )
        == expected
    )
    for table in ("call_plan", "listed"):
        assert (
            dict(
                spark.read.parquet(f"{tmp_path}/{table}")
                .groupBy("volume_tile")
                .count()
                .collect()
            )
            == expected
        )


@pytest.mark.parametrize(
    "row_numbers", [[7] * 6, [1, 2, 2, 3, 4, 5], [1, 2, 3, None, None, None]]
)
@pytest.mark.parametrize("by", [[], ["specialty"]])
def test_duplicate_sort_keys_at_tier_boundary_raise(spark, row_numbers, by):
    df = create_table_df(
        spark,
        "prescribers",
        [{"row_no": row_no, "trx_count": 11} for row_no in row_numbers],
    )
    with pytest.raises(ValueError, match="does not tell apart"):
        segment(df, by=by)


def test_multi_partition_csv_is_tiered_by_specialty_and_keeps_extra_columns(
    spark, setting, tmp_path
):
    rows = [
        f"H{n},Dr. {n},East,{'Cardiology' if n >= 30 else 'Oncology'},{n},1,0{n}"
        for n in range(60)
    ]
    (tmp_path / "table.csv").write_text(
        "\n".join([",".join([*WORKING_COLUMNS, "zip.code"]), *rows])
    )
    options = ["--by", "specialty", "--keep-extras", "--no-multiline"]
    with setting("spark.sql.files.maxPartitionBytes", "500"):
        assert (
            cli.main(["segment", f"{tmp_path}/table.csv", f"{tmp_path}/out", *options])
            == 0
        )

    exported = read_csv_records(tmp_path / "out" / "targets_csv")
    assert list(exported[0]) == [
        "row_no",
        *WORKING_COLUMNS,
        "zip.code",
        *TARGETS_SCHEMA.names[6:],
    ]
    expected = [
        (f"0{end - rank}", str(rank), str((rank + 9) // 10))
        for rank in range(1, 31)
        for end in (60, 30)
    ]
    assert [
        (record["zip.code"], record["trx_rank"], record["volume_tile"])
        for record in exported
    ] == expected
    report = spark.read.parquet(f"{tmp_path}/out/report/specialty_summary")
    assert_same_rows(
        report.select("specialty", "tier1_count"),
        [("Cardiology", 10), ("Oncology", 10)],
    )


def test_empty_input_directory_raises_without_writing_output(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for job in (
        targeting.plan_from_files,
        targeting.segment_and_export,
        dashboards.build_dashboard,
    ):
        with pytest.raises(FileNotFoundError, match="no files"):
            job(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_registered_views_match_reference_sql(spark, data_dir):
    targeting.register_views(spark, table_path(data_dir, "prescribers"))
    assert_matches_sql(
        spark.sql("SELECT * FROM prescribers"), "FROM prescribers", data_dir
    )
    assert_matches_sql(
        spark.table("tier_segmentation"), targets.TIER_SEGMENTATION_SQL, data_dir
    )
    assert_matches_sql(
        spark.table("regional_workload"), reports.REGIONAL_WORKLOAD_SQL, data_dir
    )
    assert_matches_sql(
        spark.table("specialty_summary"), reports.SPECIALTY_SUMMARY_SQL, data_dir
    )


def test_dashboard_import_is_lossless_and_idempotent(
    spark, prescribers, data_dir, tmp_path
):
    exported = project_targets(segment(prescribers, EXPORT_POLICY))
    targeting.export_targets(exported, f"{tmp_path}/csv")
    for _ in range(2):
        published = dashboards.build_dashboard(spark, f"{tmp_path}/csv", str(tmp_path))
        assert_same_rows(spark.table("HCP_Targets"), exported.drop("row_no"))
    assert_matches_sql(
        published["specialty_tier_pivot"].frame,
        reports.SPECIALTY_TIER_PIVOT_SQL,
        data_dir,
    )
    assert_matches_sql(
        published["region_workload_pivot"].frame,
        reports.REGION_WORKLOAD_PIVOT_SQL,
        data_dir,
    )


def test_refresh_overwrites_stale_and_partial_output(
    snapshots, data_dir, tmp_path, monkeypatch
):
    dashboards.refresh_dashboard(snapshots.where("snapshot_year < 2020"), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobKill):
        patch.setattr(dashboards, "publish", stop)
        dashboards.refresh_dashboard(snapshots, str(tmp_path))
    published = dashboards.refresh_dashboard(snapshots, str(tmp_path))
    assert_matches_sql(
        dashboards.compute_control_totals(published),
        reports.REFRESH_OUTPUTS_SQL,
        data_dir,
    )


def test_validation_routes_each_row_to_exactly_one_table(spark, datasets, tmp_path):
    prescribers = read_table(spark, datasets["delivered"], "prescribers")
    result = intake.validate_prescribers(prescribers, str(tmp_path))
    assert result.validated.rows + result.quarantine.rows == prescribers.count()
    assert_same_rows(
        result.validated.frame.union(result.quarantine.frame.drop("broken_rules")),
        prescribers,
    )


def test_merge_handles_out_of_order_and_replayed_batches(
    spark, prescribers, data_dir, tmp_path, lookup_size
):
    changes = read_rows(data_dir, "prescriber_changes")
    for batch in (changes[2::3], changes[0::3], changes[1::3], changes[2::3]):
        result = upkeep.merge_changes(
            prescribers,
            create_table_df(spark, "prescriber_changes", batch),
            str(tmp_path),
        )
    assert_matches_sql(
        result.merged.frame, history.MERGE_PRESCRIBER_CHANGES_SQL, data_dir
    )
    null_key_change_ids = {
        change["change_id"] for change in changes if change["hcp_id"] is None
    }
    assert sorted(
        row.change_id for row in result.changes_without_id.frame.collect()
    ) == sorted(null_key_change_ids)


def test_backfill_writes_only_pending_or_requested_partitions(
    snapshots, data_dir, tmp_path, monkeypatch
):
    def list_files_by_year():
        partitions = (tmp_path / "yearly_targets").glob("snapshot_year=*")
        return {
            int(partition.name[-4:]): {part.name for part in partition.glob("part-*")}
            for partition in partitions
        }

    upkeep.backfill_targets(snapshots.where("snapshot_year < 2020"), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobKill):
        patch.setattr(upkeep, "touch", stop)
        upkeep.backfill_targets(
            snapshots.where("snapshot_year = 2020 AND row_no > 50"), str(tmp_path)
        )
    files_before = list_files_by_year()
    backfilled = upkeep.backfill_targets(snapshots, str(tmp_path), redo=[2018])
    assert {
        year
        for year, parts in list_files_by_year().items()
        if parts == files_before.get(year)
    } == {2017}
    assert_matches_sql(
        yearly_workload(backfilled), history.BACKFILL_YEARLY_WORKLOAD_SQL, data_dir
    )
    with pytest.raises(ValueError, match="1999"):
        upkeep.backfill_targets(snapshots, str(tmp_path), redo=[1999])


def test_invalid_plans_are_reported_with_reasons(spark, prescribers, tmp_path):
    plans = [([4], 40), ([4], 0), (None, 40), ([4, None], 40), ([-1], 40)]
    rows = [
        {"plan_id": i, "visit_quotas": plan[0], "rep_capacity": plan[1]}
        for i, plan in enumerate(plans)
    ]
    result = field_force.write_scenarios(
        prescribers, create_table_df(spark, "visit_plans", rows), str(tmp_path)
    )
    assert dict(result.invalid_plans.frame.select("plan_id", "reason").collect()) == {
        1: "rep capacity is missing or not positive",
        2: "there are no visit quotas",
        3: "a visit quota is missing",
        4: "a visit quota is negative",
    }


def test_cli_end_to_end_from_raw_files_to_dashboard(spark, tmp_path, capsys):
    (tmp_path / "raw").mkdir()
    for name, lines in awkward_data.generate_raw_lines(random.Random(4), 200).items():
        (tmp_path / "raw" / name).write_text("\n".join(lines), encoding="utf-8")
    settings = tmp_path / "settings.toml"
    settings.write_text(
        'cleaning.default_region = "Other"\n[tiers]\nlabels = ["Gold", "Rest"]\nvisit_quotas = [5, 1]'
    )

    def run_cli(*args):
        return cli.main(["--settings", str(settings), *args])

    assert (
        run_cli("clean", f"{tmp_path}/raw", f"{tmp_path}/out", "--sample-size", "20")
        == 0
    )
    assert run_cli("segment", f"{tmp_path}/out/prescribers_csv", f"{tmp_path}/out") == 0
    assert "Gold" in capsys.readouterr().out
    assert "Other" in {
        record["region"]
        for record in read_csv_records(tmp_path / "out" / "targets_csv")
    }
    assert run_cli("dashboard", f"{tmp_path}/out/targets_csv", f"{tmp_path}/out") == 0
    assert (
        spark.read.parquet(f"{tmp_path}/out/kpi_cards").first().total_monthly_visits
        == 10 * 5 + 10 * 1
    )

    assert run_cli("segment", f"{tmp_path}/absent", f"{tmp_path}/out") == 1
    settings.write_text("[tiers]\ncapacity = 1\n")
    assert run_cli("segment", f"{tmp_path}/out/prescribers_csv", f"{tmp_path}/out") == 1
    stderr = capsys.readouterr().err
    assert (
        "input not found" in stderr and "unknown settings in tiers: capacity" in stderr
    )
