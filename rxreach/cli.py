"""Command-line interface with one subcommand per job."""

import argparse
import logging
import sys
import tomllib
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, fields, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rxreach.config import (
    EXPORT_POLICY,
    SAMPLE_SEED,
    SAMPLE_SIZE,
    STANDARD_RULES,
    WAREHOUSE_POLICY,
    CleaningRules,
    TierPolicy,
)
from rxreach.filesystem import require_path
from rxreach.operators.bases import choose_bases
from rxreach.operators.cleaning import targeted_providers
from rxreach.operators.history import yearly_workload
from rxreach.operators.segmentation import with_tiers
from rxreach.plans import dashboards, field_force, group_plan, intake, targeting, upkeep
from rxreach.queries import all_queries
from rxreach.schemas import TABLE_SCHEMAS
from rxreach.session import build_session
from rxreach.sources.sinks import require_no_path_overlap, write_table
from rxreach.sources.tables import (
    load_prescribers,
    read_with_declared_schema,
    table_path,
)
from rxreach.streaming import corrections, extracts, snapshots
from rxreach.streaming.runtime import Pace

MAX_DISPLAY_ROWS = 50

# Arguments that hold input paths. No command may overwrite or write inside any of them.
_INPUT_ARGS = [
    "raw_files",
    "prescribers",
    "targets_csv",
    "snapshots",
    "changes",
    "reps",
    "visit_plans",
    "call_plan",
    "extract",
    "centroids",
    "source",
]


@dataclass(frozen=True)
class Settings:
    rules: CleaningRules = STANDARD_RULES
    warehouse: TierPolicy = WAREHOUSE_POLICY
    export: TierPolicy = EXPORT_POLICY

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Load settings from a TOML file whose ``[cleaning]`` and ``[tiers]`` tables override the defaults."""
        with open(path, "rb") as file:
            overrides = tomllib.load(file)
        section_types = {"cleaning": CleaningRules, "tiers": TierPolicy}
        for section, values in overrides.items():
            if section not in section_types:
                raise ValueError(f"{path} has the unknown section {section}")
            if unknown_keys := set(values) - {
                field.name for field in fields(section_types[section])
            }:
                raise ValueError(
                    f"{path} has unknown settings in {section}: {', '.join(sorted(unknown_keys))}"
                )
        tier_overrides = overrides.get("tiers", {})
        rules = replace(STANDARD_RULES, **overrides.get("cleaning", {}))
        return cls(
            rules,
            replace(WAREHOUSE_POLICY, **tier_overrides),
            replace(EXPORT_POLICY, **tier_overrides),
        )


def _show_table(title: str, df: DataFrame) -> None:
    print(title)
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        require_no_path_overlap(df.sparkSession, [df], output, [""])
        write_table(df, output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=60)


def _show_report(segmentation: targeting.SegmentationResult) -> None:
    for name, table in segmentation.sorted_report().items():
        _show_table(name, table)


def _require_no_path_overlap(
    spark: SparkSession, args: argparse.Namespace, outputs: Iterable[str]
) -> None:
    if args.output:
        require_no_path_overlap(
            spark, filter(None, map(vars(args).get, _INPUT_ARGS)), args.output, outputs
        )


def _read_prescribers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return load_prescribers(spark, args.prescribers, args.multiline)


def _cmd_load(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Load raw CSV files into a typed table, setting aside unreadable files and lines."""
    intake.load_extract(spark, args.raw_files, args.output, args.multiline)


def _cmd_clean(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Clean raw CSV files and write the working table, or a sample of it, as CSV."""
    sample_size = None if args.all_rows else args.sample_size
    intake.clean_files(
        spark,
        args.raw_files,
        args.output,
        sample_size,
        args.seed,
        settings.rules,
        args.multiline,
    )


def _cmd_validate(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Split the working table into validated and quarantined rows."""
    intake.validate_prescribers(
        _read_prescribers(spark, args), args.output, settings.rules
    )


def _cmd_segment(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Rank and tier the working table, print the executive report and export the target list."""
    options = settings.export, args.by, args.keep_extras, args.multiline
    _show_report(
        targeting.segment_and_export(spark, args.prescribers, args.output, *options)
    )


def _cmd_field_plan(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Run everything from raw CSV files to the target list and the executive report."""
    options = settings.rules, settings.export, args.by, args.multiline
    _show_report(
        targeting.plan_from_files(
            spark, args.raw_files, args.output, *options
        ).segmentation
    )


def _cmd_group_plan(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Export, report, publish and staff tiers that are cut inside each specialty, or other groups."""
    inputs = _read_prescribers(spark, args), read_with_declared_schema(
        spark, args.reps, "field_reps"
    )
    plan = group_plan.publish_group_plan(
        spark, *inputs, args.output, args.by or ["specialty"], settings.export
    )
    _show_report(plan.segmentation)


def _cmd_dashboard(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Publish the dashboard tables from an exported target list."""
    published_tables = dashboards.build_dashboard(
        spark, args.targets_csv, args.output, settings.export
    )
    _show_table("control totals", dashboards.compute_control_totals(published_tables))


def _cmd_refresh(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Publish the dashboard tables from the newest snapshot."""
    history = read_with_declared_schema(spark, args.snapshots, "prescriber_snapshots")
    published_tables = dashboards.refresh_dashboard(
        history, args.output, settings.export, args.by
    )
    _show_table("control totals", dashboards.compute_control_totals(published_tables))


def _cmd_backfill(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Store the targets of every year that is still missing."""
    history = read_with_declared_schema(spark, args.snapshots, "prescriber_snapshots")
    targets = upkeep.backfill_targets(
        history, args.output, args.redo, settings.warehouse
    )
    _show_table(
        "workload",
        yearly_workload(targets, settings.warehouse).orderBy("snapshot_year", "region"),
    )


def _cmd_merge(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Merge a batch of corrections into the working table."""
    changes = read_with_declared_schema(spark, args.changes, "prescriber_changes")
    upkeep.merge_changes(_read_prescribers(spark, args), changes, args.output)


def _cmd_call_plan(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Give providers to the reps of their region, highest priority first."""
    reps = read_with_declared_schema(spark, args.reps, "field_reps")
    field_force.write_call_plan(
        _read_prescribers(spark, args), reps, args.output, settings.warehouse, args.by
    )


def _cmd_repair_plan(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Bring a stored call plan up to date with a merged table, keeping providers with their reps where possible."""
    require_path(spark, args.call_plan)
    plan = spark.read.parquet(args.call_plan)
    reps = read_with_declared_schema(spark, args.reps, "field_reps")
    field_force.repair_call_plan(
        plan,
        _read_prescribers(spark, args),
        reps,
        args.output,
        settings.warehouse,
        args.by,
    )


def _cmd_bases(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Choose the sites in each region from which reps reach the most visits."""
    providers = targeted_providers(
        read_with_declared_schema(spark, args.extract, "provider_extract"),
        settings.rules,
    )
    tiered = with_tiers(providers, settings.warehouse)
    centroids = read_with_declared_schema(spark, args.centroids, "zip_centroids")
    bases = choose_bases(
        tiered, centroids, args.sites, args.reach_m, settings.warehouse
    )
    _show_table(
        "bases",
        write_table(bases, f"{args.output}/rep_bases").frame.orderBy(
            "region", "pick_no"
        ),
    )


def _cmd_scenarios(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Work out the rep need under other tier counts, visit quotas and capacities."""
    plans = read_with_declared_schema(spark, args.visit_plans, "visit_plans")
    field_force.write_scenarios(_read_prescribers(spark, args), plans, args.output)


def _cmd_sql(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Run SQL over the working table and the views tier_segmentation, regional_workload and specialty_summary."""
    targeting.register_views(
        spark, _read_prescribers(spark, args), settings.warehouse, args.input_view
    )
    _write_or_show(spark.sql(args.statement), args.output)


def _cmd_query(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Run a ready-made query, with the standard settings, over a folder of tables."""
    if args.output:
        require_no_path_overlap(
            spark,
            [table_path(args.data_dir, name) for name in TABLE_SCHEMAS],
            args.output,
            args.outputs,
        )
    _write_or_show(all_queries()[args.name](spark, args.data_dir), args.output)


# Subdirectories that each stream writes under its output directory, in addition to its checkpoint.
_STREAM_OUTPUTS = {
    "clean": ["prescribers"],
    "market-totals": ["market_totals"],
    "refresh": ["arrived", *dashboards.DASHBOARD_TABLES],
    "upsert": ["providers", "change_log"],
    "daily-changes": ["daily_changes", "running-0", "running-1"],
    "workload": ["regional_workload", "ledger"],
    "provisional-tiers": ["provisional_tiers", "cutoffs"],
}


def _cmd_stream(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Follow a folder of arriving Parquet files."""
    _require_no_path_overlap(spark, args, _STREAM_OUTPUTS[args.kind])
    paths = (args.source, args.output)
    trigger = Pace(args.interval, args.files_per_batch)

    def require_prescribers() -> DataFrame:
        if not args.prescribers:
            raise ValueError(f"the {args.kind} stream needs --prescribers")
        return _read_prescribers(spark, args)

    match args.kind:
        case "clean":
            stream = extracts.clean_arrivals(spark, *paths, settings.rules, trigger)
        case "market-totals":
            stream = extracts.track_market_totals(
                spark, *paths, settings.rules, trigger
            )
        case "refresh":
            stream = snapshots.refresh_on_arrival(
                spark, *paths, settings.export, trigger
            )
        case "upsert":
            stream = corrections.upsert_providers(spark, *paths, trigger, args.buckets)
        case "daily-changes":
            stream = corrections.monitor_daily_changes(spark, *paths, trigger)
        case "workload":
            stream = corrections.track_regional_workload(
                require_prescribers(), *paths, settings.warehouse, trigger
            )
        case _:
            stream = corrections.score_provisional_tiers(
                require_prescribers(), *paths, settings.warehouse, trigger
            )
    stream.query.awaitTermination()


def _normalize_path(text: str) -> str:
    if not text:
        raise argparse.ArgumentTypeError("a path cannot be empty")
    return text.rstrip("/") or "/"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rxreach", description="Prescriber segmentation and field-force planning."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--settings", metavar="TOML", help="file with [cleaning] and [tiers] settings"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, outputs: Iterable[str], *path_args: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler, outputs=outputs)
        for path_arg in path_args:
            sub.add_argument(path_arg, type=_normalize_path)
        if name == "stream" or {"raw_files", "prescribers"} & set(path_args):
            sub.add_argument(
                "--multiline",
                action=argparse.BooleanOptionalAction,
                default="raw_files" not in path_args,
                help="whether quoted CSV fields may hold line breaks; if so, a file is one task (default: %(default)s)",
            )
        return sub

    add_command("load", _cmd_load, intake.LOAD_OUTPUTS, "raw_files", "output")
    clean = add_command(
        "clean", _cmd_clean, intake.CLEAN_OUTPUTS, "raw_files", "output"
    )
    sampling_group = clean.add_mutually_exclusive_group()
    sampling_group.add_argument(
        "--sample-size", type=int, default=SAMPLE_SIZE, help="default: %(default)s"
    )
    sampling_group.add_argument(
        "--all-rows", action="store_true", help="keep every cleaned row"
    )
    clean.add_argument(
        "--seed", type=int, default=SAMPLE_SEED, help="default: %(default)s"
    )
    add_command(
        "validate", _cmd_validate, intake.VALIDATE_OUTPUTS, "prescribers", "output"
    )
    segment = add_command(
        "segment", _cmd_segment, targeting.SEGMENT_OUTPUTS, "prescribers", "output"
    )
    segment.add_argument(
        "--keep-extras",
        action="store_true",
        help="export every input column, not just twelve",
    )
    staffing_args = "prescribers", "reps", "output"
    tiering_parsers = [
        segment,
        add_command(
            "field-plan",
            _cmd_field_plan,
            targeting.FIELD_PLAN_OUTPUTS,
            "raw_files",
            "output",
        ),
        add_command(
            "group-plan", _cmd_group_plan, group_plan.GROUP_PLAN_OUTPUTS, *staffing_args
        ),
        add_command(
            "refresh", _cmd_refresh, dashboards.DASHBOARD_TABLES, "snapshots", "output"
        ),
        add_command(
            "call-plan", _cmd_call_plan, field_force.CALL_PLAN_OUTPUTS, *staffing_args
        ),
        add_command(
            "repair-plan",
            _cmd_repair_plan,
            field_force.CALL_PLAN_OUTPUTS,
            "call_plan",
            *staffing_args,
        ),
    ]
    for sub in tiering_parsers:
        sub.add_argument(
            "--by",
            action="append",
            default=[],
            metavar="COLUMN",
            help="rank and tier inside its groups",
        )
    add_command(
        "dashboard",
        _cmd_dashboard,
        dashboards.DASHBOARD_TABLES,
        "targets_csv",
        "output",
    )
    backfill = add_command(
        "backfill", _cmd_backfill, upkeep.BACKFILL_OUTPUTS, "snapshots", "output"
    )
    backfill.add_argument(
        "--redo",
        type=int,
        nargs="+",
        default=[],
        metavar="YEAR",
        help="years to replace",
    )
    add_command(
        "merge", _cmd_merge, upkeep.MERGE_OUTPUTS, "prescribers", "changes", "output"
    )
    add_command(
        "scenarios",
        _cmd_scenarios,
        field_force.SCENARIO_OUTPUTS,
        "prescribers",
        "visit_plans",
        "output",
    )
    bases = add_command(
        "bases", _cmd_bases, ["rep_bases"], "extract", "centroids", "output"
    )
    bases.add_argument(
        "--sites", type=int, default=20, help="per region (default: %(default)s)"
    )
    bases.add_argument(
        "--reach-m", type=int, default=50_000, help="in metres (default: %(default)s)"
    )

    stream = add_command("stream", _cmd_stream, ["checkpoint"])
    stream.add_argument("kind", choices=_STREAM_OUTPUTS)
    stream.add_argument("source", type=_normalize_path)
    stream.add_argument("output", type=_normalize_path)
    stream.add_argument(
        "--prescribers", help="the working table, for workload and provisional-tiers"
    )
    stream.add_argument(
        "--interval",
        help="such as '5 minutes'; without it, the stream stops once it has caught up",
    )
    stream.add_argument("--files-per-batch", type=int, default=Pace.files_per_batch)
    stream.add_argument(
        "--buckets", type=int, help="of the upsert table, at its first start"
    )

    sql = add_command("sql", _cmd_sql, [""], "prescribers")
    sql.add_argument("statement")
    sql.add_argument(
        "--input-view",
        default="prescribers",
        help="the working table's name (default: %(default)s)",
    )
    query = add_command("query", _cmd_query, [""])
    query.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("data_dir")
    for sub in (sql, query):
        sub.add_argument(
            "--output",
            help="write the result as Parquet instead of printing its first rows",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rxreach").setLevel(logging.INFO)
    try:
        settings = Settings.from_file(args.settings) if args.settings else Settings()
        spark = build_session(args.master)
        _require_no_path_overlap(spark, args, args.outputs)
        args.run(spark, args, settings)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as exc:
        # Print only the first line; the rest of a Spark error message is the full query plan.
        print("rxreach:", str(exc).strip().partition("\n")[0], file=sys.stderr)
        return 1
    return 0
