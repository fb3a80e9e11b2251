"""Command-line interface: ``python -m opslake <command>``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from opslake.entities import ENTITIES
from opslake.plans.ingest import ingest_date
from opslake.plans.integrity import integrity_validation
from opslake.plans.lake_upkeep import LAKE_FORMATS, write_lake
from opslake.plans.lake_validation import validate_lake
from opslake.plans.landing import ingest_landing_folder
from opslake.plans.raw_intake import build_raw_zone
from opslake.plans.source_extracts import (
    DEFAULT_SITE,
    MODES,
    resume_extracts,
    run_extracts,
)
from opslake.registry import all_jobs, writes_output
from opslake.session import build_session
from opslake.sinks.lake import Lake
from opslake.sources.raw import RawZone


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 on invalid input or data."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in sorted(all_jobs().items()):
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        options.action(spark or build_session(options.master), options)
    except (ValueError, FileNotFoundError) as error:
        print(f"opslake: {error}", file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job and show the first rows of its result."""
    job = all_jobs().get(options.job)
    if job is None:
        raise ValueError(f"unknown job {options.job!r}; the list command shows all")
    result_df = (
        job(spark, options.data, options.output)
        if writes_output(job)
        else job(spark, options.data)
    )
    if options.output:
        result_df = Lake.open(spark, options.output).replace_table(
            f"results/{options.job}", result_df
        )
    result_df.show(options.show, truncate=60)


def _build_raw_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the raw tables from a folder of landed extracts."""
    counts_df = build_raw_zone(spark, options.landing, options.data, options.dates)
    counts_df.groupBy("entity").sum("row_count").show(len(ENTITIES))


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest one extract date of the raw tables into a lake."""
    ingest_date(
        RawZone(spark, options.data), Lake.open(spark, options.output), options.date
    ).show(len(ENTITIES))


def _ingest_folder(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest a folder of landed extracts straight into a lake."""
    counts_df = ingest_landing_folder(
        options.landing, Lake.open(spark, options.output), options.dates
    )
    counts_df.groupBy("entity").sum().show(len(ENTITIES))


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check keys and invariants, and fail if any rule does."""
    _report_rule_results(integrity_validation(spark, options.data))


def _validate_lake(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check one date of a written lake, and fail if any rule does."""
    _report_rule_results(
        validate_lake(Lake.open(spark, options.lake), options.date, options.format)
    )


def _report_rule_results(results_df: DataFrame) -> None:
    results = sorted(results_df.collect())
    for rule in results:
        print(
            f"{'ok' if rule.passed else 'FAILED':7}{rule.rule_name:36}{rule.violations} of {rule.checked} rows"
        )
    if failed_count := sum(not rule.passed for rule in results):
        raise ValueError(f"{failed_count} of {len(results)} integrity rules failed")


def _lake(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the clean rows of all entities to one date's lake partitions."""
    raw_zone = RawZone(spark, options.data)
    tables = {
        entity: raw_zone.clean(entity).select(*entity.columns) for entity in ENTITIES
    }
    print(
        write_lake(
            Lake.open(spark, options.output), tables, options.date, options.format
        )["row_counts"]
    )


def _write_extracts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land the clean rows as extracts of the source systems."""
    tables = RawZone(spark, options.data).clean_tables(ENTITIES)
    manifest = run_extracts(
        Lake.open(spark, options.output),
        tables,
        options.mode,
        options.dates,
        options.site,
    )
    for batch in manifest["batches"]:
        print(batch["batch_id"], batch["extract_mode"], batch["row_counts"])


def _resume_extracts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Continue incremental extracts from the saved state."""
    tables = RawZone(spark, options.data).clean_tables(ENTITIES)
    extract_dates = resume_extracts(
        Lake.open(spark, options.output), tables, options.until, options.site
    )
    print("extracted:", ", ".join(map(str, extract_dates)) or "nothing")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="opslake", description="Spark jobs for airline operations data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs.")

    def add_command(
        name: str, action: Callable, uses_raw_tables: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if uses_raw_tables:
            subparser.add_argument(
                "--data", required=True, help="folder of the raw tables"
            )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets one"
        )
        return subparser

    run = add_command("run", _run)
    run.add_argument("job")
    run.add_argument(
        "--output", help="folder for the job's tables and its whole result"
    )
    run.add_argument("--show", type=int, default=20, help="rows to print")
    add_command("validate", _validate)

    intake = add_command("intake", _build_raw_tables)
    ingest_folder = add_command("ingest-folder", _ingest_folder, uses_raw_tables=False)
    for subparser in (intake, ingest_folder):
        subparser.add_argument(
            "--landing", required=True, help="root of the landing zone"
        )
        subparser.add_argument(
            "--dates",
            nargs="+",
            type=date.fromisoformat,
            help="extract dates; by default all",
        )

    ingest = add_command("ingest", _ingest)
    lake = add_command("lake", _lake)
    lake_validation = add_command(
        "validate-lake", _validate_lake, uses_raw_tables=False
    )
    lake_validation.add_argument("--lake", required=True, help="root of the lake")
    for subparser in (ingest_folder, ingest, lake):
        subparser.add_argument("--output", required=True, help="root of the lake")
    for subparser in (ingest, lake, lake_validation):
        subparser.add_argument(
            "--date", required=True, type=date.fromisoformat, help="ingestion date"
        )
    for subparser in (lake, lake_validation):
        subparser.add_argument("--format", choices=LAKE_FORMATS, default="parquet")

    extract = add_command("extract", _write_extracts)
    resume = add_command("resume", _resume_extracts)
    extract.add_argument("--mode", choices=MODES, default="window")
    extract.add_argument("--dates", required=True, nargs="+", type=date.fromisoformat)
    resume.add_argument(
        "--until", required=True, type=date.fromisoformat, help="last date to extract"
    )
    for subparser in (extract, resume):
        subparser.add_argument(
            "--output", required=True, help="root of the landing zone"
        )
        subparser.add_argument("--site", default=DEFAULT_SITE)
    return parser
