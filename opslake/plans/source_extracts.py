"""Write canonical tables to the landing zone as daily extracts of five source systems, with manifests and CDC state."""

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from opslake.entities import CHANGE_FEED_ENTITIES, ENTITIES, PAYMENTS, Entity
from opslake.functions.dates import utc_date
from opslake.functions.sql import literal
from opslake.operators.canonical import (
    from_source_format,
    require_columns,
    to_source_format,
)
from opslake.operators.frames import with_sql_columns, summarize, union_all
from opslake.operators.ordering import with_position
from opslake.runtime import map_concurrently
from opslake.sinks.extracts import (
    RECORDS_PER_DOCUMENT,
    Batch,
    pack_envelopes,
    write_documents,
    write_extract,
)
from opslake.sinks.lake import Lake
from opslake.sources.extracts import envelope_schema, read_declared_fields
from opslake.sources.landing import SYSTEM_MANIFEST, due_at
from opslake.sources.raw import RawZone

MODES = ("full", "incremental", "window")
DEFAULT_SITE = "PROD"
GO_LIVE = date(2026, 8, 23)

RUN_MANIFEST = "_run_manifest.json"
CDC_STATE_FILE = "_cdc_state.json"

_INSERT_DATE = utc_date("created_at")
_CHANGE_DATE = f"if(updated_at > created_at, {utc_date('updated_at')}, NULL)"


def run_extracts(
    landing: Lake,
    tables: Mapping[Entity, DataFrame],
    mode: str,
    dates: Iterable[date | str],
    site: str = DEFAULT_SITE,
) -> dict[str, Any]:
    """Write an extract of every table for every date, and return the run manifest.

    ``full`` extracts every row. ``incremental`` extracts the rows inserted or updated on the date. ``window``
    extracts all rows inserted by the first date, then continues incrementally. Except in ``full`` mode, master data
    is always a snapshot of the rows inserted by the date. The CDC state advances only after a date completes.
    """
    days = sorted({date.fromisoformat(str(day)) for day in dates})
    if not days:
        raise ValueError("give at least one extract date")
    if mode not in MODES:
        raise ValueError(
            f"unknown extract mode {mode!r}; choose from {', '.join(MODES)}"
        )
    if not re.fullmatch("[A-Z0-9]+", site):
        raise ValueError(f"site {site!r} must consist of capital letters and digits")
    for entity, rows in tables.items():
        require_columns(rows, entity)

    batches, files = [], []
    for day_number, day in enumerate(days, start=1):
        batch = Batch(site, day)
        extract_mode = (
            "full"
            if mode == "full" or (mode == "window" and day_number == 1)
            else "incremental"
        )
        extract_tables = (
            tables
            if mode == "full"
            else _select_extract_rows(tables, extract_mode, day)
        )
        batch_files = _write_extract_batch(landing, extract_tables, batch, extract_mode)
        row_counts = {file["entity"]: file["row_count"] for file in batch_files}
        files += batch_files
        batches.append(
            {
                "extract_date": day,
                "extract_mode": extract_mode,
                "batch_id": batch.batch_id,
                "row_counts": row_counts,
            }
        )
        landing.storage.write_json(
            landing.path(CDC_STATE_FILE),
            {
                "last_extract_date": day,
                "mode": mode,
                "extract_dates": days[:day_number],
                "updated_at_utc": datetime.now(UTC),
            },
        )

    manifest = {
        "generated_at_utc": datetime.now(UTC),
        "mode": mode,
        "env": site,
        "extract_dates": days,
        "batches": batches,
        "files": files,
    }
    landing.storage.write_json(landing.path(RUN_MANIFEST), manifest)
    return manifest


def last_extract_date(landing: Lake) -> date | None:
    state = landing.storage.read_json(landing.path(CDC_STATE_FILE))
    return date.fromisoformat(state["last_extract_date"]) if state else None


def resume_extracts(
    landing: Lake,
    tables: Mapping[Entity, DataFrame],
    until: date,
    site: str = DEFAULT_SITE,
) -> list[date]:
    """Extract incrementally from the day after the saved CDC state through ``until``; return the processed dates."""
    last_date = last_extract_date(landing)
    if last_date is None:
        raise FileNotFoundError(
            f"nothing to resume: {landing.path(CDC_STATE_FILE)} does not exist"
        )
    days = _date_range(last_date + timedelta(1), until)
    if days:
        run_extracts(landing, tables, "incremental", days, site)
    return days


def source_extract_full(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    extract_date: date = GO_LIVE,
) -> DataFrame:
    """Write the initial full extract of every system's clean rows, then read it back and list the records."""
    raw = RawZone(spark, data_dir)
    landing = Lake.open(spark, output_root)
    tables = dict(zip(ENTITIES, map_concurrently(spark, ENTITIES, raw.clean_table)))
    run_extracts(landing, tables, "full", [extract_date])
    return union_all(
        _read_landed_extracts(landing, entity, [extract_date]).selectExpr(
            f"'{entity.name}' AS entity",
            f"{entity.key} AS record_id",
            "updated_at",
            "source_system",
            "ingestion_timestamp",
            f"{' + '.join(f'int({column} IS NULL)' for column in entity.columns)} AS null_fields",
        )
        for entity in ENTITIES
    )


def source_extract_window(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    first_date: date = GO_LIVE,
    last_date: date = date(2026, 8, 25),
) -> DataFrame:
    """Write a full extract followed by daily incremental extracts, then read back and summarize each one."""
    landing = Lake.open(spark, output_root)
    days = _date_range(first_date, last_date)
    manifest = run_extracts(
        landing, RawZone(spark, data_dir).clean_tables(ENTITIES), "window", days
    )

    records = union_all(
        _read_landed_extracts(landing, entity, days).select("file_name", "updated_at")
        for entity in ENTITIES
    )
    file_stats = summarize(
        records, ["file_name"], row_count="count(*)", max_updated_at="max(updated_at)"
    )
    files = spark.createDataFrame(
        manifest["files"],
        """extract_date date, entity string, extract_mode string, source_system_code string, format string,
        ingestion_timestamp string, file_name string""",
    )
    return files.join(file_stats, "file_name", "left").selectExpr(
        "extract_date",
        "entity",
        "extract_mode",
        "source_system_code AS system_code",
        "format AS file_format",
        "timestamp(ingestion_timestamp) AS ingestion_timestamp",
        "coalesce(row_count, 0) AS row_count",
        "max_updated_at",
        "file_name",
    )


def source_extract_resume(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    first_date: date = date(2026, 8, 24),
    pause_date: date = date(2026, 8, 25),
    last_date: date = date(2026, 8, 29),
) -> DataFrame:
    """Start daily incremental extracts of the change feeds, resume from the CDC state, and list the records written."""
    landing = Lake.open(spark, output_root)
    tables = RawZone(spark, data_dir).clean_tables(CHANGE_FEED_ENTITIES)
    if last_extract_date(landing) is None:
        run_extracts(
            landing, tables, "incremental", _date_range(first_date, pause_date)
        )
    resume_extracts(landing, tables, last_date)

    extract_date = utc_date("ingestion_timestamp")
    return union_all(
        _read_landed_extracts(
            landing, entity, _date_range(first_date, last_date)
        ).selectExpr(
            f"{extract_date} AS extract_date",
            f"'{entity.name}' AS entity",
            f"{entity.key} AS record_id",
            f"if({_INSERT_DATE} = {extract_date}, 'insert', 'update') AS change_type",
            "updated_at",
        )
        for entity in CHANGE_FEED_ENTITIES
    )


def export_payment_envelopes(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    envelope_size: int = RECORDS_PER_DOCUMENT,
) -> DataFrame:
    """Write each day's clean payments, in id order, as size-limited settlement envelopes; return their totals."""
    output_dir = Lake.open(spark, output_root).path(PAYMENTS.system.code)
    payments = (
        RawZone(spark, data_dir)
        .clean(PAYMENTS)
        .selectExpr(*PAYMENTS.columns, "extract_date")
    )
    ordered = with_position(payments, "position", ["extract_date"], ["payment_id"])
    numbered = with_sql_columns(
        ordered, envelope_no=f"(position - 1) DIV {envelope_size} + 1"
    ).drop("position")

    # The envelope number is also used as the batch token.
    day = "replace(string(extract_date), '-', '')"
    token = "format_string('%08d', envelope_no)"
    prefix = f"{DEFAULT_SITE}_{PAYMENTS.system.code.upper()}_{PAYMENTS.token}"
    lineage = {
        "source_system": literal(PAYMENTS.system.name),
        "ingestion_timestamp": due_at("extract_date", literal(PAYMENTS.system.code)),
        "batch_id": f"concat('RUN', {day}, '-', {token})",
        "file_name": f"concat('{prefix}_', {day}, '_', {token}, '.{PAYMENTS.extension}')",
    }
    envelopes = pack_envelopes(
        to_source_format(numbered, PAYMENTS),
        PAYMENTS,
        ["extract_date", "envelope_no"],
        lineage,
    )
    write_documents(
        envelopes.drop("envelope_no"), PAYMENTS, output_dir, by=["extract_date"]
    )

    reader = spark.read.schema(f"{envelope_schema(PAYMENTS)}, extract_date date")
    return reader.json(output_dir, multiLine=True, mode="FAILFAST").selectExpr(
        "extract_date",
        "bigint(substring_index(batch_id, '-', -1)) AS envelope_no",
        "record_count",
        "bigint(element_at(transactions.paymentId, 1)) AS first_payment_id",
        "bigint(element_at(transactions.paymentId, -1)) AS last_payment_id",
        "aggregate(transactions.amount, 0D, (total, amount) -> total + double(amount)) AS amount_total",
    )


def _date_range(first: date, last: date) -> list[date]:
    return [first + timedelta(offset) for offset in range((last - first).days + 1)]


def _select_extract_rows(
    tables: Mapping[Entity, DataFrame], extract_mode: str, day: date
) -> dict[Entity, DataFrame]:
    snapshot_filter = f"{_INSERT_DATE} <= {literal(day)}"
    incremental_filter = f"{literal(day)} IN ({_INSERT_DATE}, {_CHANGE_DATE})"
    return {
        entity: rows.where(
            snapshot_filter
            if extract_mode == "full" or entity.system.sends_snapshots
            else incremental_filter
        )
        for entity, rows in tables.items()
    }


def _write_extract_batch(
    landing: Lake, tables: Mapping[Entity, DataFrame], batch: Batch, extract_mode: str
) -> list[dict[str, Any]]:
    """Write one date's extracts, then each system's manifest, and return the manifest entries."""

    def write_entity(entity: Entity) -> dict[str, Any]:
        return {
            **batch.lineage(entity),
            "source_system_code": entity.system.code,
            "extract_date": batch.day,
            "extract_mode": extract_mode,
            "entity": entity.name,
            "format": entity.extension,
            "path": landing.path(batch.file_path(entity)),
            "row_count": write_extract(tables[entity], entity, batch, landing.root),
        }

    files = map_concurrently(landing.spark, tables, write_entity)
    header_fields = (
        "source_system",
        "source_system_code",
        "extract_date",
        "extract_mode",
        "batch_id",
        "ingestion_timestamp",
    )
    for system in {entity.system for entity in tables}:
        system_files = [
            file for file in files if file["source_system_code"] == system.code
        ]
        header = {name: system_files[0][name] for name in header_fields}
        landing.storage.write_json(
            landing.path(batch.folder(system), SYSTEM_MANIFEST),
            {**header, "files": system_files},
        )
    return files


def _read_landed_extracts(
    landing: Lake, entity: Entity, days: Sequence[date]
) -> DataFrame:
    paths = [landing.path(Batch(DEFAULT_SITE, day).file_path(entity)) for day in days]
    return from_source_format(read_declared_fields(landing.spark, *paths), entity)
