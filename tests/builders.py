"""Builders for raw test tables. All people, companies and contact details are fictional."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from opslake.entities import ENTITIES, FLIGHTS, LINEAGE_COLUMNS, Entity, Field
from opslake.sources.raw import RESCHEDULES_TABLE, undeclared_fields

Row = dict[str, Any]

FIRST_DAY = date(2026, 8, 23)

_TIMESTAMP = pa.timestamp("us", "UTC")
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": _TIMESTAMP,
}
_LISTING = pa.schema(
    {
        "file_path": pa.string(),
        "landed_at": _TIMESTAMP,
        "size_bytes": pa.int64(),
        "file_text": pa.string(),
    }
)
_DECLARED_FILE = pa.struct(
    {
        "entity": pa.string(),
        "file_format": pa.string(),
        "file_name": pa.string(),
        "row_count": pa.int64(),
    }
)
_MANIFESTS = pa.schema(
    {
        **dict.fromkeys(
            ["manifest_path", "source_system", "source_system_code"], pa.string()
        ),
        "extract_date": pa.date32(),
        **dict.fromkeys(["extract_mode", "batch_id"], pa.string()),
        "ingestion_timestamp": _TIMESTAMP,
        "declared_files": pa.list_(_DECLARED_FILE),
    }
)
_DEFAULT_TEXTS = {
    "whole": "1",
    "number": "100.5",
    "fare": "100.5",
    "flag": "N",
    "day": "1990-01-01",
    "phone": "0100",
}


def day(day_number: int) -> date:
    """Return the extract date for a 1-based day number."""
    return FIRST_DAY + timedelta(day_number - 1)


def moment(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def file_name(entity: Entity, on: date, site: str = "S1", batch: str = "A") -> str:
    return f"{site}_{entity.system.code.upper()}_{entity.token}_{on:%Y%m%d}_{site}{batch}.{entity.extension}"


def lineage(entity: Entity, on: date, site: str = "S1", batch: str = "A") -> Row:
    return {
        "source_system": entity.system.name,
        "ingestion_timestamp": entity.system.due_on(on),
        "batch_id": f"RUN{on:%Y%m%d}-{site}{batch}",
        "file_name": file_name(entity, on, site, batch),
        "extract_date": on,
    }


def make_raw_row(
    entity: Entity,
    record_id: int,
    on: int = 1,
    site: str = "S1",
    batch: str = "A",
    **values: Any,
) -> Row:
    """Build a row for day number ``on`` with valid defaults. ``values`` overrides them by canonical column name."""
    unknown_columns = set(values) - set(entity.columns)
    assert not unknown_columns, unknown_columns
    values = {entity.key: record_id, **values}
    stored_values = {
        field.stored: to_stored_value(
            field, values.get(field.name, _default_value(field))
        )
        for field in entity.fields
    }
    return stored_values | lineage(entity, day(on), site, batch)


def to_stored_value(field: Field, value: Any) -> Any:
    return (
        str(value)
        if value is not None and field.reading.stored_type == "string"
        else value
    )


def make_listing_row(
    entity: Entity,
    text: str | None,
    on: int = 8,
    site: str = "S1",
    batch: str = "A",
    late: int = 0,
) -> Row:
    """Build a landing zone listing row for an extract with a valid path that landed ``late`` seconds after it was due."""
    partition_dir = f"{site.lower()}/{entity.system.code}/extract_date={day(on)}"
    return {
        "file_path": f"{partition_dir}/{file_name(entity, day(on), site, batch)}",
        "landed_at": entity.system.due_on(day(on)) + timedelta(seconds=late),
        "size_bytes": len((text or "").encode()),
        "file_text": text,
    }


def write_raw_zone(
    output_dir: Path,
    tables: Mapping[Entity, Iterable[Row]],
    listing: Iterable[Row] = (),
    manifests: Iterable[Row] = (),
    reschedules: Iterable[Row] = (),
) -> str:
    """Write all thirteen raw tables; any that are not provided are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for entity in ENTITIES:
        fields = (*entity.fields, *undeclared_fields(entity))
        column_types = {
            field.stored: field.reading.stored_type for field in fields
        } | LINEAGE_COLUMNS
        schema = pa.schema(
            {name: _ARROW_TYPES[sql_type] for name, sql_type in column_types.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(entity, ())), schema),
            output_dir / f"{entity.table}.parquet",
        )
        if entity is FLIGHTS:
            pq.write_table(
                pa.Table.from_pylist(list(reschedules), schema),
                output_dir / f"{RESCHEDULES_TABLE}.parquet",
            )
    pq.write_table(
        pa.Table.from_pylist(list(listing), _LISTING),
        output_dir / "landing_files.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist(list(manifests), _MANIFESTS),
        output_dir / "extract_manifests.parquet",
    )
    return str(output_dir)


def copy_tables_as_of(data_dir: str, cutoff_date: date, output_dir: Path) -> str:
    """Copy the entity tables, excluding extract dates after ``cutoff_date``."""
    output_dir.mkdir(parents=True)
    for entity in ENTITIES:
        table = pq.read_table(f"{data_dir}/{entity.table}.parquet")
        pq.write_table(
            table.filter(pc.field("extract_date") <= cutoff_date),
            output_dir / f"{entity.table}.parquet",
        )
    return str(output_dir)


def copy_without_late_arrivals(data_dir: str, output_dir: Path) -> str:
    """Copy the entity tables and the file listing, excluding site S1 and every batch B."""
    late_filters = {entity.table: ("batch_id", "(S1.|B)$") for entity in ENTITIES}
    for name, (column, pattern) in (
        late_filters | {"landing_files": ("file_path", r"^s1/|B\.")}
    ).items():
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        pq.write_table(
            table.filter(~pc.match_substring_regex(pc.field(column), pattern)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def get_file_mtimes(root_dir: str) -> dict[str, int]:
    """Return the modification time, in nanoseconds, of each data file under a directory."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(root_dir).rglob("part-*")
    }


def _default_value(field: Field) -> Any:
    if field.optional:
        return None
    if field.domain:
        return field.domain[0]
    if field.reading.sql_type == "timestamp":
        return moment("2026-01-01 00:00")
    return (
        _DEFAULT_TEXTS.get(field.reading.name, "x")
        if field.reading.stored_type == "string"
        else 1
    )
