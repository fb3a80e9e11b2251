"""The raw zone: one Parquet table per entity, holding every delivered row with its lineage columns."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession

from opslake.entities import (
    BAGGAGE,
    FLIGHTS,
    LINEAGE_COLUMNS,
    RECENCY_COLUMNS,
    Entity,
    Field,
)
from opslake.functions.readings import TEXT
from opslake.functions.sql import literal, is_in
from opslake.operators.canonical import filter_valid, to_canonical
from opslake.operators.dedup import newest, newest_valid, split_potential_duplicates
from opslake.operators.frames import with_sql_columns, union_all
from opslake.runtime import map_concurrently, materialize
from opslake.storage import Storage

RESCHEDULES_TABLE = "fos_reschedules"
# A multipart extract has one summary row without text, plus one row per ``part`` with that part's text.
LISTING_SCHEMA = "file_path string, landed_at timestamp, size_bytes bigint, file_text string, part string"
MANIFEST_SCHEMA = """
    manifest_path string, source_system string, source_system_code string, extract_date date,
    extract_mode string, batch_id string, ingestion_timestamp timestamp,
    declared_files array<struct<entity: string, file_format: string, file_name: string, row_count: bigint>>"""


def undeclared_fields(entity: Entity) -> tuple[Field, ...]:
    """Return the fields stored in the entity's raw table that are not part of its data contract."""
    return (
        (Field("station_code", "station_code", "stationCode", TEXT),)
        if entity is BAGGAGE
        else ()
    )


def stored_schema(entity: Entity) -> str:
    """Return the schema of an entity's raw table as a DDL string."""
    fields = (*entity.fields, *undeclared_fields(entity))
    columns = {
        field.stored: field.reading.stored_type for field in fields
    } | LINEAGE_COLUMNS
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


class CleanRowSource(Protocol):
    """A source that provides the latest valid row per key."""

    def clean(self, entity: Entity) -> DataFrame: ...


@dataclass(frozen=True)
class RawZone:
    """Views over the ``<root>/<table>.parquet`` tables (files or directories), read with explicit schemas."""

    spark: SparkSession
    root: str
    date_condition: str | None = None

    def through(self, last_day: date | None) -> Self:
        """Return a view of the entity tables as of the given extract date, inclusive; None adds no filter."""
        return (
            self
            if last_day is None
            else replace(self, date_condition=f"extract_date <= {literal(last_day)}")
        )

    def on(self, dates: Sequence[date] | None) -> Self:
        """Filter the entity tables to the given extract dates, with predicate pushdown; None adds no filter."""
        return (
            self
            if dates is None
            else replace(self, date_condition=is_in("extract_date", dates or [None]))
        )

    def stored(self, entity: Entity) -> DataFrame:
        """Return the rows as delivered, with source column names, dirty values, duplicates and reruns."""
        return self._read_dated(entity.table, entity)

    def canonical(self, entity: Entity) -> DataFrame:
        """Return all rows in the canonical schema, with lineage columns and ``is_valid``."""
        return to_canonical(self.stored(entity), entity)

    def current(self, entity: Entity) -> DataFrame:
        """Return the current source state: the latest row per key, valid or not."""
        return newest(self.canonical(entity), [entity.key])

    def clean(self, entity: Entity) -> DataFrame:
        """Return the latest valid row per key, suitable for reporting."""
        return newest_valid(self.canonical(entity), [entity.key])

    def clean_schedule(self) -> DataFrame:
        """Return the latest valid row per flight, including reschedules, which take precedence on a recency tie."""
        reschedules = to_canonical(
            self._read_dated(RESCHEDULES_TABLE, FLIGHTS), FLIGHTS
        )
        df = with_sql_columns(self.canonical(FLIGHTS), is_reschedule="false").union(
            with_sql_columns(reschedules, is_reschedule="true")
        )
        return newest(
            filter_valid(df), [FLIGHTS.key], [*RECENCY_COLUMNS, "is_reschedule"]
        )

    def clean_table(self, entity: Entity) -> DataFrame:
        """Return the canonical columns of the clean rows. Change feed records sent only once skip the shuffle."""
        if entity.system.sends_snapshots:
            return self.clean(entity).selectExpr(*entity.columns)
        splits = split_potential_duplicates(self.stored(entity), entity.stored_key)
        potential_duplicates, unique_rows = (to_canonical(df, entity) for df in splits)
        return (
            filter_valid(unique_rows)
            .union(newest_valid(potential_duplicates, [entity.key]))
            .selectExpr(*entity.columns)
        )

    def clean_tables(self, entities: Sequence[Entity]) -> dict[Entity, DataFrame]:
        """Materialize each entity's ``clean_table`` for jobs that read it repeatedly."""
        tables = map_concurrently(
            self.spark, entities, lambda entity: materialize(self.clean_table(entity))
        )
        return dict(zip(entities, tables))

    def daily(self, entity: Entity) -> DataFrame:
        """Return the latest row per key and extract date, valid or not."""
        return newest(self.canonical(entity), [entity.key, "extract_date"])

    def daily_clean(self, entity: Entity) -> DataFrame:
        """Return the latest valid row per key and extract date."""
        return newest_valid(self.canonical(entity), [entity.key, "extract_date"])

    def valid_versions(self, entity: Entity) -> DataFrame:
        """Return all valid rows, including old versions and reruns, deduplicated by key, batch and extract date."""
        return newest_valid(
            self.canonical(entity), [entity.key, "batch_id", "extract_date"]
        )

    def ids(self, entity: Entity, alias: str) -> DataFrame:
        """Return the key of every row as column ``alias``, including duplicates."""
        return self.stored(entity).selectExpr(f"{entity.stored_key} AS {alias}")

    def deliveries(self, entities: Iterable[Entity]) -> DataFrame:
        """Return the ``entity``, ``record_id`` and lineage columns for every row of the given entities."""
        return union_all(
            self.stored(entity).selectExpr(
                f"'{entity.name}' AS entity",
                f"{entity.stored_key} AS record_id",
                *LINEAGE_COLUMNS,
            )
            for entity in entities
        )

    def extract_dates(self, entities: Iterable[Entity]) -> list[date]:
        """Return the distinct extract dates across the given entities, in ascending order."""
        return sorted(
            extract_date
            for (extract_date,) in self.deliveries(entities)
            .select("extract_date")
            .distinct()
            .collect()
        )

    def landing_files(self) -> DataFrame:
        """Read the landing zone listing, with the text of files not yet loaded into the raw tables."""
        return self._read("landing_files", LISTING_SCHEMA).drop("folder_date")

    def manifests(self) -> DataFrame:
        """Read the extract manifests, which declare the files sent per site, source system and date."""
        return self._read("extract_manifests", MANIFEST_SCHEMA)

    def require(self, entities: Iterable[Entity]) -> None:
        """Raise ``FileNotFoundError`` if any entity tables are missing, listing all of them."""
        storage = Storage(self.spark)
        if missing := [
            entity.name
            for entity in entities
            if not storage.exists(self._path(entity.table))
        ]:
            raise FileNotFoundError(
                f"data sets absent from {self.root}: {', '.join(missing)}"
            )

    def _path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def _read_dated(self, table: str, entity: Entity) -> DataFrame:
        df = self._read(table, stored_schema(entity))
        return df.where(self.date_condition) if self.date_condition else df

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))
