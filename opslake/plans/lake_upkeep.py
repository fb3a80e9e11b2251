"""Build, repair, backfill and register the date-partitioned lake."""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from opslake.entities import BOOKINGS, ENTITIES, PAYMENTS, Entity, get_dependency_levels
from opslake.functions.sql import literal, literal_list
from opslake.operators.canonical import enforce_schema
from opslake.operators.dedup import newest_valid
from opslake.operators.frames import summarize, union_all
from opslake.operators.joins import semi_join
from opslake.runtime import (
    map_concurrently,
    materialize,
    observe_metrics,
    run_concurrently,
)
from opslake.sinks.lake import LOSSLESS_CSV, Lake, build_overwrite_writer
from opslake.sinks.progress import ProgressTracker
from opslake.sources.raw import RawZone

LAKE_FORMATS = {"parquet": {}, "csv": LOSSLESS_CSV}

_LATEST_MANIFEST = "_batch_manifest.json"


def require_format(output_format: str) -> None:
    if output_format not in LAKE_FORMATS:
        raise ValueError(
            f"unknown lake format {output_format!r}; choose from {', '.join(LAKE_FORMATS)}"
        )


def partition_path(lake: Lake, entity: Entity, ingestion_date: date) -> str:
    return lake.path(entity.name, _partition_name(ingestion_date))


def write_lake(
    lake: Lake,
    tables: Mapping[Entity, DataFrame],
    ingestion_date: date,
    output_format: str = "parquet",
) -> dict[str, Any]:
    """Overwrite one date partition of each canonical table in dependency order and return the batch manifest.

    Raises before writing anything if the format is unknown or any table fails schema validation.
    """
    require_format(output_format)
    conformed_tables = {
        entity: enforce_schema(df, entity) for entity, df in tables.items()
    }
    files, row_counts = {}, {}

    def write_partition(entity: Entity) -> None:
        partition_dir = partition_path(lake, entity, ingestion_date)
        df, observation = observe_metrics(
            conformed_tables[entity], row_count="count(*)"
        )
        build_overwrite_writer(df).options(**LAKE_FORMATS[output_format]).save(
            partition_dir, output_format
        )
        files[entity.name] = lake.storage.glob(f"{partition_dir}/part-*")
        row_counts[entity.name] = observation.get["row_count"]

    for level in get_dependency_levels():
        map_concurrently(
            lake.spark,
            [entity for entity in level if entity in conformed_tables],
            write_partition,
        )
    manifest = {
        "generated_at_utc": datetime.now(UTC),
        "ingestion_date": ingestion_date,
        "output_format": output_format,
        "files": files,
        "row_counts": row_counts,
    }
    for manifest_path in (_dated_manifest_path(ingestion_date), _LATEST_MANIFEST):
        lake.storage.write_json(lake.path(manifest_path), manifest)
    return manifest


def read_manifest(lake: Lake, ingestion_date: date) -> dict[str, Any] | None:
    """Return a date's batch manifest, if any. The root manifest takes precedence when its date matches."""
    for manifest_path in (_LATEST_MANIFEST, _dated_manifest_path(ingestion_date)):
        manifest = lake.storage.read_json(lake.path(manifest_path))
        if manifest and manifest["ingestion_date"] == ingestion_date.isoformat():
            return manifest
    return None


def read_lake(
    lake: Lake, entity: Entity, ingestion_date: date, output_format: str = "parquet"
) -> DataFrame:
    """Read one date partition with the entity's declared schema, without listing other partitions."""
    reader = lake.spark.read.schema(entity.schema).options(
        mode="FAILFAST", **LAKE_FORMATS[output_format]
    )
    return reader.load(partition_path(lake, entity, ingestion_date), output_format)


def lake_build(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    ingestion_date: date = date(2026, 8, 29),
) -> DataFrame:
    """Write the clean rows of all entities to a Parquet lake and a CSV lake, then read back and profile each table."""
    root_lake = Lake.open(spark, output_root)
    tables = RawZone(spark, data_dir).clean_tables(ENTITIES)

    def write_and_profile(output_format: str) -> DataFrame:
        lake = Lake(spark, root_lake.path(output_format))
        write_lake(lake, tables, ingestion_date, output_format)
        return union_all(
            _profile_table(
                read_lake(lake, entity, ingestion_date, output_format),
                entity,
                output_format,
            )
            for entity in ENTITIES
        )

    return union_all(map_concurrently(spark, LAKE_FORMATS, write_and_profile))


def _partition_name(day: date) -> str:
    return f"ingestion_date={day.isoformat()}"


def _dated_manifest_path(day: date) -> str:
    return f"_manifests/{day.isoformat()}.json"


def _profile_table(df: DataFrame, entity: Entity, output_format: str) -> DataFrame:
    return df.selectExpr(
        f"'{entity.name}' AS entity",
        f"'{output_format}' AS output_format",
        "count(*) AS row_count",
        f"{len(df.columns)} AS column_count",
        f"{' + '.join(f'count_if({column} IS NULL)' for column in df.columns)} AS null_values",
        "max(updated_at) AS max_updated_at",
    )


def lake_partition_replace(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load the first booking batch per site and date, then overwrite the partitions that a site has rerun.

    A rerun fully supersedes the failed batch, so bookings present only in the failed batch are removed.
    A partition is overwritten only if it lacks a site's latest batch, whether from a rerun or a late-arriving site.
    """
    lake = Lake.open(spark, output_root)
    group_keys = ["ingestion_date", "site"]
    batch_columns = ["ingestion_timestamp", "batch_id"]
    canonical_df = RawZone(spark, data_dir).canonical(BOOKINGS)
    bookings_df = materialize(
        canonical_df.selectExpr(
            "extract_date AS ingestion_date",
            "substring_index(file_name, '_', 1) AS site",
            *batch_columns,
            *BOOKINGS.columns,
        ).distinct()
    )
    batch_struct = f"struct({', '.join(batch_columns)})"
    batches_df = materialize(
        summarize(
            bookings_df,
            group_keys,
            earliest=f"min({batch_struct})",
            latest=f"max({batch_struct})",
        )
    )
    loaded_dates = literal_list(lake.partitions(BOOKINGS.name, "ingestion_date"))
    new_batches_df = (
        batches_df.where(f"string(ingestion_date) NOT IN ({loaded_dates})")
        if loaded_dates
        else batches_df
    )
    lake.write_partitions(
        BOOKINGS.name,
        semi_join(bookings_df, new_batches_df.selectExpr(*group_keys, "earliest.*")),
    )

    latest_df = batches_df.selectExpr(*group_keys, "latest.*")
    missing_df = latest_df.join(
        lake.read(BOOKINGS.name, latest_df.schema).distinct(),
        latest_df.columns,
        "left_anti",
    )
    replacements_df = semi_join(latest_df, missing_df.select("ingestion_date"))
    result_df = lake.replace_partitions(
        BOOKINGS.name, semi_join(bookings_df, replacements_df)
    )
    return result_df.selectExpr(
        *group_keys, "booking_id", "batch_id", "booking_status", "fare_amount"
    )


@dataclass(frozen=True)
class Backfill:
    """Backfill an entity's lake table one extract date at a time. Safe to interrupt and resume at any point."""

    raw: RawZone
    lake: Lake
    entity: Entity

    @property
    def progress(self) -> ProgressTracker:
        return ProgressTracker(self.lake, f"backfill_{self.entity.name}")

    @property
    def audit_table(self) -> str:
        return f"audit/backfill_{self.entity.name}"

    def due_dates(self) -> list[date]:
        completed_dates = self.progress.finished()
        return [
            day
            for day in self.raw.extract_dates([self.entity])
            if day.isoformat() not in completed_dates
        ]

    def write(self, day: date) -> None:
        """Overwrite the date's lake partition and its audit row."""
        daily_df = self.raw.canonical(self.entity).where(
            f"extract_date = {literal(day)}"
        )
        clean_df = newest_valid(daily_df, [self.entity.key]).selectExpr(
            *self.entity.columns
        )
        audit_df = daily_df.selectExpr("count(*) AS rows_read")
        partition = _partition_name(day)
        run_concurrently(
            self.lake.spark,
            lambda: build_overwrite_writer(clean_df).parquet(
                self.lake.path(self.entity.name, partition)
            ),
            lambda: build_overwrite_writer(audit_df).parquet(
                self.lake.path(self.audit_table, partition)
            ),
        )

    def run(self, extract_dates: list[date] | None = None) -> None:
        """Write and checkpoint the given dates, defaulting to all pending dates."""
        for day in self.due_dates() if extract_dates is None else extract_dates:
            self.write(day)
            self.progress.record(day)


def backfill_restart(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    stop_at_date_no: int = 3,
) -> DataFrame:
    """Simulate a payments backfill failing between a write and its checkpoint, resume it, and return daily totals."""
    lake = Lake.open(spark, output_root)
    backfill = Backfill(RawZone(spark, data_dir), lake, PAYMENTS)
    if first_run_dates := backfill.due_dates()[:stop_at_date_no]:
        backfill.run(first_run_dates[:-1])
        backfill.write(first_run_dates[-1])
    backfill.run()

    group_keys = ["ingestion_date"]
    audit_df = lake.read(backfill.audit_table, "rows_read bigint, ingestion_date date")
    payments_df = lake.read(PAYMENTS.name, "amount double, ingestion_date date")
    return (
        summarize(
            audit_df, group_keys, rows_read="sum(rows_read)", audit_entries="count(*)"
        )
        .join(
            summarize(
                payments_df,
                group_keys,
                row_count="count(*)",
                amount_total="sum(amount)",
            ),
            group_keys,
            "left",
        )
        .fillna(0)
        .selectExpr(
            "ingestion_date", "rows_read", "row_count", "amount_total", "audit_entries"
        )
    )


def register_table(lake: Lake, database: str, entity: Entity) -> str:
    """Create an entity's external table if needed, recover its partitions, and return the qualified table name."""
    table_name = f"{database}.{entity.name}"
    lake.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {literal(lake.path('catalog'))}"
    )
    lake.spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {table_name} ({entity.schema}, ingestion_date date)
        USING parquet PARTITIONED BY (ingestion_date) LOCATION {literal(lake.path(entity.name))}
    """)
    lake.spark.catalog.recoverPartitions(table_name)
    return table_name


def catalog_register(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Register historical partitions as catalog tables, add the latest date, and query each table for daily counts.

    If ``database`` is omitted, the name is derived from the lake's root so that two lakes never share tables.
    """
    raw = RawZone(spark, data_dir)
    lake = Lake.open(spark, output_root)
    database = database or f"lake_{hashlib.sha256(lake.root.encode()).hexdigest()[:12]}"

    def publish_table(entity: Entity) -> DataFrame:
        versions_df = raw.valid_versions(entity).selectExpr(
            *entity.columns, "extract_date AS ingestion_date"
        )
        versions_df, observation = observe_metrics(
            versions_df, latest="max(ingestion_date)"
        )
        versions_df = materialize(versions_df)
        latest_date = literal(observation.get["latest"])
        for date_filter in (
            f"ingestion_date < {latest_date}",
            f"ingestion_date = {latest_date}",
        ):
            lake.write_partitions(entity.name, versions_df.where(date_filter))
            table_name = register_table(lake, database, entity)

        table_df = spark.table(table_name)
        counts_df = summarize(
            table_df,
            ["ingestion_date"],
            row_count="count(*)",
            distinct_ids=f"count(DISTINCT {entity.key})",
        )
        column_names = ",".join(table_df.drop("ingestion_date").columns)
        return counts_df.selectExpr(
            f"'{entity.name}' AS entity", "*", f"'{column_names}' AS column_names"
        )

    return union_all(map_concurrently(spark, ENTITIES, publish_table))
