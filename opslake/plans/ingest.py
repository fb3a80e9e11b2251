"""Ingest raw tables into the lake: canonicalize columns, deduplicate by id and date, and quarantine invalid rows."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from opslake.entities import (
    AIRCRAFT,
    AIRLINES,
    AIRPORTS,
    BAGGAGE,
    BOOKINGS,
    CUSTOMERS,
    ENTITIES,
    FEEDBACK,
    FLIGHTS,
    PAYMENTS,
    ROUTES,
    SOURCE_LINEAGE_COLUMNS,
    Entity,
    get_dependency_levels,
)
from opslake.functions.sql import literal, literal_list
from opslake.operators.canonical import split_accepted_rejected, reject_reasons
from opslake.operators.frames import unpivot, summarize, union_all
from opslake.operators.joins import semi_join, lookup_join
from opslake.runtime import map_concurrently, materialize, run_concurrently
from opslake.sinks.lake import Lake
from opslake.sources.landing import FileName
from opslake.sources.raw import RawZone

_DELIVERY_AUDIT_PATH = "audit/deliveries"


def ingest_entity(
    spark: SparkSession, data_dir: str, entity: Entity, output_root: str | None = None
) -> DataFrame:
    """Load the latest row per id and extract date into that date's lake partition.

    Valid rows go to ``<entity>/`` with the canonical columns only, invalid rows to ``rejected/<entity>/`` with
    the names of the failing columns, and lineage to ``audit/deliveries/``. A rerun overwrites the same
    partitions. Returns the union of the loaded and rejected rows, read back from the lake.
    """
    return _ingest(RawZone(spark, data_dir), Lake.open(spark, output_root), entity)


def ingest_dates(
    raw: RawZone, lake: Lake, extract_dates: Sequence[date] | None = None
) -> dict[Entity, DataFrame]:
    """Ingest all entities in dependency order for the given extract dates, leaving other dates unchanged."""
    return {
        entity: df
        for level in get_dependency_levels()
        for entity, df in zip(
            level,
            map_concurrently(
                lake.spark,
                level,
                lambda entity: _ingest(raw.on(extract_dates), lake, entity),
            ),
        )
    }


def ingest_date(raw: RawZone, lake: Lake, day: date | str) -> DataFrame:
    """Ingest one extract date into the lake and return reconciliation counts per entity.

    ``new_ids`` counts the loaded ids not seen on an earlier date, and ``unresolved`` counts the loaded rows that
    reference a parent missing from the lake as of that date. Rerunning a date overwrites its output.
    """
    day = date.fromisoformat(str(day))
    tables = ingest_dates(raw, lake, [day])
    date_filter = f"ingestion_date = {literal(day)}"
    records_df = union_all(
        df.selectExpr(
            f"'{entity.name}' AS entity",
            f"{entity.key} AS id",
            "ingestion_date",
            "reject_reasons",
        )
        for entity, df in tables.items()
    )
    loaded_df = records_df.where("reject_reasons IS NULL")
    audit_df = lake.read(
        _DELIVERY_AUDIT_PATH, "entity string, extract_date date, row_count bigint"
    )
    count_dfs = [
        lake.spark.sql(
            f"SELECT explode(array({literal_list(entity.name for entity in ENTITIES)})) AS entity"
        ),
        summarize(
            audit_df.where(f"extract_date = {literal(day)}"),
            ["entity"],
            rows_read="sum(row_count)",
        ),
        summarize(
            records_df.where(date_filter), ["entity"], rejected="count(reject_reasons)"
        ),
        summarize(
            loaded_df,
            ["entity"],
            loaded=f"count_if({date_filter})",
            lake_rows="count(*)",
        ),
        _find_new_ids_and_unresolved_keys(tables, loaded_df, day),
    ]
    totals_df = reduce(
        lambda left, right: left.join(right, "entity", "left"), count_dfs
    ).fillna(0)
    return totals_df.selectExpr(
        "entity",
        f"{literal(day)} AS ingestion_date",
        "rows_read",
        "rows_read - rejected - loaded AS duplicates",
        "rejected",
        "loaded",
        "new_ids",
        "unresolved",
        "lake_rows",
    )


def ingest_airlines(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load the airline snapshots with trimmed codes, lowercase status and integer founding years."""
    return ingest_entity(spark, data_dir, AIRLINES, output_root)


def ingest_airports(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load the airport snapshots with trimmed codes and numeric coordinates."""
    return ingest_entity(spark, data_dir, AIRPORTS, output_root)


def ingest_aircraft(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load the fleet snapshots, which are already typed and only need validation."""
    return ingest_entity(spark, data_dir, AIRCRAFT, output_root)


def ingest_routes(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load the route snapshots, parsing Y/N flags as booleans and rejecting any other value."""
    return ingest_entity(spark, data_dir, ROUTES, output_root)


def ingest_customers(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load customers with normalized names, emails, phones and birth dates; reject rows without an email."""
    return ingest_entity(spark, data_dir, CUSTOMERS, output_root)


def ingest_flights(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load flight movements with lowercase status and cancellation reason."""
    return ingest_entity(spark, data_dir, FLIGHTS, output_root)


def ingest_bookings(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load deduplicated bookings, trimming booking codes and stripping dollar signs from fares."""
    return ingest_entity(spark, data_dir, BOOKINGS, output_root)


def ingest_payments(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load settlements with numeric amounts and uppercase currency; reject rows without a transaction code."""
    return ingest_entity(spark, data_dir, PAYMENTS, output_root)


def ingest_baggage(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load bag tags, dropping the undeclared station code; reject rows without a piece count."""
    return ingest_entity(spark, data_dir, BAGGAGE, output_root)


def ingest_feedback(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load customer feedback with comments unchanged; reject rows with out-of-range scores."""
    return ingest_entity(spark, data_dir, FEEDBACK, output_root)


def ingest_audit(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write one audit row per delivered file, flagging whether its lineage fields are consistent."""
    raw = RawZone(spark, data_dir)
    audit_df = union_all(_check_file_lineage(raw, entity) for entity in ENTITIES)
    return Lake.open(spark, output_root).replace_partitions(
        _DELIVERY_AUDIT_PATH, audit_df, by=["entity", "extract_date"]
    )


def _ingest(raw: RawZone, lake: Lake, entity: Entity) -> DataFrame:
    daily_df = materialize(
        raw.daily(entity).selectExpr(
            entity.key,
            "extract_date AS ingestion_date",
            *entity.columns[1:],
            f"{reject_reasons(entity)} AS reject_reasons",
        )
    )
    valid_df, invalid_df = split_accepted_rejected(daily_df)
    loaded_df, rejected_df, _audit = run_concurrently(
        lake.spark,
        lambda: lake.replace_partitions(entity.name, valid_df, covering=daily_df),
        lambda: lake.replace_partitions(
            f"rejected/{entity.name}", invalid_df, covering=daily_df
        ),
        lambda: lake.write_partitions(
            _DELIVERY_AUDIT_PATH,
            _check_file_lineage(raw, entity),
            by=["entity", "extract_date"],
        ),
    )
    return loaded_df.unionByName(rejected_df, allowMissingColumns=True)


def _find_new_ids_and_unresolved_keys(
    tables: dict[Entity, DataFrame], loaded_df: DataFrame, day: date
) -> DataFrame:
    """Count a date's new ids and orphan rows in one lookup, so the lake's ids are scanned once and not shuffled."""

    def unpivot_keys(entity: Entity) -> DataFrame:
        keys = [
            (entity.name, entity.key),
            *((field.parent, field.name) for field in entity.foreign_keys),
        ]
        key_exprs = [
            {"of": literal(target), "id": column, "is_own": str(column == entity.key)}
            for target, column in keys
        ]
        daily_df = tables[entity].where(
            f"ingestion_date = {literal(day)} AND reject_reasons IS NULL"
        )
        return unpivot(
            daily_df,
            [f"'{entity.name}' AS entity", f"{entity.key} AS record_id"],
            key_exprs,
        )

    keys_df = union_all(map(unpivot_keys, tables))
    lake_ids_df = loaded_df.where(
        f"ingestion_date <= {literal(day)}"
    ).withColumnRenamed("entity", "of")
    first_seen_df = summarize(
        semi_join(lake_ids_df, keys_df.select("of", "id")),
        ["of", "id"],
        since="min(ingestion_date)",
    )
    return summarize(
        lookup_join(keys_df, first_seen_df, ["of", "id"]),
        ["entity"],
        new_ids=f"count_if(is_own AND since = {literal(day)})",
        unresolved="count(DISTINCT if(since IS NULL, record_id, NULL))",
    )


def _check_file_lineage(raw: RawZone, entity: Entity) -> DataFrame:
    file_stats_df = summarize(
        raw.canonical(entity),
        ["extract_date", *SOURCE_LINEAGE_COLUMNS],
        row_count="count(*)",
        distinct_ids=f"count(DISTINCT {entity.key})",
        min_updated_at="min(updated_at)",
        max_updated_at="max(updated_at)",
    )
    file_name = FileName("file_name")
    lineage_condition = f"""
        source_system = '{entity.system.name}'
        AND {file_name.is_well_formed}
        AND {file_name.system} = '{entity.system.code.upper()}'
        AND {file_name.token} = '{entity.token}'
        AND {file_name.extension} = '{entity.extension}'
        AND {file_name.extract_date} = extract_date
        AND endswith(batch_id, concat({file_name.date_digits}, '-', {file_name.batch_token}))"""
    return file_stats_df.selectExpr(
        f"'{entity.name}' AS entity",
        "*",
        f"({lineage_condition}) IS TRUE AS lineage_ok",
    )
