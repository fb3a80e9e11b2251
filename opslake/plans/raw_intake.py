"""Ingest the landing zone into the raw tables that all other jobs read.

Values are not validated here: records are stored as received, including duplicates and reruns. Malformed lines and
unreadable files produce no records and are logged in ``rejected/skipped/``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from opslake.entities import ENTITIES, FLIGHTS, SOURCE_LINEAGE_COLUMNS, Entity, Field
from opslake.functions.readings import TIME
from opslake.operators.frames import (
    to_struct_type,
    with_sql_columns,
    empty_dataframe,
    summarize,
    union_all,
)
from opslake.runtime import (
    map_concurrently,
    materialize,
    scratch_scope,
    stage,
    run_concurrently,
)
from opslake.sinks.lake import Lake
from opslake.sources.extracts import parquet_schema
from opslake.sources.foreign_parquet import read_parquet_records
from opslake.sources.landing import (
    FOLDER_DATE,
    get_extract_parts,
    get_text_extracts,
    filter_by_extract_dates,
    filter_by_entity,
    read_manifests,
    scan_landing_zone,
    with_extract_texts,
)
from opslake.sources.raw import (
    RESCHEDULES_TABLE,
    RawZone,
    stored_schema,
    undeclared_fields,
)
from opslake.sources.records import field_text, parse_files, split_records

_RECORD_POSITION_COLUMNS = ["extract_date", "file_path", "part", "record_no"]


@scratch_scope()
def landing_to_raw(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Build a complete raw zone from the text-only extracts and return daily row counts."""
    raw = RawZone(spark, data_dir)
    return _populate_raw_zone(
        Lake.open(spark, output_root), raw.landing_files(), raw.manifests()
    )


@scratch_scope()
def build_raw_zone(
    spark: SparkSession,
    landing_root: str,
    raw_root: str,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Build all raw tables, the file listing and the manifests from a landing directory; return daily row counts.

    Overwrites the partitions for the extract dates found in the directory, or only for ``days`` if given. All other
    partitions are left unchanged.
    """
    scanned = filter_by_extract_dates(scan_landing_zone(spark, landing_root), days)
    listing, manifests = run_concurrently(
        spark,
        lambda: stage(with_extract_texts(scanned)),
        lambda: stage(read_manifests(scanned)),
    )
    return _populate_raw_zone(
        Lake.open(spark, raw_root), listing, manifests, get_extract_parts(scanned)
    )


def _populate_raw_zone(
    lake: Lake, listing: DataFrame, manifests: DataFrame, files: DataFrame | None = None
) -> DataFrame:
    """Write every raw table, including empty ones, so that any job can run against the zone."""
    spark = lake.spark
    text_extracts = Lake.scratch(spark).replace_table(
        "texts", get_text_extracts(listing), by=["entity"]
    )

    def ingest_entity(entity: Entity) -> DataFrame:
        if entity.wire_form == "parquet" and files is not None:
            return _write_raw_table(
                lake,
                entity,
                _read_parquet_extracts(filter_by_entity(files, entity), entity),
            )
        return _write_raw_table(
            lake,
            entity,
            _parse_text_extracts(filter_by_entity(text_extracts, entity), entity),
        )

    is_readable = "extract_date IS NOT NULL"
    dated_listing = with_sql_columns(listing, folder_date=FOLDER_DATE)
    empty_reschedules = empty_dataframe(spark, stored_schema(FLIGHTS))
    tables, *_others = run_concurrently(
        spark,
        lambda: map_concurrently(spark, ENTITIES, ingest_entity),
        lambda: lake.write_partitions(
            "landing_files.parquet", dated_listing, by=["folder_date"]
        ),
        lambda: lake.write_partitions(
            "extract_manifests.parquet",
            manifests.where(is_readable),
            by=["extract_date"],
        ),
        lambda: lake.replace_table(
            "rejected/manifests",
            manifests.where(f"NOT {is_readable}").select("manifest_path"),
        ),
        lambda: lake.write_partitions(
            f"{RESCHEDULES_TABLE}.parquet", empty_reschedules, by=["extract_date"]
        ),
    )
    return _count_daily_volumes(dict(zip(ENTITIES, tables)))


def _parse_text_extracts(files: DataFrame, entity: Entity) -> DataFrame:
    def build_field_expr(field: Field) -> str:
        text = field_text(field.wire)
        return (
            text
            if field.reading.stored_type == "string"
            else field.reading.from_text(text)
        )

    return split_records(parse_files(files)).selectExpr(
        *(
            f"{build_field_expr(field)} AS {field.stored}"
            for field in (*entity.fields, *undeclared_fields(entity))
        ),
        *(f"{field_text(name)} AS {name}" for name in SOURCE_LINEAGE_COLUMNS),
        *_RECORD_POSITION_COLUMNS,
        "if(malformed, 'malformed', verdict) AS verdict",
        "if(malformed, record_text, NULL) AS record_text",
    )


def _read_parquet_extracts(files: DataFrame, entity: Entity) -> DataFrame:
    records = read_parquet_records(
        files.select("path", "extract_date", "file_path", "part"),
        parquet_schema(entity),
    )
    rows = records.selectExpr(
        "record.*", *_RECORD_POSITION_COLUMNS, "verdict", "string(NULL) AS record_text"
    )
    return rows.withColumnsRenamed(
        {field.wire: field.stored for field in entity.fields}
    )


def _write_raw_table(lake: Lake, entity: Entity, rows: DataFrame) -> DataFrame:
    """Write rows to the raw table, quarantining those missing the id or lineage columns that all jobs rely on."""
    parsed = materialize(
        with_sql_columns(
            rows, ingestion_timestamp=TIME.from_text("ingestion_timestamp")
        )
    )
    is_traceable = " AND ".join(
        f"{column} IS NOT NULL"
        for column in (entity.stored_key, *SOURCE_LINEAGE_COLUMNS)
    )
    is_skipped = "verdict IN ('unreadable', 'malformed')"
    records = parsed.where(f"record_no IS NOT NULL AND NOT {is_skipped}").select(
        to_struct_type(stored_schema(entity)).names
    )
    targets = {
        f"{entity.table}.parquet": records.where(is_traceable),
        f"rejected/untraceable/{entity.name}": records.where(f"NOT ({is_traceable})"),
        f"rejected/skipped/{entity.name}": parsed.where(is_skipped).select(
            *_RECORD_POSITION_COLUMNS, "verdict", "record_text"
        ),
    }
    raw_table, *_rejected = map_concurrently(
        lake.spark,
        targets,
        lambda table: lake.replace_partitions(
            table, targets[table], ["extract_date"], parsed
        ),
    )
    return raw_table


def _count_daily_volumes(tables: dict[Entity, DataFrame]) -> DataFrame:
    rows = union_all(
        table.selectExpr(
            f"'{entity.name}' AS entity", "extract_date", f"{entity.stored_key} AS id"
        )
        for entity, table in tables.items()
    )
    return summarize(
        rows,
        ["entity", "extract_date"],
        row_count="count(*)",
        distinct_ids="count(DISTINCT id)",
    )
