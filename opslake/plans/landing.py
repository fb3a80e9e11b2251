"""Landing zone ingestion: discover extract files, parse them, and load them into the lake."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from opslake.entities import (
    BAGGAGE,
    ENTITIES_BY_NAME,
    CUSTOMERS,
    ENTITIES,
    FEEDBACK,
    PAYMENTS,
    Entity,
)
from opslake.functions.sql import literal_list, is_in
from opslake.functions.text_formats import is_json_string
from opslake.operators.canonical import (
    split_accepted_rejected,
    from_source_format,
    reject_reasons,
)
from opslake.operators.dedup import newest
from opslake.operators.frames import (
    with_sql_columns,
    empty_dataframe,
    unpivot,
    summarize,
    union_all,
)
from opslake.operators.joins import semi_join, broadcast_if_small
from opslake.operators.ordering import with_position
from opslake.runtime import (
    map_concurrently,
    materialize,
    observe_metrics,
    scratch_scope,
    stage,
    run_concurrently,
)
from opslake.sinks.lake import Lake
from opslake.sources.extracts import parquet_schema
from opslake.sources.files import with_file_text
from opslake.sources.foreign_parquet import read_parquet_records
from opslake.sources.landing import (
    classify_files,
    get_extract_files,
    get_extract_parts,
    get_text_extracts,
    get_rejected_files,
    filter_by_extract_dates,
    filter_by_entity,
    scan_landing_zone,
)
from opslake.sources.raw import RawZone
from opslake.sources.records import (
    IS_FILE_REJECTED,
    to_canonical_rows,
    to_validated_rows,
    to_text_columns,
    field_text,
    parse_file_records,
    parse_files,
    residual_fields,
    split_records,
)

# Files with the same key are deliveries of the same extract; only the latest to land is loaded.
_EXTRACT_KEY = ["site", "entity", "extract_date"]
_LANDING_ORDER = ["landed_at", "file_path"]
# Ordered by increasing severity. A multi-part extract takes the most severe status of its parts.
_FILE_STATUSES = ("empty", "ok", "count_mismatch", "unreadable")
_OUTCOME_SCHEMA = "file_path string, landed_at timestamp, verdict string, record_no int, reject_reasons string"


def discover_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog the extract files of the landing zone from their paths, numbered in path order."""
    files = get_extract_files(
        RawZone(spark, data_dir).landing_files().drop("file_text", "landed_at")
    )
    return with_position(files, "file_no", [], ["file_path"]).selectExpr(
        "file_path",
        "file_no",
        "file_name",
        "site",
        "system_code",
        "entity",
        "extract_date",
        "batch_token",
        "file_format",
        "if(startswith(file_format, 'json'), wire_form, NULL) AS json_style",
        "size_bytes",
    )


def rejected_files(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Record the files with an invalid name, format or folder, each with its first rejection reason."""
    return _write_rejected_files(
        RawZone(spark, data_dir).landing_files(), Lake.open(spark, output_root)
    )


def latest_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the latest file per site, entity and extract date, and count the files and bytes it supersedes."""
    extract_stats = summarize(
        get_extract_files(RawZone(spark, data_dir).landing_files()),
        _EXTRACT_KEY,
        winner=f"max(struct({', '.join(_LANDING_ORDER)}, batch_token, size_bytes))",
        files="count(*)",
        bytes="sum(size_bytes)",
    )
    return extract_stats.selectExpr(
        *_EXTRACT_KEY,
        "winner.file_path",
        "winner.batch_token",
        "winner.landed_at",
        "files - 1 AS superseded_files",
        "bytes - winner.size_bytes AS superseded_bytes",
    )


def read_csv_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer CSV extracts by header name, keeping values as raw strings and flagging malformed lines."""
    records = parse_file_records(
        get_text_extracts(RawZone(spark, data_dir).landing_files(), CUSTOMERS)
    )
    rows = to_text_columns(
        records,
        CUSTOMERS,
        ["file_path", "malformed", f"{field_text('batch_id')} AS batch_id"],
    )
    return rows.selectExpr("* EXCEPT (batch_id)", "batch_id")


def read_ndjson_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read baggage NDJSON into typed rows, collecting undeclared fields in ``residual`` and flagging malformed lines."""
    records = parse_file_records(
        get_text_extracts(RawZone(spark, data_dir).landing_files(), BAGGAGE)
    )
    rows = to_canonical_rows(
        records,
        BAGGAGE,
        ["file_path", "malformed", f"{residual_fields(BAGGAGE)} AS extras"],
    )
    pairs_expr = "transform(sort_array(map_entries(extras)), extra -> concat(extra.key, '=', coalesce(extra.value, '')))"
    return rows.selectExpr(
        "* EXCEPT (extras)", f"nullif(array_join({pairs_expr}, ';'), '') AS residual"
    )


def read_json_array_extracts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Read the feedback extracts (one JSON array per file) into typed rows, and report unreadable files."""
    records = _read_json_records(
        RawZone(spark, data_dir), Lake.open(spark, output_root), FEEDBACK
    )
    rows = to_canonical_rows(
        records, FEEDBACK, ["file_path", f"{field_text('batch_id')} AS batch_id"]
    )
    return rows.selectExpr("* EXCEPT (batch_id)", "batch_id")


def read_envelope_extracts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Flatten the settlement envelopes into typed payments with header fields, and report unreadable files."""
    records = _read_json_records(
        RawZone(spark, data_dir), Lake.open(spark, output_root), PAYMENTS
    )
    header_exprs = ["header_batch_id AS batch_id", "declared_count AS record_count"]
    return to_canonical_rows(records, PAYMENTS, ["file_path", *header_exprs])


def envelope_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each settlement envelope's declared count and file name against its transactions."""
    envelopes = parse_files(
        get_text_extracts(RawZone(spark, data_dir).landing_files(), PAYMENTS)
    )
    has_file_name_mismatch = (
        "try_variant_get(payment, '$.file_name', 'string') IS DISTINCT FROM file_name"
    )
    count_exprs = {
        "declared_count": "declared_count",
        "actual_count": "array_size(objects)",
        "text_amounts": f"array_size(filter(objects, payment -> {is_json_string('payment', '$.amount')}))",
        "foreign_records": f"array_size(filter(objects, payment -> {has_file_name_mismatch}))",
    }
    return summarize(
        with_sql_columns(envelopes, **count_exprs),
        ["file_path"],
        verdict=f"max_by(verdict, array_position(array({literal_list(_FILE_STATUSES)}), verdict))",
        **{
            name: f"if(any(verdict = 'unreadable'), NULL, sum({name}))"
            for name in count_exprs
        },
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report undeclared and missing fields per entity, with the first and last date each drift was seen."""
    records = parse_file_records(
        get_text_extracts(RawZone(spark, data_dir).landing_files())
    )
    file_keys = ["entity", "extract_date", "file_path"]
    # Most records in a file have the same fields, so compare each distinct field list only once.
    observed_schemas = summarize(
        with_sql_columns(records, field_names="if(malformed, NULL, field_names)"),
        [*file_keys, "field_names"],
        records="count(*)",
    )
    when_clauses = " ".join(
        f"WHEN '{entity.name}' THEN array({literal_list(entity.wire_names)})"
        for entity in ENTITIES
    )
    drifts = unpivot(
        with_sql_columns(observed_schemas, declared=f"CASE entity {when_clauses} END"),
        [*file_keys, "records"],
        [
            {"drift": "'undeclared'", "fields": "array_except(field_names, declared)"},
            {"drift": "'missing'", "fields": "array_except(declared, field_names)"},
        ],
    )
    return summarize(
        drifts.selectExpr("*", "explode(fields) AS field_name"),
        ["entity", "field_name", "drift"],
        record_count="sum(records)",
        file_count="count(DISTINCT file_path)",
        first_seen="min(extract_date)",
        last_seen="max(extract_date)",
    )


def landing_ingest(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load the landing zone into the lake, and return reconciliation counts per entity and extract date."""
    return ingest_landing(
        RawZone(spark, data_dir).landing_files(), Lake.open(spark, output_root)
    )


def ingest_landing(
    listing: DataFrame, lake: Lake, days: Sequence[date] | None = None
) -> DataFrame:
    """Load the latest delivery of each text extract in a listing, optionally filtered by extract date.

    An unreadable extract, or an envelope with a count mismatch, is rejected in full, including all its parts.
    Malformed lines and invalid records are quarantined. Valid records are deduplicated to the latest per id and day.
    Writes ``<entity>/``, ``rejected/records/<entity>/``, ``rejected/refused_files/``, ``rejected/misfiled/`` and
    ``audit/files/``; a rerun overwrites the same partitions. Returns the counts per entity and extract date.
    """
    return _ingest(
        listing, get_text_extracts(filter_by_extract_dates(listing, days)), lake, days
    )


@scratch_scope()
def ingest_landing_folder(
    landing_root: str, lake: Lake, days: Sequence[date] | None = None
) -> DataFrame:
    """Like ``ingest_landing``, but scan a directory and also load Parquet. Only the files to be loaded are opened."""
    listing = scan_landing_zone(lake.spark, landing_root)
    return _ingest(
        listing, get_extract_parts(filter_by_extract_dates(listing, days)), lake, days
    )


@scratch_scope()
def _ingest(
    listing: DataFrame, parts: DataFrame, lake: Lake, days: Sequence[date] | None
) -> DataFrame:
    spark = lake.spark
    partition_cols = ["entity", "extract_date"]
    validated_by_entity, _misfiled = run_concurrently(
        spark,
        lambda: _validate_latest_extracts(parts),
        lambda: _write_rejected_files(listing, lake),
    )
    empty_outcomes = empty_dataframe(spark, _OUTCOME_SCHEMA)
    file_stats = summarize(
        union_all(
            [
                empty_outcomes,
                *(
                    df.select(empty_outcomes.columns)
                    for df in validated_by_entity.values()
                ),
            ]
        ),
        ["file_path"],
        landed_at="max(landed_at)",
        refusal=f"max(verdict) FILTER (WHERE {IS_FILE_REJECTED})",
        records_read="count(record_no)",
        quarantined="count(record_no) FILTER (WHERE reject_reasons IS NOT NULL)",
    )
    file_stats, observation = observe_metrics(
        file_stats, spoiled="count_if(refusal IS NOT NULL AND records_read > 0)"
    )
    count_exprs = [
        f"if(refusal IS NULL, {column}, 0) AS {column}"
        for column in ("records_read", "quarantined")
    ]
    lineage_cols = [*_EXTRACT_KEY, "file_path", "batch_token", "landed_at"]
    file_stats = materialize(
        classify_files(file_stats).selectExpr(*lineage_cols, "refusal", *count_exprs)
    )

    rejected = file_stats.where("refusal IS NOT NULL").selectExpr(
        *partition_cols, "file_path", "refusal AS reason"
    )
    if observation.get["spoiled"]:
        rejected_paths = broadcast_if_small(rejected.select("file_path"))
        validated_by_entity = {
            entity: df.join(rejected_paths, "file_path", "left_anti")
            for entity, df in validated_by_entity.items()
        }
    loaded_dfs, audit, _rejected = run_concurrently(
        spark,
        lambda: map_concurrently(
            spark,
            validated_by_entity,
            lambda entity: _load_records(
                lake, entity, validated_by_entity[entity], file_stats
            ),
        ),
        lambda: lake.replace_partitions("audit/files", file_stats, partition_cols),
        lambda: lake.replace_partitions(
            "rejected/refused_files", rejected, partition_cols, covering=file_stats
        ),
    )
    date_filter = "true" if days is None else is_in("extract_date", days or [None])
    loaded = union_all(
        [
            empty_dataframe(
                spark, "entity string, extract_date date, updated_at timestamp"
            ),
            *loaded_dfs,
        ]
    )
    read_stats = summarize(
        audit.where(date_filter),
        partition_cols,
        file_count="count(*)",
        refused_files="count(refusal)",
        records_read="sum(records_read)",
        quarantined="sum(quarantined)",
    )
    load_stats = summarize(
        loaded.where(date_filter),
        partition_cols,
        loaded="count(*)",
        max_updated_at="max(updated_at)",
    )
    totals = read_stats.join(load_stats, partition_cols, "left").fillna(0)
    return totals.selectExpr(
        *read_stats.columns,
        "records_read - quarantined - loaded AS duplicates",
        "loaded",
        "max_updated_at",
    )


def _validate_latest_extracts(parts: DataFrame) -> dict[Entity, DataFrame]:
    """Parse the latest delivery of each extract once, and stage each entity's records with their validation results."""
    scratch = Lake.scratch(parts.sparkSession)
    latest_paths = newest(parts, _EXTRACT_KEY, _LANDING_ORDER).select("file_path")
    latest_parts = scratch.replace_table(
        "chosen", semi_join(parts, latest_paths), by=["entity"]
    )
    entities = [
        ENTITIES_BY_NAME[name] for name in scratch.partitions("chosen", "entity")
    ]
    validated_dfs = map_concurrently(
        scratch.spark,
        entities,
        lambda entity: stage(
            _parse_and_validate(filter_by_entity(latest_parts, entity), entity)
        ),
    )
    return dict(zip(entities, validated_dfs))


def _parse_and_validate(files: DataFrame, entity: Entity) -> DataFrame:
    """Return rows in the ``to_validated_rows`` schema, each with its file's ``verdict``.

    A file with no records yields a single row with a null ``record_no``.
    """
    file_cols = ["landed_at", "verdict"]
    if "file_text" in files.columns:
        return to_validated_rows(split_records(parse_files(files)), entity, file_cols)
    if entity.wire_form != "parquet":
        return _parse_and_validate(with_file_text(files), entity)
    parquet_files = files.selectExpr(
        "path", "file_path", "landed_at", "extract_date AS ingestion_date"
    )
    records = from_source_format(
        read_parquet_records(parquet_files, parquet_schema(entity)).select(
            "*", "record.*"
        ),
        entity,
    )
    return with_sql_columns(records, reject_reasons=reject_reasons(entity)).selectExpr(
        "ingestion_date",
        "file_path",
        "record_no",
        *file_cols,
        *entity.columns,
        "reject_reasons",
        "if(reject_reasons IS NULL, NULL, to_json(record)) AS record_text",
    )


def _load_records(
    lake: Lake, entity: Entity, validated: DataFrame, files: DataFrame
) -> DataFrame:
    """Load an entity's deduplicated valid records and quarantine invalid ones. Return the loaded rows for counting."""
    valid, invalid = split_accepted_rejected(
        validated.where("record_no IS NOT NULL").drop("landed_at", "verdict")
    )
    latest = newest(
        valid, ["ingestion_date", entity.key], ["updated_at", "file_path", "record_no"]
    )
    accepted = latest.selectExpr("ingestion_date", *entity.columns)
    rejected = invalid.drop(*entity.columns)
    ingestion_dates = files.where(f"entity = '{entity.name}'").selectExpr(
        "extract_date AS ingestion_date"
    )
    loaded, _quarantined = run_concurrently(
        lake.spark,
        lambda: lake.replace_partitions(
            entity.name, accepted, covering=ingestion_dates
        ),
        lambda: lake.replace_partitions(
            f"rejected/records/{entity.name}", rejected, covering=ingestion_dates
        ),
    )
    return loaded.selectExpr(
        f"'{entity.name}' AS entity", "ingestion_date AS extract_date", "updated_at"
    )


def _write_rejected_files(listing: DataFrame, lake: Lake) -> DataFrame:
    files = get_rejected_files(listing).select(
        "file_path", "reason", "landed_at", "size_bytes"
    )
    return lake.replace_table("rejected/misfiled", files)


def _read_json_records(raw: RawZone, lake: Lake, entity: Entity) -> DataFrame:
    """Return the records from an entity's JSON files, and record unreadable files in ``rejected/unreadable/``."""
    records = split_records(parse_files(get_text_extracts(raw.landing_files(), entity)))
    records = materialize(records.drop("record_text", "json_record"))
    unreadable = records.where("verdict = 'unreadable'").selectExpr(
        "file_path", "part", "landed_at", "size_bytes"
    )
    lake.replace_table(f"rejected/unreadable/{entity.name}", unreadable)
    return records.where("record_no IS NOT NULL")
