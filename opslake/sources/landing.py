"""Discover and classify extract files in a landing zone by path.

Extract paths follow ``<system code>/extract_date=<YYYY-MM-DD>/SITE_SYS_TOKEN_YYYYMMDD_BATCH.ext``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from opslake.entities import ENTITIES, Entity
from opslake.functions.dates import utc_timestamp
from opslake.functions.readings import DAY, TIME
from opslake.functions.sql import first_matching_label, map_value, is_in
from opslake.operators.frames import (
    to_struct_type,
    with_sql_columns,
    summarize,
    filter_without_pushdown,
)
from opslake.runtime import stage
from opslake.sources.files import list_files, with_file_text
from opslake.sources.raw import LISTING_SCHEMA, MANIFEST_SCHEMA

# File naming convention: site, system, dataset token, date, batch token and extension.
NAME_PATTERN = r"[A-Z0-9]+_[A-Z]+_[A-Z]+_[0-9]{8}_[A-Z0-9]+\.(?:csv|json|jsonl|parquet)"
SYSTEM_MANIFEST = "_extract_manifest.json"
FOLDER_DATE = r"try_cast(regexp_extract(file_path, r'extract_date=(\d{4}-\d\d-\d\d)/[^/]*$', 1) AS date)"

_MANIFEST_JSON_SCHEMA = """
    source_system string, source_system_code string, extract_date date, extract_mode string, batch_id string,
    ingestion_timestamp string, files array<struct<entity string, format string, file_name string, row_count long>>"""


@dataclass(frozen=True)
class FileName:
    """SQL expressions for the components of a file name column. Only meaningful for well-formed names."""

    column: str

    @property
    def is_well_formed(self) -> str:
        return rf"({self.column} RLIKE r'^{NAME_PATTERN}\z')"

    @property
    def site(self) -> str:
        return self._part(1)

    @property
    def system(self) -> str:
        return self._part(2)

    @property
    def token(self) -> str:
        return self._part(3)

    @property
    def date_digits(self) -> str:
        return self._part(4)

    @property
    def extract_date(self) -> str:
        return DAY.from_text(
            f"regexp_replace({self.date_digits}, '^(....)(..)', '$1-$2-')"
        )

    @property
    def batch_token(self) -> str:
        return f"substring_index({self._part(5)}, '.', 1)"

    @property
    def extension(self) -> str:
        return f"substring_index({self.column}, '.', -1)"

    def _part(self, position: int) -> str:
        return f"split_part({self.column}, '_', {position})"


def due_at(date_expr: str, system_code: str) -> str:
    """Return a SQL expression for a source system's delivery deadline on the given date."""
    due_seconds = {
        entity.system.code: entity.system.due.hour * 3600
        + entity.system.due.minute * 60
        for entity in ENTITIES
    }
    return utc_timestamp(date_expr, map_value(system_code, due_seconds))


def scan_landing_zone(spark: SparkSession, root: str) -> DataFrame:
    """List a landing directory in the ``landing_files`` layout, with each file's ``path`` instead of its text.

    A multipart extract gets one summary row with a null ``path``, plus one row per ``part``.
    """
    files = with_sql_columns(
        stage(list_files(spark, [root])),
        file_path=f"regexp_replace(path, r'(/{NAME_PATTERN})/part-[^/]*$', '$1')",
    )
    files = with_sql_columns(
        files, part="if(path = file_path, NULL, substring_index(path, '/', -1))"
    )
    part_files = files.where("part IS NOT NULL")
    multipart_extracts = summarize(
        part_files,
        ["file_path"],
        landed_at="max(landed_at)",
        size_bytes="sum(size_bytes)",
    )
    return files.unionByName(multipart_extracts, allowMissingColumns=True)


def with_extract_texts(scanned_files: DataFrame) -> DataFrame:
    """Build the ``landing_files`` table from ``scan_landing_zone`` output by loading the text extracts."""
    is_text = f"path IS NOT NULL AND file_path RLIKE r'/{NAME_PATTERN}$' AND NOT endswith(file_path, '.parquet')"
    listing = with_file_text(scanned_files.where(is_text)).unionByName(
        scanned_files.where(f"NOT ({is_text})"), allowMissingColumns=True
    )
    return listing.select(to_struct_type(LISTING_SCHEMA).names)


def read_manifests(scanned_files: DataFrame) -> DataFrame:
    """Parse the system manifests into the ``extract_manifests`` schema. Unreadable manifests get a null date."""
    manifest_texts = with_file_text(
        scanned_files.where(f"endswith(path, '/{SYSTEM_MANIFEST}')").select("path")
    )
    manifests = with_sql_columns(
        with_sql_columns(
            manifest_texts, manifest=f"from_json(file_text, '{_MANIFEST_JSON_SCHEMA}')"
        ).select("path", "manifest.*"),
        manifest_path="path",
        ingestion_timestamp=TIME.from_text("ingestion_timestamp"),
        declared_files="transform(files, f -> struct(f.entity, f.format AS file_format, f.file_name, f.row_count))",
    )
    return manifests.select(to_struct_type(MANIFEST_SCHEMA).names)


def classify_files(listing: DataFrame) -> DataFrame:
    """Add metadata parsed from each file path, and a rejection ``reason`` (null for valid extracts).

    Manifests and marker files, whose names start with an underscore, are excluded.
    """
    name = FileName("file_name")
    data_files = with_sql_columns(
        listing, file_name="substring_index(file_path, '/', -1)"
    ).where("NOT startswith(file_name, '_')")
    file_metadata = with_sql_columns(
        data_files,
        site=name.site,
        system_code=map_value(
            name.token, {entity.token: entity.system.code for entity in ENTITIES}
        ),
        entity=map_value(
            name.token, {entity.token: entity.name for entity in ENTITIES}
        ),
        extract_date=name.extract_date,
        batch_token=name.batch_token,
        file_format=map_value(
            name.token, {entity.token: entity.extension for entity in ENTITIES}
        ),
        wire_form=map_value(
            name.token, {entity.token: entity.wire_form for entity in ENTITIES}
        ),
    )
    expected_suffix = (
        "concat('/', system_code, '/extract_date=', extract_date, '/', file_name)"
    )
    rejection_rules = {
        "bad_name": f"NOT {name.is_well_formed}",
        "unknown_token": "entity IS NULL",
        "wrong_system": f"{name.system} != upper(system_code)",
        "wrong_format": f"{name.extension} != file_format",
        "bad_date": "extract_date IS NULL",
        "wrong_folder": f"NOT endswith(concat('/', file_path), {expected_suffix})",
    }
    return with_sql_columns(file_metadata, reason=first_matching_label(rejection_rules))


def get_extract_files(listing: DataFrame) -> DataFrame:
    """Return one row per extract whose name, format and directory follow the convention."""
    return _filter_valid_files(listing.where("part IS NULL"))


def get_rejected_files(listing: DataFrame) -> DataFrame:
    """Return the files that fail path validation, each with its rejection ``reason``."""
    return filter_without_pushdown(
        classify_files(listing.where("part IS NULL")), "reason IS NOT NULL"
    )


def get_extract_parts(scanned_files: DataFrame) -> DataFrame:
    """Return the physical data files of a scanned landing zone: single-file extracts and part files."""
    return _filter_valid_files(scanned_files.where("path IS NOT NULL"))


def get_text_extracts(listing: DataFrame, entity: Entity | None = None) -> DataFrame:
    """Return the extracts and part files that have ``file_text``, optionally filtered to one entity."""
    files = _filter_valid_files(listing.where("file_text IS NOT NULL"))
    return files if entity is None else filter_by_entity(files, entity)


def filter_by_entity(files: DataFrame, entity: Entity) -> DataFrame:
    """Filter to one entity's files. A literal ``wire_form`` lets Spark prune the other parsers from the plan."""
    return with_sql_columns(
        files.where(f"entity = '{entity.name}'"), wire_form=f"'{entity.wire_form}'"
    )


def filter_by_extract_dates(
    listing: DataFrame, dates: Sequence[date] | None
) -> DataFrame:
    """Filter to the files in the given extract date partitions; None keeps all files."""
    return (
        listing if dates is None else listing.where(is_in(FOLDER_DATE, dates or [None]))
    )


def _filter_valid_files(listing: DataFrame) -> DataFrame:
    return filter_without_pushdown(classify_files(listing), "reason IS NULL").drop(
        "reason"
    )
