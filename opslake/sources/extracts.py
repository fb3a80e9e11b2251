"""Read extract files of any size using Spark's built-in readers and the entity's declared schema.

This is the fast path for reading the output of ``write_extract``. It fails on the first malformed record;
for files from external systems, use ``opslake.sources.as_emitted``.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from opslake.entities import ENTITIES, SOURCE_LINEAGE_COLUMNS, Entity
from opslake.functions.readings import TIME
from opslake.operators.frames import with_sql_columns
from opslake.sources.landing import NAME_PATTERN

_ENTITY_BY_TOKEN_AND_EXTENSION = {
    (entity.token, entity.extension): entity for entity in ENTITIES
}


def infer_entity(*paths: str) -> Entity:
    """Infer the entity from the extract file names."""
    entities = set()
    for file_name in (path.rstrip("/").rpartition("/")[2] for path in paths):
        parts = re.split("[_.]", file_name)
        if (
            not re.fullmatch(NAME_PATTERN, file_name)
            or (parts[2], parts[-1]) not in _ENTITY_BY_TOKEN_AND_EXTENSION
        ):
            raise ValueError(f"{file_name} is not the name of a known extract")
        entities.add(_ENTITY_BY_TOKEN_AND_EXTENSION[parts[2], parts[-1]])
    if len(entities) != 1:
        raise ValueError("give one or more extracts of a single entity")
    return entities.pop()


def read_declared_fields(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the declared fields and lineage columns of one entity's extracts, keeping the source field names.

    CSV and JSON values remain strings, preserving leading zeros and quoted numbers until
    ``from_source_format`` casts them.
    """
    entity = infer_entity(*paths)
    if entity.wire_form == "parquet":
        records_df = spark.read.schema(parquet_schema(entity)).parquet(*paths)
    elif entity.wire_form == "csv":
        reader = spark.read.schema(_text_schema(entity.wire_names)).option(
            "mode", "FAILFAST"
        )
        records_df = reader.csv(
            list(paths), header=True, enforceSchema=False, multiLine=True, escape='"'
        )
    else:
        records_df = _read_json(spark, entity, list(paths))
    return with_sql_columns(
        records_df.selectExpr(*entity.wire_names),
        ingestion_timestamp=TIME.from_text("ingestion_timestamp"),
    )


def parquet_schema(entity: Entity) -> str:
    """Return the DDL schema of a Parquet extract: typed fields with source names, plus string lineage columns."""
    fields_ddl = ", ".join(
        f"{field.wire} {field.reading.sql_type}" for field in entity.fields
    )
    return f"{fields_ddl}, {_text_schema(list(SOURCE_LINEAGE_COLUMNS))}"


def envelope_schema(entity: Entity) -> str:
    """Return the DDL schema of a JSON envelope: lineage header, ``record_count`` and the ``transactions`` array."""
    transactions_ddl = f"transactions array<struct<{_json_schema(entity)}>>"
    return f"{_text_schema(list(SOURCE_LINEAGE_COLUMNS))}, record_count bigint, {transactions_ddl}"


def _read_json(spark: SparkSession, entity: Entity, paths: list[str]) -> DataFrame:
    is_envelope = entity.wire_form == "envelope"
    reader = spark.read.schema(
        envelope_schema(entity) if is_envelope else _json_schema(entity)
    )
    records_df = reader.json(
        paths, multiLine=entity.wire_form != "ndjson", mode="FAILFAST"
    )
    if is_envelope:
        records_df = records_df.selectExpr("inline(transactions)")
    return records_df.selectExpr(
        *(f"string({name}) AS {name}" for name in entity.wire_names)
    )


def _json_schema(entity: Entity) -> str:
    """Return the DDL schema of a JSON record, using variants to accept both quoted and unquoted numbers.

    A numeric type would reject quoted numbers, and a string type makes Spark seek in the file for each unquoted one.
    """
    numeric_fields = {
        field.wire
        for field in entity.fields
        if field.reading.sql_type in ("bigint", "double")
    }
    return ", ".join(
        f"{name} {'variant' if name in numeric_fields else 'string'}"
        for name in entity.wire_names
    )


def _text_schema(column_names: list[str]) -> str:
    return ", ".join(f"{name} string" for name in column_names)
