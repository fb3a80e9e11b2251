"""Parse the text of extract files into records, tolerating schema drift and corrupt input.

A single pass handles CSV, JSON Lines, JSON arrays and JSON envelopes. Fields are resolved by name, so they can be
added, dropped or reordered, and neither a truncated line nor a corrupt file fails the read.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from opslake.entities import Entity
from opslake.functions.readings import WHOLE_NUMBER, is_blank
from opslake.functions.sql import first_matching_label, literal, literal_list
from opslake.functions.text_formats import (
    csv_fields,
    parse_json_document,
    json_fields,
    json_objects,
    parse_json_variant,
    split_nonblank_lines,
    strip_byte_order_mark,
)
from opslake.operators.canonical import reject_reasons
from opslake.operators.frames import with_sql_columns

IS_FILE_REJECTED = "(verdict IN ('unreadable', 'count_mismatch'))"

_ENVELOPE_SCHEMA = (
    "struct<batch_id: variant, record_count: variant, transactions: array<variant>>"
)


def parse_files(files: DataFrame) -> DataFrame:
    """Replace each extract's ``file_text`` with its parsed contents and run file-level validation.

    Adds ``lines`` and ``csv_header`` for line-delimited formats; ``objects`` for document formats;
    ``header_batch_id`` and ``declared_count`` for envelopes; and a ``verdict``: empty, unreadable,
    count_mismatch or ok.

    As a side effect, enables ``spark.sql.variant.allowDuplicateKeys`` so that duplicate JSON keys resolve to the
    last value. Spark only supports this as a session-wide setting.
    """
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    envelope_expr = """if(wire_form = 'records', concat('{"transactions":', file_text, '}'), file_text)"""
    file_contents = with_sql_columns(
        files,
        all_lines=f"""CASE wire_form
            WHEN 'csv' THEN {split_nonblank_lines(strip_byte_order_mark("file_text"))}
            WHEN 'ndjson' THEN {split_nonblank_lines("file_text")}
        END""",
        document=f"if(wire_form IN ('records', 'envelope'), {parse_json_document(envelope_expr, _ENVELOPE_SCHEMA)}, NULL)",
    )
    parsed_files = with_sql_columns(
        file_contents,
        csv_header=f"if(wire_form = 'csv', {csv_fields('get(all_lines, 0)')}, NULL)",
        lines="if(wire_form = 'csv', slice(all_lines, 2, array_size(all_lines)), all_lines)",
        objects=json_objects("document.transactions"),
        header_batch_id="nullif(string(document.batch_id), '')",
        declared_count=WHOLE_NUMBER.from_text("string(document.record_count)"),
    )
    verdict_rules = {
        "empty": is_blank("file_text"),
        "unreadable": "lines IS NULL AND objects IS NULL",
        "count_mismatch": "wire_form = 'envelope' AND declared_count IS DISTINCT FROM array_size(objects)",
    }
    return with_sql_columns(
        parsed_files, verdict=first_matching_label(verdict_rules, "ok")
    ).drop("file_text", "all_lines", "document")


def split_records(parsed_files: DataFrame) -> DataFrame:
    """Explode parsed files into one row per record. A file without records gets one row with a null ``record_no``.

    Adds ``record_no``, ``record_text``, ``json_record``, ``malformed`` and the parallel arrays ``field_names`` and
    ``field_values``. ``field_values`` is null for malformed lines.
    """
    items_expr = """coalesce(
        transform(lines, line -> struct(line, cast(NULL AS variant) AS object)),
        transform(objects, object -> struct(string(NULL) AS line, object)))"""
    exploded = parsed_files.selectExpr(
        "* EXCEPT (lines, objects)",
        f"posexplode_outer({items_expr}) AS (record_no, item)",
    )
    json_record_expr = (
        f"if(wire_form = 'ndjson', {parse_json_variant('item.line')}, item.object)"
    )
    parsed = with_sql_columns(
        with_sql_columns(exploded, json_record=json_record_expr),
        csv_values=f"if(wire_form = 'csv', {csv_fields('item.line')}, NULL)",
        json_values=f"if(wire_form = 'csv', NULL, {json_fields('json_record')})",
    )
    field_count_matches = "array_size(csv_values) = array_size(csv_header)"
    records = with_sql_columns(
        parsed,
        record_text="coalesce(item.line, to_json(item.object))",
        field_names="coalesce(csv_header, map_keys(json_values))",
        field_values=f"if({field_count_matches}, csv_values, map_values(json_values))",
    )
    flagged_records = with_sql_columns(
        records, malformed="record_no IS NOT NULL AND field_values IS NULL"
    )
    return flagged_records.drop("item", "csv_header", "csv_values", "json_values")


def parse_file_records(files: DataFrame) -> DataFrame:
    """Parse extract files into records, including malformed lines; see ``split_records``."""
    return split_records(parse_files(files)).where("record_no IS NOT NULL")


def field_value(wire_name: str) -> str:
    """Return a SQL expression for a record's field as a string; null if the field is missing."""
    return (
        f"get(field_values, int(array_position(field_names, {literal(wire_name)})) - 1)"
    )


def field_text(wire_name: str) -> str:
    """Return the ``field_value`` expression with empty strings converted to null."""
    return f"nullif({field_value(wire_name)}, '')"


def to_text_columns(
    records: DataFrame, entity: Entity, keep: Iterable[str]
) -> DataFrame:
    """Select the ``keep`` columns, then the entity's fields as raw strings under their canonical names."""
    return records.selectExpr(
        *keep, *(f"{field_text(field.wire)} AS {field.name}" for field in entity.fields)
    )


def to_canonical_rows(
    records: DataFrame, entity: Entity, keep: Iterable[str]
) -> DataFrame:
    """Select the ``keep`` columns, then the entity's typed canonical columns."""
    parse_exprs = {
        field.name: field.reading.from_text(field.name) for field in entity.fields
    }
    return with_sql_columns(to_text_columns(records, entity, keep), **parse_exprs)


def to_validated_rows(
    records: DataFrame, entity: Entity, keep: Iterable[str] = ()
) -> DataFrame:
    """Return canonical rows with their file position and ``reject_reasons``. Rejected rows keep their raw text."""
    metadata_columns = ["ingestion_date", "file_path", "record_no", *keep]
    renamed_records = records.withColumnRenamed("extract_date", "ingestion_date")
    canonical_rows = to_canonical_rows(
        renamed_records, entity, [*metadata_columns, "record_text", "malformed"]
    )
    validated_rows = with_sql_columns(
        canonical_rows,
        reject_reasons=f"if(malformed, 'malformed', {reject_reasons(entity)})",
    )
    rejected_text_expr = "if(reject_reasons IS NULL, NULL, record_text) AS record_text"
    return validated_rows.selectExpr(
        *metadata_columns, *entity.columns, "reject_reasons", rejected_text_expr
    )


def residual_fields(entity: Entity) -> str:
    """Return a SQL expression for a JSON record's undeclared fields, as a map from name to string value."""
    fields_expr = "from_json(if(malformed, NULL, record_text), 'map<string, string>')"
    return f"map_filter({fields_expr}, (name, value) -> name NOT IN ({literal_list(entity.wire_names)}))"
