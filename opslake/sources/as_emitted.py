"""Read extracts as the source emitted them, preserving source field names, raw values and undeclared fields."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from opslake.entities import ENTITIES, Entity
from opslake.functions.readings import WHOLE_NUMBER
from opslake.functions.sql import literal, map_value, quoted
from opslake.functions.text_formats import plain_digits
from opslake.operators.frames import (
    to_struct_type,
    with_sql_columns,
    unpivot,
    summarize,
    union_all,
)
from opslake.runtime import map_concurrently, stage
from opslake.sources.extracts import infer_entity, parquet_schema
from opslake.sources.files import list_files, with_file_text
from opslake.sources.foreign_parquet import infer_merged_schema, read_parquet_records
from opslake.sources.records import (
    field_text,
    field_value,
    parse_file_records,
    parse_files,
    split_records,
)
from opslake.storage import Storage


def read_extract(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one entity's extracts, with a column for every field present, including lineage fields.

    CSV and JSON values remain strings, preserving leading zeros and quoted numbers until ``from_source_format``
    casts them. Malformed lines are dropped, and empty extracts return the declared columns. Raises ``ValueError``
    if a file's name, extension or content does not match a known extract.
    """
    entity = infer_entity(*paths)
    if missing_paths := [path for path in paths if not Storage(spark).exists(path)]:
        raise FileNotFoundError(f"no extract at {', '.join(missing_paths)}")
    files_df = list_files(spark, paths, spread_levels=0).where(
        "NOT startswith(substring_index(path, '/', -1), '_')"
    )

    if entity.wire_form == "parquet":
        files_df = stage(files_df)
        records_df = stage(
            read_parquet_records(
                files_df, infer_merged_schema(files_df) or parquet_schema(entity)
            )
        )
        select_exprs = ["record.*"]
    else:
        parsed_df = split_records(
            parse_files(
                with_sql_columns(
                    with_file_text(files_df), wire_form=literal(entity.wire_form)
                )
            )
        )
        records_df = stage(
            parsed_df.select(
                "path", "verdict", "record_no", "field_names", "field_values"
            )
        )
        build_field_expr = field_text if entity.wire_form == "csv" else field_value
        select_exprs = [
            f"{build_field_expr(name)} AS {quoted(name)}"
            for name in _field_names(records_df, entity)
        ]
        records_df = records_df.where("record_no IS NULL OR field_values IS NOT NULL")

    if (
        unreadable_file := records_df.where("verdict = 'unreadable'")
        .select("path")
        .first()
    ):
        raise ValueError(
            f"{unreadable_file.path} does not have the shape of a {entity.name} extract"
        )
    return records_df.where("record_no IS NOT NULL").selectExpr(*select_exprs)


def unpivot_extract_fields(
    text_files_df: DataFrame, parquet_files_df: DataFrame
) -> DataFrame:
    """Unpivot text extracts (from ``file_text``) and Parquet extracts (from ``path``) to one row per non-null field.

    Each row has the file's ``entity`` and ``extract_date``, the ``record_id``, the source ``field_name`` and its
    ``lake_name``. Values sent as numbers or timestamps go in ``number_value`` or ``time_value``, others in ``text_value``.
    """
    parquet_entities = [entity for entity in ENTITIES if entity.wire_form == "parquet"]
    parquet_field_dfs = map_concurrently(
        text_files_df.sparkSession,
        parquet_entities,
        lambda entity: _unpivot_parquet_fields(parquet_files_df, entity),
    )
    lake_name_expr = _entity_case_expr(
        lambda entity: map_value(
            "field_name", {field.wire: field.name for field in entity.fields}
        )
    )
    fields_df = union_all([_unpivot_text_fields(text_files_df), *parquet_field_dfs])
    return fields_df.where(
        "text_value IS NOT NULL OR number_value IS NOT NULL OR time_value IS NOT NULL"
    ).selectExpr(
        "entity",
        "extract_date",
        "record_id",
        "field_name",
        f"coalesce({lake_name_expr}, field_name) AS lake_name",
        "text_value",
        "number_value",
        "time_value",
    )


def _field_names(records_df: DataFrame, entity: Entity) -> list[str]:
    """Return the declared fields present in the data in schema order, then undeclared fields sorted by name."""
    field_names_df = records_df.select("field_names").distinct()
    observed_names = {
        name
        for (name,) in field_names_df.selectExpr("explode(field_names)")
        .distinct()
        .collect()
    }
    declared_names = [
        name
        for name in entity.wire_names
        if name in observed_names or not observed_names
    ]
    return declared_names + sorted(observed_names - set(declared_names))


def _entity_case_expr(build_expr: Callable[[Entity], str]) -> str:
    return f"CASE entity {' '.join(f'WHEN {literal(entity.name)} THEN {build_expr(entity)}' for entity in ENTITIES)} END"


def _unpivot_text_fields(text_files_df: DataFrame) -> DataFrame:
    records_df = with_sql_columns(
        parse_file_records(text_files_df),
        id_text=_entity_case_expr(lambda entity: field_text(entity.fields[0].wire)),
    )
    records_with_id_df = with_sql_columns(
        records_df,
        record_id=WHOLE_NUMBER.from_text("id_text"),
        sent_values="map_values(try_variant_get(json_record, '$', 'map<string, variant>'))",
    )
    fields_df = with_sql_columns(
        records_with_id_df.selectExpr(
            "*", "posexplode_outer(field_values) AS (place, text)"
        ),
        is_number="schema_of_variant(get(sent_values, place)) RLIKE '^(BIGINT|DOUBLE|DECIMAL)'",
    )
    return fields_df.selectExpr(
        "entity",
        "extract_date",
        "record_id",
        "get(field_names, place) AS field_name",
        "if(is_number OR (wire_form = 'csv' AND text = ''), NULL, text) AS text_value",
        "if(is_number, double(text), NULL) AS number_value",
        "timestamp(NULL) AS time_value",
    )


def _unpivot_parquet_fields(files_df: DataFrame, entity: Entity) -> DataFrame:
    files_df = files_df.where(f"entity = '{entity.name}'").select(
        "entity", "extract_date", "path"
    )
    schema = infer_merged_schema(files_df) or to_struct_type(parquet_schema(entity))
    field_types = {field.name: field.dataType.typeName() for field in schema}

    def build_field_exprs(name: str) -> dict[str, str]:
        field_expr = f"record.{quoted(name)}"
        null_exprs = {
            "text_value": "string(NULL)",
            "number_value": "double(NULL)",
            "time_value": "timestamp(NULL)",
        }
        if field_types[name] in ("long", "double", "decimal"):
            value_exprs = {"number_value": f"double({field_expr})"}
        elif field_types[name] == "timestamp":
            value_exprs = {"time_value": field_expr}
        else:
            value_exprs = {
                "text_value": f"{'to_json' if field_types[name] in ('array', 'map', 'struct') else 'string'}({field_expr})"
            }
        return {"field_name": literal(name)} | null_exprs | value_exprs

    id_field = entity.fields[0].wire
    raw_id_expr = f"record.{id_field}" if id_field in field_types else "NULL"
    id_text_expr = (
        plain_digits(raw_id_expr)
        if field_types.get(id_field) == "double"
        else f"string({raw_id_expr})"
    )
    records_df = with_sql_columns(
        read_parquet_records(files_df, schema),
        record_id=WHOLE_NUMBER.from_text(id_text_expr),
    )
    return unpivot(
        records_df,
        ["entity", "extract_date", "record_id"],
        map(build_field_exprs, field_types),
    )
