"""Validate one ingestion date of a lake using only its stored files."""

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Row

from opslake.entities import AIRCRAFT, BOOKINGS, ENTITIES, FEEDBACK, FLIGHTS, Entity
from opslake.functions.sql import struct_array, literal, quoted
from opslake.functions.text_formats import csv_fields
from opslake.operators.frames import (
    with_sql_columns,
    empty_dataframe,
    summarize,
    union_all,
)
from opslake.operators.joins import lookup_join, with_membership_flag
from opslake.plans.integrity import FLIGHT_RULES, validate
from opslake.plans.lake_upkeep import (
    LAKE_FORMATS,
    partition_path,
    read_manifest,
    require_format,
)
from opslake.runtime import map_concurrently
from opslake.sinks.lake import Lake
from opslake.sources.files import list_files
from opslake.sources.foreign_parquet import read_parquet_columns


def validate_lake(
    lake: Lake, ingestion_date: date, output_format: str = "parquet"
) -> DataFrame:
    """Return a pass/fail result per rule: columns, manifest counts, update times, keys, foreign keys and invariants.

    Raises if the manifest or a partition is missing. A failed rule does not raise or stop the other checks:
    columns are resolved by name, and columns missing from a file are read as null. The lake is not modified.
    """
    require_format(output_format)
    manifest = read_manifest(lake, ingestion_date)
    partition_dirs = {
        entity: partition_path(lake, entity, ingestion_date) for entity in ENTITIES
    }
    missing = [
        entity.name
        for entity, path in partition_dirs.items()
        if not lake.storage.exists(path)
    ]
    if missing := missing + ([] if manifest else ["the batch manifest"]):
        raise FileNotFoundError(
            f"absent from {lake.root} for {ingestion_date}: {', '.join(missing)}"
        )

    layouts = _get_column_layouts(lake, list(partition_dirs.values()), output_format)

    def read_partition(entity: Entity) -> DataFrame:
        layout_dfs = [
            _read(lake, entity, partition_dirs[entity], output_format, layout)
            for layout in layouts[entity.name]
        ]
        return union_all([empty_dataframe(lake.spark, entity.schema), *layout_dfs])

    tables = dict(zip(ENTITIES, map_concurrently(lake.spark, ENTITIES, read_partition)))
    table_results_df = union_all(
        _evaluate_table_rules(
            tables, entity, [layout.names for layout in layouts[entity.name]], manifest
        )
        for entity in ENTITIES
    )
    return validate(tables).union(
        table_results_df.selectExpr(
            "rule_name", "checked", "violations", "violations = 0"
        )
    )


def _get_column_layouts(
    lake: Lake, partition_dirs: list[str], output_format: str
) -> dict[str, list[Row]]:
    """Return each entity's distinct lists of column ``names``, with file ``paths`` only if it has multiple layouts."""
    if output_format == "csv":
        lines_df = lake.spark.read.text(partition_dirs).where(
            "_metadata.file_block_start = 0"
        )
        path_expr = "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path"
        numbered_df = lines_df.selectExpr(
            path_expr, "value", "monotonically_increasing_id() AS line"
        )
        headers_df = summarize(numbered_df, ["path"], header="min_by(value, line)")
        files_df = headers_df.selectExpr("path", f"{csv_fields('header')} AS names")
    else:
        columns_df = read_parquet_columns(
            list_files(lake.spark, partition_dirs, spread_levels=0)
        )
        files_df = summarize(
            columns_df,
            ["path"],
            names="sort_array(collect_list(struct(position, name))).name",
        )
    entity_files_df = files_df.selectExpr("*", "split_part(path, '/', -3) AS entity")
    grouped_df = summarize(
        entity_files_df, ["entity", "names"], paths="collect_list(path)"
    )
    layouts = with_sql_columns(
        grouped_df, paths="if(count(*) OVER (PARTITION BY entity) > 1, paths, NULL)"
    ).collect()
    return {
        entity.name: [layout for layout in layouts if layout.entity == entity.name]
        for entity in ENTITIES
    }


def _read(
    lake: Lake, entity: Entity, partition_dir: str, output_format: str, layout: Row
) -> DataFrame:
    sql_types = {field.name: field.reading.sql_type for field in entity.fields}
    reader = lake.spark.read.schema(
        ", ".join(
            f"{quoted(name)} {sql_types.get(name, 'string')}" for name in layout.names
        )
    )
    df = reader.options(**LAKE_FORMATS[output_format]).load(
        layout.paths or partition_dir, output_format
    )
    select_exprs = (
        name if name in layout.names else f"cast(NULL AS {sql_type}) AS {name}"
        for name, sql_type in sql_types.items()
    )
    return df.selectExpr(*select_exprs)


def _evaluate_table_rules(
    tables: Mapping[Entity, DataFrame],
    entity: Entity,
    layouts: list[list[str]],
    manifest: Mapping[str, Any],
) -> DataFrame:
    """Count violations of the rules that can be evaluated in a single pass over an entity's rows."""
    df = tables[entity]
    expected_count = int(manifest["row_counts"].get(entity.name, 0))
    rules = {
        f"columns:{entity.name}": (
            "0L" if all(names == entity.columns for names in layouts) else "count(*)"
        ),
        f"manifest:{entity.name}": f"abs(count(*) - {expected_count})",
        f"watermark:{entity.name}": "count_if(updated_at < created_at)",
    }
    if entity is FLIGHTS:
        flights_df = df.join(
            summarize(tables[BOOKINGS], ["flight_id"], bookings="count(*)"),
            "flight_id",
            "left",
        )
        df = lookup_join(
            flights_df,
            summarize(tables[AIRCRAFT], ["aircraft_id"], capacity="max(capacity)"),
            "aircraft_id",
        )
        rules["cancelled_without_reason"] = (
            f"count_if({FLIGHT_RULES['cancelled_without_reason']})"
        )
        rules["over_capacity"] = "count_if(coalesce(bookings, 0) > capacity)"
    if entity is FEEDBACK:
        df = with_membership_flag(
            df,
            "is_booked",
            tables[BOOKINGS].select("booking_id", "customer_id", "flight_id"),
        )
        rules["feedback_without_booking"] = "count_if(NOT is_booked)"
    results_expr = struct_array(
        {"rule_name": literal(name), "violations": count_expr}
        for name, count_expr in rules.items()
    )
    return df.selectExpr(
        "count(*) AS checked", f"{results_expr} AS verdicts"
    ).selectExpr("checked", "inline(verdicts)")
