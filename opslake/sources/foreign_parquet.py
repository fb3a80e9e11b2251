"""Read Parquet extracts written by external systems.

Spark's built-in reader rejects two types that pandas commonly writes: nanosecond timestamps and the null type used
for all-null columns. These files are decoded with Arrow instead, in batches on the executors.
"""

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import DataType, StructType

from opslake.operators.frames import to_struct_type, summarize
from opslake.sources.files import open_file, repartition_files

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DECODE_ERRORS = (pa.ArrowInvalid, pa.ArrowNotImplementedError, pa.ArrowTypeError)


def read_parquet_columns(files_df: DataFrame) -> DataFrame:
    """Return one row per column of each readable file, with its ``path``, ``position``, ``name`` and Spark ``type``."""
    return repartition_files(files_df.select("path")).mapInArrow(
        _read_column_metadata, "path string, position long, name string, type string"
    )


def infer_merged_schema(files_df: DataFrame) -> StructType:
    """Merge the schemas of all files, widening conflicting column types to a common type."""
    columns_df = summarize(
        read_parquet_columns(files_df),
        ["name"],
        position="min(position)",
        types="collect_set(type)",
    )
    schema = StructType()
    for column in sorted(
        columns_df.collect(), key=lambda column: (column.position, column.name)
    ):
        types = set(column.types) - {"void"}
        common_type = (
            types.pop()
            if len(types) == 1
            else "double" if types == {"bigint", "double"} else "string"
        )
        schema.add(column.name, DataType.fromDDL(common_type))
    return schema


def read_parquet_records(files_df: DataFrame, schema: StructType | str) -> DataFrame:
    """Expand each file into one row per record, adding ``verdict`` (the read status), ``record_no`` and ``record``.

    ``record`` is a struct matching ``schema``; fields missing from the file are null. An empty or unreadable file
    yields one row with the corresponding status and a null record.
    """
    record_type = to_arrow_type(to_struct_type(schema))

    def build_output_batch(
        file_row: pa.RecordBatch,
        status: str,
        record_numbers: pa.Array,
        records: pa.Array,
    ) -> pa.RecordBatch:
        repeated_columns = [
            pa.repeat(value, len(records))
            for value in (*(column[0] for column in file_row.columns), status)
        ]
        column_names = [*file_row.column_names, "verdict", "record_no", "record"]
        return pa.record_batch(
            [*repeated_columns, record_numbers.cast(pa.int32()), records], column_names
        )

    def decode_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_row in (
            batch.slice(row_index, 1)
            for batch in batches
            for row_index in range(len(batch))
        ):
            record_count, status = 0, "empty"
            try:
                for records in _read_record_batches(
                    file_row["path"][0].as_py(), record_type
                ):
                    yield build_output_batch(
                        file_row,
                        "ok",
                        pa.arange(record_count, record_count + len(records)),
                        records,
                    )
                    record_count, status = record_count + len(records), "ok"
            except _DECODE_ERRORS:
                status = "unreadable"
            if status != "ok":
                yield build_output_batch(
                    file_row, status, pa.nulls(1), pa.nulls(1, record_type)
                )

    output_schema = StructType(
        [*files_df.schema, *to_struct_type("verdict string, record_no int")]
    ).add("record", to_struct_type(schema))
    return repartition_files(files_df).mapInArrow(decode_files, output_schema)


def _read_record_batches(path: str, record_type: pa.StructType) -> Iterator[pa.Array]:
    def cast_column(batch: pa.RecordBatch, field: pa.Field) -> pa.Array:
        column = (
            batch[field.name]
            if field.name in batch.column_names
            else pa.nulls(len(batch))
        )
        if pa.types.is_timestamp(column.type):
            # Truncating timestamps to microseconds is the only lossy cast allowed.
            column = column.cast(pa.timestamp("us", "UTC"), safe=False)
        return column.cast(field.type)

    with open_file(path) as file:
        for batch in pq.ParquetFile(file).iter_batches() if file.size() else ():
            yield pa.StructArray.from_arrays(
                [cast_column(batch, field) for field in record_type], type=record_type
            )


def _read_column_metadata(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_file(path) as file:
            try:
                schema = pq.read_schema(file)
            except _DECODE_ERRORS:
                continue
        if names := schema.names:
            columns = [
                [path] * len(names),
                range(len(names)),
                names,
                map(_to_spark_type, schema.types),
            ]
            yield pa.record_batch(
                list(map(pa.array, columns)), ["path", "position", "name", "type"]
            )


def _to_spark_type(arrow_type: pa.DataType) -> str:
    widening_rules = {
        "bigint": pa.types.is_integer,
        "double": pa.types.is_floating,
        "timestamp": pa.types.is_timestamp,
    }
    matching_types = [
        spark_type
        for spark_type, matches in widening_rules.items()
        if matches(arrow_type)
    ]
    return (
        matching_types[0]
        if matching_types
        else from_arrow_type(arrow_type).simpleString()
    )
