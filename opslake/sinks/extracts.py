"""Write canonical rows as extracts in their source system's format."""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from opslake.entities import Entity, System
from opslake.functions.dates import ISO_TIMESTAMP
from opslake.functions.sql import literal, quoted
from opslake.functions.text_formats import json_number, plain_digits
from opslake.operators.canonical import to_source_format
from opslake.operators.frames import with_sql_columns
from opslake.runtime import observe_metrics
from opslake.sinks.lake import LOSSLESS_CSV, build_overwrite_writer

# A single task builds or reads each JSON document, so array and envelope extracts are split into chunks of this size.
RECORDS_PER_DOCUMENT = 5_000
# Line-delimited formats are also split, because landing zone consumers read each file in full.
RECORDS_PER_TEXT_FILE = 100_000

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": ISO_TIMESTAMP,
    "timeZone": "UTC",
}
_ROW_FORMATS = {
    "parquet": ("parquet", {}),
    "csv": ("csv", {**LOSSLESS_CSV, "maxRecordsPerFile": RECORDS_PER_TEXT_FILE}),
    "ndjson": ("json", {**_JSON_OPTIONS, "maxRecordsPerFile": RECORDS_PER_TEXT_FILE}),
}


@dataclass(frozen=True)
class Batch:
    """A batch of extracts for one site and date."""

    site: str
    day: date

    @property
    def token(self) -> str:
        """Deterministic hash of site and day, so that a rerun overwrites its files instead of duplicating them."""
        return (
            hashlib.sha256(f"{self.site}|{self.day}".encode()).hexdigest()[:8].upper()
        )

    @property
    def batch_id(self) -> str:
        return f"RUN{self.day:%Y%m%d}-{self.token}"

    def folder(self, system: System) -> str:
        return f"{system.code}/extract_date={self.day}"

    def file_name(self, entity: Entity) -> str:
        prefix = f"{self.site}_{entity.system.code.upper()}"
        return (
            f"{prefix}_{entity.token}_{self.day:%Y%m%d}_{self.token}.{entity.extension}"
        )

    def file_path(self, entity: Entity) -> str:
        return f"{self.folder(entity.system)}/{self.file_name(entity)}"

    def lineage(self, entity: Entity) -> dict[str, str]:
        return {
            "source_system": entity.system.name,
            "ingestion_timestamp": entity.system.due_on(self.day).isoformat(),
            "batch_id": self.batch_id,
            "file_name": self.file_name(entity),
        }


def write_extract(rows: DataFrame, entity: Entity, batch: Batch, root: str) -> int:
    """Write canonical rows, one per id, in the entity's wire format and return the row count.

    The output is a directory with the extract's file name, containing part files written in parallel.
    An empty extract still has its header line, schema, empty array or envelope.
    """
    path = f"{root}/{batch.file_path(entity)}"
    lineage = {name: literal(value) for name, value in batch.lineage(entity).items()}
    records = to_source_format(rows, entity)

    if entity.wire_form in ("records", "envelope"):
        observed_records, observation = observe_metrics(records, row_count="count(*)")
        write_documents(
            pack_within_partitions(observed_records, entity, lineage), entity, path
        )
        if not observation.get["row_count"]:
            write_documents(
                pack_envelopes(records.where("false"), entity, [], lineage),
                entity,
                path,
            )
        return observation.get["row_count"]

    if entity.wire_form != "parquet":
        records = _format_doubles(
            plain_digits if entity.wire_form == "csv" else json_number, records
        )
    records, observation = observe_metrics(
        with_sql_columns(records, **lineage), row_count="count(*)"
    )
    file_format, options = _ROW_FORMATS[entity.wire_form]
    build_overwrite_writer(records).options(**options).save(path, file_format)
    return observation.get["row_count"]


def pack_envelopes(
    records: DataFrame, entity: Entity, by: Sequence[str], lineage: Mapping[str, str]
) -> DataFrame:
    """Pack each group of wire-format records, ordered by id, into one row: a header and its ``transactions``.

    The caller must keep the groups small. ``lineage`` holds SQL expressions over the ``by`` columns, which are
    added to every record and to the header.
    """
    with_lineage = with_sql_columns(_format_doubles(json_number, records), **lineage)
    record = F.struct(*(column for column in with_lineage.columns if column not in by))
    key = entity.fields[0].wire
    packed = with_sql_columns(
        with_lineage.groupBy(*by).agg(F.collect_list(record).alias("unsorted")),
        transactions=f"array_sort(unsorted, (a, b) -> int(a.{key} > b.{key}) - int(a.{key} < b.{key}))",
    )
    header = (f"{value} AS {name}" for name, value in lineage.items())
    return packed.selectExpr(
        *by, *header, "array_size(transactions) AS record_count", "transactions"
    )


def pack_within_partitions(
    records: DataFrame, entity: Entity, lineage: Mapping[str, str]
) -> DataFrame:
    """Like ``pack_envelopes``, but chunk records into documents within each partition to avoid a shuffle."""
    double_columns = {name for name, dtype in records.dtypes if dtype == "double"}
    field_exprs = {name: f"record.{quoted(name)}" for name in records.columns}
    field_exprs |= {
        name: json_number(field_exprs[name]) for name in double_columns
    } | dict(lineage)
    struct_args = ", ".join(
        f"{literal(name)}, {value}" for name, value in field_exprs.items()
    )
    return _chunk_records(
        records, entity.fields[0].wire, RECORDS_PER_DOCUMENT
    ).selectExpr(
        *(f"{value} AS {name}" for name, value in lineage.items()),
        "array_size(records) AS record_count",
        f"transform(records, record -> named_struct({struct_args})) AS transactions",
    )


def write_documents(
    envelopes: DataFrame, entity: Entity, path: str, by: Sequence[str] = ()
) -> None:
    """Write each envelope, or just its record array, to a separate file using dynamic partition overwrite."""
    if entity.wire_form == "envelope":
        writer = (
            build_overwrite_writer(envelopes).format("json").options(**_JSON_OPTIONS)
        )
    else:
        writer = build_overwrite_writer(
            envelopes.select(*by, F.to_json("transactions", _JSON_OPTIONS))
        ).format("text")
    writer.options(maxRecordsPerFile=1, partitionOverwriteMode="dynamic").partitionBy(
        *by
    ).save(path)


def _chunk_records(records: DataFrame, key: str, size: int) -> DataFrame:
    """Split each partition into ``records`` arrays of up to ``size`` rows, each sorted by ``key``."""
    empty_table = to_arrow_schema(records.schema).empty_table()

    def pack_chunk(chunk: pa.Table) -> pa.RecordBatch:
        columns = [column.combine_chunks() for column in chunk.sort_by(key).columns]
        structs = pa.StructArray.from_arrays(columns, fields=list(chunk.schema))
        return pa.record_batch(
            {"records": pa.ListArray.from_arrays([0, len(structs)], structs)}
        )

    def chunk_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = empty_table
        for batch in batches:
            buffer = pa.Table.from_batches(
                [*buffer.to_batches(), batch] if len(buffer) else [batch]
            )
            while len(buffer) > size:
                yield pack_chunk(buffer[:size])
                buffer = buffer[size:]
        # Spark writes a file for partition 0 even when it is empty, and every file must contain a document.
        if len(buffer) or TaskContext.get().partitionId() == 0:
            yield pack_chunk(buffer)

    return records.mapInArrow(
        chunk_partition, StructType().add("records", ArrayType(records.schema))
    )


def _format_doubles(formatter: Callable[[str], str], records: DataFrame) -> DataFrame:
    return with_sql_columns(
        records,
        **{
            name: formatter(f"`{name}`")
            for name, dtype in records.dtypes
            if dtype == "double"
        },
    )
