"""List and read files on the executors using PyArrow filesystems.

Spark's built-in file sources skip zero-byte files and names that start with an underscore. In a landing zone these
are empty extracts and manifests respectively, so both must be included.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from opslake.functions.sql import literal_list
from opslake.operators.frames import with_sql_columns
from opslake.storage import Storage

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_FILE_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "landed_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
    }
)


def list_files(
    spark: SparkSession, roots: Sequence[str], spread_levels: int = 2
) -> DataFrame:
    """List the ``path``, ``landed_at`` and ``size_bytes`` of files at or under ``roots``, ignoring missing roots.

    Directories in the first ``spread_levels`` levels are distributed across tasks, which list them recursively.
    Hidden files and the ``_temporary`` directories of uncommitted writes are excluded.
    """
    path_literals = literal_list(map(Storage(spark).qualified, roots))
    entries_df = spark.sql(
        f"SELECT explode(array({path_literals})) AS path, timestamp(NULL) landed_at, bigint(NULL) size_bytes"
    )
    for _ in range(spread_levels):
        entries_df = repartition_files(
            entries_df.mapInArrow(
                partial(_expand_directories, recursive=False), entries_df.schema
            )
        )
    return entries_df.mapInArrow(
        partial(_expand_directories, recursive=True), entries_df.schema
    )


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition by ``path``. The rows are small but expensive to process, and Spark would otherwise coalesce them."""
    return files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "path"
    )


def with_file_text(files_df: DataFrame) -> DataFrame:
    """Add a ``file_text`` column with the full contents of the file at each ``path``."""
    contents_df = repartition_files(files_df).mapInArrow(
        _read_file_texts, StructType(list(files_df.schema)).add("file_text", "binary")
    )
    return with_sql_columns(contents_df, file_text="string(file_text)")


def open_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def _expand_directories(
    batches: Iterable[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each entry whose ``size_bytes`` is null with the listing of its path."""
    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid()).cast(_FILE_ENTRY_SCHEMA)
        for path in batch["path"].filter(batch["size_bytes"].is_null()).to_pylist():
            yield pa.RecordBatch.from_pylist(
                list(_list_entries(path, recursive)), _FILE_ENTRY_SCHEMA
            )


def _list_entries(path: str, recursive: bool) -> Iterator[dict]:
    filesystem, fs_path = _resolve_filesystem(path)
    entries = filesystem.get_file_info([fs_path])
    if entries[0].type == FileType.Directory:
        entries = filesystem.get_file_info(FileSelector(fs_path, recursive=recursive))
    for entry in entries:
        relative_path = entry.path.removeprefix(fs_path)
        if "/." in relative_path or "/_temporary/" in f"{relative_path}/":
            continue
        if entry.is_file:
            yield {
                "path": path + relative_path,
                "landed_at": entry.mtime_ns // 1000,
                "size_bytes": entry.size,
            }
        elif entry.type == FileType.Directory and not recursive:
            yield {"path": path + relative_path}


def _read_file_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, path in enumerate(batch["path"].to_pylist()):
            with open_file(path) as file:
                yield batch.slice(row_index, 1).append_column(
                    "file_text", pa.array([file.read()], pa.binary())
                )
