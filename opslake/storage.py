"""Directory listings and small metadata files on any file system that Spark supports."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Storage:
    """Wraps the Hadoop FileSystem API for manifests and progress markers. Never reads or writes table rows."""

    def __init__(self, spark: SparkSession):
        sc = spark.sparkContext
        self._gateway = sc._gateway
        self._hadoop = sc._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._settings = sc._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``."""
        fs, hadoop_path = self._resolve(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        )

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, matching how Spark reports file paths."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        fs, target_path = self._resolve(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(self._path(source), target_path):
            raise OSError(f"cannot move {source} to {target}")

    def remove(self, directory: str) -> None:
        """Recursively delete a directory if it exists. Use only for temporary directories created by this run."""
        fs, hadoop_path = self._resolve(directory)
        fs.delete(hadoop_path, True)

    def read_json(self, path: str) -> Any:
        """Return the parsed JSON document at ``path``, or None if the file does not exist."""
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, document: Any) -> None:
        """Write JSON to a temporary file and rename it into place, so readers never see a partial write."""
        fs, hadoop_path = self._resolve(path)
        temp_path = self._path(hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(
                json.dumps(
                    document, indent=2, default=lambda value: value.isoformat()
                ).encode()
            )
        finally:
            stream.close()
        rename_enum = self._hadoop.Options.Rename
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._hadoop.FileContext.getFileContext(fs.getUri(), self._settings).rename(
            temp_path, hadoop_path, options
        )

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
