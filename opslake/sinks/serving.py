"""Publish tables to a relational database over JDBC.

Executors write to staging tables in parallel. A single transaction then merges all staged rows into the serving
tables, so dashboards see either the previous warehouse state or the new one.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from opslake.operators.frames import with_sql_columns
from opslake.operators.history import RETRACTED
from opslake.runtime import materialize, is_local_mode, get_shared_dir
from opslake.sinks.lake import Lake

URL_SETTING = "spark.opslake.serving.url"
CONNECTIONS_SETTING = "spark.opslake.serving.connectionsPerTable"
DEFAULT_CONNECTIONS = 8
# Maximum string length, in UTF-16 code units, that every supported database allows in a comparable column.
MAX_TEXT_LENGTH = 32_672

_PUBLISH_LOG_TABLE = "publish_log"
_PUBLISH_LOG_COLUMNS = """
    table_name VARCHAR(128), published_load VARCHAR(32), staged_rows BIGINT, added_rows BIGINT, removed_rows BIGINT,
    PRIMARY KEY (table_name, published_load)"""
_SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
    "string": f"VARCHAR({MAX_TEXT_LENGTH})",
}


@dataclass(frozen=True)
class ChangeSet:
    """Changes to apply to a serving table, as of the warehouse load named ``load``.

    Each row is an upsert on ``key``, or a delete if it is flagged ``is_retracted``.
    """

    table: str
    rows: DataFrame
    load: str
    key: Sequence[str]

    @property
    def staging_table(self) -> str:
        return f"staging_{self.table}"

    @property
    def quoted_key(self) -> str:
        return ", ".join(f'"{column}"' for column in self.key)

    def column_types(self) -> dict[str, str]:
        return {
            f'"{name}"': _SQL_TYPES[dtype]
            for name, dtype in self.rows.dtypes
            if name != RETRACTED
        }


@dataclass(frozen=True)
class ServingDatabase:
    """A database that supports standard SQL, such as PostgreSQL. Its JDBC driver must be on Spark's classpath."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def for_lake(cls, lake: Lake) -> Self:
        """Return the configured database. In local mode, fall back to an embedded Derby database in the lake."""
        spark = lake.spark
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url)
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to the JDBC URL of a database that all executors can reach"
            )
        log_path = f"{get_shared_dir(spark)}/derby.log".removeprefix("file:")
        # Derby parses a leading "//" as a server address; a qualified path has a single slash.
        database_dir = lake.storage.qualified(lake.path("serving")).removeprefix(
            "file:"
        )
        spark.sparkContext._jvm.System.setProperty("derby.stream.error.file", log_path)
        return cls(spark, f"jdbc:derby:{database_dir};create=true")

    def published_loads(self) -> dict[str, str]:
        """Return the latest warehouse load published to each serving table."""
        with self._transaction() as connection:
            query = f"SELECT table_name, MAX(published_load) FROM {_PUBLISH_LOG_TABLE} GROUP BY table_name"
            return (
                dict(_fetch_rows(connection, query))
                if _has_table(connection, _PUBLISH_LOG_TABLE)
                else {}
            )

    def stage(self, change_set: ChangeSet) -> None:
        """Write the changes to the staging table, failing on any string that the database would truncate."""
        string_columns = [
            name for name, dtype in change_set.rows.dtypes if dtype == "string"
        ]
        # Materialize first so the JDBC connection limit does not also cap upstream parallelism.
        validated_df = materialize(
            with_sql_columns(
                change_set.rows,
                **{
                    name: _length_check_expr(change_set.table, name)
                    for name in string_columns
                },
            )
        )
        num_connections = self.spark.conf.get(
            CONNECTIONS_SETTING, str(DEFAULT_CONNECTIONS)
        )
        writer = validated_df.write.options(
            numPartitions=num_connections, batchsize=10_000
        )
        if string_key_definitions := [
            f"{name} {_SQL_TYPES['string']}"
            for name in string_columns
            if name in change_set.key
        ]:
            writer = writer.option(
                "createTableColumnTypes", ", ".join(string_key_definitions)
            )
        writer.jdbc(
            self.url, change_set.staging_table, "overwrite", dict(self.properties)
        )

    def promote(self, change_sets: Iterable[ChangeSet]) -> None:
        """Merge the staged rows into their serving tables and update the publish log in a single transaction."""
        with self._transaction() as connection:
            _create_if_absent(connection, _PUBLISH_LOG_TABLE, _PUBLISH_LOG_COLUMNS)
            for change_set in change_sets:
                _apply_staged_changes(connection, change_set)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, table, properties=dict(self.properties))

    def report(self, measure_by_table: Mapping[str, str | None]) -> DataFrame:
        """Query the database for each table's row count, latest publish log entry and measure column total."""
        rows = []
        with self._transaction() as connection:
            for table, measure in measure_by_table.items():
                measure_expr = f'"{measure}"' if measure else "NULL"
                totals_query = f"SELECT COUNT(*), SUM(CAST({measure_expr} AS DOUBLE PRECISION)) FROM {table}"
                log_query = f"SELECT added_rows, removed_rows, staged_rows FROM {_PUBLISH_LOG_TABLE} WHERE table_name = '{table}'"
                ((row_count, control_total),) = _fetch_rows(connection, totals_query)
                (latest_entry,) = _fetch_rows(
                    connection,
                    f"{log_query} ORDER BY published_load DESC FETCH FIRST ROW ONLY",
                )
                rows.append(
                    (
                        table,
                        row_count,
                        *latest_entry,
                        (control_total or 0.0) if measure else None,
                    )
                )
        counts_ddl = (
            "row_count long, added_rows long, removed_rows long, staged_rows long"
        )
        return self.spark.createDataFrame(
            rows, f"table_name string, {counts_ddl}, control_total double"
        )

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _length_check_expr(table: str, column: str) -> str:
    is_too_long = f"octet_length(encode({column}, 'UTF-16BE')) > {2 * MAX_TEXT_LENGTH}"
    return f"if({is_too_long}, raise_error('a text in {table}.{column} is too long for the database'), {column})"


def _apply_staged_changes(connection: Any, change_set: ChangeSet) -> None:
    table = change_set.table
    staging_table = change_set.staging_table
    column_types = change_set.column_types()
    execute = connection.createStatement().executeLargeUpdate
    columns_ddl = ", ".join(
        f"{column} {sql_type}" for column, sql_type in column_types.items()
    )
    _create_if_absent(
        connection, table, f"{columns_ddl}, PRIMARY KEY ({change_set.quoted_key})"
    )
    execute(
        f"CREATE INDEX {staging_table}_key ON {staging_table} ({change_set.quoted_key})"
    )

    join_condition = " AND ".join(
        f'{staging_table}."{column}" = {table}."{column}"' for column in change_set.key
    )
    deleted_count, updated_count = (
        execute(
            f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging_table} WHERE {join_condition} AND {predicate})"
        )
        for predicate in (f'"{RETRACTED}"', f'NOT "{RETRACTED}"')
    )
    # Deduplicate with DISTINCT, because a task retried after its commit stages its rows twice.
    select_list = ", ".join(
        f"CAST({column} AS {sql_type})" for column, sql_type in column_types.items()
    )
    upserts_query = (
        f'SELECT DISTINCT {select_list} FROM {staging_table} WHERE NOT "{RETRACTED}"'
    )
    upserted_count = execute(
        f"INSERT INTO {table} ({', '.join(column_types)}) {upserts_query}"
    )
    log_counts = f"{upserted_count + deleted_count}, {upserted_count - updated_count}, {deleted_count}"
    execute(
        f"INSERT INTO {_PUBLISH_LOG_TABLE} VALUES ('{table}', '{change_set.load}', {log_counts})"
    )


def _fetch_rows(connection: Any, query: str) -> list[tuple]:
    result_set = connection.createStatement().executeQuery(query)
    rows = []
    column_count = result_set.getMetaData().getColumnCount()
    while result_set.next():
        rows.append(
            tuple(result_set.getObject(index + 1) for index in range(column_count))
        )
    return rows


def _has_table(connection: Any, table: str) -> bool:
    metadata = connection.getMetaData()
    stored_name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
    result_set = metadata.getTables(None, connection.getSchema(), stored_name, None)
    try:
        return result_set.next()
    finally:
        result_set.close()


def _create_if_absent(connection: Any, table: str, columns_ddl: str) -> None:
    if not _has_table(connection, table):
        connection.createStatement().executeUpdate(
            f"CREATE TABLE {table} ({columns_ddl})"
        )
