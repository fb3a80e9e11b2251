"""Parquet table storage under a job's data lake root."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from opslake.functions.dates import ISO_TIMESTAMP
from opslake.operators.frames import to_struct_type, empty_dataframe
from opslake.runtime import new_unique_dir, new_scratch_dir
from opslake.storage import Storage

ROWS_PER_FILE = 5_000_000
DATE_PARTITION_COLUMNS = ("ingestion_date",)

# RFC 4180 CSV options that preserve leading and trailing whitespace, quotes, line breaks and microseconds.
LOSSLESS_CSV = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": ISO_TIMESTAMP,
    "timeZone": "UTC",
}


def build_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer that caps the number of records per file."""
    return df.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE)


@dataclass(frozen=True)
class Lake:
    """Parquet tables stored in directories under ``root``. The root itself is never overwritten."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> Self:
        """Open the lake at ``root``, or create one in the cluster's shared directory if no root is given."""
        return cls(
            spark, str(root).rstrip("/") if root else new_unique_dir(spark, "lake")
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create a temporary lake for intermediate tables, cleaned up with the enclosing ``scratch_scope``."""
        return cls(spark, new_scratch_dir(spark, "scratch"))

    @property
    def storage(self) -> Storage:
        return Storage(self.spark)

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        """Read the columns in ``schema``, or return an empty DataFrame if the table does not exist."""
        if not self.storage.exists(self.path(table)):
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(table))
            .selectExpr(*to_struct_type(schema).names)
        )

    def partitions(self, table: str, column: str) -> list[str]:
        """List the values of the table's top-level partition column in ascending order."""
        return [
            path.rpartition("=")[2]
            for path in self.storage.glob(self.path(table, f"{column}=*"))
        ]

    def replace_table(
        self, table: str, df: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the entire table with ``df`` and read it back."""
        build_overwrite_writer(df).option(
            "partitionOverwriteMode", "static"
        ).partitionBy(*by).parquet(self.path(table))
        return self.read(table, df.schema)

    def write_partitions(
        self, table: str, df: DataFrame, by: Sequence[str] = DATE_PARTITION_COLUMNS
    ) -> None:
        """Overwrite the partitions present in ``df``. Other partitions are neither modified nor listed."""
        build_overwrite_writer(df).option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(*by).parquet(self.path(table))

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        by: Sequence[str] = DATE_PARTITION_COLUMNS,
        covering: DataFrame | None = None,
    ) -> DataFrame:
        """Overwrite the partitions present in ``df`` and read back the entire table.

        Existing partitions that appear in ``covering`` but not in ``df`` are truncated. Otherwise, a rerun
        that fixes a day's last invalid row would leave the stale row in quarantine.
        """
        if covering is not None and self.storage.exists(self.path(table)):
            for partition_values in (
                covering.select(*by)
                .distinct()
                .subtract(df.select(*by).distinct())
                .collect()
            ):
                partition_path = self.path(
                    table,
                    *(
                        f"{column}={value}"
                        for column, value in zip(by, partition_values)
                    ),
                )
                if self.storage.exists(partition_path):
                    build_overwrite_writer(df.drop(*by).where("false")).parquet(
                        partition_path
                    )
        self.write_partitions(table, df, by)
        return self.read(table, df.schema)


def split_by_day(df: DataFrame, after: str | None = None) -> dict[date, DataFrame]:
    """Stage ``df`` partitioned by ``extract_date``, so daily loads compute it once and scan each partition once.

    Returns one DataFrame per date later than ``after`` (an ISO date), in ascending date order.
    """
    scratch_lake = Lake.scratch(df.sparkSession)
    pending_df = df.where(f"extract_date > DATE'{after}'") if after else df
    staged_df = scratch_lake.replace_table("days", pending_df, by=["extract_date"])
    days = scratch_lake.partitions("days", "extract_date")
    return {
        date.fromisoformat(day): staged_df.where(f"extract_date = DATE'{day}'")
        for day in days
    }
