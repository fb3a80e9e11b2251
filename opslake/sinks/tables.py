"""Parquet tables with one partition per load, for incremental and streaming jobs.

A load is committed once Spark writes its ``_SUCCESS`` marker, so failed loads are never visible and replayed
loads are skipped. Earlier partitions are not rewritten. Each table supports only one writer at a time.
"""

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from opslake.operators.dedup import newest
from opslake.operators.frames import to_struct_type, empty_dataframe, summarize
from opslake.operators.joins import Keys, semi_join
from opslake.runtime import materialize, observe_metrics
from opslake.sinks.lake import Lake, build_overwrite_writer

# A load is identified by its extract date, its micro-batch ID or an explicit name.
LoadId = date | int | str

LOADS_BETWEEN_SNAPSHOTS = 30

_SNAPSHOT_SUFFIX = ".snapshot"


def load_name(load: LoadId) -> str:
    """Format a load ID as a string that sorts lexicographically in load order."""
    return f"{load:012d}" if isinstance(load, int) else str(load)


class LoadPartitionedTable:
    """A table stored as ``<name>/load=<load name>`` partitions. Subclasses define how they are combined on read."""

    def __init__(self, lake: Lake, name: str, schema: StructType | str):
        self.lake = lake
        self.name = name
        self.schema = to_struct_type(schema)

    def loads(self) -> list[str]:
        """List the names of the committed loads, oldest first."""
        return [
            partition
            for partition in self._folders()
            if not partition.endswith(_SNAPSHOT_SUFFIX)
        ]

    def last_load(self) -> str | None:
        return max(self.loads(), default=None)

    def has_reached(self, load: LoadId) -> bool:
        """Return whether this load or a later one has been committed."""
        return load_name(load) <= (self.last_load() or "")

    def write(self, load: LoadId, rows: DataFrame) -> None:
        """Write ``rows`` as the next load, unless this load or a later one is already committed."""
        if not self.has_reached(load):
            self.rewrite(load, rows)

    def rewrite(self, load: LoadId, rows: DataFrame) -> None:
        """Write ``rows``, overwriting any previous attempt at this load, for jobs that track their own progress."""
        self._write(load_name(load), rows)

    def note(self, load: LoadId, **metadata: Any) -> None:
        """Save metadata for a load that is about to be written. It becomes visible once the load is committed."""
        self.lake.storage.write_json(self._note_path(load_name(load)), metadata)

    def last_note(self) -> dict[str, Any]:
        """Return the metadata of the latest load, or an empty dict if no load has been committed."""
        latest_load = self.last_load()
        return (
            self.lake.storage.read_json(self._note_path(latest_load))
            if latest_load
            else {}
        )

    def _note_path(self, load: str) -> str:
        return self.lake.path(self.name, "_notes", f"{load}.json")

    def _folders(self) -> list[str]:
        markers = self.lake.storage.glob(
            self.lake.path(self.name, "load=*", "_SUCCESS")
        )
        return sorted(
            marker.removesuffix("/_SUCCESS").rpartition("=")[2] for marker in markers
        )

    def _write(self, partition: str, rows: DataFrame) -> None:
        cast_exprs = (
            f"cast({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        )
        writer = build_overwrite_writer(rows.selectExpr(*cast_exprs)).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self.lake.path(self.name, f"load={partition}"))

    def _scan(self, partitions: Sequence[str]) -> DataFrame:
        schema = StructType(list(self.schema)).add("load", "string")
        if not partitions:
            return empty_dataframe(self.lake.spark, schema)
        reader = self.lake.spark.read.schema(schema).option(
            "basePath", self.lake.path(self.name)
        )
        return reader.parquet(
            *(
                self.lake.path(self.name, f"load={partition}")
                for partition in partitions
            )
        )


class AppendTable(LoadPartitionedTable):
    """An append-only table that is the union of all its loads."""

    def read(self, before: LoadId | None = None) -> DataFrame:
        """Read all loads, or only those earlier than ``before``."""
        return self._scan(
            [
                name
                for name in self.loads()
                if before is None or name < load_name(before)
            ]
        ).drop("load")

    def read_last(self) -> DataFrame:
        """Read only the latest load."""
        return self._scan(self.loads()[-1:]).drop("load")


class FirstSeenTable(AppendTable):
    """A table that stores each row once. Its last column is the earliest date on which the row was delivered.

    Late-arriving data may reveal an earlier date than the one stored. These corrections are written to a
    separate table and merged on read.
    """

    def __init__(self, lake: Lake, name: str, schema: StructType | str):
        super().__init__(lake, name, schema)
        self.corrections = AppendTable(lake, f"{name}_corrections", schema)

    def rewrite(self, load: LoadId, rows: DataFrame) -> None:
        """Append the rows flagged ``is_new`` and write the rest to the corrections table."""
        observed_df, observation = observe_metrics(
            rows, corrections="count_if(NOT is_new)"
        )
        super().rewrite(load, observed_df.where("is_new"))
        if observation.get["corrections"]:
            self.corrections.rewrite(load, rows.where("NOT is_new"))

    def read(self, before: LoadId | None = None) -> DataFrame:
        df, (*key_columns, first_seen_column) = super().read(before), self.schema.names
        if not self.corrections.loads():
            return df
        return summarize(
            df.union(self.corrections.read(before)),
            key_columns,
            **{first_seen_column: f"min({first_seen_column})"},
        )


class IngestionLedger(AppendTable):
    """Tracks which load ingested each delivery. Its columns identify a delivery and include ``extract_date``.

    A date watermark alone cannot detect new data, because late sites and reruns add to dates already loaded.
    """

    def admit(self, deliveries: DataFrame) -> str | None:
        """Register any deliveries not yet in the ledger under a new load, and return the latest load's name."""
        loads = self.loads()
        key_columns = self.schema.names
        new_deliveries_df = (
            deliveries.select(key_columns)
            .distinct()
            .join(self.read(), key_columns, "left_anti")
        )
        new_deliveries_df, observation = observe_metrics(
            new_deliveries_df, last_day="max(extract_date)"
        )
        new_deliveries_df = materialize(new_deliveries_df)
        if max_extract_date := observation.get["last_day"]:
            high_watermark = max(
                [
                    max_extract_date.isoformat(),
                    *(load.partition("_")[0] for load in loads[-1:]),
                ]
            )
            self.rewrite(f"{high_watermark}_{len(loads):06d}", new_deliveries_df)
        return self.last_load()

    def label(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to registered deliveries and add their ``load`` column."""
        return rows.join(self._scan(self.loads()), self.schema.names)


class SnapshotTable(LoadPartitionedTable):
    """A small table where every load is a full snapshot, so reads need no shuffle."""

    def read(self, keys: Keys | None = None, as_of: str | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of load ``as_of``, optionally filtered to ``keys``."""
        df = self._scan(self._last(as_of)).drop("load")
        return df if keys is None else semi_join(df, keys)

    def versions_since(self, load: str) -> DataFrame:
        """Return the snapshot as of ``load`` and the latest snapshot, with ``load`` and ``is_later`` columns."""
        return self._scan(sorted({*self._last(load), *self._last()})).selectExpr(
            "*", f"load > '{load}' AS is_later"
        )

    def _last(self, as_of: str | None = None) -> list[str]:
        return [name for name in self.loads() if as_of is None or name <= as_of][-1:]


class UpsertTable(LoadPartitionedTable):
    """A merge-on-read table with one row per key. Each load contains only the rows it upserts.

    Reads deduplicate by key, keeping the row from the latest load. Periodic full snapshots bound the number
    of partitions that a read has to scan.
    """

    def __init__(
        self, lake: Lake, name: str, schema: StructType | str, key: Sequence[str]
    ):
        super().__init__(lake, name, schema)
        self.key = list(key)

    def rewrite(self, load: LoadId, rows: DataFrame) -> None:
        prior_partitions = [
            partition
            for partition in self._live_folders()
            if partition < load_name(load)
        ]
        if len(prior_partitions) > LOADS_BETWEEN_SNAPSHOTS:
            self._write(
                prior_partitions[-1] + _SNAPSHOT_SUFFIX, self._latest(prior_partitions)
            )
        super().rewrite(load, rows)

    def read(self, keys: Keys | None = None, as_of: str | None = None) -> DataFrame:
        """Read the current state of the table, or its state as of load ``as_of``.

        ``keys`` filters on some or all of the key columns before deduplication.
        """
        return self._latest(self._live_folders(as_of), keys)

    def changes(self, after: str | None) -> DataFrame:
        """Return the current row for each key upserted by a load later than ``after``."""
        return (
            self.read()
            if after is None
            else self._latest([name for name in self.loads() if name > after])
        )

    def versions_since(self, load: str) -> DataFrame:
        """Return the row versions scanned as of ``load`` and all later ones, with ``load`` and ``is_later`` columns."""
        partitions = [
            *self._live_folders(load),
            *(name for name in self.loads() if name > load),
        ]
        return self._scan(partitions).selectExpr(
            "*", f"load > '{load}{_SNAPSHOT_SUFFIX}' AS is_later"
        )

    def all_versions(self) -> DataFrame:
        """Return the current rows plus some superseded versions. Avoids a shuffle, so it suits computing a ``max``."""
        return self._scan(self._live_folders()).drop("load")

    def _live_folders(self, as_of: str | None = None) -> list[str]:
        partitions = [
            partition
            for partition in self._folders()
            if as_of is None or partition <= as_of + _SNAPSHOT_SUFFIX
        ]
        start = max(
            (
                index
                for index, partition in enumerate(partitions)
                if partition.endswith(_SNAPSHOT_SUFFIX)
            ),
            default=0,
        )
        return partitions[start:]

    def _latest(self, partitions: Sequence[str], keys: Keys | None = None) -> DataFrame:
        df = self._scan(partitions)
        if partitions and keys is not None:
            df = semi_join(df, keys)
        if len(partitions) > 1:
            df = newest(df, self.key, ["load"])
        return df.selectExpr(*self.schema.names)
