"""Replay historical data through a streaming load in its original arrival order.

This bootstraps a new stream from the raw tables. It also exercises recovery, since the stream stops after
every replay batch and has to resume from its checkpoint.
"""

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.operators.frames import with_sql_columns
from opslake.operators.joins import broadcast_if_small
from opslake.runtime import map_concurrently
from opslake.sinks.lake import Lake
from opslake.streaming.flows import Flow

# A source file is identified by whichever of these columns the table has.
_FILE_KEY_COLUMNS = (
    "arrival_day",
    "file_path",
    "part",
    "extract_date",
    "batch_id",
    "file_name",
)


class ReplaySource:
    """A file stream source that stages a table by arrival date and moves the partitions into its input directory.

    The input directory also tracks progress: any file missing from it is pending, even if later dates are present.
    """

    def __init__(self, lake: Lake, name: str, table: DataFrame, arrival: str):
        self._lake = lake
        self._run = uuid.uuid4()
        self._inbox = f"inbox/{name}"
        self._outbox = f"outbox/{name}-{self._run}"
        self.stream = lake.spark.readStream.schema(table.schema).parquet(
            lake.path(self._inbox, "*", "*")
        )

        self.delivered = lake.partitions(self._inbox, "arrival_day")
        df = with_sql_columns(table, arrival_day=arrival)
        if self.delivered:
            key_columns = [
                column for column in _FILE_KEY_COLUMNS if column in df.columns
            ]
            delivered_keys = (
                lake.read(self._inbox, df.select(key_columns).schema)
                .distinct()
                .selectExpr("struct(*) AS seen")
            )
            df = df.join(
                broadcast_if_small(delivered_keys),
                F.struct(*key_columns) == F.col("seen"),
                "left_anti",
            )
        lake.replace_table(self._outbox, df, by=["arrival_day"])
        self.waiting = lake.partitions(self._outbox, "arrival_day")

    def deliver(self, dates: Sequence[str]) -> None:
        for arrival_date in self.waiting:
            if arrival_date in dates:
                partition_dir = f"arrival_day={arrival_date}"
                target = self._lake.path(self._inbox, partition_dir, f"run={self._run}")
                self._lake.storage.move(
                    self._lake.path(self._outbox, partition_dir), target
                )


def replay(
    flow: Flow,
    tables: Sequence[DataFrame],
    deliveries: int | None = None,
    arrival: str = "extract_date",
) -> None:
    """Stream the tables' unprocessed files through the flow; ``arrival`` is a SQL expression for a row's arrival date.

    Each date is replayed as a separate batch, unless ``deliveries`` caps the number of batches.
    """
    lake = flow.lake
    sources = map_concurrently(
        lake.spark,
        range(len(tables)),
        lambda index: ReplaySource(lake, str(index), tables[index], arrival),
    )
    streams = [source.stream for source in sources]
    pending_dates = sorted(
        {arrival_date for source in sources for arrival_date in source.waiting}
    )
    dates_per_batch = (
        max(1, math.ceil(len(pending_dates) / deliveries)) if deliveries else 1
    )

    # An interrupted run may have left a batch unprocessed. Drain it first so it does not merge with the next one.
    if any(source.delivered for source in sources):
        flow.start(*streams).awaitTermination()
    for start in range(0, len(pending_dates), dates_per_batch):
        for source in sources:
            source.deliver(pending_dates[start : start + dates_per_batch])
        flow.start(*streams).awaitTermination()
