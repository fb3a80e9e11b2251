"""Durable checkpoints that track which dates a job has completed."""

from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from opslake.sinks.lake import Lake


@dataclass(frozen=True)
class ProgressTracker:
    """Stores one small JSON checkpoint per completed date, written after all output for that date."""

    lake: Lake
    job: str

    def finished(self) -> list[str]:
        """List the completed dates as ISO strings in ascending order."""
        return [
            path.rpartition("/")[2].removesuffix(".json")
            for path in self.lake.storage.glob(self._path("*"))
        ]

    def last(self) -> dict[str, Any]:
        """Return the checkpoint for the latest completed date, or an empty dict if there is none."""
        completed_dates = self.finished()
        return (
            self.lake.storage.read_json(self._path(completed_dates[-1]))
            if completed_dates
            else {}
        )

    def record(self, day: date, **metadata: Any) -> None:
        self.lake.storage.write_json(
            self._path(day.isoformat()), {"extract_date": day, **metadata}
        )

    def read(self, schema: str) -> DataFrame:
        """Read all checkpoints into a DataFrame."""
        paths = [self._path(day) for day in self.finished()]
        return self.lake.spark.read.schema(schema).json(
            paths, multiLine=True, mode="FAILFAST"
        )

    def _path(self, day: str) -> str:
        return self.lake.path("progress", self.job, f"{day}.json")
