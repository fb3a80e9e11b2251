"""Tests for incrementally loaded tables: atomicity, replays and snapshots."""

import pytest

from opslake.sinks import tables
from opslake.sinks.tables import AppendTable, UpsertTable
from tests.comparison import assert_rows

SCHEMA = "id bigint, value string"


def rows(spark, ids: range, value: str):
    return spark.range(ids.start, ids.stop, 1, 1).selectExpr(
        "id", f"'{value}' AS value"
    )


def test_replayed_load_is_skipped(spark, lake):
    table = AppendTable(lake, "log", SCHEMA)
    assert_rows(table.read(), [])
    for load_id, value in [(9, "a"), (10, "b"), (10, "again"), (9, "again")]:
        table.write(load_id, rows(spark, range(1), value))
    assert_rows(table.read(), [(0, "a"), (0, "b")])
    assert_rows(table.read(before=10), [(0, "a")])
    assert_rows(table.read_last(), [(0, "b")])


def test_failed_load_preserves_previous_state(spark, lake):
    table = UpsertTable(lake, "state", SCHEMA, ["id"])
    table.write(1, rows(spark, range(2), "old"))
    failing_df = spark.range(0, 2, 1, 2).selectExpr(
        "id", "if(id = 1, raise_error('disk on fire'), 'new') AS value"
    )
    with pytest.raises(Exception, match="disk on fire"):
        table.write(2, failing_df)
    assert_rows(table.read(), [(0, "old"), (1, "old")])

    table.write(2, rows(spark, range(1, 3), "new"))
    assert_rows(table.read(), [(0, "old"), (1, "new"), (2, "new")])


def test_snapshots_limit_files_read_without_changing_results(spark, lake, monkeypatch):
    monkeypatch.setattr(tables, "LOADS_BETWEEN_SNAPSHOTS", 2)
    table = UpsertTable(lake, "state", SCHEMA, ["id"])
    for load_id in range(6):
        table.write(load_id, rows(spark, range(load_id, load_id + 2), f"v{load_id}"))

    assert len(table.read().inputFiles()) <= 3
    assert_rows(table.read(), [*((key, f"v{key}") for key in range(6)), (6, "v5")])
    assert_rows(table.read(spark.range(2)), [(0, "v0"), (1, "v1")])
    third_load = table.loads()[2]
    assert_rows(
        table.read(as_of=third_load), [(0, "v0"), (1, "v1"), (2, "v2"), (3, "v2")]
    )
    assert_rows(
        table.changes(after=third_load), [(3, "v3"), (4, "v4"), (5, "v5"), (6, "v5")]
    )
    assert_rows(
        table.versions_since(third_load).where("id = 3").select("value", "is_later"),
        [("v2", False), ("v3", True)],
    )
