"""Tests for publishing incremental warehouse loads to the serving database."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from opslake.sinks.lake import Lake
from opslake.sinks.serving import MAX_TEXT_LENGTH, ChangeSet, ServingDatabase
from tests.builders import day
from tests.comparison import assert_rows


def test_promotion_is_atomic_and_deduplicates_staged_rows(spark, lake):
    def make_changes_df(*rows: tuple) -> DataFrame:
        return spark.createDataFrame(
            rows, "id bigint, name string, is_retracted boolean"
        )

    def publish(*change_sets: ChangeSet) -> None:
        for change_set in change_sets:
            database.stage(change_set)
        database.promote(change_sets)

    database = ServingDatabase.for_lake(lake)
    first_load = ChangeSet(
        "people",
        make_changes_df((1, "a", False), (1, "a", False), (2, None, False)),
        "1",
        key=["id"],
    )
    second_load = replace(
        first_load, rows=make_changes_df((1, "b", False), (2, None, True)), load="2"
    )
    publish(first_load)
    with pytest.raises(Exception, match="duplicate key"):
        publish(
            second_load,
            ChangeSet(
                "clashing",
                make_changes_df((1, "x", False), (1, "y", False)),
                "2",
                key=["id"],
            ),
        )
    assert_rows(database.read("people"), [(1, "a"), (2, None)])
    assert database.published_loads() == {"people": "1"}

    publish(second_load)
    assert_rows(database.read("people"), [(1, "b")])
    with pytest.raises(Exception, match="too long"):
        publish(
            replace(
                first_load,
                rows=make_changes_df((1, "x" * (MAX_TEXT_LENGTH + 1), False)),
                load="3",
            )
        )


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_embedded_database_is_created_under_lake_root_for_paths_and_file_uris(
    spark, tmp_path, scheme
):
    root = tmp_path / "the lake"
    database = ServingDatabase.for_lake(Lake(spark, f"{scheme}{root}"))
    changes_df = spark.createDataFrame(
        [(1, "a", False)], "id bigint, name string, is_retracted boolean"
    )
    change_set = ChangeSet("people", changes_df, "1", key=["id"])
    database.stage(change_set)
    database.promote([change_set])
    assert_rows(database.read("people"), [(1, "a")])
    assert (root / "serving").is_dir()
