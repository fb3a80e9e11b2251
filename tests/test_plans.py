"""Tests for the physical plan properties that the design relies on at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from opslake.entities import BOOKINGS
from opslake.operators import joins
from opslake.operators.dedup import newest, split_potential_duplicates
from opslake.plans.changes import cdc_replay_as_of
from opslake.plans.landing import envelope_check, latest_batch_files
from opslake.runtime import (
    map_concurrently,
    keeps_only_result,
    scratch_scope,
    get_shared_dir,
    stage,
)
from opslake.session import settings
from opslake.sinks.lake import Lake
from opslake.sources.raw import RawZone
from tests.builders import day, get_file_mtimes


def get_physical_plan(df: DataFrame) -> str:
    no_truncation_conf = {
        "spark.sql.maxMetadataStringLength": "9999",
        "spark.sql.debug.maxToStringFields": "999",
    }
    with settings(df.sparkSession, no_truncation_conf):
        return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_columns(df: DataFrame) -> set[str]:
    return set(
        re.findall(
            r"(\w+):", " ".join(re.findall(r"ReadSchema: (\S+)", get_physical_plan(df)))
        )
    )


def test_duplicates_are_dropped_before_shuffle(spark, small_data):
    plan = get_physical_plan(RawZone(spark, small_data).clean(BOOKINGS))
    assert plan.count("Exchange") == 1
    assert re.search(r"WindowGroupLimit .* Partial", plan.partition("Exchange")[2])


def test_each_timestamp_is_parsed_once(spark, small_data):
    assert (
        get_physical_plan(RawZone(spark, small_data).clean(BOOKINGS)).count(
            "as timestamp)"
        )
        == 3
    )


def test_each_json_document_is_parsed_once(spark, small_data):
    assert (
        get_physical_plan(envelope_check(spark, small_data)).count(
            "from_json(StructField(values"
        )
        == 1
    )


def test_current_records_scan_prunes_unused_columns(spark, small_data):
    flight_ids_df = RawZone(spark, small_data).current(BOOKINGS).select("flight_id")
    assert get_scanned_columns(flight_ids_df) == {
        "booking_id",
        "flt_id",
        "updated_at",
        "ingestion_timestamp",
        "batch_id",
    }


def test_listing_jobs_do_not_scan_file_contents(spark, small_data):
    assert get_scanned_columns(latest_batch_files(spark, small_data)) == {
        "file_path",
        "landed_at",
        "size_bytes",
        "part",
    }


def test_as_of_date_filter_is_pushed_down(spark, small_data):
    assert "LessThanOrEqual(extract_date,2026-08-25)" in get_physical_plan(
        cdc_replay_as_of(spark, small_data)
    )


def test_extract_date_filter_is_pushed_down(spark, small_data):
    assert "EqualTo(extract_date,2026-08-24)" in get_physical_plan(
        RawZone(spark, small_data).on([day(2)]).daily(BOOKINGS)
    )


def test_stored_history_is_filtered_before_shuffle(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        new_keys_df = joins.filter_new_keys(
            spark.range(998, 1002), stage(spark.range(1000)), "id"
        )
        pre_shuffle_plan = (
            get_physical_plan(new_keys_df)
            .partition("FileScan")[0]
            .rpartition("Exchange hashpartitioning")[2]
        )
        assert re.search("BroadcastHashJoin .* LeftSemi", pre_shuffle_plan)
        assert sorted(new_keys_df.collect()) == [(1000,), (1001,)]


def test_lookup_uses_skew_join_when_parents_are_too_large_to_broadcast(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, skew_join_conf):
        child_df = spark.range(0, 60_000, 1, 16).selectExpr(
            "xxhash64(id)", "if(id % 3 = 0, 1, id % 500) AS key"
        )
        parent_df = newest(
            spark.range(1000).selectExpr("id % 500 AS key", "id AS version"),
            ["key"],
            ["version"],
        )
        joined_df = joins.lookup_join(child_df, parent_df, "key")
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("limit, shuffles_rows", [(1000, False), (100, True)])
def test_join_keys_are_broadcast_only_below_size_limit(
    spark, monkeypatch, limit, shuffles_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEY_BYTES", limit)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = joins.semi_join(
            spark.range(1000), spark.range(5000).selectExpr("id % 10 AS id")
        )
        assert ("SortMergeJoin" in get_physical_plan(matched_df)) is shuffles_rows
        assert matched_df.count() == 10


@pytest.mark.parametrize(
    "limit, shuffles_rows", [(10**6, False), (1000, False), (100, True)]
)
def test_ids_over_broadcast_limit_are_deduplicated_and_size_checked(
    spark, monkeypatch, limit, shuffles_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEY_BYTES", limit)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        key_set = joins.KeySet.of_ids(
            spark.range(5000).selectExpr("nullif(id % 10, 0) AS id")
        )
        assert key_set.rows.count() == (5000 if limit == 10**6 else 10)
        matched_df = joins.semi_join(spark.range(1000), key_set)
        assert ("SortMergeJoin" in get_physical_plan(matched_df)) is shuffles_rows
        assert matched_df.count() == 9


def test_ids_over_broadcast_limit_still_filter_rows_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEY_BYTES", 100)
    monkeypatch.setattr(joins, "FILTER_WORDS", 2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        key_set = joins.KeySet.of_ids(spark.range(100).selectExpr("id % 50 AS id"))
        matched_df = joins.semi_join(stage(spark.range(1000)), key_set)
        pre_shuffle_plan = (
            get_physical_plan(matched_df)
            .partition("FileScan")[0]
            .rpartition("Exchange hashpartitioning")[2]
        )
        assert "BroadcastHashJoin" in pre_shuffle_plan
        assert sorted(row.id for row in matched_df.collect()) == list(range(50))


@pytest.mark.parametrize("words", [1, joins.FILTER_WORDS])
def test_duplicate_filter_has_no_false_negatives_regardless_of_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(-100, 100).union(spark.range(-10, 10))
    candidate_ids, unique_ids = (
        [row.id for row in split_df.collect()]
        for split_df in split_potential_duplicates(df, "id")
    )
    assert sorted(candidate_ids + unique_ids) == sorted(
        [*range(-100, 100), *range(-10, 10)]
    )
    assert unique_ids and set(unique_ids).isdisjoint(range(-10, 10))


def test_scope_exit_deletes_scratch_tables_but_keeps_results_and_outputs(spark):
    @keeps_only_result
    def union_staged_tables() -> DataFrame:
        left_df, right_df = map_concurrently(spark, [spark.range(3)] * 2, stage)
        return left_df.union(right_df)

    def get_new_files() -> set[str]:
        return {
            f"file://{path}"
            for path in get_file_mtimes(get_shared_dir(spark)).keys() - initial_files
        }

    initial_files = get_file_mtimes(get_shared_dir(spark)).keys()
    with scratch_scope():
        result_df = union_staged_tables()
        assert get_new_files() == set(result_df.inputFiles())
        output_df = Lake.open(spark).replace_table("output", result_df)
    assert get_new_files() == set(output_df.inputFiles()) and output_df.count() == 6


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
