"""Tests that the task count scales with input size for aggregations on high-cardinality keys."""

from opslake import runtime
from opslake.entities import BOOKINGS
from opslake.plans.integrity import unique_violations
from opslake.session import settings
from tests.builders import make_raw_row, write_raw_zone
from tests.comparison import assert_rows


def test_uniqueness_check_scales_task_count_with_input_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "SMALL_TASK_ROWS", 10, raising=False)
    monkeypatch.setattr(runtime, "SMALL_TASK_BYTES", 1, raising=False)
    bookings = [
        make_raw_row(BOOKINGS, booking_id, booking_ref=f"R{booking_id % 299}")
        for booking_id in (*range(300), 7)
    ]
    data_dir = write_raw_zone(tmp_path, {BOOKINGS: bookings})
    spark_context = spark.sparkContext
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with settings(spark, shuffle_conf):
        conf_before = spark.conf.getAll
        spark_context.setLocalProperty("spark.jobGroup.id", "unique keys")
        try:
            violations_df = unique_violations(spark, data_dir).drop("entity")
            assert_rows(
                violations_df, [("booking_id", "7", 2, 7), ("booking_ref", "R0", 2, 0)]
            )
        finally:
            spark_context.setLocalProperty("spark.jobGroup.id", None)
        assert spark.conf.getAll == conf_before

    tracker = spark_context.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("unique keys")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)
        >= 25
    )
