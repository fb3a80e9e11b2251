"""Timeliness, completeness and volume checks for source deliveries."""

from pyspark.sql import DataFrame, SparkSession

from opslake.entities import ENTITIES, SNAPSHOT_ENTITIES
from opslake.functions.sql import literal_list, is_in
from opslake.operators.frames import with_sql_columns, explode_conditions, summarize
from opslake.runtime import materialize
from opslake.sinks.lake import Lake, build_overwrite_writer
from opslake.sources.landing import due_at, get_extract_files
from opslake.sources.raw import RawZone


def landing_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each extract file's arrival time with the daily deadline of its source system."""
    files = get_extract_files(RawZone(spark, data_dir).landing_files())
    return with_sql_columns(
        files, due_at=due_at("extract_date", "system_code")
    ).selectExpr(
        "file_path",
        "site",
        "system_code",
        "entity",
        "extract_date",
        "due_at",
        "unix_seconds(landed_at) - unix_seconds(due_at) AS lateness_seconds",
        "landed_at > due_at AS is_late",
    )


def missing_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a site did not deliver an expected extract from one of its source systems.

    Only the gaps between deliveries are exploded into dates, which avoids generating a full calendar per site.
    """
    files = get_extract_files(RawZone(spark, data_dir).landing_files())
    delivered = materialize(
        files.selectExpr(
            "site", "system_code", "entity", "extract_date AS day"
        ).distinct()
    )
    expected = explode_conditions(
        delivered.select("site", "system_code").distinct(),
        "entity",
        {entity.name: f"system_code = '{entity.system.code}'" for entity in ENTITIES},
    )
    date_range = delivered.selectExpr(
        "struct(min(day) AS first_day, max(day) AS last_day)"
    ).scalar()
    # Each expected dataset gets a sentinel row with a null day to detect the gap before its first delivery.
    gap_boundaries = delivered.unionByName(
        expected, allowMissingColumns=True
    ).withColumn("calendar", date_range)
    gaps = with_sql_columns(
        gap_boundaries,
        gap_start="coalesce(day + 1, calendar.first_day)",
        gap_end="coalesce(lead(day) OVER (PARTITION BY site, entity ORDER BY day) - 1, calendar.last_day)",
    )
    return gaps.where("gap_start <= gap_end").selectExpr(
        "site",
        "entity",
        "explode(sequence(gap_start, gap_end)) AS extract_date",
        "system_code",
        "day AS last_delivered",
    )


def manifest_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's manifest row count with the number of rows loaded."""
    raw = RawZone(spark, data_dir)
    entries = (
        raw.manifests()
        .selectExpr("inline(declared_files)")
        .dropna(subset=["file_name", "row_count"])
    )
    declared = summarize(entries, ["file_name"], declared_rows="max(row_count)")
    loaded = summarize(raw.deliveries(ENTITIES), ["file_name"], loaded_rows="count(*)")
    return with_sql_columns(
        declared.join(loaded, "file_name", "full").fillna(0, ["loaded_rows"]),
        verdict="""CASE
            WHEN declared_rows IS NULL THEN 'undeclared'
            WHEN loaded_rows = declared_rows THEN 'match'
            WHEN loaded_rows = 0 THEN 'not_loaded'
            WHEN loaded_rows < declared_rows THEN 'short'
            ELSE 'over'
        END""",
    )


def run_manifest(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Aggregate the manifests of all sites and systems into one JSON summary per extract date and mode."""
    manifests = RawZone(spark, data_dir).manifests()
    run_keys = ["extract_date", "extract_mode"]
    manifest_stats = summarize(
        manifests,
        run_keys,
        manifest_count="count(*)",
        batch_count="count(DISTINCT batch_id)",
        system_count="count(DISTINCT source_system_code)",
    )
    entries = manifests.selectExpr(*run_keys, "inline(declared_files)").where(
        "entity IS NOT NULL"
    )
    entity_totals = summarize(
        entries,
        [*run_keys, "entity"],
        files="count(*)",
        total="coalesce(sum(row_count), 0)",
    )
    run_totals = summarize(
        entity_totals,
        run_keys,
        file_count="sum(files)",
        row_counts="map_from_entries(collect_list(struct(entity, total)))",
    )
    summary = with_sql_columns(
        manifest_stats.join(run_totals, run_keys, "left"),
        file_count="coalesce(file_count, 0)",
        row_counts="coalesce(row_counts, map())",
    )

    output_path = Lake.open(spark, output_root).path("audit", "runs")
    build_overwrite_writer(summary).json(output_path)
    pairs_expr = "transform(sort_array(map_entries(row_counts)), count -> concat(count.key, '=', count.value))"
    return with_sql_columns(
        spark.read.schema(summary.schema).json(output_path),
        row_counts=f"array_join({pairs_expr}, ',')",
    )


def snapshot_growth_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check daily volumes: snapshots must not shrink; increments must be non-empty and smaller than the full load."""
    deliveries = RawZone(spark, data_dir).deliveries(ENTITIES)
    id_counts = summarize(
        deliveries, ["extract_date", "entity"], ids="count(DISTINCT record_id)"
    )
    counts_by_date = summarize(
        id_counts,
        ["extract_date"],
        counts="map_from_entries(collect_list(struct(entity, ids)))",
    )
    explode_entities_expr = (
        f"explode(array({literal_list(entity.name for entity in ENTITIES)})) AS entity"
    )
    dense_counts = counts_by_date.selectExpr("*", explode_entities_expr).selectExpr(
        "entity", "extract_date", "coalesce(counts[entity], 0) AS id_count"
    )
    entity_window = "OVER (PARTITION BY entity ORDER BY extract_date)"
    return with_sql_columns(
        with_sql_columns(dense_counts, previous_count=f"lag(id_count) {entity_window}"),
        passed=f"""CASE
            WHEN previous_count IS NULL THEN true
            WHEN {is_in("entity", (entity.name for entity in SNAPSHOT_ENTITIES))} THEN id_count >= previous_count
            ELSE id_count > 0 AND id_count < first(id_count) {entity_window}
        END""",
    )
