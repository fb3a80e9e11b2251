"""Data quality gates that split rows into an accepted table and a quarantine table with reason codes."""

from pyspark.sql import DataFrame, SparkSession

from opslake.entities import (
    BOOKINGS,
    ENTITIES_BY_NAME,
    CUSTOMERS,
    ENTITIES,
    FLIGHTS,
    LINEAGE_COLUMNS,
    RECENCY_COLUMNS,
    Entity,
    get_dependency_levels,
)
from opslake.functions.sql import (
    first_matching_label,
    concat_matching_labels,
    literal,
    is_in,
)
from opslake.operators.canonical import is_missing, is_out_of_domain, to_canonical
from opslake.operators.dedup import newest, find_uniqueness_violations
from opslake.operators.frames import with_sql_columns, unpivot, summarize, union_all
from opslake.operators.joins import lookup_join, with_membership_flag
from opslake.operators.ordering import with_position
from opslake.plans.integrity import BOOKED_AFTER_DEPARTURE
from opslake.runtime import map_concurrently, materialize, run_concurrently
from opslake.sinks.lake import Lake, build_overwrite_writer
from opslake.sources.raw import RawZone

REJECTING_OUTCOMES = ("incomplete", "out_of_domain", "orphan")


def quality_gate_audit(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Promote all entities to ``curated/`` through a quality gate, and count each day's rows by outcome.

    Each row gets the first matching outcome: duplicate, incomplete, out of domain, orphan, superseded or
    accepted. Every entity and day with rejected rows also gets a JSON record in ``alerts/``.
    """
    raw = RawZone(spark, data_dir)
    lake = Lake.open(spark, output_root)
    validated_dfs, curated_dfs = zip(
        *map_concurrently(
            spark, ENTITIES, lambda entity: _apply_quality_gate(raw, lake, entity)
        )
    )
    audit = lake.replace_table(
        "audit/quality_gate",
        _count_outcomes(union_all(validated_dfs), union_all(curated_dfs)),
    )

    alerts = summarize(
        audit,
        ["entity", "extract_date"],
        checked_rows="sum(row_count)",
        rejected_rows=f"sum(row_count) FILTER (WHERE {is_in('outcome', REJECTING_OUTCOMES)})",
    )
    build_overwrite_writer(alerts.where("rejected_rows > 0")).json(
        lake.path("alerts", "quality_gate")
    )
    return audit


def _apply_quality_gate(
    raw: RawZone, lake: Lake, entity: Entity
) -> tuple[DataFrame, DataFrame]:
    """Write one entity's curated and rejected rows. Return the validation results and curated rows for counting."""
    df = _with_raw_values(raw.stored(entity), entity)
    for field in entity.foreign_keys:
        df = with_membership_flag(
            df, f"has_{field.name}", raw.ids(ENTITIES_BY_NAME[field.parent], field.name)
        )
    rules_by_outcome = {
        "incomplete": {
            f"missing_{field.name}": is_missing(field) for field in entity.fields
        },
        "out_of_domain": {
            f"out_of_domain_{field.name}": is_out_of_domain(field)
            for field in entity.fields
        },
        "orphan": {
            f"orphan_{field.name}": f"({field.name} IS NOT NULL AND NOT has_{field.name})"
            for field in entity.foreign_keys
        },
    }
    outcome_expr = first_matching_label(
        {
            name: " OR ".join(rules.values())
            for name, rules in rules_by_outcome.items()
            if rules
        }
    )
    reasons_expr = concat_matching_labels(
        {
            code: condition
            for rules in rules_by_outcome.values()
            for code, condition in rules.items()
        }
    )
    validated = _materialize_validated(
        with_sql_columns(df, outcome=outcome_expr, reasons=reasons_expr)
    )

    accepted = newest(validated.where("outcome IS NULL"), [entity.key]).selectExpr(
        *entity.columns, "extract_date"
    )
    curated, _rejected = run_concurrently(
        lake.spark,
        lambda: lake.replace_table(f"curated/{entity.name}", accepted),
        lambda: _write_rejected(
            lake, f"rejected/quality_gate/{entity.name}", validated
        ),
    )
    key_exprs = [f"'{entity.name}' AS entity", "extract_date"]
    return validated.selectExpr(
        *key_exprs, "outcome", f"{entity.key} AS record_id", "batch_id"
    ), curated.selectExpr(*key_exprs)


def _count_outcomes(validated: DataFrame, curated: DataFrame) -> DataFrame:
    """Count rows by entity, extract date and outcome.

    Repeats of a record within a batch count as duplicates. Other valid rows that were not curated are superseded.
    """
    group_keys = ["entity", "extract_date"]
    validation_counts = summarize(
        validated,
        [*group_keys, "outcome"],
        raw_rows="count(*)",
        sent="count(DISTINCT record_id, batch_id)",
    )
    counts = with_sql_columns(
        validation_counts.join(
            summarize(curated, group_keys, curated="count(*)"), group_keys, "left"
        ),
        accepted="if(outcome IS NULL, coalesce(curated, 0), 0)",
    )
    outcome_exprs = [
        {"outcome": "'duplicate'", "row_count": "raw_rows - sent"},
        {"outcome": "coalesce(outcome, 'superseded')", "row_count": "sent - accepted"},
        {"outcome": "'accepted'", "row_count": "accepted"},
    ]
    nonzero_counts = unpivot(counts, group_keys, outcome_exprs).where("row_count > 0")
    return summarize(
        nonzero_counts, [*group_keys, "outcome"], row_count="sum(row_count)"
    )


def quarantine_bookings(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Split booking records into accepted and rejected tables, and return the rejected rows with all reason codes."""
    raw = RawZone(spark, data_dir)
    lake = Lake.open(spark, output_root)
    flights = raw.current(FLIGHTS).selectExpr(
        "flight_id", "scheduled_departure_ts", "true AS has_flight"
    )
    bookings = _with_raw_values(raw.stored(BOOKINGS).distinct(), BOOKINGS)
    flagged_bookings = with_membership_flag(
        bookings, "has_customer", raw.ids(CUSTOMERS, "customer_id")
    )
    rejection_rules = {
        "invalid_value": "NOT is_valid",
        "orphan_passenger_id": "customer_id IS NOT NULL AND NOT has_customer",
        "orphan_flight_id": "flight_id IS NOT NULL AND has_flight IS NULL",
        "booked_after_departure": BOOKED_AFTER_DEPARTURE,
    }
    validated = _materialize_validated(
        with_sql_columns(
            lookup_join(flagged_bookings, flights, "flight_id"),
            reasons=concat_matching_labels(rejection_rules),
        )
    )

    accepted = validated.where("reasons IS NULL").selectExpr(
        *BOOKINGS.columns, "batch_id", "extract_date"
    )
    failure_count_exprs = {
        reason: f"count_if({condition})"
        for reason, condition in rejection_rules.items()
    }
    counts = unpivot(
        summarize(
            validated,
            ["extract_date"],
            checked="count(*)",
            any_reason="count(reasons)",
            **failure_count_exprs,
        ),
        ["extract_date", "checked"],
        [
            {
                "reason": literal(reason),
                "passed": f"checked - {reason}",
                "rejected": reason,
            }
            for reason in ["any_reason", *rejection_rules]
        ],
    )
    rejected, *_others = run_concurrently(
        spark,
        lambda: _write_rejected(lake, "rejected/deliveries/bookings", validated),
        lambda: lake.replace_table("accepted/bookings", accepted, by=["extract_date"]),
        lambda: lake.replace_table("audit/booking_checks", counts),
    )
    return rejected.selectExpr(
        "booking_id", "batch_id", "extract_date", "reasons", "pnr", "fare_usd"
    )


def _with_raw_values(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Convert rows to the canonical schema, keeping their raw values in a ``sent`` struct for the quarantine table."""
    raw_values_expr = f"struct({', '.join(column for column in raw_df.columns if column not in LINEAGE_COLUMNS)}) AS sent"
    return to_canonical(raw_df, entity, [*LINEAGE_COLUMNS, raw_values_expr])


def _materialize_validated(df: DataFrame) -> DataFrame:
    """Materialize rows with their ``reasons``, keeping raw values only for the rejected rows that need them."""
    return materialize(with_sql_columns(df, sent="if(reasons IS NULL, NULL, sent)"))


def _write_rejected(lake: Lake, table: str, validated: DataFrame) -> DataFrame:
    rejected = validated.where("reasons IS NOT NULL").selectExpr(
        "sent.*", *LINEAGE_COLUMNS, "reasons"
    )
    return lake.replace_table(table, rejected.distinct(), by=["extract_date"])


def duplicate_emails(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """List the customers who share an email, keeping the lowest customer id and quarantining the rest."""
    customers = materialize(
        RawZone(spark, data_dir).current(CUSTOMERS).selectExpr(*CUSTOMERS.columns)
    )
    duplicate_groups = find_uniqueness_violations(
        customers, ["email"], "customer_id"
    ).toDF("email", "group_size", "kept_customer_id")
    ranked = with_position(
        lookup_join(customers, duplicate_groups, "email", "inner"),
        "email_rank",
        ["email"],
        ["customer_id"],
    )

    rejected = ranked.where("customer_id != kept_customer_id").selectExpr(
        *CUSTOMERS.columns, "kept_customer_id", "'duplicate_email' AS reason"
    )
    Lake.open(spark, output_root).replace_table("rejected/duplicate_emails", rejected)
    return ranked.selectExpr(
        "customer_id",
        "email",
        "group_size",
        "email_rank",
        "kept_customer_id",
        "email_rank > 1 AS is_rejected",
    )


def quarantine_cascade(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Reject invalid and orphaned records and all their dependents to preserve referential integrity.

    The foreign key graph is acyclic, so a single pass in topological order propagates every rejection.
    """
    raw = RawZone(spark, data_dir)
    lake = Lake.open(spark, output_root)
    outcomes_by_entity: dict[str, DataFrame] = {}

    def process_entity(entity: Entity) -> DataFrame:
        deduplicated = newest(
            raw.canonical(entity), [entity.key], ["is_valid", *RECENCY_COLUMNS]
        )
        validated = materialize(
            _with_rejection_cause(deduplicated, entity, outcomes_by_entity)
        )
        valid = validated.where("depth IS NULL").selectExpr(*entity.columns)
        rejection_causes = validated.where("depth >= 0").selectExpr(
            f"{entity.key} AS record_id", "depth", "cause", "via_column"
        )
        accepted, rejected = run_concurrently(
            spark,
            lambda: lake.replace_table(f"consistent/{entity.name}", valid),
            lambda: lake.replace_table(
                f"rejected/cascade/{entity.name}", rejection_causes
            ),
        )
        accepted_ids = accepted.selectExpr(f"{entity.key} AS record_id")
        outcomes_by_entity[entity.name] = rejected.unionByName(
            accepted_ids, allowMissingColumns=True
        )
        return rejected.selectExpr(f"'{entity.name}' AS entity", "*")

    return union_all(
        [
            rejected
            for level in get_dependency_levels()
            for rejected in map_concurrently(spark, level, process_entity)
        ]
    )


def _with_rejection_cause(
    df: DataFrame, entity: Entity, outcomes_by_entity: dict[str, DataFrame]
) -> DataFrame:
    """Add ``depth``, ``cause`` and ``via_column`` from row validity and parent outcomes; all are null if accepted."""
    foreign_key_cols = [field.name for field in entity.foreign_keys]
    for field in entity.foreign_keys:
        parents = outcomes_by_entity[field.parent].selectExpr(
            f"record_id AS {field.name}", f"struct(depth) AS {field.name}_fate"
        )
        df = lookup_join(df, parents, field.name)
    # Treat a missing parent as rejected at depth -1. Select the lowest depth, breaking ties by column order.
    parent_cause_exprs = [
        f"if({column}_fate IS NULL OR {column}_fate.depth IS NOT NULL, "
        f"struct(coalesce({column}_fate.depth, -1) + 1 AS depth, {position} AS place, '{column}' AS via_column), NULL)"
        for position, column in enumerate(foreign_key_cols)
    ]
    invalid_cause_expr = "if(is_valid, NULL, struct(0 AS depth, -1 AS place, string(NULL) AS via_column))"
    cause_conditions = {
        "invalid": "NOT is_valid",
        "orphan": "blame.depth = 0",
        "parent": "blame.depth > 0",
    }
    with_cause = with_sql_columns(
        df,
        blame=f"array_min(array({', '.join([invalid_cause_expr, *parent_cause_exprs])}))",
    )
    return with_cause.selectExpr(
        *entity.columns,
        "blame.depth",
        f"{first_matching_label(cause_conditions)} AS cause",
        "blame.via_column",
    )
