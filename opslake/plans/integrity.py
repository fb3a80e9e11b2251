"""Uniqueness, referential integrity and invariant checks across rows and tables.

These checks read the current rows, including invalid ones, to reflect the latest state of the sources. Nulls do
not count as violations, and a missing parent violates only the foreign key that references it.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from opslake.entities import (
    AIRCRAFT,
    AIRLINES,
    BAGGAGE,
    BOOKINGS,
    CUSTOMERS,
    ENTITIES,
    FEEDBACK,
    FLIGHTS,
    PARENT_ENTITIES,
    PAYMENTS,
    ROUTES,
    Entity,
)
from opslake.functions.aviation import (
    IS_LATE,
    IS_RELEASED,
    IS_TRAVELLING,
    MAY_CHECK_BAGS,
)
from opslake.functions.sql import literal, literal_list, map_value
from opslake.operators.dedup import find_uniqueness_violations
from opslake.operators.frames import (
    with_sql_columns,
    unpivot,
    explode_conditions,
    summarize,
    union_all,
)
from opslake.operators.joins import lookup_join
from opslake.runtime import map_concurrently, materialize, stage_in_small_tasks
from opslake.sources.raw import RawZone

Tables = Mapping[Entity, DataFrame]

BOOKED_AFTER_DEPARTURE = "booking_ts >= scheduled_departure_ts"

# Violation conditions, evaluated on flights joined to their aircraft and route.
FLIGHT_RULES = {
    "cancelled_with_actuals": "status = 'cancelled' AND coalesce(actual_departure_ts, actual_arrival_ts) IS NOT NULL",
    "cancelled_without_reason": "status = 'cancelled' AND cancellation_reason IS NULL",
    "arrived_without_departure": "status = 'arrived' AND actual_departure_ts IS NULL",
    "arrival_not_after_departure": "scheduled_arrival_ts <= scheduled_departure_ts",
    "status_against_delay": f"""CASE status
        WHEN 'arrived' THEN {IS_LATE} WHEN 'delayed' THEN NOT {IS_LATE} WHEN 'cancelled' THEN delay_minutes != 0
    END""",
    "aircraft_of_other_airline": "aircraft_airline_id != airline_id",
    "route_of_other_airline": "route_airline_id != airline_id",
    "airports_differ_from_route": "route_origin_id != origin_airport_id OR route_dest_id != dest_airport_id",
}

# Constraints a dataset must satisfy to pass validation, in addition to all its foreign keys.
BUSINESS_KEYS = {
    AIRLINES: "iata_code",
    AIRCRAFT: "tail_number",
    CUSTOMERS: "email",
    BOOKINGS: "booking_ref",
}
INVARIANTS = {
    ROUTES: {"route_loop": "origin_airport_id = dest_airport_id"},
    FLIGHTS: {
        "cancelled_departed": "status = 'cancelled' AND actual_departure_ts IS NOT NULL",
        "arrival_order": FLIGHT_RULES["arrival_not_after_departure"],
        "aircraft_owner": FLIGHT_RULES["aircraft_of_other_airline"],
        "route_owner": FLIGHT_RULES["route_of_other_airline"],
    },
    BOOKINGS: {"booking_order": BOOKED_AFTER_DEPARTURE},
}
_INVARIANT_COLUMNS = {
    FLIGHTS: [
        "status",
        "scheduled_departure_ts",
        "scheduled_arrival_ts",
        "actual_departure_ts",
    ],
    BOOKINGS: ["booking_ts"],
}


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unique-column values shared by multiple ids, and ids duplicated within a batch."""
    raw = RawZone(spark, data_dir)
    unique_columns = {
        entity: [field.name for field in entity.fields if field.unique]
        for entity in ENTITIES
    }
    duplicate_keys_df = _find_duplicate_keys(
        (raw.current(entity), entity, columns)
        for entity, columns in unique_columns.items()
        if columns
    )

    batch_counts_df = summarize(
        raw.deliveries(ENTITIES), ["entity", "record_id", "batch_id"], copies="count(*)"
    )
    duplicate_ids_df = with_sql_columns(
        summarize(
            batch_counts_df.where("copies > 1"),
            ["entity", "record_id"],
            row_count="max(copies)",
        ),
        column_name=map_value(
            "entity", {entity.name: entity.key for entity in ENTITIES}
        ),
        value_text="string(record_id)",
    )
    violations_df = duplicate_keys_df.unionByName(
        duplicate_ids_df.withColumnRenamed("record_id", "first_id")
    )
    return stage_in_small_tasks(violations_df, raw.deliveries(ENTITIES).count())


def fk_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parent ids that current rows reference but that were never delivered, across all foreign keys."""
    raw = RawZone(spark, data_dir)
    child_tables = {
        entity: raw.current(entity) for entity in ENTITIES if entity.foreign_keys
    }
    return _find_orphan_keys(
        child_tables,
        {parent: raw.ids(parent, parent.key) for parent in PARENT_ENTITIES},
    )


def validate(tables: Tables) -> DataFrame:
    """Return a pass/fail result per rule for a complete dataset of canonical tables with one row per id."""
    if missing := [entity.name for entity in ENTITIES if entity not in tables]:
        raise ValueError(f"data sets absent: {', '.join(missing)}")

    duplicates_df = _find_duplicate_keys(
        (tables[entity], entity, [column]) for entity, column in BUSINESS_KEYS.items()
    )
    duplicates_df = stage_in_small_tasks(
        duplicates_df,
        union_all(tables[entity].select() for entity in BUSINESS_KEYS).count(),
    )
    rule_inputs = {
        ROUTES: tables[ROUTES],
        FLIGHTS: _enrich_flights(tables),
        BOOKINGS: _join_bookings_to_departures(tables),
    }
    violation_dfs = [
        duplicates_df.selectExpr(
            "concat('unique:', entity, '.', column_name) AS rule_name",
            "row_count AS violations",
        ),
        _find_orphan_keys(tables, tables).selectExpr(
            "concat('fk:', entity, '.', column_name) AS rule_name",
            "child_rows AS violations",
        ),
        *(
            explode_conditions(rule_inputs[entity], "rule_name", rules).selectExpr(
                "rule_name", "1L AS violations"
            )
            for entity, rules in INVARIANTS.items()
        ),
    ]
    violations_df = summarize(
        union_all(violation_dfs), ["rule_name"], violations="sum(violations)"
    )
    rules_df = union_all(
        tables[entity]
        .selectExpr("count(*) AS checked")
        .selectExpr(
            f"explode(array({literal_list(_get_rule_names(entity))})) AS rule_name",
            "checked",
        )
        for entity in ENTITIES
        if _get_rule_names(entity)
    )
    return (
        rules_df.join(violations_df, "rule_name", "left")
        .fillna(0)
        .selectExpr("*", "violations = 0 AS passed")
    )


def integrity_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the uniqueness, foreign keys and invariants of the current rows, returning one result per rule."""
    raw = RawZone(spark, data_dir)
    raw.require(ENTITIES)

    def load_required_columns(entity: Entity) -> DataFrame:
        keys = [
            field.name
            for field in entity.fields
            if field.parent or field.name == BUSINESS_KEYS.get(entity)
        ]
        return materialize(
            raw.current(entity).selectExpr(
                entity.key, *keys, *_INVARIANT_COLUMNS.get(entity, ())
            )
        )

    return validate(
        dict(zip(ENTITIES, map_concurrently(spark, ENTITIES, load_required_columns)))
    )


def flight_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights with an inconsistent status, delay, timestamp, aircraft or route."""
    raw = RawZone(spark, data_dir)
    flights_df = _enrich_flights(
        {entity: raw.current(entity) for entity in (FLIGHTS, AIRCRAFT, ROUTES)}
    )
    violations_df = explode_conditions(flights_df, "rule_name", FLIGHT_RULES)
    return violations_df.selectExpr("flight_id", "rule_name", "status", "airline_id")


def temporal_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose timestamps are out of order, within the row or relative to its parent."""
    raw = RawZone(spark, data_dir)
    tables = {entity: raw.current(entity) for entity in ENTITIES}
    arrival_expr = "coalesce(actual_arrival_ts, scheduled_arrival_ts) AS arrival_ts"
    arrivals_df = tables[FLIGHTS].selectExpr("flight_id", arrival_expr)
    enriched_tables = {
        BOOKINGS: _join_bookings_to_departures(tables),
        PAYMENTS: lookup_join(
            tables[PAYMENTS],
            tables[BOOKINGS].select("booking_id", "booking_ts"),
            "booking_id",
        ),
        FEEDBACK: lookup_join(tables[FEEDBACK], arrivals_df, "flight_id"),
    }
    # Each rule is (name, event column, operator, limit column); a true comparison is a violation.
    common_rule = ("updated_before_created", "updated_at", "<", "created_at")
    parent_rules = {
        BOOKINGS: [
            ("booked_after_departure", "booking_ts", ">=", "scheduled_departure_ts")
        ],
        PAYMENTS: [("paid_before_booking", "payment_ts", "<=", "booking_ts")],
        FEEDBACK: [("feedback_before_arrival", "submitted_ts", "<=", "arrival_ts")],
    }

    def evaluate_rules(entity: Entity) -> DataFrame:
        rule_exprs = [
            {
                "rule_name": literal(name),
                "event_ts": event,
                "limit_ts": limit,
                "broken": f"{event} {operator} {limit}",
            }
            for name, event, operator, limit in [
                common_rule,
                *parent_rules.get(entity, ()),
            ]
        ]
        id_exprs = [f"'{entity.name}' AS entity", f"{entity.key} AS record_id"]
        return unpivot(
            enriched_tables.get(entity, tables[entity]), id_exprs, rule_exprs
        )

    return union_all(map(evaluate_rules, ENTITIES)).where("broken").drop("broken")


def state_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings, bags and feedback that are inconsistent with the state of their flight or booking."""
    raw = RawZone(spark, data_dir)
    cancelled_flights_df, bookings_df = map_concurrently(
        spark,
        [
            raw.current(FLIGHTS)
            .where("status = 'cancelled'")
            .selectExpr("flight_id", "true AS flight_cancelled"),
            raw.current(BOOKINGS).selectExpr(
                "booking_id", "customer_id", "flight_id", "booking_status"
            ),
        ],
        materialize,
    )
    booking_lookup_df = bookings_df.withColumnsRenamed(
        {"customer_id": "booked_customer_id", "flight_id": "booked_flight_id"}
    )
    rule_inputs = {
        BOOKINGS: lookup_join(bookings_df, cancelled_flights_df, "flight_id", "inner"),
        BAGGAGE: lookup_join(
            raw.current(BAGGAGE), booking_lookup_df, "booking_id", "inner"
        ),
        FEEDBACK: lookup_join(
            lookup_join(raw.current(FEEDBACK), booking_lookup_df, "booking_id"),
            cancelled_flights_df,
            "flight_id",
        ),
    }
    rules = {
        BOOKINGS: {"live_booking_on_cancelled_flight": f"NOT {IS_RELEASED}"},
        BAGGAGE: {"bag_on_ineligible_booking": f"NOT {MAY_CHECK_BAGS}"},
        FEEDBACK: {
            "feedback_on_ineligible_booking": f"NOT {IS_TRAVELLING}",
            "feedback_on_cancelled_flight": "flight_cancelled",
            "feedback_without_booking": """
                booking_id IS NOT NULL AND customer_id IS NOT NULL AND flight_id IS NOT NULL
                AND NOT (customer_id <=> booked_customer_id AND flight_id <=> booked_flight_id)""",
        },
    }
    return union_all(
        explode_conditions(df, "rule_name", rules[entity]).selectExpr(
            "rule_name", f"{entity.key} AS record_id", "booking_id"
        )
        for entity, df in rule_inputs.items()
    )


def _get_rule_names(entity: Entity) -> list[str]:
    unique_rules = (
        [f"unique:{entity.name}.{BUSINESS_KEYS[entity]}"]
        if entity in BUSINESS_KEYS
        else []
    )
    return [
        *unique_rules,
        *(f"fk:{entity.name}.{field.name}" for field in entity.foreign_keys),
        *INVARIANTS.get(entity, ()),
    ]


def _find_duplicate_keys(
    unique_constraints: Iterable[tuple[DataFrame, Entity, list[str]]],
) -> DataFrame:
    """Return the values shared by more than one id in each table's unique columns."""
    values_df = union_all(
        unpivot(
            df,
            [f"'{entity.name}' AS entity", f"{entity.key} AS record_id"],
            [
                {"column_name": literal(column), "value_text": column}
                for column in columns
            ],
        )
        for df, entity, columns in unique_constraints
    )
    return find_uniqueness_violations(
        values_df, ["entity", "column_name", "value_text"], "record_id"
    )


def _find_orphan_keys(child_tables: Tables, parent_tables: Tables) -> DataFrame:
    """Check all foreign keys in one anti join. Child rows are pre-aggregated by key to avoid skew from hot keys."""
    foreign_keys_df = union_all(
        unpivot(
            df,
            [f"'{entity.name}' AS entity", f"{entity.key} AS child_id"],
            [
                {
                    "column_name": literal(field.name),
                    "missing_id": field.name,
                    "parent_entity": literal(field.parent),
                }
                for field in entity.foreign_keys
            ],
        )
        for entity, df in child_tables.items()
        if entity.foreign_keys
    )
    key_counts_df = summarize(
        foreign_keys_df.where("missing_id IS NOT NULL"),
        ["entity", "column_name", "missing_id", "parent_entity"],
        child_rows="count(*)",
        first_child_id="min(child_id)",
    )
    parent_ids_df = union_all(
        parent_tables[parent].selectExpr(
            f"'{parent.name}' AS parent_entity", f"{parent.key} AS missing_id"
        )
        for parent in PARENT_ENTITIES
    )
    return key_counts_df.join(
        parent_ids_df.distinct(), parent_ids_df.columns, "left_anti"
    ).selectExpr(*key_counts_df.columns)


def _enrich_flights(tables: Tables) -> DataFrame:
    aircraft_df = tables[AIRCRAFT].selectExpr(
        "aircraft_id", "airline_id AS aircraft_airline_id"
    )
    routes_df = tables[ROUTES].selectExpr(
        "route_id",
        "airline_id AS route_airline_id",
        "origin_airport_id AS route_origin_id",
        "dest_airport_id AS route_dest_id",
    )
    return lookup_join(
        lookup_join(tables[FLIGHTS], aircraft_df, "aircraft_id"), routes_df, "route_id"
    )


def _join_bookings_to_departures(tables: Tables) -> DataFrame:
    return lookup_join(
        tables[BOOKINGS],
        tables[FLIGHTS].select("flight_id", "scheduled_departure_ts"),
        "flight_id",
    )
