"""Cell-level data quality profiling for source system owners."""

from pyspark.sql import DataFrame, SparkSession

from opslake.entities import (
    AIRLINES,
    AIRPORTS,
    BAGGAGE,
    BOOKINGS,
    CUSTOMERS,
    ENTITIES,
    FLIGHTS,
    LINEAGE_COLUMNS,
    PAYMENTS,
    RECENCY_COLUMNS,
    ROUTES,
    Entity,
    Field,
)
from opslake.functions.readings import DAY, LOWER, PHONE, TRIM, UPPER, is_blank
from opslake.functions.sql import struct_array, first_matching_label, literal
from opslake.operators.canonical import is_missing, is_out_of_domain, to_canonical
from opslake.operators.dedup import newest, find_uniqueness_violations
from opslake.operators.frames import (
    with_sql_columns,
    unpivot,
    explode_conditions,
    summarize,
    union_all,
)
from opslake.operators.joins import lookup_join, with_membership_flag
from opslake.runtime import materialize
from opslake.sources.raw import RawZone

# Known source system defects: reason codes mapped to SQL conditions on the stored values.
_PADDED_CODE = {"iata_trailing_space": "endswith(iata, ' ')"}
KNOWN_DEFECTS = {
    AIRLINES: _PADDED_CODE,
    AIRPORTS: _PADDED_CODE,
    ROUTES: {"blank_intl_flag": "coalesce(trim(intl_flag), '') = ''"},
    CUSTOMERS: {
        "null_email": "coalesce(email, '') = ''",
        "phone_with_dashes": "contains(phone, '-')",
        "dob_us_date_format": r"dob RLIKE r'^\d\d/\d\d/\d{4}\z'",
        "duplicate_email": "email_is_shared",
    },
    FLIGHTS: {
        "delayed_status_with_zero_delay": "lower(flt_status) = 'delayed' AND delay_min = 0",
        "mixed_case_flight_status": "flt_status != lower(flt_status)",
        "arrived_flight_null_actual_departure": "lower(flt_status) = 'arrived' AND act_dep_utc IS NULL",
    },
    BOOKINGS: {
        "pnr_trailing_whitespace": "endswith(pnr, ' ') OR endswith(pnr, '\t')",
        "mixed_case_pnr_status": "pnr_status != lower(pnr_status)",
        "fare_prefixed_with_dollar_sign": "startswith(fare_usd, '$')",
        "orphan_passenger_id": "pax_id IS NOT NULL AND NOT passenger_is_known",
    },
    PAYMENTS: {
        "lowercase_currency": "currency != upper(currency)",
        "missing_transaction_ref": "coalesce(txn_ref, '') = ''",
    },
    BAGGAGE: {
        "null_piece_count": "pieces IS NULL",
        "undeclared_station_code_field": "station_code IS NOT NULL",
    },
}

# Field conversions that normalize a string rather than cast it to another type.
_REPAIRS = (TRIM, LOWER, UPPER, PHONE, DAY)


def defect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the known source defects by entity, extract date and reason code."""
    raw = RawZone(spark, data_dir)
    tables = {entity: raw.stored(entity) for entity in KNOWN_DEFECTS}
    duplicate_counts = summarize(
        tables[BOOKINGS],
        ["extract_date", "batch_id", "booking_id"],
        row_count="count(*) - 1",
    )
    duplicate_defects = duplicate_counts.where("row_count > 0").selectExpr(
        "'bookings' AS entity",
        "extract_date",
        "'duplicate_booking_rows' AS defect",
        "row_count",
    )

    customers = with_sql_columns(
        tables[CUSTOMERS], address=CUSTOMERS.field("email").from_stored
    )
    shared_emails = find_uniqueness_violations(
        customers, ["address"], "customer_id"
    ).select("address")
    tables[CUSTOMERS] = with_membership_flag(
        customers, "email_is_shared", shared_emails
    )
    tables[BOOKINGS] = with_membership_flag(
        tables[BOOKINGS], "passenger_is_known", raw.ids(CUSTOMERS, "pax_id")
    )
    defect_dfs = [
        explode_conditions(tables[entity], "defect", defects).selectExpr(
            f"'{entity.name}' AS entity", "extract_date", "defect", "1L AS row_count"
        )
        for entity, defects in KNOWN_DEFECTS.items()
    ]
    return summarize(
        union_all([*defect_dfs, duplicate_defects]),
        ["entity", "extract_date", "defect"],
        row_count="sum(row_count)",
    )


def repair_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every string that ingestion normalizes, with its raw and repaired values."""
    raw = RawZone(spark, data_dir)
    log_dfs = []
    for entity in ENTITIES:
        field_exprs = [
            {
                "column_name": literal(field.name),
                "repair": literal(field.reading.name),
                "raw_value": field.stored,
                "repaired_value": f"string({field.from_stored})",
            }
            for field in entity.fields
            if field.reading in _REPAIRS
        ]
        if field_exprs:
            id_exprs = [
                f"'{entity.name}' AS entity",
                f"{entity.stored_key} AS record_id",
                "batch_id",
            ]
            log_dfs.append(unpivot(raw.stored(entity), id_exprs, field_exprs))
    return union_all(log_dfs).where("raw_value != repaired_value").distinct()


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing, unparseable and out-of-domain values in the latest version of each record."""
    raw = RawZone(spark, data_dir)
    validated = union_all(
        _with_invalid_cells(raw.stored(entity), entity) for entity in ENTITIES
    )
    latest = newest(validated, ["record_id", "entity"])
    return latest.selectExpr("entity", "record_id", "inline(cells)").where(
        "problem IS NOT NULL"
    )


def _with_invalid_cells(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return each row's id and recency columns. Only invalid rows populate ``cells``, to keep the shuffle small."""
    raw_value_exprs = [
        f"{field.stored} AS sent_{field.name}" for field in entity.fields
    ]
    cells_expr = struct_array(
        {
            "column_name": literal(field.name),
            "problem": _violation_type_expr(field),
            "raw_value": f"string(sent_{field.name})",
        }
        for field in entity.fields[1:]
    )
    return to_canonical(
        raw_df, entity, keep=[*LINEAGE_COLUMNS, *raw_value_exprs]
    ).selectExpr(
        f"'{entity.name}' AS entity",
        f"{entity.key} AS record_id",
        *RECENCY_COLUMNS,
        f"if(is_valid, NULL, {cells_expr}) AS cells",
    )


def _violation_type_expr(field: Field) -> str:
    raw_col = f"sent_{field.name}"
    is_empty = (
        f"{is_blank(raw_col)} IS NOT FALSE"
        if field.reading.stored_type == "string"
        else f"{raw_col} IS NULL"
    )
    return first_matching_label(
        {
            "missing": f"{is_missing(field)} AND {is_empty}",
            "unreadable": is_missing(field),
            "out_of_domain": is_out_of_domain(field),
        }
    )


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value distribution of each status, class and score column over the current rows."""
    raw = RawZone(spark, data_dir)
    group_keys = ["entity", "column_name"]
    value_dfs = []
    for entity in ENTITIES:
        field_exprs = [
            {
                "column_name": literal(field.name),
                "value_text": f"coalesce(string({field.name}), '')",
            }
            for field in entity.fields
            if field.domain
        ]
        if field_exprs:
            value_dfs.append(
                unpivot(
                    raw.current(entity), [f"'{entity.name}' AS entity"], field_exprs
                )
            )
    counts = materialize(
        summarize(
            union_all(value_dfs), [*group_keys, "value_text"], row_count="count(*)"
        )
    )

    # Dirty columns can have high cardinality but few distinct counts, so rank the counts instead of the values.
    frequency_ranks = summarize(
        counts, [*group_keys, "row_count"], tied="count(*)"
    ).selectExpr(
        *group_keys,
        "row_count",
        "row_count / sum(row_count * tied) OVER (PARTITION BY entity, column_name) AS share",
        "int(sum(tied) OVER (PARTITION BY entity, column_name ORDER BY row_count DESC) - tied + 1) AS frequency_rank",
    )
    return lookup_join(counts, frequency_ranks, [*group_keys, "row_count"]).selectExpr(
        *counts.columns, "share", "frequency_rank"
    )
