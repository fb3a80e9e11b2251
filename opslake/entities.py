"""The data model: five source systems, ten entities and their schemas.

Readers, writers, mappings and most data quality rules are generated from these declarations.
"""

from dataclasses import KW_ONLY, dataclass
from datetime import UTC, date, datetime, time

from opslake.functions.readings import (
    BIGINT,
    DAY,
    DOUBLE,
    FARE,
    FLAG,
    LOWER,
    NUMBER,
    PHONE,
    TEXT,
    TIME,
    TIMESTAMP,
    TRIM,
    UPPER,
    WHOLE_NUMBER,
    FieldParser,
)

# Lineage columns on every extract record; the raw tables add the date of the extract's directory.
SOURCE_LINEAGE_COLUMNS = {
    "source_system": "string",
    "ingestion_timestamp": "timestamp",
    "batch_id": "string",
    "file_name": "string",
}
LINEAGE_COLUMNS = {**SOURCE_LINEAGE_COLUMNS, "extract_date": "date"}

# Ordering columns for rows with the same primary key; the highest values identify the latest record.
RECENCY_COLUMNS = ("updated_at", "ingestion_timestamp", "batch_id")

# A change to any of these columns creates a new customer version (SCD Type 2).
TRACKED_CUSTOMER_COLUMNS = ("loyalty_tier", "email", "phone")

# File extension for each extract format.
EXTENSIONS = {
    "csv": "csv",
    "parquet": "parquet",
    "ndjson": "jsonl",
    "records": "json",
    "envelope": "json",
}


@dataclass(frozen=True)
class System:
    """A source system that delivers a full snapshot or an incremental extract daily by ``due`` UTC."""

    code: str
    name: str
    due: time
    sends_snapshots: bool = False

    def due_on(self, day: date) -> datetime:
        return datetime.combine(day, self.due, UTC)


@dataclass(frozen=True)
class Field:
    """A column and its names in the lake (``name``), the raw table (``stored``) and extract files (``wire``)."""

    name: str
    stored: str
    wire: str
    reading: FieldParser
    _: KW_ONLY
    optional: bool = False
    unique: bool = False
    domain: tuple[str | int, ...] = ()
    parent: str | None = None

    @property
    def from_stored(self) -> str:
        """SQL expression that converts the raw table column to its canonical value."""
        return self.reading.read(self.stored, self.reading.stored_type)


@dataclass(frozen=True, eq=False, repr=False)
class Entity:
    """A dataset: lake name, raw table, source system, file name token, file format and fields (primary key first)."""

    name: str
    table: str
    system: System
    token: str
    wire_form: str
    fields: tuple[Field, ...]

    def __repr__(self) -> str:
        return self.name

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def stored_key(self) -> str:
        return self.fields[0].stored

    @property
    def extension(self) -> str:
        return EXTENSIONS[self.wire_form]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def wire_names(self) -> list[str]:
        """Expected field names of an extract record, including lineage columns."""
        return [field.wire for field in self.fields] + list(SOURCE_LINEAGE_COLUMNS)

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def schema(self) -> str:
        """The canonical schema as a DDL string."""
        return ", ".join(
            f"{field.name} {field.reading.sql_type}" for field in self.fields
        )

    @property
    def versioned_schema(self) -> str:
        """The canonical schema plus the lineage columns needed to order record versions, as a DDL string."""
        return f"{self.schema}, ingestion_timestamp timestamp, batch_id string"

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


MASTER_DATA = System("mdm", "master_data", time(1, 10), sends_snapshots=True)
CUSTOMER_CARE = System("crm", "customer", time(1, 45))
FLIGHT_OPS = System("fos", "flight_ops", time(2, 15))
RESERVATIONS = System("pss", "booking", time(2, 40))
SETTLEMENT = System("pay", "payment", time(3, 5))

# Allowed values for categorical columns.
AIRLINE_STATES = ("active", "inactive")
AIRCRAFT_STATES = ("active", "maintenance", "retired")
LOYALTY_TIERS = ("standard", "silver", "gold", "platinum")
FLIGHT_STATES = ("arrived", "delayed", "cancelled", "diverted")
CANCEL_REASONS = ("weather", "mechanical", "crew", "atc", "security", "other")
CABINS = ("economy", "premium_economy", "business", "first")
BOOKING_STATES = ("confirmed", "checked_in", "no_show", "cancelled", "refunded")
PAYMENT_METHODS = ("card", "wallet", "miles", "bank_transfer")
PAYMENT_STATES = ("captured", "failed", "refunded", "pending")
BAG_STATES = ("checked", "loaded", "claimed", "delayed", "lost")
RATINGS = tuple(range(1, 6))
NPS_SCORES = tuple(range(11))

_AIRLINE_FIELDS = (
    Field("airline_id", "airline_id", "airline_id", BIGINT),
    Field("iata_code", "iata", "iata", TRIM, unique=True),
    Field("icao_code", "icao", "icao", TRIM, unique=True),
    Field("airline_name", "airline_name", "name", TRIM),
    Field("country", "country", "country", TEXT),
    Field("alliance", "alliance", "alliance", TEXT),
    Field("headquarters_city", "hq_city", "hq_city", TEXT),
    Field("founded_year", "founded_year", "founded_year", WHOLE_NUMBER),
    Field("status", "status", "status", LOWER, domain=AIRLINE_STATES),
    Field("created_at", "created_at", "created_at", TIME),
    Field("updated_at", "updated_at", "updated_at", TIME),
)
_AIRPORT_FIELDS = (
    Field("airport_id", "airport_id", "airport_id", BIGINT),
    Field("iata_code", "iata", "iata", TRIM, unique=True),
    Field("icao_code", "icao", "icao", TRIM, unique=True),
    Field("airport_name", "airport_name", "name", TEXT),
    Field("city", "city", "city", TEXT),
    Field("country", "country", "country", TEXT),
    Field("region", "geo_region", "region", TEXT),
    Field("timezone", "tz", "tz", TEXT),
    Field("latitude", "lat", "lat", NUMBER),
    Field("longitude", "lon", "lon", NUMBER),
    Field("created_at", "created_at", "created_at", TIME),
    Field("updated_at", "updated_at", "updated_at", TIME),
)
_AIRCRAFT_FIELDS = (
    Field("aircraft_id", "aircraft_id", "aircraft_id", BIGINT),
    Field("airline_id", "airline_id", "airline_id", BIGINT, parent="airlines"),
    Field("tail_number", "tail_number", "tail_number", TEXT, unique=True),
    Field("manufacturer", "manufacturer", "manufacturer", TEXT),
    Field("model", "model", "model", TEXT),
    Field("capacity", "capacity", "capacity", BIGINT),
    Field("manufacture_year", "manufacture_year", "manufacture_year", BIGINT),
    Field("status", "status", "status", TEXT, domain=AIRCRAFT_STATES),
    Field("created_at", "created_at", "created_at", TIMESTAMP),
    Field("updated_at", "updated_at", "updated_at", TIMESTAMP),
)
_ROUTE_FIELDS = (
    Field("route_id", "route_id", "ROUTE_ID", BIGINT),
    Field("airline_id", "al_id", "AL_ID", BIGINT, parent="airlines"),
    Field("origin_airport_id", "orig_id", "ORIG_ID", BIGINT, parent="airports"),
    Field("dest_airport_id", "dest_id", "DEST_ID", BIGINT, parent="airports"),
    Field("distance_km", "dist_km", "DIST_KM", NUMBER),
    Field("typical_duration_min", "block_min", "BLOCK_MIN", WHOLE_NUMBER),
    Field("is_international", "intl_flag", "INTL_FLAG", FLAG),
    Field("created_at", "created_at", "CREATED_AT", TIME),
    Field("updated_at", "updated_at", "UPDATED_AT", TIME),
)
_CUSTOMER_FIELDS = (
    Field("customer_id", "customer_id", "CustomerID", BIGINT),
    Field("first_name", "first_name", "FirstName", TRIM),
    Field("last_name", "last_name", "LastName", TRIM),
    Field("email", "email", "Email", LOWER, unique=True),
    Field("phone", "phone", "Phone", PHONE),
    Field("date_of_birth", "dob", "DOB", DAY),
    Field("nationality", "nationality", "Nationality", TEXT),
    Field("loyalty_tier", "loyalty_tier", "LoyaltyTier", LOWER, domain=LOYALTY_TIERS),
    Field("created_at", "created_at", "CreatedAt", TIME),
    Field("updated_at", "updated_at", "UpdatedAt", TIME),
)
_FLIGHT_FIELDS = (
    Field("flight_id", "flight_id", "FLIGHT_ID", BIGINT),
    Field("flight_number", "flight_no", "FLIGHT_NO", TEXT),
    Field("airline_id", "carrier_id", "CARRIER_ID", BIGINT, parent="airlines"),
    Field("aircraft_id", "tail_ac_id", "TAIL_AC_ID", BIGINT, parent="aircraft"),
    Field("route_id", "route_id", "ROUTE_ID", BIGINT, parent="routes"),
    Field(
        "origin_airport_id",
        "orig_airport_id",
        "ORIG_AIRPORT_ID",
        BIGINT,
        parent="airports",
    ),
    Field(
        "dest_airport_id",
        "dest_airport_id",
        "DEST_AIRPORT_ID",
        BIGINT,
        parent="airports",
    ),
    Field("scheduled_departure_ts", "skd_dep_utc", "SKD_DEP_UTC", TIMESTAMP),
    Field("scheduled_arrival_ts", "skd_arr_utc", "SKD_ARR_UTC", TIMESTAMP),
    Field(
        "actual_departure_ts", "act_dep_utc", "ACT_DEP_UTC", TIMESTAMP, optional=True
    ),
    Field("actual_arrival_ts", "act_arr_utc", "ACT_ARR_UTC", TIMESTAMP, optional=True),
    Field("status", "flt_status", "FLT_STATUS", LOWER, domain=FLIGHT_STATES),
    Field("delay_minutes", "delay_min", "DELAY_MIN", BIGINT),
    Field(
        "cancellation_reason",
        "cxl_reason",
        "CXL_REASON",
        LOWER,
        optional=True,
        domain=CANCEL_REASONS,
    ),
    Field("distance_km", "dist_km", "DIST_KM", DOUBLE),
    Field("created_at", "created_ts", "CREATED_TS", TIMESTAMP),
    Field("updated_at", "updated_ts", "UPDATED_TS", TIMESTAMP),
)
_BOOKING_FIELDS = (
    Field("booking_id", "booking_id", "BOOKING_ID", BIGINT),
    Field("booking_ref", "pnr", "PNR", TRIM, unique=True),
    Field("customer_id", "pax_id", "PAX_ID", BIGINT, parent="customers"),
    Field("flight_id", "flt_id", "FLT_ID", BIGINT, parent="flights"),
    Field("booking_ts", "booked_at", "BOOKED_AT", TIME),
    Field("cabin_class", "cabin", "CABIN", LOWER, domain=CABINS),
    Field("seat_number", "seat", "SEAT", TEXT),
    Field("fare_amount", "fare_usd", "FARE_USD", FARE),
    Field("booking_status", "pnr_status", "PNR_STATUS", LOWER, domain=BOOKING_STATES),
    Field("created_at", "created_at", "CREATED_AT", TIME),
    Field("updated_at", "updated_at", "UPDATED_AT", TIME),
)
_PAYMENT_FIELDS = (
    Field("payment_id", "payment_id", "paymentId", BIGINT),
    Field("booking_id", "booking_id", "bookingId", BIGINT, parent="bookings"),
    Field("payment_ts", "paid_at", "paidAt", TIME),
    Field("amount", "amount", "amount", NUMBER),
    Field("currency", "currency", "currency", UPPER),
    Field("method", "pay_method", "method", LOWER, domain=PAYMENT_METHODS),
    Field("status", "status", "status", LOWER, domain=PAYMENT_STATES),
    Field("transaction_ref", "txn_ref", "txnRef", TEXT, unique=True),
    Field("created_at", "created_at", "createdAt", TIME),
    Field("updated_at", "updated_at", "updatedAt", TIME),
)
_BAGGAGE_FIELDS = (
    Field("baggage_id", "bag_id", "bagId", BIGINT),
    Field("booking_id", "pnr_booking_id", "pnrBookingId", BIGINT, parent="bookings"),
    Field("tag_number", "bag_tag", "bagTag", TEXT, unique=True),
    Field("piece_count", "pieces", "pieces", BIGINT),
    Field("weight_kg", "weight_kg", "weightKg", DOUBLE),
    Field("status", "bag_status", "bagStatus", LOWER, domain=BAG_STATES),
    Field("created_at", "created_at", "createdAt", TIME),
    Field("updated_at", "updated_at", "updatedAt", TIME),
)
_FEEDBACK_FIELDS = (
    Field("feedback_id", "feedback_id", "feedbackId", BIGINT),
    Field("customer_id", "customer_id", "customerId", BIGINT, parent="customers"),
    Field("flight_id", "flight_id", "flightId", BIGINT, parent="flights"),
    Field("booking_id", "booking_id", "bookingId", BIGINT, parent="bookings"),
    Field("rating", "rating", "rating", BIGINT, domain=RATINGS),
    Field("nps_score", "nps", "nps", BIGINT, domain=NPS_SCORES),
    Field("comments", "comments", "comments", TEXT, optional=True),
    Field("submitted_ts", "submitted_at", "submittedAt", TIME),
    Field("created_at", "created_at", "createdAt", TIME),
    Field("updated_at", "updated_at", "updatedAt", TIME),
)

AIRLINES = Entity(
    "airlines", "mdm_airlines", MASTER_DATA, "AIRLINES", "csv", _AIRLINE_FIELDS
)
AIRPORTS = Entity(
    "airports", "mdm_airports", MASTER_DATA, "AIRPORTS", "csv", _AIRPORT_FIELDS
)
AIRCRAFT = Entity(
    "aircraft", "mdm_aircraft", MASTER_DATA, "AIRCRAFT", "parquet", _AIRCRAFT_FIELDS
)
ROUTES = Entity("routes", "mdm_routes", MASTER_DATA, "ROUTES", "csv", _ROUTE_FIELDS)
CUSTOMERS = Entity(
    "customers", "crm_customers", CUSTOMER_CARE, "CUSTOMERS", "csv", _CUSTOMER_FIELDS
)
FLIGHTS = Entity(
    "flights", "fos_flights", FLIGHT_OPS, "FLIGHTS", "parquet", _FLIGHT_FIELDS
)
BOOKINGS = Entity(
    "bookings", "pss_bookings", RESERVATIONS, "BOOKINGS", "csv", _BOOKING_FIELDS
)
PAYMENTS = Entity(
    "payments", "pay_settlements", SETTLEMENT, "SETTLEMENT", "envelope", _PAYMENT_FIELDS
)
BAGGAGE = Entity(
    "baggage", "fos_baggage", FLIGHT_OPS, "BAGGAGE", "ndjson", _BAGGAGE_FIELDS
)
FEEDBACK = Entity(
    "customer_feedback",
    "crm_feedback",
    CUSTOMER_CARE,
    "FEEDBACK",
    "records",
    _FEEDBACK_FIELDS,
)

# Topological order: each entity is listed after the entities it references.
ENTITIES = (
    AIRLINES,
    AIRPORTS,
    AIRCRAFT,
    ROUTES,
    CUSTOMERS,
    FLIGHTS,
    BOOKINGS,
    PAYMENTS,
    BAGGAGE,
    FEEDBACK,
)
ENTITIES_BY_NAME = {entity.name: entity for entity in ENTITIES}
PARENT_ENTITIES = tuple(
    dict.fromkeys(
        ENTITIES_BY_NAME[field.parent]
        for entity in ENTITIES
        for field in entity.foreign_keys
    )
)
SNAPSHOT_ENTITIES = tuple(
    entity for entity in ENTITIES if entity.system.sends_snapshots
)
CHANGE_FEED_ENTITIES = tuple(
    entity for entity in ENTITIES if not entity.system.sends_snapshots
)


def get_dependency_levels() -> list[list[Entity]]:
    """Group entities by dependency level, parents first. Entities in the same level can run in parallel."""
    depth: dict[str, int] = {}
    for entity in ENTITIES:
        depth[entity.name] = max(
            (depth[field.parent] + 1 for field in entity.foreign_keys), default=0
        )
    return [
        [entity for entity in ENTITIES if depth[entity.name] == level]
        for level in sorted(set(depth.values()))
    ]
