"""Plausibility checks on cleaned data: charges, fares and route geometry."""

from pyspark.sql import DataFrame, SparkSession

from opslake.entities import AIRPORTS, BOOKINGS, PAYMENTS, ROUTES
from opslake.functions.aviation import (
    CHARGE_BAND,
    FARE_BAND,
    HALF_CENT,
    IS_USD_REVENUE,
    MIN_ROUTE_KM,
    block_minutes,
    tariff_fare,
)
from opslake.functions.money import compare_as_decimals
from opslake.functions.sql import first_matching_label, concat_matching_labels, sum_if
from opslake.operators.frames import with_sql_columns, summarize
from opslake.plans.views import bookings_on_flights, with_geometry
from opslake.sources.raw import RawZone

DISTANCE_TOLERANCE_KM = 0.1


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bookings with payments and assign each booking id a status, such as ``no_payment`` or ``ok``."""
    raw = RawZone(spark, data_dir)
    bookings = raw.clean(BOOKINGS).selectExpr(
        "booking_id", "booking_status", "fare_amount"
    )
    payments = summarize(
        raw.clean(PAYMENTS),
        ["booking_id"],
        attempts="count(*)",
        captures="count_if(status = 'captured')",
        captured_usd=sum_if("amount", IS_USD_REVENUE),
        refunds="count_if(status = 'refunded')",
        usd_captures=f"count_if({IS_USD_REVENUE})",
    )
    min_factor, max_factor = CHARGE_BAND

    def is_amount_mismatch(charge: str, fare: str) -> str:
        return f"({charge} < {min_factor} * {fare} - {HALF_CENT} OR {charge} > {max_factor} * {fare} + {HALF_CENT})"

    status_conditions = {
        "no_booking": "booking_status IS NULL",
        "no_payment": "attempts = 0",
        "refund_missing": "booking_status = 'refunded' AND refunds = 0",
        "refunded": "refunds > 0",
        "not_captured": "captures = 0",
        "captured_twice": "captures > 1",
        "other_currency": "usd_captures = 0",
        "amount_mismatch": compare_as_decimals(
            is_amount_mismatch, "captured_usd", "fare_amount"
        ),
    }
    joined = bookings.join(payments, "booking_id", "full").fillna(0, payments.columns)
    return with_sql_columns(
        joined, verdict=first_matching_label(status_conditions, "ok")
    ).drop("refunds", "usd_captures")


def fare_band_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bookings whose fare lies outside the tariff's band for their distance and cabin."""
    min_factor, max_factor = FARE_BAND

    def is_below_band(fare: str, distance: str) -> str:
        return (
            f"{fare} + {HALF_CENT} < {tariff_fare(distance, 'cabin_class', min_factor)}"
        )

    def is_above_band(fare: str, distance: str) -> str:
        return (
            f"{fare} - {HALF_CENT} > {tariff_fare(distance, 'cabin_class', max_factor)}"
        )

    violation_conditions = {
        "low": compare_as_decimals(is_below_band, "fare_amount", "distance_km"),
        "high": compare_as_decimals(is_above_band, "fare_amount", "distance_km"),
    }
    validated = bookings_on_flights(RawZone(spark, data_dir), "distance_km").selectExpr(
        "booking_id",
        "flight_id",
        "cabin_class",
        "fare_amount",
        f"{tariff_fare('distance_km', 'cabin_class', min_factor)} AS low_fare",
        f"{tariff_fare('distance_km', 'cabin_class', max_factor)} AS high_fare",
        f"{first_matching_label(violation_conditions)} AS side",
    )
    return validated.where("side IS NOT NULL")


def route_geometry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List routes that are too short, or whose distance, block time or international flag conflicts with airport data."""
    raw = RawZone(spark, data_dir)
    routes = with_sql_columns(
        with_geometry(raw.clean(ROUTES), raw.clean(AIRPORTS)),
        expected_minutes=block_minutes("great_circle_km"),
    )
    violation_conditions = {
        "distance": f"abs(distance_km - great_circle_km) > {DISTANCE_TOLERANCE_KM}",
        "duration": "typical_duration_min != expected_minutes",
        "flag": "is_international != crosses_border",
        "too_short": f"great_circle_km < {MIN_ROUTE_KM}",
    }
    validated = routes.selectExpr(
        "route_id",
        "bround(great_circle_km, 1) AS expected_km",
        "expected_minutes",
        "crosses_border AS expected_international",
        f"{concat_matching_labels(violation_conditions)} AS findings",
    )
    return validated.where("findings IS NOT NULL")
