"""Aviation business rules: distances, block times, fares, delays and booking statuses."""

from opslake.functions.sql import clip, first_matching_label, map_value, is_in

# Network planning constants.
EARTH_RADIUS_KM = 6371
CRUISE_KMH = 780
TAXI_MINUTES = 30
MIN_BLOCK_MINUTES = 45
MIN_ROUTE_KM = 150

# Fare model in US dollars: per-kilometre rate, cabin multipliers, allowed variation and minimum fare.
FARE_PER_KM = 0.11
CABIN_FACTORS = {"economy": 1.0, "premium_economy": 1.55, "business": 3.1, "first": 5.2}
FARE_BAND = (0.82, 1.35)
MIN_FARE = 49

# A charge may differ from its fare by these factors (discounts and fees), and by rounding to cents.
CHARGE_BAND = (0.98, 1.06)
HALF_CENT = 0.005

# Arrival delays in minutes: the threshold for a late flight and the lower bound of each reporting band.
LATE_MINUTES = 15
DELAY_BANDS = {"severe": 180, "long": 60, "short": LATE_MINUTES}
MAX_PERCEIVED_DELAY = 180

# Predicates on canonical flights and bookings.
IS_LATE = f"(delay_minutes >= {LATE_MINUTES})"
IS_OPERATED = "(status != 'cancelled')"
IS_RELEASED = is_in("booking_status", ("cancelled", "refunded"))
IS_TRAVELLING = is_in("booking_status", ("confirmed", "checked_in"))
MAY_CHECK_BAGS = is_in("booking_status", ("confirmed", "checked_in", "no_show"))

# Predicate on canonical payments.
IS_USD_REVENUE = "(status = 'captured' AND currency = 'USD')"


def great_circle_km(from_lat: str, from_lon: str, to_lat: str, to_lon: str) -> str:
    """Return the haversine distance between two points given in degrees."""
    haversine = f"""(pow(sin(radians({to_lat} - {from_lat}) / 2), 2)
        + cos(radians({from_lat})) * cos(radians({to_lat})) * pow(sin(radians({to_lon} - {from_lon}) / 2), 2))"""
    return f"({2 * EARTH_RADIUS_KM} * atan2(sqrt(abs({haversine})), sqrt(abs(1 - {haversine}))))"


def block_minutes(distance_km: str) -> str:
    """Return the planned gate-to-gate time in minutes, rounded half to even."""
    return f"greatest({MIN_BLOCK_MINUTES}, bigint(rint({TAXI_MINUTES} + 60 * {distance_km} / {CRUISE_KMH})))"


def tariff_fare(distance_km: str, cabin: str, factor: float) -> str:
    """Return the fare for a given fare band factor. The result is exact if the distance is a decimal."""
    return f"greatest({MIN_FARE}, {distance_km} * {FARE_PER_KM} * {map_value(cabin, CABIN_FACTORS)} * {factor})"


def delay_band(delay_minutes: str) -> str:
    return first_matching_label(
        {
            band: f"{delay_minutes} >= {threshold}"
            for band, threshold in DELAY_BANDS.items()
        },
        "on_time",
    )


def expected_rating(delay_minutes: str) -> str:
    """Return 4.2 stars minus one per 90 minutes of capped delay, rounded. A single division keeps ties exact."""
    return clip(
        f"rint((378 - double(least({delay_minutes}, {MAX_PERCEIVED_DELAY}))) / 90)",
        1,
        5,
    )
