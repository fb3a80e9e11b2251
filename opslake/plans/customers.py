"""Customer analytics jobs: identity resolution, revenue attribution and feedback."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from opslake.entities import BOOKINGS, CUSTOMERS, FEEDBACK, PAYMENTS
from opslake.functions.aviation import IS_USD_REVENUE, delay_band, expected_rating
from opslake.functions.codes import deterministic_hash
from opslake.functions.dates import utc_month
from opslake.operators.dedup import newest_valid, find_uniqueness_violations
from opslake.operators.frames import with_sql_columns, summarize
from opslake.operators.graph import connected_components
from opslake.operators.joins import as_of_join, lookup_join
from opslake.operators.sampling import sample_exact_fraction
from opslake.plans.views import flown_bookings, rated_flights
from opslake.runtime import materialize
from opslake.sources.raw import RawZone


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs that ever shared an email or phone, directly or transitively, as merge candidates."""
    customers = RawZone(spark, data_dir).canonical(CUSTOMERS)
    contacts = customers.selectExpr(
        "customer_id", "posexplode(array(email, phone)) AS (channel, contact)"
    )
    # Link each customer only to the lowest ID with the same contact, which gives n edges instead of n squared.
    shared_contacts = find_uniqueness_violations(
        contacts, ["channel", "contact"], "customer_id"
    )
    edges = lookup_join(
        contacts, shared_contacts, ["channel", "contact"], "inner"
    ).select("customer_id", "first_id")

    members = connected_components(edges).toDF("customer_id", "cluster_id")
    cluster_sizes = summarize(members, ["cluster_id"], cluster_size="count(*) + 1")
    all_customers = (
        customers.select("customer_id").distinct().join(members, "customer_id", "left")
    )
    clustered = lookup_join(
        with_sql_columns(all_customers, cluster_id="coalesce(cluster_id, customer_id)"),
        cluster_sizes,
        "cluster_id",
    )
    return clustered.selectExpr(
        "customer_id", "cluster_id", "coalesce(cluster_size, 1) AS cluster_size"
    )


def last_feedback_before_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each booking to the customer's latest prior feedback, to analyse retention after a bad trip."""
    raw = RawZone(spark, data_dir)
    return as_of_join(
        raw.clean(BOOKINGS).select("booking_id", "customer_id", "booking_ts"),
        raw.clean(FEEDBACK),
        "customer_id",
        at="booking_ts",
        since="submitted_ts",
        values=["feedback_id", "submitted_ts", "rating", "nps_score"],
        strictly_before=True,
        tiebreak="feedback_id",
    )


def revenue_by_loyalty_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly captured USD revenue by loyalty tier at booking time and current tier."""
    raw = RawZone(spark, data_dir)
    customer_versions = newest_valid(
        raw.canonical(CUSTOMERS), ["customer_id", "updated_at"]
    )
    tier_history = materialize(
        customer_versions.select("customer_id", "updated_at", "loyalty_tier")
    )
    first_last_tiers = summarize(
        tier_history,
        ["customer_id"],
        first_tier="min_by(loyalty_tier, updated_at)",
        last_tier="max_by(loyalty_tier, updated_at)",
    )
    bookings = raw.clean(BOOKINGS).select("booking_id", "customer_id", "booking_ts")
    payments = lookup_join(
        raw.clean(PAYMENTS).where(IS_USD_REVENUE), bookings, "booking_id", "inner"
    ).selectExpr(
        "customer_id",
        "booking_ts",
        "payment_id",
        f"{utc_month('payment_ts')} AS payment_month",
        "amount",
    )
    payments_with_tier = as_of_join(
        payments,
        tier_history,
        "customer_id",
        at="booking_ts",
        since="updated_at",
        values=["loyalty_tier"],
    )
    attributed = with_sql_columns(
        lookup_join(payments_with_tier, first_last_tiers, "customer_id"),
        tier_at_booking="coalesce(loyalty_tier, first_tier, 'unknown')",
        tier_now="coalesce(last_tier, 'unknown')",
    )
    return summarize(
        attributed,
        ["payment_month", "tier_at_booking", "tier_now"],
        payments="count(*)",
        customers="count(DISTINCT customer_id)",
        revenue_usd="sum(amount)",
    )


def nps_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average ratings and the net promoter score (NPS) per airline and delay band."""
    promoters = "count_if(nps_score >= 9)"
    detractors = "count_if(nps_score <= 6)"
    return summarize(
        with_sql_columns(
            rated_flights(RawZone(spark, data_dir)),
            delay_band=delay_band("delay_minutes"),
        ),
        ["airline_id", "delay_band"],
        responses="count(*)",
        avg_rating="avg(rating)",
        promoters=promoters,
        detractors=detractors,
        nps=f"100 * ({promoters} - {detractors}) / count(*)",
        avg_expected_rating=f"avg({expected_rating('delay_minutes')})",
    )


def survey_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: Fraction = Fraction(12, 100),
    seed: int = 42,
) -> DataFrame:
    """Sample an exact fraction of flown bookings for a feedback survey, deterministically for a given seed."""
    bookings = flown_bookings(RawZone(spark, data_dir)).selectExpr(
        "booking_id",
        "customer_id",
        "flight_id",
        f"{deterministic_hash(seed, BOOKINGS.name, 'booking_id')} AS draw",
    )
    return sample_exact_fraction(bookings, fraction, "draw", ["booking_id"])
