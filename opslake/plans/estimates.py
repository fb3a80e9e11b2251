"""Approximate aggregations and regression models over the cleaned data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.functions.aviation import (
    IS_LATE,
    IS_RELEASED,
    MAX_PERCEIVED_DELAY,
    MIN_FARE,
)
from opslake.functions.dates import utc_date, utc_hour
from opslake.functions.sql import literal
from opslake.operators.frames import with_sql_columns, summarize
from opslake.operators.joins import lookup_join
from opslake.operators.logistic import fit_logistic
from opslake.plans.views import (
    bookings_on_flights,
    flown_bookings,
    operated_flights,
    rated_flights,
)
from opslake.runtime import materialize, observe_metrics
from opslake.sources.raw import RawZone

# Models train on flights scheduled before this date and score the rest.
SCORING_START = date(2026, 7, 1)

# 2^14 HyperLogLog registers give a standard error of 0.8 percent; the percentile rank error is at most 0.02 percent.
SKETCH_PRECISION = 14
PERCENTILE_ACCURACY = 5_000

# L2 penalty: the delay model minimises the mean log loss plus this factor times the sum of squared weights.
WEIGHT_PENALTY = 0.005
EPSILON = 1e-6

_RISK_ID_COLUMNS = ["airline_id", "origin_airport_id"]
_DEPARTURE_DATE = utc_date("scheduled_departure_ts")


def approx_distinct_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each airline's distinct passengers per month and overall. The totals merge the monthly sketches."""
    month_expr = f"substring_index({_DEPARTURE_DATE}, '-', 2) AS month"
    bookings = flown_bookings(RawZone(spark, data_dir), "airline_id", month_expr)
    monthly_sketches = summarize(
        bookings,
        ["airline_id", "month"],
        bookings="count(*)",
        sketch=f"hll_sketch_agg(customer_id, {SKETCH_PRECISION})",
    )
    return summarize(
        monthly_sketches.selectExpr(
            "*", "explode(array(month, 'all')) AS departure_month"
        ),
        ["airline_id", "departure_month"],
        bookings="sum(bookings)",
        passengers="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def approx_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 fares of active bookings per airline and cabin."""
    group_by = ["airline_id", "cabin_class"]
    fare_stats = summarize(
        bookings_on_flights(RawZone(spark, data_dir), "airline_id").where(
            f"NOT {IS_RELEASED}"
        ),
        group_by,
        bookings="count(*)",
        min_fare="min(fare_amount)",
        max_fare="max(fare_amount)",
        quantiles=f"approx_percentile(fare_amount, array(0.5, 0.9, 0.99), {PERCENTILE_ACCURACY})",
    )
    return fare_stats.selectExpr(
        "* EXCEPT (quantiles)",
        "quantiles[0] AS p50_fare",
        "quantiles[1] AS p90_fare",
        "quantiles[2] AS p99_fare",
    )


def fit_linear_regressions(
    train_df: DataFrame, group_by: str, x: str, y: str
) -> DataFrame:
    """Fit a least-squares line per group in one pass, returning ``examples``, ``intercept``, ``slope`` and ``rmse``.

    If ``x`` is constant within a group, the slope is 0 and the intercept is the mean of ``y``.
    """
    moments = summarize(
        train_df.selectExpr(group_by, f"double({x}) AS x", f"double({y}) AS y"),
        [group_by],
        examples="count(*)",
        mean_x="avg(x)",
        mean_y="avg(y)",
        variance_y="var_pop(y)",
        covariance="covar_pop(x, y)",
        slope="if(min(x) = max(x), 0, try_divide(covar_pop(x, y), var_pop(x)))",
    )
    return moments.selectExpr(
        group_by,
        "examples",
        "mean_y - slope * mean_x AS intercept",
        "slope",
        "sqrt(greatest(0, variance_y - slope * covariance)) AS rmse",
    )


def rating_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in rating per hour of delay for each airline."""
    hours_late = f"least(delay_minutes, {MAX_PERCEIVED_DELAY}) / 60"
    models = fit_linear_regressions(
        rated_flights(RawZone(spark, data_dir)), "airline_id", hours_late, "rating"
    )
    snap_to_zero_exprs = {
        name: f"if(abs({name}) <= {EPSILON}, 0, {name})"
        for name in ("intercept", "slope", "rmse")
    }
    return with_sql_columns(models, **snap_to_zero_exprs).withColumnsRenamed(
        {"examples": "responses", "slope": "points_per_hour"}
    )


def fare_model(
    spark: SparkSession, data_dir: str, scoring_start: date = SCORING_START
) -> DataFrame:
    """Regress fare on distance per cabin for departures before ``scoring_start``, and predict fares for the rest."""
    bookings = bookings_on_flights(
        RawZone(spark, data_dir),
        "distance_km",
        f"{_DEPARTURE_DATE} < {literal(scoring_start)} AS trains",
    )
    output_columns = ["booking_id", "cabin_class", "distance_km", "fare_amount"]
    examples = materialize(
        bookings.where("fare_amount > 0").selectExpr(*output_columns, "trains")
    )
    # Safe to broadcast: clean bookings have one of four cabin classes, so there are at most four models.
    models = F.broadcast(
        fit_linear_regressions(
            examples.where("trains"), "cabin_class", "distance_km", "fare_amount"
        )
    )
    prediction_expr = f"if(slope IS NULL, NULL, greatest({MIN_FARE}, intercept + slope * distance_km))"
    scored = examples.where("NOT trains").join(models, "cabin_class", "left")
    return scored.selectExpr(*output_columns, f"{prediction_expr} AS predicted_fare")


def delay_risk_model(
    spark: SparkSession, data_dir: str, scoring_start: date = SCORING_START
) -> DataFrame:
    """Predict late-arrival probability from airline, origin and hour, training on flights before ``scoring_start``."""
    flights = materialize(
        operated_flights(
            RawZone(spark, data_dir),
            *_RISK_ID_COLUMNS,
            f"({utc_hour('scheduled_departure_ts')} - 12) / 6 AS time_of_day",
            f"{IS_LATE} AS was_delayed",
            f"{_DEPARTURE_DATE} < {literal(scoring_start)} AS trains",
        )
    )
    # Aggregate identical examples into one weighted row, so the cost of a training pass does not grow with traffic.
    labelled = with_sql_columns(flights.where("trains"), label="double(was_delayed)")
    train_df = summarize(
        labelled, [*_RISK_ID_COLUMNS, "time_of_day", "label"], weight="count(*)"
    )
    train_df, label_range = observe_metrics(
        train_df, least="min(label)", greatest="max(label)"
    )
    train_df = materialize(train_df)

    scored = flights.where("NOT trains")
    if label_range.get["least"] == label_range.get["greatest"]:
        scored = with_sql_columns(
            scored, delay_probability=f"double({literal(label_range.get['least'])})"
        )
    else:
        model = fit_logistic(
            train_df, ["time_of_day"], _RISK_ID_COLUMNS, WEIGHT_PENALTY
        )
        scored = model.with_probability(scored, "delay_probability")
    return scored.select("flight_id", "was_delayed", "delay_probability")
