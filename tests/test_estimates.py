"""Test approximate aggregates against exact results, and the delay model against a reference solver."""

from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from opslake.entities import FLIGHTS
from opslake.plans.estimates import (
    approx_distinct_passengers,
    approx_fare_percentiles,
    delay_risk_model,
)
from tests.builders import moment, make_raw_row, write_raw_zone
from tests.comparison import assert_rows, fetch_duckdb_rows, collect_sorted_rows


@pytest.fixture(params=["awkward", "large"])
def data(request, awkward_data, data_root) -> str:
    return awkward_data if request.param == "awkward" else str(data_root / "sf0.1")


def test_passenger_estimates_are_within_five_percent(spark, data):
    exact_rows = fetch_duckdb_rows(
        data,
        """SELECT airline_id, coalesce(month, 'all'), count(*), count(DISTINCT customer_id)
        FROM bookings_clean
        JOIN (SELECT *, strftime(scheduled_departure_ts, '%Y-%m') AS month FROM flights_clean) USING (flight_id)
        WHERE booking_status IN ('confirmed', 'checked_in') AND status != 'cancelled'
        GROUP BY airline_id, ROLLUP (month)""",
    )
    approx_rows = collect_sorted_rows(approx_distinct_passengers(spark, data))
    assert exact_rows and [row[:3] for row in approx_rows] == [
        row[:3] for row in exact_rows
    ]
    assert all(
        abs(approx[3] - exact[3]) <= max(2, 0.05 * exact[3])
        for approx, exact in zip(approx_rows, exact_rows)
    )


def test_fare_percentiles_are_observed_values_within_rank_tolerance(spark, data):
    groups = fetch_duckdb_rows(
        data,
        """SELECT airline_id, cabin_class, list(fare_amount ORDER BY fare_amount)
        FROM bookings_clean JOIN flights_clean USING (flight_id)
        WHERE booking_status NOT IN ('cancelled', 'refunded') GROUP BY ALL""",
    )
    assert groups
    for row, (airline, cabin, fares) in zip(
        collect_sorted_rows(approx_fare_percentiles(spark, data)), groups, strict=True
    ):
        assert row[:5] == (airline, cabin, len(fares), fares[0], fares[-1])
        tolerance = 0.005 * len(fares) + 1
        for quantile, fare in zip((0.5, 0.9, 0.99), row[5:], strict=True):
            assert fare in fares
            assert (
                bisect_left(fares, fare) + 1 - tolerance
                <= quantile * len(fares)
                <= bisect_right(fares, fare) + tolerance
            )


def newton_probabilities(data_dir: str) -> list[tuple]:
    flights = fetch_duckdb_rows(
        data_dir,
        """SELECT flight_id, airline_id, origin_airport_id, hour(scheduled_departure_ts), delay_minutes >= 15,
            scheduled_departure_ts < '2026-07-01'
        FROM flights_clean WHERE status != 'cancelled'""",
    )
    ids, airlines, origins, hours, is_delayed, is_train = map(np.array, zip(*flights))
    indicators = [
        column == value
        for column in (airlines, origins)
        for value in np.unique(column[is_train])
    ]
    features = np.column_stack([np.ones(len(ids)), (hours - 12) / 6, *indicators])
    x, y = features[is_train], is_delayed[is_train]
    penalty = np.diag([0.0] + [0.01] * (x.shape[1] - 1))
    weights = np.zeros(x.shape[1])
    for _step in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * (p * (1 - p))) @ x / len(y) + penalty
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + penalty @ weights)
    probabilities = 1 / (1 + np.exp(-features @ weights))
    return list(
        zip(
            *(column[~is_train].tolist() for column in (ids, is_delayed, probabilities))
        )
    )


def test_delay_model_converges_to_optimum(spark, data):
    assert_rows(
        delay_risk_model(spark, data), newton_probabilities(data), tolerance=1e-6
    )


def test_delay_model_converges_to_optimum_with_many_rare_ids(spark, tmp_path):
    rng, n_train = np.random.default_rng(1), 300_000
    x_train = np.column_stack(
        [rng.zipf(1.6, n_train), rng.zipf(1.6, n_train), rng.integers(24, size=n_train)]
    )
    is_delayed = (
        rng.random(n_train) < 0.1 + 0.1 * (x_train[:, 0] % 3) + x_train[:, 2] / 100
    )
    # Score one test flight per distinct feature combination to recover predictions for the training flights.
    x_test, test_indices = np.unique(x_train, axis=0, return_inverse=True)
    airlines, origins, hours = np.vstack([x_train, x_test]).T
    days = np.repeat(
        np.array(["2026-06-01", "2026-07-01"], "datetime64[us]"), [n_train, len(x_test)]
    )
    overrides = {
        "flight_id": np.arange(len(days)),
        "carrier_id": airlines,
        "orig_airport_id": origins,
        "skd_dep_utc": days + hours * np.timedelta64(1, "h"),
        "delay_min": np.pad(20 * is_delayed, (0, len(x_test))),
    }
    data_dir = write_raw_zone(tmp_path, {FLIGHTS: [make_raw_row(FLIGHTS, 1)]})
    path = f"{data_dir}/{FLIGHTS.table}.parquet"
    template = pq.read_table(path).take(np.zeros(len(days), int))
    pq.write_table(
        pa.table(
            {
                name: overrides.get(name, template[name])
                for name in template.column_names
            },
            template.schema,
        ),
        path,
    )

    probabilities = (
        delay_risk_model(spark, data_dir)
        .toArrow()
        .sort_by("flight_id")["delay_probability"]
        .to_numpy()[test_indices]
    )
    # At the optimum, residuals sum to zero and each weight equals mean(feature * residual) over twice the L2 penalty.
    scaled_residuals = (is_delayed - probabilities) / n_train / 0.01
    scaled_hours = (x_train[:, 2] - 12) / 6
    intercepts = (
        np.log(probabilities / (1 - probabilities))
        - (scaled_residuals @ scaled_hours) * scaled_hours
    )
    for ids in x_train.T[:2]:
        category_indices = np.unique(ids, return_inverse=True)[1]
        intercepts -= np.bincount(category_indices, scaled_residuals)[category_indices]
    assert abs(scaled_residuals.sum()) < 1e-6 and np.ptp(intercepts) < 1e-6


@pytest.mark.parametrize(
    ("delays", "expected"),
    [([], None), ([0, 14], 0.0), ([15], 1.0), ([0, 0, 0, 20], 0.25)],
)
def test_delay_model_handles_small_or_empty_training_sets(
    spark, tmp_path, delays, expected
):
    train_rows = [
        make_raw_row(FLIGHTS, flight_id, delay_minutes=delay)
        for flight_id, delay in enumerate(delays)
    ]
    test_row = make_raw_row(
        FLIGHTS,
        99,
        airline_id=7,
        delay_minutes=30,
        scheduled_departure_ts=moment("2026-07-01 05:00"),
    )
    data_dir = write_raw_zone(tmp_path, {FLIGHTS: [*train_rows, test_row]})
    assert_rows(
        delay_risk_model(spark, data_dir), [(99, True, expected)], tolerance=1e-6
    )
