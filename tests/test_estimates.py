"""Tests for approximate aggregations and sampling, compared against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.cross_checks import cross_check_sql
from skyledger.estimates import distinct_counts, queries
from skyledger.estimates.distributions import heavy_hitters
from skyledger.estimates.sampling import stratified_sample
from skyledger.functions.text import WHITE_SPACE
from tests.support import collect_sorted_rows, run_in_duckdb


@pytest.fixture(params=["messy_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_passengers(spark, data_dir):
    sql = """SELECT airline_id, strftime(scheduled_departure, '%Y%m')::INT AS month,
                    count(*), count(DISTINCT passenger_id)
             FROM bookings JOIN flights USING (flight_id)
             WHERE upper(booking_status) = 'CONFIRMED' AND passenger_id IS NOT NULL
               AND airline_id IS NOT NULL AND scheduled_departure IS NOT NULL
             GROUP BY airline_id, ROLLUP (month)"""
    expected = {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=2)
        for row in run_in_duckdb(sql, data_dir)[1]
    }
    estimates = collect_sorted_rows(queries.approx_distinct_passengers(spark, data_dir))
    assert {row[:3]: row[3] for row in estimates} == expected


def test_sketches_from_separate_batches_are_mergeable(messy):
    batches = [
        messy.bookings.where(predicate)
        for predicate in ("booking_id < 2000", "booking_id >= 2000")
    ]
    first_sketches, second_sketches, full_sketches = (
        distinct_counts.monthly_passenger_sketches(df, messy.flights)
        for df in (*batches, messy.bookings)
    )
    merged = distinct_counts.distinct_passengers(first_sketches.union(second_sketches))
    assert collect_sorted_rows(merged) == collect_sorted_rows(
        distinct_counts.distinct_passengers(full_sketches)
    )


def test_source_overlap(spark, data_dir):
    feed_sql = f"SELECT flight_number FROM ({cross_check_sql('feed_values')})"
    feed, oltp = (
        [
            number.strip(WHITE_SPACE)
            for (number,) in run_in_duckdb(sql, data_dir)[1]
            if number is not None
        ]
        for sql in (feed_sql, "SELECT flight_number FROM flights")
    )
    (estimate,) = collect_sorted_rows(queries.source_overlap_estimate(spark, data_dir))
    union_size = len({*feed, *oltp})
    assert estimate[:2] == (len(feed), len(oltp))
    assert estimate[2:5] == pytest.approx(
        (len(set(feed)), len(set(oltp)), union_size), rel=0.03, abs=2
    )
    assert estimate[5] == pytest.approx(
        len(set(feed) & set(oltp)), abs=max(2, 0.03 * union_size)
    )


def test_delay_quantiles(spark, data_dir):
    sql = f"""SELECT departure_airport_id, list(delay ORDER BY delay)
              FROM ({cross_check_sql("flight_outcomes")})
              WHERE NOT cancelled AND departure_airport_id IS NOT NULL
              GROUP BY ROLLUP (departure_airport_id)"""
    delays = dict(run_in_duckdb(sql, data_dir)[1])
    estimates = collect_sorted_rows(queries.approx_delay_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in estimates} == {
        airport: len(d) for airport, d in delays.items()
    }
    for airport, flight_count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, delay in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(delays[airport], delay) + 1
            max_rank = bisect_right(delays[airport], delay)
            tolerance = 0.005 * flight_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * flight_count
                <= max_rank + tolerance
            )


def test_booking_heavy_hitters(spark, data_dir):
    results = collect_sorted_rows(queries.booking_heavy_hitters(spark, data_dir))
    for column in ("flight_id", "passenger_id"):
        sql = f"SELECT {column}, count(*) FROM bookings WHERE {column} IS NOT NULL GROUP BY ALL"
        counts = dict(run_in_duckdb(sql, data_dir)[1])
        total = sum(counts.values())
        estimates = {row[1]: row[2:] for row in results if row[0] == column}
        assert {
            value for value, count in counts.items() if count >= 0.002 * total
        } <= estimates.keys()
        for value, (estimate, reported_total) in estimates.items():
            assert reported_total == total
            assert counts[value] >= 0.001 * total >= abs(estimate - counts[value])


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    remainder = F.col("id") % 10_000
    value = F.when(remainder < 20, -1).when(remainder < 29, -2).otherwise(F.col("id"))
    ids = spark.range(1_000_000).select(value.alias("n"))
    assert collect_sorted_rows(heavy_hitters(ids, ["n"])) == [
        ("n", -1, pytest.approx(2000, abs=1000), 1_000_000)
    ]


def test_stratified_sample(spark, data_dir):
    sql = """SELECT flight_id, airline_id, (row_number() OVER (w ORDER BY flight_id) - 0.5) / count(*) OVER w
             FROM flights WINDOW w AS (PARTITION BY airline_id)"""
    relative_ranks = {
        (flight, airline): rank
        for flight, airline, rank in run_in_duckdb(sql, data_dir)[1]
    }
    strata = Counter(airline for _, airline in relative_ranks)
    sample = collect_sorted_rows(queries.stratified_flight_sample(spark, data_dir))
    sample_sizes = {airline: math.ceil(size / 20) for airline, size in strata.items()}
    assert Counter(row[1:] for row in set(sample)) == {
        (
            airline,
            size,
            sample_sizes[airline],
            size / sample_sizes[airline],
        ): sample_sizes[airline]
        for airline, size in strata.items()
    }
    mean_rank = sum(relative_ranks[row[:2]] for row in sample) / len(sample)
    assert mean_rank == pytest.approx(0.5, abs=1.5 / math.sqrt(len(sample)))


def test_sample_depends_on_seed_but_not_partitioning(messy):
    def sample_ids(flights, seed):
        return collect_sorted_rows(
            stratified_sample(flights, "airline_id", "flight_id", seed=seed),
            "flight_id",
        )

    assert (
        sample_ids(messy.flights, 1)
        == sample_ids(messy.flights.repartition(5), 1)
        != sample_ids(messy.flights, 2)
    )
