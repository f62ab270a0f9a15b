"""Check network jobs that have no SQL reference against plain Python implementations."""

from collections import Counter
from datetime import timedelta

import pytest

from skyledger.network import queries
from tests.support import (
    assert_same_rows,
    at,
    collect_sorted_rows,
    run_in_duckdb,
    write_tables,
)


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory):
    """Write a chain of flights with minimum connection times, a slower direct flight and a dead end."""
    start = at("2024-01-01")
    interval = timedelta(minutes=45)
    legs = [
        (n, n + 1, start + 2 * n * interval, start + (2 * n + 1) * interval)
        for n in range(7)
    ]
    legs += [
        (0, 5, start, start + 40 * interval),
        (0, 20, start - interval, start),
        (30, 3, start, start + interval),
    ]
    legs += [
        (1, 21, start + 2 * interval - timedelta(seconds=1), start + 3 * interval),
        (2, 2, start, start + interval),
    ]
    flights = [(n, None, 1, *leg[:2], None, *leg[2:]) for n, leg in enumerate(legs)]
    return write_tables(tmp_path_factory.mktemp("chain"), {"flights": flights})


@pytest.fixture(params=["chain_dir", "messy_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _query_flights(data_dir, columns, condition="true"):
    sql = f"""SELECT departure_airport_id, arrival_airport_id, {columns} FROM flights
              WHERE departure_airport_id <> arrival_airport_id AND {condition}"""
    return run_in_duckdb(sql, data_dir)[1]


def test_pagerank(spark, data_dir):
    flights = _query_flights(data_dir, "1")
    out_degree = Counter(f[0] for f in flights)
    in_degree = Counter(f[1] for f in flights)
    airports = out_degree | in_degree
    scores = dict.fromkeys(airports, 1 / len(airports))
    for _ in range(20):
        dangling_mass = sum(
            score for airport, score in scores.items() if not out_degree[airport]
        )
        next_scores = dict.fromkeys(
            airports, (0.15 + 0.85 * dangling_mass) / len(airports)
        )
        for origin, destination, _ in flights:
            next_scores[destination] += 0.85 * scores[origin] / out_degree[origin]
        scores = next_scores
    expected = [
        (airport, out_degree[airport], in_degree[airport], score)
        for airport, score in scores.items()
    ]
    assert_same_rows(
        collect_sorted_rows(queries.airport_pagerank(spark, data_dir)), expected
    )


def test_fewest_legs(spark, data_dir):
    flights = _query_flights(data_dir, "airline_id", "airline_id IS NOT NULL")
    expected = []
    for airline in {flight[2] for flight in flights}:
        routes = sorted(flight[:2] for flight in flights if flight[2] == airline)
        hub = Counter(origin for origin, _ in routes).most_common(1)[0][0]
        shortest_paths, depth = {hub: (0, None)}, 0
        while frontier := {
            airport for airport, path in shortest_paths.items() if path[0] == depth
        }:
            depth += 1
            for origin, destination in routes:
                if origin in frontier:
                    shortest_paths.setdefault(destination, (depth, origin))
        served_airports = {airport for route in routes for airport in route}
        expected += [
            (airline, airport, hub, *shortest_paths.get(airport, (None, None)))
            for airport in served_airports
        ]
    assert_same_rows(
        collect_sorted_rows(queries.fewest_legs_from_hub(spark, data_dir)), expected
    )


def test_earliest_arrivals(spark, data_dir):
    flights = _query_flights(
        data_dir,
        "actual_departure, actual_arrival",
        "actual_arrival > actual_departure",
    )
    start = at("2024-01-01")
    min_connection_time = timedelta(minutes=45)
    expected = []
    for source, _ in Counter(sorted(flight[0] for flight in flights)).most_common(5):
        earliest_arrivals, direct_arrivals = {source: start - min_connection_time}, {}
        for origin, destination, departure, arrival in sorted(
            flights, key=lambda flight: flight[2]
        ):
            if (
                origin in earliest_arrivals
                and earliest_arrivals[origin] + min_connection_time <= departure
            ):
                earliest_arrivals[destination] = min(
                    arrival, earliest_arrivals.get(destination, arrival)
                )
                if origin == source:
                    direct_arrivals[destination] = min(
                        arrival, direct_arrivals.get(destination, arrival)
                    )
        expected += [
            (source, target, time, direct_arrivals.get(target))
            for target, time in earliest_arrivals.items()
            if target != source
        ]
    assert_same_rows(
        collect_sorted_rows(queries.earliest_arrival_reach(spark, data_dir)), expected
    )
