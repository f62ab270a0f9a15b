"""Small synthetic tables covering each job's boundary cases, with hand-computed expected results."""

import math
from datetime import date, timedelta
from tests.support import at, make_feed_row

# New Year's Eve 2023 was a Sunday.
EVE = date(2023, 12, 31)
NEW_YEAR = date(2024, 1, 1)
MINUTES_PER_DAY = 24 * 60


def timestamp_at_offset(minutes):
    """Return the timestamp `minutes` after 2023-12-31 23:00, or None if `minutes` is None."""
    return (
        None if minutes is None else at("2023-12-31 23:00") + timedelta(minutes=minutes)
    )


def make_flight_row(
    flight_id,
    scheduled_offset=None,
    off=None,
    on=None,
    route=(1, 2),
    airline=1,
    status=None,
    flight_number=None,
):
    return (
        flight_id,
        flight_number,
        airline,
        *route,
        timestamp_at_offset(scheduled_offset),
        timestamp_at_offset(off),
        timestamp_at_offset(on),
        status,
    )


def feed(columns, *rows):
    """Build a flight feed, overriding each row's defaults for the space-separated `columns`."""
    return {
        "flight_feed": [
            make_feed_row(n, **dict(zip(columns.split(), row)))
            for n, row in enumerate(rows)
        ]
    }


OPERATIONS_EXAMPLES = {
    "weekday_hour_punctuality": (
        {
            "flights": [
                make_flight_row(1, 0, 15.9),
                make_flight_row(2, 59, 59),
                make_flight_row(3, 60),
                make_flight_row(4),
            ],
            "flight_delays": [(2, 16), (2, 3)],
            "flight_cancellations": [(1, 3), (2, 3)],
        },
        [("Sunday", 23, 2, 0, 15.5, 50.0), ("Monday", 0, 1, 1, 0.0, 0.0)],
    ),
    "airport_disruption_spells": (
        {
            "flights": [
                make_flight_row(n, day * MINUTES_PER_DAY, day * MINUTES_PER_DAY + delay)
                for n, (day, delay) in enumerate(
                    [
                        (0, 16),
                        (0, 0),
                        (1, 16),
                        (1, 99),
                        (3, 16),
                        (3, 0),
                        (4, 15),
                        (4, 15),
                        (5, 99),
                    ]
                )
            ]
        },
        [(1, EVE, NEW_YEAR, 2, 4, 3), (1, date(2024, 1, 3), date(2024, 1, 3), 1, 2, 1)],
    ),
    "country_traffic_cube": (
        {
            "airlines": [(1, "XA", "Xenon", None)],
            "airports": [(1, "AAA", "A", "A", "Peru"), (2, "BBB", "B", "B", "Peru")],
            "flights": [
                make_flight_row(1),
                make_flight_row(2, status="CANCELLED"),
                make_flight_row(3, route=(1, 9)),
            ],
            "bookings": [(1, 1, "confirmed"), (2, 1, "CONFIRMED ")],
        },
        [
            (
                country_grouping_bits + airline_grouping_bit,
                None,
                origin,
                destination,
                1,
                1,
                1,
            )
            for airline_grouping_bit in (0, 4)
            for country_grouping_bits, origin, destination in [
                (0, "Peru", "Peru"),
                (1, "Peru", None),
                (2, None, "Peru"),
                (3, None, None),
            ]
        ],
    ),
    "passenger_kilometres": (
        {
            "airports": [(1, "AAA"), (2, "BBB"), (3, "bbb")],
            "weather_locations": [("AAA", 0.0, 0.0), ("BBB", 90.0, 0.0)],
            "flights": [make_flight_row(1, 59), make_flight_row(2, 60, route=(1, 3))],
            "bookings": [(1, 1, "CONFIRMED"), (2, 1, "CONFIRMED"), (3, 2, "CONFIRMED")],
        },
        [
            (1, 202312, 1, 1, 6371 * math.pi / 2, 6371 * math.pi),
            (1, 202401, 1, 0, 0.0, 0.0),
        ],
    ),
    "airport_peak_hour": (
        {
            "flights": [
                make_flight_row(n, off=minute)
                for n, minute in enumerate([0, 30, 30, 60, 90])
            ]
        },
        [
            (1, EVE, 3, 3, timestamp_at_offset(0)),
            (1, NEW_YEAR, 2, 2, timestamp_at_offset(60)),
        ],
    ),
    "peak_airborne_flights": (
        {
            "flights": [
                make_flight_row(n, None, *actual_offsets)
                for n, actual_offsets in enumerate(
                    [(0, 10), (10, 30), (20, 25), (40, 41), (22, 22)]
                )
            ]
        },
        [(1, 4, 2, timestamp_at_offset(20), 31 * 60)],
    ),
    "connection_opportunities": (
        {
            "flights": [
                make_flight_row(1, on=0, route=(2, 1)),
                make_flight_row(2, off=44.99),
                make_flight_row(3, off=45, airline=2),
                make_flight_row(4, off=180),
                make_flight_row(5, off=180.01),
            ]
        },
        [(1, 1, 2, 1, timestamp_at_offset(45))],
    ),
    "missed_connections": (
        {
            "flights": [
                make_flight_row(1, 0, 0, 100, route=(2, 1)),
                make_flight_row(2, 130, 129.9),
                make_flight_row(3, 130, 130),
                make_flight_row(4, MINUTES_PER_DAY),
                make_flight_row(5, MINUTES_PER_DAY + 1),
                make_flight_row(6, 200, 200, status="CANCELLED"),
            ],
            "bookings": [
                (10 * n + flight_id, flight_id, "CONFIRMED", n)
                for n in range(2, 7)
                for flight_id in (1, n)
            ],
        },
        [
            (2, 1, 2, 1, 29, "missed"),
            (3, 1, 3, 1, 30, "made"),
            (4, 1, 4, 1, None, "unknown"),
            (6, 1, 6, 1, 100, "cancelled"),
        ],
    ),
    "cancellation_rebooking": (
        {
            "flights": [
                *(
                    make_flight_row(n, scheduled_offset, status="CANCELLED")
                    for n, scheduled_offset in [
                        (1, 0),
                        (2, -0.01),
                        (3, 3 * MINUTES_PER_DAY),
                    ]
                ),
                make_flight_row(5, 3 * MINUTES_PER_DAY),
                make_flight_row(4, 3 * MINUTES_PER_DAY),
                make_flight_row(6, 5, route=(2, 1)),
            ],
            "bookings": [(1, 1, "CONFIRMED"), (2, 4, "CONFIRMED")],
        },
        [(1, 1, 4, 4320), (2, 0, None, None), (3, 0, None, None)],
    ),
    "booking_curve": (
        {
            "flights": [make_flight_row(1, 0)],
            "bookings": [
                (1, 1, "CONFIRMED", 1, timestamp_at_offset(-7 * MINUTES_PER_DAY + 59)),
                (2, 1, "Confirmed", 1, timestamp_at_offset(-7 * MINUTES_PER_DAY + 60)),
                (3, 1, "cancelled", 1, timestamp_at_offset(59)),
                (4, 1, None, 1, timestamp_at_offset(30 * MINUTES_PER_DAY)),
            ],
        },
        [(1, 1, 1, 0, 0, 1, 0.5), (1, 0, 1, 1, 0, 2, 1.0), (1, -1, 0, 0, 1, 2, 1.0)],
    ),
}

_YEAR_END_FEED = feed(
    "flight_date airline_code departure_delay_minutes cancelled_flag origin_airport destination_airport",
    ("2023-12-31", "XA", "15", "0", "AAA", "BBB"),
    ("2024-01-06", "XA", "16", "0", "BBB", "AAA"),
    ("2024-01-07", "XA", "-4", "0", "AAA", "BBB"),
    ("2024-01-28", "XA", "0", "1", "AAA", "BBB"),
    ("2024-01-28", "XA", "61", "0", "AAA", "AAA"),
    ("2024-01-07", "YB", "4", "0", "AAA", "BBB"),
)
