"""Synthetic data for all three sources, small enough to verify results by hand."""

from tests.support import at

_FEED_CSV = """\
2024-02-29,XA100,XA,Xenon Air,Sri Lanka,CMB,DXB,08:05,12:35,15,270,0,28.5,0,12.3,10,Clear
2024-02-29, XA101 ,XA,Xenon Air,Sri Lanka,DXB,CMB,23:30,04:00,16.9,270,0,31,0,8,10,Clear
2024-03-01,XA100,XA,Xenon Airways,Sri Lanka,CMB,SIN,08:05,12:00,90,235,0,28.5,0,12.3,10,Clear
2024-03-02,YB200,YB,Yarrow Lines,Singapore,SIN,CMB,,,,,1,,,,,
2024-03-02,YB201,YB,Yarrow Lines,Singapore,CMB,SIN,10:00,14:00,-3.7,abc,,24.25,5.5,20,4,Rain"""

_WEATHER_RESPONSES = [
    (
        200,
        '{"current":{"temperature_2m":28.5,"precipitation":0.0,"wind_speed_10m":12.3,"weather_code":1}}',
    ),
    (
        200,
        '{"current":{"temperature_2m":35.126,"precipitation":9.0,"wind_speed_10m":5,"weather_code":65}}',
    ),
    (200, '{"current":{}}'),
    (200, '{"current":{}}'),
    (503, "unavailable"),
]


def _march_timestamp(day_and_time):
    return at(f"2024-03-{day_and_time}")


EXAMPLE_TABLES = {
    "flight_feed": [
        (i, "feed.csv", _march_timestamp("03"), *line.split(","))
        for i, line in enumerate(_FEED_CSV.splitlines())
    ],
    "weather_responses": [
        (i, "CMB", _march_timestamp("03"), *response)
        for i, response in enumerate(_WEATHER_RESPONSES)
    ],
    "airlines": [
        (1, "XA", "Xenon Renamed", "Sri Lanka"),
        (2, "ZC", "Zephyr Jet", "Qatar"),
        (3, "QD", "Quiet Air", "India"),
    ],
    "airports": [
        (1, "CMB", "Colombo International", "Colombo", "Sri Lanka"),
        (2, "DOH", "Doha International", "Doha", "Qatar"),
    ],
    "flights": [
        (
            1,
            "XA100",
            1,
            1,
            2,
            _march_timestamp("03 08:00"),
            _march_timestamp("03 08:00"),
            _march_timestamp("03 13:00"),
            "ARRIVED",
        ),
        (
            2,
            "ZC300",
            2,
            2,
            1,
            _march_timestamp("03 23:50"),
            _march_timestamp("04 00:10"),
            _march_timestamp("04 05:10:30"),
            "ARRIVED",
        ),
        (
            3,
            "ZC301",
            2,
            1,
            2,
            _march_timestamp("04 10:01:30"),
            _march_timestamp("04 10:00"),
            _march_timestamp("04 15:00"),
            "ARRIVED",
        ),
        (4, "ZC302", 2, 1, 2, _march_timestamp("04 18:00"), None, None, "SCHEDULED"),
        (5, "ZC301", 2, 1, 2, _march_timestamp("05 10:00"), None, None, "CANCELLED"),
        (6, "XX999", 9, 1, 2, _march_timestamp("06 09:00"), None, None, "SCHEDULED"),
        (7, "XA102", 1, 1, 2, _march_timestamp("05 12:00"), None, None, "CANCELLED"),
    ],
    "flight_delays": [(2, 10), (2, 45)],
    "flight_cancellations": [(7, 4), (8, 4)],
    "bookings": [
        (1, 2, "CONFIRMED"),
        (2, 2, "CONFIRMED"),
        (3, 2, "CANCELLED"),
        (4, 3, "confirmed"),
    ],
}

EXPECTED_AIRLINE_REPORT = [
    ("Xenon Air", 3, 0, 10.33, 33.33),
    ("Zephyr Jet", 3, 3, 14.67, 33.33),
    ("Yarrow Lines", 2, 0, -1.5, 50.0),
]
