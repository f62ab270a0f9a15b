"""Small synthetic source tables that reproduce the data quality issues of real ones.

Low cardinality produces many ties, duplicates and timestamps exactly on a boundary. Every key is
skewed, with one value holding about a third of the rows. Malformed strings are intentional.
"""

import csv
import io
from datetime import datetime, timedelta
from random import Random

from skyledger.sources.tables import FEED_COLUMNS

# Dates around a year boundary, the late-change cutoff, a DST transition and the forecast start.
_DAYS = [
    "2023-12-31",
    "2024-01-01",
    "2024-01-03",
    "2024-01-04",
    "2024-02-29",
    "2024-03-01",
]
_DAYS += ["2024-03-10", "2024-04-16", "2024-04-18"]
_EDGE_CASE_DATES = [
    "1/3/2024",
    " 2024/2/29 ",
    "2024-3-1",
    "2023-02-29",
    "1677-12-31",
    "1678-01-01",
]
_EDGE_CASE_DATES += [
    "12/31/2261",
    "2024-01/03",
    "2024-01-03 08:00",
    "24-1-3",
    "2024-01-03\n",
    "NA",
    None,
]
_EDGE_CASE_TIMES = [
    "2:30",
    " 23:59:59",
    "12:00 am",
    "12:30:15 PM",
    "0:30 AM",
    "24:00",
    "7:5",
    "nan",
    "",
    None,
]
_EDGE_CASE_MINUTES = [
    "15.999",
    "-0.9",
    "1.6e1",
    ".5",
    "+7.",
    "15.99999999999999999999",
    "2147483647.9",
]
_EDGE_CASE_MINUTES += [
    "-2147483649",
    "1e400",
    "0e99",
    "12 min",
    "1d",
    "Infinity",
    "\t5",
    "12.0",
    "N/A",
    None,
]
_EDGE_CASE_MEASURES = [
    "2.675",
    "-0.004",
    "-2.345",
    "999.994",
    "999.995",
    "9999.995",
    "1.2345e1",
    "3.500",
]
_EDGE_CASE_MEASURES += ["1e-9999999", "-0.0", "9,5", "٣", "null", " NA", None]
_EDGE_CASE_FLIGHT_NUMBERS = [
    " F1",
    "F2\t",
    "\xa0F3\u2003",
    "f4",
    "007",
    "",
    " ",
    "NA",
    " NA",
    None,
    "F" * 21,
]
_EDGE_CASE_FLIGHT_NUMBERS += [" " * 9 + "G" * 20, "✈" * 20]
_EDGE_CASE_BODIES = [
    "",
    "null",
    "[]",
    '{"current":null}',
    '{"current":[]}',
    '{"current":{}}',
    None,
]
_EDGE_CASE_BODIES += [
    '{"current":{}} x',
    '{"current":{"precipitation":1',
    '[{"current":{}}]',
    "<html>",
]
_EDGE_CASE_BODIES += [
    "{'current':{}}",
    '{"Current":{}}',
    '{"current":{"weather_code":NaN}}',
]
_EDGE_CASE_JSON_VALUES = [
    "null",
    '"5"',
    "true",
    "[1]",
    "2.675",
    "-0.005",
    "1e2",
    "999.995",
    "1e9",
]


def generate_messy_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for all ten source tables."""
    rng = _RandomDataGenerator(seed)
    flights = [_generate_flight(rng, index) for index in range(500)]
    responses = [_generate_response(rng, index) for index in range(400)]
    delays = [
        (
            rng.flight_id(),
            rng.or_none(rng.choice([-5, 15, 16, 60, 61, 200])),
            rng.or_none(rng.time()),
        )
        for _ in range(450)
    ]
    return {
        "flight_feed": _generate_feed_rows(rng),
        "feed_drops": [
            (f"drop {n}.csv", rng.time(), _generate_csv_content(rng)) for n in range(14)
        ],
        "airlines": [
            *[(n, f"A{n}", f"Air {n % 4}", f"Land {n % 2}") for n in range(6)],
            (6, "a1", "Air lower", None),
            (7, None, "No code", "Land 0"),
            (8, "A8", "N" * 101, "Land 1"),
            (9, "É9", " air 3 ", "Land 1"),
        ],
        "airports": [
            *[
                (n, f"P{n}", f"Port {n}", f"City {n}", f"Land {n % 2}")
                for n in range(8)
            ],
            (8, "p1", "Port lower", None, None),
            (9, "P9", None, "City 9", "Land 1"),
            (10, None, "No code", "City 10", "Land 0"),
        ],
        "flights": flights,
        "flight_delays": delays + delays[:40],
        "flight_cancellations": [
            (n, rng.flight_id(), rng.or_none(rng.time())) for n in range(90)
        ],
        "bookings": [_generate_booking(rng, index) for index in range(1500)],
        "weather_locations": [
            (f"P{n}", 20.0 * n - 60, 50.5 * n - 170) for n in range(6)
        ],
        "weather_responses": responses + responses[::9],
    }


class _RandomDataGenerator(Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.12):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def or_none(self, value):
        return self.mostly(value, [None], 0.05)

    def skewed(self, cardinality: int) -> int:
        return 0 if self.random() < 1 / 3 else self.randrange(cardinality)

    def flight_id(self) -> int | None:
        return self.or_none(_make_flight_id(self.skewed(520)))

    def time(self) -> datetime:
        quarter_hour = datetime.fromisoformat(self.choice(_DAYS)) + timedelta(
            minutes=15 * self.randrange(96)
        )
        return quarter_hour + self.mostly(
            timedelta(0), [timedelta(microseconds=1), timedelta(seconds=-30)]
        )


def _make_flight_id(index: int) -> int:
    return 2**40 + 30_011 * index


def _generate_feed_values(rng: _RandomDataGenerator) -> dict:
    def generate_code(prefix: str, cardinality: int) -> str | None:
        valid_code = f"{prefix}{rng.skewed(cardinality)}"
        return rng.mostly(
            valid_code,
            [valid_code.lower(), f"{valid_code} ", "ZZ", "Z" * 11, "é9", "None", None],
            0.06,
        )

    values = {
        "flight_date": rng.mostly(rng.choice(_DAYS), _EDGE_CASE_DATES),
        "flight_number": rng.mostly(f"F{rng.skewed(900)}", _EDGE_CASE_FLIGHT_NUMBERS),
        "airline_code": generate_code("A", 4),
        "airline_name": rng.mostly(
            f"Feed Air {rng.skewed(2)}", ["Air 1", " ", "N" * 101, "", None]
        ),
        "airline_country": rng.mostly("Land 0", ["NA", None, "L" * 101, "Land 1"]),
        "origin_airport": generate_code("P", 5),
        "destination_airport": generate_code("P", 5),
        "cancelled_flag": rng.mostly(
            "0", ["1", " No ", "F", "0.0e3", "yes", "x", " ", "NaN", None], 0.3
        ),
        "weather_condition": rng.mostly(
            rng.choice(["Clear", "Rain"]), ["clear", "NA", "C" * 51, None]
        ),
    }
    for name in ("departure_time", "arrival_time"):
        values[name] = rng.mostly(f"{rng.randrange(24):02d}:30", _EDGE_CASE_TIMES, 0.25)
    for name in ("departure_delay_minutes", "flight_duration_minutes"):
        values[name] = rng.mostly(
            str(rng.choice([-3, 0, 15, 16, 60, 181])), _EDGE_CASE_MINUTES, 0.25
        )
    for name in ("temperature", "rainfall", "wind_speed", "visibility"):
        values[name] = rng.mostly(rng.choice(["0", "10", "10.0"]), _EDGE_CASE_MEASURES)
    if rng.random() < 0.1:
        values |= dict.fromkeys(FEED_COLUMNS[-5:])
    return values


def _generate_feed_rows(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for src_order in rng.sample(range(-50, 5000), 900):
        values = (
            rng.choice(rows)
            if rows and rng.random() < 0.1
            else _generate_feed_values(rng)
        )
        file_metadata = {
            "file_name": f"file {rng.skewed(250)}",
            "received_at": rng.time(),
        }
        if src_order < 150:
            file_metadata["received_at"] = file_metadata["received_at"].replace(
                year=2023, month=11, day=30
            )
        rows.append({**values, **file_metadata, "src_order": src_order})
    return rows


def _generate_csv_content(rng: _RandomDataGenerator) -> str:
    header = rng.sample([*FEED_COLUMNS[: rng.mostly(17, [12], 0.2)], "remarks"], k=13)
    header += [name for name in FEED_COLUMNS[:12] if name not in header]
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerows([[]] * rng.randrange(2) + [header])
    for _ in range(rng.choice([0, 5, 20, 60])):
        values = _generate_feed_values(rng) | {
            "remarks": rng.choice(['a "b", c', "x\r\n\r\ny\n", "back\\", ""])
        }
        values["airline_name"] = rng.mostly(
            values["airline_name"], ['Air "Q", Ltd', "Two\nLines", '"']
        )
        record = [values[name] for name in header]
        writer.writerow(rng.mostly(record, [record[:-2], [*record, "more"], [], [""]]))
    content = rng.mostly("", ["\ufeff"], 0.4) + buffer.getvalue()
    return rng.mostly(content, [content.rstrip("\r\n"), ""], 0.3)


def _generate_flight(rng: _RandomDataGenerator, index: int) -> tuple:
    scheduled = rng.time()
    departure = scheduled + timedelta(
        minutes=rng.choice([-1.5, 0, 15, 15.5, 30, 30, 45, 90])
    )
    origin = rng.skewed(12)
    return (
        _make_flight_id(index),
        rng.mostly(f"F{rng.skewed(1200)}", _EDGE_CASE_FLIGHT_NUMBERS),
        rng.or_none(rng.skewed(11)),
        rng.or_none(origin),
        rng.or_none(rng.skewed(12)),
        rng.or_none(scheduled),
        rng.or_none(departure),
        rng.or_none(
            departure
            + timedelta(minutes=rng.mostly(45 + 15 * origin, [-180, -45, 0, 3000], 0.2))
        ),
        rng.mostly(
            "ARRIVED", ["CANCELLED", "CANCELLED", "cancelled", "CANCELLED ", None], 0.2
        ),
    )


def _generate_booking(rng: _RandomDataGenerator, index: int) -> tuple:
    status = rng.mostly(
        "CONFIRMED", ["confirmed", "CONFIRMED ", "Cancelled", "PENDING", "", None], 0.3
    )
    booked_at = datetime(2023, 12, 20) + timedelta(
        hours=1.5 * index - rng.mostly(0, [20, 30, 50, 900])
    )
    return (
        index * 3,
        rng.flight_id(),
        status,
        rng.or_none(rng.skewed(40)),
        rng.or_none(booked_at),
    )


def _generate_response(rng: _RandomDataGenerator, index: int) -> tuple:
    defaults = {
        "temperature_2m": rng.choice(["0", "10.0"]),
        "precipitation": "0.0",
        "wind_speed_10m": rng.choice(["10", "12.345"]),
        "weather_code": rng.choice(["0", "3", "45", "61.0", "61.5", "65", "95"]),
    }
    json_fields = [
        f'"{key}": {rng.mostly(value, _EDGE_CASE_JSON_VALUES, 0.05)}'
        for key, value in defaults.items()
    ]
    body = (
        '{"elevation": 3,\n "current": {'
        + ", ".join(rng.sample(json_fields, rng.mostly(4, [3])))
        + "}}"
    )
    status = rng.mostly(200, [None, 203, 500], 0.25)
    airport = rng.mostly(f"P{rng.skewed(5)}", ["p0"], 0.05)
    return index, airport, rng.time(), status, rng.mostly(body, _EDGE_CASE_BODIES)
