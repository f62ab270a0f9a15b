"""Tests for polling the weather service and decoding its responses. All responses are synthetic."""

import io
import urllib.request
from decimal import Decimal
from urllib.error import HTTPError

from skyledger.sources.weather import ConditionLabels, decode_responses
from skyledger.sources.weather_service import fetch_weather, http_transport
from tests.support import at, collect_sorted_rows


def _decode_bodies(make_sources, bodies, **options):
    responses = [
        (n, "AAA", at("2024-01-01"), 200, body) for n, body in enumerate(bodies)
    ]
    decoded_df = decode_responses(
        make_sources(weather_responses=responses).weather_responses, **options
    )
    return [row[3:] for row in collect_sorted_rows(decoded_df)]


def test_decimals_are_rounded_and_missing_values_default_to_zero(make_sources):
    body = '{"current": {"temperature_2m": 2.675, "precipitation": null, "weather_code": 61.0}}'
    assert _decode_bodies(make_sources, [body]) == [
        ("ok", Decimal("2.68"), 0, 0, "Rain")
    ]


def test_invalid_responses_report_failure_reason(make_sources):
    expected_outcomes = {
        '{"current": {}} and more': "bad_body",
        '{"current": {}}]': "bad_body",
        '{"current": {}}, {"current": {}}': "bad_body",
        '{"current": {}}, {"_complete": true}] and more': "bad_body",
        '{"current": ""}': "bad_body",
        '{"current": {"precipitation": "1"}}': "bad_value",
        '{"current": {"weather_code": true}}': "bad_value",
        '{"current": {"temperature_2m": -999.995}}': "bad_value",
        '{"current": {"temperature_2m": -999.994}}': "ok",
    }
    assert [row[0] for row in _decode_bodies(make_sources, expected_outcomes)] == list(
        expected_outcomes.values()
    )


def test_json_numbers_are_parsed_without_precision_loss(make_sources):
    expected_readings = {
        '"precipitation":{"a":1,"a":2}': ("bad_value", None, None, None, None),
        '"temperature_2m":1.00499999999999999999e0': ("ok", 1, 0, 0, "Clear"),
        '"weather_code":61.00000000000000001': ("ok", 0, 0, 0, "Clear"),
        '"weather_code":1e400': ("ok", 0, 0, 0, "Clear"),
        '"weather_code":0.95E+2,"note":"-1 \\" 2"': ("ok", 0, 0, 0, "Thunderstorm"),
        '"precipitation":1e-999999999': ("ok", 0, 0, 0, "Clear"),
        '"wind_speed_10m":0.004' + "9" * 2000: ("ok", 0, 0, 0, "Clear"),
        **dict.fromkeys(
            ['"a":01', '"a":1.', '"a":-', '"a":1 2', "1:2"],
            ("bad_body", None, None, None, None),
        ),
    }
    bodies = ['{"current":{' + fields + "}}" for fields in expected_readings]
    assert _decode_bodies(make_sources, bodies) == list(expected_readings.values())


def test_condition_labels_can_be_overridden(make_sources):
    bodies = ['{"current": {"weather_code": 71}}', '{"current": {"weather_code": 61}}']
    decoded_rows = _decode_bodies(
        make_sources, bodies, labels=ConditionLabels({"Snow": [71]}, "Other")
    )
    assert [row[-1] for row in decoded_rows] == ["Snow", "Other"]


def test_each_location_is_requested_once_and_failures_are_isolated(
    make_sources, tmp_path
):
    log_path = str(tmp_path / "requests.log")

    def fake_transport(request, timeout):
        with open(log_path, "a") as log_file:
            log_file.write(f"{request['airport_code']} {timeout}\n")
        if request["airport_code"] == "BBB":
            raise TimeoutError
        return (200, "{}") if request["airport_code"] == "AAA" else (503, "busy")

    location_rows = [("AAA", 7.18, -79.88414), ("BBB", 0.0, 0.0), ("CCC", 1.0, 1.0)]
    locations_df = make_sources(weather_locations=location_rows).weather_locations
    responses_df = fetch_weather(
        locations_df,
        "https://weather.invalid/now",
        str(tmp_path / "answers"),
        fake_transport,
    )
    assert collect_sorted_rows(
        responses_df, "airport_code", "status_code", "body", "succeeded"
    ) == [
        ("AAA", 200, "{}", True),
        ("BBB", None, None, False),
        ("CCC", 503, "busy", False),
    ]
    url = collect_sorted_rows(responses_df, "airport_code", "url")[0][1]
    assert url.startswith(
        "https://weather.invalid/now?latitude=7.1800&longitude=-79.8841&current="
    )
    with open(log_path) as log_file:
        assert sorted(log_file) == ["AAA 10.0\n", "BBB 10.0\n", "CCC 10.0\n"]


def test_http_transport_returns_status_and_body_on_http_error(monkeypatch):
    def raise_rate_limit_error(url, timeout):
        raise HTTPError(
            url, 429, "Too Many Requests", {}, io.BytesIO(f"wait {timeout}".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_rate_limit_error)
    assert http_transport()({"url": "https://weather.invalid/now"}, 10) == (
        429,
        "wait 10",
    )
