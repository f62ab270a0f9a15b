"""Decode the weather service's JSON responses."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import exceeds_places, parse_decimal, parse_whole
from skyledger.operators.evaluation import evaluate_once, repartition_if_small
from skyledger.operators.frames import named
from skyledger.warehouse.schema import MEASURE_TYPES


@dataclass(frozen=True)
class ConditionLabels:
    """Mapping of condition labels to weather codes, with a default label for unmapped codes."""

    codes: Mapping[str, Sequence[int]]
    default: str

    def of(self, code: Column) -> Column:
        """Return the label for a numeric weather code."""
        cases = (
            F.when(code.isin(*codes), label) for label, codes in self.codes.items()
        )
        return F.coalesce(*cases, F.lit(self.default))


# The WMO weather codes that the warehouse distinguishes; all other codes are stored as clear.
WMO_LABELS = ConditionLabels(
    {
        "Cloudy": (2, 3),
        "Foggy": (45, 48),
        "Rain": (51, 61, 63, 80),
        "Thunderstorm": (95,),
    },
    default="Clear",
)

# Default visibility in kilometres, stored because the service does not report it.
ASSUMED_VISIBILITY = 10

# Maps each measure's column name to its key in the response's `current` object.
MEASURE_KEYS = {
    "temperature": "temperature_2m",
    "rainfall": "precipitation",
    "wind_speed": "wind_speed_10m",
}
READING_COLUMNS = (*MEASURE_KEYS, "weather_condition")

_KEYS = (*MEASURE_KEYS.values(), "weather_code")
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Captures everything up to the next number outside a string, then that number, unless it is used as a key.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"\d-]++|{_JSON_STRING_PATTERN})*+)({_JSON_NUMBER_PATTERN})(?!\s*+:)'
)


def decode_responses(
    responses_df: DataFrame, labels: ConditionLabels = WMO_LABELS
) -> DataFrame:
    """Replace `status_code` and `body` with an `outcome` and, when it is `ok`, the weather reading.

    The other outcomes are `http_error` (status is not 200), `bad_body` (not a JSON object containing a
    `current` object) and `bad_value` (a value is non-numeric or overflows its column).
    Missing or null values default to 0. Measures are rounded half away from zero from the original
    literal, without converting to double. Returns one row per input row; duplicates are preserved.
    """
    passthrough_columns = [
        name for name in responses_df.columns if name not in ("status_code", "body")
    ]
    is_http_ok = F.col("status_code").eqNullSafe(200)
    # Derive the sentinel from the body's hash so that it does not collide with text in the body.
    sentinel = F.concat(F.lit("#"), F.hex(F.xxhash64("body")), F.lit(":"))
    items = _parse_whole_body(F.when(is_http_ok, F.col("body")), sentinel)
    parsed_df = evaluate_once(
        repartition_if_small(responses_df), _items=items, _tag=sentinel
    )

    is_fully_parsed = (F.size("_items") == 2) & (
        F.get("_items", 1)["_end"] == F.col("_tag")
    )
    current = F.when(is_fully_parsed, F.get("_items", 0)["current"])
    number_literals = {
        key: _extract_number_literal(current[key], F.col("_tag")) for key in _KEYS
    }
    literals_df = evaluate_once(
        parsed_df, _has_current=current.isNotNull(), **number_literals
    )

    code = F.col("weather_code")
    typed_df = evaluate_once(
        literals_df,
        _code=F.when(~exceeds_places(code, 0), parse_whole(code)),
        **{
            name: parse_decimal(F.col(key), MEASURE_TYPES[name])
            for name, key in MEASURE_KEYS.items()
        },
    )
    outcome = (
        F.when(~is_http_ok, "http_error")
        .when(~F.col("_has_current"), "bad_body")
        .when(
            F.greatest(*(F.isnull(name) for name in ("weather_code", *MEASURE_KEYS))),
            "bad_value",
        )
        .otherwise("ok")
    )
    reading_columns = {name: F.col(name) for name in MEASURE_KEYS}
    reading_columns["weather_condition"] = labels.of(F.col("_code"))
    output_columns = {
        name: F.when(F.col("outcome") == "ok", value)
        for name, value in reading_columns.items()
    }
    return typed_df.withColumn("outcome", outcome).select(
        *passthrough_columns, "outcome", *named(output_columns)
    )


def get_valid_readings(responses_df: DataFrame) -> DataFrame:
    """Return the decoded responses whose outcome is `ok`."""
    return (
        decode_responses(responses_df).where(F.col("outcome") == "ok").drop("outcome")
    )


def _parse_whole_body(body: Column, sentinel: Column) -> Column:
    """Parse the body as the first element of a JSON array whose second element is an end sentinel.

    Spark's parser stops after one value, so it would otherwise accept a body with trailing content. It
    would also round numbers, so each number is first converted to a string prefixed with the sentinel.
    """
    fields_ddl = ", ".join(f"{key}: string" for key in _KEYS)
    quoted = F.regexp_replace(
        body,
        F.lit(_NEXT_NUMBER_PATTERN),
        F.concat(F.lit('$1"'), sentinel, F.lit('$2"')),
    )
    wrapped = F.concat(F.lit("["), quoted, F.lit(',{"_end":"'), sentinel, F.lit('"}]'))
    return F.from_json(
        wrapped,
        f"array<struct<current: struct<{fields_ddl}>, _end: string>>",
        _STRICT_JSON_OPTIONS,
    )


def _extract_number_literal(value: Column, sentinel: Column) -> Column:
    """Return the original literal of a JSON number, "0" for a missing or null value, and null otherwise."""
    return F.when(value.isNull(), "0").when(
        value.startswith(sentinel), F.substr(value, F.length(sentinel) + 1)
    )
