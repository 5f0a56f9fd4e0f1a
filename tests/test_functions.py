"""Tests for column expressions, using Python's arithmetic, dates and JSON parser as the reference."""

import json
import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from skygap.functions import display, geo, json_text, numbers, times
from skygap.functions.ordering import ordered_struct
from tests.builders import frame, great_circle_km, values

COORDINATE_PAIR_SCHEMA = "lat double, lon double, lat2 double, lon2 double"


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return values(
            frame(spark, schema, rows).select(column.alias("result")), "result"
        )

    return evaluate_column


def test_haversine_matches_chord_formula(evaluate):
    rng = Random(1)
    coordinate_pairs = [
        tuple(rng.uniform(-limit, limit) for limit in (90, 180, 90, 180))
        for _ in range(300)
    ]
    coordinate_pairs += [
        (0.0, 179.999, 0.0, -179.999),
        (89.999, 0.0, 89.999, 180.0),
        (5.0, 5.0, 5.0, 5.0),
    ]
    expected = [great_circle_km(*pair) for pair in coordinate_pairs]
    assert evaluate(
        geo.haversine_km(), COORDINATE_PAIR_SCHEMA, coordinate_pairs
    ) == pytest.approx(expected, abs=1e-6)


def test_haversine_handles_antipodes_and_null_coordinates(evaluate):
    antipodes = [(lat / 7, 10.0, -lat / 7, -170.0) for lat in range(600)]
    *distances, null_distance = evaluate(
        geo.haversine_km(), COORDINATE_PAIR_SCHEMA, [*antipodes, (None, 0.0, 0.0, 0.0)]
    )
    assert distances == pytest.approx([math.pi * 6372.8] * len(antipodes))
    assert null_distance is None


def test_bearing_is_measured_clockwise_from_north(evaluate):
    coordinate_pairs = [
        (0.0, 0.0, 1.0, 0.0),
        (0.0, 179.5, 0.0, -179.5),
        (0.0, 0.0, -1.0, 0.0),
        (0.0, 0.0, 0.0, -1.0),
    ]
    assert evaluate(
        geo.bearing("lat", "lon", "lat2", "lon2"),
        COORDINATE_PAIR_SCHEMA,
        coordinate_pairs,
    ) == pytest.approx([0, 90, 180, 270])


def test_signed_angle_diff_returns_shortest_rotation(evaluate):
    angles = [(350.0, 10.0), (10.0, 350.0), (-10.0, 730.0), (90.0, 90.0)]
    assert evaluate(geo.signed_angle_diff("a", "b"), "a double, b double", angles) == [
        20,
        -20,
        20,
        0,
    ]


def test_null_and_nan_are_neither_finite_nor_valid_coordinates(evaluate):
    coordinates = [
        (90.0, -180.0),
        (90.1, 0.0),
        (math.nan, 0.0),
        (0.0, -math.inf),
        (None, 0.0),
    ]
    schema = "lat double, lon double"
    assert evaluate(geo.is_valid_lat_lon(), schema, coordinates) == [
        True,
        False,
        False,
        False,
        None,
    ]
    assert evaluate(numbers.is_finite("lat", "lon"), schema, coordinates) == [
        True,
        True,
        False,
        False,
        None,
    ]


def test_floor_division_is_exact_for_all_bigints(evaluate):
    dividends = [0, 59, 60, -1, -60, -61, 2**63 - 1, -(2**63)]
    assert evaluate(numbers.floor_div("n", 60), "n bigint", dividends) == [
        dividend // 60 for dividend in dividends
    ]


def test_km_to_metres_rounds_half_up(evaluate):
    assert evaluate(
        numbers.km_to_rounded_metres("km"),
        "km double",
        [0.0004, 0.0005, 0.0625, 0.9996],
    ) == [0, 1, 63, 1000]


def test_format_coordinate_rounds_exact_double_value(evaluate):
    rng = Random(2)
    near_ties = [
        (rng.randrange(-1_800_000, 1_800_000) * 10 + 5) / 100_000 for _ in range(500)
    ]
    coordinates = [37.32, 37.12345, 0.03125, -122.0527, 179.99999, *near_ties]
    expected = [
        str(Decimal(value).quantize(Decimal("0.0001"), ROUND_HALF_UP))
        for value in coordinates
    ]
    assert (
        evaluate(display.format_coordinate("x", 4), "x double", coordinates) == expected
    )


def test_format_time_uses_given_time_zone(evaluate):
    epoch_seconds = [1_577_862_309, -1]
    assert evaluate(display.time_text(), "pos_time bigint", epoch_seconds) == [
        "1/1/20 07:05:09",
        "12/31/69 23:59:59",
    ]
    pacific_time = display.time_text(zone="America/Los_Angeles")
    assert evaluate(pacific_time, "pos_time bigint", epoch_seconds[:1]) == [
        "12/31/19 23:05:09"
    ]


def test_empty_callsign_falls_back_to_registration(evaluate):
    names = [("CALL", "REG"), ("", "REG"), (None, "REG"), (" ", "REG")]
    assert evaluate(display.aircraft_title("a", "b"), "a string, b string", names) == [
        "CALL",
        "REG",
        "REG",
        " ",
    ]


def test_search_form_normalises_only_spaces_and_ascii_letters(evaluate):
    texts = ["  q1-ab ", "\tx", "straße é"]
    assert evaluate(display.search_form("t"), "t string", texts) == [
        "Q1-AB",
        "\tX",
        "STRAßE é",
    ]


@pytest.mark.parametrize(
    "text",
    [None, "", "2017-1-1", "2017-02-29", "2017-01-01 ", "20170101", "٢٠١٧-01-01"],
)
def test_parse_day_error_includes_invalid_value(text):
    with pytest.raises(ValueError, match=str(text) or "''"):
        times.parse_day(text)


def test_map_date_parsing_accepts_unpadded_dates(evaluate):
    assert times.parse_day("2019-6-01", padded=False) == date(2019, 6, 1)
    texts = [
        "2019-6-1",
        "2020-02-29",
        "2019-02-29",
        "2019-06",
        "2019-06-01T00",
        "2019-06-01\n",
    ]
    assert evaluate(times.try_parse_day("t"), "t string", texts) == [
        date(2019, 6, 1),
        date(2020, 2, 29),
        *[None] * 4,
    ]


def test_days_change_at_utc_midnight(evaluate):
    days = evaluate(times.utc_day(), "pos_time bigint", [-1, 0, 86_399, 86_400, 2**62])
    assert days == [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(1970, 1, 1),
        date(1970, 1, 2),
        None,
    ]


def test_is_single_json_object_matches_strict_parser(evaluate):
    # A synthetic document, deliberately corrupted at every character position.
    valid_json = (
        '{"acList": [{"Icao": "A\\u00e9", "Cos": [1.5, null, -2e3]}, true], "n": {}}'
    )
    texts = [
        valid_json,
        f" {valid_json}\n",
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        "null",
        "7",
    ]
    texts += ["{'a': 1}", '{"a": 01}']
    texts += [valid_json[:idx] for idx in range(len(valid_json))]
    texts += [
        valid_json[:idx] + replacement + valid_json[idx + 1 :]
        for idx in range(len(valid_json))
        for replacement in ("", "x", ",", "]", "\n")
    ]

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    actual = evaluate(json_text.is_single_json_object("t"), "t string", texts)
    assert dict(zip(texts, actual)) == {text: is_json_object(text) for text in texts}


def test_json_type_classifies_values(evaluate):
    expected_types = {
        "null": "null",
        "1": "number",
        "1.50": "number",
        "1e99": "number",
        '"1"': "text",
    }
    expected_types |= dict.fromkeys(["true", "[]", "[null]", "[1]", "{}"], "other")
    assert evaluate(
        json_text.json_type("parse_json(t)"), "t string", list(expected_types)
    ) == list(expected_types.values())


def test_ordered_struct_sorts_nulls_last(spark):
    df = frame(spark, "a string, b int", [(None, 1), ("z", None), ("z", 9)])
    assert values(
        df.agg(F.min(ordered_struct(["a", "b"], {"a", "b"})).alias("m")), "m.a", "m.b"
    ) == [("z", 9)]
