"""Generate edge-case rows: ties, poles, the antimeridian, midnight, hot keys and invalid values.

All data here is synthetic, including the malformed text. Values are sampled from short lists
with a fixed seed, so that duplicates and boundary values occur frequently.
"""

import json
import math
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    DAY_S,
    BASE_EPOCH_S,
    make_airport,
    make_delivery,
    make_encounter,
    to_utc_datetime,
    make_report,
)

TABLES = (
    "snapshot_files",
    "aircraft_reports",
    "encounter_log",
    "airports",
    "airport_lines",
    "map_requests",
    "pair_reviews",
)

_FIRST_ID = 10**9
_YEAR_2020 = 1_577_836_800
_PLACES = [
    (37.3, -122.0),
    (0.0, 0.0),
    (89.996, 10.0),
    (-89.999, -170.0),
    (-12.0, 179.998),
    (-12.0, -180.0),
    (72, 3),
]
# The last two sort differently by code point than by UTF-16 code unit.
_ADDRESSES = [
    "000000",
    "000000",
    "AA0001",
    "aa0001",
    "AA0001 ",
    "AA0002",
    "AA0003",
    "AA000F",
    "",
    "Ａ",
    "\U0001f6e9",
]
_TEXTS = [None, None, "", " ", "Q1-KESA", "q1-kesa ", "ß", "Z%"]
_MOTIONS = [None, math.nan, 0.0, 45.0, 90.0, 135.0, 180.0, 350.0, 370.0]
_BAD_NUMBERS = [None, 0.0, math.nan, math.inf]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> str:
    """Copy the tables in ``source_dir`` to ``target_dir`` with edge-case rows appended."""
    rng = Random(7)
    edge_case_rows = {
        "snapshot_files": _deliveries(rng),
        "aircraft_reports": _make_reports(rng),
        "encounter_log": _make_encounters(rng),
        "airports": _make_airports(),
        "airport_lines": _make_airport_lines(),
        "map_requests": _make_requests(rng),
        "pair_reviews": [],
    }
    for name in TABLES:
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        combined_table = pa.concat_tables(
            [
                source_table,
                pa.Table.from_pylist(edge_case_rows[name], source_table.schema),
            ]
        )
        pq.write_table(combined_table, target_dir / f"{name}.parquet")
    return str(target_dir)


def write_empty_tables(source_dir: Path, target_dir: Path) -> str:
    """Write empty tables to ``target_dir`` with the same schemas as those in ``source_dir``."""
    for name in TABLES:
        pq.write_table(
            pq.read_table(source_dir / f"{name}.parquet").slice(0, 0),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def _random_record(
    rng: Random, minute: int, invalid_values: list, motion_values: list
) -> dict:
    lat, lon = rng.choice(_PLACES)
    trail = []
    for _ in range(rng.randrange(7)):
        trail += [
            lat + rng.choice([0, 0.002, 0.004, 0.009, 0.01, 0.03]),
            lon + rng.choice([0, 0.002, -0.004, 0.01, 0.02, 0.1]),
            (minute - rng.choice([0, 1, 2, 30, 31, 60, 61])) * 1000.0
            + rng.choice([0, 999]),
            rng.choice([500, 500.9, 501, 2000, 2001, 2100, 2999, 3000, 18_000, 18_001]),
        ]
    trail = [
        rng.choice(invalid_values) if rng.random() < 0.03 else value for value in trail
    ]
    return make_report(
        rng.choice([*_ADDRESSES, None]),
        rng.choice([trail] * 12 + [trail[:-1], trail[:-2], trail[:-3], None]),
        reg=rng.choice(["R1", "R1", "R1", "R2", "", None]),
        lat=rng.choice([lat] * 20 + [lat + 1, lat + 1.5, *invalid_values]),
        lon=lon,
        pos_time_ms=minute * 1000,
        trak=rng.choice(motion_values),
        spd=rng.choice(motion_values),
        **{
            name: rng.choice(_TEXTS)
            for name in ("callsign", "origin", "destination", "ac_type")
        },
    )


def _random_minute_and_arrival(rng: Random) -> tuple[int, float]:
    minute = BASE_EPOCH_S + rng.choice(
        [-60, 0, 0, 60, 660, 720, DAY_S // 2 - 60, DAY_S // 2, DAY_S]
    )
    return minute, minute + rng.choice(
        [5, 5, 5, 539, 540, 600, 600.001, 4000, -600, -601]
    )


def _make_reports(rng: Random) -> list[dict]:
    rows = []
    for _ in range(2500):
        minute, arrival = _random_minute_and_arrival(rng)
        timestamps = {
            "snapshot_ts": to_utc_datetime(minute),
            "arrived_at": to_utc_datetime(arrival),
        }
        rows.append(_random_record(rng, minute, _BAD_NUMBERS, _MOTIONS) | timestamps)
    return rows + [rows[1]] * 1000


def _deliveries(rng: Random) -> list[dict]:
    rows = []
    for i in range(120):
        minute, arrival = _random_minute_and_arrival(rng)
        records = [
            _random_record(rng, minute, [None, 0.0], [None, 0.0, 90.0])
            for _ in range(rng.randrange(40))
        ]
        metadata = {"feed_id": 900 + i % 7, "arrived_at": to_utc_datetime(arrival)}
        rows.append(make_delivery(_FIRST_ID + i, minute, records, **metadata))
    bodies = [
        None,
        "",
        "null",
        '[{"acList": []}]',
        '{"acList": []} and more',
        '{"acList": [{"Icao": "A"}',
        '{"acList": {}}',
        '{"aclist": []}',
        '{"acList": [1, null, "x", [], {}, {"Alt": "ground", "icao": "A", "New": {"Alt": 1}, "Spd": 7}]}',
    ]
    invalid_paths = [
        "2017-01-01/2017-01-01-2400Z.json",
        "2017-01-01/2017-01-01-0000Z.json\n",
        "2017-01-01/2017-01-02-0000Z.json",
        "2017-02-30/2017-02-30-0000Z.json",
        "",
    ]
    malformed_cases = [{"body": body} for body in bodies] + [
        {"file_path": path} for path in invalid_paths
    ]
    return rows + [
        make_delivery(2 * _FIRST_ID + i, BASE_EPOCH_S, []) | overrides
        for i, overrides in enumerate(malformed_cases)
    ]


def _make_encounters(rng: Random) -> list[dict]:
    locations = [
        *_PLACES,
        (38.323, -123.0527),
        (36.323, -121.0527),
        (85.0, 180.0),
        (90.0, 0.0),
        (95.0, 200.0),
    ]
    start_times = [
        -61,
        0,
        BASE_EPOCH_S - 60,
        _YEAR_2020 - 60,
        _YEAR_2020 + DAY_S - 61,
        5_000_000_000,
    ]
    rows = []
    for _ in range(2500):
        lat, lon = rng.choice(locations)
        rows.append(
            make_encounter(
                rng.choice(_ADDRESSES),
                rng.choice(_ADDRESSES),
                rng.choice(start_times)
                + rng.choice([0, 59, 60, 61, 120, 121, 182, 240]),
                rng.choice([0.0, 0.0005, 0.25, 0.25, 0.4994, 0.4996]),
                lat=lat + rng.choice([0, 0, 0.0625, -0.13]),
                lon=lon + rng.choice([0, 0, 0.0625, -0.13]),
                alt=rng.choice([2000, 2001, 18_000, 18_001]),
                reg=rng.choice(_TEXTS[2:]),
                **{
                    name: rng.choice(_TEXTS)
                    for name in ("callsign", "callsign2", "ac_type", "origin2")
                },
                **{
                    name: rng.choice(_MOTIONS)
                    for name in ("trak", "trak2", "spd", "spd2")
                },
            )
        )
    return rows + [rows[1]] * 1000


def _make_airports() -> list[dict]:
    locations = [(0.1, 0.1, 0), (0.1, 0.1, 0), (0.1, 0.1, 999)]
    locations += [(72.0, 3.0, None), (-12.0, -179.95, 17_000), (math.nan, 0, 0)]
    return [
        make_airport(_FIRST_ID + i, *location) for i, location in enumerate(locations)
    ]


def _make_airport_lines() -> list[dict]:
    valid_record = {
        "code": f"X{_FIRST_ID}",
        "name": "Test Field",
        "lat": 90,
        "lon": -180.0,
        "elevation": 5,
    }
    cases = [{}, {"code": 7}, {"code": ""}, {"lat": "12"}, {"lat": 90.1}, {"lon": None}]
    cases += [{"elevation": 1.5, "code": "x"}]
    lines = [json.dumps(valid_record | overrides) for overrides in cases]
    lines += [
        "null",
        f"[{lines[0]}]",
        f"{lines[0]} and more",
        lines[0].replace("code", "Code"),
    ]
    return [
        {"line_no": _FIRST_ID + i, "line_text": line} for i, line in enumerate(lines)
    ]


def _make_requests(rng: Random) -> list[dict]:
    days = ["all", "all", "2020-01-01", "2020-1-1", "2019-12-31", "1969-12-31"]
    days += ["2019-02-29", "2020-01-01 ", "All", None]
    rows = []
    for i in range(600):
        lat, lon = rng.choice(_PLACES)
        parameters = rng.choice(
            [
                {
                    "kind": "area",
                    "lat": lat + rng.choice([0, 1, -1, 1.03, -1.1, 0.95, math.nan]),
                    "lon": lon + rng.choice([0, 1, -1, 1.03, -1.1, 0.95, math.inf]),
                    "day_text": rng.choice(days),
                },
                {
                    "kind": "history",
                    "icao": rng.choice([*_ADDRESSES, None]),
                    "icao2": rng.choice(_ADDRESSES),
                    "is_other": rng.choice([True, False, None]),
                },
                {"kind": "lookup", "term": rng.choice([*_ADDRESSES, *_TEXTS, "SS"])},
            ]
        )
        rows.append(
            {
                "request_id": _FIRST_ID + i,
                "requested_at": to_utc_datetime(_YEAR_2020),
                **parameters,
            }
        )
    return rows + rows[:50]
