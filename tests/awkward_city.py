"""Generate a small dataset in which nearly every row is an edge case.

All data is synthetic, including the corrupted files and geometries.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cityhum.sources.tables import SCHEMAS, table_path
from tests import wkb

X, Y = 1_385_000.0, 4_872_000.0
MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
VEHICLE_CLASSES = [
    "passenger",
    "bus",
    "truck",
    "bus",
    "Bus",
    "truck ",
    "",
    "speed",
    "bus_s",
    "id",
    "a`b.c",
    "it's",
    "風",
    None,
]
BAD_TIMES = [
    None,
    "",
    "2026",
    "08:00:00",
    "2026-02-30",
    "2026-05-12T24:00",
    "2026-05-12Z",
    "2026-05-12T08:00:00\n",
]
BAD_NUMBERS = [None, "", "12,5", "1d", "NaN", "Infinity", "1e999", "0x10", "١٢", "-"]
INVALID_GEOMETRIES = [
    None,
    b"",
    wkb.line([(X, Y)]),
    wkb.line([(X, Y), (X, math.nan)]),
    wkb.line([(X, Y), (X, Y + 1)]) + b"\0",
    wkb.line([(X, Y), (X, Y + 1)])[:-1],
    wkb.polygon(wkb.square(X, Y, 5)[:-1]),
    wkb.multi(5, wkb.point(X, Y)),
    wkb.multi(7, wkb.point(X, Y)),
]
_ARROW_TYPES = {"bigint": "int64", "int": "int32", "timestamp_ntz": "timestamp[us]"}
_STEP = timedelta(minutes=5)


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write Parquet tables to `folder` from tuples in schema order. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        fields = [column.split() for column in ddl.split(", ")]
        schema = pa.schema(
            [(column, _ARROW_TYPES.get(dtype, dtype)) for column, dtype in fields]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(folder), name)
        )
    return str(folder)


def _add_row_numbers(rows: list[tuple]) -> list[tuple]:
    return [(index * 70_001 - 5, *row) for index, row in enumerate(rows)]


def _generate_roads(rng: random.Random) -> list[tuple]:
    rows = [
        ("twice", wkb.line([(X, Y), (X + 9, Y)])),
        ("spoilt", wkb.line([(X, Y), (X + 9, Y)])),
    ]
    for i in range(3):
        for j in range(3):
            start = (X + 125 * i, Y + 125 * j)
            for name, end in (
                ("east", (start[0] + 125, start[1])),
                ("north", (start[0], start[1] + 125)),
            ):
                rows += [
                    (f"{name} {i}{j}", wkb.line([start, end])),
                    (f"-{name} {i}{j}", wkb.line([end, start], ">")),
                ]
    rows += [
        (
            f"chain {i}",
            wkb.line([(X - 31 * i, Y), (X - 31 * (i + 1), Y)], flags=1000, extra=1),
        )
        for i in range(7)
    ]
    rows += [
        (
            f"spoke {i}",
            wkb.line([(X, Y), (X - rng.uniform(9, 90), Y - rng.uniform(9, 90))]),
        )
        for i in range(6)
    ]
    disjoint_lines = (
        wkb.line([(X + 900, Y), (X + 950, Y + 7)]),
        wkb.line([]),
        wkb.line([(X + 990, Y), (X + 375, Y)], ">"),
    )
    rows += [
        (
            "twice",
            wkb.line(
                [(X, Y), (X + 60, Y - 41), (X + 60, Y - 41), (X + 125, Y)],
                flags=0xE0000000,
                extra=2,
            ),
        ),
        ("loop", wkb.line([(X, Y), (X - 33, Y + 21), (X - 17, Y + 47), (X, Y)])),
        (
            "highway",
            wkb.line([(X - 4_000.3, Y - 3_000.7), (X + 9_000.9, Y + 11_000.1)]),
        ),
        ("island", wkb.line([(X + 2_000, Y - 500), (X + 2_000, Y - 500)])),
        ("", wkb.multi(5, *disjoint_lines)),
        ('ramp "B",\r\n1', wkb.line([(X + 375, Y + 250), (X + 480, Y + 260)])),
        (None, wkb.line([(X + 5, Y + 5), (X + 20, Y + 5)])),
        ("spoilt", b"\x01"),
        ("empty", wkb.line([])),
        ("dots", wkb.multi(4, wkb.point(X, Y), wkb.point(X + 1, Y))),
    ]
    return rows + [(f"broken {i}", value) for i, value in enumerate(INVALID_GEOMETRIES)]


def _generate_buildings(rng: random.Random) -> list[tuple]:
    geometries = [
        wkb.polygon(
            wkb.square(X + rng.uniform(-200, 500), Y + rng.uniform(-99, 400), 14)
        )
        for _ in range(45)
    ]
    geometries += [wkb.polygon(wkb.square(X + 11, Y + 11, 10))] * 4
    geometries += [
        wkb.polygon(
            wkb.square(X + 11, Y + 11, 10)[::-1], order=">", flags=3000, extra=2
        ),
        wkb.polygon(wkb.square(X + 21, Y + 21, 10)),
        wkb.polygon(wkb.square(X + 12, Y + 12, 0.125)),
        wkb.polygon(wkb.square(X + 300, Y - 3_000, 6_000), wkb.square(X + 700, Y, 100)),
        wkb.polygon(wkb.square(X + 720, Y + 20, 10)),
        wkb.polygon(wkb.square(X + 700, Y + 50, 10)),
        wkb.multi(
            6,
            wkb.polygon(),
            wkb.polygon(wkb.square(X - 900, Y, 8)),
            wkb.polygon(wkb.square(X + 900, Y, 4)),
        ),
        wkb.polygon([(X, Y - 70), (X + 4, Y - 70), (X + 8, Y - 70), (X, Y - 70)]),
        wkb.polygon(wkb.square(X + 61_000, Y - 47_000, 12)),
        wkb.polygon(wkb.square(X - 3_000, Y + 800, 12)),
        wkb.polygon(),
        wkb.point(X, Y),
        *INVALID_GEOMETRIES,
    ]
    keys = [*range(-3, len(geometries) - 3), None, None, 2, 12]
    sizes = [0.0, -1.0, 3.1, 7.7, 12.0, 30.3, 1e7 + 0.1, *MISSING_VALUES]
    return [
        (pk, rng.choice(sizes), rng.choice(sizes), geometries[index % len(geometries)])
        for index, pk in enumerate(keys)
    ]


def _generate_building_updates(rng: random.Random) -> list[tuple]:
    squares_by_epsg = {
        3003: (X, Y, 9),
        3857: (842_000.0, 5_462_000.0, 9),
        4326: (7.56, 43.98, 0.001),
        32632: (384_000.0, Y, 9),
    }
    rows = []
    for _ in range(60):
        epsg = rng.choice([*squares_by_epsg, None])
        geometry = wkb.polygon(
            wkb.square(*squares_by_epsg[epsg or 3857]),
            flags=rng.choice([0, 0x20000000]),
        )
        geometry = rng.choice(
            [
                geometry,
                geometry,
                geometry,
                wkb.polygon(),
                rng.choice(INVALID_GEOMETRIES),
            ]
        )
        rows.append(
            (
                rng.choice([None, *range(55, 85, 2)]),
                rng.choice([9.0, *MISSING_VALUES]),
                rng.random(),
                geometry,
                epsg,
            )
        )
    return rows


def _generate_interval(
    rng: random.Random, default_duration: timedelta
) -> tuple[datetime, datetime]:
    base_time = rng.choice(
        [
            datetime(2026, 5, 12, 8),
            datetime(2026, 5, 13),
            datetime(2026, 5, 14),
            datetime(1970, 1, 1),
        ]
    )
    begin = base_time + rng.randrange(-8, 8) * _STEP
    if rng.random() < 0.85:
        return begin, begin + default_duration
    begin += timedelta(seconds=rng.choice([0, 0, 0.25, 7, 150]))
    return begin, begin + rng.choice([0, -1, -400, 0.001, 1, 3, 12, 288, 1_500]) * _STEP


def _random_time_string(rng: random.Random, timestamp: datetime) -> str | None:
    if rng.random() < 0.04:
        return rng.choice(BAD_TIMES)
    tz_suffix, offset_minutes = rng.choice(
        [
            ("", 0),
            ("Z", 0),
            ("+02:00", 120),
            ("-03:30", -210),
            ("-00:30", -30),
            ("+23:59", 1439),
        ]
    )
    local_time = timestamp + timedelta(minutes=offset_minutes)
    precision = rng.choice(
        ["auto", "microseconds"]
        + ([] if local_time.second or local_time.microsecond else ["minutes"])
    )
    return rng.choice(["{}", "{}", " {}  "]).format(
        local_time.isoformat(rng.choice("T "), precision) + tz_suffix
    )


def _generate_measurements(
    rng: random.Random, road_ids: list[str | None], n_rows: int
) -> list[tuple]:
    rows = []
    for _ in range(n_rows):
        road_id = "east 00" if rng.random() < 0.35 else rng.choice(road_ids)
        counts = [rng.choice([0, 0, -9, *range(1, 60, 3)]) for _ in range(2)]
        values = [*counts, rng.uniform(-1, 20), rng.uniform(0.1, 0.9)]
        values = [
            rng.choice(MISSING_VALUES) if rng.random() < 0.06 else float(value)
            for value in values
        ]
        rows += [
            (
                road_id,
                *_generate_interval(rng, _STEP),
                rng.choice(VEHICLE_CLASSES),
                *values,
            )
        ] * rng.choice([1, 1, 1, 1, 3])
    return rows


def _generate_traffic(rng: random.Random, road_ids: list[str | None]) -> list[tuple]:
    noon = datetime(2026, 5, 12, 12)
    null_timestamp_rows = [
        ("east 00", begin, end, "tram", 1.0, 1.0, 1.0, 1.0)
        for begin, end in ((None, noon), (noon, None), (None, None))
    ]
    constant_speed_rows = [
        (
            "steady",
            noon + i * _STEP,
            noon + (i + 1) * _STEP,
            "bus",
            2.0**i,
            2.0**i,
            5.0,
            0.25,
        )
        for i in range(4)
    ]
    return (
        _generate_measurements(rng, road_ids, 1_500)
        + null_timestamp_rows
        + constant_speed_rows
    )


def _generate_uploads(rng: random.Random, road_ids: list[str | None]) -> list[tuple]:
    def format_number(value: float | None) -> str | None:
        template = rng.choice(["{}", " {} ", "{:+.3e}", "{:.0f}."])
        return (
            template.format(value)
            if value is not None and rng.random() < 0.95
            else rng.choice(BAD_NUMBERS)
        )

    return [
        (
            road_id,
            _random_time_string(rng, begin),
            _random_time_string(rng, end),
            rng.choice([vclass, "coach"]),
            *map(format_number, values),
        )
        for road_id, begin, end, vclass, *values in _generate_measurements(
            rng, road_ids, 200
        )
    ]


def _generate_readings(rng: random.Random, n_rows: int) -> list[tuple]:
    rows = []
    for _ in range(n_rows):
        pk = (
            42
            if rng.random() < 0.35
            else rng.choice([None, 999, *range(-3, 30), *range(43, 60, 2)])
        )
        begin, end = _generate_interval(rng, rng.choice([_STEP, 3 * _STEP]))
        for _ in range(rng.choice([1, 1, 1, 2, 4])):
            levels = [
                (
                    rng.choice([-99.0, 70.0, *MISSING_VALUES])
                    if rng.random() < 0.2
                    else rng.uniform(40, 75)
                )
                for _ in range(2)
            ]
            rows.append(
                (
                    pk,
                    _random_time_string(rng, begin),
                    _random_time_string(rng, end),
                    *levels,
                )
            )
    rng.shuffle(rows)
    return rows


def _generate_noise_files(rng: random.Random) -> list[tuple]:
    standard_columns = ["PK", "begin", "end", "Lden", "LAeq"]
    contents = [
        None,
        "",
        "\n\n",
        "PK,begin,end,Lden,LAeq",
        "PK;begin;end\n1;2;3",
        "PK,begin,end\n",
        "LAeq,Lden,PK,begin,end\n1,2",
    ]
    for _ in range(8):
        header = rng.sample([*standard_columns, "note"], 6) + rng.choice([[], ["PK"]])
        records = [",".join(rng.choice([name, f'"{name}"']) for name in header)]
        for row in _generate_readings(rng, 15):
            values = dict(
                zip(standard_columns, row),
                note=rng.choice([None, 'said "loud",\r\nthen left']),
            )
            values["PK"] = rng.choice([row[0]] * 8 + ["12.0", " 12"])
            fields = [
                "" if values[name] is None else str(values[name]) for name in header
            ]
            quoted = [
                (
                    '"' + field.replace('"', '""') + '"'
                    if "\n" in field or rng.random() < 0.1
                    else field
                )
                for field in fields
            ]
            records += [
                ",".join([*quoted, "surplus"][: rng.choice([4, 6, 7, 7, 8])])
            ] + [""] * (rng.random() < 0.1)
        contents.append(
            rng.choice(["", "\ufeff"]) + rng.choice(["\n", "\r\n"]).join(records)
        )
    return [
        (f"inbox/{i}.{rng.choice(['csv', 'CSV'])}", text)
        for i, text in enumerate(contents)
    ] + [("a.csv.bak", contents[-1])]


def _generate_feature(rng: random.Random) -> dict:
    begin, end = _generate_interval(rng, _STEP)
    numbers = [0, 7, -2.5, 1e30, "7", "NaN", True, False, *MISSING_VALUES]
    hours = [0, 7, 23.9, -0.5, 24, "07", "+3", "-1", "7.5", "", True, *MISSING_VALUES]
    choices = {
        **dict.fromkeys(
            ["begin", "start", "timestamp", "time", "datetime"],
            [_random_time_string(rng, begin), "", 0, 5],
        ),
        **dict.fromkeys(
            ["date", "day"],
            ["2026-05-12", "2026-05-12", "2026-02-30", " 2026-05-12", "", [], 20260512],
        ),
        **dict.fromkeys(["hour", "heure", "h"], hours),
        **dict.fromkeys(["vehicles", "speed", "Speed", "a/b~c", ""], numbers),
        "end": [_random_time_string(rng, end)],
        "id": ['say "NaN", Infinity \\', "Øst", 5],
        "detail": [
            {},
            {"lanes": [{"load": [[[{"deep": [math.nan, None, "x"]}]], -math.inf]}, []]},
        ],
    }
    properties = {
        name: rng.choice(values)
        for name, values in choices.items()
        if rng.random() < 0.35
    }
    geometry = rng.choice(
        [
            None,
            {"type": "Point", "coordinates": [7, 43.5, 12]},
            {"type": "LineString", "coordinates": []},
            {"type": "MultiPolygon", "coordinates": [[], [wkb.square(-1e-7, 44, 1)]]},
            {"type": "GeometryCollection", "geometries": []},
        ]
    )
    return {
        "type": "Feature",
        "geometry": geometry,
        "properties": rng.choice([properties] * 15 + [None, [1], "x"]),
    }


def _generate_layer_files(rng: random.Random) -> list[tuple]:
    layers = [
        {"features": [_generate_feature(rng) for _ in range(60)] + [None, 5]}
        for _ in range(6)
    ]
    contents = [
        json.dumps(layer, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5)
        for layer in layers
    ]
    contents += [
        None,
        "",
        "[]",
        "{}",
        " {} ",
        '{"features": 5}',
        "{'features': []}",
        contents[0][:-9],
        contents[0] + "}",
        "{} {}",
    ]
    return [(f"layers/{i}.geojson", text) for i, text in enumerate(contents)]


def _generate_requests(rng: random.Random) -> list[tuple]:
    names = [
        None,
        "vehicles",
        "speed",
        "speedRelative",
        "speed_s",
        "bus",
        "bus_s",
        "Bus_s",
        "tram",
        "",
        "_s",
        "nothing",
    ]
    windows = [
        _generate_interval(rng, rng.choice([-1, 0, 1, 1, 40]) * _STEP)
        for _ in range(300)
    ]
    scopes = ["filtered", "filtered", "global", "Global", None]
    return [
        (
            _random_time_string(rng, start),
            _random_time_string(rng, end),
            rng.choice(names),
            rng.choice(scopes),
        )
        for start, end in windows
    ]


def build_edge_case_city(folder: Path, seed: int = 1) -> str:
    """Write the edge-case tables to `folder` and return its path."""
    rng = random.Random(seed)
    roads = _generate_roads(rng)
    measured_road_ids = [
        None,
        "unknown",
        "twice",
        "spoilt",
        "",
        "loop",
        'ramp "B",\r\n1',
        *(road_id for road_id, _ in roads[2:20:2]),
    ]
    tables = {
        "traffic_uploads": _generate_uploads(rng, measured_road_ids),
        "roads": roads,
        "buildings": _generate_buildings(rng),
        "building_updates": _generate_building_updates(rng),
        "noise_readings": [(*row, None, None) for row in _generate_readings(rng, 700)],
        "noise_files": _generate_noise_files(rng),
        "layer_files": _generate_layer_files(rng),
        "map_requests": _generate_requests(rng),
    }
    tables = {name: _add_row_numbers(rows) for name, rows in tables.items()}
    return write_tables(
        folder, {**tables, "traffic_counts": _generate_traffic(rng, measured_road_ids)}
    )
