"""Encode prepared tile geometry as protocol buffers, following the Mapbox Vector Tile Specification 2.1."""

import json
import struct
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, to_json

# Tile width and height in tile coordinate units.
EXTENT = 4096

# Command IDs and geometry types from the specification.
_MOVE_TO, _LINE_TO, _CLOSE_PATH = 1, 2, 7
_LINESTRING, _POLYGON = 2, 3


def _encode_varints(*values: int) -> bytes:
    encoded = bytearray()
    for value in values:
        while value > 0x7F:
            encoded.append(value & 0x7F | 0x80)
            value >>= 7
        encoded.append(value)
    return bytes(encoded)


def _encode_field(field_number: int, value: int | float | str | bytes) -> bytes:
    if isinstance(value, int):
        return _encode_varints(field_number << 3, value)
    if isinstance(value, float):
        return _encode_varints(field_number << 3 | 1) + struct.pack("<d", value)
    payload = value.encode() if isinstance(value, str) else value
    return _encode_varints(field_number << 3 | 2, len(payload)) + payload


def _encode_commands(paths: list[dict]) -> bytes:
    commands, cursor = [], (0, 0)
    for path in paths:
        params = []
        for point in zip(path["xs"], path["ys"]):
            params += [
                delta << 1 ^ delta >> 63
                for delta in (point[0] - cursor[0], point[1] - cursor[1])
            ]
            cursor = point
        commands += [
            _MOVE_TO | 1 << 3,
            *params[:2],
            _LINE_TO | len(path["xs"]) - 1 << 3,
            *params[2:],
        ]
        commands += [_CLOSE_PATH | 1 << 3] if path["closed"] else []
    return _encode_varints(*commands)


def _encode_layer(name: str, paths: list[dict]) -> bytes:
    keys = {}
    values = {}
    fields = [_encode_field(15, 2), _encode_field(1, name), _encode_field(5, EXTENT)]
    for feature_id, feature_paths in groupby(paths, itemgetter("id")):
        feature_paths, tags = list(feature_paths), []
        for key, value in [
            ("id", feature_id),
            *((prop["key"], prop["value"]) for prop in feature_paths[0]["numbers"]),
        ]:
            tags += [
                keys.setdefault(key, len(keys)),
                values.setdefault(value, len(values)),
            ]
        geom_type = _POLYGON if feature_paths[0]["closed"] else _LINESTRING
        fields.append(
            _encode_field(
                2,
                _encode_field(2, _encode_varints(*tags))
                + _encode_field(3, geom_type)
                + _encode_field(4, _encode_commands(feature_paths)),
            )
        )
    fields += [_encode_field(3, key) for key in keys]
    fields += [
        _encode_field(4, _encode_field(1 if isinstance(value, str) else 3, value))
        for value in values
    ]
    return _encode_field(3, b"".join(fields))


def _encode_tile(paths: list[dict]) -> bytes:
    return b"".join(
        _encode_layer(name, layer_paths)
        for name, layer_paths in groupby(paths, itemgetter("layer"))
    )


def _encode_batch(tiles: pa.Array) -> pa.Array:
    return pa.array(
        (_encode_tile(json.loads(paths.as_py())) for paths in tiles), pa.binary()
    )


def encode_tile(paths: Column | str) -> Column:
    """Encode a vector tile from paths sorted by layer and feature.

    Each path holds its `layer`, its feature's `id` and numeric properties (`numbers`, as key-value
    entries), a `closed` flag for rings, and the integer tile coordinates `xs` and `ys`.
    """
    # Pass JSON because Python parses it several times faster than it converts nested Arrow values.
    return arrow_udf(_encode_batch, "binary")(to_json(paths))
