"""Convert between well-known binary (WKB) and the `shape` struct used throughout the package.

A shape holds the geometry `type` and its `parts`, nested as members, rings and vertices.
All geometry types use the same nesting: a LineString is one member with one ring, and a Point is
one member with one single-vertex ring. Only this byte-level conversion runs in Python.
"""

import io
import struct
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

VERTEX_TYPE = "struct<x:double,y:double>"
PARTS_TYPE = f"array<array<array<{VERTEX_TYPE}>>>"
SHAPE_TYPE = f"struct<type:string,parts:{PARTS_TYPE}>"

# WKB codes of the supported geometry types. A Multi type's code is its member type's code plus 3.
GEOMETRY_TYPES = {
    1: "Point",
    2: "LineString",
    3: "Polygon",
    4: "MultiPoint",
    5: "MultiLineString",
    6: "MultiPolygon",
}
_POINT, _LINE, _POLYGON = 1, 2, 3
# Extended WKB (EWKB) flags. ISO WKB marks Z and M by adding 1000 and 2000 to the type code instead.
_HAS_Z = 0x80000000
_HAS_M = 0x40000000
_HAS_SRID = 0x20000000


def _read_geometry(
    data: bytes, offset: int, expected: int | None = None
) -> tuple[int, list, int]:
    """Parse one geometry into (type code, members, next offset). Each ring is a view of its x and y coordinates."""
    byte_order = "><"[data[offset]]
    (header,) = struct.unpack_from(byte_order + "I", data, offset + 1)
    offset += 9 if header & _HAS_SRID else 5
    iso_flags, type_code = divmod(header & ~(_HAS_Z | _HAS_M | _HAS_SRID), 1000)
    if (
        type_code not in GEOMETRY_TYPES
        or iso_flags > 3
        or expected not in (None, type_code)
    ):
        raise ValueError("unsupported kind")
    n_dims = (
        2
        + bool(header & _HAS_Z or iso_flags & 1)
        + bool(header & _HAS_M or iso_flags & 2)
    )

    count = 1
    if type_code >= _POLYGON:
        (count,) = struct.unpack_from(byte_order + "I", data, offset)
        offset += 4
    if type_code > _POLYGON:
        members = []
        for _ in range(count):
            _, member, offset = _read_geometry(data, offset, expected=type_code - 3)
            members += member
        return type_code, members, offset

    rings = []
    for _ in range(count):
        n_vertices = 1
        if type_code != _POINT:
            (n_vertices,) = struct.unpack_from(byte_order + "I", data, offset)
            offset += 4
        ring = np.ndarray(
            (n_vertices, 2), byte_order + "f8", data, offset, (8 * n_dims, 8)
        )
        offset += 8 * n_dims * n_vertices
        is_invalid_ring = type_code == _POLYGON and (
            n_vertices < 4 or ring[0].tolist() != ring[-1].tolist()
        )
        if is_invalid_ring or (type_code == _LINE and n_vertices == 1):
            raise ValueError("malformed vertices")
        rings.append(ring)
    return type_code, [rings], offset


def _read_value(data: bytes | None) -> tuple[str | None, list]:
    try:
        type_code, members, end = _read_geometry(data or b"", 0)
    except (ValueError, IndexError, TypeError, struct.error):
        return None, []
    return (GEOMETRY_TYPES[type_code], members) if end == len(data) else (None, [])


def _to_list_array(sizes, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(list(accumulate(sizes, initial=0)), pa.int32()), values
    )


def _decode_batch(batch: pa.Array) -> pa.Array:
    shapes = [_read_value(data) for data in batch.to_pylist()]
    members = [member for _, parts in shapes for member in parts]
    rings = list(chain.from_iterable(members))
    vertices = np.concatenate([np.zeros((0, 2)), *rings])
    nested = _to_list_array(
        map(len, rings), pa.StructArray.from_arrays(list(vertices.T.copy()), ["x", "y"])
    )
    nested = _to_list_array(
        (len(parts) for _, parts in shapes), _to_list_array(map(len, members), nested)
    )
    type_names = pa.array([name for name, _ in shapes], pa.string())
    vertex_offsets = nested.values.values.offsets.take(
        nested.values.offsets.take(nested.offsets)
    )
    n_non_finite = np.diff(
        np.searchsorted(
            np.nonzero(~np.isfinite(vertices))[0], vertex_offsets.to_numpy()
        )
    )
    is_invalid = type_names.is_null().to_numpy(zero_copy_only=False) | (
        n_non_finite > 0
    )
    return pa.StructArray.from_arrays(
        [type_names, nested], ["type", "parts"], mask=pa.array(is_invalid)
    )


def _encode_batch(batch: pa.Array) -> pa.Array:
    """Serialize all coordinates in the batch at once, then interleave them with WKB headers."""
    type_names, parts = batch.flatten()
    members = parts.flatten()
    rings = members.flatten()
    coordinates = io.BytesIO(
        np.column_stack(rings.flatten().flatten()).astype("<f8").tobytes()
    )
    n_members, n_rings, n_vertices = (
        iter(lists.value_lengths().to_pylist()) for lists in (parts, members, rings)
    )

    def encode(type_code: int, count: int = 1) -> bytes:
        if type_code > _POLYGON:
            return struct.pack("<BII", 1, type_code, count) + b"".join(
                encode(type_code - 3) for _ in range(count)
            )
        sizes = list(islice(n_vertices, next(n_rings)))
        chunks = [
            struct.pack("<BI", 1, type_code),
            struct.pack("<I", len(sizes)) if type_code == _POLYGON else b"",
        ]
        for size in sizes:
            chunks += [
                b"" if type_code == _POINT else struct.pack("<I", size),
                coordinates.read(16 * size),
            ]
        return b"".join(chunks)

    type_codes = {name: type_code for type_code, name in GEOMETRY_TYPES.items()}
    encoded = [
        name and encode(type_codes[name], count)
        for name, count in zip(type_names.to_pylist(), n_members)
    ]
    return pa.array(encoded, pa.binary())


def decode_wkb(data: Column | str) -> Column:
    """Decode WKB into a shape struct, returning null for null or invalid input.

    Either byte order is accepted, and Z, M and SRID values are ignored. Valid input holds exactly
    one geometry of the six supported types, with finite coordinates, no single-vertex lines, and
    only closed polygon rings of four or more vertices.
    """
    return arrow_udf(_decode_batch, SHAPE_TYPE)(data)


def encode_wkb(shape: Column | str) -> Column:
    """Encode a shape as standard 2D little-endian WKB."""
    return arrow_udf(_encode_batch, "binary")(shape)
