"""WKB builders for tests, independent of the library's own encoder."""

import struct

Ring = list[tuple[float, float]]


def _pack_header(type_code: int, order: str, flags: int) -> bytes:
    srid = struct.pack(order + "I", 32632) if flags & 0x20000000 else b""
    return struct.pack(order + "BI", order == "<", type_code + flags) + srid


def _pack_ring(points: Ring, order: str, extra: int) -> bytes:
    values = [value for point in points for value in (*point, *[7.0] * extra)]
    return struct.pack(f"{order}I{len(values)}d", len(points), *values)


def point(x: float, y: float) -> bytes:
    return _pack_header(1, "<", 0) + struct.pack("<dd", x, y)


def line(points: Ring, order: str = "<", flags: int = 0, extra: int = 0) -> bytes:
    """Encode a LineString, adding `flags` to the type code and `extra` dimensions (Z/M) to each vertex."""
    return _pack_header(2, order, flags) + _pack_ring(points, order, extra)


def polygon(*rings: Ring, order: str = "<", flags: int = 0, extra: int = 0) -> bytes:
    body = b"".join(_pack_ring(ring, order, extra) for ring in rings)
    return _pack_header(3, order, flags) + struct.pack(order + "I", len(rings)) + body


def multi(type_code: int, *geometries: bytes) -> bytes:
    return (
        _pack_header(type_code, "<", 0)
        + struct.pack("<I", len(geometries))
        + b"".join(geometries)
    )


def square(x: float, y: float, side: float) -> Ring:
    """Return a closed counter-clockwise square ring with its south-west corner at (x, y)."""
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]
