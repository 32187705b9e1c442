"""Reproject shapes and points to WGS84 using only built-in SQL functions.

A transformation is a list of stages. Each maps the struct `p` to the next one, so every intermediate
value is computed once per vertex. The formulas follow IOGP Guidance Note 7-2, with the
Krueger series as given by Karney (2011) and Bowring's closed form for the geodetic latitude.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import asinh, expr, radians, struct, tan

MONTE_MARIO = 3003
WEB_MERCATOR = 3857
WGS84 = 4326
# Default coordinate reference system (CRS) for layers that do not declare one.
ASSUMED_EPSG = WEB_MERCATOR


@dataclass(frozen=True)
class Ellipsoid:
    """A reference ellipsoid defined by its equatorial radius in metres and its inverse flattening."""

    name: str
    radius: float
    inverse_flattening: float

    @property
    def polar_radius(self) -> float:
        return self.radius * (1 - 1 / self.inverse_flattening)

    @property
    def eccentricity_squared(self) -> float:
        return (2 - 1 / self.inverse_flattening) / self.inverse_flattening


INTERNATIONAL_1924 = Ellipsoid("International 1924", 6378388.0, 297.0)
WGS84_ELLIPSOID = Ellipsoid("WGS 84", 6378137.0, 298.257223563)

# Transverse Mercator parameters for EPSG:3003 (Monte Mario / Italy zone 1), and the Helmert
# transformation (position vector convention) from its datum to WGS84 for mainland Italy.
CENTRAL_MERIDIAN_DEGREES = 9.0
SCALE_FACTOR = 0.9996
FALSE_EASTING = 1_500_000.0
HELMERT_TRANSLATION_METRES = (-104.1, -49.1, -9.9)
HELMERT_ROTATION_ARC_SECONDS = (0.971, -2.917, 0.714)
HELMERT_SCALE_PPM = -11.68

# WGS84 / UTM: the EPSG code is the hemisphere's base code plus the zone (1 to 60). UTM also uses SCALE_FACTOR.
UTM_NORTH, UTM_SOUTH, UTM_ZONES = 32600, 32700, 60
UTM_EPSG = tuple(
    base + zone for base in (UTM_NORTH, UTM_SOUTH) for zone in range(1, UTM_ZONES + 1)
)
UTM_FALSE_EASTING = 500_000.0
UTM_SOUTHERN_FALSE_NORTHING = 10_000_000


def _series_sql(coefficients: tuple[float, ...], term: str) -> str:
    return " + ".join(
        f"{value}D * {term.format(k=2 * order)}"
        for order, value in enumerate(coefficients, 1)
    )


def _inverse_transverse_mercator(
    ellipsoid: Ellipsoid, meridian: str, easting: float, northing: str
) -> list[dict]:
    """Build stages that convert projected (x, y) in metres to (lon, lat) in radians on the same ellipsoid.

    `meridian` and `northing` are SQL expressions.
    """
    n = 1 / (2 * ellipsoid.inverse_flattening - 1)
    scaled_radius = (
        SCALE_FACTOR * ellipsoid.radius / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    )
    spherical_coeffs = (
        n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360,
        n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440,
        17 * n**3 / 480 - 37 * n**4 / 840,
        4397 * n**4 / 161280,
    )
    geodetic_coeffs = (
        2 * n - 2 * n**2 / 3 - 2 * n**3 + 116 * n**4 / 45,
        7 * n**2 / 3 - 8 * n**3 / 5 - 227 * n**4 / 45,
        56 * n**3 / 15 - 136 * n**4 / 35,
        4279 * n**4 / 630,
    )
    return [
        {
            "xi": f"(p.y - {northing}) / {scaled_radius}D",
            "eta": f"(p.x - {easting}D) / {scaled_radius}D",
        },
        {
            "xi": f"p.xi - ({_series_sql(spherical_coeffs, 'sin({k} * p.xi) * cosh({k} * p.eta)')})",
            "eta": f"p.eta - ({_series_sql(spherical_coeffs, 'cos({k} * p.xi) * sinh({k} * p.eta)')})",
        },
        {
            "lon": f"radians({meridian}) + atan2(sinh(p.eta), cos(p.xi))",
            "conformal": "asin(sin(p.xi) / cosh(p.eta))",
        },
        {
            "lon": "p.lon",
            "lat": f"p.conformal + {_series_sql(geodetic_coeffs, 'sin({k} * p.conformal)')}",
        },
    ]


def _datum_shift(source: Ellipsoid, target: Ellipsoid) -> list[dict[str, str]]:
    """Build stages that apply the Helmert datum transformation in geocentric coordinates (metres).

    The input is (lon, lat) in radians at height 0, and the output is (x, y) in degrees.
    """
    tx, ty, tz = HELMERT_TRANSLATION_METRES
    rx, ry, rz = (
        math.radians(arc_seconds / 3600) for arc_seconds in HELMERT_ROTATION_ARC_SECONDS
    )
    scale = 1 + HELMERT_SCALE_PPM / 1e6
    a = target.radius
    b = target.polar_radius
    e2 = target.eccentricity_squared
    prime_vertical_radius = f"{source.radius}D / sqrt(1 - {source.eccentricity_squared}D * pow(sin(p.lat), 2))"
    return [
        {"lon": "p.lon", "lat": "p.lat", "normal": prime_vertical_radius},
        {
            "x": "p.normal * cos(p.lat) * cos(p.lon)",
            "y": "p.normal * cos(p.lat) * sin(p.lon)",
            "z": f"p.normal * {1 - source.eccentricity_squared}D * sin(p.lat)",
        },
        {
            "x": f"{tx}D + {scale}D * (p.x - ({rz}D) * p.y + ({ry}D) * p.z)",
            "y": f"{ty}D + {scale}D * (p.y + ({rz}D) * p.x - ({rx}D) * p.z)",
            "z": f"{tz}D + {scale}D * (p.z - ({ry}D) * p.x + ({rx}D) * p.y)",
        },
        {
            "lon": "atan2(p.y, p.x)",
            "r": "hypot(p.x, p.y)",
            "z": "p.z",
            "u": f"atan2(p.z * {a / b}D, hypot(p.x, p.y))",
        },
        {
            "x": "degrees(p.lon)",
            "y": f"degrees(atan2(p.z + {e2 * a * a / b}D * pow(sin(p.u), 3), p.r - {e2 * a}D * pow(cos(p.u), 3)))",
        },
    ]


_STAGES = {
    MONTE_MARIO: [
        *_inverse_transverse_mercator(
            INTERNATIONAL_1924, f"{CENTRAL_MERIDIAN_DEGREES}D", FALSE_EASTING, "0"
        ),
        *_datum_shift(INTERNATIONAL_1924, WGS84_ELLIPSOID),
    ],
    WEB_MERCATOR: [
        {
            "x": f"degrees(p.x / {WGS84_ELLIPSOID.radius}D)",
            "y": f"degrees(atan(sinh(p.y / {WGS84_ELLIPSOID.radius}D)))",
        }
    ],
    WGS84: [],
}
SUPPORTED_EPSG = tuple(_STAGES)


def _is_utm_sql(epsg: int | str) -> str:
    return " OR ".join(
        f"{epsg} BETWEEN {base + 1} AND {base + UTM_ZONES}"
        for base in (UTM_NORTH, UTM_SOUTH)
    )


def _utm_stages(epsg: int | str) -> list[dict[str, str]]:
    northing = f"if({epsg} > {UTM_SOUTH}, {UTM_SOUTHERN_FALSE_NORTHING}, 0)"
    stages = _inverse_transverse_mercator(
        WGS84_ELLIPSOID, f"6 * ({epsg} % 100) - 183", UTM_FALSE_EASTING, northing
    )
    return [*stages, {"x": "degrees(p.lon)", "y": "degrees(p.lat)"}]


def is_supported_epsg_sql(epsg: int | str, utm: bool = False) -> str:
    """Build a SQL predicate that matches codes in `SUPPORTED_EPSG`, plus UTM zones if `utm` is true."""
    return f"({epsg} IN {SUPPORTED_EPSG} OR {_is_utm_sql(epsg) if utm else False})"


def _reproject_points_sql(points: str, epsg: int | str, utm: bool = False) -> str:
    def chain_stages(stages: list[dict[str, str]]) -> str:
        structs = (
            ", ".join(f"'{name}', {value}" for name, value in stage.items())
            for stage in stages
        )
        return reduce(
            lambda acc, fields: f"transform({acc}, p -> named_struct({fields}))",
            structs,
            points,
        )

    branches = " ".join(
        f"WHEN {code} THEN {chain_stages(stages)}" for code, stages in _STAGES.items()
    )
    return f"CASE {epsg} {branches} ELSE {chain_stages(_utm_stages(epsg)) if utm else 'NULL'} END"


def shape_to_wgs84(shape: str, epsg: int | str = "epsg", utm: bool = False) -> Column:
    """Reproject a shape to WGS84, with x as longitude and y as latitude.

    `epsg` is an EPSG code or the name of a column holding each row's code.
    Return null if the CRS is unsupported (see `is_supported_epsg_sql`).
    """
    parts = f"transform({shape}.parts, member -> transform(member, ring -> {_reproject_points_sql('ring', epsg, utm)}))"
    can_reproject = f"{shape} IS NOT NULL AND {is_supported_epsg_sql(epsg, utm)}"
    return expr(
        f"if({can_reproject}, named_struct('type', {shape}.type, 'parts', {parts}), NULL)"
    )


def point_to_wgs84(x: str, y: str, epsg: int | str = "epsg") -> Column:
    """Reproject a point to a WGS84 vertex, with x as longitude and y as latitude."""
    point = f"array(named_struct('x', {x}, 'y', {y}))"
    return expr(f"({_reproject_points_sql(point, epsg)})[0]")


def world_position(point: Column) -> Column:
    """Project a WGS84 vertex to normalized Web Mercator coordinates (0 to 1), with x increasing east and y south."""
    y = (1 - asinh(tan(radians(point.y))) / math.pi) / 2
    return struct(((point.x + 180) / 360).alias("x"), y.alias("y"))
