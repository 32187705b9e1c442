"""Compare incoming footprints with the stored buildings before applying the updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    expr,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from cityhum.functions.numbers import finite_or_null
from cityhum.functions.projection import is_supported_epsg_sql
from cityhum.operators.joins import join_dimension
from cityhum.operators.shapes import with_centre

EARTH_RADIUS_METRES = 6_371_000.0


def great_circle_metres(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> Column:
    """Compute the great-circle distance with the haversine formula, which stays accurate at short distances."""

    def haversine(a: str, b: str) -> Column:
        return sin(radians(col(a) - col(b)) / 2) ** 2

    hav_angle = haversine(lat_a, lat_b) + cos(radians(lat_a)) * cos(
        radians(lat_b)
    ) * haversine(lon_a, lon_b)
    return (
        2
        * EARTH_RADIUS_METRES
        * atan2(sqrt(F.abs(hav_angle)), sqrt(F.abs(1 - hav_angle)))
    )


def compare_with_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each incoming WGS84 building's `status`, centre and differences from the current stored record.

    The status is the first match among `unsupported_system`, `no_geometry`, `no_key`, `new` and `known`.
    `shift_m` and the change columns are null unless the building is known and both sides have the value.
    """
    previous = with_centre(stored).select(
        "pk", struct("x", "y", "height", "pop").alias("before")
    )
    status = (
        when(~expr(is_supported_epsg_sql("epsg", utm=True)), "unsupported_system")
        .when(col("x").isNull(), "no_geometry")
        .when(col("pk").isNull(), "no_key")
        .when(col("before").isNull(), "new")
        .otherwise("known")
    )
    changes = {
        "shift_m": great_circle_metres("x", "y", "before.x", "before.y"),
        "height_change": col("height") - col("before.height"),
        "pop_change": col("pop") - col("before.pop"),
    }
    return join_dimension(with_centre(incoming), previous, "pk").select(
        "row_no",
        "pk",
        status.alias("status"),
        finite_or_null("x").alias("lon"),
        finite_or_null("y").alias("lat"),
        *(
            when(status == "known", finite_or_null(change)).alias(name)
            for name, change in changes.items()
        ),
    )
