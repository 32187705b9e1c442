"""Column expressions for map styling."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, greatest, least, lit, when

from cityhum.functions.numbers import as_column, finite_or_null

# Fallback colour for values that cannot be scaled, and the opacity of the colour ramp.
NO_VALUE_COLOR = {"red": 200, "green": 200, "blue": 200, "alpha": 120}
RAMP_ALPHA = 220

# Buildings are rendered at 0.3 times their height, with a 2 m minimum. Missing heights default to 10 m.
ELEVATION_SCALE = 0.3
MIN_ELEVATION = 2.0
DEFAULT_HEIGHT = 10.0


def min_max_scale(value: Column | str, low: Column | str, high: Column | str) -> Column:
    """Min-max scale a value and clamp it to [0, 1]. Return null if it is missing or `high <= low`."""
    value = finite_or_null(value)
    low = as_column(low)
    high = as_column(high)
    scaled_value = (value - low) / (high - low + 1e-9)
    return when(
        value.isNotNull() & (high > low),
        greatest(lit(0.0), least(lit(1.0), scaled_value)),
    )


def ramp_color(scaled_value: Column | str) -> list[Column]:
    """Return `red`, `green`, `blue` and `alpha` columns from a green-yellow-red colour ramp. Null maps to grey."""
    scaled_value = as_column(scaled_value)
    ramp = {
        "red": when(scaled_value < 0.5, floor(510 * scaled_value + 0.5)).otherwise(255),
        "green": when(scaled_value < 0.5, 255).otherwise(
            floor(510 * (1 - scaled_value) + 0.5)
        ),
        "blue": 0,
        "alpha": RAMP_ALPHA,
    }
    return [
        when(scaled_value.isNull(), NO_VALUE_COLOR[channel])
        .otherwise(value)
        .cast("int")
        .alias(channel)
        for channel, value in ramp.items()
    ]


def building_elevation(height: Column | str) -> Column:
    """Return the extrusion height used to render a building."""
    return greatest(
        lit(MIN_ELEVATION),
        ELEVATION_SCALE * coalesce(finite_or_null(height), lit(DEFAULT_HEIGHT)),
    )
