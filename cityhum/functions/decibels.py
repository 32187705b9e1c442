"""Decibel conversion and aggregation. Sound levels are logarithmic, so they are averaged as energies."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import log10

from cityhum.functions.numbers import as_column, finite_or_null, weighted_mean


def to_energy(level: Column | str) -> Column:
    """Convert a level in decibels to relative sound energy."""
    return F.pow(10.0, as_column(level) / 10)


def to_level(energy: Column | str) -> Column:
    """Convert relative sound energy to a level in decibels."""
    return finite_or_null(10 * log10(energy))


def energy_mean(level: Column | str, duration: Column | str = "seconds") -> Column:
    """Aggregate readings into the equivalent continuous sound level (Leq), or null if there are none."""
    return to_level(weighted_mean(to_energy(level), duration))
