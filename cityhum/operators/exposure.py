"""Noise exposure metrics by building, time period and location."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_trunc,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from cityhum.functions.decibels import energy_mean, to_energy, to_level
from cityhum.functions.geometry import grid_cell
from cityhum.functions.numbers import safe_divide, sum_or_zero
from cityhum.functions.times import (
    DAY,
    HOUR,
    SECOND,
    explode_periods,
    from_micros,
    to_micros,
)
from cityhum.operators.clustering import cluster_points
from cityhum.operators.intervals import aggregate_overlapping, window_bounds
from cityhum.operators.joins import join_dimension, balanced_join
from cityhum.operators.noise import usable_readings
from cityhum.operators.ordering import assign_range_blocks, with_running_aggregates
from cityhum.operators.proximity import (
    CELL_KEY,
    SITE_KEY,
    TIE_TOLERANCE_METRES,
    explode_to_cells,
)
from cityhum.operators.traffic import INTERVAL
from cityhum.session import checkpoint

# Day-evening-night periods from Directive 2002/49/EC, as (hour ranges, penalty in decibels).
DAY_PERIODS = {
    "l_day": ([(7, 19)], 0),
    "l_evening": ([(19, 23)], 5),
    "l_night": ([(0, 7), (23, 24)], 10),
}
# Boundaries of the exposure reporting bands, in decibels.
BAND_LIMITS = (55, 60, 65, 70, 75)
LOUD_DB = 65.0


def band_number(level: Column) -> Column:
    """Return the zero-based band index of a level: the number of `BAND_LIMITS` at or below it."""
    return sum((level >= limit).cast("int") for limit in BAND_LIMITS)


def band_name(band_index: Column) -> Column:
    """Return the label for a band index, such as `55_60`."""
    inner_labels = [f"{low}_{high}" for low, high in pairwise(BAND_LIMITS)]
    return get(
        lit([f"under_{BAND_LIMITS[0]}", *inner_labels, f"{BAND_LIMITS[-1]}_up"]),
        band_index,
    )


def building_levels(readings: DataFrame, level_col: str = "laeq") -> DataFrame:
    """Compute the energy mean of all readings for each building."""
    return readings.groupBy("pk").agg(energy_mean(level_col).alias(level_col))


def hourly_levels(readings: DataFrame) -> DataFrame:
    """Aggregate usable readings by building and start hour: count, energy mean `laeq`, maximum and total duration."""
    return readings.groupBy(
        "pk", date_trunc("hour", "begin_at").alias("hour_start")
    ).agg(
        count("*").alias("n_readings"),
        energy_mean("laeq").alias("laeq"),
        F.max("laeq").alias("max_laeq"),
        F.sum("seconds").alias("seconds"),
    )


def compute_day_evening_night_levels(readings: DataFrame) -> DataFrame:
    """Compute the day, evening, night and combined `l_den` levels per building and date from usable readings.

    Readings are split at period boundaries and at midnight, and each segment is weighted by its duration.
    """
    intervals = readings.withColumns(
        {"begin": to_micros("begin_at"), "end": to_micros("end_at")}
    )
    daily_intervals = explode_periods(intervals, DAY, "day")

    def overlap_seconds(hours: list[tuple[int, int]]) -> Column:
        terms = (
            f"greatest(0, least(end, day + {b * HOUR}) - greatest(begin, day + {a * HOUR}))"
            for a, b in hours
        )
        return expr(" + ".join(terms)) / SECOND

    levels = daily_intervals.groupBy(
        "pk", to_date(from_micros("day")).alias("noise_day")
    ).agg(
        *(
            energy_mean("laeq", overlap_seconds(hours)).alias(name)
            for name, (hours, _) in DAY_PERIODS.items()
        ),
        F.sum(overlap_seconds([(0, 24)])).alias("measured_seconds"),
    )
    energy = sum(
        sum(b - a for a, b in hours) * to_energy(col(name) + penalty)
        for name, (hours, penalty) in DAY_PERIODS.items()
    )
    return levels.select(
        "pk",
        "noise_day",
        *DAY_PERIODS,
        to_level(energy / 24).alias("l_den"),
        "measured_seconds",
    )


def exposure_bands(readings: DataFrame, current_buildings: DataFrame) -> DataFrame:
    """Count buildings and residents per 5 dB band of mean `lden`. Buildings without readings are `unmeasured`."""
    levels = building_levels(usable_readings(readings, "lden"), "lden").withColumn(
        "lden", F.round("lden", 6)
    )
    bands = (
        current_buildings.join(levels, "pk", "left")
        .groupBy(
            coalesce(band_name(band_number(col("lden"))), lit("unmeasured")).alias(
                "band"
            )
        )
        .agg(count("*").alias("n_buildings"), sum_or_zero("pop").alias("pop"))
    )
    collected_bands = bands.agg(
        collect_list(struct("*")).alias("bands"), F.sum("pop").alias("all_pop")
    )
    with_total = collected_bands.select(inline("bands"), "all_pop")
    return with_total.select(
        *bands.columns, safe_divide("pop", "all_pop").alias("pop_share")
    )


def hourly_grid(
    readings: DataFrame, footprints: DataFrame, cell_metres: float = 250.0
) -> DataFrame:
    """Aggregate usable readings by grid cell and hour: reading and building counts, levels and population."""
    cells = footprints.select("pk", "pop", *grid_cell(cell_metres))
    return (
        join_dimension(hourly_levels(readings), cells, "pk", "inner")
        .groupBy(*CELL_KEY, "hour_start")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            count("*").alias("n_buildings"),
            energy_mean("laeq").alias("laeq"),
            F.max("max_laeq").alias("max_laeq"),
            sum_or_zero("pop").alias("pop"),
        )
    )


def _to_signed_intervals(intervals: DataFrame, key: str) -> DataFrame:
    """Return intervals whose `sign` sums to 1 per key over those overlapping a window, for counting distinct keys.

    Intervals contained in another with the same key are dropped, so any window overlaps a consecutive run of the
    rest. By inclusion-exclusion, each overlapping interval adds 1 and each consecutive pair of them subtracts 1.
    """
    order = ["begin_at", desc("end_at")]
    with_max_end = with_running_aggregates(
        assign_range_blocks(intervals, key, order),
        key,
        order,
        maxima={"reach": col("end_at")},
    )
    maximal_intervals = with_max_end.filter("reach IS NULL OR end_at > reach")
    signed = maximal_intervals.selectExpr(
        "* EXCEPT (end_at, reach)", "stack(2, 1, end_at, -1, reach) AS (sign, end_at)"
    )
    return signed.filter("end_at IS NOT NULL")


def noise_per_frame(
    frames: DataFrame, readings: DataFrame, current_buildings: DataFrame
) -> DataFrame:
    """Compute reading and building counts, the level range and residents at or above `LOUD_DB` per distinct frame.

    Distinct building counts are first rewritten as sums, so frames join only to pre-aggregated intervals and
    a day-long reading is not duplicated for every frame of that day.
    """
    readings = checkpoint(readings.select("pk", *INTERVAL, "laeq"))
    loud_only = explode(
        when(col("laeq") >= LOUD_DB, lit([False, True])).otherwise(lit([False]))
    )
    keyed = readings.filter("pk IS NOT NULL").withColumn("loud_only", loud_only)
    signed = _to_signed_intervals(
        keyed.select(struct("pk", "loud_only").alias("key"), *INTERVAL), "key"
    ).select("*", "key.*")
    # Use decimals so signed values cancel without floating-point error. Values too large for them stay doubles.
    residents = current_buildings.selectExpr(
        "pk",
        "CAST(if(abs(pop) < 1e12, pop, 0) AS decimal(34, 15)) AS pop",
        "if(abs(pop) < 1e12, 0, pop) AS vast_pop",
    )
    signed_pop = (
        f"if(loud_only, if(sign > 0, {name}, -{name}), NULL) AS {name}"
        for name in ("pop", "vast_pop")
    )
    per_building = join_dimension(signed, residents, "pk").selectExpr(
        *INTERVAL, "if(loud_only, 0, sign) AS n_buildings", *signed_pop
    )
    per_reading = readings.selectExpr(
        *INTERVAL, "1 AS n_readings", "laeq AS min_laeq", "laeq AS max_laeq"
    )

    series = lit("noise").alias("series")
    summary = aggregate_overlapping(
        frames.select(
            series, *INTERVAL, *window_bounds(col("begin_at"), col("end_at"))
        ),
        per_reading.unionByName(per_building, allowMissingColumns=True).select(
            "*", series
        ),
        {"min_laeq": F.min, "max_laeq": F.max}
        | dict.fromkeys(("n_readings", "n_buildings", "pop", "vast_pop"), F.sum),
    )
    return summary.selectExpr(
        *INTERVAL,
        "coalesce(n_readings, 0) AS n_readings",
        "coalesce(n_buildings, 0) AS n_buildings",
        "min_laeq",
        "max_laeq",
        "coalesce(double(pop), 0) + coalesce(vast_pop, 0) AS loud_pop",
    )


def interpolate_levels(
    readings: DataFrame, footprints: DataFrame, radius: float = 150.0
) -> DataFrame:
    """Estimate each unmeasured footprint's level by inverse-square-distance weighting of measured ones within `radius`.

    Expects usable readings. Buildings with the same centre are combined on both sides before the grid join.
    """
    with_levels = checkpoint(
        footprints.select("pk", *SITE_KEY).join(building_levels(readings), "pk", "left")
    )
    unmeasured = with_levels.filter("laeq IS NULL").drop("laeq")
    donors = (
        with_levels.filter("laeq IS NOT NULL")
        .groupBy(col("x").alias("donor_x"), col("y").alias("donor_y"))
        .agg(count("*").alias("n_donors"), F.sum("laeq").alias("level_sum"))
    )
    sites = unmeasured.select(*SITE_KEY, *grid_cell(radius)).distinct()
    pairs = balanced_join(
        sites,
        explode_to_cells(
            donors, radius, radius + TIE_TOLERANCE_METRES, "donor_{}", "donor_{}"
        ),
        CELL_KEY,
    )
    weight = "pow(greatest(distance, 1), -2)"
    estimates = (
        pairs.withColumn("distance", expr("hypot(x - donor_x, y - donor_y)"))
        .filter(col("distance") <= radius)
        .groupBy(SITE_KEY)
        .agg(
            F.sum("n_donors").alias("n_donors"),
            F.min("distance").alias("nearest_m"),
            expr(f"sum({weight} * level_sum) / sum({weight} * n_donors) AS laeq"),
        )
    )
    return join_dimension(unmeasured, estimates, SITE_KEY).selectExpr(
        "pk", "int(coalesce(n_donors, 0)) AS n_donors", "nearest_m", "laeq"
    )


def find_hotspots(
    readings: DataFrame, footprints: DataFrame, radius: float = 100.0
) -> DataFrame:
    """Cluster footprints whose usable readings average at least `LOUD_DB`, using single linkage within `radius`."""
    loud_levels = building_levels(readings).filter(F.round("laeq", 6) >= LOUD_DB)
    loud_buildings = checkpoint(
        footprints.select("pk", "pop", *SITE_KEY).join(loud_levels, "pk")
    )
    clustered = checkpoint(cluster_points(loud_buildings, radius))
    hotspots = clustered.groupBy("component").agg(
        F.min("pk").alias("hotspot_id"),
        count("*").alias("n_buildings"),
        sum_or_zero("pop").alias("hotspot_pop"),
    )
    return join_dimension(clustered, hotspots, "component").select(
        "pk", "laeq", "hotspot_id", "n_buildings", "hotspot_pop"
    )
