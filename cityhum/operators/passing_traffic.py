"""Traffic on the roads near each building, and its correlation with the building's noise levels.

`nearby_roads` maps each building's `pk` to the `road_id`s that pass it. Traffic is aggregated per road before
it is joined to buildings, and per building before it is joined to readings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    date_trunc,
    expr,
    greatest,
    least,
    lit,
    var_pop,
    when,
    zeroifnull,
)

from cityhum.functions.decibels import to_level
from cityhum.functions.numbers import FLAT_RANGE, safe_divide, snap_to_zero, sum_or_zero
from cityhum.functions.times import (
    HOUR,
    STEP,
    explode_periods,
    floor_to,
    hour_start,
    to_micros,
)
from cityhum.operators.exposure import hourly_levels
from cityhum.operators.joins import balanced_join, disable_broadcast
from cityhum.operators.rows import with_global_aggregates
from cityhum.operators.traffic import filter_regular, sum_flows
from cityhum.session import checkpoint, checkpoint_all

HEAVY_CLASSES = ("truck", "bus")
_STEP_SUMS = ("n_rows", "vehicles", "heavy_vehicles")


def heavy_flow() -> Column:
    """Return a cleaned row's flow for heavy vehicle classes, and null otherwise."""
    return when(col("vclass").isin(*HEAVY_CLASSES), col("flow"))


def fan_out(road_traffic: DataFrame, nearby_roads: DataFrame) -> DataFrame:
    """Join each road's rows to its nearby buildings, handling skew from roads that pass most buildings."""
    return balanced_join(*checkpoint_all(nearby_roads, road_traffic), ["road_id"])


def traffic_at_buildings(traffic: DataFrame, nearby_roads: DataFrame) -> DataFrame:
    """Compute the hourly vehicle count, heavy vehicle share and speed on the roads near each building."""
    heavy_sum = sum_or_zero(heavy_flow()).alias("heavy_flow")
    road_hours = sum_flows(
        filter_regular(traffic),
        ["road_id", hour_start("begin_at").alias("hour_start")],
        heavy_sum,
    )
    building_hours = sum_flows(
        fan_out(road_hours, nearby_roads),
        ["pk", "hour_start"],
        count("*").cast("int").alias("n_roads"),
        F.sum("heavy_flow").alias("heavy_flow"),
    )
    return building_hours.select(
        "pk",
        "hour_start",
        "n_roads",
        col("flow").alias("vehicles"),
        safe_divide("heavy_flow", "flow").alias("heavy_share"),
        safe_divide("speed_flow", "flow").alias("speed"),
    )


def to_traffic_steps(traffic: DataFrame) -> DataFrame:
    """Project cleaned, regular traffic rows to `road_id`, `step_at` and the columns that `sum_steps` aggregates."""
    steps = filter_regular(traffic).select(
        "road_id", "begin_at", lit(1), "flow", heavy_flow()
    )
    return steps.toDF("road_id", "step_at", *_STEP_SUMS)


def sum_steps(
    steps: DataFrame, keys: Sequence[str] = ("road_id", "step_at")
) -> DataFrame:
    """Sum `n_rows`, `vehicles` and `heavy_vehicles` per key, from individual rows or partial aggregates."""
    return steps.groupBy(*keys).agg(
        *(sum_or_zero(name).alias(name) for name in _STEP_SUMS)
    )


def with_overlapping_traffic(
    readings: DataFrame, steps: DataFrame, nearby_roads: DataFrame
) -> DataFrame:
    """Add the sums of the traffic steps on nearby roads that overlap each reading, or 0 if there are none.

    Readings must be distinct and end after they begin.
    """
    steps = checkpoint(
        steps.withColumn("step", to_micros("step_at")).withColumn(
            "hour", floor_to("step", HOUR)
        )
    )
    # Clip to the traffic time range so an implausibly long reading cannot explode into too many hourly rows.
    time_bounds = zeroifnull(F.min("step")).alias("first"), zeroifnull(
        F.max("step") + STEP
    ).alias("last")
    hours = (
        with_global_aggregates(readings, *time_bounds, source=steps)
        .withColumns(
            {
                "begin": greatest(to_micros("begin_at"), "first"),
                "end": least(to_micros("end_at"), "last"),
            }
        )
        .filter("begin < end")
        .transform(explode_periods, HOUR, "hour")
    )
    road_hours = checkpoint(
        hours.select("pk", "hour")
        .distinct()
        .join(disable_broadcast(nearby_roads), "pk")
    )
    building_steps = sum_steps(
        balanced_join(road_hours, steps, ["road_id", "hour"]), ["pk", "hour", "step"]
    )
    overlaps = hours.join(disable_broadcast(building_steps), ["pk", "hour"]).filter(
        f"step < end AND begin < step + {STEP}"
    )
    return sum_steps(
        overlaps.unionByName(readings, allowMissingColumns=True), readings.columns
    )


def correlate_with_traffic(
    usable_readings: DataFrame, regular_totals: DataFrame, nearby_roads: DataFrame
) -> DataFrame:
    """Correlate each building's hourly noise level with the mean flow, in decibels, on its nearby roads.

    Buildings with fewer than three hours of both noise and traffic data are excluded.
    """
    road_hours = regular_totals.groupBy(
        "road_id", date_trunc("hour", "begin_at").alias("hour_start")
    ).agg(F.sum("vehicles").alias("vehicles"), count("*").alias("n_totals"))
    traffic = (
        fan_out(road_hours, nearby_roads)
        .groupBy("pk", "hour_start")
        .agg(expr("sum(vehicles) / sum(n_totals) AS vehicles"))
        .filter("vehicles > 0")
        .withColumn("flow_db", to_level("vehicles"))
    )
    min_range = least(
        F.max("flow_db") - F.min("flow_db"), F.max("laeq") - F.min("laeq")
    )
    moments = (
        traffic.join(
            disable_broadcast(hourly_levels(usable_readings)), ["pk", "hour_start"]
        )
        .groupBy("pk")
        .agg(
            count("*").alias("n_hours"),
            avg("laeq").alias("mean_laeq"),
            when(min_range >= FLAT_RANGE, covar_pop("flow_db", "laeq")).alias(
                "covariance"
            ),
            var_pop("flow_db").alias("var_x"),
            var_pop("laeq").alias("var_y"),
        )
    )
    return moments.filter("n_hours >= 3").select(
        "pk",
        "n_hours",
        "mean_laeq",
        snap_to_zero(safe_divide("covariance", expr("sqrt(var_x * var_y)"))).alias(
            "correlation"
        ),
        snap_to_zero(safe_divide("covariance", "var_x")).alias("slope"),
    )
