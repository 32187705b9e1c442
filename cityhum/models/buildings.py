"""Regression models for predicting building noise levels and imputing building heights.

Buildings whose key is divisible by `HOLD_OUT_EVERY` are held out of training, so the returned
rows can be used to evaluate the model on unseen buildings.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    date_trunc,
    exp,
    expr,
    greatest,
    hour,
    isnull,
    least,
    lit,
    log,
    log1p,
    sin,
    struct,
    when,
    zeroifnull,
)

from cityhum.functions.geometry import area_moments, grid_cell
from cityhum.functions.numbers import safe_divide, sum_or_zero
from cityhum.functions.styling import DEFAULT_HEIGHT
from cityhum.models.linear import fit_linear
from cityhum.operators.exposure import hourly_levels
from cityhum.operators.joins import join_dimension, disable_broadcast
from cityhum.operators.passing_traffic import fan_out, heavy_flow
from cityhum.operators.proximity import CELL_KEY
from cityhum.operators.rows import with_global_aggregates
from cityhum.operators.traffic import filter_regular, sum_flows
from cityhum.session import checkpoint

HOLD_OUT_EVERY = 5
# Levels outside this range are sensor sentinel values, such as -99, and would bias the fit.
_PLAUSIBLE_DB = (0, 140)
_NEIGHBOURHOOD_METRES = 250.0


def _is_held_out() -> Column:
    return col("pk") % HOLD_OUT_EVERY == 0


def _distance_weighted_traffic(
    traffic: DataFrame, nearby_roads: DataFrame
) -> DataFrame:
    """Aggregate the mean per-step flows of nearby roads by building and hour, weighted by inverse distance."""
    totals = sum_flows(
        filter_regular(traffic),
        ["road_id", "begin_at"],
        sum_or_zero(heavy_flow()).alias("heavy_flow"),
    )
    flow_cols = ("flow", "heavy_flow", "speed_flow")
    rates = totals.groupBy(
        "road_id", date_trunc("hour", "begin_at").alias("hour_start")
    )
    rates = rates.agg(
        *(greatest(avg(name), lit(0.0)).alias(name) for name in flow_cols)
    )
    weighted_sums = (
        expr(f"sum({name} * 10 / greatest(distance_m, 5)) AS near_{name}")
        for name in flow_cols
    )
    return (
        fan_out(rates, nearby_roads)
        .groupBy("pk", "hour_start")
        .agg(
            *weighted_sums,
            avg("flow").alias("mean_flow"),
            F.max("flow").alias("max_flow"),
            F.min("distance_m").alias("nearest_m"),
        )
    )


def predict_noise(
    readings: DataFrame,
    traffic: DataFrame,
    nearby_roads: DataFrame,
    current_buildings: DataFrame,
) -> DataFrame:
    """Return `predicted` hourly levels for held-out buildings, with the actual `laeq` and the `baseline` training mean.

    Road noise increases with log flow and decreases with log distance, so the linear model uses both as features,
    along with the time of day and the log of the building's height and population.
    """
    levels = hourly_levels(readings).select("pk", "hour_start", "laeq")
    dataset = _distance_weighted_traffic(traffic, nearby_roads).join(
        disable_broadcast(levels), ["pk", "hour_start"]
    )
    dataset = checkpoint(
        join_dimension(
            dataset,
            disable_broadcast(current_buildings.select("pk", "height", "pop")),
            "pk",
        )
    )
    phase = hour("hour_start") * (2 * math.pi / 24)
    features = [
        *map(log1p, ("near_flow", "mean_flow", "max_flow", "nearest_m")),
        least(zeroifnull(safe_divide("near_heavy_flow", "near_flow")), lit(1.0)),
        log1p(safe_divide("near_speed_flow", "near_flow")),
        *(trig_fn(harmonic * phase) for harmonic in (1, 2) for trig_fn in (sin, cos)),
        *(
            term
            for name in ("height", "pop")
            for term in (log1p(name), isnull(log1p(name)).cast("double"))
        ),
    ]
    train_df = dataset.filter(~_is_held_out())
    predicted = fit_linear(
        train_df.filter(col("laeq").between(*_PLAUSIBLE_DB)), features, col("laeq")
    )
    baseline = zeroifnull(avg("laeq")).alias("baseline")
    test_df = with_global_aggregates(
        dataset.filter(_is_held_out()), baseline, source=train_df
    )
    return test_df.select(
        "pk",
        "hour_start",
        "laeq",
        "baseline",
        coalesce(predicted, "baseline").alias("predicted"),
    )


def impute_heights(footprints: DataFrame) -> DataFrame:
    """Return `predicted` heights for non-training footprints, with any known `height` and the `baseline` training mean.

    Population per square metre is a proxy for the number of floors. Where it is missing, the model falls back
    on footprint area and the heights of other training buildings in the neighbourhood.
    """
    cleaned = footprints.withColumns(
        {"height": expr("if(height > 0, height, NULL)"), "centre": struct("x", "y")}
    )
    buildings = checkpoint(
        cleaned.select(
            "pk",
            "height",
            "pop",
            area_moments("shape", "centre").area.alias("area"),
            *grid_cell(_NEIGHBOURHOOD_METRES),
            when(~_is_held_out(), log("height")).alias("label"),
        )
    )
    cells = buildings.groupBy(CELL_KEY).agg(
        F.sum("label").alias("cell_sum"), count("label").alias("cell_count")
    )
    agg_exprs = (
        "avg(height) AS baseline",
        "avg(label) AS typical",
        "min(label) AS lowest",
        "max(label) AS highest",
    )
    train_df = buildings.filter("label IS NOT NULL")
    dataset = checkpoint(
        with_global_aggregates(
            join_dimension(buildings, cells, CELL_KEY),
            *map(expr, agg_exprs),
            source=train_df,
        )
    )

    density = log(safe_divide("pop", "area"))
    # Leave-one-out mean of the neighbourhood's log heights, smoothed towards the global mean.
    neighbour_mean = expr("""
        (coalesce(cell_sum, 0) - coalesce(label, 0) + 3 * typical) / (cell_count - int(label IS NOT NULL) + 3)
    """)
    fallback_features = [lit(1.0), log("area"), neighbour_mean]
    features = [
        density,
        *fallback_features[1:],
        *(when(density.isNull(), feature) for feature in fallback_features),
    ]
    estimate = fit_linear(dataset.filter("label IS NOT NULL"), features, col("label"))
    return dataset.filter("label IS NULL").select(
        "pk",
        "height",
        coalesce("baseline", lit(DEFAULT_HEIGHT)).alias("baseline"),
        coalesce(
            exp(least(greatest(estimate, "lowest"), "highest")), lit(DEFAULT_HEIGHT)
        ).alias("predicted"),
    )
