"""Traffic flow and congestion forecasts with a 15-minute horizon.

Both models are trained on the totals that begin before a cutoff and applied to the rest. Beyond what was learned
in training, a forecast uses only the same road's totals that ended at least 15 minutes before the target interval.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    posexplode,
)

from cityhum.functions.numbers import safe_divide
from cityhum.functions.times import DAY, STEP, to_micros, periods_covered
from cityhum.models.linear import fit_linear, fit_logistic
from cityhum.operators.rows import with_global_aggregates
from cityhum.operators.traffic_patterns import IS_CONGESTED
from cityhum.session import checkpoint, materialize

# An interval that began four steps before the target interval ended 15 minutes before it.
_LEAD_STEPS = 4
# Window size in steps for each rolling average, ending at the latest available step.
_RECENT_STEPS = {"latest": 2, "recent": 6, "trend": 24}


def _split_train_test(
    regular_totals: DataFrame, cutoff: str, *value_cols: Column | str
) -> DataFrame:
    is_training = col("begin_at") < lit(cutoff).cast("timestamp_ntz")
    return materialize(
        regular_totals.select(
            "road_id", "begin_at", is_training.alias("is_training"), *value_cols
        )
    )


def _lookup_by_hour(hourly_df: DataFrame, default: float) -> Column:
    """Collect at most 24 (hour, value) rows into a literal lookup indexed by the hour of `begin_at`."""
    values = {hour: value for hour, value in hourly_df.collect() if value is not None}
    return lit([values.get(hour, default) for hour in range(24)])[F.hour("begin_at")]


def _with_history_features(
    totals: DataFrame, value: Column, weight: Column
) -> DataFrame:
    """Add sum(value) / sum(weight) over each `_RECENT_STEPS` window and, as `usual`, over the road's training days.

    A training row's own day is excluded from `usual` to prevent target leakage.
    Windows are partitioned by road and day, so rows just before midnight are replicated into the next day's partition.
    """
    lookback = (_LEAD_STEPS + max(_RECENT_STEPS.values())) * STEP
    df = totals.withColumns(
        {"begin": to_micros("begin_at"), "value": value, "weight": weight}
    )
    df = df.select(
        "*",
        posexplode(periods_covered("begin", col("begin") + lookback, DAY)).alias(
            "lent", "day"
        ),
    )

    def sum_other_days(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy("road_id")) - col(name)

    daily_sums = (
        expr(f"sum(if(is_training AND lent = 0, {name}, 0)) AS {name}")
        for name in ("value", "weight")
    )
    history = df.groupBy("road_id", "day").agg(*daily_sums)
    history = history.select(
        "road_id",
        "day",
        safe_divide(sum_other_days("value"), sum_other_days("weight")).alias("usual"),
    )

    def lagged_window(n_steps: int) -> WindowSpec:
        window = Window.partitionBy("road_id", "day").orderBy("begin")
        return window.rangeBetween(
            -(_LEAD_STEPS + n_steps - 1) * STEP, -_LEAD_STEPS * STEP
        )

    rolling_features = {
        name: safe_divide(
            F.sum("value").over(lagged_window(n_steps)),
            F.sum("weight").over(lagged_window(n_steps)),
        )
        for name, n_steps in _RECENT_STEPS.items()
    }
    rolling_features["latest_peak"] = F.max("value").over(
        lagged_window(_RECENT_STEPS["latest"])
    )
    features_df = df.withColumns(rolling_features).filter("lent = 0")
    return features_df.join(history, ["road_id", "day"]).select(
        *totals.columns, *rolling_features, "usual"
    )


def _coalesce_history_features(fallback: Column) -> list[Column]:
    """Return the rolling and historical averages, filling nulls from longer windows, then `trend`, then `fallback`."""
    feature_cols = [*_RECENT_STEPS, "usual"]
    return [
        coalesce(*feature_cols[start:], "trend", fallback)
        for start in range(len(feature_cols))
    ]


def forecast_flow(regular_totals: DataFrame, cutoff: str) -> DataFrame:
    """Return `predicted` vehicle counts from `cutoff` on, with actual counts and the road's `baseline` training mean.

    Flow is modelled as a per-road level times a daily profile shared by all roads. A linear regression
    combines the road's historical level with its recent levels.
    """
    totals = _split_train_test(regular_totals, cutoff, "vehicles")
    road_hours = totals.filter("is_training").groupBy(
        "road_id", F.hour("begin_at").alias("hour")
    )
    road_hours = road_hours.agg(
        F.sum("vehicles").alias("vehicles"), count("*").alias("n")
    )
    road_mean = (
        "sum(vehicles) OVER (PARTITION BY road_id) / sum(n) OVER (PARTITION BY road_id)"
    )
    road_hours = checkpoint(road_hours.withColumn("road_mean", expr(road_mean)))
    hourly_factor = greatest(
        safe_divide(F.sum("vehicles"), expr("sum(n * road_mean)")), lit(0.05)
    )
    profile = _lookup_by_hour(
        road_hours.groupBy("hour").agg(hourly_factor), default=1.0
    )

    dataset = _with_history_features(totals, col("vehicles"), profile).withColumn(
        "profile", profile
    )
    dataset = checkpoint(
        with_global_aggregates(
            dataset, expr("sum(vehicles) / sum(n) AS mean"), source=road_hours
        )
    )
    features = [
        col("profile") * level for level in _coalesce_history_features(col("mean"))
    ]
    predicted = fit_linear(dataset.filter("is_training"), features, col("vehicles"))

    road_means = road_hours.groupBy("road_id").agg(
        F.max("road_mean").alias("road_mean")
    )
    test_df = dataset.filter("NOT is_training").join(road_means, "road_id", "left")
    return test_df.select(
        "road_id",
        "begin_at",
        "vehicles",
        coalesce("road_mean", "mean", lit(0.0)).alias("baseline"),
        greatest(predicted, lit(0.0)).alias("predicted"),
    )


def forecast_congestion(regular_totals: DataFrame, cutoff: str) -> DataFrame:
    """Return the congestion probability (`risk`) and the actual `congested` label for the totals from `cutoff` on.

    Fits a logistic regression on the road's historical and recent relative speeds and the hourly congestion rate.
    """
    measured = regular_totals.filter("speed_relative IS NOT NULL")
    # Clamp to [0, 1]: speeds above the limit add no signal about congestion, and faulty sensors report outliers.
    clamped_speed = expr("greatest(0, least(1, speed_relative)) AS fluidity")
    totals = _split_train_test(
        measured, cutoff, expr(IS_CONGESTED).alias("congested"), clamped_speed
    )
    train_df = totals.filter("is_training")
    congestion_rate = _lookup_by_hour(
        train_df.groupBy(F.hour("begin_at")).agg(expr("avg(int(congested))")),
        default=0.0,
    )

    dataset = _with_history_features(totals, col("fluidity"), lit(1.0))
    dataset = checkpoint(
        with_global_aggregates(dataset, avg("fluidity").alias("mean"), source=train_df)
    )
    speeds = _coalesce_history_features(col("mean"))
    # A missing speed looks like congestion for one step, so the maximum over the latest steps is more robust.
    features = [
        *speeds,
        coalesce("latest_peak", speeds[0]),
        congestion_rate,
        col("trend").isNull(),
    ]
    risk = fit_logistic(dataset.filter("is_training"), features, col("congested"))
    test_df = dataset.filter("NOT is_training")
    return test_df.select(
        "road_id", "begin_at", "congested", coalesce(risk, lit(0.5)).alias("risk")
    )
