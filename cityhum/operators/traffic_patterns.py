"""Time series analysis per road: hourly resampling, daily profiles, peaks, congestion, flow balance and outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    covar_pop,
    expr,
    greatest,
    hour,
    lag,
    lit,
    median,
    percentile,
    size,
    stddev_samp,
    to_date,
    var_pop,
    when,
    zeroifnull,
)

from cityhum.functions.numbers import (
    FLAT_RANGE,
    safe_divide,
    snap_to_zero,
    weighted_mean,
)
from cityhum.functions.times import (
    HOUR,
    SECOND,
    day_start,
    explode_periods,
    from_micros,
    to_micros,
)
from cityhum.operators.traffic import filter_valid_intervals, filter_regular

# A road is congested below half its speed limit. Rounding keeps summation order from affecting the result.
IS_CONGESTED = "round(speed_relative, 6) < 0.5"
# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def resample_hourly(totals: DataFrame) -> DataFrame:
    """Resample each road's traffic to clock hours, prorating each total by its overlap with the hour."""
    intervals = filter_valid_intervals(totals).withColumns(
        {"begin": to_micros("begin_at"), "end": to_micros("end_at")}
    )
    overlaps = explode_periods(intervals, HOUR, "hour")
    overlaps = overlaps.withColumn(
        "spent", expr(f"least(end, hour + {HOUR}) - greatest(begin, hour)")
    )
    prorated_vehicles = expr("spent / (end - begin) * vehicles")
    return overlaps.groupBy("road_id", from_micros("hour").alias("hour_start")).agg(
        count("*").alias("n_totals"),
        F.sum(prorated_vehicles).alias("vehicles"),
        weighted_mean("speed", prorated_vehicles).alias("speed"),
        F.sum(col("spent") / SECOND).alias("measured_seconds"),
    )


def compute_daily_profile(regular_totals: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of flow and the exact median speed per road and hour of day.

    Each group contains at most 12 totals per day.
    """
    return regular_totals.groupBy("road_id", hour("begin_at").alias("hour_of_day")).agg(
        count("*").alias("n_totals"),
        size(collect_set(to_date("begin_at"))).alias("n_days"),
        avg("vehicles").alias("mean_vehicles"),
        stddev_samp("vehicles").alias("sd_vehicles"),
        median("speed").alias("median_speed"),
    )


def find_peak_hours(regular_totals: DataFrame) -> DataFrame:
    """Find the busiest 60-minute window per road and day (earliest on ties) and its share of the day's traffic."""
    road_day_window = Window.partitionBy("road_id", "begin_day")
    hour_window = road_day_window.orderBy("begin").rangeBetween(
        Window.currentRow, HOUR - 1
    )
    candidates = regular_totals.withColumns(
        {"begin_day": to_date("begin_at"), "begin": to_micros("begin_at")}
    )
    candidates = candidates.withColumns(
        {
            "hour_vehicles": F.sum("vehicles").over(hour_window),
            "hour_totals": count("*").over(hour_window),
        }
    )
    daily_peaks = candidates.groupBy("road_id", "begin_day").agg(
        expr(
            "min(struct(-hour_vehicles AS rank, begin_at, hour_vehicles, hour_totals)) AS peak"
        ),
        F.sum("vehicles").alias("day_vehicles"),
    )
    return daily_peaks.selectExpr(
        "road_id",
        "begin_day",
        "peak.begin_at AS peak_start",
        "peak.hour_vehicles AS peak_vehicles",
        "int(peak.hour_totals) AS peak_totals",
        "day_vehicles",
    ).withColumn("peak_share", safe_divide("peak_vehicles", "day_vehicles"))


def _merge_adjacent_runs(runs: DataFrame, partition_col: str) -> DataFrame:
    """Merge runs that start where the previous one ends, per road and `partition_col` (gaps and islands)."""
    window = Window.partitionBy("road_id", partition_col).orderBy("begin_at")
    is_break = ~lag("end_at").over(window).eqNullSafe(col("begin_at"))
    numbered = runs.withColumn("is_break", is_break).withColumn(
        "run_no", count_if("is_break").over(window)
    )
    return numbered.groupBy("road_id", partition_col, "run_no").agg(
        F.min("begin_at").alias("begin_at"),
        F.max("end_at").alias("end_at"),
        *(F.sum(name).alias(name) for name in ("n_totals", "vehicles", "speed_flow")),
        F.min("speed_relative").alias("speed_relative"),
    )


def find_congestion_episodes(regular_totals: DataFrame) -> DataFrame:
    """Find contiguous periods of congestion on each road.

    Runs are first merged per road and day. A second pass merges only those that start or end at midnight,
    at most two per day.
    """
    congested = regular_totals.filter(IS_CONGESTED).withColumns(
        {
            "day": to_date("begin_at"),
            "n_totals": lit(1),
            "speed_flow": expr("speed * vehicles"),
        }
    )
    at_midnight = (col("begin_at") == day_start("begin_at")) | (
        col("end_at") == day_start("end_at")
    )
    runs = _merge_adjacent_runs(congested, "day").withColumn(
        "alone", when(~at_midnight, col("begin_at"))
    )
    return _merge_adjacent_runs(runs, "alone").select(
        "road_id",
        "begin_at",
        "end_at",
        "n_totals",
        "vehicles",
        safe_divide("speed_flow", "vehicles").alias("speed"),
        col("speed_relative").alias("min_speed_relative"),
    )


def flow_balance(traffic_df: DataFrame) -> DataFrame:
    """Compute each road's cumulative net inflow (vehicles entered minus exited) and its running maximum.

    Cumulative sums are computed per road and day, then offset by the opening balance from earlier days.
    """
    counts = (
        filter_regular(traffic_df)
        .filter("entered IS NOT NULL AND exited IS NOT NULL")
        .groupBy("road_id", "begin_at")
        .agg(F.sum("entered").alias("entered"), F.sum("exited").alias("exited"))
        .selectExpr("*", "entered - exited AS net", "to_date(begin_at) AS day")
    )
    intraday_window = (
        Window.partitionBy("road_id", "day")
        .orderBy("begin_at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    counts = counts.withColumn("today", F.sum("net").over(intraday_window))

    prior_days_window = (
        Window.partitionBy("road_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_balances = (
        counts.groupBy("road_id", "day")
        .agg(F.sum("net").alias("day_net"), F.max("today").alias("day_peak"))
        .withColumn("opening", zeroifnull(F.sum("day_net").over(prior_days_window)))
        .select(
            "road_id",
            "day",
            "opening",
            F.max(expr("opening + day_peak")).over(prior_days_window).alias("old_peak"),
        )
    )
    return counts.join(opening_balances.hint("merge"), ["road_id", "day"]).select(
        "road_id",
        "begin_at",
        "entered",
        "exited",
        "net",
        expr("opening + today AS balance"),
        greatest(
            "old_peak", col("opening") + F.max("today").over(intraday_window)
        ).alias("peak_balance"),
    )


def detect_speed_anomalies(
    regular_totals: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Return totals whose speed is an outlier for their road, using the modified z-score of Iglewicz and Hoaglin.

    Both exact medians share one shuffle by road. Regardless of raw row count, each road is already aggregated
    to at most one total per five minutes, or about 100,000 rows per year.
    """
    road_window = Window.partitionBy("road_id")
    return (
        regular_totals.filter("speed IS NOT NULL")
        .select(
            "road_id",
            "begin_at",
            "speed",
            percentile("speed", 0.5).over(road_window).alias("median_speed"),
        )
        .withColumn(
            "mad", percentile(expr("abs(speed - median_speed)"), 0.5).over(road_window)
        )
        .filter(col("mad") >= FLAT_RANGE)
        .withColumn(
            "score",
            safe_divide(expr("speed - median_speed"), _MAD_TO_SIGMA * col("mad")),
        )
        .filter(F.round(F.abs("score"), 6) > threshold)
    )


def fit_speed_to_flow(regular_totals: DataFrame) -> DataFrame:
    """Fit a least-squares regression of speed on vehicles per road, giving free-flow speed and sensitivity to load."""
    moments = (
        regular_totals.filter("vehicles > 0")
        .groupBy("road_id")
        .agg(
            count("*").alias("n_totals"),
            avg("vehicles").alias("mean_x"),
            avg("speed").alias("mean_y"),
            var_pop("vehicles").alias("var_x"),
            var_pop("speed").alias("var_y"),
            covar_pop("vehicles", "speed").alias("covariance"),
            (F.max("vehicles") > F.min("vehicles")).alias("x_varies"),
            (F.max("speed") - F.min("speed") >= FLAT_RANGE).alias("y_varies"),
        )
        .filter("n_totals >= 3 AND x_varies")
    )
    slope = when(col("y_varies"), safe_divide("covariance", "var_x")).otherwise(0.0)
    r_squared = safe_divide(expr("covariance * covariance"), expr("var_x * var_y"))
    return moments.select(
        "road_id",
        "n_totals",
        (col("mean_y") - slope * col("mean_x")).alias("free_speed"),
        snap_to_zero(slope).alias("slope"),
        when(col("y_varies"), snap_to_zero(r_squared)).alias("r_squared"),
    )
