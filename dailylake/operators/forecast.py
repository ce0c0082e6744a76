"""Daily volume forecasts per category, used as a quality gate's baseline for new dates.

The model multiplies per-category weekday seasonality by a single feed-wide trend. Days on which
the feed's total volume is an outlier (outages, replays, spikes) are excluded from both.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailylake.functions.dates import date_range, date_filter
from dailylake.scratch import materialize

# A day is an inlier if its volume is within this factor of the median for its weekday.
_OUTLIER_FACTOR = 1.5
# Keeps a steeply falling trend from reaching zero.
_MIN_TREND_LEVEL = 0.1


def daily_volumes(events: DataFrame) -> DataFrame:
    """Count distinct ids per date and category, omitting combinations that have none."""
    non_null = events.dropna(subset=["event_id", "category"])
    return non_null.groupBy("dt", "category").agg(
        F.count_distinct("event_id").alias("volume")
    )


def forecast_volumes(
    volumes: DataFrame,
    training_days: list[str],
    forecast_days: list[str],
    min_active_days: int = 28,
) -> DataFrame:
    """Return ``predicted_events`` on ``forecast_days`` for categories with enough training days."""
    # A category has at most one row per calendar day, which bounds this window and the lists.
    active_days = F.count("*").over(Window.partitionBy("category"))
    history = volumes.where(date_filter(training_days)).withColumn(
        "active_days", active_days
    )
    history = history.where(F.col("active_days") >= min_active_days)
    daily_totals = {
        str(day): total for day, total in history.groupBy("dt").sum("volume").collect()
    }
    inlier_days, slope, intercept = _fit_trend(daily_totals, training_days)

    def trend_at(day: Column) -> Column:
        return F.greatest(F.unix_date(day) * slope + intercept, F.lit(_MIN_TREND_LEVEL))

    series = history.groupBy("category").agg(
        F.map_from_entries(F.collect_list(F.struct("dt", "volume"))).alias("volumes")
    )
    target_day = F.col("dt")
    same_weekdays = F.filter(
        _date_array(inlier_days), lambda day: F.weekday(day) == F.weekday(target_day)
    )
    detrended = F.transform(
        same_weekdays, lambda day: F.zeroifnull(F.col("volumes")[day]) / trend_at(day)
    )
    return (
        series.withColumn("dt", F.explode(_date_array(forecast_days)))
        .withColumn("alike", F.sort_array(detrended))
        .select(
            "dt",
            "category",
            (_median("alike") * trend_at(target_day)).alias("predicted_events"),
        )
    )


def backtest_volumes(events: DataFrame, horizon: int = 7) -> DataFrame:
    """Forecast the last ``horizon`` days from earlier data and return predictions with actuals."""
    first_day, last_day = events.agg(F.min("dt"), F.max("dt")).first()
    calendar = date_range(str(first_day), str(last_day)) if first_day else []
    volumes = materialize(daily_volumes(events))
    predicted = forecast_volumes(volumes, calendar[:-horizon], calendar[-horizon:])
    return predicted.join(volumes, ["dt", "category"], "left").select(
        "dt",
        "category",
        F.zeroifnull("volume").alias("actual_events"),
        "predicted_events",
    )


def _fit_trend(
    daily_totals: dict[str, int], days: list[str]
) -> tuple[list[str], float, float]:
    """Fit a line to volume relative to weekday medians; return inlier days, slope and intercept."""
    epoch_day = pd.Series(np.array(days, "datetime64[D]").astype(int), days)
    volume = pd.Series([daily_totals.get(day, 0) for day in days], days, float)
    relative_volume = volume / volume.groupby(epoch_day % 7).transform("median")
    is_inlier = relative_volume.between(1 / _OUTLIER_FACTOR, _OUTLIER_FACTOR)
    if is_inlier.sum() < 2:
        return days, 0.0, 1.0
    slope, intercept = np.polyfit(epoch_day[is_inlier], relative_volume[is_inlier], 1)
    # If a weekday has no inliers, fall back to all of its days.
    is_usable = is_inlier | ~is_inlier.groupby(epoch_day % 7).transform("any")
    return list(epoch_day.index[is_usable]), float(slope), float(intercept)


def _date_array(days: list[str]) -> Column:
    return F.lit(days).cast("array<date>")


def _median(sorted_array: str) -> Column:
    """Return the median of a sorted array, or 0 if it is empty."""
    size = F.size(sorted_array)
    lower, upper = (
        F.get(sorted_array, F.shiftright(index, 1)) for index in (size - 1, size)
    )
    return F.zeroifnull((lower + upper) / 2)
