"""Baseline forecast of hourly traffic, based on the daily seasonality of benign flows."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.flows import is_benign
from flowsieve.functions.numbers import integer_divide
from flowsieve.functions.times import midnight


def benign_load_forecast(
    flows: DataFrame, train_from: date, forecast_from: date, forecast_days: int = 2
) -> DataFrame:
    """Return hourly ``actual_flows`` and ``forecast_flows`` starting at ``forecast_from``, trained on earlier hours.

    The forecast for each hour of the day is the trimean of its historical counts, which is robust to traffic spikes,
    smoothed with the two adjacent hours. Hours with no flows count as 0.
    """
    if forecast_from <= train_from:
        raise ValueError("the forecast must start after the training period does")
    counts = _hourly_counts(
        flows.where(is_benign()),
        train_from,
        forecast_from + timedelta(days=forecast_days),
    )
    is_training = F.col("hour_start") < midnight(forecast_from)

    trimean = (
        F.percentile("flows", 0.25)
        + 2 * F.median("flows")
        + F.percentile("flows", 0.75)
    ) / 4
    weight = F.when(F.col("offset") == 0, 0.5).otherwise(0.25)
    seasonal_profile = (
        counts.where(is_training)
        .groupBy("clock")
        .agg(trimean.alias("usual"))
        .withColumn("offset", F.explode(F.lit([-1, 0, 1])))
        .groupBy(F.pmod(F.col("clock") + F.col("offset"), F.lit(24)).alias("clock"))
        .agg(F.sum(F.col("usual") * weight).alias("forecast_flows"))
    )
    forecast = counts.where(~is_training).join(seasonal_profile, "clock")
    return forecast.select(
        "hour_start", F.col("flows").alias("actual_flows"), "forecast_flows"
    )


def _hourly_counts(flows: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count ``flows`` for each hour in ``[start_date, end_date)``, with ``hour_start`` and ``clock`` (hour of day)."""
    started_at = F.col("started_at")
    origin = midnight(start_date)
    observed = flows.where(
        (started_at >= origin) & (started_at < midnight(end_date))
    ).select(
        integer_divide(started_at - origin, F.lit(timedelta(hours=1))).alias("hour"),
        F.lit(1).alias("flows"),
    )
    hour_spine = flows.sparkSession.range(
        24 * (end_date - start_date).days, numPartitions=1
    ).select("id", F.lit(0))
    counts = (
        observed.union(hour_spine).groupBy("hour").agg(F.sum("flows").alias("flows"))
    )
    return counts.select(
        F.timestamp_add("HOUR", "hour", origin).alias("hour_start"),
        (F.col("hour") % 24).alias("clock"),
        "flows",
    )
