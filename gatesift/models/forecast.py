"""Seasonal baseline forecast for the chart of hourly unique addresses."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatesift.functions.times import DAY, HOUR
from gatesift.reports.traffic import unique_ips_per_hour


def forecast_hourly_ips(
    requests: DataFrame, start: datetime, training_hours: int, horizon_hours: int
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` unique address counts for each ``hour`` after the training period.

    Training covers ``training_hours`` from ``start``. The model is an hour-of-day baseline times a day-of-week
    factor. Both are medians, so the forecast is robust to traffic spikes and outages in the training period. Counting
    addresses is the expensive step; after that, the series has only one row per hour.
    """
    start_epoch = int(start.timestamp()) // HOUR * HOUR
    split_epoch = start_epoch + training_hours * HOUR
    end_epoch = start_epoch + (training_hours + horizon_hours) * HOUR
    event_time = F.col("datetime")
    hour_epoch = F.col("id")
    in_range = (event_time >= F.timestamp_seconds(F.lit(start_epoch))) & (
        event_time < F.timestamp_seconds(F.lit(end_epoch))
    )
    series = (
        requests.sparkSession.range(start_epoch, end_epoch, HOUR)
        .withColumn("hour", F.timestamp_seconds(hour_epoch))
        .join(unique_ips_per_hour(requests.filter(in_range)), "hour", "left")
        .withColumn("actual", F.coalesce("unique_ips", F.lit(0)))
    )
    training_actual = F.when(hour_epoch < split_epoch, F.col("actual"))
    hourly_baseline = F.median(training_actual).over(
        Window.partitionBy(F.pmod(hour_epoch, F.lit(DAY)))
    )
    weekday_window = Window.partitionBy(F.pmod(F.floor(hour_epoch / DAY), F.lit(7)))
    weekday_factor = F.coalesce(
        F.median(F.try_divide(training_actual, F.col("curve"))).over(weekday_window),
        F.lit(1.0),
    )
    return (
        series.withColumn("curve", F.coalesce(hourly_baseline, F.lit(0.0)))
        .withColumn("forecast", F.col("curve") * weekday_factor)
        .filter(hour_epoch >= split_epoch)
        .select("hour", "actual", "forecast")
    )
