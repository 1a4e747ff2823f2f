"""Forecast next week's email volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    dayofweek,
    lit,
    try_divide,
    when,
)

from touchline.clock import DEFAULT_CLOCK, Clock
from touchline.entities.mail import daily_mail_volume
from touchline.functions.times import DAY, WEEK
from touchline.sources.tables import Tables

HISTORY_WEEKS = 8
HALF_LIFE_DAYS = 4


def email_volume_forecast(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Forecast daily volume per email type for the week before the report date.

    Only days before that week are used for training, so a past report date gives a backtest and a
    date one week ahead gives a true forecast. Email batches have weekly seasonality, so each
    forecast is the eight-week mean for its weekday, scaled by the exponentially weighted ratio of
    recent volumes to their own weekday means.
    """
    forecast_start = clock.report_date - WEEK
    volume_df = daily_mail_volume(
        Tables(spark, data_dir),
        forecast_start - HISTORY_WEEKS * WEEK,
        clock.report_date - DAY,
    )
    age_days = datediff(lit(forecast_start), "local_date")
    email_count = col("mails")
    weekday_mean = col("usual")
    type_window = Window.partitionBy("email_type")
    weekday_window = Window.partitionBy("email_type", dayofweek("local_date"))
    weight = when(age_days > 0, F.pow(0.5, age_days / HALF_LIFE_DAYS))
    weighted_actual, weighted_expected = (
        F.sum(weight * count).over(type_window) for count in (email_count, weekday_mean)
    )
    level = try_divide(weighted_actual, weighted_expected)
    return (
        volume_df.withColumn(
            "usual", avg(when(age_days > 0, email_count)).over(weekday_window)
        )
        .withColumn("forecast_mails", coalesce(level * weekday_mean, lit(0.0)))
        .where(age_days <= 0)
        .select(
            "email_type",
            "local_date",
            email_count.alias("actual_mails"),
            "forecast_mails",
        )
    )
