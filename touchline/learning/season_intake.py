"""Forecast a season's coach intake from its early sign-ups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from touchline.entities.coaching import coach_roles
from touchline.entities.seasons import is_real_season
from touchline.functions.times import WEEK, timestamp_literal
from touchline.operators.joins import count_copies, join_skewed
from touchline.operators.tallies import sum_where
from touchline.sources.tables import Tables
from touchline.storage.scratch import materialize

OBSERVATION_PERIOD = 2 * WEEK
FORECAST_HORIZON = 8 * WEEK


def season_intake_forecast(
    spark: SparkSession,
    data_dir: str,
    learn_before: datetime = datetime(2025, 6, 1),
    predict_from: datetime = datetime(2025, 8, 1),
) -> DataFrame:
    """Predict each season's association count after eight weeks from its first two weeks.

    The model is trained on seasons activated before `learn_before`. It blends two estimates of the
    remaining intake, one per early association and one per division, using the best-fitting weight.
    """
    seasons = materialize(
        _aggregate_season_intake(Tables(spark, data_dir)), "season-intake"
    )
    activated_at = col("activation_date")
    n_early = col("early_associations")
    early_coef, division_coef = _fit(
        seasons.where(activated_at < timestamp_literal(learn_before))
    )
    predicted = n_early + n_early * early_coef + col("divisions") * division_coef
    return seasons.where(activated_at >= timestamp_literal(predict_from)).select(
        "season_id", n_early, predicted.alias("predicted_intake")
    )


def _aggregate_season_intake(tables: Tables) -> DataFrame:
    """Count early associations, later associations and divisions per season.

    Seasons without an early association are excluded.
    """
    divisions = join_skewed(
        tables.divisions, tables.seasons.where(is_real_season()), "season_id"
    )
    created_at = col("date_created")
    activated_at = col("activation_date")
    is_early = created_at < activated_at + lit(OBSERVATION_PERIOD)
    role_counts = count_copies(
        coach_roles(tables).select("division_id", created_at), "roles"
    )
    return (
        join_skewed(role_counts, divisions, "division_id")
        .where(created_at < activated_at + lit(FORECAST_HORIZON))
        .groupBy("season_id", "activation_date")
        .agg(
            sum_where(is_early, "roles").alias("early_associations"),
            sum_where(~is_early, "roles").alias("later"),
        )
        .where(col("early_associations") > 0)
        .join(
            count_copies(tables.divisions.select("season_id"), "divisions"), "season_id"
        )
    )


def _fit(seasons: DataFrame) -> tuple[float, float]:
    """Fit the expected number of later associations per early association and per division."""
    n_early = col("early_associations")
    n_divisions = col("divisions")
    n_later = col("later")
    early_rate, division_rate = seasons.agg(
        F.sum(n_later) / F.sum(n_early), F.sum(n_later) / F.sum(n_divisions)
    ).first()
    if early_rate is None:
        return (FORECAST_HORIZON - OBSERVATION_PERIOD) / OBSERVATION_PERIOD, 0.0
    # Use weighted least squares because the variance of a count grows with the size of the season.
    delta = n_early * early_rate - n_divisions * division_rate
    residual = n_later - n_divisions * division_rate
    (raw_weight,) = seasons.agg(
        try_divide(
            F.sum(delta * residual / n_divisions), F.sum(delta * delta / n_divisions)
        )
    ).first()
    weight = 0.5 if raw_weight is None else min(max(raw_weight, 0.0), 1.0)
    return weight * early_rate, (1 - weight) * division_rate
