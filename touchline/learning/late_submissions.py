"""Predict which new registrations will still be unsubmitted after a week."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from touchline.entities.forms import REG
from touchline.functions.times import WEEK, timestamp_literal
from touchline.operators.frames import create_values_df, union_all
from touchline.operators.joins import join_skewed
from touchline.sources.tables import Tables
from touchline.storage.scratch import Scratch

# All features are categorical. None depends on the form's outcome, which avoids target leakage.
FEATURES = (
    "coach_youth_org_before",
    "verified",
    "logged_in",
    "known_program",
    "org_id",
    "include_registration_module",
    "automated_registration_reminders",
)

# Variance of the zero-mean prior on each category's coefficient, in squared log-odds.
_PRIOR_VARIANCE = 0.5


def late_submission_risk(
    spark: SparkSession, data_dir: str, score_from: datetime = datetime(2025, 10, 1)
) -> DataFrame:
    """Predict the probability that each registration is not submitted within 168 hours.

    Scores registrations created at or after `score_from`, using a logistic regression trained on
    those created more than a week before it. Carried-over forms are excluded.
    """
    registrations_df = _with_features(Tables(spark, data_dir))
    created_at = col("created_date")
    model = _fit(
        registrations_df.where(created_at < timestamp_literal(score_from - WEEK))
    )
    scored_df = model.transform(
        _encode_features(
            registrations_df.where(created_at >= timestamp_literal(score_from))
        )
    )
    late_probability = vector_to_array("probability")[1]
    return scored_df.select(
        "registration_id", late_probability.alias("late_probability")
    )


def _with_features(tables: Tables) -> DataFrame:
    logins_df = tables.accounts.groupBy("person_id").agg(
        bool_or(col("login_verified_flag").eqNullSafe(1)).alias("verified"),
        bool_or(col("last_login_date").isNotNull()).alias("logged_in"),
    )
    members_df = join_skewed(tables.org_members.drop("org_id"), logins_df, "person_id")
    programs_df = tables.programs.withColumn("known_program", col("program_id"))
    is_original = col("originally_submitted_registration_id").isNull()
    registrations_df = tables.registrations.where(REG.is_active() & is_original)
    registrations_df = join_skewed(registrations_df, members_df, "member_id", "left")
    return join_skewed(registrations_df, programs_df, "program_id", "left").withColumns(
        {name: coalesce(col(name).cast("string"), lit("unknown")) for name in FEATURES}
    )


def _encode_features(df: DataFrame) -> DataFrame:
    encoder = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=2**14
    )
    return encoder.transform(df)


def _fit(history_df: DataFrame) -> LogisticRegressionModel:
    """Fit on counts per feature combination to avoid rescanning the history on each iteration."""
    spark = history_df.sparkSession
    is_on_time = col("submitted_date") <= col("created_date") + lit(WEEK)
    labelled_df = history_df.select(
        *FEATURES, when(is_on_time, 0.0).otherwise(1.0).alias("label")
    )
    # Add one featureless example per class so the fit is defined even with single-class history.
    training_df = union_all([labelled_df, create_values_df(spark, "label", [0.0, 1.0])])
    with Scratch(spark, "late-submissions") as scratch:
        counts_df = scratch.materialize(training_df.groupBy(*FEATURES, "label").count())
        (total_count,) = counts_df.agg(F.sum("count")).first()
        l2_penalty = 1 / (_PRIOR_VARIANCE * total_count)
        estimator = LogisticRegression(
            weightCol="count", regParam=l2_penalty, standardization=False, tol=1e-4
        )
        # A newly fitted model references its session, which is not serializable once it has
        # observed a query. Save and reload the model to keep only its coefficients.
        model_path = scratch.new_path()
        estimator.fit(_encode_features(counts_df)).save(model_path)
        return LogisticRegressionModel.load(model_path)
