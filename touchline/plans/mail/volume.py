"""Email volume and recipient reach metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    dayofweek,
    inline,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from touchline.clock import DEFAULT_CLOCK, Clock
from touchline.entities.mail import daily_mail_volume, mails
from touchline.functions.times import (
    DAY,
    WEEK,
    explode_covering_report_dates,
    local_date,
)
from touchline.operators.tallies import sum_columns
from touchline.sources.tables import Tables

BASELINE_WEEKS = 4

# A theta sketch retains 2**12 hashes: exact up to that many addresses, 1.6% standard error beyond.
SKETCH_BITS = 12

# A frequent-items sketch with k counters has a maximum error of about 3 / k of its input rows.
COUNTERS_PER_FREQUENT_ADDRESS = 20
# Maximum number of tasks that partially merge an email type's sketches before the final merge.
SKETCH_MERGE_GROUPS = 1000


def email_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2025, 1, 1),
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Compare daily volume per email type with the same-weekday average of the prior four weeks.

    More than double is a `spike`; less than half is a `drop`, such as a batch that never ran.
    """
    volume = daily_mail_volume(
        Tables(spark, data_dir),
        first_date - BASELINE_WEEKS * WEEK,
        clock.report_date - DAY,
    )
    same_weekday = Window.partitionBy("email_type", dayofweek("local_date")).orderBy(
        "local_date"
    )
    baseline_window = same_weekday.rowsBetween(-BASELINE_WEEKS, -1)
    actual = col("mails")
    baseline = col("usual_mails")
    status = (
        when(actual > 2 * baseline, "spike")
        .when(actual < baseline / 2, "drop")
        .otherwise("normal")
    )
    return (
        volume.withColumn("usual_mails", avg(actual).over(baseline_window))
        .where(col("local_date") >= lit(first_date))
        .withColumn("verdict", status)
    )


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct recipients over the trailing week for each report date and email type.

    The log is pre-aggregated to one sketch per day and type, so only sketches are exploded into
    their seven rolling windows. A theta sketch union depends only on the set of addresses, so
    duplicate emails and file layout do not affect the estimate.
    """
    # Hash addresses first, because the sketch ignores empty strings.
    daily_sketches = (
        mails(Tables(spark, data_dir))
        .where(col("address").isNotNull() & col("date_created").isNotNull())
        .groupBy(local_date("date_created").alias("day"), "email_type")
        .agg(
            count("*").alias("mails"),
            theta_sketch_agg(xxhash64("address"), SKETCH_BITS).alias("addresses"),
        )
    )
    recipient_count = theta_sketch_estimate(theta_union_agg("addresses", SKETCH_BITS))
    return (
        daily_sketches.withColumn("report_date", explode_covering_report_dates("day"))
        .groupBy("report_date", "email_type")
        .agg(*sum_columns("mails"), recipient_count.alias("recipients"))
    )


def frequent_recipients(
    spark: SparkSession, data_dir: str, one_in: int = 500
) -> DataFrame:
    """Find addresses receiving at least 1 / `one_in` of a type's emails, such as shared inboxes.

    Each task builds a frequent-items sketch, so the log is scanned once with no shuffle by
    address. The sketch is sized to keep the estimation error below a quarter of the threshold.
    The result therefore includes every address that meets the threshold and none below half of it.
    """
    num_counters = lit(COUNTERS_PER_FREQUENT_ADDRESS * one_in)
    sketch = call_function("approx_top_k_accumulate", col("address"), num_counters)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), num_counters)
    top_recipients = call_function("approx_top_k_estimate", merged_sketch, num_counters)
    return (
        mails(Tables(spark, data_dir))
        .where(col("address").isNotNull())
        .withColumn("salt", spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("email_type", "salt")
        .agg(count("*").alias("type_mails"), sketch.alias("sketch"))
        .groupBy("email_type")
        .agg(*sum_columns("type_mails"), top_recipients.alias("busiest"))
        .select(
            "email_type",
            inline("busiest").alias("address", "estimated_mails"),
            "type_mails",
        )
        .where(col("estimated_mails") * one_in >= 0.75 * col("type_mails"))
    )
