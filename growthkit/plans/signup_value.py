"""What sign-ups are worth: the effect of the promo, and revenue over a cohort's life."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from growthkit.functions.dates import calendar_month_offset, month_start
from growthkit.functions.numeric import two_sided_p
from growthkit.operators.published import publish
from growthkit.plans.cohorts import EXCLUDED_EVENT_TYPES, clean_events_job, clean_users_job
from growthkit.session import dataset_dir

#: Half the width of a 95 % interval, in standard errors.
STANDARD_ERRORS = 1.96


def conversion_test(users_clean: DataFrame, events_clean: DataFrame, window_days: int = 30) -> DataFrame:
    """Whether promo sign-ups buy within ``window_days`` of signing up more often than others.

    One row with both groups' conversion, the z value and two-sided p-value of
    the pooled two-sample test, and a 95 % interval of the difference.  What an
    empty group leaves undefined is NULL, and so are z and p-value if nobody or
    everybody buys.  Purchases are reduced to one per user and day before the
    join.
    """
    users = users_clean.where(F.col("signup_date").isNotNull() & F.col("promo_signup_flag").isin(0, 1))
    bought = events_clean.where((F.col("event_type") == "purchase") & F.col("event_date").isNotNull())
    days = F.datediff("event_date", "signup_date")
    outcomes = (
        users.select("user_id", "promo_signup_flag", "signup_date")
        .join(bought.select("user_id", "event_date").distinct(), "user_id", "left")
        .groupBy("user_id", "promo_signup_flag")
        .agg(F.coalesce(F.bool_or(days.between(0, window_days)), F.lit(False)).alias("converted"))
    )
    counted = outcomes.agg(
        *[
            F.count_if((F.col("promo_signup_flag") == flag) & test).alias(f"{group}_{what}")
            for group, flag in (("promo", 1), ("control", 0))
            for what, test in (("users", F.lit(True)), ("converted", F.col("converted")))
        ]
    )

    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole)

    n1, n0 = F.col("promo_users"), F.col("control_users")
    rates = counted.withColumns(
        {
            "promo_rate": share(F.col("promo_converted"), n1),
            "control_rate": share(F.col("control_converted"), n0),
            "both_rate": share(F.col("promo_converted") + F.col("control_converted"), n1 + n0),
        }
    )
    p1, p0, p = F.col("promo_rate"), F.col("control_rate"), F.col("both_rate")
    spread = F.sqrt(share(p1 * (1 - p1), n1) + share(p0 * (1 - p0), n0)) * STANDARD_ERRORS
    pooled = F.sqrt(p * (1 - p) * (share(F.lit(1.0), n1) + share(F.lit(1.0), n0)))
    tested = rates.withColumn("rate_diff", p1 - p0).withColumn("z", F.when(pooled > 0, F.col("rate_diff") / pooled))
    return tested.select(
        "promo_users", "promo_converted", "promo_rate", "control_users", "control_converted", "control_rate",
        "rate_diff", "z", two_sided_p(F.col("z")).alias("p_value"),
        (F.col("rate_diff") - spread).alias("ci_low"), (F.col("rate_diff") + spread).alias("ci_high"),
    )


def lifetime_value(users_clean: DataFrame, events_clean: DataFrame) -> DataFrame:
    """Revenue per signed-up user, summed from the sign-up month on, per promo flag and sign-up month.

    Every group has a row for each month up to the latest month of any counted
    event, also for months without events.  An event counts once however often
    it was delivered, and only from the month of its user's sign-up on.  Revenue
    is summed per user and month before the join.
    """
    group = ["promo_signup_flag", "cohort_month"]
    users = users_clean.where(F.col("signup_date").isNotNull()).select(
        "user_id", "promo_signup_flag", month_start(F.col("signup_date")).alias("cohort_month")
    )
    counted = F.col("event_date").isNotNull() & F.col("event_type").isNotNull() & ~F.col("event_type").isin(*EXCLUDED_EVENT_TYPES)
    monthly = (
        events_clean.where(counted)
        .select("event_id", "user_id", "revenue", month_start(F.col("event_date")).alias("month"))
        .distinct()
        .groupBy("user_id", "month")
        .agg(F.sum("revenue").alias("revenue"))
    )
    earned = (
        users.join(monthly, "user_id")
        .where(F.col("month") >= F.col("cohort_month"))
        .groupBy(*group, "month")
        .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"))
    )
    # From here on all tables have at most one row per flag, sign-up month and month.
    last_month = earned.select(F.max("month")).scalar()
    sizes = users.groupBy(*group).agg(F.count(F.lit(1)).alias("cohort_users"), last_month.alias("last_month"))
    months = F.when(F.col("cohort_month") <= F.col("last_month"), F.expr("sequence(cohort_month, last_month, interval 1 month)"))
    grid = sizes.select(*group, "cohort_users", F.explode(months).alias("month")).alias("g")
    found = earned.alias("e")
    same = [F.col(f"g.{c}").eqNullSafe(F.col(f"e.{c}")) for c in (*group, "month")]
    so_far = Window.partitionBy(*group).orderBy("month_offset")
    return (
        grid.join(found, same, "left")
        .select(
            *[f"g.{c}" for c in group],
            calendar_month_offset(F.col("g.month"), F.col("g.cohort_month")).cast("int").alias("month_offset"),
            "cohort_users",
            F.coalesce("e.revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        )
        .withColumn("cumulative_revenue", F.sum("revenue").over(so_far).cast("decimal(38,2)"))
        .withColumn("ltv", F.col("cumulative_revenue").cast("double") / F.col("cohort_users"))
    )


def conversion_test_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return conversion_test(clean_users_job(spark, base_dir), clean_events_job(spark, base_dir))


def lifetime_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and publish the lifetime-value table; returns the saved rows."""
    table = lifetime_value(clean_users_job(spark, base_dir), clean_events_job(spark, base_dir))
    return publish(table, dataset_dir(spark, base_dir, "cohort_lifetime_value"))
