"""Credit-application scoring: clean, enrich, score, accept, weekly rating.

Applications arrive in file order (``row_id``); an applicant may re-submit,
and only the first submission counts.  Missing values are filled after
de-duplication so that a later submission can never lend its values to the
first one.  The scorecard is a sum of point rules; a rule whose input is
missing earns nothing, and the final rating is clamped to 0-100 and truncated
to an integer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.functions.dates import week_monday
from growthkit.functions.numeric import clamp, points
from growthkit.operators.profile import describe, preview, schema_profile
from growthkit.operators.published import publish
from growthkit.operators.ranking import first_per_key
from growthkit.session import dataset_dir
from growthkit.sources.tables import read_table

# Fill value for a missing education level ("secondary").
DEFAULT_EDUCATION = "Середня"
# Marital status and location that earn points (location: "Kyiv or its region").
MARRIED = "Married"
KYIV_REGION = "Київ чи область"
# Format of the application time: month.day.year hour:minute:second, unpadded.
APPLIED_AT_FORMAT = "M.d.yyyy H:m:s"

# The scorecard: points per rule.
AGE_RANGE, AGE_POINTS = (35, 55), 20
WEEKDAY_POINTS = 20
MARRIED_POINTS = 20
KYIV_POINTS = 10
INDUSTRY_SCORE_RANGE = (0, 20)
HIGH_RATING, HIGH_RATING_POINTS = 7, 20
LOW_RATING, LOW_RATING_POINTS = 2, -20
RATING_RANGE = (0, 100)


def clean(applications: DataFrame, order_by: str = "row_id") -> DataFrame:
    """First application per applicant (smallest ``order_by``), then fill defaults."""
    first = first_per_key(applications, "applicant_id", order_by)
    return first.withColumns(
        {
            "external_rating": F.coalesce(F.col("external_rating"), F.lit(0.0)),
            "education_level": F.coalesce(F.col("education_level"), F.lit(DEFAULT_EDUCATION)),
        }
    )


def enrich(cleaned: DataFrame, industries: DataFrame) -> DataFrame:
    """Attach the industry score (exact, case-sensitive match), 0 when none.

    An industry listed twice yields one row per listing, as a lookup join
    does; the lookup is a small fixed catalog, which Spark broadcasts on its
    measured size.
    """
    lookup = industries.select("industry", "score")
    joined = cleaned.join(lookup, "industry", "left")
    return joined.select(*cleaned.columns, F.coalesce(F.col("score"), F.lit(0.0)).alias("score"))


def score(enriched: DataFrame) -> DataFrame:
    """Apply the scorecard: adds ``applied_ts``, ``rating_raw`` and ``rating``."""
    ts = F.try_to_timestamp(F.col("applied_at"), F.lit(APPLIED_AT_FORMAT))
    with_ts = enriched.withColumn("applied_ts", ts)
    rating = F.col("external_rating")
    raw = (
        points(F.col("age").between(*AGE_RANGE), AGE_POINTS)
        + points(F.weekday(F.col("applied_ts")) < 5, WEEKDAY_POINTS)
        + points(F.col("marital_status") == F.lit(MARRIED), MARRIED_POINTS)
        + points(F.col("location") == F.lit(KYIV_REGION), KYIV_POINTS)
        + F.coalesce(clamp(F.col("score"), *INDUSTRY_SCORE_RANGE), F.lit(0))
        + points(rating >= HIGH_RATING, HIGH_RATING_POINTS)
        + points(rating <= LOW_RATING, LOW_RATING_POINTS)
    ).cast("double")
    final = (
        F.when(F.col("amount").isNull() | (rating == 0), F.lit(0))
        .otherwise(clamp(F.col("rating_raw"), *RATING_RANGE).cast("int"))
        .cast("int")
    )
    return with_ts.withColumn("rating_raw", raw).withColumn("rating", final)


def accepted(scored: DataFrame) -> DataFrame:
    """Applications with a positive rating."""
    return scored.where(F.col("rating") > 0)


def weekly_rating(accepted_rows: DataFrame) -> DataFrame:
    """Mean rating per Monday-based week; rows without a parsed time are left out."""
    return (
        accepted_rows.where(F.col("applied_ts").isNotNull())
        .groupBy(week_monday(F.col("applied_ts")).alias("week_start"))
        .agg(F.avg(F.col("rating").cast("double")).alias("avg_rating"))
        .orderBy("week_start")
    )


def audit(applications: DataFrame, cleaned: DataFrame, scored: DataFrame) -> DataFrame:
    """The job's data checks as one row.

    The input row count is a one-row aggregate; the checks on the cleaned and
    the scored table are one struct-valued scalar subquery each.
    """
    c = cleaned.select(
        F.struct(
            F.count(F.lit(1)).alias("rows_kept"),
            F.count_if(F.col("external_rating").isNull()).alias("rating_nulls"),
            F.count_if(F.col("education_level").isNull()).alias("education_nulls"),
        )
    ).scalar()
    s = scored.select(
        F.struct(
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            F.count_if(F.col("rating") > 0).alias("accepted"),
        )
    ).scalar()
    return applications.agg(F.count(F.lit(1)).alias("rows_in")).select(
        "rows_in",
        (F.col("rows_in") - c.getField("rows_kept")).alias("duplicates_removed"),
        c.getField("rows_kept").alias("rows_kept"),
        c.getField("rating_nulls").alias("rating_nulls"),
        c.getField("education_nulls").alias("education_nulls"),
        s.getField("min_rating").alias("min_rating"),
        s.getField("max_rating").alias("max_rating"),
        s.getField("accepted").alias("accepted"),
    )


# ---------------------------------------------------------------- jobs


def _apps(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "applications")


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    return score(enrich(clean(_apps(spark, base_dir)), read_table(spark, base_dir, "industries")))


def clean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean(_apps(spark, base_dir))


def enrich_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich(clean(_apps(spark, base_dir)), read_table(spark, base_dir, "industries"))


def score_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scored(spark, base_dir)


def accepted_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return accepted(_scored(spark, base_dir))


def weekly_rating_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_rating(accepted(_scored(spark, base_dir)))


def audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    apps = _apps(spark, base_dir)
    cleaned = clean(apps)
    return audit(apps, cleaned, score(enrich(cleaned, read_table(spark, base_dir, "industries"))))


def scoring_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole scoring job: publishes the scored applications, the audit row and the
    weekly table, and returns the weekly table as saved.

    Applications are cleaned and scored once.  The audit and the weekly rating
    read the saved rows; an application stands there once for each listing of
    its industry, so the audit counts every ``row_id`` once.
    """
    scored = publish(_scored(spark, base_dir), dataset_dir(spark, base_dir, "apps_scored"))
    checks = audit(_apps(spark, base_dir), scored.dropDuplicates(["row_id"]), scored)
    publish(checks, dataset_dir(spark, base_dir, "apps_audit"))
    weekly = publish(weekly_rating(accepted(scored)), dataset_dir(spark, base_dir, "apps_weekly_rating"))
    return weekly.orderBy("week_start")


def preview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return preview(_apps(spark, base_dir), "row_id", 5)


def schema_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return schema_profile(_apps(spark, base_dir))


def describe_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe(_apps(spark, base_dir))


# ---------------------------------------------------------------- SQL stating each result

APPS_CLEAN_SQL = """
SELECT row_id, applicant_id, applied_at, amount, age, industry, marital_status, location,
       COALESCE(external_rating, 0) AS external_rating, COALESCE(education_level, 'Середня') AS education_level
FROM applications QUALIFY ROW_NUMBER() OVER (PARTITION BY applicant_id ORDER BY row_id) = 1
"""

APPS_ENRICH_SQL = f"""
SELECT c.*, COALESCE(i.score, 0)::DOUBLE AS score
FROM ({APPS_CLEAN_SQL}) c LEFT JOIN industries i ON c.industry = i.industry
"""

APPS_SCORE_SQL = f"""
WITH e AS (SELECT *, try_strptime(applied_at, '%m.%d.%Y %H:%M:%S') AS applied_ts FROM ({APPS_ENRICH_SQL}) x),
r AS (
  SELECT *, (
      CASE WHEN age BETWEEN 35 AND 55 THEN 20 ELSE 0 END
    + CASE WHEN isodow(applied_ts) <= 5 THEN 20 ELSE 0 END
    + CASE WHEN marital_status = 'Married' THEN 20 ELSE 0 END
    + CASE WHEN location = 'Київ чи область' THEN 10 ELSE 0 END
    + CASE WHEN score < 0 THEN 0 WHEN score > 20 THEN 20 ELSE COALESCE(score, 0) END
    + CASE WHEN external_rating >= 7 THEN 20 ELSE 0 END
    + CASE WHEN external_rating <= 2 THEN -20 ELSE 0 END)::DOUBLE AS rating_raw
  FROM e
)
SELECT *, CASE WHEN amount IS NULL OR external_rating = 0 THEN 0
               ELSE trunc(CASE WHEN rating_raw < 0 THEN 0 WHEN rating_raw > 100 THEN 100 ELSE rating_raw END)::INT
          END AS rating
FROM r
"""

APPS_ACCEPTED_SQL = f"SELECT * FROM ({APPS_SCORE_SQL}) s WHERE rating > 0"

APPS_WEEKLY_RATING_SQL = f"""
SELECT (applied_ts::DATE - (isodow(applied_ts) - 1)::INT) AS week_start, AVG(rating)::DOUBLE AS avg_rating
FROM ({APPS_ACCEPTED_SQL}) a WHERE applied_ts IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

APPS_AUDIT_SQL = f"""
SELECT (SELECT COUNT(*) FROM applications)::BIGINT AS rows_in,
       ((SELECT COUNT(*) FROM applications) - (SELECT COUNT(*) FROM ({APPS_CLEAN_SQL}) c))::BIGINT AS duplicates_removed,
       (SELECT COUNT(*) FROM ({APPS_CLEAN_SQL}) c)::BIGINT AS rows_kept,
       (SELECT COUNT(*) FILTER (WHERE external_rating IS NULL) FROM ({APPS_CLEAN_SQL}) c)::BIGINT AS rating_nulls,
       (SELECT COUNT(*) FILTER (WHERE education_level IS NULL) FROM ({APPS_CLEAN_SQL}) c)::BIGINT AS education_nulls,
       (SELECT MIN(rating) FROM ({APPS_SCORE_SQL}) s)::INT AS min_rating,
       (SELECT MAX(rating) FROM ({APPS_SCORE_SQL}) s)::INT AS max_rating,
       (SELECT COUNT(*) FROM ({APPS_ACCEPTED_SQL}) a)::BIGINT AS accepted
"""

PROFILE_PREVIEW_SQL = "SELECT * FROM applications ORDER BY row_id LIMIT 5"

PROFILE_SCHEMA_SQL = """
SELECT column_name, dtype, n_rows, n_cols, n_missing FROM (VALUES
  (0, 'row_id', 'bigint'), (1, 'applicant_id', 'bigint'), (2, 'applied_at', 'string'), (3, 'amount', 'double'),
  (4, 'age', 'int'), (5, 'industry', 'string'), (6, 'marital_status', 'string'), (7, 'location', 'string'),
  (8, 'external_rating', 'double'), (9, 'education_level', 'string')) s(pos, column_name, dtype)
CROSS JOIN (SELECT COUNT(*)::BIGINT AS n_rows, 10 AS n_cols,
  COUNT(*) FILTER (WHERE row_id IS NULL) AS m0, COUNT(*) FILTER (WHERE applicant_id IS NULL) AS m1,
  COUNT(*) FILTER (WHERE applied_at IS NULL) AS m2, COUNT(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS m3,
  COUNT(*) FILTER (WHERE age IS NULL) AS m4, COUNT(*) FILTER (WHERE industry IS NULL) AS m5,
  COUNT(*) FILTER (WHERE marital_status IS NULL) AS m6, COUNT(*) FILTER (WHERE location IS NULL) AS m7,
  COUNT(*) FILTER (WHERE external_rating IS NULL OR isnan(external_rating)) AS m8,
  COUNT(*) FILTER (WHERE education_level IS NULL) AS m9 FROM applications) a
CROSS JOIN LATERAL (SELECT [m0, m1, m2, m3, m4, m5, m6, m7, m8, m9][pos + 1]::BIGINT AS n_missing) m
ORDER BY pos
"""


def _describe_sql() -> str:
    nums = ["row_id", "applicant_id", "amount", "age", "external_rating"]
    texts = ["applied_at", "industry", "marital_status", "location", "education_level"]
    parts = []
    for c in nums:
        x = f"{c}::DOUBLE"
        parts.append(
            f"SELECT '{c}' AS column_name, COUNT({c})::BIGINT AS count, NULL::BIGINT AS unique, NULL::VARCHAR AS top, "
            f"NULL::BIGINT AS freq, AVG({x}) AS mean, stddev_samp({x}) AS std, MIN({x}) AS min, "
            f"quantile_cont({x}, 0.25) AS p25, quantile_cont({x}, 0.5) AS p50, quantile_cont({x}, 0.75) AS p75, "
            f"MAX({x}) AS max FROM applications"
        )
    for c in texts:
        parts.append(
            f"SELECT '{c}', (SELECT COUNT({c}) FROM applications)::BIGINT, "
            f"(SELECT COUNT(DISTINCT {c}) FROM applications)::BIGINT, "
            f"(SELECT {c} FROM applications WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY COUNT(*) DESC, {c} LIMIT 1), "
            f"(SELECT COUNT(*) FROM applications WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY COUNT(*) DESC LIMIT 1)::BIGINT, "
            f"NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE"
        )
    return "\nUNION ALL\n".join(parts)


PROFILE_DESCRIBE_SQL = _describe_sql()
