import datetime as dt

import pytest

from growthkit.plans import apps
from growthkit.sources.tables import SCHEMAS
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (apps.clean_job, apps.APPS_CLEAN_SQL),
    (apps.enrich_job, apps.APPS_ENRICH_SQL),
    (apps.score_job, apps.APPS_SCORE_SQL),
    (apps.accepted_job, apps.APPS_ACCEPTED_SQL),
    (apps.weekly_rating_job, apps.APPS_WEEKLY_RATING_SQL),
    (apps.audit_job, apps.APPS_AUDIT_SQL),
    (apps.scoring_job, apps.APPS_WEEKLY_RATING_SQL),
    (apps.preview_job, apps.PROFILE_PREVIEW_SQL),
    (apps.schema_job, apps.PROFILE_SCHEMA_SQL),
    (apps.describe_job, apps.PROFILE_DESCRIBE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, job, sql, which):
    base = data_dir(which)
    assert_matches_sql(job(spark, base), base, sql)


def _apps(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["applications"])


def test_first_submission_wins_before_filling(spark):
    rows = [
        (2, 10, "1.3.2022 9:00:00", 100.0, 40, "IT", "Married", "x", 8.0, "Вища"),
        (1, 10, "1.4.2022 9:00:00", 100.0, 40, "IT", "Married", "x", None, None),
        (3, 11, "bad", None, 30, None, "single", "x", 9.0, None),
    ]
    got = {r.applicant_id: r for r in apps.clean(_apps(spark, rows)).collect()}
    assert got[10].row_id == 1 and got[10].external_rating == 0.0 and got[10].education_level == "Середня"
    assert got[11].row_id == 3


def test_scorecard_points(spark):
    industries = spark.createDataFrame([("IT", 25.0), ("IT", 5.0), ("Retail", -3.0)], "industry string, score double")
    rows = [
        # Tuesday 2022-03-01; age, weekday, married, Kyiv, score 25 -> 20, rating 8 -> +20 = 110 -> 100
        (1, 1, "3.1.2022 9:05:07", 10.0, 40, "IT", "Married", "Київ чи область", 8.0, "a"),
        # Saturday 2022-03-05, unknown industry, rating 2 -> -20: raw -20 -> 0
        (2, 2, "3.5.2022 23:59:59", 10.0, 20, "retail", "married", "Lviv", 2.0, "a"),
        # unparseable time (no weekday points), missing amount -> rating 0 despite 60 points
        (3, 3, "13.40.2022 1:00:00", None, 50, "Retail", "Married", "Lviv", 9.0, "a"),
        # missing age and rating 0 (so also missing) -> 0
        (4, 4, "3.2.2022 1:00:00", 5.0, None, None, "Married", "Lviv", None, "a"),
    ]
    scored = apps.score(apps.enrich(apps.clean(_apps(spark, rows)), industries))
    got = sorted((r.applicant_id, r.score, r.rating_raw, r.rating) for r in scored.collect())
    assert got == [
        (1, 5.0, 95.0, 95), (1, 25.0, 110.0, 100),
        (2, 0.0, -20.0, 0),
        (3, -3.0, 60.0, 0),
        (4, 0.0, 20.0, 0),
    ]
    ts = {r.applicant_id: r.applied_ts for r in scored.collect()}
    assert ts[1] == dt.datetime(2022, 3, 1, 9, 5, 7) and ts[3] is None
    weekly = apps.weekly_rating(apps.accepted(scored)).collect()
    assert [(w.week_start, w.avg_rating) for w in weekly] == [(dt.date(2022, 2, 28), 97.5)]
