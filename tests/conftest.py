"""Shared fixtures: a local Spark session, the table folders and a SQL oracle.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from growthkit.sources.tables import SCHEMAS

TABLES = [
    "web_events",
    "shop_users",
    "products",
    "online_orders",
    "order_items",
    "payments",
    "store_order_lines",
    "user_events_raw",
    "fb_ads_daily",
    "google_ads_daily",
    "applications",
    "industries",
    "customer",
]


def data_dir(name: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="growthkit-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("growthkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def table(spark, name, rows):
    """Rows of a shop table from dicts; columns left out are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def duck(base_dir: str):
    """A DuckDB connection with every table of ``base_dir`` as a view."""
    import duckdb

    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple((k, _norm(x, places)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, places)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of_spark(df, places: int = 6):
    return [tuple(_norm(x, places) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, places: int = 6):
    return [tuple(_norm(x, places) for x in r) for r in con.sql(sql).fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(got, want, ordered: bool = False):
    """Compare two row lists as multisets (or in order when ``ordered``)."""
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for g, w in zip(got, want):
        assert g == w, f"row {g} != expected {w}"


def assert_matches_sql(df, base_dir: str, sql: str, places: int = 6, ordered: bool = False):
    got = rows_of_spark(df, places)
    want = rows_of_duck(duck(base_dir), sql, places)
    assert_same_rows(got, want, ordered=ordered)
