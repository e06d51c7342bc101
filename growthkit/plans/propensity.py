"""Who is likely to order again soon: a saved model and a score for every known buyer.

The model is trained on the past alone.  It looks at buyers as they stood one or
more horizons before the cutoff, and at who of them ordered within the next
horizon.  Buyers are then scored as they stand at the cutoff.  No order after the
cutoff enters the model or a score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.operators.published import publish, read_published
from growthkit.session import dataset_dir
from growthkit.sources.tables import read_table

HORIZON_DAYS = 90
#: The model learns from this many horizons before the cutoff.
PAST_HORIZONS = 4
#: What is known of a buyer: number of orders and days since the latest one, both as
#: logarithms and compared with the average buyer of the same date.
FEATURES = ["orders", "recency"]
MODEL_SCHEMA = "cutoff date, horizon_days int, intercept double, weights map<string,double>"


def known_orders(online_orders: DataFrame, store_order_lines: DataFrame) -> DataFrame:
    """User and date of every order of a known user, in both channels; paid or not."""
    online = online_orders.select("user_id", "order_date")
    store = store_order_lines.groupBy("user_id", "store_order_id").agg(F.min("order_date").alias("order_date"))
    return online.unionByName(store.select("user_id", "order_date")).where("user_id IS NOT NULL AND order_date IS NOT NULL")


def _steps(x: Column) -> Column:
    """A count of 1 or more on a logarithmic scale, so that few different values are left."""
    return F.round(F.log2(x) * 4) / 4


def buyers_at(orders: DataFrame, dates: list[dt.date], horizon_days: int) -> DataFrame:
    """Every buyer as known on each of the ``dates``, and whether they ordered in the horizon after it.

    One grouping of the orders, whatever the number of dates; a buyer with very
    many orders is combined on the map side.  Features are differences from the
    average of all buyers on that date, because all of them grow the longer the
    shop keeps records, and that alone makes nobody likelier to order.
    """
    at = F.explode(F.array(*[F.lit(d) for d in dates])).alias("at")
    rows = orders.select("user_id", "order_date", at).where(F.col("order_date") <= F.date_add("at", horizon_days))
    past = F.col("order_date") <= F.col("at")
    known = rows.groupBy("at", "user_id").agg(
        F.count_if(past).alias("n"), F.max(F.when(past, F.col("order_date"))).alias("latest"), F.bool_or(~past).alias("bought")
    )
    buyers = known.where("n > 0").select(
        "at", "user_id", "bought", _steps(F.col("n")).alias("orders"), _steps(F.datediff("at", "latest") + 1).alias("recency")
    )
    average = buyers.groupBy("at").agg(*[F.avg(f).alias(f"average_{f}") for f in FEATURES])
    # One row per date.
    compared = buyers.join(F.broadcast(average), "at")
    return compared.select("at", "user_id", *[(F.col(f) - F.col(f"average_{f}")).alias(f) for f in FEATURES], "bought")


def train(orders: DataFrame, cutoff: dt.date, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """One row holding a logistic regression of :data:`FEATURES`, as :func:`score` takes it.

    Buyers with equal features are counted together first.  That leaves a few
    thousand weighted rows at most, however many buyers there are, and in a fixed
    order they always give the same model.  Two half rows, one that bought and one
    that did not, keep the model finite where history is short or has one outcome.
    """
    spark = orders.sparkSession
    dates = [cutoff - dt.timedelta(days=horizon_days * k) for k in range(1, PAST_HORIZONS + 1)]
    cells = (
        buyers_at(orders, dates, horizon_days)
        .groupBy(*FEATURES, F.col("bought").cast("double").alias("label"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    halves = spark.createDataFrame([(0.0, 0.0, 0.0, 0.5), (0.0, 0.0, 1.0, 0.5)], cells.columns)
    examples = cells.union(halves).coalesce(1).sortWithinPartitions(*cells.columns)
    examples = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(examples)
    fitted = LogisticRegression(weightCol="weight", regParam=1e-3).fit(examples)
    weights = dict(zip(FEATURES, map(float, fitted.coefficients)))
    return spark.createDataFrame([(cutoff, horizon_days, float(fitted.intercept), weights)], MODEL_SCHEMA)


def score(orders: DataFrame, model: DataFrame, cutoff: dt.date) -> DataFrame:
    """Probability that each buyer up to ``cutoff`` orders within the model's horizon after it, and whether they did."""
    horizon_days = model.first()["horizon_days"]
    fitted = model.select(F.struct("intercept", "weights")).scalar()
    odds = fitted.getField("intercept")
    for name in FEATURES:
        odds = odds + F.col(name) * fitted.getField("weights")[name]
    return buyers_at(orders, [cutoff], horizon_days).select("user_id", (1 / (1 + F.exp(-odds))).alias("score"), "bought")


def saved_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model that :func:`purchase_propensity_job` saved last, to score with again; no row if there is none."""
    schema = spark.createDataFrame([], MODEL_SCHEMA).schema
    return read_published(spark, dataset_dir(spark, base_dir, "purchase_propensity_model"), schema)


def purchase_propensity_job(
    spark: SparkSession, base_dir: str, horizon_days: int = HORIZON_DAYS, cutoff: dt.date | None = None
) -> DataFrame:
    """Train and save the model, then score all known buyers and publish the scores.

    ``cutoff`` is ``horizon_days`` before the latest order if not given.
    """
    orders = known_orders(read_table(spark, base_dir, "online_orders"), read_table(spark, base_dir, "store_order_lines"))
    if cutoff is None:
        latest = orders.agg(F.max("order_date")).first()[0] or dt.date(1970, 1, 1)
        cutoff = latest - dt.timedelta(days=horizon_days)
    model = publish(train(orders, cutoff, horizon_days), dataset_dir(spark, base_dir, "purchase_propensity_model"))
    return publish(score(orders, model, cutoff), dataset_dir(spark, base_dir, "purchase_propensity"))
