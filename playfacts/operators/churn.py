"""Which players will not come back, forecast from how active they were."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playfacts.functions.clock import as_datetime, date_lit, ntz
from playfacts.functions.joins import join_on
from playfacts.functions.kinds import is_close

#: A player is lost who shows no activity for this many days.
HORIZON = 7
#: The model learns from the state of every player on this many earlier days.
SNAPSHOTS = 7
_FEATURES = ["log_pause", "back_to_back", "last_week", "last_two_weeks", "log_active", "log_tenure", "rate"]


def _snapshots(days: DataFrame, dates: list[dt.date]) -> DataFrame:
    """What was known of each player on each of ``dates``, and whether they came back within the horizon."""
    seen = days.select("player_id", "date_utc", F.explode(F.array(*map(date_lit, dates))).alias("snapshot"))
    age = F.date_diff("snapshot", "date_utc")  # 1 for the day before, 0 and less from the snapshot on
    past = lambda limit: F.count_if((age > 0) & (age <= limit)).cast("double")
    players = seen.groupBy("player_id", "snapshot").agg(
        F.max(F.when(age > 0, F.col("date_utc"))).alias("last_active_date"),
        F.count_if(age > 0).alias("active_days"),
        F.min(F.when(age > 0, age)).alias("pause"), F.max(age).alias("tenure"),
        past(7).alias("last_week"), past(14).alias("last_two_weeks"),
        F.when(F.count_if((age <= 0) & (age > -HORIZON)) > 0, 0.0).otherwise(1.0).alias("label"),
    ).where("active_days > 0")
    return players.withColumns({
        "log_pause": F.log("pause"), "back_to_back": (F.col("pause") == 1).cast("double"),
        "log_active": F.log("active_days"), "log_tenure": F.log("tenure"), "rate": F.col("active_days") / F.col("tenure"),
    })


def churn_forecast(ev: DataFrame, as_of) -> DataFrame:
    """Per player known by midnight of ``as_of``: the forecast that they stay away for a week, and whether they did.

    A logistic regression learns from what the players of one to two weeks before did next.  It
    sees only rows that had arrived by then, so the outcome can't leak into the forecast.
    Room closes are no activity, since the server writes them.  With nothing to learn from,
    every forecast is 0.5.
    """
    today = as_datetime(as_of).date()
    active = ev.where(F.col("player_id").isNotNull() & F.col("date_utc").isNotNull() & ~F.coalesce(is_close(), F.lit(False)))
    known = active.where((F.col("date_utc") < date_lit(today)) & (F.col("ingested_at") < ntz(today)))
    days = known.select("player_id", "date_utc").distinct()
    vector = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    earlier = [today - dt.timedelta(days=HORIZON + i) for i in range(SNAPSHOTS)]
    training = vector.transform(_snapshots(days, earlier)).select("features", "label")
    now = vector.transform(_snapshots(days, [today]))
    if training.isEmpty():
        forecast = now.withColumn("churn_probability", F.lit(0.5))
    else:
        model = LogisticRegression(regParam=1e-4, maxIter=50).fit(training)
        forecast = model.transform(now).withColumn("churn_probability", vector_to_array("probability")[1])
    after = F.date_diff("date_utc", date_lit(today)).between(0, HORIZON - 1)
    back = active.where(after).select("player_id", F.lit(0).alias("returned")).distinct()
    return join_on(forecast, back, ["player_id"]).select(
        "player_id", "last_active_date", "active_days", F.coalesce("returned", F.lit(1)).alias("churned"), "churn_probability")
