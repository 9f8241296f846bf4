"""Churn prediction: the probability that a recently active user has no plays in the next two weeks."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.time import DAY_MS, floor_divide, midnight_millis
from starflow.models.fitting import predict_probability
from starflow.plans.star import PLAY_PAGE
from starflow.storage.scratch import materialize

ACTIVE_DAYS = 28
HORIZON_DAYS = 14

# Training snapshots are taken this many days before the cutoff, so their labels are fully observed by the cutoff.
_TRAINING_AGES = (HORIZON_DAYS, HORIZON_DAYS + 7, HORIZON_DAYS + 14)

# Aggregates over a user's daily activity before a snapshot. ``ago`` is 1 on the day before the snapshot.
_FEATURES = (
    "log1p(min(ago) FILTER (WHERE ago > 0 AND plays > 0))",
    "log1p(count_if(plays > 0 AND ago BETWEEN 1 AND 7))",
    f"log1p(count_if(plays > 0 AND ago BETWEEN 1 AND {ACTIVE_DAYS}))",
    f"log1p(count_if(plays > 0 AND ago BETWEEN 1 AND {2 * ACTIVE_DAYS}))",
    f"log1p(sum(plays) FILTER (WHERE ago BETWEEN 1 AND {ACTIVE_DAYS}))",
    f"avg(int(paid)) FILTER (WHERE ago BETWEEN 1 AND {ACTIVE_DAYS})",
    "double(any(closed AND ago > 0))",
)


def build_user_snapshots(events: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Build features and labels for the users active at the cutoff (``age`` 0) or at each training snapshot."""
    daily_activity = (
        events.filter("userid IS NOT NULL")
        .groupBy("userid", floor_divide("ts", DAY_MS).alias("day"))
        .agg(
            F.expr(f"count_if(page = '{PLAY_PAGE}') AS plays"),
            F.expr("any(level <=> 'paid') AS paid"),
            F.expr("any(page <=> 'CloseAccount') AS closed"),
        )
    )
    snapshot_activity = daily_activity.withColumn(
        "age", F.explode(F.lit([0, *_TRAINING_AGES]))
    ).withColumn("ago", F.expr(f"{midnight_millis(cutoff) // DAY_MS} - age - day"))
    snapshots = snapshot_activity.groupBy(F.col("userid").alias("user_id"), "age").agg(
        F.expr(f"array({', '.join(_FEATURES)}) AS features"),
        F.expr(f"any(plays > 0 AND ago BETWEEN 1 AND {ACTIVE_DAYS}) AS active"),
        F.expr(
            f"NOT any(plays > 0 AND ago BETWEEN {1 - HORIZON_DAYS} AND 0) AS lapsed"
        ),
    )
    return snapshots.filter("active").drop("active")


def predict_lapse(events: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Return each active user's churn ``risk``, based only on pre-cutoff events, and the actual ``lapsed`` label."""
    snapshots = materialize(build_user_snapshots(events, cutoff))
    scored = predict_probability(
        snapshots.filter("age > 0"),
        ["user_id", "age"],
        "lapsed",
        snapshots.filter("age = 0"),
        penalty=0.02,
    )
    return scored.selectExpr("user_id", "chance AS risk", "lapsed")
