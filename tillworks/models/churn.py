"""Customer churn prediction from the recency and frequency of orders and visits."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    when,
)

from tillworks.functions.times import SECONDS_PER_DAY, moment, seconds_between
from tillworks.models.logistic import fit_logistic, log_scale
from tillworks.sources.scratch import checkpoint

HORIZON_DAYS = 90
# Number of historical cutoffs, spaced one horizon apart, used to generate training examples.
TRAINING_CUTOFFS = 2
# Lookback windows for counting orders and visits before a cutoff.
LOOKBACK_DAYS = (30, 90, 150)


def predict_customer_churn(
    orders: DataFrame,
    sessions: DataFrame,
    cutoff: datetime,
    horizon_days: int = HORIZON_DAYS,
    training_cutoffs: int = TRAINING_CUTOFFS,
) -> DataFrame:
    """Return ``past_orders`` and ``churn_probability`` for each customer who ordered before ``cutoff``.

    Churn means placing no order in the next ``horizon_days``. Only data before the cutoff is used. Training examples
    are snapshots at ``training_cutoffs`` earlier cutoffs, whose labels are fully observed by ``cutoff``.
    """
    cutoffs = [
        cutoff - n * timedelta(days=horizon_days) for n in range(training_cutoffs + 1)
    ]
    order_activity = _aggregate_activity(
        orders, "created_at", "orders", cutoffs, horizon_days
    ).filter("past_orders > 0")
    visit_activity = _aggregate_activity(
        sessions, "timestamp_start", "visits", cutoffs, horizon_days
    )
    snapshots = checkpoint(
        order_activity.join(visit_activity, ["user_id", "as_of"], "left")
    )

    features = _build_features()
    is_current = col("as_of") == moment(cutoff)
    model = fit_logistic(
        snapshots.filter(~is_current), features, col("next_orders") == 0
    )
    return snapshots.filter(is_current).select(
        "user_id", "past_orders", model.probability(features).alias("churn_probability")
    )


def _aggregate_activity(
    events: DataFrame,
    time_col: str,
    metric: str,
    cutoffs: list[datetime],
    horizon_days: int,
) -> DataFrame:
    """Compute recency and lifetime, lookback and horizon event counts per user and ``as_of`` cutoff."""
    user_events = events.filter(
        isnotnull("user_id") & (col(time_col) < moment(max(cutoffs)))
    )
    events_by_cutoff = user_events.withColumn(
        "as_of", explode(array(*map(moment, cutoffs)))
    ).withColumn(
        "days_ago", seconds_between(time_col, "as_of").cast("double") / SECONDS_PER_DAY
    )
    days_ago = col("days_ago")
    is_past = days_ago > 0
    return events_by_cutoff.groupBy("user_id", "as_of").agg(
        count_if(is_past).alias(f"past_{metric}"),
        count_if(~is_past & (days_ago > -horizon_days)).alias(f"next_{metric}"),
        F.min(when(is_past, days_ago)).alias(f"days_without_{metric}"),
        *(
            count_if(is_past & (days_ago <= days)).alias(f"{metric}_in_{days}_days")
            for days in LOOKBACK_DAYS
        ),
    )


def _build_features() -> dict[str, Column]:
    """Build recency and frequency features over fixed lookback windows, so they are comparable across cutoffs."""
    features = {}
    for metric in ("orders", "visits"):
        recency_col = f"days_without_{metric}"
        features[recency_col] = log_scale(least(recency_col, lit(max(LOOKBACK_DAYS))))
        features.update(
            {
                f"{metric}_in_{days}_days": log_scale(f"{metric}_in_{days}_days")
                for days in LOOKBACK_DAYS
            }
        )
    return features
