"""Cart abandonment prediction, trained on abandoned and completed carts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull

from tillworks.functions.arithmetic import line_revenue
from tillworks.functions.labels import has_status
from tillworks.functions.times import moment
from tillworks.models.logistic import fit_logistic, flag, log_scale
from tillworks.operators.joins import skew_join
from tillworks.quality.expectations import DEVICE_PROFILES, SOURCE_MEDIUMS


def predict_cart_abandonment(
    carts: DataFrame, sessions: DataFrame, cart_items: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict ``abandon_probability`` for each cart created at or after ``cutoff``.

    The model is trained on earlier carts that were abandoned or completed. Features come from the session's device
    and channel and the cart's contents, never from the status or update time of the cart being scored.
    """
    is_historical = col("created_at") < moment(cutoff)
    is_abandoned = has_status("abandoned")
    training_carts = carts.filter(
        is_historical & (is_abandoned | has_status("completed"))
    ).select("cart_id", "session_id", "status")
    scoring_carts = carts.filter(~is_historical).select("cart_id", "session_id")

    features = _build_features()
    model = fit_logistic(
        _enrich_carts(training_carts, sessions, cart_items), features, is_abandoned
    )
    return _enrich_carts(scoring_carts, sessions, cart_items).select(
        "cart_id", model.probability(features).alias("abandon_probability")
    )


def _enrich_carts(
    carts: DataFrame, sessions: DataFrame, cart_items: DataFrame
) -> DataFrame:
    session_attributes = sessions.selectExpr(
        "session_id",
        "lower(trim(device_type)) AS device",
        "lower(trim(utm_medium)) AS medium",
    )
    cart_totals = cart_items.groupBy("cart_id").agg(
        count("*").alias("items"),
        count("removed_timestamp").alias("removals"),
        F.sum(line_revenue()).alias("value"),
    )
    return skew_join(carts, session_attributes, "session_id", "left").join(
        cart_totals, "cart_id", "left"
    )


def _build_features() -> dict[str, Column]:
    return {
        **{
            f"device_{device}": flag(col("device") == device)
            for device in DEVICE_PROFILES
        },
        **{
            f"medium_{medium}": flag(col("medium") == medium)
            for medium in SOURCE_MEDIUMS.values()
        },
        **{name: log_scale(name) for name in ("items", "removals", "value")},
        "is_empty": flag(isnull("items")),
    }
