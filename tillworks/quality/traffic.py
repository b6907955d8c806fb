"""Data quality checks for sessions and product views."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, when

from tillworks.functions.arithmetic import is_out_of_range
from tillworks.functions.labels import lookup_list
from tillworks.functions.times import seconds_between
from tillworks.quality import expectations as expected
from tillworks.quality.findings import (
    Rule,
    find_violations,
    build_named_rules,
    row_identity_columns,
)


def check_durations(sessions: DataFrame, views: DataFrame) -> DataFrame:
    """Find sessions and product views with an out-of-range duration, and report it in seconds."""
    duration = seconds_between("timestamp_start", "timestamp_end")
    bounds_minutes = lookup_list(
        "device_type", expected.SESSION_MINUTES, expected.DEFAULT_SESSION_MINUTES
    )
    invalid_sessions = sessions.filter(
        is_out_of_range(duration, 60 * bounds_minutes[0], 60 * bounds_minutes[1])
    )
    invalid_views = views.filter(
        is_out_of_range("view_duration", *expected.VIEW_SECONDS)
    )
    return invalid_sessions.select(
        *row_identity_columns("shop_sessions"),
        duration.cast("double").alias("length_seconds"),
    ).union(
        invalid_views.select(
            *row_identity_columns("product_views"), col("view_duration").cast("double")
        )
    )


def check_device_profiles(sessions: DataFrame) -> DataFrame:
    """Find sessions whose OS or browser is invalid for their device type. Unknown device types are skipped."""

    def build_rule(column: str) -> Rule:
        allowed = lookup_list(
            "device_type",
            {
                device: profile[column]
                for device, profile in expected.DEVICE_PROFILES.items()
            },
        )
        details = {
            "column_name": column,
            "device_type": col("device_type"),
            "bad_value": col(column),
        }
        return ~array_contains(allowed, col(column)), details

    return find_violations(
        sessions, ["session_id"], [build_rule("os_info"), build_rule("browser_info")]
    )


def check_traffic_tags(sessions: DataFrame) -> DataFrame:
    """Find sessions with an inconsistent referrer, UTM source, medium or campaign, using null-safe equality."""
    source = col("utm_source")
    medium = col("utm_medium")
    campaign = col("utm_campaign")
    channels = {**expected.SOURCE_MEDIUMS, None: None}.items()
    is_valid_channel = reduce(
        or_,
        (
            source.eqNullSafe(source_name) & medium.eqNullSafe(medium_name)
            for source_name, medium_name in channels
        ),
    )

    is_valid_campaign = campaign.isNull()
    for medium_name, prefix in expected.CAMPAIGN_PREFIXES.items():
        matches_format = campaign.isNotNull() & campaign.rlike(
            rf"\A{prefix}{expected.CAMPAIGN_SUFFIX}\z"
        )
        is_valid_campaign = when(medium == medium_name, matches_format).otherwise(
            is_valid_campaign
        )

    rules = build_named_rules(
        referral=~col("referral_source").eqNullSafe(source),
        medium=~is_valid_channel,
        campaign=~is_valid_campaign,
    )
    return find_violations(sessions, ["session_id"], rules)
