"""Support insights: ticket backlog, resolution time and satisfaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from tillworks.functions.arithmetic import ratio
from tillworks.functions.labels import is_open_ticket
from tillworks.functions.times import seconds_between
from tillworks.quality.expectations import SCORE_RANGE


def support_performance(tickets: DataFrame) -> DataFrame:
    """Compute total and open tickets, average hours to resolve and average satisfaction by issue type and priority.

    Negative resolution times and out-of-range scores are excluded from the averages.
    """
    resolution_seconds = seconds_between("created_at", "resolved_at")
    valid_seconds = when(resolution_seconds >= 0, resolution_seconds)
    score = col("satisfaction_score")
    return tickets.groupBy("issue_type", "priority").agg(
        count("*").alias("ticket_count"),
        count_if(is_open_ticket()).alias("open_tickets"),
        ratio(F.sum(valid_seconds), 3600 * count(valid_seconds)).alias(
            "avg_hours_to_resolve"
        ),
        avg(when(score.between(*SCORE_RANGE), score)).alias("avg_satisfaction"),
    )
