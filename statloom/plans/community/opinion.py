"""Alerts for car models whose sentiment turns negative after an incident."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.plans.community.scores import store_scores
from statloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class AlertRule:
    """Settings for comparing the last ``recent_days`` with the preceding ``baseline_days``.

    Negative sentiment can lag its cause, so incidents use a lookback of ``incident_days``.
    """

    incident_days: int = 7
    recent_days: int = 3
    baseline_days: int = 14
    min_opinions: int = 3
    min_drop: float = 0.5


def compute_daily_sentiment(
    scored_posts: DataFrame, rule: AlertRule = AlertRule()
) -> DataFrame:
    """Compute recent and baseline sentiment for each model and day with posts.

    A post's sentiment ranges from -1 to 1. ``alert`` is true if an incident was reported within the
    lookback, and the recent window has at least ``min_opinions`` posts with sentiment, whose mean
    is negative and at least ``min_drop`` below the baseline. A missing baseline, as for a newly
    launched model, is treated as neutral.
    ``incident_post_id`` identifies one of the day's incident reports, for alert triage.
    """
    daily_stats = (
        scored_posts.dropna(subset=["model", "posted_at"])
        .withColumn("opinion", F.expr("try_divide(score, n_positive + n_negative)"))
        .groupBy("model", F.col("posted_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("n_posts"),
            F.count_if("incident").alias("n_incident_reports"),
            F.min(F.when(F.col("incident"), F.col("post_id"))).alias(
                "incident_post_id"
            ),
            F.count("opinion").alias("n_opinions"),
            F.sum("opinion").alias("total"),
        )
    )
    # After aggregation, each window partition has one row per day regardless of post volume.
    by_day = Window.partitionBy("model").orderBy(F.unix_date("day"))
    recent_window = by_day.rangeBetween(1 - rule.recent_days, 0)
    baseline_window = by_day.rangeBetween(
        1 - rule.recent_days - rule.baseline_days, -rule.recent_days
    )
    recent_sentiment, baseline_sentiment = (
        F.try_divide(F.sum("total").over(window), F.sum("n_opinions").over(window))
        for window in (recent_window, baseline_window)
    )
    should_alert = (
        (
            F.sum("n_incident_reports").over(
                by_day.rangeBetween(1 - rule.incident_days, 0)
            )
            > 0
        )
        & (F.sum("n_opinions").over(recent_window) >= rule.min_opinions)
        & (recent_sentiment < 0)
        & (F.zeroifnull(baseline_sentiment) - recent_sentiment >= rule.min_drop)
    )
    return daily_stats.withColumns(
        {
            "recent_opinion": recent_sentiment,
            "baseline_opinion": baseline_sentiment,
            "alert": should_alert.eqNullSafe(True),
        }
    ).drop("total")


def run_issue_alerts(
    warehouse: Warehouse,
    posts: DataFrame,
    lexicon: DataFrame,
    rule: AlertRule = AlertRule(),
) -> DataFrame:
    """Store the post scores, then store and return each model's daily sentiment."""
    scores = store_scores(warehouse, posts, lexicon)
    return warehouse.replace(
        "daily_model_opinion", compute_daily_sentiment(scores, rule)
    )
