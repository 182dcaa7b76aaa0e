"""Baseline hourly fact counts per root, for forecasting and anomaly detection.

Hours are comparable if they share the hour of day and the day type (working day or weekend). Medians keep
the baseline robust to outages and spikes.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchbook.functions.times import (
    HOUR_COLUMN,
    hour_sequence,
    is_weekend,
    start_of_day,
    timestamp_sql,
    timestamp_list_sql,
)
from branchbook.operators.lookup import aggregate_with_lookup
from branchbook.sources.checkpoints import MeasuredFrame, checkpoint

# An hour is anomalous if its count is more than this many Poisson standard deviations from the baseline.
_ANOMALY_THRESHOLD = 4
# Percentiles require integer weights. This scales the most recent day's weight; the minimum weight is 1.
_WEIGHT_SCALE = 1_000_000


def hourly_volumes(facts: DataFrame, roots: MeasuredFrame) -> DataFrame:
    """Count facts per root and hour as ``n_rows``. Hours without facts are omitted."""
    return aggregate_with_lookup(
        facts.selectExpr("pk", HOUR_COLUMN, "1L AS n_rows"),
        roots,
        ["root_pk", HOUR_COLUMN],
        {"n_rows": F.sum},
    )


def detect_volume_anomalies(
    facts: DataFrame, roots: MeasuredFrame, end: datetime, n_hours: int
) -> DataFrame:
    """Classify each active root's hourly counts before ``end`` as normal, low or high against their baseline."""
    start = end - timedelta(hours=n_hours)
    facts_in_range = facts.where(
        f"event_time >= {timestamp_sql(start)} AND event_time < {timestamp_sql(end)}"
    )
    volumes = checkpoint(hourly_volumes(facts_in_range, roots))
    baseline_window = Window.partitionBy(
        "root_pk", F.hour(HOUR_COLUMN), is_weekend(HOUR_COLUMN)
    )
    verdict = f"""CASE WHEN pow(n_rows - usual_rows, 2) <= {_ANOMALY_THRESHOLD**2} * (usual_rows + 1) THEN 'normal'
                       WHEN n_rows < usual_rows THEN 'low' ELSE 'high' END AS verdict"""
    hours = _fill_missing_hours(volumes.rows, volumes, start, n_hours)
    return hours.withColumn(
        "usual_rows", F.median("n_rows").over(baseline_window)
    ).selectExpr("*", verdict)


def forecast_volumes(
    facts: DataFrame,
    roots: MeasuredFrame,
    start_date: date,
    n_hours: int,
    half_life_days: float = 14,
) -> DataFrame:
    """Return hourly ``forecast_rows`` and ``actual_rows`` from ``start_date`` for each root with earlier facts.

    The forecast starts at midnight and averages the three quartiles of comparable hours on all earlier days. Weights
    halve for every ``half_life_days`` before the most recent day, so a sparse backfill does not bias the forecast
    down. Days with no data in the entire feed are excluded, and a day type with no history falls back to the other.
    """
    start = start_of_day(start_date)
    is_past = f"{HOUR_COLUMN} < {timestamp_sql(start)}"
    volumes = checkpoint(
        hourly_volumes(facts, roots),
        feed_days=f"collect_set(IF({is_past}, date({HOUR_COLUMN}), NULL))",
    )
    history = volumes.rows.where(is_past)
    feed_days = volumes.figures["feed_days"] or [start_date]
    training = (
        history.select("root_pk")
        .distinct()
        .withColumn("day", F.expr(f"explode(array({timestamp_list_sql(feed_days)}))"))
        .withColumn(
            HOUR_COLUMN,
            F.expr(
                "explode(transform(sequence(0, 23), n -> timestampadd(HOUR, n, day)))"
            ),
        )
        .join(volumes.for_join(), ["root_pk", HOUR_COLUMN], "left")
    )
    weight_expr = f"1 + bigint({_WEIGHT_SCALE} * pow(0.5, datediff('{max(feed_days)}', day) / {half_life_days}))"
    quartiles_expr = "percentile(coalesce(n_rows, 0), array(0.25, 0.5, 0.75), weight)"
    seasonal_baselines = (
        training.withColumn("weight", F.expr(weight_expr))
        .withColumns(
            {"hour_of_day": F.hour(HOUR_COLUMN), "is_weekend": is_weekend(HOUR_COLUMN)}
        )
        .groupBy("root_pk", "hour_of_day")
        .agg(
            F.expr(f"{quartiles_expr} FILTER (WHERE is_weekend) AS weekend"),
            F.expr(f"{quartiles_expr} FILTER (WHERE NOT is_weekend) AS working_day"),
        )
    )
    baseline_expr = (
        "coalesce(IF(is_weekend, weekend, working_day), weekend, working_day, array())"
    )
    return (
        _fill_missing_hours(history, volumes, start, n_hours)
        .withColumns(
            {"hour_of_day": F.hour(HOUR_COLUMN), "is_weekend": is_weekend(HOUR_COLUMN)}
        )
        .join(seasonal_baselines, ["root_pk", "hour_of_day"], "left")
        .selectExpr(
            "root_pk",
            HOUR_COLUMN,
            "n_rows AS actual_rows",
            f"aggregate({baseline_expr}, 0D, (so_far, quartile) -> so_far + quartile / 3) AS forecast_rows",
        )
    )


def _fill_missing_hours(
    roots: DataFrame, volumes: MeasuredFrame, start: datetime, n_hours: int
) -> DataFrame:
    """Return consecutive hours for each root in ``roots``, filling ``n_rows`` with 0 for hours without facts."""
    hours = (
        roots.select("root_pk")
        .distinct()
        .withColumn(HOUR_COLUMN, F.explode(hour_sequence(start, n_hours)))
    )
    return hours.join(volumes.for_join(), ["root_pk", HOUR_COLUMN], "left").fillna(
        0, "n_rows"
    )
