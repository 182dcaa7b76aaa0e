"""Models trained on the joined facts before a cutoff date and applied to the facts after it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchbook.functions.amounts import finite_notional
from branchbook.functions.times import days_late, start_of_day, timestamp_sql
from branchbook.models import profiles, volume
from branchbook.models.amounts import estimate_typical_amounts
from branchbook.models.lateness import LatenessModel
from branchbook.operators.lookup import join_lookup
from branchbook.queries import shared_sql as sql
from branchbook.queries.dataset import RUN_DATE, Dataset

CUTOFF = date(2024, 2, 8)
_IS_PAST = f"event_time < {timestamp_sql(CUTOFF)}"


def forecast_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual fact counts per root for the 48 hours from the cutoff, for capacity planning."""
    data = Dataset(spark, folder)
    return volume.forecast_volumes(data.clean_facts(), data.roots(), CUTOFF, n_hours=48)


def flag_unusual_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Flag anomalously low or high hourly volumes per root in the two weeks before the run date."""
    data = Dataset(spark, folder)
    return volume.detect_volume_anomalies(
        data.clean_facts(), data.roots(), start_of_day(RUN_DATE), n_hours=14 * 24
    )


FLAG_UNUSUAL_HOURS_SQL = f"""
WITH RECURSIVE {sql.JOINED_CTE},
watched AS (FROM joined WHERE event_time >= '2024-01-27' AND event_time < '2024-02-10'),
hours AS (
    SELECT root_pk, unnest(range(TIMESTAMP '2024-01-27', TIMESTAMP '2024-02-10', INTERVAL 1 HOUR)) AS partition_time
    FROM (SELECT DISTINCT root_pk FROM watched)),
counts AS (
    SELECT root_pk, partition_time, count(pk) AS n_rows
    FROM hours LEFT JOIN watched USING (root_pk, partition_time) GROUP BY ALL)
SELECT *, median(n_rows) OVER (PARTITION BY root_pk, hour(partition_time), isodow(partition_time) > 5) AS usual_rows,
    CASE WHEN (n_rows - usual_rows) ** 2 <= 16 * (usual_rows + 1) THEN 'normal'
         WHEN n_rows < usual_rows THEN 'low' ELSE 'high' END AS verdict
FROM counts"""


def predict_late_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Score the joined facts from the cutoff onward with a lateness model trained on earlier facts.

    ``late`` is the actual label and ``risk`` is the prediction.
    """
    data = Dataset(spark, folder)
    facts = data.clean_facts()
    model = LatenessModel.fit(facts.where(_IS_PAST), data["nodes"])
    holdout_facts = facts.where(f"NOT {_IS_PAST}")
    return model.score(
        holdout_facts.select(
            "pk", "notional", "event_time", (days_late() > 0).alias("late")
        )
    )


def expected_notional(spark: SparkSession, folder: str) -> DataFrame:
    """Add the location's typical amount to each joined fact that is on or after the cutoff or has no finite amount."""
    data = Dataset(spark, folder)
    facts = data.clean_facts().select("pk", "notional", "event_time")
    facts_to_score = facts.where(~F.expr(_IS_PAST) | finite_notional().isNull())
    return join_lookup(
        facts_to_score, estimate_typical_amounts(facts.where(_IS_PAST), data["nodes"])
    )


def cluster_activity_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Group locations with at least 24 facts into four clusters by their hour-of-day activity."""
    data = Dataset(spark, folder)
    location_profiles = profiles.activity_profiles(
        data.clean_facts(), data.roots().select("pk"), min_rows=24
    )
    return profiles.cluster_profiles(location_profiles, n_clusters=4, seed=0)
