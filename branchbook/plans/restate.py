"""Apply source restatements, either as hourly partition overwrites or as row-level upserts.

A delivery is a batch of rows that share a ``load_time``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchbook.functions.times import HOUR_COLUMN, timestamp_sql
from branchbook.sources.checkpoints import MeasuredFrame, checkpoint
from branchbook.sources.tables import Table, collect_distinct_values


def overwrite_deliveries(table: Table, deliveries: DataFrame) -> None:
    """Write the deliveries oldest first. Each overwrites only the partitions it has rows for."""
    for load_time in collect_distinct_values(deliveries, "load_time"):
        table.overwrite(deliveries.where(f"load_time = {timestamp_sql(load_time)}"))


def get_latest_deliveries(deliveries: DataFrame) -> MeasuredFrame:
    """Return the latest ``load_time`` for each hour, with the distinct hours in ``figures["hours"]``."""
    latest_df = deliveries.groupBy(HOUR_COLUMN).agg(
        F.expr("max(load_time) AS load_time")
    )
    return checkpoint(latest_df, hours=f"collect_set({HOUR_COLUMN})")


def replace_restated_hours(table: Table, restatements: DataFrame) -> list[datetime]:
    """Replace each restated partition with its latest delivery, and return the restated hours.

    Rows with a null ``pk`` mark their hour as restated but are not written. If the latest delivery has only
    null keys, the partition is dropped, whereas a plain overwrite would leave its old rows in place.
    """
    latest_deliveries = get_latest_deliveries(restatements)
    replacement_df = restatements.where("pk IS NOT NULL").join(
        latest_deliveries.for_join(), [HOUR_COLUMN, "load_time"], "left_semi"
    )
    table.rebuild(latest_deliveries.figures["hours"], replacement_df)
    return latest_deliveries.figures["hours"]


def get_latest_versions(facts: DataFrame) -> DataFrame:
    """Deduplicate on ``pk`` and ``event_time``, keeping the row with the latest ``load_time``.

    Ties are broken by the largest ``notional`` (NaN highest, null lowest). A single range repartition by time
    serves both the window and the partitioned write, which can therefore skip ``balance``.
    """
    key_columns = [HOUR_COLUMN, "event_time", "pk"]
    dedup_window = Window.partitionBy(key_columns).orderBy(
        F.desc("load_time"), F.desc("notional")
    )
    ranked_df = facts.repartitionByRange(*key_columns).withColumn(
        "_rank", F.row_number().over(dedup_window)
    )
    return ranked_df.where("_rank = 1").drop("_rank")


def upsert(table: Table, corrections: DataFrame) -> None:
    """Insert new facts and update existing ones, rewriting only the partitions that have corrections.

    The highest-ranked version of each fact is kept, so the merge is idempotent and order-independent.
    """
    hours = collect_distinct_values(corrections, HOUR_COLUMN)
    table.rewrite(
        hours,
        lambda existing_df: get_latest_versions(existing_df.unionByName(corrections)),
        balance=False,
    )
