"""Incremental refresh of the joined table, rebuilding only the affected hourly partitions.

Partitions are overwritten in full, so each rebuild covers all clean facts for that hour, not just the new ones.
This also makes every refresh idempotent. The clean facts are partitioned by hour as well, so a rebuild reads
only the matching source partitions.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from branchbook.functions.hashes import checksum
from branchbook.functions.merges import merge_aggregates
from branchbook.functions.times import HOUR_COLUMN, DateRange
from branchbook.operators.lookup import join_lookup
from branchbook.operators.rules import filter_date_range
from branchbook.sources.checkpoints import MeasuredFrame, checkpoint
from branchbook.sources.schemas import has_column, get_column_names
from branchbook.sources.tables import Table, collect_distinct_values


def refresh_affected_partitions(
    table: Table, facts: Table, new_facts: DataFrame, locations: MeasuredFrame
) -> list[datetime]:
    """Rebuild the partitions where ``new_facts`` has a key in ``locations``, and return their hours.

    ``facts`` must contain all clean facts, including the new ones.
    """
    hours = _find_hours_with_keys(new_facts, locations, table.partition_column)
    table.overwrite(join_lookup(facts.read_partitions(hours), locations))
    return hours


def backfill(
    table: Table, facts: DataFrame, locations: MeasuredFrame, period: DateRange
) -> None:
    """Rerun the join for a date range. Partitions with no output rows are left unchanged."""
    table.overwrite(join_lookup(filter_date_range(facts, period), locations))


def refresh_for_tree_change(
    table: Table,
    facts: Table,
    old_locations: MeasuredFrame,
    new_locations: MeasuredFrame,
) -> list[datetime]:
    """Update a joined table from ``old_locations`` to ``new_locations``, and return the rebuilt hours.

    Partitions that end up empty are dropped.
    """
    changed_keys = find_changed_keys(old_locations, new_locations)
    hours = find_affected_hours(facts.read(), changed_keys, table.partition_column)
    table.rebuild(
        hours,
        rejoin_hours(table, facts, hours, new_locations, changed_keys),
        balance=False,
    )
    return hours


def find_changed_keys(old: MeasuredFrame, new: MeasuredFrame) -> MeasuredFrame:
    """Return keys whose location changed or that are reachable in only one tree. May contain duplicates."""
    deltas = old.rows.selectExpr("*", "-1 AS _change").unionByName(
        new.rows.selectExpr("*", "1 AS _change")
    )
    return checkpoint(
        merge_aggregates(deltas, new.rows.columns, {"_change": F.sum})
        .where("_change != 0")
        .select("pk")
    )


def find_affected_hours(
    facts: DataFrame, changed_keys: MeasuredFrame, hour_column: str = HOUR_COLUMN
) -> list[datetime]:
    """Return the hours containing a fact with a changed key. Reads only the key and hour columns."""
    return (
        _find_hours_with_keys(facts, changed_keys, hour_column)
        if changed_keys.max_rows
        else []
    )


def rejoin_hours(
    table: Table,
    facts: Table,
    hours: Collection[datetime],
    locations: MeasuredFrame,
    changed_keys: MeasuredFrame | None = None,
) -> DataFrame:
    """Join all facts in ``hours`` to ``locations``, clustered by hour so that the write can skip ``balance``.

    If ``locations`` is too large to broadcast, the facts are shuffled twice: by join key, then by hour. If it differs
    from the locations in ``table`` by only a few ``changed_keys``, the stored rows of the other keys are reused to
    avoid both shuffles. Stale partitions, e.g. after late-arriving facts or an interrupted write, are still
    rejoined in full.
    """
    if locations.fits_broadcast:
        return join_lookup(facts.read_partitions(hours), locations)

    def recompute_partitions(target_hours: Collection[datetime]) -> DataFrame:
        joined_df = join_lookup(facts.read_partitions(target_hours), locations).select(
            get_column_names(table.columns)
        )
        return joined_df.hint("rebalance", table.partition_column)

    if not hours or changed_keys is None or not changed_keys.fits_broadcast:
        return recompute_partitions(hours)
    changed_locations = checkpoint(
        join_lookup(locations.rows, changed_keys, how="left_semi")
    )
    up_to_date_hours = (
        _find_up_to_date_hours(table, facts, hours, locations, changed_keys)
        if changed_locations.fits_broadcast
        else set()
    )
    if not up_to_date_hours:
        return recompute_partitions(hours)
    unchanged_df = join_lookup(
        table.read_partitions(up_to_date_hours), changed_keys, how="left_anti"
    )
    merged_df = unchanged_df.unionByName(
        join_lookup(facts.read_partitions(up_to_date_hours), changed_locations).select(
            unchanged_df.columns
        )
    )
    return (
        merged_df.unionByName(recompute_partitions(stale_hours))
        if (stale_hours := set(hours) - up_to_date_hours)
        else merged_df
    )


def _find_up_to_date_hours(
    table: Table,
    facts: Table,
    hours: Collection[datetime],
    locations: MeasuredFrame,
    changed_keys: MeasuredFrame,
) -> set[datetime]:
    """Return the hours whose stored and source checksums match, ignoring changed keys and unmatched source facts.

    Returns an empty set if the comparison would require shuffling the facts.
    """
    table.recover()
    source_df = facts.read_partitions(hours)
    unmatched_keys = checkpoint(
        source_df.select("pk").distinct().join(locations.rows, "pk", "left_anti")
    )
    if not unmatched_keys.fits_broadcast:
        return set()
    checksum_expr = F.expr(
        checksum(
            [
                name
                for name in get_column_names(table.columns)
                if has_column(facts.columns, name)
            ]
        )
    )

    def collect_checksums(df: DataFrame) -> set[Row]:
        return set(
            join_lookup(df, changed_keys, how="left_anti")
            .groupBy(table.partition_column)
            .agg(checksum_expr)
            .collect()
        )

    mismatches = collect_checksums(table.read_partitions(hours)) ^ collect_checksums(
        join_lookup(source_df, unmatched_keys, how="left_anti")
    )
    return set(hours) - {hour for hour, _ in mismatches}


def _find_hours_with_keys(
    facts: DataFrame, keys: MeasuredFrame, hour_column: str
) -> list[datetime]:
    return collect_distinct_values(
        join_lookup(
            facts.select("pk", hour_column), keys.select("pk"), how="left_semi"
        ),
        hour_column,
    )
