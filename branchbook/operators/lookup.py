"""Skew-aware joins between a large DataFrame and a node lookup table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchbook.functions.hashes import salt_hash
from branchbook.functions.merges import MergeAggregations, merge_aggregates
from branchbook.session import get_broadcast_limit, get_shuffle_partitions
from branchbook.sources.checkpoints import MeasuredFrame, checkpoint

# Fraction of rows sampled to detect hot keys. It affects only the query plan, never the result.
_PROFILE_SAMPLE_FRACTION = 0.01


def join_lookup(
    rows: DataFrame,
    lookup: MeasuredFrame,
    on: Sequence[str] = ("pk",),
    how: str = "inner",
    spread_by: Sequence[str] = ("event_time",),
    hot_keys: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Join ``rows`` (inner, left, semi or anti) to a lookup table that has few rows per key.

    If the lookup's measured size allows, it is broadcast to avoid a shuffle. Otherwise both sides are
    shuffled, and each hot key is salted across a number of tasks proportional to its share of the rows.

    The salt is derived from the ``spread_by`` columns to preserve predicate pushdown and column pruning. Rows that
    match on all of these get the same salt and rely on Spark's own skew join handling. If any of these columns is
    missing, the whole row is hashed. A multi-step job can pass ``hot_keys`` to detect hot keys only once.
    """
    if lookup.fits_broadcast:
        return rows.join(F.broadcast(lookup.rows), list(on), how)
    hash_expr = (
        F.xxhash64(*spread_by)
        if set(spread_by) <= set(map(str.lower, rows.columns))
        else salt_hash(rows)
    )
    return _salted_join(
        rows,
        lookup,
        list(on),
        how,
        hash_expr,
        hot_keys() if hot_keys else find_hot_keys(rows, on),
    )


def aggregate_with_lookup(
    metrics_df: DataFrame,
    lookup: MeasuredFrame,
    group_by: Sequence[str],
    merges: MergeAggregations,
) -> DataFrame:
    """Join the metrics to the lookup on ``pk`` and aggregate them, grouping by columns from either side.

    If the lookup is broadcast, only each task's partial aggregates are shuffled. Otherwise the metrics are
    pre-aggregated per key, which reduces a hot key to a few rows before the join.
    """
    if lookup.fits_broadcast:
        return merge_aggregates(join_lookup(metrics_df, lookup), group_by, merges)
    per_key_df = merge_aggregates(
        metrics_df,
        ["pk", *[name for name in group_by if name in metrics_df.columns]],
        merges,
    )
    return merge_aggregates(per_key_df.join(lookup.rows, "pk"), group_by, merges)


def _salted_join(
    rows: DataFrame,
    lookup: MeasuredFrame,
    on: list[str],
    how: str,
    hash_expr: Column,
    hot_keys: DataFrame,
) -> DataFrame:
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    hot_keys = F.broadcast(hot_keys)
    # Null join keys never match, so an outer join can send those rows to any partition.
    has_null_key = " OR ".join(f"`{key}` IS NULL" for key in on)
    row_salt = F.pmod(
        hash_expr,
        F.expr(f"IF({has_null_key}, {2 * n_partitions}, coalesce(_n_salts, 1))"),
    )
    all_salts = F.expr("explode(sequence(0L, coalesce(_n_salts, 1) - 1))")
    salted_df = (
        rows.join(hot_keys, on, "left").withColumn("_salt", row_salt).drop("_n_salts")
    )
    replicated_df = (
        lookup.rows.join(hot_keys, on, "left")
        .withColumn("_salt", all_salts)
        .drop("_n_salts")
    )
    if lookup.max_bytes <= n_partitions * get_broadcast_limit(rows.sparkSession):
        # Each lookup partition fits in memory, so use a shuffle hash join to avoid sorting the large side.
        replicated_df = replicated_df.hint("shuffle_hash")
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def find_hot_keys(rows: DataFrame, on: Sequence[str] = ("pk",)) -> DataFrame:
    """Return ``_n_salts`` for keys larger than half an average shuffle partition (under two keys per partition)."""
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    counts = checkpoint(
        rows.select(*on).sample(_PROFILE_SAMPLE_FRACTION, seed=0).groupBy(*on).count(),
        total="sum(count)",
    )
    n_salts_sql = (
        f"ceil(count * {2 * n_partitions} / {counts.figures['total'] or 1}) AS _n_salts"
    )
    return counts.rows.selectExpr(*on, n_salts_sql).where("_n_salts > 1")
