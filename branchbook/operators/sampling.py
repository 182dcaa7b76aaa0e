"""Deterministic stratified sampling with a fixed sample size per stratum.

All randomness comes from hashing row values, so a sample depends on the seed but not on file layout
or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchbook.functions.hashes import row_hash
from branchbook.operators.lookup import join_lookup
from branchbook.sources.checkpoints import checkpoint

_BUCKETS_PER_DRAW = 50


def sample_per_stratum(
    df: DataFrame, strata: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum (all if it has fewer) and add its row count as ``n_stratum``.

    Every row, including each duplicate, is equally likely to be selected. The first pass counts rows per hash
    bucket and draws a quota for each bucket. The second pass shuffles only the rows of the few selected buckets.
    The ``strata`` columns must not be null.
    """
    bucket_key = [*strata, "_bucket"]
    bucketed_df = df.selectExpr(
        "*",
        f"pmod({row_hash(df.columns, seed)}, {sample_size * _BUCKETS_PER_DRAW}) AS _bucket",
    )
    counts_df = _count_duplicates(bucketed_df.select(bucket_key))
    counts_df = counts_df.withColumn(
        "n_stratum", F.sum("_copies").over(Window.partitionBy(*strata))
    )
    quotas_df = (
        _sample_per_group(counts_df, strata, sample_size, seed)
        .groupBy(*bucket_key, "n_stratum")
        .agg(F.expr("count(*) AS _share"))
    )

    candidates_df = _count_duplicates(
        join_lookup(bucketed_df, checkpoint(quotas_df), bucket_key)
    )
    return (
        _sample_per_group(candidates_df, bucket_key, sample_size, seed)
        .where("_place <= _share")
        .select(*df.columns, "n_stratum")
    )


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(df.columns).agg(F.expr("count(*) AS _copies"))


def _sample_per_group(
    df: DataFrame, group_by: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows per group, ranked by ``_place``. Each input row counts ``_copies`` times.

    Each copy gets an exponentially distributed priority. The lowest priorities among n copies are generated directly
    as sums of spacings (Renyi, 1953), so a row with millions of copies is as cheap as any other.
    """
    uniform_sql = f"(shiftrightunsigned({row_hash([*df.columns, '_copy'], seed)}, 11) + 1) / {2**53}D"
    spacing = F.expr(f"-ln({uniform_sql}) / (_copies - _copy + 1)")

    def select_lowest_priorities(copies_df: DataFrame, priority: Column) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group_by).orderBy("_priority"))
        return (
            copies_df.withColumn("_priority", priority)
            .withColumn("_place", rank)
            .where(f"_place <= {sample_size}")
        )

    # Prune before exploding: a row can be sampled only if its first copy ranks among the lowest first copies.
    candidates_df = select_lowest_priorities(df.selectExpr("*", "1L AS _copy"), spacing)
    exploded_df = candidates_df.withColumn(
        "_copy", F.expr(f"explode(sequence(1L, least(_copies, {sample_size})))")
    )
    return select_lowest_priorities(
        exploded_df,
        F.sum(spacing).over(Window.partitionBy(df.columns).orderBy("_copy")),
    )
