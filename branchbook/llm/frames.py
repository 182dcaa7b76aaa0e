"""DataFrame helpers shared by the corpus operators.

Each operator projects its input to internal column names and joins its results back at the end. Other input columns
can therefore have any name, and pass through unless a result column overwrites them.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchbook.sources.checkpoints import MeasuredFrame, checkpoint_as_table


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to a lowercase ``candidate`` until it matches no existing column, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def evaluate_once(**expressions: Column) -> Column:
    """Wrap named expressions for a ``select`` so that each is evaluated once per row.

    Spark would otherwise inline an expensive expression into every filter, loop or lambda that references it.
    """
    return F.inline(
        F.array(F.struct(*[expr.alias(name) for name, expr in expressions.items()]))
    )


def row_key(id_column: str, text_column: str) -> Column:
    """Build a non-null composite key from a row's id and text hash."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def join_results(
    df: DataFrame,
    join_key: Column,
    results: MeasuredFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results`` on ``join_key`` and set the columns returned by ``build_columns``.

    ``build_columns`` receives the matching result row as a struct, or null if there is no match. Results that are
    small enough are broadcast to avoid shuffling the texts. Otherwise ``df`` is shuffled once.
    """
    key_col = unique_column_name(df, "key")
    result_col = unique_column_name(df, "found")
    result_struct = F.struct(*[name for name in results.rows.columns if name != "key"])
    lookup = results.rows.select(
        F.col("key").alias(key_col), result_struct.alias(result_col)
    )
    joined = df.withColumn(key_col, join_key).join(
        F.broadcast(lookup) if results.fits_broadcast else lookup, key_col, "left"
    )
    return joined.withColumns(dict(build_columns(F.col(result_col)))).drop(
        key_col, result_col
    )


def checkpoint_after_cleanup(df: DataFrame, **metrics: str) -> MeasuredFrame:
    """Trigger GC to release earlier shuffle files, then checkpoint the result of a large shuffle to shared storage.

    Spark deletes shuffle files only once the JVM garbage-collects the plan that created them, which can take half
    an hour.
    """
    gc.collect()
    df.sparkSession._jvm.System.gc()
    return checkpoint_as_table(df, **metrics)
