"""Helpers for running vectorised code on size-bounded batches inside Spark tasks."""

from __future__ import annotations

import io
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchbook.llm.arrays import iter_bounded_slices
from branchbook.sources.files import write_bytes
from branchbook.sources.scratch import create_scratch_folder

# Process text in slices of this size for CPU cache locality.
SLICE_BYTES = 1 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_COUNTERS_PER_PAGE = 1 << 14


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    if not (shipped := _shipped_archives(spark.sparkContext)):
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = create_scratch_folder(spark, _PACKAGE_DIR.name)
        path = f"{folder}/{folder.rpartition('/')[2]}.zip"
        write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        shipped.append(path)


@cache
def _shipped_archives(context: SparkContext) -> list[str]:
    return []


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``func`` on slices of whole texts and expects one value per text."""
    ship_library(spark)

    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in _text_slices(texts, slice_bytes):
                yield func(texts[row_slice])

    return F.arrow_udf(process_texts, return_type)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Batch the rows by ``text`` size and map each batch to the columns returned by ``func``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(func(batch))
            for batch in slice_batches(batches, slice_bytes)
        )

    return map_batches(df, process_batches, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` after shipping this package to the executors."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches to bound the total ``text`` size per batch."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _text_slices(batch["text"], slice_bytes)
    )


def _text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Return size-bounded row slices. Tokenised texts are measured in tokens instead of bytes."""
    sizes = (
        pc.list_value_length(texts)
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    return iter_bounded_slices(sizes.fill_null(0).to_numpy(), slice_bytes)


def count_slots(
    df: DataFrame, get_slots: Callable[[pa.RecordBatch], np.ndarray], n_slots: int
) -> np.ndarray:
    """Count the occurrences of each slot index returned by ``get_slots``. Requires a ``text`` column.

    Each task pre-aggregates its counts and shuffles them as compressed pages, so frequent slots cause no skew. The
    result always has length ``n_slots``.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_slots, np.int64)
        for batch in slice_batches(batches):
            np.add.at(counts, get_slots(batch), 1)
        yield _pack_pages(counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _pack_pages(_sum_pages(batches, n_slots))

    schema = "first_slot BIGINT, counts BINARY"
    pages = map_batches(
        map_batches(df, count_partition, schema).repartition("first_slot"),
        merge_counts,
        schema,
    )
    return _sum_pages(pages.toArrow().to_batches(), n_slots)


def _pack_pages(counts: np.ndarray) -> pa.RecordBatch:
    pages = {
        start: counts[start : start + _COUNTERS_PER_PAGE]
        for start in range(0, len(counts), _COUNTERS_PER_PAGE)
    }
    packed = {
        start: zlib.compress(page, 1) for start, page in pages.items() if page.any()
    }
    return pa.record_batch(
        {
            "first_slot": pa.array(list(packed), pa.int64()),
            "counts": pa.array(list(packed.values()), pa.binary()),
        }
    )


def _sum_pages(batches: Iterator[pa.RecordBatch], n_slots: int) -> np.ndarray:
    counts = np.zeros(n_slots, np.int64)
    for batch in batches:
        for start, page in zip(batch["first_slot"].to_pylist(), batch["counts"]):
            counts[start : start + _COUNTERS_PER_PAGE] += np.frombuffer(
                zlib.decompress(page.as_py()), np.int64
            )
    return counts
