"""Spark settings for tests on a few hundred rows, where task startup overhead dominates the runtime."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from branchbook.session import override_settings


@pytest.fixture(autouse=True)
def narrow_shuffles(spark: SparkSession) -> Iterator[None]:
    with override_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
