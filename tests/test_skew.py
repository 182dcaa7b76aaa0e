"""Joins, aggregations and writes stay correct and spread work across tasks when one key holds a third of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from branchbook.operators.lookup import join_lookup, aggregate_with_lookup
from branchbook.operators.running import with_running_sum
from branchbook.session import BROADCAST_LIMIT_SETTING, override_settings
from branchbook.sources.checkpoints import checkpoint
from branchbook.sources.tables import PartitionedTable
from tests.building import list_data_files
from tests.comparing import assert_rows_equal, get_physical_plan, collect_rows

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_skewed_df(spark, num_rows=60_000):
    """Create a DataFrame in which a third of the rows are exact duplicates with key 0 and a few have a null key."""
    return spark.range(num_rows, numPartitions=24).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 > 1 THEN id % 500 END AS pk",
        "IF(id % 3 = 0, 0, id) AS n",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how):
    df = create_skewed_df(spark, 9_000)
    nodes_df = spark.range(500).selectExpr("id % 400 AS pk", "id AS name")
    assert_rows_equal(
        join_lookup(df, checkpoint(nodes_df), how=how),
        collect_rows(df.join(nodes_df, "pk", how)),
    )


def test_salted_join_splits_hot_key_across_tasks(spark, no_broadcast):
    with override_settings(spark, NO_COALESCING):
        joined_df = join_lookup(
            create_skewed_df(spark), checkpoint(spark.range(500).toDF("pk"))
        )
        with_task_df = joined_df.withColumn("task", F.spark_partition_id())
        rows_per_task = [
            count
            for _, count in collect_rows(
                with_task_df.where("pk = 0").groupBy("task").count()
            )
        ]
    assert sum(rows_per_task) == 20_000
    assert max(rows_per_task) <= 10_000


def test_aggregate_with_lookup_matches_join_then_aggregate(spark, either_join):
    df = create_skewed_df(spark, 9_000).selectExpr(
        "*", "n % 2 AS parity", "n AS highest"
    )
    nodes_df = spark.range(400).selectExpr("id AS pk", "id % 7 AS root_pk")
    actual_df = aggregate_with_lookup(
        df, checkpoint(nodes_df), ["root_pk", "parity"], {"n": F.sum, "highest": F.max}
    )
    assert_rows_equal(
        actual_df,
        collect_rows(
            df.join(nodes_df, "pk")
            .groupBy("root_pk", "parity")
            .agg(F.sum("n"), F.max("highest"))
        ),
    )


def test_lookup_is_broadcast_only_when_measured_size_is_below_threshold(spark):
    small_df = checkpoint(
        spark.range(500).selectExpr("id AS pk", "array('a') AS names")
    )
    large_df = checkpoint(
        spark.range(500).selectExpr("id AS pk", "array(repeat('a', 1000)) AS names")
    )
    with override_settings(spark, {BROADCAST_LIMIT_SETTING: "100000"}):
        assert "_salt" not in get_physical_plan(
            join_lookup(create_skewed_df(spark), small_df)
        )
        assert "_salt" in get_physical_plan(
            join_lookup(create_skewed_df(spark), large_df)
        )


def test_running_sum_across_blocks_matches_window_sum(spark):
    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 50 END AS g", "-id AS o", "id AS v"
    )
    with override_settings(spark, NO_COALESCING):
        actual_df = with_running_sum(df, "s", value="v", group="g", order="o")
    assert_rows_equal(
        actual_df,
        collect_rows(
            df.withColumn("s", F.sum("v").over(Window.partitionBy("g").orderBy("o")))
        ),
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), [("n", "BIGINT"), ("day", "BIGINT")], "day"
    )
    df = spark.range(60_000, numPartitions=24).selectExpr(
        "xxhash64(id) AS n", "IF(id % 3 = 0, 0, id % 20) AS day"
    )
    with override_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        table.overwrite(df)
    assert len(list_data_files(tmp_path)["0"]) > 1
    assert table.read().count() == 60_000
