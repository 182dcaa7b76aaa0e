"""Tests for stored tables, exports, snapshots and checkpoints."""

from __future__ import annotations

import random
from datetime import date
from math import inf, nan
from pathlib import Path
from types import SimpleNamespace

import pytest

from branchbook.errors import CheckpointDirError
from branchbook.functions.times import HOUR_COLUMN, DateRange
from branchbook.session import run_concurrently, override_settings
from branchbook.sources import snapshots, tables
from branchbook.sources.checkpoints import checkpoint
from branchbook.sources.exports import read_export, write_export
from branchbook.sources.files import list_names, move
from branchbook.sources.layers import LayeredTable
from branchbook.sources.schemas import (
    JOINED_FACT_SCHEMA,
    TREE_SCHEMA,
    VALID_FACT_SCHEMA,
)
from branchbook.sources.scratch import create_scratch_folder, get_scratch_root
from branchbook.sources.snapshots import SnapshotTable
from branchbook.sources.staging import stage_update
from branchbook.sources.tables import PartitionedTable, UnpartitionedTable
from tests.building import LOCATIONS, ts, clean_facts, list_data_files, create_df
from tests.comparing import assert_rows_equal, collect_rows

FEBRUARY = DateRange(date(2024, 2, 1), date(2024, 2, 10))
ONE = "2024-02-01 01:00:00"
TWO = "2024-02-02 00:00:00"
THREE = "2024-02-02 01:00:00"


def collect_keys(df):
    return sorted(pk for (pk,) in collect_rows(df.select("pk")))


@pytest.fixture
def table(spark, tmp_path):
    fact_table = PartitionedTable(
        spark, str(tmp_path / "facts, by hour"), VALID_FACT_SCHEMA
    )
    fact_table.overwrite(
        clean_facts(spark, (1, 1.0, ONE), (2, 1.0, TWO), (3, 1.0, THREE))
    )
    return fact_table


def test_overwrite_replaces_only_affected_partitions(spark, table):
    files_before = list_data_files(table.path)
    table.overwrite(clean_facts(spark, (9, 1.0, TWO)))
    table.overwrite(clean_facts(spark))
    assert collect_keys(table.read()) == [1, 3, 9]
    assert [
        hour
        for hour, files in sorted(list_data_files(table.path).items())
        if files == files_before[hour]
    ] == [ONE, THREE]


def test_rebuild_drops_empty_partitions(spark, table):
    files_before = list_data_files(table.path)
    with override_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        table.rebuild(
            [ts(ONE), ts(TWO), ts("2024-02-05")], clean_facts(spark, (9, 1.0, TWO))
        )
    assert collect_keys(table.read()) == [3, 9]
    assert sorted(table.folders()) == [ts(TWO), ts(THREE)]
    assert list_data_files(table.path)[THREE] == files_before[THREE]


def test_rebuild_can_drop_all_partitions(spark, table):
    table.rebuild(table.folders(), table.read().where("pk < 0"))
    assert (table.folders(), table.read().count()) == ({}, 0)


def test_read_range_prunes_partitions(table):
    df = table.read_range(DateRange(date(2024, 2, 1), date(2024, 2, 2)))
    assert (collect_keys(df), len(df.inputFiles())) == ([1, 2], 2)
    assert (
        table.read_range(DateRange(date(2017, 1, 1), date(2017, 1, 2))).schema
        == df.schema
    )


def test_unpartitioned_table_replace_overwrites_all_rows(spark, tmp_path):
    tree_table = UnpartitionedTable(spark, str(tmp_path / "tree"), TREE_SCHEMA)
    for rows in ([(1, None, "a"), (2, 1, None)], [(2, None, "")], []):
        tree_table.replace(create_df(spark, rows, "nodes"))
        assert_rows_equal(tree_table.read(), rows)


def test_export_round_trip_preserves_special_characters_and_extreme_amounts(
    spark, tmp_path
):
    rng = random.Random(0)
    texts = [
        *LOCATIONS,
        *[
            "".join(rng.choices(' a,"\\\n\r\t#\0﻿é', k=rng.randint(1, 6)))
            for _ in range(3000)
        ],
    ]
    amounts = [None, nan, inf, -inf, 2.0**-149, 2.0**127, 1234.5]
    rows = [
        (pk, amounts[pk % 7], ts("2024-02-01 01:02:03.456789"), ts(ONE), text)
        for pk, text in enumerate(texts)
    ]
    ddl = f"pk BIGINT, notional FLOAT, event_time TIMESTAMP_NTZ, {HOUR_COLUMN} TIMESTAMP_NTZ, location STRING"
    for _ in range(2):
        write_export(create_df(spark, rows, ddl), str(tmp_path), HOUR_COLUMN)
    expected = [
        (pk, amount, ts("2024-02-01 01:02:03.456"), hour, text or None)
        for pk, amount, _, hour, text in rows
    ]
    assert_rows_equal(read_export(spark, str(tmp_path), JOINED_FACT_SCHEMA), expected)


def test_snapshot_is_isolated_from_later_writes(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), VALID_FACT_SCHEMA)
    assert table.read().count() == 0
    table.overwrite(clean_facts(spark, (1, 1.0, ONE), (2, 1.0, TWO)))
    snapshot_df = table.read_range(FEBRUARY)
    table.overwrite(clean_facts(spark, (8, 1.0, TWO), (9, 1.0, THREE)))
    assert collect_keys(snapshot_df) == [1, 2]
    assert collect_keys(table.read_range(FEBRUARY)) == [1, 8, 9]
    assert table.superseded(1) == []
    assert table.superseded(2) == [
        f"{tmp_path}/_versions/version=1/{HOUR_COLUMN}=2024-02-02 00%3A00%3A00"
    ]


def test_uncommitted_version_is_ignored_and_overwritten(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), VALID_FACT_SCHEMA)
    table.overwrite(clean_facts(spark, (1, 1.0, ONE)))
    table.overwrite(clean_facts(spark, (7, 1.0, ONE)))
    (tmp_path / "_versions/version=2/_manifest").unlink()
    assert collect_keys(table.read_range(FEBRUARY)) == [1]
    table.overwrite(clean_facts(spark, (2, 1.0, TWO)))
    assert collect_keys(table.read_range(FEBRUARY)) == [1, 2]


def test_reads_see_consistent_snapshots_during_concurrent_writes(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), VALID_FACT_SCHEMA)

    def write_versions(*keys):
        for pk in keys:
            table.overwrite(
                clean_facts(spark, *[(pk, 1.0, hour) for hour in (ONE, TWO, THREE)])
            )

    def read_snapshots():
        return [collect_keys(table.read_range(FEBRUARY)) for _ in range(12)]

    write_versions(0)
    _, keys_per_read = run_concurrently(
        spark, lambda: write_versions(1, 2, 3, 4), read_snapshots
    )
    assert all(keys == keys[:1] * 3 for keys in keys_per_read)


def test_snapshot_remove_drops_partition_without_extra_listings_on_read(
    spark, tmp_path, monkeypatch
):
    table = SnapshotTable(spark, str(tmp_path), VALID_FACT_SCHEMA)
    listed_paths = []
    table.overwrite(clean_facts(spark, (1, 1.0, ONE), (2, 1.0, TWO)))
    monkeypatch.setattr(
        snapshots,
        "list_names",
        lambda spark, path: listed_paths.append(path) or list_names(spark, path),
    )
    for n_versions, expected_keys in [(0, [1, 2]), (100, [2])]:
        for _ in range(n_versions):
            table.remove([ts(ONE)])
        listed_paths.clear()
        assert (collect_keys(table.read_range(FEBRUARY)), len(listed_paths)) == (
            expected_keys,
            1,
        )


def test_dropping_partition_does_not_set_session_overwrite_mode(
    spark, table, monkeypatch
):
    config_keys, original_set = [], spark.conf.set
    monkeypatch.setattr(
        spark.conf,
        "set",
        lambda key, value: config_keys.append(key) or original_set(key, value),
    )
    table.rebuild([ts(ONE)], clean_facts(spark))
    assert collect_keys(table.read()) == [2, 3]
    assert config_keys and "spark.sql.sources.partitionOverwriteMode" not in config_keys


def test_append_once_is_idempotent_after_partial_failure(spark, table, monkeypatch):
    def fail_on_second_partition(spark, source, target):
        if "2024-02-02" in source:
            raise OSError("stopped for the test")
        move(spark, source, target)

    late_df = clean_facts(spark, (8, 1.0, ONE), (9, 1.0, TWO))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(tables, "move", fail_on_second_partition)
        table.append_once(late_df, 7)
    for _ in range(2):
        table.append_once(late_df, 7)
    assert collect_keys(table.read()) == [1, 2, 3, 8, 9]


def test_layers_are_merged_on_read_and_compacted_into_base(spark, tmp_path):
    table = LayeredTable(
        spark, str(tmp_path), [("id", "BIGINT"), ("n", "INT")], ["id"], max_layers=2
    )
    table.replace(spark.range(3).selectExpr("id", "-1 AS n"))
    for update_id, (key, removed) in enumerate(
        [(0, False), (1, True), (0, False), (7, False)]
    ):
        for n in (update_id, 99):
            table.update(
                update_id,
                lambda _: spark.sql(
                    f"SELECT {key}L AS id, {n} AS n, {removed} AS removed"
                ),
            )
    assert_rows_equal(table.read(), [(0, 2), (2, -1), (7, 3)])
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "base=2",
        "changes=3",
    }


def test_staged_update_is_computed_once(spark, tmp_path):
    staging_table = UnpartitionedTable(
        spark, str(tmp_path / "stage"), [("id", "BIGINT")]
    )
    row_counts = [
        stage_update(staging_table, update_id, lambda: spark.range(n_rows)).count()
        for update_id, n_rows in [(1, 2), (1, 3), (2, 4)]
    ]
    assert row_counts == [2, 2, 4]


def test_checkpoints_and_scratch_folders_use_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    n_checkpoints_before = len(list(Path(checkpoint_dir).glob("*/rdd-*")))
    checkpointed = checkpoint(
        spark.range(3).selectExpr("id", "repeat('x', 1000) AS text"), highest="max(id)"
    )
    assert (checkpointed.figures["n_rows"], checkpointed.figures["highest"]) == (3, 2)
    assert 3000 < checkpointed.max_bytes < 4000
    assert n_checkpoints_before or list(Path(checkpoint_dir).glob("*/rdd-*"))
    assert (
        create_scratch_folder(spark, "test")
        .removeprefix("file:")
        .startswith(checkpoint_dir)
    )


def test_cluster_without_checkpoint_dir_is_rejected():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(CheckpointDirError):
        get_scratch_root(cluster_session)


def test_list_names_preserves_special_characters(spark, tmp_path):
    names = sorted(["a,b", "c d", "e%3A", "{f}"])
    for name in names:
        (tmp_path / name).mkdir()
    assert list_names(spark, f"{tmp_path}/") == names
    assert (
        list_names(spark, f"{tmp_path}/c d")
        == list_names(spark, f"{tmp_path}/absent")
        == []
    )


def test_writes_preserve_session_settings(spark, table):
    settings_before = spark.conf.getAll
    run_concurrently(
        spark,
        table.read,
        lambda: write_export(table.read(), f"{table.path}-export", HOUR_COLUMN),
        table.read,
    )
    assert spark.conf.getAll == settings_before
