"""Table maintenance jobs are idempotent and touch only the affected data."""

from __future__ import annotations

import shutil
from datetime import date
from math import nan

import pyarrow.parquet as pq
import pytest

from branchbook.functions.times import DateRange
from branchbook.operators.ancestry import build_closure_table, get_node_locations
from branchbook.operators.lookup import join_lookup
from branchbook.operators.rules import add_event_hour
from branchbook.plans import compact, refresh, restate, tree_tables
from branchbook.plans.archive import ArchivedTable
from branchbook.plans.export import export_requests
from branchbook.plans.quarantine import quarantine
from branchbook.queries.dataset import HISTORY_RANGE, Dataset
from branchbook.reports.stored import audit_hours
from branchbook.session import BROADCAST_LIMIT_SETTING, override_settings
from branchbook.sources.checkpoints import checkpoint
from branchbook.sources.exports import read_export
from branchbook.sources.schemas import JOINED_FACT_SCHEMA, LOADED_FACT_SCHEMA
from branchbook.sources.snapshots import SnapshotTable
from branchbook.sources.tables import PartitionedTable
from tests.building import ts, clean_facts, list_data_files, create_df
from tests.comparing import assert_rows_equal, get_physical_plan, collect_rows

NODES = [(1, None, "root"), (2, 1, "two"), (3, 1, "three")]
ONE = "2024-02-01 00:00:00"
TWO = "2024-02-01 02:00:00"
THREE = "2024-02-01 03:00:00"
FACTS = [(1, 1.0, ONE), (2, 2.0, TWO), (3, 3.0, THREE)]


@pytest.fixture(scope="module")
def places(spark):
    return get_node_locations(create_df(spark, NODES, "nodes"))


@pytest.fixture
def joined(spark, places, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "joined"), JOINED_FACT_SCHEMA)
    table.overwrite(join_lookup(clean_facts(spark, *FACTS), places))
    return table


@pytest.fixture
def loaded(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "facts"), LOADED_FACT_SCHEMA)
    table.overwrite(clean_facts(spark, *FACTS))
    return table


def get_unchanged_hours(table, files_before):
    return sorted(
        hour
        for hour, files in list_data_files(table.path).items()
        if files == files_before.get(hour)
    )


def test_late_fact_refreshes_its_partition_unless_unmatched(
    spark, joined, loaded, places
):
    files_before = list_data_files(joined.path)
    late_df = clean_facts(spark, (3, 9.0, TWO), (404, 9.0, THREE))
    loaded.append(late_df)
    for _ in range(2):
        assert refresh.refresh_affected_partitions(joined, loaded, late_df, places) == [
            ts(TWO)
        ]
        assert_rows_equal(
            joined.read().select("pk", "notional"),
            [(1, 1.0), (2, 2.0), (3, 3.0), (3, 9.0)],
        )
    assert get_unchanged_hours(joined, files_before) == [ONE, THREE]


def test_refresh_reads_only_affected_partitions_when_non_contiguous(
    spark, joined, loaded, places, monkeypatch
):
    late_df = clean_facts(spark, (1, 9.0, "2010-01-01"), (1, 9.0, THREE))
    input_files = []
    loaded.append(late_df)
    monkeypatch.setattr(
        PartitionedTable,
        "overwrite",
        lambda self, df: input_files.extend(df.inputFiles()),
    )
    refresh.refresh_affected_partitions(joined, loaded, late_df, places)
    assert sorted(input_files) == sorted(
        loaded.read_partitions([ts("2010-01-01"), ts(THREE)]).inputFiles()
    )
    assert len(input_files) == 3


def test_backfill_preserves_partition_without_replacement_rows(spark, joined):
    files_before = list_data_files(joined.path)
    new_locations = get_node_locations(
        create_df(spark, [(1, None, "new"), (2, 1, "new")], "nodes")
    )
    refresh.backfill(
        joined,
        clean_facts(spark, *FACTS),
        new_locations,
        DateRange(date(2024, 2, 1), date(2024, 2, 2)),
    )
    assert_rows_equal(
        joined.read().select("pk", "location"), [(1, "new"), (2, "new"), (3, "three")]
    )
    assert get_unchanged_hours(joined, files_before) == [THREE]


def test_tree_change_rebuilds_affected_partitions_and_drops_empty_ones(
    spark, joined, loaded, places
):
    files_before = list_data_files(joined.path)
    new_nodes = [(7, None, "above"), (1, 7, "root"), (2, 1, None), (3, 404, "three")]
    trees = places, get_node_locations(create_df(spark, new_nodes, "nodes"))
    assert refresh.refresh_for_tree_change(joined, loaded, *trees) == [
        ts(TWO),
        ts(THREE),
    ]
    assert_rows_equal(joined.read().select("pk", "location"), [(1, "root"), (2, None)])
    assert (sorted(joined.folders()), get_unchanged_hours(joined, files_before)) == (
        [ts(ONE), ts(TWO)],
        [ONE],
    )


@pytest.fixture
def large_trees(spark):
    """Two trees too large to broadcast. The second updates key 2's location, deletes key 3 and inserts key 4."""
    padding_rows = [(pk, "other") for pk in range(1000, 1200)]
    trees = [(1, "root"), (2, "two"), (3, "three")], [
        (1, "root"),
        (2, None),
        (4, "four"),
    ]
    with override_settings(spark, {BROADCAST_LIMIT_SETTING: "2k"}):
        yield [
            checkpoint(
                spark.createDataFrame(tree + padding_rows, "pk BIGINT, location STRING")
            )
            for tree in trees
        ]


@pytest.mark.parametrize("kind", [PartitionedTable, SnapshotTable])
def test_small_change_to_large_tree_does_not_shuffle_facts(
    spark, loaded, places, large_trees, kind, tmp_path, monkeypatch
):
    loaded.append(
        clean_facts(
            spark,
            (1, nan, TWO),
            (1, nan, TWO),
            (1, None, TWO),
            (4, 4.0, TWO),
            (404, 5.0, TWO),
        )
    )
    table = kind(spark, str(tmp_path / "joined"), JOINED_FACT_SCHEMA)
    original_rebuild = kind.rebuild
    shuffle_flags = []
    table.overwrite(join_lookup(loaded.read(), places))

    def rebuild_spy(self, hours, df, balance=True):
        shuffle_flags.append(balance or "hashpartitioning" in get_physical_plan(df))
        original_rebuild(self, hours, df, balance)

    monkeypatch.setattr(kind, "rebuild", rebuild_spy)
    expected = [
        *[(1, amount, "root") for amount in (1.0, nan, nan, None)],
        (2, 2.0, None),
        (4, 4.0, "four"),
    ]
    for _ in range(2):
        assert refresh.refresh_for_tree_change(table, loaded, *large_trees) == [
            ts(TWO),
            ts(THREE),
        ]
        assert_rows_equal(table.read().select("pk", "notional", "location"), expected)
    assert sorted(table.folders()) == [ts(ONE), ts(TWO)]
    assert shuffle_flags == [False, False]


def test_large_tree_refresh_restores_missing_facts_in_affected_partitions(
    spark, joined, loaded, large_trees
):
    files_before = list_data_files(joined.path)
    missing_hour = "2024-02-01 05:00:00"
    loaded.append(
        clean_facts(
            spark, (1, 7.0, TWO), (1, 8.0, missing_hour), (2, 9.0, missing_hour)
        )
    )
    assert refresh.refresh_for_tree_change(joined, loaded, *large_trees) == [
        ts(TWO),
        ts(THREE),
        ts(missing_hour),
    ]
    expected = [
        (1, 1.0, "root"),
        (1, 7.0, "root"),
        (1, 8.0, "root"),
        (2, 2.0, None),
        (2, 9.0, None),
    ]
    assert_rows_equal(joined.read().select("pk", "notional", "location"), expected)
    assert (sorted(joined.folders()), get_unchanged_hours(joined, files_before)) == (
        [ts(ONE), ts(TWO), ts(missing_hour)],
        [ONE],
    )


def test_restatement_with_only_null_keys_drops_partition(spark, loaded):
    files_before = list_data_files(loaded.path)
    restatements = [
        (8, 1.0, ts(TWO), ts("2024-02-11")),
        (None, 1.0, ts(TWO), ts("2024-02-12")),
        (9, 1.0, ts(THREE), ts(THREE)),
    ]
    for _ in range(2):
        restate.replace_restated_hours(
            loaded, add_event_hour(create_df(spark, restatements, "facts"))
        )
        assert_rows_equal(loaded.read().select("pk"), [(1,), (9,)])
    assert (sorted(loaded.folders()), get_unchanged_hours(loaded, files_before)) == (
        [ts(ONE), ts(THREE)],
        [ONE],
    )


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0, 1)])
def test_upsert_is_order_independent(spark, loaded, order):
    files_before = list_data_files(loaded.path)
    batches = [
        [
            (2, 5.0, TWO, "2024-02-11"),
            (3, nan, THREE, "2024-02-11"),
            (4, None, TWO, "2024-02-11"),
        ],
        [
            (2, None, TWO, "2024-02-12"),
            (3, 99.0, THREE, "2024-02-11"),
            (4, -1.0, TWO, "2024-02-11"),
        ],
    ]
    for batch_index in order:
        restate.upsert(loaded, clean_facts(spark, *batches[batch_index]))
    assert_rows_equal(
        loaded.read().select("pk", "notional"),
        [(1, 1.0), (2, None), (3, nan), (4, -1.0)],
    )
    assert get_unchanged_hours(loaded, files_before) == [ONE]


def test_compaction_rewrites_only_fragmented_partitions(spark, loaded):
    facts = [(2, 2.0, TWO, f"2024-02-0{day} 0{n}:00") for day in "234" for n in "12"]
    compact.append_loads(loaded, clean_facts(spark, *facts))
    files_before = list_data_files(loaded.path)
    rows_before = collect_rows(loaded.read())
    assert len(files_before[TWO]) == 4
    assert (compact.compact(loaded), compact.compact(loaded)) == ([ts(TWO)], [])
    assert (
        len(list_data_files(loaded.path)[TWO]),
        get_unchanged_hours(loaded, files_before),
    ) == (1, [ONE, THREE])
    assert_rows_equal(loaded.read(), rows_before)


def test_compaction_writes_multiple_files_for_large_partition(spark, loaded):
    facts = [(pk, 2.0, TWO, f"2024-02-{pk % 20 + 1:02}") for pk in range(400)]
    compact.append_loads(loaded, clean_facts(spark, *facts))
    compact.compact(loaded, file_bytes=6000)
    assert 1 < len(list_data_files(loaded.path)[TWO]) < 10
    assert loaded.read().count() == 403


def test_export_rerun_is_idempotent_and_drops_removed_partition(
    spark, joined, tmp_path
):
    first_day = date(2024, 2, 1)
    second_day = date(2024, 2, 2)
    ranges = {
        1: (first_day, first_day),
        2: (first_day, second_day),
        3: (second_day, first_day),
        4: (None, second_day),
    }
    requests_df = create_df(
        spark,
        [(request_id, *bounds, ts(ONE)) for request_id, bounds in ranges.items()],
        "export_requests",
    )
    for _ in range(2):
        export_requests(joined, HISTORY_RANGE, requests_df, str(tmp_path / "exports"))
    exported_df = read_export(
        spark,
        str(tmp_path / "exports"),
        [("request_id", "BIGINT"), *JOINED_FACT_SCHEMA],
    )
    assert_rows_equal(
        exported_df.select("request_id", "pk"), [(1, 1), (2, 1), (2, 2), (2, 3)]
    )

    joined.remove([ts(ONE)])
    export_requests(joined, HISTORY_RANGE, requests_df, str(tmp_path / "exports"))
    exported_df = read_export(
        spark,
        str(tmp_path / "exports"),
        [("request_id", "BIGINT"), *JOINED_FACT_SCHEMA],
    )
    assert_rows_equal(exported_df.select("request_id", "pk"), [(2, 2), (2, 3)])


def test_quarantine_rerun_is_idempotent_and_releases_newly_valid_lines(spark, tmp_path):
    # Synthetic lines: one malformed, one future-dated until 6 February.
    lines_df = create_df(
        spark,
        [
            (1, "a", ts("2024-02-01"), "x,,"),
            (2, "b", ts("2024-02-02"), "1,,2024-02-06"),
        ],
        "fact_lines",
    )
    all_rejected = [(1, "bad_pk"), (2, "future")]
    for day, expected in [(3, all_rejected), (4, all_rejected), (6, [(1, "bad_pk")])]:
        table = quarantine(lines_df, str(tmp_path), date(2024, 2, day), HISTORY_RANGE)
        assert_rows_equal(table.read().select("line_id", "reason"), expected)


def inject_commit_failure(table, monkeypatch):
    """Simulate a failure after Spark deletes a partition directory but before it moves the replacement into place."""

    def fail_mid_commit(self, df, balance):
        shutil.rmtree(self.folders()[ts(TWO)])
        raise OSError("stopped for the test")

    monkeypatch.setattr(type(table), "_overwrite", fail_mid_commit)
    return pytest.raises(OSError, match="stopped")


def test_upsert_recovers_from_commit_failure_without_data_loss(
    spark, loaded, monkeypatch
):
    with inject_commit_failure(loaded, monkeypatch):
        restate.upsert(loaded, clean_facts(spark, (4, 4.0, TWO)))
    monkeypatch.undo()
    restate.upsert(loaded, clean_facts(spark, (5, 5.0, TWO)))
    assert_rows_equal(loaded.read().select("pk"), [(1,), (2,), (3,), (4,), (5,)])


def test_compaction_recovers_from_commit_failure_without_data_loss(
    spark, loaded, monkeypatch
):
    loaded.append(clean_facts(spark, (4, 4.0, TWO)))
    with inject_commit_failure(loaded, monkeypatch):
        compact.compact(loaded)
    monkeypatch.undo()
    assert compact.compact(loaded) == []
    assert_rows_equal(loaded.read().select("pk"), [(1,), (2,), (3,), (4,)])


@pytest.mark.parametrize("kind", [PartitionedTable, SnapshotTable])
def test_archive_recovers_from_interrupted_move_and_is_idempotent(
    spark, tmp_path, monkeypatch, kind
):
    table = ArchivedTable(
        kind(spark, str(tmp_path / "hourly"), LOADED_FACT_SCHEMA),
        str(tmp_path / "archive"),
    )
    table.hourly.overwrite(clean_facts(spark, *FACTS, (4, 4.0, "2010-01-31 23:59")))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(kind, "remove", None)
        table.move(ts(THREE))
    assert table.read_range(HISTORY_RANGE).count() == 4

    retained_files = table.hourly.read_partitions([ts(THREE)]).inputFiles()
    assert (
        len(table.move(ts(THREE))),
        table.move(ts(THREE)),
        table.hourly.read().inputFiles(),
    ) == (3, [], retained_files)
    for _ in range(2):
        table.add(clean_facts(spark, (5, 5.0, TWO), (6, 6.0, THREE)), "late")
    february = date(2024, 2, 1)
    expected = [
        (1, february),
        (2, february),
        (3, None),
        (4, date(2010, 1, 1)),
        (5, february),
        (6, None),
    ]
    assert_rows_equal(
        table.read_range(HISTORY_RANGE).select("pk", "archive_month"), expected
    )
    assert_rows_equal(
        table.read_range(DateRange(february, february)).select("pk"), [(1,)]
    )


def test_audit_detects_changed_values_and_ignores_row_order(spark):
    unchanged_rows = [(1, None, ONE), (1, None, ONE), (2, nan, ONE)]
    stored_df = clean_facts(
        spark, *unchanged_rows, (2, 2.0, TWO), (2, 2.0, TWO), (3, 3.0, THREE)
    )
    expected_df = clean_facts(
        spark,
        *unchanged_rows[::-1],
        (2, 2.5, TWO),
        (2, 2.5, TWO),
        (4, 4.0, "2024-02-04"),
    )
    statuses = [
        (ONE, 3, 3, "current"),
        (TWO, 2, 2, "stale"),
        (THREE, 1, 0, "surplus"),
        ("2024-02-04", 0, 1, "missing"),
    ]
    assert_rows_equal(
        audit_hours(stored_df, expected_df),
        [(ts(hour), *rest) for hour, *rest in statuses],
    )


def test_history_merge_is_idempotent_and_writes_only_changes(spark, tmp_path):
    history = tree_tables.TreeHistory(spark, str(tmp_path / "history"))
    for initial_location in ("stale", "a"):
        history.start(
            create_df(
                spark,
                [(1, None, initial_location), (2, 1, None), (3, 1, "gone")],
                "nodes",
            )
        )
        for _ in range(2):
            history.merge(
                create_df(spark, [(1, None, "b"), (2, 1, None)], "nodes"), ts(ONE)
            )
    expected = [
        (1, 1, None, "a", None, ts(ONE)),
        (1, 2, None, "b", ts(ONE), None),
        (2, 1, 1, None, None, None),
    ]
    assert_rows_equal(history.read(), [*expected, (3, 1, 1, "gone", None, ts(ONE))])

    files_before = set(tmp_path.rglob("part-*"))
    history.merge(create_df(spark, [(1, None, "c"), (2, 1, None)], "nodes"), ts(TWO))
    files_after = set(tmp_path.rglob("part-*"))
    assert (
        files_before < files_after
        and sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        == 2
    )


def test_incremental_closure_update_matches_full_rebuild(spark, awkward, tmp_path):
    tree_versions = Dataset(spark, awkward).tree_versions()
    table = tree_tables.open_closure_table(spark, str(tmp_path / "pairs"))
    table.replace(build_closure_table(tree_versions.first))
    files_before = set(tmp_path.rglob("part-*"))
    changes_df = tree_tables.update_closure(table, tree_versions.newest_dump())
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(tmp_path.rglob("part-*")) - files_before
        )
        == changes_df.count()
    )
    assert_rows_equal(
        table.read(), collect_rows(build_closure_table(tree_versions.newest_dump()))
    )
    assert tree_tables.compute_closure_changes(
        table.read(), tree_versions.newest_dump()
    ).isEmpty()
