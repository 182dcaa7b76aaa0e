"""Hourly incremental runs match a full rebuild from the landing directories. All input lines are synthetic."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date
from functools import partial

import pytest

from branchbook.errors import InputError, TreeCycleError
from branchbook.functions.times import DateRange
from branchbook.plans import export
from branchbook.plans.hourly import publish
from branchbook.plans.runner import run_tasks
from branchbook.plans.tasks import Input, Task
from branchbook.sources import snapshots
from branchbook.sources.exports import read_export
from tests.building import ts
from tests.comparing import assert_rows_equal

FULL_RANGE = DateRange(date(2010, 1, 1), date.max)
OLD = "2010-01-01 00:00:00"
ONE = "2024-02-01 01:00:00"
TWO = "2024-02-01 02:00:00"
NEXT_DAY = "2024-02-02 03:00:00"


class PipelineHarness:
    """Landing directories and pipeline tasks for facts with an extra column and a custom hour column name."""

    def __init__(self, spark, folder):
        raw_schema = [
            ("pk", "INT NOT NULL"),
            ("amount", "INT"),
            ("event_time", "TIMESTAMP_LTZ"),
            ("desk", "STRING"),
        ]
        tree_schema = [("pk", "INT NOT NULL"), ("fk", "INT"), ("name", "STRING")]
        valid_schema = [*raw_schema, ("hour", "TIMESTAMP")]

        def build_inputs(stage, file_format, **schemas):
            return [
                Input(
                    kind, kind, file_format, f"{folder}/{stage}/{kind}", schemas[kind]
                )
                for kind in schemas
            ]

        (joined_input,) = build_inputs(
            "joined", "parquet", facts=[*valid_schema, tree_schema[-1]]
        )
        self.spark, self.folder = spark, folder
        hourly_task = partial(
            Task, period=FULL_RANGE, hour_column="hour", frequency="hourly"
        )
        self.tasks = [
            hourly_task(
                "validate",
                build_inputs("raw", "csv", facts=raw_schema, tree=tree_schema),
                f"{folder}/valid",
            ),
            hourly_task(
                "join",
                build_inputs("valid", "parquet", facts=valid_schema, tree=tree_schema),
                joined_input.path,
            ),
        ]
        self.export = Task(
            "export", [joined_input], f"{folder}/export", FULL_RANGE, "hour"
        )
        self.joined = snapshots.SnapshotTable(
            spark, joined_input.path, joined_input.columns, "hour"
        )
        self.deliver("tree/tree.csv", "1,,root", "2,1,two", "3,1,three")

    def deliver(self, name, *lines, modified=None):
        path = self.folder / "raw" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines))
        if modified:
            os.utime(path, (modified, modified))

    def run(self, run_time="2024-02-02 05:00"):
        """Run the pipeline and return the joined table's hourly partitions that were written or removed."""
        partitions_before = self.joined.folders()
        publish(self.spark, self.tasks, ts(run_time))
        return sorted(
            {
                str(hour)
                for hour, _ in partitions_before.items() ^ self.joined.folders().items()
            }
        )

    def assert_amounts(self, *amounts):
        assert_rows_equal(
            self.joined.read().select("amount"), [(amount,) for amount in amounts]
        )

    def exported(self):
        return read_export(self.spark, self.export.target, self.joined.columns).select(
            "amount", "desk", "name"
        )


@pytest.fixture
def site(spark, tmp_path):
    return PipelineHarness(spark, tmp_path)


def test_handles_late_touched_redelivered_and_emptied_files(site):
    site.deliver("facts/a b'[1].csv", f"1,1,{ONE},x", f"2,2,{TWO},x", modified=2000)
    assert site.run() == [ONE, TWO]
    site.deliver("facts/late.csv", f"3,3,{OLD},x", modified=1000)
    assert site.run() == [OLD]
    site.assert_amounts(1, 2, 3)

    site.deliver("facts/late.csv", f"3,3,{OLD},x")
    site.deliver("facts/a b'[1].csv", f"1,1,{ONE},x", modified=2000)
    assert site.run() == [OLD, ONE, TWO]
    site.assert_amounts(1, 3)

    site.deliver("facts/late.csv")
    assert (site.run(), list(site.joined.folders())) == ([OLD], [ts(ONE)])


def test_unchanged_files_are_not_reread_even_when_future_facts_become_valid(site):
    site.deliver("facts/a.csv", f"1,1,{ONE},x", f"1,2,{NEXT_DAY},x", modified=2000)
    site.run()
    site.deliver("facts/a.csv", f"1,8,{ONE},x", f"1,9,{NEXT_DAY},x", modified=2000)
    assert site.run("2024-02-02 23:00") == []
    site.deliver("facts/b.csv", f"1,3,{ONE},x")
    assert site.run("2024-02-03") == [ONE, NEXT_DAY]
    site.assert_amounts(1, 2, 3)


def test_tree_change_rewrites_only_affected_partitions(site, either_join):
    site.deliver("facts/a.csv", f"1,1,{ONE},x", f"2,2,{TWO},x", f"3,3,{OLD},x")
    site.run()
    site.deliver("tree/tree.csv", "1,,root", "2,1,TWO", "3,404,three")
    assert site.run() == [OLD, TWO]
    assert_rows_equal(
        site.joined.read().select("amount", "name"), [(1, "root"), (2, "TWO")]
    )


def test_next_run_recovers_from_failure_during_or_between_table_writes(
    site, monkeypatch
):
    def fail_write(*_):
        raise OSError("stopped for the test")

    site.deliver("facts/a.csv", f"1,1,{ONE},x")
    site.run()
    site.deliver("facts/b.csv", f"2,2,{ONE},x")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(snapshots, "write_bytes", fail_write)
        site.run()
    site.deliver("tree/cycle.csv", "2,2,two")
    with pytest.raises(TreeCycleError):
        site.run()
    site.assert_amounts(1)
    site.deliver("tree/cycle.csv")
    site.run()
    site.assert_amounts(1, 2)


def test_export_reads_snapshot_as_of_request_time(site):
    site.deliver("facts/a.csv", f"1,1,{ONE},x", f"2,2,{TWO},y")
    site.run()
    (export_step,) = export.steps(site.spark, site.export, date.max)
    site.deliver("facts/a.csv", f"1,5,{ONE},x")
    site.run()
    export_step.run()
    assert_rows_equal(site.exported(), [(1, "x", "root"), (2, "y", "two")])
    run_tasks(site.spark, [site.export], date.max)
    assert_rows_equal(site.exported(), [(5, "x", "root")])


def test_rejects_non_snapshot_tables_and_non_hourly_frequency(site):
    site.deliver("facts/a.csv", f"1,1,{ONE},x")
    run_tasks(site.spark, site.tasks[:1], date.max)
    with pytest.raises(InputError, match="plain table"):
        site.run()
    with pytest.raises(ValueError, match="hourly"):
        replace(site.export, frequency="daily")
