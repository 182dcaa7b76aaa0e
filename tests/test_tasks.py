"""End-to-end task tests, from raw files to exports. The fixed sample has known output and some deliberately corrupt rows."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from branchbook.cli import main
from branchbook.errors import InputError, TreeCycleError, UnknownJobError
from branchbook.functions.times import DateRange
from branchbook.operators.lookup import find_hot_keys
from branchbook.plans.runner import validate_tasks, run_tasks
from branchbook.plans.tasks import Input, Task
from branchbook.queries.catalogue import QUERIES, STATEMENTS
from branchbook.session import override_settings
from branchbook.sources.schemas import JOINED_FACT_SCHEMA
from branchbook.sources.snapshots import SnapshotTable
from tests.building import list_data_files
from tests.comparing import assert_matches_sql, assert_rows_equal

RUN_DATE = date(2024, 2, 10)
FULL_RANGE = DateRange(date(2010, 1, 1), RUN_DATE)

TREE_LINES = [
    "1,,EMEA",
    "2,,USA",
    "3,1,NETHERLANDS",
    "4,1,TURKEY",
    "5,1,FRANCE",
    "6,2,CALIFORNIA",
    "7,6,LOS_ANGELES",
]
# Expected CSV line for each hourly partition of the sample.
EXPECTED_EXPORT = {
    "2010-01-01 07:00:00": "1,10.0,2010-01-01T07:30:00.000Z,EMEA",
    "2010-01-07 05:00:00": "2,20.0,2010-01-07T05:50:00.000Z,USA",
    "2010-03-10 06:00:00": "3,50.0,2010-03-10T06:40:00.000Z,NETHERLANDS",
    "2024-01-01 04:00:00": "4,900.0,2024-01-01T04:40:00.000Z,TURKEY",
    "2024-01-02 02:00:00": "5,1250.0,2024-01-02T02:20:00.000Z,FRANCE",
    "2024-01-03 01:00:00": "6,1333.0,2024-01-03T01:10:00.000Z,CALIFORNIA",
    "2024-02-09 03:00:00": "7,2750.0,2024-02-09T03:30:00.000Z,LOS_ANGELES",
}
# Invalid timestamps: future, numeric, blank, NaN, out-of-range month and day, and day-first format.
BAD_TIMES = [
    "2080-09-12T00:00:00.000Z",
    "3030387  ",
    "   ",
    "NaN  ",
    "2010-13-41T07:30:00.000Z",
    "01-01-2024T07:30:00.000Z",
]
FACT_LINES = [line.rpartition(",")[0] for line in EXPECTED_EXPORT.values()] + [
    f"1,1.0,{time}" for time in BAD_TIMES
]


def write_feeds(folder, fact_lines=FACT_LINES, tree_lines=TREE_LINES):
    for name, lines in {"facts": fact_lines, "tree": tree_lines}.items():
        (folder / "raw" / name).mkdir(parents=True, exist_ok=True)
        (folder / "raw" / name / "feed.csv").write_text("\n".join(lines))


def build_tasks(folder, *export_ranges):
    """Build validate, join and export tasks with uppercase column names, 32-bit keys and a custom hour column name."""
    raw_schema = [
        ("PK", "INTEGER NOT NULL"),
        ("NOTIONAL", "FLOAT"),
        ("EVENT_TIME", "TIMESTAMP NOT NULL"),
    ]
    valid_schema = [*raw_schema, ("EVENT_HOUR", "TIMESTAMP NOT NULL")]
    tree_schema = [
        ("PK", "INTEGER NOT NULL"),
        ("FK", "INTEGER"),
        ("LOCATION", "STRING"),
    ]

    def build_inputs(stage, file_format, **schemas):
        return [
            Input(kind, kind, file_format, f"{folder}/{stage}/{kind}", schemas[kind])
            for kind in schemas
        ]

    export_inputs = build_inputs(
        "joined", "parquet", facts=[*valid_schema, tree_schema[-1]]
    )
    return [
        Task(
            "validate",
            build_inputs("raw", "csv", facts=raw_schema, tree=tree_schema),
            f"{folder}/valid",
            FULL_RANGE,
            "EVENT_HOUR",
        ),
        Task(
            "join",
            build_inputs("valid", "parquet", facts=valid_schema, tree=tree_schema),
            export_inputs[0].path,
            FULL_RANGE,
            "EVENT_HOUR",
        ),
        *[
            Task(
                "export",
                export_inputs,
                f"{folder}/exports/{i}",
                date_range,
                "EVENT_HOUR",
            )
            for i, date_range in enumerate(export_ranges)
        ],
    ]


def read_exported_lines(folder):
    files = sorted(folder.glob("*/*.csv"))
    hours = [file.parent.name.partition("=")[2].replace("%3A", ":") for file in files]
    return sorted(
        (hour, line)
        for hour, file in zip(hours, files)
        for line in file.read_text().splitlines()
    )


def test_pipeline_exports_expected_rows_for_each_date_range(spark, tmp_path):
    write_feeds(tmp_path)
    day_ranges = [
        DateRange(date(2010, 1, 7), date(2010, 1, 8)),
        DateRange(date(2010, 3, 10), date(2010, 3, 11)),
    ]
    assert run_tasks(spark, build_tasks(tmp_path, *day_ranges, FULL_RANGE), RUN_DATE)
    expected = list(EXPECTED_EXPORT.items())
    assert [read_exported_lines(tmp_path / "exports" / name) for name in "012"] == [
        expected[1:2],
        expected[2:3],
        expected,
    ]


def test_keeps_facts_from_all_tree_levels_in_same_partition(spark, tmp_path):
    write_feeds(tmp_path, [f"{pk},1.0,2010-01-01T07:30:00Z" for pk in range(1, 8)])
    run_tasks(spark, build_tasks(tmp_path, FULL_RANGE), RUN_DATE)
    assert [line[0] for _, line in read_exported_lines(tmp_path / "exports/0")] == list(
        "1234567"
    )


def test_rerun_adds_only_the_late_row(spark, tmp_path):
    for lines in (FACT_LINES, [*FACT_LINES, "7,,2010-01-07T05:55:00.123456Z"]):
        write_feeds(tmp_path, lines)
        run_tasks(spark, build_tasks(tmp_path, FULL_RANGE), RUN_DATE)
    late_row = ("2010-01-07 05:00:00", "7,,2010-01-07T05:55:00.123Z,LOS_ANGELES")
    assert read_exported_lines(tmp_path / "exports/0") == sorted(
        [*EXPECTED_EXPORT.items(), late_row]
    )


def test_run_resumed_after_each_step_matches_uninterrupted_run(spark, tmp_path):
    write_feeds(tmp_path)
    tasks = [replace(task, n_steps=3) for task in build_tasks(tmp_path, FULL_RANGE)]
    files_per_step = []
    while not run_tasks(
        spark, tasks, RUN_DATE, progress=f"{tmp_path}/progress", max_steps=1
    ):
        files_per_step.append(list_data_files(tmp_path / "joined/facts"))
    assert [len(files) for files in files_per_step] == [0, 3, 6, 7]
    assert files_per_step[1].items() <= files_per_step[3].items()
    assert read_exported_lines(tmp_path / "exports/0") == list(EXPECTED_EXPORT.items())


def test_resumed_join_includes_new_source_partitions(spark, tmp_path):
    write_feeds(tmp_path, FACT_LINES[1:])
    tasks = [replace(task, n_steps=2) for task in build_tasks(tmp_path, FULL_RANGE)]
    assert not run_tasks(
        spark, tasks, RUN_DATE, progress=f"{tmp_path}/progress", max_steps=2
    )
    write_feeds(tmp_path)
    run_tasks(spark, tasks[:1], RUN_DATE)
    assert run_tasks(spark, tasks, RUN_DATE, progress=f"{tmp_path}/progress")
    assert read_exported_lines(tmp_path / "exports/0") == list(EXPECTED_EXPORT.items())


def test_multi_step_join_detects_hot_keys_once(
    spark, no_broadcast, tmp_path, monkeypatch
):
    write_feeds(tmp_path)
    profiled_dfs = []
    monkeypatch.setattr(
        "branchbook.plans.join.find_hot_keys",
        lambda df: profiled_dfs.append(df) or find_hot_keys(df),
    )
    run_tasks(
        spark,
        [replace(task, n_steps=3) for task in build_tasks(tmp_path, FULL_RANGE)],
        RUN_DATE,
    )
    assert (len(profiled_dfs), read_exported_lines(tmp_path / "exports/0")) == (
        1,
        list(EXPECTED_EXPORT.items()),
    )


def test_progress_is_not_reused_across_run_dates(spark, tmp_path):
    write_feeds(tmp_path)
    for run_date, n_partitions in [(date(2024, 1, 1), 3), (RUN_DATE, 7)]:
        run_tasks(
            spark, build_tasks(tmp_path)[:1], run_date, progress=f"{tmp_path}/progress"
        )
        assert len(list_data_files(tmp_path / "valid/facts")) == n_partitions


def test_cycle_reachable_from_root_fails_join_before_writing(spark, tmp_path):
    write_feeds(tmp_path, tree_lines=[*TREE_LINES, "6,7,CALIFORNIA"])
    with pytest.raises(TreeCycleError):
        run_tasks(spark, build_tasks(tmp_path), RUN_DATE)
    assert not (tmp_path / "joined").exists()


def test_missing_input_table_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_tasks(spark, build_tasks(tmp_path, FULL_RANGE)[2:], RUN_DATE)


@pytest.mark.parametrize(
    ("number", "change"),
    [
        (0, lambda facts, tree: [facts, replace(tree, format="parquet")]),
        (0, lambda facts, tree: [replace(facts, kind="graph")]),
        (0, lambda facts, tree: []),
        (1, lambda facts, tree: [tree, facts]),
        (1, lambda facts, tree: [facts]),
        (1, lambda facts, tree: [facts, replace(tree, format="csv")]),
        (1, lambda facts, tree: [facts, replace(tree, columns=tree.columns[:1])]),
        (
            1,
            lambda facts, tree: [
                facts,
                replace(tree, columns=[*tree.columns, ("notional", "FLOAT")]),
            ],
        ),
        (2, lambda joined: [joined, joined]),
        (2, lambda joined: [replace(joined, kind="tree")]),
        (2, lambda joined: [replace(joined, format="csv")]),
        (2, lambda joined: [replace(joined, columns=joined.columns[:3])]),
    ],
)
def test_invalid_inputs_are_rejected(number, change):
    task = build_tasks("anywhere", FULL_RANGE)[number]
    validate_tasks([task])
    with pytest.raises(InputError):
        validate_tasks([replace(task, inputs=change(*task.inputs))])


def test_unknown_job_is_rejected_before_any_task_runs(spark, tmp_path):
    write_feeds(tmp_path)
    validate_task, join_task = build_tasks(tmp_path)
    with pytest.raises(UnknownJobError):
        run_tasks(spark, [validate_task, replace(join_task, job="merge")], RUN_DATE)
    assert not (tmp_path / "valid").exists()


def test_task_from_mapping_requires_job():
    with pytest.raises(KeyError, match="job"):
        Task.from_mapping(
            {
                "inputs": [],
                "target": "out",
                "from_date": "2024-01-01",
                "to_date": "2024-01-02",
            }
        )


@pytest.fixture
def command_line(spark):
    """Yield a CLI runner. Commands set the session time zone, so restore it afterwards for other tests."""
    with override_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        yield lambda *args: main(list(map(str, args)))


def test_cli_runs_example_task_file(command_line, tmp_path):
    write_feeds(tmp_path)
    example_toml = (Path(__file__).parents[1] / "examples/tasks.toml").read_text()
    (tmp_path / "tasks.toml").write_text(
        example_toml.replace('"data/', f'"{tmp_path}/')
    )
    command_line("run", tmp_path / "tasks.toml", "--run-date", "2024-02-10")
    assert (
        read_exported_lines(tmp_path / "exports/0")
        == list(EXPECTED_EXPORT.items())[1:2]
    )


def test_cli_publishes_new_files_incrementally(spark, command_line, tmp_path):
    write_feeds(tmp_path)
    example_toml = (Path(__file__).parents[1] / "examples/tasks.toml").read_text()
    (tmp_path / "tasks.toml").write_text(
        example_toml.replace('"data/', f'"{tmp_path}/')
    )
    joined_table = SnapshotTable(spark, f"{tmp_path}/joined", JOINED_FACT_SCHEMA)
    for run_time, expected_keys in [
        ("2024-02-10 00:30+01:00", "123456"),
        ("2024-02-10", "12345677"),
    ]:
        command_line("publish", tmp_path / "tasks.toml", "--run-time", run_time)
        assert_rows_equal(
            joined_table.read().select("pk"), [(int(key),) for key in expected_keys]
        )
        assert (
            read_exported_lines(tmp_path / "exports/0")
            == list(EXPECTED_EXPORT.items())[1:2]
        )
        (tmp_path / "raw/facts/late.csv").write_text("7,1.0,2010-01-07T05:55:00Z")


def test_cli_lists_and_runs_queries(spark, command_line, awkward, tmp_path, capsys):
    command_line("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    command_line("query", "missing_hours", awkward, "--output", tmp_path / "result")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), awkward, STATEMENTS["missing_hours"]
    )
