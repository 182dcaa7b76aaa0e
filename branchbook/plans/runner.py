"""Run tasks sequentially and resume interrupted runs."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from branchbook.errors import UnknownJobError
from branchbook.plans import export, join, validate
from branchbook.plans.tasks import Task, compute_digest
from branchbook.sources.files import list_names, read_bytes, write_bytes

JOBS = {"validate": validate, "join": join, "export": export}

_log = logging.getLogger(__name__)


def validate_tasks(tasks: Sequence[Task]) -> None:
    """Raise if any task has an unknown job or invalid inputs."""
    for task in tasks:
        if task.job not in JOBS:
            raise UnknownJobError(
                f"unknown job {task.job!r}; choose from {', '.join(JOBS)}"
            )
        JOBS[task.job].check(task)


def run_tasks(
    spark: SparkSession,
    tasks: Sequence[Task],
    run_date: date,
    progress: str | None = None,
    max_steps: int | None = None,
) -> bool:
    """Validate all tasks, run them in order, and return whether the run completed.

    If a ``progress`` directory is given, each step records its completed parts there, and a rerun skips them.
    If a previously completed task has new work, all downstream tasks restart. An interrupted step is simply
    rerun, since every step overwrites its output. The run stops early after ``max_steps`` steps and can be
    resumed later.
    """
    validate_tasks(tasks)
    n_steps_run = 0
    upstream_digest = compute_digest(run_date)
    for task_index, task in enumerate(tasks):
        progress_path = f"{progress}/{task_index}-{task.job}-{compute_digest(upstream_digest, task.digest())}"
        completed_parts = (
            _read_completed_parts(spark, progress_path) if progress else set()
        )
        for step in JOBS[task.job].steps(spark, task, run_date, completed_parts):
            if n_steps_run == max_steps:
                return False
            _log.info("task %d (%s): writing %s", task_index, task.job, task.target)
            step.run()
            n_steps_run += 1
            completed_parts.update(step.parts)
            if progress:
                write_bytes(
                    spark,
                    f"{progress_path}/{compute_digest(step.parts)}.json",
                    json.dumps(step.parts).encode(),
                )
        upstream_digest = compute_digest(
            upstream_digest, task.digest(), sorted(completed_parts)
        )
    return True


def _read_completed_parts(spark: SparkSession, progress_path: str) -> set[str]:
    file_names = [
        name for name in list_names(spark, progress_path) if name.endswith(".json")
    ]
    return {
        part
        for name in file_names
        for part in json.loads(read_bytes(spark, f"{progress_path}/{name}"))
    }
