"""Task definitions. A pipeline run is an ordered list of tasks over declared inputs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from hashlib import sha256
from typing import Any, NamedTuple

from branchbook.errors import InputError
from branchbook.functions.times import HOUR_COLUMN, DateRange
from branchbook.sources.schemas import Columns, has_column


class Step(NamedTuple):
    """An idempotent unit of a task, after which a run can safely stop. ``parts`` identifies the work it completes."""

    run: Callable[[], object]
    parts: Sequence[str] = ("all",)


@dataclass(frozen=True)
class Input:
    """An input table. ``kind`` is ``facts`` or ``tree``; ``format`` is ``csv`` or ``parquet``."""

    name: str
    kind: str
    format: str
    path: str
    columns: Columns


@dataclass(frozen=True)
class Task:
    """Configuration for one invocation of a job: ``validate``, ``join`` or ``export``.

    A join with ``n_steps`` above one writes its partitions in that many batches, so a restart reprocesses less.
    Set ``frequency`` to ``hourly`` to include the task in every hourly run; otherwise only the first run executes it.
    """

    job: str
    inputs: Sequence[Input]
    target: str
    period: DateRange
    hour_column: str = HOUR_COLUMN
    n_steps: int = 1
    frequency: str | None = None

    def __post_init__(self) -> None:
        if self.n_steps < 1:
            raise ValueError(f"a task has at least one step, not {self.n_steps}")
        if self.frequency not in (None, "hourly"):
            raise ValueError(
                f"a task can only be scheduled hourly, not {self.frequency!r}"
            )

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> Task:
        """Build a task from a task file entry. Raises ``KeyError`` if a required key is missing."""
        inputs = [
            Input(
                source["name"],
                source["kind"],
                source["format"],
                source["path"],
                tuple(source["columns"].items()),
            )
            for source in config["inputs"]
        ]
        period = DateRange(
            date.fromisoformat(str(config["from_date"])),
            date.fromisoformat(str(config["to_date"])),
        )
        options = {
            key: config[key]
            for key in ("hour_column", "n_steps", "frequency")
            if key in config
        }
        return cls(config["job"], inputs, config["target"], period, **options)

    def digest(self) -> str:
        """Return a short hash of the settings that determine the task's output."""
        inputs = [
            (source.name, source.path, list(map(tuple, source.columns)))
            for source in self.inputs
        ]
        return compute_digest(
            self.job, inputs, self.target, self.period, self.hour_column
        )

    def require_inputs(
        self, file_format: str, kinds: Sequence[str] | None = None
    ) -> None:
        """Raise ``InputError`` unless the inputs use ``file_format`` and match ``kinds``, if given, in number and order."""
        actual_kinds = [source.kind for source in self.inputs]
        if (
            not actual_kinds
            or not set(actual_kinds) <= {"facts", "tree"}
            or (kinds is not None and actual_kinds != list(kinds))
        ):
            raise InputError(
                f"{self.job} takes {' then '.join(kinds or ['facts or trees'])}, not {actual_kinds}"
            )
        for source in self.inputs:
            if source.format != file_format:
                raise InputError(
                    f"{self.job} reads {file_format}, but {source.name} is {source.format}"
                )


def compute_digest(*values: object) -> str:
    """Return a truncated SHA-256 hash of the values' ``repr``."""
    return sha256(repr(values).encode()).hexdigest()[:16]


def require_columns(source: Input, *column_names: str) -> None:
    """Raise ``InputError`` if the input's schema is missing any of the given columns."""
    missing = [name for name in column_names if not has_column(source.columns, name)]
    if missing:
        raise InputError(f"{source.name} declares no column {', '.join(missing)}")
