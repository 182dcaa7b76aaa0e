"""Fold functions that aggregate a column along an ancestor path during upward tree traversal.

A fold takes SQL expressions for consecutive path segments, ordered bottom-up and null past the end of the path,
and returns a SQL expression for the full path. The result must not depend on how the path is segmented.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

Fold = Callable[[Sequence[str]], str]


def fold_first(values: Sequence[str]) -> str:
    """Return SQL for the first non-null value in bottom-up order."""
    return f"coalesce({', '.join(values)})"


def fold_min(values: Sequence[str]) -> str:
    """Return SQL for the minimum value."""
    return f"least({', '.join(values)})"


def fold_any(values: Sequence[str]) -> str:
    """Return SQL that checks whether any value is true."""
    return f"greatest({', '.join(values)})"


def fold_sum(values: Sequence[str]) -> str:
    """Return SQL that sums the values, treating nulls as 0."""
    return " + ".join(f"coalesce({value}, 0)" for value in values)


def fold_path(values: Sequence[str]) -> str:
    """Return SQL that concatenates the arrays in top-down order."""
    return f"concat({', '.join(f'coalesce({value}, array())' for value in reversed(values))})"
