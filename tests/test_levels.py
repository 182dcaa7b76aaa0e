"""Level assignment for raw trees with duplicate keys, checked against a breadth-first traversal in Python."""

from __future__ import annotations

import random

import pytest

from branchbook.errors import TreeCycleError
from branchbook.operators.levels import get_children, assign_levels, roots
from tests.building import build_chain, create_df
from tests.comparing import assert_rows_equal

EDGE_SCHEMA = "pk BIGINT, fk BIGINT"


def walk_levels(rows):
    level, depth = [row for row in rows if row[1] is None], 0
    while level:
        yield from [(*row, depth) for row in level]
        parent_keys = {row[0] for row in level}
        level, depth = [row for row in rows if row[1] in parent_keys], depth + 1


@pytest.mark.parametrize("seed", [1, 2])
def test_random_tree_with_duplicate_rows_and_multiple_parents(spark, either_join, seed):
    rng = random.Random(seed)
    rows = [
        (key, rng.choice([*range(key)[-8:], *[None, 999][: key % 7]] or [None]), "a")
        for key in range(60)
    ]
    rows += [
        (key, rng.choice([None, 999, *range(key)]), "b")
        for key in rng.sample(range(60), 10)
    ]
    rows += rng.sample(rows, 5)
    assert_rows_equal(
        assign_levels(create_df(spark, rows, "nodes")).rows, walk_levels(rows)
    )


def test_duplicate_parent_does_not_duplicate_children(spark):
    rows = [(1, None, "a"), (1, None, "b"), (2, 1, "c"), (2, 1, "c")]
    tree_df = create_df(spark, rows, "nodes")
    assert_rows_equal(assign_levels(tree_df).rows, walk_levels(rows))
    assert_rows_equal(get_children(tree_df, roots(tree_df)), rows[2:])


def test_depth_has_no_limit(spark):
    rows = build_chain(range(3000), above=None)
    assert_rows_equal(
        assign_levels(create_df(spark, rows, EDGE_SCHEMA)).rows,
        [(pk, fk, pk) for pk, fk in rows],
    )


def test_excludes_orphans_and_unreachable_cycles(spark):
    rows = [
        (1, None),
        (2, 1),
        (2, 10),
        (8, 99),
        (9, 8),
        (10, 11),
        (11, 10),
        (11, 9),
        (12, 12),
    ]
    assert_rows_equal(
        assign_levels(create_df(spark, rows, EDGE_SCHEMA)).rows,
        [(1, None, 0), (2, 1, 1)],
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(1, None), (3, 1), (3, 5), (5, 3)],
        [(1, None), (1, 1)],
        [*build_chain(range(300), above=None), (7, 299)],
        [(9, None), (1, 9), (2, 9), (3, 9), (1, 3), (2, 1), (3, 2)],
    ],
    ids=["below a root", "root is its own parent", "long", "entered at every key"],
)
def test_raises_on_cycle_reachable_from_root(spark, rows):
    with pytest.raises(TreeCycleError):
        assign_levels(create_df(spark, rows, EDGE_SCHEMA))


def test_empty_tree_has_no_levels(spark):
    levels_df = assign_levels(create_df(spark, [], "nodes")).rows
    assert (levels_df.columns, levels_df.count()) == (
        ["pk", "fk", "location", "depth"],
        0,
    )
