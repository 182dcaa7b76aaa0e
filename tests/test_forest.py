"""Tests for ancestor traversal of trees with unique keys against a Python reference implementation."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from branchbook.functions import folds
from branchbook.operators.ancestry import build_nested_sets
from branchbook.operators.breaks import find_unreachable_nodes
from branchbook.operators.forest import traverse_ancestors
from tests.building import build_chain, create_df
from tests.comparing import assert_rows_equal, get_physical_plan

EDGE_SCHEMA = "pk BIGINT, fk BIGINT"


def generate_random_forest(seed, size=400):
    """Generate a parent map with long chains, a hot parent and a few edges that may create cycles or orphans."""
    rng = random.Random(seed)
    keys = rng.sample(range(-size, size), size)
    parents = {keys[0]: None}
    for index, key in enumerate(keys[1:], 1):
        candidates = [
            keys[index - 1],
            keys[0],
            rng.choice(keys[:index]),
            None,
            rng.choice(keys),
            key,
            size + index % 3,
        ]
        parents[key] = rng.choices(candidates, [170, 15, 8, 1, 3, 1, 2])[0]
    return parents


def walk_up(parents, key):
    """Return the upward path from a key and the value that ended it: None, a missing key or a visited node."""
    path = []
    while key in parents and key not in path:
        path.append(key)
        key = parents[key]
    return path, key


def get_reachable_paths(parents):
    return {
        key: path
        for key in parents
        for path, stop_key in [walk_up(parents, key)]
        if stop_key is None
    }


def expected_breaks(parents):
    for key in parents:
        path, stop_key = walk_up(parents, key)
        if stop_key in parents:
            cycle = path[path.index(stop_key) :]
            yield key, parents[key], "on_cycle" if key in cycle else "below_cycle", min(
                cycle
            )
        elif stop_key is not None:
            yield key, parents[key], "missing_parent", stop_key


@pytest.mark.parametrize("seed", [1, 2])
def test_paths_and_subtree_sums_in_random_forest(spark, either_join, seed):
    parents = generate_random_forest(seed)
    paths = get_reachable_paths(parents)
    nodes_df = create_df(spark, parents.items(), EDGE_SCHEMA).withColumn(
        "path", F.array("pk")
    )
    forest = traverse_ancestors(
        nodes_df, folds={"path": folds.fold_path}, keep_hops=True
    )
    actual_df = forest.reached.rows.select("pk", "root_pk", "depth", "path")
    assert_rows_equal(
        actual_df,
        [(key, path[-1], len(path) - 1, path[::-1]) for key, path in paths.items()],
    )

    expected_sums = Counter()
    for key, path in paths.items():
        expected_sums.update(dict.fromkeys(path, key**2))
    assert_rows_equal(
        forest.roll_up(actual_df.selectExpr("pk", "pk * pk AS n"), {"n": F.sum}),
        expected_sums.items(),
    )


@pytest.mark.parametrize("length", [1, 4, 5, 6, 22, 23, 24, 25, 26, 183, 184, 185])
@pytest.mark.parametrize("end", [None, -1])
def test_chain_ending_at_pass_boundary(spark, length, end):
    forest = traverse_ancestors(
        create_df(
            spark, [*build_chain(range(length), above=end), (-7, -7)], EDGE_SCHEMA
        )
    )
    chain_nodes = forest.reached if end is None else forest.orphaned
    assert_rows_equal(chain_nodes.rows.select("pk"), [(key,) for key in range(length)])
    assert_rows_equal(forest.looping.rows.select("pk"), [(-7,)])


def test_long_chain_takes_few_passes_and_no_quadratic_work(spark):
    size = 50_000
    forest = traverse_ancestors(
        spark.range(size).selectExpr("id AS pk", "nullif(id - 1, -1) AS fk"),
        keep_hops=True,
    )
    assert len(forest.passes) <= 5
    # Spark uses scientific notation only when a size estimate is too big for its largest unit.
    assert "E+" not in get_physical_plan(forest.passes[-1].stretches.rows, "cost")
    assert forest.reached.rows.where("depth = pk AND root_pk = 0").count() == size
    subtree_sizes_df = forest.roll_up(
        forest.reached.rows.selectExpr("pk", "1L AS n"), {"n": F.sum}
    )
    assert subtree_sizes_df.where(f"n = {size} - pk").count() == size


def test_grouping_column_isolates_trees(spark):
    nodes_df = create_df(
        spark,
        [(1, None, 1), (2, 1, 1), (2, 1, 2), (3, None, 2)],
        f"{EDGE_SCHEMA}, version INT",
    )
    assert_rows_equal(
        traverse_ancestors(nodes_df, by=["version"]).reached.rows.select(
            "version", "pk"
        ),
        [(1, 1), (1, 2), (2, 3)],
    )


def test_unreachable_nodes_in_random_forest(spark, either_join):
    parents = generate_random_forest(3)
    assert_rows_equal(
        find_unreachable_nodes(create_df(spark, parents.items(), EDGE_SCHEMA)),
        expected_breaks(parents),
    )


@pytest.mark.parametrize(
    ("cycle_length", "tail_length"), [(5, 0), (25, 3), (131, 2), (2, 140)]
)
def test_cycles_and_tails_longer_than_any_reachable_chain(
    spark, cycle_length, tail_length
):
    cycle = random.Random(0).sample(range(1000, 2000), cycle_length)
    parents = dict(
        [
            (5000, None),
            *build_chain(cycle, above=cycle[-1]),
            *build_chain(range(tail_length), above=cycle[1]),
        ]
    )
    assert_rows_equal(
        find_unreachable_nodes(create_df(spark, parents.items(), EDGE_SCHEMA)),
        expected_breaks(parents),
    )


def test_nested_set_intervals_follow_depth_first_order(spark):
    parents = generate_random_forest(4)
    paths = get_reachable_paths(parents)
    positions = defaultdict(list)
    for position, key in enumerate(sorted(paths, key=lambda key: paths[key][::-1]), 1):
        for ancestor in paths[key]:
            positions[ancestor].append(position)
    expected = [
        (key, min(subtree_positions), max(subtree_positions))
        for key, subtree_positions in positions.items()
    ]
    assert_rows_equal(
        build_nested_sets(create_df(spark, parents.items(), EDGE_SCHEMA)), expected
    )
