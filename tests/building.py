"""Builders for small test tables. All data, including the malformed lines, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from branchbook.queries.dataset import TABLE_SCHEMAS, filter_clean_facts

ts = datetime.fromisoformat

_ARROW_TYPES = {
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "FLOAT": pa.float32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

LOCATIONS = (
    *(
        None,
        "",
        "  ",
        "\t",
        " padded ",
        "plain",
        "Plain",
        "café",
        "café",
        "\U0001f333",
        "x" * 5000,
    ),
    *(
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash",
        "ends\\",
        'a,\\"',
        "\\\\,",
        "#hash",
        "null",
    ),
    *("two\nlines", "cr\r\nlf"),
)
AMOUNTS = (
    None,
    nan,
    inf,
    -inf,
    0.0,
    -0.0,
    0.1,
    2.5,
    2.5,
    -7.25,
    1000.0,
    16777216.0,
    1e-7,
)
EVENT_TIMES = (
    *(
        None,
        ts("1969-12-31 23:59:59.5"),
        ts("2009-12-31 23:59:59.999999"),
        ts("2080-09-12"),
        ts("2010-01-01"),
    ),
    *(
        ts("2010-01-07"),
        ts("2010-01-08 00:59:59.999999"),
        ts("2010-01-08 01:00"),
        ts("2010-03-14 00:30:00.000500"),
    ),
    *(
        ts("2024-02-03 12:00"),
        ts("2024-02-03 13:00"),
        ts("2024-02-03 14:00:00.000001"),
        ts("2024-02-06 05:59:59"),
    ),
    *(
        ts("2024-02-06 06:00"),
        ts("2024-02-08"),
        ts("2024-02-08 00:10"),
        ts("2024-02-09"),
        ts("2024-02-09 23:59:59"),
    ),
    *(ts("2024-02-10"), ts("2024-02-10 00:00:00.000001")),
)
LOAD_TIMES = (
    *(
        ts("2024-01-30 01:00"),
        ts("2024-02-04"),
        ts("2024-02-04 00:00:00.000001"),
        ts("2024-02-08 23:00"),
    ),
    *(
        ts("2024-02-09"),
        ts("2024-02-09 01:00"),
        ts("2024-02-10"),
        ts("2024-02-10 05:00"),
    ),
)
KEY_TEXTS = (
    "1",
    "2",
    "3",
    "5",
    "8",
    "+4",
    "007",
    '"2"',
    "-3",
    "",
    '""',
    " 1",
    "1.0",
    "x",
    "9223372036854775808",
    "١",
)
AMOUNT_TEXTS = (
    *("1.5", "-2", ".5", "5.", "1e3", " 2.5 ", '" 3 "', "NaN", "", '""'),
    *(" ", "nan", "1.5f", "Infinity", '"1,5"'),
)
TIME_TEXTS = (
    *("2010-01-07T05:50:00.000Z", "2010-03-10 06:40:00"),
    *("2024-02-08T01:30:00.123456+02:00", "2024-02-08T12:00:00-00:30"),
    *(
        "2024-02-09",
        "2024-02-10",
        "2011",
        " 2010-01-08 ",
        '"2010-03-14T00:30:00"',
        "2024-02-10T00:00:00.000001",
    ),
    *(
        "2010-01-01T00:00:00+00:01",
        "2080-09-12T00:00:00.000Z",
        "",
        "   ",
        "NaN  ",
        "3030387",
        "2023-02-29",
        "2024-1-5",
    ),
    *(
        "01-01-2024T07:30:00.000Z",
        "2024-02-01T24:00:00",
        "2024-02-01T10:00",
        "2024-02-01T10:00:00+18:01",
        "soon",
    ),
)


def create_arrow_table(rows: Iterable[Sequence], ddl: str) -> pa.Table:
    """Rows under a schema such as ``pk BIGINT, location STRING``."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[sql_type])
            for name, sql_type in map(str.split, ddl.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], table_or_ddl: str
) -> DataFrame:
    """Create a DataFrame with the schema of a named input table, or with an explicit DDL schema."""
    ddl = TABLE_SCHEMAS.get(table_or_ddl, table_or_ddl)
    return spark.createDataFrame(create_arrow_table(rows, ddl), ddl)


def clean_facts(spark: SparkSession, *facts: Sequence) -> DataFrame:
    """Build a DataFrame of clean facts from ``(pk, notional, event time[, load time])``, with times as ISO strings."""
    rows = [
        (pk, notional, ts(times[0]), ts(times[-1])) for pk, notional, *times in facts
    ]
    return filter_clean_facts(create_df(spark, rows, "facts"))


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), ddl), folder / f"{name}.parquet"
        )
    return str(folder)


def list_data_files(table_path: str | Path) -> dict[str, set[str]]:
    """Return a table's data files, grouped by top-level partition value."""
    root = Path(str(table_path).removeprefix("file:"))
    files = {}
    for file in root.rglob("part-*"):
        partition_dir, *subpath = file.relative_to(root).parts
        files.setdefault(
            partition_dir.partition("=")[2].replace("%3A", ":"), set()
        ).add("/".join(subpath))
    return files


def build_chain(keys: Sequence[int], above: int | None) -> list[tuple[int, int | None]]:
    """Return ``(child, parent)`` edges that chain the keys, with ``above`` as the parent of the first."""
    return list(zip(keys, [above, *keys]))


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all tables with boundary timestamps, unusual values, duplicates, deep chains, cycles and orphans."""
    rng = random.Random(7)
    edges = [
        *[
            (1, None),
            (2, None),
            (-(2**63), None),
            (0, 1),
            (2**63 - 1, 0),
            (-5, 2),
            (99, None),
        ],
        *[(key, rng.choice([1, 2, 0, -5, *range(10, key)])) for key in range(10, 50)],
        *build_chain(rng.sample(range(100, 130), 30), above=12),
        *build_chain(range(200, 230), above=404),
        *build_chain(range(300, 307), above=306),
        *build_chain(range(260, 290), above=303),
        *[(500, 500), (501, 500), (502, 405)],
    ]
    nodes = [(pk, fk, rng.choice(LOCATIONS)) for pk, fk in edges]
    keys = [pk for pk, _ in edges] + [None, 404, 777] * 3 + [1, 0, 12] * 15

    def generate_facts(
        count: int, event_times: Sequence, load_times: Sequence
    ) -> list[tuple]:
        rows = [
            tuple(map(rng.choice, (keys, AMOUNTS, event_times, load_times)))
            for _ in range(count)
        ]
        return rows + rng.choices(rows, k=count // 5)

    original = [
        *generate_facts(900, EVENT_TIMES, LOAD_TIMES),
        (99, 1.0, ts("2024-02-07 03:30"), LOAD_TIMES[3]),
    ]
    restated = [
        *generate_facts(40, EVENT_TIMES[:8], [ts("2024-02-11 06:00")]),
        *generate_facts(
            30, [*EVENT_TIMES[6:10], ts("2024-02-05 05:05")], [ts("2024-02-11 18:00")]
        ),
        *[
            (*fact[:3], ts("2024-02-12"))
            for fact in original
            if fact[2] == ts("2024-02-09")
        ],
        *[
            (None, 1.0, hour, ts("2024-02-12"))
            for hour in (ts("2010-01-07"), ts("2024-02-08"), ts("2024-02-02"))
        ],
    ]
    days = [
        None,
        date(1999, 1, 1),
        date(2010, 1, 1),
        date(2010, 1, 8),
        date(2024, 2, 3),
        date(2024, 2, 8),
    ]
    days += [date(2024, 2, 9), date(2024, 2, 10), date(9999, 12, 31)]
    return {
        "nodes": nodes,
        "node_dumps": _generate_tree_dumps(rng, nodes),
        "facts": original,
        "restated_facts": restated,
        "fact_lines": _generate_fact_lines(rng),
        "node_lines": list(enumerate(_NODE_LINES)),
        "export_requests": [
            (n, *rng.choices(days, k=2), rng.choice(LOAD_TIMES)) for n in range(-2, 18)
        ],
        "subtree_requests": [
            (n, rng.choice(keys), *rng.choices(days, k=2)) for n in range(300)
        ],
    }


def _generate_tree_dumps(rng: random.Random, nodes: list[tuple]) -> list[tuple]:
    """Generate snapshots that each mutate the original tree, so changes get reverted and deleted nodes reappear."""
    rows = []
    for index, dump_time in enumerate(
        map(ts, ("2010-01-08 01:00", "2024-02-01", "2024-02-06 06:00", "2024-02-09"))
    ):
        for pk, fk, location in nodes + [(404, 2, "found"), (777, 404, None)][:index]:
            if pk != 99 and (pk < 10 or rng.random() > 0.03):
                new_fk = (
                    rng.choice([None, 1, 2, 20, 405]) if rng.random() < 0.06 else fk
                )
                new_location = rng.choice(LOCATIONS) if rng.random() < 0.2 else location
                rows.append((pk, new_fk, new_location, dump_time))
    return rows


def _generate_fact_lines(rng: random.Random) -> list[tuple]:
    lines = [
        ",".join(map(rng.choice, (KEY_TEXTS, AMOUNT_TEXTS, TIME_TEXTS)))
        for _ in range(1200)
    ]
    lines += [
        "",
        "   ",
        "\t",
        ",",
        ",,",
        ",,,",
        "pk,notional,event_time",
        "1,2.0",
        "1;2;2011",
        "1,2.0,2011,extra",
    ]
    lines += [
        '"1,2.0,2011',
        '"1"x,2.0,2011',
        '1,"2.0" ,2011',
        '1,"2""0",2011',
        '1,2.0,"2011\\"',
        "1,2.0,2011" * 2000,
    ]
    files = ["a.csv", "A.csv", "b.csv "]
    return [
        (n, rng.choice(files), rng.choice(LOAD_TIMES), line)
        for n, line in enumerate(lines)
    ]


_NODE_LINES = (
    *("1,,NORTH", "2,,", "3,1, padded ", "3,1, padded ", "3,2,second parent"),
    *('4,3,"a,b"', '"5","4","say \\"hi\\" \\\\"'),
    *(
        "5,1,also higher up",
        "7,5,café",
        "7,,also a root",
        '8,7,5" tall',
        "-3,8,back\\slash",
        '9,8,""',
        "9,8,  ",
    ),
    *(
        "20,404,orphan",
        "21,20,below orphan",
        "30,31,cycle",
        "31,30,cycle",
        "32,32,own parent",
        "4,30,unreached parent",
    ),
    *(
        "",
        "  ",
        "pk,fk,location",
        ",1,no key",
        "40,none,bad parent",
        "41,1",
        "42,1,a,b",
        '43,1,"open',
        " 44,1,spaced",
    ),
)
