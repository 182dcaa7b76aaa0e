"""Reading and parsing raw lines. The malformed lines are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from math import inf, nan

from branchbook.sources.lines import (
    diagnose_lines,
    parse_lines,
    read_lines,
    read_named_lines,
)
from branchbook.sources.schemas import RAW_FACT_SCHEMA, TREE_SCHEMA
from branchbook.sources.tables import list_files
from tests.building import ts, create_df
from tests.comparing import assert_rows_equal, collect_rows

UNPARSEABLE = object()


def create_lines_df(spark, lines):
    return create_df(spark, [(line,) for line in lines], "raw_line STRING")


def assert_parsed_values(spark, data_type, cases):
    """Assert that each input string, used as the second field of a line, parses to its expected value."""
    diagnosed_df = diagnose_lines(
        create_lines_df(spark, [f"x,{text}" for text in cases]),
        [("x", "STRING"), ("v", data_type)],
    )
    expected = [
        (
            (f"x,{text}", None, "bad_v")
            if value is UNPARSEABLE
            else (f"x,{text}", value, None)
        )
        for text, value in cases.items()
    ]
    assert_rows_equal(diagnosed_df.select("raw_line", "v", "fault"), expected)


def test_parses_integers(spark):
    valid = {
        "7": 7,
        "+7": 7,
        "-7": -7,
        "0" * 30 + "7": 7,
        '"7"': 7,
        "": None,
        '""': None,
        str(-(2**63)): -(2**63),
    }
    invalid = [" 7", "7 ", " ", "7.0", "7L", "1e3", "-", "0x7", "٧", "7 ", str(2**63)]
    assert_parsed_values(spark, "BIGINT", valid | dict.fromkeys(invalid, UNPARSEABLE))
    assert_parsed_values(
        spark, "INTEGER", {str(2**31 - 1): 2**31 - 1, str(2**31): UNPARSEABLE}
    )


def test_parses_floats(spark):
    valid = {"1.5": 1.5, " -2 ": -2.0, ".5": 0.5, "5.": 5.0, "+25E-1": 2.5, "NaN": nan}
    valid |= {"16777217": 16777216.0, "1e99": inf}
    invalid = [
        " ",
        "nan",
        "-NaN",
        "Infinity",
        "inf",
        "1.5f",
        "1d",
        "0x1p3",
        ".",
        "1e",
        "1.2.3",
        '"1,5"',
        "\t1",
    ]
    assert_parsed_values(spark, "FLOAT", valid | dict.fromkeys(invalid, UNPARSEABLE))


def test_parses_timestamps(spark):
    valid = {
        "2011": ts("2011-01-01"),
        " 2024-02-29 ": ts("2024-02-29"),
        "2024-03-10 02:30:00": ts("2024-03-10 02:30"),
        "2010-01-01T07:30:00.5Z": ts("2010-01-01 07:30:00.5"),
        "2010-01-01T00:00:00.000001+02:00": ts("2009-12-31 22:00:00.000001"),
        "2010-01-01T23:45:00-00:30": ts("2010-01-02 00:15"),
        "2010-01-01T18:00:00+18:00": ts("2010-01-01"),
        "1582-10-10": ts("1582-10-10"),
    }
    invalid = [
        *(
            "   ",
            "NaN",
            "3030387",
            "20240",
            "0000",
            "2024-02",
            "2024-1-5",
            "2023-02-29",
            "2010-13-41T07:30:00.000Z",
        ),
        *(
            "01-01-2024T07:30:00.000Z",
            "2024-02-01Z",
            "2024-02-01T10:00",
            "2024-02-01T24:00:00",
            "2024-02-01T10:00:60",
        ),
        *(
            "2024-02-01T10:00:00.",
            "2024-02-01T10:00:00.1234567",
            "2024-02-01T10:00:00+18:01",
        ),
        *(
            "2024-02-01T10:00:00+0200",
            "2024-02-01t10:00:00",
            "2024-02-01T10:00:00 UTC",
            "now",
        ),
    ]
    assert_parsed_values(
        spark, "timestamp", valid | dict.fromkeys(invalid, UNPARSEABLE)
    )


def test_strings_are_unquoted_but_otherwise_preserved(spark):
    long_text = 'a\\"' * 50_000
    cases = {
        " a ": " a ",
        '"a,b"': "a,b",
        '"\\"a\\\\"': '"a\\',
        '"a\\n"': "a\\n",
        'a"b\\': 'a"b\\',
    }
    assert_parsed_values(
        spark,
        "STRING",
        cases | {'""': None, '" "': " ", f'"{long_text}"': 'a"' * 50_000},
    )


def test_parses_dates_decimals_and_booleans(spark):
    assert_parsed_values(
        spark, "DATE", {"2024-02-29": date(2024, 2, 29), "2024-2-9": UNPARSEABLE}
    )
    assert_parsed_values(
        spark,
        "DECIMAL(4, 2)",
        {"12.5": Decimal("12.50"), "123.4": UNPARSEABLE, "NaN": UNPARSEABLE},
    )
    assert_parsed_values(spark, "BOOLEAN", {"true": True, "perhaps": UNPARSEABLE})


def test_reports_first_parse_error_per_line(spark):
    errors = {
        **dict.fromkeys(["", "   "], "blank"),
        **dict.fromkeys(
            ["1,2", "1,2,2011,", '"1,2,2011', '"1" ,2,2011', '1,"2""",2011', "\t"],
            "field_count",
        ),
        **{
            "pk,notional,event_time": "bad_pk",
            "1,x,x": "bad_notional",
            "1,2,x": "bad_event_time",
            ",,": None,
        },
    }
    assert_rows_equal(
        diagnose_lines(create_lines_df(spark, errors), RAW_FACT_SCHEMA).select(
            "raw_line", "fault"
        ),
        errors.items(),
    )


def test_column_pruning_does_not_change_which_lines_are_dropped(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(
        "1,1.0,2011\r\nx,2.0,2011\n3,x,2011\n4,4.0,x\n\n5,5.0\n6,6.0,2011,x\n7,,"
    )
    parsed_df = parse_lines(read_lines(spark, str(tmp_path)), RAW_FACT_SCHEMA)
    assert parsed_df.count() == 2
    assert [
        len(collect_rows(parsed_df.select(column))) for column in parsed_df.columns
    ] == [2, 2, 2]


def test_unparseable_parent_key_does_not_create_root(spark):
    assert_rows_equal(
        parse_lines(create_lines_df(spark, ["1,,a", "2,none,b", "3, ,c"]), TREE_SCHEMA),
        [(1, None, "a")],
    )


def test_read_named_lines_opens_only_requested_files(spark, tmp_path):
    # The older file has a .gz extension but is not compressed, so opening it would fail.
    for name in ("old.csv.gz", "new.csv"):
        (tmp_path / name).write_text("1,1.0,2011")
    assert_rows_equal(
        list_files(spark, str(tmp_path)).select("file_name", "length"),
        [("old.csv.gz", 10), ("new.csv", 10)],
    )
    assert_rows_equal(
        read_named_lines(spark, str(tmp_path), ["new.csv"]), [("new.csv", "1,1.0,2011")]
    )
