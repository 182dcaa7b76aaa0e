"""Validation rules and their underlying time functions."""

from __future__ import annotations

from datetime import date
from math import nan

from branchbook.functions.times import DateRange, days_late, load_delay_seconds
from branchbook.operators.rules import (
    add_event_hour,
    drop_future_rows,
    filter_date_range,
    enforce_not_null,
    validate,
)
from branchbook.sources.lines import parse_lines
from tests.building import ts, create_df
from tests.comparing import assert_rows_equal


def create_events_df(spark, *event_times):
    return create_df(
        spark,
        [(time and ts(time),) for time in event_times],
        "event_time TIMESTAMP_NTZ",
    )


def test_not_null_constraint_is_case_insensitive_and_allows_nan(spark):
    df = create_df(
        spark,
        [(1, nan, None), (None, 1.0, "a"), (2, None, "a")],
        "a BIGINT, b DOUBLE, c STRING",
    )
    schema = [("a", "BIGINT NOT NULL"), ("b", "double Not Null"), ("c", "STRING")]
    assert_rows_equal(enforce_not_null(df, schema), [(1, nan, None)])


def test_future_filter_drops_rows_after_start_of_run_date(spark):
    df = create_events_df(spark, "2024-02-10", "2024-02-10 00:00:00.000001", None)
    assert_rows_equal(
        drop_future_rows(df, [("event_time", "timestamp")], date(2024, 2, 10)),
        [(ts("2024-02-10"),)],
    )


def test_date_range_includes_only_first_hour_of_end_date(spark):
    df = create_events_df(
        spark,
        "2010-01-06 23:59:59.999999",
        "2010-01-07",
        "2010-01-08 00:59:59.999999",
        "2010-01-08 01:00",
    )
    filtered_df = filter_date_range(df, DateRange(date(2010, 1, 7), date(2010, 1, 8)))
    assert_rows_equal(
        filtered_df, [(ts("2010-01-07"),), (ts("2010-01-08 00:59:59.999999"),)]
    )
    assert_rows_equal(
        filter_date_range(df, DateRange(date(2010, 1, 8), date(2010, 1, 7))), []
    )


def test_event_hour_handles_pre_epoch_dst_gap_and_null_timestamps(spark):
    hours_df = add_event_hour(
        create_events_df(spark, "1969-12-31 23:59:59.9", "2024-03-10 02:30", None),
        "hour",
    ).select("hour")
    assert_rows_equal(
        hours_df, [(ts("1969-12-31 23:00"),), (ts("2024-03-10 02:00"),), (None,)]
    )


def test_future_filter_compares_ltz_timestamps_in_utc(spark):
    raw_df = create_df(
        spark,
        [
            (text,)
            for text in ("2024-02-10 00:00:00Z", "2024-02-10 00:00:00.000001Z", None)
        ],
        "t STRING",
    )
    schema = [("event_time", "TIMESTAMP_LTZ")]
    run_date = date(2024, 2, 10)
    typed_df = raw_df.selectExpr("CAST(t AS TIMESTAMP_LTZ) AS event_time")
    assert drop_future_rows(typed_df, schema, run_date).count() == 1
    for df in (typed_df, parse_lines(raw_df.toDF("raw_line"), schema)):
        assert_rows_equal(
            validate(df, schema, run_date, DateRange(run_date, run_date)),
            [(ts("2024-02-10"), ts("2024-02-10"))],
        )


def test_input_without_event_time_gets_no_hour_column(spark):
    df = create_df(
        spark, [(ts("1999-01-01"),), (ts("2099-01-01"),)], "opened TIMESTAMP_NTZ"
    )
    valid_df = validate(
        df,
        [("opened", "TIMESTAMP")],
        date(2024, 2, 10),
        DateRange(date(2024, 1, 1), date(2024, 2, 1)),
    )
    assert_rows_equal(valid_df, [(ts("1999-01-01"),)])


def test_days_late_rounds_up_from_end_of_event_day(spark):
    expected_by_load_time = {
        "2024-03-08": (0, -129600.0),
        "2024-03-10": (0, 43200.0),
        "2024-03-10 00:00:00.000001": (1, 43200.000001),
        "2024-03-11": (1, 129600.0),
        "2024-03-11 01:00": (2, 133200.0),
    }
    df = create_df(
        spark,
        [
            (1, 1.0, ts("2024-03-09 12:00"), ts(load_time))
            for load_time in expected_by_load_time
        ],
        "facts",
    )
    assert_rows_equal(
        df.select(days_late(), load_delay_seconds()), expected_by_load_time.values()
    )
