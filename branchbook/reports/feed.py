"""Line-level validation and join reports for the raw fact feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from branchbook.functions.fields import parse_field
from branchbook.functions.times import DateRange, to_utc_date, timestamp_sql
from branchbook.sources.checkpoints import MeasuredFrame
from branchbook.sources.lines import diagnose_lines, parse_lines
from branchbook.sources.schemas import RAW_FACT_SCHEMA


def classify_lines(lines: DataFrame, run_date: date, period: DateRange) -> DataFrame:
    """Parse each line and add its first rejection ``reason``, which is null for valid lines."""
    reason = F.expr(
        f"""CASE WHEN fault = 'bad_event_time' THEN 'bad_time'
                 WHEN fault IS NOT NULL THEN fault
                 WHEN pk IS NULL THEN 'null_pk'
                 WHEN event_time IS NULL THEN 'null_time'
                 WHEN event_time > {timestamp_sql(run_date)} THEN 'future'
                 WHEN event_time < {timestamp_sql(period.first_hour)} THEN 'too_early' END"""
    )
    too_late = F.when(~period.covers("event_time"), "too_late")
    return diagnose_lines(lines, RAW_FACT_SCHEMA).withColumn(
        "reason", F.coalesce(reason, too_late)
    )


def summarize_file_quality(classified_lines: DataFrame) -> DataFrame:
    """Return valid and rejected line counts and the time range of valid events for each delivered file."""
    return classified_lines.groupBy("file_name").agg(
        F.expr("count(*) AS n_lines"),
        F.expr("count(fault) AS n_malformed"),
        F.expr("count_if(reason IN ('null_pk', 'null_time')) AS n_incomplete"),
        F.expr("count_if(reason IN ('future', 'too_late')) AS n_future"),
        F.expr("count_if(reason = 'too_early') AS n_too_early"),
        F.expr("count_if(reason IS NULL) AS n_kept"),
        F.expr("min(IF(reason IS NULL, event_time, NULL)) AS first_event"),
        F.expr("max(IF(reason IS NULL, event_time, NULL)) AS last_event"),
    )


def count_event_time_errors(lines: DataFrame, run_date: date) -> DataFrame:
    """Count invalid event times by load date and error type, over all lines with exactly three fields."""
    fields = parse_lines(
        lines,
        [("pk_text", "STRING"), ("notional_text", "STRING"), ("time_text", "STRING")],
    )
    parsed = fields.withColumn("time_text", F.expr("trim(coalesce(time_text, ''))"))
    parsed = parsed.withColumn(
        "event_time", parse_field(F.col("time_text"), TimestampNTZType())
    )
    error_type_sql = f"""CASE WHEN event_time IS NOT NULL THEN IF(event_time > {timestamp_sql(run_date)}, 'future', NULL)
                    WHEN time_text = '' THEN 'missing'
                    WHEN time_text = 'NaN' THEN 'nan'
                    WHEN time_text NOT RLIKE '[^0-9]' THEN 'number'
                    WHEN time_text RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}' THEN 'out_of_bounds'
                    WHEN time_text RLIKE '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}' THEN 'day_first'
                    ELSE 'other' END"""
    return (
        # Use a generator so the expression is evaluated once rather than again in the filter.
        parsed.selectExpr("*", f"explode(array({error_type_sql})) AS kind")
        .where("kind IS NOT NULL")
        .groupBy(to_utc_date("load_time").alias("load_day"), "kind")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("count(DISTINCT file_name) AS n_files"),
            F.expr("min(line_id) AS first_line_id"),
        )
    )


def reconcile_row_counts(
    classified_lines: DataFrame, lookup: MeasuredFrame
) -> DataFrame:
    """Reconcile input and output row counts by load date: joined = lines - rejected - unmatched + extra."""
    per_key = classified_lines.groupBy(
        to_utc_date("load_time").alias("load_day"),
        F.expr("IF(reason IS NULL, pk, NULL) AS pk"),
    )
    match_counts = lookup.narrow(
        lambda df: df.groupBy("pk").agg(F.expr("count(*) AS n_matches"))
    )
    return (
        per_key.agg(F.expr("count(*) AS n"))
        .join(match_counts.for_join(), "pk", "left")
        .groupBy("load_day")
        .agg(
            F.expr("sum(n) AS n_lines"),
            F.expr("sum(IF(pk IS NULL, n, 0)) AS n_rejected"),
            F.expr("sum(IF(pk IS NULL, 0, n)) AS n_validated"),
            F.expr(
                "sum(IF(pk IS NOT NULL AND n_matches IS NULL, n, 0)) AS n_unmatched"
            ),
            F.expr("sum(n * coalesce(n_matches - 1, 0)) AS n_extra"),
            F.expr("sum(n * coalesce(n_matches, 0)) AS n_joined"),
        )
    )
