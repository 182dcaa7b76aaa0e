"""User exports: headerless CSV partitioned by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchbook.sources.schemas import Columns
from branchbook.sources.tables import partitioned_writer, read_files

# Export format: nulls and empty strings are written as empty fields, whitespace is preserved, and
# timestamps are UTC with millisecond precision.
EXPORT_CSV_OPTIONS = {
    "header": "false",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
}


def write_export(
    df: DataFrame, path: str, *partition_cols: str, balance: bool = True
) -> None:
    """Write CSV partitioned by the given columns, overwriting the partitions present in ``df``."""
    with partitioned_writer(df, *partition_cols, balance=balance) as writer:
        writer.options(**EXPORT_CSV_OPTIONS).csv(path)


def read_export(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read an export, including its partition columns. A quoted location may span multiple lines."""
    return read_files(
        spark,
        [path],
        columns,
        "csv",
        multiLine="true",
        mode="FAILFAST",
        **EXPORT_CSV_OPTIONS,
    )
