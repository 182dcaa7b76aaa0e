"""Line-by-line parsing of headerless CSV against a declared schema."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchbook.functions.fields import unquote_field, parse_field, split_fields
from branchbook.sources.files import WRITE_OPTIONS
from branchbook.sources.schemas import Columns, to_struct_type


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory as one ``raw_line`` row per line."""
    return spark.read.text(path).toDF("raw_line")


def read_named_lines(
    spark: SparkSession, path: str, file_names: Collection[str]
) -> DataFrame:
    """Read each ``raw_line`` and its ``file_name`` from the named files in a directory. No other file is opened."""
    lines = spark.read.text(path).selectExpr("_metadata.file_name", "value AS raw_line")
    # Build a single SQL string, since passing thousands of names to the JVM one by one takes seconds.
    file_names_sql = ", ".join(
        f"string(X'{name.encode().hex()}')" for name in file_names
    )
    return lines.where(
        f"file_name IN ({file_names_sql})" if file_names_sql else "false"
    )


def write_lines(lines: DataFrame, path: str) -> str:
    """Restore archived ``raw_line`` values as new text files in a directory and return its path."""
    lines.select("raw_line").write.mode("append").options(**WRITE_OPTIONS).text(path)
    return path


def diagnose_lines(lines: DataFrame, columns: Columns) -> DataFrame:
    """Parse ``raw_line`` into the declared columns and add the line's first parse error as ``fault``.

    ``fault`` is ``blank``, ``field_count``, ``bad_<column>``, or null for a well-formed line.
    """
    schema = to_struct_type(columns)
    raw_cols = {
        f"_text_{index}": unquote_field(F.get("_fields", index))
        for index in range(len(schema))
    }
    parsed_cols = [
        parse_field(F.col(raw_col), field.dataType).alias(field.name)
        for raw_col, field in zip(raw_cols, schema)
    ]
    parse_error_cases = " ".join(
        f"WHEN `{field.name}` IS NULL AND {raw_col} IS NOT NULL THEN 'bad_{field.name}'"
        for raw_col, field in zip(raw_cols, schema)
    )
    fault_sql = f"""CASE WHEN trim(raw_line) = '' THEN 'blank'
                     WHEN NOT array_size(_fields) <=> {len(schema)} THEN 'field_count' {parse_error_cases} END AS fault"""
    return (
        lines.withColumn("_fields", split_fields(F.col("raw_line")))
        .withColumns(raw_cols)
        # A filter pushed below a plain projection would reparse the line for each of its terms.
        # A generator blocks predicate pushdown, so every field is parsed once.
        .select("*", F.inline(F.array(F.struct(*parsed_cols))))
        .selectExpr(
            *[f"`{name}`" for name in (*lines.columns, *schema.names)], fault_sql
        )
    )


def parse_lines(lines: DataFrame, columns: Columns) -> DataFrame:
    """Replace ``raw_line`` with the parsed columns and drop malformed lines."""
    return (
        diagnose_lines(lines, columns).where("fault IS NULL").drop("raw_line", "fault")
    )
