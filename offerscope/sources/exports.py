"""Exports: JSON Lines documents and CSV reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV dialect of the reports: a header line, UTF-8, fields quoted when needed
# and quotes inside fields doubled, as spreadsheet tools expect.
CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
               "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Reading back: an empty string is written quoted ("") and a NULL as nothing.
# The parser hands the null marker to unquoted empty fields only, so a marker
# that never occurs in text keeps "" apart from NULL.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


# Times with all their digits; by default the writer cuts them to milliseconds.
JSON_OPTIONS = {"encoding": "UTF-8", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def export_json(df: DataFrame, path: str) -> None:
    """Write rows as UTF-8 JSON Lines, one object per row, non-ASCII as is.

    String columns holding JSON documents are written as strings, unchanged.
    """
    df.write.mode("errorifexists").options(**JSON_OPTIONS).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines files back with a declared schema."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write report rows as UTF-8 CSV files with one header line each."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export back with the header and declared column types."""
    return (spark.read.schema(schema).options(**CSV_READ_OPTIONS)
            .option("enforceSchema", "false").csv(path))
