"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from offerscope.schemas import DEALERS, TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """The Parquet path of a named table under a tables folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with its declared schema, never inferred."""
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def read_documents(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a document table (stored documents or fetched pages).

    Parsing runs in as many tasks as the scan has splits; for large rows, lower
    ``spark.sql.files.maxPartitionBytes``.
    """
    return read_table(spark, root, name)


def load_dealers(spark: SparkSession, path: str) -> DataFrame:
    """The dealer lookup ``(dealer_name, iso_code, city, lat, lon)``.

    Read as stored: names are not trimmed, case-folded or deduplicated, so a
    name listed twice joins twice. ``path`` is a Parquet file or folder; a
    path ending in ``.csv`` is read as CSV with a header and the same schema.
    """
    if path.endswith(".csv"):
        from offerscope.sources.exports import CSV_READ_OPTIONS
        return spark.read.schema(DEALERS).options(**CSV_READ_OPTIONS).csv(path)
    return spark.read.schema(DEALERS).parquet(path)
