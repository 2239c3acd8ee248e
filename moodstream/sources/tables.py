"""Read user-supplied tables, such as lexicons, watch terms, saved searches and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Fail on header or type mismatches against the schema instead of silently producing nulls.
_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "escape": '"',
}


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read `path` as CSV with a header if it ends in `.csv`, otherwise as a Parquet file or directory."""
    reader = spark.read.schema(schema)
    return (
        reader.options(**_CSV_OPTIONS).csv(path)
        if path.endswith(".csv")
        else reader.parquet(path)
    )
