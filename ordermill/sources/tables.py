"""Readers for the landed feeds and masters, always with a declared schema.

A declared schema keeps the read independent of file inference, and for the
nested order feed it narrows the scan to the fields the job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.contracts import source_schema


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read landed table ``name`` under ``base_dir`` with its declared schema."""
    return spark.read.schema(schema or source_schema(name)).parquet(table_path(base_dir, name))
