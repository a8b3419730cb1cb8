"""Table maintenance jobs: create-if-absent catalog tables, additive schema
evolution, and publishing a batch that may carry new columns."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.operators.schema import align_to_schema, evolve_schema, infer_column_types
from ordermill.sinks.publish import PublishedTable, PublishResult


def ensure_table(spark: SparkSession, database: str, table: str, location: str,
                 schema: StructType | None = None) -> bool:
    """Create ``database`` and ``database.table`` (Parquet at ``location``) when absent.

    An existing table keeps its data and schema, whatever ``schema`` says.
    Ensuring a missing table without a schema raises and creates nothing.
    Returns True when the table was created.
    """
    name = f"`{database}`.`{table}`"
    if spark.catalog.tableExists(f"{database}.{table}"):
        return False
    if schema is None:
        raise ValueError(f"table {database}.{table} does not exist and no schema was declared")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION '{location}'")
    return True


def ensure_table_example(spark: SparkSession, rows: DataFrame, location: str) -> DataFrame:
    """Ensure a table with ``rows``' schema, append the rows, ensure it again with a
    wider declared schema, and return what the table holds (data and schema
    untouched by the second call)."""
    database = f"ordermill_{uuid.uuid4().hex[:12]}"
    ensure_table(spark, database, "t", location, rows.schema)
    rows.write.insertInto(f"{database}.t")
    wider = StructType(list(rows.schema.fields)).add("note", "string")
    ensure_table(spark, database, "t", location, wider)
    return spark.table(f"{database}.t")


def evolved_schema_report(target: StructType, batch: DataFrame) -> tuple[StructType, DataFrame]:
    """The evolved schema (target columns first, then the batch's new text columns
    typed by inference) and a report with one row per column."""
    new_text = [f.name for f in batch.schema.fields if f.name not in {t.name for t in target.fields}]
    inferred = {}
    if new_text:
        inferred = {r["column_name"]: r["spark_type"]
                    for r in infer_column_types(batch, new_text).collect()}
    schema = evolve_schema(target, batch, inferred)
    spark = batch.sparkSession
    report = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)],
        "ordinal int, column_name string, spark_type string")
    return schema, report


def publish_evolving(spark: SparkSession, df: DataFrame, table_root: str, *,
                     allow_empty: bool = False) -> PublishResult:
    """Publish ``df`` whole; when the table exists, its columns are kept in order and
    type, ``df``'s new columns are appended (typed by inference when text), and
    columns ``df`` lacks read null. Schema and data switch together."""
    table = PublishedTable(spark, table_root)
    target = table.schema()
    if target is not None:
        schema, _ = evolved_schema_report(target, df)
        df = align_to_schema(df, schema)
    return table.replace(df, allow_empty=allow_empty)


def column_report(df: DataFrame) -> DataFrame:
    """One row per column: ordinal, name, Spark type."""
    return df.sparkSession.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "ordinal int, column_name string, spark_type string").orderBy(F.col("ordinal"))
