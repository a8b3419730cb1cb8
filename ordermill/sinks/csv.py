"""Headed UTF-8 CSV export with a byte-order mark, and its reader.

Every value is written as text (timestamps as ``yyyy-MM-dd HH:mm:ss``,
decimals with their scale), quoted per RFC 4180 with doubled quotes, with
outer white space kept. Each task writes one headed part, so an export of
any size is written in parallel; every part starts with the byte-order mark
and the header, and the reader accepts a folder of such parts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions import blank_to_null

BOM = "\ufeff"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, *, bom: bool = True) -> None:
    """Write ``df`` as headed CSV parts under ``path`` (a new folder)."""
    text = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    if bom and text.columns:
        first = text.columns[0]
        text = text.withColumnRenamed(first, BOM + first)
    text.write.options(**_CSV_OPTIONS).option("lineSep", "\n").mode("errorifexists").csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read headed CSV as text; a leading byte-order mark is dropped from the header.

    Both an empty field and ``""`` read as null. With ``columns`` the header is
    taken as given (every column text), otherwise from the file.
    """
    reader = spark.read.options(**_CSV_OPTIONS).option("multiLine", "true")
    if columns is not None:
        schema = ", ".join(f"`{c}` string" for c in columns)
        df = reader.option("enforceSchema", "true").schema(schema).csv(path)
    else:
        df = reader.option("inferSchema", "false").csv(path)
        first = df.columns[0]
        if first.startswith(BOM):
            df = df.withColumnRenamed(first, first[len(BOM):])
    return df.select(*[blank_to_null(F.col(f"`{c}`")).alias(c) for c in df.columns])


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast text columns back to declared types (see ``operators.clean.cast_value``)."""
    from ordermill.operators.clean import cast_value

    return df.withColumns({c: cast_value(F.col(f"`{c}`"), t).cast(t) for c, t in types.items() if c in df.columns})


def roundtrip_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as headed BOM CSV under ``path`` and read it back cast to
    ``df``'s types: the exported file as a reader of it sees it."""
    write_csv(df, path)
    text = read_csv_text(df.sparkSession, path, columns=df.columns)
    return cast_columns(text, {f.name: f.dataType.simpleString() for f in df.schema.fields})
