"""Schema work for imports: infer storage types of new text columns, and evolve a
table's schema additively."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, _parse_datatype_string

from ordermill.functions import as_col, parse_timestamp

# Value tests, tried in order; the first that every non-empty value passes wins.
_INTEGER = r"^-?(0|[1-9][0-9]*)$"
_DECIMAL = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?$"


def _q(name: str) -> str:
    return f"`{name}`"


def infer_column_types(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per text column: ``column_name``, ``spark_type``.

    Over the values other than null and ``''``, the first rule every value
    meets decides: integer without leading zeros fitting 64 bits -> ``bigint``;
    plain decimal -> ``decimal(18,6)``; ``yyyy-MM-dd HH:mm:ss`` -> ``timestamp``;
    true/false in any case -> ``boolean``. Otherwise a name containing 日期
    ("date") or ending in ``date`` gives ``date``, and anything else ``string``.
    Codes with leading zeros therefore stay text. One aggregation pass.
    """
    names = list(columns) if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)
    ]
    aggs = [agg for i, n in enumerate(names) for agg in kinds_of_value(F.when(F.col(_q(n)) != "", F.col(_q(n))), str(i))]
    rows = [F.struct(F.lit(n).alias("column_name"), inferred_type(F.lit(n), str(i)).alias("spark_type")) for i, n in enumerate(names)]
    return df.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.column_name", "r.spark_type")


def kinds_of_value(value: str | Column, suffix: str = "") -> list[Column]:
    """Aggregates that tell which storage types hold every non-null value, for :func:`inferred_type`."""
    v = as_col(value)
    return [
        F.bool_and(F.when(v.isNotNull(), v.rlike(_INTEGER) & v.try_cast("bigint").isNotNull())).alias(f"all_integer{suffix}"),
        F.bool_and(v.rlike(_DECIMAL)).alias(f"all_decimal{suffix}"),
        F.bool_and(F.when(v.isNotNull(), parse_timestamp(v).isNotNull())).alias(f"all_time{suffix}"),
        F.bool_and(F.lower(v).isin("true", "false")).alias(f"all_boolean{suffix}"),
    ]


def inferred_type(name: str | Column, suffix: str = "") -> Column:
    """The storage type of a column called ``name``, from the aggregates of its values."""
    name = as_col(name)
    return (F.when(F.col(f"all_integer{suffix}"), "bigint")
            .when(F.col(f"all_decimal{suffix}"), "decimal(18,6)")
            .when(F.col(f"all_time{suffix}"), "timestamp")
            .when(F.col(f"all_boolean{suffix}"), "boolean")
            .when(name.contains("日期") | F.lower(name).endswith("date"), "date").otherwise("string"))


def evolve_schema(target: StructType, batch: DataFrame, inferred: dict[str, str] | None = None) -> StructType:
    """The target's columns in order and type, then the batch's new columns in
    batch order, typed by ``inferred`` (column -> type) or kept as they are.
    Nothing is dropped or retyped; names match exactly."""
    have = {f.name for f in target.fields}
    extra = []
    for f in batch.schema.fields:
        if f.name in have:
            continue
        t = (inferred or {}).get(f.name)
        extra.append(StructField(f.name, _parse_datatype_string(t) if t else f.dataType, True))
    return StructType(list(target.fields) + extra)


def align_to_schema(df: DataFrame, schema: StructType, cast=None) -> DataFrame:
    """Select ``schema``'s columns from ``df``: present ones cast to the declared type
    (with ``cast(column, type)`` when given), absent ones as typed nulls."""
    from ordermill.operators.clean import cast_value

    cast = cast or (lambda c, t: cast_value(c, t))
    present = set(df.columns)
    out = []
    for f in schema.fields:
        if f.name in present:
            src = df.schema[f.name].dataType
            col = F.col(_q(f.name))
            expr = col if src == f.dataType else cast(col, f.dataType.simpleString())
        else:
            expr = F.lit(None).cast(f.dataType)
        out.append(expr.cast(f.dataType).alias(f.name))
    return df.select(*out)
