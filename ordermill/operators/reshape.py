"""Reshaping nested orders: flatten lines, select nested fields, nested values to JSON,
rename and project to a contract, and display labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from ordermill.contracts import LINE_PREFIX

# Header fields never carried into the flat lines: the line array itself and
# nested package details.
SKIPPED_NESTED_FIELDS = ("packageDetail",)


def _q(name: str) -> str:
    return f"`{name}`"


def flatten_order_lines(orders: DataFrame, lines: str = "goodsDetail", prefix: str = LINE_PREFIX,
                        skip: Iterable[str] = SKIPPED_NESTED_FIELDS) -> DataFrame:
    """One row per order line with the header repeated and line fields prefixed.

    ``pos`` is the 0-based position of the line; an order with a null or empty
    line array keeps one row with ``pos`` 0 and null line fields.
    """
    skip = set(skip)
    header = [c for c in orders.columns if c != lines and c not in skip]
    line_type = orders.schema[lines].dataType
    fields = line_type.elementType.fieldNames()
    exploded = orders.select(*[_q(c) for c in header],
                             F.posexplode_outer(lines).alias("_pos", "_line"))
    return exploded.select(
        *[_q(c) for c in header],
        F.coalesce(F.col("_pos"), F.lit(0)).cast("int").alias("pos"),
        *[F.col("_line").getField(f).alias(prefix + f) for f in fields],
    )


def select_nested_fields(orders: DataFrame, fields: Iterable[str], lines: str = "goodsDetail") -> DataFrame:
    """Keep only the listed header fields and dotted line fields, keeping the nesting.

    ``goodsDetail.goodsNo`` style names select inside the line array; the array
    keeps its length and order, null stays null and empty stays empty. A named
    field the input lacks becomes a null string.
    """
    fields = list(fields)
    header = [f for f in fields if "." not in f]
    line_fields = [f.split(".", 1)[1] for f in fields if f.startswith(lines + ".")]
    present = set(orders.columns)
    out = [F.col(_q(f)) if f in present else F.lit(None).cast("string").alias(f) for f in header]
    if line_fields:
        elem = orders.schema[lines].dataType.elementType if lines in present else StructType([])
        have = set(elem.fieldNames())

        def pick(x):
            return F.struct(*[
                (x.getField(f) if f in have else F.lit(None).cast("string")).alias(f)
                for f in line_fields
            ])

        arr = F.transform(lines, pick) if lines in present else F.lit(None)
        out.append(arr.alias(lines))
    return orders.select(*out)


def nested_to_json(df: DataFrame, columns: Iterable[str] | None = None, suffix: str = "_json") -> DataFrame:
    """Store nested (array, map, struct) columns as compact JSON text.

    An empty or null value becomes null. With ``columns`` unset every nested
    column is converted. The JSON keeps non-ASCII characters as themselves.
    """
    nested = (ArrayType, MapType, StructType)
    cols = list(columns) if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, nested)
    ]
    out = {}
    for c in cols:
        dt = df.schema[c].dataType
        if isinstance(dt, (ArrayType, MapType)):
            empty = F.size(c) <= 0
        else:
            empty = F.lit(False)
        out[c + suffix] = F.when(F.col(c).isNotNull() & ~empty, F.to_json(c))
    return df.withColumns(out).drop(*cols)


def rename_to_contract(df: DataFrame, mapping: Mapping[str, str], defaults: Mapping[str, object],
                       types: Mapping[str, str] | None = None) -> DataFrame:
    """Rename mapped input columns, add absent contract columns, drop the rest.

    Several input spellings may map to one column; the first non-null wins.
    A contract column that no input supplies is added with its default;
    existing nulls are not filled. Output columns follow ``defaults``' order.
    """
    present = set(df.columns)
    sources: dict[str, list[str]] = {}
    for src, dst in mapping.items():
        if src in present:
            sources.setdefault(dst, []).append(src)
    out = []
    types = types or {}
    for target, default in defaults.items():
        srcs = sources.get(target)
        if srcs:
            expr = F.col(_q(srcs[0])) if len(srcs) == 1 else F.coalesce(*[F.col(_q(s)) for s in srcs])
        else:
            expr = F.lit(default)
            if target in types:
                expr = expr.cast(types[target])
            elif default is None:
                expr = expr.cast("string")
        out.append(expr.alias(target))
    return df.select(*out)


def label_columns(df: DataFrame, label_map: Mapping[str, str]) -> DataFrame:
    """Rename columns to their display labels (columns without a label keep their name)."""
    return df.withColumnsRenamed({c: label_map[c] for c in df.columns if c in label_map})
