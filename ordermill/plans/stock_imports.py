"""Stock exports that operators download and land as files: import them day by day into a
table that takes up their extra columns, show how its columns changed, and compare it with the other stock feeds.

A landed line is a list of cells, each with its display label. The table starts with the columns
of the stock snapshot. A label that it lacks becomes a new column at its end, typed by that day's values; no column is
dropped or retyped later, so a value of another kind reads null there and counts as a misfit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.contracts import STOCK_CONTRACT, labels
from ordermill.functions import null_tokens, parse_decimal, parse_timestamp
from ordermill.operators.clean import cast_value
from ordermill.operators.schema import inferred_type, kinds_of_value
from ordermill.plans.stock_jobs import STOCK_DAY, stock_snapshot
from ordermill.session import work_dir
from ordermill.sinks.publish import PublishedTable
from ordermill.sources.tables import read_table

#: Column with the day of the import, whatever a file says there.
DAY_LABEL = labels(STOCK_CONTRACT)["data_date"]
_BASE = [(label, kind) for _, kind, label in STOCK_CONTRACT]


def fits(value: Column, spark_type: Column) -> Column:
    """Whether text can be stored as ``spark_type``: numbers may have leading zeros, times and dates have one form each."""
    return (F.when(spark_type.startswith("decimal"), value.rlike(r"^-?[0-9]+(\.[0-9]+)?$"))
            .when(spark_type == "bigint", value.rlike("^-?[0-9]+$"))
            .when(spark_type == "boolean", F.lower(value).isin("true", "false"))
            .when(spark_type == "date", value.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(value, "yyyy-MM-dd").isNotNull())
            .when(spark_type == "timestamp", parse_timestamp(value).isNotNull())
            .otherwise(True))


def _cells(exports: DataFrame) -> DataFrame:
    """``landed_on, file_id, position, header, value`` of every labelled cell; missing values are null."""
    cells = exports.select(F.to_date("landed_at").alias("landed_on"), "file_id", F.posexplode("cells").alias("position", "cell"))
    return cells.select("landed_on", "file_id", "position", "cell.header", null_tokens("cell.value").alias("value")).where("header != ''")


def _new_columns(cells: DataFrame) -> DataFrame:
    """``landed_on, header, place, spark_type`` of every label that the stock snapshot lacks, for each day that has it."""
    unknown = cells.where(~F.col("header").isin(*[name for name, _ in _BASE]))
    return unknown.groupBy("landed_on", "header").agg(
        F.min(F.struct("file_id", "position")).alias("place"), *kinds_of_value("value")).select(
        "landed_on", "header", "place", inferred_type("header").alias("spark_type"))


def import_column_history(exports: DataFrame) -> DataFrame:
    """One row for each landing day and column of the table after that day's import.

    ``change`` is ``added`` on the day that brings a column, then ``kept`` or, where no file of the day has it,
    ``absent``. ``misfits`` counts the day's values that the column's type can't hold. The values are read once to type the
    new columns and once to count; what is ordered in one task is one row a column.
    """
    spark = exports.sparkSession
    cells = _cells(exports)
    first = _new_columns(cells).groupBy("header").agg(F.min_by(F.struct("landed_on", "place", "spark_type"), "landed_on").alias("f"))
    order = Window.orderBy("f.landed_on", "f.place", "header")
    added = first.select((F.row_number().over(order) + len(_BASE)).alias("ordinal"), F.col("header").alias("column_name"),
                         "f.spark_type", F.col("f.landed_on").alias("since"))
    base = spark.createDataFrame([(i, name, kind, None) for i, (name, kind) in enumerate(_BASE, 1)], added.schema)
    columns = base.union(added)

    counts = cells.join(F.broadcast(columns.select(F.col("column_name").alias("header"), "spark_type")), "header").groupBy("landed_on", "header").agg(
        F.count_if(F.col("value").isNotNull() & ~fits(F.col("value"), F.col("spark_type"))).alias("misfits"))
    days = sorted(r[0] for r in exports.select(F.to_date("landed_at")).distinct().collect())
    every = F.array(*[F.lit(d) for d in days]).cast("array<date>")
    table = columns.withColumn("landed_on", F.explode(F.filter(every, lambda d: F.col("since").isNull() | (d >= F.col("since")))))
    stamped = F.col("column_name") == DAY_LABEL
    change = F.when(F.col("since") == F.col("landed_on"), "added").when(stamped | F.col("misfits").isNotNull(), "kept").otherwise("absent")
    return (table.join(counts.withColumnRenamed("header", "column_name"), ["landed_on", "column_name"], "left")
            .select("landed_on", "column_name", "ordinal", "spark_type", change.alias("change"),
                    F.when(stamped, 0).otherwise(F.coalesce("misfits", F.lit(0))).cast("bigint").alias("misfits")))


def import_day(table: PublishedTable, exports: DataFrame, day: dt.date) -> None:
    """Replace the table by the lines landed on ``day``; new labels become columns in the same step.

    Repeated lines are kept. Of cells with one label in a line, the leftmost counts. A day without files changes nothing.
    """
    landed = exports.where(F.to_date("landed_at") == F.lit(day))
    schema = table.schema() or StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in _BASE))
    new = _new_columns(_cells(landed)).where(~F.col("header").isin(schema.names)).orderBy("place", "header").collect()
    for column in new:
        schema = schema.add(column.header, StructType.fromDDL(f"c {column.spark_type}")["c"].dataType)

    def cell(name: str, kind: str) -> Column:
        if name == DAY_LABEL:
            return F.lit(day)
        value = null_tokens(F.try_element_at(F.filter("cells", lambda c: c["header"] == name), F.lit(1))["value"])
        return F.when(fits(value, F.lit(kind)), cast_value(value, kind))

    table.replace(landed.select(*[cell(f.name, f.dataType.simpleString()).cast(f.dataType).alias(f.name) for f in schema.fields]),
                  info={"landed_on": str(day)})


def import_stock_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The imported stock table after every landing day's files were loaded in turn."""
    exports = read_table(spark, base_dir, "stock_exports")
    table = PublishedTable(spark, work_dir(spark, "stock_import"))
    for day in sorted(r[0] for r in exports.select(F.to_date("landed_at")).distinct().collect()):
        import_day(table, exports, day)
    return table.read()


def stock_import_evolution_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each day's export files changed the imported table's columns."""
    return import_column_history(read_table(spark, base_dir, "stock_exports"))


def stock_gaps(api: DataFrame, exported: DataFrame, lots: DataFrame) -> DataFrame:
    """Warehouses and goods whose quantities (``warehouse_name, goods_no, qty``) the three sources don't agree on.

    Quantities of repeated rows add up, so lines listed twice show. Rows without a warehouse or goods number are left out.
    """
    names = ["api_qty", "export_qty", "lot_qty"]
    every = None
    for name, source in zip(names, (api, exported, lots), strict=True):
        part = source.where("warehouse_name != '' AND goods_no != ''").select("warehouse_name", "goods_no", F.lit(name).alias("source"), "qty")
        every = part if every is None else every.union(part)
    sums = every.groupBy("warehouse_name", "goods_no").agg(
        *[F.sum(F.when(F.col("source") == name, F.col("qty"))).cast("decimal(28,4)").alias(name) for name in names])
    known = [F.coalesce(name, F.lit(0).cast("decimal(28,4)")) for name in names]
    return sums.withColumn("gap", (F.greatest(*known) - F.least(*known)).cast("decimal(28,4)")).where("gap != 0")


def stock_source_gaps(spark: SparkSession, base_dir: str, as_of=STOCK_DAY) -> DataFrame:
    """Where the stock feed, the imported export files and the newest lot export disagree."""
    label = labels(STOCK_CONTRACT)
    exported = import_stock_exports(spark, base_dir).select(
        *[F.col(f"`{label[c]}`").alias(n) for c, n in (("warehouse_name", "warehouse_name"), ("goods_no", "goods_no"), ("stock_qty", "qty"))])
    lots = read_table(spark, base_dir, "lot_stock")
    newest = lots.where(F.col("exported_at") == lots.select(F.max("exported_at")).scalar())
    return stock_gaps(
        stock_snapshot(spark, base_dir, as_of).select("warehouse_name", "goods_no", F.col("stock_qty").alias("qty")), exported,
        newest.select("warehouse_name", "goods_no", parse_decimal("stock_qty").alias("qty")))
