"""Streaming ingest of stock API responses into the daily stock history.

Responses land as Parquet files of ``stock_pages`` rows. Each micro-batch
unwraps the accepted responses, conforms their records to the stock snapshot
(``data_date`` = the request date) and appends them to that day's partition of
the history; failed or unparsable responses go to a side table. Only new files
are written. A response whose ``request_id`` is already in a table is not written
there again, and each table skips a replayed micro-batch by its own mark, so
restarts neither lose nor duplicate, wherever the run before stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.contracts import source_schema
from ordermill.plans.stock_jobs import conform_stock_records
from ordermill.sinks.publish import PublishedTable
from ordermill.sources.pages import unwrap_stock_pages

STREAM_MARK = "stream_batch"


def stock_batch_rows(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conformed records (with ``request_id``) and rejected responses of a batch."""
    records, rejected = unwrap_stock_pages(responses)
    conformed = conform_stock_records(records, F.to_date("requested_at"), keep=("request_id",))
    return conformed, rejected.withColumn("data_date", F.to_date("requested_at"))


def run_stock_ingest_stream(spark: SparkSession, landing: str, table_root: str, rejected_root: str,
                            checkpoint: str, max_files: int = 1):
    """Process everything in ``landing`` (``availableNow``) and stop."""
    history = PublishedTable(spark, table_root, partition_by="data_date")
    side = PublishedTable(spark, rejected_root, partition_by="data_date")

    def apply(batch_df: DataFrame, batch_id: int) -> None:
        rows, rejected = stock_batch_rows(batch_df)
        append_new_responses(side, rejected, batch_id)
        append_new_responses(history, rows, batch_id)

    query = (spark.readStream.schema(source_schema("stock_pages")).option("maxFilesPerTrigger", max_files)
             .parquet(landing).writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def append_new_responses(table: PublishedTable, rows: DataFrame, batch_id: int) -> None:
    """Append the rows of responses that ``table`` doesn't have yet, unless it has this micro-batch.

    Only the days of the batch are searched for known responses.
    """
    if table.exists():
        if table.last_info().get(STREAM_MARK, -1) >= batch_id:
            return
        days = [r[0] for r in rows.select("data_date").distinct().collect()]
        known = table.read().where(F.col("data_date").isin(days)).select("request_id").distinct()
        rows = rows.join(known, "request_id", "left_anti")
    table.append(rows, info={STREAM_MARK: batch_id})
