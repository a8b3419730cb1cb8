"""API response pages: acceptance rules, record extraction with rejected pages as a
second output, cursor-chain completeness, and stock records with varying keys.

The order feed lands one row per order record with the ``page_id`` of the
response that carried it, and one row per response in ``order_pages``. The
stock feed lands one row per request with the raw JSON envelope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stock envelope: records are read as maps so that unknown keys survive. ``broken``
# receives the text of a response that is not JSON.
STOCK_ENVELOPE = "struct<result: struct<data: array<map<string, string>>>, broken: string>"

# A number outside string literals, after everything that stands between it and the one before.
_JSON_NUMBER = r'\G((?:[^"\-\d]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+\-]*)'


def numbers_as_text(json: str) -> Column:
    """JSON text with its numbers in quotes, so that parsing keeps them as written."""
    return F.regexp_replace(json, _JSON_NUMBER, '$1"$2"')


def order_page_accepted(code="code", sub_code="sub_code"):
    """An order page is accepted when code is 200 and sub_code is null or empty."""
    return (F.col(code) == 200) & F.coalesce(F.col(sub_code) == "", F.lit(True))


def accepted_order_records(orders: DataFrame, pages: DataFrame) -> DataFrame:
    """Order records carried by accepted pages (a semi-join on ``page_id``).

    The page table is small next to the records; Spark broadcasts it when its
    measured size is under the broadcast threshold and sort-merges otherwise.
    """
    ok = pages.where(order_page_accepted()).select("page_id")
    return orders.join(ok, "page_id", "left_semi")


def rejection_reason():
    sub = F.when(F.col("sub_code").isNotNull() & (F.col("sub_code") != ""),
                 F.concat(F.lit(":"), F.col("sub_code"))).otherwise(F.lit(""))
    return F.concat(F.col("code").cast("string"), sub, F.lit(":"), F.coalesce(F.col("msg"), F.lit("")))


def unwrap_order_pages(orders: DataFrame, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split order responses into ``(accepted records, page report)``.

    The report has one row per page: ``page_id``, ``accepted``, ``reason``
    (null when accepted) and ``records`` (record rows carrying the page,
    repeats counted). Records whose page is unknown are counted on one extra
    row with a null ``page_id`` and reason ``unknown page``.
    """
    counts = orders.groupBy("page_id").agg(F.count(F.lit(1)).alias("records"))
    joined = pages.join(counts, "page_id", "full_outer")
    known = (joined.where(F.col("code").isNotNull())
             .select("page_id",
                     order_page_accepted().alias("accepted"),
                     F.when(~order_page_accepted(), rejection_reason()).alias("reason"),
                     F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records")))
    unknown = (joined.where(F.col("code").isNull())
               .agg(F.sum("records").alias("records"))
               .where(F.col("records") > 0)
               .select(F.lit(None).cast("bigint").alias("page_id"), F.lit(False).alias("accepted"),
                       F.lit("unknown page").alias("reason"), F.col("records").cast("bigint")))
    return accepted_order_records(orders, pages), known.unionByName(unknown)


def order_page_chain_check(pages: DataFrame) -> DataFrame:
    """Check every requested window was read completely along its cursor chain.

    One row per (window, fetch date) that has a successful first page. A chain
    is complete when its successful pages have indexes 0..n-1 without gaps or
    repeats, each page's ``scroll_id`` equals the previous page's
    ``next_scroll_id`` and the last page's ``next_scroll_id`` is empty. Links
    are checked with an equi-join of each page to its successor, so no group
    is sorted as a whole.
    """
    keyed = pages.withColumn("fetch_date", F.to_date("fetched_at"))
    ok = order_page_accepted()
    good = keyed.where(ok)
    starts = good.where(F.col("page_index") == 0).select("window_start", "window_end", "fetch_date").distinct()
    w = ["window_start", "window_end", "fetch_date"]
    stats = good.groupBy(*w).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_distinct("page_index").alias("distinct_pages"),
        F.min("page_index").alias("min_index"),
        F.max("page_index").alias("max_index"),
        F.max_by("next_scroll_id", "page_index").alias("last_next"),
    )
    a, b = good.alias("a"), good.alias("b")
    links = (a.join(b, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in w]
                    + [F.col("b.page_index") == F.col("a.page_index") + 1])
             .groupBy(*[F.col(f"a.{c}").alias(c) for c in w])
             .agg(F.count_if(F.col("b.scroll_id") == F.col("a.next_scroll_id")).alias("good_links")))
    failed = keyed.where(~F.coalesce(ok, F.lit(False))).groupBy(*w).agg(F.count(F.lit(1)).alias("failed_attempts"))
    return (starts.join(stats, w, "left").join(links, w, "left").join(failed, w, "left")
            .select(*w,
                    F.col("pages").cast("bigint"),
                    F.coalesce("failed_attempts", F.lit(0)).cast("bigint").alias("failed_attempts"),
                    ((F.col("pages") == F.col("max_index") + 1) & (F.col("min_index") == 0)
                     & (F.col("distinct_pages") == F.col("pages"))
                     & (F.coalesce("good_links", F.lit(0)) == F.col("pages") - 1)
                     & (F.col("last_next") == "")).alias("complete")))


def unwrap_stock_pages(stock_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Extract stock records as ``(records, rejected)``.

    A response is accepted when ``code`` is 200, whatever its ``subCode``.
    ``records`` has one row per element of ``result.data``: ``request_id``,
    ``pos`` (0-based), ``warehouse_code``, ``page_index``, ``requested_at`` and
    ``record``, a map from key to value text (JSON numbers as their JSON text,
    explicit null as null). ``rejected`` lists failed requests and accepted
    ones whose body does not parse, with a ``reason``.
    """
    parsed = stock_pages.withColumn("_env", F.from_json(
        numbers_as_text("response"), STOCK_ENVELOPE, {"columnNameOfCorruptRecord": "broken"}))
    parsed = parsed.withColumn("_valid", F.col("_env").isNotNull() & F.col("_env.broken").isNull())
    accepted = parsed.where((F.col("code") == 200) & F.col("_valid"))
    records = accepted.select(
        "request_id", "warehouse_code", "page_index", "requested_at",
        F.posexplode(F.col("_env.result.data")).alias("pos", "record"),
    ).select("request_id", F.col("pos").cast("int"), "warehouse_code", "page_index", "requested_at", "record")
    rejected = parsed.where(~((F.col("code") == 200) & F.col("_valid"))).select(
        "request_id", "warehouse_code", "page_index", "requested_at", "code", "sub_code", "msg",
        F.when(F.col("code") != 200, rejection_reason()).otherwise(F.lit("unparsable response")).alias("reason"),
    )
    return records, rejected


def record_keys(records: DataFrame, record: str = "record") -> list[str]:
    """The distinct keys found in any record, sorted (a small list: the union schema)."""
    keys = records.select(F.explode(F.map_keys(record)).alias("k")).distinct()
    return sorted(r["k"] for r in keys.collect())


def records_to_table(records: DataFrame, keys: list[str] | None = None, record: str = "record",
                     keep: tuple[str, ...] = ("request_id", "pos")) -> DataFrame:
    """One string column per record key (the union over all records), named exactly
    by the key. A record lacking a key reads null there."""
    keys = record_keys(records, record) if keys is None else keys
    return records.select(*keep, *[F.col(record).getItem(k).alias(k) for k in keys])
