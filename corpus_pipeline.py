"""From raw documents to packed training sequences, in four stages.

Each stage takes the documents that the one before kept, and is stored before the next
one starts, so that a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import jaccard_join, packing, passage_quality, quality_rules
from ordermill.session import work_dir
from ordermill.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that a classifier, trained on the labelled ones among them, scores as good."""
    labels = spark.read.parquet(table_path(base_dir, "labels")).where(~passage_quality.held_out())
    return passage_quality.good_documents(docs, passage_quality.train(docs, labels))


def drop_repetitive(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that are long enough and do not repeat themselves."""
    return docs.where(quality_rules.passes_rules("text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id."""
    groups = jaccard_join.near_duplicates(docs, shingle_words=5, percent=80)
    first = groups.where(F.col("component_id").eqNullSafe(F.col("doc_id"))).select(F.col("doc_id").alias("kept")).distinct()
    # A row may be there more than once.
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("kept")), "left_semi").dropDuplicates(["doc_id", "text"])


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The places of all remaining documents in training sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("keep_good", keep_good),
    ("drop_repetitive", drop_repetitive),
    ("drop_near_duplicates", drop_near_duplicates),
    ("pack", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``base_dir``."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        path = work_dir(spark, "corpus", name)
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
