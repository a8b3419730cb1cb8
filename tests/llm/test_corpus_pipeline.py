import os

import pytest

import corpus_pipeline
from ordermill.llm import passage_quality


def test_stages_keep_clean_documents_and_one_of_each_group(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(base, "labels.parquet")).collect()}
    kept, stages = docs, dict(corpus_pipeline.STAGES)
    for name in ("keep_good", "drop_repetitive", "drop_near_duplicates"):
        before = {r.doc_id: r.text for r in kept.select("doc_id", "text").collect()}
        kept = stages[name](spark, kept, base).cache()
        assert kept.columns == docs.columns
        after = {r.doc_id for r in kept.select("doc_id").collect()}
        assert after <= before.keys()
        if name == "keep_good":
            good = [i for i in before if labels.get(i) == 1]
            bad = [i for i in before if labels.get(i) == 0]
            assert sum(i in after for i in good) >= 0.98 * len(good)
            assert sum(i in after for i in bad) <= 0.15 * len(bad)
        if name == "drop_repetitive":
            long = [i for i, t in before.items() if labels.get(i) == 1 and len(t.split()) >= 50]
            assert all(i in after for i in long)
        if name == "drop_near_duplicates":
            assert {before[i] for i in after} <= set(before.values()) and len({before[i] for i in after}) == len(after)
    packed = stages["pack"](spark, kept, base)
    assert packed.select("doc_id").distinct().count() == kept.count()


def test_an_empty_corpus_passes_all_stages(spark, scratch):
    base = scratch("empty")
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    assert corpus_pipeline.run(spark, base).count() == 0


def test_scores_of_documents_never_learnt_from(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    scores = passage_quality.document_quality(spark, base).where("held_out")
    rows = scores.join(spark.read.parquet(os.path.join(base, "labels.parquet")), "doc_id").select("score", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad)) > 0.95


@pytest.mark.parametrize("texts", [[], [None, "", "x", "the same text " * 3000]])
def test_odd_texts_have_scores(spark, texts):
    docs = spark.createDataFrame([*enumerate(texts)] * 2, "doc_id long, text string").selectExpr("*", "1 AS score")
    labels = spark.createDataFrame([(0, 1), (3, 0), (3, 1), (None, 1), (2, None)], "doc_id long, quality int")
    scores = passage_quality.score_documents(docs, passage_quality.train(docs, labels)).collect()
    assert len(scores) == 2 * len(texts) and all(0 <= r.score <= 1 for r in scores)
