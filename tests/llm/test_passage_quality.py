import pytest

from ordermill.llm import passage_quality

# Texts made up for these tests.
GOOD = "The river was calm in the morning, and the boats went out early. "
BAD = "$$$ WIN >>> CLICK {}{} 777 !!! "


def _documents(spark):
    return spark.createDataFrame([(i, (BAD if i % 2 else GOOD) * (i % 7 + 3)) for i in range(60)], "doc_id long, text string")


def test_labels_of_other_documents_do_not_displace_those_of_the_given_ones(spark, monkeypatch):
    monkeypatch.setattr(passage_quality, "MAX_TRAINING_DOCS", 60)
    docs = _documents(spark)
    labels = spark.range(60_000).selectExpr("id AS doc_id", "int(id % 2 = 0) AS quality")
    kept = passage_quality.good_documents(docs, passage_quality.train(docs, labels))
    assert {r.doc_id for r in kept.collect()} == {*range(0, 60, 2)}


def test_without_labels_of_the_given_documents_all_are_kept(spark):
    docs = _documents(spark)
    labels = spark.range(100, 200).selectExpr("id AS doc_id", "int(id % 2) AS quality")
    net = passage_quality.train(docs, labels)
    with pytest.warns(UserWarning, match="no labelled documents"):
        assert passage_quality.good_documents(docs, net).count() == 60


@pytest.mark.parametrize("most, taken", [(passage_quality.MAX_TRAINING_PASSAGES, 4), (60, 2)])
def test_training_takes_documents_whole(spark, monkeypatch, most, taken):
    fitted = []
    monkeypatch.setattr(passage_quality, "fit", lambda x, n_passages, labels: fitted.append((len(x), [*n_passages], len(labels))))
    monkeypatch.setattr(passage_quality, "MAX_TRAINING_PASSAGES", most)
    docs = spark.createDataFrame([(i, "word " * 5000) for i in range(4)], "doc_id long, text string")
    passage_quality.train(docs, docs.selectExpr("doc_id", "1 AS quality"))
    assert fitted == [(50 * taken, [50] * taken, taken)]
