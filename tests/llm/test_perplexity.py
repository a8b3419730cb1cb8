import numpy as np
import pytest

from ordermill.llm import perplexity

TEXTS = ["the cat sat on the mat", "the dog sat on the cat", "a bird saw the dog", "the cat saw a heron"]


@pytest.fixture(scope="module")
def model(spark):
    return perplexity.train(spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string"))


def test_probabilities_of_all_next_words_sum_to_one(model):
    lookup = perplexity.Lookup(model)
    keys = np.concatenate([np.asarray(k) for k, _ in lookup.words])
    ids, _ = lookup.ids(keys)
    assert len(set(ids)) == len(keys)  # words seen once have numbers of their own
    following = ids[keys != perplexity.START]
    for before in ids:
        assert (10 ** lookup.log10(following, np.full(len(following), before))).sum() == pytest.approx(1)


def test_new_words_make_a_text_less_likely(spark, model):
    # The words of the last text are made up for this test.
    texts = ["the cat sat on the dog", "the heron sat on the bird", "zorp blick quandle frim vosk tarn"]
    scores = perplexity.score_texts(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), model)
    known, rare, new = (r.score for r in scores.orderBy("doc_id").collect())
    assert known > rare > new


def test_without_training_texts_the_end_mark_and_a_new_word_are_equally_likely(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    scores = perplexity.score_texts(spark.createDataFrame([(1, "word")], none.schema), perplexity.train(none))
    assert scores.first().score == pytest.approx(2 * np.log10(0.5))
