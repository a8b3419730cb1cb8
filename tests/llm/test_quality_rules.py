import re
from collections import Counter

from ordermill.llm.quality_rules import repetition_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    text = text or ""
    words = WORD.findall(text)
    triples = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + j for i in range(len(words) - 2) if triples[tuple(words[i:i + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_measures_agree_with_a_plain_count(spark):
    prose = " ".join(f"wörd{i}" for i in range(300))
    texts = [None, "", " \n\t ", "a", "a\n\na\na", " \n x y z x y z\n\n", "\u00a0x\u00a0 y|<é>\r\nq\r\nq\r", prose,
             prose + "\n" + prose, "spam " * 5000, "x y\n" * 4 + prose, prose, "\U0001f600 a b c a b c d a b c " * 9 + prose * 40]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS kept", "'x' AS n_words")
    got = {r.doc_id: r for r in repetition_report(docs).collect()}
    for i, text in rows:
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == by_hand(text), text and text[:40]
    assert [i for i in got if got[i].kept] == [7, 10, 11]


def test_repeated_passages_and_lines_are_rejected(spark):
    fresh = " ".join(f"w{i}" for i in range(100))
    passage = " ".join(f"p{i}" for i in range(30))
    lines = "\n".join(["one long navigation line that is there again"] * 8)
    rows = [(1, fresh), (2, fresh + f" {passage} x {passage}"), (3, fresh + "\n" + lines)]
    got = {r.doc_id: r for r in repetition_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].kept and not got[2].kept and not got[3].kept
    assert not got[2].base_failed
    assert repetition_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
