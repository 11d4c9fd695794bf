"""Measures against plain Python, and host verdicts on made-up hosts."""

import re

from tradewind.llm.quality_rules import MEASURES, host_verdicts, judge

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    grams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    twice = {g for g in grams if grams.count(g) > 1}
    covered = {k for i, g in enumerate(grams) if g in twice for k in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    repeated = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered)


def odd_texts():
    good = " ".join(f"word{i}é" for i in range(40))
    return [None, "", "\n\n", "a", good, good + "\n" + good, "x y\nx y\n x y\nx y", "\r\n|<$>|\r\na\r\na", "ü b " * 30,
            "one two three four five six seven eight " * 3 + good, "same\n\nsame\n\n", "\nend", "a b c d e f g h i " * 9]


def test_measures_match_plain_python(spark):
    texts = odd_texts() * 2
    docs = spark.createDataFrame([(i, t, "h", 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_words int")
    for row in judge(docs).collect():
        want = plain_measures(texts[row.doc_id])
        assert tuple(row[m] for m in MEASURES) == want, (texts[row.doc_id], want)
        assert row.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])


def test_bad_hosts_lose_all_their_documents(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(f"good{h}", good) for h in range(9) for _ in range(20)] + [("bad", "too short")] * 200 + [("bad", good)]
    rows += [("tiny", "too short"), ("tiny", good), (None, good)]
    docs = spark.createDataFrame([(i, t, h) for i, (h, t) in enumerate(rows)], "doc_id long, text string, source string")
    found = judge(docs).collect()
    assert len(found) == len(rows)
    assert {r.host for r in found if r.host_bad} == {"bad"}
    assert [r.kept for r in found if rows[r.doc_id] == ("bad", good)] == [False]
    assert [r.kept for r in found if rows[r.doc_id] == ("tiny", good)] == [True]
    assert [r.kept for r in found if r.host is None] == [True]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert judge(docs).count() == 0
