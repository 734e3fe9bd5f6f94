"""Removal of repeated passages, held against a dictionary of all windows. All texts are made up for the tests."""

import random
import re

import pyarrow as pa

from cirrus.llm import passages
from cirrus.llm.hashing import hash_words, text_buffers

SPACE = r"[^\x20\x09-\x0D]+"


def plainly(rows, width):
    """Words left, and number of words removed, for each key."""
    words = {k: re.findall(SPACE, t or "") for k, t in rows}
    first = {}
    for k in sorted(words):
        for i in range(len(words[k]) - width + 1):
            first.setdefault(tuple(words[k][i:i + width]), (k, i))
    out = {}
    for k, w in words.items():
        gone = set()
        for i in range(len(w) - width + 1):
            if first[tuple(w[i:i + width])] != (k, i):
                gone |= set(range(i, i + width))
        out[k] = [x for i, x in enumerate(w) if i not in gone], len(gone)
    return out


def check(spark, rows, width, slices=3):
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, slices), "doc_id long, text string")
    got = passages.drop_repeated_passages(df, width=width).collect()
    want = plainly(rows, width)
    assert len(got) == len(rows)
    for r in got:
        left, removed = want[r.doc_id]
        assert re.findall(SPACE, r.text or "") == left
        assert sum(p.end - p.first for p in r.passages) == removed
        assert r.n_words == len(left) + removed
    return got


def test_equals_a_dictionary_of_windows(spark):
    pick = random.Random(5)
    stock = [" ".join(pick.choices(["a", "b", "é\xa0x", "C", "c"], k=30)) for _ in range(6)]
    rows = [(i, pick.choice([" ", "\n\n", "\t "]).join(pick.choices([*stock, "z", f"own{i}"], k=pick.randint(0, 6))))
            for i in range(60)]
    pick.shuffle(rows)
    for slices in (1, 7):
        check(spark, rows, 4, slices)
        check(spark, rows, 20, slices)


def test_odd_texts(spark):
    long = " ".join(f"w{i}" for i in range(200_000))
    rows = [(9, long), (3, long + " end"), (1, None), (2, ""), (4, " \n "), (5, "one"), (6, "same " * 50), (7, "x" * 100_000)]
    got = {r.doc_id: r for r in check(spark, rows, 20)}
    assert got[1].text is None and got[4].text == " \n "
    assert got[9].text == "" and [tuple(p) for p in got[9].passages] == [(0, 200_000)]
    assert got[6].text == "same " and got[6].n_words == 50  # only the first window starts first


def test_repeated_rows_and_clashing_columns(spark):
    text = " ".join(map(str, range(25)))
    df = spark.createDataFrame([(1, text, 7, "s"), (1, text, 7, "s"), (None, text, 8, "t")],
                               "doc_id long, text string, doc long, starts string")
    got = passages.drop_repeated_passages(df).orderBy("doc").collect()
    assert [(r.doc_id, r.text, r.doc, r.starts) for r in got] == [(1, text, 7, "s")] * 2 + [(None, "", 8, "t")]
    assert passages.drop_repeated_passages(df.where("doc = 0")).count() == 0


def test_long_words_differ_when_far_letters_change_places():
    texts = pa.array(["a" + "c" * 4095 + "b", "b" + "c" * 4095 + "a", "A" + "c" * 4095 + "b"])
    plain, cased = (hash_words(*text_buffers(texts), cased=c)[0] for c in (False, True))
    assert plain[0] != plain[1] and plain[0] == plain[2]
    assert len(set(cased)) == 3
