"""Line dedup against comparing every line with every earlier one."""

import random
import re

import numpy as np

from cirrus.llm import jobs, line_dedup


def tokens(line):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), line))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else None


def brute(docs):
    """{key: text} for texts by ascending key."""
    earlier, out = {}, {}
    for key, text in sorted(docs.items()):
        if text is None:
            out[key] = None
            continue
        left = []
        for line in text.split("\n"):
            own = tokens(line)
            repeats = own is not None and (own in earlier or any(
                100 * len(own & o) >= 75 * len(own | o) for o in earlier))
            if own is not None:
                earlier[own] = True
            if not repeats:
                left.append(line)
        out[key] = "\n".join(left)
    return out


def test_packed_order_equals_comparing_line_count_and_hash():
    """Also where unlike tokens agree in all that fits into the packed number."""
    rng = np.random.default_rng(5)
    line = np.sort(rng.integers(0, 50, 4000))
    count = rng.integers(0, 3, 4000).astype(np.uint32)
    spread = rng.integers(0, 2**63, 4000, dtype=np.uint64) * np.uint64(2)
    close = rng.integers(0, 9, 4000).astype(np.uint64)
    for tokens in (spread, close):
        for counts in (count, count * np.uint32(2**30), np.zeros(4000, np.uint32)):
            order = line_dedup._token_order(line, counts, tokens)
            assert sorted(order) == list(range(4000))
            told = list(zip(line[order], counts[order], tokens[order], strict=True))
            assert told == sorted(told)


def test_equals_comparing_all_lines(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    stock = [" ".join(rng.choices(words, k=rng.choice([2, 5, 6, 9, 20, 45]))) for _ in range(40)]

    def line():
        if rng.random() < 0.4:
            return " ".join(rng.choices(words, k=rng.choice([1, 4, 8, 30])))
        text = rng.choice(stock).split(" ")
        for _ in range(rng.choice([0, 0, 1, 2])):
            text[rng.randrange(len(text))] = rng.choice(words)
        return rng.choice([" ", "  ", "\t"]).join(text)

    docs = {i: "\n".join(line() for _ in range(rng.choice([1, 3, 12]))) for i in range(150)}
    docs |= {200: None, 201: "", 202: "\n\n", 203: "long line " * 20_000, 204: "Long  line " * 20_000 + "\n", -5: docs[9]}
    df = spark.createDataFrame([(k, t, "n") for k, t in docs.items()], "doc_id long, text string, line string")
    got = line_dedup.drop_repeated_lines(df.repartition(5)).collect()
    assert {r.doc_id: r.text for r in got} == brute(docs) and len(got) == len(docs)


def test_order_of_rows_makes_no_difference(spark):
    line = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
    docs = {1: line, 2: line + " more", 3: line, 4: "another line of some five words\n" + line}
    rows = sorted(docs.items(), reverse=True)
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(df).collect()}
    assert got == brute(docs) == {1: line, 2: "", 3: "", 4: "another line of some five words"}


def test_short_lines_repeat_lines_of_the_same_words(spark):
    paragraph = "数据清洗会删除重复的段落。" * 5
    docs = {1: f"All rights reserved.\n{paragraph}\n\nEnd", 2: f"{paragraph}\nall  rights reserved.\n\nThe End", 3: "rights reserved."}
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(df).collect()}
    assert got == brute(docs) == {1: docs[1], 2: "\nThe End", 3: "rights reserved."}


def test_repeated_rows_null_keys_and_empty_tables(spark):
    text = "one two three four five six\nseven eight nine ten eleven twelve"
    df = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "x\n" + text)], "doc_id long, text string")
    got = {(r.doc_id, r.text, r.lines_dropped) for r in line_dedup.drop_repeated_lines(df).collect()}
    assert got == {(1, text, 0), (None, "", 2), (2, "x", 2)}
    assert line_dedup.drop_repeated_lines(df.limit(0)).count() == 0


def test_job(spark, data_root):
    d = f"{data_root}/sf0.001"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{d}/documents.parquet").collect()}
    assert {r.doc_id: r.text for r in jobs.line_dedup_documents(spark, d).collect()} == brute(docs)
