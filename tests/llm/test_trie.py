"""The prefix trie against one built turn by turn. All turns are made up for the tests."""

import hashlib
import random

from cirrus.llm import trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plainly(chats):
    """The expected rows for {conv_id: [(role, text), ...]}."""
    members = {}
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = sorted(c for c in convs if len(chats[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                  sum(len(n) == len(node) + 1 for n in below),
                  sum(not any(m[:-1] == n for m in members if m) for n in below),
                  sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
                  hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def test_equals_a_plain_trie(spark, monkeypatch):
    monkeypatch.setattr(trie, "_STRETCH", 16)
    monkeypatch.setattr(trie, "_PIECE", 8)
    pick = random.Random(3)
    chats = {c: [(pick.choice(["user", "assistant"]), pick.choice(["a b", "a  b c", ""])) for _ in range(pick.randint(0, 5))]
             for c in [*range(60), 2**40, -5]}
    rows = [(c, i, *t) for c, turns in chats.items() for i, t in enumerate(turns)]
    pick.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    got = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plainly(chats)


def test_odd_rows(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (1, 0, None, None), (2, 3, "user", "first"), (2, 9, "", ""),
            (None, 0, "user", "x"), *[(3, i, "user", f"t{i}") for i in range(300)]]
    chats = {1: [("user", "first"), ("", ""), ("", "")], 2: [("user", "first"), ("", "")],
             3: [("user", f"t{i}") for i in range(300)]}
    assert {tuple(r) for r in trie.prefix_trie(spark.createDataFrame(rows, SCHEMA + "")).collect()} == plainly(chats)
    extra = spark.createDataFrame([], SCHEMA + ", node int, depth int")
    assert trie.prefix_trie(extra).count() == 0
