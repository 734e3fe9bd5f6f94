"""Secret scan: base patterns against a plain version, and the guess cost. All secrets are made up."""

import hashlib
import random
import re

from cirrus.llm import jobs, secrets

RANKS = {"correct": 900, "horse": 700, "monkey": 20, "the": 1, "love": 50}


def plain(text):
    """The base patterns as written, with failing matches dropped afterwards."""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [("assign", *m.span()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found, key=lambda s: (s[1], secrets.KINDS.index(s[0])))


def test_base_spans_equal_plain_patterns():
    rng = random.Random(11)
    parts = ["password", "PassWd", "token", "api_key", "ApiKey", "secret", "=", ":", " ", "'", '"', "AKIA", "ABCD1234",
             "deadbeef", "0123456789abcdef", "x", "é", "ſecret", "toKen", "\n", "a1b2c3d4e5f6", "🙂", "AKIAAKIA", ".-"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        got = [s[:3] for s in secrets.find_spans(text, RANKS, 45.0) if s[0] != "guess"]
        assert got == plain(text), repr(text)


def test_guess_cost_orders_values():
    bits = {v: secrets.guess_bits(v, RANKS) for v in (
        "monkey", "qwertyuiop", "19991231", "aaaaaaaaaaaa", "correcthorse", "Xk9$vQ2!mZ7p", "abcdefgh")}
    assert all(bits["Xk9$vQ2!mZ7p"] > 2 * b for v, b in bits.items() if v != "Xk9$vQ2!mZ7p")
    assert bits["monkey"] < bits["correcthorse"] < 30
    assert secrets.guess_bits("", RANKS) == 0
    assert secrets.guess_bits("abcabcabc", RANKS) < secrets.guess_bits("abcqzjmwp", RANKS)


def test_loose_contexts_need_a_hard_value():
    spans = secrets.find_spans("pwd = 'Xk9$vQ2!mZ7p' pwd: monkeymonkey https://me:Zq8-Lr4_Tw6xK@host bearer thelovethe",
                               RANKS, 45.0)
    assert [(k, a, b) for k, a, b, _ in spans] == [("guess", 7, 19), ("guess", 50, 63)]


def test_long_values_are_whole_spans():
    # Made up for the test, like the user name and the password.
    rng = random.Random(5)
    value = "eyJ" + "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZghijkmnopqrstuvwxyz23456789-_.", k=3000))
    mixed = value[:900] + "0123456789abcdef" * 2 + value[900:]
    for before, secret in (("Authorization: Bearer ", value), ("Authorization: Bearer ", mixed), ("pwd" + " " * 20 + "= ", value),
                           ("https://" + "user.name." * 20 + ":", "Zq8-Lr4_Tw6xK")):
        spans = secrets.find_spans(f"{before}{secret}@host", RANKS, 45.0)
        assert ("guess", len(before), len(before) + len(secret)) in [s[:3] for s in spans]


def test_operator_on_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (3, "token=abcd1234", 1), (3, "token=abcd1234", 1),
            (None, "x" * 400_000 + " secret: 12345678", 2)]
    out = secrets.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, secrets int")).collect()
    assert sorted(len(r.secrets) for r in out) == [0, 0, 1, 1, 1]
    assert secrets.scan_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_job_covers_every_document(spark, data_root):
    d = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{d}/documents.parquet").collect()}
    rows = jobs.secret_spans(spark, d).collect()
    assert len(rows) == len(texts) and any(r.n_assign for r in rows)
    for r in rows:
        want = plain(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join("%s:%d:%d" % s for s in want).encode()).hexdigest()
        assert r.n_assign + r.n_access + r.n_hex == len(want)
        assert {"%s:%d:%d" % s for s in want} <= set(r.spans.split(",")) | {""}
