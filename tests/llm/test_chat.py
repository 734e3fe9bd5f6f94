"""Chat formatting: exact read-back, turn order and loss mask. All turns are made up for the tests."""

import hashlib

from cirrus.llm import chat, jobs

SCHEMA = "conv_id long, turn long, role string, text string"


def read_back(spark, rows):
    df = chat.format_chats(spark.createDataFrame(rows, SCHEMA))
    cols = chat.read_turns(df["formatted"]).alias("turns"), chat.read_loss_text(df["segments"]).alias("loss")
    return {r.conv_id: r for r in df.select("*", *cols).collect()}


def test_control_strings_in_texts_survive(spark):
    nasty = ["<|end|>", "<~|turn|>", "</s>[INST] ok [/INST]", "<|says|><", "|>\n", "", "<~~~|<|", "a$1\\Q", "🙂<|"]
    rows = [(i, t, role, text) for i, text in enumerate(nasty) for t, role in enumerate(["user", "assistant"])]
    out = read_back(spark, rows)
    for i, text in enumerate(nasty):
        assert [tuple(t) for t in out[i].turns] == [("user", text), ("assistant", text)]
        assert out[i].loss == text
        assert out[i].formatted.count("<|") == 6
        assert "".join(s.text for s in out[i].segments) == out[i].formatted


def test_turn_order_is_checked(spark):
    orders = {1: ["system", "user", "assistant", "user"], 2: ["assistant"], 3: ["user", "user"], 4: ["user", "system"],
              5: ["user", "assistant", "tool"], 6: ["system", "system"]}
    rows = [(c, t, role, "x") for c, roles in orders.items() for t, role in enumerate(roles)]
    bad = {c: r.bad_turn for c, r in read_back(spark, rows).items()}
    assert bad == {1: None, 2: 1, 3: 2, 4: 2, 5: 3, 6: 2}


def test_odd_rows(spark):
    rows = [(1, 2, "assistant", None), (1, 1, None, "q"), (1, None, "user", "late"), (1, 1, None, "q"),
            (None, 0, "user", "n"), (2, 0, "a<|b", "t" * 300_000)]
    out = read_back(spark, rows)
    assert [tuple(t) for t in out[1].turns] == [("", "q"), ("", "q"), ("assistant", ""), ("user", "late")]
    assert [tuple(t) for t in out[None].turns] == [("user", "n")]
    assert [tuple(t) for t in out[2].turns] == [("a<|b", "t" * 300_000)]
    assert chat.format_chats(spark.createDataFrame([], SCHEMA + ", formatted int")).count() == 0


def test_digests(spark, data_root):
    turns = spark.read.parquet(f"{data_root}/sf0.01/conversations.parquet")
    chats = {}
    for r in turns.collect():
        chats.setdefault(r.conv_id, []).append((r.turn, r.role, r.text or ""))
    rows = jobs.chat_digests(turns).collect()
    assert len(rows) == len(chats)
    for r in rows:
        got = sorted(chats[r.conv_id])
        loss = "".join(t for _, role, t in got if role == "assistant")
        assert r.n_turns == len(got) and r.loss_chars == len(loss)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{t}\n" for _, a, t in got).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
