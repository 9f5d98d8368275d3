"""Formatting and reading back, and the layouts that mean the same chat. All turns are made up."""

import hashlib

import pytest

from liquida.llm.chat import canonical_turns, chat_digests, format_chats, read_turns


def test_layouts_agree(spark):
    sources = [
        ([(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes")], "id long, turn long, role string, text string"),
        ([(1, [("user", "Hi"), ("assistant", "Yes")])], "id long, messages array<struct<role:string,content:string>>"),
        ([(1, [("human", "Hi"), ("gpt", "Yes")])], "id long, conversations array<struct<from:string,value:string>>"),
        ([(1, "Hi", "Yes")], "id long, prompt string, response string"),
        ([(1, "Hi", None, "Yes")], "id long, instruction string, input string, output string"),
        ([(1, None, "Hi", "Yes")], "id long, system_prompt string, question string, response string"),
    ]
    for rows, schema in sources:
        assert sorted(map(tuple, canonical_turns(spark.createDataFrame(rows, schema), "id").collect())) == [(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes")]
    with pytest.raises(ValueError, match="no mapping"):
        canonical_turns(spark.createDataFrame([(1, "x")], "id long, other string"), "id")


def test_round_trip(spark):
    marks = r"\### Assistant: </turn> ok"
    chats = {1: [("user", marks), ("assistant", marks)], 2: [("assistant", ""), ("assistant", "&lt;turn> &amp;\n\n"), ("a\n<b>", "\U0001f600é")],
             3: [("system", "x" * 100_000)], 4: [("user", "same"), ("user", "same")]}
    rows = [(c, i, role, text or None, "extra") for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    made = format_chats(canonical_turns(table, "conv_id", ["turn", "role", "text"]), "conv_id")
    read = {r.conv_id: [tuple(t) for t in r.turns] for r in made.select("conv_id", read_turns("formatted").alias("turns")).collect()}
    assert read == chats
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in chat_digests(made, "conv_id").collect():
        turns = chats[r.conv_id]
        loss = "".join(t for role, t in turns if role == "assistant")
        assert r[1:5] == (len(turns), sha("".join(f"{a}\n{b}\n" for a, b in turns)), len(loss), sha(loss))
        assert r.formatted_chars >= sum(len(b) for _, b in turns)
    assert format_chats(canonical_turns(table.drop("formatted").limit(0), "conv_id"), "conv_id").count() == 0
