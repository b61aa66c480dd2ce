"""Chat formatting: layouts, escapes and digests. All chat turns are made up for these tests."""

from __future__ import annotations

import hashlib
import json

import pytest

from marketspark.llm.chat_format import (canonical_turns, conversation_digests, format_conversations, formatted_turns,
                                         parsed_turns)

ASKED, TOLD = ("user", "Why?"), ("assistant", "Because.")

RECORDS = [
    ({"messages": [{"role": "user", "content": "Why?"}, {"role": "assistant", "content": "Because."}]}, [ASKED, TOLD]),
    ({"messages": [{"role": "user", "content": [{"type": "text", "text": "Wh"}, {"type": "text", "text": "y?"}]},
                   {"role": "assistant", "content": "Because."}], "id": 7, "source": {"name": "x"}}, [ASKED, TOLD]),
    ({"conversations": [{"from": "human", "value": "Why?"}, {"from": "gpt", "value": "Because."}], "system": "Be brief."},
     [("system", "Be brief."), ASKED, TOLD]),
    ({"instruction": "Add.", "input": "1 2", "output": "3"}, [("user", "Add.\n\n1 2"), ("assistant", "3")]),
    ({"instruction": "Why?", "input": "", "output": "Because."}, [ASKED, TOLD]),
    ({"instruction": "Why?", "output": "Because."}, [ASKED, TOLD]),
    ({"prompt": "Why?", "completion": "Because.", "score": 0.5}, [ASKED, TOLD]),
    ({"prompt": "Why?", "response": None}, [ASKED, ("assistant", "")]),
    ({"question": "Why?", "answer": "Because."}, [ASKED, TOLD]),
    ({"messages": [{"role": None, "content": None}]}, [(None, "")]),
]


def test_layouts_give_the_same_turns(spark):
    odd = [None, "", "no json", "[1, 2]", "{}", '{"messages": []}', '{"prompt": "a", "answer": "b"}', '{"messages": [1]}']
    rows = [(i, json.dumps(record), "x") for i, (record, _) in enumerate(RECORDS)]
    rows += [(100 + i, text, "x") for i, text in enumerate(odd)]
    got = canonical_turns(spark.createDataFrame(rows, "id int, record string, role string")).collect()
    for i, (_, turns) in enumerate(RECORDS):
        mine = sorted((r["place"], r["role"], r["text"]) for r in got if r["id"] == i)
        assert mine == [(place, *turn) for place, turn in enumerate(turns)]
    assert sorted((r["id"], r["layout"], r["text"]) for r in got if r["id"] >= 100) == \
        [(100 + i, None, None) for i in range(len(odd))]


TEXTS = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|", "<\\\\|x", "<", "|", "\\", "<<||", "", None, "é𝄞<|x|>", "$1 %0A",
         "word " * 50_000, "a\r\nb\x0b\x85 c\n"]


@pytest.fixture(scope="module")
def messages(spark):
    roles = ["user", "assistant", "system", "odd\nrole<|%0A", None]
    rows = [(i // 9 if i % 11 else None, float(i) if i % 13 else None, roles[i % 5], TEXTS[i % len(TEXTS)], "x")
            for i in range(130)]
    rows += rows[:4]
    return spark.createDataFrame(rows, "conv_id bigint, turn double, role string, text string, place string").repartition(5)


def test_formatted_text_reads_back(messages):
    formatted = format_conversations(messages)
    read = parsed_turns(formatted).collect()
    assert sorted((r["role"], r["text"]) for r in read) == \
        sorted((r["role"] or "", r["text"] or "") for r in messages.collect())
    for row in read:
        assert row["formatted"].count("<|") == 2
        assert row["learned"] == (row["text"] if row["role"] == "assistant" else None)


def test_digests_equal_those_of_the_messages(messages):
    got = {r["conv_id"]: r for r in conversation_digests(format_conversations(messages)).collect()}
    by_conversation = {}
    for row in messages.collect():
        by_conversation.setdefault(row["conv_id"], []).append(row)
    assert got.keys() == by_conversation.keys()
    for conv_id, rows in by_conversation.items():
        assert got[conv_id]["n_turns"] == len(rows)
        if len({row["turn"] for row in rows}) < len(rows):
            continue  # equal places follow the formatted text
        rows.sort(key=lambda row: (row["turn"] is not None, row["turn"]))
        turns = "".join(f"{row['role'] or ''}\n{row['text'] or ''}\n" for row in rows)
        learned = "".join(row["text"] or "" for row in rows if row["role"] == "assistant")
        assert got[conv_id]["turns_sha256"] == hashlib.sha256(turns.encode()).hexdigest()
        assert got[conv_id]["loss_chars"] == len(learned)
        assert got[conv_id]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_empty_tables(messages):
    none = format_conversations(messages.where("false"))
    assert none.isEmpty() and conversation_digests(none).isEmpty()
    assert formatted_turns(messages.where("false")).isEmpty()
