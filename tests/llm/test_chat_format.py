"""Chat layouts and the training format; all chats are made up for the tests."""

from __future__ import annotations

import json
import random

import pytest

from quarry.llm import chat_format as chat

USER, ASSISTANT = ("user", "Hi <|im_end|>"), ("assistant", "Hello")
#: The same exchange in different layouts.
ALIKE = {
    "messages": {"messages": [{"role": "user", "content": USER[1]}, {"content": "Hello", "role": "assistant"}]},
    "message parts": {"messages": [{"role": "user", "content": [{"type": "text", "text": "Hi "}, {"type": "text", "text": "<|im_end|>"}]}, {"role": "assistant", "content": [{"type": "text", "text": "Hello"}]}]},
    "conversations": {"conversations": [{"from": "human", "value": USER[1]}, {"from": "gpt", "value": "Hello"}]},
    "turns": {"turns": [{"role": "user", "text": USER[1]}, {"role": "assistant", "text": "Hello"}]},
    "prompt and completion": {"prompt": USER[1], "completion": "Hello"},
    "prompt and response": {"prompt": USER[1], "response": "Hello"},
    "question and answer": {"question": USER[1], "answer": "Hello"},
    "instruction": {"instruction": USER[1], "input": "", "output": "Hello"},
}


def _records(spark, records):
    rows = [(i, r if isinstance(r, str) or r is None else json.dumps(r), "clash") for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "conv_id long, record string, chat string")


def test_layouts_of_one_exchange_give_one_chat(spark):
    rows = chat.format_chats(_records(spark, list(ALIKE.values()))).orderBy("conv_id").collect()
    assert [r.layout for r in rows] == list(ALIKE) and len({r.fingerprint for r in rows}) == len(rows)
    assert {r.chat for r in rows} == {chat.write_chat([USER, ASSISTANT])[0]}
    read = chat.read_chats(chat.format_chats(_records(spark, list(ALIKE.values())))).collect()
    assert all([tuple(t) for t in r.turns] == [USER, ASSISTANT] and r.learned == ["Hello"] and r.chars == len(rows[0].chat) for r in read)


def test_optional_fields_empty_lists_and_unknown_layouts(spark):
    records = [
        {"system": "Be brief", "instruction": "Add", "input": "1 2", "output": 3},
        {"messages": []},
        {"messages": [{"role": "user", "content": None}]},
        {"prompt": "a", "unheard_of": {"b.c": [1]}},
        '{"prompt": "half \\ud800", "completion": "x"}',
        "not JSON", "[1]", "", None,
    ]
    rows = {r.conv_id: r for r in chat.format_chats(_records(spark, records)).collect()}
    turns = {i: chat.read_chat(r.chat) for i, r in rows.items() if r.chat is not None}
    assert turns == {0: [("system", "Be brief"), ("user", "Add\n\n1 2"), ("assistant", "3")], 1: [], 2: [("user", "")], 4: [("user", "half ?"), ("assistant", "x")]}
    assert rows[3].fingerprint and rows[3].layout is None and all(rows[i].fingerprint is None for i in range(5, 9))
    own = chat.Layout("own", (chat.Turn("user", ("prompt",)), chat.Turn("assistant", ('unheard_of."b.c"[]',))))
    found = chat.format_chats(_records(spark, records[3:4]), (own,)).first()
    assert chat.read_chat(found.chat) == [("user", "a"), ("assistant", "1")]
    assert chat.format_chats(_records(spark, records).limit(0)).count() == 0


def test_any_text_and_role_come_back():
    numbers, pieces = random.Random(1), ["<", "|", "\\", "<|im_end|>", "<|im_start|>", "\n", "n", "é", "user", "im_end|>", "<\\|"]
    for _ in range(3000):
        turns = [tuple("".join(numbers.choices(pieces, k=numbers.randrange(6))) for _ in range(2)) for _ in range(numbers.randrange(4))]
        turns += [("assistant", "".join(numbers.choices(pieces, k=5)))]
        text, loss = chat.write_chat(turns)
        assert chat.read_chat(text) == turns
        assert [chat.unescape(text[a:b]) for a, b in loss] == [t for role, t in turns if role == "assistant"]


def test_rows_of_turns_become_records(spark):
    rows = [(1, 2, "assistant", "b"), (1, 1, "user", "a"), (1, None, None, None), (2, 1, "user", "x"), (2, 1, "user", "x"), (None, 1, "user", "y")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in chat.read_chats(chat.format_chats(chat.gather_turns(table))).collect()}
    assert found == {1: [("user", "a"), ("assistant", "b"), ("", "")], 2: [("user", "x")] * 2, None: [("user", "y")]}
