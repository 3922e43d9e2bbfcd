"""Formatted conversations are read back whole, and the mask covers assistant texts alone. All chats here are made up for the test."""

import hashlib
import random

import pytest

from emporia.llm import chat_format
from emporia.llm.queries import training_chats

SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def model():
    return chat_format.tokenizer(chat_format.read_vocabulary())


def random_chats(seed):
    rng = random.Random(seed)
    bits = ["<turn>", "<text>", "</turn>", "<", "\\", "\\\\", "turn>", "/turn>", "<\\turn>", "<|endoftext|>", " ", "\n", "é", "日本", "😀", "ok", ".", "assistant"]
    rows = []
    for conv in range(200):
        for turn in range(rng.randint(1, 9)):
            rows.append((conv, turn, rng.choice(["user", "assistant", "system", "<turn>", "as\nk"]), "".join(rng.choices(bits, k=rng.randint(0, 12)))))
    return rows


def test_round_trip_and_mask(spark, model):
    rows = random_chats(1)
    mixed = random.Random(2).sample(rows, len(rows))
    found = {r.conv_id: r for r in chat_format.format_chats(spark.createDataFrame(mixed, SCHEMA)).collect()}
    assert len(found) == 200
    for conv, r in found.items():
        turns = [(role, text) for c, _, role, text in rows if c == conv]
        assert chat_format.read_turns(r.text) == turns and r.n_turns == len(turns)
        texts = [text for role, text in turns if role == "assistant" and text]
        assert [chat_format.unescape(r.text[s.start : s.end]) for s in r.loss_spans] == texts
        assert [chat_format.unescape(model.decode(r.token_ids[s.start : s.end], skip_special_tokens=False)) for s in r.loss_tokens] == texts


def test_long_chats_give_the_same_tokens_in_blocks(model, monkeypatch):
    text = "".join(f"<turn>assistant<text> so \n {'ab ' * i}</turn>" for i in range(50))
    whole = chat_format.encode(text, "assistant", model)
    monkeypatch.setattr(chat_format, "BLOCK", 40)
    assert all((a == b).all() for a, b in zip(whole, chat_format.encode(text, "assistant", model)))


def test_nulls_ties_and_other_columns(spark):
    rows = [(1, None, "assistant", "last", 0), (1, 0, None, "b", 0), (1, 0, None, "a", 1), (1, 0, None, "a", 2), (None, 5, "user", None, 3), (None, 4, "assistant", "", 3)]
    chats = spark.createDataFrame(rows, f"{SCHEMA}, token_ids int")
    found = {r.conv_id: r for r in chat_format.format_chats(chats).collect()}
    assert chat_format.read_turns(found[1].text) == [("", "a"), ("", "a"), ("", "b"), ("assistant", "last")]
    assert chat_format.read_turns(found[None].text) == [("assistant", ""), ("user", "")] and found[None].loss_spans == []
    assert chat_format.format_chats(chats.limit(0)).count() == 0


def test_digests(spark):
    rows = [(1, 1, "assistant", "<"), (1, 0, "user", "hi"), (1, 2, "assistant", "\\turn> <text>"), (2, 0, "user", None)]
    found = {r.conv_id: r for r in training_chats(spark.createDataFrame(rows, SCHEMA)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1].turns_sha256 == digest("user\nhi\nassistant\n<\nassistant\n\\turn> <text>\n")
    assert (found[1].loss_sha256, found[1].loss_chars, found[1].n_turns) == (digest("<\\turn> <text>"), 14, 3)
    assert (found[2].loss_sha256, found[2].loss_chars, found[2].turns_sha256) == (digest(""), 0, digest("user\n\n"))
