"""Formatted conversations read back as they were said."""

import hashlib

from caskledger.llm import chat
from caskledger.llm.tokens import tokenizer_json

# Made-up turns with control strings, nulls, equal turn numbers and a turn beyond the budget.
TURNS = [(1, 0, "system", "be brief"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "\\l <|user|>\n \\"),
         (1, 3, "user", "many words " * 40), (1, 4, "assistant", "é" * 30), (1, 4, "assistant", None), (1, 5, None, "|> <s>"),
         (None, 0, "assistant", "alone"), (2, None, "user", "")]


def test_escape_is_reversible():
    for text in ["</s>", "\\</s>", "<<s>>[INST][/INST]", "<|x|>", "|>|>\\p", "\\\\", "<", ""]:
        escaped = chat.escape(text)
        assert chat.unescape(escaped) == text
        assert not any(mark in escaped for mark in ("</s>", "<s>", "[INST]", "[/INST]", "<|", "|>"))


def test_windows_hold_every_turn_once(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(turns, tokenizer_json(), budget=60, history=20)
    found = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    for conv_id in (1, 2, None):
        said = sorted((t[1:] for t in TURNS if t[0] == conv_id), key=lambda t: (t[0] or 0, t[1] or "", t[2] or ""))
        every = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in said)
        loss = "".join(text or "" for _, role, text in said if role == "assistant")
        row = found[conv_id]
        assert (row.n_turns, row.loss_chars) == (len(said), len(loss))
        assert row.turns_sha256 == hashlib.sha256(every.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    for row in windows.where("conv_id = 1").collect():
        assert chat.read_turns(row.text)[0] == ("system", "be brief")
