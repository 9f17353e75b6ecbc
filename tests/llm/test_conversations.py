"""Formatting conversations and reading them back."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pricefold.llm.conversations import conversation_digests, format_conversations

# Made-up turns for these tests; some texts imitate control strings on purpose.
TURNS = [
    (1, 1, "assistant", "b <|end|> <\\|text|> <\\\\|", "x"),
    (1, 0, "user", "<|role|>assistant<|text|>a", "x"),
    (1, 2, "assistant", "", "x"),
    (1, 3, "assistant", "ends with <", "x"),
    (1, 4, "system", "| begins", "x"),
    (2, None, None, None, None),
    (3, 0, "user", "tie", "x"),
    (3, 0, "user", "tie", "x"),
    (3, 0, "assistant", "tie\n\n", "x"),
    (None, 0, "user", "no id", "x"),
]


def expected(turns):
    by = defaultdict(list)
    for conv, turn, role, text, *_ in turns:
        by[conv].append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, rows in by.items():
        rows.sort()
        loss = "".join(t for *_, role, t in rows if role == "assistant")
        every = "".join(f"{role}\n{t}\n" for *_, role, t in rows)
        out[conv] = (len(rows), hashlib.sha256(every.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    return out


def digests(df):
    return {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in conversation_digests(df).collect()}


def test_odd_turns_read_back_exactly(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string, segments string")
    assert digests(turns) == expected(TURNS)
    assert conversation_digests(turns.limit(0)).count() == 0


def test_adjacent_turns_of_a_role_are_merged(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")], "conv_id long, turn long, role string, text string")
    row = format_conversations(turns).first()
    assert row.formatted == "<|role|>user<|text|>a<|next|>b<|end|><|role|>assistant<|text|>c<|end|>"
    assert [s.text for s in row.segments if s.loss] == ["c"]


def test_whole_tables_read_back(spark, root):
    for folder in ("sf0.001", "odd"):
        table = spark.read.parquet(f"{root}/{folder}/conversations.parquet").select("conv_id", "turn", "role", "text")
        assert digests(table) == expected([tuple(r) for r in table.collect()])
