"""Conversation jobs against reference SQL; chat redaction against the plain-Python reference."""

import re

import pytest

from quarry.functions import text as T
from quarry.operators import chat as ops
from quarry.plans import chat
from quarry.sources.tables import read_table
from tests.oracle import compare, data_dir, duck

CASES = {
    "assemble_conversations": (chat.assemble_conversations, chat.TRANSCRIPTS_SQL),
    "validate_conversations": (chat.validate_conversations, chat.CONVERSATION_FLAGS_SQL),
    "conversation_pairs": (chat.conversation_pairs, chat.PROMPT_REPLY_PAIRS_SQL),
    "build_chat_dataset": (chat.build_chat_dataset, chat.CHAT_DATASET_SQL),
    "reply_reuse_by_model": (chat.reply_reuse_by_model, chat.REPLY_REUSE_SQL),
    "chat_stats_by_model": (chat.chat_stats_by_model, chat.MODEL_STATS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    root = data_dir(scale)
    assert compare(job(spark, root), duck(root), sql) == []


def test_hand_made_conversations(spark):
    # Made-up turns: a valid chat, a gap, a repeated role, an unanswered prompt, a bad role.
    rows = [
        (1, 0, "system", "be brief"), (1, 1, " User", "hi"), (1, 2, "assistant", "hello"),
        (2, 0, "user", "a"), (2, 2, "assistant", "b"),
        (3, 0, "user", "a"), (3, 1, "user", "b"), (3, 2, "assistant", "c"),
        (4, 0, "user", "a"), (4, 1, "assistant", "b"), (4, 2, "user", "c"),
        (5, 0, "tool", "x"), (5, 1, "assistant", "  "),
    ]
    df = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string") \
        .selectExpr("*", "timestamp'2026-03-01 00:00:00' + make_interval(0,0,0,0,0,0,turn) AS created_at",
                    "'m1' AS model")
    flags = {r["conv_id"]: r for r in ops.validate(df).collect()}
    assert flags[1]["valid"]
    assert flags[2]["has_gap"] and not flags[2]["valid"]
    assert flags[3]["repeated_role"]
    assert flags[4]["unanswered"]
    assert flags[5]["bad_role"] and flags[5]["empty_turn"] and flags[5]["wrong_start"]
    valid, invalid = ops.chat_dataset(df)
    assert [r["conv_id"] for r in valid.collect()] == [1]
    assert {r["conv_id"]: r["reason"] for r in invalid.collect()} == {
        2: "has_gap", 3: "repeated_role", 4: "unanswered", 5: "bad_role"}


def test_redacted_turns_match_python_reference(spark):
    turns = read_table(spark, data_dir("odd"), "chat_turns")
    got = {(r["conv_id"], r["turn"], r["role"], r["text"]) for r in ops.redact_turns(turns).collect()}
    want = set()
    for r in turns.distinct().collect():
        if r["text"] is None:
            continue
        s = r["text"]
        for _, pattern, repl in T.PII_PATTERNS:
            s = re.sub(pattern, repl, s)
        want.add((r["conv_id"], r["turn"], r["role"], s))
    assert got == want
