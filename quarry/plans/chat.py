"""Jobs over raw conversation turns ``chat_turns``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import chat
from quarry.plans.tables import load
from quarry.plans.text import NORMALIZED
from quarry.session import work_dir

_TURNS = "SELECT DISTINCT * FROM chat_turns"
_ORDER = "turn, created_at, lower(trim(role)), text NULLS FIRST, model NULLS FIRST"

TRANSCRIPTS_SQL = f"""
SELECT conv_id, count(DISTINCT turn) AS n_turns,
       string_agg(lower(trim(role)) || ': ' || coalesce(text, ''), chr(10) ORDER BY {_ORDER}) AS transcript
FROM ({_TURNS}) GROUP BY conv_id
"""


def assemble_conversations(spark: SparkSession, root: str) -> DataFrame:
    return chat.assemble(load(spark, root, "chat_turns"))


CONVERSATION_FLAGS_SQL = f"""
WITH o AS (SELECT *, lower(trim(role)) AS r, row_number() OVER w AS rn, lag(lower(trim(role))) OVER w AS prev_role,
                  count(*) OVER (PARTITION BY conv_id) AS n
           FROM ({_TURNS}) WINDOW w AS (PARTITION BY conv_id ORDER BY {_ORDER})),
f AS (SELECT conv_id,
             NOT (min(turn) = 0 AND max(turn) = any_value(n) - 1 AND count(DISTINCT turn) = any_value(n)) AS has_gap,
             bool_or(r NOT IN ('system', 'user', 'assistant')) AS bad_role,
             bool_or(r = 'system' AND turn <> 0) AS misplaced_system,
             coalesce(bool_or(r = prev_role), false) AS repeated_role,
             bool_or(text IS NULL OR regexp_matches(text, '^\\s*$')) AS empty_turn,
             arg_max(r, rn) = 'user' AS unanswered,
             coalesce(arg_min(r, rn) FILTER (WHERE r <> 'system') <> 'user', true) AS wrong_start
      FROM o GROUP BY conv_id)
SELECT *, NOT (has_gap OR bad_role OR misplaced_system OR repeated_role OR empty_turn OR unanswered OR wrong_start)
          AS valid
FROM f
"""


def validate_conversations(spark: SparkSession, root: str) -> DataFrame:
    return chat.validate(load(spark, root, "chat_turns"))


PROMPT_REPLY_PAIRS_SQL = f"""
WITH t AS (SELECT conv_id, turn, lower(trim(role)) AS r, text, model FROM ({_TURNS})
           WHERE text IS NOT NULL AND NOT regexp_matches(text, '^\\s*$'))
SELECT u.conv_id, u.turn, u.text AS prompt, a.text AS reply, u.model
FROM t u JOIN t a ON a.conv_id = u.conv_id AND a.turn = u.turn + 1 AND a.r = 'assistant' WHERE u.r = 'user'
"""


def conversation_pairs(spark: SparkSession, root: str) -> DataFrame:
    return chat.pairs(load(spark, root, "chat_turns"))


_MAIN_MODEL = f"""
SELECT conv_id, first(model ORDER BY n DESC, model) AS model
FROM (SELECT conv_id, model, count(*) AS n FROM ({_TURNS}) WHERE model IS NOT NULL GROUP BY 1, 2) GROUP BY conv_id
"""

CHAT_DATASET_SQL = f"""
WITH v AS (SELECT conv_id FROM ({CONVERSATION_FLAGS_SQL}) WHERE valid),
m AS ({_MAIN_MODEL})
SELECT t.conv_id, count(*)::INT AS n_turns, min(created_at) AS started_at, any_value(m.main_model) AS model,
       list({{'role': lower(trim(role)), 'text': text}} ORDER BY {_ORDER}) AS messages
FROM ({_TURNS}) t JOIN v USING (conv_id) LEFT JOIN (SELECT conv_id, model AS main_model FROM m) m USING (conv_id)
GROUP BY t.conv_id
"""


def build_chat_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Valid conversations as ordered messages; invalid ones are written aside with their first failed rule."""
    valid, invalid = chat.chat_dataset(load(spark, root, "chat_turns"))
    out = work_dir(spark, "chat_dataset")
    valid.write.parquet(f"{out}/conversations")
    invalid.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/conversations")


def redact_chat_turns(spark: SparkSession, root: str) -> DataFrame:
    return chat.redact_turns(load(spark, root, "chat_turns"))


MODEL_STATS_SQL = f"""
WITH f AS ({CONVERSATION_FLAGS_SQL}),
m AS ({_MAIN_MODEL}),
c AS (SELECT conv_id, count(DISTINCT turn) AS n_turns,
             sum(length(text)) FILTER (WHERE lower(trim(role)) = 'assistant' AND text IS NOT NULL) AS reply_chars,
             count(*) FILTER (WHERE lower(trim(role)) = 'assistant' AND text IS NOT NULL) AS n_replies
      FROM ({_TURNS}) GROUP BY 1)
SELECT m.model, count(*) AS n_conversations, count(*) FILTER (WHERE f.valid) AS n_valid,
       count(*) FILTER (WHERE f.valid) / count(*) AS valid_share, avg(c.n_turns) AS mean_turns,
       CASE WHEN sum(c.n_replies) > 0 THEN sum(c.reply_chars) / sum(c.n_replies) END AS mean_reply_chars
FROM c JOIN f USING (conv_id) LEFT JOIN m USING (conv_id) GROUP BY m.model
"""


def chat_stats_by_model(spark: SparkSession, root: str) -> DataFrame:
    return chat.stats_by_model(load(spark, root, "chat_turns"))


REPLY_REUSE_SQL = f"""
WITH p AS ({PROMPT_REPLY_PAIRS_SQL.replace("chat_turns", "help_chats")}),
t AS (SELECT model, lower({NORMALIZED.replace("text", "prompt")}) AS prompt, lower({NORMALIZED.replace("text", "reply")}) AS reply FROM p),
r AS (SELECT model, reply, count(*) AS n, count(DISTINCT prompt) > 1 AS reused FROM t GROUP BY 1, 2)
SELECT model, sum(n)::BIGINT AS n_replies, coalesce(sum(n) FILTER (WHERE reused), 0)::BIGINT AS n_reused,
       coalesce(sum(n) FILTER (WHERE reused), 0) / sum(n) AS reused_share
FROM r GROUP BY model
"""


def reply_reuse_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Per model, the share of replies that it also gave to another prompt."""
    return chat.reply_reuse(chat.pairs(load(spark, root, "help_chats")))
