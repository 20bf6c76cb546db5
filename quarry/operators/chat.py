"""Conversation operators over raw turns ``(conv_id, turn, role, text, created_at, model)``.

Whole-row duplicates count once.  A conversation's rows are gathered once, sorted by
(turn, created_at, role, text), and every check is a higher-order array expression over that
single sorted array, so validation, transcripts and datasets need one shuffle by conv_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import text as T
from quarry.functions.events import clean_text_key

ROLES = ["system", "user", "assistant"]
RULES = ["has_gap", "bad_role", "misplaced_system", "repeated_role", "empty_turn", "unanswered", "wrong_start"]


def distinct_turns(turns: DataFrame) -> DataFrame:
    return turns.distinct()


def _blank(text: Column) -> Column:
    """Null, empty or only white space."""
    return text.isNull() | text.rlike("^\\s*$")


def gathered(turns: DataFrame) -> DataFrame:
    """One row per conversation with its turns sorted, roles trimmed and lower-cased."""
    t = distinct_turns(turns).select(
        "conv_id", F.struct(F.col("turn"), F.col("created_at"), clean_text_key("role").alias("role"),
                            F.col("text"), F.col("model")).alias("t"))
    return t.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))


def _flags(turns: Column) -> dict[str, Column]:
    n = F.size(turns)
    nums = F.transform(turns, lambda x: x["turn"])
    roles = F.transform(turns, lambda x: x["role"])
    non_system = F.filter(roles, lambda r: r != "system")
    return {
        "has_gap": ~((F.array_min(nums) == 0) & (F.array_max(nums) == n - 1)
                     & (F.size(F.array_distinct(nums)) == n)),
        "bad_role": F.exists(roles, lambda r: ~r.isin(ROLES)),
        "misplaced_system": F.exists(turns, lambda x: (x["role"] == "system") & (x["turn"] != 0)),
        "repeated_role": F.exists(F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
                                  lambda i: (i <= n) & (F.try_element_at(roles, i) == F.try_element_at(roles, i - 1))),
        "empty_turn": F.exists(turns, lambda x: _blank(x["text"])),
        "unanswered": F.try_element_at(roles, F.lit(-1)) == "user",
        "wrong_start": (F.size(non_system) == 0) | (F.try_element_at(non_system, F.lit(1)) != "user"),
    }


def validate(turns: DataFrame) -> DataFrame:
    """One row per conversation with one flag per rule and ``valid`` when no rule fails."""
    flags = _flags(F.col("turns"))
    any_failed = F.lit(False)
    for c in flags.values():
        any_failed = any_failed | c
    return gathered(turns).select("conv_id", *[c.alias(k) for k, c in flags.items()], (~any_failed).alias("valid"))


def assemble(turns: DataFrame) -> DataFrame:
    """One transcript per conversation: "role: text" lines in turn order (gaps skipped)."""
    g = gathered(turns)
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit(": "), F.coalesce(x["text"], F.lit(""))))
    return g.select("conv_id", F.size(F.array_distinct(F.transform("turns", lambda x: x["turn"])))
                    .cast("bigint").alias("n_turns"),
                    F.array_join(lines, "\n").alias("transcript"))


def _main_model(turns: Column) -> Column:
    """Most frequent non-null model, ties alphabetical, null if none."""
    models = F.filter(F.transform(turns, lambda x: x["model"]), lambda m: m.isNotNull())
    counted = F.transform(F.array_distinct(models), lambda m: F.struct(
        (-F.size(F.filter(models, lambda x: x == m))).alias("neg"), m.alias("model")))
    return F.try_element_at(F.array_sort(counted), F.lit(1))["model"]


def chat_dataset(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid conversations as message lists, invalid ones with their first failed rule)."""
    g = gathered(turns)
    flags = _flags(F.col("turns"))
    first_failed = F.coalesce(*[F.when(c, F.lit(k)) for k, c in flags.items()])
    g = g.withColumn("reason", first_failed)
    valid = g.where(F.col("reason").isNull()).select(
        "conv_id", F.size("turns").cast("int").alias("n_turns"),
        F.array_min(F.transform("turns", lambda x: x["created_at"])).alias("started_at"),
        _main_model(F.col("turns")).alias("model"),
        F.transform("turns", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("messages"))
    invalid = g.where(F.col("reason").isNotNull()).select("conv_id", "reason")
    return valid, invalid


def pairs(turns: DataFrame) -> DataFrame:
    """Each user turn with the assistant turn numbered right after it, both with text."""
    t = distinct_turns(turns).select("conv_id", "turn", clean_text_key("role").alias("role"), "text", "model") \
        .where(~_blank(F.col("text")))
    users = t.where(F.col("role") == "user").select("conv_id", "turn", F.col("text").alias("prompt"), "model")
    replies = t.where(F.col("role") == "assistant").select(
        "conv_id", (F.col("turn") - 1).alias("turn"), F.col("text").alias("reply"))
    return users.join(replies, ["conv_id", "turn"]).select("conv_id", "turn", "prompt", "reply", "model")


def redact_turns(turns: DataFrame) -> DataFrame:
    """Turns with personal data masked by the document rules, and the number of replacements."""
    t = distinct_turns(turns).where(F.col("text").isNotNull())
    text, counts = T.redact(F.col("text"), [(p, r) for _, p, r in T.PII_PATTERNS])
    total = counts[0]
    for c in counts[1:]:
        total = total + c
    return t.select("conv_id", "turn", "role", text.alias("text"), total.cast("int").alias("n_pii"))


def stats_by_model(turns: DataFrame) -> DataFrame:
    """Per main model: conversations, valid share, mean distinct turns and mean reply length."""
    g = gathered(turns)
    flags = _flags(F.col("turns"))
    any_failed = F.lit(False)
    for c in flags.values():
        any_failed = any_failed | c
    replies = F.filter(F.col("turns"), lambda x: (x["role"] == "assistant") & x["text"].isNotNull())
    per = g.select(
        _main_model(F.col("turns")).alias("model"), (~any_failed).alias("valid"),
        F.size(F.array_distinct(F.transform("turns", lambda x: x["turn"]))).alias("n_turns"),
        F.aggregate(replies, F.lit(0).cast("bigint"), lambda a, x: a + F.length(x["text"])).alias("reply_chars"),
        F.size(replies).alias("n_replies"))
    return per.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_conversations"), F.count_if("valid").alias("n_valid"),
        F.avg("n_turns").alias("mean_turns"),
        F.try_divide(F.sum("reply_chars"), F.sum("n_replies")).alias("mean_reply_chars")
    ).select("model", "n_conversations", "n_valid", (F.col("n_valid") / F.col("n_conversations")).alias("valid_share"),
             "mean_turns", "mean_reply_chars")


def language_mix(prompts_and_replies: DataFrame, languages: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Per model and language: pairs asked in it, answered in it, and asked in it but answered in another.

    ``languages`` has the language of every distinct text.
    """
    def named(side: str) -> DataFrame:
        return languages.select(F.col("text").alias(side), F.col("language").alias(f"_{side}"))

    known = (prompts_and_replies.select("model", "prompt", "reply").join(named("prompt"), "prompt")
             .join(named("reply"), "reply").groupBy("model", "_prompt", "_reply").agg(F.count(F.lit(1)).alias("_n")))
    rows = known.withColumn("language", F.explode(F.array(*map(F.lit, names))))
    asked, answered = F.col("_prompt") == F.col("language"), F.col("_reply") == F.col("language")
    count = lambda condition: F.sum(F.when(condition, F.col("_n")).otherwise(0))
    return rows.groupBy("model", "language").agg(
        F.sum("_n").alias("n_pairs"), count(asked).alias("n_prompts"), count(answered).alias("n_replies"),
        count(asked & ~answered).alias("n_differ"))


def reply_reuse(prompts_and_replies: DataFrame) -> DataFrame:
    """Per model: replies, and how many of them it also gave to another prompt.

    Texts are compared normalized and in lower case, by digest; a reply's pairs are only counted, never gathered.
    """
    digest = lambda side: F.sha2(F.lower(T.normalize_text(side)), 256)
    replies = (prompts_and_replies.select("model", digest("prompt").alias("prompt"), digest("reply").alias("reply"))
               .groupBy("model", "reply").agg(F.count(F.lit(1)).alias("n"), (F.min("prompt") != F.max("prompt")).alias("reused")))
    return replies.groupBy("model").agg(F.sum("n").alias("n_replies"), F.sum(F.when(F.col("reused"), F.col("n")).otherwise(0)).alias("n_reused")) \
        .withColumn("reused_share", F.col("n_reused") / F.col("n_replies"))
