"""The inventory of personal data against redaction, and on made-up values."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.functions.text import PII_PATTERNS, PII_SIGNS
from quarry.operators import inventory
from quarry.operators.text import redact_personal_data
from quarry.plans import text
from quarry.plans.inventory import personal_data_inventory
from tests.oracle import data_dir


def test_inventory_counts_what_redaction_replaces(spark):
    root = data_dir("odd")
    got = {(r.table_name, r.column_name, r.kind): r for r in personal_data_inventory(spark, root).collect()}
    masked = text.redact_personal_data(spark, root)
    for kind in ("email", "ip", "card", "phone"):
        r = got["corpus_docs", "text", kind]
        total, found = masked.agg(F.sum(f"n_{kind}"), F.count_if(F.col(f"n_{kind}") > 0)).head()
        assert (r.n_values, r.n_with_finds, r.n_finds) == (masked.count(), found, total)
    assert got["corpus_docs", "text", "email"].n_finds > 0 and len({t for t, _, _ in got}) == 10


def test_made_up_values(spark):
    df = spark.createDataFrame([(1, "a@b.example or c@d.example", None), (2, "10.0.0.1", None), (3, None, None)], "id int, one string, two string")
    got = {tuple(r)[1:] for r in inventory.personal_data({"t": df}).collect()}
    assert got == {("one", "email", 2, 1, 2), ("one", "ip", 2, 1, 1), ("one", "card", 2, 0, 0), ("one", "phone", 2, 0, 0),
                   *(("two", k, 0, 0, 0) for k in ("email", "ip", "card", "phone"))}


# Made up for the test: finds next to each other, within each other, and nearly finds.
MADE_UP = ["a@b.example1234567890", "1.2.3.4 1.2.3.4.5 1.2.3", "1234 5678-1234 5678 and 1234 5678 1234", "(555) 010-0123", "+1 ((555) 010 01 23 45)",
           "12345678901234@x.example", "10.0.0.1@x.example 1234567890", "@", "a@b", "3.14.15", "123456789", "", "plain", None, "a@b.example\n5550100123",
           "1234 5678 1234 5678 1234 5678 9012", "é@b.example", "1.2.3.4-1234-5678-1234-5678"]


def test_counts_equal_redaction_on_made_up_values(spark):
    df = spark.createDataFrame(list(enumerate(MADE_UP)), "doc_id int, text string")
    masked = redact_personal_data(df).drop("text").collect()
    for r in inventory.personal_data({"t": df}).collect():
        counts = [m[f"n_{r.kind}"] for m in masked]
        assert (r.n_values, r.n_with_finds, r.n_finds) == (len(MADE_UP) - 1, sum(n > 0 for n in counts), sum(counts)) and r.n_finds > 0


def test_only_values_with_a_sign_are_searched(spark):
    plan = inventory.personal_data({"t": spark.createDataFrame([("plain",)], "one string")})._jdf.queryExecution().optimizedPlan().toString()
    for kind, pattern, _ in PII_PATTERNS:
        assert plan.count(f", {PII_SIGNS[kind]})") >= 1 and pattern in plan
