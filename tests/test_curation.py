"""Curation chains on documents made up for the test, with the decisions they must give."""

from __future__ import annotations

import pytest

from quarry.operators import curation, dedup, text


def words(tag: str, n: int = 60) -> str:
    return "the and of " + " ".join(f"{tag}{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(n))


PLAIN, LEAKED = words("plain"), words("leak")
# Kept (with a made-up address to mask), exact copy, too short, holds a benchmark passage, no text.
CLEAN = [(1, " EN ", f"{PLAIN} ann@mail.example"), (2, "en", f"{PLAIN} ann@mail.example"), (3, "en", "too short"),
         (4, "en", LEAKED), (5, "en", None)]
# Also: one word changed at the end, and a text that repeats its lines.
CURATED = [*CLEAN, (6, "en", f"{PLAIN} bob"), (7, "en", "\n".join([words("again", 20)] * 5))]


def tables(spark, rows):
    docs = spark.createDataFrame([(i, "web", lang, text) for i, lang, text in rows],
                                 "doc_id bigint, source string, lang string, text string")
    items = spark.createDataFrame([(9, " ".join(LEAKED.split()[10:25]))], "item_id bigint, text string")
    return docs, items


def outcome(flags, steps):
    kept = [(r.doc_id, r.lang, r.text) for r in curation.kept_corpus(flags, steps).collect()]
    report = {r.step: (r.n_in, r.n_out, r.n_dropped) for r in curation.step_report(flags, steps).collect()}
    return kept, report


def test_clean_chain_keeps_and_reports(spark):
    kept, report = outcome(curation.clean_corpus_flags(*tables(spark, CLEAN)), curation.CLEAN_STEPS)
    assert [k[:2] for k in kept] == [(1, "en")]
    assert kept[0][2].startswith(PLAIN) and "ann@mail.example" not in kept[0][2]
    assert report == {"exact_dedup": (5, 3, 2), "quality": (3, 2, 1), "decontaminate": (2, 1, 1)}


def test_full_chain_keeps_and_reports(spark):
    kept, report = outcome(curation.curate_corpus_flags(*tables(spark, CURATED)), curation.CURATE_STEPS)
    assert [k[:2] for k in kept] == [(1, "en")]
    assert report == {"exact_dedup": (7, 5, 2), "near_dedup": (5, 4, 1), "quality": (4, 3, 1),
                      "repetition": (3, 2, 1), "decontaminate": (2, 1, 1)}


def test_unsettled_components_fail(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)], "src bigint, dst bigint")
    with pytest.raises(dedup.NotConverged):
        dedup.connected_components(chain, max_rounds=2)
    assert {r.label for r in dedup.connected_components(chain).collect()} == {0}


def test_staged_corpus_normalizes_once(spark):
    docs, _ = tables(spark, [(1, "en", " a\t b\r\n\r\n\r\n\r\nc "), (2, "en", None), (3, "en", "")])
    stage = text.staged(docs)
    assert text.normalized(stage).collect() == text.normalized(docs).collect()
    assert text.normalized(stage).columns == docs.columns
    plan = text.normalized(stage)._jdf.queryExecution().toString()
    assert "nfc" not in plan and "regexp_replace" not in plan


def test_staged_corpus_holds_a_normal_text_once(spark):
    docs, _ = tables(spark, [(1, "en", "normal"), (2, "en", "two  spaces"), (3, "en", None), (4, "en", "")])
    stage = text.staged(docs)
    assert dict(stage.select("doc_id", "text").collect()) == {1: "normal", 2: "two  spaces", 3: None, 4: ""}
    written = spark.read.parquet(*stage.inputFiles())
    assert dict(written.select("doc_id", "text").collect()) == {1: None, 2: "two  spaces", 3: None, 4: None}
