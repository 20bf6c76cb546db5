"""Token counts of unusual tables and very long texts, all made up."""

from __future__ import annotations

import pytest
import tokenizers

from quarry.llm import jobs, tokens


@pytest.mark.parametrize("text", [" " * 2_000_000, "\t" * 2_000_000, "\n" * 2_000_000 + "x", "word " * 400_000])
def test_very_long_texts_are_counted(text):
    path = jobs.tokenizer_file("byte_bpe_50k.json")
    with open(path, "rb") as file:
        count = tokens.token_counter(".json", file.read())
    assert count(text) == len(tokenizers.Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)


def test_repeated_rows_and_rows_without_an_id(spark, tmp_path):
    path = jobs.tokenizer_file("byte_bpe_50k.json")
    rows = [(1, "two words", 0), (1, "two words", 0), (None, "two words", 0), (None, None, 0), (2, " " * 1_500_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int")
    got = sorted(tuple(r) for r in tokens.count_tokens(docs, path, str(tmp_path / "cache")).fillna(-1, "doc_id").collect())
    counts = [len(tokenizers.Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids) for t in ("two words", rows[4][1])]
    assert got == sorted([(-1, 0, 0), (-1, 9, counts[0]), (1, 9, counts[0]), (1, 9, counts[0]), (2, 1_500_000, counts[1])])
    assert tokens.count_tokens(docs.limit(0), path, str(tmp_path / "cache")).count() == 0
