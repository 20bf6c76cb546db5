"""Token counts with a cache keyed by the digests of text and tokenizer.

Every row's text is digested; digests are joined to stored counts, and only texts that no row
with this tokenizer had before are encoded, one row for each distinct text.  Their counts are
appended to the cache, from which all rows are then answered.  Only digests are grouped: the
texts to encode are picked by id, so a much-copied text gathers no rows.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import text_of, written

_CACHE = "tokenizer string, digest binary, n_tokens bigint"

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable Latin-1
    characters for themselves, the other bytes in order from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _byte_level(spec: dict) -> tiktoken.Encoding | None:
    """The same vocabulary for the faster byte-pair library, if the file asks for nothing else."""
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (model.get("type") == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
             and not split.get("add_prefix_space") and not spec.get("normalizer") and not model.get("dropout")
             and not model.get("ignore_merges") and not spec.get("truncation") and not spec.get("padding")
             and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]))
    if not plain:
        return None
    alphabet = _byte_alphabet()
    ranks = {bytes([b]): b for b in range(256)}
    for pair in model["merges"]:
        merged = "".join(pair.split(" ") if isinstance(pair, str) else pair)
        ranks.setdefault(bytes(alphabet[c] for c in merged), len(ranks))
    special = {t["content"]: len(ranks) + i for i, t in enumerate(spec["added_tokens"])}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@functools.lru_cache(maxsize=2)
def token_counter(kind: str, vocabulary: bytes) -> Callable[[str], int]:
    """Tokens of a text without begin, end or added tokens; ``kind`` is the file's suffix."""
    if kind == ".model":
        pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        return lambda text: len(pieces.encode(text))
    whole = tokenizers.Tokenizer.from_str(vocabulary.decode())
    whole.no_truncation()
    whole.no_padding()

    def count(text: str) -> int:
        return len(whole.encode(text, add_special_tokens=False).ids)

    if not (fast := _byte_level(json.loads(vocabulary))):
        return count

    def count_fast(text: str) -> int:
        try:
            return len(fast.encode(text, allowed_special="all"))
        except ValueError:  # Its pattern gives up on very long runs of white space.
            return count(text)

    return count_fast


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs``; null counts as the empty text.

    ``cache`` is a folder that the whole cluster can write; it is made if missing and holds
    counts for any number of tokenizers.  Repeated rows are answered once each.
    """
    spark = docs.sparkSession
    kind, vocabulary = Path(tokenizer_path).suffix, Path(tokenizer_path).read_bytes()
    version = hashlib.sha256(vocabulary).hexdigest()
    spark.createDataFrame([], _CACHE).write.mode("append").parquet(cache)

    def known() -> DataFrame:
        stored = spark.read.schema(_CACHE).parquet(cache).where(F.col("tokenizer") == version)
        return stored.select("digest", "n_tokens")

    digest = F.unhex(F.sha2(text_of(), 256))
    rows = written(docs.select("doc_id", digest.alias("digest"), F.octet_length(text_of()).cast("bigint")
                               .alias("n_bytes")), "text-digests")
    misses = (rows.groupBy("digest").agg(F.min("doc_id").alias("first"))
              .join(known(), "digest", "left_anti").withColumnRenamed("digest", "missing"))

    @F.pandas_udf("bigint")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = token_counter(kind, vocabulary)
        for batch in texts:
            yield pd.Series([tokens(t) for t in batch], dtype="int64")

    same = F.col("doc_id").eqNullSafe(F.col("first")) & (F.col("digest") == F.col("missing"))
    texts = (docs.select("doc_id", text_of().alias("text"), digest.alias("digest")).join(misses, same, "left_semi")
             .select("digest", "text"))
    (texts.select("digest", count("text").alias("n_tokens"))
     .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
     .select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache))
    return rows.join(known(), "digest").select("doc_id", "n_bytes", "n_tokens")
