"""SentencePiece encoding and decoding with a table of distinct chunks.

When no piece of a model crosses from a character to a white-space marker or touches a newline,
a text is the concatenation of chunks (a run of markers with the word after it, or newlines)
that can be segmented alone.  Each task keeps a table from chunk to ids, has the library segment
only chunks it has not seen, and joins the ids by the chunks' positions in the text.  Word
occurrences never leave their task, so nothing is shuffled.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKER = "▁"
_CHUNK = re.compile(f"\n+|[ {MARKER}]*[^ {MARKER}\n]+|[ {MARKER}]+")
#: Characters of distinct chunks a task remembers before it starts its table anew.
TABLE_CHARACTERS = 8_000_000


class PieceEncoder:
    """Encodes and decodes texts as the model's library does, begin and end ids included."""

    def __init__(self, model: bytes, remembered: int = TABLE_CHARACTERS):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.remembered = remembered
        self.separable = self._separable()
        self.table: dict[str, bytes] = {}
        self.characters = 0

    def _separable(self) -> bool:
        """Whether chunks can be segmented alone: see the module's description."""
        probe = f"  a  b\n{MARKER}ﬁ①Å "
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        return (self.model.normalize(probe) == f" {probe}".replace(" ", MARKER)
                and not any(re.search(f"[^{MARKER}]{MARKER}|\n", p) for p in pieces))

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        begin, end = (np.array([i], dtype="<u4").tobytes() for i in (self.model.bos_id(), self.model.eos_id()))
        if not text:
            return begin + end
        if not self.separable:
            return begin + np.array(self.model.encode(text), dtype="<u4").tobytes() + end
        # The library puts a marker before every text.
        chunks = _CHUNK.findall(f" {text}")
        if new := list(set(chunks).difference(self.table)):
            if self.characters > self.remembered:
                self.table.clear()
                self.characters, new = 0, list(set(chunks))
            # After a newline a chunk stands as inside a text; the marker and the newline go again.
            for chunk, ids in zip(new, self.model.encode([f"\n{c}" for c in new], num_threads=1)):
                self.table[chunk] = np.array(ids[2:], dtype="<u4").tobytes()
                self.characters += len(chunk) + 64
        return begin + b"".join(map(self.table.__getitem__, chunks)) + end

    def decode(self, ids: bytes) -> str:
        return self.model.decode(np.frombuffer(ids, dtype="<u4").tolist())


@functools.lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder for each worker process, so that its table outlives a task."""
    return PieceEncoder(model)


def encode_column(model_path: str, text: Column) -> Column:
    """Ids of each text as array<int>, with begin and end ids; null and empty texts have only those."""
    model = Path(model_path).read_bytes()

    @F.pandas_udf("array<int>")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(model)
        for batch in texts:
            yield pd.Series([np.frombuffer(encoder.encode(t or ""), dtype="<i4") for t in batch])

    return ids(text)


def decode_column(model_path: str, ids: Column) -> Column:
    """Text of each array of ids; null gives null."""
    model = Path(model_path).read_bytes()

    @F.pandas_udf("string")
    def text(arrays: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(model)
        for batch in arrays:
            yield pd.Series([None if a is None else encoder.decode(np.asarray(a, dtype="<u4").tobytes())
                             for a in batch], dtype=object)

    return text(ids)


def encode_checked_column(model_path: str, text: Column) -> Column:
    """A struct of each text's ids and whether decoding them gives the text again (null: the empty text)."""
    model = Path(model_path).read_bytes()

    @F.pandas_udf("ids array<int>, lossless boolean")
    def checked(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(model)
        for batch in texts:
            ids = [encoder.encode(t or "") for t in batch]
            yield pd.DataFrame({"ids": pd.Series([np.frombuffer(i, dtype="<i4") for i in ids], dtype=object),
                                "lossless": [encoder.decode(i) == (t or "") for i, t in zip(ids, batch)]})

    return checked(text)


def round_trip_column(model_path: str, text: Column) -> Column:
    """Encode and decode each text; a struct of n_tokens, ids_sha256 and decoded_sha256.

    The digests are taken where the ids are, so that ids and decoded texts, several times the
    input, are not sent back.  Null counts as the empty text.
    """
    model = Path(model_path).read_bytes()

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(model)
        for batch in texts:
            rows = []
            for t in batch:
                ids = encoder.encode(t or "")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(encoder.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)
