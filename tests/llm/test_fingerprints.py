"""Threshold-scaled sketches of made-up texts against exact shingle sets."""

from __future__ import annotations

import random

import numpy as np

from quarry.llm import fingerprints as fp


def sketch(text: str) -> bytes:
    return fp.keep(fp.shingle_hashes(text)).astype(">u8").tobytes()


def test_sketches_merge_and_estimate_containment():
    rng = random.Random(4)
    words = [f"w{rng.random()}" for _ in range(40_000)]
    long, short = " ".join(words), " ".join(words[5000:5800])
    other = " ".join([*words[5000:5400], *(f"v{rng.random()}" for _ in range(400))])
    assert fp.containment(sketch(short), sketch(long)) == 1.0
    assert abs(fp.containment(sketch(long), sketch(short)) - 0.02) < 0.01
    assert abs(fp.likeness(sketch(short), sketch(other)) - 1 / 3) < 0.12
    assert abs(len(sketch(long)) / 8 - 40_000 / fp.SCALE) < 300
    # The sketch of two texts together needs only their sketches, also if both are short.
    for a, b in ((short, other), ("a b c d e f", "g h"), ("", "g h"), ("a b", "a b")):
        both = fp.keep(np.concatenate([fp.shingle_hashes(a), fp.shingle_hashes(b)]))
        assert fp.merge(sketch(a), sketch(b)) == both.astype(">u8").tobytes()


def test_short_texts_are_described_in_full():
    a, b = "one two three four five six seven", "one two three four five six eight"
    assert fp.likeness(sketch(a), sketch(b)) == 0.5 and fp.likeness(sketch(a), sketch(a.upper())) == 1.0
    assert (fp.likeness(sketch(""), sketch("  \n")), fp.likeness(sketch("x"), sketch("")), fp.likeness(sketch("x"), sketch("y"))) == (1, 0, 0)


def test_columns(spark):
    df = spark.createDataFrame([(1, "a b c", "A  b c"), (2, None, ""), (2, "x", "y" * 2_000_000)], "id bigint, one string, two string")
    near = fp.likeness_column(fp.sketch_column("one"), fp.sketch_column("two"))
    within = fp.containment_column(fp.sketch_column("one"), fp.sketch_column("two"))
    assert [tuple(r) for r in df.select(near, within).collect()] == [(1.0, 1.0), (1.0, 1.0), (0.0, 0.0)]
    assert df.limit(0).select(near).count() == 0
