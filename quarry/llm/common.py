"""Shared pieces of the corpus operators: table access, written intermediates, text hashing."""

from __future__ import annotations

import functools
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import prepare, work_dir

# The white space that separates words and that text comparison ignores.
SPACES = "\t\n\x0b\x0c\r "
WORD = f"[^{SPACES}]+"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; a table with fewer splits than cores is dealt over them.

    A large table has enough splits of its own and is left as scanned, without a shuffle.
    """
    df = prepare(spark).read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores // 2 else df


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the cluster's shared checkpoint folder and read it back.

    Later steps read the written rows, so a lost executor costs a task, not the whole lineage.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_position(stored: DataFrame) -> DataFrame:
    """``stored``, read from files that Spark wrote, with each row's ``position`` (from 0) in the written order.

    Spark may read files in any order.  They are put in order by the numbers of the task and
    of the file within it, which their names hold.
    """
    name = F.col("_metadata.file_name")
    rows = {r[0]: r[1] for r in stored.groupBy(name).count().collect()}
    starts, start = [], 0
    for file in sorted(rows, key=lambda f: [int(n) for n in re.search(r"^part-(\d+).*?(?:-c(\d+))?\.", f).groups("0")]):
        starts.append((file, start))
        start += rows[file]
    files = stored.sparkSession.createDataFrame(starts, "_file string, _start bigint")
    return (stored.withColumns({"_name": name, "_row": F.col("_metadata.row_index")})
            .join(F.broadcast(files), F.col("_name") == F.col("_file"))
            .select(*stored.columns, (F.col("_start") + F.col("_row")).alias("position")))


def in_key_order(rows: DataFrame, key: str, rows_per_part: int = 2000, max_parts: int = 1 << 16) -> DataFrame:
    """``rows`` dealt over parts that follow each other in the order of ``key``, which may not be null.

    Adds ``part`` (from 0) and ``guest``.  The first rows of every part are also guests, at the end
    of the part before, so that each row meets the one that follows it within its own part.
    Parts begin at a hashed sample of the keys, which is all that reaches the driver.
    """
    every = max(rows_per_part, rows.count() // max_parts)
    sample = rows.select(key).where(F.pmod(F.xxhash64(key), F.lit(every)) == 0).distinct()
    begins = sorted(r[0] for r in sample.collect())

    @F.pandas_udf("array<int>")
    def places(keys: pd.Series) -> pd.Series:
        at = [bisect_right(begins, k) for k in keys]
        return pd.Series([[p, p - 1] if p and begins[p - 1] == k else [p] for k, p in zip(keys, at)])

    return (rows.withColumn("_places", places(key)).select("*", F.posexplode("_places").alias("_guest", "part"))
            .select(*rows.columns, "part", (F.col("_guest") == 1).alias("guest")))


def text_of(column: str | Column = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: splits labelled rows repeatably."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


@functools.cache
def _letters() -> np.ndarray:
    """Every code point's own value if it is a letter, else a space."""
    return np.fromiter((c if chr(c).isalpha() else 32 for c in range(0x110000)), dtype=np.uint32, count=0x110000)


def letter_codes(text: str) -> np.ndarray:
    """Lower-cased code points with every run of other characters turned into one space,
    and a space at both ends, so that n-grams see where words begin and end."""
    codes = _letters()[code_points(f" {text.lower()} ")]
    keep = codes != 32
    keep[0] = True
    keep[1:] |= codes[1:] != codes[:-1]
    return codes[keep]


def ngram_slots(codes: np.ndarray, lengths: Iterable[int], bits: int, block: int = 1 << 18) -> Iterator[np.ndarray]:
    """Hash slots (0 to 2**bits - 1) of all n-grams of the given lengths, in blocks of bounded size."""
    factor, mix, shift = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(32 - bits)
    longest = max(lengths)
    for lo in range(0, len(codes), block):
        part = codes[lo:lo + block + longest - 1]
        h = part * factor
        for n in range(1, min(longest, len(part)) + 1):
            if n > 1:
                h = h[:-1] * factor
                h += part[n - 1:]
            if n in lengths:
                # An n-gram belongs to the block that holds its first character.
                slot = h[:block] >> np.uint32(15)
                slot ^= h[:block]
                slot *= mix
                slot >>= shift
                yield slot.astype(np.intp)


def balanced_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label value, chosen by a hash of doc_id.

    Labels with fewer rows are taken whole.  Only the labels' counts reach the driver.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == value, F.lit(min(1.0, per_label / n))).otherwise(share)
    chance = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(chance < share)


def slot_counts(samples: DataFrame, label: str, lengths: tuple[int, ...], bits: int, once: bool) -> pd.DataFrame:
    """(label, slot, n) summed over all rows: n-gram counts, or document counts with ``once``.

    The result has at most labels x 2**bits rows, however many rows are counted.
    """
    kind = samples.schema[label].dataType.simpleString()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict = {}
        for batch in batches:
            for value, text in zip(batch[label], batch["text"]):
                total = totals.setdefault(value, np.zeros(1 << bits, dtype=np.int64))
                slots = list(ngram_slots(letter_codes(text), lengths, bits))
                if once:
                    total[np.unique(np.concatenate([np.zeros(0, dtype=np.intp), *slots]))] += 1
                else:
                    for s in slots:
                        total += np.bincount(s, minlength=1 << bits)
        for value, total in totals.items():
            slot = np.flatnonzero(total)
            yield pd.DataFrame({label: value, "slot": slot, "n": total[slot]})

    return (samples.select(label, text_of().alias("text"))
            .mapInPandas(count, f"`{label}` {kind}, slot bigint, n bigint")
            .groupBy(label, "slot").agg(F.sum("n").alias("n")).toPandas())
