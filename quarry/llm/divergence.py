"""How the words of each source differ from those of its language's other sources.

Texts are read once: lower-cased, with one kind of separator, they are written apart for each language.
Every language gets its own vocabulary: the terms in at least ``MIN_DOCS`` of its documents, found by
Spark's CountVectorizer, whose sparse vectors are exact counts.  They are summed for each source as
sparse (term, count) rows, never as vectors of the vocabulary's length.  A term's weight in a
source is its smoothed share in billionths, and two weights p and q differ by (p - q)² / (p + q).

Two sources are compared over all terms, yet only the terms that one of them has are visited: the
others have the same two weights each, so their part is one product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import text_of, written
from quarry.session import work_dir

#: Bytes of UTF-8 texts with A to Z lower-cased and a space for whatever separates terms: terms are runs of
#: ASCII letters and of all characters beyond ASCII.
LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
MIN_DOCS = 10
#: Terms of all sources that a task sums up at once (about 50 MB).
HELD = 1 << 22
#: Weights, of some terms in all sources, that are compared at once (8 MB).
WEIGHTS = 1 << 20
#: A term that no text holds.  It keeps a vocabulary from being empty, which CountVectorizer refuses.
MARK = "\0"

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source, doc_id,
                     regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                        '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms, row_number() OVER () AS r FROM documents),
words AS (SELECT lang, source, r, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY 1, 2 HAVING count(DISTINCT r) >= 10),
sizes AS (SELECT l.lang, count(k.term) AS v FROM (SELECT DISTINCT lang FROM docs) l LEFT JOIN kept k USING (lang) GROUP BY 1),
counts AS (SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY 1, 2, 3),
groups AS (SELECT g.lang, g.source, v, coalesce(sum(n), 0)::BIGINT AS total
           FROM (SELECT DISTINCT lang, source FROM docs) g JOIN sizes USING (lang) LEFT JOIN counts USING (lang, source)
           GROUP BY 1, 2, 3),
shares AS (SELECT g.lang, g.source, k.term, coalesce(n, 0) AS n,
                  1 + (1000000000 * (coalesce(n, 0) + 2)) // (total + 2 * v) AS p
           FROM groups g JOIN kept k USING (lang) LEFT JOIN counts c ON (c.lang, c.source, c.term) = (g.lang, g.source, k.term)),
whole AS (SELECT lang, term, 1 + (1000000000 * (sum(n)::BIGINT + 2)) // (any_value(total) + 2 * any_value(v)) AS q
          FROM counts JOIN (SELECT lang, v, sum(total)::BIGINT AS total FROM groups GROUP BY 1, 2) USING (lang) GROUP BY 1, 2),
pairs AS (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p))::BIGINT AS value
          FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY 1, 2, 3),
found AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
          FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
          LEFT JOIN pairs p ON (p.lang, p.source, p.item) = (a.lang, a.source, b.source)
          UNION ALL
          SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares JOIN whole USING (lang, term) WHERE n > 0 AND p > q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank FROM found)
SELECT * FROM ranked WHERE part = 'pair' OR rank <= 10
"""


def _by_language(docs: DataFrame, langs: list[str]) -> DataFrame:
    """(source, text, place) with only terms and spaces in the texts, stored apart for each place in ``langs``."""
    @F.pandas_udf("binary")
    def letters(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: text.translate(LETTERS))

    place = F.array_position(F.array(*map(F.lit, langs)).cast("array<string>"), text_of("lang")).cast("int")
    out = work_dir(docs.sparkSession, "language-texts")
    (docs.select(text_of("source").alias("source"), letters(text_of().cast("binary")).cast("string").alias("text"), place.alias("place"))
     .write.partitionBy("place").parquet(out))
    return docs.sparkSession.read.schema("source string, text string, place int").parquet(out)


def _summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of a task's sparse vectors for each source, handed on before they outgrow ``HELD`` terms."""
    held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for source, rows in batch.groupby("source"):
            index, values = held.get(source, (np.zeros(0, np.int32), np.zeros(0)))
            index, at = np.unique(np.concatenate([index, *rows["indices"]]), return_inverse=True)
            held[source] = index, np.bincount(at, np.concatenate([values, *rows["values"]]))
        if sum(len(index) for index, _ in held.values()) > HELD:
            yield from _rows(held)
            held = {}
    yield from _rows(held)


def _rows(held: dict[str, tuple[np.ndarray, np.ndarray]]) -> Iterator[pd.DataFrame]:
    for source, (index, values) in held.items():
        yield pd.DataFrame({"source": source, "index": index, "n": values.astype(np.int64)})


def term_counts(docs: DataFrame, min_docs: int = MIN_DOCS) -> tuple[DataFrame, DataFrame]:
    """(lang, source, term, n) for the terms in at least ``min_docs`` documents of their language, and
    (lang, n_terms): how many those are.  Null languages and sources are empty strings."""
    spark = docs.sparkSession
    langs = [lang for (lang,) in docs.select(text_of("lang")).distinct().collect()]
    texts = _by_language(docs, langs)
    marks = spark.range(min_docs).select(F.array(F.lit(MARK)).alias("terms"))
    counts, sizes = [], []
    for place, lang in enumerate(langs, 1):
        terms = texts.where(F.col("place") == place).select("source", F.array_remove(F.split("text", " "), "").alias("terms"))
        counter = CountVectorizer(inputCol="terms", outputCol="vector", minDF=float(min_docs), vocabSize=(1 << 31) - 1)
        model = counter.fit(terms.select("terms").unionByName(marks))
        vectors = model.transform(terms).select("source", F.unwrap_udt("vector").alias("vector"))
        sums = (vectors.select("source", "vector.indices", "vector.values").mapInPandas(_summed, "source string, index int, n bigint")
                .groupBy("source", "index").agg(F.sum("n").alias("n")))
        words = model.vocabulary
        vocabulary = spark.createDataFrame(pa.table({"index": np.arange(len(words), dtype=np.int32), "term": words}))
        counts.append(sums.join(vocabulary, "index").select(F.lit(lang).alias("lang"), "source", "term", "n"))
        sizes.append((lang, len(words) - 1))
    nothing = spark.createDataFrame([], "lang string, source string, term string, n bigint")
    return reduce(DataFrame.unionByName, counts, nothing), spark.createDataFrame(sizes, "lang string, n_terms bigint")


def _weight(n: str, total: str) -> Column:
    """A term's share among ``total`` counts in billionths, as if each term had been met twice more."""
    return F.expr(f"1 + (cast({n} + 2 AS decimal(20, 0)) * 1000000000) div nullif({total} + 2 * n_terms, 0)")


def _difference(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _met(lang: str, rest: dict[str, int], sources: pd.Series, weights: pd.Series) -> Iterator[pd.DataFrame]:
    """What some terms add to each source's difference from all others, by the terms that it has."""
    place = {source: i for i, source in enumerate(rest)}
    p = np.tile(np.array(list(rest.values()), dtype=np.int64), (len(sources), 1))
    has = np.zeros(p.shape, dtype=bool)
    row = np.repeat(np.arange(len(sources)), sources.map(len))
    column = np.array([place[s] for of_term in sources for s in of_term], dtype=np.int64)
    p[row, column], has[row, column] = np.concatenate(weights.to_list()), True
    for source, i in place.items():
        own, common = p[has[:, i]], has[has[:, i]]
        apart = (own - own[:, i:i + 1]) ** 2 // (own + own[:, i:i + 1])
        yield pd.DataFrame({"lang": lang, "source": source, "item": list(place), "value": apart.sum(axis=0),
                            "twice": (apart * common).sum(axis=0), "both": common.sum(axis=0)})


def _between_sources(weights: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language, both ways.

    ``weights`` has the terms that a source has, ``groups`` the weight ``rest`` of those that it lacks.
    """
    rest = {}
    for lang, source, weight in groups.where("n_terms > 0").select("lang", "source", "rest").orderBy("source").collect():
        rest.setdefault(lang, {})[source] = weight

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, terms in batch.groupby("lang"):
                step = max(1, WEIGHTS // len(rest[lang]))
                for lo in range(0, len(terms), step):
                    yield from _met(lang, rest[lang], terms["sources"].iloc[lo:lo + step], terms["weights"].iloc[lo:lo + step])

    held = F.collect_list(F.struct("source", "p"))
    terms = weights.groupBy("lang", "term").agg(held.alias("h")).select("lang", F.col("h.source").alias("sources"), F.col("h.p").alias("weights"))
    one_way = (terms.mapInPandas(compare, "lang string, source string, item string, value bigint, twice bigint, both bigint")
               .where("source != item").groupBy("lang", "source", "item")
               .agg(F.sum("value").alias("value"), F.sum("twice").alias("twice"), F.sum("both").alias("both")))
    one_way = written(one_way, "compared-sources")
    others = groups.select("lang", F.col("source").alias("item"), F.col("rest").alias("item_rest"), F.col("own").alias("item_own"))
    # What the other source alone has comes from the opposite direction; common terms are in both.
    back = one_way.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value",
                          F.lit(0).alias("twice"), F.lit(0).alias("both"))
    sums = (one_way.unionByName(back).groupBy("lang", "source", "item")
            .agg((F.sum("value") - F.coalesce(F.sum("twice"), F.lit(0))).alias("value"), F.sum("both").alias("both")))
    absent = (F.col("n_terms") - F.col("own") - F.col("item_own") + F.coalesce("both", F.lit(0)))
    value = F.coalesce("value", F.lit(0)) + absent * F.coalesce(_difference("rest", "item_rest"), F.lit(0))
    return (groups.join(others, "lang").where("source != item").join(sums, ["lang", "source", "item"], "left")
            .select("lang", "source", "item", value.alias("value")))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Part ``pair`` compares the source with each other one; part ``term`` names the ``top`` terms that it uses
    more than its language does.  Ranks go by value, then by item.  Null texts have no terms, null languages and
    sources are empty strings, repeated rows count each time, and a language without a common term has
    pairs of value 0.
    """
    found, sizes = term_counts(docs, min_docs)
    counts = written(found, "term-counts")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("n").alias("own"))
    groups = (docs.select(text_of("lang").alias("lang"), text_of("source").alias("source")).distinct()
              .join(sizes, "lang").join(totals, ["lang", "source"], "left").na.fill(0, ["total", "own"])
              .withColumn("rest", _weight("0", "total")))
    groups = written(groups, "source-totals")
    weights = counts.join(groups, ["lang", "source"]).select("lang", "source", "term", _weight("n", "total").alias("p"))
    langs = groups.groupBy("lang", "n_terms").agg(F.sum("total").alias("total"))
    usual = (counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).join(langs, "lang")
             .select("lang", "term", _weight("n", "total").alias("q")))
    terms = weights.join(usual, ["lang", "term"]).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _difference("p", "q").alias("value"))
    pairs = _between_sources(weights, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, terms)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top))
