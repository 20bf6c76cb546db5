"""Text-corpus operators over ``(doc_id, text, ...)`` DataFrames.

Per-document signals are array and regex expressions evaluated row by row.  Corpus-wide
steps (exact and line deduplication, term statistics, decontamination, search) explode text
into keys, aggregate with map-side combining, and join back; documents are grouped by a
SHA-256 of their text rather than by the text itself, so only fixed-size keys are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import text as T
from quarry.functions.events import clean_text_key
from quarry.session import stored

STOP_WORDS = ["the", "be", "to", "of", "and", "that", "have", "with"]


def text_key(text: Column | str) -> Column:
    """A fixed-size key for exact text equality (SHA-256 of the UTF-8 bytes)."""
    return F.sha2(F.col(text) if isinstance(text, str) else text, 256)


# --------------------------------------------------------------------------- per document

#: Holds the normalized text beside the original in a corpus stored by :func:`staged`.
NORMAL_TEXT = "_normal_text"


def staged(docs: DataFrame) -> DataFrame:
    """The documents written once with their normalized text, for jobs of several steps that need it.

    Most texts are normal already, so the original is written only where it differs.
    """
    both = docs.withColumn(NORMAL_TEXT, T.normalize_text("text"))
    kept = stored(both.withColumn("text", F.when(F.col("text") != F.col(NORMAL_TEXT), F.col("text"))))
    return kept.withColumn("text", F.coalesce("text", NORMAL_TEXT))


def normalized(docs: DataFrame) -> DataFrame:
    """Documents with non-null text, text normalized (or taken from a staged corpus), other columns kept."""
    text = F.col(NORMAL_TEXT) if NORMAL_TEXT in docs.columns else T.normalize_text("text")
    return docs.where(F.col("text").isNotNull()).withColumn("text", text).drop(NORMAL_TEXT)


def normalize_documents(docs: DataFrame) -> DataFrame:
    return normalized(docs).select("doc_id", "text", F.length("text").alias("n_chars"))


def quality_signals(docs: DataFrame, min_words: int = 50, max_words: int = 100_000,
                    word_len: tuple[float, float] = (3.0, 10.0), max_symbol_ratio: float = 0.1,
                    min_alpha_ratio: float = 0.8, min_stop_words: int = 2) -> DataFrame:
    """Length, word, symbol, letter and stop-word signals of normalized text, and failed rules."""
    d = normalized(docs).withColumn("_w", T.words("text"))
    n = F.size("_w")
    has = n > 0
    mean_len = F.when(has, F.aggregate("_w", F.lit(0), lambda a, w: a + F.length(w)) / n)
    symbols = (F.regexp_count("text", F.lit("#")) + F.regexp_count("text", F.lit("\\.\\.\\."))
               + F.regexp_count("text", F.lit("…")))
    symbol_ratio = F.when(has, symbols / n)
    alpha_ratio = F.when(has, F.size(F.filter("_w", lambda w: w.rlike("\\p{L}"))) / n)
    n_stop = F.size(F.filter("_w", lambda w: F.lower(w).isin(STOP_WORDS)))
    d = d.select("doc_id", "lang", n.cast("int").alias("n_words"), mean_len.alias("mean_word_len"),
                 symbol_ratio.alias("symbol_ratio"), alpha_ratio.alias("alpha_ratio"),
                 n_stop.cast("int").alias("n_stop"))
    rules = [
        ("too_short", F.col("n_words") < min_words),
        ("too_long", F.col("n_words") > max_words),
        ("word_length", (F.col("mean_word_len") < word_len[0]) | (F.col("mean_word_len") > word_len[1])),
        ("symbols", F.col("symbol_ratio") > max_symbol_ratio),
        ("non_alpha", F.col("alpha_ratio") < min_alpha_ratio),
        ("stop_words", (clean_text_key("lang") == "en") & (F.col("n_stop") < min_stop_words)
         & (F.col("n_words") > 0)),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull())
    return d.select("doc_id", "n_words", "mean_word_len", "symbol_ratio", "alpha_ratio", "n_stop",
                    reasons.alias("reasons")).withColumn("keep", F.size("reasons") == 0)


def repetition_signals(docs: DataFrame, n: int = 5) -> DataFrame:
    """Share of repeated lines, of characters in repeated lines, and of repeated word n-grams.

    A line or n-gram is a repeat when it equals an earlier one, so the repeats are exactly the
    items minus the distinct items; no per-position comparison is needed.
    """
    d = normalized(docs).select("doc_id", F.filter(T.lines("text"), lambda x: x != "").alias("_l"),
                                T.words("text").alias("_w"))
    d = d.select("doc_id", "_l", T.ngrams(F.col("_w"), n).alias("_g"))
    n_lines = F.size("_l")
    all_chars = _total_length(F.col("_l"))
    distinct_chars = _total_length(F.array_distinct("_l"))
    n_grams = F.size("_g")
    return d.select(
        "doc_id", n_lines.cast("int").alias("n_lines"),
        F.when(n_lines > 0, (n_lines - F.size(F.array_distinct("_l"))) / n_lines).alias("dup_line_frac"),
        F.when(all_chars > 0, (all_chars - distinct_chars) / all_chars).alias("dup_line_char_frac"),
        F.when(n_grams > 0, (n_grams - F.size(F.array_distinct("_g"))) / n_grams).alias("dup_5gram_frac"))


def _total_length(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0).cast("bigint"), lambda a, x: a + F.length(x))


def _is_license_line(line: Column) -> Column:
    return F.exists(F.array(*[F.lit(m) for m in T.LICENSE_MARKERS]), lambda m: F.contains(F.lower(line), m))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Mask emails, IPv4 addresses, card-like numbers and phone numbers; count each kind."""
    text, counts = T.redact(F.col("text"), [(p, r) for _, p, r in T.PII_PATTERNS])
    names = [f"n_{k}" for k, _, _ in T.PII_PATTERNS]
    return docs.where(F.col("text").isNotNull()).select(
        "doc_id", text.alias("text"), *[c.cast("int").alias(nm) for c, nm in zip(counts, names)])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Mask credential-like strings and count them."""
    text, counts = T.redact(F.col("text"), T.SECRET_PATTERNS)
    total = counts[0]
    for c in counts[1:]:
        total = total + c
    return docs.where(F.col("text").isNotNull()).select("doc_id", text.alias("text"),
                                                         total.cast("int").alias("n_secrets"))


def tag_licenses(docs: DataFrame) -> DataFrame:
    """License and copyright lines of each document, and the SPDX identifiers they declare."""
    body = F.regexp_replace("text", "\r", "")
    found = F.transform(F.filter(T.lines(body), _is_license_line), lambda line: F.trim(line))
    ids = F.regexp_extract_all(body, F.lit(T.SPDX_ID), 1)
    return (docs.where(F.col("text").isNotNull())
            .select("doc_id", found.alias("license_lines"), ids.alias("spdx_ids"))
            .where(F.size("license_lines") > 0))


# --------------------------------------------------------------------------- corpus wide

def dedup_exact(docs: DataFrame) -> DataFrame:
    """One row per distinct non-empty text: its lowest doc_id and how many documents hold it."""
    d = docs.where(F.col("text").isNotNull() & (F.col("text") != ""))
    return (d.groupBy(text_key("text").alias("_k"))
            .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n_copies"))
            .select("doc_id", "n_copies"))


def dedup_lines(docs: DataFrame, min_texts: int = 5) -> DataFrame:
    """Remove lines that occur in at least ``min_texts`` distinct texts, keeping other lines in order.

    Line frequencies count each distinct text once, and lines and texts are counted by their digests; every
    document's lines are then joined against the common ones (broadcast or shuffled by their measured size) and regrouped.
    """
    d = normalized(docs).select("doc_id", "text")
    digest = lambda c: F.unhex(text_key(c))
    common = (d.select(digest("text").alias("_k"), F.explode(F.array_distinct(T.lines("text"))).alias("line"))
              .where(F.col("line") != "").select(digest("line").alias("_line"), "_k").distinct()
              .groupBy("_line").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") >= min_texts).select("_line", F.lit(True).alias("_common")))
    # Stored, so that their size is known: few are sent to every task, and the corpus' lines are not shuffled.
    # With many, the join has plain shuffles on both sides, and a hot line can be split.
    common = common.transform(stored)
    exploded = d.select("doc_id", F.posexplode(T.lines("text")).alias("pos", "line"))
    tagged = exploded.withColumn("_line", digest("line")).join(common, "_line", "left")
    return (tagged.groupBy("doc_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(
            F.when(F.col("_common").isNull(), F.struct("pos", "line")))), lambda s: s["line"]), "\n").alias("text"),
        F.count_if(F.col("_common").isNotNull()).cast("int").alias("n_removed")))


def term_document_frequency(docs: DataFrame) -> DataFrame:
    """Vocabulary with document frequency and total occurrences, from one partial aggregation."""
    toks = docs.where(F.col("text").isNotNull()).select(T.tokens("text").alias("_t"))
    every = toks.select(F.explode("_t").alias("term"), F.lit(0).alias("_df"), F.lit(1).alias("_cf"))
    once = toks.select(F.explode(F.array_distinct("_t")).alias("term"), F.lit(1).alias("_df"), F.lit(0).alias("_cf"))
    return (every.unionAll(once).groupBy("term")
            .agg(F.sum("_df").cast("bigint").alias("df"), F.sum("_cf").cast("bigint").alias("cf")))


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a lookup side only after counting it; larger sides are shuffled instead."""
    return F.broadcast(df) if df.count() <= max_rows else df


def _keyed_grams(tokens: Column, k: int) -> Column:
    """The k-grams of a token array, each prefixed with "k:" so different lengths never collide."""
    prefix = F.lit(f"{k}:")
    return F.transform(T.ngrams(tokens, k), lambda g: F.concat(prefix, g))


def decontaminate(docs: DataFrame, items: DataFrame, n: int = 13, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Flag documents sharing ``n`` consecutive tokens with any benchmark item.

    Items shorter than ``n`` tokens match on their whole token sequence, so documents are
    cut into n-grams and into k-grams for each such shorter length k.  The item side is the
    set of item n-grams, joined on the n-gram text itself (exact, no hash collisions).
    """
    it = items.select("item_id", T.tokens("text").alias("_t")).withColumn("_len", F.size("_t")) \
        .where(F.col("_len") > 0)
    item_grams = it.select("item_id", F.explode(
        F.when(F.col("_len") >= n, T.ngrams(F.col("_t"), n)).otherwise(F.array(F.array_join("_t", " ")))
    ).alias("gram"), F.least(F.col("_len"), F.lit(n)).alias("k")).distinct()
    lengths = sorted({r["k"] for r in item_grams.select("k").distinct().collect()})
    d = docs.where(F.col("text").isNotNull()).select("doc_id", T.tokens("text").alias("_t"))
    doc_grams = d.select("doc_id", F.explode(F.array_distinct(F.flatten(F.array(
        *[_keyed_grams(F.col("_t"), k) for k in lengths])))).alias("gram")) if lengths \
        else d.select("doc_id", F.lit(None).cast("string").alias("gram")).where("false")
    keyed_items = item_grams.select("item_id", F.concat(F.col("k").cast("string"), F.lit(":"), "gram").alias("gram"))
    hits = (doc_grams.join(bounded_broadcast(keyed_items, max_broadcast_rows), "gram")
            .groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    return (d.select("doc_id").join(hits, "doc_id", "left")
            .select("doc_id", F.col("item_ids").isNotNull().alias("contaminated"),
                    F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids")))


def bm25_search(docs: DataFrame, queries: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75,
                max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Top ``k`` documents per query by BM25 over letter-or-digit tokens.

    Occurrences of query terms are counted and weighted once per document, whatever the number of
    queries.  Only documents that can reach a query's top ``k`` are then scored for it.  Ties
    rank the smaller doc_id first.
    """
    d = docs.where(F.col("text").isNotNull()).select("doc_id", T.tokens("text").alias("_t"))
    stats = d.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("_t")).alias("avgdl")).first()
    n_docs, avgdl = stats["n"], stats["avgdl"]
    if not n_docs:
        return queries.sparkSession.createDataFrame([], "query_id bigint, rank int, doc_id bigint, score double")
    q_terms = queries.select("query_id", F.explode(F.array_distinct(T.tokens("text"))).alias("term")).distinct()
    vocab = bounded_broadcast(q_terms.select("term").distinct(), max_broadcast_rows)
    tf = (d.select("doc_id", F.size("_t").alias("dl"), F.explode("_t").alias("term"))
          .join(vocab, "term", "left_semi")
          .groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf"), F.first("dl").alias("dl"))).transform(stored)
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log(F.lit(1.0) + (F.lit(float(n_docs)) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = F.lit(k1) * (F.lit(1 - b) + F.lit(b) * F.col("dl") / F.lit(float(avgdl)))
    part = F.col("_idf") * F.col("tf") * F.lit(k1 + 1) / (F.col("tf") + norm)
    weights = tf.join(df.select("term", idf.alias("_idf")), "term").select("doc_id", "term", part.alias("p")).transform(stored)
    needed = bounded_broadcast(needed_terms(weights, q_terms, k), max_broadcast_rows)
    scored = (weights.join(needed, "term").select("query_id", "doc_id").distinct()
              .join(bounded_broadcast(q_terms, max_broadcast_rows), "query_id").join(weights, ["doc_id", "term"])
              .groupBy("query_id", "doc_id")
              # Summing in term order makes equal inputs give bit-identical scores, so ties are exact.
              .agg(F.aggregate(F.array_sort(F.collect_list(F.struct("term", "p"))),
                               F.lit(0.0), lambda acc, x: acc + x["p"]).alias("score"))
              .where(F.col("score") > 0))
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("doc_id"))
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))


def needed_terms(weights: DataFrame, q_terms: DataFrame, k: int) -> DataFrame:
    """(query_id, term): the terms of which every top ``k`` document of a query has at least one.

    ``weights`` has the score ``p`` of each term in each document.  If ``k`` documents reach a score by
    one term alone, others need as much.  A query's weakest terms are left out for as long as
    their best scores together stay below that (the MaxScore rule, Turtle and Flood 1995).
    """
    best = Window.partitionBy("term").orderBy(F.col("p").desc())
    bounds = (weights.select("term", "p").withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= k)
              .groupBy("term").agg(F.max("p").alias("most"), F.max(F.when(F.col("_r") == k, F.col("p"))).alias("kth")))
    query = Window.partitionBy("query_id")
    weakest_first = query.orderBy("most", "term").rowsBetween(Window.unboundedPreceding, 0)
    return (q_terms.join(bounds, "term")
            .withColumn("_least", F.coalesce(F.max("kth").over(query), F.lit(0.0)))
            .withColumn("_together", F.sum("most").over(weakest_first))
            .where(F.col("_together") >= F.col("_least") * (1 - 1e-9)).select("query_id", "term"))


def unit_hash(seed: int, key: Column | str) -> Column:
    """A repeatable number in [0, 1): the first 15 hex digits of MD5("seed:key") over 16^15."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), (F.col(key) if isinstance(key, str) else key).cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint") / F.lit(float(16 ** 15))


def sample_and_split(docs: DataFrame, rates: dict[str, float], default_rate: float, test_share: float,
                     seed: int) -> DataFrame:
    """Stratified sample by source with a train/test split, both decided by :func:`unit_hash`."""
    rate = F.lit(default_rate)
    for source, r in rates.items():
        rate = F.when(F.col("source") == source, F.lit(r)).otherwise(rate)
    d = docs.select("doc_id", "source", unit_hash(seed, "doc_id").alias("_u"), rate.alias("_r"))
    return d.where(F.col("_u") < F.col("_r")).select(
        "doc_id", "source", F.when(F.col("_u") < F.col("_r") * test_share, "test").otherwise("train").alias("split"))


def corpus_stats_by_source(docs: DataFrame) -> DataFrame:
    """Size, emptiness, distinct texts and main declared language per source."""
    t = F.col("text")
    stats = docs.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if(t.isNull()).alias("n_null_text"),
        F.count_if(t == "").alias("n_empty_text"),
        F.coalesce(F.sum(F.length(t)), F.lit(0)).cast("bigint").alias("total_chars"),
        F.avg(F.length(t)).alias("mean_chars"),
        F.count_distinct(F.when(t != "", text_key(t))).alias("n_distinct_texts"))
    langs = (docs.select("source", clean_text_key("lang").alias("lang")).where(F.col("lang").isNotNull())
             .groupBy("source", "lang").agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("source").agg(F.min_by("lang", F.struct(-F.col("_n"), F.col("lang"))).alias("top_lang")))
    return stats.join(langs, "source", "left").select(
        "source", "n_docs", "n_null_text", "n_empty_text", "total_chars", "mean_chars", "n_distinct_texts", "top_lang")


def rank_within(docs: DataFrame) -> DataFrame:
    """Rank, percentile rank and quartile of document length (code points) within each source.

    Ranks come from counts per (source, length): the window runs over distinct lengths, and
    the only per-row ordering is among documents of equal length, so a source holding a
    large share of the corpus is not sorted in one task.
    """
    d = docs.where(F.col("text").isNotNull()).select("doc_id", "source", F.length("text").alias("n_chars"))
    counts = d.groupBy("source", "n_chars").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("source").orderBy(F.col("n_chars").desc())
    counts = (counts.withColumn("_before", F.coalesce(F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                                      F.lit(0)))
              .withColumn("_n", F.sum("_c").over(Window.partitionBy("source"))))
    tie = Window.partitionBy("source", "n_chars").orderBy("doc_id")
    r = d.join(counts, ["source", "n_chars"]).withColumn("_pos", F.col("_before") + F.row_number().over(tie))
    n = F.col("_n")
    q, rem = F.floor(n / 4), n % 4
    big = rem * (q + 1)
    quartile = F.when(F.col("_pos") <= big, F.floor((F.col("_pos") - 1) / (q + 1)) + 1) \
        .otherwise(rem + F.floor((F.col("_pos") - big - 1) / q) + 1)
    rank = F.col("_before") + 1
    return r.select("source", "doc_id", F.col("n_chars").cast("int"), rank.cast("int").alias("rank"),
                    F.when(n > 1, (rank - 1) / (n - 1)).otherwise(F.lit(0.0)).alias("pct_rank"),
                    quartile.cast("int").alias("quartile"))
