"""Jobs over the raw document corpus ``corpus_docs`` (with ``eval_items`` and ``text_queries``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import curation
from quarry.operators import dedup as dd
from quarry.operators import text as tx
from quarry.plans.tables import load
from quarry.session import work_dir

# DuckDB spelling of the text normalization, in the same order of steps.
NORMALIZED = r"""
regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(nfc_normalize(
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(text,
    '\r\n?', chr(10), 'g'), '[\x{200B}\x{200C}\x{200D}\x{FEFF}]', '', 'g'), '\t', ' ', 'g'), '[^\P{Cc}\n]', '', 'g')),
  '\p{Zs}', ' ', 'g'), ' {2,}', ' ', 'g'), '(?m)^ +| +$', '', 'g'),
  '^\n+|\n+$', '', 'g'), '\n{3,}', chr(10) || chr(10), 'g')
"""

NORMALIZED_TEXT_SQL = f"""
SELECT doc_id, t AS text, length(t)::INT AS n_chars
FROM (SELECT doc_id, {NORMALIZED} AS t FROM corpus_docs WHERE text IS NOT NULL)
"""


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    return tx.normalize_documents(load(spark, root, "corpus_docs"))


QUALITY_SIGNALS_SQL = f"""
WITH d AS (SELECT doc_id, lower(trim(lang)) AS lang, t,
                  list_filter(regexp_split_to_array(t, '\\s+'), lambda x: x <> '') AS w
           FROM (SELECT doc_id, lang, {NORMALIZED} AS t FROM corpus_docs WHERE text IS NOT NULL)),
s AS (SELECT doc_id, lang, len(w)::INT AS n_words,
             CASE WHEN len(w) > 0 THEN list_sum(list_transform(w, lambda x: length(x))) / len(w) END AS mean_word_len,
             CASE WHEN len(w) > 0 THEN (length(t) - length(replace(t, '#', ''))
                  + (length(t) - length(replace(t, '...', ''))) // 3
                  + (length(t) - length(replace(t, '…', '')))) / len(w) END AS symbol_ratio,
             CASE WHEN len(w) > 0 THEN len(list_filter(w, lambda x: regexp_matches(x, '\\pL'))) / len(w) END AS alpha_ratio,
             len(list_filter(w, lambda x: lower(x) IN ('the', 'be', 'to', 'of', 'and', 'that', 'have', 'with')))::INT AS n_stop
      FROM d)
SELECT doc_id, n_words, mean_word_len, symbol_ratio, alpha_ratio, n_stop, reasons, len(reasons) = 0 AS keep
FROM (SELECT *, list_filter([
        CASE WHEN n_words < 50 THEN 'too_short' END,
        CASE WHEN n_words > 100000 THEN 'too_long' END,
        CASE WHEN mean_word_len < 3 OR mean_word_len > 10 THEN 'word_length' END,
        CASE WHEN symbol_ratio > 0.1 THEN 'symbols' END,
        CASE WHEN alpha_ratio < 0.8 THEN 'non_alpha' END,
        CASE WHEN lang = 'en' AND n_stop < 2 AND n_words > 0 THEN 'stop_words' END], lambda r: r IS NOT NULL) AS reasons
      FROM s)
"""


def quality_signals(spark: SparkSession, root: str) -> DataFrame:
    return tx.quality_signals(load(spark, root, "corpus_docs"))


REPETITION_SIGNALS_SQL = f"""
WITH d AS (SELECT doc_id, list_filter(string_split(t, chr(10)), lambda x: x <> '') AS l,
                  list_filter(regexp_split_to_array(t, '\\s+'), lambda x: x <> '') AS w
           FROM (SELECT doc_id, {NORMALIZED} AS t FROM corpus_docs WHERE text IS NOT NULL)),
g AS (SELECT doc_id, l, CASE WHEN len(w) >= 5 THEN list_transform(range(1, len(w) - 3),
             lambda i: array_to_string(w[i:i + 4], ' ')) ELSE [] END AS g FROM d)
SELECT doc_id, len(l)::INT AS n_lines,
       CASE WHEN len(l) > 0 THEN (len(l) - len(list_distinct(l))) / len(l) END AS dup_line_frac,
       CASE WHEN list_sum(list_transform(l, lambda x: length(x))) > 0 THEN
            (list_sum(list_transform(l, lambda x: length(x))) - list_sum(list_transform(list_distinct(l), lambda x: length(x))))
            / list_sum(list_transform(l, lambda x: length(x))) END AS dup_line_char_frac,
       CASE WHEN len(g) > 0 THEN (len(g) - len(list_distinct(g))) / len(g) END AS dup_5gram_frac
FROM g
"""


def repetition_signals(spark: SparkSession, root: str) -> DataFrame:
    return tx.repetition_signals(load(spark, root, "corpus_docs"))


EXACT_DUPLICATES_SQL = """
SELECT min(doc_id) AS doc_id, count(*) AS n_copies FROM corpus_docs
WHERE text IS NOT NULL AND text <> '' GROUP BY text
"""


def dedup_exact(spark: SparkSession, root: str) -> DataFrame:
    return tx.dedup_exact(load(spark, root, "corpus_docs"))


COMMON_LINES_REMOVED_SQL = f"""
WITH d AS (SELECT doc_id, {NORMALIZED} AS t FROM corpus_docs WHERE text IS NOT NULL),
c AS (SELECT line FROM (SELECT DISTINCT t, unnest(string_split(t, chr(10))) AS line FROM (SELECT DISTINCT t FROM d))
      WHERE line <> '' GROUP BY line HAVING count(*) >= 5),
l AS (SELECT doc_id, unnest(string_split(t, chr(10))) AS line, unnest(range(len(string_split(t, chr(10))))) AS pos FROM d)
SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE line NOT IN (SELECT line FROM c)), '') AS text,
       count(*) FILTER (WHERE line IN (SELECT line FROM c))::INT AS n_removed
FROM l GROUP BY doc_id
"""


def dedup_lines(spark: SparkSession, root: str) -> DataFrame:
    return tx.dedup_lines(load(spark, root, "corpus_docs"))


def redact_personal_data(spark: SparkSession, root: str) -> DataFrame:
    return tx.redact_personal_data(load(spark, root, "corpus_docs"))


def redact_secrets(spark: SparkSession, root: str) -> DataFrame:
    return tx.redact_secrets(load(spark, root, "corpus_docs"))


LICENSE_LINES_SQL = """
WITH d AS (SELECT doc_id, replace(text, chr(13), '') AS t FROM corpus_docs WHERE text IS NOT NULL),
x AS (SELECT doc_id, list_transform(list_filter(string_split(t, chr(10)), lambda l:
              contains(lower(l), 'spdx-license-identifier:') OR contains(lower(l), 'copyright')
              OR contains(l, '©') OR contains(lower(l), 'licensed under')), lambda l: trim(l)) AS license_lines,
             regexp_extract_all(t, '(?i)SPDX-License-Identifier:[ \\t]*(\\S+)', 1) AS spdx_ids FROM d)
SELECT * FROM x WHERE len(license_lines) > 0
"""


def tag_licenses(spark: SparkSession, root: str) -> DataFrame:
    return tx.tag_licenses(load(spark, root, "corpus_docs"))


CONTAMINATION_SQL = """
WITH it AS (SELECT item_id, regexp_extract_all(lower(text), '[\\pL\\p{Nd}]+') AS t FROM eval_items),
ig AS (SELECT DISTINCT item_id, least(len(t), 13) AS k,
              unnest(CASE WHEN len(t) >= 13 THEN list_transform(range(1, len(t) - 11), lambda i: array_to_string(t[i:i + 12], ' '))
                          ELSE [array_to_string(t, ' ')] END) AS gram FROM it WHERE len(t) > 0),
d AS (SELECT doc_id, regexp_extract_all(lower(text), '[\\pL\\p{Nd}]+') AS t FROM corpus_docs WHERE text IS NOT NULL),
ks AS (SELECT DISTINCT k FROM ig),
dg AS (SELECT DISTINCT doc_id, k, unnest(list_transform(range(1, len(t) - k + 2), lambda i: array_to_string(t[i:i + k - 1], ' '))) AS gram
       FROM d, ks WHERE len(t) >= k),
h AS (SELECT dg.doc_id, list_sort(list_distinct(list(ig.item_id))) AS item_ids FROM dg JOIN ig USING (k, gram) GROUP BY 1)
SELECT d.doc_id, h.item_ids IS NOT NULL AS contaminated, coalesce(h.item_ids, []::BIGINT[]) AS item_ids
FROM d LEFT JOIN h USING (doc_id)
"""


def decontaminate(spark: SparkSession, root: str) -> DataFrame:
    return tx.decontaminate(load(spark, root, "corpus_docs"), load(spark, root, "eval_items"))


TERM_FREQUENCIES_SQL = """
WITH d AS (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\\pL\\p{Nd}]+')) AS term FROM corpus_docs
           WHERE text IS NOT NULL)
SELECT term, count(DISTINCT doc_id) AS df, count(*) AS cf FROM d GROUP BY term
"""


def term_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    return tx.term_document_frequency(load(spark, root, "corpus_docs"))


BM25_TOP10_SQL = """
WITH d AS (SELECT doc_id, regexp_extract_all(lower(text), '[\\pL\\p{Nd}]+') AS t FROM corpus_docs WHERE text IS NOT NULL),
g AS (SELECT count(*) AS n, avg(len(t)) AS avgdl FROM d),
tf AS (SELECT doc_id, len(t) AS dl, term, count(*) AS tf FROM (SELECT doc_id, t, unnest(t) AS term FROM d) GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY 1),
q AS (SELECT DISTINCT query_id, unnest(regexp_extract_all(lower(text), '[\\pL\\p{Nd}]+')) AS term FROM text_queries),
s AS (SELECT q.query_id, tf.doc_id,
             sum(ln(1 + (g.n - df.df + 0.5) / (df.df + 0.5)) * tf.tf * 2.2
                 / (tf.tf + 1.2 * (0.25 + 0.75 * tf.dl / g.avgdl))) AS score
      FROM q JOIN tf USING (term) JOIN df USING (term), g GROUP BY 1, 2)
SELECT query_id, rank, doc_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id)::INT AS rank FROM s WHERE score > 0)
WHERE rank <= 10
"""


def search_text(spark: SparkSession, root: str) -> DataFrame:
    return tx.bm25_search(load(spark, root, "corpus_docs"), load(spark, root, "text_queries"))


STRATIFIED_SAMPLE_SQL = """
WITH d AS (SELECT doc_id, source, ('0x' || substr(md5('7:' || doc_id::VARCHAR), 1, 15))::BIGINT / 16 ^ 15 AS u,
                  CASE WHEN source = 'forum_dump' THEN 0.05 ELSE 0.2 END AS r FROM corpus_docs)
SELECT doc_id, source, CASE WHEN u < r * 0.1 THEN 'test' ELSE 'train' END AS split FROM d WHERE u < r
"""


def sample_and_split(spark: SparkSession, root: str) -> DataFrame:
    return tx.sample_and_split(load(spark, root, "corpus_docs"), {"forum_dump": 0.05}, 0.2, 0.1, seed=7)


SOURCE_STATS_SQL = """
WITH l AS (SELECT source, lower(trim(lang)) AS lang, count(*) AS n FROM corpus_docs WHERE lang IS NOT NULL GROUP BY 1, 2),
tl AS (SELECT source, first(lang ORDER BY n DESC, lang) AS top_lang FROM l GROUP BY 1)
SELECT source, count(*) AS n_docs, count(*) FILTER (WHERE text IS NULL) AS n_null_text,
       count(*) FILTER (WHERE text = '') AS n_empty_text, coalesce(sum(length(text)), 0)::BIGINT AS total_chars,
       avg(length(text)) AS mean_chars, count(DISTINCT CASE WHEN text <> '' THEN text END) AS n_distinct_texts,
       any_value(top_lang) AS top_lang
FROM corpus_docs LEFT JOIN tl USING (source) GROUP BY source
"""


def corpus_stats_by_source(spark: SparkSession, root: str) -> DataFrame:
    return tx.corpus_stats_by_source(load(spark, root, "corpus_docs"))


LENGTH_RANKS_SQL = """
SELECT source, doc_id, length(text)::INT AS n_chars,
       rank() OVER (PARTITION BY source ORDER BY length(text) DESC)::INT AS rank,
       CASE WHEN count(*) OVER (PARTITION BY source) > 1
            THEN percent_rank() OVER (PARTITION BY source ORDER BY length(text) DESC) ELSE 0 END AS pct_rank,
       ntile(4) OVER (PARTITION BY source ORDER BY length(text) DESC, doc_id)::INT AS quartile
FROM corpus_docs WHERE text IS NOT NULL
"""


def rank_within(spark: SparkSession, root: str) -> DataFrame:
    return tx.rank_within(load(spark, root, "corpus_docs"))


SHINGLES = f"""
WITH d AS (SELECT doc_id, list_filter(regexp_split_to_array(lower(t), '\\s+'), lambda x: x <> '') AS w
           FROM (SELECT doc_id, {NORMALIZED} AS t FROM corpus_docs WHERE text IS NOT NULL))
SELECT DISTINCT doc_id, unnest(list_transform(range(1, len(w) - 3), lambda i: array_to_string(w[i:i + 4], ' '))) AS sh
FROM d WHERE len(w) >= 5
"""

NEAR_DUPLICATES_SQL = f"""
WITH s AS ({SHINGLES}),
n AS (SELECT doc_id, count(*) AS c FROM s GROUP BY 1),
i AS (SELECT a.doc_id AS da, b.doc_id AS db, count(*) AS inter FROM s a JOIN s b ON a.sh = b.sh AND a.doc_id < b.doc_id
      GROUP BY 1, 2)
SELECT da AS doc_a, db AS doc_b, inter / (na.c + nb.c - inter) AS jaccard
FROM i JOIN n na ON na.doc_id = da JOIN n nb ON nb.doc_id = db WHERE inter / (na.c + nb.c - inter) >= 0.8
"""


def near_duplicate_pairs(spark: SparkSession, root: str) -> DataFrame:
    return dd.near_duplicate_pairs(load(spark, root, "corpus_docs"))


DUPLICATE_CLUSTERS_SQL = f"""
WITH RECURSIVE p AS ({NEAR_DUPLICATES_SQL}),
x AS (SELECT a.doc_id AS a, b.doc_id AS b FROM corpus_docs a JOIN corpus_docs b
      ON a.text = b.text AND a.text <> '' AND a.doc_id < b.doc_id),
e AS (SELECT doc_a AS a, doc_b AS b FROM p UNION SELECT a, b FROM x),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
r(node, label) AS (SELECT DISTINCT a, a FROM u UNION SELECT u.b, r.label FROM r JOIN u ON u.a = r.node),
c AS (SELECT node, min(label) AS cluster_id FROM r GROUP BY 1)
SELECT node AS doc_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM c
"""


def duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    return dd.duplicate_clusters(load(spark, root, "corpus_docs"))


DUPLICATE_SHARE_SQL = f"""
WITH c AS (SELECT * FROM ({DUPLICATE_CLUSTERS_SQL}))
SELECT source, count(nullif(d.text, '')) AS n_docs, count(c.doc_id) AS n_in_clusters,
       count(*) FILTER (WHERE c.doc_id IS NOT NULL AND c.cluster_id <> c.doc_id) AS n_redundant,
       CASE WHEN count(nullif(d.text, '')) > 0
            THEN count(*) FILTER (WHERE c.doc_id IS NOT NULL AND c.cluster_id <> c.doc_id) / count(nullif(d.text, '')) END
           AS redundant_share
FROM corpus_docs d LEFT JOIN c USING (doc_id) GROUP BY source
"""


def duplicate_share_by_source(spark: SparkSession, root: str) -> DataFrame:
    docs = load(spark, root, "corpus_docs")
    return dd.duplicate_share_by_source(docs, dd.duplicate_clusters(docs))


def _write_corpus(spark: SparkSession, name: str, flags: DataFrame, steps: list[str]) -> DataFrame:
    """Write the step verdicts once, then the kept corpus and the step report from them."""
    out = work_dir(spark, name)
    flags.write.parquet(f"{out}/verdicts")
    verdicts = spark.read.parquet(f"{out}/verdicts")
    curation.kept_corpus(verdicts, steps).write.parquet(f"{out}/corpus")
    curation.step_report(verdicts, steps).write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/corpus")


def clean_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Exact dedup, quality rules and decontamination; write the cleaned corpus and the step report."""
    flags = curation.clean_corpus_flags(load(spark, root, "corpus_docs"), load(spark, root, "eval_items"))
    return _write_corpus(spark, "clean_corpus", flags, curation.CLEAN_STEPS)


def curate_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The full curation chain (adds near-duplicate, repetition and boilerplate-line steps)."""
    flags = curation.curate_corpus_flags(load(spark, root, "corpus_docs"), load(spark, root, "eval_items"))
    return _write_corpus(spark, "curated_corpus", flags, curation.CURATE_STEPS)
