"""Declared schemas of the input tables and a scan that refuses files that differ from them.

Each table is one Parquet dataset ``<root>/<name>.parquet`` (a file or a folder of files).
The scan merges the footers of every file, so a file with a renamed column or a changed type
is found even when it is not the first one, and the rows are then read with the declared
schema so that Catalyst prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "array<float>": T.ArrayType(T.FloatType()),
}


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, kind = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[kind.strip()], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    # Raw client events, stored in arrival order; copies share event_id.
    "app_events": _schema(
        "event_id bigint, ts timestamp, received_at timestamp, user_id bigint, event_type string, "
        "page string, value double, props string"),
    "user_profiles": _schema(
        "user_id bigint, created_at timestamp, updated_at timestamp, country string, plan string, "
        "email string, display_name string"),
    "profile_changes": _schema(
        "change_id bigint, user_id bigint, op string, changed_at timestamp, country string, "
        "plan string, email string"),
    "crawl_pages": _schema(
        "fetch_id bigint, url string, fetched_at timestamp, status int, content_type string, "
        "crawl_batch string, html string"),
    # Repeated fetches of a watch list of pages.
    "page_visits": _schema(
        "fetch_id bigint, url string, fetched_at timestamp, status int, content_type string, "
        "crawl_batch string, html string"),
    "corpus_docs": _schema(
        "doc_id bigint, source string, lang string, url string, license string, "
        "ingested_at timestamp, text string"),
    "doc_labels": _schema(
        "doc_id bigint, annotator string, quality int, toxic int, labeled_at timestamp"),
    "doc_vectors": _schema(
        "vec_id bigint, doc_id bigint, model string, label int, embedding array<float>"),
    "chat_turns": _schema(
        "conv_id bigint, turn int, role string, text string, created_at timestamp, model string"),
    "support_chats": _schema(
        "conv_id bigint, turn int, role string, text string, created_at timestamp, model string"),
    "help_chats": _schema(
        "conv_id bigint, turn int, role string, text string, created_at timestamp, model string"),
    # Vectors made from the documents' texts.
    "text_vectors": _schema(
        "vec_id bigint, doc_id bigint, model string, label int, embedding array<float>"),
    # Fetches of articles that several sites may carry.
    "site_crawl": _schema(
        "fetch_id bigint, url string, fetched_at timestamp, status int, content_type string, "
        "crawl_batch string, html string"),
    "eval_items": _schema("item_id bigint, suite string, text string"),
    "text_queries": _schema("query_id bigint, text string"),
    "probe_vectors": _schema("probe_id bigint, embedding array<float>"),
    # Star schema.
    "region": _schema("r_regionkey int, r_name string"),
    "nation": _schema("n_nationkey int, n_name string, n_regionkey int"),
    "customer": _schema(
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"),
    "supplier": _schema("s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double"),
    "part": _schema(
        "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, "
        "p_retailprice double"),
    "orders": _schema(
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"),
    "lineitem": _schema(
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
        "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"),
}


class SchemaMismatch(ValueError):
    """A stored table whose columns or types differ from the declaration."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def describe_mismatch(found: T.StructType, declared: T.StructType) -> list[str]:
    """Human-readable differences by column name and type; nullability is not compared."""
    problems = []
    found_types = {f.name: f.dataType for f in found.fields}
    declared_types = {f.name: f.dataType for f in declared.fields}
    for name, kind in declared_types.items():
        if name not in found_types:
            problems.append(f"missing column {name}")
        elif found_types[name] != kind:
            problems.append(
                f"column {name} is {found_types[name].simpleString()}, "
                f"declared {kind.simpleString()}")
    for name in found_types:
        if name not in declared_types:
            problems.append(f"unexpected column {name}")
    return problems


def validate_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Merge the footers of every file under ``path`` and compare with ``declared``.

    Footer merging runs as a distributed job when there are many files; two files that
    disagree on a column's type make the merge itself fail, which is also reported.
    """
    try:
        found = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Exception as exc:  # conflicting types between files
        if "CANNOT_MERGE" in str(exc) or "merge" in str(exc).lower():
            raise SchemaMismatch(f"{path}: files disagree on column types: {exc}") from exc
        raise
    problems = describe_mismatch(found, declared)
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema.

    With ``validate`` the footers are checked first and any difference is an error, never a
    silent cast.  Without it the declared schema is still imposed on the reader.
    """
    declared = SCHEMAS[name]
    path = table_path(root, name)
    if validate:
        validate_schema(spark, path, declared)
    return spark.read.schema(declared).parquet(path)


def scan_table(spark: SparkSession, root: str, name: str = "app_events") -> DataFrame:
    """Every stored row of a table, copies and nulls kept, after checking its schema."""
    return read_table(spark, root, name, validate=True)
