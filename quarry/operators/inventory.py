"""Where personal data is stored: every string column searched with the redaction patterns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import PII_PATTERNS, PII_SIGNS, redact


def personal_data(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, kind, n_values, n_with_finds, n_finds) for each string column and kind of personal data.

    A find is what redaction would replace, in its order, so no part of a value counts as two kinds.
    Each table is read once, and only sums leave its tasks.
    """
    return reduce(DataFrame.unionByName, (_of_table(name, df) for name, df in tables.items()))


def _of_table(name: str, df: DataFrame) -> DataFrame:
    columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    finds = df.select(*columns)
    for kind, pattern, replacement in PII_PATTERNS:
        # One step for each kind, so that its search runs once, and only on values that can hold a find.
        step = {}
        for c in columns:
            masked, (found,) = redact(F.col(c), [(pattern, replacement)])
            n = F.when(~F.col(c).rlike(PII_SIGNS[kind]), 0).otherwise(found)
            step |= {c: F.when(n > 0, masked).otherwise(F.col(c)), _count(c, kind): n}
        finds = finds.withColumns(step)
    sums = []
    for c in columns:
        for kind, _, _ in PII_PATTERNS:
            n = F.col(_count(c, kind))
            sums.append(F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("kind"), F.count(n).alias("n_values"),
                                 F.count_if(n > 0).alias("n_with_finds"), F.coalesce(F.sum(n), F.lit(0)).alias("n_finds")))
    return finds.agg(F.array(*sums).alias("s")).select(F.explode("s").alias("s")).select(F.lit(name).alias("table_name"), "s.*")


def _count(column: str, kind: str) -> str:
    return f"_{kind}_in_{column}"
