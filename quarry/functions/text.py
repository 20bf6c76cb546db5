"""Text expressions: Unicode normalization, tokens, lines and the redaction patterns.

Everything but NFC composition is a built-in regex or higher-order array function, so it
runs inside whole-stage code generation.  Spark SQL has no Unicode normalization function,
so NFC is an Arrow-batched pandas UDF that skips pure-ASCII rows without touching them.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@F.pandas_udf(StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC composition, row by row inside an Arrow batch."""
    return texts.map(lambda t: t if t is None or t.isascii() else unicodedata.normalize("NFC", t))


# Zero-width space, non-joiner, joiner and the byte-order mark.
ZERO_WIDTH = "[\\x{200B}\\x{200C}\\x{200D}\\x{FEFF}]"


# Whether a text has anything for the steps of normalize_text before, and after, it is composed.
_HIDDEN = "[\\x{200B}\\x{200C}\\x{200D}\\x{FEFF}[\\p{Cc}&&[^\n]]]"
_UNTIDY = "[\\p{Zs}&&[^ ]]|^[ \n]| (?:[ \n]|\\z)|\n(?: |\n\n|\\z)"


def normalize_text(text: Column | str) -> Column:
    """One Unicode form, LF line ends, no control or zero-width characters, tidy spaces and lines.

    Most texts are tidy, which one search tells, so the replacements run only on the others.
    """
    given = _c(text)
    t = F.regexp_replace(given, "\r\n?", "\n")
    t = F.regexp_replace(t, ZERO_WIDTH, "")
    t = F.regexp_replace(t, "\t", " ")
    t = F.regexp_replace(t, "[\\p{Cc}&&[^\n]]", "")
    # Composed last, when nothing invisible stands between a letter and its accent any more.
    composed = nfc(F.when(given.rlike(_HIDDEN), t).otherwise(given))
    t = F.regexp_replace(composed, "\\p{Zs}", " ")
    t = F.regexp_replace(t, " {2,}", " ")
    t = tidy_blank_lines(F.regexp_replace(t, "(?md)^ +| +$", ""))
    return F.when(composed.rlike(_UNTIDY), t).otherwise(composed)


def tidy_blank_lines(text: Column) -> Column:
    """No blank lines at either end, and at most one between others."""
    return F.regexp_replace(F.regexp_replace(text, "(?d)^\n+|\n+$", ""), "\n{3,}", "\n\n")


def words(text: Column | str) -> Column:
    """Whitespace-separated tokens."""
    return F.filter(F.split(_c(text), "\\s+"), lambda w: w != "")


def tokens(text: Column | str) -> Column:
    """Maximal runs of letters or digits, lower-cased."""
    return F.regexp_extract_all(F.lower(_c(text)), F.lit("[\\p{L}\\p{Nd}]+"), 0)


def lines(text: Column | str) -> Column:
    return F.split(_c(text), "\n")


def ngrams(items: Column, n: int) -> Column:
    """Every run of ``n`` consecutive items, joined by a space (empty when fewer than ``n``)."""
    size = F.size(items)
    return F.when(size >= n, F.transform(F.sequence(F.lit(1), size - n + 1),
                                         lambda i: F.array_join(F.slice(items, i, n), " "))) \
        .otherwise(F.array().cast("array<string>"))


# Personal data, replaced in this order.
EMAIL = "[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = f"(?<![0-9.]){_OCTET}(?:\\.{_OCTET}){{3}}(?![0-9.])"
CARD = "(?<![0-9])[0-9]{4}[ -][0-9]{4}[ -][0-9]{4}[ -][0-9]{4}(?![0-9])"
PHONE = "(?<![0-9])\\+?\\(*[0-9](?:[() -]*[0-9]){9,12}\\)*(?![0-9])"
PII_PATTERNS = [("email", EMAIL, "<EMAIL>"), ("ip", IPV4, "<IP>"), ("card", CARD, "<CARD>"),
                ("phone", PHONE, "<PHONE>")]
# What every find of a kind contains and most texts do not: far quicker to look for than the pattern.
PII_SIGNS = {"email": "@", "ip": "[0-9]\\.[0-9]{1,3}\\.[0-9]", "card": "[0-9]{4}[ -][0-9]{4}[ -]",
             "phone": "[0-9](?:[() -]*[0-9]){9}"}

# Credentials, replaced in this order; for passwords only the value is replaced.
SECRET_PATTERNS = [
    ("AKIA[A-Z0-9]{16}(?![A-Z0-9])", "<SECRET>"),
    ("ghp_[A-Za-z0-9]{36}(?![A-Za-z0-9])", "<SECRET>"),
    ("sk-[A-Za-z0-9]{32,}", "<SECRET>"),
    ("(?s)-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----.*?-----END [A-Z0-9 ]*PRIVATE KEY-----", "<SECRET>"),
    ("(?i)(password|passwd|pwd)([ \\t]*[=:][ \\t]*)(?!<SECRET>)(\"[^\"]*\"|'[^']*'|\\S+)", "$1$2<SECRET>"),
]


def redact(text: Column, patterns: list[tuple[str, str]]) -> tuple[Column, list[Column]]:
    """Apply each (pattern, replacement) in turn; returns the text and the per-pattern counts."""
    counts = []
    for pattern, replacement in patterns:
        counts.append(F.regexp_count(text, F.lit(pattern)))
        text = F.regexp_replace(text, pattern, replacement)
    return text, counts


# Markers of a license or copyright line, matched case-insensitively.
LICENSE_MARKERS = ["spdx-license-identifier:", "copyright", "\u00a9", "licensed under", "is licensed under"]
SPDX_ID = "(?i)SPDX-License-Identifier:[ \\t]*(\\S+)"
