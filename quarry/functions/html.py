"""Small HTML helpers run inside Arrow-batched Python tasks.

Spark SQL has no HTML parser, and regular expressions cannot tell a ``"</p>"`` inside a
script from a real closing tag, so pages are read with Python's ``html.parser`` one page at
a time inside each task.  Only the title, the article text and the link list leave Python.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE = re.compile(r"\s+")
_DROPPED = {"script", "style"}
# Elements that hold navigation or advertising rather than article text.
_BOILERPLATE_TAGS = {"nav", "aside", "form"}
# Elements whose start ends an open paragraph.
_ENDS_PARAGRAPH = {"article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3",
                   "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
_AD_CLASS = re.compile(r"(^|[\s_-])(ad|ads|advert|advertisement|sponsored|promo)($|[\s_-])", re.I)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


def clean_space(text: str) -> str:
    """Runs of white space (NBSP included) as one space, ends trimmed."""
    return _SPACE.sub(" ", text).strip()


class _PageReader(HTMLParser):
    def __init__(self, drop_boilerplate: bool) -> None:
        super().__init__(convert_charrefs=True)
        self.drop_boilerplate = drop_boilerplate
        self.title: list[str] | None = None
        self.in_title = False
        self.article: list[str] | None = None
        self.article_depth = 0
        self.article_done = False
        self.in_code = False          # inside script or style
        self.boiler_tag: str | None = None
        self.boiler_depth = 0
        self.links: list[str] = []

    def _in_article(self) -> bool:
        return self.article is not None and not self.article_done

    def handle_starttag(self, tag, attrs):
        if tag in _DROPPED:
            self.in_code = True
            return
        attributes = dict(attrs)
        if tag == "a" and attributes.get("href") is not None:
            self.links.append(attributes["href"])
        if tag == "title" and self.title is None:
            self.title, self.in_title = [], True
        if tag == "article" and not self.article_done:
            if self.article is None:
                self.article, self.article_depth = [], 1
            else:
                self.article_depth += 1
        if self.boiler_tag == "p" and tag in _ENDS_PARAGRAPH:
            self.boiler_tag = None
        if self.drop_boilerplate and self._in_article() and tag not in _VOID:
            if self.boiler_tag is None:
                if tag in _BOILERPLATE_TAGS or _AD_CLASS.search(attributes.get("class") or ""):
                    self.boiler_tag, self.boiler_depth = tag, 1
            elif tag == self.boiler_tag:
                self.boiler_depth += 1

    def handle_endtag(self, tag):
        if tag in _DROPPED:
            self.in_code = False
            return
        if tag == "title" and self.in_title:
            self.in_title = False
        if tag == self.boiler_tag:
            self.boiler_depth -= 1
            if self.boiler_depth == 0:
                self.boiler_tag = None
        if tag == "article" and self._in_article():
            self.article_depth -= 1
            if self.article_depth == 0:
                self.article_done = True

    def handle_data(self, data):
        if self.in_code:
            return
        if self.in_title:
            self.title.append(data)
        if self._in_article() and self.boiler_tag is None:
            self.article.append(data)


def read_page(html: str | None, drop_boilerplate: bool = False) -> tuple[str | None, bool, str | None, list[str]]:
    """(title, has_article, article_text, hrefs) of one page; None parts when absent."""
    if html is None:
        return None, False, None, []
    reader = _PageReader(drop_boilerplate)
    reader.feed(html)
    reader.close()
    title = clean_space("".join(reader.title)) if reader.title is not None else None
    body = clean_space("".join(reader.article)) if reader.article is not None else None
    return title, reader.article is not None, body, reader.links


PAGE_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("has_article", T.BooleanType()),
    T.StructField("body_text", T.StringType()),
])


def _page_parts(htmls: pd.Series, drop_boilerplate: bool) -> pd.DataFrame:
    rows = [read_page(h, drop_boilerplate)[:3] for h in htmls]
    return pd.DataFrame(rows, columns=["title", "has_article", "body_text"])


@F.pandas_udf(PAGE_SCHEMA)
def page_parts(htmls: pd.Series) -> pd.DataFrame:
    """Title, whether an article exists, and the article text (scripts and styles dropped)."""
    return _page_parts(htmls, False)


@F.pandas_udf(PAGE_SCHEMA)
def page_parts_without_boilerplate(htmls: pd.Series) -> pd.DataFrame:
    """As :func:`page_parts`, also dropping navigation and ad blocks inside the article."""
    return _page_parts(htmls, True)


@F.pandas_udf(T.ArrayType(T.StringType()))
def page_hrefs(htmls: pd.Series) -> pd.Series:
    """href values of ``a`` elements outside scripts and styles, in document order, decoded."""
    return pd.Series([read_page(h)[3] for h in htmls])


@F.pandas_udf(T.StringType())
def resolve_href(base: pd.Series, href: pd.Series) -> pd.Series:
    """An href resolved against its page URL (RFC 3986 reference resolution)."""
    from urllib.parse import urljoin

    out = []
    for b, h in zip(base, href):
        try:
            out.append(None if h is None else urljoin(b, h.strip()))
        except ValueError:
            out.append(None)
    return pd.Series(out, dtype=object)
