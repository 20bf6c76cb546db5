"""URL canonicalization as built-in expressions.

Canonical form: scheme and host lower-cased; the default port of the scheme dropped
(80 for http, 443 for https); fragment dropped; tracking parameters (``utm_*``, ``fbclid``,
``gclid``, ``ref``) removed with the other parameters kept in order; an empty query dropped;
one trailing slash removed unless the path is ``/``.  The path keeps its case.  Applying the
canonicalization to a canonical URL returns it unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme :// authority path ? query # fragment
URL_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(?:\?([^#]*))?(?:#.*)?$"
# Query parameter names that only track campaigns and clicks.
TRACKING_PARAMETERS = ["fbclid", "gclid", "ref"]
TRACKING_PREFIX = "utm_"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(url: Column | str) -> Column:
    """Lower-cased host without user info or port; null when the URL is not absolute."""
    u = _c(url)
    authority = F.regexp_extract(u, URL_PATTERN, 2)
    host = F.lower(F.regexp_extract(F.regexp_replace(authority, "^.*@", ""), "^([^:]*)", 1))
    return F.when(u.rlike(URL_PATTERN), host)


def _keep_param(p: Column) -> Column:
    name = F.split_part(p, F.lit("="), F.lit(1))
    return (p != "") & ~name.startswith(TRACKING_PREFIX) & ~name.isin(TRACKING_PARAMETERS)


def canonical_url(url: Column | str, web_only: bool = True) -> Column:
    """The canonical form of an absolute URL; null for other input (and, with ``web_only``,
    for schemes other than http and https)."""
    u = _c(url)
    scheme = F.lower(F.regexp_extract(u, URL_PATTERN, 1))
    hostport = F.regexp_replace(F.regexp_extract(u, URL_PATTERN, 2), "^.*@", "")
    host = F.lower(F.regexp_extract(hostport, "^([^:]*)", 1))
    port = F.regexp_extract(hostport, ":([0-9]*)$", 1)
    default_port = ((scheme == "http") & (port == "80")) | ((scheme == "https") & (port == "443")) | (port == "")
    path = F.regexp_extract(u, URL_PATTERN, 3)
    path = F.when((path != "/") & path.endswith("/"), F.regexp_replace(path, "/$", "")).otherwise(path)
    params = F.filter(F.split(F.regexp_extract(u, URL_PATTERN, 4), "&"), _keep_param)
    query = F.when(F.size(params) > 0, F.concat(F.lit("?"), F.array_join(params, "&"))).otherwise(F.lit(""))
    out = F.concat(scheme, F.lit("://"), host, F.when(default_port, F.lit("")).otherwise(F.concat(F.lit(":"), port)),
                   path, query)
    ok = u.rlike(URL_PATTERN)
    if web_only:
        ok = ok & scheme.isin("http", "https")
    return F.when(ok, out)
