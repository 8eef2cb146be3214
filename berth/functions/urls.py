"""Parts of a page URL: the page name, the query and its positional tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_page(url: Column) -> Column:
    """Last path segment before any '?' or '#', exact case."""
    path = F.regexp_extract(url, r"(?s)^([^?#]*)", 1)
    return F.substring_index(path, "/", -1)


def url_query(url: Column) -> Column:
    """Text after the first '?' up to the next '#' or the end; NULL without '?'."""
    after = F.regexp_extract(url, r"(?s)^[^?]*\?(.*)\z", 1)
    return F.when(F.instr(url, "?") > 0, F.substring_index(after, "#", 1))


def url_tokens(query: Column) -> Column:
    """The query split on '&', keeping empty tokens."""
    return F.split(query, "&", -1)


def url_well_formed(url: Column) -> Column:
    """Starts with http:// or https://, a host, then '/'."""
    return url.rlike(r"^https?://[^/?#]+/")
