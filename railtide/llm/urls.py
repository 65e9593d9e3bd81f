"""Extract the URL components used to group pages by site. Unlike ``parse_url``, these tolerate malformed URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from railtide.functions.text import regexp_extract_or_null

_URL_PATTERN = r"\A\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*(?:/([^/?#]*)/)?"


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host without user info or port, or null if the URL has no host."""
    return F.lower(regexp_extract_or_null(url, _URL_PATTERN, 1))


def extract_top_folder(url: Column | str) -> Column:
    """Return the top-level folder of the path (the site section), or null for a page at the root."""
    return regexp_extract_or_null(url, _URL_PATTERN, 2)
