"""Column expressions for parsing URLs. They accept any string and return null for null input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional scheme and userinfo, then host (1), an optional port, path (2) and query (3).
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/?#]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)(?:\?([^#]*))?"
)


def host(url: Column) -> Column:
    """Extract the lowercase host, without userinfo, port or trailing dot."""
    return F.rtrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit("."))


def host_labels(url: Column) -> Column:
    return F.split(host(url), r"\.")


def path_segments(url: Column) -> Column:
    """Extract the non-empty path segments, preserving case."""
    return F.array_remove(F.split(F.regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def sort_key(url: Column) -> Column:
    """Build a SURT-style key that is equal for equivalent URLs and sorts a site's pages together.

    ``https://www.Example.org/a/?y=2&x=1#top`` becomes ``org,example)/a?x=1&y=2``.
    """
    reversed_labels = F.reverse(
        F.split(F.regexp_replace(host(url), r"^www\.", ""), r"\.")
    )
    query_params = F.sort_array(
        F.array_remove(F.split(F.regexp_extract(url, _URL_PATTERN, 3), "&"), "")
    )
    query = F.nullif(F.concat(F.lit("?"), F.array_join(query_params, "&")), F.lit("?"))
    return F.concat(
        F.array_join(reversed_labels, ","),
        F.lit(")/"),
        F.array_join(path_segments(url), "/"),
        F.coalesce(query, F.lit("")),
    )
