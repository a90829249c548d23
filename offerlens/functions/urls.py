"""URL rules: canonical form, search terms and absolute links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme and authority of an absolute URL.
_ORIGIN = r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)"


def origin(url: Column) -> Column:
    """``scheme://host[:port]`` of an absolute URL, '' otherwise."""
    return F.regexp_extract(url, _ORIGIN, 1)


def canonical_url(url: Column) -> Column:
    """URL without fragment, with query parameters sorted and scheme and host lower-cased.

    Two fetches of one page that differ only in ``#fragment``, in the order of ``a=1&b=2`` or in
    the case of the host name have the same canonical URL. Everything else stays as written.
    """
    no_fragment = F.substring_index(url, "#", 1)
    has_query = F.instr(no_fragment, "?") > 0
    path = F.substring_index(no_fragment, "?", 1)
    query = F.substring(no_fragment, F.instr(no_fragment, "?") + 1, 1 << 30)
    sorted_query = F.array_join(F.array_sort(F.split(query, "&")), "&")
    head = origin(path)
    rest = F.substring(path, F.length(head) + 1, 1 << 30)
    return F.concat(F.lower(head), rest,
                    F.when(has_query, F.concat(F.lit("?"), sorted_query)).otherwise(F.lit("")))


def drop_fragment(url: Column) -> Column:
    return F.substring_index(url, "#", 1)


def percent_encode(token: Column) -> Column:
    """Percent-encode UTF-8, keeping only ``A-Z a-z 0-9 - _ . ~`` (so ``&`` becomes ``%26``)."""
    encoded = F.url_encode(token)
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def encoded_term(term: Column, separator: Column) -> Column:
    """The term's tokens (split on runs of white space, empty pieces dropped), each percent-encoded,
    joined by ``separator``.

    Done on the whole term at once, with built-in expressions only: runs of white space become one
    space and the ends are trimmed; ``url_encode`` then writes each remaining space as ``+`` and
    any ``+`` of the term itself as ``%2B``, so every ``+`` in its output is a token boundary.
    """
    spaced = F.regexp_replace(F.regexp_replace(term, r"[\s\p{Z}]+", " "), r"^ | $", "")
    return F.replace(percent_encode(spaced), F.lit("+"), separator)


def search_url(term: Column, separator: Column, template: Column) -> Column:
    """Fill a search template with the encoded term (see ``encoded_term``)."""
    return F.replace(template, F.lit("{term}"), encoded_term(term, separator))


def absolute(href: Column, base_url: Column) -> Column:
    """A link starting with ``/`` gets the shop address prepended; other links stay."""
    return F.when(href.startswith("/"), F.concat(base_url, href)).otherwise(href)


# Path and query sign of the shops' search-result pages.
SEARCH_PATH = "/zoeken?"


def may_be_product_page(url: Column) -> Column:
    """False for the addresses of search results, sitemaps and home pages."""
    path = F.regexp_replace(url, "[?#].*$", "")
    return ~url.contains(SEARCH_PATH) & ~path.endswith(".xml") & ~path.rlike("^[a-z]+://[^/]*/?$")
