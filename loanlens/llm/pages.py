"""Column functions that extract language signals from a web page's HTML and URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    when,
)

# Unclosed elements and comments match to the end of the input, which keeps matching linear-time.
_MAIN_CONTENT_PATTERN = r"(?is)<(main|article)\b.*?(?:</\1\s*>|\z)"
_BOILERPLATE_PATTERN = r"(?is)<(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"
_ENTITY_PATTERN = r"&#?\w{1,10};"
_ROOT_LANGUAGE_PATTERN = r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([\w-]+)"""
_META_LANGUAGE_PATTERN = (
    r"""(?i)<meta\b[^<>]*?content-language[^<>]*?content\s*=\s*["']?([\w-]+)"""
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
# Handles common second-level domains under country-code TLDs, as in example.co.uk.
_DOMAIN_PATTERN = r"[^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*)$"


def visible_text(html: Column | str) -> Column:
    """Extract main/article text, or else the whole page's, stripping markup and boilerplate."""
    articles = array_join(regexp_extract_all(html, lit(_MAIN_CONTENT_PATTERN), 0), " ")
    main_content = when(rlike(html, lit(r"(?i)<(main|article)\b")), articles)
    without_markup = regexp_replace(
        coalesce(main_content, html), _BOILERPLATE_PATTERN, " "
    )
    return regexp_replace(without_markup, _ENTITY_PATTERN, " ")


def declared_language(html: Column | str) -> Column:
    """Return the ``<html lang>`` value, falling back to the ``Content-Language`` meta tag."""
    return coalesce(
        _extract_or_null(html, _ROOT_LANGUAGE_PATTERN, 1),
        _extract_or_null(html, _META_LANGUAGE_PATTERN, 1),
    )


def primary_language(tag: Column | str) -> Column:
    """Return the primary language subtag (``de`` for ``de-AT``), or null for an invalid tag."""
    return _extract_or_null(lower(tag), r"^\s*([a-z]{2,3})(?![a-z0-9])", 1)


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    return _extract_or_null(lower(url), _HOST_PATTERN, 1)


def extract_domain(host: Column | str) -> Column:
    """Return the registered domain of a host. A host without dots is returned unchanged."""
    return coalesce(_extract_or_null(host, _DOMAIN_PATTERN, 0), host)


def extract_tld(host: Column | str) -> Column:
    """Return the top-level domain of a host, or null if it has none."""
    return _extract_or_null(host, r"\.([a-z][a-z0-9-]*)$", 1)


def _extract_or_null(text: Column | str, pattern: str, group: int) -> Column:
    return nullif(regexp_extract(text, pattern, group), lit(""))
