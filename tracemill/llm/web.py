"""Column expressions for parsing the HTML and URLs of web pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country-code TLDs with one dominant language.
TLDS_BY_LANGUAGE = {
    "de": ["at", "de", "li"],
    "en": ["au", "ie", "nz", "uk", "us"],
    "es": ["ar", "cl", "es", "mx", "pe", "uy", "ve"],
    "fr": ["fr", "mc", "sn"],
    "it": ["it"],
    "ja": ["jp"],
    "ko": ["kr"],
    "nl": ["nl"],
    "pl": ["pl"],
    "pt": ["br", "pt"],
    "ru": ["ru"],
    "sv": ["se"],
    "tr": ["tr"],
    "zh": ["cn", "tw"],
}

_BOILERPLATE_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|aside|footer)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>|&#?\w++;"
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z][\w-]*)"""
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
# Matches the last two labels, or three for country-code second-level domains such as co.uk.
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))$"
)


def extract_visible_text(html: Column) -> Column:
    """Return the page text with comments, scripts, styles, navigation, asides, footers, tags and entities removed."""
    return F.regexp_replace(html, _BOILERPLATE_PATTERN, " ")


def extract_declared_language(html: Column) -> Column:
    """Return the ``lang`` attribute of the ``html`` element, or an empty string if it is missing."""
    return F.regexp_extract(html, _HTML_LANG_PATTERN, 1)


def extract_primary_language(language_tag: Column) -> Column:
    """Return the lowercase primary language subtag, e.g. ``en`` for ``EN-gb``."""
    return F.regexp_extract(F.lower(language_tag), r"^\s*([a-z]+)", 1)


def host(url: Column) -> Column:
    """Return the lowercase host of a URL or bare hostname, or an empty string if there is none."""
    return F.coalesce(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1), F.lit(""))


def domain(host_name: Column) -> Column:
    """Return the registered domain of a host. A hostname without a dot is returned unchanged."""
    return F.coalesce(
        F.nullif(F.regexp_extract(host_name, _DOMAIN_PATTERN, 1), F.lit("")), host_name
    )


def suffix(host_name: Column) -> Column:
    """Return the top-level domain, or an empty string for a hostname without a dot."""
    return F.regexp_extract(host_name, r"\.([^.]++)$", 1)


def language_for_tld(tld: Column) -> Column:
    map_entries = [
        item
        for language, country_codes in TLDS_BY_LANGUAGE.items()
        for code in country_codes
        for item in (code, language)
    ]
    return F.try_element_at(F.create_map(*map(F.lit, map_entries)), tld)
