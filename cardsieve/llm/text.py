"""Column expressions for text and URLs. Null text is treated as an empty string."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    substring,
    try_divide,
    try_parse_url,
    unhex,
    zeroifnull,
)

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of ``pattern``; by default, words delimited by ASCII whitespace."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def split_lines(text: Column | str) -> Column:
    return split(null_to_empty(text), "\n")


def strip_whitespace(line: Column) -> Column:
    return btrim(line, lit(ASCII_WHITESPACE))


def count_matching_chars(text: Column | str, char_class: str) -> Column:
    """Count the code points in the text that match a regex character class."""
    return length(null_to_empty(text)) - length(
        regexp_replace(null_to_empty(text), f"{char_class}++", "")
    )


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return zeroifnull(try_divide(numerator, denominator))


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit hash of the text; a 64-bit hash would collide across billions of documents."""
    return unhex(substring(sha2(null_to_empty(text), 256), 1, 32))


def url_host(url: Column | str) -> Column:
    """Return the URL's lowercased host without a ``www.`` or ``m.`` prefix, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")


def url_section(url: Column | str) -> Column:
    """Return the first directory in the URL's path, or an empty string for a top-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)
