"""Column expressions for word tokenization. Words are delimited by ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def split_words(text: Column | str = "text") -> Column:
    """Split a text into words, preserving order. Returns an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str = "text") -> Column:
    """Return the number of words in a text, or 0 for null."""
    return F.size(split_words(text)).cast("long")


def normalize_whitespace(text: Column | str = "text") -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(
        F.regexp_replace(
            F.coalesce(text, F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
        )
    )
