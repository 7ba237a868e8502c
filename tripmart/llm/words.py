"""Column expressions for splitting text. Words are delimited by ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, size, split

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words. Null yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return size(words(text)).cast("long")


def has_word(text: Column | str) -> Column:
    return null_to_empty(text).rlike(WORD_PATTERN)


def lines(text: Column | str) -> Column:
    """Split text on line feeds. Null yields a single empty line."""
    return split(null_to_empty(text), "\n")
