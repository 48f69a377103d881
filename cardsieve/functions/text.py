"""String comparison and normalization expressions."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if (base := unicodedata.normalize("NFD", letter)[0]).isascii() and base.isupper()
}


def upper_without_accents(text: Column) -> Column:
    """Normalize `text` by converting it to upper case and stripping accents from Latin letters."""
    return F.translate(
        F.upper(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )


def collate_case_accent_insensitive(text: Column) -> Column:
    """Apply a case- and accent-insensitive collation to `text`. Whitespace remains significant."""
    return F.collate(text, "UNICODE_CI_AI")


def states_differ(left: Column, right: Column) -> Column:
    """Check whether two states differ, ignoring case and accents. Return null if either is null."""
    # Most purchases are in the home state, so the byte comparison usually short-circuits the much slower collation.
    return (left != right) & (
        collate_case_accent_insensitive(left) != collate_case_accent_insensitive(right)
    )


def extract_digits(text: Column) -> Column:
    """Remove all characters except ASCII digits from `text`."""
    return F.regexp_replace(text, "[^0-9]", "")


def null_unless_matches(text: Column, pattern: str) -> Column:
    """Return `text` if it fully matches the regular expression, otherwise null."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def words(text: Column) -> Column:
    """Split `text` on spaces, dropping empty tokens."""
    return F.array_remove(F.split(text, " "), "")
