"""Text expressions for category normalization, tokenization, n-grams and masking."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches two or more consecutive letters, digits or underscores. Java's \w would drop accented letters.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def normalize_category(category: str | Column) -> Column:
    """Trim and lowercase a categorical value."""
    return F.lower(F.trim(category))


def binary_label(
    label: str | Column, positive: Iterable[str], negative: Iterable[str]
) -> Column:
    """Map a label to 1 if it is in ``positive``, 0 if in ``negative``, else null. Both lists must be lowercase."""
    normalized = normalize_category(label)
    return F.when(normalized.isin(*positive), 1).when(normalized.isin(*negative), 0)


def _lower_or_empty(text: Column) -> Column:
    return F.lower(F.coalesce(text, F.lit("")))


def tokens(text: Column) -> Column:
    """Split a text into lowercase tokens, preserving order. Null input gives an empty array."""
    return F.regexp_extract_all(_lower_or_empty(text), F.lit(TOKEN_PATTERN), 0)


def word_ngrams(words: Column, sizes: Iterable[int]) -> Column:
    """Return all n-grams of ``words`` for the given sizes, as space-separated strings."""

    def extract_ngrams(size: int) -> Column:
        # Each match consumes one word and captures the n-gram in a lookahead, so n-grams can overlap.
        pattern = rf"(?<![^ ])(?=([^ ]++(?: [^ ]++){{{size - 1}}}))[^ ]++"
        return F.regexp_extract_all(F.array_join(words, " "), F.lit(pattern), 1)

    return F.concat(*(words if size == 1 else extract_ngrams(size) for size in sizes))


def char_ngrams(text: Column, sizes: Iterable[int]) -> Column:
    """Return all character (code point) n-grams of the given sizes within each lowercased, space-padded word."""
    padded = F.regexp_replace(
        F.concat(F.lit(" "), _lower_or_empty(text), F.lit(" ")), r"(?U)\s+", " "
    )
    # An n-gram may start or end with a space but has no interior spaces. The lookahead lets n-grams overlap.
    patterns = (rf"(?s)(?=(.[^ ]{{{size - 2}}}.))." for size in sizes)
    return F.concat(
        *(F.regexp_extract_all(padded, F.lit(pattern), 1) for pattern in patterns)
    )


def long_number_pattern(min_digits: int) -> str:
    """Build a regex for ``min_digits`` or more digits, allowing a leading plus and single space or hyphen separators.

    The quantifier is possessive to avoid a stack overflow on very long digit sequences.
    """
    return rf"\+?[0-9](?:[ -]?[0-9]){{{min_digits - 1},}}+"
