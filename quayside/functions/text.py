"""Placeholder handling, case folding and other text normalization."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact strings the API returns for missing values.
PLACEHOLDERS = ("unknown", "none", "null", "na", "")


def nullify_placeholder(
    text: Column, placeholders: Sequence[str] = PLACEHOLDERS
) -> Column:
    """Replace placeholders with null. Matching is case- and whitespace-sensitive."""
    return F.when(~text.isin(*placeholders), text) if placeholders else text


def fold(text: Column | str) -> Column:
    """Trim spaces and lowercase the text, for comparing user-entered values."""
    return F.lower(F.trim(text))


def split_tags(text: Column) -> Column:
    """Split comma-separated text into distinct, normalized, non-empty tags, preserving order."""
    return F.array_remove(F.array_distinct(F.transform(F.split(text, ","), fold)), "")


def normalise_url(url: Column) -> Column:
    """Normalize common URL inconsistencies: padding, case, scheme and trailing slashes."""
    return F.rtrim(F.regexp_replace(fold(url), "^https?://", ""), F.lit("/"))


def one_edit_patterns(text: Column) -> Column:
    """Return hashes of the text with a wildcard inserted or substituted at each position.

    Two strings share a pattern if and only if their Levenshtein distance is at most 1, so
    grouping by pattern finds fuzzy matches without pairwise comparison.
    """

    def hash_edits_at(position: Column) -> Column:
        prefix = F.left(text, position)
        insertion_hash = F.xxhash64(prefix, F.substr(text, position + 1))
        substitution_hash = F.xxhash64(prefix, F.substr(text, position + 2))
        return F.array(insertion_hash, substitution_hash)

    positions = F.sequence(F.lit(0), F.length(text))
    return F.array_distinct(F.flatten(F.transform(positions, hash_edits_at)))


def text_shape(text: Column) -> Column:
    """Profile a string by its first character's class, length bucket and approximate word count."""
    first_char = F.left(text, F.lit(1))
    char_class = (
        F.when(first_char.between("0", "9"), "digit")
        .when(first_char.between("a", "z"), "lower")
        .otherwise("other")
    )
    n_bytes = F.octet_length(text)
    n_spaces = n_bytes - F.octet_length(F.replace(text, F.lit(" ")))
    return F.struct(
        char_class, F.floor(F.log2(n_bytes + 1)), F.least(n_spaces, F.lit(8))
    )
