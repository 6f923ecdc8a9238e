"""Column expressions for parsing and formatting preference lists in the token format.

A list is a sequence of whitespace-separated candidate IDs, most preferred first. A minus sign marks a tie with the
previous candidate, so ``4 -9 2`` has ranks 1, 1, 2. An ID is an integer from 1 to 2^63-1 written in ASCII digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace, the same characters that \s matches in Spark's regular expressions.
WHITESPACE = " \t\r\n\v\f"

# Matches lists whose IDs have at most 18 significant digits and therefore cannot overflow a bigint.
_TOKEN_LIST_PATTERN = r"\A\s*+(?:-?+0*+[1-9][0-9]{0,17}+(?:\s++|\z))*+\z"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Blank text yields an empty array."""
    return F.array_remove(F.split(text, r"\s+"), "")


def first_word(text: Column | str) -> Column:
    """Return the first word, or '' for blank text."""
    return F.regexp_extract(text, r"\S+", 0)


def parse_number(word: Column) -> Column:
    """Parse a word as a positive bigint, returning null if it is invalid."""
    return F.when(word.rlike(r"\A0*+[1-9][0-9]*+\z"), word.try_cast("long"))


def is_token_list(text: Column) -> Column:
    """Check whether every word is a valid ID with an optional minus sign."""
    all_words_valid = F.forall(
        words(text),
        lambda word: parse_number(F.regexp_replace(word, "^-", "")).isNotNull(),
    )
    return text.rlike(_TOKEN_LIST_PATTERN) | all_words_valid


def parse_tokens(text: Column | str) -> Column:
    """Parse text that satisfies ``is_token_list`` into an array of signed IDs."""
    return words(text).try_cast("array<long>")


def format_tokens(tokens: Column) -> Column:
    """Format an array of signed IDs as a space-separated string."""
    return F.array_join(tokens.cast("array<string>"), " ")


def encode_ties(sorted_entries: Column) -> Column:
    """Encode a rank-sorted array of (pref_rank, candidate_id) as signed IDs, negating ties with the previous entry."""

    def encode_entry(entry: Column, index: Column) -> Column:
        is_tied = F.get(sorted_entries, index - 1)["pref_rank"] == entry["pref_rank"]
        return F.when(is_tied, -entry["candidate_id"]).otherwise(entry["candidate_id"])

    return F.transform(sorted_entries, encode_entry)
