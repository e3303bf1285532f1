"""Expressions for trimming, splitting and searching strings."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from almoner.functions import ColumnOrName, as_column, built_once

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE_PATTERN = r"\p{IsWhite_Space}"


@built_once
def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's built-in `trim` only strips ASCII spaces."""
    text = as_column(text)
    # Trim cost grows with the size of the character set, and ASCII strings can only contain the first six.
    is_ascii = F.length(text) == F.octet_length(text)
    return F.btrim(
        text, F.call_function("if", is_ascii, F.lit(WHITESPACE[:6]), F.lit(WHITESPACE))
    )


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the string is null, empty or whitespace-only. Never returns null."""
    return F.coalesce(trim(text) == "", F.lit(True))


@built_once
def label(text: ColumnOrName) -> Column:
    """Trim a label, returning null if the result is empty or the placeholder `nan`."""
    text = as_column(text)
    last_char = F.substring(text, -1, 1)
    trimmed = F.btrim(text, F.lit(WHITESPACE))
    # Fast path: most labels start and end with visible ASCII, which is much cheaper to check than trimming.
    has_visible_ends = (
        (text >= "!") & (text < "\x7f") & (last_char >= "!") & (last_char < "\x7f")
    )
    return F.when(has_visible_ends & (text != "nan"), text).when(
        ~trimmed.isin("", "nan"), trimmed
    )


def matches_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the regex matches the entire string, ignoring leading and trailing whitespace."""
    return as_column(text).rlike(rf"\A{SPACE_PATTERN}*+{pattern}{SPACE_PATTERN}*+\z")


def pieces(text: ColumnOrName, separator: str = ";") -> Column:
    """Split a delimited string into distinct, trimmed, non-empty items. Return null for null input."""
    items = F.transform(F.split(text, re.escape(separator)), trim)
    return F.array_distinct(F.array_remove(items, ""))


def contains_any(text: ColumnOrName, terms: Sequence[str]) -> Column:
    """Check whether the string contains any of the literal terms, ignoring case."""
    if not terms:
        return F.lit(False)
    # Replacing every term with the last one evaluates the input once and is several times faster than a regex.
    *other_terms, last_term = (F.lit(term.lower()) for term in terms)
    return reduce(
        lambda acc, term: F.replace(acc, term, last_term), other_terms, F.lower(text)
    ).contains(last_term)


def comparison_form(name: ColumnOrName) -> Column:
    """Normalize a name for comparison by lowercasing it and collapsing each whitespace run to a single space."""
    return F.regexp_replace(F.lower(name), f"{SPACE_PATTERN}+", " ")


def words(*texts: ColumnOrName) -> Column:
    """Tokenize the strings into lowercase words in any script. Return an empty array if all inputs are null."""
    return F.regexp_extract_all(
        F.lower(F.concat_ws(" ", *texts)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
