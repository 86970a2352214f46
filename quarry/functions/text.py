"""String helpers: white-space trimming, word and token splitting, first-delimiter splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters other than these four: space, tab, CR, LF.
WORD_SEPARATORS = "[ \\t\\r\\n]+"

# Punctuation-aware tokenizer: a newline (line break) plus these 16 separator characters:
# space , . # / < > : [ ] ( ) - " + `
TOKEN_SEPARATORS = '[\\n ,.#/<>:\\[\\]()\\-"+`]'


def trim_ws(c: Column) -> Column:
    """Remove surrounding white space (Java ``\\s``), not just spaces."""
    return F.regexp_replace(c, "^\\s+|\\s+$", "")


def rtrim_ws(c: Column) -> Column:
    return F.regexp_replace(c, "\\s+$", "")


def norm_key(c: Column) -> Column:
    """Trimmed, lower-cased grouping key (provinces, terminals)."""
    return F.lower(trim_ws(c))


def words(text: Column) -> Column:
    """Array of the words of ``text``; empty tokens removed; null text gives null."""
    return F.filter(F.split(text, WORD_SEPARATORS), lambda w: w != "")


def tokens(text: Column) -> Column:
    """Array of punctuation-separated tokens, with lines split at newlines first."""
    return F.filter(F.split(text, TOKEN_SEPARATORS), lambda w: w != "")


def split_first(c: Column, sep: str) -> tuple[Column, Column]:
    """Text before and after the first ``sep``; both null when ``sep`` is absent."""
    pos = F.instr(c, sep)
    before = F.when(pos > 0, F.substring(c, F.lit(1), pos - 1))
    after = F.when(pos > 0, F.substr(c, pos + len(sep)))
    return before, after


def explode_chars(arr: Column) -> Column:
    """One element per character of the strings of ``arr`` joined together."""
    joined = F.array_join(arr, "")
    return F.explode(F.filter(F.split(joined, ""), lambda ch: ch != ""))
