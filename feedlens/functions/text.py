"""Column expressions for cleaning and tokenising post and corpus text.

All of these are built-in Spark SQL expressions (translate, lower, split, higher
order array functions), so they run inside whole-stage code generation on the
executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation deleted (with nothing put in its place) before keyword tokenising:
# , . ! ? : ; " @ & ( ) # - \ / +
KEYWORD_PUNCT = ',.!?:;"@&()#-\\/+'

# Punctuation deleted from each white-space piece before testing for a hashtag.
HASHTAG_PUNCT = ",.!?"

# The 29 white-space characters that separate tokens: TAB, LF, VT, FF, CR,
# U+001C-U+001F, space, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F and U+3000 (Spark's \s covers only six of them).
WHITESPACE_RUN = (
    "[\\x09-\\x0D\\x1C-\\x20\\x85\\xA0\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+"
)

# The same characters, as they are.
WHITESPACE = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# A maximal run of word characters: letters, digits (any script) and underscore.
WORD_RUN = "[\\p{L}\\p{N}_]+"
NOT_WORD = "[^\\p{L}\\p{N}_]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(text) -> Column:
    """Split on runs of white space and drop empty pieces; case and punctuation kept."""
    return F.array_remove(F.split(_col(text), WHITESPACE_RUN), "")


def normalize_text(text) -> Column:
    """Delete the keyword punctuation, then lower-case (Unicode default, no normalisation)."""
    return F.lower(F.translate(_col(text), KEYWORD_PUNCT, ""))


def keyword_terms(text) -> Column:
    """Keyword tokens of a post, in order, repeats kept."""
    return whitespace_tokens(normalize_text(text))


def hashtag_terms(text) -> Column:
    """Hashtags of a post, in order: white-space pieces that start with '#' once
    , . ! ? are deleted, lower-cased."""
    pieces = F.transform(whitespace_tokens(text), lambda p: F.translate(p, HASHTAG_PUNCT, ""))
    tags = F.filter(pieces, lambda p: p.startswith("#"))
    return F.transform(tags, lambda p: F.lower(p))


def model_tokens(text) -> Column:
    """Tokens the sentiment model sees: white-space split, case and punctuation kept."""
    return whitespace_tokens(text)


def tracked_word(keyword) -> Column:
    """The word a run tracks: keyword trimmed, lower-cased, one leading '#' removed."""
    w = F.lower(F.trim(_col(keyword)))
    return F.when(w.startswith("#"), F.substring(w, 2, 1 << 30)).otherwise(w)


def word_match_pattern(word) -> Column:
    """A Java regex matching ``word`` as literal text with no letter, digit or
    underscore directly before or after it.  Every character that is not a
    letter or digit is escaped, so '+', '.', '(' and the like match literally."""
    escaped = F.regexp_replace(_col(word), "([^\\p{L}\\p{N}])", "\\\\$1")
    return F.concat(F.lit(f"(?:^|{NOT_WORD})"), escaped, F.lit(f"(?:$|{NOT_WORD})"))


def word_anchor(word) -> Column:
    """The first maximal word-character run of a tracked word ('' if it has none).

    Any whole-word occurrence of the word in a text makes this anchor one of the
    text's maximal word runs, which turns run matching into an equi-join."""
    return F.regexp_extract(_col(word), WORD_RUN, 0)


def word_runs(text) -> Column:
    """Distinct maximal word-character runs of a (lower-cased) text."""
    return F.array_distinct(F.regexp_extract_all(_col(text), F.lit(WORD_RUN), 0))
