"""Column expressions that cut post text into tokens and hashtags.

Tokens are the maximal runs of characters other than the six ASCII whitespace
characters; no-break, ideographic and other Unicode spaces stay inside tokens.
A hashtag is a whole token whose first character is the ASCII ``#``, kept
verbatim: ``#``, ``##a``, ``#a#b`` and ``#a,`` are tags, while ``a#b``,
``(#c)`` and a full-width ``＃a`` are not. Everything here is a built-in Spark
expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The token separators: space, tab, LF, VT, FF and CR, as a Java regex class body.
ASCII_WHITESPACE = r" \t\n\x0B\f\r"

TOKEN_PATTERN = rf"[^{ASCII_WHITESPACE}]+"

# '#' at the start of the text or right after a separator, then the rest of its token.
HASHTAG_PATTERN = rf"(?:^|(?<=[{ASCII_WHITESPACE}]))#[^{ASCII_WHITESPACE}]*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_array(text: Column | str) -> Column:
    """Non-empty tokens of ``text`` in order; null for null text."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def hashtag_array(text: Column | str, prefix: str = "#") -> Column:
    """Tokens of ``text`` that start with ``prefix``, in order, repeats kept.

    Matching the tags directly avoids materialising the far more numerous
    non-tag tokens.
    """
    if prefix == "#":
        pattern = HASHTAG_PATTERN
    else:
        escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in prefix)
        pattern = rf"(?:^|(?<=[{ASCII_WHITESPACE}])){escaped}[^{ASCII_WHITESPACE}]*"
    return F.regexp_extract_all(_col(text), F.lit(pattern), 0)


def may_hold_tags(text: Column | str, prefix: str = "#") -> Column:
    """Cheap necessary condition for a text to hold a tag: it contains ``prefix``.

    A substring test before the tag regex skips the regex for most untagged
    posts, and as a pushed-down filter it shrinks what later shuffles carry.
    Batch paths only: on a stream, untagged rows must still reach the watermark.
    """
    return _col(text).contains(prefix)


def hashtag_count(text: Column | str) -> Column:
    """Number of hashtag occurrences in ``text``; 0 for null text."""
    # size() of a null array is null or -1 depending on settings; greatest() maps both to 0.
    return F.greatest(F.size(hashtag_array(text)), F.lit(0)).cast("long")
