"""Spelling-insensitive tag keys.

A tag's normal form is: Unicode NFKC, then the full Unicode lower-case mapping
(locale-independent), then removal of the trailing run of punctuation
characters (general category P) other than '#'. Spark has no NFKC function, so
this runs as a vectorised pandas UDF; callers apply it to already-aggregated
distinct tags, not to every occurrence.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_tag(tag: str | None) -> str | None:
    """The normal form of one tag."""
    if tag is None:
        return None
    s = unicodedata.normalize("NFKC", tag).lower()
    end = len(s)
    while end > 0 and s[end - 1] != "#" and unicodedata.category(s[end - 1]).startswith("P"):
        end -= 1
    return s[:end]


def normalized_tag(tag: Column | str) -> Column:
    """Column function: the normal form of each tag, computed in Arrow batches.

    The batch function is defined here so that it is shipped to the Python
    workers by value and needs nothing but the standard library there.
    """
    def normalize_batch(tags):
        import unicodedata as ud

        def one(t):
            if t is None:
                return None
            s = ud.normalize("NFKC", t).lower()
            end = len(s)
            while end > 0 and s[end - 1] != "#" and ud.category(s[end - 1]).startswith("P"):
                end -= 1
            return s[:end]

        return tags.map(one)

    # Else a filter on the result would compute it a second time.
    udf = F.pandas_udf(normalize_batch, T.StringType()).asNondeterministic()
    return udf(F.col(tag) if isinstance(tag, str) else tag)
