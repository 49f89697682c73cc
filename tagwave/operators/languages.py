"""Language lookups for the per-language boards: display names and the block list.

Both lookups apply to per-language results only; the global ranking always
counts every language. Codes match exactly: case-sensitive, no trimming and no
alias mapping, so 'EN' is not 'en' and ' pt' blocks only ' pt'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup table is broadcast only when it holds at most this many rows;
# larger ones go through an ordinary shuffle join.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast after checking that it has at most ``max_rows`` rows."""
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def name_table(lang_names: DataFrame) -> DataFrame:
    """``lang, lang_name`` with one row per code (the first name by code point if repeated)."""
    return (lang_names.where(F.col("lang").isNotNull())
            .groupBy("lang").agg(F.min("lang_name").alias("lang_name")))


def block_table(blocked_langs: DataFrame) -> DataFrame:
    """Distinct non-null blocked codes; repeated entries act once, null blocks nothing."""
    return blocked_langs.where(F.col("lang").isNotNull()).select("lang").distinct()


def language_names(per_lang: DataFrame, lang_names: DataFrame) -> DataFrame:
    """Keep rows whose lang has a display name and attach it as ``lang_name``."""
    names = bounded_broadcast(name_table(lang_names))
    return per_lang.join(names, "lang", "inner")


def blocked_languages(per_lang: DataFrame, blocked_langs: DataFrame) -> DataFrame:
    """Drop rows whose lang is on the block list; null languages are kept."""
    blocked = bounded_broadcast(block_table(blocked_langs))
    return per_lang.join(blocked, "lang", "left_anti")


def unknown_lang_codes(posts: DataFrame, lang_names: DataFrame) -> DataFrame:
    """Language values of the feed without a display name, null included.

    Output: ``lang, n_rows, first_seen, last_seen``. The feed is aggregated per
    value first, so the lookup joins one row per distinct code.
    """
    per_code = posts.groupBy("lang").agg(F.count(F.lit(1)).alias("n_rows"),
                                         F.min("received_at").alias("first_seen"),
                                         F.max("received_at").alias("last_seen"))
    known = bounded_broadcast(name_table(lang_names).select("lang"))
    return per_code.join(known, "lang", "left_anti").select("lang", "n_rows", "first_seen", "last_seen")
