"""Tokens and hashtag occurrences of post text, one row per occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwave.functions.text import hashtag_array, may_hold_tags, token_array


def tokens(posts: DataFrame, carry: tuple[str, ...] = ("tweet_id", "received_at")) -> DataFrame:
    """One row per non-empty token: ``carry`` columns, ``pos`` (0-based) and ``token``.

    Null or empty text gives no rows; repeated posts repeat their tokens.
    """
    return posts.select(*carry, F.posexplode(token_array("text")).alias("pos", "token"))


def tokens_by_lang(posts: DataFrame) -> DataFrame:
    """Tokens carrying the post's language exactly as stored."""
    return tokens(posts, carry=("tweet_id", "lang"))


def hashtags(posts: DataFrame, carry: tuple[str, ...] = ("tweet_id", "received_at"),
             prefix: str = "#") -> DataFrame:
    """One row per hashtag occurrence: ``carry`` columns and ``tag``, verbatim."""
    return (posts.where(may_hold_tags("text", prefix))
            .select(*carry, F.explode(hashtag_array("text", prefix)).alias("tag")))


def hashtags_by_lang(posts: DataFrame) -> DataFrame:
    """Hashtag occurrences with the post's language exactly as stored."""
    return hashtags(posts, carry=("tweet_id", "received_at", "lang"))
