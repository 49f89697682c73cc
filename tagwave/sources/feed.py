"""Decoding of the raw line feed into typed posts and classified rejects.

Each line is parsed once into a VARIANT with ``try_parse_json``, which decodes
``\\uXXXX`` escapes, so escaped and unescaped text give the same row. A line is
a post when it is a JSON object whose top-level ``id`` is a JSON integer that
fits 64 bits and whose top-level ``created_at`` reads as
``'Sat Mar 01 12:00:22 +0000 2025'`` (English abbreviations, UTC). Every other
line is a reject with one kind. Both outputs are plain projections and filters
of the same parsed column, so they work on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Twitter-style creation time: English weekday and month abbreviations, UTC offset.
CREATED_AT_PATTERN = (r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
                      r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
                      r"\d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4}$")
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"

# Variant type names of JSON integers that fit in 64 bits.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

REJECT_KINDS = ("keepalive", "malformed", "delete", "limit", "invalid")


def parsed(feed: DataFrame) -> DataFrame:
    """Add the decoded post fields and notice flags to each feed row.

    The line is parsed once into ``v``; every field is then read from ``v`` in
    one generator row. Filters on the fields cannot be pushed below a
    generator, so the parse is neither repeated per field nor moved in front
    of an earlier repartition.
    """
    # A repeated key, even in a part that isn't read, doesn't make a post malformed; the last one counts.
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after one value. The length put behind the line is only found
    # in second place if the line is one whole value, with nothing after it.
    wrapped = F.concat(F.lit("["), F.col("value"), F.lit(","), F.length("value").cast("string"), F.lit("]"))
    with_v = feed.select("received_at", "value", F.try_parse_json(wrapped).alias("w"))
    whole = (F.try_variant_get("w", "$[1]", "bigint") == F.length("value")) & F.try_variant_get("w", "$[2]", "variant").isNull()
    # A generator row of its own, so that the value is taken out of the list once and not for each field.
    value = F.when(whole, F.try_variant_get("w", "$[0]", "variant"))
    with_v = with_v.select("received_at", "value", F.explode(F.array(value)).alias("v"))
    v = F.col("v")
    id_type = F.schema_of_variant(F.try_variant_get(v, "$.id", "variant"))
    created_text = F.try_variant_get(v, "$.created_at", "string")
    created = F.when(created_text.rlike(CREATED_AT_PATTERN),
                     F.try_to_timestamp(F.substring(created_text, 5, 64), F.lit(CREATED_AT_FORMAT)))
    # A line that is one whole JSON value and starts with '{' is a JSON object.
    is_object = v.isNotNull() & F.col("value").rlike(r"^\s*\{")
    lang_is_string = F.schema_of_variant(F.try_variant_get(v, "$.lang", "variant")) == "STRING"
    text_is_string = F.schema_of_variant(F.try_variant_get(v, "$.text", "variant")) == "STRING"
    fields = F.struct(
        is_object.alias("_is_object"),
        F.try_variant_get(v, "$.delete", "variant").isNotNull().alias("_delete"),
        F.when(F.schema_of_variant(F.try_variant_get(v, "$.delete.status.id", "variant")).isin(*INTEGER_TYPES),
               F.try_variant_get(v, "$.delete.status.id", "bigint")).alias("_withdrawn"),
        F.try_variant_get(v, "$.limit", "variant").isNotNull().alias("_limit"),
        F.when(id_type.isin(*INTEGER_TYPES), F.try_variant_get(v, "$.id", "bigint")).alias("post_id"),
        created.alias("created_at"),
        F.when(lang_is_string, F.try_variant_get(v, "$.lang", "string")).alias("lang"),
        F.when(text_is_string, F.try_variant_get(v, "$.text", "string")).alias("text"),
    )
    return with_v.select("received_at", "value", F.inline(F.array(fields)))


def _is_post(p: DataFrame) -> Column:
    return (F.coalesce(p["_is_object"], F.lit(False)) & p["post_id"].isNotNull()
            & p["created_at"].isNotNull())


def posts_of(p: DataFrame) -> DataFrame:
    """Typed posts of a parsed feed: ``received_at, post_id, created_at, lang, text``."""
    return p.where(_is_post(p)).select("received_at", "post_id", "created_at", "lang", "text")


def rejects_of(p: DataFrame) -> DataFrame:
    """Non-post lines of a parsed feed with their kind: ``received_at, value, kind``."""
    blank = F.coalesce(F.col("value"), F.lit("")).rlike(r"^\s*$")
    is_object = F.coalesce(F.col("_is_object"), F.lit(False))
    kind = (F.when(blank, F.lit("keepalive"))
            .when(~is_object, F.lit("malformed"))
            .when(F.col("_delete"), F.lit("delete"))
            .when(F.col("_limit"), F.lit("limit"))
            .otherwise(F.lit("invalid")))
    return p.where(~_is_post(p)).select("received_at", "value", kind.alias("kind"))


def withdrawn_ids(p: DataFrame) -> DataFrame:
    """``post_id`` of every post that a delete notice of a parsed feed names, each once.

    A notice names a post by the integer ``delete.status.id``, if it fits 64 bits.
    """
    notice = F.coalesce(F.col("_is_object"), F.lit(False)) & F.col("_delete") & F.col("_withdrawn").isNotNull()
    return p.where(~_is_post(p) & notice).select(F.col("_withdrawn").alias("post_id")).distinct()


def parse_posts(feed: DataFrame) -> DataFrame:
    """Decode each status line of ``feed`` (``received_at, value``) into a post row."""
    return posts_of(parsed(feed))


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Every line of ``feed`` that is not a post, classified by kind."""
    return rejects_of(parsed(feed))
