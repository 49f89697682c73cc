"""Declared schemas and readers for the stored tables.

Every reader passes an explicit schema, so nothing is inferred and a stream over
the same folder sees the same columns. Readers take paths as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One row per delivery of a post.
TWEETS_SCHEMA = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("retweet_of", T.LongType()),
])

# One raw line of the streaming feed, as received.
FEED_SCHEMA = T.StructType([
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Display names of language codes.
LANG_NAMES_SCHEMA = T.StructType([
    T.StructField("lang", T.StringType()),
    T.StructField("lang_name", T.StringType()),
    T.StructField("status", T.StringType()),
])

# Hand-edited list of languages hidden from the per-language boards.
BLOCKED_LANGS_SCHEMA = T.StructType([
    T.StructField("lang", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

TABLE_SCHEMAS = {
    "tweets": TWEETS_SCHEMA,
    "tweet_feed": FEED_SCHEMA,
    "lang_names": LANG_NAMES_SCHEMA,
    "blocked_langs": BLOCKED_LANGS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all task slots when it has fewer splits than slots.

    A Parquet row group is read by one task, so a small table stored as one
    large row group would run all text parsing in a single task. Large inputs
    have far more splits than slots and are returned unchanged, without a shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)


def read_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post table, spread over the task slots for the text work that follows."""
    return spread(read_table(spark, data_dir, "tweets"))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw line feed, spread over the task slots for JSON parsing."""
    return spread(read_table(spark, data_dir, "tweet_feed"))


def read_lang_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lang_names")


def read_blocked_langs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "blocked_langs")
