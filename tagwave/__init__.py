"""tagwave: trending-hashtag analytics on Spark.

Extracts hashtags from a feed of short posts, counts them over sliding
arrival-time windows, ranks the top tags overall and per language, names and
filters languages, watches the feed for idle periods and publishes the
leaderboards as tables or JSON messages. The same DataFrame operators serve
batch backfills and Structured Streaming jobs.
"""

DEFAULT_WINDOW_SECONDS = 60
DEFAULT_SLIDE_SECONDS = 5
DEFAULT_TOP_K = 10
