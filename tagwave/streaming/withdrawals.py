"""A post table that obeys delete notices, whether they come before or after the post.

The stream keeps both posts and notices. Readers never see a withdrawn post. The
files lose it as well when they are next merged, or at once with ``purge``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagwave.sources import feed
from tagwave.streaming.live import MERGE_EVERY
from tagwave.streaming.tables import GRACE_SECONDS, merge_batches, read_table, rewrite_pieces, write_batch


@dataclass
class PostKeeper:
    """``foreachBatch`` step: store the posts and delete notices of raw feed lines under ``out_dir``."""

    out_dir: str
    merge_every: int = MERGE_EVERY

    def path(self, name: str) -> str:
        return f"{self.out_dir.rstrip('/')}/{name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = feed.parsed(batch).persist()
        try:
            write_batch(feed.withdrawn_ids(parsed), self.path("notices"), batch_id)
            write_batch(feed.posts_of(parsed), self.path("posts"), batch_id)
        finally:
            parsed.unpersist()
        if batch_id % self.merge_every == self.merge_every - 1:
            merge_batches(spark, self.path("notices"), lambda rows: rows.distinct())
            merge_batches(spark, self.path("posts"), lambda rows: self.staying(spark, rows))

    def staying(self, spark: SparkSession, posts: DataFrame) -> DataFrame:
        """``posts`` without those that any notice so far names."""
        return posts.join(read_table(spark, self.path("notices")), "post_id", "left_anti").select(*posts.columns)


def start_post_keeping(lines: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None,
                       merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep a post table from a stream of raw feed lines, without the posts that notices withdraw."""
    return (lines.writeStream.foreachBatch(PostKeeper(out_dir, merge_every)).option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def read_kept_posts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``received_at, post_id, created_at, lang, text`` of every stored post that no notice names."""
    keeper = PostKeeper(out_dir)
    return keeper.staying(spark, read_table(spark, keeper.path("posts")).select("received_at", "post_id", "created_at", "lang", "text"))


def purge(spark: SparkSession, out_dir: str, grace_seconds: float = GRACE_SECONDS) -> None:
    """Rewrite the files that still hold withdrawn posts, old and large ones too.

    Replaced files that this process wrote are deleted after ``grace_seconds`` by a later
    purge or merge. Those of earlier processes are no longer read, but stay on disk.
    """
    keeper = PostKeeper(out_dir)
    notices = read_table(spark, keeper.path("notices"))
    rewrite_pieces(spark, keeper.path("posts"), lambda rows: not rows.join(notices, "post_id", "left_semi").isEmpty(),
                   lambda rows: keeper.staying(spark, rows), grace_seconds)
