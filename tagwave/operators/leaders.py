"""The tags that can reach a leaderboard, found without a row for every tag and window.

Tag counts per pane are dealt out by stretches of time and by tag. Each group adds up its
windows in arrays and hands on its best tags only, so what is ranked afterwards grows
with the number of boards, not with the number of tags.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwave.functions.time import check_window

GROUP_ROWS = 100_000
STRETCH_WINDOWS = 4  # a stretch is so many times as long as a window
LEADERS = "window_end long, lang string, tag string, cnt long, others long"


def window_leaders(panes: DataFrame, after: int | None, until: int, window: int, slide: int, k: int) -> DataFrame:
    """``window_end, lang, tag, cnt, others`` of the windows that end after ``after``, up to ``until``.

    ``panes`` has ``pane, lang, tag, cnt``, also repeatedly for the same pane and tag. The
    result holds every row that is among the ``k`` best of its window and language, and all
    languages of the ``k`` best tags of each window. ``others`` adds up to the occurrences
    in a window that are left out. Rows without a tag are all kept.
    """
    n = check_window(window, slide)
    length = STRETCH_WINDOWS * n
    # A window is numbered like its last pane.
    low, high = None if after is None else after // slide, until // slide - 1

    def sums(key: np.ndarray, pane: np.ndarray, cnt: np.ndarray, start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, window, sum): each key's count in every window that holds it, from rows in the order of key and pane."""
        place = key * (end + n) + pane
        own = np.minimum(np.diff(place, append=place[-1] + n), n)  # windows before the next row of the key
        row = np.repeat(np.arange(len(key)), own)
        at = pane[row] + np.arange(len(row)) - np.repeat(np.cumsum(own) - own, own)
        inside = (at >= start) & (at < end)
        row, at = row[inside], at[inside]
        upto = np.concatenate(([0], np.cumsum(cnt)))
        return row, at, upto[row + 1] - upto[np.searchsorted(place, key[row] * (end + n) + np.maximum(at - n + 1, 0))]

    def best(board: np.ndarray, score: np.ndarray) -> np.ndarray:
        """Where the k highest scores of each board are; of equal ones, the first."""
        order = np.lexsort((-score, board))
        begins = np.flatnonzero(np.diff(board[order], prepend=-1))
        return order[np.arange(len(order)) - np.repeat(begins, np.diff(begins, append=len(order))) < k]

    def added(key: np.ndarray, cnt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct keys in order, with their counts added up."""
        order = np.argsort(key, kind="stable")
        begins = np.flatnonzero(np.diff(key[order], prepend=-1))
        return key[order][begins], np.add.reduceat(cnt[order], begins)

    def leaders(group: pa.Table) -> pa.Table:
        stretch = group["stretch"][0].as_py()
        origin = stretch * length - n + 1
        start = (stretch * length if low is None else max(low, stretch * length)) - origin
        end = min(high + 1, (stretch + 1) * length) - origin
        tags, langs = (group[c].combine_chunks().dictionary_encode("encode") for c in ("tag", "lang"))
        # Tags are numbered in code-point order, which decides between equal counts.
        tag_names = tags.dictionary.take(pc.sort_indices(tags.dictionary))
        tag, lang = pc.index_in(group["tag"], tag_names).to_numpy(), langs.indices.to_numpy()
        n_langs, span = len(langs.dictionary), end + n
        key, cnt = added((tag.astype(np.int64) * n_langs + lang) * span + group["pane"].to_numpy() - origin, group["cnt"].to_numpy())
        row, at, total = sums(key // span, key % span, cnt, start, end)
        tag, lang = np.divmod((key // span)[row], n_langs)
        tagged = ~np.asarray(tag_names.is_null())[tag]
        score = total * tagged
        kept = ~tagged
        kept[best(at * n_langs + lang, score)] = True
        both, overall = added(tag * span + at, score)
        top = np.zeros(len(both), bool)
        top[best(both % span, overall)] = True
        kept |= top[np.searchsorted(both, tag * span + at)]
        # What is left out of a window is noted at the first of its tags.
        left = np.bincount(at[~kept], total[~kept], end).astype(np.int64)
        kept = np.flatnonzero(kept)
        others = np.zeros(len(kept), np.int64)
        windows, where = np.unique(at[kept], return_index=True)
        others[where] = left[windows]
        return pa.table({"window_end": (at[kept] + origin + 1) * slide, "lang": langs.dictionary.take(pa.array(lang[kept])),
                         "tag": tag_names.take(pa.array(tag[kept])), "cnt": total[kept], "others": others})

    pane = F.col("pane")
    begin, end = pane if low is None else F.greatest(pane, F.lit(low)), F.least(pane + n - 1, F.lit(high))
    rows = (panes.withColumn("stretch", F.explode(F.when(begin <= end, F.sequence(F.floor(begin / length), F.floor(end / length)))))
            .select("stretch", "pane", "lang", "tag", "cnt"))
    sizes = rows.groupBy("stretch").agg((F.floor(F.count(F.lit(1)) / GROUP_ROWS) + 1).alias("parts"))  # few rows, as stretches are long
    dealt = rows.join(F.broadcast(sizes), "stretch").withColumn("part", F.pmod(F.xxhash64("tag"), "parts"))
    return dealt.groupBy("stretch", "part").applyInArrow(leaders, LEADERS)
