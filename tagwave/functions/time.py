"""Exact integer arithmetic on timestamps for windows aligned to the epoch.

A window of length ``window`` sliding by ``slide`` (both in whole seconds, the
window a multiple of the slide) is named by its end, ``window_end`` in epoch
seconds, and covers ``[window_end - window, window_end)``. A *pane* is one
tumbling slide-wide bucket ``[p * slide, (p + 1) * slide)``; a row in pane ``p``
lies in exactly the windows ending at ``(p + 1) * slide`` .. ``(p + n) * slide``
with ``n = window / slide``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_window(window: int, slide: int) -> int:
    """Validate a window/slide pair and return the number of panes per window."""
    if slide <= 0 or window <= 0:
        raise ValueError("window and slide must be positive")
    if window % slide:
        raise ValueError("the window must be a whole number of slides")
    return window // slide


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    return pane_index(ts, 1)


def pane_index(ts: Column | str, slide: int) -> Column:
    """Index ``p`` of the slide-wide bucket holding ``ts``, by exact floor division."""
    micros = F.unix_micros(_col(ts))
    width = F.lit(slide * MICROS)
    # micros - pmod(micros, width) is an exact multiple of width below 2**53, so the
    # division is exact in double precision as well.
    return ((micros - F.pmod(micros, width)) / width).cast("long")


def window_ends(pane: Column | str, window: int, slide: int) -> Column:
    """Array of the ends (epoch seconds) of every window holding pane ``pane``."""
    n = check_window(window, slide)
    p = _col(pane)
    return F.sequence((p + 1) * F.lit(slide), (p + n) * F.lit(slide), F.lit(slide).cast("long"))


def pane_start(pane: Column | str, slide: int) -> Column:
    """Start of a pane as a timestamp."""
    return F.timestamp_seconds(_col(pane) * F.lit(slide))
