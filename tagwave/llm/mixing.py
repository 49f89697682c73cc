"""Mix the sources of a corpus by temperature, as an order of documents to train on.

A source with token share s gets the weight s^a / sum(s^a). The exponent a is
bisected between 0 (all sources equal) and 1 (as they are) until the weights
meet the target. Each source then contributes whole passes over its documents
and one partial pass that ends at its token budget. A pass goes through the
source in blocks of a random permutation given by a hash, so no document order
has to be sorted or numbered to decide what is taken. Only DataFrame functions
are used, and texts are never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tagwave.llm.tables import stored

PLACE_BITS, BLOCK_BITS = 52, 12
STEPS = 40
# Letters of scripts without blanks between words: Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese characters.
UNSPACED = (r"\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{3007}\x{3041}-\x{30FF}\x{31F0}-\x{31FF}"
            r"\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}")


def token_count(text: Column) -> Column:
    """Words of the text, or letters where a script has no blanks between words, and one for the end of the document."""
    return F.coalesce(F.regexp_count(text, F.lit(rf"[{UNSPACED}]|[^\s{UNSPACED}]+")), F.lit(0)).cast("long") + 1


def _place(seed: int) -> Column:
    """A document's place in its source's permutation; copies of a row share it, and without doc_id the text decides."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source", F.when(F.col("doc_id").isNull(), F.col("text"))), 64 - PLACE_BITS)


def bisect_exponent(sizes: DataFrame, max_repeats: float | None = None, min_entropy: float | None = None) -> float:
    """The exponent for the token counts ``tokens`` of the sources.

    ``max_repeats``: the smallest exponent at which no source is repeated more
    often, if the largest is used once. ``min_entropy`` (in nats): the largest
    exponent whose weights are at least that even. A target out of reach gives
    the nearest end of 0..1.
    """
    if (max_repeats is None) == (min_entropy is None):
        raise ValueError("give either max_repeats or min_entropy")
    largest, smallest = sizes.agg(F.max("tokens"), F.min("tokens")).first()
    if not largest:
        return 1.0

    def too_flat(a: float) -> bool:
        if max_repeats is not None:
            return (largest / smallest) ** (1 - a) > max_repeats
        power, log = F.pow(F.col("tokens") / F.lit(largest), F.lit(a)), F.log(F.col("tokens") / F.lit(largest))
        z, s = sizes.agg(F.sum(power), F.sum(power * log)).first()
        return math.log(z) - a * s / z >= min_entropy

    low, high = 0.0, 1.0
    if max_repeats is not None and not too_flat(low):
        return low
    if min_entropy is not None and too_flat(high):
        return high
    for _ in range(STEPS if max_repeats is not None else STEPS // 2):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high if max_repeats is not None else low


def mix_plan(docs: DataFrame, max_repeats: float | None = 2.0, min_entropy: float | None = None,
             budget: int | None = None, seed: int = 0) -> DataFrame:
    """Per source: tokens, weight, passes, and the place at which its last, partial pass ends.

    Without a ``budget`` in tokens, the mixture is just large enough to hold
    every document at least once.
    """
    rows = stored(docs.select("source", _place(seed).alias("place"), token_count(F.col("text")).alias("tokens")), "mix-tokens")
    block = F.shiftright("place", PLACE_BITS - BLOCK_BITS)
    blocks = stored(rows.groupBy("source", block.alias("block")).agg(F.sum("tokens").alias("tokens")), "mix-blocks")
    sizes = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    exponent = bisect_exponent(sizes, max_repeats, min_entropy)
    largest, = sizes.agg(F.max("tokens")).first()
    largest = float(largest or 1)
    flat = F.pow(F.col("tokens") / largest, F.lit(exponent))
    total = sizes.agg(F.sum(flat)).first()[0] or 1.0
    budget = float(budget) if budget is not None else largest * total
    weights = sizes.select("source", F.col("tokens").alias("source_tokens"), (flat / total).alias("weight"))
    # Rounding keeps a source that is used exactly once from losing its last document.
    passes = F.round(F.lit(budget) * F.col("weight") / F.col("source_tokens"), 9)
    plan = (weights.withColumn("passes", passes).withColumn("full", F.floor("passes"))
            .withColumn("rest", (F.col("passes") - F.col("full")) * F.col("source_tokens")))
    upto = F.sum("tokens").over(W.partitionBy("source").orderBy("block"))
    at_end = (blocks.withColumn("upto", upto).alias("b").join(plan.alias("p"), F.col("b.source").eqNullSafe(F.col("p.source")))
              .where("upto > rest").groupBy("b.source")
              .agg(F.min_by(F.struct("block", (F.col("rest") - F.col("upto") + F.col("b.tokens")).alias("left")), "block").alias("end"))
              .select("source", "end.*"))
    r, e = rows.withColumn("block", block).alias("r"), at_end.alias("e")
    last_block = r.join(e, F.col("r.source").eqNullSafe(F.col("e.source")) & (F.col("r.block") == F.col("e.block")))
    used = F.sum("r.tokens").over(W.partitionBy("r.source").orderBy("r.place"))
    cut = (last_block.select("r.source", "r.place", "left", used.alias("used")).where("used > left")
           .groupBy("source").agg(F.min("place").alias("cut")))
    p, c = plan.alias("p"), cut.alias("c")
    return stored(p.join(c, F.col("p.source").eqNullSafe(F.col("c.source")), "left")
                  .select("p.source", "source_tokens", "weight", "passes", "full", F.coalesce("cut", F.lit(0)).alias("cut")),
                  "mix-plan")


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """``docs`` repeated or thinned to the target mixture, with pass number and position.

    Each row appears ``full`` times, and once more if its place lies before the
    cut. ``mix_position`` runs from 0 to 1: reading in its order gives the
    target mixture in every stretch. A null source is a source of its own; null
    and empty texts count as one token; repeated rows share their fate. Needs
    doc_id, source and text; other columns pass through.
    """
    docs = docs.drop("mix_place", "mix_pass", "mix_position", "mix_weight")
    seed = options.get("seed", 0)
    d, p = docs.withColumn("mix_place", _place(seed)).alias("d"), mix_plan(docs, **options).alias("p")
    copies = F.col("p.full") + (F.col("d.mix_place") < F.col("p.cut")).cast("long")
    passed = (d.join(p, F.col("d.source").eqNullSafe(F.col("p.source")))
              .where(copies > 0).withColumn("mix_pass", F.explode(F.sequence(F.lit(1), copies.cast("int")))))
    position = (F.col("mix_pass") - 1 + F.col("mix_place") / float(1 << PLACE_BITS)) / F.col("p.passes")
    return passed.select("d.*", "mix_pass", position.alias("mix_position"), F.col("p.weight").alias("mix_weight")).drop("mix_place")
