"""Group spelling variants of words: those that differ by one letter, led by the commonest.

Near words are found in tries of letter counts. A trie arranges words by how many
letters of each group they have, one group after the other. The search for a word
descends with a budget of one letter too many and one too few, and meets only
words whose letters could be made equal by one edit; these are then compared.

One edit leaves the first or the second half of a word as it is. So there is a trie
per half and length, over the letters of the other half, and Spark deals them out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwave.llm.tables import stored

WORD = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTER_GROUPS = 16
TRIE_WORDS = 1 << 18
BLOCK_PAIRS = 1 << 20
TRIE = "half long, side int, length int, word string, n long"


def count_words(docs: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """word and its number n of occurrences in all texts, for words of so many letters and occurrences.

    Words are runs of Latin letters; A to Z count as lower case. Null texts have none.
    """
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"{WORD}{{{least_length},}}"), 0)).alias("word"))
    counts = words.groupBy("word").count().groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("count").alias("n"))
    return counts.where(F.col("n") >= least_count)


def _halves(words: DataFrame) -> DataFrame:
    """Each word in the tries of its halves, for partners of its own ``length`` and for those one letter shorter.

    Side 0 has equal first halves, side 1 equal second halves.
    """
    length = F.length("word")
    per_length = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("length"))
    first = F.floor(F.col("length") / 2).cast("int")
    half = F.array(F.struct(F.lit(0).alias("side"), F.substring("word", F.lit(1), first).alias("half")),
                   F.struct(F.lit(1).alias("side"), F.expr("right(word, length - cast(floor(length / 2) as int))").alias("half")))
    return (per_length.withColumn("first", first).select("word", "n", "length", F.explode(half).alias("key"))
            .select(F.xxhash64("length", "key.side", "key.half").alias("half"), "key.side", "length", "word", "n"))


def _letter_counts(rows: pa.RecordBatch) -> np.ndarray:
    """Per row the number of letters of each group, in the half that its trie leaves open."""
    letters = np.frombuffer("".join(rows.column("word").to_pylist()).encode("utf-32-le"), np.uint32)
    size = pc.utf8_length(rows.column("word")).to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(letters)) - (np.cumsum(size) - size)[row]
    length, side = rows.column("length").to_numpy(), rows.column("side").to_numpy()
    first = length // 2
    open_half = np.where(side[row] == 0, place >= first[row], place < (size - length + first)[row])
    counts = np.bincount(row[open_half] * LETTER_GROUPS + letters[open_half] % LETTER_GROUPS, minlength=len(size) * LETTER_GROUPS)
    return counts.reshape(len(size), LETTER_GROUPS)


def _candidates(rows: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one trie whose letters differ by one edit at most: a word of the trie's length, and any other."""
    counts = _letter_counts(rows)
    base = int(counts.max(initial=0)) + 3
    node = np.unique(rows.column("half").to_numpy(), return_inverse=True)[1].astype(np.int64)
    roots, levels = node, []
    for group in range(LETTER_GROUPS):  # the children of each level's nodes, by node and count
        children, node = np.unique(node * base + counts[:, group] + 1, return_inverse=True)
        levels.append(children)
    leaf_rows = np.argsort(node, kind="stable")
    leaf_start = np.searchsorted(node[leaf_rows], np.arange(len(levels[-1]) + 1))

    asking = np.flatnonzero(pc.utf8_length(rows.column("word")).to_numpy() == rows.column("length").to_numpy())
    for block in np.array_split(asking, len(asking) // (TRIE_WORDS // 8) + 1):
        word, at = block, roots[block]
        more, less = (np.ones(len(block), np.int8) for _ in range(2))
        for group, children in enumerate(levels):
            found = []
            for change in (0, 1, -1):
                may = np.flatnonzero(more > 0) if change == 1 else np.flatnonzero(less > 0) if change == -1 else slice(None)
                key = at[may] * base + counts[word[may], group] + 1 + change
                child = np.minimum(np.searchsorted(children, key), len(children) - 1)
                hit = children[child] == key
                found.append((word[may][hit], child[hit], more[may][hit] - (change == 1), less[may][hit] - (change == -1)))
            word, at, more, less = (np.concatenate(parts) for parts in zip(*found))
        many = leaf_start[at + 1] - leaf_start[at]
        upto = np.cumsum(many)
        first = 0
        while first < len(word):
            last = max(first + 1, int(np.searchsorted(upto, upto[first] - many[first] + BLOCK_PAIRS, "right")))
            n = many[first:last]
            start = np.cumsum(n) - n
            other = leaf_rows[np.repeat(leaf_start[at[first:last]] - start, n) + np.arange(n.sum())]
            one = np.repeat(word[first:last], n)
            yield one[one != other], other[one != other]
            first = last


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search tries, several at a time; rows come sorted by trie."""
    waiting: list[pa.RecordBatch] = []

    def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = table.combine_chunks().to_batches()[0]
        for one, other in _candidates(rows):
            a, b = rows.take(pa.array(one)), rows.take(pa.array(other))
            yield pa.RecordBatch.from_arrays(
                [a.column("side"), a.column("length"), *(x.column(c) for x in (a, b) for c in ("word", "n"))],
                names=["side", "length", "word", "n", "near", "near_n"])

    for batch in batches:
        if not len(batch):
            continue
        waiting.append(batch)
        if sum(len(b) for b in waiting) >= TRIE_WORDS:
            table = pa.Table.from_batches(waiting)
            last = table.column("half")[-1].as_py()
            cut = pc.index(table.column("half"), last).as_py()
            if cut:
                yield from pairs(table.slice(0, cut))
                waiting = table.slice(cut).to_batches()
    if waiting:
        yield from pairs(pa.Table.from_batches(waiting))


def near_words(words: DataFrame) -> DataFrame:
    """Each ordered pair word, near of ``words`` (word, n) that differ by one letter put in, left out or replaced, with near_n."""
    tries = _halves(words).repartition("half").sortWithinPartitions("half")
    found = tries.mapInArrow(_search, "side int, length int, word string, n long, near string, near_n long")
    first = F.floor(F.col("length") / 2).cast("int")
    # A pair with both halves in common counts on side 0 only.
    again = (F.col("side") == 1) & (F.substring("word", F.lit(1), first) == F.substring("near", F.lit(1), first))
    found = found.where(~again & (F.levenshtein("word", "near", 1) == 1))
    longer = F.length("near") > F.col("length")
    return found.select(F.explode(F.when(longer, F.array(F.struct("word", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
        .otherwise(F.array(F.struct("word", "near", "near_n")))).alias("pair")).select("pair.*")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Per word of ``words`` (word, n): form, root, n, n_near and form_n.

    ``form`` is the commonest near word, the first in code-point order of equally
    common ones, if it is ``ratio`` times as common as the word; else null. ``root``
    is the word at the end of the chain of forms, or the word itself. ``n_near``
    counts the near words, ``form_n`` is the form's count. Words are unique; null
    words and counts are left out, and so are other columns.
    """
    if ratio < 2:
        raise ValueError("forms must be commoner than their variants")
    words = words.where("word is not null and n is not null").select("word", F.col("n").cast("long"))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    led = F.col("form_n") >= ratio * F.col("n")
    judged = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(led, F.col("form")).alias("form"), F.when(led, F.col("form_n")).alias("form_n")), "spelling-forms")
    roots = judged.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # every round doubles the steps taken; counts grow by ``ratio`` a step, so chains are short
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                       "spelling-roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return (judged.join(roots.select("word", "root"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
