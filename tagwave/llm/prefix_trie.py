"""The trie of conversation openings: which conversations share their first turns, and what sharing saves.

Conversations are sorted by their turns, so those with a common opening are
neighbours, and dealt out in shards. A shard's part of the trie is a sequence of
balanced parentheses, one pair per node in depth-first order. The closing
parenthesis of a node delimits its subtree; sums over a subtree are differences of
running sums. Only nodes on the paths of a shard's first and last conversation, its
spines, can go on in other shards. They are merged by name afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwave.llm.tables import stored
from tagwave.llm.textscan import mix

SHARD_TURNS = 1 << 19
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, words long, "
         "ends_sha256 string, name long, parent long, first_end long, ends string")


def gather_turns(conversations: DataFrame) -> DataFrame:
    """conv_id and its ``turns``, an array of role and text in the order of turn.

    Null turns come first, equal ones in the order of role and text. A null role or
    text is an empty one; rows without a conv_id are left out.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    turns = F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("known"), "turn", role, text)))
    return (conversations.where("conv_id is not null").groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")))


class Parentheses:
    """A balanced sequence of +1 and -1 with the least excess of blocks of 1, 2, 4, ... of them."""

    def __init__(self, steps: np.ndarray):
        self.opens = np.flatnonzero(steps > 0)
        self.excess = np.cumsum(steps)
        self.least = [self.excess]
        while len(self.least[-1]) > 1:
            level = self.least[-1]
            level = np.append(level, level[-1]) if len(level) % 2 else level
            self.least.append(level.reshape(-1, 2).min(1))

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """The closing parenthesis of each opening one: the next place with less excess."""
        goal, place = self.excess[at] - 1, at + 1
        level, which = np.zeros(len(at), np.int8), np.arange(len(at))
        for k, least in enumerate(self.least):  # climb to the first block after ``at`` that falls to the goal
            here = least[place[which]] <= goal[which]
            level[which[here]] = k
            which = which[~here]
            place[which] = (place[which] + 1) >> 1
        for k in range(len(self.least) - 1, 0, -1):  # and descend to the first place in it
            down = np.flatnonzero(level >= k)
            place[down] *= 2
            place[down] += self.least[k - 1][place[down]] > goal[down]
        return place


def _last_at(depth: np.ndarray, wanted: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The last node of each wanted depth among the first ``before`` nodes in depth-first order."""
    keys = np.sort(depth * (len(depth) + 1) + np.arange(len(depth)))
    return keys[np.searchsorted(keys, wanted * (len(depth) + 1) + before) - 1] % (len(depth) + 1)


def _shard_nodes(ids: np.ndarray, length: np.ndarray, turns: np.ndarray, words: np.ndarray) -> pa.RecordBatch:
    """The trie nodes of some conversations in sorted order; ``turns`` and ``words`` are those of all, one after the other."""
    n = len(ids)
    start = np.cumsum(length) - length
    conv = np.repeat(np.arange(n), length)
    place = np.arange(len(turns)) - start[conv]
    shared = np.zeros(n, np.int64)  # turns in common with the conversation before
    if len(turns):
        before = np.maximum(conv - 1, 0)
        equal = (conv > 0) & (place < length[before])
        equal[equal] = turns[equal] == turns[(start[before] + place)[equal]]
        some = length > 0
        shared[some] = np.minimum.reduceat(np.where(equal, length[conv], place), start[some])
    new = place >= shared[conv]

    opened, closed = length - shared, np.append(0, length[:-1]) - shared
    runs = np.concatenate(([1], np.stack((closed, opened), 1).ravel(), [length[-1] + 1]))
    signs = np.concatenate(([1], np.tile([-1, 1], n), [-1]))
    tree = Parentheses(np.repeat(signs, runs))
    opens = tree.opens
    close = tree.find_close(opens)
    size = (close - opens + 1) // 2
    node, depth = np.arange(len(opens)), tree.excess[opens] - 1

    reached = np.cumsum(closed + opened)  # the place in the sequence where each conversation is on its last turn
    first, last = np.searchsorted(reached, opens), np.searchsorted(reached, close)
    parent = _last_at(depth, depth - 1, node)
    parent[0] = 0
    node_words = np.append(0, words[new])
    saved = (last - first - 1) * node_words
    spine = (first == 0) | (last == n)

    def below(values: np.ndarray) -> np.ndarray:
        """Sums over subtrees; for a node on a spine only over what hangs on it, not over its neighbours on a spine."""
        total = np.concatenate(([0], np.cumsum(np.where(spine, 0, values))))
        sums = total[node + size] - total[node]
        inner = np.flatnonzero(spine & (node > 0))
        rest = sums.copy()
        np.subtract.at(rest, parent[inner], sums[inner])
        return np.where(spine, rest, sums)

    sums = np.concatenate(([0], mix(turns.view(np.uint64) ^ mix(place.astype(np.uint64) + np.uint64(1))))).cumsum(dtype=np.uint64)
    name = np.append(np.uint64(0), mix((sums[1:] - sums[start[conv]])[new])).view(np.int64)
    least = np.minimum.reduceat(np.append(ids, np.iinfo(np.int64).max), np.stack((first, last), 1).ravel())[::2]

    ends_at = _last_at(depth, length, np.cumsum(opened) + 1)
    bounds = np.flatnonzero(np.concatenate(([True], ends_at[1:] != ends_at[:-1], [True])))
    digest = np.full(len(node), hashlib.sha256(b"").hexdigest(), object)
    ends, first_end = np.full(len(node), None, object), np.zeros(len(node), np.int64)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        text = ",".join(map(str, ids[a:b].tolist()))
        if spine[ends_at[a]]:
            ends[ends_at[a]], first_end[ends_at[a]] = text, ids[a]
        else:
            digest[ends_at[a]] = hashlib.sha256(text.encode()).hexdigest()

    top = node == 0
    columns = [
        pa.array(least), pa.array(depth), pa.array(least[parent], mask=top), pa.array(last - first),
        pa.array(np.bincount(parent[1:][~spine[1:]], minlength=len(node))),
        pa.array(below((size == 1).astype(np.int64))), pa.array(below(saved)), pa.array(node_words.astype(np.int64)),
        pa.array(digest, pa.string()), pa.array(name, mask=~spine), pa.array(name[parent], mask=top | ~spine[parent]),
        pa.array(first_end), pa.array(ends, pa.string())]
    return pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in NODES.split(", ")])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, turns = [], 0
    for batch in batches:
        if len(batch):
            waiting.append(batch)
            turns += len(batch.column("turns").flatten())
        if turns >= SHARD_TURNS:
            yield _shard_of(waiting)
            waiting, turns = [], 0
    if waiting:
        yield _shard_of(waiting)


def _shard_of(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    def joined(column: str, get) -> np.ndarray:
        return np.concatenate([get(b.column(column)).to_numpy(zero_copy_only=False) for b in batches]).astype(np.int64)

    return _shard_nodes(joined("conv_id", lambda c: c), joined("turns", lambda c: c.value_lengths()),
                        joined("turns", lambda c: c.flatten()), joined("words", lambda c: c.flatten()))


def _subtree_sums(spines: pd.DataFrame) -> pd.DataFrame:
    """Complete the merged spine nodes, the deepest first: their sums so far hold only what hangs on them in the shards."""
    spines = spines.sort_values("depth").reset_index(drop=True)
    parent = pd.Index(spines["name"]).get_indexer(spines["parent"])
    parent[0] = -1
    children, leaves, saved = (spines[c].to_numpy(copy=True) for c in SUMS[1:])
    np.add.at(children, parent[1:], 1)
    leaves += children == 0
    saved += (spines["n_convs"].to_numpy() - 1) * spines["words"].to_numpy()
    level = np.searchsorted(spines["depth"].to_numpy(), np.arange(spines["depth"].max() + 2))
    for a, b in zip(level[-2:0:-1], level[:0:-1]):
        for values in (leaves, saved):
            np.add.at(values, parent[a:b], values[a:b])
    above = pd.Series(spines["conv_id"].to_numpy()[parent], dtype="Int64").where(parent >= 0)
    return spines.assign(n_children=children, n_leaves=leaves, saved_tokens=saved, parent_conv_id=above)[[
        "name", "conv_id", "depth", "parent_conv_id", *SUMS]]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each name's ``ends``, comma-joined; rows come sorted, and no more than one batch is held."""
    name, digest = None, None
    for batch in batches:
        done = []
        for key, ends in zip(batch.column("name").to_pylist(), batch.column("ends")):
            if key != name or digest is None:
                if digest is not None:
                    done.append((name, digest.hexdigest()))
                name, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ends.as_py().encode())
        yield _digest_rows(done)
    if digest is not None:
        yield _digest_rows([(name, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([n for n, _ in rows], pa.int64()), pa.array([d for _, d in rows], pa.string())], names=["name", "digest"])


def opening_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct opening of ``conversations`` (conv_id, turns as from ``gather_turns``).

    An opening is the first ``depth`` turns of a conversation; the root has none.
    conv_id is the smallest of the n_convs conversations that start so, parent_conv_id
    that of the opening without its last turn. n_children counts openings with one
    turn more, n_leaves those in the subtree that no conversation continues.
    saved_tokens is what is saved if each opening in the subtree is stored once: the
    words of its last text for all conversations but one. ends_sha256 is the digest of
    the conv_ids that end here, in ascending order. Turns are compared by 64-bit
    hashes. Conversations may have no turns; no conversations give no rows.
    """
    turns = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    words = F.transform("turns", lambda t: F.regexp_count(t["text"], F.lit(r"[^\x20\x09-\x0D]+")))
    sorted_convs = (conversations.select("conv_id", turns.alias("turns"), words.alias("words"))
                    .repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id"))
    nodes = stored(sorted_convs.mapInArrow(_shards, NODES), "trie-shards")

    partial = nodes.where("name is not null")
    merged = partial.groupBy("name").agg(
        F.coalesce(F.first("parent"), F.lit(0)).alias("parent"), F.first("depth").alias("depth"), F.first("words").alias("words"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in SUMS))
    # Two paths a shard, so few rows.
    spines = merged.groupBy().applyInPandas(_subtree_sums, ", ".join(
        ["name long", "conv_id long", "depth long", "parent_conv_id long", *(f"{c} long" for c in SUMS)]))
    spines = stored(spines, "trie-spines")
    ends = partial.where("ends is not null").select("name", "first_end", "ends").repartition("name").sortWithinPartitions("name", "first_end")
    digests = ends.mapInArrow(_digests, "name long, digest string")
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
    whole = (nodes.where("name is null").join(spines.select(F.col("name").alias("parent"), F.col("conv_id").alias("above")), "parent", "left")
             .withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id")))
    no_ends = F.lit(hashlib.sha256(b"").hexdigest())
    return whole.select(*columns).unionByName(
        spines.join(digests, "name", "left").withColumn("ends_sha256", F.coalesce("digest", no_ends)).select(*columns))
