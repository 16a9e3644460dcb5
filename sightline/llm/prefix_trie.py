"""Trie of the beginnings that conversations share.

A node is a sequence of first turns, and its subtree holds all conversations that
start with them.  Distinct conversations are sorted into shards by their path, the
digests of their turns end to end, so most subtrees lie within one shard and are
finished there.  Only the beginnings of the paths at the borders can reach into
other shards.  This skeleton is sent to all tasks; each shard hands in its share of
the skeleton's nodes, and the shares are summed.

A node needs no name of its own: it is the first ``depth`` turns of ``conv_id``, the
smallest of its conversations.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.ordered_digests import ordered_digests
from sightline.llm.stored import stored

#: Turns of distinct conversations in a shard, on average.
SHARD_TURNS = 200_000
#: Ids that are joined to one text before they are hashed.
IDS_AT_ONCE = 1 << 16
#: Bytes of a turn in a path: a digest and the length of its text.
TURN_BYTES = 20

_MEASURES = "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_NODE = f"conv_id long, depth long, parent_conv_id long, {_MEASURES}, border long, parent_border long, size long"


@dataclass(slots=True)
class _Node:
    """A node while its conversations pass by; ``border`` is its number in the skeleton, or None."""

    depth: int
    parent: _Node | None
    border: int | None
    size: int
    conv: int | None = None
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None

    def close(self) -> None:
        """Pass the finished node on to its parent; nodes of the skeleton are finished later."""
        up = self.parent
        if self.border is None:
            self.leaves = self.leaves or 1
            self.saved += (self.convs - 1) * self.size
        if up:
            up.convs += self.convs
            up.conv = self.conv if up.conv is None else min(up.conv, self.conv)
            if self.border is None:
                up.children += 1
                up.leaves += self.leaves
                up.saved += self.saved


def common_turns(a: bytes, b: bytes) -> int:
    """Number of first turns that two paths share."""
    n = min(len(a), len(b)) // TURN_BYTES
    if a[:n * TURN_BYTES] == b[:n * TURN_BYTES]:
        return n
    turn = 0
    while a[turn * TURN_BYTES:(turn + 1) * TURN_BYTES] == b[turn * TURN_BYTES:(turn + 1) * TURN_BYTES]:
        turn += 1
    return turn


def border_of(borders: list[bytes], start: bytes) -> int:
    """The first border path that begins with ``start``: with the depth, it names a node of the skeleton."""
    return bisect_left(borders, start)


def shard_nodes(paths: list[bytes], times: list[int], convs: list[int], ends: list[str], borders: list[bytes]) -> list[_Node]:
    """All nodes of the sorted, distinct paths of a shard."""
    # Of all borders, those next to the shard share the longest beginnings with its paths.
    at = bisect_left(borders, paths[0])
    near = borders[max(at - 1, 0):at + 1] + borders[bisect_right(borders, paths[-1]):][:1]
    root = _Node(0, None, 0, 0)
    nodes, open_, before = [root], [root], b""
    for path, n, conv, end in zip(paths, times, convs, ends):
        shared = common_turns(before, path)
        while len(open_) > shared + 1:
            open_.pop().close()
        skeleton = max((common_turns(path, b) for b in near), default=0)
        for depth in range(shared + 1, len(path) // TURN_BYTES + 1):
            stop = depth * TURN_BYTES
            border = border_of(borders, path[:stop]) if depth <= skeleton else None
            node = _Node(depth, open_[-1], border, int.from_bytes(path[stop - 4:stop]))
            nodes.append(node)
            open_.append(node)
        last = open_[-1]
        last.convs += n
        last.conv = conv if last.conv is None else min(last.conv, conv)
        last.ends = end
        before = path
    while open_:
        open_.pop().close()
    return nodes


def _table(nodes: list[_Node]) -> pa.Table:
    up = [n.parent for n in nodes]
    columns = {
        "conv_id": [n.conv for n in nodes], "depth": [n.depth for n in nodes], "parent_conv_id": [p and p.conv for p in up],
        "n_convs": [n.convs for n in nodes], "n_children": [n.children for n in nodes], "n_leaves": [n.leaves for n in nodes],
        "saved_tokens": [n.saved for n in nodes], "ends_sha256": [n.ends for n in nodes], "border": [n.border for n in nodes],
        "parent_border": [p and p.border for p in up], "size": [n.size for n in nodes]}
    return pa.table({name: pa.array(values, pa.string() if name == "ends_sha256" else pa.int64()) for name, values in columns.items()})


def join_skeleton(rows: list[dict], borders: list[bytes]) -> list[_Node]:
    """Finish the skeleton's nodes from the summed shares of all shards."""
    nodes = {(r["border"], r["depth"]): _Node(r["depth"], None, r["border"], r["size"], r["conv_id"], r["n_convs"], r["n_children"],
                                              r["n_leaves"], r["saved_tokens"], r["ends_sha256"]) for r in rows}
    for (border, depth), node in sorted(nodes.items(), key=lambda item: -item[0][1]):
        node.leaves = node.leaves or 1
        node.saved += (node.convs - 1) * node.size
        if depth:
            up = node.parent = nodes[border_of(borders, borders[border][:(depth - 1) * TURN_BYTES]), depth - 1]
            up.children += 1
            up.leaves += node.leaves
            up.saved += node.saved
    return list(nodes.values())


def conversation_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path) of every conversation: a digest and a length for each turn, in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    size = F.char_length(text)
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct("turn", role.alias("role"), F.concat(digest, F.lpad(F.hex(size), 8, "0")).alias("key"))
    return (turns.filter("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: t["key"]), "")).alias("path")))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Returns per node: conv_id, its smallest conversation; depth, its number of turns (0:
    the root, which has all conversations); parent_conv_id (root: null); n_convs;
    n_children; n_leaves, the nodes without children in its subtree, itself included;
    saved_tokens, the characters that its subtree spares by storing each turn once; and
    ends_sha256, a fingerprint of the ids, ascending and joined by commas, of the
    conversations that end in the node.

    Turns are ordered by ``turn``, null first, then by role and content.  A null role or
    text counts as empty.  Rows without conv_id belong to no conversation.  ``ids``
    may name further conversations by conv_id, which have no turns.  No conversations
    give no rows.  A conversation takes 20 bytes a turn, in one row.
    """
    spark = turns.sparkSession
    convs = conversation_paths(turns)
    if ids is not None:
        bare = ids.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id is not null").distinct()
        convs = bare.join(convs, "conv_id", "full_outer").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))
    # Copies of one conversation are counted before they meet, and their ids come in runs.
    runs = stored(convs.groupBy("path", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("run"))
                  .agg(F.count("*").alias("times"), F.min("conv_id").alias("conv_id"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")),
                  "conversation-paths")
    distinct = runs.groupBy("path").agg(F.sum("times").alias("times"), F.min("conv_id").alias("conv_id"), F.sum(F.length("path")).alias("bytes"))
    distinct = distinct.join(ordered_digests(runs, "path", ["run"], "ids", ","), "path").select("path", "times", "conv_id", "digest")
    total = runs.agg(F.sum(F.length("path") + TURN_BYTES)).first()[0] or 0
    shards = 1 + total // (TURN_BYTES * shard_turns)
    sharded = stored(distinct.repartitionByRange(shards, "path").withColumn("shard", F.spark_partition_id()), "conversation-shards")
    firsts = sorted(bytes(r[0]) for r in sharded.groupBy("shard").agg(F.min("path")).select("min(path)").collect())
    shared = spark.sparkContext.broadcast(firsts[1:])

    def finish(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("path")
        return _table(shard_nodes(*(shard.column(c).to_pylist() for c in ("path", "times", "conv_id", "digest")), shared.value))

    nodes = stored(sharded.groupBy("shard").applyInArrow(finish, _NODE), "trie-nodes")

    def combine(batches):
        rows = [row for batch in batches for row in batch.to_pylist()]
        yield from _table(join_skeleton(rows, shared.value)).to_batches()

    # The skeleton has at most one node for each turn of a border path, whatever the number of conversations.
    shares = (nodes.filter("border is not null").groupBy("border", "depth")
              .agg(F.min("conv_id").alias("conv_id"), F.max("size").alias("size"), F.max("ends_sha256").alias("ends_sha256"),
                   *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]))
    skeleton = stored(shares.coalesce(1).mapInArrow(combine, _NODE), "trie-skeleton")
    above = skeleton.select(F.col("border").alias("parent_border"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    local = (nodes.filter("border is null").join(above, ["parent_border", "depth"], "left")
             .withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")]
    return local.select(*columns).union(skeleton.select(*columns))
