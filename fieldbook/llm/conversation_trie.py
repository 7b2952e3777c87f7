"""The prefix trie of conversations, by vertical bitmaps.

Each distinct sequence of first turns is a node; the conversations that start with it are its
members.  A trie shows how much text repeats at the start of conversations, for example to pack
shared beginnings once or to reuse their attention states.

Conversations are sorted by id and cut into shards.  A shard numbers its conversations and
keeps one bitmap for each (position, turn) that several of them have.  Going down from the root, the
members of a child are its parent's members ANDed with the bitmap of the next turn; counts are
bit counts.  Nodes of different shards are the same if the 128-bit hashes of their turns agree.
A turn that very many conversations share is thus one row for each shard.

Turns are ordered by ``turn``, NULL first; turns with equal numbers are all kept, in an order that does
not depend on the input's.  A NULL role or text counts as empty.  Rows without conv_id belong to no
conversation, and a table without conversations has no nodes.  A task holds a few hundred bytes
for each turn of its shard, or of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.text_arrays import range_hash, running_hash
from fieldbook.session import cut_lineage

#: Turns in one shard, on average.
SHARD_TURNS = 1 << 15

LOCAL = "shard bigint, place bigint, parent bigint, size bigint, low bigint, high bigint, depth bigint, n bigint, conv_id bigint, bytes bigint, ends string"
SUMS = "low bigint, high bigint, parent_conv_id bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"


def bitmap(members: np.ndarray, size: int) -> int:
    bits = np.zeros(size, dtype=bool)
    bits[members] = True
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def members_of(bits: int) -> np.ndarray:
    data = np.frombuffer(bits.to_bytes(-(-bits.bit_length() // 8), "little"), dtype=np.uint8)
    return np.flatnonzero(np.unpackbits(data, bitorder="little"))


def shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trie of one shard, parents before children; each subtree is a run of ``size`` places.

    Takes rows sorted by conversation and turn.  A row without a turn's hash only names a conversation.
    """
    rows = [b for b in batches if b.num_rows]
    if not rows:
        return
    table = pa.Table.from_batches(rows)
    ids = np.unique(table["conv_id"].to_numpy())
    table = table.filter(pc.is_valid(table["low"]))
    low, high, size = (table[c].to_numpy() for c in ("low", "high", "bytes"))
    who = np.searchsorted(ids, table["conv_id"].to_numpy())
    starts = np.searchsorted(who, np.arange(len(ids) + 1))
    position = np.arange(len(who)) - starts[who]
    order = np.lexsort((high, low, position))
    new = np.append(True, np.any([np.diff(x[order]) != 0 for x in (position, low, high)], axis=0))[: len(who)]
    edges = np.append(np.flatnonzero(new), len(who))
    turn = np.empty(len(who), dtype=np.int64)
    turn[order] = np.cumsum(new) - 1
    shared = {int(g): bitmap(who[order[edges[g] : edges[g + 1]]], len(ids)) for g in np.flatnonzero(np.diff(edges) > 1)}
    lengths = np.diff(starts)
    ended = {int(n): bitmap(np.flatnonzero(lengths == n), len(ids)) for n in np.unique(lengths)}

    first, depths, counts, parents, ends = [], [], [], [], []
    turns, begin = turn.tolist(), starts.tolist()
    todo = [((1 << len(ids)) - 1, 0, -1)]
    while todo:
        members, depth, parent = todo.pop()
        here = len(first)
        first.append((members & -members).bit_length() - 1)
        depths.append(depth)
        counts.append(members.bit_count())
        parents.append(parent)
        over = members & ended.get(depth, 0)
        ends.append(",".join(map(str, ids[members_of(over)].tolist())) if over else None)
        rest = members ^ over
        while rest:
            one = rest & -rest
            child = rest & shared.get(turns[begin[one.bit_length() - 1] + depth], one)
            todo.append((child, depth + 1, here))
            rest ^= child
    sizes = [1] * len(first)
    for place in range(len(first) - 1, 0, -1):
        sizes[parents[place]] += sizes[place]

    first, depths = np.array(first), np.array(depths)
    deep = depths > 0
    last = (starts[first] + depths)[deep]
    hashes = np.zeros((2, len(first)), dtype=np.uint64)
    for lane, value in zip(hashes, (low, high)):
        lane[deep] = range_hash(running_hash(value.view(np.uint64)), starts[first[deep]], last)
    texts = np.zeros(len(first), dtype=np.int64)
    texts[deep] = size[last - 1]
    shard = np.full(len(first), ids[0])
    columns = [shard, np.arange(len(first)), parents, sizes, *hashes.view(np.int64), depths, counts, ids[first], texts]
    yield from pa.table([*map(pa.array, columns), pa.array(ends, pa.string())], names=[c.split()[0] for c in LOCAL.split(", ")]).to_batches(1 << 14)


def subtree_sums(table: pa.Table) -> pa.Table:
    """What one shard adds to each of its nodes' children, leaves and saved bytes.

    A node is counted in the shard of its smallest conversation, ``owner``, and nowhere else.
    """
    table = table.sort_by("place")
    place, parent, size, count, owner, texts = (table[c].to_numpy() for c in ("place", "parent", "size", "n", "owner", "bytes"))
    own = table["conv_id"].to_numpy() == owner
    inside = lambda values: np.diff(np.cumsum(np.append(0, values))[np.stack([place, place + size])], axis=0)[0]
    return pa.table(
        {
            "low": table["low"],
            "high": table["high"],
            "parent_conv_id": pa.array(owner[parent], mask=parent < 0),
            "n_children": np.bincount(parent[1:][own[1:]], minlength=len(place)),
            "n_leaves": inside(own & table["leaf"].to_numpy()),
            "saved_tokens": inside(count * texts - own * texts),
        }
    )


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ``ends``; its rows follow each other and may be any number."""
    key = digest = None
    for batch in batches:
        found = []
        for low, high, ends in zip(*(batch[c].to_pylist() for c in ("low", "high", "ends"))):
            if (low, high) == key:
                digest.update(b",")
            else:
                if key:
                    found.append((*key, digest.hexdigest()))
                key, digest = (low, high), hashlib.sha256()
            digest.update(ends.encode())
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))) or [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.string())], names=["low", "high", "ends_sha256"])
    if key:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*key, digest.hexdigest())], names=["low", "high", "ends_sha256"])


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each node of the trie of ``turns`` (conv_id, turn, role, text).

    ``ids`` (conv_id) adds conversations without turns.  Columns: conv_id, the smallest member; depth, the
    number of turns; parent_conv_id, the parent's conv_id; n_convs, the members; n_children; n_leaves, the
    childless nodes in its subtree, itself included; saved_tokens, the UTF-8 bytes that its subtree
    saves if each node's last text is stored once; ends_sha256, the SHA-256 of the ids of the
    members that end there, ascending and joined by commas.  (conv_id, depth) is unique.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    conversation = F.col("conv_id").cast("bigint").alias("conv_id")
    rows = turns.select(conversation, "turn", F.xxhash64(role, text).alias("low"), F.xxhash64(F.lit("high"), role, text).alias("high"), F.octet_length(text).cast("bigint").alias("bytes"))
    if ids is not None:
        rows = rows.unionByName(ids.select(conversation), allowMissingColumns=True)
    rows = cut_lineage(rows.where("conv_id is not null"), "turns")
    shards = 1 + rows.count() // shard_turns
    local = rows.repartitionByRange(shards, "conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "low", "high")
    local = cut_lineage(local.select("conv_id", "low", "high", "bytes").mapInArrow(shard_nodes, LOCAL), "shard-nodes")

    nodes = local.groupBy("low", "high").agg(F.min("conv_id").alias("owner"), F.min("depth").alias("depth"), F.sum("n").alias("n_convs"), (F.max("size") == 1).alias("leaf"))
    nodes = cut_lineage(nodes, "nodes")
    summed = local.drop("ends").join(nodes.select("low", "high", "owner", "leaf"), ["low", "high"]).groupBy("shard").applyInArrow(subtree_sums, SUMS)
    summed = summed.groupBy("low", "high").agg(F.max("parent_conv_id").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    ends = local.where("ends is not null").select("low", "high", "shard", "ends").repartition("low", "high").sortWithinPartitions("low", "high", "shard")
    ends = ends.mapInArrow(digests, "low bigint, high bigint, ends_sha256 string")
    return (
        nodes.join(summed, ["low", "high"])
        .join(ends, ["low", "high"], "left")
        .select("owner", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
        .withColumnRenamed("owner", "conv_id")
    )
