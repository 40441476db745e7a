"""The prefix tree of a set of conversations: which openings they share, and what reusing them saves.

Each distinct turn is a digest and each conversation the string of its turns'
digests.  Conversations are dealt out in ranges of these strings, so all that
start alike are neighbours.  A task turns them into padded matrices of turn
ids, block by block.  Sorted like that, a node of depth d begins where a row
differs from the one above in any of its first d columns, and one reduceat
over these beginnings gives the figures of all nodes of that depth.

Only nodes that reach over the edge of a block are combined afterwards.
Texts are never shuffled, and a group of equal conversations can spread over
any number of ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nfaudit.storage import checkpointed

#: Bytes of a turn's digest.
TURN = 16
#: Cells of a block's matrix; a conversation with more turns is a block of its own.
CELLS = 1 << 19
SALTS = 16
_EMPTY = hashlib.sha256(b"").hexdigest()

NODES = pa.schema([
    ("key", pa.binary()), ("parent_key", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("ends", pa.string()), ("block", pa.int64()),
])
NODE_TYPES = (
    "key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends string, block long"
)


class Row(NamedTuple):
    conv_id: int
    path: bytes
    sizes: list[int]


def sequences(turns: DataFrame) -> DataFrame:
    """(conv_id, path, sizes): each conversation's turn digests as one binary string, and the bytes of its texts."""
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.when(F.col("place").isNotNull(), F.struct("place", digest.alias("digest"), F.octet_length(text).cast("long").alias("size")))
    ordered = (
        turns.where("conv_id is not null").select("conv_id", turn.alias("turn"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )
    return ordered.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes"))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two sequences have in common from the start."""
    size = min(len(a), len(b))
    x, y = (np.frombuffer(p, dtype=np.uint8, count=size) for p in (a, b))
    different = np.flatnonzero(x != y)
    return int(different[0] if len(different) else size) // TURN


def prefix_keys(path: bytes) -> list[bytes]:
    """One digest for each depth from the root down to the whole sequence."""
    digest = hashlib.md5()
    keys = [digest.digest()]
    for place in range(0, len(path), TURN):
        digest.update(path[place:place + TURN])
        keys.append(digest.digest())
    return keys


def _blocks(batches: Iterator[pa.RecordBatch], cells: int) -> Iterator[list[Row]]:
    """Neighbouring rows whose padded matrix has at most ``cells`` cells."""
    block, width = [], 1
    for batch in batches:
        for values in zip(*(batch.column(n) for n in Row._fields)):
            row = Row(*(v.as_py() for v in values))
            wider = max(width, len(row.sizes))
            if block and wider * (len(block) + 1) > cells:
                yield block
                block, wider = [], max(1, len(row.sizes))
            block.append(row)
            width = wider
    if block:
        yield block


def _matrices(rows: list[Row]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Turn ids and text bytes, one row per conversation and padded with 0, and the conversations' lengths."""
    lengths = np.array([len(r.sizes) for r in rows])
    filled = np.arange(max(1, lengths.max())) < lengths[:, None]
    turns = np.frombuffer(b"".join(r.path for r in rows), dtype=np.uint64).reshape(-1, 2)
    order = np.lexsort((turns[:, 1], turns[:, 0]))
    new = np.ones(len(turns), dtype=np.int64)
    new[1:] = (turns[order[1:]] != turns[order[:-1]]).any(axis=1)
    ids, sizes = np.zeros(filled.shape, dtype=np.int64), np.zeros(filled.shape, dtype=np.int64)
    numbered = np.empty(len(turns), dtype=np.int64)
    numbered[order] = np.cumsum(new)
    ids[filled] = numbered
    sizes[filled] = np.fromiter((s for r in rows for s in r.sizes), dtype=np.int64, count=len(turns))
    return ids, sizes, lengths


def _nodes(rows: list[Row], above: bytes | None, below: bytes | None, number: int) -> pa.RecordBatch:
    """The nodes of one block, given the sequences next to it (None at the edge of a range).

    Nodes that a neighbour may share get a key, to be combined by; their
    ``ends`` lists conversations instead of being a digest.
    """
    ids, sizes, lengths = _matrices(rows)
    count, width = ids.shape
    convs = np.array([r.conv_id for r in rows], dtype=np.int64)
    first, last = rows[0].path, rows[-1].path
    up, down = (None if other is None else shared_turns(own, other) for own, other in ((first, above), (last, below)))

    # begins[i, d]: row i is the first one, over all blocks of the range, of its node of depth d.
    begins = np.zeros((count, width + 1), dtype=bool)
    begins[1:, 1:] = np.logical_or.accumulate(ids[1:] != ids[:-1], axis=1)
    begins[0] = np.arange(width + 1) > (-1 if up is None else up)
    begins &= np.arange(width + 1) <= lengths[:, None]
    # A row ends in a leaf if the next one neither repeats nor continues it.
    same = np.logical_and.accumulate(ids[1:] == ids[:-1], axis=1)
    shared = np.minimum(same.sum(axis=1), lengths[:-1])
    leaf = np.append(shared < lengths[:-1], down is None or down < lengths[-1]).astype(np.int64)

    from_here = lambda cells: np.cumsum(cells[:, ::-1], axis=1)[:, ::-1]
    repeated = from_here(np.where(begins[:, 1:], 0, sizes))
    keys = {0: prefix_keys(first), count - 1: prefix_keys(last)}
    reach = {0: len(keys[0]) - 1 if up is None else up, count - 1: len(keys[count - 1]) - 1 if down is None else down}
    if count == 1:
        reach = {0: max(len(keys[0]) - 1 if n is None else n for n in (up, down))}

    columns = {name: [] for name in NODES.names}
    parents = parent_keys = None
    for depth in range(width + 1):
        members = np.flatnonzero(lengths >= depth)
        if not len(members):
            break
        own = begins[members, depth].copy()
        own[0] = True
        starts = np.flatnonzero(own)
        top = members[starts]
        total = lambda values: np.add.reduceat(values[members], starts)
        n = np.diff(np.append(starts, len(members)))
        smallest = np.minimum.reduceat(convs[members], starts)
        key = [None] * len(top)
        for row, node in ((0, 0), (count - 1, -1)):
            inside = top[node] == 0 if row == 0 else top[node] + n[node] == count
            if inside and depth <= reach[row]:
                key[node] = keys[row][depth]
        finished = total((lengths == depth).astype(np.int64))
        for i in range(len(top)):
            ids_here = ",".join(map(str, convs[top[i]:top[i] + finished[i]]))
            columns["ends"].append(ids_here if key[i] else hashlib.sha256(ids_here.encode()).hexdigest() if ids_here else _EMPTY)
        columns["key"] += key
        columns["parent_key"] += [parent_keys[r] for r in top] if depth else [None]
        columns["parent_conv_id"] += [int(parents[r]) for r in top] if depth else [None]
        columns["depth"] += [depth] * len(top)
        columns["conv_id"].append(smallest)
        columns["n_convs"].append(n)
        columns["n_children"].append(total(begins[:, depth + 1].astype(np.int64)) if depth < width else np.zeros_like(n))
        columns["n_leaves"].append(total(leaf))
        columns["saved_tokens"].append(total(repeated[:, max(depth - 1, 0)]))
        parents, parent_keys = np.zeros(count, dtype=np.int64), np.full(count, None, dtype=object)
        parents[members] = np.repeat(smallest, n)
        for node in {0, len(top) - 1}:
            parent_keys[top[node]:top[node] + n[node]] = key[node]
    columns["block"] = [number] * len(columns["depth"])
    for name in ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"):
        columns[name] = np.concatenate(columns[name])
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], type=f.type) for f in NODES], schema=NODES)


def _range_nodes(batches: Iterator[pa.RecordBatch], cells: int) -> Iterator[pa.RecordBatch]:
    above = held = None
    number = 0
    for block in _blocks(batches, cells):
        if held:
            yield _nodes(held, above, block[0].path, number)
            above, number = held[-1].path, number + 1
        held = block
    if held:
        yield _nodes(held, above, None, number)


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What two neighbouring ranges both counted of the nodes that they share, with the sign turned."""
    for batch in batches:
        out = []
        for previous, path, sizes in zip(*(batch.column(n).to_pylist() for n in ("previous", "path", "sizes"))):
            shared, keys = shared_turns(previous, path), prefix_keys(path)
            saved = np.append(np.cumsum(sizes[:shared][::-1], dtype=np.int64)[::-1], 0)
            leaf = -int(len(previous) == shared * TURN)
            out += [
                (keys[d], keys[d - 1] if d else None, d, None, None, 0, -int(d < shared), leaf, int(saved[max(d - 1, 0)]), "", 0)
                for d in range(shared + 1)
            ]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], type=f.type) for i, f in enumerate(NODES)], schema=NODES)


def _ends_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per key over its lists, which arrive one after another."""
    schema = pa.schema([("key", pa.binary()), ("digest", pa.string())])
    current = digest = None
    for batch in batches:
        done = []
        for key, ends in zip(batch.column("key").to_pylist(), batch.column("ends")):
            if key != current:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ends.as_py().encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], type=f.type) for i, f in enumerate(schema)], schema=schema)
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], schema=schema)


def prefix_trie(turns: DataFrame, cells: int = CELLS) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, place, role, text).

    A node of depth d is a distinct sequence of first d turns; a turn is its
    role and text, null being empty.  A row without a ``place`` only says that
    its conversation exists, so a conversation can have no turns.  Turns with
    the same place all count, in a fixed order.  Rows without a conv_id
    belong to no conversation.  A table without conversations has no nodes.
    Other columns are not read.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` and ``saved_tokens`` (both
    over the node's subtree; the latter is the bytes of text that need no
    second reading) and ``ends_sha256``, a digest of the members that end here.
    A conversation's digests, 16 bytes a turn, must fit into a task.
    """
    ordered = (
        sequences(turns).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
        .withColumn("range", F.spark_partition_id())
    )
    ordered = checkpointed(ordered)
    parts = checkpointed(
        ordered.mapInArrow(lambda batches: _range_nodes(batches, cells), NODE_TYPES).withColumn("range", F.spark_partition_id())
    )

    # One row per range.
    edges = ordered.groupBy("range").agg(F.min(F.struct("path", "sizes")).alias("first"), F.max("path").alias("last"))
    neighbours = edges.select(F.lag("last").over(Window.orderBy("range")).alias("previous"), "first.path", "first.sizes").where("previous is not null")
    shared = parts.where("key is not null")
    ends = (
        shared.where("ends <> ''").select("key", "range", "block", "ends")
        .repartition("key").sortWithinPartitions("key", "range", "block").mapInArrow(_ends_digests, "key binary, digest string")
    )
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    combined = (
        shared.drop("range").unionByName(neighbours.mapInArrow(_corrections, NODE_TYPES))
        .groupBy("key").agg(F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums)
        .join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("digest", F.lit(_EMPTY)))
    )
    combined = checkpointed(combined)
    figures = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    single = parts.where("key is null").withColumnRenamed("ends", "ends_sha256")
    orphans = single.where("parent_key is not null").select("parent_key", *(c for c in figures if c != "parent_conv_id")).unionByName(
        combined.where("depth > 0").select("parent_key", *(c for c in figures if c != "parent_conv_id"))
    )
    # A shared node can have very many children, so its few columns are repeated for each salt.
    parents = combined.select(
        F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"),
    )
    found = orphans.withColumn("salt", F.pmod("conv_id", F.lit(SALTS)).cast("int")).join(parents, ["parent_key", "salt"])
    root = combined.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return single.where("parent_key is null").select(figures).unionByName(found.select(figures)).unionByName(root.select(figures))
