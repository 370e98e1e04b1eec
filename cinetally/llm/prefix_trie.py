"""The trie of conversations that begin alike.

Two conversations share a node for each number of turns that they have in common from the start.
Training on a shared beginning once instead of for each conversation saves its tokens; the trie says
how much, and where conversations branch.

Each turn gets an id of fixed width, written with its most significant byte first, and the ids of a
conversation in a row are its key. Keys are range-partitioned, so every subtree is one run of sorted
rows, and a beginning that a third of all conversations share is spread over many tasks. A task puts
a batch of keys into an adaptive radix tree:

* a stretch of bytes without a branch is one step (path compression);
* a branching keeps a short list of bytes, and a table of 256 once it has many;
* only depths where a turn ends give a node.

A node that the neighbouring rows before or after the batch also belong to is counted in parts,
which are added up; for each batch these are just the nodes along its two edges. All counts are made
to be added: a node is opened in the batch that holds its first row and ends as a leaf in the one that
holds its last.

Defined results for odd rows: null roles and texts count as empty; turns with equal places stand in
the order of their role, length and text; turns without a conversation id belong to none and are left
out; conversations that repeat an id merge their turns; without conversations there is no node. Turn
ids are 64-bit hashes: two different turns after the same
beginning are mistaken for each other with a probability of 2^-64.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinetally.session import materialize

TURN_BYTES = 8
#: Children in a list before a node gets a table.
LISTED = 48
NODE = pa.schema(
    [
        ("node", pa.binary()),
        ("parent", pa.binary()),
        ("depth", pa.int64()),
        ("conv_id", pa.int64()),
        ("parent_conv_id", pa.int64()),
        ("n_convs", pa.int64()),
        ("n_children", pa.int64()),
        ("n_leaves", pa.int64()),
        ("saved", pa.int64()),
        ("parted", pa.bool_()),
        ("parent_parted", pa.bool_()),
    ]
)
NODE_SQL = (
    "node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long,"
    " n_leaves long, saved long, parted boolean, parent_parted boolean"
)


def turn_lists(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """``conv_id, turns`` for every conversation: an array of ``turn_id, size`` in order, nulls first.

    ``size`` is the text's length in UTF-8 bytes. The texts themselves are not moved.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    turn_id = F.lpad(F.hex(F.xxhash64(role, text)), 2 * TURN_BYTES, "0")
    size = F.octet_length(text).cast("long")
    listed = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv_id"),
        F.struct(F.col(turn_col).alias("at"), role.alias("role"), size.alias("size"), turn_id.alias("turn_id")).alias("turn"),
    )
    ordered = F.sort_array(F.collect_list("turn"))
    return listed.groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t["turn_id"].alias("turn_id"), t["size"].alias("size"))).alias("turns")
    )


class _Step:
    """A node of the radix tree: the bytes that lead to it, and what follows."""

    __slots__ = ("path", "bytes", "steps", "table", "sizes", "n_ends", "least")

    def __init__(self, path: bytes, sizes: list[int], n_ends: int = 0, least: int | None = None):
        self.path, self.sizes, self.n_ends, self.least = path, sizes, n_ends, least
        self.bytes, self.steps, self.table = bytearray(), [], None

    def child(self, byte: int) -> _Step | None:
        if self.table is not None:
            return self.table[byte]
        at = self.bytes.find(byte)
        return None if at < 0 else self.steps[at]

    def put(self, byte: int, step: _Step) -> None:
        if self.table is None and len(self.steps) == LISTED and byte not in self.bytes:
            self.table = [None] * 256
            for known, old in zip(self.bytes, self.steps, strict=True):
                self.table[known] = old
            self.bytes, self.steps = bytearray(), []
        if self.table is not None:
            self.table[byte] = step
        elif (at := self.bytes.find(byte)) >= 0:
            self.steps[at] = step
        else:
            self.bytes.append(byte)
            self.steps.append(step)

    def children(self) -> list[_Step]:
        return self.steps if self.table is None else [s for s in self.table if s is not None]


def _common(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common from the start."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


def insert(root: _Step, key: bytes, sizes: list[int], n: int, least: int) -> None:
    """Let ``n`` conversations, the least of which is ``least``, end at ``key``."""
    step, rest = root, key
    while rest:
        following = step.child(rest[0])
        if following is None:
            step.put(rest[0], _Step(rest, sizes, n, least))
            return
        shared = _common(rest, following.path)
        if shared < len(following.path):  # the new key leaves the path, or ends on it
            middle = _Step(rest[:shared], sizes)
            following.path = following.path[shared:]
            middle.put(following.path[0], following)
            step.put(rest[0], middle)
            following = middle
        step, rest = following, rest[shared:]
    step.n_ends += n
    step.least = least if step.least is None else min(step.least, least)


class _Tally:
    """What lies below a place in the tree, and the nodes there that still wait for their parent."""

    __slots__ = ("n", "least", "children", "leaves", "saved", "waiting")

    def __init__(self, n: int, least: int | None):
        self.n, self.least = n, least
        self.children = self.leaves = self.saved = 0
        self.waiting: list[list] = []

    def add(self, other: _Tally) -> None:
        self.n += other.n
        self.least = other.least if self.least is None else min(self.least, other.least)
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        if len(self.waiting) < len(other.waiting):
            self.waiting, other.waiting = other.waiting, self.waiting
        self.waiting += other.waiting


def nodes_of(root: _Step, before: int, after: int) -> list[list]:
    """The rows of ``NODE`` for a batch's tree.

    ``before`` and ``after`` are the turns that the batch's first key has in common with the key before
    it, and its last key with the one after it; -1 if there is no such key.
    """
    found: list[list] = []
    # Downwards: every step's node ids; a node is parted if it lies on the first or last key's path.
    order, waiting = [], [(root, None, 0, xxhash.xxh3_128(), True, True)]
    while waiting:
        step, above, start, digest, first, last = waiting.pop()
        ids = {0: digest.digest()} if start == 0 and not step.path else {}
        end, at = start + len(step.path), start
        while at < end:
            upto = min(end, (at // TURN_BYTES + 1) * TURN_BYTES)
            digest.update(step.path[at - start : upto - start])
            at = upto
            if at % TURN_BYTES == 0:
                ids[at // TURN_BYTES] = digest.digest()
        place = len(order)
        order.append((step, above, ids, first, last))
        children = sorted(step.children(), key=lambda s: s.path[0])
        for i, child in enumerate(children):
            leads = first and i == 0 and not step.n_ends
            waiting.append((child, place, end, digest.copy(), leads, last and i == len(children) - 1))
    # Upwards: counts.
    tallies = [_Tally(step.n_ends, step.least) for step, *_ in order]
    for place in range(len(order) - 1, -1, -1):
        step, above, ids, first, last = order[place]
        tally = tallies[place]
        for depth in sorted(ids, reverse=True):
            # The first key's path is the batch's first row; nodes above a leaf that begins later are opened here.
            shared_before, shared_after = depth <= before and first, depth <= after and last
            size = step.sizes[depth - 1] if depth else 0
            opened = 0 if shared_before else 1
            if not tally.children and not tally.waiting and not shared_after:
                tally.leaves += 1
            tally.saved += size * (tally.n - opened)
            row = [ids[depth], None, depth, tally.least, None, tally.n, tally.children, tally.leaves, tally.saved]
            row += [shared_before or shared_after, False]
            for child in tally.waiting:
                child[1], child[4], child[10] = row[0], row[3], row[9]
            found.append(row)
            tally.waiting, tally.children = [row], opened
        if above is not None:
            tallies[above].add(tally)
        tallies[place] = None
    return found


def _turns_shared(a: bytes | None, b: bytes | None) -> int:
    return -1 if a is None or b is None else _common(a, b) // TURN_BYTES


def _batch_nodes(keys: list[bytes], convs: list[int], sizes: pa.Array, before: bytes | None, after: bytes | None) -> pa.RecordBatch:
    root = _Step(b"", [])
    for key, rows in groupby(range(len(keys)), keys.__getitem__):
        rows = list(rows)
        insert(root, key, sizes[rows[0]].as_py(), len(rows), min(convs[i] for i in rows))
    rows = nodes_of(root, _turns_shared(before, keys[0]), _turns_shared(keys[-1], after))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), NODE, strict=True)], schema=NODE)


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each batch of a sorted partition, looking one row back and ahead."""
    held, last = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch["key"].to_pylist()
        if held is not None:
            yield _batch_nodes(*held, last, keys[0])
            last = held[0][-1]
        else:
            last = batch["before"][0].as_py()
        held, after = (keys, batch["conv_id"].to_pylist(), batch["sizes"]), batch["after"][0].as_py()
    if held is not None:
        yield _batch_nodes(*held, last, after)


def sorted_keys(lists: DataFrame) -> DataFrame:
    """``conv_id, key, sizes`` of every conversation, stored in the order of key and id over all partitions."""
    key = F.unhex(F.array_join("turns.turn_id", ""))
    rows = materialize(lists.select("conv_id", key.alias("key"), F.col("turns.size").alias("sizes")))
    return materialize(rows.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id"))


def prefix_nodes(keys: DataFrame) -> DataFrame:
    """One row for each node of the trie over :func:`sorted_keys`.

    ``node`` is the node's id; ``depth`` its number of turns; ``conv_id`` the least conversation that
    begins with them, ``parent_conv_id`` that of its parent; ``n_convs`` the number of such
    conversations; ``n_children`` of nodes just below; ``n_leaves`` of childless nodes in its subtree;
    ``saved`` the bytes of text that the subtree's nodes would save if each were stored once.
    """
    part = F.spark_partition_id()
    ends = keys.groupBy(part.alias("part")).agg(F.min("key").alias("first"), F.max("key").alias("last"))
    along = Window.orderBy("part")  # one row for each partition
    ends = ends.select("part", F.lag("last").over(along).alias("before"), F.lead("first").over(along).alias("after"))
    rows = materialize(
        keys.withColumn("part", part).join(F.broadcast(ends), "part").select("conv_id", "key", "sizes", "before", "after")
        .mapInArrow(_cut, NODE_SQL)
    )
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    merged = materialize(
        rows.where("parted").groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
    )
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    whole = rows.where("not parted")
    return (
        whole.where("not parent_parted").select(columns)
        .union(whole.where("parent_parted").drop("parent_conv_id").join(above, "parent").select(columns))
        .union(merged.join(above, "parent", "left").select(columns))
    )


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring conversations with one key as one row: its node, the first id, and all ids as text."""
    for batch in batches:
        runs = []
        convs = batch["conv_id"].to_pylist()
        for key, rows in groupby(enumerate(batch["key"].to_pylist()), lambda x: x[1]):
            ids = [convs[i] for i, _ in rows]
            runs.append((xxhash.xxh3_128_digest(key), ids[0], ",".join(map(str, ids))))
        if runs:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*runs)], ["node", "first", "ids"])


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node, over its runs in order. Only one run is held at a time."""
    node = digest = None
    for batch in batches:
        done = []
        for of, ids in zip(batch["node"], batch["ids"], strict=True):
            if of.as_py() == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = of.as_py(), hashlib.sha256()
            digest.update(ids.as_buffer())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["node", "digest"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "digest"])


def digests_of_ends(keys: DataFrame) -> DataFrame:
    """``node, digest`` for each node where conversations end: the SHA-256 of their ids, ascending and
    joined by commas. ``keys`` are :func:`sorted_keys`, so most nodes have all their ids in one run."""
    runs = keys.select("key", "conv_id").mapInArrow(_pack, "node binary, first long, ids string")
    ordered = runs.repartition("node").sortWithinPartitions("node", "first")
    return ordered.select("node", "ids").mapInArrow(_digest, "node binary, digest string")


def with_digests(nodes: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``ends_sha256`` to nodes; where nothing ends it is that of an empty text."""
    digest: Column = F.coalesce("digest", F.sha2(F.lit(""), 256))
    return nodes.join(digests_of_ends(keys), "node", "left").withColumn("ends_sha256", digest).drop("digest")
