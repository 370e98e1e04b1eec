"""Near-duplicate documents by SuperMinHash signatures.

A text is the set of its word shingles. Its signature has a number of slots, and the share of
slots in which two signatures agree estimates how much of both sets is shared. Each shingle visits
all slots in a random order of its own and leaves a rank there that grows with every visit; a
slot keeps the least rank it gets. As a shingle never visits a slot twice, the estimate varies less
than with independent hashes. Once every slot holds a rank below those still to come, the rest
of the visits is skipped, which for long texts is nearly all of them.

Slots are grouped into bands, and texts that agree in a whole band share a bucket and are candidates.
Texts with equal sets form one class, and only classes take part. They are compared in three steps, each
of which leaves fewer pairs to the next:

* Each class is compared with one other, the least that it shares a bucket with. This takes one pair for
  each class and links nearly all copies.
* Where a bucket holds classes that aren't all linked with the same one, its least class is compared with all
  others in it.
* What is left are classes that share a bucket with such a least class, but not its group. They are
  compared with all other classes that do. This is a product of two lists of sets, and it is computed in
  blocks: a task takes a part of either list, bounded by its shingles, and returns only which groups belong
  together.

Comparing means intersecting the whole sets, so no false candidate is linked, and no link between candidates
is lost. Linked classes are grouped by a distributed union-find. With 70 bands of 8 slots, a pair at the
limit of 0.8 is missed with a probability of three in a million, closer ones still less.

The last step is the only one whose work can grow faster than the rows: with the number of classes that share
buckets without being similar enough, times the size of their surroundings.

Defined results for odd rows: a null text and one without words have no shingle and are linked with
nothing, not even each other; fewer words than a shingle has count as one shingle; rows that repeat
are one group; a null id never names a group unless it has no other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.llm.bitmaps import hash_bitmap, in_bitmap
from cinetally.llm.components import connected_components
from cinetally.session import materialize

BANDS = 70
BAND_SLOTS = 8
SLOTS = BANDS * BAND_SLOTS
#: Shingles that are ranked at once, to bound memory.
BLOCK = 1 << 14
#: Texts whose signatures are held at once.
TEXTS = 1000
#: Shingles in each part of a list of sets that is compared with another, and counts that a task makes at once.
SHINGLES = 1 << 20
CELLS = 1 << 19
NEVER = np.uint64((1 << 64) - 1)
GOLDEN = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that each bit depends on all (the finish of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """The distinct word shingles of a UTF-8 text as sorted 64-bit hashes."""
    words = text.lower().split()  # of bytes: only A-Z change, only ASCII white space splits
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    span = min(shingle_words, len(words))
    found = np.full(len(words) - span + 1, span, np.uint64)
    for k in range(span):
        found = _mix(found * np.uint64(GOLDEN) + hashes[k : k + len(found)])
    return np.unique(found)


def _leave_ranks(best: np.ndarray, owners: np.ndarray, hashes: np.ndarray) -> None:
    """Let the shingles of some texts (rows of ``best``) visit the slots."""
    slots = best.shape[1]
    flat = best.reshape(-1)
    order = None  # for each shingle, the slots it has not visited yet
    live = np.arange(len(hashes))
    for visit in range(slots):
        # A text is finished once none of its slots can get a lower rank.
        texts = np.unique(owners[live])
        open_texts = texts[best[texts].max(axis=1) >= np.uint64(visit << 32)]
        if len(open_texts) < len(texts):
            live = live[np.isin(owners[live], open_texts)]
        if not len(live):
            return
        drawn = _mix(hashes[live] + np.uint64((visit + 1) * GOLDEN % (1 << 64)))
        at = visit + ((drawn >> np.uint64(32)) * np.uint64(slots - visit) >> np.uint64(32)).astype(np.int64)
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.uint16), (len(hashes), 1))
        slot = order[live, at]
        order[live, at] = order[live, visit]
        ranks = np.uint64(visit << 32) | (drawn & np.uint64(0xFFFFFFFF))
        np.minimum.at(flat, owners[live] * slots + slot, ranks)


def signatures(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """One row of ranks for each set of hashes."""
    best = np.full((len(sets), slots), NEVER)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    hashes = np.concatenate([*sets, np.zeros(0, np.uint64)])
    for at in range(0, len(hashes), BLOCK):
        _leave_ranks(best, owners[at : at + BLOCK], hashes[at : at + BLOCK])
    return best


def _bands(ranks: np.ndarray) -> np.ndarray:
    """A 64-bit number for each band of each signature; bands have numbers of their own."""
    parts = ranks.reshape(len(ranks), BANDS, BAND_SLOTS)
    found = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(BAND_SLOTS):
        found = _mix(found * np.uint64(GOLDEN) + parts[:, :, k])
    return found.view(np.int64)


def _sketches(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Size, digest and buckets of the set of each text, a limited number of texts at a time."""
    found = []
    for at in range(0, max(len(texts), 1), TEXTS):
        sets = [shingles(t.as_py(), shingle_words) for t in texts.slice(at, TEXTS)]
        buckets = np.ascontiguousarray(_bands(signatures(sets))).reshape(-1)
        parts = [
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
            pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * BANDS, pa.int32()), pa.array(buckets)),
        ]
        found.append(pa.StructArray.from_arrays(parts, ["size", "digest", "buckets"]))
    return pa.concat_arrays(found)


def _sketch(text: Column, shingle_words: int) -> Column:
    """Size of the set, a digest that only equal sets share, and the buckets it falls into."""

    @F.arrow_udf("struct<size:bigint,digest:binary,buckets:array<bigint>>")
    def compute(texts: pa.Array) -> pa.Array:
        return _sketches(texts.cast(pa.binary()), shingle_words)

    return compute(F.coalesce(text, F.lit("")))


def _sets_of(docs: DataFrame, classes: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``class, shingles`` of ``classes`` (``class, digest, id``), from the texts they stand for.

    A bitmap of fixed size tells most other documents apart before anything is shuffled.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(hash_bitmap(classes.select(F.xxhash64("id").alias("hash"))))

    @F.arrow_udf("struct<digest:binary,shingles:array<bigint>>")
    def compute(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        known = in_bitmap(wanted.value, hashes.to_numpy(zero_copy_only=False).view(np.uint64)).tolist()
        sets = [shingles(t.as_py(), shingle_words) if k else None for t, k in zip(texts.cast(pa.binary()), known, strict=True)]
        return pa.StructArray.from_arrays(
            [
                pa.array([None if s is None else xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([None if s is None else s.view(np.int64) for s in sets], pa.list_(pa.int64())),
            ],
            ["digest", "shingles"],
        )

    found = docs.select(compute(F.coalesce(F.col(text_col), F.lit("")), F.xxhash64(id_col)).alias("s")).select("s.*")
    return (
        found.where("digest is not null").join(classes.select("class", "digest"), "digest").dropDuplicates(["class"]).select("class", "shingles")
    )


def _in_mixed_buckets(members: DataFrame, links: DataFrame) -> DataFrame:
    """The ``members`` of buckets whose classes don't all hang on the same one.

    ``links`` (``a, b``) has one row at most for each ``b``.
    """
    label = F.coalesce("label", "class")
    labels = links.select(F.col("b").alias("class"), F.col("a").alias("label"))
    mixed = members.join(labels, "class", "left").groupBy("bucket").agg(F.min(label).alias("low"), F.max(label).alias("high")).where("low != high")
    return members.join(mixed.select("bucket"), "bucket", "left_semi")


def _compared(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The distinct ``pairs`` (``a, b``) with the size of b's set, and whether the whole sets are ``near`` enough."""
    both = pairs.join(sets.toDF("b", "of_b"), "b").join(sets.toDF("a", "of_a"), "a")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    near = 100 * shared >= min_percent * (F.size("of_a") + F.size("of_b") - shared)
    return both.select("a", "b", F.size("of_b").alias("size"), near.alias("near"))


def _links_between(min_percent: int, left: pa.Table, right: pa.Table) -> pa.Table:
    """For each class on the left, one similar class on the right of each other group."""
    mine, theirs = (
        (
            t["class"].to_numpy(),
            t["group"].to_numpy(),
            pc.list_value_length(t["shingles"]).to_numpy(),
            pc.list_flatten(t["shingles"]).to_numpy(),
        )
        for t in (left, right)
    )
    width = max(len(theirs[0]), 1)
    by_value = np.argsort(theirs[3], kind="stable")
    values, owners = theirs[3][by_value], np.repeat(np.arange(len(theirs[0])), theirs[2])[by_value]
    first, last = np.searchsorted(values, mine[3], "left"), np.searchsorted(values, mine[3], "right")
    row = np.repeat(np.arange(len(mine[0])), mine[2])
    upto = np.cumsum(np.bincount(row, weights=last - first, minlength=len(mine[0]))).astype(np.int64)
    found, done = [np.zeros((2, 0), np.int64)], 0
    while done < len(mine[0]):
        seen = upto[done - 1] if done else 0
        after = max(done + 1, min(done + CELLS // width, int(np.searchsorted(upto, seen + CELLS, "right"))))
        part = slice(*np.searchsorted(row, [done, after]))
        n = (last - first)[part]
        entry = np.repeat(first[part] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        rows = min(after, len(mine[0])) - done
        shared = np.bincount(np.repeat(row[part] - done, n) * width + owners[entry], minlength=rows * width).reshape(rows, width)
        own = slice(done, done + rows)
        either = mine[2][own, None] + theirs[2][None, :] - shared if len(theirs[0]) else shared + 1
        near = 100 * shared >= min_percent * either
        if len(theirs[0]):
            near &= mine[1][own, None] != theirs[1][None, :]
        a, b = np.nonzero(near)
        _, once = np.unique(np.stack([a, theirs[1][b]]), axis=1, return_index=True)
        found.append(np.stack([mine[0][own][a[once]], theirs[0][b[once]]]))
        done = after
    links = np.concatenate(found, axis=1)
    return pa.table({"a": links[0], "b": links[1]})


def _groups_linked(min_percent: int, block: pa.Table) -> pa.Table:
    """The groups that belong together by the sets on the left and right of a block."""
    links = _links_between(min_percent, block.filter(block["outside"]), block.filter(pc.invert(block["outside"])))
    groups = [block["group"].take(pc.index_in(links[side], block["class"].combine_chunks())) for side in ("a", "b")]
    return pa.table(groups, ["a", "b"]).group_by(["a", "b"]).aggregate([])


def _remaining_links(around: DataFrame, groups: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Pairs of ``groups`` that are linked by classes ``around`` one least class (``a, b, size``)."""
    grouped = around.join(groups, around["b"] == groups["node"], "left").select(
        "a", F.col("b").alias("class"), "size", F.coalesce("component", "b").alias("group")
    )
    sizes = grouped.groupBy("a", "group").agg(F.sum("size").alias("n"))
    main = sizes.groupBy("a").agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.max("n").alias("most"), F.sum("n").alias("all"))
    pieces = main.where("most < all").select(
        "a", "main", F.ceil((F.col("all") - F.col("most")) / SHINGLES).alias("lefts"), F.ceil(F.col("all") / SHINGLES).alias("rights")
    )

    def part(n: str) -> Column:
        return F.pmod(F.xxhash64("class"), F.col(n))

    def block(left: Column, right: Column, outside: bool) -> Column:
        return F.struct(left.alias("left"), right.alias("right"), F.lit(outside).alias("outside"))

    def all_of(n: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(n) - 1)

    # Every class is on the right; those outside the main group are on the left too.
    right = F.transform(all_of("lefts"), lambda k: block(k, part("rights"), False))
    left = F.transform(all_of("rights"), lambda k: block(part("lefts"), k, True))
    blocks = F.when(F.col("group") == F.col("main"), right).otherwise(F.concat(left, right))
    rows = grouped.join(pieces, "a").join(sets, "class").select("a", "class", "group", "shingles", F.inline(blocks))

    def compare(block: pa.Table) -> pa.Table:
        return _groups_linked(min_percent, block)

    return rows.groupBy("a", "left", "right").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    min_percent: int = 80,
) -> DataFrame:
    """``<id_col>, n_shingles, component_id`` for every row of ``docs``.

    Two texts are linked if they share at least ``min_percent`` of the shingles that either has.
    ``component_id`` is the least id that can be reached over links.
    """
    sketched = materialize(
        docs.select(F.col(id_col).alias("id"), _sketch(F.col(text_col), shingle_words).alias("s")).select("id", "s.*")
    )
    classes = materialize(
        sketched.where("size > 0").groupBy("digest").agg(F.min("id").alias("id"))
    ).withColumn("class", F.monotonically_increasing_id())  # fixed, as the rows are stored
    stand_ins = sketched.select(F.col("digest").alias("of"), F.col("id").alias("doc"), "buckets")
    placed = stand_ins.join(
        classes, (F.col("of") == F.col("digest")) & F.col("doc").eqNullSafe(F.col("id"))
    ).select("class", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.min("class").alias("a"), F.max("class").alias("last")).where("a < last").drop("last")
    members = materialize(placed.join(shared, "bucket").distinct())

    candidates = classes.join(members.select("class").distinct(), "class", "left_semi")
    sets = materialize(_sets_of(docs, candidates, id_col, text_col, shingle_words))
    others = members.where("class != a").withColumnRenamed("class", "b")
    nearest = others.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = materialize(_compared(nearest, sets, min_percent).where("near").select("a", "b"))
    mixed = _in_mixed_buckets(members, links).where("class != a").select("a", F.col("class").alias("b")).distinct()
    around = materialize(_compared(mixed, sets, min_percent))
    groups = connected_components(links.union(around.where("near").select("a", "b")))
    merged = connected_components(_remaining_links(around, groups, sets, min_percent)).toDF("component", "merged")

    grouped = (
        classes.join(groups.withColumnRenamed("node", "class"), "class", "left")
        .withColumn("component", F.coalesce("component", "class"))
        .join(merged, "component", "left")
        .select("digest", "id", F.coalesce("merged", "component").alias("component"))
    )
    named = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    by_digest = grouped.join(named, "component").select("digest", "component_id")
    return sketched.join(by_digest, "digest", "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )
