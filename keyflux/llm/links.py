"""Links between near-equal items: candidate pairs from shared buckets, and connected components of links."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflux.llm.hashing import mix, small_batches
from keyflux.session import materialize

SMALL_BUCKET = 16
HUBS = 3
BLOCK = 4096
# A crowd is first compared with a part of at most this many members, then with parts this many times as large.
FIRST_PART, PART_GROWTH = 128, 16
CELL_SHINGLES, CELL_PAIRS = 1 << 20, 1 << 16
# Sizes of one step differ by up to an eighth; those of similar sets lie within three steps.
STEPS, NEAR_STEPS = 8, 3
PARITY_WORDS = 16
PARITY_SCHEMA = "item bigint, n bigint, parity array<bigint>"


def shared_entries(entries: DataFrame) -> DataFrame:
    """The distinct rows ``(bucket, item, size)`` whose bucket holds several items, with its count of ``members``.

    Rows with a null bucket or item are left out.
    """
    entries = entries.select("bucket", "item", "size").dropna()
    several = entries.groupBy("bucket").agg(F.min("item").alias("lo"), F.max("item").alias("hi")).where("lo < hi").select("bucket")
    # Few buckets are shared, so they fit a hash table; only their entries are made distinct and sorted.
    return materialize(entries.join(several.hint("shuffle_hash"), "bucket").distinct().withColumn(
        "members", F.count("*").over(Window.partitionBy("bucket"))), "shared-buckets")


def bucket_pairs(shared: DataFrame, small: int = SMALL_BUCKET, hubs_per_step: int = HUBS) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of items worth comparing, from :func:`shared_entries`.

    A bucket of at most ``small`` items gives all its pairs.  In a larger one
    each item is paired with hubs of about its own size, ``hubs_per_step`` for each step of
    sizes.  A hub is the member that lies in most large buckets: for a crowd of
    edited copies, the copy closest to what they share.  The number of pairs thus
    grows with the entries, not with the square of a crowd.  Similar items that no
    hub brings together are left to :func:`join_crowds`.
    """
    few = shared.where(F.col("members") <= small)
    pairs = few.select("bucket", F.col("item").alias("a")).join(
        few.select("bucket", F.col("item").alias("b")), "bucket").where("a < b").select("a", "b")
    crowd = shared.where(F.col("members") > small).select(
        "bucket", "item", F.floor(F.log(F.greatest("size", F.lit(1))) * STEPS).alias("step"))
    rank = crowd.groupBy("item").agg(F.count("*").alias("crowds"))
    part = F.pmod(F.xxhash64("item", "bucket"), F.lit(hubs_per_step))
    hubs = crowd.join(rank, "item").groupBy("bucket", "step", part).agg(
        F.max_by("item", F.struct("crowds", -F.col("item"))).alias("hub")).select("bucket", "hub", F.col("step").alias("hub_step"))
    stars = crowd.join(hubs, "bucket").where("item <> hub").where(
        F.abs(F.col("step") - F.col("hub_step")) <= NEAR_STEPS).select(
        F.least("item", "hub").alias("a"), F.greatest("item", "hub").alias("b"))
    return pairs.union(stars).distinct()


def slots_apart(a: str, b: str) -> str:
    """SQL for the number of four-bit slots in which two 64-bit columns differ."""
    pairs = f"(({a} ^ {b}) | shiftrightunsigned({a} ^ {b}, 1))"
    return f"bit_count(({pairs} | shiftrightunsigned({pairs}, 2)) & {0x1111111111111111})"


def parity_column(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The bits of :func:`parities` for sets of the given sizes, from their members one after another."""
    bits = 64 * PARITY_WORDS
    places = np.repeat(np.arange(len(sizes)) * bits, sizes) + (mix(values) % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(places, minlength=len(sizes) * bits) & 1).astype(np.uint8)
    return list_column(np.packbits(odd).view(np.int64), np.full(len(sizes), PARITY_WORDS))


def parity_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """:func:`parities` of the sets in Arrow batches."""
    for batch in small_batches(batches):
        lists = batch.column("shingles")
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        values = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        yield pa.RecordBatch.from_pydict({"item": batch.column("item"), "n": sizes, "parity": parity_column(values, sizes)})


def parities(sets: DataFrame) -> DataFrame:
    """For each set (``item, shingles``) its size ``n`` and whether an odd number of members fall on each of 1024 bits.

    Two sets differ in at least as many members as these bits differ.
    """
    return sets.mapInArrow(parity_rows, PARITY_SCHEMA)


def crowd_pairs(shared: DataFrame, groups: DataFrame, codes: DataFrame, percent: int, apart: int,
                small: int = SMALL_BUCKET, sets: DataFrame | None = None, part: int = 1) -> DataFrame:
    """Pairs ``(a, b)`` in buckets of more than ``small`` items that ``groups`` leaves in different components.

    ``groups`` has ``item, component`` for linked items; ``codes`` has ``item`` and a signature of 32 four-bit
    slots in ``code_a`` and ``code_b``.  In each bucket the items outside its largest component are held against
    all items of other components.  Pairs stay whose sizes allow an overlap of ``percent`` and whose signatures
    differ in at most ``apart`` slots.  With ``sets`` (``item, shingles``, or their parities) pairs must also have
    :func:`parities` that allow the overlap: this loses no similar pair and drops nearly all others, of which a large crowd has very many.
    A large bucket is dealt out in blocks of about ``BLOCK`` items.  With ``part`` above 1 the items are held against
    one in ``part`` of the others only.
    """
    crowd = shared.where(F.col("members") > small).join(groups, "item", "left").withColumn(
        "component", F.coalesce("component", "item"))
    main = crowd.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts")).where(
        "parts > 1").select("bucket", "main")
    mixed = crowd.join(main, "bucket")
    alike = (f"100 * least(r.size, w.size) >= {percent} * greatest(r.size, w.size) and "
             f"{slots_apart('r.code_a', 'w.code_a')} + {slots_apart('r.code_b', 'w.code_b')} <= {apart}")
    if sets is not None:
        mixed = materialize(mixed, "crowds")
        # Parities are joined and not sets, which take many times the space.
        known = sets if "parity" in sets.columns else parities(sets)
        codes = codes.join(known.select("item", "n", *[F.col("parity")[i].alias(f"p{i}") for i in range(PARITY_WORDS)]), "item")
        differing = " + ".join(f"bit_count(r.p{i} ^ w.p{i})" for i in range(PARITY_WORDS))
        alike += (f" and 100 * least(r.n, w.n) >= {percent} * greatest(r.n, w.n)"
                  f" and {100 + percent} * ({differing}) <= {100 - percent} * (r.n + w.n)")
    mixed = mixed.join(codes, "item").withColumn("blocks", F.ceil(F.col("members") / (BLOCK * part)))
    rest = mixed.where("component <> main").withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    whole = mixed.where(F.pmod(F.xxhash64("item", F.lit(part)), F.lit(part)) == 0).withColumn(
        "block", F.pmod(F.xxhash64("item"), F.col("blocks")))
    return rest.alias("r").join(whole.alias("w"), ["bucket", "block"]).where(
        "r.component <> w.component and (w.component = w.main or r.item < w.item)").where(alike).select(
        F.least("r.item", "w.item").alias("a"), F.greatest("r.item", "w.item").alias("b")).distinct()


def list_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """An Arrow column of lists of the given lengths, from their values one after another."""
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(lengths)].astype(np.int32), pa.array(values))


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose sets overlap in at least ``percent`` of their union.

    ``sets`` has ``item`` and ``shingles``, an array of distinct numbers.
    """
    both = F.size(F.array_intersect("in_a", "in_b"))
    return pairs.join(sets.select(F.col("item").alias("a"), F.col("shingles").alias("in_a")), "a").join(
        sets.select(F.col("item").alias("b"), F.col("shingles").alias("in_b")), "b").where(
        100 * both >= percent * (F.size("in_a") + F.size("in_b") - both)).select("a", "b")


def _overlaps(percent: int):
    """A function from the pairs and the sets of one cell to those pairs that overlap enough."""
    def overlaps(pairs: pa.Table, sets: pa.Table) -> pa.Table:
        lists = sets.column("shingles").combine_chunks()
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        distinct, values = np.unique(lists.flatten().to_numpy(zero_copy_only=False), return_inverse=True)
        rows = pd.DataFrame({"item": sets.column("item").to_numpy(), "row": np.arange(len(sizes))})
        # An item with several sets is compared by each of them.
        placed = pairs.select(["a", "b"]).to_pandas().merge(rows, left_on="a", right_on="item").merge(
            rows, left_on="b", right_on="item", suffixes=("_a", "_b"))
        marked, linked = np.zeros(len(distinct), bool), []
        for row, own in placed.groupby("row_a"):
            mine = values[starts[row]: starts[row] + sizes[row]]
            marked[mine] = True
            others = own["row_b"].to_numpy()
            theirs = np.concatenate([values[starts[o]: starts[o] + sizes[o]] for o in others])
            both = np.add.reduceat(marked[theirs], np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
            marked[mine] = False
            linked.append(own[["a", "b"]][100 * both >= percent * (sizes[row] + sizes[others] - both)])
        return pa.Table.from_pandas(pd.concat(linked) if linked else placed[["a", "b"]], pairs.schema.remove(2), preserve_index=False)

    return overlaps


def similar_crowd_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The same as :func:`similar_pairs` for pairs in which each item occurs many times; sets must not be empty.

    Items are dealt into blocks.  Each two blocks with pairs between them make a cell, and a set is sent once to
    every cell that needs it, not once for every pair.  The number of blocks grows with the sets and the pairs, so
    that a cell holds about ``CELL_SHINGLES`` of each block and ``CELL_PAIRS`` pairs.
    """
    ends = pairs.select(F.col("a").alias("item")).union(pairs.select("b")).distinct()
    needed = materialize(sets.join(ends, "item", "left_semi"), "crowd-sets")
    total = needed.agg(F.sum(F.size("shingles"))).first()[0] or 0
    blocks = F.lit(math.ceil(max(total / CELL_SHINGLES, math.sqrt(pairs.count() / CELL_PAIRS), 1)))
    cells = pairs.select("a", "b", (F.pmod(F.xxhash64("a"), blocks) * blocks + F.pmod(F.xxhash64("b"), blocks)).alias("cell"))
    sent = cells.select("cell", F.col("a").alias("item")).union(cells.select("cell", "b")).distinct().join(needed, "item")
    return cells.groupBy("cell").cogroup(sent.withColumnRenamed("cell", "at").groupBy("at")).applyInArrow(
        _overlaps(percent), "a bigint, b bigint")


def join_crowds(shared: DataFrame, groups: DataFrame, codes: DataFrame, parities: DataFrame,
                sets_of: Callable[[DataFrame], DataFrame], percent: int, apart: int) -> DataFrame:
    """``groups`` (``item, component``) after all similar items of large buckets are linked too.

    An item that resembles many of a crowd needs a link to one of them only.  So :func:`crowd_pairs` first holds the items
    that are left over against a small part of their crowd, and those that find no link there against ever larger parts, at last
    the whole.  The similar pairs thus grow with the items left over, not with the square of a crowd, and no link
    between components is lost.  ``sets_of`` gives the sets (``item, shingles``) of the items it is given.
    """
    largest, part = shared.agg(F.max("members")).first()[0] or 0, 1
    while largest > FIRST_PART * part:
        part *= PART_GROWTH
    while part:
        pairs = materialize(crowd_pairs(shared, groups, codes, percent, apart, sets=parities, part=part), "crowd-pairs")
        ends = pairs.select(F.col("a").alias("item")).union(pairs.select("b")).distinct()
        groups = materialize(merge_components(groups, similar_crowd_pairs(pairs, sets_of(ends), percent)), "crowd-groups")
        part //= PART_GROWTH
    return groups


def merge_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components (``item, component``) of ``groups`` after more ``links`` (``a, b``) between any items."""
    for end in ("a", "b"):
        links = links.join(groups.select(F.col("item").alias(end), F.col("component").alias(f"{end}_in")), end, "left")
    merged = connected_components(links.select(F.coalesce("a_in", "a").alias("a"), F.coalesce("b_in", "b").alias("b")))
    moved = groups.join(merged.select(F.col("item").alias("component"), F.col("component").alias("merged")), "component", "left")
    return moved.select("item", F.coalesce("merged", "component").alias("component")).union(
        merged.join(groups, "item", "left_anti").select("item", "component"))


def connected_components(links: DataFrame, max_rounds: int = 64) -> DataFrame:
    """The component of every linked item: rows ``(item, component)`` from links ``(a, b)``.

    A component is named by its smallest item.  Union-find by alternating star
    joins: every round hangs the larger neighbours of each item, then the
    smaller ones, on the least item seen, which takes a number of rounds near the
    logarithm of the longest chain.  Each round is written to the shared
    checkpoint folder, so a lost executor repeats one round at most.

    Items that are linked only to themselves and null ends do not appear.
    Raises ``RuntimeError`` if ``max_rounds`` do not suffice.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")) \
        .where("a is not null and b is not null and a <> b").distinct()
    edges, before = materialize(edges, "components"), None
    for _ in range(max_rounds):
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("item"), F.col("v").alias("component")).union(
                edges.select("v", "v")).distinct()
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = materialize(large, "components")
        root = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(root, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(small.union(root).distinct(), "components")
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
