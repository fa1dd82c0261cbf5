"""Deal documents into shards of equal count that keep linked documents together.

Balanced label propagation: every document starts in a shard chosen by hash.
In each round the documents that would rather be where most of their neighbours are
move there, as far as that shard has room.  A last step evens out the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflux.operators.sequence import Measure, running, with_position
from keyflux.session import materialize

LAW = "rows"
_PIECE = 1 << 20


def _by_shard(values: list, shard: str = "shard") -> Column:
    """The entry of ``values`` for the number in column ``shard``."""
    return F.get(F.array(*[F.lit(v) for v in values]), F.col(shard))


def copy_links(nodes: DataFrame, most: int) -> DataFrame:
    """Links ``(item, neighbour)`` from each of several nodes of equal ``content`` to the first of its kind.

    Nodes of one content that number more than ``most`` are linked in parts of about that many.
    """
    copies = nodes.groupBy("content").agg(F.count("*").alias("n")).where("n > 1")
    parts = nodes.join(copies, "content").withColumn("part", F.pmod(
        F.xxhash64("item"), F.greatest(F.ceil(F.col("n") / most), F.lit(1)).cast("bigint")))
    # Parts are told apart by a hash, so that a crowd of copies is not one group of the join.
    parts = parts.select("item", F.xxhash64("content", "part").alias("group"))
    firsts = parts.groupBy("group").agg(F.min("item").alias("neighbour"))
    return parts.join(firsts, "group").where("item <> neighbour").select("item", "neighbour")


def propagate_labels(nodes: DataFrame, links: DataFrame, shards: int, rounds: int = 12) -> DataFrame:
    """Labels ``(item, shard, linked)`` that put linked items together while shards stay nearly even.

    A link ``(item, neighbour)`` draws ``item`` to its neighbour's shard.  Links that draw
    each way are taken from the larger item to the smaller, so that labels settle.
    A shard takes linked items up to an even share of all items, since items without
    links give way to them in :func:`even_slots`.  All that follow one neighbour move
    together: where more want in than have room, those first by a hash go in, and the others
    follow their neighbour to another shard in later rounds.
    """
    pulls = materialize(links.select(F.greatest("item", "neighbour").alias("item"), F.least("item", "neighbour").alias(
        "neighbour")).where("item <> neighbour").distinct(), "shards")
    linked = pulls.select("item").union(pulls.select("neighbour")).distinct().withColumn("linked", F.lit(True))
    start = F.pmod(F.xxhash64("item", F.lit(1)), F.lit(shards)).cast("int")
    labels = materialize(nodes.select("item").join(linked, "item", "left").select(
        "item", start.alias("shard"), F.coalesce("linked", F.lit(False)).alias("linked")), "shards")
    share = float(labels.count()) / shards
    for n in range(rounds):
        votes = pulls.join(labels.select(F.col("item").alias("neighbour"), F.col("shard").alias("to")), "neighbour") \
            .groupBy("item", "to").agg(F.count("*").alias("n"), F.min("neighbour").alias("via"))
        wishes = votes.groupBy("item").agg(F.max_by(F.struct("to", "via"), F.struct("n", -F.col("to"))).alias("wish"))
        wishes = materialize(labels.join(wishes, "item").where("shard <> wish.to").select("item", "shard", "wish.*"), "shards")
        leaving = {r["shard"]: r["count"] for r in wishes.groupBy("shard").count().collect()}
        if not leaving:
            break
        # What wants to leave takes no room.
        counts = {r["shard"]: r["count"] for r in labels.where("linked").groupBy("shard").count().collect()}
        room = [share - counts.get(s, 0) + leaving.get(s, 0) for s in range(shards)]
        followers = wishes.groupBy("to", "via").agg(F.count("*").alias("n")).withColumn(
            "order", F.pmod(F.xxhash64("via", F.lit(n)), F.lit(_PIECE * 1024)))
        queue = running(followers, ["to"], ["order", "via"], [Measure("upto", "sum", F.col("n"))], _PIECE)
        has_room = _by_shard(room, "to")
        queue = materialize(queue.select("via", ((F.col("upto") <= has_room) | (
            (F.col("upto") == F.col("n")) & (F.col("n") <= 2 * has_room))).alias("fits")), "shards")
        # Where followers find no room, the one that draws them tries one of the emptiest shards.
        empty = sorted(range(shards), key=lambda s: -room[s])[:max(1, shards // 4)]
        tries = F.get(F.array(*[F.lit(s) for s in empty]), F.pmod(F.xxhash64("via", F.lit(-n)), F.lit(len(empty))).cast("int"))
        moves = wishes.join(queue.where("fits"), "via").select("item", "to").union(
            queue.where("not fits").select("via", tries)).groupBy("item").agg(F.min("to").alias("to"))
        labels = materialize(labels.join(moves, "item", "left").select(
            "item", F.coalesce("to", "shard").alias("shard"), "linked"), "shards")
    return labels


def even_slots(labels: DataFrame, shards: int) -> DataFrame:
    """Final places ``(item, shard, slot)``: counts at most one apart, slots without gaps from 0.

    What a shard has too much of goes to those with too little, items without links first.
    """
    order = labels.withColumn("order", F.pmod(F.xxhash64("item"), F.lit(_PIECE * 1024)))
    placed = materialize(with_position(order, ["shard", "linked"], ["order", "item"], "at", _PIECE), "shards")
    counts, first = [0] * shards, [0] * shards
    for r in placed.groupBy("shard", "linked").count().collect():
        counts[r["shard"]] += r["count"]
        first[r["shard"]] += r["count"] if r["linked"] else 0
    quota = [sum(counts) // shards + (s < sum(counts) % shards) for s in range(shards)]
    surplus = [max(0, c - q) for c, q in zip(counts, quota)]
    before = [sum(surplus[:s]) for s in range(shards)]
    slot = F.col("at") - 1 + F.when(F.col("linked"), F.lit(0)).otherwise(_by_shard(first))
    placed = placed.select("item", "shard", slot.cast("bigint").alias("slot")).withColumn(
        "extra", F.col("slot") - _by_shard(quota) + _by_shard(before)).withColumn("moves", F.col("slot") >= _by_shard(quota))
    to, at, taken = F.col("shard"), F.col("slot"), 0
    for s in range(shards):
        room = max(0, quota[s] - counts[s])
        if room:
            here = F.col("moves") & (F.col("extra") >= taken) & (F.col("extra") < taken + room)
            to, at = F.when(here, F.lit(s)).otherwise(to), F.when(here, F.col("extra") - taken + counts[s]).otherwise(at)
            taken += room
    return placed.select("item", to.cast("int").alias("shard"), at.cast("bigint").alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Put every row of ``docs`` into one of ``shards`` shards, copies of a text together where they fit.

    Returns ``doc_id``; ``size``, the UTF-8 bytes of the text plus 8; ``text_crc32``;
    ``law``, always ``rows``: counts of shards differ by at most one; ``shard``; ``slot``, the row's
    place in its shard; and ``grown_shard``, which this law leaves null.  A null text has no bytes
    and counts as equal to an empty one.  Rows with equal or null ids get places of
    their own.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias(
        "text_crc32"), F.xxhash64(text).alias("content"), F.monotonically_increasing_id().alias("item")), "shards")
    nodes = rows.select("item", "content")
    # Only copies that no shard can hold are split.
    links = copy_links(nodes, max(1, rows.count() // shards))
    places = even_slots(propagate_labels(nodes, links, shards), shards)
    return rows.join(places, "item").select("doc_id", "size", "text_crc32", F.lit(LAW).alias("law"), "shard", "slot",
                                            F.lit(None).cast("int").alias("grown_shard"))
