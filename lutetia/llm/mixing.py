"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

import heapq
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lutetia.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def shared_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight, with no share above ``most`` times its size.

    The excess of a share that reaches its limit goes to the others by weight, until none is above.
    """
    targets = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), float(total)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        over = {i for i in open_ if weights[i] * unit >= most * sizes[i]}
        for i in over or open_:
            targets[i] = float(most * sizes[i]) if over else weights[i] * unit
            left -= targets[i]
        open_ -= over or open_.copy()
    return targets


def highest_quotients(claims: list[float], seats: int, limits: list[int]) -> list[int]:
    """Sainte-Lague apportionment: each seat goes to the highest claim / (2 x own seats + 1) below its limit.

    Rounding the claims over one divisor gives the seats with the highest quotients at once. A
    divisor a little too large leaves one or two seats per claim to deal singly, however many seats there are.
    """
    divisor = sum(claims) / max(seats - len(claims), 0.5)
    won = [min(limit, int(claim / divisor + 0.5)) if divisor else 0 for claim, limit in zip(claims, limits)]
    if sum(won) > seats:
        won = [0] * len(claims)
    seats -= sum(won)
    queue = [(-claim / (2 * own + 1), i) for i, (claim, own) in enumerate(zip(claims, won)) if own < limits[i] and claim > 0]
    heapq.heapify(queue)
    while seats and queue:
        _, i = heapq.heappop(queue)
        won[i] += 1
        seats -= 1
        if won[i] < limits[i]:
            heapq.heappush(queue, (-claims[i] / (2 * won[i] + 1), i))
    return won


def shard_quotas(shards: list[int], quota: int, block: int, most: int) -> list[int]:
    """Deal a source's quota of blocks to its shards by highest quotients over their words."""
    return highest_quotients([float(words) for words in shards], quota, [most * words // block for words in shards])


def mix_sources(docs: DataFrame, weigh: Callable[[list[str | None]], list[float]], share: float = 1.5, most: int = 2,
                blocks: int = 100, shards: int = 64, seed: int = 11) -> DataFrame:
    """Decide how many words a mix takes from each row of ``doc_id, text, source``.

    ``weigh`` gives the weights of the sources, which come in code-point order with null
    last. The mix has ``share`` times all words, in blocks of equal size: a shard of the smallest source
    fills about ``blocks`` of them, if it has as many words. Highest quotients deal the blocks first to the sources, then
    each source's quota to its ``shards`` (a power of two), so that every shard has a whole number of blocks to give.

    A seeded hash puts the documents into shards and in order within them, so the blocks of a shard lie in random order.
    A shard gives all of them as often as its quota covers it, then those that come first until the quota is met; that may end
    inside one document.

    Returns all columns of ``docs`` and a struct ``mix`` (it replaces a column of that name) with
    ``size``, ``source_size``, ``target`` and ``taken``. Null texts have size 0, however long a text is all its words count.
    Rows with equal doc_id share a place and are taken in proportion to their sizes. One row per source and shard reaches the driver.
    """
    bits = shards.bit_length() - 1
    place = F.xxhash64(F.lit(seed), "doc_id")
    shard, cell = F.shiftright("place", 64 - bits), F.shiftright("place", 52 - bits)
    sized = stored(docs.select("source", place.alias("place"), word_count(F.col("text")).alias("size")), "sizes")
    held: dict[str | None, dict[int, int]] = {}
    for row in sized.groupBy("source", shard.alias("shard")).agg(F.sum("size").alias("size")).collect():
        held.setdefault(row["source"], {})[row["shard"]] = row["size"]
    names = sorted(held, key=lambda name: (name is None, (name or "").encode()))
    sizes = [sum(held[name].values()) for name in names]
    targets = shared_targets(sizes, weigh(names), share * sum(sizes), most)
    block = max(1, min(filter(None, sizes), default=1) // (blocks * shards))
    quotas = highest_quotients(targets, round(sum(targets) / block), [most * size // block for size in sizes])
    plan = []
    for name, size, target, quota in zip(names, sizes, targets, quotas):
        parts = sorted(held[name])
        words = [held[name][part] for part in parts]
        plan += [(name, part, size, target, own * block // max(n, 1), own * block % max(n, 1))
                 for part, n, own in zip(parts, words, shard_quotas(words, quota, block, most))]
    plans = docs.sparkSession.createDataFrame(
        plan, "name string, part long, source_size long, target double, rounds long, rest long")

    # The cell, then the document, in which the last round of each shard ends.
    def planned(source: str, part: Column, name: str = "name", own: str = "part") -> Column:
        return F.col(source).eqNullSafe(F.col(name)) & (part == F.col(own))

    before = Window.partitionBy("source", "shard").orderBy("cell")
    ends = (sized.groupBy("source", shard.alias("shard"), cell.alias("cell")).agg(F.sum("size").alias("words"))
            .withColumn("upto", F.sum("words").over(before))
            .join(F.broadcast(plans), planned("source", F.col("shard")))
            .filter("rest > upto - words and rest <= upto")
            .select("name", F.col("cell").alias("last"), (F.col("rest") - F.col("upto") + F.col("words")).alias("left")))
    inside = Window.partitionBy("source", "last").orderBy("place")
    ends = (sized.join(F.broadcast(ends), planned("source", cell, own="last"))
            .groupBy("source", "last", "place", "left").agg(F.sum("size").alias("words"))
            .withColumn("upto", F.sum("words").over(inside))
            .filter("left > upto - words and left <= upto")
            .select(F.col("source").alias("end_source"), F.col("place").alias("end_place"), F.col("words").alias("end_words"),
                    (F.col("left") - F.col("upto") + F.col("words")).alias("end_taken")))
    plans = plans.join(ends, planned("end_source", F.shiftright("end_place", 64 - bits)), "left").select(F.struct("*").alias("_plan"))

    at = "_plan.end_place"
    last_round = (F.when(F.col("_place") < F.col(at), F.col("_size"))
                  .when(F.col("_place") == F.col(at), F.floor(F.col("_size") * F.col("_plan.end_taken") / F.col("_plan.end_words")))
                  .otherwise(0))
    mix = F.struct(F.col("_size").alias("size"), F.col("_plan.source_size").alias("source_size"),
                   F.col("_plan.target").alias("target"),
                   (F.col("_plan.rounds") * F.col("_size") + last_round).cast("long").alias("taken"))
    return (docs.withColumn("_size", word_count(F.col("text"))).withColumn("_place", place)
            .join(F.broadcast(plans), planned("source", F.shiftright("_place", 64 - bits), "_plan.name", "_plan.part"))
            .withColumn("mix", mix).drop("_size", "_place", "_plan"))


def take_mix(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, each repeated as often as its taken words fill it, to the nearest whole."""
    times = F.floor(F.col("mix.taken") / F.greatest(F.col("mix.size"), F.lit(1)) + 0.5).cast("int")
    return mixed.withColumn("mix", F.explode(F.array_repeat(F.lit(True), times))).drop("mix")


def cycle_weights(names: list[str | None], cycle: tuple[float, ...] = (5, 2, 1)) -> list[float]:
    """Weights that repeat ``cycle`` over the sources in order."""
    return [cycle[i % len(cycle)] for i in range(len(names))]
