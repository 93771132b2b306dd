"""Sharding linked documents together by balanced label propagation.

Documents that share a link key (equal texts, say) should end up in one shard, with shards
of equal row counts. Every round, linked documents move to the shard that most of their
neighbours are in, as far as that shard has room; a last cut through the documents in shard
order makes the counts exact and leaves all but a few groups whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.llm.storage import Workspace

ROUNDS = 12


def _moved(state: DataFrame, links: DataFrame, capacity: int, shards: int, turn: int) -> DataFrame:
    """One round: ``state`` (``doc_id``, ``shard``) with the accepted moves in ``goal``."""
    loads = state.groupBy("shard").agg(F.count(F.lit(1)).alias("load"))
    every = state.sparkSession.range(shards).select(F.col("id").cast("int").alias("goal"))
    room = every.join(loads, F.col("goal") == F.col("shard"), "left").select(
        "goal", F.greatest(F.lit(0), capacity - F.coalesce("load", F.lit(0))).alias("room")
    )
    # Votes are counted per link key and shard before any document sees them. A full shard
    # holds its own but wins no more.
    votes = links.join(state, "doc_id").groupBy("link", "shard").agg(F.count(F.lit(1)).alias("votes"))
    votes = votes.join(F.broadcast(room), F.col("shard") == F.col("goal"))
    members = F.sum("votes").over(Window.partitionBy("link"))
    open_goal = F.max(F.when(F.col("room") > 0, F.struct("votes", F.xxhash64("link", "shard"), "goal")))
    best = (
        votes.withColumn("members", members)
        .groupBy("link", "members")
        .agg(open_goal.alias("best"), F.collect_set(F.when(F.col("room") == 0, F.col("shard"))).alias("full"))
        .where("best is not null")
    )
    wishes = (
        links.join(best, "link")
        .groupBy("doc_id")
        .agg(F.max(F.struct("best.votes", "link", "best.goal", "members", "full")).alias("w"))
        .join(state, "doc_id")
        .where((F.col("w.goal") != F.col("shard")) & ~F.array_contains("w.full", F.col("shard")))
    )
    demand = wishes.groupBy(F.col("w.goal").alias("goal")).agg(F.count(F.lit(1)).alias("demand"))
    odds = room.join(demand, "goal").select(F.col("goal").alias("_g"), (F.col("room") / F.col("demand")).alias("odds"))
    # Members of a group draw one lot together, unless the group is larger than a shard.
    ticket = F.when(F.col("w.members") > capacity, F.col("doc_id")).otherwise(F.col("w.link"))
    lot = F.pmod(F.xxhash64(ticket, F.lit(turn)), F.lit(1_000_000)) / 1_000_000
    accepted = wishes.join(F.broadcast(odds), F.col("w.goal") == F.col("_g")).where(lot < F.col("odds"))
    return state.join(accepted.select("doc_id", "w.goal"), "doc_id", "left")


def first_rank(shard: Column, total: int, shards: int) -> Column:
    """Rank of the first of ``total`` rows in a shard."""
    return F.floor((shard.cast("decimal(38,0)") * total + (shards - 1)) / shards).cast("long")


def shard_linked(docs: DataFrame, links: DataFrame, shards: int, work: Workspace, rounds: int = ROUNDS) -> DataFrame:
    """Give each row of ``docs`` (distinct ``doc_id``) a ``shard`` from 0 and a ``slot``.

    ``links`` has rows (``doc_id``, ``link``): documents with a common key are neighbours; a
    document may have any number of keys. Row counts of shards differ by one at most, and
    slots run from 0 without gaps. A group larger than a shard is spread over as few as
    there is room for. Documents stop moving when no move is left or after ``rounds`` rounds.
    Other columns are kept; an empty table gives an empty result."""
    docs = docs.drop("shard", "slot")
    total = docs.count()
    capacity = max(1, -(-total // shards))
    groups = links.groupBy("link").agg(F.count(F.lit(1)).alias("n")).where("n > 1 and link is not null").select("link")
    links = work.pin(links.join(groups, "link"), "links")
    first = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    state = work.pin(links.select("doc_id").distinct().withColumn("shard", first), "state")
    for turn in range(rounds):
        moved = work.pin(_moved(state, links, capacity, shards, turn), "moves")
        if not moved.where("goal is not null").take(1):
            break
        state = moved.select("doc_id", F.coalesce("goal", "shard").alias("shard"))

    keys = links.groupBy("doc_id").agg(F.min("link").alias("_link"))
    placed = docs.join(state.join(keys, "doc_id"), "doc_id", "left").withColumn("shard", F.coalesce("shard", first))
    # Documents without links surround the groups of a shard, so that the final cut between
    # two shards rarely falls into a group.
    side = F.when(F.col("_link").isNotNull(), 1).otherwise(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) * 2)
    placed = placed.withColumn("_side", side)
    order = ["shard", "_side", "_link", "doc_id"]
    ranged = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the number of the partition and the row's place in it.
    ranged = work.pin(ranged.withColumn("_at", F.monotonically_increasing_id()), "ordered")
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = ranged.join(F.broadcast(offsets), part == F.col("_part")).withColumn("_rank", F.col("_offset") + place)
    shard = F.expr(f"_rank * {shards} div {max(total, 1)}")
    ranked = ranked.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_rank") - first_rank(F.col("shard"), total, shards))
    return ranked.select(*docs.columns, "shard", "slot")
