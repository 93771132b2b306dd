"""Mixing sources to target weights.

Targets are apportioned in equal blocks by the Sainte-Laguë method: each source's target is
divided by 1, 3, 5, ... and the highest quotients win a block each. A block is one token, so
that a small source keeps its place in a mix of any size. A source then gives its quota of
blocks from its documents in seeded order, starting over when it must repeat. Everything is DataFrame code: the apportionment works on one row per source, and
positions in a source come from running sums over hash buckets, so that a source with a
third of all rows is still spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
# Weights of the sources in code point order of their names, repeating; null comes last.
WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2
SEED = 17


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, mix_share: float = MIX_SHARE, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with each source's ``target``.

    The sources share ``mix_share`` of all tokens by weight. No target exceeds
    ``max_repeats`` times its source; the excess goes to the others by weight. With the
    sources sorted by the level at which they reach that limit, the common level of the rest
    is found with running sums."""
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    rows = rows.withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before, onward = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * mix_share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(onward))
    reached = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level")))
    common = F.coalesce(reached.over(everything)["level"], F.lit(float("inf")))
    return rows.withColumn("target", F.least("limit", common * F.col("weight"))).drop("limit", "level")


def block_quotas(targets: DataFrame, blocks: int | None = None, shards: int = 1) -> DataFrame:
    """Integer block quotas by highest quotients: ``source``, ``shard`` and ``quota``.

    Without ``blocks`` there is one for each token of the targets. Blocks are dealt to the
    shards in turn, so that every shard holds the mix. A source's share less what rounding can
    move is certain; only the quotients beyond it are ranked, a few for each source."""
    everything = Window.partitionBy()
    total, n = F.sum("target").over(everything), F.count(F.lit(1)).over(everything)
    seats = F.round(total).cast("long") if blocks is None else F.lit(blocks).cast("long")
    rows = targets.where("target > 0").select("source", "target", (F.col("target") / total).alias("_share"), n.alias("_n"), seats.alias("_seats"))
    # Rounding all shares moves at most half a block for each source.
    least = F.floor(F.col("_share") * (F.col("_seats") - F.col("_n") / 2) - 0.5)
    most = F.ceil(F.col("_share") * (F.col("_seats") + F.col("_n") / 2) + 0.5)
    rows = rows.withColumn("_sure", F.greatest(F.lit(0), least)).withColumn("_open", F.col("_seats") - F.sum("_sure").over(everything))
    quotients = rows.select("source", "target", "_sure", "_open", F.explode(F.sequence("_sure", most)).alias("_won"))
    quotients = quotients.withColumn("_quotient", F.col("target") / (2 * F.col("_won") + 1))
    place = F.row_number().over(Window.orderBy(F.desc("_quotient"), F.col("source").isNull(), "source", "_won"))
    won = (place <= F.col("_open")).cast("long")
    quotas = quotients.withColumn("_last", won).groupBy("source").agg((F.min("_sure") + F.sum("_last")).alias("_quota"))
    end = F.sum("_quota").over(Window.orderBy(F.col("source").isNull(), "source"))
    dealt = quotas.withColumn("_end", end).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    past = F.col("_end") - 1 - F.col("shard")
    quota = F.floor(past / shards) - F.floor((past - F.col("_quota")) / shards)
    return dealt.select("source", "shard", quota.alias("quota")).where("quota > 0")


def mix_sources(docs: DataFrame, seed: int = SEED, **targets: object) -> DataFrame:
    """How much of each document the mix takes.

    ``docs`` has ``doc_id``, ``source``, ``size`` (tokens) and any other columns, all of
    which are kept. Added: ``source_size``, ``target`` (of the source) and ``taken``, tokens
    of this document in the mix with repeats counted, from 0 to ``MAX_REPEATS`` times its
    size. Null sources are a source of their own. Equal rows may be ordered either way; an
    empty table gives an empty result. The same input and seed give the same mix."""
    docs = docs.drop("source_size", "target", "taken")
    rows = docs.select("source").count()
    # Buckets grow with the square root of the rows: neither they nor their number gets large.
    buckets = max(1, math.ceil(math.sqrt(rows) / 4))
    order = F.xxhash64(F.lit(seed), "doc_id")
    placed = docs.withColumn("_order", order).withColumn("_bucket", F.pmod("_order", F.lit(buckets)))

    sums = placed.groupBy("source", "_bucket").agg(F.sum("size").alias("_held"))
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("_before", F.coalesce(F.sum("_held").over(earlier), F.lit(0)))

    totals = sums.groupBy("source").agg(F.sum("_held").alias("source_size"))
    aims = source_targets(totals, **targets)
    quotas = block_quotas(aims).groupBy("source").agg(F.sum("quota").alias("_quota"))
    plan = aims.join(quotas, aims["source"].eqNullSafe(quotas["source"]), "left").drop(quotas["source"])
    limit = F.col("source_size") * targets.get("max_repeats", MAX_REPEATS)
    plan = plan.withColumn("_take", F.least(F.coalesce("_quota", F.lit(0)), limit))
    plan = plan.select(F.col("source").alias("_s"), "source_size", "target", "_take")
    starts = starts.join(plan, F.col("source").eqNullSafe(F.col("_s"))).select(
        "_s", F.col("_bucket").alias("_b"), "_before", "source_size", "target", "_take"
    )

    within = Window.partitionBy("source", "_bucket").orderBy("_order", "doc_id", "size")
    running = F.coalesce(F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = placed.withColumn("_ahead", running)
    found = placed.join(starts, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_bucket") == F.col("_b")))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("_take") / F.col("source_size"))).otherwise(0)
    rest = F.col("_take") - passes * F.col("source_size") - F.col("_before") - F.col("_ahead")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return found.select(*docs.columns, "source_size", "target", taken.cast("long").alias("taken"))


def draw(mixed: DataFrame) -> DataFrame:
    """The rows of the mix: a document comes once for each time it is taken, always whole. The
    document in which a source's quota ends is taken if half of it or more lies inside. Rows
    without words are never taken."""
    copies = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    rows = mixed.where("taken > 0").withColumn("_copies", copies).where("_copies > 0")
    return rows.withColumn("_copies", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copies")
