"""Trie of the common beginnings of conversations, with what sharing each of them saves.

Figures of whole subtrees come from an Euler tour: every node has an arc on which the tour enters
it and one on which it leaves. The arcs form a linked list, which Spark ranks by joins. A subtree
lies between its two arcs, so its sums are differences of prefix sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.llm.source_mix import word_count
from ledgerstar.llm.storage import Workspace

# Every so many arcs of a tour, one goes on to the next, shorter list.
LIST_STEP = 16
# Lists up to this length are ranked as they are.
SHORT_LIST = 20_000
# Conversation ids that are joined to one piece of text before hashing.
PIECE_IDS = 4_096

KEY = ["depth", "key_a", "key_b"]
PARENT_KEY = ["depth - 1", "parent_a", "parent_b"]
SUMS = ["steps", "leaves", "saved"]


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and beginning of it, from no turns (``depth`` 0) to all.

    Equal beginnings have equal keys: two 64-bit digests, to which each turn adds by exclusive or,
    so that the key of the parent follows from a node's own."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digests = (F.xxhash64(F.lit(1), role, text).alias("_a"), F.xxhash64(F.lit(2), text, role).alias("_b"))
    rows = turns.where("conv_id is not null").select("conv_id", F.lit(1).alias("_first"), "turn", role.alias("role"), *digests, word_count(text).alias("words"))
    begin = conversations.where("conv_id is not null").select("conv_id").distinct()
    begin = begin.select("conv_id", *(F.lit(x).cast(rows.schema[c].dataType).alias(c) for c, x in (("_first", 0), ("turn", None), ("role", None), ("_a", 0), ("_b", 0), ("words", 0))))
    order = Window.partitionBy("conv_id").orderBy("_first", F.asc_nulls_first("turn"), "role", "_a", "_b")
    rows = rows.union(begin).select("conv_id", (F.row_number().over(order) - 1).alias("depth"), "_a", "_b", "words")
    own = {c: F.when(F.col("depth") > 0, F.xxhash64("depth", c)).otherwise(0) for c in ("_a", "_b")}
    sofar = Window.partitionBy("conv_id").orderBy("depth")
    keyed = rows.withColumns(own).select(
        "conv_id",
        "depth",
        "words",
        F.bit_xor("_a").over(sofar).alias("key_a"),
        F.bit_xor("_b").over(sofar).alias("key_b"),
        "_a",
        "_b",
        F.lead("depth").over(sofar).isNull().alias("is_end"),
    )
    parents = [F.col(f"key_{x}").bitwiseXOR(F.col(f"_{x}")).alias(f"parent_{x}") for x in "ab"]
    return keyed.select("conv_id", *KEY, *parents, "words", "is_end")


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined pieces, which come in order."""
    node, digest = None, None

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{**dict(zip(KEY, node, strict=True)), "ends_sha256": digest.hexdigest()}], schema=schema)

    schema = pa.schema([("depth", pa.int32()), ("key_a", pa.int64()), ("key_b", pa.int64()), ("ends_sha256", pa.string())])
    for batch in batches:
        done = []
        for *now, piece in zip(*(batch[c].to_pylist() for c in [*KEY, "ids"]), strict=True):
            if now == node:
                digest.update(b",")
            else:
                if node:
                    done.append(result())
                node, digest = now, hashlib.sha256()
            digest.update(piece.encode())
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if node:
        yield result()


def end_digests(prefixes: DataFrame) -> DataFrame:
    """``ends_sha256`` of the ids of the conversations that end at a node, ascending. Ids are
    joined to pieces of bounded length first, so that copies of one conversation, however many,
    are never held at once."""
    piece = F.floor(F.col("conv_id") / PIECE_IDS).alias("piece")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = prefixes.where("is_end").groupBy(*KEY, piece).agg(ids.alias("ids"))
    ordered = pieces.repartition(*KEY).sortWithinPartitions(*KEY, "piece")
    return ordered.select(*KEY, "ids").mapInArrow(_hash_pieces, "depth int, key_a long, key_b long, ends_sha256 string")


def _elder_siblings(nodes: DataFrame, work: Workspace) -> DataFrame:
    """``nodes`` with ``elder``, the sibling before each by ``conv_id``. All siblings lie in order
    over range partitions, so that a node with very many children is no single task's work."""
    order = ["parent_conv_id", "depth", "conv_id"]
    ranged = work.pin(nodes.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "siblings")
    lasts = ranged.groupBy("_part").agg(F.max(F.struct(*order)).alias("_last"))
    lasts = lasts.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_last"))
    inside = F.lag(F.struct(*order)).over(Window.partitionBy("_part").orderBy(*order))
    found = ranged.withColumn("_before", inside).join(F.broadcast(lasts), "_part")  # one row per partition
    before = F.coalesce("_before", "_last")
    same = (before["parent_conv_id"] == F.col("parent_conv_id")) & (before["depth"] == F.col("depth"))
    return found.withColumn("elder", F.when(same, before["conv_id"])).drop("_part", "_before", "_last")


def _arc(conv: Column, depth: Column, leaves: bool) -> Column:
    return F.struct(conv.alias("conv"), (depth * 2 + int(leaves)).cast("int").alias("at"))


def tour_arcs(nodes: DataFrame) -> DataFrame:
    """The Euler tour as a list: each arc (``conv``, ``at``) with the arc before it.

    ``nodes`` has ``conv_id`` and ``depth``, which name a node, ``parent_conv_id``, ``elder`` and
    ``youngest``, its last child. What a node adds to sums counts on the arc that leaves it."""
    conv, depth = F.col("conv_id"), F.col("depth")
    enter = F.when(F.col("elder").isNotNull(), _arc(F.col("elder"), depth, True)).when(depth > 0, _arc(F.col("parent_conv_id"), depth - 1, False))
    leave = F.when(F.col("youngest").isNotNull(), _arc(F.col("youngest"), depth + 1, True)).otherwise(_arc(conv, depth, False))
    zero = F.lit(0).cast("long")
    entering = F.struct(_arc(conv, depth, False).alias("arc"), enter.alias("before"), zero.alias("leaves"), zero.alias("saved"))
    childless = F.col("youngest").isNull().cast("long")
    leaving = F.struct(_arc(conv, depth, True).alias("arc"), leave.alias("before"), childless.alias("leaves"), F.col("own_saved").alias("saved"))
    arcs = nodes.select(F.explode(F.array(entering, leaving)).alias("a"))
    return arcs.select("a.arc.*", F.col("a.before.conv").alias("to_conv"), F.col("a.before.at").alias("to_at"), F.lit(1).cast("long").alias("steps"), "a.leaves", "a.saved")


def prefix_sums(arcs: DataFrame, work: Workspace, level: int = 0, short_list: int = SHORT_LIST) -> DataFrame:
    """Running sums along a linked list: ``conv``, ``at`` and the sums of all arcs up to each.

    One arc in sixteen, chosen by hash, is a post. Every arc jumps back, twice as far each round,
    until it stands at a post; the posts with the sums between them are a list of their own, which
    is ranked first. So all rounds together read a few times the list, not its length times a
    logarithm, and no task ever follows the list."""
    arcs = work.pin(arcs, f"tour-{level}")
    is_short = arcs.count() <= short_list

    def post(conv: str, at: str) -> Column:
        return F.lit(False) if is_short else F.pmod(F.xxhash64(F.lit(level), conv, at), F.lit(LIST_STEP)) == 0

    arrived = F.col("to_conv").isNull() | post("to_conv", "to_at")
    place = ["to_conv", "to_at"]
    while arcs.where(~arrived).take(1):
        far = arcs.select(F.col("conv").alias("to_conv"), F.col("at").alias("to_at"), F.struct(*place, *SUMS).alias("_far"))
        moved = arcs.where(~arrived).join(far, place)
        moved = moved.select("conv", "at", *(F.col("_far")[c].alias(c) for c in place), *((F.col(c) + F.col("_far")[c]).alias(c) for c in SUMS))
        arcs = work.pin(arcs.where(arrived).union(moved), f"tour-{level}")
    if is_short:
        return arcs.select("conv", "at", *SUMS)
    posts = prefix_sums(arcs.where(post("conv", "at")), work, level + 1, short_list)
    posts = posts.select(F.col("conv").alias("to_conv"), F.col("at").alias("to_at"), F.struct(*SUMS).alias("_far"))
    whole = arcs.join(posts, place, "left")
    return whole.select("conv", "at", *((F.col(c) + F.coalesce(F.col("_far")[c], F.lit(0))).alias(c) for c in SUMS))


def prefix_trie(turns: DataFrame, conversations: DataFrame, work: Workspace, short_list: int = SHORT_LIST) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` lists every
    ``conv_id``, also of those without turns. Null roles and texts count as empty; null turns come
    first; equal turns are ordered by role and a digest of the text; rows without a ``conv_id`` are
    left out. Other columns are ignored, and empty tables give an empty result.

    A node is named by ``conv_id``, its smallest member, and ``depth``. ``parent_conv_id`` is null
    for the root. ``n_convs`` counts the conversations that begin so, ``n_children`` the different
    next turns, ``n_leaves`` the childless nodes below or here, ``n_nodes`` all of them, and
    ``saved_tokens`` the words there that need not be computed again. ``ends_sha256`` digests the
    ids of the conversations that end here."""
    prefixes = work.pin(conversation_prefixes(turns, conversations), "prefixes")
    nodes = prefixes.groupBy(*KEY, "parent_a", "parent_b").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("words").alias("words")
    )
    nodes = work.pin(nodes, "nodes")
    above = nodes.select(*(F.col(c).alias(f"_{c}") for c in KEY), F.col("conv_id").alias("parent_conv_id"))
    on = [F.expr(a) == F.col(f"_{b}") for a, b in zip(PARENT_KEY, KEY, strict=True)]
    placed = nodes.join(above, on, "left").select(*KEY, "conv_id", "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("own_saved"))
    placed = _elder_siblings(placed, work)
    below = placed.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
    children = below.agg(F.max("conv_id").alias("youngest"), F.count(F.lit(1)).alias("n_children"))
    placed = work.pin(placed.join(children, ["conv_id", "depth"], "left"), "placed")

    sums = prefix_sums(tour_arcs(placed), work, short_list=short_list)
    sign = F.when(F.col("at") % 2 == 1, 1).otherwise(-1)
    subtrees = sums.groupBy(F.col("conv").alias("conv_id"), F.floor(F.col("at") / 2).cast("int").alias("depth")).agg(
        *(F.sum(F.col(c) * sign).alias(c) for c in SUMS)
    )
    return placed.join(subtrees, ["conv_id", "depth"]).join(end_digests(prefixes), KEY, "left").select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        F.floor((F.col("steps") + 1) / 2).alias("n_nodes"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
