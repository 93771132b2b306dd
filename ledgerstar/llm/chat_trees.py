"""Formatting reply trees as conversations.

A tree of messages holds many conversations, one for each leaf. Iterative self-joins find
every message's path to the root by pointer doubling, so a thread of n messages takes log n
joins. The branches of a tree are ranked by score and each chosen one is formatted whole.
All steps are DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.llm.storage import Workspace

# Control strings of the template. All begin with "<|", which no escaped text contains.
TURN_BEGIN, TURN_END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    r"""Text that cannot hold a control string: ``<|`` becomes ``<\|``, ``<\|`` becomes
    ``<\\|``, and so on, which :func:`unescape` takes back exactly."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """A role is written on one line."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def chosen_paths(messages: DataFrame, work: Workspace, paths_per_tree: int = 1) -> DataFrame:
    """Messages of the best branches: ``tree_id``, ``path`` (its leaf), ``message_id``, ``depth``.

    ``messages`` has ``tree_id``, ``message_id`` (distinct within the tree), ``parent_id`` and
    ``score``. A message whose parent is null or missing starts a tree. Branches are ranked by
    the mean score of their messages (null counts as 0), ties by the smaller leaf. Messages on
    a cycle have no root and are left out."""
    keys = ["tree_id", "message_id"]
    nodes = messages.select(*keys, "parent_id", F.coalesce("score", F.lit(0.0)).alias("total"))
    ids = nodes.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("_there"))
    nodes = nodes.join(ids, ["tree_id", "parent_id"], "left")
    up = F.when(F.col("_there"), F.col("parent_id"))
    current = work.pin(nodes.select(*keys, up.alias("up"), F.lit(1).alias("depth"), "total"), "jumps")
    jumps, limit = [current], math.ceil(math.log2(max(2, current.count()))) + 1
    while len(jumps) <= limit and current.where("up is not null").take(1):
        above = current.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("_up"), F.col("depth").alias("_d"), F.col("total").alias("_t"))
        step = current.join(above, ["tree_id", "up"], "left").select(
            *keys, F.col("_up").alias("up"), (F.col("depth") + F.coalesce("_d", F.lit(0))).alias("depth"), (F.col("total") + F.coalesce("_t", F.lit(0.0))).alias("total")
        )
        current = work.pin(step, "jumps")
        jumps.append(current)

    rooted = current.where("up is null")
    parents = jumps[0].where("up is not null").select("tree_id", F.col("up").alias("message_id")).distinct()
    best = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("depth")), "message_id")
    leaves = rooted.join(parents, keys, "left_anti").withColumn("_rank", F.row_number().over(best))
    path = leaves.where(F.col("_rank") <= paths_per_tree).select("tree_id", F.col("message_id").alias("path"), "message_id")
    for jump in jumps[:-1]:  # each doubles the known part of every path
        found = path.join(jump.select(*keys, "up"), keys)
        path = found.select("tree_id", "path", F.explode(F.array_compact(F.array("message_id", "up"))).alias("message_id"))
    return path.join(rooted.select(*keys, "depth"), keys).select("tree_id", "path", "message_id", "depth")


def format_conversations(messages: DataFrame, work: Workspace, paths_per_tree: int = 1) -> DataFrame:
    """One row per chosen branch: ``tree_id``, ``path``, ``formatted`` and ``loss_spans``.

    ``messages`` also has ``role`` and ``text``; null is written as empty. ``loss_spans`` are
    the (``start``, ``length``) code point ranges of ``formatted`` that hold the text of
    assistant turns. An empty table gives an empty result."""
    turns = chosen_paths(messages, work, paths_per_tree).join(
        messages.select("tree_id", "message_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")),
        ["tree_id", "message_id"],
    )
    head = F.concat(F.lit(TURN_BEGIN), _escape_role(F.col("role")), F.lit("\n"))
    turns = turns.select("tree_id", "path", "depth", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    before = Window.partitionBy("tree_id", "path").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(TURN_END)
    turns = turns.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head"))
    whole = F.array_sort(F.collect_list(F.struct("depth", "role", "head", "body", "start"))).alias("turns")
    trained = F.filter("turns", lambda t: t["role"] == TRAINED_ROLE)
    return turns.groupBy("tree_id", "path").agg(whole).select(
        "tree_id",
        "path",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END))), "").alias("formatted"),
        F.transform(trained, lambda t: F.struct(t["start"].alias("start"), F.length(t["body"]).alias("length"))).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The (``role``, ``text``) turns of a formatted conversation."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: b != "")

    def turn(block: Column) -> Column:
        role = F.substring_index(F.substring(block, len(TURN_BEGIN) + 1, 2**31 - 1), "\n", 1)
        text = F.substring(block, F.length(role) + len(TURN_BEGIN) + 2, F.length(block))
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(blocks, turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    parts = F.transform(loss_spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"])))
    return F.array_join(parts, "")


def thread_messages(conversations: DataFrame) -> DataFrame:
    """Rows of plain conversations (``conv_id``, ``turn``, ``role``, ``text``) as trees of one
    branch. Rows with equal turns are ordered by role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order)
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    rows = conversations.select(F.col("conv_id").alias("tree_id"), place.alias("message_id"), "role", "text")
    return rows.withColumn("parent_id", parent).withColumn("score", F.lit(0.0))
