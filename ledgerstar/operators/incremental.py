"""Change detection and merging for incremental loads.

Both operators are plain joins: a left join that flags each source row, and an
anti join plus union that replaces or adds rows by key. Spark plans them as shuffle
or broadcast joins by the runtime size of each side.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flag_changes_by_key(
    source: DataFrame, target: DataFrame, key: str, fingerprint: Column, hash_col: str = "dwh_row_hash", carry: Sequence[str] = ()
) -> DataFrame:
    """Source rows with their ``fingerprint`` as ``hash_col``, and ``_delta`` true when no
    target row has the same key and fingerprint (a NULL key never matches), plus the target's
    ``carry`` columns (prefixed ``_target_``) for the key. The target holds one row per key.

    The source is hashed after the join and the target's hash travels as bytes, so neither side
    shuffles the text of a hash."""
    current = target.select(key, F.unhex(hash_col).alias("_target_hash"), *[F.col(c).alias(f"_target_{c}") for c in carry])
    joined = source.join(current, key, "left").withColumn(hash_col, fingerprint)
    delta = F.col("_target_hash").isNull() | (F.col("_target_hash") != F.unhex(hash_col))
    return joined.withColumn("_delta", delta).drop("_target_hash")


def flag_unmatched(source: DataFrame, targets: Sequence[DataFrame], on: Sequence[str], alike: Sequence[str] = ()) -> DataFrame:
    """Source rows with ``_delta`` true when no row of any target equals them on ``on`` (NULL
    never matches) and on ``alike`` (NULL equals NULL). No target may repeat a combination."""
    found = []
    for i, target in enumerate(targets):
        names = {c: f"_t{i}_{c}" for c in (*on, *alike)}
        seen = target.select(*(F.col(c).alias(n) for c, n in names.items()))
        equal = [source[c] == seen[names[c]] for c in on] + [source[c].eqNullSafe(seen[names[c]]) for c in alike]
        joined = source.join(seen, reduce(lambda a, b: a & b, equal), "left")
        found.append(f"_seen{i}")
        source = joined.withColumn(found[-1], F.col(names[on[0]]).isNotNull()).drop(*names.values())
    matched = reduce(lambda a, b: a | b, map(F.col, found), F.lit(False))
    return source.withColumn("_delta", ~matched).drop(*found)


def upsert_by_key(target: DataFrame, incoming: DataFrame, key: str, rows: int | None = None) -> DataFrame:
    """``target`` with every row whose key is in ``incoming`` replaced by the incoming
    row, and the other incoming rows added. Nothing is deleted. When the exact number of incoming
    ``rows`` is given and small enough, their keys are broadcast and the target is not shuffled."""
    replaced = incoming.select(key)
    if rows is not None and rows <= BROADCAST_KEY_ROWS:
        replaced = F.broadcast(replaced)
    kept = target.join(replaced, key, "left_anti")
    return kept.unionByName(incoming.select(*target.columns))


def created_or_kept(created: Column, run_time: Column) -> Column:
    """The first load time of a row: kept from the target when the row existed."""
    return F.coalesce(created, run_time)


# Largest key set broadcast to restrict a big table: ids of 8 bytes each, about 100 MB as held.
BROADCAST_KEY_ROWS = 4_000_000
# Smallest big table worth restricting: below it, shuffling the table costs less than
# the extra job that collects and broadcasts the keys.
RESTRICT_MIN_ROWS = 5_000_000


def restrict_to_keys(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    small_rows: int,
    big_rows: int,
    limit: int | None = None,
) -> DataFrame:
    """Rows of ``big`` whose ``keys`` occur in ``small``, when ``small`` is known to be
    small.

    ``small_rows`` and ``big_rows`` are exact row counts taken from the load log (no
    scan), so the broadcast has a proven size bound: the big table is then scanned
    once and probed, never shuffled. When the keys exceed the bound, or the big table
    is small or not much larger than the keys, ``big`` is returned unchanged and the
    join that follows shuffles both sides. Joins of ``small`` against the result give
    the same rows as against ``big``, since no other key can match."""
    if small_rows > (BROADCAST_KEY_ROWS if limit is None else limit):
        return big
    if big_rows < max(RESTRICT_MIN_ROWS, 8 * small_rows):
        return big
    return big.join(F.broadcast(small.select(*keys).where(F.col(keys[0]).isNotNull())), list(keys), "left_semi")


# Largest dimension sent whole to every executor for its keys: two numbers a row, about 100 MB as held.
BROADCAST_DIMENSION_ROWS = 2_000_000


def small_dimension(dim: DataFrame, rows: int) -> DataFrame:
    """``dim`` marked for a broadcast when its exact row count is small enough, so that looking
    up its keys doesn't shuffle the order lines."""
    return F.broadcast(dim) if rows <= BROADCAST_DIMENSION_ROWS else dim
