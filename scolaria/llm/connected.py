"""Connected components of links, for groups of near copies and of equivalent addresses.

Every key ends up linked to the smallest key of its component. A round ties what
each key is linked to, on the larger and then on the smaller side, to the
smallest of it. So chains shrink by more than half a round, and a key with very
many links only ever meets its smallest neighbour, which map tasks find first,
never all pairs of its neighbours. A round's links are written to the shared
folder: a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scolaria.storage import new_run_dir, write_then_read


def _tied(links: DataFrame, larger: bool) -> DataFrame:
    """``links`` (from high to low) with the larger or smaller neighbours of each
    key tied to its smallest."""
    around = links.select(F.col("high").alias("key"), F.col("low").alias("near"))
    if larger:
        around = around.union(links.select("low", "high"))
    smallest = around.groupBy("key").agg(F.min("near").alias("root")).withColumn("root", F.least("key", "root"))
    side = F.col("near") > F.col("key" if larger else "root")
    moved = around.join(smallest, "key").where(side).select(F.col("near").alias("high"), F.col("root").alias("low"))
    return moved if larger else moved.union(smallest.select("key", "root")).distinct()


def connected_keys(links: DataFrame) -> DataFrame:
    """(key, component) for every key in the two columns of ``links``.

    ``component`` is the smallest key that can be reached. Repeated links count
    once; links with a null or to the key itself are left out, and so are keys
    without other links. Without links the result is empty.
    """
    folder = new_run_dir(links.sparkSession, "connected")
    a, b = links.columns
    pairs = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    current, seen, turn = write_then_read(pairs.distinct(), f"{folder}/0"), None, 0
    while True:
        # A round that changes no link leaves their number and the sum of their hashes.
        state = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if state == seen or not state[0]:
            break
        seen, turn = state, turn + 1
        current = write_then_read(_tied(_tied(current, larger=True), larger=False), f"{folder}/{turn}")
    linked = current.select(F.col("high").alias("key"), F.col("low").alias("component"))
    return linked.union(current.select("low", F.col("low").alias("component")).distinct())
