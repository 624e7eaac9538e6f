"""Chains of parents, resolved for all rows at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_chains(links: DataFrame) -> DataFrame:
    """Top, level and number of descendants of every row of ``links`` (``id``, unique, and ``parent``, an id or null).

    Returns ``id``, ``top`` (where the chain of parents ends), ``level`` (steps to it), ``children`` and
    ``descendants`` (other rows whose chain reaches this one).  Chains that run into a loop have no end: ``top`` and
    ``level`` are null.  Each round doubles the distance that every row looks ahead, so the number of rounds grows
    with the logarithm of the longest chain.
    """
    parent = F.col("parent")
    state = links.select(
        "id", "parent", parent.alias("up"), F.coalesce(parent, "id").alias("top"),
        F.when(parent.isNull(), 0).otherwise(1).cast("bigint").alias("level"),
        F.lit(1).cast("bigint").alias("below"),  # rows less than `reach` steps below, itself included
        F.col("id").alias("least")).checkpoint()  # smallest id within `reach` steps upwards
    reach, before = 1, None
    while True:
        # rows that are someone's ancestor at this distance; once their number stays, they are the loops
        ahead = state.agg(F.count_distinct("up")).first()[0]
        if not ahead or ahead == before and reach >= ahead:
            break
        before = ahead
        above = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("top").alias("next_top"),
                             F.col("level").alias("more"), F.col("least").alias("next_least"))
        gained = state.where("up is not null").groupBy(F.col("up").alias("id")).agg(F.sum("below").alias("gained"))
        state = (state.join(above, "up", "left").join(gained, "id", "left").select(
            "id", "parent", F.col("next").alias("up"), F.coalesce("next_top", "top").alias("top"),
            (F.col("level") + F.coalesce("more", F.lit(0))).alias("level"),
            (F.col("below") + F.coalesce("gained", F.lit(0))).alias("below"),
            F.least("least", "next_least").alias("least"))).checkpoint()
        reach *= 2
    children = (state.where("parent != id").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("children")))
    # all rows that run into a loop reach each row of it
    loops = state.where("up is not null").select("up").distinct().join(
        state.select(F.col("id").alias("up"), F.col("least").alias("loop")), "up")
    sizes = state.join(loops, "up").groupBy("loop").agg(F.count("*").alias("reaching"))
    in_loop = loops.join(sizes, "loop").select(F.col("up").alias("id"), "reaching")
    ends = F.col("up").isNull()
    return state.join(children, "id", "left").join(in_loop, "id", "left").select(
        "id", F.when(ends, F.col("top")).alias("top"), F.when(ends, F.col("level")).alias("level"),
        F.coalesce("children", F.lit(0).cast("bigint")).alias("children"),
        (F.coalesce("reaching", "below") - 1).alias("descendants"))
