"""Groups of similar items from buckets of a locality-sensitive hash.

A bucket may hold a third of all items, so its pairs are never listed.  Groups need only enough
links to hang together: items are compared with one member of their buckets first, and those
left outside their bucket's main group with other members, until every pair in a bucket is in
one group or has been compared.

SQL functions only.  Ids may be of any type that has an order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.session import new_workspace

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there.

    Later steps start from the files, whichever executors are lost meanwhile; so the shuffle files behind
    them go at once, not when the garbage collector happens to find them.
    """
    path, conf = new_workspace(df.sparkSession, label), df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_for_now(df: DataFrame, label: str) -> tuple[DataFrame, Callable[[], None]]:
    """``saved``, and a function that frees the disk behind it; call that once nothing reads the table any more."""
    table = saved(df, label)
    folder = table.inputFiles()[0].rpartition("/")[0]

    def free() -> None:
        df.sparkSession.createDataFrame([], df.schema).coalesce(1).write.mode("overwrite").parquet(folder)

    return table, free


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (``a``, ``b``): ``id`` and ``root``, the smallest id reachable.

    Only items that another one's root, the smallest of their group, stands for are returned.  Repeated
    links and links to oneself are harmless.  Each round moves all larger neighbours of an item to its
    smallest one, then all smaller ones, until every group is a star; the number of rounds grows with
    the logarithm of the longest path, and no task sees a whole group.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root"))
                  .distinct(), "components")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        both = edges.union(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        low = both.groupBy("id").agg(F.min("root").alias("low")).select("id", F.least("id", "low").alias("low"))
        larger = both.where("root > id").join(low, "id").select(F.col("root").alias("id"), F.col("low").alias("root"))
        low = larger.groupBy("id").agg(F.min("root").alias("low"))
        smaller = larger.join(low, "id").select(F.explode(F.array("id", "root")).alias("id"), F.col("low").alias("root"))
        edges = saved(smaller.where("id != root").distinct(), "components")


def groups(members: DataFrame, similar: Callable[[DataFrame], DataFrame],
           rest: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Groups of items that share buckets and are similar: ``id`` and ``root``, as in ``components``.

    ``members`` has ``bucket`` and ``id``.  ``similar`` takes pairs (``a``, ``b``) and returns those that
    are to be linked.  First each item meets the smallest one it shares a bucket with.  Buckets that then
    still hold several groups go to ``rest`` with ``bucket``, ``id``, ``root`` (of the item's group) and
    ``main`` (the bucket's largest group) and ``n`` (items in the bucket); it returns the missing links.  So every similar pair that shares
    a bucket ends up in one group.  By default the items outside the main group meet all others there.
    """
    hubs = members.groupBy("bucket").agg(F.min("id").alias("hub"))
    pairs = (members.join(hubs, "bucket").where("id != hub").groupBy("id").agg(F.min("hub").alias("hub"))
             .select(F.col("hub").alias("a"), F.col("id").alias("b")))
    roots = components(similar(pairs))
    labelled = members.join(roots, "id", "left").select("bucket", "id", F.coalesce("root", "id").alias("root"))
    sizes = labelled.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    main = (sizes.groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("top"), F.sum("n").alias("n"), F.count("*").alias("parts"))
            .where("parts > 1").select("bucket", F.col("top.root").alias("main"), "n"))
    split = saved(labelled.join(main, "bucket"), "split-buckets")
    if split.isEmpty():
        return roots
    links = rest(split) if rest else similar(remaining_pairs(split))
    return components(links.select("a", "b").union(roots.select("root", "id")))


def remaining_pairs(split: DataFrame) -> DataFrame:
    """Pairs that share a bucket but not a group."""
    outside = split.where("root != main")
    others = split.select("bucket", F.col("id").alias("other"), F.col("root").alias("theirs"))
    met = outside.join(others, "bucket").where("root != theirs and (theirs = main or id < other)")
    return met.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
