"""Deal documents into shards of nearly equal size; equal texts stay together.

Longest-processing-time scheduling: groups of equal texts go, largest first, to
the shard that has the least so far, which a heap names. There are as many
groups as different texts, so only the large ones are scheduled alone. The others
are first put together by a hash of their text into a fixed number of bundles,
each a tiny part of a shard, which then even out what the large ones leave.
"""

import heapq

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quayside.workspace import new_folder, store

# A group is scheduled alone if it holds more than one part in PARTS of all bytes,
# so there are fewer than PARTS of them, and PARTS bundles at most.
PARTS = 1 << 15


def least_loaded(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item: the largest item first, to the lightest shard."""
    heap, chosen = [(0, s) for s in range(shards)], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, shard = heap[0]
        chosen[i] = shard
        heapq.heapreplace(heap, (load + sizes[i], shard))
    return chosen


def shard_documents(spark: SparkSession, docs: DataFrame, shards: int = 8, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``text``, ``size`` (UTF-8 bytes plus 1),
    ``shard`` (from 0) and ``slot``, its place there, gapless from 0.

    A null text counts as empty, and equal texts share a shard, repeated rows
    and rows with a null id too. A group larger than a shard's part leaves that
    shard heavier than the others. An empty table gives no rows. Other columns
    are not read.
    """
    work = new_folder(spark, "sharding")
    text = F.coalesce(F.col(text_column), F.lit(""))
    # Texts whose hashes are equal by chance only share a shard.
    sized = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        (F.octet_length(text) + 1).cast("long").alias("size"), F.xxhash64(text).alias("same"))
    groups = store(sized.groupBy("same").agg(F.sum("size").alias("size")), work + "/groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") > total / PARTS
    bundle = F.pmod("same", F.lit(PARTS))
    items = (groups.groupBy(F.when(large, F.col("same")).alias("same"), F.when(~large, bundle).alias("bundle"))
             .agg(F.sum("size").alias("size")).orderBy("same", "bundle").collect())
    chosen = least_loaded([r["size"] for r in items], shards)
    alone = [(r["same"], s) for r, s in zip(items, chosen) if r["bundle"] is None]
    bundled = [(r["bundle"], s) for r, s in zip(items, chosen) if r["bundle"] is not None]
    # Each of the two has at most PARTS rows.
    dealt = (sized.join(F.broadcast(spark.createDataFrame(alone, "same long, own int")), "same", "left")
             .withColumn("bundle", bundle)
             .join(F.broadcast(spark.createDataFrame(bundled, "bundle long, shared int")), "bundle", "left")
             .select("id", "text", "size", F.coalesce("own", "shared").alias("shard")))

    # Ordered by shard within each part of the table, a document's slot follows from
    # its row number and the number of documents that its shard has in earlier parts.
    placed = store(dealt.sortWithinPartitions("shard").withColumn("row", F.monotonically_increasing_id()),
                   work + "/placed").withColumn("part", F.shiftright("row", 33))
    counts = placed.groupBy("shard", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    # One row for each shard and task of the pass before.
    return placed.join(F.broadcast(starts), ["shard", "part"]).select(
        F.col("id").alias(id_column), "text", "size", "shard", (F.col("row") + F.col("shift")).alias("slot"))
