"""Link vectors of high cosine with an exact metric range join.

Vectors are compared by the angle between them. Each belongs to the cell of its
nearest pivot. By the triangle inequality a vector at angle a from its own
pivot can only have a partner in another cell if that cell's pivot is within
a + 2r, r being the largest angle of a link; it visits those cells alone. Cells
then join independently, in blocks of bounded size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quayside.llm.vectors import matrix, usable_vectors
from quayside.operators.components import connected_components
from quayside.workspace import new_folder, store

BLOCK_ROWS = 8192
# The pivots go to every task, so their number has a bound; beyond it cells are cut into more blocks.
MAX_PIVOTS = 1024
SLACK = 1e-6


def _unit(column) -> np.ndarray:
    rows = matrix(column)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows ** 2).sum(axis=1, keepdims=True))


def _union(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Joins the trees of each pair (a, b); a label is the number of the tree's root."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (up := labels[labels]).tolist() != labels.tolist():
            labels = up


def _join(block: pa.Table, least: float) -> pa.Table:
    """Per row its number of links within the block, and a link to its tree's root."""
    own = np.asarray(block.column("own").to_numpy(zero_copy_only=False), bool)
    ids, copies = block.column("id").to_numpy(), block.column("copies").to_numpy()
    unit = _unit(block.column("vector"))
    left, right = np.flatnonzero(own), np.flatnonzero(~own)
    within = block.column("i")[0].as_py() == block.column("j")[0].as_py()
    right = left if within else right
    links, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
    other = unit[right].T
    for lo in range(0, len(left), 512):
        part = left[lo:lo + 512]
        near = unit[part] @ other >= least
        if within:
            near[np.arange(len(part)), np.arange(lo, lo + len(part))] = False
        links[part] += near @ copies[right]
        if not within:
            links[right] += copies[part] @ near
        a, b = np.nonzero(near)
        labels = _union(labels, part[a], right[b])
    some = links > 0
    return pa.table({"id": ids[some], "links": links[some], "root": ids[labels[some]]})


def link_similar_vectors(spark: SparkSession, vectors: DataFrame, min_cosine: float = 0.9,
                         id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per vector: its id, ``n_links`` (other rows whose cosine with it
    is at least ``min_cosine``) and ``component``, the smallest id that it
    reaches over links, itself included.

    Equal vectors are compared once and counted each. Vectors that are null,
    zero, of an odd length, or hold null or non-finite components have no
    links; a row with a null id likewise, and its component is null. Ids are
    64-bit integers. Repeated rows count as separate vectors.
    """
    work = new_folder(spark, "vector_join")
    usable = usable_vectors(vectors, id_column, vector_column).where("id is not null")
    distinct = store(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")),
                     work + "/distinct")
    count = distinct.count()
    if not count:
        return vectors.select(F.col(id_column), F.lit(0).cast("long").alias("n_links"),
                              F.col(id_column).alias("component"))
    pivots = _unit(distinct.orderBy(F.xxhash64("id")).limit(min(MAX_PIVOTS, -(-count // BLOCK_ROWS)))
                   .toArrow().column("vector"))
    reach = 2 * np.arccos(min_cosine) + SLACK
    kind = distinct.schema["vector"].dataType.simpleString()

    def placed(batches):
        for batch in batches:
            angles = np.arccos(np.clip(_unit(batch.column("vector")) @ pivots.T, -1, 1))
            home = angles.argmin(axis=1)
            near = angles <= angles.min(axis=1, keepdims=True) + reach
            # A pair from two cells meets in the later one.
            row, cell = np.nonzero(near & (np.arange(len(pivots)) >= home[:, None]))
            yield pa.RecordBatch.from_arrays(
                [c.take(pa.array(row)) for c in batch.select(["id", "copies", "vector"]).columns]
                + [pa.array(cell.astype(np.int32)), pa.array(cell == home[row])],
                ["id", "copies", "vector", "cell", "home"])

    stored = store(distinct.mapInArrow(
        placed, f"id long, copies long, vector {kind}, cell int, home boolean"), work + "/placed")
    sizes = np.zeros((2, len(pivots)), np.int64)
    for cell, home, n in stored.groupBy("cell", "home").count().collect():
        sizes[int(home), cell] = -(-n // BLOCK_ROWS)
    # Blocks of residents come first, those of visitors after them; i is a block of residents, j >= i any.
    residents, visitors = (F.get(F.array(*[F.lit(int(n)) for n in sizes[k]]), F.col("cell")) for k in (1, 0))
    spread = F.xxhash64("id")
    block = (F.when(F.col("home"), F.pmod(spread, F.greatest(residents, F.lit(1))))
             .otherwise(residents + F.pmod(spread, F.greatest(visitors, F.lit(1))))).cast("int")
    as_left = F.when(F.col("home"), F.transform(F.sequence(F.col("block"), residents + visitors - 1), lambda j: F.struct(
        F.col("block").alias("i"), j.alias("j"), F.lit(True).alias("own"))))
    earlier = F.least(F.col("block"), residents)
    as_right = F.when(earlier > 0, F.transform(F.sequence(F.lit(0), earlier - 1), lambda i: F.struct(
        i.alias("i"), F.col("block").alias("j"), F.lit(False).alias("own"))))
    none = F.array().cast("array<struct<i:int,j:int,own:boolean>>")
    tasks = stored.withColumn("block", block).select(
        "id", "copies", "vector", "cell",
        F.explode(F.concat(F.coalesce(as_left, none), F.coalesce(as_right, none))).alias("t")).select(
        "id", "copies", "vector", "cell", "t.*")
    links = store(tasks.groupBy("cell", "i", "j").applyInArrow(
        lambda table: _join(table, min_cosine), "id long, links long, root long"), work + "/links")

    components = connected_components(spark, links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    groups = (distinct.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(components, F.col("id") == F.col("node"), "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component")))
    linked = usable.join(groups, "vector").select("id", "n_links", "component")
    # Rows that share an id can hold different vectors; the id then stands for all of them.
    linked = linked.groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    return (vectors.select(F.col(id_column).alias("id")).join(linked, "id", "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component")))
