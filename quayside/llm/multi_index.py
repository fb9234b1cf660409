"""Approximate nearest neighbours with an inverted multi-index.

Both halves of a vector are quantised separately, so a few centroids for each
half make a fine grid of cells. A query visits cells in order of the summed
distance of their two centroids, taken from a heap, until it has seen the asked
share of all rows, and at least as many as it has to return; the rows in those
cells are ranked by their true score.
"""

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quayside.llm.vectors import matrix, usable_vectors
from quayside.workspace import new_folder, store

# The centroids are learned from this many rows; every row is indexed.
TRAINING_ROWS = 4096
TRAINING_ROUNDS = 10
# Cells and their visitors are compared in blocks of at most about this many rows.
BLOCK_ROWS = 4096
# Scores this close to the last place are computed again, so that equal vectors tie exactly.
ROUNDING = 1e-9


def _distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (rows ** 2).sum(1)[:, None] - 2 * rows @ centroids.T + (centroids ** 2).sum(1)


def _centroids(rows: np.ndarray, count: int) -> np.ndarray:
    """Lloyd's k-means from distinct rows spread over the sample."""
    distinct = np.unique(rows, axis=0)
    chosen = np.random.default_rng(0).permutation(len(distinct))[:count]
    centroids = distinct[chosen]
    for _ in range(TRAINING_ROUNDS):
        nearest = _distances(rows, centroids).argmin(1)
        centroids = np.stack([rows[nearest == k].mean(0) if (nearest == k).any() else centroids[k]
                              for k in range(len(centroids))])
    return centroids


def _visited(left: np.ndarray, right: np.ndarray, filled: np.ndarray, wanted: float) -> list[int]:
    """Cells by rising sum of their two distances until they hold ``wanted`` rows."""
    first, second = left.argsort(), right.argsort()
    heap, seen, cells, rows = [(left[first[0]] + right[second[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and rows < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(first[i]) * len(right) + int(second[j])
        if filled[cell]:
            cells.append(cell)
            rows += filled[cell]
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(left) and b < len(right) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (left[first[a]] + right[second[b]], a, b))
    return cells


def _best(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Each query's k best rows of one block, ties to the smaller id."""
    asked, ids = queries.column("id").to_numpy(), rows.column("id").to_numpy()
    q, v, found = matrix(queries.column("vector")), matrix(rows.column("vector")), []
    for lo in range(0, len(q), 256) if len(v) else ():
        part = q[lo:lo + 256]
        scores = part @ v.T
        scores[asked[lo:lo + 256, None] == ids] = -np.inf
        last = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), -np.inf)
        i, j = np.nonzero((scores >= last[:, None] - ROUNDING) & (scores > -np.inf))
        exact = np.concatenate([(part[i[a:a + 65536]] * v[j[a:a + 65536]]).sum(axis=1)
                                for a in range(0, max(len(i), 1), 65536)])
        order = np.lexsort((ids[j], -exact, i))
        i, j, exact = i[order], j[order], exact[order]
        place = np.arange(len(i)) - np.searchsorted(i, i)
        top = place < k
        found.append(pa.table({"query_id": asked[lo + i[top]], "id": ids[j[top]], "score": exact[top]}))
    empty = pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()),
                      "score": pa.array([], pa.float64())})
    return pa.concat_tables([empty, *found])


def nearest_neighbours(spark: SparkSession, queries: DataFrame, vectors: DataFrame, k: int = 20,
                       centroids: int = 8, share: float = 0.75, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` nearest rows by inner
    product, from rank 1, ties to the smaller id. Rows with the query's own id
    are no candidates.

    ``share`` is the part of all rows that a query looks at; more finds more of
    the true neighbours. A query gets fewer than ``k`` rows only if there are no
    more candidates. Ids are 64-bit integers. Vectors that are null, zero,
    of an odd length, or hold null or non-finite components take no part, nor
    do rows with a null id. Repeated rows are candidates each. An empty table
    gives no rows.
    """
    work = new_folder(spark, "multi_index")
    usable = usable_vectors(vectors, id_column, vector_column).where("id is not null")
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS).toArrow()
    schema = "query_id long, rank int, id long, score double"
    if not sample.num_rows:
        return spark.createDataFrame([], schema)
    trained = matrix(sample.column("vector"))
    size, middle = trained.shape[1], trained.shape[1] // 2
    halves = slice(0, middle), slice(middle, None)
    books = [_centroids(trained[:, h], centroids) for h in halves]
    kind = usable.schema["vector"].dataType.simpleString()

    def indexed(batches):
        for batch in batches:
            rows = matrix(batch.column("vector"))
            a, b = (_distances(rows[:, h], book).argmin(1) for h, book in zip(halves, books))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array((a * len(books[1]) + b).astype(np.int32))], ["id", "vector", "cell"])

    index = store(usable.mapInArrow(indexed, f"id long, vector {kind}, cell int"), work + "/index")
    filled = np.zeros(len(books[0]) * len(books[1]), np.int64)
    for cell, n in index.groupBy("cell").count().collect():
        filled[cell] = n
    # A query's own rows are no candidates, so it has to see that many more.
    own = index.groupBy("id").count().agg(F.max("count")).first()[0]
    wanted = max(share * filled.sum(), k + own)

    def asked(batches):
        for batch in batches:
            rows = matrix(batch.column("vector"))
            left, right = (_distances(rows[:, h], book) for h, book in zip(halves, books))
            cells = [_visited(a, b, filled, wanted) for a, b in zip(left, right)]
            row = pa.array(np.repeat(np.arange(len(cells)), [len(c) for c in cells]))
            yield pa.RecordBatch.from_arrays(
                [c.take(row) for c in batch.columns] + [pa.array(np.array(sum(cells, []), np.int32))],
                ["id", "vector", "cell"])

    visits = store(usable_vectors(queries, id_column, vector_column, size).where("id is not null").mapInArrow(
        asked, f"id long, vector {kind}, cell int"), work + "/visits")
    # Each cell becomes a grid of row blocks and visitor blocks.
    blocks = F.array(*[F.lit(int(-(-n // BLOCK_ROWS))) for n in filled])
    waiting = dict(visits.groupBy("cell").count().collect())
    groups = F.array(*[F.lit(-(-waiting.get(c, 0) // BLOCK_ROWS)) for c in range(len(filled))])

    def spread(table: DataFrame, own: str, own_count, other: str, other_count) -> DataFrame:
        mine = F.pmod(F.xxhash64("id", F.lit(own)), F.greatest(F.get(own_count, F.col("cell")), F.lit(1)))
        every = F.explode(F.sequence(F.lit(0), F.get(other_count, F.col("cell")) - 1))
        return (table.where(F.get(other_count, F.col("cell")) > 0)
                .select("id", "vector", "cell", mine.cast("int").alias(own), every.alias(other)))

    rows = spread(index, "block", blocks, "visitors", groups)
    visitors = spread(visits, "visitors", groups, "block", blocks)
    keys = ["cell", "block", "visitors"]
    best = visitors.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(
        lambda q, r: _best(q, r, k), "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
