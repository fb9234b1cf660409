"""Rank documents for query texts by the words they share.

Only the queries' own terms matter for a score, so each document is reduced to
its bag: how often it holds each of them, and its length measure. Documents with
the same bag have the same score. Equal bags are found by a hash and confirmed by
their contents, each is scored once, and its documents take their places by
rising id. Copies, and short texts of common words, so cost one score together.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quayside.workspace import new_folder, store

# Terms are ASCII letters and digits, in lower case, and everything beyond ASCII.
TERM_BYTES = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))
# All documents are ranked for so many queries at once, with so many terms in all.
BLOCK_QUERIES, BLOCK_TERMS = 512, 1 << 14
# Cells of the matrix in which bags are scored at once.
SCORED_CELLS = 1 << 21
BAG = ["bag", "measure", "terms", "counts"]


def terms_of(text: bytes | None) -> list[bytes]:
    return text.translate(TERM_BYTES).split() if text else []


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """The queries with their terms, a bounded number at a time."""
    block, size = [], 0
    for key, text in queries.toLocalIterator():
        terms = Counter(terms_of(text.encode() if text else None))
        if block and (len(block) == BLOCK_QUERIES or size + len(terms) > BLOCK_TERMS):
            yield block
            block, size = [], 0
        block.append((key, terms))
        size += len(terms)
    if block:
        yield block


def _bags(batches, number: dict[bytes, int]):
    """Each document's number of terms, and the numbers and counts of those in ``number``."""
    for batch in batches:
        for lo in range(0, batch.num_rows, 500):
            part = batch.slice(lo, 500)
            sizes, terms, counts = [], [], []
            for text in part.column("text").cast(pa.binary()).to_pylist():
                words = terms_of(text)
                found = Counter(map(number.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms.append(sorted(found))
                counts.append([found[t] for t in terms[-1]])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], ["id", "size", "terms", "counts"])


def _best(query: np.ndarray, score: np.ndarray, first: np.ndarray, own: np.ndarray, k: int) -> list[np.ndarray]:
    """The ``k`` best entries of each query, ties to the smaller first id."""
    order = np.lexsort((first, -score, query))
    query, score, first, own = query[order], score[order], first[order], own[order]
    top = np.arange(len(query)) - np.searchsorted(query, query) < k
    return [query[top], score[top], first[top], own[top]]


def _scored(batches, weights: np.ndarray, k: int):
    """The ``k`` best bags of a task for each query. ``weights`` has a row for each term."""
    best = [np.zeros(0, np.int64)] * 4
    step = max(1, SCORED_CELLS // max(weights.shape))
    for batch in batches:
        for lo in range(0, batch.num_rows, step):
            part = batch.slice(lo, step)
            terms, counts = part.column("terms"), part.column("counts")
            row = np.repeat(np.arange(part.num_rows), terms.value_lengths().to_numpy())
            count = counts.flatten().to_numpy().astype(np.int64)
            measure = part.column("measure").to_numpy()[row]
            shares = np.zeros((part.num_rows, len(weights)), weights.dtype)
            shares[row, terms.flatten().to_numpy()] = 1_000_000_000 * count // (1000 * count + 8 * measure)
            scores = shares @ weights
            least = np.partition(scores, -k, axis=0)[-k] if part.num_rows > k else 0
            i, query = np.nonzero((scores >= least) & (scores > 0))
            new = [query, scores[i, query].astype(np.int64), *(part.column(c).to_numpy()[i] for c in ("first", "own"))]
            best = _best(*map(np.concatenate, zip(best, new)), k)
    yield pa.RecordBatch.from_arrays(list(map(pa.array, best)), ["query", "score", "first", "own"])


def _top(spark: SparkSession, block: list[tuple], docs: DataFrame, k: int, work: str) -> DataFrame:
    """(query, rank, id, score) for one block of queries, by their place in the block."""
    number = {t: i for i, t in enumerate(sorted(set().union(*(terms for _, terms in block))))}
    bags = store(docs.mapInArrow(lambda b: _bags(b, number), "id long, size long, terms array<int>, counts array<int>"),
                 work + "/bags")
    filled, length = bags.where("size > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(1))).first()
    # At most one row for each term of the block.
    holders = dict(bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.zeros((len(number), len(block)), np.int64)
    for q, (_, terms) in enumerate(block):
        for term, times in terms.items():
            held = holders.get(number[term], 0)
            weights[number[term], q] = times * math.floor(1000 * math.log((2 * filled + 2) / (2 * held + 1)))
    # A share is below 1,000,000. Sums that doubles hold exactly are found faster with them.
    if weights.sum(axis=0).max(initial=0) * 1_000_000 < 1 << 53:
        weights = weights.astype(np.float64)

    bags = bags.where("size(terms) > 0").withColumn(
        "measure", F.expr(f"25 + (75 * size * {filled}L) div {length}L")).withColumn(
        "bag", F.xxhash64("measure", "terms", "counts"))
    classes = store(bags.groupBy(*BAG).agg(F.min("id").alias("first"))
                    .withColumn("own", F.monotonically_increasing_id()), work + "/classes")
    scored = classes.mapInArrow(lambda b: _scored(b, weights, k), "query long, score long, first long, own long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "first")
    # k bags with the best scores and smallest ids hold the k best documents.
    winners = store(scored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
                    .select("query", "score", "own"), work + "/winners")
    chosen = store(classes.join(F.broadcast(winners.select("own").distinct()), "own").select("own", *BAG), work + "/chosen")
    # At most k bags for each query of the block. Their hashes leave few documents to compare.
    near = bags.join(F.broadcast(chosen.select("bag").distinct()), "bag", "left_semi")
    members = (near.withColumn("place", F.row_number().over(Window.partitionBy(*BAG).orderBy("id")))
               .where(F.col("place") <= k).join(chosen, BAG).select("own", "id"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return (winners.join(members, "own").withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query", "rank", "id", "score"))


def rank_documents(spark: SparkSession, queries: DataFrame, docs: DataFrame, k: int = 10,
                   query_id: str = "item_id", query_text: str = "text", id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """(query id, rank, document id, score): each query's ``k`` best documents with
    a score above 0, from rank 1, equal scores by rising id.

    A term of a query counts each time it stands there. It is worth more if few
    documents hold it, and a document gains less from each further occurrence and
    if it is long (BM25, in whole numbers). Document ids are 64-bit integers. Texts
    that are null or hold no term are not ranked and count nowhere, and a query
    without terms has no rows. Repeated documents are ranked each, rows with a null
    id not at all. Equal query rows count once; different texts under one query id
    are ranked each on its own. Other columns are not read.
    """
    work = new_folder(spark, "lexical")
    asked = queries.select(F.col(query_id).alias("key"), F.col(query_text).alias("text")).distinct()
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    kind = asked.schema["key"].dataType
    names = f"query long, {query_id} {kind.simpleString()}"
    found = [spark.createDataFrame([], f"{names}, rank int, {id_column} long, score long")]
    for i, block in enumerate(_query_blocks(asked)):
        keys = spark.createDataFrame([(q, key) for q, (key, _) in enumerate(block)], names)
        top = _top(spark, block, texts, k, f"{work}/{i}").withColumnRenamed("id", id_column)
        found.append(store(top.join(F.broadcast(keys), "query").select(*found[0].columns), f"{work}/{i}/ranked"))
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result.drop("query")
