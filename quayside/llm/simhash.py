"""Group near-duplicate texts by SimHash.

Each text gets a 64-bit fingerprint of its word shingles. Two texts are linked
if their fingerprints differ in few bits. Linked pairs are found by the
pigeonring principle: cut both fingerprints into one segment more than the
allowed distance and lay the segments on a ring. Some segment then starts a
chain in which every first part of length n differs in at most n/m of the
distance. So the start is equal and the segment after it differs in at most
one bit, which is an equality join; the rest of the chain is checked before
the full distance.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quayside.operators.components import connected_components
from quayside.workspace import new_folder, store

SEED = 42


def _fingerprint(text: bytes | None, shingle: int) -> int:
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = ends - np.fromiter(map(len, words), np.int64, len(words)) - 1
    last = min(shingle, len(words)) - 1
    hashes = np.array([digest(joined[a:b], SEED) for a, b in
                       zip(starts[:len(words) - last].tolist(), (ends[last:] - 1).tolist())], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(id, fingerprint): a bit is set if over half the shingles' XXH64 hashes
    have it. A-Z are lowered and words end at ASCII white space. A text of
    fewer words is one shingle; a null or empty text has fingerprint 0."""
    def run(batches):
        for batch in batches:
            texts = batch.column(1)
            prints = [_fingerprint(t, shingle) for lo in range(0, len(texts), 1000)
                      for t in texts.slice(lo, 1000).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])
    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(run, f"id {kind}, fingerprint long"))


def _segments(distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of distance + 1 segments of nearly equal width."""
    cuts = [round(64 * i / (distance + 1)) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _mask(segments) -> int:
    bits = sum(((1 << width) - 1) << first for first, width in segments)
    return bits - (1 << 64) if bits >> 63 else bits


def linked_fingerprints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct values in ``fingerprint`` that
    differ in 1 to ``distance`` bits. A pair can appear more than once."""
    if not 1 <= distance <= 15:
        raise ValueError("distance must be from 1 to 15")
    ring = _segments(distance)
    m = len(ring)
    value = F.col("fingerprint")

    def key(i: int, flipped: int | None = None) -> Column:
        part = value.bitwiseAND(F.lit(_mask([ring[i], ring[(i + 1) % m]])))
        if flipped is not None:
            part = part.bitwiseXOR(F.lit(_mask([(flipped, 1)])))
        return F.struct(F.lit(i).alias("segment"), part.alias("bits"))

    stored = [key(i) for i in range(m)]
    asked = stored + [key(i, first + b) for i in range(m)
                      for first, width in [ring[(i + 1) % m]] for b in range(width)]
    left = prints.select(value.alias("a"), F.explode(F.array(*asked)).alias("k")).select("a", "k.*")
    right = prints.select(value.alias("b"), F.explode(F.array(*stored)).alias("k")).select("b", "k.*")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    chain = F.lit(True)
    for n in range(3, m):
        masks = F.array(*[F.lit(_mask([ring[(i + j) % m] for j in range(n)])) for i in range(m)])
        chain = chain & (F.bit_count(differing.bitwiseAND(F.get(masks, F.col("segment")))) <= n * distance // m)
    near = (F.col("a") < F.col("b")) & chain & (F.bit_count(differing) <= distance)
    return left.join(right, ["segment", "bits"]).where(near).select("a", "b")


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, shingle: int = 4, distance: int = 4,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component``, the
    smallest id that it reaches over links of at most ``distance`` bits.

    Copies share a fingerprint and are compared once. Empty texts (fingerprint
    0) are linked like any others. A row with a null id gets the component of
    its fingerprint, null if no row there has an id. Other columns are not read.
    """
    work = new_folder(spark, "simhash")
    prints = store(fingerprints(docs, shingle, id_column, text_column), work + "/prints")
    distinct = store(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), work + "/distinct")
    first = distinct.where("first is not null")
    links = (linked_fingerprints(first, distance)
             .join(first.select(F.col("fingerprint").alias("a"), F.col("first").alias("fa")), "a")
             .join(first.select(F.col("fingerprint").alias("b"), F.col("first").alias("fb")), "b"))
    components = connected_components(spark, links.select(F.col("fa").alias("a"), F.col("fb").alias("b")))
    groups = (distinct.join(components, F.col("first") == F.col("node"), "left")
              .select("fingerprint", F.coalesce("component", "first").alias("component")))
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component")
