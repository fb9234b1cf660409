"""Remove repeated byte strings, across word and line borders.

The seed-and-extend search of :mod:`quayside.llm.repeats`, over bytes instead of
words. No suffixes are sorted: equal strings meet by the hashes of a sample of
their positions, and what the sample leaves open is compared string by string.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quayside.llm.repeats import Search, kept_tokens, repeated_runs, row_runs, versioned_texts

# A random 64-bit number for each byte value.
BYTE_HASHES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)


# Long enough that few seeds are shared by chance, as common phrases are.
SEED_BYTES = 24


def byte_tokens(text: bytes | None) -> np.ndarray:
    return BYTE_HASHES[np.frombuffer(text or b"", np.uint8)]


def _without_bytes(batches, length: int):
    for batch in batches:
        for lo in range(0, batch.num_rows, 500):
            part = batch.slice(lo, 500)
            total, removed, spans, kept = [], [], [], []
            for text, runs in zip(part.column("text").cast(pa.binary()).to_pylist(),
                                  row_runs(part.column("runs"))):
                text, cut = text or b"", []
                total.append(len(text))
                if runs:
                    stay = kept_tokens(len(text), runs, length)
                    edges = np.flatnonzero(np.diff(np.concatenate([[True], stay, [True]]).astype(np.int8)))
                    cut = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
                    text = np.frombuffer(text, np.uint8)[stay].tobytes()
                removed.append(total[-1] - len(text))
                spans.append(cut)
                kept.append(text)
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, span), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "n_removed", "removed", "kept"])


def remove_repeated_bytes(spark: SparkSession, docs: DataFrame, length: int = 50, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` of its UTF-8 text, ``n_removed``,
    the maximal ``removed`` spans (start, end exclusive) and ``kept``, the
    remaining bytes.

    A byte is removed if it lies in a string of ``length`` bytes that also
    starts in a document with a smaller id. What is left need not be valid
    UTF-8. A null or empty text has no bytes. Rows that share an id never remove
    each other's bytes; a row with a null id neither loses bytes nor removes
    any. Other columns are not read.
    """
    search = Search(byte_tokens, length, seed=min(SEED_BYTES, length))
    kind = docs.schema[id_column].dataType.simpleString()
    texts = versioned_texts(docs, id_column, text_column)
    runs = repeated_runs(spark, texts, search, store_seeds=False)
    return (texts.join(runs, ["id", "version"], "left").select("id", "text", "runs")
            .mapInArrow(lambda b: _without_bytes(b, length),
                        f"id {kind}, n_bytes long, n_removed long, removed array<struct<start:long,end:long>>, kept binary")
            .withColumnRenamed("id", id_column))
