"""Find and collapse periodic runs: stretches of words that repeat with one period.

The suffixes of a text are sorted, and neighbours in that order are united by
falling length of their common prefix, as Kruskal's algorithm takes edges. Every
class keeps its positions in order. When a union makes two positions neighbours
whose distance is within their common prefix, the text repeats from the first
one on with that distance as its period. The positions between would have been
united earlier if the period were not the smallest.
"""

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def sorted_suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``codes`` in order, and how many codes each shares with the
    next one. Stretches of 1, 2, 4, ... codes are named until all names differ."""
    n = len(codes)
    names, size, levels = np.unique(codes, return_inverse=True)[1], 1, []
    while names.max() < n - 1:
        levels.append((size, np.append(names, -1)))
        after = np.zeros(n, np.int64)
        after[:-size] = names[size:] + 1
        names = np.unique(names * (n + 1) + after, return_inverse=True)[1]
        size *= 2
    order = np.empty(n, np.int64)
    order[names] = np.arange(n)
    shared = np.zeros(n - 1, np.int64)
    for size, names in reversed(levels):
        shared += size * (names[order[:-1] + shared] == names[order[1:] + shared])
    return order, shared


def periodic_runs(words: list, least_words: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``words``, by start and period."""
    n = len(words)
    if n < max(least_words, least_repeats):
        return []
    code = dict(zip(words, range(n)))
    codes = np.fromiter(map(code.__getitem__, words), np.int64, n)
    order, shared = sorted_suffixes(codes)
    # A run of that many words and repeats shares at least this much with itself one period on.
    least = min(max(least_words - q, (least_repeats - 1) * q) for q in range(1, least_words + 1))
    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    order, codes, found = order.tolist(), codes.tolist(), []
    # A class is a stretch of the suffix order. Both its ends hold the other end and its positions.
    classes = {}
    for edge, common in zip(edges.tolist(), shared[edges].tolist()):
        low, small = classes.pop(edge, None) or (edge, [order[edge]])
        high, large = classes.pop(edge + 1, None) or (edge + 1, [order[edge + 1]])
        if len(small) > len(large):
            small, large = large, small
        before, reach = -1, common // (least_repeats - 1)
        for x, after in zip(small, small[1:] + [n]):
            k = bisect_left(large, x)
            # Only pairs of one position from each class are new neighbours.
            if k and before < large[k - 1] and x - large[k - 1] <= reach:
                found.append((large[k - 1], common, x - large[k - 1]))
            if k < len(large) and large[k] < after and large[k] - x <= reach:
                found.append((x, common, large[k] - x))
            large.insert(k, x)
            before = x
        classes[low], classes[high] = (high, large), (low, large)
    # Within a run every position starts a repetition; the run starts where none comes before.
    return sorted((i, common + q, q) for i, common, q in found
                  if common + q >= least_words and (i == 0 or codes[i - 1] != codes[i - 1 + q]))


def collapsed(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that a run holds after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


def _searched(batches, least_words: int, least_repeats: int):
    for batch in batches:
        for lo in range(0, batch.num_rows, 500):
            part = batch.slice(lo, 500)
            every, left = [], []
            for text in part.column("text").cast(pa.binary()).to_pylist():
                words = text.split() if text else []
                runs = periodic_runs(words, least_words, least_repeats)
                every.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                left.append(b" ".join(collapsed(words, runs) if runs else words))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(every, pa.list_(RUN)), pa.array(left, pa.binary()).cast(pa.string())],
                ["id", "runs", "collapsed"])


def collapse_periodic_runs(docs: DataFrame, least_words: int = 6, least_repeats: int = 4,
                           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, its ``runs`` and ``collapsed``, the text with
    one period left of each run, words joined by single spaces.

    A run is a longest stretch of words in which words one ``period`` apart are
    equal, for the smallest such period, with at least ``least_words`` words and
    ``least_repeats`` (2 or more) periods. Runs give their first word's number, their
    length and period in words, and are sorted by start, then period. Words end at
    ASCII white space and are compared exactly. A null or empty text has no runs
    and an empty collapsed text. Repeated rows and null ids are rows like any
    other. Other columns are not read.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(lambda b: _searched(b, least_words, least_repeats),
                        f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
            .withColumnRenamed("id", id_column))
