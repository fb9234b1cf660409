"""Remove passages that an earlier document already has.

Seed and extend. A seed is a short run of words, chosen by winnowing so that
every window of the threshold length holds one and equal windows hold the same
one. Documents meet on equal seeds. Each seed is extended both ways as far as
the windows that chose it reach; if the whole extended run stands in an earlier
document, all its words go. Where runs round a seed differ (at the ends of a
shared passage, or beside an edit), their single windows are compared. Touching
windows then merge into maximal repeats.

The search works on sequences of 64-bit token hashes, so it serves words here
and bytes in :mod:`quayside.llm.byte_repeats`.
"""

import itertools
import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from quayside.workspace import clear, new_folder, store

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
HALF = np.uint64(32)
# Long texts are searched in parts of this many windows. Runs cut at the end of
# a part are compared window by window, so the parts do not change the result.
PART = 1 << 20
PLACE = np.uint64(2 * PART - 1)
# Bits of the filter that goes to every task when seeds are not stored. Its size
# is fixed: with very many shared seeds it lets more through, but drops none.
FILTER_BITS = 1 << 27
# Words as bytes.split() finds them.
WORD = re.compile(rb"\S+")
# Single windows are settled in this many buckets, one after the other.
WINDOW_BUCKETS = 4


@dataclass(frozen=True)
class Search:
    """How texts become tokens, the least length of a repeat and that of a seed, in tokens."""
    tokens: Callable[[bytes | None], np.ndarray]
    length: int
    seed: int


def window_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` tokens: a polynomial built by doubling."""
    if len(tokens) < length:
        return np.zeros(0, np.uint64)
    total, done, power, size = None, 0, tokens, 1
    while True:
        if length & size:
            if total is None:
                total = power
            else:
                n = len(tokens) - done - size + 1
                total = total[:n] * np.uint64(pow(BASE, size, 1 << 64)) + power[done:done + n]
            done += size
        if done == length:
            break
        n = len(power) - size
        power = power[:n] * np.uint64(pow(BASE, size, 1 << 64)) + power[size:size + n]
        size *= 2
    total = (total ^ (total >> HALF)) * MIX
    return total ^ (total >> HALF)


def _chosen(seeds: np.ndarray, reach: int) -> np.ndarray:
    """For each window of ``reach`` seeds the place of its smallest, the first on a tie."""
    best = (seeds & ~PLACE) | np.arange(len(seeds), dtype=np.uint64)
    size = 1
    while size * 2 <= reach:
        best = np.minimum(best[:-size], best[size:])
        size *= 2
    if size < reach:
        best = np.minimum(best[:len(best) - (reach - size)], best[reach - size:])
    return (best & PLACE).astype(np.int64)


def _parts(tokens: np.ndarray, search: Search):
    """For each part of a text: its place, its tokens, its seeds' hashes, and the
    first of the windows that chose each seed with their number."""
    for lo in range(0, len(tokens) - search.length + 1, PART):
        part = tokens[lo:lo + PART + search.length - 1]
        seeds = window_hashes(part, search.seed)
        chosen = _chosen(seeds, search.length - search.seed + 1)
        first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
        yield lo, part, seeds[chosen[first]], first, np.diff(first, append=len(chosen))


def _text_seeds(tokens: np.ndarray, search: Search):
    """For each seed of a text: its hash, the hash of its extended run, and the
    first of the windows that chose it with their number."""
    for lo, part, seeds, first, count in _parts(tokens, search):
        yield seeds, np.add.reduceat(window_hashes(part, search.length), first), first + lo, count


def _seed_holders(batches, search: Search):
    """The hash of every seed beside the id of its text."""
    for batch in batches:
        for lo in range(0, batch.num_rows, 500):
            part = batch.slice(lo, 500)
            found = [[seeds for _, _, seeds, _, _ in _parts(search.tokens(text), search)]
                     for text in part.column("text").cast(pa.binary()).to_pylist()]
            row = np.repeat(np.arange(len(found)), [sum(map(len, seeds)) for seeds in found])
            seeds = np.concatenate([np.zeros(0, np.uint64), *itertools.chain(*found)])
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(row)), pa.array(seeds.view(np.int64))], ["id", "seed"])


def _shared_filter(shared: DataFrame) -> np.ndarray:
    """One bit for each value of a seed modulo FILTER_BITS, set if a shared seed has it."""
    slot = F.pmod("seed", F.lit(FILTER_BITS)) + 1
    rows = (shared.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for bucket, part in rows:
        bits[(bucket - 1) * len(part):bucket * len(part)] = np.frombuffer(part, np.uint8)
    return bits


def _seeds(batches, search: Search, wanted=None):
    """``wanted`` is a broadcast filter of seeds; others are left out."""
    for batch in batches:
        for lo in range(0, batch.num_rows, 500):
            part = batch.slice(lo, 500)
            rows, columns = [], []
            for i, text in enumerate(part.column("text").cast(pa.binary()).to_pylist()):
                for found in _text_seeds(search.tokens(text), search):
                    if wanted is not None:
                        slot = found[0] % np.uint64(FILTER_BITS)
                        keep = (wanted.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0
                        found = [values[keep] for values in found]
                    rows.append(np.full(len(found[0]), i))
                    columns.append(found)
            if rows:
                seed, run, first, count = map(np.concatenate, zip(*columns))
                row = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(row), part.column("version").take(row), pa.array(seed.view(np.int64)),
                     pa.array(run.view(np.int64)), pa.array(first), pa.array(count)],
                    ["id", "version", "seed", "run", "first", "count"])


def _single_windows(batches, search: Search):
    """The hash of every single window of the asked runs."""
    for batch in batches:
        for lo in range(0, batch.num_rows, 200):
            part = batch.slice(lo, 200)
            rows, starts, hashes = [], [], []
            for i, (text, runs) in enumerate(zip(part.column("text").cast(pa.binary()).to_pylist(),
                                                 row_runs(part.column("runs")))):
                windows = window_hashes(search.tokens(text), search.length)
                at = np.flatnonzero(~kept_tokens(len(windows), runs, 1))
                rows.append(np.full(len(at), i))
                starts.append(at)
                hashes.append(windows[at].view(np.int64))
            row = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(row), part.column("version").take(row),
                 pa.array(np.concatenate(starts)), pa.array(np.concatenate(hashes))],
                ["id", "version", "first", "window"])


def row_runs(runs: pa.ListArray) -> list[tuple[np.ndarray, np.ndarray] | None]:
    """The first windows and the counts of each row's runs, None for a row without runs."""
    first, count = (runs.values.field(c).to_numpy() for c in ("first", "count"))
    return [(first[a:b], count[a:b]) if a < b else None for a, b in itertools.pairwise(runs.offsets.to_pylist())]


def kept_tokens(size: int, runs: tuple[np.ndarray, np.ndarray], length: int) -> np.ndarray:
    """Which of a text's tokens lie under none of its repeated windows."""
    first, count = runs
    edges = np.bincount(first, minlength=size + 1) - np.bincount(first + count + length - 1, minlength=size + 1)
    return np.cumsum(edges[:size]) == 0


def versioned_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, version, text); the version keeps rows apart that share an id but not a text."""
    return docs.select(F.col(id_column).alias("id"), F.hash(text_column).alias("version"),
                       F.col(text_column).alias("text"))


def repeated_runs(spark: SparkSession, texts: DataFrame, search: Search, store_seeds: bool) -> DataFrame:
    """(id, version, runs) of the rows of ``texts`` that have repeated windows,
    given as runs (first window, count). ``store_seeds`` writes the seeds once
    instead of finding them twice: more disk, less computing."""
    key = f"id {texts.schema['id'].dataType.simpleString()}, version int"
    work = new_folder(spark, "repeats")
    columns = f"{key}, seed long, run long, first long, count long"
    named = texts.where("id is not null")
    if store_seeds:
        seeds = store(named.mapInArrow(lambda b: _seeds(b, search), columns), work + "/seeds")
    else:
        seeds = named.mapInArrow(lambda b: _seed_holders(b, search), key.replace("version int", "seed long"))

    # Seeds in one document only cannot be part of a repeat.
    shared = store(seeds.groupBy("seed").agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
                   .where("lo < hi").select("seed"), work + "/shared")
    if not store_seeds:
        wanted = spark.sparkContext.broadcast(_shared_filter(shared))
        seeds = named.mapInArrow(lambda b: _seeds(b, search, wanted), columns)
    met = store(seeds.join(shared, "seed"), work + "/met")
    earliest = store(met.groupBy("seed", "run").agg(F.min("id").alias("earliest")), work + "/runs")
    varied = earliest.groupBy("seed").agg((F.count(F.lit(1)) > 1).alias("varied"))
    extended = store(met.join(earliest.join(varied, "seed"), ["seed", "run"])
                     .select("id", "version", "first", "count", "varied", "earliest")
                     .where("varied or id > earliest"), work + "/extended")
    for done in ["seeds"] * store_seeds + ["shared", "met", "runs"]:
        clear(spark, f"{work}/{done}")
    whole = extended.where("id > earliest").select("id", "version", "first", "count")

    # The earliest holder of a run can still share single windows with other runs round the seed.
    run = F.collect_list(F.struct("first", "count")).alias("runs")
    open_runs = extended.where("varied and id = earliest").groupBy("id", "version").agg(run)
    windows = store(texts.join(open_runs, ["id", "version"]).mapInArrow(
        lambda b: _single_windows(b, search), f"{key}, first long, window long"), work + "/windows")
    settled = []
    for bucket in range(WINDOW_BUCKETS):
        # The shuffle files of one bucket are gone before the next begins.
        part = windows.where(F.pmod("window", F.lit(WINDOW_BUCKETS)) == bucket)
        before = part.groupBy("window").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi")
        settled.append(f"{work}/single_{bucket}")
        store(part.join(before, "window").where("id > lo")
              .select("id", "version", "first", F.lit(1).cast("long").alias("count")), settled[-1])
    repeated = store(whole.unionByName(spark.read.parquet(*settled)).groupBy("id", "version").agg(run), work + "/repeated")
    for done in ("extended", "windows"):
        clear(spark, f"{work}/{done}")
    return repeated


def word_tokens(text: bytes | None) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.array([digest(w) for w in text.split()] if text else [], np.uint64)


def _word_search(length: int) -> Search:
    return Search(word_tokens, length, seed=min(10, length))


def _without_words(batches, length: int):
    for batch in batches:
        for lo in range(0, batch.num_rows, 500):
            part = batch.slice(lo, 500)
            total, removed, kept = [], [], []
            for text, runs in zip(part.column("text").cast(pa.binary()).to_pylist(),
                                  row_runs(part.column("runs"))):
                words = text.split() if text else []
                total.append(len(words))
                if runs:
                    words = [words[i] for i in np.flatnonzero(kept_tokens(len(words), runs, length)).tolist()]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept"])


def remove_repeated_words(spark: SparkSession, docs: DataFrame, length: int = 50, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed`` and ``kept``,
    the remaining words joined by single spaces.

    A word is removed if it lies in a run of ``length`` words that also starts
    in a document with a smaller id. Words end at ASCII white space and are
    compared exactly. A null or empty text has no words. Rows that share an id
    never remove each other's words; a row with a null id neither loses words
    nor removes any. Other columns are not read.
    """
    texts = versioned_texts(docs, id_column, text_column)
    runs = repeated_runs(spark, texts, _word_search(length), store_seeds=True)
    kind = docs.schema[id_column].dataType.simpleString()
    return (texts.join(runs, ["id", "version"], "left").select("id", "text", "runs")
            .mapInArrow(lambda b: _without_words(b, length),
                        f"id {kind}, n_words long, n_removed long, kept string")
            .withColumnRenamed("id", id_column))


def _without_runs(text: bytes, runs: tuple[np.ndarray, np.ndarray], length: int) -> bytes:
    """The text without its repeated words and the white space between them.
    Nothing is left if every word goes."""
    words = [m.span() for m in WORD.finditer(text)]
    stay = kept_tokens(len(words), runs, length)
    if not stay.any():
        return b""
    edges = np.flatnonzero(np.diff(np.concatenate([[True], stay, [True]]).astype(np.int8)))
    parts, at = [], 0
    for first, end in edges.reshape(-1, 2).tolist():
        parts.append(text[at:words[first][0]])
        at = words[end - 1][1]
    return b"".join(parts) + text[at:]


def cut_repeated_words(spark: SparkSession, docs: DataFrame, length: int = 50, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """``docs`` with all its columns, without the words that
    :func:`remove_repeated_words` removes. All white space outside the removed
    passages stays, as later steps may need the line ends; a row whose every
    word goes is left out."""
    runs = repeated_runs(spark, versioned_texts(docs, id_column, text_column), _word_search(length), store_seeds=True)

    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        left = [_without_runs(text, found, length) if found else text
                for text, found in zip(texts.cast(pa.binary()).to_pylist(), row_runs(runs))]
        return pa.array(left, pa.binary()).cast(pa.string())

    # The row travels as one column, so that no name in it can clash.
    whole = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_column).alias("id"),
                        F.hash(text_column).alias("version"))
    text = F.col("row").getField(text_column)
    left = (whole.join(runs, ["id", "version"], "left")
            .select("row", F.col("runs").isNotNull().alias("cut"),
                    F.arrow_udf(cut, "string")(text, F.col("runs")).alias("left")))
    return (left.where("not cut or left != ''")
            .select(*[(F.col("left") if c == text_column else F.col("row").getField(c)).alias(c) for c in docs.columns]))
