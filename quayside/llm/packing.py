"""Pack tokenised documents into fixed-length training sequences.

All documents form one long run of tokens, cut every ``length`` tokens. The
first pass tokenises each document once and stores its ids with its offset
within its partition; prefix sums over the partitions' totals then give every
document its place in the run, and the second pass cuts it at the sequence
boundaries. Only the last sequence can be short.
"""

import array
import itertools
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from quayside.workspace import new_folder, store

SEPARATOR_ID = 1
ENCODED = "id string, partition int, start long, tokens long, ids binary"
PIECE = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
# A worker remembers up to twice as many words, at about 200 bytes each.
MEMO_WORDS = 60_000
# Documents reach a worker in batches of about this size, however long they are.
BATCH_BYTES = 4 << 20


def _byte_of_character() -> dict[str, int]:
    """The byte that each character stands for in a byte-level vocabulary:
    printable Latin-1 characters are themselves, the other bytes follow from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TextEncoder:
    """Ids of whole texts from a byte-level BPE tokenizer file.

    Such a tokenizer never joins text across a single space between words, so
    words are encoded once, by a faster encoder over the same vocabulary, and
    remembered. Texts where that does not hold (white space next to white
    space, special tokens) go to the tokenizer whole.
    """

    WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        as_byte = _byte_of_character()
        ranks = {bytes(as_byte[c] for c in word): i
                 for word, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        self.encode_word = tiktoken.Encoding(
            "words", pat_str=self.WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        # Words met of late, and those met before them.
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.gaps = re.compile(r"\s{2}")

    def _bytes(self, ids: list[int]) -> bytes:
        return array.array(self.code, ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of one text as unsigned integers, 2 or 4 bytes each."""
        if self.gaps.search(text) or any(s in text for s in self.special):
            return self._bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        first, *rest = text.split(" ")
        if len(self.words) > MEMO_WORDS:
            self.older, self.words = self.words, {}
        known = self.words
        for word in set(rest).difference(known):
            known[word] = self.older.get(word) or self._bytes(self.encode_word(" " + word))
        return self._bytes(self.encode_word(first)) + b"".join(map(known.__getitem__, rest))


def _encoded(batches, path: str):
    encoder = TextEncoder(path)
    end = array.array(encoder.code, [SEPARATOR_ID])
    part, at = TaskContext.get().partitionId(), 0
    for batch in batches:
        for lo in range(0, batch.num_rows, 256):
            piece = batch.slice(lo, 256)
            ids = [encoder.encode(t or "") + end.tobytes() for t in piece.column(1).to_pylist()]
            sizes = np.array([len(x) // end.itemsize for x in ids], np.int64)
            starts = at + np.cumsum(sizes) - sizes
            at += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(starts),
                 pa.array(sizes), pa.array(ids, pa.binary())], ["id", "partition", "start", "tokens", "ids"])


def _cut(batches, first: dict[int, int], length: int):
    """Each document's pieces; one that crosses a boundary has one for each sequence."""
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    for batch in batches:
        for lo in range(0, batch.num_rows, 256):
            docs = batch.slice(lo, 256)
            rows = []
            for i, (data, part, start, size) in enumerate(zip(*(
                    docs.column(c).to_pylist() for c in ("ids", "partition", "start", "tokens")))):
                place, width = first[part] + start, len(data) // size
                wide = np.frombuffer(data, f"<u{width}").astype("<u4")
                cuts = [0, *range(length - place % length, size, length), size]
                for a, b in itertools.pairwise(cuts):
                    rows.append((i, a, b - a, wide[a:b].tobytes(), size, *divmod(place + a, length)))
            row, *columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [docs.column("id").take(pa.array(row, pa.int64())), *map(pa.array, columns, types)],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str, length: int = 2048,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: the document's id, ``start`` (its ids before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    and the piece's ``sequence_id`` and ``offset`` there.

    Each document ends with SEPARATOR_ID. A null or empty text is that id
    alone, repeated rows are packed each time, an empty table gives no piece,
    and other columns are not read. ``tokenizer_path`` must exist on every
    executor.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    work = new_folder(spark, "packing")
    stored = store(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        lambda batches: _encoded(batches, tokenizer_path), ENCODED.replace("id string", f"id {kind}")), work, BATCH_BYTES)
    # One row per partition of the first pass.
    totals = sorted(stored.groupBy("partition").agg(F.sum("tokens")).collect())
    sums = itertools.accumulate((n for _, n in totals), initial=0)
    first = {part: before for (part, _), before in zip(totals, sums)}
    return (stored.mapInArrow(lambda batches: _cut(batches, first, length), f"id {kind}, {PIECE}")
            .withColumnRenamed("id", id_column))
