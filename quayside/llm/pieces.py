"""Encode text into SentencePiece ids, and decode them, with a suffix array.

A batch's distinct words are joined into one text and its suffixes sorted.
Binary search then finds all occurrences of every vocabulary piece at once.
Sorted by position they form a lattice, which is relaxed from left to right:
the last piece of each prefix is the one that pair merging would leave beside
the last piece before it. The result equals that of merging the best pair first.
"""

import functools
import itertools
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, functions as F

SPACE = "▁"
# New words are indexed together up to about this many characters.
INDEX_CHARACTERS = 300_000
MEMO = 300_000
DECODED_IDS = 1 << 18
# Marks in the lattice: nothing ends here yet; a character that no piece covers.
OPEN, RAW = -2, -1


def joined_characters(pieces) -> list[set[str]]:
    """Groups of characters that stand side by side in some piece, directly or through others."""
    group = {}
    for piece in pieces:
        chars = piece.lstrip(SPACE)
        joined = set().union(chars, *(group.get(c, ()) for c in chars))
        group.update(dict.fromkeys(joined, joined))
    return list({id(g): g for g in group.values()}.values())


class PieceCodec:
    """Encoder and decoder for a pair-merging (BPE) model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.bytes = {int(self.pieces[i][1:-1], 16): i for i in ids if model.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.id_of = {self.pieces[i]: i for i in ids
                      if not (i in self.byte_of or model.is_control(i) or model.is_unknown(i))}
        self.score = {piece: model.get_score(i) for piece, i in self.id_of.items()}
        self.names = np.array(sorted(self.id_of))
        self.ends = np.char.add(self.names, chr(0x10FFFF))
        self.name_ids = np.array([self.id_of[p] for p in self.names])
        self.lengths = np.char.str_len(self.names)
        # No piece holds characters of two groups, or goes on past a space mark, so
        # runs of one group can be encoded alone. Any other character is a run itself.
        runs = [f"[{re.escape(''.join(sorted(g)))}]+" for g in joined_characters(self.id_of) if len(g) > 1]
        self.word = re.compile(f"{SPACE}*(?:{'|'.join([*runs, f'[^{SPACE}]'])})|{SPACE}+")
        # Words met of late, and those met before them.
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.beside: dict[int, bool] = {}
        texts = [bytes([self.byte_of[i]]) if i in self.byte_of else p.replace(SPACE, " ").encode()
                 for i, p in enumerate(self.pieces)]
        self.text, self.text_sizes = np.frombuffer(b"".join(texts), np.uint8), np.array(list(map(len, texts)))
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes

    def _merged(self, text: str) -> list[str]:
        """Best pair first, the leftmost on a tie."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of pieces, whether merging their joined text leaves just the two."""
        pairs, place = np.unique(left.astype(np.int64) * len(self.pieces) + right, return_inverse=True)
        known = self.beside
        for pair in [p for p in pairs.tolist() if p not in known]:
            a, b = (self.pieces[i] for i in divmod(pair, len(self.pieces)))
            known[pair] = self._merged(a + b) == [a, b]
        return np.fromiter(map(known.__getitem__, pairs.tolist()), bool, len(pairs))[place]

    def _occurrences(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, piece id) of every piece in the text, by position."""
        width = int(self.lengths.max()) + 1
        codes = np.array([text]).view(np.uint32)
        padded = np.concatenate([codes, np.zeros(width - 1, np.uint32)])
        suffixes = np.ascontiguousarray(sliding_window_view(padded, width)).view(f"U{width}").ravel()
        order = suffixes.argsort()
        suffixes = suffixes[order]
        low, high = suffixes.searchsorted(self.names), suffixes.searchsorted(self.ends)
        found = high - low
        place = np.arange(found.sum()) + np.repeat(low - np.cumsum(found) + found, found)
        start, piece = order[place], np.repeat(np.arange(len(found)), found)
        by_start = start.argsort()
        start, piece = start[by_start], piece[by_start]
        return start, start + self.lengths[piece], self.name_ids[piece]

    def _relax(self, words: list[str]) -> None:
        """Remembers the ids of new words. All words advance together, one
        character at a time; exactly one piece fits at the end of each prefix."""
        words = sorted(words, key=len, reverse=True)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        # A mark that no piece holds stands between words.
        text = "\0".join(words) + "\0"
        first = np.cumsum(sizes + 1) - sizes - 1
        word_start = np.repeat(first, sizes + 1)
        start, end, piece = self._occurrences(text)
        reach = end - word_start[start]
        by_reach = reach.argsort(kind="stable")
        start, end, piece = start[by_reach], end[by_reach], piece[by_reach]
        until = np.searchsorted(reach[by_reach], np.arange(1, sizes[0] + 2))
        longer = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
        last, before = np.full(len(text) + 1, OPEN), np.zeros(len(text) + 1, np.int64)
        for step, (lo, hi, words_left) in enumerate(zip(until, until[1:], longer), 1):
            s, e, p = start[lo:hi], end[lo:hi], piece[lo:hi]
            left = last[s]
            fits = (s == word_start[s]) | (left == RAW)
            ask = np.flatnonzero(~fits)
            fits[ask] = self._stay_apart(left[ask], p[ask])
            last[e[fits]], before[e[fits]] = p[fits], s[fits]
            ends = first[:words_left] + step
            raw = ends[last[ends] == OPEN]
            last[raw], before[raw] = RAW, raw - 1
        # Walk back from the ends of all words.
        owner, at, steps = np.arange(len(words)), first + sizes, []
        while len(owner):
            steps.append((owner, last[at], at))
            at = before[at]
            on = at > first[owner]
            owner, at = owner[on], at[on]
        owner, ids, at = (np.concatenate(x)[::-1] for x in zip(*steps))
        order = owner.argsort(kind="stable")
        owner, ids, at = owner[order], ids[order].astype(np.int32), at[order]
        cuts = np.searchsorted(owner, np.arange(len(words) + 1)).tolist()
        with_raw = set(owner[ids == RAW].tolist())
        data = ids.tobytes()
        for i, (word, (a, b)) in enumerate(zip(words, itertools.pairwise(cuts))):
            if i in with_raw:
                parts = [[p] if p != RAW else [self.bytes[x] for x in text[e - 1].encode()]
                         for p, e in zip(ids[a:b].tolist(), at[a:b].tolist())]
                self.words[word] = np.array(sum(parts, []), np.int32).tobytes()
            else:
                self.words[word] = data[4 * a:4 * b]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; a null or empty one has none."""
        split = [self.word.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.words) > MEMO:
            self.older, self.words = self.words, {}
        if len(self.beside) > MEMO:
            self.beside.clear()
        group, size = [], 0
        for word in set().union(*split).difference(self.words):
            if word in self.older:
                self.words[word] = self.older[word]
                continue
            group.append(word)
            size += len(word)
            if size > INDEX_CHARACTERS:
                self._relax(group)
                group, size = [], 0
        if group:
            self._relax(group)
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray, cuts: np.ndarray) -> list[str]:
        """The texts of the ids between each of the ``cuts`` and the next; bytes that
        are no UTF-8 become replacement characters."""
        data, ends = [], [np.zeros(1, np.int64)]
        for lo in range(0, len(ids), DECODED_IDS):
            part = ids[lo:lo + DECODED_IDS]
            sizes = self.text_sizes[part]
            until = np.cumsum(sizes)
            data.append(self.text[np.arange(until[-1]) + np.repeat(self.text_starts[part] - until + sizes, sizes)].tobytes())
            ends.append(until + ends[-1][-1])
        text, bounds = b"".join(data), np.concatenate(ends)[cuts].tolist()
        return [text[a:b].decode(errors="replace").removeprefix(" ") for a, b in itertools.pairwise(bounds)]


@functools.cache
def shared_codec(path: str) -> PieceCodec:
    """One codec for all tasks of a worker process, so that they share what it remembers."""
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, model_path: str, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``pieces``, the ids of its whole text.

    A null or empty text has no pieces. Repeated rows give repeated rows, and
    other columns are not read. ``model_path`` must exist on every executor.
    """
    def run(batches):
        codec = shared_codec(model_path)
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                ids = codec.encode(part.column("text").to_pylist())
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                pieces = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column("id"), pieces], ["id", "pieces"])
    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(run, f"id {kind}, pieces array<int>").withColumnRenamed("id", id_column))


def with_decoded_text(encoded: DataFrame, model_path: str, id_column: str = "doc_id",
                      pieces_column: str = "pieces") -> DataFrame:
    """(id, pieces, text): each row's pieces with the text that they decode to.

    Decoding gives back the text that was encoded, except that a space mark
    character in it becomes a space. Null pieces give a null text, no pieces an
    empty one.
    """
    def run(batches):
        codec = shared_codec(model_path)
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                ids = part.column("pieces")
                cuts = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
                texts = pa.array(codec.decode(ids.flatten().to_numpy(), cuts), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, pc.if_else(ids.is_valid(), texts, None)],
                                                 ["id", "pieces", "text"])
    kind = encoded.schema[id_column].dataType.simpleString()
    return (encoded.select(F.col(id_column).alias("id"), F.col(pieces_column).alias("pieces"))
            .mapInArrow(run, f"id {kind}, pieces array<int>, text string").withColumnRenamed("id", id_column))
