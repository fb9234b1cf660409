"""Repeated words and bytes against a search of every window."""

import random

import numpy as np
import pytest

from quayside.llm import byte_repeats, repeats


def expected(rows, tokens, length):
    """{(id, text): kept tokens}, by looking at every window of every text."""
    split = [(i, t, tokens(t)) for i, t in rows]
    first = {}
    for i, _, found in split:
        for k in range(len(found) - length + 1 if i is not None else 0):
            window = tuple(found[k:k + length])
            first[window] = min(i, first.get(window, i))
    kept = {}
    for i, text, found in split:
        stay = np.ones(len(found), bool)
        for k in range(len(found) - length + 1 if i is not None else 0):
            if first[tuple(found[k:k + length])] < i:
                stay[k:k + length] = False
        kept[i, text] = [x for x, s in zip(found, stay) if s]
    return kept


@pytest.fixture
def passages(spark):
    """Texts made of shared, overlapping and edited passages of few words."""
    draw = random.Random(5)
    pool = [[draw.choice("abcdé") for _ in range(draw.randrange(5, 60))] for _ in range(12)]
    rows = [(draw.choice([None, *range(60)]), " ".join(sum(draw.choices(pool, k=draw.randrange(6)), [])))
            for _ in range(80)]
    return spark.createDataFrame(rows + [rows[0], (61, None), (62, "")], "doc_id long, text string")


@pytest.mark.parametrize("part", [repeats.PART, 16])
def test_words(spark, passages, monkeypatch, part):
    if part < repeats.PART:
        # Parts only matter for very long texts; small ones are tried outside Spark.
        monkeypatch.setattr(repeats, "PART", part)
        monkeypatch.setattr(repeats, "PLACE", np.uint64(2 * part - 1))
        tokens = repeats.word_tokens(" ".join("abcdefghij" * 12).encode())
        found = list(repeats._text_seeds(tokens, repeats.Search(repeats.word_tokens, 12, 5)))
        starts = np.concatenate([np.repeat(f, c) + np.concatenate([np.arange(n) for n in c]) for _, _, f, c in found])
        assert starts.tolist() == list(range(len(tokens) - 11))
        return
    want = expected([tuple(r) for r in passages.collect()], lambda t: (t or "").split(), 12)
    texts = {}
    for r in passages.collect():
        texts.setdefault(r["doc_id"], []).append(" ".join(want[r["doc_id"], r["text"]]))
    got = {}
    for r in repeats.remove_repeated_words(spark, passages, length=12).collect():
        got.setdefault(r["doc_id"], []).append(r["kept"])
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in texts.items()}


def test_bytes(spark, passages):
    want = expected([tuple(r) for r in passages.collect()], lambda t: (t or "").encode(), 30)
    texts, got = {}, {}
    for r in passages.collect():
        texts.setdefault(r["doc_id"], []).append(bytes(want[r["doc_id"], r["text"]]))
    for r in byte_repeats.remove_repeated_bytes(spark, passages, length=30).collect():
        got.setdefault(r["doc_id"], []).append(bytes(r["kept"]))
        assert r["n_removed"] == sum(s["end"] - s["start"] for s in r["removed"]) == r["n_bytes"] - len(r["kept"])
        assert all(a["end"] < b["start"] for a, b in zip(r["removed"], r["removed"][1:]))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in texts.items()}


def test_odd_rows_keep_their_columns(spark, odd_documents):
    left = repeats.cut_repeated_words(spark, odd_documents)
    assert left.columns == odd_documents.columns
    # Only the later copy of the long text goes.
    assert sorted(str(r["doc_id"]) for r in left.collect()) == sorted(
        str(r["doc_id"]) for r in odd_documents.collect() if r["doc_id"] != 6)
    assert repeats.cut_repeated_words(spark, odd_documents.limit(0)).count() == 0
    assert byte_repeats.remove_repeated_bytes(spark, odd_documents).count() == odd_documents.count()
