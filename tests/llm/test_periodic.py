import random

import pytest

from quayside.llm import periodic


def expected(words, least_words, least_repeats):
    """Runs found by comparing the words with themselves, shifted by every period."""
    runs = []
    for q in range(1, len(words) // least_repeats + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            stretch = words[i:end + q]
            if end > i and len(stretch) >= max(least_words, least_repeats * q) and all(
                    stretch[p:] != stretch[:-p] for p in range(1, q)):
                runs.append((i, len(stretch), q))
            i = end + 1
    return sorted(runs)


@pytest.mark.parametrize("least", [(6, 4), (2, 2), (5, 3), (20, 2)])
def test_runs_equal_a_search_of_all_periods(least):
    draw = random.Random(3)
    for _ in range(600):
        words = [draw.choice("aab" if draw.random() < 0.5 else "abcd") for _ in range(draw.randrange(60))]
        if words and draw.random() < 0.7:
            first = draw.randrange(len(words))
            period = 1 + draw.randrange((len(words) - first) // 4 + 1)
            words[first:] = [words[first + i % period] for i in range(len(words) - first)]
        assert periodic.periodic_runs(words, *least) == expected(words, *least)


def test_overlapping_runs_keep_their_first_periods():
    words = "x a a a a a a b a b a b a b y".split()
    runs = periodic.periodic_runs(words, 6, 4)
    assert runs == [(1, 6, 1), (6, 8, 2)]
    assert periodic.collapsed(words, runs) == "x a b y".split()


def test_odd_rows(spark, odd_documents):
    found = periodic.collapse_periodic_runs(odd_documents)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert found.columns == ["doc_id", "runs", "collapsed"] and found.count() == odd_documents.count()
    assert rows[5]["collapsed"] == "Wort für Wort über alles hinaus"
    assert [tuple(r) for r in rows[5]["runs"]] == [(0, 24000, 6)]
    assert rows[2]["runs"] == [] and rows[2]["collapsed"] == rows[3]["collapsed"] == rows[4]["collapsed"] == ""
    assert periodic.collapse_periodic_runs(odd_documents.limit(0)).count() == 0
