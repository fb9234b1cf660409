import math
import re
from collections import Counter

import pytest

from quayside.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(queries, docs, k):
    """Every score, straight from the formula."""
    bags = [(i, Counter(t), len(t)) for i, t in ((i, terms(t)) for i, t in docs if i is not None) if t]
    n, length = len(bags), sum(size for *_, size in bags)
    held = Counter(t for _, bag, _ in bags for t in bag)
    result = []
    for key, text in set(queries):
        scored = []
        for i, bag, size in bags:
            m = 25 + 75 * size * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in terms(text))
            if score > 0:
                scored.append((-score, i))
        result += [(key, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(result)


def ranked(spark, queries, docs, k=10):
    return sorted(tuple(r) for r in lexical.rank_documents(spark, queries, docs, k).collect())


@pytest.mark.parametrize("limits", [{}, {"BLOCK_QUERIES": 15, "SCORED_CELLS": 3000}])
def test_scores_equal_the_formula(spark, data_root, documents, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical, name, value)
    # Copies of some documents, so that ties have to be broken by id.
    copies = documents.where("doc_id % 5 = 0").withColumn("doc_id", documents.doc_id + 1000)
    docs = documents.unionByName(copies).unionByName(copies.withColumn("doc_id", -copies.doc_id)).repartition(6)
    queries = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet")
    assert ranked(spark, queries, docs) == expected(
        [tuple(r) for r in queries.select("item_id", "text").collect()],
        [tuple(r) for r in docs.select("doc_id", "text").collect()], 10)


def test_odd_rows(spark, odd_documents):
    asked = [(1, "Wort WORT one"), (1, "Wort WORT one"), (1, "two"), (2, None), (3, "..."), (None, "é 12 absent")]
    queries = spark.createDataFrame(asked, "item_id int, text string")
    docs = [tuple(r) for r in odd_documents.select("doc_id", "text").collect()]
    sort = lambda rows: sorted(rows, key=str)
    rows = lexical.rank_documents(spark, queries, odd_documents, k=3).collect()
    assert sort(tuple(r) for r in rows) == sort(
        (key, rank, i, score) for q in set(asked) for key, rank, i, score in expected([q], docs, 3))
    assert ranked(spark, queries, odd_documents.limit(0)) == ranked(spark, queries.limit(0), odd_documents) == []
