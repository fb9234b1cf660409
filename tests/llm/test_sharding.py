from collections import defaultdict

import pytest

from quayside.llm import sharding


def checked(spark, docs, shards):
    """The shards' loads, once ids, texts, slots and groups are as promised."""
    rows = sharding.shard_documents(spark, docs, shards).collect()
    assert sorted((str(r["doc_id"]), str(r["text"])) for r in rows) == sorted(
        (str(r["doc_id"]), str(r["text"])) for r in docs.collect())
    slots, homes, loads = defaultdict(list), defaultdict(set), [0] * shards
    for r in rows:
        assert r["size"] == len((r["text"] or "").encode()) + 1
        slots[r["shard"]].append(r["slot"])
        homes[r["text"] or ""].add(r["shard"])
        loads[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    return loads


def test_documents(spark, documents):
    loads = checked(spark, documents, 8)
    assert max(loads) - min(loads) < 0.001 * sum(loads)


@pytest.mark.parametrize("parts", [1, 4])
def test_bundles_of_small_groups(spark, documents, monkeypatch, parts):
    monkeypatch.setattr(sharding, "PARTS", parts)
    checked(spark, documents.repartition(5), 3)


def test_odd_rows(spark, odd_documents):
    checked(spark, odd_documents, 4)
    checked(spark, odd_documents.limit(0), 4)


def test_largest_first():
    assert sharding.least_loaded([2, 3, 7, 5, 4, 3], 2) == [0, 0, 0, 1, 1, 1]
