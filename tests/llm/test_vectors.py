"""Vector search and vector links against comparisons of all pairs."""

import numpy as np
import pytest

from quayside.llm import multi_index, vector_join


@pytest.fixture
def vectors(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + draw.normal(size=16) * 0.15).tolist()) for i in range(500)]
    rows += [(500 + i, rows[3][1]) for i in range(60)]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15, [1.0, 2.0], []]
    rows += [(600 + i, v) for i, v in enumerate(odd)] + [(None, rows[0][1])]
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cell string")


def usable(vectors):
    rows = [r for r in vectors.collect() if r["vec_id"] is not None and r["vec_id"] < 600]
    return np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows])


@pytest.mark.parametrize("share", [1.0, 0.6])
def test_nearest_neighbours(spark, vectors, monkeypatch, share):
    monkeypatch.setattr(multi_index, "BLOCK_ROWS", 50)
    ids, rows = usable(vectors)
    found = {}
    for r in multi_index.nearest_neighbours(spark, vectors.where("vec_id % 20 = 0"), vectors, 20, share=share).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["id"], r["score"])
    hits = []
    for query in ids[ids % 20 == 0]:
        scores = (rows * rows[ids == query][0]).sum(axis=1)
        others = ids != query
        order = np.lexsort((ids[others], -scores[others]))[:20]
        want = list(zip(ids[others][order].tolist(), scores[others][order].tolist()))
        got = [found[query][k] for k in range(1, 21)]
        hits.append(len({i for i, _ in want} & {i for i, _ in got}) / 20)
        if share == 1:
            assert got == want
    assert np.mean(hits) > 0.9


@pytest.mark.parametrize("size, copies", [(10, 1), (25, 1), (25, 8)])
def test_small_tables_give_all_they_have(spark, size, copies):
    draw = np.random.default_rng(size)
    rows = [(i, draw.normal(size=8).tolist()) for i in range(size)]
    rows += rows[:1] * (copies - 1)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = multi_index.nearest_neighbours(spark, table.distinct(), table).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in found} == {
        i: min(20, len(rows) - (copies if i == 0 else 1)) for i in range(size)}


@pytest.mark.parametrize("block", [50, 8192])
def test_links(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(vector_join, "BLOCK_ROWS", block)
    ids, rows = usable(vectors)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = ids.copy()
    while True:
        least = np.where(near, label[None], label.max()).min(axis=1)
        if (least == label).all():
            break
        label = least
    want = {i: (n - 1, c) for i, n, c in zip(ids.tolist(), near.sum(axis=1).tolist(), label.tolist())}
    want |= {i: (0, i) for i in [*range(600, 607), None]}
    got = {r["vec_id"]: (r["n_links"], r["component"]) for r in vector_join.link_similar_vectors(spark, vectors).collect()}
    assert got == want


def test_empty_tables(spark, vectors):
    none = vectors.limit(0)
    assert multi_index.nearest_neighbours(spark, none, none).count() == 0
    assert vector_join.link_similar_vectors(spark, none).count() == 0
    assert vector_join.link_similar_vectors(spark, vectors.where("vec_id >= 600")).count() == 7
