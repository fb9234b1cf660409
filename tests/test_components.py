"""Connected components against a plain union of sets."""

import random

from quayside.operators.components import connected_components


def test_components_match_sets(spark):
    draw = random.Random(3)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(200)]
    edges += [(i, i + 1) for i in range(400, 460)] + [(500, n) for n in range(501, 560)] + [(7, 7), (1, 2), (1, 2)]
    groups = {}
    for a, b in edges:
        if a != b:
            merged = groups.get(a, {a}) | groups.get(b, {b})
            groups.update(dict.fromkeys(merged, merged))
    frame = spark.createDataFrame(edges + [(None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(spark, frame).collect()}
    assert found == {n: min(g) for n, g in groups.items()}


def test_no_edges(spark):
    assert connected_components(spark, spark.createDataFrame([], "a long, b long")).count() == 0
