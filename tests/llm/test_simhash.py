import itertools
import random

import xxhash

from quayside.llm import simhash


def fingerprint(text, shingle=4):
    """Bit by bit, as the definition has it."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), 42)
              for i in range(max(1, len(words) - shingle + 1))] if words else [0]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def test_fingerprints(documents, odd_documents):
    for docs in (documents, odd_documents):
        want = sorted(fingerprint(r["text"]) for r in docs.collect())
        assert sorted(r["fingerprint"] for r in simhash.fingerprints(docs).collect()) == want


def test_every_near_pair_is_found(spark):
    draw = random.Random(8)
    prints = set()
    for _ in range(40):
        start = draw.getrandbits(64)
        prints.update(start ^ sum(1 << b for b in draw.sample(range(64), k)) for k in range(7))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    for distance in (1, 3, 4, 6):
        near = {(a, b) for a, b in itertools.combinations(sorted(signed), 2)
                if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= distance}
        assert {tuple(r) for r in simhash.linked_fingerprints(frame, distance).collect()} == near


def test_odd_rows(spark, odd_documents):
    found = [(r["doc_id"], r["component"]) for r in simhash.near_duplicate_groups(spark, odd_documents).collect()]
    assert len(found) == odd_documents.count()
    assert {(1, 1), (2, 2), (3, 2), (4, 2), (5, 5), (6, 5), (None, None)} <= set(found)
    assert simhash.near_duplicate_groups(spark, odd_documents.limit(0)).count() == 0
