import itertools
import tracemalloc

import numpy as np
import pytest

from quayside.llm import packing
from quayside.workspace import new_folder, store


@pytest.mark.parametrize("table", ["documents", "odd_documents"])
def test_pieces_join_to_the_tokenizer_ids(spark, request, tokenizer_folder, table):
    from tokenizers import Tokenizer
    path = f"{tokenizer_folder}/byte_bpe_50k.json"
    docs = request.getfixturevalue(table)
    pieces = packing.pack_documents(spark, docs, path, length=128).toPandas()
    tokenizer = Tokenizer.from_file(path)
    expected = sorted(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [packing.SEPARATOR_ID]
                      for r in docs.select("text").collect())
    run, joined = [], []
    place = pieces["sequence_id"] * 128 + pieces["offset"]
    for (_, row), at in sorted(zip(pieces.iterrows(), place), key=lambda x: x[1]):
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        # Gapless, and never over a sequence's end.
        assert at == len(run) and row["offset"] + len(ids) <= 128 and len(ids) == row["length"] > 0
        run += ids
        if row["start"] == 0:
            joined.append([])
        joined[-1] += ids
        assert row["start"] + row["length"] == len(joined[-1])
    assert sorted(joined) == expected


def test_empty_table(spark, odd_documents, tokenizer_folder):
    none = packing.pack_documents(spark, odd_documents.limit(0), f"{tokenizer_folder}/byte_bpe_50k.json")
    assert none.count() == 0


def test_white_space_and_special_tokens(tokenizer_folder):
    from tokenizers import Tokenizer
    path = f"{tokenizer_folder}/byte_bpe_50k.json"
    encoder, tokenizer = packing.TextEncoder(path), Tokenizer.from_file(path)
    parts = ["", " ", "  ", "\n", "a", "it's", "<|endoftext|>", "x\t", "½", "日本"]
    for text in map("".join, itertools.product(parts, repeat=3)):
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_encoder_memory_is_bounded(tokenizer_folder):
    encoder = packing.TextEncoder(f"{tokenizer_folder}/byte_bpe_50k.json")
    tracemalloc.start()
    try:
        # Made-up words, each of them new.
        for lo in range(0, 400_000, 1000):
            encoder.encode(" ".join(f"w{i}" for i in range(lo, lo + 1000)))
        assert tracemalloc.get_traced_memory()[0] < 40e6
    finally:
        tracemalloc.stop()


def test_long_documents_come_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield batch.select(["id"]).slice(0, 1).set_column(0, "bytes", [batch.nbytes])

    long_texts = spark.range(0, 200, 1, 1).selectExpr("id", "repeat('word ', 20000) text")
    stored = store(long_texts.mapInArrow(sizes, "bytes long"), new_folder(spark, "batches"), packing.BATCH_BYTES)
    assert stored.selectExpr("max(bytes)").first()[0] < 2 * packing.BATCH_BYTES
