import random

import numpy as np
import pytest

from quayside.llm import pieces


@pytest.fixture
def model_path(tokenizer_folder):
    return f"{tokenizer_folder}/piece_bpe_32k.model"


def test_same_ids_as_the_library(model_path, documents, odd_documents):
    from sentencepiece import SentencePieceProcessor
    library, codec, draw = SentencePieceProcessor(model_file=model_path), pieces.PieceCodec(model_path), random.Random(1)
    texts = [r["text"] for docs in (documents, odd_documents) for r in docs.collect() if r["text"]]
    texts += ["".join(draw.choice("  aabcdeinorst\n1é日") for _ in range(draw.randrange(60))) for _ in range(2000)]
    assert [ids.tolist() for ids in codec.encode(texts)] == library.encode(texts)


def test_round_trip(model_path, odd_documents):
    encoded = pieces.encode_pieces(odd_documents, model_path)
    decoded = pieces.with_decoded_text(encoded, model_path).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in decoded) == sorted(
        (str(r["doc_id"]), r["text"] or "") for r in odd_documents.collect())
    assert pieces.with_decoded_text(pieces.encode_pieces(odd_documents.limit(0), model_path), model_path).count() == 0


def test_decoding_in_parts(spark, model_path, monkeypatch):
    monkeypatch.setattr(pieces, "DECODED_IDS", 3)
    codec, texts = pieces.PieceCodec(model_path), ["one two", "", "日本\n x", "é" * 9]
    ids = codec.encode(texts)
    assert codec.decode(np.concatenate(ids), np.cumsum([0, *map(len, ids)])) == texts
    nulls = spark.createDataFrame([(1, None), (2, []), (3, ids[0].tolist())], "doc_id long, pieces array<int>")
    assert [r["text"] for r in pieces.with_decoded_text(nulls, model_path).orderBy("doc_id").collect()] == [None, "", "one two"]


def test_runs_of_joined_characters():
    groups = pieces.joined_characters(["▁ab", "bc", "x", "▁▁", "!?", "c"])
    assert sorted("".join(sorted(g)) for g in groups) == ["!?", "abc", "x"]
