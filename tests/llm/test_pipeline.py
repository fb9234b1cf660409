import base64

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    docs = start = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        assert docs.columns == start.columns
        kept[name] = docs.count()
    assert kept["language"] > 0.9 * start.count()
    assert kept["secrets"] == kept["repeated passages"] <= kept["near duplicates"] < kept["language"]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_wrapped_keys_beside_a_shared_passage_are_masked(spark):
    # Made-up keys: a DER sequence of two integers, and an OpenSSH private key.
    der = b"\x30\x82\x01\x08" + (b"\x02\x81\x81" + bytes(range(1, 130))) * 2
    field = lambda value: len(value).to_bytes(4, "big") + value
    ssh = (b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + b"\0\0\0\x01" + field(bytes(range(51))) +
           field(bytes(range(136))))
    shared = " ".join(f"word{i}" for i in range(60))
    rows = [(1, f"First of all\n{shared}\n")]
    for i, key in enumerate((der, ssh), 2):
        body = base64.encodebytes(key).decode()
        rows.append((i, f"A\tkey {i}:\n-----BEGIN-----\n{body}-----END-{i}-----\n\n{shared}\n{i}  more\n"))
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars int")
    masked = corpus_pipeline.mask_secrets(spark, corpus_pipeline.cut_repeated_passages(spark, docs, ""), "")
    found = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert found.pop(1) == rows[0][1]
    assert {i: t.replace("[SECRET]\n", "[SECRET]") for i, t in found.items()} == {
        i: f"A\tkey {i}:\n-----BEGIN-----\n[SECRET]-----END-{i}-----\n\n\n{i}  more\n" for i in (2, 3)}


def test_odd_rows(spark, odd_documents):
    docs = odd_documents.selectExpr("*", "length(text) as n_chars")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() > 0
        assert stage(spark, docs.limit(0), "").count() == 0
