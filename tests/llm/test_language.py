from pyspark.sql import functions as F

from quayside.llm import language


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    known = language.learn_dictionaries(docs.where(~held))
    found = language.identify_languages(docs.where(held), known).join(docs, "doc_id").toPandas()
    long = found[found["n_chars"] > 100]
    assert (long["language"] == long["lang"]).mean() > 0.95
    assert found["score"].between(0, 1).all() and found["rejected"].mean() < 0.05


def test_a_language_with_one_short_text(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    # Made-up texts: one short text in a language of its own, and one without letters.
    rare = spark.createDataFrame([(-1, "Huomenna sataa vettä koko päivän.", "fi"), (-2, "12 + 30", "xx")], docs.schema)
    known = language.learn_dictionaries(docs.where(~held).unionByName(rare))
    assert "fi" in known and "xx" not in known
    found = language.identify_languages(docs.where(held).unionByName(rare), known).join(
        docs.unionByName(rare), "doc_id").toPandas()
    long = found[found["text"].str.len() > 100]
    assert (long["language"] == long["lang"]).mean() > 0.95
    assert found["rejected"].mean() < 0.05
    assert found.set_index("doc_id").loc[-1, "language"] == "fi"


def test_odd_rows(odd_documents):
    known = language.learn_dictionaries(odd_documents)
    assert set(known) == {"de", "en"}
    found = {(r["doc_id"], r["language"], r["rejected"]) for r in
             language.identify_languages(odd_documents, known).collect()}
    assert {(2, "und", True), (3, "und", True), (4, "und", True), (7, "und", True), (5, "de", False)} <= found


def test_nothing_to_learn_from(odd_documents):
    assert language.learn_dictionaries(odd_documents.limit(0)) == {}
    assert {r["language"] for r in language.identify_languages(odd_documents, {}).collect()} == {"und"}
