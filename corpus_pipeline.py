"""Turn a table of documents into packed training sequences.

Every stage takes the session, the documents that the stage before it kept, and
the folder with the other tables. Between stages the documents are written and
read again.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from quayside.llm import language, packing, queries, repeats, secrets, simhash
from quayside.workspace import new_folder, store


def _with_length(docs: DataFrame) -> DataFrame:
    """Documents with ``n_chars``, if they have it, as their changed text has it."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is clear."""
    answer = language.language_of(F.col("text"), language.learn_dictionaries(docs))
    return docs.where(~answer.getField("rejected"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Repeated rows become one; rows without an id cannot be told apart and stay.
    """
    groups = simhash.near_duplicate_groups(spark, docs)
    kept = groups.where("doc_id = component").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
    return named.unionByName(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those with nothing else go.

    What is left keeps its line ends, by which wrapped keys are found.
    """
    return _with_length(repeats.cut_repeated_words(spark, docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, with a mask in place of each secret."""
    return _with_length(docs.withColumn("text", secrets.redact(F.col("text"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, laid out in training sequences."""
    return packing.pack_documents(spark, docs, queries.tokenizer_file(queries.BYTE_BPE))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = new_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES[:-1]):
        docs = store(stage(spark, docs, folder), f"{work}/{i}")
    return STAGES[-1][1](spark, docs, folder)
