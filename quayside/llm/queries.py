"""Jobs over a folder of tables: ``documents`` (doc_id, text, lang, source),
``labels`` (doc_id, quality), ``embeddings`` (vec_id, embedding) and ``benchmark``
(item_id, text), one Parquet dataset each. Every job returns one row per document, piece, vector or match,
with digests in place of long contents.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quayside.llm import (byte_repeats, language, lexical, multi_index, packing, periodic, pieces, quality,
                          repeats, secrets, sharding, simhash, vector_join)

BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(divisor: int) -> Column:
    """Splits documents into training and held-out ones by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts by kind and the list of spans."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))


    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in secrets.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(secrets.span_list(of(*secrets.BASE_KINDS)), 256).alias("base_sha256"),
                        secrets.span_list(F.col("spans")).alias("spans"))


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents."""
    docs = _table(spark, folder, "documents")
    known = language.learn_dictionaries(docs.where(_remainder(4) != 2))
    return language.identify_languages(docs, known).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), F.col("language").alias("lang_pred"), "score", "rejected")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048."""
    packed = packing.pack_documents(spark, _table(spark, folder, "documents"), tokenizer_file(BYTE_BPE))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def documents_without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without runs of 50 words that an earlier one has."""
    left = repeats.remove_repeated_words(spark, _table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, learned from four fifths of the labels."""
    docs = _table(spark, folder, "documents")
    model = quality.learn_quality(docs, _table(spark, folder, "labels").where(_remainder(5) != 0))
    return quality.score_quality(docs, model).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier one has."""
    left = byte_repeats.remove_repeated_bytes(spark, _table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and its group of near duplicates."""
    groups = simhash.near_duplicate_groups(spark, _table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return multi_index.nearest_neighbours(spark, vectors.where("vec_id % 20 = 0"), vectors).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def documents_as_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as piece ids, and the text decoded from them."""
    model = tokenizer_file(PIECE_BPE)
    encoded = pieces.encode_pieces(_table(spark, folder, "documents"), model)
    return pieces.with_decoded_text(encoded, model)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's near duplicates (cosine of 0.9 or more) and whether it is the one to keep."""
    linked = vector_join.link_similar_vectors(spark, _table(spark, folder, "embeddings"))
    return linked.select("vec_id", "n_links", F.col("component").alias("component_id"),
                         (F.col("component") == F.col("vec_id")).alias("kept"))


def documents_in_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal size, equal texts together."""
    dealt = sharding.shard_documents(spark, _table(spark, folder, "documents"), shards=8)
    return dealt.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def describe_periodic_runs(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs, the one with most repetitions, and
    digests of all runs and of the text with one period left of each."""
    found = periodic.collapse_periodic_runs(docs)
    # Quotients of word counts below ten million differ in doubles if they differ at all.
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("repeats"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return lexical.rank_documents(spark, _table(spark, folder, "benchmark"), _table(spark, folder, "documents"))
