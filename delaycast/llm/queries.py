"""Corpus jobs over a tables folder: each reads whole tables and returns its result."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from .clustering import cluster_vectors
from .corpus import crc_bucket, keep, read
from .decontamination import benchmark_items_in
from .jaccard_join import jaccard_components
from .language import language_of, train_language_model
from .licenses import licences_in
from .neighbours import nearest_neighbours, usable_vectors
from .packing import pack_documents
from .quality import quality_of, train_quality_model
from .sharding import shard_by_size
from .text_scores import count_words, default_ranks, fit_text_model, read_ranks, score_texts
from .token_files import read_token_files, write_token_files
from .tokens import default_tokenizer, read_tokenizer
from .vector_codes import compress_vectors


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, copies of a text together."""
    text = F.col("text")
    rows = read(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    return shard_by_size(rows, "size", "text_hash").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard_components(read(spark, tables_dir, "documents"), words=4, percent=85)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as token sequences of power-of-two lengths up to 2048."""
    pieces = pack_documents(read(spark, tables_dir, "documents"), read_tokenizer(default_tokenizer()), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as compressed token files and digest what is read back."""
    path = work_dir(spark, "token-files")
    write_token_files(read(spark, tables_dir, "documents"), path, read_tokenizer(default_tokenizer()), end_id=2)
    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, searched among all others."""
    vectors = usable_vectors(read(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("id % 100 = 0")).select(
        "query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its place."""
    docs = read(spark, tables_dir, "documents").select("doc_id", licences_in(F.col("text")).alias("notices"))
    return docs.select("doc_id", F.inline("notices"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from a model that has not seen a third of them."""
    docs = read(spark, tables_dir, "documents")
    held_out = crc_bucket("doc_id", 3) == 1
    model = train_language_model(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(model, F.col("text")).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from a model that has not seen a quarter of the labels."""
    docs = read(spark, tables_dir, "documents")
    held_out = crc_bucket("doc_id", 4) == 2
    model = train_quality_model(docs, read(spark, tables_dir, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality_of(model, F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, exactly or with few edits."""
    leaks = benchmark_items_in(F.col("text"), read(spark, tables_dir, "benchmark"))
    return read(spark, tables_dir, "documents").select("doc_id", leaks.alias("items")).select("doc_id", F.inline("items"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, from a model that has not seen a seventh of them."""
    docs, ranks = read(spark, tables_dir, "documents"), read_ranks(default_ranks())
    held_out = crc_bucket("doc_id", 7) == 2
    learnt = docs.where(~held_out).select("text")
    counts = keep(count_words(learnt, ranks), "word-counts")
    model = fit_text_model(learnt, counts, ranks)
    return score_texts(docs, model, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.words).cast("long").alias("train_tokens"),
        "base_score", "score")


def _digest(numbers) -> str:
    """Hash of whole numbers in decimal, joined by commas."""
    return sha256(",".join(map(str, numbers.reshape(-1).tolist())).encode()).hexdigest()


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings of 64 components in eight clusters, with each cluster's inertia and centroid."""
    found, centroids = cluster_vectors(read(spark, tables_dir, "embeddings"), "vec_id", "embedding", width=64)
    inertia = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = spark.createDataFrame(
        [(cluster, inertia[cluster], sum(inertia.values()), _digest(centroids[cluster])) for cluster in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings in 16 bytes each, with the coding error of every label."""
    codes, codebooks = compress_vectors(read(spark, tables_dir, "embeddings"), "vec_id", "embedding", "label")
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "own")
    return codes.join(labels, F.col("label").eqNullSafe(F.col("own"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(_digest(codebooks.entries) if codebooks else None).alias("codebooks_sha256"))
