"""Corpus jobs over a data folder: each reads whole tables and returns one digest row per document or match."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.llm import (byte_bpe, decontaminate, fingerprints, line_chunks, near_dups, neighbours, prefix_trie, quality,
                            repeats, secret_scan, token_counts, token_files, whitening)
from admitlens.llm.tables import shared_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without byte strings of 200 bytes that start elsewhere too."""
    cut = repeats.remove_repeated_strings(_documents(spark, data_dir).select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, access keys and long hexadecimal strings in each document, with their places."""
    found = secret_scan.find_secrets(_documents(spark, data_dir))
    kinds = [F.size(F.filter("secrets", lambda s, i=i: s["kind"] == i)).cast("long").alias(f"n_{rule.kind}")
             for i, rule in enumerate(secret_scan.RULES)]
    spans = found.select("doc_id", *kinds, secret_scan.span_text().alias("spans"))
    return spans.select("doc_id", *(f"n_{rule.kind}" for rule in secret_scan.RULES),
                        F.sha2(F.col("spans").cast("binary"), 256).alias("base_sha256"), "spans")


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every 50th one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"))


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learned from two thirds of the labels; the other third can test it."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_write_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, read back from the compressed files."""
    path = shared_path(spark, "tokens")
    token_files.write_tokens(_documents(spark, data_dir), path, _tokenizer("word_bpe_49k.json"))
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def run_remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without runs of lines of 50 words or more that stand earlier too."""
    cut = line_chunks.remove_repeated_chunks(_documents(spark, data_dir))
    return cut.select("doc_id", "text", "lines_removed", "chunks_removed")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and the one document of it to keep."""
    return near_dups.near_duplicates(_documents(spark, data_dir))


def run_count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it has over 4,096 tokens."""
    counted = token_counts.count_tokens(_documents(spark, data_dir).select("doc_id", "text"),
                                        _tokenizer("piece_bpe_32k.model"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def run_byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's byte-level token ids and of the bytes decoded from them."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    tokens = byte_bpe.encode_texts(_documents(spark, data_dir).select("doc_id", "text"), ranks).drop("text")
    return byte_bpe.decode_texts(tokens, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def run_find_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the item and how much of it was found."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontaminate.find_passages(_documents(spark, data_dir), benchmark).drop(*decontaminate.KEY)


def run_whiten_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 16 whitened components of each vector, with the fit's size, explained variance and error."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    model = whitening.fit_whitening(vectors)
    explained = [] if model is None else model.explained.tolist()
    rows = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
    return rows.select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation",
        "whitened", F.get(F.lit(explained).cast("array<double>"), F.col("i")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"))


def trie_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Nodes of the trie of conversation prefixes, with a digest of the conversations that end at each."""
    nodes, ends = prefix_trie.conversation_trie(turns, conversations)
    return nodes.join(prefix_trie.digest_members(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def run_near_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document and the group of documents that it links to."""
    found = fingerprints.near_duplicates(_documents(spark, data_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
