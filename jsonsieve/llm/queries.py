"""The operators over the ``documents`` table of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonsieve.llm import (
    bpe,
    fill_in_middle,
    hard_negatives,
    jaccard_join,
    katz,
    language_id,
    line_chunks,
    mixing,
    order_minhash,
    piece_prefixes,
    repetition,
    sharding,
    unigram_counts,
)
from jsonsieve.llm.text import training_rows


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file, by default from the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat themselves too much, with the counts behind it."""
    return repetition.repetition_rules(documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix by source weights takes from each document."""
    return mixing.mix_sources(documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document under a unigram vocabulary, to plan budgets."""
    pieces = unigram_counts.pieces_of(tokenizer_file("piece_bpe_32k.model"))
    return unigram_counts.count_tokens(documents(spark, tables_dir), pieces)


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages that repeat earlier ones."""
    return line_chunks.remove_repeated_lines(documents(spark, tables_dir))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word sequences."""
    return jaccard_join.link_documents(documents(spark, tables_dir))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each document; a quarter of them is held out of training."""
    rows = documents(spark, tables_dir)
    known = language_id.learn_languages(rows.where(training_rows(F.col("doc_id"), 4)))
    return language_id.identify_language(rows.select("doc_id", "text"), known).select(
        "doc_id", (~training_rows(F.col("doc_id"), 4)).alias("held_out"), "lang_pred", "score")


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a word-pair model; a seventh is held out of training."""
    trains = training_rows(F.col("doc_id"), 7)
    return katz.score_documents(documents(spark, tables_dir), trains).select(
        "doc_id", (~trains).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def encoded_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of each document's token ids and decoded text."""
    encoded = bpe.encode_documents(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json").decode())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are."""
    return order_minhash.compare_with_next(documents(spark, tables_dir)).select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.array_join("fingerprint", " ").alias("fingerprint"),
        F.array_join("edited_fingerprint", " ").alias("edited_fingerprint"), "near_edited", "near_next")


def byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents dealt to 16 shards of nearly equal bytes."""
    return sharding.shard_documents(documents(spark, tables_dir), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def encoded_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of each document's piece ids and decoded text."""
    encoded = piece_prefixes.encode_documents(documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def middle_filling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document rearranged to learn filling in its middle, and of the text restored from that."""
    return fill_in_middle.digest_outputs(fill_in_middle.fill_in_middle(documents(spark, tables_dir)))


def hard_negative_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth row of ``embeddings``; a seventh of the labels is
    shifted by one first, as wrong labels would be."""
    rows = hard_negatives.usable(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    wrong = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).cast("int")
    return hard_negatives.mine_hard_negatives(rows.withColumn("label", wrong), F.col("vec_id") % 50 == 0).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
