"""From raw documents to token ids: one corpus through five stages.

Each stage gets the table that the one before it has written and returns the next one.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonsieve.llm import bpe, jaccard_join, language_id, line_chunks, mixing, queries
from jsonsieve.llm.text import cut
from jsonsieve.operators.joins import small_side

#: Texts with a smaller share of n-grams in common with every known language are rejected.
LEAST_LANGUAGE_SCORE = 0.2


def packed(docs: DataFrame, *more: str) -> DataFrame:
    """The columns that an operator needs, and all but the text as one value beside them, safe
    from the names of its results."""
    others = F.struct(*[c for c in docs.columns if c != "text"])
    return docs.select("doc_id", "text", *more, others.alias("document"))


def unpacked(found: DataFrame, docs: DataFrame, **new: Column) -> DataFrame:
    """The columns of ``docs`` again, with the text as it is now and other ``new`` values."""
    values = {"text": F.col("text")} | new
    return found.select(*[(values[c] if c in values else F.col("document")[c]).cast(docs.schema[c].dataType).alias(c)
                          for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in. Texts without letters go."""
    found = language_id.identify_language(packed(docs), language_id.learn_languages(docs))
    return unpacked(found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that earlier ones have; those that consist of nothing else go."""
    left = line_chunks.remove_repeated_lines(packed(docs)).where("removed_lines = 0 OR text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'")
    if "n_chars" not in docs.columns:
        return unpacked(left, docs)
    return unpacked(left, docs, n_chars=F.when(F.col("removed_lines") > 0, F.char_length("text")).otherwise(F.col("document")["n_chars"]))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = cut(jaccard_join.link_documents(docs))
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id")
    kept = docs.join(small_side(first), "doc_id", "left_semi").select(docs.columns)
    repeated = not groups.groupBy("doc_id").count().where("count > 1").isEmpty()
    return kept.dropDuplicates(["doc_id"]) if repeated else kept


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One and a half times the corpus: every document once, scarce sources up to twice."""
    return unpacked(mixing.repeat_rows(mixing.mix_sources(packed(docs, "source"), min_epochs=1.0)), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, with the text they decode to."""
    return bpe.encode_documents(docs, queries.tokenizer_file("word_bpe_49k.json").decode())


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near copies", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = queries.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = cut(stage(spark, docs, sf_dir))
    return docs
