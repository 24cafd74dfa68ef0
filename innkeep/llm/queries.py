"""Jobs over the tables of a data folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm import (byte_bpe, embedding_dedup, jaccard_join, language_id, line_rules, passage_dedup, pseudonyms,
                         source_mix, substring_dedup, token_counts, toxicity)
from innkeep.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTED_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def fold_of(folds: int) -> Column:
    """Fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def held_out(fold: int, folds: int) -> Column:
    return F.coalesce(fold_of(folds) == fold, F.lit(False))


def pseudonym_key() -> str:
    """Key of the pseudonyms, from ``PSEUDONYM_KEY`` where it is set."""
    return os.environ.get("PSEUDONYM_KEY", "innkeep")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from four fifths of those labelled."""
    docs = read_table(spark, data_dir, "documents")
    held = held_out(0, 5)
    found = language_id.predict(docs, language_id.fit(docs, ~held))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 90 per cent of their three-word shingles."""
    return jaccard_join.near_duplicates(read_table(spark, data_dir, "documents"), width=3, percent=90)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures, verdict and text without boilerplate of every document."""
    return line_rules.quality_rules(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return embedding_dedup.near_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.95)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their personal data replaced."""
    return pseudonyms.replace_personal_data(read_table(spark, data_dir, "documents"), pseudonym_key())


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 400-byte strings that occur again.

    ``text`` shows a character that was cut apart as U+FFFD; the digest is that of
    the exact bytes.
    """
    cut = substring_dedup.cut_repeated_bytes(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", *substring_dedup.cut_measures(),
                      F.make_valid_utf8(F.col("kept").cast("string")).alias("text"), "removed")


def documents_without_earlier_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 50-word passages of earlier ones."""
    return passage_dedup.remove_earlier_passages(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, with the ranks in ``TOKENIZER_DIR``."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks, with_ids=False)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 1,024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], COUNTED_FILE)
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), path, CONTEXT_TOKENS)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes of every document."""
    mixed = source_mix.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of those labelled."""
    docs = read_table(spark, data_dir, "documents")
    held = held_out(1, 3)
    lexicon = toxicity.fit(docs, read_table(spark, data_dir, "labels"), ~held)
    return toxicity.score(docs, lexicon).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
