"""Turn raw documents into a tokenised training mix.

Each stage takes what its predecessor kept and is written as Parquet before the
next one starts, so a stage can be inspected, and a lost executor never costs
more than the stage at work.  ``run`` returns the tokens of the final mix.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm import byte_bpe, jaccard_join, language_id, pseudonyms, source_mix
from innkeep.llm.queries import RANK_FILE, pseudonym_key
from innkeep.session import scratch_path
from innkeep.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without letters.

    The predicted language replaces a missing one.  Where no document has a
    label to learn from, it is ``und``.
    """
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    given = docs.where(language_id.has_letters("text")).select(rest, "text")
    known = language_id.predict(given, language_id.fit(docs), ("rest", "text"))
    kept = {"text": F.col("text"), "lang": F.coalesce("rest.lang", "lang_pred")}
    return known.select(*[kept.get(c, F.col("rest")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return jaccard_join.without_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data and secrets."""
    replaced = pseudonyms.replace_personal_data(docs, pseudonym_key())
    if "n_chars" not in docs.columns:
        return replaced
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its target weight.

    Documents are told apart by a hash of all their columns, since ids can be
    null or shared.
    """
    row = F.xxhash64(*docs.columns).alias("row")
    mixed = source_mix.mix_sources(docs.select(row.alias("doc_id"), "text", "source"))
    copies = mixed.where("copies > 0").groupBy(F.col("doc_id").alias("row")).agg(F.max("copies").alias("copies"))
    taken = docs.select(row, F.struct(*docs.columns).alias("whole")).join(copies, "row")
    return taken.select("whole", F.explode(F.sequence(F.lit(1), "copies"))).select("whole.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the decoded text."""
    return byte_bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
