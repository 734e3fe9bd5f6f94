"""From raw documents to a tokenised training mix, in stages that each read what the last one stored.

``run(spark, data_dir)`` applies the stages to ``documents.parquet`` in ``data_dir``. Every stage but the
last returns the columns of ``documents``; the last adds the token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.llm import bpe, language, line_dedup, mixing, ngram_join
from cirrus.llm.batches import settle


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is of some language."""
    model = language.fit_language_model(docs)
    found = language.identify_language(docs, model, declared="lang", host="source")
    return found.where("language is not null").select(*docs.columns)


def fresh_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those that had nothing else go."""
    found = line_dedup.drop_repeated_lines(docs)
    left = found.where((F.col("lines_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.keep_one_of_each(docs)


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mixing.mix_sources(docs).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document's text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.encode_texts(docs, ranks).drop("text").withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [("language", known_language), ("line dedup", fresh_lines), ("near duplicates", one_of_each),
          ("mix", weighted_mix), ("tokens", token_ids)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
