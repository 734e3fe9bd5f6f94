"""One function per operator, ``(spark, data_dir) -> DataFrame``, over the tables in ``data_dir``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.llm import (
    bpe, chat, importance, language, line_dedup, mixing, near_vectors, neighbours, ngram_join, passages, secrets,
    wrappers,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of ids and bytes."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    joined = F.translate(F.col("ids").cast("string"), "[] ", "")
    return bpe.decode_ids(encoded.drop("text"), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the target-weight mix takes from every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the plain patterns, and all spans."""
    found = secrets.scan_secrets(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")

    def spans(array: Column) -> Column:
        return F.array_join(F.transform(array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(spans(base), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"),
                        F.array_max(F.col("secrets")["bits"]).alias("hardest_bits"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and digest what can be read back from the formatted text."""
    out = chat.format_chats(turns)
    lines = F.transform(F.col("turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (out.withColumn("turns", chat.read_turns(F.col("formatted")))
            .withColumn("loss_text", chat.read_loss_text(F.col("segments")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                    F.length("loss_text").cast("long").alias("loss_chars"),
                    F.sha2("loss_text", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "bad_turn"))


def ngram_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: shingles and component of every document."""
    return ngram_join.link_documents(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest_neighbours(_table(spark, data_dir, "embeddings"), "vec_id % 100 = 0")


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings: links and component of every vector."""
    return near_vectors.link_vectors(_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; null where no language explains its text."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit_language_model(docs)
    return language.identify_language(docs, model, declared="lang", host="source").select(
        "doc_id", "language", "probability", F.col("language").isNotNull().alias("kept"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = wrappers.extract_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"),
                        F.length("main_text").cast("long").alias("n_chars"))


def line_dedup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of 20 words or more that repeat earlier ones: counts and a digest of its words."""
    found = passages.drop_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["first"])
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(words, 256).alias("kept_sha256"))


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like the benchmark texts: weight and score of every document, and the rank of those drawn."""
    return importance.draw_by_importance(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
