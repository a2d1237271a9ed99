"""The corpus operators applied to whole tables of a folder, with digests of their outputs.

Each function takes a session and the folder that holds the tables as
``NAME.parquet``; tokenizer files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawhouse.llm import (
    article_text,
    byte_pairs,
    chat_format,
    disclosure,
    language_profiles,
    line_templates,
    order_minhash,
    phrase_index,
    posting_lists,
    repeated_runs,
    sequence_files,
    vector_codes,
    web_archive,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id of its near-duplicate class (the least doc_id in it)."""
    return order_minhash.near_duplicates(spark, table(spark, folder, "documents")).select("doc_id", "class_id")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and digest both."""
    ranks = byte_pairs.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    tokens = byte_pairs.decode(byte_pairs.encode(table(spark, folder, "documents"), ranks), ranks)
    return tokens.select(
        "doc_id", F.array_size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in a passage of the benchmark, and in which items."""
    found = phrase_index.find_contamination(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.array_size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def recurring_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs in other documents."""
    cleaned = line_templates.drop_recurring_lines(spark, table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_dropped")


def held_out() -> Column:
    """Whether a document is kept out of learning, by its doc_id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from profiles of the documents that are not held out."""
    docs = table(spark, folder, "documents")
    profiles = language_profiles.learn_profiles(docs.where(~held_out()))
    return language_profiles.identify(docs.select("doc_id", held_out().alias("held_out"), "text"), profiles).drop("text")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data or terms that disclose it."""
    found = disclosure.find_personal_data(spark, table(spark, folder, "documents"))
    kinds = F.transform("base", lambda s: s.kind)
    counts = [(F.array_size("base") - F.array_size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{kind}")
              for k, kind in enumerate(disclosure.PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(disclosure.span_list(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        disclosure.span_list(F.col("spans")).alias("spans"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and digest what reading the output gives back."""
    made = chat_format.format_conversations(conversations)
    back = made.select("conv_id", F.length("formatted").cast("bigint").alias("formatted_chars"),
                       chat_format.read_turns(F.col("formatted")).alias("turns"),
                       F.array_join(chat_format.read_trained_texts(F.col("formatted"), F.col("loss_spans")), "").alias("trained"))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return back.select("conv_id", F.array_size("turns").cast("bigint").alias("n_turns"),
                       F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
                       F.length("trained").cast("bigint").alias("loss_chars"), F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
                       "formatted_chars")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vec_id."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return posting_lists.search(spark, vectors, vectors.where("vec_id % 20 = 0"), k=20)


def sequence_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents as sequence files and digest what reading them gives back."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        shards = sequence_files.write_sequences(spark, table(spark, folder, "documents"), file.read(), end_id=2)
    return sequence_files.read_documents(shards)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, index the archives, and look every page up again."""
    pages = table(spark, folder, "pages")
    index = web_archive.build_index(spark, web_archive.write_archive(spark, pages))
    stored = F.col("payload").isNotNull()
    return web_archive.look_up(index, pages).select(
        "page_id", F.when(stored, F.octet_length("payload").cast("bigint")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type", "refers_to")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return article_text.extract_articles(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def run_digests(docs: DataFrame) -> DataFrame:
    """How often each document repeats itself: its longest run in periods, and digests of all runs and of the text without them."""
    found = repeated_runs.collapse_runs(docs)
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run.length * best.period > best.length * run.period, run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def vector_code_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code, its error and that of its label, and a digest of the codebooks."""
    codes, codebooks = vector_codes.compress_vectors(spark, table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()
    return vector_codes.with_label_errors(codes).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
