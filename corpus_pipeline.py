"""From raw documents to the token ids of a training corpus, in five stages.

Every stage works on all that its predecessor kept; its result is written as
Parquet to the shared folder and read again, so a lost executor never sends the
run back to the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawhouse.llm import byte_pairs, language_profiles, line_templates, order_minhash, phrase_index
from pawhouse.llm.queries import table, tokenizer_file
from pawhouse.session import scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters; set ``lang`` where it was missing and there are labels to learn from."""
    found = language_profiles.identify(docs, language_profiles.learn_profiles(docs))
    known = F.col("lang_pred") != language_profiles.UNKNOWN
    kept = found.where(known | F.col("text").rlike(r"\p{L}"))
    return kept.withColumn("lang", F.coalesce("lang", F.when(known, F.col("lang_pred")))).select(docs.columns)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines whose template recurs in other documents, and documents that consist of such lines."""
    cleaned = line_templates.drop_recurring_lines(spark, docs)
    kept = cleaned.where((F.col("n_dropped") == 0) | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return order_minhash.keep_one(spark, docs).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; those without an id can't be told apart and go together."""
    found = phrase_index.find_contamination(spark, docs, table(spark, folder, "benchmark"))
    hit = found.where("n_hit > 0").select(F.col("doc_id").alias("hit_id")).distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["hit_id"]), "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document: doc_id, ids."""
    return byte_pairs.encode(docs, byte_pairs.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_recurring_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus-stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
