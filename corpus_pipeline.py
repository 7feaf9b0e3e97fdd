"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and all that its predecessor kept, and returns
what it keeps, with the columns of documents; the last returns packed pieces
with their token ids, from which the sequences can be put together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitlab.llm.contamination import find_leaks
from gaitlab.llm.language import GRAM_BYTES, UNKNOWN, fit_languages, identify_languages
from gaitlab.llm.packing import pack_documents
from gaitlab.llm.secrets import redact_secrets, scan_new_blobs
from gaitlab.llm.similar_texts import join_similar
from gaitlab.llm.tables import read_table, small_or_shuffled

LEAST_LANGUAGE_SCORE = 0.1
# with fewer n-grams than this, one of them alone decides whether a text reaches the score
LEAST_GRAMS = round(1 / LEAST_LANGUAGE_SCORE)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and texts that resemble no language of the labelled rows.

    Texts with letters that are too short to judge stay. Without labelled rows all texts stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs
    short = F.octet_length("text") < GRAM_BYTES + LEAST_GRAMS - 1
    found = identify_languages(docs, model)
    return found.where((F.col("lang_pred") != UNKNOWN) & (short | (F.col("score") >= LEAST_LANGUAGE_SCORE))).select(docs.columns)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """docs with _row, a value of each pair of id and text, for ids that are null or shared."""
    return docs.withColumn("_row", F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows that repeat an id and its text are kept once. A row without an id stays only if
    no other row of its group has one.
    """
    keyed = with_row_keys(docs)
    groups = join_similar(keyed.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id").checkpoint()
    linked = groups.where("_row <> component_id")
    members = linked.union(linked.select("component_id", "component_id")).distinct().checkpoint()
    named = keyed.select("_row", "doc_id").join(small_or_shuffled(members), "_row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = named.groupBy("component_id").agg(F.min(order)["_row"].alias("_row")).select("_row").checkpoint()
    copies = members.select("_row").join(small_or_shuffled(first), "_row", "left_anti").checkpoint()
    kept = keyed.join(small_or_shuffled(copies), "_row", "left_anti").select(docs.columns)
    repeated = groups.groupBy("_row").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed = with_row_keys(docs)
    texts = keyed.select(F.col("_row").alias("doc_id"), "text")
    leaks = find_leaks(texts, read_table(spark, data_dir, "benchmark")).select(F.col("doc_id").alias("_row")).distinct().checkpoint()
    return keyed.join(small_or_shuffled(leaks), "_row", "left_anti").select(docs.columns)


def redact_found_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets inside the texts; every document stays."""
    redacted = redact_secrets(docs, scan_new_blobs(docs).checkpoint())
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", redact_found_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of data_dir."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stage(spark, docs, data_dir).checkpoint()
    return docs
