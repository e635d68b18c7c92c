"""The training-data operators applied to whole tables.

Each job takes a ``SparkSession`` and a folder of tables (``documents``,
``labels``, ``pages``) and returns one row per row of its table. Vocabulary
files of public tokenizers are found in the folder that the environment
variable ``TOKENIZER_DIR`` names, unless another is given.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import compression_quality, language_id, merge_automaton, mixing, nearest_examples, page_text, prefix_join, pseudonyms
from changeflow.llm import target_resampling, token_quality, web_archive
from changeflow.llm.labelled_pages import labelled_pages
from changeflow.llm.sampling import held_out
from changeflow.llm.storage import store
from changeflow.sources.tables import read_table

SUBWORD_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
KEY_SETTING = "spark.changeflow.pseudonymKey"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, line and tokenizer measures of every document, and whether the quality rules keep it."""
    documents = read_table(spark, data_dir, "documents")
    measured = store(token_quality.measure_texts(documents, tokenizer_file(SUBWORD_MODEL), keep=("lang",)), "token_quality")
    return token_quality.judge(measured, group="lang").drop("lang", "text_key")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near duplicates."""
    return prefix_join.near_duplicates(read_table(spark, data_dir, "documents"))


def page_capture_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and give the merged capture index.

    The table has no fetch times; pages are dated a second apart, in order of
    their ids.
    """
    pages = read_table(spark, data_dir, "pages").select(
        F.col("page_id").alias("id"), "url", F.timestamp_seconds(F.lit(1_767_225_600) + F.col("page_id")).alias("captured"), F.col("html").alias("payload")
    )
    return web_archive.capture_history(pages).withColumnRenamed("id", "page_id")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms, under the key that ``KEY_SETTING`` holds."""
    return pseudonymize(read_table(spark, data_dir, "documents"))


def pseudonymize(documents: DataFrame) -> DataFrame:
    """``pseudonyms.pseudonymize`` with the session's key; ``n_chars`` follows the new text.

    Without a key in ``KEY_SETTING``, the session draws one that nobody knows:
    its pseudonyms cannot be linked to those of other sessions.
    """
    conf = documents.sparkSession.conf
    if not conf.get(KEY_SETTING, ""):
        conf.set(KEY_SETTING, secrets.token_hex(32))
    return pseudonyms.pseudonymize(documents, conf.get(KEY_SETTING)).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a network trained on two thirds of the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    model = language_id.train_language_model(documents.where(~held_out()))
    return language_id.identify_languages(documents.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of one and a half times all words, weighted by source, takes of every document."""
    return mixing.mix_documents(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, by a compression model trained on two thirds of the labels."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    model = compression_quality.train_quality_model(documents, labels)
    return compression_quality.score_quality(documents.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; returns token counts and digests of both results."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = merge_automaton.encode_texts(documents, tokenizer_file(WORD_TOKENIZER), decode=True)
    return coded.select(
        "doc_id", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def main_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    model = page_text.train_tree_model(labelled_pages())
    return page_text.extract_main_text(read_table(spark, data_dir, "pages"), model).withColumn("n_chars", F.length("text").cast("long"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, from its nearest examples among two thirds of the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    index = nearest_examples.train_toxicity_index(documents, labels)
    return nearest_examples.score_toxicity(documents.select("doc_id", held_out().alias("held_out"), "text"), index).drop("text")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight and score of every document towards the benchmark's word runs, and the rank of those drawn."""
    return target_resampling.resample_towards(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
