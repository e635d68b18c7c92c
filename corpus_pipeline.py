"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents for the
next; its result is written to the cluster's shared folder and read again, so
a lost executor never sends the work back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import jobs
from changeflow.llm.language_id import UNDETERMINED, identify_languages, train_language_model
from changeflow.llm.merge_automaton import encode_texts
from changeflow.llm.mixing import mixed_texts
from changeflow.llm.prefix_join import near_duplicates
from changeflow.llm.storage import store
from changeflow.sources.tables import read_table

#: Mean probability of its best language below which a text counts as no language.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no recognisable language; fill in missing language codes."""
    found = identify_languages(docs, train_language_model(docs))
    kept = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    extra = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    return jobs.pseudonymize(docs).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights, repeating or leaving out blocks of words."""
    return mixed_texts(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text into token ids, ready for training."""
    return encode_texts(docs, jobs.tokenizer_file(jobs.WORD_TOKENIZER)).withColumn("n_tokens", F.floor(F.octet_length("token_ids") / 4))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", replace_personal_data),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
