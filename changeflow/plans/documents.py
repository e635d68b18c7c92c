"""Document jobs over the movie index: load, get, match, filter, page, search."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.text import highlight
from changeflow.operators import documents as D
from changeflow.schemas import MOVIE_SCHEMA
from changeflow.session import new_output_dir
from changeflow.sinks.keyed_table import KeyedTable
from changeflow.sources.tables import read_table

log = logging.getLogger(__name__)

MOVIE_INDEX = "movie_index_5"
DEFAULT_QUERY = "天龙"
DEFAULT_ACTOR = "温若岚"
INDEX_COLUMNS = ["index_name", "doc_id", "version", *D.BODY]


def movie_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every movie document sent to an index."""
    return read_table(spark, data_dir, "movie_docs")


def index_documents(spark: SparkSession, items: DataFrame, root: str) -> tuple[KeyedTable, int]:
    """Bulk-load ``items`` into the indexes kept under ``root``.

    A higher version of a doc id replaces a lower one; an empty input leaves
    the indexes unchanged. Returns the table and the number of distinct items
    written.
    """
    table = KeyedTable(spark, root, keys=["doc_id"], order=["version"], values=["version", *D.BODY], partition_column="index_name")
    distinct_items = items.select("index_name", "doc_id", "version").distinct().count()
    if distinct_items:
        table.upsert(items.select(*INDEX_COLUMNS))
    return table, distinct_items


def index_movie_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all movie documents into their indexes; each index's content.

    The number of items written is logged.
    """
    table, written = index_documents(spark, movie_items(spark, data_dir), new_output_dir(spark, "movie_indexes"))
    log.info("indexed %d movie document items under %s", written, table.root)
    body = T.StructType([MOVIE_SCHEMA[c] for c in INDEX_COLUMNS])
    return table.read_or_empty(body)


def current_movies(spark: SparkSession, data_dir: str, index_name: str = MOVIE_INDEX) -> DataFrame:
    """The current documents of one index; the index filter reaches the scan."""
    return D.current_documents(D.in_index(movie_items(spark, data_dir), index_name))


def get_movies_by_id(
    spark: SparkSession, data_dir: str, ids: DataFrame | None = None, index_name: str = MOVIE_INDEX
) -> DataFrame:
    """Current documents of an index for a whole set of doc ids at once.

    Without ``ids``, looks up every doc id that any other index holds.
    """
    if ids is None:
        ids = movie_items(spark, data_dir).where(F.col("index_name") != index_name).select("doc_id")
    docs = D.get_by_ids(current_movies(spark, data_dir, index_name), ids)
    return docs.select("doc_id", "version", *D.BODY)


def match_movie_names(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Movies whose title shares a token with ``query``."""
    docs = D.match(current_movies(spark, data_dir), query)
    return docs.select("doc_id", "name", D.matched_tokens(F.col("name"), query).cast("int").alias("matched"))


def filter_movies_by_actor(spark: SparkSession, data_dir: str, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Movies listing an actor named exactly ``actor``."""
    docs = D.with_actor(current_movies(spark, data_dir), actor)
    return docs.select("doc_id", "name", D.actor_appearances(actor).cast("int").alias("appearances"))


def page_movies_by_score(
    spark: SparkSession, data_dir: str, order: str = "desc", start: int = 0, size: int = 20
) -> DataFrame:
    """One page of an index sorted on score."""
    page = D.sort_page(current_movies(spark, data_dir), "score", order == "desc", start, size)
    return page.select("rank", "doc_id", "score")


def highlight_movie_names(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Matching titles with each matching token wrapped in ``<em>`` tags."""
    docs = D.match(current_movies(spark, data_dir), query)
    return docs.select("doc_id", highlight(F.col("name"), query).alias("highlight"))


def search_movies_score_desc(
    spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY, actor: str = DEFAULT_ACTOR
) -> DataFrame:
    """Title match plus exact actor, highest score first, first 20 hits."""
    return D.search(current_movies(spark, data_dir), query, actor, descending=True, start=0, size=20)


def search_movies_score_asc(
    spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY, actor: str = DEFAULT_ACTOR
) -> DataFrame:
    """Title match plus exact actor, lowest score first, first 10 hits."""
    return D.search(current_movies(spark, data_dir), query, actor, descending=False, start=0, size=10)
