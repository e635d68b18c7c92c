"""Document search over a nested table: lookup, match, filter, sort, page,
highlight.

An index is a table of documents keyed by (index_name, doc_id); a document
is a flat body plus nested arrays (a movie lists its actors). Matching uses
the tokens of ``changeflow.functions.text``; there is no relevance scoring:
results sort on a field, nulls last, ties broken by ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeflow.functions.text import highlight, tokens
from changeflow.operators.latest import latest_per_key

BODY = ["id", "name", "score", "actors"]


def documents_from_json(items: DataFrame, text: str, body: StructType) -> DataFrame:
    """Parse JSON document text into the typed body ``body`` (one column per
    field, nested arrays kept); other columns of ``items`` stay."""
    parsed = F.from_json(F.col(text), body)
    return items.select(*[c for c in items.columns if c != text], *[parsed[f.name].alias(f.name) for f in body.fields])


def current_documents(items: DataFrame) -> DataFrame:
    """Per (index_name, doc_id), the fields of the highest version.

    Items equal in index, doc id and version are the same item sent twice.
    """
    return latest_per_key(items, ["index_name", "doc_id"], ["version"], ["version", *BODY])


def in_index(docs: DataFrame, index_name: str) -> DataFrame:
    return docs.where(F.col("index_name") == index_name)


def get_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose ``doc_id`` is in ``ids`` (column ``doc_id``), matched
    exactly as text; repeated and unknown ids are allowed."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_semi")


def matched_tokens(text: Column, query: str) -> Column:
    """Number of distinct tokens of ``query`` occurring in ``text``."""
    return F.size(F.array_intersect(tokens(text), tokens(F.lit(query))))


def match(docs: DataFrame, query: str, column: str = "name") -> DataFrame:
    """Documents whose ``column`` shares at least one token with ``query``."""
    return docs.where(F.coalesce(matched_tokens(F.col(column), query) > 0, F.lit(False)))


def actor_appearances(actor: str) -> Column:
    """How many elements of ``actors`` have exactly the name ``actor``."""
    return F.coalesce(F.size(F.filter("actors", lambda a: a["name"] == F.lit(actor))), F.lit(0))


def with_actor(docs: DataFrame, actor: str) -> DataFrame:
    """Documents listing an actor named exactly ``actor``."""
    return docs.where(F.exists("actors", lambda a: F.coalesce(a["name"] == F.lit(actor), F.lit(False))))


def sort_page(docs: DataFrame, field: str = "score", descending: bool = True, start: int = 0, size: int = 20) -> DataFrame:
    """Documents at positions ``start + 1`` to ``start + size`` when sorted on
    ``field`` (nulls last either way, ties by ``doc_id``), with ``rank``.

    Planned as a top-k (each task keeps a heap of ``start + size`` rows), so
    the index is never sorted as a whole.
    """
    key = F.col(field).desc_nulls_last() if descending else F.col(field).asc_nulls_last()
    order = [key, F.col("doc_id").asc()]
    page = docs.orderBy(*order).offset(start).limit(size)
    return page.withColumn("rank", (F.row_number().over(Window.orderBy(*order)) + F.lit(start)).cast("int"))


def search(
    docs: DataFrame, query: str, actor: str, descending: bool = True, start: int = 0, size: int = 20
) -> DataFrame:
    """Boolean search: title matches ``query`` and an actor is exactly
    ``actor``; sorted on score and paged; highlights only the page."""
    hits = with_actor(match(docs, query), actor)
    page = sort_page(hits, "score", descending, start, size)
    return page.select("rank", "doc_id", "id", "name", "score", highlight(F.col("name"), query).alias("highlight"))
