"""Shared helpers for document tables, which must have ``doc_id`` and ``text`` columns.

IDs may be null or duplicated, so results are keyed by the ID and the ``digest`` of the text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from billsentry.operators.joins import lookup_join

KEY_COLUMNS = ("doc_id", "digest")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return coalesce(make_valid_utf8(column), lit(""))


def select_keyed_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``KEY_COLUMNS``, the text cleaned by :func:`sanitize_text`, and ``extra_columns``."""
    return docs.select(
        col("doc_id").cast("long"),
        xxhash64(coalesce("text", lit(""))).alias("digest"),
        sanitize_text().alias("text"),
        *extra_columns,
    )


def join_results(docs: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``docs`` to ``results``, which must have at most one row per document key.

    The columns of ``docs`` are nested in a ``document`` struct to avoid column name collisions.
    """
    keyed_docs = select_keyed_texts(docs, struct("*").alias("document")).drop("text")
    return lookup_join(keyed_docs, results, KEY_COLUMNS, how)


def filter_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key appears in ``keys``."""
    return join_results(docs, keys.select(*KEY_COLUMNS).distinct(), "left_semi").select(
        "document.*"
    )


def words(text: Column | str) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]
