"""Corpus preparation: from raw dump rows to the numbered document table.

A dump row becomes a document when its collapsed title is non-empty and its
lead paragraph has at least 80 code points.  Documents are numbered 0..N-1 in
dump order.  All of it is column expressions plus one bucketed numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as tx
from . import ordering

RAW_COLUMNS = ["dump_row", "id", "title", "url", "text"]
DOCUMENT_COLUMNS = ["doc_id", "page_id", "title", "text", "url"]


def raw_scan_limit(rows: int) -> int:
    """How many raw rows the build reads for ``rows`` documents: max(2N, N + 10000)."""
    return max(2 * rows, rows + 10_000)


def scan_in_dump_order(articles: DataFrame, limit: int | None = None) -> DataFrame:
    """The first ``limit`` dump rows (all if None), projected to the build's columns."""
    projected = articles.select(*RAW_COLUMNS)
    if limit is None:
        return projected
    return ordering.first_rows(projected, "dump_row", limit)


def normalized_text(articles: DataFrame) -> DataFrame:
    """``dump_row, clean_title, clean_text`` with whitespace collapsed."""
    return articles.select(
        "dump_row",
        tx.collapse_whitespace(F.col("title")).alias("clean_title"),
        tx.collapse_whitespace(F.col("text")).alias("clean_text"),
    )


def with_lead(articles: DataFrame) -> DataFrame:
    """Add ``clean_title``, ``lead`` and ``lead_chars``."""
    return (
        articles.withColumn("clean_title", tx.collapse_whitespace(F.col("title")))
        .withColumn("lead", tx.lead_paragraph(F.col("text")))
        .withColumn("lead_chars", F.char_length("lead"))
    )


def lead_paragraphs(articles: DataFrame) -> DataFrame:
    """``dump_row, lead, lead_chars`` for every dump row."""
    return with_lead(articles.select("dump_row", "title", "text")).select(
        "dump_row", "lead", F.col("lead_chars").cast("int")
    )


def _qualifies() -> F.Column:
    return (F.col("lead_chars") >= F.lit(tx.LEAD_MIN_CHARS)) & (F.col("clean_title") != F.lit(""))


def qualifying_rows(articles: DataFrame) -> DataFrame:
    """Qualifying dump rows, ``dump_row, id, title, text, url``, ids still raw."""
    return (
        with_lead(articles.select(*RAW_COLUMNS))
        .where(_qualifies())
        .select(
            "dump_row",
            "id",
            F.col("clean_title").alias("title"),
            F.col("lead").alias("text"),
            F.coalesce(F.col("url"), F.lit("None")).alias("url"),
        )
    )


def qualify_articles(articles: DataFrame) -> DataFrame:
    """Qualifying rows projected to document columns; a non-integer id fails the job."""
    return qualifying_rows(articles).select(
        "dump_row",
        tx.parse_decimal_id(F.col("id"), "page id").alias("page_id"),
        "title",
        "text",
        "url",
    )


def assign_dense_ids(rows: DataFrame, limit: int | None = None) -> DataFrame:
    """Number rows 0..M-1 by ``dump_row`` and keep ``doc_id < limit``.

    Fails when fewer than ``limit`` rows exist.  ``rows`` should be a
    materialised table: it is counted and then numbered.
    """
    ranked, total = ordering.dense_rank(rows, "dump_row", "doc_id")
    if limit is not None:
        if total < limit:
            raise RuntimeError(f"only {total} rows qualify; {limit} were requested")
        ranked = ranked.where(F.col("doc_id") < F.lit(limit))
    return ranked


def embedding_input(documents: DataFrame) -> DataFrame:
    """The encoder input: title, two real line feeds, lead text."""
    return documents.withColumn(
        "input", F.concat(F.col("title"), F.lit("\n\n"), F.col("text"))
    )


def drop_outcomes(articles: DataFrame) -> DataFrame:
    """One outcome per dump row: blank_title, short_lead, bad_id or kept."""
    rows = with_lead(articles.select("dump_row", "id", "title", "text"))
    outcome = (
        F.when(F.col("clean_title") == F.lit(""), F.lit("blank_title"))
        .when(F.col("lead_chars") < F.lit(tx.LEAD_MIN_CHARS), F.lit("short_lead"))
        .when(~tx.is_decimal_id(F.col("id")), F.lit("bad_id"))
        .otherwise(F.lit("kept"))
    )
    return rows.select("dump_row", outcome.alias("outcome"), "lead_chars")


def drop_report(articles: DataFrame) -> DataFrame:
    """Rows per outcome, and how many of them have a lead cut at the cap."""
    return (
        drop_outcomes(articles)
        .groupBy("outcome")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lead_chars") == F.lit(tx.LEAD_MAX_CHARS)).alias("capped"),
        )
    )


def to_documents(numbered: DataFrame) -> DataFrame:
    """Numbered qualifying rows to the document schema; a kept non-integer id fails."""
    return numbered.select(
        F.col("doc_id").cast("long"),
        tx.parse_decimal_id(F.col("id"), "page id").alias("page_id"),
        "title",
        "text",
        "url",
    )
