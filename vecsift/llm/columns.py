"""Column helpers shared by the operators that stay in built-in expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_SEPARATOR = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    The optimiser may copy an expression into every place that uses it, also
    into an element function, where it would run once per element.  A lambda
    variable holds the computed value instead.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def whole_text(column: Column) -> Column:
    """The text itself; a null counts as the empty text."""
    return F.coalesce(column, F.lit(""))


def word_array(text: Column) -> Column:
    """The words of a text in order."""
    return F.array_remove(F.split(text, WORD_SEPARATOR), "")


def word_count(text: Column) -> Column:
    """Number of words of a text; a null has none."""
    return F.regexp_count(whole_text(text), F.lit(WORD)).cast("long")


# Tables of up to this many rows of a few numbers each are broadcast.
BROADCAST_ROWS = 250_000


def join_small(rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "inner", limit: int = BROADCAST_ROWS) -> DataFrame:
    """Join with a table that is usually small: broadcast up to ``limit`` rows, shuffled beyond.

    ``table`` is counted first, so it should be stored already.
    """
    return rows.join(F.broadcast(table) if table.count() <= limit else table, on, how)
