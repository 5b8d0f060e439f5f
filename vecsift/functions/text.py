"""Text column expressions: whitespace collapse, lead paragraph, id parsing.

All of these are built-in Spark expressions (regular expressions, arrays and
higher-order functions), so they run inside the JVM on whole columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python counts as whitespace (str.isspace, str.split and the
# re module's \s): tab to carriage return, U+001C to U+0020, U+0085, U+00A0,
# U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
# U+200B (zero-width space) is not whitespace.  Java's \s differs, so the
# class is spelled out as a Java regular expression.
PY_WHITESPACE = (
    r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
    r"\x{202f}\x{205f}\x{3000}]"
)

# A paragraph break: a newline, any whitespace, then one or more newlines.
PARAGRAPH_BREAK = r"\n" + PY_WHITESPACE + r"*\n+"

# Shortest lead paragraph, and the cut applied to the chosen lead (code points).
LEAD_MIN_CHARS = 80
LEAD_MAX_CHARS = 1600

_EDGE_WHITESPACE = "^" + PY_WHITESPACE + "+|" + PY_WHITESPACE + r"+\z"
_DECIMAL = r"^[+-]?[0-9]+$"


def collapse_whitespace(col: Column) -> Column:
    """Null to ``""``; whitespace runs to one space; ends trimmed."""
    spaced = F.regexp_replace(F.coalesce(col, F.lit("")), PY_WHITESPACE + "+", " ")
    return F.regexp_replace(spaced, "^ | $", "")


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing whitespace, keeping inner runs."""
    return F.regexp_replace(col, _EDGE_WHITESPACE, "")


def lead_paragraph(
    col: Column, min_chars: int = LEAD_MIN_CHARS, max_chars: int = LEAD_MAX_CHARS
) -> Column:
    """The first collapsed paragraph of at least ``min_chars``, else the whole
    collapsed text, cut to ``max_chars`` code points (no trimming afterwards).

    A null text gives ``""``.
    """
    stripped = strip_whitespace(col)
    paragraphs = F.split(stripped, PARAGRAPH_BREAK, -1)
    collapsed = F.transform(paragraphs, collapse_whitespace)
    long_enough = F.filter(collapsed, lambda p: F.char_length(p) >= F.lit(min_chars))
    lead = F.coalesce(F.get(long_enough, 0), collapse_whitespace(stripped))
    return F.when(col.isNull(), F.lit("")).otherwise(F.substring(lead, 1, max_chars))


def is_decimal_id(col: Column) -> Column:
    """Whether text is a decimal integer that fits a long, ignoring surrounding whitespace."""
    return parse_decimal_id_or_null(col).isNotNull()


def parse_decimal_id_or_null(col: Column) -> Column:
    """The id as a long, or null when it is not a decimal integer."""
    trimmed = strip_whitespace(col)
    return F.when(trimmed.rlike(_DECIMAL), trimmed.try_cast("long"))


def parse_decimal_id(col: Column, what: str = "id") -> Column:
    """Parse a decimal id as a long, failing the job on a value that is not one."""
    parsed = parse_decimal_id_or_null(col)
    message = F.concat(F.lit(f"{what} is not a decimal integer: "), F.coalesce(col, F.lit("null")))
    return F.when(parsed.isNull(), F.raise_error(message).cast("long")).otherwise(parsed)


def normalize_query(col: Column) -> Column:
    """Collapse whitespace, trim and lower-case a typed query; null stays null."""
    return F.when(col.isNotNull(), F.lower(collapse_whitespace(col)))
