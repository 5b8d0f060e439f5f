"""Vector column expressions over ``array<float>`` columns.

These are Spark higher-order functions (``aggregate``, ``zip_with``,
``transform``, ``exists``), evaluated in the JVM.  Sums are taken in double
precision.  A per-row scalar (a norm) is never referenced inside an
element lambda; it is passed in as a repeated array argument, so it is
computed once per row rather than once per element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smallest norm a vector is divided by; a zero vector stays zero.
NORM_FLOOR = 1e-12

_INF = float("inf")


def squared_norm(col: Column) -> Column:
    return F.aggregate(col, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def l2_norm(col: Column) -> Column:
    return F.sqrt(squared_norm(col))


def per_element(value: Column, like: Column) -> Column:
    """A per-row scalar repeated once per element of ``like``.

    Lambdas must not refer to a per-row aggregate: the optimiser may inline
    it, and it would then be recomputed for every element.  Passing it in as
    an array argument keeps it evaluated once per row.
    """
    return F.array_repeat(value, F.size(like))


def scale_to_unit(col: Column, norm: Column) -> Column:
    """``v / max(norm, 1e-12)`` per element, stored as float."""
    denom = per_element(F.greatest(norm, F.lit(NORM_FLOOR)), col)
    return F.zip_with(col, denom, lambda x, d: (x.cast("double") / d).cast("float"))




def max_abs_difference(a: Column, b: Column) -> Column:
    """Largest absolute elementwise difference; null unless both exist with equal length."""
    diffs = F.zip_with(a, b, lambda x, y: F.abs(x.cast("double") - y.cast("double")))
    return F.when(
        a.isNotNull() & b.isNotNull() & (F.size(a) == F.size(b)),
        F.coalesce(F.array_max(diffs), F.lit(0.0)),
    )


def has_null_element(col: Column) -> Column:
    return F.exists(col, lambda x: x.isNull())


def has_nan(col: Column) -> Column:
    return F.exists(col, lambda x: F.isnan(x))


def has_infinity(col: Column) -> Column:
    return F.exists(col, lambda x: (x == F.lit(_INF)) | (x == F.lit(-_INF)))


def all_zero(col: Column) -> Column:
    return F.forall(col, lambda x: x == F.lit(0.0))


def is_valid_vector(col: Column, width: Column) -> Column:
    """Not null, exactly ``width`` long, every element non-null and finite."""
    return (
        col.isNotNull()
        & width.isNotNull()
        & (F.size(col) == width)
        & ~has_null_element(col)
        & ~has_nan(col)
        & ~has_infinity(col)
    )


def vector_status(col: Column, width: Column) -> Column:
    """First failing check of a stored vector, or ``'ok'``.

    Order: ``null``, ``wrong_width`` (when the model's width is known),
    ``null_element``, ``nan``, ``infinite``, ``unknown_model`` (no width for
    the row's model), ``ok``.  Unit length is not checked.
    """
    return (
        F.when(col.isNull(), F.lit("null"))
        .when(width.isNotNull() & (F.size(col) != width), F.lit("wrong_width"))
        .when(has_null_element(col), F.lit("null_element"))
        .when(has_nan(col), F.lit("nan"))
        .when(has_infinity(col), F.lit("infinite"))
        .when(width.isNull(), F.lit("unknown_model"))
        .otherwise(F.lit("ok"))
    )


def masked_mean(hidden: Column, mask: Column) -> Column:
    """Mask-weighted mean over token positions, ``sum(h * m) / max(sum(m), 1)``.

    ``hidden`` is ``array<array<float>>`` (positions x width), ``mask`` one
    weight per position.  Sums are in double; the result is ``array<double>``.
    """
    width = F.size(F.get(hidden, 0))
    zeros = F.array_repeat(F.lit(0.0).cast("double"), width)
    weighted = F.zip_with(
        hidden, mask, lambda h, m: F.transform(h, lambda x: x.cast("double") * m.cast("double"))
    )
    sums = F.aggregate(weighted, zeros, lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b))
    total = F.aggregate(mask, F.lit(0.0).cast("double"), lambda acc, m: acc + m.cast("double"))
    return F.zip_with(sums, F.array_repeat(F.greatest(total, F.lit(1.0)), width), lambda s, t: s / t)


def states_well_formed(hidden: Column, mask: Column) -> Column:
    """Token states and mask present, of equal length, every state of one width."""
    first = F.size(F.get(hidden, 0))
    return (
        hidden.isNotNull()
        & mask.isNotNull()
        & (F.size(hidden) == F.size(mask))
        & (F.size(hidden) > 0)
        & F.forall(hidden, lambda h: h.isNotNull() & (F.size(h) == first))
    )
