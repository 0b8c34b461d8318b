"""Lenient parsing of numeric text.

Raw order fields arrive as text such as ``'7.0'``, ``' 12'``, ``'1e1'`` or
``'abc'``. ``lenient_int`` reads them the way the silver layer needs: a plain
decimal or scientific number, surrounding spaces ignored, truncated toward
zero to an int. Anything else (null, empty, unreadable, NaN, infinite or out
of the int range) gives NULL. The grammar is checked with a regular
expression first so that JVM parser extras such as hex floats or a trailing
``d`` suffix are not accepted.

The helpers build SQL expression text and return it as a ``Column``: the
result is the same native Catalyst expression as a chain of column calls,
built in one step, and it runs inside whole-stage codegen. ``try_cast`` is
used throughout, so the result does not depend on ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted number grammar: optional sign, digits with an optional fraction
# (or a bare fraction), and an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def ident(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def lenient_double_sql(name: str) -> str:
    """SQL text: the column's text as a double under the number grammar, else NULL."""
    text = f"trim({ident(name)})"
    return f"(CASE WHEN {text} RLIKE '{NUMBER_PATTERN}' THEN try_cast({text} AS DOUBLE) END)"


def lenient_int_sql(name: str) -> str:
    """SQL text: the number truncated toward zero to an int; NULL when out of range."""
    return f"try_cast({lenient_double_sql(name)} AS INT)"


def lenient_double(name: str) -> Column:
    """Text column to double under the number grammar; NULL when it does not match."""
    return F.expr(lenient_double_sql(name))


def lenient_int(name: str) -> Column:
    """Text column to int, truncating toward zero; NULL for anything unreadable.

    ``'7.0'`` and ``'7.9'`` give 7, ``'-0.5'`` gives 0, ``'1e1'`` gives 10;
    ``'NaN'``, ``'1e10'``, ``'abc'``, ``''`` and NULL give NULL.
    """
    return F.expr(lenient_int_sql(name))
