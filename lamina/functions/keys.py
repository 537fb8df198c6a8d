"""Column expressions for the keys and normalised values of the retail data.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: Text that is a plain decimal number: optional sign, digits, optional
#: fraction, optional exponent. ``NaN``, ``Infinity``, blanks and padded
#: values are not numbers here, although a cast would accept some of them.
NUMERIC_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key_from_date(d: str | Column) -> Column:
    """Year-month key of a date, month not zero-padded: 2024-03-05 -> '2024-3'.

    The key is text and does not sort in calendar order ('2024-10' < '2024-2'),
    so it must only be compared for equality; see :func:`month_key_order`.
    """
    return F.date_format(_col(d), "yyyy-M")


def month_key_from_parts(year: str | Column, month: str | Column) -> Column:
    """The same key from a year and a month number; null if either is null.

    ``concat`` (not ``concat_ws``) so that a null part gives a null key.
    """
    return F.concat(_col(year).cast("string"), F.lit("-"), _col(month).cast("string"))


def month_key_order(key: str | Column) -> Column:
    """A sortable number for a month key: year * 100 + month ('2024-10' -> 202410)."""
    parts = F.split(_col(key), "-")
    return parts.getItem(0).try_cast("int") * 100 + parts.getItem(1).try_cast("int")


def is_numeric_text(c: str | Column) -> Column:
    """True when the text is a plain decimal number (see ``NUMERIC_TEXT``); null stays null."""
    return _col(c).cast("string").rlike(NUMERIC_TEXT)


def state_code(c: str | Column) -> Column:
    """Delivery state folded for grouping: trimmed and upper-cased ('sp ' -> 'SP')."""
    return F.upper(F.trim(_col(c)))


def is_cancelled(flag: str | Column) -> Column:
    """A line is cancelled when its flag, trimmed and upper-cased, is 'S'; null is not cancelled."""
    return F.coalesce(F.upper(F.trim(_col(flag))) == F.lit("S"), F.lit(False))


def line_value(price: str | Column = "vlr_unitario", qty: str | Column = "qtd_produto") -> Column:
    """Unit price times quantity; null when either is null."""
    return _col(price) * _col(qty)
