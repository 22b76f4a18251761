"""Locale-aware number parsing as column expressions.

The feed sends numbers as text. Daily records use a decimal comma and may use
a dot as thousands separator (``1.013,5``); monthly records and forecasts use
a decimal point. A value is a number only when, after normalisation, it is an
optional minus sign, digits and an optional ``.`` fraction; anything else
(``Ip``, ``--``, ``12n``, ``NaN``, ``1e3``) is not a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# optional '-', digits, optional '.' fraction
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
WHOLE_PATTERN = r"^-?[0-9]+(\.0+)?$"


def is_blank(c: Column) -> Column:
    """True for null or all-space text."""
    return c.isNull() | (F.trim(c) == "")


def is_present(c: Column) -> Column:
    """True for text that is neither null nor blank."""
    return c.isNotNull() & (F.trim(c) != "")


def number_text(c: Column, comma: bool = False) -> Column:
    """Trimmed text in dot-decimal form; comma mode drops every '.' and turns ',' into '.'.

    Comma mode is one ``translate``: ',' maps to '.', and '.', having no
    counterpart, is deleted. A single character pass keeps the generated code
    of wide projections (fifteen measures) small enough for the JIT, which a
    regular-expression replace per column did not. The conversion must be
    applied once only: applied twice, ``12.5`` would become ``125``.
    """
    s = F.trim(c)
    if comma:
        s = F.translate(s, ",.", ".")
    return s


def text_to_double(s: Column) -> Column:
    """``number_text`` as a double, or null when it does not read as a number."""
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def text_to_whole(s: Column) -> Column:
    """``number_text`` as an int when it is a whole number (``12`` or ``12.0``), else null."""
    return F.when(s.rlike(WHOLE_PATTERN), s.try_cast("double").try_cast("int"))


def to_double(c: Column, comma: bool = False) -> Column:
    """The value as a double, or null when it does not read as a number."""
    return text_to_double(number_text(c, comma))


def to_whole(c: Column, comma: bool = False) -> Column:
    """The value as an int when it is a whole number, else null."""
    return text_to_whole(number_text(c, comma))


def plain_number_text(c: Column, comma: bool = False) -> Column:
    """A number in plain text form, whole numbers without a fraction; other text unchanged.

    ``8,0`` gives ``8``, ``1.013,5`` gives ``1013.5`` (comma mode), ``35.2(06)``
    and ``Ip`` stay as they are. Blank gives null.
    """
    s = number_text(c, comma)
    neg = s.startswith("-")
    digits = F.regexp_replace(s, r"^-", "")
    int_part = F.regexp_replace(F.regexp_extract(digits, r"^([0-9]+)", 1), r"^0+(?=[0-9])", "")
    frac = F.regexp_replace(F.regexp_extract(digits, r"\.([0-9]+)$", 1), r"0+$", "")
    body = F.when(frac == "", int_part).otherwise(F.concat(int_part, F.lit("."), frac))
    zero = (int_part == "0") & (frac == "")
    num = F.when(neg & ~zero, F.concat(F.lit("-"), body)).otherwise(body)
    t = F.trim(c)
    return F.when(is_blank(c), F.lit(None).cast("string")).when(
        s.rlike(NUMBER_PATTERN), num
    ).otherwise(t)
