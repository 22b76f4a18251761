"""Sentinel-aware decoders for daily observation fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aguacero.functions.numbers import number_text, text_to_double

# rain sentinels of the daily feed (case-sensitive)
TRACE = "Ip"  # trace of rain, stored as TRACE_MM
ACCUMULATED = "Acum"  # rain accumulated on another day, stored as null
TRACE_MM = 0.09
# time sentinel: the extreme happened at several times (any letter case)
SEVERAL = "varias"
SEVERAL_CODE = -1.0


def hour_text(c: Column) -> Column:
    """Trimmed text with a point for the colon."""
    return F.replace(F.trim(c), F.lit(":"), F.lit("."))


def encode_hour_text(s: Column) -> Column:
    """``hour_text`` as the number HH.MM (not decimal hours); ``varias`` gives -1, blank null."""
    return F.when(F.lower(s) == SEVERAL, F.lit(SEVERAL_CODE)).otherwise(text_to_double(s))


def encode_hour(c: Column) -> Column:
    """``HH:MM`` as the number HH.MM; ``varias`` gives -1, blank null."""
    return encode_hour_text(hour_text(c))


def decode_precipitation_text(s: Column) -> Column:
    """``number_text`` as rain: ``Ip`` gives 0.09, ``Acum`` and other text null."""
    return F.when(s == TRACE, F.lit(TRACE_MM)).otherwise(text_to_double(s))


def decode_precipitation(c: Column, comma: bool = True) -> Column:
    """``Ip`` gives 0.09 and ``Acum`` null; otherwise the number, with a decimal comma or point."""
    return decode_precipitation_text(number_text(c, comma))
