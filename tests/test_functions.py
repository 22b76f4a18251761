"""Column expressions: locale numbers, sentinels, hours, coordinates and province names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aguacero.functions import (
    decode_precipitation, dms_to_decimal, encode_hour, normalize_province_name, plain_number_text,
    to_double, to_whole,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_decimal_comma_numbers(spark):
    got = one_column(spark, ["12,5", "1.013,5", " -0,4 ", "", None, "--", "Ip", "NaN", "1e3", "7"],
                     lambda c: to_double(c, comma=True))
    assert got == [12.5, 1013.5, -0.4, None, None, None, None, None, None, 7.0]


def test_dot_decimal_is_not_converted_twice(spark):
    assert one_column(spark, ["12.5"], lambda c: to_double(c)) == [12.5]
    assert one_column(spark, ["12.5"], lambda c: to_double(c, comma=True)) == [125.0]


def test_whole_numbers(spark):
    got = one_column(spark, ["12", "12.0", "12.5", "x", None], lambda c: to_whole(c))
    assert got == [12, 12, None, None, None]


def test_plain_number_text(spark):
    got = one_column(spark, ["8,0", "1.013,5", "-0,4", "Ip", "13:50", "  ", "Varias", "-0,0"],
                     lambda c: plain_number_text(c, comma=True))
    assert got == ["8", "1013.5", "-0.4", "Ip", "13:50", None, "Varias", "0"]
    assert one_column(spark, ["35.2(06)", "5.0", "007"], lambda c: plain_number_text(c)) == ["35.2(06)", "5", "7"]


def test_hours_are_hh_mm_numbers(spark):
    got = one_column(spark, ["13:50", "Varias", "varias", "VARIAS", "", None, "24"], encode_hour)
    assert got == [13.5, -1.0, -1.0, -1.0, None, None, 24.0]


def test_precipitation_sentinels(spark):
    got = one_column(spark, ["Ip", "Acum", "0,0", "12,3", "ip", None], decode_precipitation)
    assert got == [0.09, None, 0.0, 12.3, None, None]


def test_sexagesimal_coordinates(spark):
    got = one_column(spark, ["412555N", "034512W", "285253S", "41255N", None], dms_to_decimal)
    assert got[0] == pytest.approx(41 + 25 / 60 + 55 / 3600)
    assert got[1] == pytest.approx(-(3 + 45 / 60 + 12 / 3600))
    assert got[2] == pytest.approx(-(28 + 52 / 60 + 53 / 3600))
    assert got[3:] == [None, None]


def test_province_name_normalisation(spark):
    got = one_column(spark, ["  la guéñafe ", "ÁVILA/ALIAS", "Cádiz"], normalize_province_name)
    assert got == ["LA GUEÑAFE", "AVILA", "CADIZ"]
